"""Runnable batch jobs with their side effects: quarantine, writes, offset commits.

Each returns nothing and is safe to rerun: landing and quarantine add only messages
that they do not hold, the upsert is a keyed MERGE, and offsets are committed only
after the outputs are written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import routing, stats
from thermoscope.plans import feed
from thermoscope.sinks import jdbc, messages
from thermoscope.sources import feed as src
from thermoscope.sources import offsets as off

STORE = ["group_id", "topic", "partition", "committed_offset"]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_new(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the messages that the table at ``path`` does not hold yet, by topic, partition and offset."""
    stored = _stored(rows.sparkSession, path)
    if stored is not None:
        rows = rows.join(stored.select(*feed.POSITION), feed.POSITION, "left_anti").select(rows.columns)
    rows.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)


class GroupRun:
    """One run of a consumer group: what it reads, and the commit once its outputs are written.

    Commits are appended to the folder ``commits``; the next run resumes from the
    highest of those and the ``consumer_offsets`` table.
    """

    def __init__(self, spark: SparkSession, tables: str, commits: str, group: str):
        self.group, self.commits = group, commits
        self.messages = feed._messages(spark, tables)
        self.first = spark.read.parquet(f"{tables}/consumer_offsets.parquet")
        stored = _stored(spark, commits)
        self.offsets = off.latest_commits(self.first, *([] if stored is None else [stored]))
        self.read = off.resume_from_committed(self.messages, self.offsets, group, src.DEFAULT_TOPIC)

    def finish(self, quarantine: str) -> None:
        """Keep the rejected messages that this run read, then commit."""
        append_new(src.rejected_messages(self.read), quarantine)
        commit = off.next_commits(self.messages, self.offsets, self.group, src.DEFAULT_TOPIC)
        commit.write.mode("append").parquet(self.commits)


def land_readings(spark: SparkSession, tables: str, output: str, quarantine: str) -> None:
    """Add both topics' strict readings to a table partitioned by event date; rejects go to ``quarantine``.

    Messages already landed are left as they are, so a rerun adds no rows and a new
    batch removes none.
    """
    append_new(feed.land_readings_table(spark, tables), output, ["event_date"])
    append_new(src.rejected_messages(feed._messages(spark, tables), topic=None), quarantine)


def split_outputs(spark: SparkSession, tables: str, output: str) -> None:
    """Write the main and ``temperature_exception`` outputs from one read, one folder per route."""
    feed.side_output_fever_split(spark, tables).write.mode("overwrite").partitionBy("route").parquet(output)


def ingest_upsert(
    spark: SparkSession,
    tables: str,
    url: str,
    table: str,
    quarantine: str,
    commits: str,
    group: str = "cur-temp-upsert",
) -> None:
    """The packaged job: resume the group, quarantine rejects, upsert, then commit offsets.

    Only ``temperature`` changes for known ids; unseen ids are inserted with their
    first reading's fields.  Replaying already applied messages changes nothing,
    because each id's last temperature is the same.
    """
    run = GroupRun(spark, tables, commits, group)
    readings = src.parse_readings(run.read, src.DEFAULT_TOPIC, "strict", dedup=False)
    current = spark.read.parquet(f"{tables}/current_temps.parquet")
    plan = stats.upsert_plan(current, readings, feed.ORDER)
    collapsed = plan.select(
        "id",
        F.col("_first")["timestamp"].alias("timestamp"),
        F.col("_first")["name"].alias("name"),
        F.col("_last")["temperature"].alias("temperature"),
        F.col("_first")["location"].alias("location"),
    )
    jdbc.upsert(collapsed, url, table, ["id"], ["temperature"])
    run.finish(quarantine)


def _publish(records, folder: str | None, servers: str | None, topic: str | None) -> None:
    if servers:
        messages.publish(records, servers, topic)
    elif folder:
        messages.publish_files(records, folder)
    else:
        raise ValueError("give a Kafka bootstrap address or a folder for the records")


def fan_out_readings(
    spark: SparkSession, tables: str, url: str, table: str, folder: str | None = None,
    servers: str | None = None, topic: str = "thermo-records",
) -> None:
    """One read of the strict readings to an append-only table and to a topic of text records."""
    readings = feed.strict(spark, tables)
    readings.persist()
    try:
        jdbc.append(readings.select(*feed.POSITION, *feed.FIELDS), url, table, keys=["id"])
        _publish(messages.topic_records(readings, routing.render_record(readings)), folder, servers, topic)
    finally:
        readings.unpersist()


def publish_window_summaries(
    spark: SparkSession, tables: str, commits: str, quarantine: str, folder: str | None = None,
    servers: str | None = None, topic: str = "thermo-summaries", group: str = "win-summary-30s",
) -> None:
    """30 s summaries of the group's unread readings as unkeyed records; then keep rejects and commit."""
    run = GroupRun(spark, tables, commits, group)
    summaries = feed.summarise_windows(run.read)
    _publish(messages.topic_records(summaries, F.col("value")), folder, servers, topic)
    run.finish(quarantine)


def publish_peak_readings(
    spark: SparkSession, tables: str, commits: str, quarantine: str, folder: str | None = None,
    servers: str | None = None, topic: str = "thermo-peaks", group: str = "peak-publish",
) -> None:
    """After each unread reading, its sensor's hottest reading so far as a record; then keep rejects and commit."""
    run = GroupRun(spark, tables, commits, group)
    peaks = feed.running_peaks(run.read)
    _publish(messages.topic_records(peaks, F.col("value")), folder, servers, topic)
    run.finish(quarantine)


def store_window_counts(
    spark: SparkSession, tables: str, url: str, table: str, commits: str, quarantine: str, group: str = "count-store-10s"
) -> None:
    """Upsert per-sensor 10 s window counts keyed by (id, window_start).

    A window that several runs add to is counted anew from all that the group has read,
    so its count is whole, and a replay leaves it unchanged.
    """
    run = GroupRun(spark, tables, commits, group)
    started = run.first
    stored = _stored(spark, commits)
    if stored is not None:
        started = started.select(*STORE).unionByName(stored.select(*STORE))
    started = started.groupBy("group_id", "topic", "partition").agg(F.min("committed_offset").alias("committed_offset"))
    ever_read = off.resume_from_committed(run.messages, started, group, src.DEFAULT_TOPIC)
    touched = feed.count_windows(run.read).select("id", "window_start")
    counts = feed.count_windows(ever_read).join(touched, ["id", "window_start"], "left_semi")
    jdbc.upsert(counts, url, table, ["id", "window_start"], ["window_end", "count"])
    run.finish(quarantine)


def append_file_readings(spark: SparkSession, tables: str, url: str, table: str, quarantine: str) -> None:
    """Append strict full-file readings to a table; rejected lines go to ``quarantine``."""
    from thermoscope.plans import files as file_jobs
    from thermoscope.sources import files as file_src

    lines = file_src.under_prefix(file_src.read_line_table(spark, f"{tables}/reading_files.parquet"), file_src.FULL_PREFIX)
    jdbc.append(file_jobs.file_append_to_db(spark, tables), url, table, keys=["path"])
    file_src.rejected_lines(lines).write.mode("overwrite").parquet(quarantine)


def hash_latest_temperatures(spark: SparkSession, tables: str, client_factory) -> None:
    """Set each sensor's latest full-file temperature as a field of one hash (last write wins)."""
    from thermoscope.plans import files as file_jobs

    messages.deliver(file_jobs.file_to_redis_hash(spark, tables), client_factory)


def index_file_readings(spark: SparkSession, tables: str, client_factory, batch_size: int = 500) -> None:
    """Send each full-file reading to the search index as a document of five strings."""
    from thermoscope.plans import files as file_jobs

    docs = file_jobs.file_to_search_index(spark, tables)
    messages.deliver(messages.search_documents(docs, feed.FIELDS), client_factory, batch_size)


def divert_fever_alerts(
    spark: SparkSession, tables: str, main_folder: str | None = None, alert_folder: str | None = None,
    servers: str | None = None, main_topic: str = "thermo-records", alert_topic: str = "thermo-alerts",
) -> None:
    """From one read: normal readings as text records, fever readings as alerts keyed by name."""
    routed = feed.fever_alert_diversion(spark, tables)
    routed.persist()
    try:
        normal = routed.where(F.col("route") == "normal")
        alerts = routed.where(F.col("route") == "alert")
        _publish(messages.topic_records(normal, F.col("value")), main_folder, servers, main_topic)
        _publish(messages.topic_records(alerts, F.col("value"), F.col("msg_key")), alert_folder, servers, alert_topic)
    finally:
        routed.unpersist()


def write_late_readings(spark: SparkSession, tables: str, windows_out: str, late_out: str) -> None:
    """Tumbling peaks with a grace period, and the readings too late for them, to two outputs."""
    feed.allowed_lateness(spark, tables).write.mode("overwrite").parquet(windows_out)
    feed.late_side_output(spark, tables).write.mode("overwrite").parquet(late_out)
