"""Jobs over the consumed message topic (``sensor_feed``), the consumer commits and
the current-temperature table.  Each takes the Spark session and the folder
holding the tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import routing, rolling, sessions, stats, watermarks, windows
from thermoscope.session import use_utc
from thermoscope.sources import feed as src
from thermoscope.sources import offsets as off

ORDER = src.ARRIVAL_ORDER
POSITION = ["topic", "partition", "offset"]
FIELDS = src.READING_FIELDS


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return src.read_feed(spark, f"{tables}/sensor_feed.parquet")


def strict(spark: SparkSession, tables: str, topic: str | None = src.DEFAULT_TOPIC) -> DataFrame:
    return src.parse_readings(_messages(spark, tables), topic, "strict")


def lenient(spark: SparkSession, tables: str, topic: str | None = src.DEFAULT_TOPIC) -> DataFrame:
    return src.parse_readings(_messages(spark, tables), topic, "lenient")


def _resumed(spark: SparkSession, tables: str, group: str, topic: str = src.DEFAULT_TOPIC) -> DataFrame:
    offsets = spark.read.parquet(f"{tables}/consumer_offsets.parquet")
    return off.resume_from_committed(_messages(spark, tables), offsets, group, topic)


# --- parsing and projection -------------------------------------------------


def parse_feed_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings from lines with exactly five well-formed fields."""
    return strict(spark, tables).select(*POSITION, "broker_ts", *FIELDS)


def parse_feed_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings ignoring fields after the fifth, blank messages dropped first."""
    return lenient(spark, tables).select(*POSITION, "broker_ts", *FIELDS)


def dedup_redelivered_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each (topic, partition, offset) message once, unchanged."""
    return src.dedup_messages(_messages(spark, tables))


def project_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Message position, sensor id and temperature of each lenient reading."""
    return lenient(spark, tables).select(*POSITION, "id", "temperature")


def render_record(spark: SparkSession, tables: str) -> DataFrame:
    """Each strict reading as its one-line text record."""
    r = strict(spark, tables)
    return r.select(*POSITION, routing.render_record(r).alias("value"))


def parse_reject_report(spark: SparkSession, tables: str) -> DataFrame:
    """Strict-parse rejects per topic and first failing rule."""
    return stats.reject_report(src.rejected_messages(_messages(spark, tables), topic=None))


def land_readings_table(spark: SparkSession, tables: str) -> DataFrame:
    """Strict readings of both topics with their UTC event date (the partition column of the landed table)."""
    r = strict(spark, tables, topic=None)
    # null where the event time is beyond the range of TIMESTAMP
    event_date = F.when(windows.has_timestamp(F.col("timestamp")), F.to_date(F.timestamp_millis("timestamp")))
    return r.select(*POSITION, "broker_ts", *FIELDS, event_date.alias("event_date"))


# --- routing ------------------------------------------------------------------


def fever_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading flagged feverish when above 37; nothing filtered."""
    return routing.flag_threshold(lenient(spark, tables)).select(*POSITION, "id", "fever")


def split_select_fever(spark: SparkSession, tables: str) -> DataFrame:
    """Readings tagged exception (> 37) or normal; both tags selected."""
    tagged = routing.tag_split(lenient(spark, tables))
    return routing.select_tags(tagged, "normal", "exception").select(*POSITION, "tag", *FIELDS)


def side_output_fever_split(spark: SparkSession, tables: str) -> DataFrame:
    """Readings below 37 on the main route, the rest on ``temperature_exception``."""
    return routing.route_side_output(lenient(spark, tables)).select(*POSITION, "route", *FIELDS)


def fever_alert_diversion(spark: SparkSession, tables: str) -> DataFrame:
    """Normal readings as text records, fever readings as alerts keyed by traveller name."""
    return routing.divert_alerts(lenient(spark, tables)).select(*POSITION, "route", "msg_key", "value")


def connected_fever_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Both routes of the 37-degree split merged as one stream of sentences."""
    routed = routing.route_side_output(lenient(spark, tables))
    return routing.connected_messages(routed).select(*POSITION, "message")


def sink_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Rows the append-only table receives; the same read also feeds the record topic."""
    return strict(spark, tables).select(*POSITION, *FIELDS)


# --- rolling, per reading ------------------------------------------------------


def rolling_peak_per_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """After each reading, the sensor's hottest reading so far (earliest wins a tie)."""
    r = lenient(spark, tables)
    out = rolling.rolling_best(r, "id", ORDER, ["partition", "offset", *FIELDS], highest=True)
    b = F.col("best")
    return out.select(
        *POSITION,
        b["offset"].alias("win_offset"),
        b["partition"].alias("win_partition"),
        *[b[f].alias(f) for f in FIELDS],
    )


def rolling_latest_max_per_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """After each reading: latest timestamp, first name and location, highest temperature."""
    r = lenient(spark, tables)
    return rolling.rolling_latest_max(r, "id", ORDER).select(*POSITION, *FIELDS)


def latest_reading_per_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor's most recently arrived reading, whole."""
    return stats.latest_per_key(strict(spark, tables), "id", ORDER, [*FIELDS[1:], "broker_ts"])


# --- watermarks and event-time windows --------------------------------------


def watermark_periodic(spark: SparkSession, tables: str, lateness_ms: int = 5000) -> DataFrame:
    """Each reading with the watermark it met (all sensors) and whether it was late."""
    marked = watermarks.assign_watermark(strict(spark, tables), ORDER, lateness_ms)
    return marked.select(*POSITION, "id", "timestamp", "watermark", "late")


def watermark_punctuated(spark: SparkSession, tables: str, lateness_ms: int = 5000, marker_id: str = "sensor_1") -> DataFrame:
    """As the periodic watermark, advanced only by one marker sensor's readings."""
    marked = watermarks.assign_watermark(strict(spark, tables), ORDER, lateness_ms, marker=F.col("id") == marker_id)
    return marked.select(*POSITION, "id", "timestamp", "watermark", "late")


def event_time_sliding_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, 15 s / 5 s event-time windows with a 5 s watermark: latest timestamp and peak."""
    return watermarks.event_time_sliding_peak(strict(spark, tables), ORDER)


def allowed_lateness(spark: SparkSession, tables: str, grace_ms: int = 10000) -> DataFrame:
    """15 s tumbling event-time peaks accepting rows within a grace period after closing."""
    return watermarks.allowed_lateness(strict(spark, tables), ORDER, grace_ms=grace_ms)


def late_side_output(spark: SparkSession, tables: str, grace_ms: int = 10000) -> DataFrame:
    """Readings that arrived after their window and grace expired."""
    late = watermarks.late_rows(strict(spark, tables), ORDER, grace_ms=grace_ms)
    return late.select(*POSITION, "id", "timestamp", "watermark", "window_start")


def window_evict_last_n(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Hourly event-time peaks over only each window's last ``n`` arrivals."""
    return windows.window_evict_last_n(strict(spark, tables), n, ORDER)


def window_early_fire(spark: SparkSession, tables: str, every: int = 10) -> DataFrame:
    """Provisional hourly peaks every ten readings, then the final one."""
    return windows.window_early_fire(strict(spark, tables), every, ORDER)


def session_reduce(spark: SparkSession, tables: str, gap_ms: int = 60000) -> DataFrame:
    """Per sensor, event-time sessions split by gaps over one minute."""
    return sessions.sessions(strict(spark, tables), gap=gap_ms)


def fever_sessions(spark: SparkSession, tables: str, gap_ms: int = 600000) -> DataFrame:
    """Per sensor, sessions of fever readings (> 37) split by gaps over ten minutes."""
    fevers = strict(spark, tables).where(routing.above("temperature", 37.0))
    return sessions.sessions(fevers, gap=gap_ms).withColumnRenamed("temperature", "peak_temperature")


def window_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean finite temperature per sensor per event-time hour."""
    return windows.window_mean(strict(spark, tables))


def window_median(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median finite temperature per sensor per event-time hour."""
    return windows.window_median(strict(spark, tables))


def window_median_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median temperature per sensor per event-time hour."""
    return windows.window_median_approx(strict(spark, tables))


def location_hourly_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per site (NFC) and event hour: readings, sensors, fevers and peak."""
    return stats.location_hourly_stats(strict(spark, tables))


# --- processing-time and count windows ---------------------------------------


def tumbling_peak_15s(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and 15 s arrival window: latest timestamp, peak, first name and location."""
    return windows.time_window_summary(strict(spark, tables), "id", "broker_ts", 15)


def sliding_peak_15s_5s(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, 15 s arrival windows every 5 s."""
    return windows.time_window_summary(strict(spark, tables), "id", "broker_ts", 15, 5)


def sliding_peak_1h_1m(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, one-hour arrival windows every minute (from one-minute panes)."""
    return windows.time_window_summary(strict(spark, tables), "id", "broker_ts", 3600, 60)


def count_window_tumbling(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Per sensor, complete consecutive groups of ``n`` arrivals."""
    return windows.count_window_tumbling(strict(spark, tables), n, ORDER)


def count_window_sliding(spark: SparkSession, tables: str, n: int = 10, slide: int = 5) -> DataFrame:
    """Per sensor, every ``slide`` arrivals a summary of the last ``n``."""
    return windows.count_window_sliding(strict(spark, tables), n, slide, ORDER)


def global_window_every_n(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    """Per sensor, the cumulative summary after every ``n`` arrivals."""
    return windows.global_window_every(strict(spark, tables), n, ORDER)


# --- dashboards ----------------------------------------------------------------


def arrival_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per arrival hour: readings, late by over a minute, ahead of the broker, largest delay."""
    return stats.arrival_delay_profile(strict(spark, tables))


def distinct_sensors_per_hour_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct reporting sensors per arrival hour, both topics."""
    return stats.distinct_per_hour_approx(strict(spark, tables, topic=None))


def consumer_lag_by_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Unread messages per committed consumer-group partition."""
    offsets = spark.read.parquet(f"{tables}/consumer_offsets.parquet")
    return off.consumer_lag(_messages(spark, tables), offsets)


# --- consumer-group jobs ------------------------------------------------------


def resume_from_committed_offsets(spark: SparkSession, tables: str, group: str = "cur-temp-upsert", topic: str = src.DEFAULT_TOPIC) -> DataFrame:
    """Messages a restarted consumer group reads next."""
    return _resumed(spark, tables, group, topic)


def _upsert_plan(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    read = _resumed(spark, tables, "cur-temp-upsert")
    readings = src.parse_readings(read, src.DEFAULT_TOPIC, "strict", dedup=False)
    current = spark.read.parquet(f"{tables}/current_temps.parquet")
    return current, stats.upsert_plan(current, readings, ORDER)


def ingest_upsert_current_temps(spark: SparkSession, tables: str) -> DataFrame:
    """The current-temperature table after applying the group's unread readings."""
    current, plan = _upsert_plan(spark, tables)
    return stats.upsert_result(current, plan)


def upsert_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor touched by the upsert: insert or update, temperature before and after."""
    _, plan = _upsert_plan(spark, tables)
    return stats.upsert_changes(plan)


def window_summary_publish(spark: SparkSession, tables: str) -> DataFrame:
    """30 s arrival-window summaries of the group's unread readings, as text records."""
    return summarise_windows(_resumed(spark, tables, "win-summary-30s"))


def summarise_windows(read: DataFrame) -> DataFrame:
    """The rows of :func:`window_summary_publish` for the messages that a run reads."""
    readings = src.parse_readings(read, src.DEFAULT_TOPIC, "strict", dedup=False)
    summary = windows.time_window_summary(readings, "id", "broker_ts", 30, summary=windows.first_last_summary(ORDER))
    return summary.select("id", "window_start", "window_end", routing.render_record(summary).alias("value"))


def peak_reading_publish(spark: SparkSession, tables: str) -> DataFrame:
    """After each unread reading, the sensor's hottest reading so far as a text record."""
    return running_peaks(_resumed(spark, tables, "peak-publish"))


def running_peaks(read: DataFrame) -> DataFrame:
    """The rows of :func:`peak_reading_publish` for the messages that a run reads."""
    readings = src.parse_readings(read, src.DEFAULT_TOPIC, "lenient", dedup=False)
    best = rolling.rolling_best(readings, "id", ORDER, FIELDS, highest=True)
    b = F.col("best")
    flat = best.select(*POSITION, *[b[f].alias(f) for f in FIELDS])
    return flat.select(*POSITION, routing.render_record(flat).alias("value"))


def window_count_store(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per sensor per 10 s arrival window of the group's unread readings."""
    return count_windows(_resumed(spark, tables, "count-store-10s"))


def count_windows(read: DataFrame) -> DataFrame:
    """The rows of :func:`window_count_store` for the messages that a run reads."""
    readings = src.parse_readings(read, src.DEFAULT_TOPIC, "strict", dedup=False)
    us = F.unix_micros("broker_ts")
    start = us - F.pmod(us, F.lit(10 * 1000 * 1000))
    counts = readings.groupBy("id", start.alias("_s")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "id",
        F.timestamp_micros("_s").alias("window_start"),
        F.timestamp_micros(F.col("_s") + F.lit(10 * 1000 * 1000)).alias("window_end"),
        "count",
    )
