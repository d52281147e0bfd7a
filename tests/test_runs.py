"""Runnable jobs: reruns add nothing, offsets are committed after the write."""

import os
import tempfile

from pyspark.sql import functions as F

from thermoscope.operators import routing
from thermoscope.plans import feed, runs
from thermoscope.sinks import jdbc
from thermoscope.sources import offsets


def test_ingest_upsert_job_replay_changes_nothing(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    run = tempfile.mkdtemp(prefix="ingest-")
    url = f"jdbc:derby:{run}/db;create=true"
    jdbc.append(spark.read.parquet(f"{tables}/current_temps.parquet"), url, "CURRENT_TEMPS", keys=["id"])
    for _ in range(2):
        runs.ingest_upsert(spark, tables, url, "CURRENT_TEMPS", f"{run}/quarantine", f"{run}/commits")
    stored = spark.read.jdbc(url, "CURRENT_TEMPS")
    want = feed.ingest_upsert_current_temps(spark, tables)
    norm = lambda df: sorted(tuple(r) for r in df.select("id", "timestamp", "name", "temperature", "location").collect())
    assert norm(stored) == norm(want)
    resumed = feed.resume_from_committed_offsets(spark, tables)
    commits = offsets.latest_commits(spark.read.parquet(f"{run}/commits")).collect()
    own = spark.read.parquet(f"{tables}/sensor_feed.parquet").where("topic = 'thermo-readings'")
    expected = own.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("c")).collect()
    assert sorted((r.topic, r.partition, r.committed_offset) for r in commits) == sorted(tuple(r) for r in expected)
    quarantined = spark.read.parquet(f"{run}/quarantine").count()
    accepted = feed.parse_feed_strict(spark, tables).join(resumed.select("topic", "partition", "offset"), ["topic", "partition", "offset"]).count()
    assert quarantined + accepted == resumed.count()


def test_landing_rerun_adds_no_rows(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    run = tempfile.mkdtemp(prefix="land-")
    for _ in range(2):
        runs.land_readings(spark, tables, f"{run}/readings", f"{run}/rejects")
    landed = spark.read.parquet(f"{run}/readings")
    assert landed.count() == feed.land_readings_table(spark, tables).count()
    runs.split_outputs(spark, tables, f"{run}/routes")
    routes = {r.route: r["count"] for r in spark.read.parquet(f"{run}/routes").groupBy("route").count().collect()}
    assert sum(routes.values()) == feed.parse_feed_lenient(spark, tables).count()


def _recorder(folder):
    """A client factory that writes every batch it is sent to a new JSON-lines file."""
    import json
    import uuid

    def factory():
        class Recorder:
            def __init__(self):
                self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
                self.handle = open(self.path, "w", encoding="utf-8")

            def send(self, items):
                for item in items:
                    self.handle.write(json.dumps(item) + "\n")

            def close(self):
                self.handle.close()

        return Recorder()

    return factory


def _recorded(folder):
    import glob
    import json

    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as handle:
            out.extend(json.loads(line) for line in handle)
    return out


def test_hash_and_search_delivery(spark, data_dir):
    from thermoscope.plans import files

    tables = os.path.join(data_dir, "odd")
    hashes, docs = tempfile.mkdtemp(prefix="hash-"), tempfile.mkdtemp(prefix="docs-")
    runs.hash_latest_temperatures(spark, tables, _recorder(hashes))
    runs.index_file_readings(spark, tables, _recorder(docs), batch_size=7)
    got = sorted((r["hash"], r["field"], r["value"]) for r in _recorded(hashes))
    assert got == sorted(tuple(r) for r in files.file_to_redis_hash(spark, tables).collect())
    import json

    sent = sorted(json.dumps(json.loads(r["document"]), sort_keys=True) for r in _recorded(docs))
    want = sorted(
        json.dumps({k: r[k] for k in ("id", "timestamp", "name", "temperature", "location") if r[k] is not None}, sort_keys=True)
        for r in files.file_to_search_index(spark, tables).collect()
    )
    assert sent == want


def test_window_counts_store_replay_unchanged(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    run = tempfile.mkdtemp(prefix="counts-")
    url = f"jdbc:derby:{run}/db;create=true"
    counts = feed.window_count_store(spark, tables)
    jdbc.append(counts.limit(0), url, "WINDOW_COUNTS", keys=["id"])
    for _ in range(2):
        runs.store_window_counts(spark, tables, url, "WINDOW_COUNTS", f"{run}/commits", f"{run}/quarantine")
    stored = spark.read.jdbc(url, "WINDOW_COUNTS")
    norm = lambda df: sorted((r.id, r.window_start, r.window_end, r["count"]) for r in df.collect())
    assert norm(stored) == norm(counts)


def test_alert_diversion_and_late_outputs(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    run = tempfile.mkdtemp(prefix="alerts-")
    runs.divert_fever_alerts(spark, tables, f"{run}/main", f"{run}/alerts")
    routed = feed.fever_alert_diversion(spark, tables)
    main = spark.read.json(f"{run}/main")
    alerts = spark.read.json(f"{run}/alerts")
    assert main.count() + alerts.count() == routed.count()
    assert sorted((r.key, r.value) for r in alerts.collect()) == sorted(
        (r.msg_key, r.value) for r in routed.where("route = 'alert'").collect())
    runs.write_late_readings(spark, tables, f"{run}/windows", f"{run}/late")
    late = spark.read.parquet(f"{run}/late").count()
    counted = spark.read.parquet(f"{run}/windows").agg(F.sum("readings")).first()[0]
    assert late + counted == feed.parse_feed_strict(spark, tables).count()


def test_fan_out_reaches_table_and_topic(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    run = tempfile.mkdtemp(prefix="fanout-")
    url = f"jdbc:derby:{run}/db;create=true"
    runs.fan_out_readings(spark, tables, url, "READINGS", folder=f"{run}/topic")
    readings = feed.strict(spark, tables)
    columns = [*feed.POSITION, "id", "timestamp", "temperature"]
    stored = spark.read.jdbc(url, "READINGS").select(columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, jdbc.storable(readings.select(columns)).collect()))
    sent = [r.value for r in spark.read.json(f"{run}/topic").collect()]
    want = readings.select(routing.render_record(readings).alias("value")).collect()
    assert sorted(sent) == sorted(r.value for r in want) and sent


def test_long_keys_and_numbers_that_no_database_holds(spark):
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='upsert-')}/db;create=true"
    rows = [("k" * 3000, 1.0), ("nan", float("nan")), ("inf", float("-inf"))]
    start = spark.createDataFrame(rows, "id string, t double")
    jdbc.append(start, url, "T", keys=["id"])
    jdbc.upsert(spark.createDataFrame([("k" * 3000, 2.0), ("new", 3.0)], start.schema), url, "T", ["id"], ["t"])
    assert {tuple(r) for r in spark.read.jdbc(url, "T").collect()} == {("k" * 3000, 2.0), ("nan", None), ("inf", None), ("new", 3.0)}


def test_mysql_updates_known_keys_and_inserts_the_rest():
    assert jdbc.mysql_statements("T", "S", ["id"], ["t"], ["id", "t"]) == [
        "UPDATE T t JOIN S s ON t.`id` = s.`id` SET t.`t` = s.`t`",
        "INSERT INTO T (`id`, `t`) SELECT s.`id`, s.`t` FROM S s LEFT JOIN T t ON t.`id` = s.`id` WHERE t.`id` IS NULL",
    ]
