"""Sinks against an in-process Derby database and stream restarts from checkpoints."""

import os
import tempfile

from pyspark.sql import functions as F

from thermoscope.operators import stats
from thermoscope.plans import feed, files
from thermoscope.sinks import jdbc
from thermoscope.streaming import jobs


def _write_files(lines, folder):
    by_path = {}
    for r in sorted(lines, key=lambda r: (r.path, r.line_no)):
        by_path.setdefault(r.path, []).append(r.value)
    for path, values in by_path.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(values))
    return sorted(by_path)


def test_file_stream_resumes_without_repeats(spark, data_dir):
    lines = files.source_text_batch(spark, os.path.join(data_dir, "odd"), prefix="landing/basic/").collect()
    paths = sorted({r.path for r in lines})
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(run, d) for d in ("in", "out", "ckpt"))
    first = [r for r in lines if r.path in paths[: len(paths) // 2]]
    _write_files(first, landing)
    jobs.to_parquet(jobs.landed_lines(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    _write_files([r for r in lines if r.path not in paths[: len(paths) // 2]], landing)
    jobs.to_parquet(jobs.landed_lines(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = sorted((r.path, r.line_no, r.value) for r in spark.read.parquet(out).collect())
    assert got == sorted((r.path, r.line_no, r.value) for r in lines)


def test_running_word_count_stream_continues_after_restart(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    text = spark.read.parquet(f"{tables}/text_lines.parquet").collect()
    paths = sorted({r.path for r in text})
    run = tempfile.mkdtemp(prefix="wc-test-")
    landing, out, ckpt = (os.path.join(run, d) for d in ("in", "out", "ckpt"))
    half = paths[: len(paths) // 2]
    _write_files([r for r in text if r.path in half], landing)
    jobs.to_parquet(jobs.running_word_counts(jobs.landed_lines(spark, landing)), out, ckpt).awaitTermination()
    _write_files([r for r in text if r.path not in half], landing)
    jobs.to_parquet(jobs.running_word_counts(jobs.landed_lines(spark, landing)), out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = files.word_count_batch(spark, tables).where(F.col("word") != "")
    finals = {r.word: r.c for r in streamed.groupBy("word").agg(F.max("count").alias("c")).collect()}
    assert finals == {r.word: r["count"] for r in batch.collect()}
    assert streamed.count() == streamed.select("path", "line_no", "pos").distinct().count()


def test_jdbc_upsert_is_idempotent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"
    current = spark.read.parquet(f"{tables}/current_temps.parquet")
    jdbc.append(current, url, "CURRENT_TEMPS", keys=["id"])
    read = feed._resumed(spark, tables, "cur-temp-upsert")
    from thermoscope.sources import feed as src

    readings = src.parse_readings(read, src.DEFAULT_TOPIC, "strict", dedup=False)
    plan = stats.upsert_plan(current, readings, feed.ORDER)
    collapsed = plan.select(
        "id",
        F.col("_first")["timestamp"].alias("timestamp"),
        F.col("_first")["name"].alias("name"),
        F.col("_last")["temperature"].alias("temperature"),
        F.col("_first")["location"].alias("location"),
    )
    for _ in range(2):
        jdbc.upsert(collapsed, url, "CURRENT_TEMPS", ["id"], ["temperature"])
    stored = spark.read.jdbc(url, "CURRENT_TEMPS")
    want = feed.ingest_upsert_current_temps(spark, tables)
    norm = lambda df: sorted(tuple(r) for r in df.select("id", "timestamp", "name", "temperature", "location").collect())
    assert norm(stored) == norm(want)


def test_rolling_peak_stream_matches_batch_for_any_batching(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    readings = feed.lenient(spark, tables)
    rows = sorted(readings.collect(), key=lambda r: (r.broker_ts, r.partition, r.offset))
    folder = str(tmp_path / "in")
    chunk = max(1, len(rows) // 5)
    for n, i in enumerate(range(0, len(rows), chunk)):
        # one file per chunk; the file source takes files in modification-time order
        part = os.path.join(str(tmp_path), f"c{i:06d}")
        spark.createDataFrame(rows[i : i + chunk], readings.schema).coalesce(1).write.parquet(part)
        (data,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, f"c{i:06d}.parquet")
        os.rename(os.path.join(part, data), target)
        os.utime(target, (1_000_000 + n, 1_000_000 + n))
    want = feed.rolling_peak_per_sensor(spark, tables)
    norm = lambda d: sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in d.select(*want.columns).collect())
    expected = norm(want)
    for per_trigger in (1, 100):
        stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", per_trigger).option(
            "recursiveFileLookup", True).parquet(folder)
        out, ckpt = str(tmp_path / f"out{per_trigger}"), str(tmp_path / f"ckpt{per_trigger}")
        jobs.to_parquet(jobs.rolling_peak(stream), out, ckpt).awaitTermination()
        assert norm(spark.read.parquet(out)) == expected
