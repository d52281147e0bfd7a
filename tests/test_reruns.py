"""Jobs over two batches and a replay, readings at the ends of BIGINT, and text files as they land."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from thermoscope.operators import buckets, sessions, user_functions
from thermoscope.plans import feed, runs
from thermoscope.sinks import jdbc
from thermoscope.sources.files import read_text_folder


@pytest.fixture
def batches(spark, data_dir, tmp_path):
    """Two folders of tables: the first lacks the later half of the messages."""
    full = os.path.join(data_dir, "sf0.001")
    messages = spark.read.parquet(f"{full}/sensor_feed.parquet")
    middle = messages.select(F.percentile_approx(F.unix_micros("broker_ts"), 0.5)).first()[0]
    for name, rows in (("one", messages.where(F.unix_micros("broker_ts") <= middle)), ("two", messages)):
        rows.write.parquet(f"{tmp_path}/{name}/sensor_feed.parquet")
        for table in ("consumer_offsets", "current_temps"):
            spark.read.parquet(f"{full}/{table}.parquet").write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    return [f"{tmp_path}/{name}" for name in ("one", "two", "two")]


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_landing_keeps_all_batches(spark, batches, tmp_path):
    for tables in [*batches, batches[0]]:
        runs.land_readings(spark, tables, f"{tmp_path}/landed", f"{tmp_path}/rejects")
    want = feed.land_readings_table(spark, batches[1])
    assert rows_of(spark.read.parquet(f"{tmp_path}/landed").select(want.columns)) == rows_of(want)


def test_window_counts_add_up_over_runs(spark, batches):
    run = tempfile.mkdtemp(prefix="counts-")
    url = f"jdbc:derby:{run}/db;create=true"
    want = feed.window_count_store(spark, batches[1])
    jdbc.append(want.limit(0), url, "COUNTS", keys=["id"])
    for tables in batches:
        runs.store_window_counts(spark, tables, url, "COUNTS", f"{run}/commits", f"{run}/quarantine")
    assert rows_of(spark.read.jdbc(url, "COUNTS").select(want.columns)) == rows_of(want)


def test_group_without_a_commit_reads_what_comes_after_its_first_run(spark, batches):
    run = tempfile.mkdtemp(prefix="peaks-")
    for tables in batches:
        runs.publish_peak_readings(spark, tables, f"{run}/commits", f"{run}/quarantine", folder=f"{run}/out", group="new group")
    first, both = (feed.lenient(spark, t).select(*feed.POSITION) for t in batches[:2])
    assert spark.read.json(f"{run}/out").count() == both.join(first, feed.POSITION, "left_anti").count() > 0


def test_reducer_in_order_does_not_depend_on_buckets(spark):
    rows = spark.createDataFrame([(k, i, 1.0) for k in "ab" for i in range(8)], "id string, n long, t double")
    for splits in (1, 4, 64):
        out = user_functions.user_reduce(rows, "id", ["n"], ["t"], lambda acc, row: {"t": acc["t"] * 0.5 + row["t"]}, "t double", splits)
        assert {(r["id"], r["t"]) for r in out.where("n = 7").collect()} == {("a", 1.9921875), ("b", 1.9921875)}


def test_buckets_count_boundaries(spark):
    rows = spark.range(50).select((F.col("id") % 25).alias("n"))
    bounds = [(i,) for i in range(3, 20, 2)]
    found = rows.select("n", buckets.bucket_of(F.struct("n"), bounds, ["n"], ["bigint"]).alias("b")).collect()
    assert all(r["b"] == sum(b <= r["n"] for b, in bounds) for r in found)


def test_text_files_as_they_land(spark, tmp_path):
    os.makedirs(tmp_path / "sub dir+")
    files = {"a.txt": b"l1\nl2\n", "sub dir+/b%20.txt": b"x\r\n\ny", "empty.txt": b"", "blank.txt": b"\n"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    found = {(r["path"], r["line_no"], r["value"]) for r in read_text_folder(spark, str(tmp_path)).collect()}
    assert found == {
        ("a.txt", 1, "l1"), ("a.txt", 2, "l2"), ("blank.txt", 1, ""),
        ("sub dir+/b%20.txt", 1, "x\r"), ("sub dir+/b%20.txt", 2, ""), ("sub dir+/b%20.txt", 3, "y"),
    }
