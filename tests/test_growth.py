"""What a job shuffles and what one task holds must not outgrow the table."""

import pytest
from pyspark.sql import functions as F

from thermoscope.operators import buckets, eviction, sessions, user_functions, windows
from thermoscope.operators.running import Best, Count, running
from thermoscope.sources import feed as messages_of


def plan_of(df):
    """The physical plan, last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)


@pytest.fixture
def rows(spark):
    """400 readings: one busy sensor, several small ones, and some without an id."""
    ids = [None if i % 20 == 0 else "hot" if i % 4 else f"k{i % 7}" for i in range(400)]
    data = [(i, k, 1000 * i + 90_000 * (i // 50), float((i * 37) % 101)) for i, k in enumerate(ids)]
    return spark.createDataFrame(data, "seq long, id string, timestamp long, temperature double")


def test_sliding_windows_are_repeated_after_the_last_shuffle(spark):
    # readings around the midnights at which stretches of time meet
    minutes = [0, 1, 59, 60, 1439, 1440, 1441, 2879, 2938, 4000]
    rows = spark.createDataFrame([("a", m, "n", float(m % 7), "p") for m in minutes], "id string, timestamp long, name string, temperature double, location string")
    readings = rows.withColumn("broker_ts", F.timestamp_seconds(F.col("timestamp") * 60 + 5))
    out = windows.time_window_summary(readings, "id", "broker_ts", 3600, 60, order=["broker_ts"])
    found = {(r["start"], r["timestamp"], r["temperature"]) for r in out.select((F.unix_seconds("window_start") / 60).alias("start"), "timestamp", "temperature").collect()}
    held = {start: [m for m in minutes if start <= m < start + 60] for start in range(-60, 4001)}
    assert found == {(s, max(ms), float(max(m % 7 for m in ms))) for s, ms in held.items() if ms}
    plan = plan_of(out)
    assert "Exchange" not in plan[: plan.index("Generate")]
    assert plan.count("Exchange") == 1


def test_sliding_windows_keep_rows_without_key_or_time(spark):
    rows = [("a", 0, 1, 36.0), ("a", 0, 1, 36.0), ("a", 70, 2, float("nan")), (None, 70, 3, None), (None, 70, 4, 37.0), ("a", None, 5, 38.0), ("a", None, 6, 35.0)]
    rows = spark.createDataFrame(rows, "id string, second long, timestamp long, temperature double")
    readings = rows.withColumns({"broker_ts": F.timestamp_seconds("second"), "name": F.col("timestamp").cast("string"), "location": F.lit(None).cast("string")})
    out = windows.time_window_summary(readings, "id", "broker_ts", 120, 60, order=["broker_ts", "timestamp"])
    found = {(r[0], r[1], r[2], str(r[3]), r[4]) for r in out.select("id", F.unix_seconds("window_start"), "timestamp", "temperature", "name").collect()}
    assert out.count() == len(found) == 6
    assert found == {
        ("a", -60, 1, "36.0", "1"), ("a", 0, 2, "nan", "1"), ("a", 60, 2, "nan", "2"),
        (None, 0, 4, "37.0", "3"), (None, 60, 4, "37.0", "3"), ("a", None, 6, "38.0", "5"),
    }


def test_larger_tables_get_more_buckets(rows, small_buckets):
    _, gathered = buckets.with_buckets(rows, ["id"], ["seq"], 2)
    assert gathered.rdd.getNumPartitions() > 30
    assert max(r["count"] for r in gathered.groupBy("id", "_b").count().collect()) < 100


def test_only_keys_in_several_buckets_are_searched_for_them(rows, small_buckets):
    bucketed, _ = buckets.with_buckets(rows, ["id"], ["seq"], 2)
    found = {}
    for r in bucketed.collect():
        found.setdefault((r["id"], r["_divided"]), set()).add(r["_b"])
    assert len(found) == len({key for key, _ in found}) == 9
    assert all(divided or numbers == {0} for (_, divided), numbers in found.items())
    assert len(found["hot", True]) > 10 and len(found[None, True]) > 1


def test_messages_are_compared_in_more_tasks_in_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(messages_of, "MESSAGES_PER_TASK", 10)
    # made-up readings, each delivered twice
    line = F.concat(F.lit("s"), F.col("id") % 3, F.lit(",5,n,36.5,p"))
    once = spark.range(300).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("broker_ts"), line.alias("value"))
    readings = messages_of.parse_readings(once.union(once), topic=None)
    plan = plan_of(readings)
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange") :]
    assert readings.rdd.getNumPartitions() == 60
    assert readings.count() == 300


def test_sessions_carry_only_what_they_summarise(rows, monkeypatch):
    seen = []
    inner = buckets.with_buckets
    monkeypatch.setattr(sessions, "with_buckets", lambda df, *args: seen.append(set(df.columns)) or inner(df, *args))
    sessions.sessions(rows.withColumn("location", F.lit("p")), splits=2)
    assert seen == [{"id", "timestamp", "temperature"}]


def test_sliding_counts_carry_only_what_they_summarise(rows, monkeypatch):
    seen = []
    monkeypatch.setattr(windows, "running", lambda df, *args, **more: seen.append(set(df.columns)) or running(df, *args, **more))
    wide = rows.withColumns({"name": F.lit("n"), "location": F.lit("p"), "topic": F.lit("t")})
    windows.count_window_sliding(wide, 10, 5, ["seq"], splits=2)
    assert seen == [{"id", "seq", "timestamp", "name", "temperature", "location"}]


def test_running_aggregates_in_many_buckets(rows, small_buckets):
    aggs = {"readings": Count(), "best": Best(F.col("seq"), F.col("temperature"))}
    one, many = (running(rows, ["id"], ["seq"], aggs, splits=n).orderBy("seq").collect() for n in (1, 2))
    assert len(one) == 400 and one == many


def test_sessions_in_many_buckets(rows, small_buckets):
    one, many = ({tuple(r) for r in sessions.sessions(rows, gap=60_000, splits=n).collect()} for n in (1, 2))
    assert one == many and sum(r[3] for r in many) == 400


def test_associative_reducer_folds_only_divided_keys_twice(rows, small_buckets):
    add = lambda acc, row: {"temperature": acc["temperature"] + row["temperature"]}
    one, many = (
        user_functions.user_reduce(rows, "id", ["seq"], ["temperature"], add, "temperature double", n, associative) for n, associative in ((1, False), (2, True))
    )
    assert {tuple(r) for r in one.collect()} == {tuple(r) for r in many.select(one.columns).collect()}
    assert plan_of(many).count("MapInArrow") == 2


def test_moments_of_a_window_are_shuffled_once(rows):
    readings = rows.withColumns({"name": F.lit("n"), "location": F.lit(None).cast("string"), "timestamp": F.col("timestamp") * 10})
    readings = readings.withColumn("temperature", F.when(F.col("seq") % 50 == 3, float("nan")).when(F.col("seq") % 7 > 0, F.col("temperature")))
    whole = eviction.recent_peaks(eviction.moments(readings, ["seq"]))
    # the same readings in parts, as a stream leaves them
    parts = [eviction.evict(eviction.moments(readings.where(F.col("seq") % 3 == k), ["seq"])).localCheckpoint() for k in range(3)]
    found = eviction.recent_peaks(parts[0].union(parts[1]).union(parts[2]))
    assert plan_of(found).count("Exchange") == 1
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    totals = whole.agg(F.sum("kept"), F.sum("evicted"), F.count_if(F.isnull("id"))).first()
    assert totals[0] + totals[1] == 400 and totals[1] > 0 and totals[2] > 0
