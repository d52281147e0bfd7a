from pyspark.sql import functions as F

from thermoscope.operators.rolling import rolling_best, rolling_latest_max, rolling_latest_min, running_count
from thermoscope.operators.running import Max, running


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_rolling_max_by_winning_rows(edge_readings):
    for splits in (1, 3, 8):
        out = rolling_best(edge_readings, "id", ["seq"], ["seq", "temperature"], highest=True, splits=splits)
        assert [r.best.seq for r in out.orderBy("seq").collect()] == [1, 2, 3, 3, 2, 6, 6, 8, 6]


def test_rolling_min_by_winning_rows(edge_readings):
    for splits in (1, 4):
        out = rolling_best(edge_readings, "id", ["seq"], ["seq"], highest=False, splits=splits)
        assert [r.best.seq for r in out.orderBy("seq").collect()] == [1, 2, 1, 1, 5, 1, 7, 5, 7]


def test_rolling_latest_max_last_rows(edge_readings):
    out = rolling_latest_max(edge_readings, "id", ["seq"], splits=5)
    last = {r.id: r for r in out.where(F.col("seq").isin(8, 9)).collect()}
    assert (last["a"].timestamp, last["a"].name, last["a"].temperature, last["a"].location) == (15500, "n1", 39.0, "p1")
    assert (last["b"].timestamp, last["b"].name, last["b"].temperature, last["b"].location) == (81000, "n2", 37.5, "p2")


def test_nan_sticks_in_latest_min(spark):
    # made-up readings: a NaN in the middle of one key's sequence
    df = spark.createDataFrame(
        [(1, "k", 5, 3.0), (2, "k", 4, float("nan")), (3, "k", 9, 1.0), (4, "j", 1, -0.0)],
        "seq bigint, id string, timestamp bigint, temperature double",
    )
    out = rolling_latest_min(df, "id", ["seq"], splits=2).orderBy("seq").collect()
    assert [r.timestamp for r in out] == [5, 5, 9, 1]
    assert out[0].temperature == 3.0
    assert out[1].temperature != out[1].temperature and out[2].temperature != out[2].temperature


def test_hot_key_matches_single_bucket(spark):
    # one key holds most rows; every split count must give the same running values
    rows = [(i, "hot" if i % 4 else f"k{i % 7}", (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, id string, v bigint")
    expected = running(df, ["id"], ["seq"], {"m": Max("v")}, splits=1).orderBy("seq").collect()
    for splits in (2, 7, 16):
        got = running(df, ["id"], ["seq"], {"m": Max("v")}, splits=splits).orderBy("seq").collect()
        assert got == expected
    counted = running_count(df, ["id"], ["seq"], splits=9).where(F.col("id") == "hot").orderBy("seq").collect()
    assert [r["count"] for r in counted] == list(range(1, 301))


def test_exclusive_global_running_max(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(200)], "seq bigint, t bigint")
    got = running(df, [], ["seq"], {"w": Max("t")}, inclusive=False, splits=6).orderBy("seq").collect()
    best = None
    for r in got:
        assert r.w == best
        best = r.t if best is None else max(best, r.t)
