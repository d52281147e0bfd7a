"""Caller-function jobs against the built-in operators that compute the same thing."""

import math
import os
import statistics

import pyarrow as pa
import pytest

from thermoscope.operators import user_functions, user_windows
from thermoscope.plans import custom, feed


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_user_reduce_equals_rolling_latest_max(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    a = {(r.topic, r.partition, r.offset): tuple(map(_norm, r)) for r in custom.user_reduce(spark, tables).collect()}
    b = {(r.topic, r.partition, r.offset): tuple(map(_norm, r)) for r in feed.rolling_latest_max_per_sensor(spark, tables).collect()}
    assert a == b


@pytest.mark.parametrize("values, kind", [
    ([1, None, 1 << 62], pa.int64()), ([1, (1 << 62) + 1], pa.int64()), ([0.5, None, -0.0], pa.float64()), (["a", None, "雲"], pa.string()),
    ([True, None], pa.bool_()), ([{"x": 1}, None], pa.struct([("x", pa.int32())])), ([], pa.string()),
])
def test_reducers_get_plain_python_values(values, kind):
    found = user_functions._values(pa.array(values, type=kind))
    assert [(type(v), str(v)) for v in found] == [(type(v), str(v)) for v in values]


def test_user_process_matches_side_output(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    a = {(r.topic, r.partition, r.offset): r.output for r in custom.user_process(spark, tables).collect()}
    b = {(r.topic, r.partition, r.offset): r.route for r in feed.side_output_fever_split(spark, tables).collect()}
    assert a == b


def test_user_map_and_flat_map(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    readings = {(r.topic, r.partition, r.offset): r for r in feed.parse_feed_strict(spark, tables).collect()}
    mapped = custom.user_map(spark, tables).collect()
    assert len(mapped) == len(readings)
    for m in mapped:
        t = readings[(m.topic, m.partition, m.offset)].temperature
        assert _norm(m.temperature_f) == _norm(t * 9.0 / 5.0 + 32.0)
    flat = custom.user_flat_map(spark, tables).collect()
    finite = sum(1 for r in readings.values() if math.isfinite(r.temperature))
    assert len(flat) == len(readings) + finite


def test_a_callers_median_equals_the_built_in_one(spark, data_dir):
    tables = os.path.join(data_dir, "odd")

    def median(window, rows):
        finite = [r["temperature"] for r in rows if math.isfinite(r["temperature"])]
        yield {"finite": len(finite), "median_temperature": statistics.median(finite) if finite else None}

    schema = "finite bigint, median_temperature double"
    found = user_windows.process_windows(feed.strict(spark, tables), ["id"], feed.ORDER, median, schema)
    want = feed.window_median(spark, tables)
    assert found.columns == want.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_a_window_function_may_leave_rows_unread_and_give_many(spark):
    rows = spark.range(50_000).selectExpr("'a' AS id", "id AS timestamp").unionByName(spark.createDataFrame([("b", 5)], "id string, timestamp bigint"))

    def repeat(window, rows):
        first = next(rows)["timestamp"]
        return ({"n": first + i} for i in range(15_000))

    out = user_windows.process_windows(rows, ["id"], ["timestamp"], repeat, "n bigint", size_ms=40_000)
    counts = {(r.id, r.window_start.second): (r["count(1)"], r["min(n)"]) for r in out.groupBy("id", "window_start").agg({"*": "count", "n": "min"}).collect()}
    assert counts == {("a", 0): (15_000, 0), ("a", 40): (15_000, 40_000), ("b", 0): (15_000, 5)}


def test_partial_results_of_a_window_are_merged(spark, monkeypatch):
    """So few windows may be open at once that every task passes on many partial results of each."""
    monkeypatch.setattr(user_windows, "OPEN_WINDOWS", 2)
    rows = spark.range(0, 3000, 1, 4).selectExpr("id * 10 AS timestamp", "CAST(id % 5 AS DOUBLE) - 2.5 AS temperature", "CAST(id % 7 AS STRING) AS location")
    schema = "finite bigint, histogram array<struct<degree: double, readings: bigint>>"
    out = user_windows.aggregate_windows(rows, custom.site, "location string", custom.DegreeHistogram(), schema, size_ms=60_000)
    found = {(r.location, h.degree): h.readings for r in out.collect() for h in r.histogram}
    want = {(r[0], r[1]): r[2] for r in rows.groupBy("location", "temperature").count().selectExpr("location", "floor(temperature)", "count").collect()}
    assert found == want and out.count() == 7
