"""Hand-worked expectations on nine edge-case readings (see conftest.edge_readings)."""

from thermoscope.operators import sessions, windows
from thermoscope.operators.routing import route_side_output, tag_split

ORDER = ["seq"]


def _by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_thresholds(edge_readings):
    tags = dict(tag_split(edge_readings, 30.0, "high", "low").select("seq", "tag").collect())
    assert sorted(s for s, t in tags.items() if t == "low") == [5, 7]
    fever = dict(tag_split(edge_readings).select("seq", "tag").collect())
    assert sorted(s for s, t in fever.items() if t == "exception") == [3, 4, 6, 8]
    routes = dict(route_side_output(edge_readings).select("seq", "route").collect())
    assert sorted(s for s, r in routes.items() if r != "main") == [2, 3, 4, 6, 8]


def test_sessions_one_minute(edge_readings):
    for splits in (1, 3):
        got = {(r.id, r.session_start, r.session_end, r.readings) for r in sessions.sessions(edge_readings, gap=60000, splits=splits).collect()}
        assert got == {("a", 1000, 75500, 6), ("b", 2000, 141000, 3)}


def test_count_windows(edge_readings):
    tumbling = windows.count_window_tumbling(edge_readings, 2, ORDER, splits=2).collect()
    assert sorted((r.id, r.window_index, r.timestamp) for r in tumbling) == [
        ("a", 0, 14999), ("a", 1, 15000), ("a", 2, 15500), ("b", 0, 21000)]
    sliding = windows.count_window_sliding(edge_readings, 3, 2, ORDER, splits=2).collect()
    assert sorted((r.id, r.end_rank, r.readings, r.timestamp) for r in sliding) == [
        ("a", 2, 2, 14999), ("a", 4, 3, 15000), ("a", 6, 3, 15500), ("b", 2, 2, 21000)]


def test_normalize_column_composes_only_what_needs_it(spark):
    from thermoscope.operators.stats import normalize_column

    decomposed, composed = "Cafe\u0301", "Caf\u00e9"
    rows = [(decomposed,), (composed,), ("Lab 1",), (None,), ("A\u030a",)]
    df = spark.createDataFrame(rows, "location string")
    got = sorted(normalize_column(df, "location").collect(), key=lambda r: (r["location"] is None, r["location"] or ""))
    assert [r["location"] for r in got] == sorted([composed, composed, "Lab 1", "\u00c5"]) + [None]
