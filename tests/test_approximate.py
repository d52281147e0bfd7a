"""Approximate and random jobs checked against their stated error bounds."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from thermoscope.plans import feed, files


def test_distinct_sensors_per_hour(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    est = {r.hour: r.sensors for r in feed.distinct_sensors_per_hour_approx(spark, tables).collect()}
    readings = feed.strict(spark, tables, topic=None)
    exact = {
        r.hour: r.n
        for r in readings.groupBy(F.date_trunc("hour", "broker_ts").alias("hour"))
        .agg(F.count_distinct("id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for hour, n in exact.items():
        if n < 100:
            assert est[hour] == n
        else:
            assert abs(est[hour] - n) <= 0.05 * n


def test_window_median_approx_rank_bound(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    approx = {(r.id, r.window_start): r for r in feed.window_median_approx(spark, tables).collect()}
    readings = feed.strict(spark, tables).select("id", "timestamp", "temperature").collect()
    groups = {}
    for r in readings:
        start = r.timestamp - r.timestamp % 3600000
        groups.setdefault((r.id, start), []).append(r.temperature)
    assert len(groups) == len(approx)
    for (sid, start), temps in groups.items():
        row = next(v for k, v in approx.items() if k[0] == sid and int(k[1].timestamp() * 1000) == start)
        finite = [t for t in temps if math.isfinite(t)]
        assert row.finite == len(finite)
        if not finite:
            assert row.median_temperature is None
            continue
        m = row.median_temperature
        assert m in finite
        bound = len(finite) / 2 + 0.01 * len(finite) + 1
        assert sum(t < m for t in finite) <= bound and sum(t > m for t in finite) <= bound


def test_sample_with_replacement(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    n = 20000
    a = files.sample_with_replacement(spark, tables, n=n, seed=3)
    rows = a.collect()
    assert sorted(r.draw for r in rows) == list(range(1, n + 1))
    again = {r.draw: (r.path, r.line_no) for r in files.sample_with_replacement(spark, tables, n=n, seed=3).collect()}
    assert all(again[r.draw] == (r.path, r.line_no) for r in rows)
    lines = files.source_text_batch(spark, tables).collect()
    total = Counter(r.path for r in lines)
    drawn = Counter(r.path for r in rows)
    for path, count in total.items():
        p = count / len(lines)
        assert abs(drawn[path] / n - p) <= 5 * math.sqrt(p * (1 - p) / n)
    texts = {(r.path, r.line_no): r.value for r in lines}
    assert all(texts[(r.path, r.line_no)] == r.value for r in rows)
