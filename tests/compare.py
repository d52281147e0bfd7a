"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sensor_feed", "gateway_feed", "consumer_offsets", "current_temps", "reading_files", "text_lines", "events"]


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(records, width: int) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec[:width]) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    names, want = duck(sql, tables_dir)
    columns = list(spark_df.columns)
    assert names == columns, (names, columns)
    a, b = rows(got, len(columns)), rows(want, len(columns))
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:5]
