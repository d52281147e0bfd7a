"""Event-time windows over only their newest stretch of time.

A window is first reduced to one row for each timestamp, so that even the busiest has a bounded number
of rows (one a millisecond). These rows can be merged in any order and grouping, which gives a table and
a stream the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = ["id", "window_start"]
HOUR_MS = 3600 * 1000
KEEP_MS = 600 * 1000


def _merged(moments: DataFrame) -> DataFrame:
    totals = [F.sum("readings").alias("readings"), F.sum("evicted").alias("evicted")]
    best = [F.max("temperature").alias("temperature"), F.min("first").alias("first")]
    return moments.groupBy(*WINDOW, "timestamp").agg(*totals, *best)


def moments(readings: DataFrame, order: list[str], size_ms: int = HOUR_MS) -> DataFrame:
    """Readings by id, window and timestamp. Those whose window starts before the first BIGINT are left out."""
    start = F.try_subtract("timestamp", F.pmod("timestamp", F.lit(size_ms)))
    windowed = readings.withColumn("window_start", start).where("window_start IS NOT NULL")
    one = windowed.withColumns({"readings": F.lit(1), "evicted": F.lit(0), "first": F.struct(*order, "name", "location")})
    return _merged(one)


def evict(moments: DataFrame, keep_ms: int = KEEP_MS) -> DataFrame:
    """Drops what is ``keep_ms`` or more older than its window's newest reading, and counts it with the newest."""
    window = Window.partitionBy(*WINDOW)
    aged = moments.withColumn("newest", F.max("timestamp").over(window))
    stays = F.col("newest") - F.col("timestamp") < keep_ms
    gone = F.sum(F.col("evicted") + F.when(stays, 0).otherwise(F.col("readings"))).over(window)
    counted = aged.withColumns({"stays": stays, "evicted": F.when(F.col("timestamp") == F.col("newest"), gone).otherwise(0)})
    return counted.where("stays").drop("stays", "newest")


def recent_peaks(moments: DataFrame, keep_ms: int = KEEP_MS) -> DataFrame:
    """Each window's newest timestamp and, over what stays, its highest temperature and first name and location.

    ``moments`` may hold several rows for one timestamp, from different parts of the readings.
    """
    # a window's moments meet once; merging, evicting and summarising them then need no other shuffle
    windows = evict(_merged(moments.repartition(*WINDOW)), keep_ms).groupBy(*WINDOW).agg(
        F.max("timestamp").alias("timestamp"),
        F.sum("readings").alias("kept"),
        F.sum("evicted").alias("evicted"),
        F.min("first").alias("first"),
        F.max("temperature").alias("temperature"),
    )
    return windows.select(*WINDOW, "timestamp", "kept", "evicted", "first.name", "temperature", "first.location")
