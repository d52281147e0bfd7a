"""Event-time session windows per key, split so that no key is sessionized in one task.

A session is a maximal run of a key's rows, sorted by time, in which each row
is at most ``gap`` after the previous one.  Rows get deterministic range
buckets of (key, time) (see :mod:`thermoscope.operators.buckets`); sessions are found inside each bucket with ``lag``
and a running sum and reduced to partial summaries.  For most keys these are the sessions.  Those of the few
keys that lie in several buckets are stitched across bucket boundaries with a small per-(key, bucket) table: the
first session of a bucket continues the previous bucket's last one when the boundary gap is within ``gap``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.operators.buckets import with_buckets
from thermoscope.session import splits as default_splits


def sessions(
    readings: DataFrame,
    key: str = "id",
    time_col: str = "timestamp",
    gap: int = 60000,
    splits: int | None = None,
) -> DataFrame:
    """One row per session: session_start, session_end (last + gap), readings, temperature (max, NaN wins)."""
    n = default_splits(readings.sparkSession, splits)
    t = F.col(time_col)
    _, gathered = with_buckets(readings.select(key, time_col, "temperature"), [key], [time_col], n, "_b", "_divided")
    columns = [key, "session_start", "session_end", "readings", "temperature"]

    def inside(rows: DataFrame) -> DataFrame:
        """The sessions inside each bucket, numbered from 1 in ``_j``."""
        bucket = Window.partitionBy(key, "_b").orderBy(t)
        starts = rows.withColumn("_new", F.when(F.try_subtract(t, F.lag(t).over(bucket)) <= F.lit(gap), 0).otherwise(1))
        numbered = starts.withColumn("_j", F.sum("_new").over(bucket.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(key, "_b", "_j").agg(
            F.min(t).alias("_lo"),
            F.max(t).alias("_hi"),
            F.count(F.lit(1)).alias("_n"),
            F.max("temperature").alias("_t"),
        )

    end = F.try_add("_hi", F.lit(gap))
    whole = inside(gathered.where("NOT _divided")).select(key, "_lo", end, "_n", "_t").toDF(*columns)
    if n == 1:
        return whole
    parts = inside(gathered.where("_divided"))
    buckets = parts.groupBy(key, "_b").agg(
        F.min("_lo").alias("_first"), F.max("_hi").alias("_last"), F.max("_j").alias("_m")
    )
    along = Window.partitionBy(key).orderBy("_b")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    upto = along.rowsBetween(Window.unboundedPreceding, 0)
    prev_last = F.lag("_last").over(along)
    merged = buckets.withColumn(
        "_merge", F.when(F.try_subtract(F.col("_first"), prev_last) <= F.lit(gap), 1).otherwise(0)
    )
    offsets = merged.select(
        F.col(key).alias("_key"),
        F.col("_b").alias("_kb"),
        (F.coalesce(F.sum("_m").over(before), F.lit(0)) - F.sum("_merge").over(upto)).alias("_off"),
    )
    same_bucket = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_b") == F.col("_kb"))
    glued = parts.join(F.broadcast(offsets), same_bucket).withColumn("_s", F.col("_off") + F.col("_j"))
    out = glued.groupBy(key, "_s").agg(
        F.min("_lo").alias("session_start"),
        F.try_add(F.max("_hi"), F.lit(gap)).alias("session_end"),
        F.sum("_n").alias("readings"),
        F.max("_t").alias("temperature"),
    )
    return whole.unionByName(out.select(*columns))
