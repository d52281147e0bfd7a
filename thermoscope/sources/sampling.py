"""Uniform sampling with replacement, to feed replays of landed lines.

Every input row gets a dense index in a fixed order (range-bucketed running
count, so no single task numbers the whole table); each draw hashes its number
with the seed to an index; draws and rows meet in an equi-join.  Only the row
count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.operators.running import Count, running


def sample_with_replacement(rows: DataFrame, n: int, seed: int, order: list[str], splits: int | None = None) -> DataFrame:
    """Exactly ``n`` rows ``draw = 1..n``, each an independent uniform pick of an input row."""
    spark = rows.sparkSession
    total = rows.count()
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    if total == 0:
        return draws.limit(0).crossJoin(rows.limit(0))
    indexed = running(rows, [], order, {"_idx": Count()}, splits=splits).withColumn("_idx", F.col("_idx") - 1)
    picks = draws.withColumn("_idx", F.pmod(F.xxhash64(F.lit(seed), F.col("draw")), F.lit(total)))
    return picks.join(indexed, "_idx").drop("_idx")
