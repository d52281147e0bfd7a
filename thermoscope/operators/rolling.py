"""Keyed rolling aggregates: one output row per input row, in arrival order.

These are the keyed ``reduce``/``maxBy``/``minBy`` operators of a stream,
evaluated over a table whose arrival order is carried in columns.  All of them
run on :func:`thermoscope.operators.running.running`, so hot keys are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.numbers import temperature_order
from thermoscope.operators.running import Best, Count, First, Max, Min, running


def rolling_best(
    readings: DataFrame,
    key: str,
    order: list[str],
    payload: list[str],
    highest: bool = True,
    splits: int | None = None,
) -> DataFrame:
    """After each row, the whole row of its key with the highest (or lowest) temperature so far.

    Ties go to the earliest row; NaN ranks above every number and equals NaN;
    -0.0 ranks below 0.0.  Adds a struct column ``best`` holding ``payload``.
    """
    agg = Best(F.struct(*[F.col(c) for c in payload]), temperature_order("temperature"), highest=highest)
    out = running(readings, [key], order, {"best": agg}, splits=splits)
    return out.withColumn("best", F.col("best")["v"])


def rolling_latest_min(readings: DataFrame, key: str, order: list[str], splits: int | None = None) -> DataFrame:
    """After each row: the key's largest timestamp and smallest temperature so far.

    Once a NaN temperature is seen the temperature stays NaN.
    """
    aggs = {
        "_ts": Max("timestamp"),
        "_min": Min("temperature"),
        "_nan": Max(F.isnan("temperature")),
    }
    out = running(readings, [key], order, aggs, splits=splits)
    return out.withColumn("timestamp", F.col("_ts")).withColumn(
        "temperature", F.when(F.col("_nan"), F.lit(float("nan"))).otherwise(F.col("_min"))
    ).drop("_ts", "_min", "_nan")


def rolling_latest_max(readings: DataFrame, key: str, order: list[str], splits: int | None = None) -> DataFrame:
    """After each row: largest timestamp, first name and location, largest temperature (NaN sticks)."""
    aggs = {
        "_ts": Max("timestamp"),
        "_first": First(F.struct("name", "location")),
        "_max": Max("temperature"),
    }
    out = running(readings, [key], order, aggs, splits=splits)
    return out.select(
        *[c for c in readings.columns if c not in ("timestamp", "name", "temperature", "location")],
        F.col("_ts").alias("timestamp"),
        F.col("_first")["name"].alias("name"),
        F.col("_max").alias("temperature"),
        F.col("_first")["location"].alias("location"),
    )


def running_count(df: DataFrame, keys: list[str], order: list[str], name: str = "count", splits: int | None = None) -> DataFrame:
    """The 1-based number of each row among its key's rows in order."""
    return running(df, keys, order, {name: Count()}, splits=splits)
