"""Feed-quality and dashboard aggregates, and the current-state upsert logic."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from thermoscope.operators.windows import has_timestamp
from pyspark.sql.types import StringType

from thermoscope.operators.routing import above


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (null stays null; ASCII text is already NFC)."""
    return values.map(lambda v: v if v is None or v.isascii() else unicodedata.normalize("NFC", v))


def normalize_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its NFC form, in Arrow batches.

    Apply it after rows have been reduced (as :func:`location_hourly_stats`
    does), so Python sees partials rather than raw rows, in one pass and with
    no join back.
    """
    return df.withColumn(column, nfc(F.col(column)))


def location_hourly_stats(readings: DataFrame, limit: float = 37.0) -> DataFrame:
    """Per NFC site and UTC event hour: readings, distinct ids, fevers, largest non-NaN temperature.

    Rows are first reduced to (raw location, hour, id) partials, so only those
    partials are normalized and re-aggregated.
    """
    readings = readings.where(has_timestamp(F.col("timestamp")))
    hour_ms = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600 * 1000))
    partial = readings.groupBy("location", hour_ms.alias("_h"), "id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(above("temperature", limit), 1)).alias("_f"),
        F.max(F.when(~F.isnan("temperature"), F.col("temperature"))).alias("_t"),
    )
    normalized = normalize_column(partial, "location")
    out = normalized.groupBy("location", "_h").agg(
        F.sum("_n").alias("readings"),
        F.count_distinct("id").alias("sensors"),
        F.sum("_f").alias("fevers"),
        F.max("_t").alias("max_temperature"),
    )
    return out.select("location", F.timestamp_millis("_h").alias("hour"), "readings", "sensors", "fevers", "max_temperature")


def arrival_delay_profile(readings: DataFrame, late_ms: int = 60000) -> DataFrame:
    """Per UTC hour of arrival: readings, later than ``late_ms``, ahead of the broker clock, max delay."""
    arrived = F.unix_millis("broker_ts")
    staged = readings.select(F.date_trunc("hour", "broker_ts").alias("hour"), arrived.alias("arrived"), "timestamp")
    return staged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("timestamp") < F.col("arrived") - late_ms).alias("late_1m"),
        F.count_if(F.col("timestamp") > F.col("arrived")).alias("ahead"),
        F.max(F.try_subtract("arrived", "timestamp")).alias("max_delay_ms"),
    )


def distinct_per_hour_approx(readings: DataFrame, column: str = "id", lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``column`` values per UTC hour of arrival from mergeable HLL sketches.

    ``lg_k=14`` gives about 0.8% standard error; small counts are held in the
    sketch's exact list mode.  Sketches could be stored and unioned for roll-ups.
    """
    return readings.groupBy(F.date_trunc("hour", "broker_ts").alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).alias("sensors")
    )


def latest_per_key(readings: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """The whole last row of each key in ``order`` (partial aggregation, no sort of the key's rows)."""
    last = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(f) for f in fields]))
    return readings.groupBy(key).agg(last.alias("_last")).select(key, *[F.col("_last")[f].alias(f) for f in fields])


def reject_report(rejected: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason."""
    return rejected.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def upsert_plan(current: DataFrame, readings: DataFrame, order: list[str]) -> DataFrame:
    """Per id with readings: first reading's timestamp/name/location, last temperature, count, prior row.

    One shuffle collapses each id's readings with partial aggregation, then the
    collapsed rows (one per id) are joined to the current table.
    """
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    collapsed = readings.groupBy("id").agg(
        F.min(F.struct(ordered.alias("o"), "timestamp", "name", "location")).alias("_first"),
        F.max(F.struct(ordered.alias("o"), "temperature")).alias("_last"),
        F.count(F.lit(1)).alias("readings"),
    )
    prior = current.select(
        F.col("id").alias("_cid"),
        F.col("timestamp").alias("_cts"),
        F.col("name").alias("_cname"),
        F.col("temperature").alias("old_temperature"),
        F.col("location").alias("_cloc"),
        F.lit(True).alias("_present"),
    )
    return collapsed.join(prior, collapsed["id"] == prior["_cid"], "left")


def collapsed_readings(readings: DataFrame, order: list[str]) -> DataFrame:
    """The row that an upsert of each id's readings needs: its first reading with its last temperature."""
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    first = F.min(F.struct(ordered.alias("o"), "timestamp", "name", "location"))
    last = F.max(F.struct(ordered.alias("o"), "temperature"))
    rows = readings.groupBy("id").agg(first.alias("_first"), last.alias("_last"))
    return rows.select("id", "_first.timestamp", "_first.name", "_last.temperature", "_first.location")


def upsert_result(current: DataFrame, plan: DataFrame) -> DataFrame:
    """The whole table after the upsert: only temperature changes for present ids; new ids inserted."""
    present = F.coalesce(F.col("_present"), F.lit(False))
    changed = plan.select(
        "id",
        F.when(present, F.col("_cts")).otherwise(F.col("_first")["timestamp"]).alias("timestamp"),
        F.when(present, F.col("_cname")).otherwise(F.col("_first")["name"]).alias("name"),
        F.col("_last")["temperature"].alias("temperature"),
        F.when(present, F.col("_cloc")).otherwise(F.col("_first")["location"]).alias("location"),
    )
    untouched = current.join(plan.select("id"), "id", "left_anti").select("id", "timestamp", "name", "temperature", "location")
    return untouched.unionByName(changed)


def upsert_changes(plan: DataFrame) -> DataFrame:
    """Change log of the upsert: insert or update, temperature before and after, readings applied."""
    present = F.coalesce(F.col("_present"), F.lit(False))
    return plan.select(
        "id",
        F.when(present, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(present, F.col("old_temperature")).alias("old_temperature"),
        F.col("_last")["temperature"].alias("new_temperature"),
        "readings",
    )


def keyed_last_value(readings: DataFrame, key: str, order: list[str], value: Column, field_name: str = "value") -> DataFrame:
    """Last ``value`` per key in ``order`` (last write wins)."""
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], value.alias("v"))
    return readings.groupBy(key).agg(F.max(ordered)["v"].alias(field_name))
