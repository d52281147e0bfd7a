"""Jobs that run caller-supplied Python over the readings, with example functions.

The examples are deliberately simple so the results can be checked against
the equivalent built-in operators.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import user_functions as uf
from thermoscope.operators import user_windows as uw
from thermoscope.plans.feed import FIELDS, ORDER, POSITION, lenient, strict
from thermoscope.plans.feed_sql import _FINITE, _HOUR, ARRIVAL, FEVER, STRICT


def to_fahrenheit(batch: pd.DataFrame) -> pd.DataFrame:
    """Example one-to-one function: position, id and the temperature in Fahrenheit."""
    return pd.DataFrame(
        {
            "topic": batch["topic"],
            "partition": batch["partition"],
            "offset": batch["offset"],
            "id": batch["id"],
            "temperature_f": batch["temperature"] * 9.0 / 5.0 + 32.0,
        }
    )


def user_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading through a caller's one-to-one function (here: Celsius to Fahrenheit)."""
    readings = strict(spark, tables).select(*POSITION, "id", "temperature")
    return uf.user_map(
        readings, to_fahrenheit, "topic string, partition int, offset bigint, id string, temperature_f double"
    )


class MetricRows:
    """Example flat-map with task setup/teardown: one row per finite numeric field of a reading."""

    def open(self) -> None:
        self.emitted = 0

    def flat_map(self, row: dict[str, Any]) -> list[dict[str, Any]]:
        out = [{"topic": row["topic"], "partition": row["partition"], "offset": row["offset"], "id": row["id"],
                "metric": "timestamp", "value": float(row["timestamp"])}]
        t = row["temperature"]
        if t is not None and math.isfinite(t):
            out.append({"topic": row["topic"], "partition": row["partition"], "offset": row["offset"], "id": row["id"],
                        "metric": "temperature", "value": float(t)})
        self.emitted += len(out)
        return out

    def close(self) -> None:
        self.emitted = 0


def user_flat_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading expanded by a caller's flat-map (here: one row per finite numeric field)."""
    readings = strict(spark, tables).select(*POSITION, "id", "timestamp", "temperature")
    return uf.user_flat_map(
        readings, MetricRows, "topic string, partition int, offset bigint, id string, metric string, value double"
    )


def latest_max(acc: dict[str, Any], row: dict[str, Any]) -> dict[str, Any]:
    """Example reducer: largest timestamp and temperature (NaN sticks), first name and location."""
    t_acc, t_row = acc["temperature"], row["temperature"]
    if math.isnan(t_acc) or math.isnan(t_row):
        temp = float("nan")
    else:
        temp = max(t_acc, t_row)
    return {
        "timestamp": max(acc["timestamp"], row["timestamp"]),
        "name": acc["name"],
        "temperature": temp,
        "location": acc["location"],
    }


def user_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor's readings folded in arrival order by a caller's reducer (here: latest-max)."""
    readings = lenient(spark, tables).select(*POSITION, "broker_ts", *FIELDS)
    out = uf.user_reduce(
        readings, "id", ORDER, ["timestamp", "name", "temperature", "location"], latest_max,
        "timestamp bigint, name string, temperature double, location string",
        associative=True,
    )
    return out.select(*POSITION, *FIELDS)


def fever_route(batch: pd.DataFrame) -> pd.Series:
    """Example router: below 37 to ``main``, everything else (37, NaN, fevers) to the side output."""
    t = batch["temperature"]
    return pd.Series(np.where(t < 37.0, "main", "temperature_exception"), index=batch.index)


def user_process(spark: SparkSession, tables: str) -> DataFrame:
    """Readings sent by a caller's function to named outputs, each row with its output name."""
    readings = lenient(spark, tables).select(*POSITION, *FIELDS)
    return uf.user_route(readings, fever_route, ["main", "temperature_exception"])


class DegreeHistogram:
    """Example aggregate: finite temperatures by whole degree, rounded down."""

    def create(self) -> Counter:
        return Counter()

    def add(self, partial: Counter, row: dict[str, Any]) -> Counter:
        if math.isfinite(row["temperature"]):
            partial[math.floor(row["temperature"])] += 1
        return partial

    def merge(self, left: Counter, right: Counter) -> Counter:
        left.update(right)
        return left

    def finish(self, partial: Counter) -> dict[str, Any]:
        histogram = [{"degree": float(degree), "readings": n} for degree, n in sorted(partial.items())]
        return {"finite": partial.total(), "histogram": histogram}


def site(row: dict[str, Any]) -> tuple[str | None]:
    """Example key: the location, with accents spelled in one way."""
    location = row["location"]
    return (location and unicodedata.normalize("NFC", location),)


def user_window_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Each site's and hour's readings through a caller's key and aggregate (here: a histogram of temperatures)."""
    readings = strict(spark, tables).select("location", "timestamp", "temperature")
    schema = "finite bigint, histogram array<struct<degree: double, readings: bigint>>"
    hours = uw.aggregate_windows(readings, site, "location string", DegreeHistogram(), schema)
    return hours.withColumnRenamed("window_start", "hour").drop("window_end")


def fever_runs(window: uw.Window, rows: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    """Example window function: unbroken series of two or more readings above 37, each with its first position."""
    run: dict[str, Any] | None = None
    for row in rows:
        if not row["temperature"] > 37.0:
            if run and run["readings"] > 1:
                yield run
            run = None
        elif run:
            run["readings"] += 1
            run["peak_temperature"] = max(run["peak_temperature"], row["temperature"])
        else:
            run = {"partition": row["partition"], "offset": row["offset"], "readings": 1, "peak_temperature": row["temperature"]}
    if run and run["readings"] > 1:
        yield run


def user_window_process(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor's hours, reading by reading in arrival order, through a caller's function (here: runs of fevers)."""
    readings = strict(spark, tables).select("id", "timestamp", "temperature", *ORDER)
    schema = "partition int, offset bigint, readings bigint, peak_temperature double"
    return uw.process_windows(readings, ["id"], ORDER, fever_runs, schema)


HOURLY_HISTOGRAM_SQL = f"""
WITH {STRICT},
degrees AS (
  SELECT nfc_normalize(location) AS location, {_HOUR} AS h, floor({_FINITE}) + 0.0 AS degree, count({_FINITE}) AS readings
  FROM readings GROUP BY ALL
)
SELECT location, make_timestamp(h * 1000) AS hour, sum(readings)::BIGINT AS finite,
       coalesce(list({{'degree': degree, 'readings': readings}} ORDER BY degree) FILTER (WHERE readings > 0), []) AS histogram
FROM degrees GROUP BY location, h
"""

FEVER_RUNS_SQL = f"""
WITH {STRICT},
numbered AS (
  SELECT *, {_HOUR} AS h, row_number() OVER (PARTITION BY id, {_HOUR} ORDER BY {ARRIVAL})
                        - row_number() OVER (PARTITION BY id, {_HOUR}, {FEVER} ORDER BY {ARRIVAL}) AS run
  FROM readings
)
SELECT id, make_timestamp(h * 1000) AS window_start, make_timestamp((h + 3600000) * 1000) AS window_end,
       first("partition" ORDER BY {ARRIVAL}) AS "partition", first("offset" ORDER BY {ARRIVAL}) AS "offset",
       count(*) AS readings, max(temperature) AS peak_temperature
FROM numbered WHERE {FEVER} GROUP BY id, h, run HAVING count(*) > 1
"""
