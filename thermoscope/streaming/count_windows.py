"""Count windows and early results of hourly windows on a stream, the same for any cut into micro-batches.

A sensor's readings are numbered across batches. Windows of the last n readings are put together from panes,
runs of readings that no window divides; a sensor keeps only the panes that its next windows need.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope.operators.running import Count, Max, running
from thermoscope.sources.feed import ARRIVAL_ORDER, parse_readings
from thermoscope.streaming.event_time import new_messages
from thermoscope.streaming.ledger import Attempt, Ledger

SENSOR = ["topic", "id"]
HOUR = ["topic", "id", "window_number"]
TOTALS = ["readings", "timestamp", "temperature"]


@dataclass(frozen=True)
class Counts:
    """How many readings make a result: of the last ``last`` every ``slide``, of each ``group``, of all every
    ``total``, and of an unfinished event-time window every ``early``."""

    group: int = 10
    last: int = 10
    slide: int = 5
    total: int = 50
    early: int = 10
    size_ms: int = 3600 * 1000


def _so_far(rows: DataFrame, keys: list[str], name: str, before: DataFrame | None, splits: int | None) -> DataFrame:
    """Adds ``name``: the totals of the key's readings up to each one, with those of earlier batches."""
    aggs = {"_n": Count(), "_latest": Max("timestamp"), "_highest": Max("temperature")}
    counted = running(rows, keys, ARRIVAL_ORDER, aggs, splits=splits)
    now = [F.col(c) for c in aggs]
    if before is not None:
        counted = counted.join(before.select(*keys, F.struct(*TOTALS).alias("_old")), keys, "left")
        old = F.col("_old")
        now = [F.col("_n") + F.coalesce(old["readings"], F.lit(0)), F.greatest("_latest", old["timestamp"]), F.greatest("_highest", old["temperature"])]
    return counted.select(*rows.columns, F.struct(*(c.alias(t) for c, t in zip(now, TOTALS))).alias(name))


def _latest_totals(rows: DataFrame, keys: list[str], name: str, before: DataFrame | None) -> DataFrame:
    """The last totals of each key and the position of its last reading."""
    own = rows.select(*keys, f"{name}.*", "partition", "offset")
    both = own if before is None else own.unionByName(before)
    last = F.max_by(F.struct(*TOTALS, "partition", "offset"), "readings")
    return both.groupBy(*keys).agg(last.alias("last")).select(*keys, "last.*")


def _result(rows: DataFrame, kind: str, totals: list[Column]) -> DataFrame:
    position = ["topic", F.col("partition").cast("long").alias("partition"), "offset"]
    return rows.select(F.lit(kind).alias("kind"), *position, "id", *(c.alias(t) for c, t in zip(totals, TOTALS)))


def _panes(rows: DataFrame, width: int, before: DataFrame | None) -> DataFrame:
    """Totals of each run of ``width`` readings of a sensor, and its last reading, marked if it is of this batch."""
    number = F.col("sensor.readings")
    last = F.struct(number.alias("number"), "partition", "offset", F.lit(True).alias("new"))
    own = rows.select(*SENSOR, F.floor((number - 1) / width).alias("pane"), F.lit(1).cast("long").alias("readings"), "timestamp", "temperature", last.alias("last"))
    both = own if before is None else own.unionByName(before.withColumn("last", F.col("last").withField("new", F.lit(False))))
    return _merged(both, [*SENSOR, "pane"])


def _merged(parts: DataFrame, keys: list[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.sum("readings").alias("readings"), F.max("timestamp").alias("timestamp"), F.max("temperature").alias("temperature"), F.max("last").alias("last")
    )


def _count_windows(panes: DataFrame, kind: str, width: int, last: int, slide: int, whole: bool) -> DataFrame:
    """The windows over the ``last`` readings that end with a reading of this batch, ``slide`` apart; if ``whole`` only full ones."""
    top = (F.col("pane") + 1) * width
    first_end = F.ceil(top / slide) * slide
    ends = F.filter(F.transform(F.sequence(F.lit(0), F.lit(last // slide)), lambda i: first_end + i * slide), lambda end: end < top + last)
    windows = _merged(panes.withColumn("end", F.explode(ends)), [*SENSOR, "end"])
    windows = windows.where((F.col("last.number") == F.col("end")) & F.col("last.new"))
    if whole:
        windows = windows.where(F.col("readings") == last)
    return _result(windows.select("*", "last.partition", "last.offset"), kind, [F.col(t) for t in TOTALS])


def _needed(panes: DataFrame, sensors: DataFrame, width: int, shapes: list[tuple[int, int]]) -> DataFrame:
    """The panes that reach into a window, of any (last, slide), that ends after the sensor's last reading."""
    starts = [(F.floor(F.col("_seen") / slide) + 1) * slide - last for last, slide in shapes]
    seen = sensors.select(*SENSOR, F.col("readings").alias("_seen"))
    needed = reduce(Column.__or__, [(F.col("pane") + 1) * width > start for start in starts])
    return panes.join(seen, SENSOR).where(needed).drop("_seen")


def step(readings: DataFrame, before: Attempt | None, now: Attempt, counts: Counts, splits: int | None = None) -> None:
    """Writes the results that readings bring about after those of earlier batches, and what later ones need."""
    shapes = [(counts.group, counts.group), (counts.last, counts.slide)]
    width = gcd(counts.group, counts.last, counts.slide)
    sensors = hours = panes = None
    if before:
        totals = before.read("totals")
        sensors, hours = totals.where("window_number IS NULL").drop("window_number"), totals.where("window_number IS NOT NULL")
        panes = _needed(before.read("panes"), sensors, width, shapes)
    # number of the event-time window, rounded down; unlike its start it never leaves the range of BIGINT
    window = F.expr(f"timestamp div {counts.size_ms} - IF(timestamp < 0 AND timestamp % {counts.size_ms} != 0, 1, 0)")
    rows = _so_far(readings.withColumn("window_number", window), SENSOR, "sensor", sensors, splits)
    rows = now.write("rows", _so_far(rows, HOUR, "hour", hours, splits))
    latest = _latest_totals(rows, HOUR, "hour", hours)
    now.write("totals", latest.unionByName(_latest_totals(rows, SENSOR, "sensor", sensors), allowMissingColumns=True))
    panes = now.write("panes", _panes(rows, width, panes))
    results = [
        _result(rows.where(F.col(name)["readings"] % every == 0), kind, [F.col(name)[t] for t in TOTALS])
        for kind, name, every in (("global", "sensor", counts.total), ("early", "hour", counts.early))
    ]
    for kind, (last, slide) in zip(("tumbling", "sliding"), shapes):
        results.append(_count_windows(panes, kind, width, last, slide, whole=kind == "tumbling"))
    now.write("results", reduce(DataFrame.unionByName, results))


def count_windows(messages: DataFrame, folder: str, counts: Counts = Counts()) -> StreamingQuery:
    """Emits the count windows of a stream of messages, and hourly peaks before their windows are complete.

    Read them with :func:`emitted`. Messages that come again are dropped, also in later batches. Messages
    of one partition must come in order of their offsets.
    """

    def on_batch(batch: DataFrame, before: Attempt | None, now: Attempt) -> None:
        fresh, parts = new_messages(batch, before, now)
        step(parse_readings(fresh, topic=None, dedup=False), before, now, counts, parts)

    return Ledger(messages.sparkSession, folder).start(messages, on_batch)


def results(attempts: list[Attempt]) -> DataFrame:
    """What these batches have emitted, and the final result of each event-time window after the last of them."""
    final = _result(attempts[-1].read("totals").where("window_number IS NOT NULL"), "final", [F.col(t) for t in TOTALS])
    return reduce(DataFrame.unionByName, [a.read("results") for a in attempts], final)


def emitted(spark: SparkSession, folder: str) -> DataFrame:
    """All results of :func:`count_windows`, once its input has ended."""
    return results(Ledger(spark, folder).attempts())
