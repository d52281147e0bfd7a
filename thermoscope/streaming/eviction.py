"""Peaks over the newest stretch of each event-time window, kept up to date by a stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermoscope.operators import eviction
from thermoscope.sources.feed import ARRIVAL_ORDER, parse_readings
from thermoscope.streaming.event_time import new_messages
from thermoscope.streaming.ledger import Attempt, Ledger


def keep_recent(messages: DataFrame, folder: str, size_ms: int = eviction.HOUR_MS, keep_ms: int = eviction.KEEP_MS) -> StreamingQuery:
    """Reduces each micro-batch of a topic to what may stay in its windows, without reading earlier batches.

    Windows stay open for readings of any age. Messages of one partition must come in order of their offsets.
    """

    def step(batch: DataFrame, before: Attempt | None, now: Attempt) -> None:
        fresh, _ = new_messages(batch, before, now)
        readings = parse_readings(fresh, topic=None, dedup=False)
        now.write("moments", eviction.evict(eviction.moments(readings, ARRIVAL_ORDER, size_ms), keep_ms))

    return Ledger(messages.sparkSession, folder).start(messages, step)


def recent_peaks(spark: SparkSession, folder: str, keep_ms: int = eviction.KEEP_MS) -> DataFrame:
    """The windows of :func:`keep_recent` so far; ``keep_ms`` must not be longer than there."""
    parts = [attempt.read("moments") for attempt in Ledger(spark, folder).attempts()]
    return eviction.recent_peaks(reduce(DataFrame.unionByName, parts), keep_ms)
