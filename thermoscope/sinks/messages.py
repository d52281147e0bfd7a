"""Topic, key-value and search targets.

Each target has a DataFrame step that shapes the payload (pure Spark, tested)
and a thin transport.  Topic records use Spark's Kafka sink when the connector
is on the classpath; key-value and search writes go through a caller-supplied
client factory, opened once per partition and fed in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_records(df: DataFrame, value: Column, key: Column | None = None, topic: str | None = None) -> DataFrame:
    """Rows shaped for a topic sink: ``key`` (nullable), ``value`` and optionally ``topic``."""
    cols = [
        (key if key is not None else F.lit(None).cast("string")).alias("key"),
        value.alias("value"),
    ]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)


def publish(records: DataFrame, servers: str, topic: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write shaped records to Kafka (batch); needs the Spark Kafka connector."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_files(records: DataFrame, path: str) -> None:
    """Append shaped records as JSON files with the topic sink's schema (for replay and tests)."""
    records.write.mode("append").json(path)


class Client(Protocol):
    def send(self, items: list[dict[str, Any]]) -> None: ...

    def close(self) -> None: ...


def deliver(df: DataFrame, factory: Callable[[], Client], batch_size: int = 500) -> None:
    """Send every row to a client opened once per partition, ``batch_size`` rows per call."""

    def run(rows: Iterable[Any]) -> None:
        client = factory()
        try:
            batch: list[dict[str, Any]] = []
            for row in rows:
                batch.append(row.asDict())
                if len(batch) >= batch_size:
                    client.send(batch)
                    batch = []
            if batch:
                client.send(batch)
        finally:
            client.close()

    df.foreachPartition(run)


def hash_fields(df: DataFrame, hash_name: str, field: Column, value: Column) -> DataFrame:
    """Rows shaped for a hash set: (hash, field, value); one row per field."""
    return df.select(F.lit(hash_name).alias("hash"), field.alias("field"), value.alias("value"))


def search_documents(df: DataFrame, fields: list[str]) -> DataFrame:
    """One JSON document per row with every field as a string (no document id)."""
    return df.select(F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in fields])).alias("document"))
