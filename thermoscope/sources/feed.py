"""Message-topic input: de-duplication, parsing of reading lines, rejects.

A topic message is identified by (topic, partition, offset); redelivered
copies are identical.  Reading lines are ``id,timestamp,name,temperature,location``.
Parsing is a chain of column projections (no Python), and de-duplication
shuffles only accepted, projected rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.numbers import parse_double, parse_long
from thermoscope.functions.text import has_content, split_keep_inner, trim_control
from thermoscope.session import splits

MESSAGE_KEY = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["broker_ts", "partition", "offset"]
READING_FIELDS = ["id", "timestamp", "name", "temperature", "location"]
DEFAULT_TOPIC = "thermo-readings"

# Messages that one task compares and parses at a time, at most, in large tables.
MESSAGES_PER_TASK = 750_000


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The consumed messages (topic, partition, offset, broker_ts, msg_key, value)."""
    return spark.read.parquet(path)


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical, so any one is kept."""
    return messages.dropDuplicates(MESSAGE_KEY)


def gather_copies(messages: DataFrame, total: int | None = None) -> DataFrame:
    """The same messages with all copies of one in the same task.

    With the number of messages in ``total``, larger tables get more tasks, so that none must remember more messages.
    """
    tasks = -(-(total or 0) // MESSAGES_PER_TASK)
    if tasks <= splits(messages.sparkSession):
        return messages.repartition(*MESSAGE_KEY)
    return messages.repartition(tasks, *MESSAGE_KEY)


def _fields(value: Column) -> Column:
    return split_keep_inner(value, ",")


def stage_fields(
    df: DataFrame,
    keep: list[str],
    layout: dict[str, int | None],
    trim: bool | dict[str, bool] = True,
    number: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Typed fields of ``value`` plus ``_n`` (field count), computed in stages.

    The split, each trimmed field and each number are separate projections, so
    every expensive expression runs once per row (Catalyst does not merge a
    projection whose costly output is used twice).  ``layout`` maps output
    field to its 0-based position (None gives null); ``number`` maps
    ``timestamp``/``temperature`` to their parsers.
    """
    number = number or {"timestamp": parse_long, "temperature": parse_double}
    trims = trim if isinstance(trim, dict) else {f: trim for f in layout}
    split = df.select(*keep, _fields(F.col("value")).alias("_parts"))
    fields = split.select(
        *keep,
        F.size("_parts").alias("_n"),
        *[
            (
                (trim_control(F.get(F.col("_parts"), i)) if trims.get(name, True) else F.get(F.col("_parts"), i))
                if i is not None
                else F.lit(None).cast("string")
            ).alias(f"_f_{name}")
            for name, i in layout.items()
        ],
    )
    typed = fields.select(
        *keep,
        "_n",
        *[
            (number[name](F.col(f"_f_{name}")) if name in number else F.col(f"_f_{name}")).alias(name)
            for name in layout
        ],
    )
    return typed


def accept(typed: DataFrame, keep: list[str], fields: list[str], count_ok: Callable[[Column], Column]) -> DataFrame:
    """Rows of :func:`stage_fields` with an accepted field count and both numbers.

    Accepted rows leave through ``inline(filter(array(row), ok))`` rather than a
    Filter, which Catalyst would push below the staged projections and so
    repeat the parse.
    """
    ok = count_ok(F.col("_n")) & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()
    row = F.struct(*[F.col(c) for c in keep], *[F.col(f) for f in fields], F.coalesce(ok, F.lit(False)).alias("_ok"))
    return typed.select(F.inline(F.filter(F.array(row), lambda r: r["_ok"]))).drop("_ok")


def staged_parse(
    df: DataFrame,
    keep: list[str],
    count_ok: Callable[[Column], Column],
    layout: dict[str, int | None],
    trim: bool | dict[str, bool] = True,
    number: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Parse ``value`` into typed fields, keeping only accepted rows."""
    typed = stage_fields(df, keep, layout, trim, number)
    return accept(typed, keep, list(layout), count_ok)


FEED_LAYOUT = {"id": 0, "timestamp": 1, "name": 2, "temperature": 3, "location": 4}


def with_reject_reason(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the raw ``value`` and the first failing strict-parse rule (null if accepted)."""
    typed = stage_fields(messages, [*keep, "value"], FEED_LAYOUT)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~has_content("value"), F.lit("blank"))
        .when(F.col("_n") != 5, F.lit("field_count"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("temperature").isNull(), F.lit("bad_temperature"))
    )
    return typed.select(*keep, "value", reason.alias("reason"))


def parse_readings(
    messages: DataFrame,
    topic: str | None = DEFAULT_TOPIC,
    mode: str = "strict",
    dedup: bool = True,
) -> DataFrame:
    """Typed readings from topic messages.

    ``mode="strict"`` accepts exactly five well-formed fields; ``"lenient"`` drops
    blank messages first and ignores fields after the fifth.  ``topic=None`` keeps
    every topic.  Rejected messages appear nowhere (see :func:`rejected_messages`).
    """
    if mode not in ("strict", "lenient"):
        raise ValueError(f"unknown parse mode {mode!r}")
    df = messages
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if mode == "lenient":
        df = df.where(has_content("value"))
    exact = mode == "strict"
    df = df.where(F.col("value").isNotNull())
    if dedup:
        # Copies of a message are identical, so deduplicating before parsing gives
        # the same rows; the parse then runs after the shuffle, spread over the
        # shuffle partitions instead of however few input splits the files give.
        # Whole-row distinct keeps no string in an aggregation buffer, so it is
        # hash-based.  It comes after the shuffle only, as a task that reads a large
        # file would have to remember all its messages.
        df = df.select("topic", "partition", "offset", "broker_ts", "value")
        df = gather_copies(df, None if messages.isStreaming else messages.count()).distinct()
    return staged_parse(
        df,
        ["topic", "partition", "offset", "broker_ts"],
        (lambda n: n == 5) if exact else (lambda n: n >= 5),
        FEED_LAYOUT,
    )


def rejected_messages(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Quarantine rows for the strict parse: position, raw value and reason."""
    df = messages if topic is None else messages.where(F.col("topic") == topic)
    keep = ["topic", "partition", "offset", "broker_ts"]
    reasons = with_reject_reason(df, keep)
    rejected = reasons.select(
        F.inline(F.filter(F.array(F.struct(*keep, "value", "reason")), lambda r: r["reason"].isNotNull()))
    )
    return dedup_messages(rejected)


def arrival_order_cols() -> list[Column]:
    return [F.col(c) for c in ARRIVAL_ORDER]
