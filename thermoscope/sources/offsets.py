"""Consumer-group positions: resuming from committed offsets and measuring lag.

Committed offsets are one small row per (group, topic, partition); they are
joined to stored messages. Only a live topic's start is collected, as its source takes it as text.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.sources.feed import dedup_messages


def resume_from_committed(
    messages: DataFrame, offsets: DataFrame, group: str, topic: str
) -> DataFrame:
    """Messages a restarted group would read: offset >= committed offset per partition.

    A partition without a commit starts at the latest position, so it yields
    nothing.  Redelivered copies count once; values are returned unchanged.
    """
    return dedup_messages(from_commits(messages, offsets, group, topic))


def from_commits(messages: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Messages at or after the group's commits, redelivered copies included.

    ``messages`` may be a stream of a topic that is stored as files; it keeps no state.
    """
    commits = offsets.where((F.col("group_id") == group) & (F.col("topic") == topic)).select(
        "topic", "partition", "committed_offset"
    )
    resumed = messages.where(F.col("topic") == topic).join(commits, ["topic", "partition"], "inner")
    return resumed.where(F.col("offset") >= F.col("committed_offset")).select(messages.columns)


def starting_offsets(offsets: DataFrame, group: str, topic: str, partitions: int) -> str:
    """Where a group starts in each partition of ``topic``, as the topic source's ``startingOffsets``.

    That is the highest commit, or the latest position (-1) without one. The source wants
    every partition named, hence the number of ``partitions``.
    """
    commits = latest_commits(offsets.where((F.col("group_id") == group) & (F.col("topic") == topic))).collect()  # a row for each partition
    found = {r["partition"]: r["committed_offset"] for r in commits}
    return json.dumps({topic: {str(p): found.get(p, -1) for p in range(partitions)}})


def topic_stream(
    spark: SparkSession, servers: str, offsets: DataFrame, group: str, topic: str, partitions: int, options: dict[str, str] | None = None
) -> DataFrame:
    """A stream of a Kafka topic from the group's commits on; needs the Spark Kafka connector.

    The commits count when the stream first starts; later its own checkpoint does. The
    columns are those of a stored topic, so that all jobs on messages take the stream.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", starting_offsets(offsets, group, topic, partitions)).options(**(options or {}))
    return topic_messages(reader.load())


def topic_messages(records: DataFrame) -> DataFrame:
    """Records of the topic source as messages: broker time, key and value as text."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
    )


def unread_messages(messages: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """What a group that has commits for ``topic`` reads next, partitions added since its last run included.

    A group without any commit starts at the latest position and reads nothing.
    """
    commits = offsets.where((F.col("group_id") == group) & (F.col("topic") == topic)).select("topic", "partition", "committed_offset")
    unread = messages.where(F.col("topic") == topic).join(commits, ["topic", "partition"], "left")
    unread = unread.where(F.coalesce(F.col("offset") >= F.col("committed_offset"), F.lit(True))).drop("committed_offset")
    return dedup_messages(unread.join(commits.select("topic").distinct(), "topic", "left_semi"))


def next_commits(messages: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """The group's commits after a run over ``messages``: the end of each partition of ``topic``.

    A partition without a commit gets its first one, so that the next run reads what
    arrives from now on.  No commit ever moves back.
    """
    own = offsets.where((F.col("group_id") == group) & (F.col("topic") == topic))
    ends = messages.where(F.col("topic") == topic).select("topic", "partition", (F.col("offset") + 1).alias("end"))
    both = ends.unionByName(own.select("topic", "partition", F.col("committed_offset").alias("end")))
    return both.groupBy("topic", "partition").agg(F.max("end").alias("committed_offset")).withColumn("group_id", F.lit(group))


def latest_commits(*stores: DataFrame) -> DataFrame:
    """One row per group, topic and partition: its highest committed offset in any of the stores."""
    names = ["group_id", "topic", "partition", "committed_offset"]
    every = reduce(DataFrame.unionByName, [s.select(*names) for s in stores])
    return every.groupBy(*names[:3]).agg(F.max("committed_offset").alias("committed_offset"))


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): log end offset and unread message count.

    The end offset is one past the largest offset seen; lag counts distinct
    messages at or above the committed offset (gaps are not counted).  The
    messages are streamed against the small commits table and counted map-side,
    so only one row per (group, partition) leaves each task; the results are
    then attached to the commits, keeping partitions that have no messages.
    """
    commits = offsets.select("group_id", "topic", "partition", "committed_offset")
    distinct = dedup_messages(messages.select("topic", "partition", "offset"))
    unread = (
        distinct.join(commits, ["topic", "partition"])
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return (
        commits.join(unread, ["group_id", "topic", "partition"], "left")
        .join(ends, ["topic", "partition"], "left")
        .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag"))
    )
