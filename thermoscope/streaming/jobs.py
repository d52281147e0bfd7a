"""Structured Streaming forms of the jobs.

Every query takes a ``checkpoint`` location: the source offsets (files seen,
topic offsets), operator state and sink commits live there, so a stopped run
resumes where it left off.  Bounded inputs use ``trigger(availableNow=True)``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermoscope.operators import text
from thermoscope.sources.files import lines_of_files


def landed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (path, line_no, value) from text files appearing under ``folder``.

    Files are read whole so line numbers are exact; the file source records
    every processed file in the checkpoint, so a restart never rereads one.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(F.col("_metadata.file_path").alias("_file"), F.col("value").alias("_text"))
    return lines_of_files(files, folder.rstrip("/") + "/")


def to_parquet(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table (exactly once through the file sink's commit log)."""
    writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def fanout(stream: DataFrame, targets: list[Callable[[DataFrame, int], None]], checkpoint: str) -> StreamingQuery:
    """Deliver each micro-batch of one read to several targets.

    The batch is persisted once and handed to every target with its batch id,
    so the source is read a single time; targets should be idempotent per
    batch id (delivery is at least once).
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for target in targets:
                target(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Per-word running counts over a stream of (path, line_no, value) lines.

    Each word's count so far is keyed state, so counts continue across
    micro-batches and restarts.  Within a batch a word's occurrences are
    numbered in (path, line_no, pos) order.
    """
    tokens = text.tokenize(lines).where(F.col("token") != "").withColumnRenamed("token", "word")

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["path", "line_no", "pos"])
        rows["count"] = seen + pd.RangeIndex(1, len(rows) + 1).to_numpy()
        state.update((int(seen + len(rows)),))
        yield rows[["path", "line_no", "pos", "word", "count"]]

    return tokens.groupBy("word").applyInPandasWithState(
        count,
        outputStructType="path string, line_no bigint, pos int, word string, count bigint",
        stateStructType="seen bigint",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def event_time_sliding_peaks(
    readings: DataFrame, size: str = "15 seconds", slide: str = "5 seconds", delay: str = "5 seconds"
) -> DataFrame:
    """Sliding event-time peaks on a stream: each window is emitted once, when the watermark passes it.

    ``readings`` carries ``timestamp`` (epoch ms) and an arrival order in
    ``broker_ts``, ``partition``, ``offset``.  Use append output mode.
    """
    t = readings.withColumn("_event", F.timestamp_millis("timestamp")).withWatermark("_event", delay)
    first = F.min(F.struct("broker_ts", "partition", "offset", "name", "location"))
    agg = t.groupBy("id", F.window("_event", size, slide).alias("w")).agg(
        F.max("timestamp").alias("timestamp"), first.alias("_first"), F.max("temperature").alias("temperature")
    )
    return agg.select(
        "id",
        F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
        "timestamp",
        F.col("_first.name").alias("name"),
        "temperature",
        F.col("_first.location").alias("location"),
    )


def _temperature_rank(t: float) -> tuple:
    """Order of temperatures: NaN above every number and equal to NaN; -0.0 below 0.0."""
    if math.isnan(t):
        return (1, 0.0, 1)
    return (0, t, 0 if (t == 0.0 and math.copysign(1.0, t) < 0) else 1)


def rolling_peak(readings: DataFrame, key: str = "id", order: list[str] | None = None) -> DataFrame:
    """After each reading of a stream, its key's hottest reading so far (earliest wins a tie).

    The best reading is keyed state, so the result is the same for any
    batching and continues after a restart.  Within a micro-batch a key's rows
    are taken in ``order``; across batches, batch order is arrival order.
    Output: the triggering row's ``topic``, ``partition``, ``offset`` and the
    winner's ``win_partition``, ``win_offset`` and reading fields.
    """
    order = order or ["broker_ts", "partition", "offset"]
    fields = ["partition", "offset", "id", "timestamp", "name", "temperature", "location"]
    staged = readings.select("topic", *order, *[c for c in fields if c not in order], F.isnan("temperature").alias("_nan"))

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        if state.exists:
            s = state.get
            best = dict(zip(["partition", "offset", "id", "timestamp", "name", "temperature", "location", "_nan"], s))
            if best["_nan"]:
                best["temperature"] = float("nan")
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order)
        out = []
        for r in rows.to_dict("records"):
            t = float("nan") if r["_nan"] else r["temperature"]
            if best is None or _temperature_rank(t) > _temperature_rank(best["temperature"]):
                best = {f: r[f] for f in fields}
                best["temperature"] = t
            out.append({
                "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                "win_offset": best["offset"], "win_partition": best["partition"], "id": best["id"],
                "timestamp": best["timestamp"], "name": best["name"],
                "temperature": 0.0 if math.isnan(best["temperature"]) else best["temperature"],
                "location": best["location"], "_nan": math.isnan(best["temperature"]),
            })
        state.update(tuple(
            [best[f] for f in fields[:5]]
            + [0.0 if math.isnan(best["temperature"]) else best["temperature"], best["location"], math.isnan(best["temperature"])]
        ))
        yield pd.DataFrame(out, columns=[
            "topic", "partition", "offset", "win_offset", "win_partition", "id", "timestamp", "name",
            "temperature", "location", "_nan"])

    result = staged.groupBy(key).applyInPandasWithState(
        step,
        outputStructType="topic string, partition int, offset bigint, win_offset bigint, win_partition int, id string, "
        "timestamp bigint, name string, temperature double, location string, _nan boolean",
        stateStructType="partition int, offset bigint, id string, timestamp bigint, name string, temperature double, "
        "location string, nan boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    # pandas carries NaN as null, so NaN travels as a flag and is restored here
    return result.withColumn(
        "temperature", F.when(F.col("_nan"), F.lit(float("nan"))).otherwise(F.col("temperature"))
    ).drop("_nan")
