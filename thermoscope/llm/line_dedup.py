"""Lines that many documents share, kept in an index that documents can join and leave.

An index is a folder with the exact number of documents of each line (``counts``) and, for
each shard of lines, cuckoo filters of those that reach the limit (``filters``). Most lines of
a text stop at the filter; the few that pass are looked up in the exact table. An update
writes a new folder and leaves the old one as it is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.session import scratch_path, splits

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACES = b" \t\n\v\f\r"
HELD_LINES = 500_000
LINES_PER_SHARD = 100_000
#: lines with over this share of all references are looked up in place, so there are at most as many
HEAVY = 10_000
FILTERS = "shard int, buckets binary"


def line_keys(text: str | None) -> list[bytes]:
    """The 128-bit key of each line: stripped of white space, A-Z lower-cased; empty for a blank line."""
    lines = (text or "").encode().translate(UPPER_TO_LOWER).split(b"\n")
    return [xxhash.xxh3_128_digest(own) if (own := line.strip(SPACES)) else b"" for line in lines]


class CuckooFilter:
    """Which keys may be in a set that keys can leave: never wrong about a member, rarely about others.

    Each key, a row of two 64-bit numbers, leaves a 16-bit fingerprint in one of two buckets of four.
    """

    SLOTS, ROUNDS, LOAD = 4, 100, 0.85

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct ``keys`` with room for as many more."""
        buckets = 1 << max(4, (len(keys) // 2).bit_length())
        while not (made := cls(np.zeros((buckets, cls.SLOTS), np.uint16))).add(keys):
            buckets *= 2
        return made

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = ((keys[:, 0] >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)  # 0 is a free slot
        return (keys[:, 1] % np.uint64(len(self.table))).astype(np.int64), mark

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def add(self, keys: np.ndarray) -> bool:
        """Adds distinct keys that are not in the filter; False, with no key added, if there is no room."""
        table, draw = self.table.copy(), np.random.default_rng(len(keys))
        if np.count_nonzero(table) + len(keys) > self.LOAD * table.size:
            return False
        bucket, mark = self._places(keys)
        for turn in range(self.ROUNDS):
            order = np.argsort(bucket, kind="stable")
            bucket, mark = bucket[order], mark[order]
            nth = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = table[bucket] == 0
            placed = free.sum(1) > nth
            slot = np.argmax(np.cumsum(free, 1) == (nth + 1)[:, None], 1)
            table[bucket[placed], slot[placed]] = mark[placed]
            bucket, mark = bucket[~placed], mark[~placed]
            if not len(bucket):
                self.table = table
                return True
            if turn:  # both buckets are full: the first in each takes another's slot, which moves on
                first = np.unique(bucket, return_index=True)[1]
                slot = draw.integers(0, self.SLOTS, len(first))
                mark[first], table[bucket[first], slot] = table[bucket[first], slot], mark[first]
            bucket = self._other(bucket, mark)
        return False

    def has(self, keys: np.ndarray) -> np.ndarray:
        bucket, mark = self._places(keys)
        return (np.hstack([self.table[bucket], self.table[self._other(bucket, mark)]]) == mark[:, None]).any(1)

    def remove(self, keys: np.ndarray) -> None:
        """Takes out distinct keys that are in the filter."""
        places, marks = self._places(keys)
        for first, second, mark in zip(places, self._other(places, marks), marks):
            at = first if (self.table[first] == mark).any() else second
            self.table[at, np.argmax(self.table[at] == mark)] = 0


def _numbers(keys: pa.Array) -> np.ndarray:
    """Binary keys of 16 bytes as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def line_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """(key, n): in how many of the documents each line occurs; blank lines are not counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": pa.array(held.keys(), pa.binary()), "n": pa.array(held.values(), pa.int64())})

        for batch in batches:
            for own in batch.column(0):
                held.update(set(line_keys(own.as_py())) - {b""})
                if len(held) >= HELD_LINES:
                    yield rows()
                    held.clear()
        yield rows()

    return documents.select(text).mapInArrow(count, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n"))


def shard_of(key: Column | str, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def update_line_index(
    documents: DataFrame, folder: str, previous: str | None = None, remove: bool = False, min_documents: int = 10, text: str = "text"
) -> None:
    """Writes the index at ``previous``, or an empty one, with ``documents`` added or removed to ``folder``.

    A line is common while at least ``min_documents`` documents hold it. Every row counts as a
    document; null and empty texts have no lines to count. Documents may leave before they are
    added: their counts are then below zero for a while.
    """
    spark = documents.sparkSession
    change = line_counts(documents, text).select("key", F.lit(0).cast("long").alias("before"), (-F.col("n") if remove else F.col("n")).alias("n"))
    if previous:
        old = spark.read.parquet(f"{previous}/counts").where("n != 0").select("key", F.col("n").alias("before"), "n")
        change = old.unionByName(change).groupBy("key").agg(F.sum("before").alias("before"), F.sum("n").alias("n"))
    change.write.parquet(f"{folder}/counts")  # with the count before the update, which tells the lines that cross the limit
    counts = spark.read.parquet(f"{folder}/counts")
    if previous:
        shards, least = spark.read.parquet(f"{previous}/settings").first()
    else:
        shards, least = max(splits(spark), counts.count() // LINES_PER_SHARD), min_documents
    spark.createDataFrame([(shards, least)], "shards int, min_documents long").coalesce(1).write.parquet(f"{folder}/settings")

    def update(shard: tuple, lines: pa.Table, filters: pa.Table) -> pa.Table:
        keys = _numbers(lines.column("key"))
        before, after = (lines.column(c).to_numpy() >= least for c in ("before", "n"))
        own = _filter(filters.column("buckets")[0].as_py()) if len(filters) else None
        if own:
            own.remove(keys[before & ~after])
        if not own or not own.add(keys[after & ~before]):
            own = CuckooFilter.of(keys[after])
        return pa.table({"shard": pa.array([shard[0].as_py()], pa.int32()), "buckets": [own.table.tobytes()]})

    common = counts.where(F.greatest("before", "n") >= least).withColumn("shard", shard_of("key", shards))
    filters = spark.read.parquet(f"{previous}/filters") if previous else spark.createDataFrame([], FILTERS)
    common.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(update, FILTERS).write.parquet(f"{folder}/filters")


def _filter(buckets: bytes) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(buckets, np.uint16).reshape(-1, CuckooFilter.SLOTS).copy())


def common_lines(documents: DataFrame, index: str, heavy: frozenset[bytes], text: str = "text") -> DataFrame:
    """(digest, keys): the common lines, but for ``heavy`` ones, of each text that has any, by the MD5 of the text.

    Lines go to the filter of their shard, which stands before them in the sorted rows, so a task
    holds one filter and one batch. Lines that pass are looked up in the exact counts.
    """
    spark = documents.sparkSession
    shards, least = spark.read.parquet(f"{index}/settings").first()

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, keys = [], []
            for digest, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = set(line_keys(own.as_py())) - heavy - {b""}
                keys += found
                digests += [digest] * len(found)
            yield pa.RecordBatch.from_pydict({"digest": pa.array(digests, pa.string()), "key": pa.array(keys, pa.binary())})

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, own = None, None
        for batch in batches:
            numbers, buckets = batch.column("shard").to_numpy(), batch.column("buckets")
            cuts = np.flatnonzero(np.append(True, np.diff(numbers) != 0) | ~np.asarray(buckets.is_null()))
            for start, end in zip(cuts, [*cuts[1:], len(numbers)]):
                if numbers[start] != shard:
                    shard, own = numbers[start], None
                if buckets[start].is_valid:
                    own, start = _filter(buckets[start].as_py()), start + 1
                if own and start < end:
                    rows = batch.slice(start, end - start).select(["digest", "key"])
                    yield rows.filter(pa.array(own.has(_numbers(rows.column("key")))))

    probes = documents.select(F.md5(text).alias("digest"), text).where(F.col(text) != "").mapInArrow(lines, "digest string, key binary")
    probes = probes.select(shard_of("key", shards).alias("shard"), F.lit(None).cast("binary").alias("buckets"), "digest", "key")
    filters = spark.read.parquet(f"{index}/filters").select("*", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("binary").alias("key"))
    dealt = filters.unionByName(probes).repartition("shard").sortWithinPartitions("shard", F.col("buckets").isNull())
    exact = spark.read.parquet(f"{index}/counts").where(F.col("n") >= least).select("key")
    return dealt.mapInArrow(screen, "digest string, key binary").join(exact, "key").groupBy("digest").agg(F.collect_set("key").alias("keys"))


def drop_common_lines(documents: DataFrame, index: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the lines that are common by the ``index``.

    Lines are compared without white space at their ends and with A-Z in lower case. Returns
    for each row ``key``, n_lines, n_dropped and ``kept``, the other lines as they were. Blank
    lines always stay; a null or empty text is one blank line.
    """
    spark = documents.sparkSession
    counts = spark.read.parquet(f"{index}/counts")
    _, least = spark.read.parquet(f"{index}/settings").first()
    references = counts.where("n > 0").agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= max(least, references // HEAVY + 1)).select("key").collect()  # at most HEAVY rows
    heavy = frozenset(bytes(r["key"]) for r in frequent)
    path = scratch_path(spark, "common-lines")
    common_lines(documents, index, heavy, text).write.parquet(path)

    @F.arrow_udf("struct<n_lines: bigint, n_dropped: bigint, kept: string>")
    def keep(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for own, common in zip(texts, keys.to_pylist()):
            own, common = own.as_py() or "", heavy.union(common or [])
            lines = own.split("\n")
            kept = [line for line, k in zip(lines, line_keys(own)) if k not in common]
            rows.append({"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "kept": "\n".join(kept)})
        return pa.array(rows, pa.struct({"n_lines": pa.int64(), "n_dropped": pa.int64(), "kept": pa.string()}))

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), F.md5(text).alias("digest"))
    found = rows.join(spark.read.parquet(path).hint("merge"), "digest", "left").select("id", keep("text", "keys").alias("found"))
    return found.select(F.col("id").alias(key), "found.*")
