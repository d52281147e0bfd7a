"""Near-duplicates by SimHash: fingerprints, vantage-point trees for their links, and groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.session import scratch_path

SEED = 42
LANES = np.uint64(0x0101010101010101)
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the XXH64 values of the text's shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for bit in range(8):  # eight counters in the bytes of each sum, for 255 values at a time
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, np.arange(0, len(hashes), 255))
        counts[bit::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Long column with the 64-bit fingerprint of each whole text.

    A-Z are lower-cased; words end at ASCII white space; a text with fewer words than
    a shingle is one shingle; null and empty texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return run(text)


class VantageTree:
    """A vantage-point tree over 32-bit halves of fingerprints, kept as arrays.

    A node splits by Hamming distance to its vantage point: inside up to its radius,
    else outside. Leaves are numbered from 0.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, max_leaves: int = 1 << 30):
        self.nodes: list[list[int]] = []  # vantage point, radius, inner and outer child; a leaf is ~number
        self.n_leaves = 1
        self.root = self._grow(points, leaf_size, max_leaves)
        self.n_leaves = self._number()

    def _grow(self, points: np.ndarray, leaf_size: int, max_leaves: int) -> int:
        todo, root = [(points, None, 0)], -1
        while todo:
            points, parent, side = todo.pop(0)
            node = -1
            if len(points) > leaf_size and self.n_leaves < max_leaves:
                # of a few candidates, the one whose median splits best with the fewest points near its edge
                best = None
                for vantage in points[np.linspace(0, len(points) - 1, 8).astype(int)]:
                    counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=34)
                    inside = np.cumsum(counts)
                    radius = int(np.abs(inside - len(points) / 2).argmin())
                    if 0 < inside[radius] < len(points):
                        near = counts[radius] + counts[radius + 1] + abs(2 * int(inside[radius]) - len(points))
                        best = min(best or (1 << 62, 0, 0), (int(near), int(vantage), radius))
                if best:
                    node = len(self.nodes)
                    self.nodes.append([best[1], best[2], -1, -1])
                    self.n_leaves += 1
                    inner = np.bitwise_count(points ^ np.uint32(best[1])) <= best[2]
                    todo += [(points[inner], node, 2), (points[~inner], node, 3)]
            if parent is None:
                root = node
            else:
                self.nodes[parent][side] = node
        return root

    def _number(self) -> int:
        leaves = 0
        for node in self.nodes:
            for side in (2, 3):
                if node[side] == -1:
                    leaves += 1
                    node[side] = -1 - leaves
        return max(leaves, 1)

    def leaves(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, places of the points that have it within ``reach``); other branches are pruned.

        With reach 0 every point has exactly one leaf, its home. A point at distance d
        from a vantage point can only have neighbours inside if d - reach <= radius, and
        outside if d + reach > radius.
        """
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                yield max(-2 - node, 0), at
                continue
            vantage, radius, inner, outer = self.nodes[node]
            distance = np.bitwise_count(points[at] ^ np.uint32(vantage)).astype(np.int16)
            todo += [(child, part) for child, part in (
                (inner, at[distance - reach <= radius]), (outer, at[distance + reach > radius])) if len(part)]


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every linked value to the least of its group: the same groups in fewer links."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for to in (a, b, label[a], label[b]):
            np.minimum.at(new, to, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    far = label != np.arange(len(values))
    return values[far], values[label[far]]


def near_links(prints: np.ndarray, home: np.ndarray, half: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of one shard at ``max_distance`` bits or fewer.

    Every pair has at least one ``home`` fingerprint. A tree over the home
    fingerprints narrows the search to small leaves, where all pairs are compared.
    """
    halves = (prints >> np.uint64(32 * half)).astype(np.uint32)
    own = np.flatnonzero(home)
    tree = VantageTree(halves[own], 64)
    inside = {leaf: own[at] for leaf, at in tree.leaves(halves[own], 0)}
    found = []
    for leaf, at in tree.leaves(halves, max_distance // 2):
        targets = prints[inside[leaf]] if leaf in inside else prints[:0]
        step = max(1, (1 << 20) // max(1, len(targets)))
        for k in range(0, len(at), step):
            some = prints[at[k : k + step]]
            i, j = np.nonzero(np.bitwise_count(some[:, None] ^ targets) <= max_distance)
            if (differ := some[i] != targets[j]).any():
                found.append(spanning(some[i[differ]], targets[j[differ]]))
    if not found:
        return prints[:0], prints[:0]
    return spanning(*(np.concatenate(x) for x in zip(*found)))


def link_fingerprints(prints: DataFrame, max_distance: int, shard_size: int = 4096, max_sample: int = 50_000) -> DataFrame:
    """Links (high, low) that join all of the distinct ``prints`` at ``max_distance`` bits or fewer.

    Of two such fingerprints, one of the 32-bit halves differs in at most half of
    those bits, so each half has its own vantage-point tree and the triangle bounds
    prune at that smaller distance. The trees are grown on a sample of at most a
    quarter of the fingerprints and ``max_sample`` of them; their leaves are shards.
    A fingerprint is home in one shard of each half and also visits those whose edge
    it is close to. Groups of many links come out as few: each shard keeps just
    enough to join what belongs together.
    """
    n = prints.count()
    share = min(0.25, max_sample / max(n, 1))
    chosen = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(2 * max_sample)
    sample = np.array([r[0] for r in chosen.collect()], np.int64).view(np.uint64)
    shards = min(4096, n // shard_size + 1)
    size = max(1, len(sample) // shards)
    trees = [VantageTree((sample >> np.uint64(32 * half)).astype(np.uint32), size, shards) for half in (0, 1)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for half, tree in enumerate(trees):
                halves = (values.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)
                home = np.zeros(len(values), np.int64)
                for leaf, at in tree.leaves(halves, 0):
                    home[at] = leaf
                for leaf, at in tree.leaves(halves, max_distance // 2):
                    columns = [np.full(len(at), 2 * leaf + half), values[at], home[at] == leaf]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "fingerprint", "home"])

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows.column("fingerprint").to_numpy().view(np.uint64)
        links = near_links(values, rows.column("home").to_numpy(), key[0].as_py() % 2, max_distance)
        return pa.table({n: pa.array(x.view(np.int64)) for n, x in zip(("a", "b"), links)})

    dealt = prints.mapInArrow(deal, "shard long, fingerprint long, home boolean")
    links = dealt.groupBy("shard").applyInArrow(search, "a long, b long")
    return links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))


def group_links(links: DataFrame) -> DataFrame:
    """(member, root) of every group that the links (high, low) join; the root is its least member.

    Large-star and small-star steps alternate until nothing changes: in the first a
    node links its larger neighbours to its least one, in the second its smaller ones.
    Every step is written to the checkpoint folder, so none is computed twice.
    """
    spark, seen = links.sparkSession, None
    while True:
        path = scratch_path(spark, "links")
        links.distinct().write.parquet(path)
        links = spark.read.schema("high long, low long").parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(least, "node").where(F.col("other") > F.col("node"))
        large = large.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        pairs = F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))
        links = small.select(F.inline(pairs).alias("high", "low")).where(F.col("high") != F.col("low"))
    roots = links.select(F.col("low").alias("member"), F.col("low").alias("root")).distinct()
    return links.toDF("member", "root").union(roots)


def near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of near-copies that each document is in, by SimHash.

    Two documents are linked if their fingerprints over shingles of ``shingle_words``
    words differ in ``max_distance`` bits or fewer, and a group is all that links
    reach. Returns one row for each row of ``documents`` with ``key``, fingerprint (a
    long) and group, the least key in the group. Documents without words share
    fingerprint 0. Rows with a null key are grouped too, but name a group only by null.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "fingerprints")
    documents.select(F.col(key).alias("key"), fingerprint(text, shingle_words).alias("fingerprint")).write.parquet(f"{path}/all")
    rows = spark.read.parquet(f"{path}/all")
    rows.groupBy("fingerprint").agg(F.min("key").alias("first")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    groups = group_links(link_fingerprints(distinct.select("fingerprint"), max_distance))
    groups = groups.withColumnRenamed("member", "fingerprint")
    least = groups.join(distinct, "fingerprint").groupBy("root").agg(F.min("first").alias("least"))
    named = distinct.join(groups.join(least, "root"), "fingerprint", "left")
    named.select("fingerprint", F.coalesce("least", "first").alias("group")).write.parquet(f"{path}/groups")
    return rows.join(spark.read.parquet(f"{path}/groups"), "fingerprint").select(F.col("key").alias(key), "fingerprint", "group")
