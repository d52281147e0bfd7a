"""How the tokens of two tokenizers line up: groups of tokens that cover the same bytes, and id pairs by frequency.

Most groups hold one token of each side with equal bytes. The partner of such an id never
changes, so these pairs need no shuffle: they are counted in vectors as long as the
vocabulary. Only the pairs of all other groups are counted by key.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = "▁"
#: before a space that follows no white space; neither tokenizer has a token across such a place
CUT = re.compile(r"(?<=\S)(?= )")
#: how a byte-level BPE splits texts before it merges
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 1_000_000
MEMO_CHARS = 11_000_000
LONG_WORD = 200
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


PLAIN_BYTES = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
#: a byte-level token has a character for each byte: itself if printable, the others in order from U+0100
BYTE_OF = {chr(b): b for b in PLAIN_BYTES}
BYTE_OF |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(PLAIN_BYTES)))}


def vocabulary_size(model: bytes) -> int:
    """The number of ids of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


class TokenizerPair:
    """A byte-level BPE (``tokenizers`` JSON) beside a byte-fallback BPE (SentencePiece model).

    Texts are cut into words before spaces, and each distinct word is aligned once while the
    memo has room for it. ``same[a]`` is the second side's id with the bytes of ``a``, or -1.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        before, vocabulary = parts.get("pre_tokenizer") or {}, parts["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or parts.get("normalizer") or merged != sorted(merged):
            raise ValueError("needs a byte-level tokenizer that keeps text as it is and numbers its tokens by rank")
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(map(BYTE_OF.__getitem__, token)) if BYTE_OF.keys() >= set(token) else token.encode()
        ranks = {self.bytes_a[i]: i for i in [*merged, *(i for token, i in vocabulary.items() if len(token) == 1)]}
        self.fast_a = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("needs a model without pieces across spaces")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        ids = {own: i for i, own in reversed(list(enumerate(self.bytes_b))) if not self.b.is_byte(i) and not self.b.is_control(i)}
        self.same = np.array([ids.get(own, -1) for own in self.bytes_a], np.int64)
        ends = [(",", "|")] * len(self.bytes_a) + [(",", ";")] * len(self.bytes_b)
        ids = chain(range(len(self.bytes_a)), range(len(self.bytes_b)))
        self.written = np.array([f"{i}{end}" for i, both in zip(ids, ends) for end in both], object)
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.loose: set[str] = set()  # words that show a run of white space
        self.chars = 0
        self.texts: list[str] = []
        self.sums = np.zeros((0, len(COUNTS)), np.int64)
        self.sizes, self.pairs, self.times = (np.zeros(0, np.int64) for _ in range(3))

    def _align(self, word: str, ids_a: list[int], ids_b: list[int]) -> tuple[str, list[int], Counter]:
        """(groups as text, counts, pairs with how often they are linked); no counts if the bytes differ."""
        if not b"".join(map(self.bytes_a.__getitem__, ids_a)) == b"".join(map(self.bytes_b.__getitem__, ids_b)) == f" {word}".encode():
            return "", [-1] * len(COUNTS), Counter()
        links, groups, i, j, first_a, first_b, end_a, end_b = Counter(), [], 0, 0, 0, 0, 0, 0
        while i < len(ids_a) or j < len(ids_b):
            if end_a <= end_b:
                end_a += len(self.bytes_a[ids_a[i]])
                i += 1
            else:
                end_b += len(self.bytes_b[ids_b[j]])
                j += 1
            if end_a == end_b:
                own_a, own_b = ids_a[first_a:i], ids_b[first_b:j]
                times_b = Counter(own_b)
                for a, n in Counter(own_a).items():
                    for b, m in times_b.items():
                        links[a * len(self.bytes_b) + b] += n * m
                groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))};")
                first_a, first_b = i, j
        return "".join(groups), [len(ids_a), len(ids_b), len(groups), links.total()], links

    def _alone(self, word: str) -> tuple[str, list[int], Counter]:
        # the token of a leading letter keeps white space in place, and is taken off again
        return self._align(word, self.a.encode(f" {word}", add_special_tokens=False).ids, self.b.encode(f"a {word}")[1:])

    def _together(self, words: list[str]) -> None:
        """Aligns words that end in no white space, many in one text; pairs are not yet added up."""
        blocks = [words[i : i + 200] for i in range(0, len(words), 200)]
        encoded = [self.fast_a.encode_ordinary(f" {' '.join(b)}") for b in blocks]
        a, b, sizes = [], [], []
        for block, own, other in zip(blocks, encoded, self.b.encode([" ".join(b) for b in blocks], num_threads=1)):
            text = f" {' '.join(block)}".encode()
            if b"".join(map(self.bytes_a.__getitem__, own)) != text or b"".join(map(self.bytes_b.__getitem__, other)) != text:
                self._add(block, [self._alone(w) for w in block])
                continue
            a.append(own)
            b.append(other)
            sizes += [(w, 1 + len(w.encode())) for w in block]
        if not sizes:
            return
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        last_a, last_b = np.cumsum(n_a) - 1, np.cumsum(n_b) - 1
        first_b = last_b - n_b + 1
        # the ids of both sides in the order of the groups, each with the separator that follows it
        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + first_b[group_a]] = 2 * a + (last_a[group_a] == np.arange(len(a)))
        written[np.arange(len(b)) + last_a[group_b] + 1] = 2 * (b + len(self.bytes_a)) + (last_b[group_b] == np.arange(len(b)))
        texts = self.written[written].tolist()
        # each token of the first side beside every token of the second in its group
        times = n_b[group_a]
        beside = np.repeat(first_b[group_a] - np.cumsum(times) + times, times) + np.arange(times.sum())
        pairs = np.repeat(a, times) * len(self.bytes_b) + b[beside]
        ends = np.searchsorted(cuts, np.cumsum([n for _, n in sizes]), "right")  # groups up to the end of each word
        starts = np.append(0, ends[:-1])
        sums = np.stack([np.add.reduceat(x, starts) for x in (n_a, n_b, np.ones_like(n_a), n_a * n_b)], 1)
        stops = np.cumsum(sums[:, 0] + sums[:, 1]).tolist()
        texts = ["".join(texts[i:j]) for i, j in zip([0, *stops], stops)]
        self._keep([w for w, _ in sizes], texts, sums, sums[:, 3], pairs, np.ones_like(pairs))

    def _add(self, words: list[str], found: list[tuple[str, list[int], Counter]]) -> None:
        pairs, times = (np.array([x for _, _, links in found for x in side(links)], np.int64) for side in (Counter.keys, Counter.values))
        self._keep(words, [f[0] for f in found], np.array([f[1] for f in found], np.int64), np.array([len(f[2]) for f in found]), pairs, times)

    def _keep(self, words: list[str], texts: list[str], sums: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        self.memo.update(zip(words, range(len(self.texts), len(self.texts) + len(words))))
        self.chars += sum(map(len, words)) + 8 * len(words)
        self.texts += texts
        self.sums = np.concatenate([self.sums, sums])
        self.sizes, self.pairs, self.times = (np.append(*x) for x in ((self.sizes, sizes), (self.pairs, pairs), (self.times, times)))

    def _learn(self, words: list[str]) -> None:
        loose = [w for w in words if not w or w[-1].isspace()]
        self.loose.update(loose)
        apart = [w for w in words if len(w) > LONG_WORD or not w or w[-1].isspace()]  # long groups have too many pairs to list
        if apart:
            self._add(apart, [self._alone(w) for w in apart])
        if len(apart) < len(words):
            apart = set(apart)
            self._together([w for w in words if w not in apart])

    def _know(self, *texts: list[str]) -> None:
        new = set().union(*texts).difference(self.memo)
        if new:
            self._learn(list(new))

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """(counts of each text, its groups, then for each text and linked pair: the text's place, the pair, its links)."""
        if self.chars > MEMO_CHARS:
            self._forget()
        split = [t.split(" ") if t else [] for t in texts]
        self._know(*split)
        for i, words in enumerate(split):
            if not self.loose.isdisjoint(words):
                split[i] = [w[1:] for w in CUT.split(f" {texts[i]}")]
                self._know(split[i])
        numbers = [list(map(self.memo.__getitem__, words)) for words in split]
        word = np.fromiter(chain.from_iterable(numbers), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(own) for own in numbers])
        differs = np.bincount(owner, self.sums[word, 0] < 0, len(texts)) > 0
        word, owner = word[~differs[owner]], owner[~differs[owner]]
        counts = np.stack([np.bincount(owner, self.sums[word, c], len(texts)).astype(np.int64) for c in range(len(COUNTS))])
        groups = ["" if d else "".join(map(self.texts.__getitem__, own))[:-1] for d, own in zip(differs, numbers)]
        sizes = self.sizes[word]
        at = np.repeat((np.cumsum(self.sizes) - self.sizes)[word] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        key = np.repeat(owner, sizes) * (len(self.bytes_a) * len(self.bytes_b)) + self.pairs[at]
        order = np.argsort(key)
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        links = np.add.reduceat(self.times[at][order], starts) if len(key) else key
        text, pair = np.divmod(key[starts], len(self.bytes_a) * len(self.bytes_b))
        return counts, groups, text, pair, links


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


def token_groups(documents: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The groups of tokens of each text, cut wherever tokens of both tokenizers end.

    The first tokenizer reads a space and the text, the second, which adds that space itself,
    the text. Control strings are plain text. Returns a row for each document with ``key``;
    n_a, n_b, n_groups; n_links, the pairs of tokens that share a group; ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``; the distinct linked pairs as ``same`` and ``same_links`` for ids with equal
    bytes (first id, links), and ``pairs`` and ``pair_links`` for the others (first id times the
    size of the second vocabulary, plus the second id). Null and empty texts, and texts
    whose tokens don't give back the text, have zeros and no groups. ``row`` numbers the rows.
    """
    key_type = documents.schema[key].dataType.simpleString()
    fields = "groups string, same array<int>, same_links array<int>, pairs array<long>, pair_links array<int>"
    schema = f"key {key_type}, {', '.join(f'{c} long' for c in COUNTS)}, {fields}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = TokenizerPair(definition, model)
        for batch in batches:
            texts, start, size = batch.column("text").to_pylist(), 0, 0
            for i, own in enumerate(texts):
                size += len(own or "")
                if size < BLOCK_CHARS and i + 1 < len(texts):
                    continue
                counts, groups, place, pair, links = both.align(texts[start : i + 1])
                a, b = np.divmod(pair, len(both.bytes_b))
                same = both.same[a] == b
                n_same, n_other = (np.bincount(place[own], minlength=len(groups)) for own in (same, ~same))
                columns = [batch.column("key").slice(start, i + 1 - start), *map(pa.array, counts), pa.array(groups)]
                columns += [_lists(x[same], n_same, pa.int32()) for x in (a, links)]
                columns += [_lists(x[~same], n_other, kind) for x, kind in ((pair, pa.int64()), (links, pa.int32()))]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)
                start, size = i + 1, 0

    found = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(rows, schema)
    return found.withColumn("row", F.monotonically_increasing_id()).withColumnRenamed("key", key)


def same_counts(groups: DataFrame) -> DataFrame:
    """(a, n): how many documents link each first id to the id with its bytes, added up in one vector for each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(batch.column("same").flatten().to_numpy(), minlength=len(total))
            own[: len(total)] += total
            total = own
        a = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int32()), "n": pa.array(total[a], pa.int64())})

    return groups.select("same").mapInArrow(count, "a int, n long").groupBy("a").agg(F.sum("n").alias("n"))


def link_scores(groups: DataFrame, size_b: int, folder: str) -> DataFrame:
    """Adds n_best and count_sum to written rows of :func:`token_groups`.

    A pair's count is the number of documents that link it. ``count_sum`` adds it up over a document's
    links; ``n_best`` counts the links whose pair has the highest count of its first id, ties
    included. ``size_b`` is the size of the second vocabulary. The counts of pairs are written to
    ``folder``, so that their size decides how they are joined.
    """
    spark = groups.sparkSession
    same = {r["a"]: r["n"] for r in same_counts(groups).collect()}  # at most one row for each id of the vocabulary
    rivals = F.broadcast(spark.createDataFrame(list(same.items()), "a int, same long"))
    pairs = groups.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.withColumn("a", F.floor(F.col("pair") / size_b).cast("int")).join(rivals, "a", "left")
    best = F.greatest(F.max("n").over(Window.partitionBy("a")), "same")
    pairs.select("pair", "a", "n", (F.col("n") == best).alias("is_best")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    others = {r["a"]: r["n"] for r in counted.groupBy("a").agg(F.max("n").alias("n")).collect()}
    count_of, best_of = (np.zeros(1 + max([*same, *others], default=0), np.int64) for _ in range(2))
    count_of[list(same)] = list(same.values())
    best_of[list(others)] = list(others.values())
    best_of = np.maximum(best_of, count_of)

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def same_sums(ids: pa.Array, links: pa.Array) -> pa.Array:
        owner = np.repeat(np.arange(len(ids)), np.diff(ids.offsets.to_numpy()))
        a, n = ids.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
        sums = [n * (count_of[a] == best_of[a]), n * count_of[a]]
        totals = [np.zeros(len(ids), np.int64) for _ in sums]
        for total, values in zip(totals, sums):
            np.add.at(total, owner, values)
        return pa.StructArray.from_arrays(list(map(pa.array, totals)), ["n_best", "count_sum"])

    linked = groups.select("row", F.inline(F.arrays_zip("pairs", "pair_links"))).withColumnRenamed("pairs", "pair")
    sums = linked.join(counted.drop("a"), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("pair_links")).otherwise(0)).alias("other_best"),
        F.sum(F.col("n") * F.col("pair_links")).alias("other_sum"),
    )
    scored = groups.withColumn("of_same", same_sums("same", "same_links")).drop("same", "same_links", "pairs", "pair_links")
    return scored.join(sums, "row", "left").select(
        *[c for c in scored.columns if c not in ("row", "of_same")],
        (F.col("of_same.n_best") + F.coalesce("other_best", F.lit(0))).alias("n_best"),
        (F.col("of_same.count_sum") + F.coalesce("other_sum", F.lit(0))).alias("count_sum"),
    )
