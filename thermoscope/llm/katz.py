"""A Katz back-off bigram model: learned from training texts and applied to all texts in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermoscope.llm.token_files import located
from thermoscope.session import scratch_path

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: the token that ends every text
END = -2
DISCOUNTED = 5
BLOCK_CHARS = 2_000_000
BLOCK_TEXTS = 1 << 16
SUMS = ["n_known long", "base double", "seen double", *(f"times_{r} long" for r in range(1, DISCOUNTED + 1))]
CONTEXT = ["total long", *(f"types_{r} long" for r in range(1, DISCOUNTED + 2)), "followed double"]
PARTS = ["doc long", "n_tokens long", *SUMS, "context long", "unigram double", "unseen long", *CONTEXT]
PACKED = "slot long, first long, train binary, context binary, word binary, text binary, lengths binary"


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every token, tokens of each text); a text's words are followed by ``END``."""
    split = [(t or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split() for t in texts]
    lengths = np.fromiter((len(w) + 1 for w in split), np.int64, len(split))
    words = [w for own in split for w in (*own, b"")]
    codes, distinct = pd.factorize(np.array(words, dtype=object)) if words else (np.zeros(0, np.int64), [])
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64).view(np.int64)
    hashes[[i for i, w in enumerate(distinct) if not w]] = END
    return hashes[codes], lengths


def token_blocks(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Blocks of whole texts as (hashes, lengths, the other columns)."""
    for batch in batches:
        texts, start, size = batch.column("text").to_pylist(), 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= BLOCK_CHARS or i + 1 - start == BLOCK_TEXTS or i + 1 == len(texts):
                part = batch.slice(start, i + 1 - start)
                yield *word_hashes(texts[start : i + 1]), *((part.column(c).to_pylist() if c == "key" else part.column(c).to_numpy(zero_copy_only=False)) for c in columns)
                start, size = i + 1, 0


def discounts(types: list[int]) -> np.ndarray:
    """Katz's Good-Turing discounts of counts 1 to 5, from the number of types with each count up to 6.

    Where those numbers are too few to give discounts between 0 and 1, a fixed amount
    between 0 and 1 is taken off each count instead. Place 0 is unused.
    """
    n = np.array([0, *types], float)
    r = np.arange(1, DISCOUNTED + 1)
    if (n[1:] > 0).all():
        rest = (DISCOUNTED + 1) * n[-1] / n[1]
        found = ((r + 1) * n[2:] / (r * n[1:-1]) - rest) / (1 - rest) if rest != 1 else np.zeros(len(r))
        if ((found > 0) & (found < 1)).all():
            return np.append(1.0, found)
    return np.append(1.0, 1 - (n[1] + 1) / (n[1] + 2 * n[2] + 2) / r)


class WordCounts:
    """Training counts of words, kept as memory-mapped files in order of the words' hashes.

    A word's number is its place in that order; 0 stands for all unknown words.
    """

    def __init__(self, folder: str):
        files, base = located(folder)
        paths = [f.path for f in files.get_file_info(fs.FileSelector(base)) if f.path.endswith(".arrow")]
        local = isinstance(files, fs.LocalFileSystem)
        tables = [pa.ipc.open_file(pa.memory_map(p) if local else files.open_input_file(p)).read_all() for p in sorted(paths)]
        self.parts = [tuple(t.column(c).chunk(0).to_numpy() for c in ("word", "n")) for t in tables if t.num_rows]
        self.firsts = np.cumsum([1, *(len(words) for words, _ in self.parts)])

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, given by its hash."""
        out = np.zeros(len(words), np.int64)
        for first, (known, _) in zip(self.firsts.tolist(), self.parts):
            own = np.flatnonzero((words >= known[0]) & (words <= known[-1]))
            at = np.searchsorted(known, words[own])
            out[own] = np.where(known[at] == words[own], first + at, 0)
        return out

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """How often each numbered word occurs in training."""
        out = np.zeros(len(numbers), np.int64)
        for first, (_, n) in zip(self.firsts.tolist(), self.parts):
            own = np.flatnonzero((numbers >= first) & (numbers < first + len(n)))
            out[own] = n[numbers[own] - first]
        return out


def count_words(documents: DataFrame, folder: str) -> dict:
    """Writes the training counts of all words; returns their totals: tokens, words, texts and types by count."""
    files, base = located(folder)
    files.create_dir(base)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, lengths, train in token_blocks(batches, ["train"]):
            words, n = np.unique(hashes[np.repeat(train.astype(bool), lengths)], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": pa.array(words), "n": pa.array(n, pa.int64())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        files, base = located(folder)
        task, table = TaskContext.get(), pa.Table.from_batches(rows).combine_chunks()
        path = f"{base}/part-{task.partitionId():06d}.arrow"
        with files.open_output_stream(f"{path}.{task.taskAttemptId()}") as out, pa.ipc.new_file(out, table.schema) as to:
            to.write_table(table)
        files.move(f"{path}.{task.taskAttemptId()}", path)
        n = table.column("n").to_numpy()
        texts = n[table.column("word").to_numpy() == END].sum()
        totals = {"tokens": n.sum(), "words": len(n), "texts": texts} | {f"types_{r}": (n == r).sum() for r in range(1, DISCOUNTED + 2)}
        yield pa.RecordBatch.from_pydict({k: pa.array([int(v)], pa.int64()) for k, v in totals.items()})

    names = ["tokens", "words", "texts", *(f"types_{r}" for r in range(1, DISCOUNTED + 2))]
    counts = documents.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    written = counts.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(write, ", ".join(f"{n} long" for n in names))
    return written.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)).first().asDict()


def score_texts(
    documents: DataFrame, train: Column, key: str = "doc_id", text: str = "text", slots: int | None = None
) -> DataFrame:
    """The log10 probability of every whole text under a bigram model of the texts where ``train`` holds.

    Tokens are the words, A-Z lower-cased, and an end after each text. A word seen r
    times after its context has probability d(r) r / (total + 1) there, with
    Good-Turing discounts d. What this leaves is shared by the words not seen there,
    in proportion to their unigram probability, so each context sums to exactly 1;
    unigrams leave their rest to one symbol for all unknown words.

    All tokens are shuffled once, packed in arrays by the hash of their context, or of
    context and word for a context with more than a slot's share of all tokens. Each
    slot counts its bigrams and sums what it knows for each text; discounts and
    back-off weights, which need all slots, are applied to those sums.

    Returns ``key``, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one unigrams) and score, a row for each row of ``documents``. Null
    and empty texts are an end alone. With no training text every token is unknown.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    counts = scratch_path(spark, "word-counts")
    known = count_words(rows.select("text", "train"), counts)
    slots = slots or 2 * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))  # a task holds one slot at a time
    least = max(1, known["tokens"] // slots)
    tokens, vocabulary = known["tokens"], known["words"]
    begin = vocabulary + 1  # the number of the context of a text's first token
    width = "<u4" if begin < 1 << 32 else "<u8"
    unigram_discount = discounts([known[f"types_{r}"] for r in range(1, DISCOUNTED + 2)])
    unknown = (1 + sum((1 - unigram_discount[r]) * r * known[f"types_{r}"] for r in range(1, DISCOUNTED + 1))) / (tokens + 1)

    key_type = rows.schema["key"].dataType
    packed_schema = to_arrow_schema(StructType.fromDDL(f"{PACKED}, keys array<{key_type.simpleString()}>"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, first = WordCounts(counts), TaskContext.get().partitionId() << 33
        for hashes, lengths, train, keys in token_blocks(batches, ["train", "key"]):
            distinct, at = np.unique(hashes, return_inverse=True)
            numbers = totals.numbers(distinct)
            hot = np.append(totals.counts(numbers) > least, True)
            word = numbers[at]
            context, at = np.append(begin, word[:-1]), np.append(len(distinct), at[:-1])
            starts = np.append(0, np.cumsum(lengths)[:-1])
            context[starts], at[starts] = begin, len(distinct)
            mixed = (context + np.where(hot[at], word * 0x2545F491, 0)).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            slot = ((mixed >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)
            word, context = word.astype(width), context.astype(width)
            text = np.repeat(np.arange(len(lengths), dtype="<u2"), lengths)
            order = np.lexsort((word, context, slot))
            ends = np.searchsorted(slot[order], np.arange(slots + 1))
            out = {n: [] for n in ("slot", "first", "train", "context", "word", "text", "lengths", "keys")}
            for k in np.flatnonzero(np.diff(ends)):
                own = order[ends[k] : ends[k + 1]]
                row = (int(k), first, np.packbits(train.astype(bool)).tobytes(), *(x[own].tobytes() for x in (context, word, text)))
                row += (None, None) if out["slot"] else (lengths.tobytes(), keys)
                for column, value in zip(out.values(), row):
                    column.append(value)
            yield pa.RecordBatch.from_pydict(out, packed_schema)
            first += len(lengths)

    def count(slot: tuple, rows: pa.Table) -> pa.Table:
        totals, data = WordCounts(counts), rows.to_pydict()
        context, word = (np.concatenate([np.frombuffer(b, width) for b in data.pop(c)]) for c in ("context", "word"))
        texts = [np.frombuffer(b, "<u2") for b in data["text"]]
        flags = [np.unpackbits(np.frombuffer(b, np.uint8)) for b in data["train"]]
        trained = np.concatenate([f[t] for f, t in zip(flags, texts)])
        # texts are counted through the blocks here; numbers has the number of each in the whole table
        starts = np.cumsum([0, *map(len, flags)])
        doc = np.concatenate([t + np.int32(start) for start, t in zip(starts, texts)])
        numbers = np.concatenate([first + np.arange(len(f)) for first, f in zip(data["first"], flags)])
        own = [(f, k, np.frombuffer(n, np.int64)) for f, k, n in zip(data["first"], data["keys"], data["lengths"]) if n]
        parts = [
            pa.table({"doc": np.arange(f, f + len(k)), "n_tokens": n, "key": pa.array(k, parts_schema.field("key").type)})
            for f, k, n in own
        ]
        del data, texts, flags
        order = np.lexsort((word, context))
        context = context[order]
        word = word[order]
        doc, trained = doc[order], trained[order]
        del order
        new_context = np.append(True, context[1:] != context[:-1])
        new_pair = new_context | np.append(True, word[1:] != word[:-1])
        pair, starts = np.cumsum(new_pair, dtype=np.int32) - 1, np.flatnonzero(new_pair)
        seen = np.add.reduceat(trained, starts, dtype=np.int64)
        names, owner = context[new_context].astype(np.int64), np.cumsum(new_context, dtype=np.int32) - 1
        n = totals.counts(word[starts].astype(np.int64))
        del context, word, new_context, new_pair, trained
        unigram = np.where(n > 0, unigram_discount[np.where(n <= DISCOUNTED, n, 0)] * n / (tokens + 1), unknown)

        times = seen[pair]
        present = np.bincount(doc, minlength=len(numbers)) > 0

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc, values, len(numbers))[present]

        result = {"doc": numbers[present]}
        result["n_known"] = by_text((n > 0)[pair]).astype(np.int64)
        result["base"] = by_text(np.log10((n + 1) / (tokens + vocabulary + 1))[pair])
        total = np.where(names == begin, known["texts"], totals.counts(names))
        ratio = np.log10(np.maximum(seen, 1) / (total[owner[starts]] + 1))
        result["seen"] = by_text(np.where(seen > 0, ratio, 0.0)[pair])
        for r in range(1, DISCOUNTED + 1):
            result[f"times_{r}"] = by_text(times == r).astype(np.int64)
        parts.append(pa.table(result))

        # a text's tokens by context: how many there are, and the unigrams of those not seen after it
        new = np.flatnonzero(times == 0)
        new = new[np.lexsort((doc[new], owner[new]))]
        if len(new):
            starts_new = np.flatnonzero(np.append(True, (np.diff(doc[new]) != 0) | (np.diff(owner[new]) != 0)))
            parts.append(pa.table({
                "doc": numbers[doc[new][starts_new]],
                "context": names[owner[new]][starts_new],
                "unseen": np.diff(np.append(starts_new, len(new))),
                "unigram": np.add.reduceat(np.log10(unigram[pair[new]]), starts_new),
            }))

        owner = owner[starts]
        stats = {"context": names, "total": total}
        for r in range(1, DISCOUNTED + 2):
            stats[f"types_{r}"] = np.bincount(owner, seen == r).astype(np.int64)
        stats["followed"] = np.bincount(owner, np.where(seen > 0, unigram, 0.0))
        parts.append(pa.table(stats))
        parts.append(parts_schema.empty_table())
        return pa.concat_tables(parts, promote_options="default").select(parts_schema.names).cast(parts_schema)

    schema = StructType.fromDDL(", ".join([f"key {key_type.simpleString()}", *PARTS]))
    parts_schema = to_arrow_schema(schema)
    path = scratch_path(spark, "bigrams")
    packed = rows.mapInArrow(deal, f"{PACKED}, keys array<{key_type.simpleString()}>")
    packed.groupBy("slot").applyInArrow(count, schema).write.parquet(path)
    parts = spark.read.schema(schema).parquet(path)

    ranks = range(1, DISCOUNTED + 1)
    contexts = parts.where(F.col("total").isNotNull())
    types = contexts.agg(*(F.coalesce(F.sum(f"types_{r}"), F.lit(0)) for r in range(1, DISCOUNTED + 2))).first()
    discount = [float(d) for d in discounts(list(types))]
    left = sum(((1 - discount[r]) * r * F.sum(f"types_{r}") for r in ranks), F.lit(1.0)) / (F.max("total") + 1)
    weights = contexts.groupBy("context").agg(F.log10(left / (1 - F.sum("followed"))).alias("weight"))

    unseen = parts.where(F.col("unseen").isNotNull()).select("doc", "context", "unigram", "unseen").join(weights, "context")
    unseen = unseen.groupBy("doc").agg(F.sum(F.col("unigram") + F.col("unseen") * F.col("weight")).alias("score"))
    seen = sum((F.log10(F.lit(discount[r])) * F.col(f"times_{r}") for r in ranks), F.col("seen"))
    sums = parts.where(F.col("context").isNull()).groupBy("doc")
    sums = sums.agg(F.max("key").alias("key"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base")), F.sum(seen).alias("seen"))
    return sums.join(unseen, "doc", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (F.col("seen") + F.coalesce("score", F.lit(0.0))).alias("score"),
    )
