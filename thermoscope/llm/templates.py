"""Benchmark decontamination by text templates with typed slots."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
#: units of measure, money and time that may follow a number
UNITS = frozenset(
    "mm cm m km in ft yd mi miles mile inches feet meters metres kilometers kilometres g kg mg lb lbs oz pounds grams "
    "kilograms tons l ml liters litres gallons s sec seconds second min minutes minute h hours hour days day weeks week "
    "months month years year cents dollars euros percent degrees mph kph".split()
)
EDGES = "\"'()[]{}<>.,;:!?*«»“”‘’"
SLOTS = {"number": 1, "unit": 2, "name": 3}
FACTOR = np.uint64(0x9E3779B97F4A7C15)
WINDOW = "key {key}, place long, template long, slots array<string>, n_windows long, opening boolean"


class Template:
    """Words of texts as template codes: literal words by hash, slots by type."""

    def __init__(self):
        self.memo: dict[str, int] = {}
        self.code = np.zeros(1 << 12, np.uint64)
        self.number, self.unit, self.capital, self.stop = (np.zeros(1 << 12, bool) for _ in range(4))

    def _learn(self, word: str) -> int:
        i = len(self.memo)
        if i == len(self.code):
            for name in ("code", "number", "unit", "capital", "stop"):
                setattr(self, name, np.concatenate([getattr(self, name)] * 2))
        bare = word.strip(EDGES) or word
        self.code[i] = xxhash.xxh64_intdigest(bare.lower()) | 4  # never the code of a slot
        self.number[i] = NUMBER.fullmatch(bare) is not None
        self.unit[i] = bare.lower() in UNITS
        self.capital[i] = bare[0].isupper()
        self.stop[i] = word.rstrip("\"')]}»”’")[-1:] in (".", "!", "?", ":")
        self.memo[word] = i
        return i

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(template code of each word, whether it is a slot, whether it may be a name that begins a sentence).

        Numbers are slots, so are units right after a number, and names: words with a
        capital that do not begin a sentence.
        """
        if len(self.memo) > 400_000:
            self.memo = {}
        at = np.array([self.memo[w] if w in self.memo else self._learn(w) for w in words], np.int64)
        number, code = self.number[at], self.code[at]
        after = np.append(False, number[:-1])
        first = np.append(True, self.stop[at][:-1])
        name, opening = self.capital[at] & ~first, self.capital[at] & first
        unit = self.unit[at] & after
        slot = number | unit | name
        code[name], code[unit], code[number] = SLOTS["name"], SLOTS["unit"], SLOTS["number"]
        return code, slot, opening & ~slot


def window_hashes(code: np.ndarray, words: int) -> np.ndarray:
    n = len(code) - words + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(words):
        hashes = (hashes ^ code[i : i + n]) * FACTOR
        hashes ^= hashes >> np.uint64(32)
    return hashes


def template_windows(
    texts: DataFrame, key: str, text: str, words: int, min_literals: int, only: np.ndarray | None = None
) -> DataFrame:
    """All windows of ``words`` template words with at least ``min_literals`` literal ones.

    A capital at the start of a sentence may belong to a name or not. Windows with one
    have two templates: with these words as literals, and with them as names if
    ``min_literals`` - 1 literals are left.

    Returns key, place, template (a hash), slots (the words of the window, null for
    literal ones), n_windows, the number of such places in the text, and opening,
    whether words that begin sentences are taken as names. ``only``, a bit for each template hash by
    its lowest bits, leaves out windows whose bit is not set.
    """
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = WINDOW.format(key=rows.schema["key"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template()
        for batch in batches:
            found: list[tuple] = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                split = (text or "").split()
                if len(split) < words:
                    continue
                code, slot, opening = template.codes(split)
                literals = np.cumsum(np.append(0, ~slot))
                good = literals[words:] - literals[:-words] >= min_literals
                total = int(good.sum())
                forms = [(code, slot, good)]
                if opening.any():
                    begins = np.cumsum(np.append(0, opening))
                    names = begins[words:] - begins[:-words]
                    left = literals[words:] - literals[:-words] - names
                    forms.append((np.where(opening, np.uint64(SLOTS["name"]), code), slot | opening, good & (names > 0) & (left >= min_literals - 1)))
                for form, (code, slot, hits) in enumerate(forms):
                    hashes = window_hashes(code, words)
                    if only is not None:
                        bit = hashes & np.uint64(8 * len(only) - 1)
                        hits = hits & ((only[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
                    for i in np.flatnonzero(hits).tolist():
                        slots = [split[j].strip(EDGES) if slot[j] else None for j in range(i, i + words)]
                        found.append((name, i, int(hashes[i].view(np.int64)), slots, total, form > 0))
            if found:
                types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.bool_()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "place", "template", "slots", "n_windows", "opening"])

    return rows.mapInArrow(run, schema)


def template_filter(windows: DataFrame, bits: int) -> np.ndarray:
    """A bit for each template by its lowest ``bits`` bits: always 2**bits / 8 bytes, however many there are."""
    low = F.col("template").bitwiseAND((1 << bits) - 1) + 1  # bitmaps count from 1
    maps = windows.groupBy(F.bitmap_bucket_number(low).alias("bucket"))
    maps = maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bitmap"))
    out = np.zeros(1 << (bits - 3), np.uint8)
    for r in maps.collect():
        start = (r["bucket"] - 1) * 4096
        out[start : start + 4096] = np.frombuffer(bytes(r["bitmap"]), np.uint8)
    return out


@dataclass
class Passage:
    """Words of an item, from ``start`` to before ``end``, that a document has without a gap ``shift`` words further on."""

    start: int
    end: int
    shift: int
    places: list[int]
    values: dict[int, tuple[str, str]]  # by word of the item: its slot there and in the document

    def beside(self, other: Passage) -> bool:
        """Whether both come in the same order in the item and in the document."""
        moved = self.shift - other.shift
        ahead = (self.start - other.start, self.end - other.end, self.start - other.start + moved, self.end - other.end + moved)
        return min(ahead) > 0 or max(ahead) < 0

    def agree(self, known: dict[str, str]) -> dict[str, str] | None:
        """``known`` values with those of this passage, or None if they contradict each other.

        The outermost words don't count: where "Paris" became "New York", one passage
        ends with "New" and the next begins with "York".
        """
        known = dict(known)
        for at, (old, new) in self.values.items():
            if self.start < at < self.end - 1 and known.setdefault(old, new) != new:
                return None
        return known

    def longest_run(self, words: int) -> tuple[int, bool]:
        """(windows of the longest part without a contradiction, whether a slot has another value in it)."""
        begin, best, last = self.start, (0, False), defaultdict(dict)
        for at, (old, new) in [*sorted(self.values.items()), (self.end, ("", ""))]:
            clash = max((i for value, i in last[old].items() if value != new), default=-1)
            if at == self.end or clash >= begin:
                size = bisect_right(self.places, at - words) - bisect_left(self.places, begin)
                if size > best[0]:
                    best = size, any(a != b for i, (a, b) in self.values.items() if begin <= i < at)
                begin = max(begin, clash + 1)
            last[old][new] = at
        return best


def passages(matches: list[dict], words: int) -> list[Passage]:
    """The passages that matched windows make up, by shift."""
    found: list[Passage] = []
    for m in sorted(matches, key=lambda m: (m["place"] - m["item_place"], m["item_place"])):
        start, shift = m["item_place"], m["place"] - m["item_place"]
        if not found or found[-1].shift != shift or found[-1].end < start:
            found.append(Passage(start, start, shift, [], {}))
        last = found[-1]
        last.end = start + words
        if last.places[-1:] != [start]:
            last.places.append(start)
        pairs = enumerate(zip(m["item_slots"], m["slots"]), start)
        last.values.update((i, pair) for i, pair in pairs if pair[0] is not None)
    return found


def leak(matches: list[dict], item_windows: int, words: int, min_share: float, min_run: int) -> tuple[int, bool] | None:
    """(matched windows, whether a slot has another value) of an item in a document, or None if it isn't there.

    Each passage, the longest first, is joined by those that lie beside it and agree
    with it. Inserted and dropped words may shift them by a quarter of the item.
    """
    parts = passages(matches, words)
    shifts = [p.shift for p in parts]
    reach = max(words, item_windows // 4)
    size = lambda i: -len(parts[i].places)
    joined: set[int] = set()
    found = [run for p in parts if len(p.places) >= min_run and (run := p.longest_run(words))[0] >= min_run]
    for i in sorted(range(len(parts)), key=size):
        known = None if i in joined else parts[i].agree({})
        if known is None:
            continue
        chain = [parts[i]]
        near = range(bisect_left(shifts, shifts[i] - reach), bisect_right(shifts, shifts[i] + reach))
        for j in sorted(near, key=size):
            if all(parts[j].beside(p) for p in chain) and (more := parts[j].agree(known)) is not None:
                known = more
                chain.append(parts[j])
                joined.add(j)
        matched = len({place for p in chain for place in p.places})
        if matched >= min_share * item_windows:
            found.append((matched, any(a != b for p in chain for a, b in p.values.values())))
    return (max(n for n, _ in found), all(changed for _, changed in found)) if found else None


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    words: int = 8,
    min_literals: int = 5,
    min_share: float = 0.5,
    min_run: int = 20,
    filter_bits: int = 24,
) -> DataFrame:
    """Benchmark items that documents contain, word for word or with other numbers, names and units.

    Windows of ``words`` template words are joined by hash. Matches that follow each
    other in document and item belong together, also across inserted, dropped and
    changed words. They count if they are at least ``min_share`` of the item's windows,
    or ``min_run`` windows without a gap, and if the slots are consistent: the document
    has one and the same value wherever the item has a given one.

    Returns a row for each document and item: ``key``, ``item``, matched_windows,
    item_windows and reparameterised (whether a slot has another value). Null texts
    and items of fewer than ``words`` words have no window and never match. Repeated
    rows count once. The windows of all documents pass a filter of fixed size that
    knows the benchmark's templates, so only likely matches are shuffled.
    """
    items = template_windows(benchmark, item, item_text, words, min_literals)
    known = template_filter(items, filter_bits)
    # texts that share a key are told apart by their hash
    texts = documents.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash")).alias("key"), F.col(text).alias("text"))
    found = template_windows(texts, "key", "text", words, min_literals, known)
    items = items.distinct().toDF("item", "item_place", "template", "item_slots", "item_windows", "item_opening")

    def verdict(matches: list[dict], size: int) -> tuple[int, bool] | None:
        # another word at the start of a sentence, as "A" for "The", must not pass for a name that contradicts others
        plain = [m for m in matches if not m["opening"]]
        return leak(matches, size, words, min_share, min_run) or leak(plain, size, words, min_share, min_run)

    @F.arrow_udf("matched_windows long, reparameterised boolean")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for matches, sizes in batches:
            verdicts = [verdict(m, n) or (None, None) for m, n in zip(matches.to_pylist(), sizes.to_pylist())]
            matched, changed = zip(*verdicts) if verdicts else ((), ())
            yield pa.StructArray.from_arrays([pa.array(matched, pa.int64()), pa.array(changed, pa.bool_())], ["matched_windows", "reparameterised"])

    pairs = (
        found.drop("n_windows").join(items, "template")
        .groupBy("key", "item")
        .agg(F.collect_set(F.struct("place", "item_place", "slots", "item_slots", (F.col("opening") | F.col("item_opening")).alias("opening"))).alias("matches"), F.max("item_windows").alias("item_windows"))
    )
    enough = F.least(min_share * F.col("item_windows"), F.lit(float(min_run)))
    pairs = pairs.where(F.size(F.array_distinct(F.col("matches.item_place"))) >= enough)
    return (
        pairs.select("key.id", "item", "item_windows", judge("matches", "item_windows").alias("leak"))
        .where(F.col("leak.matched_windows").isNotNull())
        .groupBy("id", "item")
        .agg(
            F.max("leak.matched_windows").alias("matched_windows"),
            F.max("item_windows").alias("item_windows"),
            F.min("leak.reparameterised").alias("reparameterised"),
        )
        .withColumnsRenamed({"id": key, "item": item})
    )
