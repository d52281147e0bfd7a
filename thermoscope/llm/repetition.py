"""Quality rules on repetition, from suffix arrays over the words of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BLOCK_WORDS = 300_000
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long"


def longest_repeats(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest word sequence from there that its text has twice.

    ``words`` holds word codes of several texts one after the other and ``owner``
    the text of each. Prefix doubling sorts the suffixes of all texts at once: a
    suffix is ranked by its first 1, 2, 4, ... words, and only those still tied are
    sorted again. The ranks kept from each round then give the longest common prefix
    of neighbours in the suffix array; the longer of a suffix's two is its deepest
    interval of common prefixes, a repeat that can't be extended.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    key = owner.astype(np.int64) * (int(words.max()) + 1) + words
    rank, tied, levels = np.zeros(n, np.int32), np.arange(n), []
    step = 0
    while len(tied):
        if step:
            ahead = tied + step
            inside = ahead < n
            ahead[~inside] = 0
            inside &= owner[ahead] == owner[tied]
            key = rank[tied].astype(np.int64) * (n + 1) + np.where(inside, rank[ahead] + 1, 0)
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        place = np.arange(len(tied))
        old = np.append(True, np.diff(rank[tied]) != 0)
        new = np.append(True, np.diff(key) != 0)
        shift = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(old, place, 0))
        ranks = rank[tied] + shift
        rank = rank.copy()
        rank[tied] = ranks
        levels.append(rank)
        tied = tied[~(new & np.append(new[1:], True))]
        step = 1 << (len(levels) - 1)
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    above = np.flatnonzero(levels[0][suffix[1:]] == levels[0][suffix[:-1]])
    left, right = suffix[above], suffix[above + 1]
    common = np.zeros(len(above), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        a[~inside] = b[~inside] = 0
        same = inside & (owner[a] == owner[left]) & (owner[b] == owner[left]) & (levels[k][a] == levels[k][b])
        common += same.astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(longest: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """The places inside the union of all repeats of ``least`` words or more, cut to ``most`` words."""
    place = np.arange(len(longest))
    length = longest if most is None else np.minimum(longest, most)
    ends = np.maximum.accumulate(np.where(longest >= least, place + length, 0)) if len(longest) else place
    return ends > place


def measure(texts: list[str], min_repeat: int) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for some texts."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]  # bytes split at ASCII white space only
    n_words = np.fromiter(map(len, split), np.int64, len(texts))
    codes = pd.factorize(np.array([w for words in split for w in words], dtype=object))[0] if n_words.any() else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), n_words)
    longest = longest_repeats(codes, owner)

    def total(x: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=x, minlength=len(texts)).astype(np.int64)

    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, owner, longest)
    lines = [[line for line in t.split("\n") if line.strip(WHITE_SPACE)] for t in texts]
    return [
        n_words,
        np.array([len(t) - sum(map(t.count, WHITE_SPACE)) for t in texts], np.int64),
        np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64),
        np.array([len(x) - len(set(x)) for x in lines], np.int64),
        total(covered(longest, 3, 3)),
        total(covered(longest, min_repeat)),
        most,
    ]


def repetition(text: Column | str, min_repeat: int = 10) -> Column:
    """Struct column with what the quality rules need to know about each whole text.

    n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier line),
    n_repeat_words (words in three-word windows that the text has twice or more),
    covered_words (words in the union of all repeats of ``min_repeat`` words or more)
    and longest_repeat, in words. Null and empty texts have zeros. Texts are measured
    in blocks of about ``BLOCK_WORDS`` words; a longer text is a block of its own.
    """

    @F.arrow_udf(MEASURES)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for texts in batches:
            parts, block, size = [], [], 0
            for text in texts.to_pylist():
                block.append(text or "")
                size += len(block[-1]) // 6
                if size >= BLOCK_WORDS:
                    parts.append(measure(block, min_repeat))
                    block, size = [], 0
            parts.append(measure(block, min_repeat))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)

    return run(text)


def is_repetitive(measures: Column, max_covered: float = 0.4, max_repeat: int = 100) -> Column:
    """The verdict: repeats cover too large a share of the words, or one repeat is too long."""
    return (measures["covered_words"] > max_covered * measures["n_words"]) | (measures["longest_repeat"] > max_repeat)
