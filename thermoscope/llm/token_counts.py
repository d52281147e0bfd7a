"""Token counts of a SentencePiece BPE model by rank-synchronous merging of ragged arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
NONE = np.iinfo(np.int32).max
MEMO_WORDS = 400_000
BLOCK_WORDS = 100_000
PRE_TOKEN = re.compile(r" +[^ ]*")


class MergeTable:
    """The merges of a BPE model as sorted arrays.

    Symbols are the model's pieces and all characters that they contain. A pair of
    symbols merges if their joined text is a piece; the piece's rank is its place
    by falling score. A piece is steady if every piece that begins or ends with it
    has a later rank: all its pairs in a sequence may then be merged at once.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        norm, kinds = spec.normalizer_spec, proto.ModelProto.SentencePiece
        if (
            spec.trainer_spec.model_type != proto.TrainerSpec.BPE
            or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
            or spec.trainer_spec.treat_whitespace_as_suffix or not spec.trainer_spec.byte_fallback
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces)
            or any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces)
        ):
            raise ValueError("needs a byte-fallback BPE model that keeps text as it is and splits before spaces")
        scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        order = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*scores, *"".join(scores)]))}
        self.rank = np.array([order[scores[s]] if s in scores else NONE for s in symbols], np.int32)
        self.tokens = np.array([1 if s in scores else len(s.encode()) for s in symbols], np.int32)
        self.steady = np.ones(len(symbols), bool)
        pairs = {}
        for piece, score in scores.items():
            for i in range(1, len(piece)):
                left, right = symbols.get(piece[:i]), symbols.get(piece[i:])
                if left is not None and right is not None:
                    pairs[left * len(symbols) + right] = symbols[piece]
                for part in (left, right):
                    if part is not None and self.rank[part] >= order[score]:
                        self.steady[part] = False
        keys = np.array(sorted(pairs), np.int64)
        self.keys, self.merged = np.append(keys, np.iinfo(np.int64).max), np.array([*(pairs[k] for k in keys.tolist()), 0], np.int32)
        chars = sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1)
        self.chars, self.char_symbols = np.array(chars, np.int32).T

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges to, or -1."""
        key = left.astype(np.int64) * len(self.rank) + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word, a sequence of characters that no merge leaves.

        In each round every sequence merges its pair of lowest rank, the leftmost
        first; finished sequences leave the arrays.
        """
        total = np.zeros(len(words), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<i4")
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        symbol = np.where(self.chars[at] == codes, self.char_symbols[at], -1)
        owner = np.repeat(np.arange(len(words)), lengths)
        # a character outside the model stands for its bytes
        alone = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        weight = np.where(symbol >= 0, self.tokens[symbol], alone)
        join = np.full(len(symbol), -1, np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        join[inner] = self.pair(symbol[inner], symbol[inner + 1])
        while len(symbol):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(owner)))
            rank = np.where(join >= 0, self.rank[join], NONE)
            lowest = np.minimum.reduceat(rank, first)
            live = np.repeat(lowest < NONE, sizes)
            if not live.all():
                np.add.at(total, owner[~live], weight[~live])
                symbol, owner, weight, join, rank = (x[live] for x in (symbol, owner, weight, join, rank))
                sizes, lowest = sizes[lowest < NONE], lowest[lowest < NONE]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            leads = np.append(True, owner[hits[1:]] != owner[hits[:-1]])
            # of pairs that share a symbol, every other one merges, from the left
            new_run = leads | np.append(True, np.diff(hits) != 1)
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
            hits = hits[leads | (self.steady[join[hits]] & ((np.arange(len(hits)) - run_start) % 2 == 0))]
            symbol[hits], weight[hits] = join[hits], 1
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbol, owner, weight, join = (x[keep] for x in (symbol, owner, weight, join))
            hits = place[hits]
            changed = np.unique(np.concatenate([hits, hits[hits > 0] - 1]))
            changed, end = changed[changed < len(symbol) - 1], changed[changed == len(symbol) - 1]
            same = owner[changed] == owner[changed + 1]
            join[end] = -1
            join[changed] = np.where(same, self.pair(symbol[changed], symbol[changed + 1]), -1)
        return total


def token_counts(text: Column | str, model: bytes) -> Column:
    """Long column: the tokens of ``text`` under a SentencePiece BPE ``model``, as the library has them.

    No begin or end tokens are counted, and control strings inside a text are plain
    text. Null and empty texts have none. Distinct words are counted once for as
    long as a task's memo of ``MEMO_WORDS`` words has room.
    """
    table = MergeTable(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo: dict[str, int] = {}

        def words_of(text: str | None) -> list[str]:
            if not text:
                return []
            text = text.replace(SPACE, " ")
            words = text.split(" ")
            return [w[1:] for w in PRE_TOKEN.findall(f" {text}")] if "" in words else words

        def learn(unseen: set[str]) -> None:
            words = list(unseen)
            counts = table.count([SPACE + w.replace(" ", SPACE) for w in words])
            memo.update(zip(words, counts.tolist()))

        for texts in batches:
            out, held, unseen = [], [], set()
            for text in texts.to_pylist():
                held.append(words_of(text))
                unseen |= set(held[-1]).difference(memo)
                if len(unseen) >= BLOCK_WORDS or len(held) >= 500:
                    learn(unseen)
                    out += [sum(map(memo.__getitem__, words)) for words in held]
                    held, unseen = [], set()
                    if len(memo) > MEMO_WORDS:
                        memo.clear()
            learn(unseen)
            out += [sum(map(memo.__getitem__, words)) for words in held]
            yield pa.array(out, pa.int64())

    return count(text)
