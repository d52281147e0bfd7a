"""Token ids of whole texts, computed inside Spark tasks with a ``tokenizers`` definition."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MEMO_WORDS = 400_000
BLOCK_CHARS = 8_000_000


class WordEncoder:
    """Encodes texts exactly as the library does, but each distinct word only once.

    A byte-level BPE splits texts by a fixed pattern before it merges. No part of
    the pattern joins a character to a space that follows it, so a text may be cut
    before any space that follows a non-space, and equal words have equal ids. New
    words are encoded many at a time; the sizes of the tokens in bytes tell where
    each word ends. Texts with runs of white space or special tokens, and all texts
    under another kind of definition, go to the library whole. Ids are little-endian
    unsigned 32-bit integers. The memo holds about ``MEMO_WORDS`` words and drops
    those that were not seen for the longest time.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before, model = parts.get("pre_tokenizer") or {}, parts["model"]
        self.by_word = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space", True)
            and not parts.get("normalizer")
            and model["type"] == "BPE"
            and not model.get("dropout")
        )
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        if self.by_word:
            self.sizes = np.zeros(1 + max(model["vocab"].values()), np.int64)
            for token, i in model["vocab"].items():  # one character stands for each byte
                self.sizes[i] = len(token)
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Adds distinct words to the memo, but for empty ones and those that end in white space."""
        memo, new, marked = self.memo, [], []
        for word in words:
            if word[-1:].isalnum():
                new.append(word)
            elif word and not word[-1].isspace():
                # punctuation after a letter or digit always starts a token, so it is encoded apart
                stem = word.rstrip(punctuation)
                if len(stem) < len(word) and stem[-1:].isalnum():
                    marked.append((word, stem))
                else:
                    new.append(word)
        new = list(dict.fromkeys(new + [stem for _, stem in marked if stem not in memo]))
        if new:
            groups = [f" {' '.join(new[i : i + 100])}" for i in range(0, len(new), 100)]
            encoded = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), "<u4")
            ends = np.cumsum(pc.binary_length(pa.array(new, pa.large_string())).to_numpy() + 1)
            cuts = [0, *(4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()]
            memo.update(zip(new, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:]))))
        marks: dict[str, bytes] = {}
        for word, stem in marked:
            end = word[len(stem) :]
            if end not in marks:
                marks[end] = self._whole(end)
            memo[word] = memo[stem] + marks[end]

    def _ids_of(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word after a space; None for a word that can't be encoded by itself."""
        if len(self.memo) > MEMO_WORDS // 2:
            self.older, self.memo = self.memo, {}
        new = [w for w in words if w not in self.memo]
        if self.older:
            self.memo.update((w, self.older[w]) for w in new if w in self.older)
            new = [w for w in new if w not in self.older]
        self._learn(new)
        return list(map(self.memo.get, words))

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        if not self.by_word:
            yield from map(self._whole, texts)
            return
        special = [any(s in t for s in self.special) for t in texts]
        split = pc.split_pattern(pa.array(["" if s else t for s, t in zip(special, texts)], pa.large_string()), " ")
        cuts = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        found = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        firsts = [t.partition(" ")[0] for t in texts]
        whole = [s or first[-1:].isspace() for s, first in zip(special, firsts)]
        # each text's first word has no space before it, so it counts as a word of its own
        word = words.indices.to_numpy().astype(np.int64)
        word[cuts[:-1]] = len(found) + np.arange(len(texts))
        apart = np.array([ids is None for ids in found] + whole)
        found = [ids or b"" for ids in found] + [b"" if w else self._whole(first) for first, w in zip(firsts, whole)]
        pool = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        apart = np.logical_or.reduceat(apart[word], cuts[:-1])
        for at in range(len(texts)):
            if apart[at]:
                yield self._whole(texts[at])
                continue
            own = word[cuts[at] : cuts[at + 1]]
            length = sizes[own]
            shift = starts[own] - np.cumsum(length) + length
            yield pool[np.repeat(shift, length) + np.arange(length.sum())].tobytes()

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none, like an empty one."""
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield from self._block(block)
                block, size = [], 0
        if block:
            yield from self._block(block)


def text_encoder(definition: str, end_id: int | None = None):
    """For use inside a task: a function from a list of texts to their ids, each with ``end_id`` last."""
    encoder, end = WordEncoder(definition), b"" if end_id is None else end_id.to_bytes(4, "little")
    return lambda texts: (ids + end for ids in encoder.encode_all(texts))


def token_ids(text: Column | str, definition: str, end_id: int | None = None) -> Column:
    """Binary column with the ids of ``text``, ``end_id`` appended to every row where it is given."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = text_encoder(definition, end_id)
        for texts in batches:
            yield pa.array(list(encoded(texts.to_pylist())), pa.binary())

    return encode(text)
