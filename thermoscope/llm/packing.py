"""Packing of token sequences by vector bin packing with the dot-product heuristic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 1024
PIECE = "start long, length long, ids binary, example_tokens long, sequence_id long, offset long"


class Piece:
    """Ids ``start`` to ``start + length`` of one example; the example's last ids bear loss."""

    __slots__ = ("example", "start", "length")

    def __init__(self, example: tuple, start: int, length: int):
        self.example, self.start, self.length = example, start, length

    @property
    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.example[2]))

    def cut(self, length: int) -> "Piece":
        """Takes the first ``length`` ids off and returns them."""
        head = Piece(self.example, self.start, length)
        self.start += length
        self.length -= length
        return head


class Packer:
    """Fills sequences under limits on tokens, segments and loss-bearing tokens.

    Examples wait in a window. The open sequence takes the waiting piece that fits
    and whose (tokens, segments, loss) has the largest dot product with the room
    left, all as shares of the limits. When none fits, the longest is cut to fill
    the room (``cut``), so that a sequence ends full unless another limit stops it.
    A sequence that can't be filled is dealt into lengths that are powers of two.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, cut: bool):
        self.limits = np.array([max_tokens, max_segments, max_loss], dtype=float)
        self.max_tokens, self.max_segments, self.max_loss, self.cut = max_tokens, max_segments, max_loss, cut
        self.waiting: list[Piece] = []

    def add(self, key, ids: bytes, loss_tokens: int | None) -> Iterator[list[Piece]]:
        """Takes an example in; sequences that its own ids fill are returned at once."""
        n = len(ids) // 4
        loss = n if loss_tokens is None else min(max(loss_tokens, 0), n)
        rest = Piece((key, ids, n - loss), 0, n)
        most = min(self.max_tokens, self.max_loss)
        while rest.length > most:
            if most == self.max_tokens:
                yield [rest.cut(most)]
            else:
                self.waiting.append(rest.cut(most))
        if rest.length:
            self.waiting.append(rest)

    def fill(self, last: bool) -> Iterator[list[Piece]]:
        """Sequences from the waiting pieces; unless ``last``, those that can't fill one wait on."""
        pieces, self.waiting = self.waiting, []
        lengths = np.array([p.length for p in pieces], dtype=np.int64)
        losses = np.array([p.loss for p in pieces], dtype=np.int64)
        left = int(lengths.sum())
        while left and (last or left >= self.max_tokens):
            sequence, tokens, loss = [], self.max_tokens, self.max_loss
            while tokens and len(sequence) < self.max_segments:
                room = np.array([tokens, self.max_segments - len(sequence), loss]) / self.limits**2
                fits = (lengths > 0) & (lengths <= tokens) & (losses <= loss)
                fit = np.where(fits, room[0] * lengths + room[1] + room[2] * losses, -1.0)
                i = int(fit.argmax())
                if fits[i]:
                    piece = Piece(pieces[i].example, pieces[i].start, pieces[i].length)
                    lengths[i] = losses[i] = 0
                else:
                    i = int(lengths.argmax())
                    whole = pieces[i]
                    most = min(tokens, max(0, whole.example[2] - whole.start) + loss)
                    if not self.cut or not lengths[i] or not most:
                        break
                    piece = whole.cut(most)
                    lengths[i], losses[i] = whole.length, whole.loss
                sequence.append(piece)
                tokens, loss, left = tokens - piece.length, loss - piece.loss, left - piece.length
            yield from self._close(sequence)
        self.waiting = [p for p, n in zip(pieces, lengths) if n]

    def _close(self, sequence: list[Piece]) -> Iterator[list[Piece]]:
        length = sum(p.length for p in sequence)
        if not self.cut or length == self.max_tokens:
            yield sequence
            return
        while sequence:
            room = 1 << (length.bit_length() - 1)
            length -= room
            part = []
            while room:
                piece = sequence[0] if sequence[0].length > room else sequence.pop(0)
                part.append(piece.cut(room) if piece.length > room else piece)
                room -= part[-1].length
            yield part


def pack(
    examples: DataFrame,
    key: str = "doc_id",
    ids: Column | str = "ids",
    loss_tokens: Column | str | None = None,
    max_tokens: int = 2048,
    max_segments: int = 128,
    max_loss: int | None = None,
    cut: bool = True,
    encode=None,
) -> DataFrame:
    """Packs every id of ``examples`` into sequences and returns one row for each piece.

    ``ids`` holds little-endian unsigned 32-bit integers; ``loss_tokens`` says how
    many of an example's last ids bear loss (null or not given: all). With ``cut``
    off, only examples beyond a limit are cut, and sequences may end short. With
    ``encode``, which makes a function from a list of texts to their ids inside a task,
    ``ids`` holds texts instead.

    Returns ``key`` and start, length, ids, example_tokens, sequence_id and offset
    (the place in its sequence). Each task packs the rows it holds, a window at a
    time, so nothing is shuffled, and a task that runs again gives the same
    sequences. An example with null or no ids has no piece. Repeated rows are
    packed each by itself. Other columns of ``examples`` are not read.
    """
    limits = (max_tokens, max_segments, max_tokens if max_loss is None else max_loss, cut)
    if min(limits[:3]) < 1:
        raise ValueError("each limit must be 1 or more")
    rows = examples.select(
        F.col(key).alias("key"),
        (F.col(ids) if isinstance(ids, str) else ids).alias("ids"),
        (F.lit(None) if loss_tokens is None else F.col(loss_tokens) if isinstance(loss_tokens, str) else loss_tokens)
        .cast("long").alias("loss_tokens"),
    )
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(*limits)
        sequence_id = TaskContext.get().partitionId() << 33
        kind = None
        ids_of = encode() if encode else lambda ids: ids

        def rows_of(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence_id
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    name, data, _ = p.example
                    yield name, p.start, p.length, data[4 * p.start : 4 * (p.start + p.length)], len(data) // 4, sequence_id, offset
                    offset += p.length
                sequence_id += 1

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["key", "start", "length", "ids", "example_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for b in batches:
            kind = b.schema.field("key").type
            for at in range(0, b.num_rows, WINDOW):
                part = b.slice(at, WINDOW)
                done = []
                names, values, losses = (part.column(i).to_pylist() for i in range(3))
                for name, data, loss in zip(names, ids_of(values), losses):
                    done += rows_of(packer.add(name, data or b"", loss))
                done += rows_of(packer.fill(last=False))
                if done:
                    yield batch(done)
        done = list(rows_of(packer.fill(last=True)))
        if done:
            yield batch(done)

    return rows.mapInArrow(run, f"key {key_type}, {PIECE}").withColumnRenamed("key", key)
