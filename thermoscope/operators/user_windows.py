"""Event-time windows that run a caller's Python: an aggregate of its own, or a function of all rows.

Windows are aligned to the epoch and half-open. Callers get rows as dicts of Python values, so pass only
the columns that they need. Rows whose time is beyond the range of TIMESTAMP have no window.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermoscope.operators.user_functions import _struct
from thermoscope.operators.windows import _hour_windows, _window_bounds

#: windows that a task aggregates side by side before it passes their partial results on
OPEN_WINDOWS = 20_000
#: rows of an output batch
BATCH_ROWS = 10_000

Record = dict[str, Any]


class WindowAggregate(Protocol):
    """Partial results are plain Python data. Neither the order of rows nor how they are split may matter."""

    def create(self) -> Any: ...

    def add(self, partial: Any, row: Record) -> Any: ...

    def merge(self, left: Any, right: Any) -> Any: ...

    def finish(self, partial: Any) -> Record: ...


class Window(NamedTuple):
    """A key's window, with bounds in epoch ms."""

    key: tuple
    start: int
    end: int


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[Record], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema=schema)


def aggregate_windows(
    readings: DataFrame,
    key: Callable[[Record], tuple],
    key_schema: StructType | str,
    aggregate: WindowAggregate,
    schema: StructType | str,
    size_ms: int = 3600 * 1000,
) -> DataFrame:
    """Summarises each window of a caller's key with a caller's aggregate.

    ``key`` gives the values of ``key_schema`` for a row, ``aggregate.finish`` those of ``schema``. Every
    task first aggregates its own rows; only partial results are shuffled and merged, so that a busy
    window is spread over all tasks.
    """
    keys, result = _struct(key_schema), _struct(schema)
    names = keys.fieldNames()
    partial_schema = StructType([*keys.fields, *_struct("_ws bigint, _partial binary").fields])
    final_schema = StructType([*keys.fields, *_struct("_ws bigint").fields, *result.fields])
    partial_arrow, final_arrow = to_arrow_schema(partial_schema), to_arrow_schema(final_schema)

    def records(partials: dict[tuple, Any]) -> Iterator[Record]:
        for (values, start), partial in partials.items():
            yield {**dict(zip(names, values)), "_ws": start, "_partial": pickle.dumps(partial)}

    def aggregated(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        partials: dict[tuple, Any] = {}
        for row in _rows(batches):
            window = key(row), row.pop("_ws")
            if window not in partials:
                if len(partials) == OPEN_WINDOWS:
                    yield from records(partials)
                    partials = {}
                partials[window] = aggregate.create()
            partials[window] = aggregate.add(partials[window], row)
        yield from records(partials)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for window, rows in groupby(_rows(batches), lambda row: [row[name] for name in (*names, "_ws")]):
            total = pickle.loads(next(rows)["_partial"])
            for row in rows:
                total = aggregate.merge(total, pickle.loads(row["_partial"]))
            yield {**dict(zip((*names, "_ws"), window)), **aggregate.finish(total)}

    partials = _hour_windows(readings, size_ms).mapInArrow(lambda b: _batches(aggregated(b), partial_arrow), partial_schema)
    together = partials.repartition(*names, "_ws").sortWithinPartitions(*names, "_ws")
    out = together.mapInArrow(lambda b: _batches(merged(b), final_arrow), final_schema)
    return out.select(*names, *_window_bounds(size_ms), *result.fieldNames())


def process_windows(
    readings: DataFrame,
    keys: list[str],
    order: list[str],
    process: Callable[[Window, Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
    size_ms: int = 3600 * 1000,
) -> DataFrame:
    """Hands each window's rows, one after another in ``order``, to a caller's function that gives any number of rows.

    Rows come from a sort that spills to disk and results leave in batches, so a window need not fit
    in memory. As the function sees a window in order, one task runs through it; use
    :func:`aggregate_windows` where partial results can be merged.
    """
    result = _struct(schema)
    final_schema = StructType([*(readings.schema[k] for k in keys), *_struct("_ws bigint").fields, *result.fields])
    final_arrow = to_arrow_schema(final_schema)

    def processed(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for values, rows in groupby(_rows(batches), lambda row: [row[name] for name in (*keys, "_ws")]):
            window = Window(tuple(values[:-1]), values[-1], values[-1] + size_ms)
            for row in process(window, rows):
                yield {**row, **dict(zip((*keys, "_ws"), values))}

    together = _hour_windows(readings, size_ms).repartition(*keys, "_ws").sortWithinPartitions(*keys, "_ws", *order)
    out = together.mapInArrow(lambda b: _batches(processed(b), final_arrow), final_schema)
    return out.select(*keys, *_window_bounds(size_ms), *result.fieldNames())
