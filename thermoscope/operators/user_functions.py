"""Caller-supplied functions over tables or streams, run as Arrow-batched Python.

Use column expressions when the logic can be written with them; these entry
points exist for logic that cannot.  All of them keep Spark's partitioning:
no function ever receives a whole key or the whole table.

They run through ``mapInArrow`` and convert batches themselves, because the
pandas conversion of ``mapInPandas`` turns a NaN temperature into null.
Row functions see Python values (NaN stays ``float('nan')``, null is ``None``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from thermoscope.operators.buckets import with_buckets
from thermoscope.session import splits as default_splits


def _struct(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _frame_to_batch(frame: pd.DataFrame, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """pandas -> Arrow keeping NaN as NaN (not null) in floating columns."""
    arrays = []
    for field in arrow_schema:
        values = frame[field.name]
        if pa.types.is_floating(field.type):
            arrays.append(pa.array(values.to_numpy(dtype="float64"), type=field.type, from_pandas=False))
        else:
            arrays.append(pa.array(values, type=field.type, from_pandas=True))
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def user_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """One output row per input row: ``fn`` maps a pandas batch to a batch of equal length.

    Floating columns keep NaN both ways; a null float reaches ``fn`` as NaN.
    """
    out_schema = _struct(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            out = fn(frame)
            if len(out) != len(frame):
                raise ValueError("a one-to-one function must return one row per input row")
            yield _frame_to_batch(out.reset_index(drop=True), arrow_schema)

    return df.mapInArrow(run, out_schema)


class FlatMapper(Protocol):
    def open(self) -> None: ...

    def flat_map(self, row: dict[str, Any]) -> list[dict[str, Any]]: ...

    def close(self) -> None: ...


def user_flat_map(df: DataFrame, factory: Callable[[], FlatMapper], schema: StructType | str) -> DataFrame:
    """Zero or more rows per input row, with ``open``/``close`` once per task.

    ``factory`` builds a fresh mapper inside each task (connections, models);
    ``close`` runs even when the task fails.
    """
    out_schema = _struct(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = factory()
        mapper.open()
        try:
            for batch in batches:
                rows: list[dict[str, Any]] = []
                for record in batch.to_pylist():
                    rows.extend(mapper.flat_map(record))
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
        finally:
            mapper.close()

    return df.mapInArrow(run, out_schema)


def user_route(df: DataFrame, route: Callable[[pd.DataFrame], pd.Series], outputs: list[str], column: str = "output") -> DataFrame:
    """Label each row with the output name that ``route`` (a batch -> names function) picks."""
    schema = StructType(df.schema.fields + StructType.fromDDL(f"{column} string").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = route(batch.to_pandas())
            unknown = set(names.unique()) - set(outputs)
            if unknown:
                raise ValueError(f"unknown outputs {sorted(unknown)}")
            yield batch.append_column(column, pa.array(list(names), type=pa.string()))

    return df.mapInArrow(run, schema)


def user_process(df: DataFrame, route: Callable[[pd.DataFrame], pd.Series], outputs: list[str]) -> dict[str, DataFrame]:
    """Send each row to one named output chosen by ``route``.

    Returns one DataFrame per output name over one routing pass; write them
    together (for example from ``foreachBatch`` over a persisted batch) to read
    the input once.
    """
    routed = user_route(df, route, outputs, "_output")
    return {name: routed.where(F.col("_output") == name).drop("_output") for name in outputs}


def _values(column: pa.Array) -> list[Any]:
    """What ``to_pylist`` gives, in a tenth of its time for text and for numbers without nulls."""
    kind = column.type
    if pa.types.is_string(kind) or (not column.null_count and (pa.types.is_integer(kind) or pa.types.is_floating(kind))):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _rows(batch: pa.RecordBatch, group: list[str], fields: list[str]) -> Iterator[tuple[tuple, dict[str, Any]]]:
    """The values of ``group`` and the row of ``fields`` that a reducer gets, for each row."""
    keys = zip(*(_values(batch.column(g)) for g in group))
    rows = zip(*(_values(batch.column(f)) for f in fields))
    return ((here, dict(zip(fields, row))) for here, row in zip(keys, rows))


def _fold_in_order(df, group, order, fields, reducer, out_schema) -> DataFrame:
    """Folds rows whose groups lie whole in partitions; ``_before``, if given, is what a group starts from."""
    rest = [c for c in df.columns if c not in (*fields, "_b", "_divided", "_before")]
    schema = StructType([df.schema[c] for c in rest] + [out_schema[f] for f in fields])
    types = [to_arrow_schema(out_schema).field(f).type for f in fields]
    has_before = "_before" in df.columns

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None
        acc: dict[str, Any] | None = None
        for batch in batches:
            out = []
            for i, (here, row) in enumerate(_rows(batch, group, fields)):
                if here != current:
                    current, acc = here, batch.column("_before")[i].as_py() if has_before else None
                acc = row if acc is None else reducer(acc, row)
                out.append(acc)
            results = [pa.array([acc[f] for acc in out], type=t) for f, t in zip(fields, types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *results], names=[*rest, *fields])

    return df.sortWithinPartitions(*group, *order).mapInArrow(fold, schema)


def _bucket_results(df, group, order, fields, reducer, out_schema) -> DataFrame:
    """One row for each group, with the result of all its rows in ``_result``."""
    schema = StructType([*(df.schema[g] for g in group), StructField("_result", out_schema)])
    arrow_schema = to_arrow_schema(schema)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None
        acc: dict[str, Any] = {}
        for batch in batches:
            done = []
            for here, row in _rows(batch, group, fields):
                starts = here != current
                if starts and current is not None:
                    done.append({**dict(zip(group, current)), "_result": acc})
                current, acc = here, row if starts else reducer(acc, row)
            yield pa.RecordBatch.from_pylist(done, schema=arrow_schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{**dict(zip(group, current)), "_result": acc}], schema=arrow_schema)

    return df.sortWithinPartitions(*group, *order).select(*group, *fields).mapInArrow(total, schema)


def user_reduce(
    df: DataFrame,
    key: str,
    order: list[str],
    fields: list[str],
    reducer: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]],
    schema: StructType | str,
    splits: int | None = None,
    associative: bool = False,
) -> DataFrame:
    """Running fold of each key's rows in ``order`` with ``reducer(acc, row) -> acc``.

    Emits, for every row, the key's result so far in the ``fields`` of ``schema``.
    By default a key's rows pass through one task in order, which holds only the
    result so far.  State that the reducer is ``associative`` to split hot keys: rows
    get deterministic range buckets of (key, order), and each bucket folds its rows in
    order.  For the few keys that lie in several buckets, the buckets' results are found
    first and folded per key, so that each bucket starts from the result of the earlier ones.
    Associativity is what lets a hot key be split; the reducers this library
    ships (max, min, first, last) all are.
    """
    n = default_splits(df.sparkSession, splits)
    out_schema = _struct(schema)
    if not associative:
        return _fold_in_order(df.repartition(n, key), [key], order, fields, reducer, out_schema)
    bucketed, gathered = with_buckets(df, [key], order, n, "_b", "_divided")
    if gathered is bucketed:
        gathered = bucketed.repartition(n, key, "_b")
    group = [key, "_b"]
    results = _bucket_results(gathered.where("_divided"), group, order, fields, reducer, out_schema)
    before_schema = StructType([StructField("_key", df.schema[key].dataType), StructField("_kb", results.schema["_b"].dataType), StructField("_before", out_schema)])
    before_arrow = to_arrow_schema(before_schema)

    def before(parts: pa.Table) -> pa.Table:
        acc: dict[str, Any] | None = None
        rows = []
        for part in sorted(parts.to_pylist(), key=lambda r: r["_b"]):
            rows.append({"_key": part[key], "_kb": part["_b"], "_before": acc})
            acc = part["_result"] if acc is None else reducer(acc, part["_result"])
        return pa.Table.from_pylist(rows, schema=before_arrow)

    earlier = results.groupBy(key).applyInArrow(before, before_schema)
    same_bucket = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_b") == F.col("_kb"))
    started = gathered.join(F.broadcast(earlier), same_bucket, "left").drop("_key", "_kb")
    return _fold_in_order(started, group, order, fields, reducer, out_schema)
