"""Deterministic range buckets over a sort key, for splitting hot keys.

A bounded sample of the sort key is drawn once, ``splits - 1`` boundaries are
taken from it on the driver, and rows of the keys at these boundaries get their bucket by binary search in
the constant array of boundaries (about log2(splits) comparisons per row).  Because the bucket is a pure
function of the row, every plan branch and every task retry agrees on it, and
no range exchange is needed.

The input is checkpointed once first (to the cluster's checkpoint folder), so
the count, the sample and the main job read it instead of recomputing its
upstream parse and shuffles three times.

Larger tables get more buckets, so a bucket never holds much more than
``ROWS_PER_BUCKET`` rows.  Only keys at a boundary can lie in several buckets:
at most as many as there are boundaries.  They are marked, so that what joins
the parts of a key handles these few only.  All other keys lie whole in bucket 0, without a search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from thermoscope.session import checkpoint_root
from thermoscope.session import splits as default_splits

# Rows sampled per wanted bucket; more gives more even buckets.
SAMPLE_PER_BUCKET = 20
ROWS_PER_BUCKET = 200_000


def _literal(values: tuple, names: list[str], types: list) -> Column:
    return F.struct(*[F.lit(v).cast(t).alias(n) for v, n, t in zip(values, names, types)])


def sample_boundaries(df: DataFrame, columns: list[str], splits: int, seed: int = 17) -> list[tuple]:
    """Ascending boundary tuples of ``columns`` from a bounded sample, for ``splits`` buckets or more if the table is large."""
    if splits <= 1:
        return []
    total = df.count()
    if total == 0:
        return []
    splits = max(splits, -(-total // ROWS_PER_BUCKET))
    wanted = SAMPLE_PER_BUCKET * splits
    fraction = min(1.0, wanted / total)
    sample = df.select(*columns).sample(fraction=fraction, seed=seed).limit(4 * wanted).collect()
    keys = sorted((tuple(r) for r in sample), key=_sort_key)
    if not keys:
        return []
    step = len(keys) / splits
    picks = []
    for i in range(1, splits):
        k = keys[min(len(keys) - 1, int(i * step))]
        if not picks or _sort_key(k) > _sort_key(picks[-1]):
            picks.append(k)
    return picks


def _sort_key(values: tuple) -> tuple:
    # nulls first, as Spark orders struct fields
    return tuple((v is not None, v if v is not None else 0) for v in values)


def bucket_of(row: Column, boundaries: list[tuple], names: list[str], types: list) -> Column:
    """Bucket index of ``row``: the number of boundaries that are <= row.

    Binary search in one constant array by halving steps, so the expression has the
    same size for any number of buckets.
    """
    if not boundaries:
        return F.lit(0)
    bounds = F.array(*[_literal(b, names, types) for b in boundaries])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: F.when(
            (found + step <= len(boundaries)) & (F.get(bounds, found + step - 1) <= row), found + step
        ).otherwise(found),
    )


def with_buckets(df: DataFrame, keys: list[str], order: list[str], splits: int, name: str = "_b", divided: str = "_divided") -> tuple[DataFrame, DataFrame]:
    """Add ``name``, the row's bucket within its key, in ``order``, and ``divided``: whether the key may lie in several.

    The second frame has the same rows, spread over enough tasks for steps that need the rows of a
    key and bucket together.
    """
    if splits <= 1:
        whole = df.withColumns({name: F.lit(0), divided: F.lit(False)})
        return whole, whole
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    columns = [*keys, *order]
    boundaries = sample_boundaries(df, columns, splits)
    types = [df.schema[c].dataType for c in columns]
    row = F.struct(*[F.col(c).alias(c) for c in columns])
    parted = F.lit(bool(boundaries))
    if keys and boundaries:
        ends = {b[: len(keys)] for b in boundaries}
        parted = F.struct(*[F.col(k).alias(k) for k in keys]).isin([_literal(e, keys, types) for e in ends])
        if len(keys) == 1 and types[0] == StringType():  # much faster than comparing structs
            known = F.col(keys[0]).isin([e for e, in ends if e is not None])
            parted = F.when(F.col(keys[0]).isNull(), F.lit((None,) in ends)).otherwise(known)
    bucketed = df.withColumn(divided, parted).withColumn(name, F.when(F.col(divided), bucket_of(row, boundaries, columns, types)).otherwise(0))
    if len(boundaries) < default_splits(df.sparkSession):
        return bucketed, bucketed
    return bucketed, bucketed.repartition(len(boundaries) + 1, *keys, name)
