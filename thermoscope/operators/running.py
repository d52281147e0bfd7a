"""Running (prefix) aggregates per key in a given order, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into
one task, so a key holding a third of the data becomes a third of the job on
one core.  Instead each row gets a deterministic range bucket of ``(key,
order)`` (see :mod:`thermoscope.operators.buckets`): a hot key spans many
buckets, small keys share one.  Each aggregate is an associative combine, so
the result for a row is

    combine(prefix of all earlier buckets of its key, running value inside its bucket)

Only keys that lie in several buckets need a prefix.  The prefix table has one
row for each of their buckets, at most twice as many as there are buckets, so it
is sent to all tasks and the rows themselves are shuffled once.

Aggregates are small objects with four column builders:

* ``local(frame)``   running value over the row's bucket frame
* ``part()``         the bucket's total, as a group aggregate
* ``prefix(c, w)``   fold of earlier buckets' totals over window ``w``
* ``combine(p, l, has_prefix, has_local)``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.operators.buckets import with_buckets
from thermoscope.session import splits as default_splits

BUCKET = "_b"
DIVIDED = "_divided"
POSITION = "_pos"


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


class Agg:
    """Base class of an associative running aggregate."""

    #: whether ``part`` needs the rows' positions in their bucket
    positional = False

    def local(self, frame: Window) -> Column:
        raise NotImplementedError

    def part(self) -> Column:
        raise NotImplementedError

    def prefix(self, c: Column, w: Window) -> Column:
        raise NotImplementedError

    def combine(self, p: Column, l: Column, has_prefix: Column, has_local: Column) -> Column:
        raise NotImplementedError


@dataclass
class Max(Agg):
    """Largest value so far (Spark ranks NaN highest, so a NaN sticks)."""

    expr: str | Column

    def local(self, frame):
        return F.max(_c(self.expr)).over(frame)

    def part(self):
        return F.max(_c(self.expr))

    def prefix(self, c, w):
        return F.max(c).over(w)

    def combine(self, p, l, has_prefix, has_local):
        return F.greatest(p, l)


@dataclass
class Min(Agg):
    """Smallest value so far (NaN only when every value is NaN)."""

    expr: str | Column

    def local(self, frame):
        return F.min(_c(self.expr)).over(frame)

    def part(self):
        return F.min(_c(self.expr))

    def prefix(self, c, w):
        return F.min(c).over(w)

    def combine(self, p, l, has_prefix, has_local):
        return F.least(p, l)


@dataclass
class Count(Agg):
    """Number of rows so far (or of non-null ``expr``)."""

    expr: str | Column | None = None

    def _e(self):
        return F.lit(1) if self.expr is None else _c(self.expr)

    def local(self, frame):
        return F.count(self._e()).over(frame)

    def part(self):
        return F.count(self._e())

    def prefix(self, c, w):
        return F.sum(c).over(w)

    def combine(self, p, l, has_prefix, has_local):
        return F.coalesce(p, F.lit(0)) + F.coalesce(l, F.lit(0))


@dataclass
class Sum(Agg):
    """Sum of a whole-number ``expr`` so far."""

    expr: str | Column

    def local(self, frame):
        return F.sum(_c(self.expr)).over(frame)

    def part(self):
        return F.sum(_c(self.expr))

    def prefix(self, c, w):
        return F.sum(c).over(w)

    def combine(self, p, l, has_prefix, has_local):
        return F.coalesce(p, F.lit(0)) + F.coalesce(l, F.lit(0))


@dataclass
class First(Agg):
    """Value of the key's first row in order (nulls included)."""

    expr: str | Column
    positional = True

    def local(self, frame):
        return F.first(_c(self.expr)).over(frame)

    def part(self):
        return F.min_by(_c(self.expr), F.col(POSITION))

    def prefix(self, c, w):
        return F.first(c).over(w)

    def combine(self, p, l, has_prefix, has_local):
        return F.when(has_prefix, p).otherwise(l)


@dataclass
class Last(Agg):
    """Value of the latest row so far."""

    expr: str | Column
    positional = True

    def local(self, frame):
        return F.last(_c(self.expr)).over(frame)

    def part(self):
        return F.max_by(_c(self.expr), F.col(POSITION))

    def prefix(self, c, w):
        return F.last(c).over(w)

    def combine(self, p, l, has_prefix, has_local):
        return F.when(has_local, l).otherwise(p)


@dataclass
class Best(Agg):
    """The whole ``payload`` of the row with the highest (or lowest) ``key``; ties go to the earliest.

    The result is a struct ``(k, v)``; ``v`` is the payload.
    """

    payload: Column
    key: Column
    highest: bool = True
    positional = True

    def _pair(self):
        return F.struct(self.key.alias("k"), self.payload.alias("v"))

    def local(self, frame):
        if self.highest:
            return F.max_by(self._pair(), F.struct(self.key, -F.col(POSITION))).over(frame)
        return F.min_by(self._pair(), F.struct(self.key, F.col(POSITION))).over(frame)

    def part(self):
        if self.highest:
            return F.max_by(self._pair(), F.struct(self.key, -F.col(POSITION)))
        return F.min_by(self._pair(), F.struct(self.key, F.col(POSITION)))

    def prefix(self, c, w):
        if self.highest:
            return F.max_by(c, F.struct(c["k"], -F.col(BUCKET))).over(w)
        return F.min_by(c, F.struct(c["k"], F.col(BUCKET))).over(w)

    def combine(self, p, l, has_prefix, has_local):
        earlier_wins = (p["k"] >= l["k"]) if self.highest else (p["k"] <= l["k"])
        return F.when(~has_local, p).when(has_prefix & earlier_wins, p).otherwise(l)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: dict[str, Agg],
    inclusive: bool = True,
    splits: int | None = None,
) -> DataFrame:
    """Add one column per aggregate: its value over the key's rows up to each row.

    ``inclusive=False`` excludes the row itself (the value over strictly earlier
    rows; null or 0 for a key's first row).  ``order`` names ascending columns
    that must be unique within a key for results to be deterministic.
    ``keys=[]`` runs over the whole frame.
    """
    spark = df.sparkSession
    n = default_splits(spark, splits)
    order_cols = [F.col(o) for o in order]
    key_cols = [F.col(k) for k in keys]

    bucketed, gathered = with_buckets(df, keys, order, n, BUCKET, DIVIDED)
    bucket_window = Window.partitionBy(*key_cols, F.col(BUCKET)).orderBy(*order_cols)
    position = F.row_number().over(bucket_window)

    frame = bucket_window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = gathered.withColumn(POSITION, position).select(
        "*",
        *[agg.local(frame).alias(f"_l_{name}") for name, agg in aggs.items()],
        F.count(F.lit(1)).over(frame).alias("_l_n"),
    )
    if n == 1:  # one bucket has no earlier ones to add
        return local.select(*df.columns, *[F.col(f"_l_{name}").alias(name) for name in aggs])

    # without positions, most of the summary is done before its shuffle
    rows = gathered if any(agg.positional for agg in aggs.values()) else bucketed
    summary = rows.where(DIVIDED).withColumn(POSITION, position).groupBy(*key_cols, F.col(BUCKET)).agg(
        *[agg.part().alias(f"_p_{name}") for name, agg in aggs.items()],
        F.count(F.lit(1)).alias("_p_n"),
    )
    earlier = Window.partitionBy(*key_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {k: f"_k_{i}" for i, k in enumerate(keys)}
    prefix = summary.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.col(BUCKET).alias("_kb"),
        *[agg.prefix(F.col(f"_p_{name}"), earlier).alias(f"_q_{name}") for name, agg in aggs.items()],
        F.sum("_p_n").over(earlier).alias("_q_n"),
    )
    cond = [local[k].eqNullSafe(prefix[renamed[k]]) for k in keys] + [local[BUCKET] == prefix["_kb"]]
    joined = local.join(F.broadcast(prefix), cond, "left")

    has_prefix = F.coalesce(F.col("_q_n"), F.lit(0)) > 0
    has_local = F.col("_l_n") > 0
    out = joined.select(
        *df.columns,
        *[
            agg.combine(F.col(f"_q_{name}"), F.col(f"_l_{name}"), has_prefix, has_local).alias(name)
            for name, agg in aggs.items()
        ],
    )
    return out
