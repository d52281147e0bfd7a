"""Time windows, count windows and whole-window functions per key.

Time windows are aligned to the epoch and half-open.  Sliding windows whose
size is a multiple of the slide are computed from slide-sized panes: a key's rows
of a stretch of time meet in one task, which finds the windows where the set of
panes changes and repeats each of them up to the next change.  A one hour window
every minute therefore shuffles each row about once, not sixty times.

Count windows number each key's rows in arrival order with the hot-key-safe
:func:`thermoscope.operators.running.running`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.operators.running import Count, First, Max, running

MS = 1000
US = 1000 * 1000

#: Window sizes in the stretch of time whose sliding windows one task computes. Rows near the end of a stretch
#: go to the next one too; shorter stretches repeat more rows, longer ones leave more of a busy key to one task.
SIZES_PER_STRETCH = 8


# ----------------------------------------------------------------------------
# summaries: for each column its value in a row and how the values of rows, or of panes, are merged
# ----------------------------------------------------------------------------


def _first_struct(order: list[str], fields: list[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(f) for f in fields])


def peak_summary(order: list[str]) -> dict[str, tuple[Column, str]]:
    """Largest timestamp and temperature (NaN wins), name and location of the first row in ``order``."""
    return {
        "timestamp": (F.col("timestamp"), "max"),
        "temperature": (F.col("temperature"), "max"),
        "_first": (_first_struct(order, ["name", "location"]), "min"),
    }


def first_last_summary(order: list[str]) -> dict[str, tuple[Column, str]]:
    """Smallest timestamp, first row's name, largest temperature (NaN wins), last row's location."""
    return {
        "timestamp": (F.col("timestamp"), "min"),
        "temperature": (F.col("temperature"), "max"),
        "_first": (_first_struct(order, ["name"]), "min"),
        "_last": (_first_struct(order, ["location"]), "max"),
    }


def _finish(df: DataFrame) -> DataFrame:
    cols = df.columns
    if "_first" in cols:
        df = df.withColumn("name", F.col("_first")["name"])
        if "location" in df.schema["_first"].dataType.fieldNames():
            df = df.withColumn("location", F.col("_first")["location"])
    if "_last" in cols:
        df = df.withColumn("location", F.col("_last")["location"])
    df = df.drop("_first", "_last")
    front = [c for c in df.columns if c not in ("timestamp", "name", "temperature", "location")]
    return df.select(*front, "timestamp", "name", "temperature", "location")


MERGE = {"max": F.max, "min": F.min, "sum": F.sum}


def _merged(summary: dict[str, tuple[Column, str]]) -> list[Column]:
    return [MERGE[how](value).alias(name) for name, (value, how) in summary.items()]


def _slide(readings: DataFrame, key: str, at: Column, summary: dict[str, tuple[Column, str]], size_us: int, slide_us: int) -> DataFrame:
    """Summarises rows in all windows that hold them; ``at`` is a row's time, ``_start`` the window's start.

    A window has the same panes as the one before it unless a pane enters or leaves, so the
    summaries are computed only at these starts.
    """
    stretch_us, reach_us = SIZES_PER_STRETCH * size_us, size_us - slide_us
    pane, stretch = at - F.pmod(at, F.lit(slide_us)), F.col("_stretch")
    first_start = pane - F.lit(reach_us)
    stretches = F.array_distinct(F.array(*(start - F.pmod(start, F.lit(stretch_us)) for start in (first_start, pane))))
    near = readings.withColumn("_stretch", F.explode(stretches)).repartition(key, "_stretch")
    enters_leaves = F.array_distinct(F.array(F.greatest(first_start, stretch), pane, pane + F.lit(slide_us)))
    changes = near.withColumn("_start", F.explode(enters_leaves)).withColumn("_held", F.col("_start").eqNullSafe(pane))
    # only at its own pane's start does a row bring its values
    values = [F.when(F.col("_held"), value).alias(name) for name, (value, _) in summary.items()]
    merged = {"_held": (F.col("_held"), "max")} | {name: (F.col(name), how) for name, (_, how) in summary.items()}
    changes = changes.select(key, "_stretch", "_start", "_held", *values).groupBy(key, "_stretch", "_start").agg(*_merged(merged))
    along = Window.partitionBy(key, "_stretch").orderBy("_start")
    inside = along.rangeBetween(0, reach_us)
    runs = changes.select(
        key, "_start", F.least(F.lead("_start").over(along), stretch + F.lit(stretch_us)).alias("_next"),
        *[MERGE[how](value).over(inside).alias(name) for name, (value, how) in merged.items()],
    )
    runs = runs.where(F.col("_held") & (F.col("_start").isNull() | (F.col("_start") < F.col("_next"))))
    starts = F.sequence(F.col("_start"), F.col("_next") - F.lit(slide_us), F.lit(slide_us))
    return runs.select(key, F.explode_outer(starts).alias("_start"), *summary)


def time_window_summary(
    readings: DataFrame,
    key: str,
    time_col: str,
    size_s: int,
    slide_s: int | None = None,
    summary: dict[str, tuple[Column, str]] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """Per key and window on a TIMESTAMP column: the summary columns over the window's rows.

    Adds ``window_start`` and ``window_end`` (TIMESTAMP).  Empty windows give no row.
    """
    slide_s = slide_s or size_s
    order = order or ["broker_ts", "partition", "offset"]
    summary = summary or peak_summary(order)
    us = F.unix_micros(F.col(time_col))
    slide_us, size_us = slide_s * US, size_s * US
    if size_s == slide_s:
        windows = readings.groupBy(key, (us - F.pmod(us, F.lit(slide_us))).alias("_start")).agg(*_merged(summary))
    elif size_s % slide_s == 0:
        windows = _slide(readings, key, us, summary, size_us, slide_us)
    else:
        k = -(-size_s // slide_s)
        base = us - F.pmod(us, F.lit(slide_us))
        fanned = readings.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).withColumn(
            "_start", base - F.col("_i").cast("bigint") * F.lit(slide_us)
        )
        fanned = fanned.where(F.col("_start") + F.lit(size_us) > us)
        windows = fanned.groupBy(key, "_start").agg(*_merged(summary))
    out = windows.select(
        key,
        F.timestamp_micros(F.col("_start")).alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        *[name for name in summary],
    )
    return _finish(out)


def epoch_window_start(ms: Column, size_ms: int) -> Column:
    """Start (epoch ms) of the aligned tumbling window holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


# ----------------------------------------------------------------------------
# whole-window functions on event time (epoch ms) windows
# ----------------------------------------------------------------------------


# The last epoch ms that a TIMESTAMP can hold is a little above this.
LAST_TIMESTAMP_MS = (1 << 63) // 1000 - (1 << 42)


def has_timestamp(ms: Column) -> Column:
    """Whether an epoch in ms, and windows about it, can be given as TIMESTAMP."""
    return ms.between(-LAST_TIMESTAMP_MS, LAST_TIMESTAMP_MS)


def _hour_windows(readings: DataFrame, size_ms: int) -> DataFrame:
    """Readings with the start of their window; those beyond the range of TIMESTAMP have none and are left out."""
    readings = readings.where(has_timestamp(F.col("timestamp")))
    start = epoch_window_start(F.col("timestamp"), size_ms)
    return readings.withColumn("_ws", start)


def _window_bounds(size_ms: int) -> list[Column]:
    return [
        F.timestamp_millis(F.col("_ws")).alias("window_start"),
        F.timestamp_millis(F.try_add(F.col("_ws"), F.lit(size_ms))).alias("window_end"),
    ]


def _finite(c: str) -> Column:
    return F.when(~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf"))), F.col(c))


def window_mean(readings: DataFrame, size_ms: int = 3600 * MS) -> DataFrame:
    """Per id and event-time window: readings, finite readings, mean of the finite temperatures."""
    w = _hour_windows(readings, size_ms)
    agg = w.groupBy("id", "_ws").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(_finite("temperature")).alias("finite"),
        F.avg(_finite("temperature")).alias("mean_temperature"),
    )
    return agg.select("id", *_window_bounds(size_ms), "readings", "finite", "mean_temperature")


def window_median(readings: DataFrame, size_ms: int = 3600 * MS) -> DataFrame:
    """Exact median of the finite temperatures per id and window (mean of the middle two when even).

    Spark's exact ``percentile`` keeps a value->count map per group and merges
    partial maps, so a window is never gathered as a list of rows.
    """
    w = _hour_windows(readings, size_ms)
    agg = w.groupBy("id", "_ws").agg(
        F.count(_finite("temperature")).alias("finite"),
        F.percentile(_finite("temperature"), F.lit(0.5)).alias("median_temperature"),
    )
    return agg.select("id", *_window_bounds(size_ms), "finite", "median_temperature")


def window_median_approx(readings: DataFrame, size_ms: int = 3600 * MS, accuracy: int = 10000) -> DataFrame:
    """Approximate median per id and window from a mergeable quantile summary.

    ``accuracy`` bounds the rank error to ``finite / accuracy``; the result is
    always one of the window's finite temperatures.
    """
    w = _hour_windows(readings, size_ms)
    agg = w.groupBy("id", "_ws").agg(
        F.count(_finite("temperature")).alias("finite"),
        F.percentile_approx(_finite("temperature"), F.lit(0.5), F.lit(accuracy)).alias("median_temperature"),
    )
    return agg.select("id", *_window_bounds(size_ms), "finite", "median_temperature")


# ----------------------------------------------------------------------------
# count windows and arrival-numbered window variants
# ----------------------------------------------------------------------------


def number_rows(readings: DataFrame, keys: list[str], order: list[str], name: str = "_r", splits: int | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (hot keys split across buckets)."""
    return running(readings, keys, order, {name: Count()}, splits=splits)


def count_window_tumbling(readings: DataFrame, n: int, order: list[str], key: str = "id", splits: int | None = None) -> DataFrame:
    """Consecutive groups of ``n`` rows per key in arrival order; incomplete tails emit nothing."""
    numbered = number_rows(readings, [key], order, splits=splits)
    groups = numbered.withColumn("window_index", F.floor((F.col("_r") - 1) / F.lit(n)).cast("bigint"))
    agg = groups.groupBy(key, "window_index").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("timestamp").alias("timestamp"),
        F.max("temperature").alias("temperature"),
        F.min_by(F.struct("name", "location"), F.col("_r")).alias("_first"),
    )
    return agg.where(F.col("_n") == n).select(
        key, "window_index", "timestamp", F.col("_first")["name"].alias("name"), "temperature",
        F.col("_first")["location"].alias("location"),
    )


def count_window_sliding(
    readings: DataFrame, n: int, slide: int, order: list[str], key: str = "id", splits: int | None = None
) -> DataFrame:
    """Every ``slide`` rows of a key, a summary of its last ``n`` rows (fewer at the start).

    Each row joins the ``ceil(n / slide)`` windows ending at the multiples of
    ``slide`` in ``[r, r + n - 1]``; a window is kept only if its end row exists.
    """
    needed = dict.fromkeys([key, *order, "timestamp", "name", "temperature", "location"])
    numbered = number_rows(readings.select(*needed), [key], order, splits=splits)
    r = F.col("_r")
    first_end = F.ceil(r / F.lit(slide)).cast("bigint") * F.lit(slide)
    ends = F.sequence(first_end, r + F.lit(n - 1), F.lit(slide).cast("bigint"))
    fanned = numbered.withColumn(
        "end_rank", F.explode(F.when(first_end <= r + F.lit(n - 1), ends).otherwise(F.array().cast("array<bigint>")))
    )
    agg = fanned.groupBy(key, "end_rank").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("_r").alias("_top"),
        F.max("timestamp").alias("timestamp"),
        F.max("temperature").alias("temperature"),
        F.min_by(F.struct("name", "location"), r).alias("_first"),
    )
    return agg.where(F.col("_top") == F.col("end_rank")).select(
        key, "end_rank", "readings", "timestamp", F.col("_first")["name"].alias("name"), "temperature",
        F.col("_first")["location"].alias("location"),
    )


def global_window_every(readings: DataFrame, n: int, order: list[str], key: str = "id", splits: int | None = None) -> DataFrame:
    """Cumulative summary of each key since its first row, reported after every ``n`` rows."""
    aggs = {
        "_r": Count(),
        "_ts": Max("timestamp"),
        "_max": Max("temperature"),
        "_first": First(F.struct("name", "location")),
    }
    out = running(readings, [key], order, aggs, splits=splits)
    return out.where(F.col("_r") % F.lit(n) == 0).select(
        key,
        F.col("_r").alias("rank"),
        F.col("_ts").alias("timestamp"),
        F.col("_first")["name"].alias("name"),
        F.col("_max").alias("temperature"),
        F.col("_first")["location"].alias("location"),
    )


def window_evict_last_n(
    readings: DataFrame, n: int, order: list[str], size_ms: int = 3600 * MS, splits: int | None = None
) -> DataFrame:
    """Per id and event-time window, aggregate only the last ``n`` rows in arrival order.

    Rows are numbered in arrival order; a row is kept when its number is above
    the window's row count minus ``n``, so eviction is a filter.
    """
    w = _hour_windows(readings, size_ms)
    numbered = number_rows(w, ["id", "_ws"], order, splits=splits)
    sizes = w.groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("_size"))
    kept = numbered.join(sizes, ["id", "_ws"]).where(F.col("_r") > F.col("_size") - F.lit(n))
    agg = kept.groupBy("id", "_ws").agg(
        F.count(F.lit(1)).alias("kept"),
        F.max("timestamp").alias("timestamp"),
        F.max("temperature").alias("temperature"),
    )
    return agg.select("id", F.timestamp_millis(F.col("_ws")).alias("window_start"), "kept", "timestamp", "temperature")


def window_early_fire(
    readings: DataFrame, every: int, order: list[str], size_ms: int = 3600 * MS, splits: int | None = None
) -> DataFrame:
    """Provisional peaks every ``every`` rows of a (id, window), then one final row.

    ``rows_so_far`` is the number of rows covered; ``temperature`` the running
    maximum (NaN once any is NaN).
    """
    w = _hour_windows(readings, size_ms)
    running_rows = running(w, ["id", "_ws"], order, {"_r": Count(), "_max": Max("temperature")}, splits=splits)
    provisional = running_rows.where(F.col("_r") % F.lit(every) == 0).select(
        "id", "_ws", F.col("_r").alias("rows_so_far"), F.lit(False).alias("is_final"), F.col("_max").alias("temperature")
    )
    final = w.groupBy("id", "_ws").agg(
        F.count(F.lit(1)).alias("rows_so_far"), F.lit(True).alias("is_final"), F.max("temperature").alias("temperature")
    )
    both = provisional.unionByName(final)
    return both.select("id", F.timestamp_millis(F.col("_ws")).alias("window_start"), "rows_so_far", "is_final", "temperature")
