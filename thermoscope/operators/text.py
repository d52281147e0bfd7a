"""Tokenizing lines on single spaces and counting words, in batch and running form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.text import split_keep_inner
from thermoscope.operators.rolling import running_count


def tokenize(lines: DataFrame, sep: str = " ") -> DataFrame:
    """One row per token with its 0-based position in the line.

    Split at every ``sep`` and drop trailing empty tokens: an empty line gives one
    empty token, a line of only separators none, and leading or doubled
    separators give empty tokens.  Case, punctuation, tabs and Unicode form stay.
    """
    return lines.select(
        "path",
        "line_no",
        F.posexplode(split_keep_inner(F.col("value"), sep)).alias("pos", "token"),
    )


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per exact token text, empty token included (map-side combined)."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count_running(tokens: DataFrame, splits: int | None = None) -> DataFrame:
    """After each non-empty token, in (path, line_no, pos) order, that word's count so far.

    Frequent words are split across range buckets, so no word's occurrences
    are counted in a single task.
    """
    words = tokens.where(F.col("token") != "").withColumnRenamed("token", "word")
    return running_count(words, ["word"], ["path", "line_no", "pos"], name="count", splits=splits).select(
        "path", "line_no", "pos", "word", "count"
    )
