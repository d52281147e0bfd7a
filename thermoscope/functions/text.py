r"""String column expressions shared by the parsers and the tokenizer.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.  Where a pattern is needed elsewhere it ends with
``\z``, not ``$``: in Java regexes ``$`` also matches before a final line
terminator, which would misread lines ending in ``\r``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 count as blank and are trimmed, as the JVM's String.trim does.
# Trimming uses Spark's character-set trim, which needs no regular expression.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: str | Column) -> Column:
    """Strip U+0000..U+0020 from both ends (Spark's one-argument ``trim`` only strips spaces)."""
    return F.trim(col_of(c), F.lit(CONTROL_CHARS))


def has_content(c: str | Column) -> Column:
    """True when the text holds a character outside U+0000..U+0020; false for null."""
    return F.coalesce(F.length(trim_control(c)) > 0, F.lit(False))


def split_keep_inner(c: str | Column, sep: str) -> Column:
    """Split at every ``sep`` and drop trailing empty pieces, like the JVM's ``String.split``.

    An empty string gives one empty piece; a string made only of separators gives none.
    ``sep`` must be a single literal character.
    """
    value = col_of(c)
    escaped = "\\" + sep if sep in r".$^{[(|)*+?\]" else sep
    stripped = F.rtrim(value, F.lit(sep))
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, escaped, -1))
    )
