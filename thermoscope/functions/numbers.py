"""Number parsing and formatting rules for reading fields.

Parsing is pattern-checked before casting, because Spark's cast is more
permissive than the readings' grammar (it trims spaces, accepts ``inf`` and
``1d``).  Formatting reproduces the JVM's ``Double.toString`` text with the
shortest round-tripping digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoscope.functions.text import col_of, trim_control

# An optional sign and decimal digits.
LONG_PATTERN = r"^[+-]?[0-9]+\z"
# Sign, digits with at most one point, optional exponent; or NaN; or signed Infinity.
DOUBLE_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def parse_long(c: str | Column) -> Column:
    """BIGINT when the text is exactly a signed decimal integer in range, else null."""
    value = col_of(c)
    return F.when(value.rlike(LONG_PATTERN), value.try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """DOUBLE when the text follows the number grammar, else null.

    Magnitudes beyond the DOUBLE range become +/-Infinity.
    """
    value = col_of(c)
    return F.when(value.rlike(DOUBLE_PATTERN), value.try_cast("double"))


def parse_double_padded(c: str | Column) -> Column:
    """As :func:`parse_double`, ignoring U+0000..U+0020 around the number."""
    return parse_double(trim_control(c))


def temperature_order(c: str | Column) -> Column:
    """Sort key for temperatures: NaN above every number, equal to NaN; -0.0 below 0.0.

    Spark orders NaN last already but treats -0.0 and 0.0 as equal, so a flag
    that is false only for negative zero breaks that tie.
    """
    t = col_of(c)
    negative_zero = (t == 0.0) & t.cast("string").startswith("-")
    return F.struct(t.alias("t"), (~negative_zero).alias("z"))


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_replace(F.regexp_replace(text, "E.*\\z", ""), "[-.]", "")
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+\\z", ""))


def _layout_digits(digits: Column, exp: Column, t: Column) -> Column:
    """Place significant ``digits`` with decimal exponent ``exp`` in ``Double.toString`` layout."""
    n = F.length(digits)
    a = F.abs(t)
    head = F.when(n > exp + 1, digits.substr(F.lit(1), exp + 1)).otherwise(F.rpad(digits, exp + 1, "0"))
    tail = F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0"))
    plain_pos = F.concat(head, F.lit("."), tail)
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci = F.concat(
        digits.substr(1, 1),
        F.lit("."),
        F.when(n > 1, digits.substr(F.lit(2), n)).otherwise(F.lit("0")),
        F.lit("E"),
        exp.cast("string"),
    )
    return (
        F.when((a >= 1e-3) & (a < 1e7) & (exp >= 0), plain_pos)
        .when((a >= 1e-3) & (a < 1e7), plain_neg)
        .otherwise(sci)
    )


def jvm_double_text(c: str | Column) -> Column:
    """Text of a DOUBLE as the JVM writes it, with the shortest round-tripping digits.

    37 gives ``37.0``; magnitudes below 0.001 or from 10^7 use ``1.0E7`` form;
    ``NaN``, ``Infinity``, ``-Infinity`` and ``-0.0`` are kept as words/signs.
    Spark's cast already writes this layout; its digits are only longer than
    needed when it prints 16 or more of them or for subnormal magnitudes, so
    only those rows try shorter precisions (evaluated lazily inside the CASE).
    """
    t = col_of(c)
    cast = t.cast("string")
    candidates = []
    for p in range(0, 17):
        sci = F.format_string(f"%.{p}e", t)
        candidates.append(F.when(sci.try_cast("double") == t, F.concat(
            F.when(t < 0, F.lit("-")).otherwise(F.lit("")),
            _layout_digits(
                F.concat(
                    F.regexp_extract(sci, r"^-?([0-9])", 1),
                    F.regexp_replace(F.regexp_extract(sci, r"^-?[0-9]\.?([0-9]*)e", 1), "0+\\z", ""),
                ),
                F.regexp_extract(sci, r"e([+-][0-9]+)\z", 1).cast("int"),
                t,
            ),
        )))
    shortest = F.coalesce(*candidates, cast)
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        ~F.isnan(t)
        & (F.abs(t) != F.lit(float("inf")))
        & ((_significant_digits(cast) >= 16) | ((t != 0.0) & (F.abs(t) < F.lit(2.2250738585072014e-308)))),
        shortest,
    ).otherwise(cast)
