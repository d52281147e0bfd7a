"""Landed text files of readings: line tables, blank filtering and parsing.

Two layouts are landed: ``basic`` files hold ``id,timestamp,temperature`` with
epoch-second timestamps, ``full`` files hold all five fields.  A line table has
columns (path, line_no, value).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.functions.numbers import parse_double, parse_double_padded, parse_long
from thermoscope.functions.text import has_content
from thermoscope.sources.feed import accept, stage_fields

BASIC_PREFIX = "landing/basic/"
FULL_PREFIX = "landing/full/"
LINE_KEY = ["path", "line_no"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of file lines (path, line_no, value)."""
    return spark.read.parquet(path)


def read_text_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Read every text file under ``folder`` as one row per line with its 1-based number.

    A large file is read in byte ranges by many tasks.  Only compressed files, which
    can't be split, are each read whole, and those that may be a byte-order mark alone.  ``path`` is relative to ``folder``.
    Lines are split at ``\\n`` only: carriage returns and byte-order marks stay.
    """
    base = folder.rstrip("/") + "/"
    compressed = F.lower("_metadata.file_name").rlike(r"\.(gz|bz2|deflate|snappy|lz4|zst)$")
    unsplit = compressed | (F.col("_metadata.file_size") <= 3)
    reader = spark.read.option("recursiveFileLookup", recursive)
    whole = reader.text(folder, wholetext=True).where(unsplit)
    files = whole.select(F.col("_metadata.file_path").alias("_file"), F.col("value").alias("_text"))
    ranges = reader.text(folder, lineSep="\n").where(~unsplit).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_start"), F.col("_metadata.file_block_length").alias("_length"), "value",
    )
    return lines_of_ranges(ranges, base).unionByName(lines_of_files(files, base))


def lines_of_ranges(ranges: DataFrame, base: str) -> DataFrame:
    """Number the lines of files that were read in byte ranges, without shuffling them.

    Each task numbers the lines of its own ranges; a table with a row for each range adds
    the lines of all earlier ranges of the file.  Spark's line reader drops a byte-order
    mark at the start of a file: the bytes missing from the file's size tell where to put it back.
    """
    key = ["_file", "_start", "_length"]
    sizes = ranges.groupBy("_size", *key).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.octet_length("value") + 1).alias("_bytes"))
    file = Window.partitionBy("_file")
    earlier = file.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        *key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        (F.col("_size") - F.sum("_bytes").over(file) >= 2).alias("_marked"),
    )
    numbered = ranges.drop("_size").mapInArrow(_number_ranges, "_file string, _start long, _length long, value string, _line long")
    # the ranges of both passes are equal unless the files or the session's split size change in between
    known = F.coalesce("_before", F.raise_error(F.lit("the text files were split anew while they were read")).cast("long"))
    lines = numbered.join(before, key, "left").select("_file", "value", "_marked", (known + F.col("_line")).alias("line_no"))
    value = F.when(F.col("_marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return lines.select(_relative(F.col("_file"), base).alias("path"), "line_no", value.alias("value"))


def _number_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each line's 1-based number in its byte range; a task reads its ranges one after the other."""
    current, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = batch.column("_start").to_numpy()
        files = batch.column("_file").dictionary_encode().indices.to_numpy()
        first = np.flatnonzero(np.r_[True, (starts[1:] != starts[:-1]) | (files[1:] != files[:-1])])
        number = np.arange(1, batch.num_rows + 1) - np.repeat(first, np.diff(np.r_[first, batch.num_rows]))
        if (batch.column("_file")[0].as_py(), starts[0]) == current:
            number[: first[1] if len(first) > 1 else None] += seen
        current, seen = (batch.column("_file")[-1].as_py(), starts[-1]), number[-1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number, pa.int64())], [*batch.schema.names, "_line"])


def lines_of_files(files: DataFrame, base: str) -> DataFrame:
    """Explode (_file, _text) rows into (path, line_no, value), paths relative to ``base``.

    A newline ends a line, so one at the end of a file begins no further line, and an
    empty file has none.  Paths are as on disk, without percent-encoding.
    """
    text = F.regexp_replace(F.col("_text"), r"\n\z", "")
    files = files.where(F.col("_text") != "")
    lines = files.select(_relative(F.col("_file"), base).alias("path"), F.posexplode(F.split(text, "\n", -1)).alias("pos", "value"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def _relative(file: Column, base: str) -> Column:
    local_base = "/" + base[5:].lstrip("/") if base.startswith("file:") else base
    plain = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.regexp_replace(plain, "^file:(//)?", ""), "^" + _escape(local_base), "")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".$^{[(|)*+?\]" else ch for ch in text)


def under_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix`` (case-sensitive); pushed to the scan."""
    return lines.where(F.col("path").startswith(prefix))


def drop_blank_lines(lines: DataFrame, trim: bool = True) -> DataFrame:
    """Keep lines with a character outside U+0000..U+0020 (``trim``) or of non-zero length."""
    keep = has_content("value") if trim else (F.length("value") > 0)
    return lines.where(keep)


def _layout(path: Column) -> Column:
    return (
        F.when(path.startswith(BASIC_PREFIX), F.lit("basic"))
        .when(path.startswith(FULL_PREFIX), F.lit("full"))
    )


BASIC_LAYOUT = {"id": 0, "timestamp": 1, "name": None, "temperature": 2, "location": None}
FULL_LAYOUT = {"id": 0, "timestamp": 1, "name": 2, "temperature": 3, "location": 4}
READING = ["id", "timestamp", "name", "temperature", "location"]


def _parse_both(lines: DataFrame, keep: list[str], trimmed: bool, exact: bool) -> DataFrame:
    """Parse basic and full lines by their layout; each layout is one staged pass."""
    number = None if trimmed else {"timestamp": parse_long, "temperature": parse_double_padded}
    parts = []
    for prefix, layout, n in ((BASIC_PREFIX, BASIC_LAYOUT, 3), (FULL_PREFIX, FULL_LAYOUT, 5)):
        subset = lines.where(F.col("path").startswith(prefix))
        typed = stage_fields(subset, keep, layout, trim=trimmed, number=number)
        parts.append(accept(typed, keep, READING, (lambda c, n=n: c == n) if exact else (lambda c, n=n: c >= n)))
    return parts[0].unionByName(parts[1])


def parse_untrimmed(lines: DataFrame) -> DataFrame:
    """Three- or five-field readings with strings kept byte for byte.

    Extra fields are ignored; the timestamp must be exactly a signed integer (a
    padded one is rejected); the temperature may be padded.  Timestamps stay in
    the file's unit.  ``name``/``location`` are null for basic lines.
    """
    return _parse_both(lines, ["path", "line_no"], trimmed=False, exact=False)


def parse_strict(lines: DataFrame) -> DataFrame:
    """Exact-field-count parse of both layouts with U+0000..U+0020 trimming.

    Basic lines need exactly three fields, full lines exactly five; a byte-order
    mark is not blank and stays in ``id``.
    """
    return _parse_both(lines, ["path", "line_no"], trimmed=True, exact=True)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows of the strict parse: path, line number and raw text."""
    accepted = parse_strict(lines).select("path", "line_no")
    return lines.join(accepted, ["path", "line_no"], "left_anti").select("path", "line_no", "value")
