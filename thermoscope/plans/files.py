"""Jobs over landed reading files (``reading_files``: path, line_no, value) and
word counts over text documents (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import rolling, routing, stats, text
from thermoscope.session import use_utc
from thermoscope.sources import files as src
from thermoscope.sources import sampling

LINE = src.LINE_KEY
FILE_ORDER = ["path", "line_no"]
#: a TIMESTAMP counts microseconds in a BIGINT
LAST_SECOND = (1 << 63) // 1_000_000 - 1


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return src.read_line_table(spark, f"{tables}/reading_files.parquet")


def _basic(spark: SparkSession, tables: str) -> DataFrame:
    return src.parse_untrimmed(src.under_prefix(_lines(spark, tables), src.BASIC_PREFIX))


def _full(spark: SparkSession, tables: str) -> DataFrame:
    return src.parse_untrimmed(src.under_prefix(_lines(spark, tables), src.FULL_PREFIX))


def source_text_batch(spark: SparkSession, tables: str, prefix: str = src.FULL_PREFIX) -> DataFrame:
    """Every line of the landed files under ``prefix``, unchanged."""
    return src.under_prefix(_lines(spark, tables), prefix)


def filter_blank_lines(spark: SparkSession, tables: str, trim: bool = True) -> DataFrame:
    """Landed lines without blank ones, byte for byte."""
    return src.drop_blank_lines(_lines(spark, tables), trim)


def parse_files_untrimmed(spark: SparkSession, tables: str) -> DataFrame:
    """Three- or five-field readings of every landed line, strings untrimmed."""
    return src.parse_untrimmed(_lines(spark, tables))


def land_file_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Both file layouts as one typed table with event timestamps (seconds)."""
    return with_event_times(src.parse_strict(_lines(spark, tables)))


def with_event_times(parsed: DataFrame) -> DataFrame:
    """Readings of files with ``event_ts``, which is null for seconds beyond the range of TIMESTAMP."""
    seconds = F.col("timestamp")
    event_ts = F.when(seconds.between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))
    return parsed.select(
        *LINE, "id", event_ts.alias("event_ts"), "name", "temperature", "location"
    )


def file_append_to_db(spark: SparkSession, tables: str) -> DataFrame:
    """Rows appended to the database table: strict five-field parse of the full files."""
    return src.parse_strict(src.under_prefix(_lines(spark, tables), src.FULL_PREFIX))


def file_to_kafka_records(spark: SparkSession, tables: str) -> DataFrame:
    """Each full-file reading as its text record, built from the untrimmed strings."""
    r = _full(spark, tables)
    return r.select(*LINE, routing.render_record(r).alias("value"))


def file_to_search_index(spark: SparkSession, tables: str) -> DataFrame:
    """Each full-file reading as a search document of five strings."""
    from thermoscope.functions.numbers import jvm_double_text

    r = _full(spark, tables)
    return r.select(
        *LINE,
        "id",
        F.col("timestamp").cast("string").alias("timestamp"),
        "name",
        jvm_double_text("temperature").alias("temperature"),
        "location",
    )


def file_to_redis_hash(spark: SparkSession, tables: str, hash_name: str = "temperatureSensor_tmp") -> DataFrame:
    """Each sensor's last full-file temperature as a field of one hash (last write wins)."""
    from thermoscope.functions.numbers import jvm_double_text

    r = _full(spark, tables)
    last = stats.keyed_last_value(r, "id", FILE_ORDER, F.col("temperature"), "_t")
    return last.select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"), jvm_double_text("_t").alias("value"))


def connect_comap_warning(spark: SparkSession, tables: str) -> DataFrame:
    """Basic-file readings mapped to warning rows (high) or normal rows, merged."""
    return routing.connect_warning(_basic(spark, tables)).select(*LINE, "id", "temperature", "status")


def union_all_tags(spark: SparkSession, tables: str) -> DataFrame:
    """High, low and all branches of basic-file readings, every copy kept."""
    return routing.union_branches(_basic(spark, tables)).select(*LINE, "branch", "id", "timestamp", "temperature")


def rolling_min_by(spark: SparkSession, tables: str) -> DataFrame:
    """After each basic-file reading, the sensor's coldest reading so far."""
    r = _basic(spark, tables)
    out = rolling.rolling_best(r, "id", FILE_ORDER, ["path", "line_no", "id", "timestamp", "temperature"], highest=False)
    b = F.col("best")
    return out.select(
        *LINE,
        b["path"].alias("win_path"),
        b["line_no"].alias("win_line_no"),
        b["id"].alias("id"),
        b["timestamp"].alias("timestamp"),
        b["temperature"].alias("temperature"),
    )


def rolling_latest_min(spark: SparkSession, tables: str) -> DataFrame:
    """After each basic-file reading: latest timestamp and lowest temperature of its sensor."""
    r = _basic(spark, tables)
    return rolling.rolling_latest_min(r, "id", FILE_ORDER).select(*LINE, "id", "timestamp", "temperature")


def sample_with_replacement(spark: SparkSession, tables: str, n: int = 100000, seed: int = 7) -> DataFrame:
    """``n`` uniform draws, with replacement, of the full files' lines."""
    lines = src.under_prefix(_lines(spark, tables), src.FULL_PREFIX)
    return sampling.sample_with_replacement(lines, n, seed, order=FILE_ORDER)


# --- text ------------------------------------------------------------------------


def _text(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/text_lines.parquet")


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """One row per space-separated token of every text line."""
    return text.tokenize(_text(spark, tables))


def word_count_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every exact token, empty token included."""
    return text.word_count(text.tokenize(_text(spark, tables)))


def word_count_running(spark: SparkSession, tables: str) -> DataFrame:
    """After each non-empty token in document order, that word's count so far."""
    return text.word_count_running(text.tokenize(_text(spark, tables)))


def file_replay_upsert(spark: SparkSession, tables: str, n: int | None = None, seed: int = 11) -> DataFrame:
    """Replay random full-file lines (with replacement, in draw order) into the current-temperature table.

    The draws stand in for a paced replay source; accepted lines update only the
    temperature of known sensors and insert unseen ones.  ``n`` defaults to the
    number of full-file lines.
    """
    lines = src.under_prefix(_lines(spark, tables), src.FULL_PREFIX)
    draws = sampling.sample_with_replacement(lines, n or lines.count(), seed, order=FILE_ORDER)
    readings = src.parse_strict(draws.withColumn("line_no", F.col("draw"))).withColumnRenamed("line_no", "draw")
    current = spark.read.parquet(f"{tables}/current_temps.parquet")
    return stats.upsert_result(current, stats.upsert_plan(current, readings, ["draw"]))
