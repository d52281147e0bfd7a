"""Jobs over the shared ``events`` table, mapped to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators.watermarks import window_peaks
from thermoscope.session import use_utc

HOUR_MS = 3600 * 1000


def events_as_readings(events: DataFrame) -> DataFrame:
    """Readings from events: id ``sensor_<user_id>``, UTC epoch-ms time, name, value, ``loc_<k>``; seq = event_id."""
    return events.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
        F.unix_millis(F.col("ts").cast("timestamp")).alias("timestamp"),
        F.col("event_type").alias("name"),
        F.col("value").alias("temperature"),
        F.concat(F.lit("loc_"), F.get_json_object("props", "$.k")).alias("location"),
    )


def sliding_peaks(readings: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Per id and sliding window: latest timestamp, peak, name/location of the lowest seq; nothing dropped."""
    k = -(-size_ms // slide_ms)
    ts = F.col("timestamp")
    base = ts - F.pmod(ts, F.lit(slide_ms))
    starts = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: base - i * F.lit(slide_ms)),
        lambda s: s + F.lit(size_ms) > ts,
    )
    fanned = readings.withColumn("window_start", F.explode(starts)).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms)
    ).withColumn("counted", F.lit(True))
    return window_peaks(fanned, ["seq"])


def events_sliding_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, 15 h windows every 5 h over the events table."""
    use_utc(spark)
    events = spark.read.parquet(f"{tables}/events.parquet")
    return sliding_peaks(events_as_readings(events), 15 * HOUR_MS, 5 * HOUR_MS)


# DuckDB SQL over the ``events`` view: the same sliding peaks, restated with a window fan-out.
EVENTS_SLIDING_PEAK_SQL = """
WITH r AS (
  SELECT event_id AS seq, 'sensor_' || CAST(user_id AS VARCHAR) AS id, epoch_us(ts) // 1000 AS "timestamp",
         event_type AS name, value AS temperature, 'loc_' || json_extract_string(props, '$.k') AS location
  FROM events
),
fanned AS (
  SELECT r.*, "timestamp" - ((("timestamp" % 18000000) + 18000000) % 18000000) - i * 18000000 AS window_start
  FROM r, range(0, 3) t(i)
)
SELECT id, window_start, window_start + 54000000 AS window_end, max("timestamp") AS "timestamp",
       first(name ORDER BY seq) AS name, max(temperature) AS temperature, first(location ORDER BY seq) AS location
FROM fanned WHERE window_start + 54000000 > "timestamp" GROUP BY id, window_start
"""
