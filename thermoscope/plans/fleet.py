"""Jobs that watch over the sensors and travellers: silence, clock drift and exposure to fever.

Each takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import stats, watermarks
from thermoscope.operators.running import Max, running
from thermoscope.plans import feed
from thermoscope.plans.feed_sql import ARRIVAL, FEVER, POSITION, STRICT_ALL_TOPICS, readings_cte
from thermoscope.session import use_utc
from thermoscope.sources import feed as src


def _all_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages of the sensors' own topics and of the gateways'."""
    use_utc(spark)
    own, gateways = (src.read_feed(spark, f"{tables}/{name}.parquet") for name in ("sensor_feed", "gateway_feed"))
    return own.unionByName(gateways)


def silent_sensors(spark: SparkSession, tables: str, silence: str = "24 hours") -> DataFrame:
    """Sensors whose last reading came more than ``silence`` before the newest message, or that never sent one.

    ``last_seen`` and ``location`` are those of the last reading; without one,
    ``last_seen`` is null and the site is that of the current-temperature table.
    """
    messages = _all_messages(spark, tables)
    now = messages.agg(F.max("broker_ts")).scalar()
    last = stats.latest_per_key(src.parse_readings(messages, topic=None), "id", ["broker_ts", *feed.POSITION], ["broker_ts", "location"])
    stored = spark.read.parquet(f"{tables}/current_temps.parquet").select("id", F.col("location").alias("_site"), F.lit(True).alias("_stored"))
    sensors = last.join(stored, "id", "full")
    unheard = F.col("broker_ts").isNull()
    return sensors.where(unheard | (F.col("broker_ts") < now - F.expr(f"INTERVAL {silence}"))).select(
        "id",
        F.col("broker_ts").alias("last_seen"),
        F.when(unheard, F.col("_site")).otherwise(F.col("location")).alias("location"),
        F.coalesce("_stored", F.lit(False)).alias("stored"),
    )


def late_rows_by_sensor(spark: SparkSession, tables: str, lateness_ms: int = 5000) -> DataFrame:
    """Per topic, sensor and day of arrival with late readings: how many, and how far behind the topic's watermark."""
    readings = src.parse_readings(_all_messages(spark, tables), topic=None)
    marked = watermarks.assign_watermark(readings, feed.ORDER, lateness_ms, keys=["topic"])
    exact = "decimal(20,0)"
    behind = F.when(F.col("late"), (F.col("watermark").cast(exact) - F.col("timestamp").cast(exact)).cast(exact))
    days = marked.groupBy("topic", "id", F.to_date("broker_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("late").alias("late"),
        F.min(behind).alias("min_behind_ms"),
        F.max(behind).alias("max_behind_ms"),
    )
    return days.where(F.col("late") > 0)


def watermark_delay_choice(spark: SparkSession, tables: str, shares: tuple[int, ...] = (900, 950, 990, 999)) -> DataFrame:
    """How long event-time jobs must wait to have a share (in thousandths) of each topic's readings on time."""
    readings = src.parse_readings(_all_messages(spark, tables), topic=None)
    return watermarks.lateness_for_shares(readings, feed.ORDER, list(shares))


def fever_exposures(spark: SparkSession, tables: str, reach_ms: int = 600_000) -> DataFrame:
    """Readings without fever at a site that had a fever up to ``reach_ms`` earlier, with the latest such fever.

    A running maximum over each site's readings in order of measurement finds the
    fever, so a busy site is split over many tasks and no reading is paired with
    more than one fever.
    """
    readings = feed.strict(spark, tables, topic=None).where((F.col("location") != "") & ~F.isnan("temperature"))
    fever = F.col("temperature") > 37
    # at one timestamp fevers come first, so that readings of that moment see them
    staged = stats.normalize_column(readings, "location").select(
        *feed.POSITION, "name", "location", "timestamp", (~fever).alias("_well"),
        F.when(fever, F.struct("timestamp", *feed.POSITION)).alias("_fever"),
    )
    met = running(staged, ["location"], ["timestamp", "_well", *feed.POSITION], {"_source": Max("_fever")})
    gap = F.try_subtract(F.col("timestamp"), F.col("_source.timestamp"))
    return met.where(F.col("_well") & (gap <= reach_ms)).select(
        *feed.POSITION, "name", "location", "timestamp",
        *(F.col("_source")[c].alias(f"source_{c}") for c in feed.POSITION), gap.alias("gap_ms"),
    )


_COLUMNS = 'topic, "partition", "offset", broker_ts, value'
_BOTH_FEEDS = f"(SELECT {_COLUMNS} FROM sensor_feed UNION ALL SELECT {_COLUMNS} FROM gateway_feed)"
_ALL_READINGS = readings_cte("", lenient=False, source=_BOTH_FEEDS)

SILENT_SENSORS_SQL = f"""
WITH {_ALL_READINGS},
last AS (
  SELECT id, broker_ts, location FROM readings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_ts DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT coalesce(l.id, c.id) AS id, l.broker_ts AS last_seen,
       CASE WHEN l.id IS NULL THEN c.location ELSE l.location END AS location, c.id IS NOT NULL AS stored
FROM last l FULL JOIN current_temps c ON l.id = c.id
WHERE l.id IS NULL OR l.broker_ts < (SELECT max(broker_ts) FROM {_BOTH_FEEDS}) - INTERVAL 24 HOURS
"""

LATE_ROWS_SQL = f"""
WITH {_ALL_READINGS},
marked AS (
  SELECT *, max("timestamp") OVER (
    PARTITION BY topic ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::HUGEINT - 5000 - "timestamp" AS behind
  FROM readings
)
SELECT topic, id, CAST(broker_ts AS DATE) AS day, count(*) AS readings, count(*) FILTER (behind >= 0) AS late,
       CAST(min(behind) FILTER (behind >= 0) AS DECIMAL(20, 0)) AS min_behind_ms,
       CAST(max(behind) FILTER (behind >= 0) AS DECIMAL(20, 0)) AS max_behind_ms
FROM marked GROUP BY ALL HAVING count(*) FILTER (behind >= 0) > 0
"""

DELAY_CHOICE_SQL = f"""
WITH {_ALL_READINGS},
marked AS (
  SELECT topic, max("timestamp") OVER (
    PARTITION BY topic ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::HUGEINT - "timestamp" + 1 AS behind
  FROM readings
),
ranked AS (
  SELECT topic, greatest(coalesce(behind, 0), 0) AS needed, row_number() OVER (PARTITION BY topic ORDER BY needed) AS place,
         count(*) OVER (PARTITION BY topic) AS readings
  FROM marked
),
chosen AS (
  SELECT topic, share, readings, min(needed) AS lateness_ms
  FROM ranked, (SELECT unnest([900, 950, 990, 999]) AS share) WHERE place * 1000 >= share * readings GROUP BY ALL
)
SELECT topic, share, readings, CAST(lateness_ms AS DECIMAL(20, 0)) AS lateness_ms,
       (SELECT count(*) FROM ranked r WHERE r.topic = c.topic AND r.needed > c.lateness_ms) AS late
FROM chosen c
"""

FEVER_EXPOSURES_SQL = f"""
WITH {STRICT_ALL_TOPICS},
sited AS (
  SELECT {POSITION}, name, nfc_normalize(location) AS location, "timestamp", temperature, {FEVER} AS fever
  FROM readings WHERE location <> ''
)
SELECT r.topic, r."partition", r."offset", r.name, r.location, r."timestamp", f.topic AS source_topic,
       f."partition" AS source_partition, f."offset" AS source_offset, r."timestamp" - f."timestamp" AS gap_ms
FROM sited r JOIN sited f ON r.location = f.location AND f.fever
 AND f."timestamp"::HUGEINT BETWEEN r."timestamp"::HUGEINT - 600000 AND r."timestamp"
WHERE NOT isnan(r.temperature) AND r.temperature <= 37
QUALIFY row_number() OVER (
  PARTITION BY r.topic, r."partition", r."offset" ORDER BY f."timestamp" DESC, f.topic DESC, f."partition" DESC, f."offset" DESC) = 1
"""
