"""DuckDB SQL stating what the feed jobs return, used to test them.

Each constant is a complete query over views named after the tables
(``sensor_feed``, ``consumer_offsets``, ``current_temps``).  They restate the
rules directly (sorting, window frames, ordered aggregates) rather than the
bucketed plans the Spark jobs use.
"""

from __future__ import annotations

# Characters U+0000..U+0020 around a field are trimmed.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_LONG = r"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
_DOUBLE = (
    r"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')"
    r" THEN TRY_CAST({x} AS DOUBLE) END"
)
_HAS_CONTENT = r"regexp_matches({x}, '[^\x00-\x20]')"


def _t(x: str) -> str:
    return _TRIM.format(x=x)


def readings_cte(topic_filter: str, lenient: bool, source: str = "sensor_feed") -> str:
    blank = f"AND {_HAS_CONTENT.format(x='value')}" if lenient else ""
    count = "nf >= 5" if lenient else "nf = 5"
    return f"""
msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", broker_ts, value
  FROM {source} WHERE value IS NOT NULL {topic_filter} {blank}
),
fields AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM msgs
),
typed AS (
  SELECT topic, "partition", "offset", broker_ts, len(f) AS nf,
         {_t('f[1]')} AS id, {_t('f[2]')} AS ts_txt, {_t('f[3]')} AS name,
         {_t('f[4]')} AS t_txt, {_t('f[5]')} AS location
  FROM fields
),
parsed AS (
  SELECT topic, "partition", "offset", broker_ts, nf, id, name, location,
         {_LONG.format(x='ts_txt')} AS "timestamp", {_DOUBLE.format(x='t_txt')} AS temperature
  FROM typed
),
readings AS (
  SELECT topic, "partition", "offset", broker_ts, id, "timestamp", name, temperature, location
  FROM parsed WHERE {count} AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
)"""


STRICT = readings_cte("AND topic = 'thermo-readings'", lenient=False)
LENIENT = readings_cte("AND topic = 'thermo-readings'", lenient=True)
STRICT_ALL_TOPICS = readings_cte("", lenient=False)
ARRIVAL = 'broker_ts, "partition", "offset"'
POSITION = 'topic, "partition", "offset"'
FIELDS = 'id, "timestamp", name, temperature, location'
FEVER = "(NOT isnan(temperature) AND temperature > 37)"

PARSE_FEED_STRICT_SQL = f"WITH {STRICT} SELECT {POSITION}, broker_ts, {FIELDS} FROM readings"
PARSE_FEED_LENIENT_SQL = f"WITH {LENIENT} SELECT {POSITION}, broker_ts, {FIELDS} FROM readings"
DEDUP_MESSAGES_SQL = "SELECT DISTINCT topic, \"partition\", \"offset\", broker_ts, msg_key, value FROM sensor_feed"
PROJECT_FIELDS_SQL = f"WITH {LENIENT} SELECT {POSITION}, id, temperature FROM readings"
FEVER_FLAG_SQL = f"WITH {LENIENT} SELECT {POSITION}, id, {FEVER} AS fever FROM readings"
SPLIT_SELECT_FEVER_SQL = (
    f"WITH {LENIENT} SELECT {POSITION}, CASE WHEN {FEVER} THEN 'exception' ELSE 'normal' END AS tag, {FIELDS} FROM readings"
)
SIDE_OUTPUT_SPLIT_SQL = (
    f"WITH {LENIENT} SELECT {POSITION}, CASE WHEN NOT isnan(temperature) AND temperature < 37 THEN 'main' "
    f"ELSE 'temperature_exception' END AS route, {FIELDS} FROM readings"
)
SINK_FANOUT_ROWS_SQL = f"WITH {STRICT} SELECT {POSITION}, {FIELDS} FROM readings"
LANDED_READINGS_SQL = (
    f"WITH {STRICT_ALL_TOPICS} SELECT {POSITION}, broker_ts, {FIELDS}, "
    f"CAST(make_timestamp(\"timestamp\" * 1000) AS DATE) AS event_date FROM readings"
)

REJECT_REPORT_SQL = f"""
WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM sensor_feed
),
fields AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM msgs),
typed AS (
  SELECT topic, value, len(f) AS nf,
         {_LONG.format(x=_t('f[2]'))} AS ts, {_DOUBLE.format(x=_t('f[4]'))} AS t
  FROM fields
),
reasons AS (
  SELECT topic, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN NOT {_HAS_CONTENT.format(x='value')} THEN 'blank'
    WHEN nf <> 5 THEN 'field_count'
    WHEN ts IS NULL THEN 'bad_timestamp'
    WHEN t IS NULL THEN 'bad_temperature' END AS reason
  FROM typed
)
SELECT topic, reason, count(*) AS messages FROM reasons WHERE reason IS NOT NULL GROUP BY topic, reason
"""

LATEST_READING_SQL = f"""
WITH {STRICT}
SELECT id, "timestamp", name, temperature, location, broker_ts FROM readings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC) = 1
"""


def _watermark_sql(advance: str) -> str:
    return f"""
WITH {STRICT},
marked AS (
  SELECT {POSITION}, id, "timestamp",
         max({advance}) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark
  FROM readings
)
SELECT {POSITION}, id, "timestamp", watermark,
       coalesce(watermark IS NOT NULL AND "timestamp" <= watermark, false) AS late
FROM marked
"""


WATERMARK_PERIODIC_SQL = _watermark_sql('"timestamp"')
WATERMARK_PUNCTUATED_SQL = _watermark_sql("CASE WHEN id = 'sensor_1' THEN \"timestamp\" END")

_MARKED = f"""
{STRICT},
marked AS (
  SELECT *, max("timestamp") OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS w
  FROM readings
)"""


def _fmod(x: str, m: int) -> str:
    return f"((({x}) % {m}) + {m}) % {m}"


EVENT_TIME_SLIDING_PEAK_SQL = f"""
WITH {_MARKED},
fanned AS (
  SELECT m.*, "timestamp" - {_fmod('"timestamp"', 5000)} - i * 5000 AS window_start
  FROM marked m, range(0, 3) r(i)
),
counted AS (
  SELECT * FROM fanned
  WHERE window_start + 15000 > "timestamp" AND (w IS NULL OR window_start + 15000 - 1 > w)
)
SELECT id, window_start, window_start + 15000 AS window_end, max("timestamp") AS "timestamp",
       first(name ORDER BY {ARRIVAL}) AS name, max(temperature) AS temperature,
       first(location ORDER BY {ARRIVAL}) AS location
FROM counted GROUP BY id, window_start
"""

ALLOWED_LATENESS_SQL = f"""
WITH {_MARKED},
win AS (SELECT *, "timestamp" - {_fmod('"timestamp"', 15000)} AS window_start FROM marked),
counted AS (SELECT * FROM win WHERE w IS NULL OR window_start + 15000 - 1 + 10000 > w)
SELECT id, window_start, window_start + 15000 AS window_end, count(*) AS readings, max("timestamp") AS "timestamp",
       first(name ORDER BY {ARRIVAL}) AS name, max(temperature) AS temperature,
       first(location ORDER BY {ARRIVAL}) AS location
FROM counted GROUP BY id, window_start
"""

LATE_SIDE_OUTPUT_SQL = f"""
WITH {_MARKED},
win AS (SELECT *, "timestamp" - {_fmod('"timestamp"', 15000)} AS window_start FROM marked)
SELECT {POSITION}, id, "timestamp", w AS watermark, window_start FROM win
WHERE NOT (w IS NULL OR window_start + 15000 - 1 + 10000 > w)
"""


def _arrival_windows_sql(size_s: int, slide_s: int, cte: str = STRICT, first_last: bool = False) -> str:
    k = -(-size_s // slide_s)
    size_us, slide_us = size_s * 1_000_000, slide_s * 1_000_000
    if first_last:
        summary = (
            f'min("timestamp") AS "timestamp", first(name ORDER BY {ARRIVAL}) AS name, '
            f"max(temperature) AS temperature, last(location ORDER BY {ARRIVAL}) AS location"
        )
    else:
        summary = (
            f'max("timestamp") AS "timestamp", first(name ORDER BY {ARRIVAL}) AS name, '
            f"max(temperature) AS temperature, first(location ORDER BY {ARRIVAL}) AS location"
        )
    return f"""
WITH {cte},
stamped AS (SELECT *, epoch_us(broker_ts) AS us FROM readings),
fanned AS (
  SELECT s.*, us - {_fmod('us', slide_us)} - i * {slide_us} AS ws FROM stamped s, range(0, {k}) r(i)
)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end, {summary}
FROM fanned WHERE ws + {size_us} > us GROUP BY id, ws
"""


TUMBLING_PEAK_15S_SQL = _arrival_windows_sql(15, 15)
SLIDING_PEAK_15S_5S_SQL = _arrival_windows_sql(15, 5)
SLIDING_PEAK_1H_1M_SQL = _arrival_windows_sql(3600, 60)


def _sessions_sql(gap: int, where: str, temp_name: str) -> str:
    return f"""
WITH {STRICT},
r AS (SELECT * FROM readings WHERE {where}),
flagged AS (
  SELECT *, CASE WHEN lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") IS NULL
                   OR "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") > {gap}
              THEN 1 ELSE 0 END AS new_session
  FROM r
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS s FROM flagged
)
SELECT id, min("timestamp") AS session_start, max("timestamp") + {gap} AS session_end, count(*) AS readings,
       max(temperature) AS {temp_name}
FROM numbered GROUP BY id, s
"""


SESSIONS_1M_SQL = _sessions_sql(60000, "true", "temperature")
FEVER_SESSIONS_SQL = _sessions_sql(600000, FEVER, "peak_temperature")

_FINITE = "CASE WHEN NOT isnan(temperature) AND NOT isinf(temperature) THEN temperature END"
_HOUR = f'"timestamp" - {_fmod(chr(34) + "timestamp" + chr(34), 3600000)}'

WINDOW_MEAN_SQL = f"""
WITH {STRICT}
SELECT id, make_timestamp(h * 1000) AS window_start, make_timestamp((h + 3600000) * 1000) AS window_end,
       count(*) AS readings, count({_FINITE}) AS finite, avg({_FINITE}) AS mean_temperature
FROM (SELECT *, {_HOUR} AS h FROM readings) GROUP BY id, h
"""

WINDOW_MEDIAN_SQL = f"""
WITH {STRICT}
SELECT id, make_timestamp(h * 1000) AS window_start, make_timestamp((h + 3600000) * 1000) AS window_end,
       count({_FINITE}) AS finite, quantile_cont({_FINITE}, 0.5) AS median_temperature
FROM (SELECT *, {_HOUR} AS h FROM readings) GROUP BY id, h
"""

_RANKED = f"""
{STRICT},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL}) AS r FROM readings)"""

COUNT_WINDOW_TUMBLING_SQL = f"""
WITH {_RANKED}
SELECT id, (r - 1) // 10 AS window_index, max("timestamp") AS "timestamp", first(name ORDER BY r) AS name,
       max(temperature) AS temperature, first(location ORDER BY r) AS location
FROM ranked GROUP BY id, (r - 1) // 10 HAVING count(*) = 10
"""

COUNT_WINDOW_SLIDING_SQL = f"""
WITH {_RANKED},
ends AS (SELECT id, r AS end_rank FROM ranked WHERE r % 5 = 0)
SELECT e.id, e.end_rank, count(*) AS readings, max(x."timestamp") AS "timestamp",
       first(x.name ORDER BY x.r) AS name, max(x.temperature) AS temperature, first(x.location ORDER BY x.r) AS location
FROM ends e JOIN ranked x ON x.id = e.id AND x.r BETWEEN e.end_rank - 9 AND e.end_rank
GROUP BY e.id, e.end_rank
"""

GLOBAL_WINDOW_EVERY_50_SQL = f"""
WITH {_RANKED},
running AS (
  SELECT id, r,
         max("timestamp") OVER (PARTITION BY id ORDER BY r ROWS UNBOUNDED PRECEDING) AS "timestamp",
         first_value(name) OVER (PARTITION BY id ORDER BY r ROWS UNBOUNDED PRECEDING) AS name,
         max(temperature) OVER (PARTITION BY id ORDER BY r ROWS UNBOUNDED PRECEDING) AS temperature,
         first_value(location) OVER (PARTITION BY id ORDER BY r ROWS UNBOUNDED PRECEDING) AS location
  FROM ranked
)
SELECT id, r AS rank, "timestamp", name, temperature, location FROM running WHERE r % 50 = 0
"""

WINDOW_EVICT_LAST_5_SQL = f"""
WITH {STRICT},
w AS (
  SELECT *, {_HOUR} AS h,
         row_number() OVER (PARTITION BY id, {_HOUR} ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC) AS back
  FROM readings
)
SELECT id, make_timestamp(h * 1000) AS window_start, count(*) AS kept, max("timestamp") AS "timestamp",
       max(temperature) AS temperature
FROM w WHERE back <= 5 GROUP BY id, h
"""

WINDOW_EARLY_FIRE_SQL = f"""
WITH {STRICT},
w AS (
  SELECT id, {_HOUR} AS h,
         row_number() OVER (PARTITION BY id, {_HOUR} ORDER BY {ARRIVAL}) AS r,
         max(temperature) OVER (PARTITION BY id, {_HOUR} ORDER BY {ARRIVAL} ROWS UNBOUNDED PRECEDING) AS t
  FROM readings
)
SELECT id, make_timestamp(h * 1000) AS window_start, r AS rows_so_far, false AS is_final, t AS temperature
FROM w WHERE r % 10 = 0
UNION ALL
SELECT id, make_timestamp(h * 1000), count(*), true, max(t) FROM w GROUP BY id, h
"""

ROLLING_LATEST_MAX_SQL = f"""
WITH {LENIENT}
SELECT {POSITION}, id,
       max("timestamp") OVER run AS "timestamp", first_value(name) OVER run AS name,
       max(temperature) OVER run AS temperature, first_value(location) OVER run AS location
FROM readings
WINDOW run AS (PARTITION BY id ORDER BY {ARRIVAL} ROWS UNBOUNDED PRECEDING)
"""

# Key of the highest temperature so far: NaN highest, -0.0 below 0.0, earliest wins ties.
_ZERO_FLAG = "CASE WHEN temperature = 0 THEN NOT signbit(temperature) ELSE true END"

ROLLING_PEAK_SQL = f"""
WITH {LENIENT},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL}) AS r FROM readings),
best AS (
  SELECT {POSITION},
         arg_max({{'o': "offset", 'p': "partition", 'id': id, 'ts': "timestamp", 'n': name, 't': temperature,
                   'l': location}}, {{'t': temperature, 'z': {_ZERO_FLAG}, 'r': -r}})
           OVER (PARTITION BY id ORDER BY r ROWS UNBOUNDED PRECEDING) AS b
  FROM ranked
)
SELECT {POSITION}, b.o AS win_offset, b.p AS win_partition, b.id AS id, b.ts AS "timestamp", b.n AS name,
       b.t AS temperature, b.l AS location
FROM best
"""

ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {STRICT},
d AS (SELECT date_trunc('hour', broker_ts AT TIME ZONE 'UTC') AS hour, epoch_us(broker_ts) // 1000 - "timestamp" AS delay_ms
      FROM readings)
SELECT hour, count(*) AS readings, count(*) FILTER (WHERE delay_ms > 60000) AS late_1m,
       count(*) FILTER (WHERE delay_ms < 0) AS ahead, max(delay_ms) AS max_delay_ms
FROM d GROUP BY hour
"""

LOCATION_HOURLY_STATS_SQL = f"""
WITH {STRICT}
SELECT nfc_normalize(location) AS location, make_timestamp(({_HOUR}) * 1000) AS hour, count(*) AS readings,
       count(DISTINCT id) AS sensors, count(*) FILTER (WHERE {FEVER}) AS fevers,
       max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature
FROM readings GROUP BY nfc_normalize(location), {_HOUR}
"""

CONSUMER_LAG_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM sensor_feed),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM m GROUP BY topic, "partition")
SELECT o.group_id, o.topic, o."partition", o.committed_offset, e.end_offset,
       (SELECT count(*) FROM m WHERE m.topic = o.topic AND m."partition" = o."partition"
                                 AND m."offset" >= o.committed_offset) AS lag
FROM consumer_offsets o LEFT JOIN ends e ON e.topic = o.topic AND e."partition" = o."partition"
"""


def _resumed_cte(group: str) -> str:
    return f"""
resumed AS (
  SELECT DISTINCT f.topic, f."partition", f."offset", f.broker_ts, f.msg_key, f.value
  FROM sensor_feed f JOIN consumer_offsets o
    ON o.group_id = '{group}' AND o.topic = f.topic AND o."partition" = f."partition"
  WHERE f.topic = 'thermo-readings' AND f."offset" >= o.committed_offset
)"""


RESUME_FROM_COMMITTED_SQL = f"WITH {_resumed_cte('cur-temp-upsert')} SELECT * FROM resumed"

_UPSERT_READINGS = f"""
{_resumed_cte('cur-temp-upsert')},
{readings_cte("AND topic = 'thermo-readings'", lenient=False, source='resumed')},
per_id AS (
  SELECT id, first("timestamp" ORDER BY {ARRIVAL}) AS ts0, first(name ORDER BY {ARRIVAL}) AS name0,
         first(location ORDER BY {ARRIVAL}) AS loc0, last(temperature ORDER BY {ARRIVAL}) AS t1, count(*) AS readings
  FROM readings GROUP BY id
)"""

UPSERTED_TABLE_SQL = f"""
WITH {_UPSERT_READINGS}
SELECT c.id, c."timestamp", c.name, coalesce(p.t1, c.temperature) AS temperature, c.location
FROM current_temps c LEFT JOIN per_id p ON p.id = c.id
UNION ALL
SELECT p.id, p.ts0, p.name0, p.t1, p.loc0 FROM per_id p WHERE p.id NOT IN (SELECT id FROM current_temps)
"""

UPSERT_CHANGE_LOG_SQL = f"""
WITH {_UPSERT_READINGS}
SELECT p.id, CASE WHEN c.id IS NULL THEN 'insert' ELSE 'update' END AS action, c.temperature AS old_temperature,
       p.t1 AS new_temperature, p.readings
FROM per_id p LEFT JOIN current_temps c ON c.id = p.id
"""

WINDOW_COUNT_STORE_SQL = f"""
WITH {_resumed_cte('count-store-10s')},
{readings_cte("AND topic = 'thermo-readings'", lenient=False, source='resumed')},
s AS (SELECT id, epoch_us(broker_ts) - {_fmod('epoch_us(broker_ts)', 10_000_000)} AS ws FROM readings)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, count(*) AS count
FROM s GROUP BY id, ws
"""
