"""DuckDB SQL stating what the file and text jobs return, used to test them.

Views: ``reading_files`` (path, line_no, value), ``text_lines`` (path, line_no, value).
"""

from __future__ import annotations

from thermoscope.plans.feed_sql import _DOUBLE, _HAS_CONTENT, _LONG, _ZERO_FLAG, _t

_FIELDS = "string_split(regexp_replace(value, ',+$', ''), ',')"

_UNTRIMMED = f"""
lines AS (
  SELECT path, line_no, {_FIELDS} AS f,
         CASE WHEN starts_with(path, 'landing/basic/') THEN 'basic'
              WHEN starts_with(path, 'landing/full/') THEN 'full' END AS layout
  FROM reading_files
),
typed AS (
  SELECT path, line_no, layout, len(f) AS nf, f[1] AS id, {_LONG.format(x='f[2]')} AS "timestamp",
         CASE WHEN layout = 'full' THEN f[3] END AS name,
         CASE WHEN layout = 'basic' THEN {_DOUBLE.format(x=_t('f[3]'))} ELSE {_DOUBLE.format(x=_t('f[4]'))} END
           AS temperature,
         CASE WHEN layout = 'full' THEN f[5] END AS location
  FROM lines
),
readings AS (
  SELECT path, line_no, layout, id, "timestamp", name, temperature, location FROM typed
  WHERE ((layout = 'basic' AND nf >= 3) OR (layout = 'full' AND nf >= 5))
    AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
)"""

_STRICT = f"""
lines AS (
  SELECT path, line_no, {_FIELDS} AS f,
         CASE WHEN starts_with(path, 'landing/basic/') THEN 'basic'
              WHEN starts_with(path, 'landing/full/') THEN 'full' END AS layout
  FROM reading_files
),
typed AS (
  SELECT path, line_no, layout, len(f) AS nf, {_t('f[1]')} AS id, {_LONG.format(x=_t('f[2]'))} AS "timestamp",
         CASE WHEN layout = 'full' THEN {_t('f[3]')} END AS name,
         CASE WHEN layout = 'basic' THEN {_DOUBLE.format(x=_t('f[3]'))} ELSE {_DOUBLE.format(x=_t('f[4]'))} END
           AS temperature,
         CASE WHEN layout = 'full' THEN {_t('f[5]')} END AS location
  FROM lines
),
readings AS (
  SELECT path, line_no, layout, id, "timestamp", name, temperature, location FROM typed
  WHERE ((layout = 'basic' AND nf = 3) OR (layout = 'full' AND nf = 5))
    AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
)"""

PARSE_FILES_UNTRIMMED_SQL = (
    f'WITH {_UNTRIMMED} SELECT path, line_no, id, "timestamp", name, temperature, location FROM readings'
)
NON_BLANK_LINES_SQL = f"SELECT path, line_no, value FROM reading_files WHERE {_HAS_CONTENT.format(x='value')}"
FULL_FILE_LINES_SQL = "SELECT path, line_no, value FROM reading_files WHERE starts_with(path, 'landing/full/')"
LANDED_FILE_READINGS_SQL = f"""
WITH {_STRICT}
SELECT path, line_no, id, make_timestamp("timestamp" * 1000000) AS event_ts, name, temperature, location FROM readings
"""
APPENDED_FILE_ROWS_SQL = f"""
WITH {_STRICT}
SELECT path, line_no, id, "timestamp", name, temperature, location FROM readings WHERE layout = 'full'
"""
COMAP_WARNING_SQL = f"""
WITH {_UNTRIMMED}
SELECT path, line_no, id,
       CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN temperature END AS temperature,
       CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN 'hight temp warning' ELSE 'normal' END AS status
FROM readings WHERE layout = 'basic'
"""
UNION_ALL_BRANCHES_SQL = f"""
WITH {_UNTRIMMED},
basic AS (SELECT * FROM readings WHERE layout = 'basic')
SELECT path, line_no, 'high' AS branch, id, "timestamp", temperature FROM basic
 WHERE NOT isnan(temperature) AND temperature > 30
UNION ALL
SELECT path, line_no, 'low', id, "timestamp", temperature FROM basic
 WHERE NOT (NOT isnan(temperature) AND temperature > 30)
UNION ALL
SELECT path, line_no, 'all', id, "timestamp", temperature FROM basic
"""
ROLLING_LATEST_MIN_SQL = f"""
WITH {_UNTRIMMED}
SELECT path, line_no, id, max("timestamp") OVER run AS "timestamp",
       CASE WHEN bool_or(isnan(temperature)) OVER run THEN 'NaN'::DOUBLE ELSE min(temperature) OVER run END AS temperature
FROM readings WHERE layout = 'basic'
WINDOW run AS (PARTITION BY id ORDER BY path, line_no ROWS UNBOUNDED PRECEDING)
"""
ROLLING_MIN_BY_SQL = f"""
WITH {_UNTRIMMED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY path, line_no) AS r FROM readings WHERE layout = 'basic'
),
best AS (
  SELECT path, line_no,
         arg_min({{'p': path, 'n': line_no, 'id': id, 'ts': "timestamp", 't': temperature}},
                 {{'t': temperature, 'z': {_ZERO_FLAG}, 'r': r}})
           OVER (PARTITION BY id ORDER BY r ROWS UNBOUNDED PRECEDING) AS b
  FROM ranked
)
SELECT path, line_no, b.p AS win_path, b.n AS win_line_no, b.id AS id, b.ts AS "timestamp", b.t AS temperature
FROM best
"""

_TOKENS = """
tokens AS (
  SELECT path, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
  FROM text_lines
),
flat AS (
  SELECT path, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM tokens
)"""

TOKENS_SQL = f"WITH {_TOKENS} SELECT path, line_no, pos, token FROM flat"
WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT token AS word, count(*) AS count FROM flat GROUP BY token"
RUNNING_WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT path, line_no, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY path, line_no, pos ROWS UNBOUNDED PRECEDING) AS count
FROM flat WHERE token <> ''
"""
