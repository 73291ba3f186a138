"""DuckDB SQL stating what the jobs of ``wattweather.jobs`` return.

These texts are an independent statement of each job, used by the tests:
they run in DuckDB over the landed tables registered as views under their
own names (``cities``, ``grid_regions``, ``ingest_runs``,
``weather_responses``, ``grid_responses``, ``series_responses``).  They
de-duplicate repeated landings at the response level (``SELECT DISTINCT``
over whole rows), where the Spark jobs do it per reading.

Each constant is one complete query; shared steps are common table
expressions joined into one ``WITH`` clause by ``_with``.
"""

from __future__ import annotations

# ---- Common table expressions -----------------------------------------------

RUNS = """
runs AS (
  SELECT run_id, started_at, status, CAST(as_of - lookback_days AS DATE) AS ws, as_of AS we
  FROM ingest_runs),
ok_runs AS (SELECT * FROM runs WHERE status = 'ok'),
default_run AS (
  SELECT run_id FROM ok_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)"""

WEATHER_READINGS = r"""
wresp AS (SELECT DISTINCT * FROM weather_responses),
wparsed AS (
  SELECT response_id, run_id, city_id, station_id, page, fetched_at,
         CASE WHEN json_valid(body) THEN from_json(body, '{"results":[{"date":"VARCHAR","datatype":"VARCHAR","attributes":"VARCHAR","value":"JSON"}]}').results END AS arr
  FROM wresp WHERE json_valid(body)),
wel AS (
  SELECT response_id, run_id, city_id, station_id, page, fetched_at,
         unnest(arr) AS e, generate_subscripts(arr, 1) AS pos
  FROM wparsed WHERE arr IS NOT NULL),
weather_readings AS (
  SELECT response_id, run_id, city_id, station_id, page, fetched_at, pos,
         TRY_CAST(NULLIF(regexp_extract(e.date, '^(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS date,
         e.datatype AS datatype, e.attributes AS attributes,
         TRY_CAST(json_extract_string(e.value, '$') AS DOUBLE) AS value
  FROM wel
  WHERE TRY_CAST(NULLIF(regexp_extract(e.date, '^(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) IS NOT NULL)"""

GRID_READINGS = """
gresp AS (SELECT DISTINCT * FROM grid_responses),
gparsed AS (
  SELECT response_id, run_id, city_id, region_code, page,
         CASE WHEN json_valid(body) THEN from_json(body, '{"response":{"data":[{"period":"VARCHAR","respondent":"VARCHAR","type":"VARCHAR","timezone":"VARCHAR","value":"JSON","value-units":"VARCHAR"}]}}').response.data END AS arr
  FROM gresp WHERE json_valid(body)),
gel AS (
  SELECT response_id, run_id, city_id, region_code, page,
         unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
  FROM gparsed WHERE arr IS NOT NULL),
grid_readings AS (
  SELECT response_id, run_id, city_id, region_code, page,
         CAST(page AS BIGINT) * 4294967296 + pos AS seq,
         CAST(TRY_STRPTIME(e.period, '%Y-%m-%d') AS DATE) AS date,
         e.respondent AS respondent, e.type AS type, e.timezone AS timezone,
         TRY_CAST(json_extract_string(e.value, '$') AS DOUBLE) AS value,
         e."value-units" AS value_units
  FROM gel
  WHERE CAST(TRY_STRPTIME(e.period, '%Y-%m-%d') AS DATE) IS NOT NULL)"""

FALLBACK_HOURLY = """
sresp AS (SELECT DISTINCT * FROM series_responses),
sparsed AS (
  SELECT response_id, run_id, city_id, series_id,
         CASE WHEN json_valid(body) THEN from_json(body, '{"series":[{"units":"VARCHAR","data":[["JSON"]]}]}').series[1] END AS s
  FROM sresp WHERE json_valid(body)),
sel AS (
  SELECT response_id, run_id, city_id, series_id, coalesce(s.units, '') AS value_units,
         unnest(s.data) AS p
  FROM sparsed WHERE s IS NOT NULL AND s.data IS NOT NULL),
fallback_hourly AS (
  SELECT response_id, run_id, city_id, series_id,
         CASE WHEN regexp_full_match(json_extract_string(p[1], '$'), '[0-9]{10}')
              THEN TRY_STRPTIME(json_extract_string(p[1], '$'), '%Y%m%d%H') END AS ts,
         TRY_CAST(json_extract_string(p[2], '$') AS DOUBLE) AS value,
         value_units
  FROM sel
  WHERE (CASE WHEN regexp_full_match(json_extract_string(p[1], '$'), '[0-9]{10}')
              THEN TRY_STRPTIME(json_extract_string(p[1], '$'), '%Y%m%d%H') END) IS NOT NULL)"""

WEATHER_BUILT = """
wbuilt AS (
  SELECT x.run_id, r.started_at, x.city_id, x.date,
         avg(x.value) FILTER (WHERE x.datatype = 'TMAX') * CAST(0.1 AS DOUBLE) * 9 / 5 + 32 AS tmax,
         avg(x.value) FILTER (WHERE x.datatype = 'TMIN') * CAST(0.1 AS DOUBLE) * 9 / 5 + 32 AS tmin
  FROM weather_readings x JOIN runs r ON x.run_id = r.run_id
  WHERE x.datatype IN ('TMAX', 'TMIN') AND x.date BETWEEN r.ws AND r.we
  GROUP BY x.run_id, r.started_at, x.city_id, x.date
  HAVING tmax IS NOT NULL OR tmin IS NOT NULL)"""

ENERGY_BUILT = """
eprimary AS (
  SELECT g.run_id, r.started_at, g.city_id, g.date, g.respondent AS region, g.type, g.timezone,
         g.value, g.value_units, 'primary' AS source, g.seq
  FROM grid_readings g JOIN runs r ON g.run_id = r.run_id
  WHERE g.date BETWEEN r.ws AND r.we),
ecovered AS (SELECT DISTINCT run_id, city_id FROM eprimary),
ehours AS (
  SELECT h.run_id, r.started_at, h.city_id, CAST(h.ts AS DATE) AS date, h.value, h.value_units
  FROM fallback_hourly h JOIN runs r ON h.run_id = r.run_id
  WHERE CAST(h.ts AS DATE) BETWEEN r.ws AND r.we
    AND NOT EXISTS (SELECT 1 FROM ecovered c WHERE c.run_id = h.run_id AND c.city_id = h.city_id)),
eday AS (
  SELECT run_id, started_at, city_id, date, avg(value) AS value
  FROM ehours GROUP BY ALL),
espan AS (
  SELECT run_id, started_at, city_id, min(date) AS d0, max(date) AS d1, max(value_units) AS units
  FROM ehours GROUP BY ALL),
edays AS (
  SELECT run_id, started_at, city_id, units,
         CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date
  FROM espan),
efallback AS (
  SELECT d.run_id, d.started_at, d.city_id, d.date, c.region_code AS region,
         CAST(NULL AS VARCHAR) AS type, CAST(NULL AS VARCHAR) AS timezone,
         v.value, d.units AS value_units, 'fallback' AS source, CAST(0 AS BIGINT) AS seq
  FROM edays d
  LEFT JOIN eday v ON v.run_id = d.run_id AND v.city_id = d.city_id AND v.date = d.date
  LEFT JOIN cities c ON c.city_id = d.city_id),
ebuilt AS (SELECT * FROM eprimary UNION ALL SELECT * FROM efallback)"""

HISTORY = """
wranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.city_id, b.date ORDER BY b.started_at DESC) AS rk
  FROM wbuilt b JOIN (SELECT run_id FROM ok_runs) o USING (run_id)),
W AS (SELECT city_id, date, tmax, tmin, run_id FROM wranked WHERE rk = 1),
eok AS (SELECT b.* FROM ebuilt b JOIN (SELECT run_id FROM ok_runs) o USING (run_id)),
enewest AS (SELECT city_id, date, max(started_at) AS newest FROM eok GROUP BY ALL),
E AS (
  SELECT b.city_id, b.date, b.region, b.type, b.timezone, b.value, b.value_units, b.source,
         b.seq, b.run_id
  FROM eok b JOIN enewest n ON b.city_id = n.city_id AND b.date = n.date AND b.started_at = n.newest),
J AS (
  SELECT w.city_id, w.date, w.tmax, w.tmin, e.region, e.type, e.timezone, e.value, e.source, e.seq
  FROM W w JOIN E e ON w.city_id = e.city_id AND w.date = e.date)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


ALL_DAILY = _with(RUNS, WEATHER_READINGS, GRID_READINGS, FALLBACK_HOURLY,
                  WEATHER_BUILT, ENERGY_BUILT, HISTORY)


def _fit(x: str, y: str, by: str) -> str:
    """Columns n, r, r2, slope, intercept of a least-squares fit of y on x."""
    pairs = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return f"""
  count(*) FILTER (WHERE {pairs}) AS n,
  CASE WHEN count(*) FILTER (WHERE {pairs}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
       THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r,
  CASE WHEN count(*) FILTER (WHERE {pairs}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
       THEN power(regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 2) END AS r2,
  CASE WHEN count(*) FILTER (WHERE {pairs}) >= 2 AND regr_sxx({y}, {x}) > 0
       THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END AS slope,
  CASE WHEN count(*) FILTER (WHERE {pairs}) >= 2 AND regr_sxx({y}, {x}) > 0
       THEN regr_avgy({y}, {x}) - regr_sxy({y}, {x}) / regr_sxx({y}, {x}) * regr_avgx({y}, {x}) END AS intercept"""


# ---- Jobs -------------------------------------------------------------------

WEATHER_READINGS_SQL = _with(WEATHER_READINGS) + """
SELECT response_id, run_id, city_id, station_id, page, date, datatype, attributes, value
FROM weather_readings"""

GRID_READINGS_SQL = _with(GRID_READINGS) + "SELECT * FROM grid_readings"

FALLBACK_HOURLY_SQL = _with(FALLBACK_HOURLY) + "SELECT * FROM fallback_hourly"

RESAMPLE_FALLBACK_DAILY_SQL = _with(FALLBACK_HOURLY) + """,
d AS (
  SELECT response_id, series_id, value_units, CAST(ts AS DATE) AS date,
         avg(value) AS value, count(value) AS n_hours
  FROM fallback_hourly GROUP BY ALL),
span AS (SELECT response_id, series_id, value_units, min(date) AS d0, max(date) AS d1 FROM d GROUP BY ALL),
days AS (
  SELECT response_id, series_id, value_units,
         CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date
  FROM span)
SELECT s.response_id, s.series_id, s.date, d.value, coalesce(d.n_hours, 0) AS n_hours, s.value_units
FROM days s LEFT JOIN d ON d.response_id = s.response_id AND d.date = s.date"""

BUILD_WEATHER_RUN_SQL = ALL_DAILY + """
SELECT city_id, date, tmax, tmin FROM wbuilt WHERE run_id = (SELECT run_id FROM default_run)"""

BUILD_ENERGY_RUN_SQL = ALL_DAILY + """
SELECT city_id, date, region, type, timezone, value, value_units, source, seq
FROM ebuilt WHERE run_id = (SELECT run_id FROM default_run)"""

WEATHER_HISTORY_UPSERT_SQL = ALL_DAILY + "SELECT * FROM W"

ENERGY_HISTORY_UPSERT_SQL = ALL_DAILY + "SELECT * FROM E"

WEATHER_ENERGY_JOIN_SQL = ALL_DAILY + "SELECT * FROM J"

CORRELATION_SUMMARY_SQL = ALL_DAILY + f"SELECT {_fit('tmax', 'value', '')} FROM J"

CORRELATION_BY_CITY_SQL = ALL_DAILY + f"SELECT city_id, {_fit('tmax', 'value', '')} FROM J GROUP BY city_id"

CORRELATION_BY_CITY_MONTH_SQL = ALL_DAILY + f"""
SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, {_fit('tmax', 'value', '')}
FROM J GROUP BY ALL"""

CORRELATION_BY_CITY_TYPE_SQL = ALL_DAILY + f"""
SELECT city_id, type, timezone, {_fit('tmax', 'value', '')}
FROM J WHERE type IS NOT NULL AND timezone IS NOT NULL GROUP BY ALL"""

CORRELATION_BY_REGION_SQL = ALL_DAILY + f"""
SELECT region, {_fit('tmax', 'value', '')} FROM J WHERE region IS NOT NULL GROUP BY region"""

DEMAND_CORRELATION_BY_CITY_SQL = ALL_DAILY + f"""
SELECT j.city_id, {_fit('tmax', 'value', '')}
FROM J j LEFT JOIN grid_regions g ON g.region_code = j.region
WHERE (j.type = 'D' AND j.timezone = g.home_timezone) OR j.source = 'fallback'
GROUP BY j.city_id"""

TRENDLINE_BY_CITY_SQL = ALL_DAILY + f""",
P AS (SELECT * FROM J WHERE tmax IS NOT NULL AND value IS NOT NULL),
F AS (SELECT city_id, {_fit('tmax', 'value', '')} FROM P GROUP BY city_id)
SELECT p.city_id, p.date, p.seq, p.tmax, p.value, f.intercept + f.slope * p.tmax AS fitted
FROM P p JOIN F f USING (city_id)"""

_OPEN_BAND = """CASE WHEN tmax <= 50 THEN '<50' WHEN tmax <= 60 THEN '50-60'
     WHEN tmax <= 70 THEN '60-70' WHEN tmax <= 80 THEN '70-80'
     WHEN tmax <= 90 THEN '80-90' WHEN tmax > 90 THEN '>90' END"""

HEATMAP_BY_CITY_SQL = ALL_DAILY + f""",
B AS (SELECT city_id, {_OPEN_BAND} AS temp_range, CAST(isodow(date) - 1 AS INTEGER) AS weekday, value
      FROM J),
BB AS (SELECT * FROM B WHERE temp_range IS NOT NULL),
G AS (SELECT DISTINCT city_id, weekday FROM BB),
L AS (SELECT unnest(['<50', '50-60', '60-70', '70-80', '80-90', '>90']) AS temp_range),
C AS (SELECT city_id, temp_range, weekday, avg(value) AS avg_energy FROM BB GROUP BY ALL)
SELECT g.city_id, l.temp_range, g.weekday, c.avg_energy
FROM G g CROSS JOIN L l
LEFT JOIN C c ON c.city_id = g.city_id AND c.weekday = g.weekday AND c.temp_range = l.temp_range"""

USAGE_HEATMAP_PIVOT_SQL = ALL_DAILY + """,
B AS (
  SELECT CASE WHEN tmax > -50 AND tmax <= 50 THEN 1 WHEN tmax > 50 AND tmax <= 60 THEN 2
              WHEN tmax > 60 AND tmax <= 70 THEN 3 WHEN tmax > 70 AND tmax <= 80 THEN 4
              WHEN tmax > 80 AND tmax <= 90 THEN 5 WHEN tmax > 90 AND tmax <= 200 THEN 6 END AS bin_order,
         dayname(date) AS day, value
  FROM J),
T AS (
  SELECT bin_order,
         avg(value) FILTER (WHERE day = 'Sunday') AS Sunday,
         avg(value) FILTER (WHERE day = 'Monday') AS Monday,
         avg(value) FILTER (WHERE day = 'Tuesday') AS Tuesday,
         avg(value) FILTER (WHERE day = 'Wednesday') AS Wednesday,
         avg(value) FILTER (WHERE day = 'Thursday') AS Thursday,
         avg(value) FILTER (WHERE day = 'Friday') AS Friday,
         avg(value) FILTER (WHERE day = 'Saturday') AS Saturday
  FROM B WHERE bin_order IS NOT NULL GROUP BY bin_order)
SELECT ['<50°F', '50-60°F', '60-70°F', '70-80°F', '80-90°F', '>90°F'][bin_order] AS temp_bin,
       CAST(bin_order AS INTEGER) AS bin_order,
       Sunday, Monday, Tuesday, Wednesday, Thursday, Friday, Saturday
FROM T
WHERE coalesce(Sunday, Monday, Tuesday, Wednesday, Thursday, Friday, Saturday) IS NOT NULL"""

LATEST_PER_CITY_SQL = ALL_DAILY + """
SELECT city_id, max(date) AS last_date,
       arg_max(tmax, (date, seq)) FILTER (WHERE tmax IS NOT NULL) AS tmax,
       arg_max(tmin, (date, seq)) FILTER (WHERE tmin IS NOT NULL) AS tmin,
       arg_max(value, (date, seq)) FILTER (WHERE value IS NOT NULL) AS value,
       arg_max(source, (date, seq)) FILTER (WHERE source IS NOT NULL) AS source
FROM J GROUP BY city_id"""

TIME_SERIES_ALL_CITIES_SQL = ALL_DAILY + """
SELECT date, 'tmax' AS series, avg(tmax) AS value FROM W GROUP BY date
UNION ALL SELECT date, 'tmin', avg(tmin) FROM W GROUP BY date
UNION ALL SELECT date, 'energy', avg(value) FROM E GROUP BY date"""

TIME_SERIES_ONE_CITY_SQL = ALL_DAILY + """,
C AS (SELECT min(city_id) AS c FROM W)
SELECT date, 'tmax' AS series, CAST(NULL AS BIGINT) AS seq, tmax AS value FROM W WHERE city_id = (SELECT c FROM C)
UNION ALL SELECT date, 'tmin', NULL, tmin FROM W WHERE city_id = (SELECT c FROM C)
UNION ALL SELECT date, 'energy', seq, value FROM E WHERE city_id = (SELECT c FROM C)"""

MERGE_AND_FLAG_SQL = ALL_DAILY + """,
M AS (
  SELECT coalesce(w.city_id, e.city_id) AS city_id, coalesce(w.date, e.date) AS date,
         w.tmax, w.tmin, e.region, e.type, e.timezone, e.value, e.value_units, e.seq
  FROM W w FULL OUTER JOIN E e ON w.city_id = e.city_id AND w.date = e.date)
SELECT *,
  CAST((tmax IS NULL)::INT + (tmin IS NULL)::INT + (region IS NULL)::INT + (type IS NULL)::INT
       + (timezone IS NULL)::INT + (value IS NULL)::INT + (value_units IS NULL)::INT AS INTEGER) AS missing,
  coalesce(tmax > 130 OR tmin < -50, false) AS temp_outlier,
  coalesce(value < 0, false) AS energy_outlier
FROM M"""

_NULLS = """
WN AS (SELECT count(*) AS rows,
              count(*) FILTER (WHERE city_id IS NULL) AS n_city_id,
              count(*) FILTER (WHERE date IS NULL) AS n_date,
              count(*) FILTER (WHERE tmax IS NULL) AS n_tmax,
              count(*) FILTER (WHERE tmin IS NULL) AS n_tmin FROM W),
EN AS (SELECT count(*) AS rows,
              count(*) FILTER (WHERE city_id IS NULL) AS n_city_id,
              count(*) FILTER (WHERE date IS NULL) AS n_date,
              count(*) FILTER (WHERE region IS NULL) AS n_region,
              count(*) FILTER (WHERE type IS NULL) AS n_type,
              count(*) FILTER (WHERE timezone IS NULL) AS n_timezone,
              count(*) FILTER (WHERE value IS NULL) AS n_value,
              count(*) FILTER (WHERE value_units IS NULL) AS n_value_units FROM E)"""

TOTAL_MISSING_SQL = ALL_DAILY + "," + _NULLS.strip("\n") + """
SELECT CAST((SELECT n_city_id + n_date + n_tmax + n_tmin FROM WN)
     + (SELECT n_city_id + n_date + n_region + n_type + n_timezone + n_value + n_value_units FROM EN)
     AS BIGINT) AS missing"""

MISSING_BY_COLUMN_SQL = ALL_DAILY + "," + _NULLS.strip("\n") + """
SELECT 'weather' AS table_name, c AS column_name, CAST(n AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows
FROM (SELECT rows, unnest(['city_id', 'date', 'tmax', 'tmin']) AS c,
             unnest([n_city_id, n_date, n_tmax, n_tmin]) AS n FROM WN)
UNION ALL
SELECT 'energy', c, n, rows
FROM (SELECT rows, unnest(['city_id', 'date', 'region', 'type', 'timezone', 'value', 'value_units']) AS c,
             unnest([n_city_id, n_date, n_region, n_type, n_timezone, n_value, n_value_units]) AS n FROM EN)"""

OUTLIER_COUNTS_SQL = ALL_DAILY + """
SELECT (SELECT count(*) FROM W WHERE coalesce(tmax > 130 OR tmin < -50, false)) AS temp_outliers,
       (SELECT count(*) FROM E WHERE coalesce(value < 0, false)) AS energy_outliers"""

QUALITY_REPORT_SQL = ALL_DAILY + "," + _NULLS.strip("\n") + """
SELECT 'total_missing' AS "check", CAST(NULL AS VARCHAR) AS key,
       CAST((SELECT n_city_id + n_date + n_tmax + n_tmin FROM WN)
          + (SELECT n_city_id + n_date + n_region + n_type + n_timezone + n_value + n_value_units FROM EN)
          AS BIGINT) AS value,
       CAST(NULL AS DATE) AS latest_date, CAST(NULL AS BOOLEAN) AS stale
UNION ALL SELECT 'temp_outliers', NULL, (SELECT count(*) FROM W WHERE coalesce(tmax > 130 OR tmin < -50, false)), NULL, NULL
UNION ALL SELECT 'energy_outliers', NULL, (SELECT count(*) FROM E WHERE coalesce(value < 0, false)), NULL, NULL
UNION ALL SELECT 'weather_freshness', CAST(city_id AS VARCHAR), NULL, max(date),
                 DATE '2024-12-31' - max(date) > 1 FROM W GROUP BY city_id
UNION ALL SELECT 'energy_freshness', region, NULL, max(date),
                 DATE '2024-12-31' - max(date) > 1 FROM E WHERE region IS NOT NULL GROUP BY region"""

COVERAGE_GAPS_SQL = ALL_DAILY + """,
WK AS (SELECT DISTINCT city_id, date FROM W),
EK AS (SELECT DISTINCT city_id, date FROM E)
SELECT city_id, date, 'weather_only' AS side FROM (SELECT * FROM WK EXCEPT SELECT * FROM EK)
UNION ALL
SELECT city_id, date, 'energy_only' FROM (SELECT * FROM EK EXCEPT SELECT * FROM WK)"""

DASHBOARD_FRESHNESS_SQL = ALL_DAILY + """
SELECT 'weather' AS table_name, max(date) AS latest_date, DATE '2024-12-31' - max(date) > 2 AS stale FROM W
UNION ALL SELECT 'energy', max(date), DATE '2024-12-31' - max(date) > 2 FROM E"""

DATE_BOUNDS_SQL = ALL_DAILY + """
SELECT 'weather' AS table_name, min(date) AS first_date, max(date) AS last_date FROM W
UNION ALL SELECT 'energy', min(date), max(date) FROM E"""

CITY_LIST_SQL = ALL_DAILY + """
SELECT w.city_id, c.name FROM (SELECT DISTINCT city_id FROM W) w LEFT JOIN cities c USING (city_id)"""

ENERGY_DAILY_BY_REGION_TYPE_SQL = ALL_DAILY + """,
X AS (SELECT * FROM E WHERE type IS NOT NULL),
M AS (SELECT region, date, type, timezone, min(city_id) AS c0, count(DISTINCT city_id) AS cities
      FROM X GROUP BY ALL)
SELECT m.region, m.date, m.type, m.timezone, avg(x.value) AS value, m.cities
FROM M m JOIN X x ON x.region = m.region AND x.date = m.date AND x.type = m.type
                 AND x.timezone IS NOT DISTINCT FROM m.timezone AND x.city_id = m.c0
GROUP BY m.region, m.date, m.type, m.timezone, m.cities"""

FRESHNESS_BY_STATION_SQL = _with(WEATHER_READINGS) + """
SELECT station_id, max(date) AS latest_date, count(*) AS readings,
       DATE '2024-12-31' - max(date) > 1 AS stale
FROM weather_readings WHERE datatype IN ('TMAX', 'TMIN') AND value IS NOT NULL
GROUP BY station_id"""

LOOKUP_SERIES_ID_SQL = """
SELECT c.city_id, c.region_code, g.series_id, g.series_id IS NOT NULL AS has_fallback
FROM cities c LEFT JOIN grid_regions g ON g.region_code = c.region_code"""

UNKNOWN_REGION_CITIES_SQL = """
SELECT city_id, region_code FROM cities c
WHERE NOT EXISTS (SELECT 1 FROM grid_regions g WHERE g.region_code = c.region_code)"""

DUPLICATE_LANDINGS_SQL = """
SELECT 'weather' AS feed, response_id, count(*) AS copies,
       count(DISTINCT (response_id, run_id, city_id, station_id, page, attempt, request_start,
                       request_end, fetched_at, http_status, body)) = 1 AS identical
FROM weather_responses GROUP BY response_id HAVING count(*) > 1
UNION ALL
SELECT 'grid', response_id, count(*),
       count(DISTINCT (response_id, run_id, city_id, region_code, page, attempt, request_start,
                       request_end, fetched_at, http_status, body)) = 1
FROM grid_responses GROUP BY response_id HAVING count(*) > 1
UNION ALL
SELECT 'series', response_id, count(*),
       count(DISTINCT (response_id, run_id, city_id, series_id, attempt, fetched_at, http_status,
                       body)) = 1
FROM series_responses GROUP BY response_id HAVING count(*) > 1"""

_OUTCOMES = """
outcomes AS (
  SELECT 'weather' AS feed, r.response_id, r.run_id, r.city_id, r.http_status,
         r.body IS NOT NULL AS has_body, coalesce(json_valid(r.body), false) AS valid_json,
         (SELECT count(*) FROM weather_readings x WHERE x.response_id = r.response_id) AS n
  FROM wresp r
  UNION ALL
  SELECT 'grid', r.response_id, r.run_id, r.city_id, r.http_status, r.body IS NOT NULL,
         coalesce(json_valid(r.body), false),
         (SELECT count(*) FROM grid_readings x WHERE x.response_id = r.response_id)
  FROM gresp r
  UNION ALL
  SELECT 'series', r.response_id, r.run_id, r.city_id, r.http_status, r.body IS NOT NULL,
         coalesce(json_valid(r.body), false),
         (SELECT count(*) FROM fallback_hourly x WHERE x.response_id = r.response_id)
  FROM sresp r)"""

FETCH_ATTEMPT_SUMMARY_SQL = _with(WEATHER_READINGS, GRID_READINGS, FALLBACK_HOURLY, _OUTCOMES) + """,
per_city AS (SELECT run_id, feed, city_id, sum(n) AS n FROM outcomes GROUP BY ALL)
SELECT o.run_id, o.feed, count(*) AS attempts,
       count(*) FILTER (WHERE NOT has_body OR http_status <> 200) AS failed,
       count(*) FILTER (WHERE http_status = 200 AND has_body AND NOT valid_json) AS invalid,
       count(*) FILTER (WHERE valid_json AND n = 0) AS empty,
       (SELECT count(*) FROM per_city p WHERE p.run_id = o.run_id AND p.feed = o.feed) AS cities,
       (SELECT count(*) FROM per_city p WHERE p.run_id = o.run_id AND p.feed = o.feed AND p.n = 0)
         AS cities_without_rows
FROM outcomes o GROUP BY o.run_id, o.feed"""

RESPONSE_QUARANTINE_SQL = _with(WEATHER_READINGS, GRID_READINGS, FALLBACK_HOURLY, _OUTCOMES) + """
SELECT feed, response_id, run_id, city_id, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT has_body THEN 'no_body'
            WHEN NOT valid_json THEN 'invalid_json' ELSE 'no_data' END AS reason
FROM outcomes WHERE n = 0"""

ENERGY_REVISIONS_SQL = _with(RUNS, GRID_READINGS) + """
SELECT respondent, date, type, timezone, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value, count(DISTINCT run_id) AS n_runs
FROM grid_readings WHERE value IS NOT NULL AND run_id IN (SELECT run_id FROM ok_runs)
GROUP BY ALL HAVING count(DISTINCT value) >= 2"""

WEATHER_LATE_ARRIVALS_SQL = ALL_DAILY + """,
B AS (SELECT b.* FROM wbuilt b JOIN (SELECT run_id FROM ok_runs) o USING (run_id)),
K AS (
  SELECT b.run_id,
         (SELECT p.tmax FROM B p WHERE p.city_id = b.city_id AND p.date = b.date AND p.started_at < b.started_at
          ORDER BY p.started_at DESC LIMIT 1) AS ptmax,
         (SELECT p.tmin FROM B p WHERE p.city_id = b.city_id AND p.date = b.date AND p.started_at < b.started_at
          ORDER BY p.started_at DESC LIMIT 1) AS ptmin,
         EXISTS (SELECT 1 FROM B p WHERE p.city_id = b.city_id AND p.date = b.date AND p.started_at < b.started_at)
           AS had,
         b.tmax, b.tmin
  FROM B b)
SELECT o.run_id,
       count(k.run_id) FILTER (WHERE NOT k.had) AS new_rows,
       count(k.run_id) FILTER (WHERE k.had AND (k.tmax IS DISTINCT FROM k.ptmax OR k.tmin IS DISTINCT FROM k.ptmin)) AS changed_rows,
       count(k.run_id) FILTER (WHERE k.had AND k.tmax IS NOT DISTINCT FROM k.ptmax AND k.tmin IS NOT DISTINCT FROM k.ptmin) AS unchanged_rows
FROM ok_runs o LEFT JOIN K k ON k.run_id = o.run_id GROUP BY o.run_id"""

REBUILD_WEATHER_WINDOW_SQL = _with(RUNS, WEATHER_READINGS) + """,
R AS (
  SELECT * FROM weather_readings
  WHERE run_id IN (SELECT run_id FROM ok_runs) AND datatype IN ('TMAX', 'TMIN')
    AND date BETWEEN DATE '2024-12-29' - 90 AND DATE '2024-12-29'),
N AS (SELECT city_id, date, datatype, max((fetched_at, response_id)) AS newest FROM R GROUP BY ALL),
K AS (SELECT r.* FROM R r JOIN N n ON r.city_id = n.city_id AND r.date = n.date AND r.datatype = n.datatype
      AND (r.fetched_at, r.response_id) = n.newest),
A AS (
  SELECT city_id, date,
         avg(value) FILTER (WHERE datatype = 'TMAX') * CAST(0.1 AS DOUBLE) * 9 / 5 + 32 AS tmax,
         avg(value) FILTER (WHERE datatype = 'TMIN') * CAST(0.1 AS DOUBLE) * 9 / 5 + 32 AS tmin
  FROM K GROUP BY ALL)
SELECT * FROM A WHERE tmax IS NOT NULL OR tmin IS NOT NULL"""

SOURCE_COVERAGE_SQL = ALL_DAILY + """,
WB AS (SELECT city_id, count(*) AS n FROM wbuilt WHERE run_id = (SELECT run_id FROM default_run) GROUP BY ALL),
EB AS (SELECT city_id, count(*) AS n, max(source) AS source FROM ebuilt
       WHERE run_id = (SELECT run_id FROM default_run) GROUP BY ALL)
SELECT c.city_id, coalesce(w.n, 0) AS weather_rows, coalesce(e.n, 0) AS energy_rows,
       coalesce(e.source, 'none') AS source
FROM cities c LEFT JOIN WB w USING (city_id) LEFT JOIN EB e USING (city_id)"""

FIRST_N_PER_KEY_SQL = _with(RUNS, WEATHER_READINGS, GRID_READINGS) + """,
G AS (SELECT city_id, date, value,
             row_number() OVER (PARTITION BY city_id ORDER BY date, seq, response_id, value) AS rk
      FROM grid_readings WHERE run_id = (SELECT run_id FROM default_run)),
WR AS (SELECT city_id, date, value,
              row_number() OVER (PARTITION BY city_id ORDER BY date, datatype, response_id, page,
                                 attributes NULLS FIRST, value NULLS FIRST, pos) AS rk
       FROM weather_readings WHERE run_id = (SELECT run_id FROM default_run))
SELECT 'grid' AS feed, city_id, CAST(rk AS INTEGER) AS rank, date, value FROM G WHERE rk <= 5000
UNION ALL
SELECT 'weather', city_id, CAST(rk AS INTEGER), date, value FROM WR WHERE rk <= 1000"""


INGEST_RUN_TO_CSV_SQL = ALL_DAILY + """
SELECT 'weather' AS "table", count(*) AS rows FROM wbuilt WHERE run_id = (SELECT run_id FROM default_run)
UNION ALL
SELECT 'energy', count(*) FROM ebuilt WHERE run_id = (SELECT run_id FROM default_run)"""

RELOAD_DAILY_CSV_SQL = BUILD_WEATHER_RUN_SQL

GEO_OVERVIEW_SQL = ALL_DAILY + """,
L AS (
  SELECT city_id, max(date) AS last_date,
         arg_max(tmax, (date, seq)) FILTER (WHERE tmax IS NOT NULL) AS tmax,
         arg_max(tmin, (date, seq)) FILTER (WHERE tmin IS NOT NULL) AS tmin,
         arg_max(value, (date, seq)) FILTER (WHERE value IS NOT NULL) AS value
  FROM J GROUP BY city_id),
Q AS (SELECT quantile_cont(value, 0.5) AS q FROM L),
S AS (SELECT *, CASE WHEN value < 0.1 THEN 0.1 ELSE value END AS s FROM L),
B AS (SELECT min(s) AS lo, max(s) AS hi FROM S)
SELECT x.city_id, x.last_date, x.tmax, x.tmin, x.value, c.lat, c.lon,
       CASE WHEN x.value IS NULL THEN NULL WHEN x.value <= (SELECT q FROM Q) THEN 'Low' ELSE 'High' END
         AS color,
       (x.s - b.lo) / (b.hi - b.lo + 1e-6) * 50 + 10 AS size
FROM S x CROSS JOIN B b LEFT JOIN cities c ON c.city_id = x.city_id"""

STREAM_WEATHER_HISTORY_SQL = WEATHER_HISTORY_UPSERT_SQL

STREAM_ENERGY_HISTORY_SQL = ENERGY_HISTORY_UPSERT_SQL

STREAM_FETCH_MONITOR_SQL = _with(WEATHER_READINGS, GRID_READINGS, FALLBACK_HOURLY, _OUTCOMES) + """
SELECT run_id, feed, count(*) AS attempts,
       count(*) FILTER (WHERE NOT has_body OR http_status <> 200) AS failed,
       count(*) FILTER (WHERE http_status = 200 AND has_body AND NOT valid_json) AS invalid,
       count(*) FILTER (WHERE valid_json AND n = 0) AS empty
FROM outcomes GROUP BY run_id, feed"""

STREAM_FRESHNESS_SQL = _with(WEATHER_READINGS, GRID_READINGS) + """
SELECT 'station' AS kind, station_id AS key, max(date) AS latest_date
FROM weather_readings WHERE datatype IN ('TMAX', 'TMIN') AND value IS NOT NULL GROUP BY station_id
UNION ALL
SELECT 'respondent', respondent, max(date) FROM grid_readings WHERE value IS NOT NULL GROUP BY respondent"""


STREAM_QUARANTINE_SQL = RESPONSE_QUARANTINE_SQL

REFETCH_PLAN_SQL = ALL_DAILY + """,
asked AS (
  SELECT DISTINCT 'weather' AS feed, city_id,
         CAST(unnest(generate_series(request_start, request_end, INTERVAL 1 DAY)) AS DATE) AS date FROM weather_responses
  UNION
  SELECT DISTINCT 'grid', city_id,
         CAST(unnest(generate_series(request_start, request_end, INTERVAL 1 DAY)) AS DATE) FROM grid_responses),
present AS (SELECT 'weather' AS feed, city_id, date FROM W UNION SELECT 'grid', city_id, date FROM E),
missing AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.feed, a.city_id ORDER BY a.date) AS rk
  FROM asked a LEFT JOIN present p ON p.feed = a.feed AND p.city_id = a.city_id AND p.date = a.date
  WHERE p.date IS NULL)
SELECT m.feed, m.city_id, CASE m.feed WHEN 'weather' THEN any_value(c.station_id) ELSE any_value(c.region_code) END AS target,
       min(m.date) AS start_date, max(m.date) AS end_date, count(*) AS days
FROM missing m LEFT JOIN cities c ON c.city_id = m.city_id
GROUP BY m.feed, m.city_id, m.date - CAST(m.rk AS INTEGER)"""

FEED_HISTORY_SQL = _with(WEATHER_READINGS, GRID_READINGS) + """,
readings AS (
  SELECT 'weather' AS feed, station_id AS key, date, datatype AS item, CAST(NULL AS VARCHAR) AS timezone,
         fetched_at, response_id, value
  FROM weather_readings WHERE datatype IN ('TMAX', 'TMIN')
  UNION ALL
  SELECT 'grid', g.respondent, g.date, g.type, g.timezone, r.fetched_at, g.response_id, g.value
  FROM grid_readings g JOIN gresp r ON r.response_id = g.response_id),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY feed, key, date, item, timezone ORDER BY fetched_at DESC, response_id DESC) AS rk
  FROM readings)
SELECT feed, key, date, item, timezone, avg(value) AS value
FROM ranked WHERE rk = 1 GROUP BY ALL"""

WEATHER_ENERGY_JOIN_FILTERED_SQL = ALL_DAILY + """
SELECT * FROM J
WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-08-31' AND city_id IN (
  SELECT c.city_id FROM cities c JOIN grid_regions g ON g.region_code = c.region_code WHERE g.home_timezone = 'Eastern')"""

REBUILD_ENERGY_WINDOW_SQL = _with(RUNS, GRID_READINGS, FALLBACK_HOURLY) + """,
items AS (
  SELECT g.*, r.fetched_at,
         dense_rank() OVER (PARTITION BY g.city_id, g.date, g.respondent, g.type, g.timezone
                            ORDER BY r.fetched_at DESC, g.response_id DESC) AS rk
  FROM grid_readings g JOIN gresp r ON r.response_id = g.response_id JOIN ok_runs o ON o.run_id = g.run_id
  WHERE g.date BETWEEN DATE '2024-12-29' - 90 AND DATE '2024-12-29'),
hours AS (
  SELECT h.*, CAST(h.ts AS DATE) AS date, r.fetched_at,
         dense_rank() OVER (PARTITION BY h.city_id, CAST(h.ts AS DATE) ORDER BY r.fetched_at DESC, h.response_id DESC) AS rk
  FROM fallback_hourly h JOIN sresp r ON r.response_id = h.response_id JOIN ok_runs o ON o.run_id = h.run_id
  WHERE CAST(h.ts AS DATE) BETWEEN DATE '2024-12-29' - 90 AND DATE '2024-12-29'
    AND h.city_id NOT IN (SELECT city_id FROM items)),
spans AS (
  SELECT city_id, min(date) AS d0, max(date) AS d1, arg_max(value_units, (fetched_at, response_id)) AS units,
         arg_max(run_id, (fetched_at, response_id)) AS run_id
  FROM hours WHERE rk = 1 GROUP BY city_id),
filled AS (SELECT *, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT city_id, date, respondent AS region, type, timezone, value, value_units, 'primary' AS source, seq, run_id
FROM items WHERE rk = 1
UNION ALL
SELECT f.city_id, f.date, c.region_code, NULL, NULL,
       (SELECT avg(h.value) FROM hours h WHERE h.rk = 1 AND h.city_id = f.city_id AND h.date = f.date),
       f.units, 'fallback', 0, f.run_id
FROM filled f LEFT JOIN cities c ON c.city_id = f.city_id"""


ENERGY_DISTRIBUTION_SQL = ALL_DAILY + """,
scopes AS (
  SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS type, value FROM J
  UNION ALL SELECT 'type', type, value FROM J),
found AS (
  SELECT scope, type, count(value) AS n, count(*) - count(value) AS nulls, min(value) AS min_value,
         quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS p75, max(value) AS max_value
  FROM scopes GROUP BY scope, type)
SELECT * FROM found
UNION ALL SELECT 'all', NULL, 0, 0, NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM J)"""

WEATHER_GAP_FILL_SQL = _with(RUNS, WEATHER_READINGS, WEATHER_BUILT) + """,
ranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.city_id, b.date ORDER BY b.started_at DESC) AS rk
  FROM wbuilt b JOIN ok_runs USING (run_id) JOIN cities USING (city_id)),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM ranked),
known AS (
  SELECT c.city_id, d.date, radians(c.lat) AS lat, radians(c.lon) AS lon,
         CASE WHEN r.tmax <= 130 THEN r.tmax END AS tmax, CASE WHEN r.tmin >= -50 THEN r.tmin END AS tmin
  FROM cities c CROSS JOIN days d LEFT JOIN ranked r ON r.city_id = c.city_id AND r.date = d.date AND r.rk = 1),
pairs AS (
  SELECT a.city_id, a.date, b.city_id AS giver, b.tmax, b.tmin,
         sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2 AS span
  FROM known a JOIN known b ON a.date = b.date AND a.city_id <> b.city_id
  WHERE (a.tmax IS NULL OR a.tmin IS NULL) AND a.lat + a.lon + b.lat + b.lon IS NOT NULL),
near AS (
  SELECT city_id, date,
         arg_min({'v': tmax, 'c': giver}, (span, giver)) FILTER (WHERE tmax IS NOT NULL) AS hi,
         arg_min({'v': tmin, 'c': giver}, (span, giver)) FILTER (WHERE tmin IS NOT NULL) AS lo
  FROM pairs GROUP BY city_id, date)
SELECT k.city_id, k.date, coalesce(k.tmax, n.hi.v) AS tmax, coalesce(k.tmin, n.lo.v) AS tmin,
       CASE WHEN k.tmax IS NOT NULL THEN k.city_id ELSE n.hi.c END AS tmax_from,
       CASE WHEN k.tmin IS NOT NULL THEN k.city_id ELSE n.lo.c END AS tmin_from
FROM known k LEFT JOIN near n USING (city_id, date)"""

READINGS_STORE_SQL = _with(WEATHER_READINGS, GRID_READINGS, FALLBACK_HOURLY) + """
SELECT 'weather' AS feed, response_id, run_id, city_id, fetched_at, station_id AS key, page, CAST(NULL AS BIGINT) AS seq,
       date, CAST(NULL AS TIMESTAMP) AS ts, NULL AS respondent, datatype AS item, NULL AS timezone, attributes, value,
       NULL AS value_units
FROM weather_readings
UNION ALL
SELECT 'grid', g.response_id, g.run_id, g.city_id, r.fetched_at, g.region_code, g.page, g.seq, g.date, NULL, g.respondent,
       g.type, g.timezone, NULL, g.value, g.value_units
FROM grid_readings g JOIN (SELECT DISTINCT response_id, fetched_at FROM grid_responses) r USING (response_id)
UNION ALL
SELECT 'series', h.response_id, h.run_id, h.city_id, r.fetched_at, h.series_id, NULL, NULL, CAST(h.ts AS DATE), h.ts, NULL,
       NULL, NULL, NULL, h.value, h.value_units
FROM fallback_hourly h JOIN (SELECT DISTINCT response_id, fetched_at FROM series_responses) r USING (response_id)"""


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job stated here."""
    suffix = "_SQL"
    return {name[:-len(suffix)].lower(): text for name, text in globals().items()
            if name.endswith(suffix) and isinstance(text, str)}
