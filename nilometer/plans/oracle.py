"""Reference SQL (DuckDB dialect) stating what the jobs return, used as tests.

Each constant is a complete query over the tables registered as views under
their names (``bronze_weather``, ``weather_readings``, ...). The SQL is
written independently of the Spark plans, from the same rules; parameters
are the jobs' defaults. :func:`reference_sql` maps job names to the queries.
"""

from __future__ import annotations

from nilometer.reference_data import NAME_ALIASES, REGIONS, route_map
from nilometer.schemas import AIR_RENAMES, SOLAR_RENAMES, WEATHER_RENAMES

AS_OF = "TIMESTAMP '2025-04-01 00:00:00'"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _governorate(dataset: str, col: str = "city") -> str:
    clean = f"upper(trim({col}, ' '))"
    whens = " ".join(f"WHEN {_q(k)} THEN {'NULL' if v is None else _q(v)}"
                     for k, v in NAME_ALIASES[dataset].items())
    return f"CASE {clean} {whens} ELSE {clean} END"


def _region(col: str) -> str:
    whens = " ".join(f"WHEN {col} IN ({', '.join(_q(m) for m in members)}) THEN {_q(r)}"
                     for r, members in REGIONS.items())
    return f"CASE {whens} ELSE 'Other' END"


_SILVER_TIME = {
    "weather": ("date", "date"),
    "air_pollution": ("datetime", "datetime"),
    "solar_energy": ("try_strptime(printf('%04d-%02d-%02d %02d', year, mo, dy, hr), "
                     "'%Y-%m-%d %H')", "datetime"),
}
_RENAMES = {"weather": WEATHER_RENAMES, "air_pollution": AIR_RENAMES,
            "solar_energy": SOLAR_RENAMES}


def _silver(dataset: str) -> str:
    time_expr, time_name = _SILVER_TIME[dataset]
    renames = _RENAMES[dataset]
    measures = ", ".join(f"{src} AS {dst}" for src, dst in renames.items())
    order = ", ".join(f"{dst} DESC NULLS LAST" for dst in renames.values())
    cols = ", ".join(renames.values())
    return f"""SELECT governorate, {time_name}, {cols}, load_timestamp,
       {AS_OF} AS transform_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY governorate, {time_name}
                               ORDER BY load_timestamp DESC, {order}) AS rn
  FROM (SELECT {_governorate(dataset)} AS governorate, {time_expr} AS {time_name},
               {measures}, load_timestamp
        FROM bronze_{dataset})
  WHERE governorate IS NOT NULL AND {time_name} IS NOT NULL)
WHERE rn = 1"""


SILVER_WEATHER_SQL = _silver("weather")
SILVER_AIR_POLLUTION_SQL = _silver("air_pollution")
SILVER_SOLAR_ENERGY_SQL = _silver("solar_energy")

NORMALIZED_NAMES_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, city AS raw_city, {_governorate(d)} AS governorate, "
    f"count(*) AS row_count FROM bronze_{d} WHERE city IS NOT NULL GROUP BY city"
    for d in ("weather", "air_pollution", "solar_energy"))

DIM_DATE_SQL = f"""SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_value,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       strftime(d, '%a') AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       dayofweek(d) IN (6, 7) AS is_weekend,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       {AS_OF} AS created_at
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '1981-01-01', DATE '2031-01-01', INTERVAL 1 DAY))"""

_GOLD_CTE = f"""WITH sw AS ({SILVER_WEATHER_SQL}),
sa AS ({SILVER_AIR_POLLUTION_SQL}),
ss AS ({SILVER_SOLAR_ENERGY_SQL}),
dd AS ({DIM_DATE_SQL}),
dg AS (SELECT CAST(row_number() OVER (ORDER BY governorate_name) AS INTEGER) AS governorate_key,
              governorate_name, {_region('governorate_name')} AS region,
              {AS_OF} AS created_at, {AS_OF} AS updated_at
       FROM (SELECT governorate AS governorate_name FROM sw UNION
             SELECT governorate FROM sa UNION SELECT governorate FROM ss)),
fw AS (SELECT md5(strftime(s.date, '%Y-%m-%d') || '-' || s.governorate) AS weather_key,
              g.governorate_key, d.date_key, s.date,
              {', '.join('s.' + c for c in WEATHER_RENAMES.values())},
              CASE WHEN temperature_2m_mean IS NULL THEN 'Unknown'
                   WHEN temperature_2m_mean < 10 THEN 'Cold'
                   WHEN temperature_2m_mean < 20 THEN 'Mild'
                   WHEN temperature_2m_mean < 30 THEN 'Warm' ELSE 'Hot' END
                AS temperature_category,
              CASE WHEN relative_humidity_2m IS NULL THEN 'Unknown'
                   WHEN relative_humidity_2m < 30 THEN 'Dry'
                   WHEN relative_humidity_2m < 60 THEN 'Comfortable' ELSE 'Humid' END
                AS humidity_category,
              CASE WHEN precipitation_corrected IS NULL THEN 'Unknown'
                   WHEN precipitation_corrected = 0 THEN 'No Rain'
                   WHEN precipitation_corrected < 2.5 THEN 'Light Rain'
                   WHEN precipitation_corrected < 10 THEN 'Moderate Rain'
                   ELSE 'Heavy Rain' END AS precipitation_category,
              s.load_timestamp, s.transform_timestamp, {AS_OF} AS created_at
       FROM sw s JOIN dg g ON g.governorate_name = s.governorate
       LEFT JOIN dd d ON d.date_value = s.date),
fa AS (SELECT md5(strftime(s.datetime, '%Y-%m-%d %H:%M:%S.%g') || '-' || s.governorate)
                AS air_pollution_key,
              g.governorate_key, d.date_key, s.datetime,
              CAST(hour(s.datetime) AS INTEGER) AS hour_of_day,
              {', '.join('s.' + c for c in AIR_RENAMES.values())},
              CASE WHEN air_quality_index <= 1 THEN 'Good' WHEN air_quality_index <= 2 THEN 'Fair'
                   WHEN air_quality_index <= 3 THEN 'Moderate'
                   WHEN air_quality_index <= 4 THEN 'Poor'
                   WHEN air_quality_index <= 5 THEN 'Very Poor' ELSE 'Unknown' END
                AS air_quality_category,
              s.load_timestamp, s.transform_timestamp, {AS_OF} AS created_at
       FROM sa s JOIN dg g ON g.governorate_name = s.governorate
       LEFT JOIN dd d ON d.date_value = CAST(s.datetime AS DATE)),
fs AS (SELECT md5(strftime(s.datetime, '%Y-%m-%d %H:%M:%S.%g') || '-' || s.governorate)
                AS solar_energy_key,
              g.governorate_key, d.date_key, s.datetime,
              CAST(hour(s.datetime) AS INTEGER) AS hour_of_day,
              {', '.join('s.' + c for c in SOLAR_RENAMES.values())},
              CASE WHEN all_sky_surface_uv_index IS NULL THEN 'Unknown'
                   WHEN all_sky_surface_uv_index <= 2 THEN 'Low'
                   WHEN all_sky_surface_uv_index <= 5 THEN 'Moderate'
                   WHEN all_sky_surface_uv_index <= 7 THEN 'High'
                   WHEN all_sky_surface_uv_index <= 10 THEN 'Very High' ELSE 'Extreme' END
                AS uv_index_category,
              s.load_timestamp, s.transform_timestamp, {AS_OF} AS created_at
       FROM ss s JOIN dg g ON g.governorate_name = s.governorate
       LEFT JOIN dd d ON d.date_value = CAST(s.datetime AS DATE))
"""

DIM_GOVERNORATE_SQL = _GOLD_CTE + "SELECT * FROM dg"
FACT_WEATHER_SQL = _GOLD_CTE + "SELECT * FROM fw"
FACT_AIR_POLLUTION_SQL = _GOLD_CTE + "SELECT * FROM fa"
FACT_SOLAR_ENERGY_SQL = _GOLD_CTE + "SELECT * FROM fs"

SEASONAL_CLIMATE_SQL = _GOLD_CTE + """SELECT g.region, d.season, count(*) AS day_count,
       avg(f.temperature_2m_mean) AS avg_temperature,
       min(f.temperature_2m_mean) AS min_temperature,
       max(f.temperature_2m_mean) AS max_temperature,
       count(*) FILTER (WHERE f.temperature_2m_mean >= 30) AS hot_days
FROM fw f JOIN dg g USING (governorate_key) JOIN dd d ON d.date_key = f.date_key
GROUP BY g.region, d.season"""

_ANNUAL = """annual AS (SELECT g.governorate_name, CAST(year(f.date) AS INTEGER) AS year,
                 count(*) AS day_count, avg(f.temperature_2m_mean) AS avg_temperature
          FROM fw f JOIN dg g USING (governorate_key) GROUP BY 1, 2)"""

YEAR_OVER_YEAR_SQL = _GOLD_CTE + "," + _ANNUAL + """
SELECT a.governorate_name, a.year, a.day_count, a.avg_temperature,
       a.avg_temperature - p.avg_temperature AS change
FROM annual a LEFT JOIN annual p
  ON p.governorate_name = a.governorate_name AND p.year = a.year - 1"""

CLIMATE_TREND_SQL = _GOLD_CTE + "," + _ANNUAL + """
SELECT governorate_name, count(*) AS year_count,
       regr_slope(avg_temperature, CAST(year AS DOUBLE)) AS slope,
       regr_intercept(avg_temperature, CAST(year AS DOUBLE)) AS intercept
FROM annual WHERE avg_temperature IS NOT NULL GROUP BY governorate_name"""

AIR_QUALITY_PROFILE_SQL = _GOLD_CTE + """SELECT g.governorate_name, count(*) AS hours,
       count(*) FILTER (WHERE air_quality_category = 'Good') AS good_hours,
       count(*) FILTER (WHERE air_quality_category = 'Fair') AS fair_hours,
       count(*) FILTER (WHERE air_quality_category = 'Moderate') AS moderate_hours,
       count(*) FILTER (WHERE air_quality_category = 'Poor') AS poor_hours,
       count(*) FILTER (WHERE air_quality_category = 'Very Poor') AS very_poor_hours,
       count(*) FILTER (WHERE air_quality_category = 'Unknown') AS unknown_hours,
       avg(air_quality_index) AS avg_aqi, avg(particulate_matter_2_5) AS avg_pm2_5,
       avg(particulate_matter_10) AS avg_pm10, avg(nitrogen_dioxide) AS avg_no2,
       avg(ozone) AS avg_o3
FROM fa f JOIN dg g USING (governorate_key) GROUP BY g.governorate_name"""

SOLAR_POTENTIAL_SQL = _GOLD_CTE + """, daily AS (
  SELECT governorate_key, CAST(datetime AS DATE) AS day,
         sum(all_sky_surface_shortwave_downward) AS daily_irradiance,
         max(all_sky_surface_uv_index) AS peak, count(*) AS n
  FROM fs GROUP BY 1, 2)
SELECT g.governorate_name, count(*) AS day_count, CAST(sum(n) AS BIGINT) AS hours,
       avg(daily_irradiance) AS avg_daily_irradiance, max(peak) AS peak_uv_index
FROM daily JOIN dg g USING (governorate_key) GROUP BY g.governorate_name"""

GOVERNORATE_COMPARISON_SQL = _GOLD_CTE + """, w AS (SELECT governorate_key, avg(temperature_2m_mean) t FROM fw GROUP BY 1),
a AS (SELECT governorate_key, avg(air_quality_index) q FROM fa GROUP BY 1),
s AS (SELECT governorate_key, avg(all_sky_surface_uv_index) u FROM fs GROUP BY 1),
k AS (SELECT governorate_key FROM w UNION SELECT governorate_key FROM a
      UNION SELECT governorate_key FROM s),
m AS (SELECT g.governorate_name, w.t AS avg_temperature, a.q AS avg_aqi, s.u AS avg_uv_index
      FROM k JOIN dg g USING (governorate_key) LEFT JOIN w USING (governorate_key)
      LEFT JOIN a USING (governorate_key) LEFT JOIN s USING (governorate_key))
SELECT governorate_name, avg_temperature, avg_aqi, avg_uv_index,
       CASE WHEN avg_temperature IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY avg_temperature IS NULL ORDER BY avg_temperature DESC) AS INTEGER) END
         AS temperature_rank,
       CASE WHEN avg_aqi IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY avg_aqi IS NULL ORDER BY avg_aqi ASC) AS INTEGER) END AS aqi_rank,
       CASE WHEN avg_uv_index IS NOT NULL THEN CAST(rank() OVER (
         PARTITION BY avg_uv_index IS NULL ORDER BY avg_uv_index DESC) AS INTEGER) END
         AS uv_rank
FROM m"""

_UNIQUE_TESTS = [("dim_governorate", "dg", "governorate_key"),
                 ("dim_governorate", "dg", "governorate_name"),
                 ("dim_date", "dd", "date_key"), ("dim_date", "dd", "date_value"),
                 ("fact_weather", "fw", "weather_key"),
                 ("fact_air_pollution", "fa", "air_pollution_key"),
                 ("fact_solar_energy", "fs", "solar_energy_key")]
_NOT_NULL_TESTS = [("dim_governorate", "dg", c) for c in
                   ("governorate_key", "governorate_name", "region")] + \
    [("dim_date", "dd", c) for c in ("date_key", "date_value", "year", "season")] + \
    [("fact_weather", "fw", c) for c in ("weather_key", "governorate_key", "date_key", "date")] + \
    [("fact_air_pollution", "fa", c) for c in
     ("air_pollution_key", "governorate_key", "date_key", "datetime")] + \
    [("fact_solar_energy", "fs", c) for c in
     ("solar_energy_key", "governorate_key", "date_key", "datetime")]
_REL_TESTS = [(t, a, c, p, pa, pk) for t, a in (("fact_weather", "fw"),
                                                ("fact_air_pollution", "fa"),
                                                ("fact_solar_energy", "fs"))
              for c, p, pa, pk in (("governorate_key", "dim_governorate", "dg", "governorate_key"),
                                   ("date_key", "dim_date", "dd", "date_key"))]

CHECK_UNIQUE_SQL = _GOLD_CTE + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM {a} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, a, c in _UNIQUE_TESTS)

CHECK_NOT_NULL_SQL = _GOLD_CTE + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {a}"
    for t, a, c in _NOT_NULL_TESTS)

CHECK_RELATIONSHIPS_SQL = _GOLD_CTE + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{p}' AS parent, "
    f"count(*) AS orphan_count FROM {a} WHERE {c} IS NOT NULL "
    f"AND {c} NOT IN (SELECT {pk} FROM {pa} WHERE {pk} IS NOT NULL)"
    for t, a, c, p, pa, pk in _REL_TESTS)

QUALITY_REPORT_SQL = _GOLD_CTE + ", r AS (" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS test, "
     f"(SELECT count(*) FROM (SELECT {c} FROM {a} WHERE {c} IS NOT NULL GROUP BY {c} "
     f"HAVING count(*) > 1)) AS failures" for t, a, c in _UNIQUE_TESTS]
    + [f"SELECT '{t}', '{c}', 'not_null', (SELECT count(*) FROM {a} WHERE {c} IS NULL)"
       for t, a, c in _NOT_NULL_TESTS]
    + [f"SELECT '{t}', '{c}', 'relationships', (SELECT count(*) FROM {a} WHERE {c} IS NOT NULL "
       f"AND {c} NOT IN (SELECT {pk} FROM {pa} WHERE {pk} IS NOT NULL))"
       for t, a, c, p, pa, pk in _REL_TESTS]) + \
    ") SELECT table_name, column_name, test, CAST(failures AS BIGINT) AS failures, " \
    "failures = 0 AS passed FROM r"

DAILY_LOAD_COUNTS_SQL = """SELECT date, count(*) AS row_count FROM bronze_weather
WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01'
GROUP BY date ORDER BY date DESC LIMIT 10"""

TABLE_ROW_COUNTS_SQL = """SELECT 'bronze_air_pollution' AS table_name, count(*) AS row_count
FROM bronze_air_pollution
UNION ALL SELECT 'bronze_solar_energy', count(*) FROM bronze_solar_energy
UNION ALL SELECT 'bronze_weather', count(*) FROM bronze_weather"""

TABLE_PROBE_SQL = """SELECT count(*) AS row_count, max(date) AS latest_date,
       max(load_timestamp) AS latest_load, avg(t2m) AS avg_t2m FROM bronze_weather"""

HIGH_WATER_DELTA_SQL = f"""WITH target AS (
  {_silver('weather').replace('FROM bronze_weather',
                              "FROM bronze_weather WHERE load_timestamp <= "
                              "TIMESTAMP '2025-02-03 02:00:00'")})
SELECT * FROM bronze_weather
WHERE load_timestamp > (SELECT coalesce(max(load_timestamp), TIMESTAMP '1970-01-01')
                        FROM target)"""

EVOLVE_SCHEMA_SQL = f"""WITH s AS ({_silver('weather').replace(
    'load_timestamp,\n       ' + AS_OF, 'load_timestamp, wdir,\n       ' + AS_OF).replace(
    'rh2m AS relative_humidity_2m',
    'rh2m AS relative_humidity_2m, CASE WHEN load_timestamp >= '
    "TIMESTAMP '2025-03-31 02:00:00' THEN rh2m * 3.6 END AS wdir")})
SELECT governorate, date, temperature_2m_mean, wdir AS wind_direction_10m, load_timestamp
FROM s"""

# --- landing -------------------------------------------------------------------------

LAND_NEW_FILES_SQL = """SELECT file_name, min(path) AS path,
       arg_min(size_bytes, (path, file_id)) AS size_bytes, 'bronze/' || file_name AS target_name
FROM landing_files
WHERE store = 'incoming' AND suffix(file_name, '.csv')
  AND file_name NOT IN (SELECT file_name FROM landing_files WHERE store = 'landed')
GROUP BY file_name"""

FILE_INVENTORY_SQL = """WITH f AS (
  SELECT CASE WHEN contains(lower(path), 'air_pollution') THEN 'air_pollution'
              WHEN contains(lower(path), 'solar_energy') THEN 'solar_energy'
              WHEN contains(lower(path), 'weather') THEN 'weather' END AS dataset
  FROM landing_files WHERE store = 'landed' AND suffix(path, '.csv'))
SELECT d.dataset, CASE WHEN d.dataset = 'total' THEN (SELECT count(*) FROM f)
                       ELSE (SELECT count(*) FROM f WHERE f.dataset = d.dataset) END
                  AS file_count
FROM (VALUES ('air_pollution'), ('solar_energy'), ('weather'), ('total')) d(dataset)"""

FILE_ROUTING_SQL = """SELECT file_id, file_name, d.dataset
FROM landing_files,
     (VALUES ('weather'), ('air_pollution'), ('solar_energy')) d(dataset)
WHERE store = 'landed' AND suffix(path, '.csv') AND contains(path, d.dataset)"""

_ROUTES = ", ".join(f"({_q(k)}, {v})" for k, v in route_map().items())

VALID_LOCATIONS_SQL = f"""SELECT l.name, l.lat, l.lon, CAST(r.p AS INTEGER) AS partition
FROM locations l JOIN (VALUES {_ROUTES}) r(n, p) ON r.n = l.name
WHERE l.name IS NOT NULL AND l.lat IS NOT NULL AND l.lon IS NOT NULL"""

INGEST_CYCLE_SUMMARY_SQL = f"""WITH r AS (
  SELECT *, http_status = 200
            AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
            AND location_name IN (SELECT n FROM (VALUES {_ROUTES}) t(n, p)) AS ok
  FROM api_responses)
SELECT cycle_id, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes,
  count(*) - count(*) FILTER (WHERE ok) AS failures,
  min(requested_at) AS started_at, max(coalesce(received_at, requested_at)) AS finished_at,
  (epoch_us(max(coalesce(received_at, requested_at))) - epoch_us(min(requested_at)))
    / 1e6 AS duration_seconds
FROM r GROUP BY cycle_id"""

# --- readings --------------------------------------------------------------------------

_TS = "TIMESTAMPTZ"
_START, _END = f"{_TS} '2025-12-31 20:00:00+00'", f"{_TS} '2026-01-01 02:00:00+00'"
_SEL = (f"FROM weather_readings WHERE recorded_at BETWEEN {_START} AND {_END} "
        "AND regexp_full_match(governorate, '.*')")
_AS_OF = f"{_TS} '2026-01-01 00:00:00+00'"


def _bucket(col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({col}) / {seconds}) * {seconds})"


READINGS_IN_RANGE_SQL = f"""SELECT id, governorate, timestamp, main_temp FROM weather_readings
WHERE timestamp > {_AS_OF} - INTERVAL 30 MINUTE"""
READINGS_FOR_PATTERN_SQL = """SELECT id, governorate, timestamp FROM weather_readings
WHERE regexp_full_match(governorate, 'Cairo|Giza')"""
READINGS_FOR_PARTITIONS_SQL = """SELECT id, governorate, kafka_partition, timestamp
FROM weather_readings WHERE kafka_partition IN (0, 2)"""

EXTREME_ALERTS_SQL = f"""SELECT governorate, main_temp AS temperature, wind_speed, weather_main,
       recorded_at {_SEL}
  AND (main_temp > 40 OR main_temp < 5 OR wind_speed > 15
       OR weather_main IN ('Rain', 'Thunderstorm', 'Snow'))
ORDER BY recorded_at DESC, timestamp DESC, governorate ASC LIMIT 50"""

_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY governorate
                                                    ORDER BY timestamp DESC) AS rn
                          FROM weather_readings) WHERE rn = 1)"""


def _band(col: str, steps) -> str:
    terms = " + ".join(f"CASE WHEN {col} >= {s} THEN 1 ELSE 0 END" for s in steps)
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE CAST({terms} AS INTEGER) END"


DASHBOARD_BANDS_SQL = f"""SELECT governorate,
  {_band('main_temp', (15, 25, 35))} AS temperature_band,
  {_band('main_humidity', (30, 50, 80))} AS humidity_band,
  {_band('wind_speed', (5, 10, 15))} AS wind_band,
  {_band('main_pressure', (1010, 1020))} AS pressure_band,
  {_band('visibility', (1000, 5000, 8000))} AS visibility_band,
  {_band('clouds_all', (25, 50, 75))} AS cloud_band,
  {_band('wind_deg', (90, 180, 270))} AS wind_direction_band
FROM {_LATEST}"""

CONDITION_DISTRIBUTION_SQL = f"""SELECT weather_main, count(*) AS reading_count,
       count(*) / sum(count(*)) OVER () AS share {_SEL}
GROUP BY weather_main ORDER BY reading_count DESC, weather_main ASC"""

PARTITION_THROUGHPUT_SQL = f"""SELECT {_bucket('processed_at', 60)} AS minute, kafka_partition,
       count(*) AS reading_count
FROM weather_readings
WHERE processed_at BETWEEN {_TS} '2025-12-31 18:00:00+00' AND {_TS} '2026-01-01 00:00:00+00'
  AND regexp_full_match(governorate, '.*') AND kafka_partition IN (0, 1, 2)
GROUP BY 1, 2 ORDER BY 1, 2"""

PARTITION_MESSAGE_COUNTS_SQL = f"""SELECT kafka_partition, count(*) AS reading_count {_SEL}
GROUP BY kafka_partition ORDER BY kafka_partition"""

GOVERNORATE_LIST_SQL = """SELECT governorate,
       CAST(coalesce(list_sort(list_distinct(list(kafka_partition))), []) AS INTEGER[])
         AS partitions
FROM weather_readings GROUP BY governorate ORDER BY governorate"""

SERIES_SUMMARY_SQL = f"""SELECT governorate, count(*) AS points,
  arg_max(main_temp, (recorded_at, timestamp)) AS last,
  arg_max(main_temp, (recorded_at, timestamp)) FILTER (WHERE main_temp IS NOT NULL)
    AS last_non_null,
  avg(main_temp) AS mean, min(main_temp) AS min, max(main_temp) AS max,
  sum(main_temp) AS total {_SEL} GROUP BY governorate"""

METRIC_SERIES_SQL = f"""SELECT recorded_at AS time, governorate AS metric, main_temp AS value
{_SEL} ORDER BY time"""

RECENT_SUMMARY_SQL = f"""SELECT governorate, main_temp, main_humidity, main_pressure, wind_speed,
       weather_main, timestamp FROM weather_readings
WHERE timestamp > {_AS_OF} - INTERVAL 30 MINUTE ORDER BY governorate, timestamp"""

GAUGE_VALUES_SQL = f"""SELECT 'temperature' AS source, governorate, timestamp,
       CAST(main_temp AS DOUBLE) AS value FROM {_LATEST} ORDER BY governorate LIMIT 50"""

TEMPERATURE_HUMIDITY_SERIES_SQL = f"""SELECT time, metric, value FROM (
  SELECT recorded_at AS time, 'Temperature' AS metric, CAST(main_temp AS DOUBLE) AS value {_SEL}
  UNION ALL
  SELECT recorded_at, 'Humidity', CAST(main_humidity AS DOUBLE) {_SEL}) ORDER BY time"""

PROCESSING_LATENCY_SQL = f"""SELECT recorded_at AS time, governorate,
       (epoch_us(processed_at) - epoch_us(recorded_at)) / 1e6 AS latency_seconds
{_SEL} ORDER BY time"""

FRESHNESS_SQL = f"""SELECT count(*) AS recent_rows, max(timestamp) AS newest_timestamp
FROM weather_readings WHERE timestamp > {_AS_OF} - INTERVAL 1 HOUR"""

STORE_METRICS_SQL = """SELECT count(*) AS total_records,
       count(DISTINCT governorate) AS governorate_count, min(timestamp) AS first_record,
       max(timestamp) AS last_record, count(DISTINCT kafka_partition) AS partition_count
FROM weather_readings"""

STREAM_QUALITY_SQL = f"""SELECT governorate_count, total_records, avg_temp, min_temp, max_temp,
       governorate_count < 20 AS low_coverage, total_records < 100 AS low_volume,
       coalesce(avg_temp < -10 OR avg_temp > 60, false) AS suspicious_temperature
FROM (SELECT count(DISTINCT governorate) AS governorate_count, count(*) AS total_records,
             avg(main_temp) AS avg_temp, min(main_temp) AS min_temp, max(main_temp) AS max_temp
      FROM weather_readings WHERE timestamp > {_AS_OF} - INTERVAL 6 HOUR)"""

LATEST_WEATHER_SQL = f"""SELECT governorate, timestamp, main_temp, main_feels_like, main_humidity,
       wind_speed, weather_main, weather_description, clouds_all, visibility, recorded_at
FROM {_LATEST}"""

LATEST_CONDITIONS_SQL = f"""SELECT governorate,
       CAST(round(CAST(main_temp AS DECIMAL(38, 10)), 1) AS DOUBLE) AS temperature,
       main_humidity AS humidity,
       CAST(round(CAST(wind_speed AS DECIMAL(38, 10)), 2) AS DOUBLE) AS wind_speed,
       main_pressure AS pressure, weather_main AS condition, recorded_at AS last_update
FROM (SELECT *, row_number() OVER (PARTITION BY governorate
                                   ORDER BY recorded_at DESC, timestamp DESC) AS rn {_SEL})
WHERE rn = 1 ORDER BY governorate"""

LATEST_BY_ID_SQL = f"""SELECT governorate, coord_lat AS latitude, coord_lon AS longitude,
       main_temp AS temperature, weather_main, weather_description
FROM weather_readings WHERE id IN (SELECT max(id) {_SEL} GROUP BY governorate)
  AND regexp_full_match(governorate, '.*')"""

CURRENT_VALUE_SQL = f"""SELECT 'main_temp' AS metric, CAST(main_temp AS DOUBLE) AS value,
       governorate, recorded_at {_SEL}
ORDER BY recorded_at DESC, timestamp DESC, governorate ASC LIMIT 1"""

CURRENT_CONDITIONS_WIDE_SQL = f"""SELECT governorate,
  arg_max(main_temp, timestamp) FILTER (WHERE main_temp IS NOT NULL) AS temperature,
  arg_max(main_humidity, timestamp) FILTER (WHERE main_humidity IS NOT NULL) AS humidity,
  arg_max(main_pressure, timestamp) FILTER (WHERE main_pressure IS NOT NULL) AS pressure,
  arg_max(wind_speed, timestamp) FILTER (WHERE wind_speed IS NOT NULL) AS wind_speed
{_SEL} GROUP BY governorate"""

PARTITION_STATS_SQL = """SELECT kafka_partition, count(*) AS total_records,
       count(DISTINCT governorate) AS governorate_count, min(timestamp) AS first_reading,
       max(timestamp) AS last_reading, avg(main_temp) AS avg_temperature
FROM weather_readings GROUP BY kafka_partition ORDER BY kafka_partition"""

GOVERNORATE_TEMPERATURE_STATS_SQL = """SELECT governorate, count(*) AS total_readings,
       avg(main_temp) AS avg_temp, min(main_temp_min) AS all_time_min,
       max(main_temp_max) AS all_time_max, stddev_samp(main_temp) AS temp_stddev,
       min(timestamp) AS first_reading, max(timestamp) AS last_reading
FROM weather_readings GROUP BY governorate"""

WARMEST_GOVERNORATES_SQL = """SELECT CAST(row_number() OVER (
         ORDER BY avg_temp DESC NULLS FIRST, governorate ASC) AS INTEGER) AS position,
       governorate, avg_temp, total_readings
FROM (SELECT governorate, avg(main_temp) AS avg_temp, count(*) AS total_readings
      FROM weather_readings GROUP BY governorate)"""

RECENT_READINGS_SQL = """SELECT governorate, main_temp AS temp_c, weather_main, timestamp
FROM weather_readings ORDER BY timestamp DESC, governorate ASC LIMIT 10"""


def _k2c(col: str) -> str:
    return (f"CAST(round(CAST({col} AS DECIMAL(38, 10)) - CAST(273.15 AS DECIMAL(10, 2)), 2) "
            f"AS DOUBLE) AS {col}")


READINGS_CELSIUS_SQL = f"""SELECT governorate, timestamp, {_k2c('main_temp')},
       {_k2c('main_feels_like')}, {_k2c('main_temp_min')}, {_k2c('main_temp_max')},
       weather_main, main_humidity, recorded_at FROM weather_readings"""

LATE_READINGS_SQL = """SELECT governorate, timestamp, processed_at,
       (epoch_us(processed_at) - epoch_us(timestamp)) / 1e6 AS lateness_seconds,
       (epoch_us(processed_at) - epoch_us(timestamp)) / 1e6 > 259200 AS beyond_daily
FROM weather_readings
WHERE (epoch_us(processed_at) - epoch_us(timestamp)) / 1e6 > 10800"""

APPLY_RETENTION_SQL = f"""SELECT * FROM weather_readings
WHERE timestamp >= {_TS} '2025-10-03 00:00:00+00'"""


def _rollup(seconds: int, last: str) -> str:
    last_col = ("avg(visibility) AS avg_visibility" if last == "visibility"
                else "max(clouds_all) AS max_cloudiness")
    return f"""SELECT {_bucket('timestamp', seconds)} AS bucket, governorate,
       count(*) AS reading_count, avg(main_temp) AS avg_temperature,
       min(main_temp_min) AS min_temperature, max(main_temp_max) AS max_temperature,
       avg(main_humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed,
       avg(main_pressure) AS avg_pressure, {last_col}
FROM weather_readings"""


WEATHER_HOURLY_SQL = _rollup(3600, "visibility") + " GROUP BY 1, 2"
WEATHER_DAILY_SQL = _rollup(86400, "clouds") + " GROUP BY 1, 2"
REFRESH_HOURLY_ROLLUP_SQL = _rollup(3600, "visibility") + f"""
WHERE timestamp >= {_TS} '2025-12-31 21:00:00+00' AND timestamp < {_TS} '2025-12-31 23:00:00+00'
GROUP BY 1, 2"""
REFRESH_DAILY_ROLLUP_SQL = _rollup(86400, "clouds") + f"""
WHERE timestamp >= {_TS} '2025-12-29 00:00:00+00' AND timestamp < {_TS} '2025-12-31 00:00:00+00'
GROUP BY 1, 2"""
HOURLY_HISTORY_SQL = _rollup(3600, "visibility") + """ WHERE governorate = 'Cairo'
GROUP BY 1, 2 ORDER BY bucket DESC LIMIT 24"""

MINUTE_TREND_SQL = f"""SELECT {_bucket('timestamp', 60)} AS minute, count(*) AS reading_count,
       avg(main_temp) AS avg_temperature, avg(main_humidity) AS avg_humidity
FROM weather_readings GROUP BY 1 ORDER BY 1"""

TEMPERATURE_HEATMAP_SQL = f"""SELECT {_bucket('timestamp', 3600)} AS bucket, governorate,
       avg(main_temp) AS avg_temperature, count(*) AS reading_count
FROM weather_readings
WHERE timestamp BETWEEN {_TS} '2025-12-31 00:00:00+00' AND {_TS} '2026-01-01 00:00:00+00'
GROUP BY 1, 2"""

STREAM_LIVENESS_SQL = f"""SELECT recent_messages, partitions_seen,
       recent_messages >= 1 AND partitions_seen = 3 AS healthy
FROM (SELECT count(*) FILTER (WHERE timestamp > {_TS} '2025-12-31 22:59:30+00'
                              AND timestamp <= {_TS} '2025-12-31 23:00:00+00')
               AS recent_messages,
             count(DISTINCT partition) FILTER (WHERE timestamp <= {_TS} '2025-12-31 23:00:00+00')
               AS partitions_seen
      FROM weather_messages)"""


# --- broker messages ------------------------------------------------------------------

_ROUNDED = ("main_temp", "main_feels_like", "main_temp_min", "main_temp_max", "wind_speed")
_LIMITS = {"governorate": 50, "weather_main": 50, "base": 50, "weather_description": 100,
           "location_name": 100, "weather_icon": 10, "sys_country": 2}


def _json_value(doc: str, path: str, kind: str) -> str:
    t = f"json_type({doc}, '{path}')"
    if kind == "string":
        return (f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
                f"WHEN {t} IN ('NULL') OR {t} IS NULL THEN NULL "
                f"ELSE CAST(json_extract({doc}, '{path}') AS VARCHAR) END")
    if kind == "double":
        return (f"CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
                f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END")
    sql_type = "INTEGER" if kind == "int" else "BIGINT"
    return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS {sql_type}) END")


def _kind(dtype) -> str:
    return {"DoubleType()": "double", "IntegerType()": "int", "LongType()": "long"}.get(
        repr(dtype), "string")


def _reading_select(doc: str) -> str:
    from nilometer.schemas import OBSERVATION_FIELDS
    cols = [f"{_json_value(doc, '$.governorate', 'string')} AS governorate",
            f"{_json_value(doc, '$.partition', 'int')} AS kafka_partition",
            f"to_timestamp({_json_value(doc, '$.timestamp', 'long')}) AS timestamp"]
    for name, dtype in OBSERVATION_FIELDS:
        v = _json_value(doc, f"$.data.{name}", _kind(dtype))
        if name in _ROUNDED:
            v = f"CAST(round(CAST({v} AS DECIMAL(38, 10)), 2) AS DOUBLE)"
        out = {"id": "location_id", "name": "location_name"}.get(name, name)
        cols.append(f"{v} AS {out}")
    rec = _json_value(doc, "$.data.recorded_at", "string")
    cols.append(f"timezone('UTC', try_strptime({rec}, '%Y-%m-%d %H:%M:%S')) AS recorded_at")
    return ",\n       ".join(cols)


_DOC = "v"
_PARSED = f"""parsed AS (
  SELECT partition, "offset", timestamp AS broker_timestamp, {_DOC},
         coalesce({_DOC} IS NOT NULL AND json_valid({_DOC})
                  AND CASE WHEN json_valid({_DOC}) THEN json_type({_DOC}) END = 'OBJECT', false)
           AS ok
  FROM (SELECT *, try(decode(value)) AS {_DOC} FROM weather_messages)),
readings AS (
  SELECT partition, "offset", broker_timestamp, ok,
         {_reading_select(f"CASE WHEN ok THEN {_DOC} END")}
  FROM parsed)"""

_TOO_LONG = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in _LIMITS.items())
_CHECKED = f"""{_PARSED},
checked AS (
  SELECT *, CASE WHEN NOT ok THEN 'malformed'
                 WHEN governorate IS NULL THEN 'missing_governorate'
                 WHEN timestamp IS NULL THEN 'missing_timestamp'
                 WHEN {_TOO_LONG} THEN 'too_long' END AS reason
  FROM readings)"""


def _message_columns() -> str:
    from nilometer.schemas import OBSERVATION_NAMES
    names = [{"id": "location_id", "name": "location_name"}.get(n, n) for n in OBSERVATION_NAMES]
    return ", ".join(["governorate", "kafka_partition", "timestamp", *names, "recorded_at"])


PARSE_MESSAGES_SQL = f"""WITH {_PARSED}
SELECT partition, "offset", {_message_columns()} FROM readings WHERE ok"""

READING_CONSTRAINTS_SQL = f"""WITH {_CHECKED}
SELECT partition, "offset", reason FROM checked WHERE reason IS NOT NULL"""

DEDUPE_READINGS_SQL = f"""WITH {_CHECKED},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY governorate, timestamp
                               ORDER BY broker_timestamp, partition, "offset") AS rn
  FROM checked WHERE reason IS NULL)
SELECT {_message_columns()} FROM firsts f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM weather_readings s
                             WHERE s.governorate = f.governorate
                               AND s.timestamp = f.timestamp)"""


_RESPONSE_PATHS = {
    "coord_lon": "$.coord.lon", "coord_lat": "$.coord.lat",
    "weather_id": "$.weather[0].id", "weather_main": "$.weather[0].main",
    "weather_description": "$.weather[0].description", "weather_icon": "$.weather[0].icon",
    "base": "$.base", "main_temp": "$.main.temp", "main_feels_like": "$.main.feels_like",
    "main_temp_min": "$.main.temp_min", "main_temp_max": "$.main.temp_max",
    "main_pressure": "$.main.pressure", "main_humidity": "$.main.humidity",
    "main_sea_level": "$.main.sea_level", "main_grnd_level": "$.main.grnd_level",
    "visibility": "$.visibility", "wind_speed": "$.wind.speed", "wind_deg": "$.wind.deg",
    "clouds_all": "$.clouds.all", "dt": "$.dt", "sys_type": "$.sys.type", "sys_id": "$.sys.id",
    "sys_country": "$.sys.country", "sys_sunrise": "$.sys.sunrise",
    "sys_sunset": "$.sys.sunset", "timezone": "$.timezone", "id": "$.id", "name": "$.name",
    "cod": "$.cod",
}


def _response_select() -> str:
    from nilometer.schemas import OBSERVATION_FIELDS
    return ",\n       ".join(f"{_json_value('body', _RESPONSE_PATHS[n], _kind(t))} AS {n}"
                             for n, t in OBSERVATION_FIELDS)


FLATTEN_RESPONSES_SQL = f"""SELECT response_id, location_name,
       {_response_select()},
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS recorded_at
FROM api_responses
WHERE http_status = 200 AND coalesce(json_valid(body), false)
  AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'"""


# --- CSV lines ------------------------------------------------------------------------

_CSV_CHECK = {
    "decimal": "regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')",
    "integer": "(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS INTEGER) IS NOT NULL)",
    "date": "(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL)",
    "time": "(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            "AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)",
    "text": "true",
}
_CSV_TYPED = {
    "decimal": "TRY_CAST({v} AS DOUBLE)", "integer": "TRY_CAST({v} AS INTEGER)",
    "date": "CAST(try_strptime({v}, '%Y-%m-%d') AS DATE)",
    "time": "try_strptime({v}, '%Y-%m-%d %H:%M:%S')", "text": "{v}",
}


def _csv_parsed(dataset: str) -> str:
    from nilometer.sources.csv_lines import LAYOUTS
    layout = LAYOUTS[dataset]
    checks = " AND ".join(
        f"(fields[{i + 1}] IS NULL OR {_CSV_CHECK[k].format(v=f'fields[{i + 1}]')})"
        for i, (_, k) in enumerate(layout.fields))
    typed = ", ".join(f"{_CSV_TYPED[k].format(v=f'fields[{i + 1}]')} AS {n}"
                      for i, (n, k) in enumerate(layout.fields))
    return f"""(SELECT *, CASE WHEN len(fields) <> {layout.width} THEN 'field_count'
                      WHEN NOT ({checks}) THEN 'bad_value' END AS reason, {typed}
 FROM (SELECT l.file_id, l.file_name, l.line_number, l.line,
              list_transform(
                regexp_extract_all(',' || regexp_replace(l.line, '\r$', ''),
                                   ',("(?:[^"]|"")*"|[^,"]*)', 1),
                lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN nullif(replace(f[2:-2], '""', '"'), '')
                          ELSE nullif(f, '') END) AS fields
       FROM raw_csv_lines l
       JOIN (SELECT file_name, min(file_id) AS file_id FROM raw_csv_lines
             WHERE contains(file_name, '{dataset}') AND suffix(file_name, '.csv')
             GROUP BY file_name) f USING (file_name, file_id)
       WHERE l.line_number > 1 AND regexp_replace(l.line, '\r$', '') <> ''))"""


def _csv_load(dataset: str) -> str:
    from nilometer.sources.csv_lines import LAYOUTS
    names = ", ".join(n for n, _ in LAYOUTS[dataset].fields)
    return (f"SELECT file_id, line_number, {names}, {AS_OF} AS load_timestamp "
            f"FROM {_csv_parsed(dataset)} WHERE reason IS NULL")


LOAD_BRONZE_WEATHER_SQL = _csv_load("weather")
LOAD_BRONZE_AIR_POLLUTION_SQL = _csv_load("air_pollution")
LOAD_BRONZE_SOLAR_ENERGY_SQL = _csv_load("solar_energy")
CSV_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT file_id, file_name, line_number, '{d}' AS dataset, reason, line "
    f"FROM {_csv_parsed(d)} WHERE reason IS NOT NULL"
    for d in ("weather", "air_pollution", "solar_energy"))


def reference_sql() -> dict[str, str]:
    """Job name -> reference query."""
    return {
        "silver_weather": SILVER_WEATHER_SQL,
        "silver_air_pollution": SILVER_AIR_POLLUTION_SQL,
        "silver_solar_energy": SILVER_SOLAR_ENERGY_SQL,
        "normalize_governorate_names": NORMALIZED_NAMES_SQL,
        "dim_date": DIM_DATE_SQL,
        "dim_governorate": DIM_GOVERNORATE_SQL,
        "fact_weather": FACT_WEATHER_SQL,
        "fact_air_pollution": FACT_AIR_POLLUTION_SQL,
        "fact_solar_energy": FACT_SOLAR_ENERGY_SQL,
        "seasonal_climate": SEASONAL_CLIMATE_SQL,
        "year_over_year": YEAR_OVER_YEAR_SQL,
        "climate_trend": CLIMATE_TREND_SQL,
        "air_quality_profile": AIR_QUALITY_PROFILE_SQL,
        "solar_potential": SOLAR_POTENTIAL_SQL,
        "governorate_comparison": GOVERNORATE_COMPARISON_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_relationships": CHECK_RELATIONSHIPS_SQL,
        "quality_report": QUALITY_REPORT_SQL,
        "daily_load_counts": DAILY_LOAD_COUNTS_SQL,
        "table_row_counts": TABLE_ROW_COUNTS_SQL,
        "table_probe": TABLE_PROBE_SQL,
        "high_water_delta": HIGH_WATER_DELTA_SQL,
        "evolve_schema": EVOLVE_SCHEMA_SQL,
        "land_new_files": LAND_NEW_FILES_SQL,
        "file_inventory": FILE_INVENTORY_SQL,
        "file_routing": FILE_ROUTING_SQL,
        "valid_locations": VALID_LOCATIONS_SQL,
        "ingest_cycle_summary": INGEST_CYCLE_SUMMARY_SQL,
        "readings_in_range": READINGS_IN_RANGE_SQL,
        "readings_for_pattern": READINGS_FOR_PATTERN_SQL,
        "readings_for_partitions": READINGS_FOR_PARTITIONS_SQL,
        "extreme_alerts": EXTREME_ALERTS_SQL,
        "dashboard_bands": DASHBOARD_BANDS_SQL,
        "condition_distribution": CONDITION_DISTRIBUTION_SQL,
        "partition_throughput": PARTITION_THROUGHPUT_SQL,
        "partition_message_counts": PARTITION_MESSAGE_COUNTS_SQL,
        "governorate_list": GOVERNORATE_LIST_SQL,
        "series_summary": SERIES_SUMMARY_SQL,
        "metric_series": METRIC_SERIES_SQL,
        "recent_summary": RECENT_SUMMARY_SQL,
        "gauge_values": GAUGE_VALUES_SQL,
        "temperature_humidity_series": TEMPERATURE_HUMIDITY_SERIES_SQL,
        "processing_latency": PROCESSING_LATENCY_SQL,
        "freshness": FRESHNESS_SQL,
        "store_metrics": STORE_METRICS_SQL,
        "stream_quality": STREAM_QUALITY_SQL,
        "latest_weather": LATEST_WEATHER_SQL,
        "latest_conditions": LATEST_CONDITIONS_SQL,
        "latest_by_id": LATEST_BY_ID_SQL,
        "current_value": CURRENT_VALUE_SQL,
        "current_conditions_wide": CURRENT_CONDITIONS_WIDE_SQL,
        "partition_stats": PARTITION_STATS_SQL,
        "governorate_temperature_stats": GOVERNORATE_TEMPERATURE_STATS_SQL,
        "warmest_governorates": WARMEST_GOVERNORATES_SQL,
        "recent_readings": RECENT_READINGS_SQL,
        "readings_celsius": READINGS_CELSIUS_SQL,
        "late_readings": LATE_READINGS_SQL,
        "apply_retention": APPLY_RETENTION_SQL,
        "weather_hourly": WEATHER_HOURLY_SQL,
        "weather_daily": WEATHER_DAILY_SQL,
        "refresh_hourly_rollup": REFRESH_HOURLY_ROLLUP_SQL,
        "refresh_daily_rollup": REFRESH_DAILY_ROLLUP_SQL,
        "hourly_history": HOURLY_HISTORY_SQL,
        "minute_trend": MINUTE_TREND_SQL,
        "temperature_heatmap": TEMPERATURE_HEATMAP_SQL,
        "stream_liveness": STREAM_LIVENESS_SQL,
        "parse_messages": PARSE_MESSAGES_SQL,
        "reading_constraints": READING_CONSTRAINTS_SQL,
        "dedupe_readings": DEDUPE_READINGS_SQL,
        "flatten_responses": FLATTEN_RESPONSES_SQL,
        "load_bronze_weather": LOAD_BRONZE_WEATHER_SQL,
        "load_bronze_air_pollution": LOAD_BRONZE_AIR_POLLUTION_SQL,
        "load_bronze_solar_energy": LOAD_BRONZE_SOLAR_ENERGY_SQL,
        "csv_rejects": CSV_REJECTS_SQL,
    }
