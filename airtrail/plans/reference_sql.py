"""Independent DuckDB formulations of the queries, used to check them.

Each constant is a complete DuckDB query over the input tables registered as
views under their names (store_cells, reading_lines, import_log, monitors,
sites).  They restate what each query returns in plain SQL, with no shared
code, so a test can compare the Spark result with them row by row.
"""

from __future__ import annotations

from airtrail.schema import CORE_SITES

_SITES = ", ".join(f"'{s}'" for s in CORE_SITES)

# Wide store readings: newest version of each cell, one row per row key.
_STORE = """
cells AS (SELECT DISTINCT * FROM store_cells),
latest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM cells GROUP BY row_key, family, qualifier),
wide AS (
  SELECT row_key,
    max(value) FILTER (WHERE family = 'date' AND qualifier = 'year') AS year,
    max(value) FILTER (WHERE family = 'date' AND qualifier = 'month') AS month,
    max(value) FILTER (WHERE family = 'date' AND qualifier = 'day') AS day,
    max(value) FILTER (WHERE family = 'date' AND qualifier = 'hour') AS hour,
    max(value) FILTER (WHERE family = 'date' AND qualifier = 'minute') AS minute,
    max(value) FILTER (WHERE family = 'location' AND qualifier = 'region') AS region,
    max(value) FILTER (WHERE family = 'location' AND qualifier = 'site') AS site,
    max(value) FILTER (WHERE family = 'data' AND qualifier = 'cams') AS cams,
    max(value) FILTER (WHERE family = 'data' AND qualifier = 'param_id') AS param_id,
    max(value) FILTER (WHERE family = 'data' AND qualifier = 'param_name') AS param_name,
    max(value) FILTER (WHERE family = 'data' AND qualifier = 'value') AS value,
    max(value) FILTER (WHERE family = 'data' AND qualifier = 'flag') AS flag,
    max(version) AS version_ms
  FROM latest GROUP BY row_key)"""


def _hourly(param: str = '"o3"') -> str:
    return _STORE + f""",
acc AS (
  SELECT site, region, cams,
    make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                   CAST(hour AS BIGINT), 0, 0) AS hour_ts,
    CAST(value AS DOUBLE) AS v
  FROM wide
  WHERE (param_name IS NULL OR param_name = '{param}') AND (flag IS NULL OR flag = '""')
    AND site IN ({_SITES})),
hourly AS (SELECT site, hour_ts, avg(v) AS mean FROM acc GROUP BY site, hour_ts)"""


def _rolling(width: int, offset: int) -> str:
    return f"""
fed AS (
  SELECT site, hour_ts - to_hours(i) AS label_ts, mean
  FROM hourly, range({offset}, {offset + width}) r(i)),
rolled AS (
  SELECT site, label_ts, count(*) AS n_hours,
         CASE WHEN count(*) = {width} THEN sum(mean) / {width} END AS mean
  FROM fed GROUP BY site, label_ts)"""


_LABEL = "format('{}/{}/{}-{}:00:00', year(label_ts), month(label_ts), day(label_ts), hour(label_ts))"

# Landed lines split into fields; f[1] is the first field.
_LINES = """
lines AS (SELECT *, string_split(line, ',') AS f FROM reading_lines),
readings AS (
  SELECT source_file, line_no, landed_at, f[1] AS year, f[2] AS month, f[3] AS day, f[4] AS hour,
         f[5] AS minute, f[6] AS region, f[7] AS param_id, f[8] AS param_name, f[9] AS site,
         f[10] AS cams, f[11] AS value, f[12] AS flag
  FROM lines WHERE len(f) >= 12)"""

_DIGITS = "regexp_full_match({0}, '[0-9]+')"


def _valid_minute(p: str = "") -> str:
    parts = [f"{p}{n}" for n in ("year", "month", "day", "hour", "minute")]
    digits = " AND ".join(_DIGITS.format(c) for c in parts)
    y, m, d, h, mi = (f"TRY_CAST({c} AS BIGINT)" for c in parts)
    date = f"TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', {y}, {m}, {d}) AS DATE)"
    return (f"({digits} AND {y} BETWEEN 1900 AND 2100 AND {m} BETWEEN 1 AND 12 "
            f"AND {d} >= 1 AND {date} IS NOT NULL AND month({date}) = {m} "
            f"AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59)")


_USABLE = _LINES + f""",
usable AS (
  SELECT *, make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                           CAST(hour AS BIGINT), CAST(minute AS BIGINT), 0) AS reading_ts
  FROM readings WHERE {_valid_minute()})"""


EXPORT_STORE_TO_WIDE_TABLE_SQL = "WITH" + _STORE + "\nSELECT * FROM wide"

HOURLY_OZONE_MEANS_SQL = "WITH" + _hourly() + "\nSELECT site, hour_ts, mean FROM hourly"

CARBON_MONOXIDE_HOURLY_MEANS_SQL = ("WITH" + _hourly('"co"')
                                    + "\nSELECT site, hour_ts, mean FROM hourly")

ROLLING_OZONE_REPORT_SQL = ("WITH" + _hourly() + "," + _rolling(9, 1)
                            + f"\nSELECT site, label_ts, {_LABEL} AS label, n_hours, mean FROM rolled")

EIGHT_HOUR_ROLLING_MEANS_SQL = ("WITH" + _hourly() + "," + _rolling(8, 0)
                                + "\nSELECT site, label_ts, n_hours, mean FROM rolled")

DAILY_MAX_EIGHT_HOUR_OZONE_SQL = ("WITH" + _hourly() + "," + _rolling(8, 0) + """
SELECT site, CAST(label_ts AS DATE) AS day, max(mean) AS mda8, count(mean) AS n_valid,
       count(*) AS n_windows
FROM rolled GROUP BY site, CAST(label_ts AS DATE)""")

ANNUAL_FOURTH_HIGHEST_MDA8_SQL = ("WITH" + _hourly() + "," + _rolling(8, 0) + """,
daily AS (SELECT site, CAST(label_ts AS DATE) AS day, max(mean) AS mda8
          FROM rolled GROUP BY site, CAST(label_ts AS DATE)),
ranked AS (SELECT site, year(day) AS year, mda8,
                  row_number() OVER (PARTITION BY site, year(day) ORDER BY mda8 DESC) AS rn
           FROM daily WHERE mda8 IS NOT NULL)
SELECT site, CAST(year AS INTEGER) AS year, count(*) AS n_days, max(mda8) AS max_mda8,
       CASE WHEN count(*) >= 4 THEN max(mda8) FILTER (WHERE rn = 4) END AS fourth_highest
FROM ranked GROUP BY site, year""")

DAILY_SITE_MEANS_SQL = "WITH" + _hourly() + """
SELECT site, CAST(hour_ts AS DATE) AS day, avg(mean) AS mean, count(*) AS n_hours
FROM hourly GROUP BY site, CAST(hour_ts AS DATE)"""

DAILY_MAX_HOURLY_OZONE_SQL = "WITH" + _hourly() + """
SELECT site, CAST(hour_ts AS DATE) AS day, max(mean) AS max_mean,
       min(hour_ts) FILTER (WHERE mean = m) AS max_hour_ts, count(*) AS n_hours
FROM (SELECT *, max(mean) OVER (PARTITION BY site, CAST(hour_ts AS DATE)) AS m FROM hourly)
GROUP BY site, CAST(hour_ts AS DATE)"""

MONTHLY_SITE_SUMMARY_SQL = "WITH" + _hourly() + """
SELECT site, CAST(year(hour_ts) AS INTEGER) AS year, CAST(month(hour_ts) AS INTEGER) AS month,
       count(*) AS n_hours, avg(mean) AS mean, min(mean) AS min_mean, max(mean) AS max_mean,
       count(*) / (24.0 * day(last_day(min(hour_ts)))) AS coverage
FROM hourly GROUP BY site, year(hour_ts), month(hour_ts)"""

DIURNAL_OZONE_PROFILE_SQL = "WITH" + _hourly() + """
SELECT site, CAST(hour(hour_ts) AS INTEGER) AS hour_of_day, avg(mean) AS mean, count(*) AS n_hours
FROM hourly GROUP BY site, hour(hour_ts)"""

WEEKDAY_WEEKEND_PROFILE_SQL = "WITH" + _hourly() + """
SELECT site, CASE WHEN dayofweek(hour_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(hour_ts) AS INTEGER) AS hour_of_day, avg(mean) AS mean, count(*) AS n_hours
FROM hourly GROUP BY ALL"""

DAILY_HOUR_COMPLETENESS_SQL = "WITH" + _hourly() + """
SELECT site, CAST(hour_ts AS DATE) AS day, count(DISTINCT hour_ts) AS n_hours,
       count(DISTINCT hour_ts) >= 18 AS complete
FROM hourly GROUP BY site, CAST(hour_ts AS DATE)"""

HOUR_ORDINALS_SQL = "WITH" + _hourly() + """
SELECT site, hour_ts,
       CAST(date_diff('day', DATE '2010-12-31', CAST(hour_ts AS DATE)) * 24 + hour(hour_ts) AS BIGINT)
         AS ordinal,
       CAST(((year(hour_ts) - 2011) * 365
             + dayofyear(make_date(2011, month(hour_ts), 1)) - 1 + day(hour_ts)) * 24
            + hour(hour_ts) AS BIGINT) AS noleap_ordinal
FROM hourly"""

HOURS_FROM_ORDINALS_SQL = f"""
SELECT site, ordinal, noleap_ordinal, hour_ts,
       CASE WHEN month(hour_ts) = 2 AND day(hour_ts) = 29 THEN hour_ts + INTERVAL 1 DAY ELSE hour_ts END AS noleap_hour_ts
FROM ({HOUR_ORDINALS_SQL})"""

SITE_ANNUAL_RANKING_SQL = "WITH" + _hourly() + """
SELECT CAST(year AS INTEGER) AS year, site, mean, n_hours,
       CAST(rank() OVER (PARTITION BY year ORDER BY round(mean, 9) DESC) AS INTEGER) AS rank
FROM (SELECT year(hour_ts) AS year, site, avg(mean) AS mean, count(*) AS n_hours
      FROM hourly GROUP BY year(hour_ts), site)"""

TOP_HOURLY_PEAKS_SQL = "WITH" + _hourly() + """
SELECT site, CAST(year AS INTEGER) AS year, hour_ts, mean, CAST(rank AS INTEGER) AS rank
FROM (SELECT site, year(hour_ts) AS year, hour_ts, mean,
             rank() OVER (PARTITION BY site, year(hour_ts) ORDER BY round(mean, 9) DESC) AS rank FROM hourly)
WHERE rank <= 10"""

HOURLY_CHANGE_SPIKES_SQL = "WITH" + _hourly() + """
SELECT h.site, h.hour_ts, h.mean, p.mean AS prev_mean, h.mean - p.mean AS delta
FROM hourly h JOIN hourly p ON p.site = h.site AND p.hour_ts = h.hour_ts - INTERVAL 1 HOUR
WHERE abs(h.mean - p.mean) >= 40.0"""

MISSING_HOUR_GAPS_SQL = "WITH" + _hourly() + """
SELECT site, hour_ts + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', hour_ts, nxt) - 1 AS BIGINT) AS n_missing
FROM (SELECT site, hour_ts, lead(hour_ts) OVER (PARTITION BY site ORDER BY hour_ts) AS nxt
      FROM hourly)
WHERE nxt > hour_ts + INTERVAL 1 HOUR"""

HOURLY_MEANS_ALL_PARAMETERS_SQL = "WITH" + _STORE + """
SELECT site, param_id,
       make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                      CAST(hour AS BIGINT), 0, 0) AS hour_ts,
       avg(CAST(value AS DOUBLE)) AS mean, count(*) AS n_readings
FROM wide
WHERE (flag IS NULL OR flag = '""') AND site IS NOT NULL AND param_id IS NOT NULL
GROUP BY ALL"""

REGION_HOURLY_MEANS_SQL = "WITH" + _STORE + """
SELECT region,
       make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                      CAST(hour AS BIGINT), 0, 0) AS hour_ts,
       avg(CAST(value AS DOUBLE)) AS mean, count(DISTINCT site) AS n_sites, count(*) AS n_readings
FROM wide
WHERE (param_name IS NULL OR param_name = '"o3"') AND (flag IS NULL OR flag = '""')
  AND site IS NOT NULL AND region IS NOT NULL
GROUP BY ALL"""

WIDE_HOURLY_POLLUTANTS_SQL = "WITH" + _STORE + """,
used AS (
  SELECT site, param_id, CAST(value AS DOUBLE) AS v,
         make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                        CAST(hour AS BIGINT), 0, 0) AS hour_ts
  FROM wide
  WHERE (flag IS NULL OR flag = '""') AND site IS NOT NULL AND param_id IS NOT NULL)
SELECT site, hour_ts,
       avg(v) FILTER (WHERE param_id = '1') AS o3, avg(v) FILTER (WHERE param_id = '2') AS co,
       avg(v) FILTER (WHERE param_id = '3') AS no2, avg(v) FILTER (WHERE param_id = '4') AS so2,
       avg(v) FILTER (WHERE param_id = '5') AS pm25
FROM used GROUP BY site, hour_ts"""

SITE_METADATA_ENRICHMENT_SQL = "WITH" + _hourly() + """
SELECT h.site, h.hour_ts, h.mean, s.site_name, s.region, s.county, s.latitude, s.longitude
FROM hourly h LEFT JOIN sites s ON s.site = h.site"""

NETWORK_HOURLY_MEANS_SQL = "WITH" + _STORE + """
SELECT site,
       make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                      CAST(hour AS BIGINT), 0, 0) AS hour_ts,
       avg(CAST(value AS DOUBLE)) AS mean
FROM wide
WHERE (param_name IS NULL OR param_name = '"o3"') AND (flag IS NULL OR flag = '""')
  AND site IN (SELECT site FROM sites WHERE list_contains(networks, 'near_road'))
GROUP BY ALL"""

REGIONAL_ROLLUP_SUMMARY_SQL = "WITH" + _hourly() + """,
j AS (SELECT year(h.hour_ts) AS year, s.region, s.county, h.site, h.mean
      FROM hourly h JOIN sites s ON s.site = h.site)
SELECT CAST(year AS INTEGER) AS year,
       CASE grouping(region, county) WHEN 0 THEN 'county' WHEN 1 THEN 'region' ELSE 'all' END
         AS level,
       region, county, count(*) AS n_hours, count(DISTINCT site) AS n_sites, avg(mean) AS mean
FROM j GROUP BY GROUPING SETS ((year, region, county), (year, region), (year))"""

CELL_VERSION_HISTORY_SQL = """
WITH cells AS (SELECT DISTINCT * FROM store_cells)
SELECT row_key, family, qualifier, count(DISTINCT version) AS n_versions,
       arg_min(value, version) AS first_value, arg_max(value, version) AS latest_value,
       arg_min(value, version) <> arg_max(value, version) AS changed
FROM cells GROUP BY row_key, family, qualifier HAVING count(DISTINCT version) >= 2"""

SPARSE_ROW_AUDIT_SQL = """
WITH present AS (
  SELECT row_key, list(DISTINCT family || ':' || qualifier) AS p FROM store_cells GROUP BY row_key),
expected AS (SELECT ['data:cams', 'data:flag', 'data:param_id', 'data:param_name', 'data:value',
  'date:day', 'date:hour', 'date:minute', 'date:month', 'date:year', 'location:region',
  'location:site'] AS e)
SELECT row_key,
  list_sort(list_filter(e, lambda x: NOT list_contains(p, x))) AS missing,
  list_sort(list_filter(p, lambda x: NOT list_contains(e, x))) AS unexpected
FROM present, expected
WHERE len(list_filter(e, lambda x: NOT list_contains(p, x))) > 0"""

STORE_DUPLICATE_IMPORTS_SQL = "WITH" + _STORE + """
SELECT year, month, day, hour, minute, region, site, cams, param_id, param_name, value, flag,
       count(*) AS n_copies, list_sort(list(row_key)) AS row_keys
FROM wide
GROUP BY year, month, day, hour, minute, region, site, cams, param_id, param_name, value, flag
HAVING count(*) >= 2"""

MALFORMED_LINE_QUARANTINE_SQL = """
WITH l AS (SELECT *, string_split(line, ',') AS f FROM reading_lines)
SELECT source_file, line_no, line,
  CASE WHEN length(line) = 0 THEN 'empty' WHEN len(f) < 12 THEN 'short' ELSE 'header' END AS kind,
  CAST(len(f) AS INTEGER) AS n_fields
FROM l WHERE len(f) < 12 OR f[1] = 'year'"""

UNPARSEABLE_VALUE_QUARANTINE_SQL = "WITH" + _LINES + f"""
SELECT source_file, line_no, value, flag,
  (param_name = '"o3"' AND flag = '""' AND site IN ({_SITES})) AS accepted
FROM readings
WHERE year <> 'year'
  AND NOT regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')"""

INVALID_DATE_READINGS_SQL = "WITH" + _LINES + f"""
SELECT source_file, line_no, year, month, day, hour, minute
FROM readings WHERE year <> 'year' AND NOT {_valid_minute()}"""

DUPLICATE_READING_REPORT_SQL = "WITH" + _LINES + """
SELECT concat_ws(',', year, month, day, hour, minute, region, param_id, param_name, site, cams,
                 value, flag) AS reading,
       count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
       min(landed_at) AS first_landed_at
FROM readings WHERE year <> 'year' GROUP BY 1 HAVING count(*) >= 2"""

CONFLICTING_READINGS_SQL = "WITH" + _USABLE + """
SELECT site, cams, param_id, reading_ts,
       count(DISTINCT (value, rtrim(flag, chr(13)))) AS n_variants,
       count(*) AS n_lines, count(DISTINCT source_file) AS n_files
FROM usable GROUP BY site, cams, param_id, reading_ts
HAVING count(DISTINCT (value, rtrim(flag, chr(13)))) >= 2"""

FLAG_CODE_SUMMARY_SQL = "WITH" + _LINES + """
SELECT param_id, flag, count(*) AS n_lines, count(DISTINCT site) AS n_sites,
       count(*) / sum(count(*)) OVER (PARTITION BY param_id) AS share
FROM readings WHERE year <> 'year' GROUP BY param_id, flag"""

SITE_PARAMETER_COVERAGE_SQL = "WITH" + _USABLE + """
SELECT site, param_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       count(*) AS n_lines, count(DISTINCT CAST(reading_ts AS DATE)) AS n_days,
       count(DISTINCT cams) AS n_monitors
FROM usable GROUP BY site, param_id"""

UPSERT_READINGS_BY_NATURAL_KEY_SQL = "WITH" + _USABLE + """
SELECT site, cams, param_id, reading_ts, param_name, value, flag, source_file, line_no, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY site, cams, param_id, reading_ts
                                   ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
      FROM usable)
WHERE rn = 1"""

LATE_FILE_REPORT_SQL = "WITH" + _USABLE + """
SELECT source_file, max(reading_ts) AS last_reading_ts, max(landed_at) AS landed_at,
       date_diff('microsecond', max(reading_ts), max(landed_at)) / 3600000000.0 AS delay_hours
FROM usable GROUP BY source_file
HAVING date_diff('microsecond', max(reading_ts), max(landed_at)) / 3600000000.0 > 48"""

MONITOR_EXPECTED_VS_RECEIVED_SQL = "WITH" + _USABLE + """
SELECT m.monitor_id, CAST(u.reading_ts AS DATE) AS day, count(DISTINCT u.reading_ts) AS received,
       CAST(1440 // m.interval_minutes AS BIGINT) AS expected,
       count(DISTINCT u.reading_ts) / (1440 // m.interval_minutes) AS capture
FROM usable u JOIN monitors m ON m.cams = u.cams
GROUP BY m.monitor_id, CAST(u.reading_ts AS DATE), m.interval_minutes"""

LATEST_READING_PER_MONITOR_SQL = "WITH" + _USABLE + """,
ranked AS (SELECT cams, reading_ts, value, flag,
                  row_number() OVER (PARTITION BY cams ORDER BY reading_ts DESC, landed_at DESC,
                                     source_file DESC, line_no DESC) AS rn,
                  count(*) OVER (PARTITION BY cams) AS n
           FROM usable)
SELECT m.monitor_id, m.site, r.reading_ts AS last_ts, r.value, r.flag, coalesce(r.n, 0) AS n_lines
FROM monitors m LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.cams = m.cams"""

UNKNOWN_SITE_READINGS_SQL = "WITH" + _LINES + """,
unknown AS (SELECT site AS site_text, count(*) AS n_lines FROM readings
            WHERE year <> 'year' AND site NOT IN (SELECT site FROM sites) GROUP BY site)
SELECT site_text, n_lines,
  regexp_replace(regexp_replace(site_text, '^[ \t]+|[ \t]+$', '', 'g'), '^0+([0-9])', '\\1')
    IN (SELECT site FROM sites) AS tidy_match
FROM unknown"""

MONITOR_REGION_MISMATCH_SQL = "WITH" + _LINES + """
SELECT r.site, r.cams, r.region, s.region AS site_region, count(*) AS n_lines
FROM readings r JOIN sites s ON s.site = r.site
WHERE r.year <> 'year' AND r.region <> s.region
GROUP BY r.site, r.cams, r.region, s.region"""

BATCH_LOAD_AUDIT_SQL = """
WITH l AS (SELECT *, string_split(line, ',') AS f FROM reading_lines),
files AS (
  SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE len(f) < 12) AS n_short,
         count(*) FILTER (WHERE len(f) >= 12 AND f[1] = 'year') AS n_header,
         max(landed_at) AS landed_at
  FROM l GROUP BY source_file),
runs AS (
  SELECT source_file, arg_max(status, (started_at, run_id)) AS last_status, count(*) AS n_runs
  FROM import_log GROUP BY source_file)
SELECT f.source_file, n_lines, n_short, n_header, landed_at, last_status,
       coalesce(n_runs, 0) AS n_runs
FROM files f LEFT JOIN runs r ON r.source_file = f.source_file"""

LINES_TO_ROLLING_REPORT_SQL = "WITH" + _LINES + f""",
acc AS (
  SELECT site, make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                              CAST(hour AS BIGINT), 0, 0) AS hour_ts,
         CAST(value AS DOUBLE) AS v
  FROM readings
  WHERE param_name = '"o3"' AND flag = '""' AND site IN ({_SITES})),
hourly AS (SELECT site, hour_ts, avg(v) AS mean FROM acc GROUP BY site, hour_ts),""" + _rolling(9, 1) + f"""
SELECT site, label_ts, {_LABEL} AS label, n_hours, mean FROM rolled"""

HOURLY_MEAN_FROM_LINES_BY_MONITOR_SQL = "WITH" + _LINES + f"""
SELECT site, cams,
       make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                      CAST(hour AS BIGINT), 0, 0) AS hour_ts,
       avg(CAST(value AS DOUBLE)) AS mean, count(*) AS n_readings
FROM readings
WHERE param_name = '"o3"' AND flag = '""' AND site IN ({_SITES})
GROUP BY ALL"""

RESUME_IMPORT_AFTER_STOP_SQL = "WITH" + _LINES + """
SELECT source_file, line_no, year, month, day, hour, minute, region, param_id, param_name, site,
       cams, value, flag
FROM readings
WHERE source_file NOT IN (SELECT source_file FROM import_log WHERE status = 'done')"""


INTER_SITE_CORRELATION_SQL = "WITH" + _hourly() + """
SELECT a.site AS site_a, b.site AS site_b, count(*) AS n_common,
       CASE WHEN var_pop(a.mean) > 0 AND var_pop(b.mean) > 0 THEN corr(a.mean, b.mean) END AS r
FROM hourly a JOIN hourly b ON a.hour_ts = b.hour_ts AND a.site < b.site
GROUP BY a.site, b.site HAVING count(*) >= 48"""

OZONE_NITROGEN_DIOXIDE_CORRELATION_SQL = "WITH" + _STORE + """,
used AS (
  SELECT site, param_id, CAST(value AS DOUBLE) AS v,
         make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                        CAST(hour AS BIGINT), 0, 0) AS hour_ts
  FROM wide WHERE (flag IS NULL OR flag = '""') AND site IS NOT NULL AND param_id IS NOT NULL),
h AS (SELECT site, hour_ts, avg(v) FILTER (WHERE param_id = '1') AS o3,
             avg(v) FILTER (WHERE param_id = '3') AS no2 FROM used GROUP BY site, hour_ts),
b AS (SELECT * FROM h WHERE o3 IS NOT NULL AND no2 IS NOT NULL)
SELECT site, count(*) AS n_common,
       CASE WHEN var_pop(o3) > 0 AND var_pop(no2) > 0 THEN corr(o3, no2) END AS r
FROM b GROUP BY site HAVING count(*) >= 24"""

OZONE_EPISODES_SQL = "WITH" + _hourly() + """,
high AS (SELECT *, date_diff('hour', TIMESTAMP '2000-01-01', hour_ts)
                   - row_number() OVER (PARTITION BY site ORDER BY hour_ts) AS run
         FROM hourly WHERE mean > 75.0)
SELECT site, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts, count(*) AS n_hours,
       max(mean) AS peak, min(hour_ts) FILTER (WHERE mean = m) AS peak_ts
FROM (SELECT *, max(mean) OVER (PARTITION BY site, run) AS m FROM high)
GROUP BY site, run"""

GAP_FILLED_HOURLY_SERIES_SQL = "WITH" + _hourly() + """,
g AS (SELECT site, hour_ts, mean, lead(hour_ts) OVER w AS nt, lead(mean) OVER w AS nm
      FROM hourly WINDOW w AS (PARTITION BY site ORDER BY hour_ts)),
gaps AS (SELECT *, date_diff('hour', hour_ts, nt) - 1 AS n FROM g
         WHERE nt > hour_ts + INTERVAL 1 HOUR AND date_diff('hour', hour_ts, nt) - 1 <= 3)
SELECT site, hour_ts, mean, false AS filled FROM hourly
UNION ALL
SELECT site, hour_ts + to_hours(i) AS hour_ts, mean + (nm - mean) * i / (n + 1) AS mean,
       true AS filled
FROM gaps, range(1, 4) r(i) WHERE i <= n"""

OZONE_TREND_FIT_SQL = "WITH" + _hourly() + """,
m AS (SELECT site, (year(hour_ts) - 2011) * 12 + month(hour_ts) - 1 AS x, avg(mean) AS y
      FROM hourly GROUP BY site, year(hour_ts), month(hour_ts))
SELECT site, count(*) AS n_months, 12 * regr_slope(y, x) AS slope_per_year,
       regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM m GROUP BY site HAVING count(*) >= 3"""

OZONE_EXCEEDANCE_DAYS_SQL = ("WITH" + _hourly() + "," + _rolling(8, 0) + """
SELECT site, day, mda8 FROM (
  SELECT site, CAST(label_ts AS DATE) AS day, max(mean) AS mda8 FROM rolled
  GROUP BY site, CAST(label_ts AS DATE))
WHERE mda8 > 70.0""")

DATE_SPELLING_CONFLICTS_SQL = "WITH" + _LINES + f""",
v AS (SELECT site, make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT),
             CAST(day AS BIGINT), CAST(hour AS BIGINT), 0, 0) AS hour_ts,
             concat_ws('-', year, month, day, hour) AS spelling
      FROM readings WHERE year <> 'year' AND {_valid_minute()})
SELECT site, hour_ts, count(DISTINCT spelling) AS n_spellings,
       list_sort(list(DISTINCT spelling)) AS spellings
FROM v GROUP BY site, hour_ts HAVING count(DISTINCT spelling) >= 2"""

STORE_LINE_RECONCILIATION_SQL = "WITH" + _USABLE + "," + _STORE.lstrip() + f""",
store_keyed AS (
  SELECT site, cams, param_id,
         make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                        CAST(hour AS BIGINT), CAST(minute AS BIGINT), 0) AS reading_ts,
         value, flag, version_ms, row_key
  FROM wide
  WHERE site IS NOT NULL AND cams IS NOT NULL AND param_id IS NOT NULL
    AND {_valid_minute()}),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, cams, param_id, reading_ts
                                 ORDER BY version_ms DESC, row_key DESC) AS rn FROM store_keyed)
      WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, cams, param_id, reading_ts
                       ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn FROM usable)
      WHERE rn = 1)
SELECT s.site, s.cams, s.param_id, s.reading_ts, s.value AS store_value, c.value AS line_value,
       s.flag AS store_flag, c.flag AS line_flag,
       coalesce(s.value = c.value AND s.flag = c.flag, false) AS same
FROM s JOIN c USING (site, cams, param_id, reading_ts)"""

_DIST = ("2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) "
         "+ cos(radians(a.latitude)) * cos(radians(b.latitude)) "
         "* pow(sin(radians(b.longitude - a.longitude) / 2), 2))))")

CONNECTED_SITE_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT a.site AS a, b.site AS b FROM sites a JOIN sites b ON a.site <> b.site
  WHERE {_DIST} <= 15.0),
reach(site, other) AS (
  SELECT site, site FROM sites
  UNION
  SELECT r.site, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT site, min(other) AS group_site,
       count(*) AS group_size
FROM reach GROUP BY site"""

NEIGHBOR_SITE_GAP_FILL_SQL = "WITH" + _hourly() + f""",
links AS (SELECT a.site AS site, b.site AS nb FROM sites a JOIN sites b ON a.site <> b.site
          WHERE {_DIST} <= 15.0),
g AS (SELECT site, hour_ts, lead(hour_ts) OVER (PARTITION BY site ORDER BY hour_ts) AS nt
      FROM hourly),
holes AS (SELECT site, hour_ts + to_hours(i) AS hour_ts
          FROM g, range(1, 100000) r(i)
          WHERE nt > hour_ts + INTERVAL 1 HOUR AND i < date_diff('hour', hour_ts, nt)
            AND site IN (SELECT site FROM sites))
SELECT h.site, h.hour_ts, avg(n.mean) AS mean, count(*) AS n_neighbors
FROM holes h JOIN links l ON l.site = h.site JOIN hourly n ON n.site = l.nb AND n.hour_ts = h.hour_ts
GROUP BY h.site, h.hour_ts"""


READ_READINGS_SQL = "WITH" + _LINES + """
SELECT source_file, line_no, year, month, day, hour, minute, region, param_id, param_name, site,
       cams, value, flag
FROM readings"""

LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM (SELECT DISTINCT * FROM store_cells) GROUP BY row_key, family, qualifier"""

_CURRENT = _USABLE + """,
current_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, cams, param_id, reading_ts
                                              ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
                 FROM usable)
  WHERE rn = 1)"""

_STORE_KEYED = _STORE.lstrip() + f""",
store_keyed AS (
  SELECT *, make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                           CAST(hour AS BIGINT), CAST(minute AS BIGINT), 0) AS reading_ts
  FROM wide
  WHERE site IS NOT NULL AND cams IS NOT NULL AND param_id IS NOT NULL AND {_valid_minute()})"""

APPLY_CORRECTIONS_TO_STORE_SQL = "WITH" + _CURRENT + ", " + _STORE_KEYED + """,
later AS (
  SELECT s.row_key, epoch_us(c.landed_at) // 1000 AS version, s.value AS old_value, c.value AS new_value,
         s.flag AS old_flag, rtrim(c.flag, chr(13)) AS new_flag
  FROM store_keyed s JOIN current_rows c USING (site, cams, param_id, reading_ts)
  WHERE epoch_us(c.landed_at) // 1000 > s.version_ms)
SELECT row_key, 'data' AS family, 'value' AS qualifier, version, new_value AS value, old_value
FROM later WHERE new_value IS DISTINCT FROM old_value
UNION ALL
SELECT row_key, 'data', 'flag', version, new_flag, old_flag
FROM later WHERE new_flag IS DISTINCT FROM old_flag"""

UNIFIED_READING_HISTORY_SQL = "WITH" + _USABLE + ", " + _STORE_KEYED + """,
received AS (
  SELECT site, cams, param_id, reading_ts, param_name, value, flag, landed_at AS known_at, 'line' AS origin,
         source_file AS place, line_no
  FROM usable
  UNION ALL
  SELECT site, cams, param_id, reading_ts, param_name, value, flag, make_timestamp(version_ms * 1000), 'store', row_key, 0
  FROM store_keyed),
ranked AS (
  SELECT *, count(*) OVER k AS n_received,
         row_number() OVER (PARTITION BY site, cams, param_id, reading_ts
                            ORDER BY known_at DESC, origin, place DESC, line_no DESC) AS rn
  FROM received WINDOW k AS (PARTITION BY site, cams, param_id, reading_ts))
SELECT site, cams, param_id, reading_ts, param_name, value, flag, known_at, origin, n_received
FROM ranked WHERE rn = 1"""


def _report_of(cells: str) -> str:
    """The rolling report over some of the cells, as a subquery."""
    store = _STORE.replace("FROM store_cells", f"FROM ({cells})")
    return ("(WITH" + _hourly().replace(_STORE, store) + "," + _rolling(9, 1) + " SELECT * FROM rolled)")


PUBLISHED_REPORT_REVISIONS_SQL = f"""
SELECT o.site, o.label_ts, o.n_hours AS old_n_hours, coalesce(n.n_hours, 0) AS new_n_hours,
       o.mean AS old_mean, n.mean AS new_mean
FROM {_report_of("SELECT * FROM store_cells WHERE version <= epoch_ms(TIMESTAMP '2012-07-01')")} o
LEFT JOIN {_report_of("SELECT * FROM store_cells")} n USING (site, label_ts)
WHERE (o.mean IS NULL) <> (n.mean IS NULL)
   OR abs(o.mean - n.mean) > 1e-9 * greatest(abs(o.mean), abs(n.mean))"""

STUCK_VALUE_RUNS_SQL = "WITH" + _CURRENT + """,
sound AS (
  SELECT site, cams, param_id, reading_ts,
         CASE WHEN flag = '""' AND regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(value AS DOUBLE) END AS v
  FROM current_rows),
marked AS (
  SELECT *, CASE WHEN v = lag(v) OVER s AND reading_ts <= lag(reading_ts) OVER s + INTERVAL 60 MINUTE
                 THEN 0 ELSE 1 END AS opens
  FROM sound WINDOW s AS (PARTITION BY site, cams, param_id ORDER BY reading_ts)),
runs AS (
  SELECT *, sum(opens) OVER (PARTITION BY site, cams, param_id ORDER BY reading_ts) AS run FROM marked)
SELECT site, cams, param_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, min(v) AS value,
       count(*) AS n_readings
FROM runs WHERE v IS NOT NULL GROUP BY site, cams, param_id, run
HAVING max(reading_ts) >= min(reading_ts) + INTERVAL 2 HOUR"""

COLOCATED_MONITOR_AGREEMENT_SQL = "WITH" + _CURRENT + """,
hourly AS (
  SELECT m.monitor_id, m.site, m.param_id, date_trunc('hour', reading_ts) AS hour_ts, avg(CAST(value AS DOUBLE)) AS mean
  FROM current_rows c JOIN monitors m ON c.cams = m.cams AND c.param_id = m.param_id
  WHERE flag = '""' GROUP BY ALL)
SELECT a.site, a.param_id, a.monitor_id AS monitor_a, b.monitor_id AS monitor_b, year(a.hour_ts) AS year,
       month(a.hour_ts) AS month, count(*) AS n_hours, avg(a.mean - b.mean) AS mean_diff,
       sqrt(avg((a.mean - b.mean) ** 2)) AS rms_diff
FROM hourly a JOIN hourly b ON a.site = b.site AND a.param_id = b.param_id AND a.hour_ts = b.hour_ts
                           AND a.monitor_id < b.monitor_id
GROUP BY ALL"""

DAILY_AIR_QUALITY_INDEX_SQL = "WITH" + _CURRENT + """,
hourly AS (
  SELECT site, param_id, date_trunc('hour', reading_ts) AS hour_ts, avg(CAST(value AS DOUBLE)) AS mean
  FROM current_rows WHERE flag = '""' AND param_id IN ('1', '2', '3', '4', '5') GROUP BY ALL),
eight AS (
  SELECT site, param_id, hour_ts, avg(mean) OVER w AS mean, count(*) OVER w AS n
  FROM hourly
  WINDOW w AS (PARTITION BY site, param_id ORDER BY hour_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 7 HOUR FOLLOWING)),
figures AS (
  SELECT site, param_id, CAST(hour_ts AS DATE) AS day, max(mean) AS figure
  FROM eight WHERE n = 8 AND param_id IN ('1', '2') GROUP BY ALL
  UNION ALL
  SELECT site, param_id, CAST(hour_ts AS DATE), max(mean) FROM hourly WHERE param_id IN ('3', '4') GROUP BY ALL
  UNION ALL
  SELECT site, param_id, CAST(hour_ts AS DATE), avg(mean) FROM hourly WHERE param_id = '5' GROUP BY ALL HAVING count(*) >= 18),
lines_between(param_id, low, high, from_index, to_index) AS (VALUES
  ('1', 0, 54, 0, 50), ('1', 54, 70, 50, 100), ('1', 70, 85, 100, 150), ('1', 85, 105, 150, 200), ('1', 105, 200, 200, 300),
  ('2', 0, 4.4, 0, 50), ('2', 4.4, 9.4, 50, 100), ('2', 9.4, 12.4, 100, 150), ('2', 12.4, 15.4, 150, 200), ('2', 15.4, 30.4, 200, 300),
  ('3', 0, 53, 0, 50), ('3', 53, 100, 50, 100), ('3', 100, 360, 100, 150), ('3', 360, 649, 150, 200), ('3', 649, 1249, 200, 300),
  ('4', 0, 35, 0, 50), ('4', 35, 75, 50, 100), ('4', 75, 185, 100, 150), ('4', 185, 304, 150, 200), ('4', 304, 604, 200, 300),
  ('5', 0, 12, 0, 50), ('5', 12, 35.4, 50, 100), ('5', 35.4, 55.4, 100, 150), ('5', 55.4, 150.4, 150, 200), ('5', 150.4, 250.4, 200, 300)),
scaled AS (
  SELECT site, day, f.param_id,
         coalesce(max(CASE WHEN figure > low AND (figure <= high OR to_index = 300)
                           THEN from_index + (figure - low) * (to_index - from_index) / (high - low)::DOUBLE END), 0) AS aqi
  FROM figures f JOIN lines_between l ON f.param_id = l.param_id GROUP BY site, day, f.param_id)
SELECT site, day, max(aqi) AS aqi, arg_min(param_id, (-aqi, param_id)) AS main_param_id, count(*) AS n_params
FROM scaled GROUP BY site, day"""

ANALYSIS_READY_READINGS_SQL = "WITH" + _USABLE + """,
tidied AS (
  SELECT * REPLACE (regexp_replace(regexp_replace(site, '^[ \t]+|[ \t]+$', '', 'g'), '^0+([0-9])', '\\1') AS site),
    regexp_replace(flag, '\\r+$', '') AS code,
    regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_number
  FROM usable),
newest AS (
  SELECT * FROM tidied QUALIFY row_number() OVER (
    PARTITION BY site, cams, param_id, reading_ts ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1)
SELECT n.site, n.cams, n.param_id, n.reading_ts, p.description, p.units,
  CASE WHEN is_number THEN TRY_CAST(value AS DOUBLE) END AS value,
  CASE WHEN code <> '""' THEN replace(code, '"', '') END AS flag_code,
  is_number AND code = '""' AS valid
FROM newest n LEFT JOIN parameters p ON p.param_id = n.param_id"""

READING_VALIDITY_HISTORY_SQL = "WITH" + _USABLE + """,
landings AS (
  SELECT * FROM usable QUALIFY row_number() OVER (
    PARTITION BY site, cams, param_id, reading_ts, landed_at ORDER BY source_file DESC, line_no DESC) = 1),
starts AS (
  SELECT * FROM landings QUALIFY (param_name, value, flag) IS DISTINCT FROM lag((param_name, value, flag)) OVER (
    PARTITION BY site, cams, param_id, reading_ts ORDER BY landed_at))
SELECT site, cams, param_id, reading_ts, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY site, cams, param_id, reading_ts ORDER BY landed_at) AS valid_to,
  param_name, value, flag
FROM starts"""

REKEY_CELL_STORE_SQL = """
SELECT regexp_replace(row_key, '^[^/]*([^/]{4}/)', '\\1') AS reading_key, family, qualifier, version, max(value) AS value
FROM store_cells GROUP BY ALL"""

STORE_IMPORT_LAG_SQL = "WITH" + _STORE + f""",
stored AS (SELECT row_key, min(version) AS version FROM store_cells GROUP BY row_key),
lags AS (
  SELECT 'b' || strftime(make_timestamp(version * 1000), '%Y%m%d') AS batch_id,
    CASE WHEN {_valid_minute()} THEN (version - epoch_ms(make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT),
      CAST(day AS BIGINT), CAST(hour AS BIGINT), CAST(minute AS BIGINT), 0))) / 3600000.0
    END AS lag
  FROM stored JOIN wide USING (row_key))
SELECT batch_id, count(lag) AS n_readings, count(*) - count(lag) AS n_undated,
  min(lag) AS min_lag_hours, avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours
FROM lags GROUP BY batch_id"""

ORACLES = {
    "apply_corrections_to_store": APPLY_CORRECTIONS_TO_STORE_SQL,
    "unified_reading_history": UNIFIED_READING_HISTORY_SQL,
    "published_report_revisions": PUBLISHED_REPORT_REVISIONS_SQL,
    "stuck_value_runs": STUCK_VALUE_RUNS_SQL,
    "colocated_monitor_agreement": COLOCATED_MONITOR_AGREEMENT_SQL,
    "daily_air_quality_index": DAILY_AIR_QUALITY_INDEX_SQL,
    "export_store_to_wide_table": EXPORT_STORE_TO_WIDE_TABLE_SQL,
    "hourly_ozone_means": HOURLY_OZONE_MEANS_SQL,
    "carbon_monoxide_hourly_means": CARBON_MONOXIDE_HOURLY_MEANS_SQL,
    "rolling_ozone_report": ROLLING_OZONE_REPORT_SQL,
    "eight_hour_rolling_means": EIGHT_HOUR_ROLLING_MEANS_SQL,
    "daily_max_eight_hour_ozone": DAILY_MAX_EIGHT_HOUR_OZONE_SQL,
    "annual_fourth_highest_mda8": ANNUAL_FOURTH_HIGHEST_MDA8_SQL,
    "daily_site_means": DAILY_SITE_MEANS_SQL,
    "daily_max_hourly_ozone": DAILY_MAX_HOURLY_OZONE_SQL,
    "monthly_site_summary": MONTHLY_SITE_SUMMARY_SQL,
    "diurnal_ozone_profile": DIURNAL_OZONE_PROFILE_SQL,
    "weekday_weekend_profile": WEEKDAY_WEEKEND_PROFILE_SQL,
    "daily_hour_completeness": DAILY_HOUR_COMPLETENESS_SQL,
    "hour_ordinals": HOUR_ORDINALS_SQL,
    "hours_from_ordinals": HOURS_FROM_ORDINALS_SQL,
    "site_annual_ranking": SITE_ANNUAL_RANKING_SQL,
    "top_hourly_peaks": TOP_HOURLY_PEAKS_SQL,
    "hourly_change_spikes": HOURLY_CHANGE_SPIKES_SQL,
    "missing_hour_gaps": MISSING_HOUR_GAPS_SQL,
    "hourly_means_all_parameters": HOURLY_MEANS_ALL_PARAMETERS_SQL,
    "region_hourly_means": REGION_HOURLY_MEANS_SQL,
    "wide_hourly_pollutants": WIDE_HOURLY_POLLUTANTS_SQL,
    "site_metadata_enrichment": SITE_METADATA_ENRICHMENT_SQL,
    "network_hourly_means": NETWORK_HOURLY_MEANS_SQL,
    "regional_rollup_summary": REGIONAL_ROLLUP_SUMMARY_SQL,
    "cell_version_history": CELL_VERSION_HISTORY_SQL,
    "sparse_row_audit": SPARSE_ROW_AUDIT_SQL,
    "store_duplicate_imports": STORE_DUPLICATE_IMPORTS_SQL,
    "upsert_readings_by_natural_key": UPSERT_READINGS_BY_NATURAL_KEY_SQL,
    "latest_reading_per_monitor": LATEST_READING_PER_MONITOR_SQL,
    "lines_to_rolling_report": LINES_TO_ROLLING_REPORT_SQL,
    "hourly_mean_from_lines_by_monitor": HOURLY_MEAN_FROM_LINES_BY_MONITOR_SQL,
    "resume_import_after_stop": RESUME_IMPORT_AFTER_STOP_SQL,
    "read_readings": READ_READINGS_SQL,
    "latest_cells": LATEST_CELLS_SQL,
    "inter_site_correlation": INTER_SITE_CORRELATION_SQL,
    "ozone_nitrogen_dioxide_correlation": OZONE_NITROGEN_DIOXIDE_CORRELATION_SQL,
    "ozone_episodes": OZONE_EPISODES_SQL,
    "gap_filled_hourly_series": GAP_FILLED_HOURLY_SERIES_SQL,
    "ozone_trend_fit": OZONE_TREND_FIT_SQL,
    "ozone_exceedance_days": OZONE_EXCEEDANCE_DAYS_SQL,
    "store_line_reconciliation": STORE_LINE_RECONCILIATION_SQL,
    "connected_site_groups": CONNECTED_SITE_GROUPS_SQL,
    "neighbor_site_gap_fill": NEIGHBOR_SITE_GAP_FILL_SQL,
    # Reading the kept hourly text back gives exactly the hourly means.
    "hourly_text_round_trip": HOURLY_OZONE_MEANS_SQL,
    # A refresh after the new batch equals the report over all lines.
    "incremental_rolling_refresh": LINES_TO_ROLLING_REPORT_SQL,
    "analysis_ready_readings": ANALYSIS_READY_READINGS_SQL,
    "reading_validity_history": READING_VALIDITY_HISTORY_SQL,
    "rekey_cell_store": REKEY_CELL_STORE_SQL,
    "store_import_lag": STORE_IMPORT_LAG_SQL,
}
