"""Reference SQL (DuckDB dialect) stating what the batch jobs return, used to cross-check them.

Each constant is a complete query over tables registered under their own
names (``aq_readings``, ``subscribers``, ...). Means are summed as
``DECIMAL(38,18)`` like the Spark jobs, so both engines give the same bits.
"""

from __future__ import annotations


def _number(x: str) -> str:
    core = rf"regexp_extract({x}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    return (f"CASE WHEN isfinite(TRY_CAST({core} AS DOUBLE)) "
            f"THEN TRY_CAST({core} AS DOUBLE) END")


def _exact(x: str) -> str:
    """The measurement as an exact decimal when its magnitude is below one million."""
    core = rf"regexp_extract({x}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    return (f"CASE WHEN abs(TRY_CAST(NULLIF({core}, '') AS DOUBLE)) < 1e6 "
            f"THEN TRY_CAST(NULLIF({core}, '') AS DECIMAL(38,18)) END")


HOUR_EXPR = (r"CASE WHEN regexp_full_match(date_gmt, '\d{4}-\d{2}-\d{2}') "
            r"AND regexp_full_match(time_gmt, '([01]\d|2[0-3]):00') "
            r"THEN try_strptime(date_gmt || ' ' || time_gmt, '%Y-%m-%d %H:%M') END")

POLLUTANT_EXPR = ("CASE source_file WHEN 'co.csv' THEN 'co' WHEN 'no2.csv' THEN 'no2' "
                 "WHEN 'ozone.csv' THEN 'o3' WHEN 'so2.csv' THEN 'so2' "
                 "WHEN 'pm25.csv' THEN 'pm25' WHEN 'pm10.csv' THEN 'pm10' END")

# Parsed readings (plus the exact value and landing time) and the usable ones.
READINGS_CTE = f"""
normalized AS (
  SELECT {POLLUTANT_EXPR} AS pollutant,
         {HOUR_EXPR} AS hour,
         state_code || '-' || county_code AS county_id,
         state_name AS state, county_name AS county,
         {_number('latitude')} AS latitude,
         {_number('longitude')} AS longitude,
         {_number('sample_measurement')} AS value,
         CASE WHEN {_number('sample_measurement')} IS NOT NULL THEN {_exact('sample_measurement')} END AS exact_value,
         loaded_at
  FROM aq_readings),
usable AS (
  SELECT * FROM normalized
  WHERE hour IS NOT NULL AND county_id IS NOT NULL AND pollutant IS NOT NULL)"""


def _mean(cond: str) -> str:
    v = f"CASE WHEN {cond} THEN value END"
    e = f"CASE WHEN {cond} THEN exact_value END"
    return (f"CASE WHEN count({v}) > 0 THEN CASE WHEN count({e}) = count({v}) "
            f"THEN CAST(sum({e}) AS DOUBLE) / count({v}) ELSE sum({v}) / count({v}) END END")


_MEANS = ",\n         ".join(_mean("pollutant = '" + p + "'") + " AS " + p
                            for p in ("co", "no2", "o3", "so2", "pm10", "pm25"))

LOCATION_ORDER = ("(latitude IS NULL OR longitude IS NULL), "
                  "list_position(['no2','co','o3','so2','pm25','pm10'], pollutant), "
                  "latitude NULLS FIRST, longitude NULLS FIRST")



def _snapshot_ctes(src: str, prefix: str = "") -> str:
    """Means, locations and snapshots CTEs over the readings relation ``src``."""
    return f"""{prefix}means AS (
  SELECT hour, county_id, state, county,
         {_MEANS}
  FROM {src} GROUP BY ALL),
{prefix}locations AS (
  SELECT hour, county_id, latitude, longitude FROM (
    SELECT hour, county_id, latitude, longitude,
           row_number() OVER (PARTITION BY hour, county_id ORDER BY {LOCATION_ORDER}) AS rn
    FROM {src}) WHERE rn = 1),
{prefix}snapshots AS (
  SELECT m.hour, m.county_id, m.state, m.county, co, no2, o3, so2, pm10, pm25, l.latitude, l.longitude
  FROM {prefix}means m JOIN {prefix}locations l ON m.hour = l.hour AND m.county_id = l.county_id)"""


# Hourly snapshots over the usable readings: six means and one location per county-hour.
SNAPSHOTS_CTE = READINGS_CTE + ",\n" + _snapshot_ctes("usable") + """,
current AS (
  SELECT * FROM snapshots WHERE hour = (SELECT max(hour) FROM usable))"""

OVERALL = "(co + no2 + o3 + so2 + pm10 + pm25) / 5.0"
TIES = "county_id ASC NULLS FIRST, state ASC NULLS FIRST, county ASC NULLS FIRST"
SNAP_COLS = "hour, county_id, state, county, co, no2, o3, so2, pm10, pm25, latitude, longitude"

NORMALIZE_READINGS_SQL = f"WITH {READINGS_CTE} SELECT pollutant, hour, county_id, state, county, latitude, longitude, value FROM normalized"

FILTER_HOUR_SQL = f"""WITH {READINGS_CTE}
SELECT pollutant, hour, county_id, state, county, latitude, longitude, value FROM normalized
WHERE hour = (SELECT max(hour) FROM usable)"""

RESTRICT_TO_CALENDAR_SQL = f"""WITH {READINGS_CTE}
SELECT pollutant, hour, county_id, state, county, latitude, longitude, value FROM normalized
WHERE hour IS NOT NULL AND year(hour) = 2019 AND day(hour) IN (1, 2)
  AND CAST(hour AS DATE) <> DATE '2019-01-01'"""

REJECT_BAD_READINGS_SQL = f"""SELECT *, CASE
  WHEN source_file IS NULL OR source_file NOT IN ('co.csv','no2.csv','ozone.csv','so2.csv','pm25.csv','pm10.csv') THEN 'unknown_file'
  WHEN state_code IS NULL OR county_code IS NULL THEN 'no_county_id'
  WHEN ({HOUR_EXPR}) IS NULL THEN 'bad_hour'
  WHEN sample_measurement IS NOT NULL AND trim(sample_measurement) <> '' AND ({_number('sample_measurement')}) IS NULL THEN 'bad_value'
  END AS reason
FROM aq_readings WHERE reason IS NOT NULL"""

_RAW = ("source_file, state_code, county_code, site_num, parameter_code, poc, latitude, longitude, "
        "datum, parameter_name, date_local, time_local, date_gmt, time_gmt, sample_measurement, "
        "units_of_measure, method_code, method_name, state_name, county_name")

REPEATED_RAW_READINGS_SQL = f"""SELECT {_RAW}, count(*) AS copies, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at FROM aq_readings GROUP BY ALL HAVING count(*) > 1"""

COUNTY_NAME_CONFLICTS_SQL = f"""WITH {READINGS_CTE},
spell AS (SELECT county_id, state, county, count(*) AS readings FROM normalized
          WHERE county_id IS NOT NULL GROUP BY ALL)
SELECT * FROM spell WHERE county_id IN (SELECT county_id FROM spell GROUP BY 1 HAVING count(*) > 1)"""

COUNTY_HOUR_MEANS_SQL = f"""WITH {READINGS_CTE}
SELECT hour, county_id, state, county, pollutant, {_mean('TRUE')} AS mean FROM usable GROUP BY ALL"""

POLLUTANT_LOCATIONS_SQL = f"""WITH {READINGS_CTE}
SELECT hour, county_id, pollutant, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY hour, county_id, pollutant ORDER BY
    (latitude IS NULL OR longitude IS NULL), latitude NULLS FIRST, longitude NULLS FIRST) AS rn
  FROM usable) WHERE rn = 1"""

COUNTY_LOCATIONS_SQL = f"WITH {SNAPSHOTS_CTE} SELECT * FROM locations"

ALIGN_POLLUTANTS_SQL = f"WITH {SNAPSHOTS_CTE} SELECT * FROM means"

HOURLY_SNAPSHOTS_SQL = f"WITH {SNAPSHOTS_CTE} SELECT * FROM snapshots"

HOURLY_SNAPSHOTS_REFERENCE_CALENDAR_SQL = HOURLY_SNAPSHOTS_SQL.replace(
    "FROM aq_readings),",
    "FROM aq_readings WHERE date_gmt LIKE '2019-%' AND (date_gmt LIKE '%-01' OR date_gmt LIKE '%-02') "
    "AND date_gmt <> '2019-01-01'),", 1)

SNAPSHOT_COVERAGE_BY_HOUR_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT hour, count(*) AS county_rows,
  count(*) FILTER (WHERE co IS NOT NULL AND no2 IS NOT NULL AND o3 IS NOT NULL AND so2 IS NOT NULL
                   AND pm10 IS NOT NULL AND pm25 IS NOT NULL) AS complete_rows,
  count(co) AS co_rows, count(no2) AS no2_rows, count(o3) AS o3_rows, count(so2) AS so2_rows,
  count(pm10) AS pm10_rows, count(pm25) AS pm25_rows,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located_rows
FROM snapshots GROUP BY hour"""

COUNTY_LOCATION_CHANGES_SQL = f"""WITH {SNAPSHOTS_CTE},
lagged AS (SELECT county_id, hour, latitude, longitude,
  lag(hour) OVER w AS prev_hour, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude
  FROM locations WINDOW w AS (PARTITION BY county_id ORDER BY hour))
SELECT county_id, hour, prev_hour, latitude, longitude, prev_latitude, prev_longitude
FROM lagged WHERE prev_hour IS NOT NULL
  AND (latitude IS DISTINCT FROM prev_latitude OR longitude IS DISTINCT FROM prev_longitude)"""

COUNTY_HOURLY_HISTORY_SQL = f"""WITH {SNAPSHOTS_CTE},
busiest AS (SELECT county_id FROM usable GROUP BY 1 ORDER BY count(*) DESC, county_id LIMIT 1)
SELECT {SNAP_COLS}, {OVERALL} AS overall FROM snapshots WHERE county_id = (SELECT county_id FROM busiest)"""

CURRENT_HOUR_TABLE_SQL = f"WITH {SNAPSHOTS_CTE} SELECT * FROM current"

OVERALL_SCORE_SQL = f"WITH {SNAPSHOTS_CTE} SELECT hour, county_id, state, county, {OVERALL} AS overall FROM current"

OVERALL_SCORE_MEAN_PRESENT_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT hour, county_id, state, county,
  CASE WHEN (co IS NOT NULL)::INT + (no2 IS NOT NULL)::INT + (o3 IS NOT NULL)::INT + (so2 IS NOT NULL)::INT
            + (pm10 IS NOT NULL)::INT + (pm25 IS NOT NULL)::INT > 0
  THEN (coalesce(co, 0.0) + coalesce(no2, 0.0) + coalesce(o3, 0.0) + coalesce(so2, 0.0)
        + coalesce(pm10, 0.0) + coalesce(pm25, 0.0))
       / ((co IS NOT NULL)::INT + (no2 IS NOT NULL)::INT + (o3 IS NOT NULL)::INT + (so2 IS NOT NULL)::INT
          + (pm10 IS NOT NULL)::INT + (pm25 IS NOT NULL)::INT) END AS overall
FROM current"""

SELECT_POLLUTANT_SQL = f"WITH {SNAPSHOTS_CTE} SELECT county_id, state, county, latitude, longitude, pm25 AS value FROM current"

_BUSIEST_STATE = "(SELECT state FROM current WHERE state IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, state LIMIT 1)"

FILTER_STATE_SQL = f"WITH {SNAPSHOTS_CTE} SELECT * FROM current WHERE state = {_BUSIEST_STATE}"

COUNTY_DETAIL_SQL = f"""WITH {SNAPSHOTS_CTE},
pair AS (SELECT state, county FROM current WHERE state IS NOT NULL AND county IS NOT NULL
         GROUP BY ALL ORDER BY count(DISTINCT county_id) DESC, state, county LIMIT 1)
SELECT county_id, co, o3, so2, no2, pm25, pm10, latitude, longitude, c.state, c.county
FROM current c JOIN pair p ON c.state = p.state AND c.county = p.county"""

LIST_STATES_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT row_number() OVER (ORDER BY state ASC NULLS LAST) AS position, state
FROM (SELECT DISTINCT state FROM current)"""

LIST_COUNTIES_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT row_number() OVER (ORDER BY county ASC NULLS LAST) AS position, county
FROM (SELECT DISTINCT county FROM current WHERE state = {_BUSIEST_STATE})"""

FIRST_COUNTY_ROW_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT {SNAP_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY hour, state, county ORDER BY county_id) AS rn
FROM snapshots) WHERE rn = 1"""

TOP_OVERALL_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT row_number() OVER (ORDER BY overall DESC NULLS LAST, {TIES}) AS rank, state, county, overall
FROM (SELECT *, {OVERALL} AS overall FROM current) QUALIFY rank <= 10"""

TOP_OVERALL_LOCATED_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT row_number() OVER (ORDER BY overall DESC NULLS LAST, {TIES}) AS rank, county_id, state, county,
  latitude, longitude, overall
FROM (SELECT *, {OVERALL} AS overall FROM current) QUALIFY rank <= 10"""

TOP_OVERALL_REFERENCE_ORDER_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT row_number() OVER (ORDER BY overall DESC NULLS FIRST, {TIES}) AS rank, county_id, state, county, overall
FROM (SELECT *, {OVERALL} AS overall FROM current) QUALIFY rank <= 10"""

TOP_POLLUTANT_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT row_number() OVER (ORDER BY pm25 DESC NULLS LAST, {TIES}) AS rank, county_id, state, county,
  latitude, longitude, pm25 AS value
FROM current QUALIFY rank <= 10"""

TOP_PER_HOUR_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY pm25 DESC NULLS LAST, {TIES}) AS rank,
  county_id, state, county, latitude, longitude, pm25 AS value
FROM snapshots QUALIFY rank <= 10"""

CURRENT_LEADERBOARDS_SQL = f"""WITH {SNAPSHOTS_CTE},
long AS (
  SELECT 'overall' AS metric, county_id, state, county, latitude, longitude, {OVERALL} AS value FROM current
  UNION ALL SELECT 'co', county_id, state, county, latitude, longitude, co FROM current
  UNION ALL SELECT 'no2', county_id, state, county, latitude, longitude, no2 FROM current
  UNION ALL SELECT 'o3', county_id, state, county, latitude, longitude, o3 FROM current
  UNION ALL SELECT 'so2', county_id, state, county, latitude, longitude, so2 FROM current
  UNION ALL SELECT 'pm10', county_id, state, county, latitude, longitude, pm10 FROM current
  UNION ALL SELECT 'pm25', county_id, state, county, latitude, longitude, pm25 FROM current)
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, {TIES}) AS rank,
  county_id, state, county, latitude, longitude, value
FROM long QUALIFY rank <= 10"""

_ROUND = "floor(({x} + 2.220446049250313e-16::DOUBLE) * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE"


def _shown(x: str, zero_as_na: bool = False) -> str:
    r = _ROUND.format(x=x)
    text = f"regexp_replace(printf('%.2f', {r}), '\\.?0+$', '')"
    na = f"({r}) IS NULL" + (f" OR ({r}) = 0" if zero_as_na else "")
    return f"CASE WHEN {na} THEN 'n/a' WHEN {text} = '-0' THEN '0' ELSE {text} END"


LEADERBOARD_DISPLAY_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT rank, state, county, {_shown('value')} AS shown FROM (
  SELECT row_number() OVER (ORDER BY pm25 DESC NULLS LAST, {TIES}) AS rank, state, county, pm25 AS value
  FROM current QUALIFY rank <= 10)"""

_POLS = ("co", "no2", "o3", "so2", "pm10", "pm25")

DISPLAY_ROUND_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT hour, county_id, state, county, {", ".join(_ROUND.format(x=p) + " AS " + p for p in _POLS)} FROM current"""

DISPLAY_VALUE_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT hour, county_id, state, county, {", ".join(_shown(p) + " AS " + p for p in _POLS)} FROM current"""

_LABELS = (("co", "Carbon Monoxide (in PPM)"), ("no2", "Nitrogen Dioxide (in PPB)"),
           ("so2", "Sulphur Dioxide (in PPB)"), ("o3", "Ozone (in PPM)"),
           ("pm25", "Particulate Matter 2.5 (in mg/m3)"), ("pm10", "Particulate Matter 10 (in mg/m3)"))

_REPORT = " UNION ALL ".join(
    f"SELECT hour, county_id, state, county, {i} AS position, '{label}' AS label, {code} AS value FROM {{src}}"
    for i, (code, label) in enumerate(_LABELS, start=1))

COUNTY_REPORT_SQL = f"WITH {SNAPSHOTS_CTE} {_REPORT.format(src='snapshots')}"

COUNTY_PAGE_ROWS_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT county_id, state, county, position, label, value, {_shown('value')} AS shown
FROM ({_REPORT.format(src='current')})"""

LEADERBOARD_JSON_SQL = f"""WITH {SNAPSHOTS_CTE},
ranked AS (SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY pm25 DESC NULLS LAST, {TIES}) AS rank,
  county, state, latitude, longitude, pm25 AS value FROM snapshots QUALIFY rank <= 10)
SELECT hour, CAST(json_object('cordinates', list(json_object('lat', latitude, 'lng', longitude,
  'title', county, 'pol_value', value, 'state', state) ORDER BY rank)) AS VARCHAR) AS json
FROM ranked GROUP BY hour"""

COUNTY_JSON_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT hour, state, county, CAST(json_object('cordinates', list(json_object('lat', latitude, 'lng', longitude,
  'state', state, 'title', county, 'co', co, 'o3', o3, 'so2', so2, 'no2', no2, 'pm25', pm25, 'pm10', pm10)
  ORDER BY county_id)) AS VARCHAR) AS json
FROM snapshots GROUP BY hour, state, county"""

COUNTY_LIST_JSON_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT state, CAST(json_object('county', list([county] ORDER BY county ASC NULLS LAST)) AS VARCHAR) AS json
FROM (SELECT DISTINCT state, county FROM current WHERE state IS NOT NULL) GROUP BY state"""

# The current row each (state, county) pair stands for: the smallest county_id.
_FIRST_ROWS = """first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hour, state, county ORDER BY county_id) AS rn
                 FROM {src} WHERE state IS NOT NULL AND county IS NOT NULL) WHERE rn = 1)"""

MATCH_SUBSCRIBERS_SQL = f"""WITH {SNAPSHOTS_CTE}, {_FIRST_ROWS.format(src='current')}
SELECT s.email, s.name, s.state, s.county, f.county_id, f.co, f.no2, f.so2, f.o3, f.pm25, f.pm10
FROM subscribers s JOIN first_rows f ON s.state = f.state AND s.county = f.county"""

UNMATCHED_SUBSCRIBERS_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT email, name, state, county FROM subscribers s
WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.state = s.state AND c.county = s.county)"""

SUBSCRIPTION_MATCH_REPORT_SQL = f"""WITH {SNAPSHOTS_CTE},
typed AS (SELECT state, county, count(*) AS subscriptions FROM subscribers GROUP BY ALL),
ids AS (SELECT state, county, count(DISTINCT county_id) AS county_ids FROM current GROUP BY ALL)
SELECT t.state, t.county, t.subscriptions, coalesce(i.county_ids, 0) AS county_ids,
       coalesce(i.county_ids, 0) > 0 AS matched
FROM typed t LEFT JOIN ids i ON t.state = i.state AND t.county = i.county"""


def _escape(x: str) -> str:
    out = f"coalesce({x}, '')"
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = f"replace({out}, '{raw.replace(chr(39), chr(39) * 2)}', '{entity}')"
    return out


def _plain(x: str) -> str:
    """Shortest round-trip text of a double in plain notation (DuckDB prints exponents for some)."""
    s = f"CAST({x} AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    exp = f"CAST(split_part({s}, 'e', 2) AS INTEGER)"
    sign = f"CASE WHEN {s} LIKE '-%' THEN '-' ELSE '' END"
    digits = f"replace(replace({mant}, '-', ''), '.', '')"
    neg = f"{sign} || '0.' || repeat('0', -{exp} - 1) || {digits}"
    padded = f"rpad({digits}, CAST(greatest(length({digits}), {exp} + 1) AS INTEGER), '0')"
    frac = f"substr({padded}, {exp} + 2)"
    pos = f"{sign} || substr({padded}, 1, {exp} + 1) || '.' || CASE WHEN {frac} = '' THEN '0' ELSE {frac} END"
    return (f"CASE WHEN {x} IS NULL THEN 'n/a' WHEN {s} NOT LIKE '%e%' THEN "
            f"CASE WHEN {s} LIKE '%.%' THEN {s} ELSE {s} || '.0' END "
            f"WHEN {exp} < 0 THEN {neg} ELSE {pos} END")


_HTML = ("'Hi ' || " + _escape("s.name") + " || ',<br>Please find your live pollution update for ' || "
         + _escape("s.state") + " || '-' || " + _escape("s.county")
         + " || ' county below:<table>\n  <tr>\n    <th>Pollutant</th>\n    <th>Value</th>\n  </tr>\n' || "
         + " || ".join(f"'  <tr>\n    <td>{label}</td>\n    <td>' || {_plain('f.' + code)} || '</td>\n  </tr>\n'"
                       for code, label in _LABELS)
         + " || '</table>\n<br> Thanks for subscribing!'")

RENDER_DIGEST_SQL = f"""WITH {SNAPSHOTS_CTE}, {_FIRST_ROWS.format(src='current')}
SELECT s.email, {_HTML} AS html
FROM subscribers s JOIN first_rows f ON s.state = f.state AND s.county = f.county"""

SUBSCRIBER_DIGEST_OUTBOX_SQL = f"""WITH {SNAPSHOTS_CTE}, {_FIRST_ROWS.format(src='current')}
SELECT f.hour, 'alerts@airtrace.example' AS sender, s.email AS recipient, 'Pollution Alert' AS subject,
  {_HTML} AS html
FROM subscribers s JOIN first_rows f ON s.state = f.state AND s.county = f.county"""

DIGEST_OUTBOX_ALL_HOURS_SQL = f"""WITH {SNAPSHOTS_CTE}, {_FIRST_ROWS.format(src='snapshots')}
SELECT f.hour, 'alerts@airtrace.example' AS sender, s.email AS recipient, 'Pollution Alert' AS subject,
  {_HTML} AS html
FROM subscribers s JOIN first_rows f ON s.state = f.state AND s.county = f.county"""


# Readings a one-hour-late watermark drops: M is the greatest hour that landed strictly earlier.
_LATE_CTE = """,
per_landing AS (SELECT loaded_at, max(hour) AS h FROM usable GROUP BY loaded_at),
seen AS (SELECT loaded_at, max(h) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
         FROM per_landing),
flagged AS (SELECT u.*, s.m AS max_hour_seen,
                   coalesce(u.hour + INTERVAL 1 HOUR <= s.m - INTERVAL 1 HOUR, false) AS late
            FROM usable u JOIN seen s USING (loaded_at))"""

LATE_READINGS_DROPPED_SQL = f"""WITH {READINGS_CTE}{_LATE_CTE}
SELECT pollutant, hour, county_id, state, county, value, loaded_at, max_hour_seen FROM flagged WHERE late"""

STREAM_HOURLY_SNAPSHOTS_SQL = f"""WITH {READINGS_CTE}{_LATE_CTE},
kept AS (SELECT * FROM flagged WHERE NOT late
         AND hour + INTERVAL 1 HOUR <= (SELECT max(hour) FROM usable) - INTERVAL 1 HOUR),
{_snapshot_ctes("kept", "k_")}
SELECT * FROM k_snapshots"""

MANIFEST_PATHS_SQL = r"""SELECT line_no, row_number() OVER (ORDER BY line_no) AS seq, path,
  try_strptime(regexp_extract(path, '[^/]*$'), '%Y-%m-%d-%H:%M') AS hour
FROM (SELECT line_no, regexp_replace(line, '[/\r]+$', '') AS path FROM hour_manifest) WHERE path <> ''"""

BUILD_REPLAY_MANIFEST_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT row_number() OVER (ORDER BY hour) - 1 AS line_no,
  'store://hourly-snapshots/' || strftime(hour, '%Y-%m-%d-%H:%M') || '/' AS line
FROM (SELECT DISTINCT hour FROM snapshots)"""

WRITE_HOURLY_CSV_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT strftime(hour, '%Y-%m-%d-%H:%M') AS folder, 1 AS files, count(*) AS rows FROM snapshots GROUP BY hour"""

REPLACE_CURRENT_TABLE_SQL = f"WITH {SNAPSHOTS_CTE} SELECT * FROM current"

APPEND_SUBSCRIPTIONS_SQL = "SELECT email, name, state, county FROM subscribers"

SUBSCRIBERS_DATABASE_ROUND_TRIP_SQL = APPEND_SUBSCRIPTIONS_SQL

REBUILD_HOUR_RANGE_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT * FROM snapshots WHERE hour > (SELECT max(hour) FROM usable) - INTERVAL 6 HOUR"""

MERGE_LATE_READINGS_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT * FROM snapshots WHERE hour IN (
  SELECT DISTINCT hour FROM usable
  WHERE loaded_at > CAST((SELECT max(hour) FROM usable) - INTERVAL 12 HOUR AS TIMESTAMPTZ))"""

# The stream-fed jobs end in the same rows as their batch counterparts.
PUBLISH_CURRENT_HOUR_SQL = CURRENT_HOUR_TABLE_SQL

STREAM_LEADERBOARDS_SQL = TOP_PER_HOUR_SQL

STREAM_HOURLY_DIGESTS_SQL = DIGEST_OUTBOX_ALL_HOURS_SQL

COUNTY_DAILY_MEANS_SQL = f"""WITH {READINGS_CTE}
SELECT CAST(hour AS DATE) AS day, county_id, state, county, pollutant, {_mean('TRUE')} AS mean,
  count(value) AS "values", count(DISTINCT hour) AS hours
FROM usable GROUP BY ALL"""

COUNTY_OZONE_8H_PEAK_SQL = f"""WITH {READINGS_CTE},
h AS (SELECT county_id, hour, {_mean('TRUE')} AS o3 FROM usable WHERE pollutant = 'o3' GROUP BY ALL),
w AS (SELECT county_id, hour,
  avg(o3) OVER r AS mean_8h, count(o3) OVER r AS hours_8h
  FROM h WHERE o3 IS NOT NULL
  WINDOW r AS (PARTITION BY county_id ORDER BY epoch(hour)
               RANGE BETWEEN CURRENT ROW AND 25200 FOLLOWING))
SELECT county_id, CAST(hour AS DATE) AS day, max(mean_8h) AS peak_o3_8h, count(*) AS windows
FROM w WHERE hours_8h >= 6 GROUP BY ALL"""

ARRIVAL_DELAY_BY_HOUR_SQL = f"""WITH {READINGS_CTE},
d AS (SELECT hour, (epoch(loaded_at) - epoch(hour) - 3600.0) / 3600.0 AS delay FROM usable)
SELECT hour, count(*) AS readings, count(*) FILTER (WHERE delay > 1) / count(*) AS over_1h,
  count(*) FILTER (WHERE delay > 6) / count(*) AS over_6h, max(delay) AS max_delay_hours
FROM d GROUP BY hour"""

_MEASURED_CTE = f"""measured AS (
  SELECT {POLLUTANT_EXPR} AS pollutant, {HOUR_EXPR} AS hour, state_code || '-' || county_code AS county_id,
         state_name AS state, county_name AS county, site_num, poc, units_of_measure, loaded_at,
         {_number('sample_measurement')} AS value
  FROM aq_readings)"""

POLLUTANT_EXCEEDANCES_SQL = f"""WITH {_MEASURED_CTE},
means AS (SELECT hour, county_id, state, county, pollutant, units_of_measure, avg(value) AS mean FROM measured
          WHERE hour IS NOT NULL AND county_id IS NOT NULL GROUP BY ALL)
SELECT hour, county_id, state, county, limit_id, pollutant, level, mean, hourly_limit, units_of_measure
FROM means JOIN pollutant_limits USING (pollutant, units_of_measure)
WHERE mean - hourly_limit > 1e-9 * abs(hourly_limit)"""

SUSPECT_READINGS_SQL = f"""WITH {_MEASURED_CTE},
centred AS (SELECT *, median(value) OVER (PARTITION BY pollutant, county_id, site_num, poc) AS usual FROM measured
            WHERE hour IS NOT NULL AND county_id IS NOT NULL AND pollutant IS NOT NULL AND value IS NOT NULL),
spread AS (SELECT *, median(abs(value - usual)) OVER (PARTITION BY pollutant, county_id, site_num, poc) AS spread FROM centred)
SELECT pollutant, hour, county_id, site_num, poc, value, loaded_at, usual, spread FROM spread
WHERE spread > 0 AND abs(value - usual) - 10 * spread > 1e-9 * 10 * spread"""


def _name_key(x: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({x})), '[\\s\\pZ]+', ' ', 'g'))"


REPAIR_SUBSCRIPTIONS_SQL = f"""WITH {_MEASURED_CTE},
known AS (SELECT county_id, state, county, count(*) AS n FROM measured
          WHERE county_id IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL GROUP BY ALL),
alike AS (SELECT *, {_name_key('state')} AS s, {_name_key('county')} AS c FROM known),
best AS (SELECT * FROM alike QUALIFY row_number() OVER (PARTITION BY s, c ORDER BY county_id, n DESC, state, county) = 1)
SELECT t.email, t.name, t.state, t.county, b.county_id, b.state AS suggested_state, b.county AS suggested_county
FROM subscribers t LEFT JOIN best b ON b.s = {_name_key('t.state')} AND b.c = {_name_key('t.county')}
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.state = t.state AND k.county = t.county)"""


ESTIMATE_MISSING_MEASURES_SQL = f"""WITH {SNAPSHOTS_CTE},
pairs AS (SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(o_lat - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(o_lat)) * sin(radians(o_lon - longitude) / 2) ** 2))) AS d
          FROM snapshots s LEFT JOIN (SELECT hour AS o_hour, latitude AS o_lat, longitude AS o_lon, co AS o_co, no2 AS o_no2, o3 AS o_o3,
                                        so2 AS o_so2, pm10 AS o_pm10, pm25 AS o_pm25 FROM snapshots) o ON s.hour = o.o_hour),
near AS (SELECT *, CASE WHEN d <= 250 THEN 1 / (1 + d) ** 2 END AS w FROM pairs)
{" UNION ALL ".join(f"""SELECT hour, county_id, state, county, '{p}' AS pollutant, sum(w * o_{p}) / sum(CASE WHEN o_{p} IS NOT NULL THEN w END) AS estimate,
  count(w * o_{p}) AS donors FROM near WHERE {p} IS NULL GROUP BY ALL""" for p in ("co", "no2", "o3", "so2", "pm10", "pm25"))}"""

STUCK_MONITORS_SQL = f"""WITH {_MEASURED_CTE},
hours AS (SELECT pollutant, county_id, site_num, poc, hour, min(value) AS low, max(value) AS high, count(*) AS n FROM measured
          WHERE hour IS NOT NULL AND county_id IS NOT NULL AND pollutant IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
changes AS (SELECT *, low <> high OR low IS DISTINCT FROM lag(low) OVER m OR high IS DISTINCT FROM lag(high) OVER m AS starts FROM hours
            WINDOW m AS (PARTITION BY pollutant, county_id, site_num, poc ORDER BY hour)),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY pollutant, county_id, site_num, poc ORDER BY hour) AS run FROM changes)
SELECT pollutant, county_id, site_num, poc, min(hour) AS first_hour, max(hour) AS last_hour, min(low) AS value, count(*) AS hours, sum(n)::BIGINT AS readings
FROM runs GROUP BY pollutant, county_id, site_num, poc, run HAVING count(*) >= 3"""

COUNTY_AIR_INDEX_SQL = f"""WITH {_MEASURED_CTE},
means AS (SELECT hour, county_id, state, county, pollutant, units_of_measure, avg(value) AS mean FROM measured
          WHERE hour IS NOT NULL AND county_id IS NOT NULL GROUP BY ALL HAVING count(value) > 0),
shares AS (SELECT *, 100 * mean / hourly_limit AS share FROM means JOIN pollutant_limits USING (pollutant, units_of_measure)
           WHERE level = 'elevated' AND hourly_limit > 0),
best AS (SELECT *, max(share) OVER (PARTITION BY hour, county_id, state, county) AS index FROM shares)
SELECT hour, county_id, state, county, any_value(index) AS index, min(pollutant) FILTER (WHERE share >= index - 1e-9 * abs(index)) AS pollutant,
  count(DISTINCT pollutant) AS pollutants FROM best GROUP BY hour, county_id, state, county"""
