"""Independent SQL statements of what each stage returns, for DuckDB.

They run over the raw extracts registered as views under their file names
(``occupancy_2022``, ``occupancy_2023``, ``weather_2022``, ``weather_2023``,
``occupancy_predictions``) and serve as a second implementation to test the
Spark stages against.  The build instant is fixed at 2023-11-15 12:00 UTC and the
city station is '990417'.
"""

from __future__ import annotations

_ATTR_NAMES = (
    "organization_id", "organization_name", "shelter_id", "shelter_group", "location_id",
    "location_name", "location_address", "location_postal_code", "location_city",
    "location_province", "program_id", "program_name", "sector_id", "sector",
    "program_model_id", "program_model", "overnight_service_type_id", "overnight_service_type",
    "program_area_id", "program_area", "capacity_type_id", "capacity_type",
)
_ATTRS = ", ".join(_ATTR_NAMES)


def _attrs_of(alias: str) -> str:
    return ", ".join(f"{alias}.{c}" for c in _ATTR_NAMES)


def _pick(out: str, bed: str, room: str) -> str:
    return f"CASE WHEN lower(capacity_type) LIKE '%bed%' THEN {bed} ELSE {room} END AS {out}"


_MEASURES = ",\n    ".join(
    [
        _pick("capacity_actual", "capacity_actual_bed", "capacity_actual_room"),
        _pick("capacity_funding", "capacity_funding_bed", "capacity_funding_room"),
        _pick("occupied", "occupied_beds", "occupied_rooms"),
        _pick("unoccupied", "unoccupied_beds", "unoccupied_rooms"),
        _pick("unavailable", "unavailable_beds", "unavailable_rooms"),
        _pick("occupancy_rate", "occupancy_rate_beds", "occupancy_rate_rooms"),
    ]
)

_FIRST20 = """x_id, occupancy_date, organization_id, organization_name, shelter_id, shelter_group,
    location_id, location_name, location_address, location_postal_code, location_city,
    location_province, program_id, program_name, sector, program_model,
    overnight_service_type, program_area, service_user_count, capacity_type"""

CLOCK_CTE = "clock AS (SELECT TIMESTAMP '2023-11-15 12:00:00' AS t)"

CLEAN_CTE = f"""merged AS (
  SELECT * FROM (SELECT DISTINCT * FROM occupancy_2022)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM occupancy_2023)
),
clean AS (
  SELECT {_FIRST20},
    {_MEASURES}
  FROM merged
)"""

DICTIONARY_CTE = """dict_values AS (
  SELECT sector AS value, 'sector' AS name FROM clean
  UNION SELECT program_model, 'program_model' FROM clean
  UNION SELECT program_area, 'program_area' FROM clean
  UNION SELECT overnight_service_type, 'overnight_service_type' FROM clean
  UNION SELECT capacity_type, 'capacity_type' FROM clean
),
dict AS (
  SELECT value, name, id,
    CASE WHEN name = 'sector' THEN id END AS sector_id,
    CASE WHEN name = 'program_model' THEN id END AS program_model_id,
    CASE WHEN name = 'program_area' THEN id END AS program_area_id,
    CASE WHEN name = 'overnight_service_type' THEN id END AS overnight_service_type_id,
    CASE WHEN name = 'capacity_type' THEN id END AS capacity_type_id
  FROM (
    SELECT value, name,
      CAST(row_number() OVER (PARTITION BY name ORDER BY value ASC NULLS LAST) AS BIGINT) AS id
    FROM dict_values
  )
)"""

_PKEY = """CAST(organization_id AS VARCHAR) || '-' || CAST(shelter_id AS VARCHAR) || '-' ||
    CAST(location_id AS VARCHAR) || '-' || CAST(program_id AS VARCHAR) || '-' ||
    CAST(sector_id AS VARCHAR) || '-' || CAST(program_model_id AS VARCHAR) || '-' ||
    CAST(program_area_id AS VARCHAR) || '-' || CAST(overnight_service_type_id AS VARCHAR) || '-' ||
    CAST(capacity_type_id AS VARCHAR)"""

KEYED_CTE = f"""encoded AS (
  SELECT c.*, d1.sector_id, d2.program_model_id, d3.program_area_id,
    d4.overnight_service_type_id, d5.capacity_type_id
  FROM clean c
  LEFT JOIN dict d1 ON lower(c.sector) = lower(d1.value)
  LEFT JOIN dict d2 ON lower(c.program_model) = lower(d2.value)
  LEFT JOIN dict d3 ON lower(c.program_area) = lower(d3.value)
  LEFT JOIN dict d4 ON lower(c.overnight_service_type) = lower(d4.value)
  LEFT JOIN dict d5 ON lower(c.capacity_type) = lower(d5.value)
),
keyed AS (SELECT *, {_PKEY} AS pkey FROM encoded)"""


def _scoped_lookup(col: str) -> str:
    return (
        f"scoped_{col} AS (SELECT lower(value) AS k, min(id) AS {col}_id FROM dict "
        f"WHERE name = '{col}' AND value IS NOT NULL GROUP BY 1)"
    )


SCOPED_KEYED_CTE = (
    ",\n".join(
        _scoped_lookup(c)
        for c in ("sector", "program_model", "program_area", "overnight_service_type", "capacity_type")
    )
    + f""",
encoded AS (
  SELECT c.*, d1.sector_id, d2.program_model_id, d3.program_area_id,
    d4.overnight_service_type_id, d5.capacity_type_id
  FROM clean c
  LEFT JOIN scoped_sector d1 ON lower(c.sector) = d1.k
  LEFT JOIN scoped_program_model d2 ON lower(c.program_model) = d2.k
  LEFT JOIN scoped_program_area d3 ON lower(c.program_area) = d3.k
  LEFT JOIN scoped_overnight_service_type d4 ON lower(c.overnight_service_type) = d4.k
  LEFT JOIN scoped_capacity_type d5 ON lower(c.capacity_type) = d5.k
),
keyed AS (SELECT *, {_PKEY} AS pkey FROM encoded)"""
)

COVERAGE_CTE = """coverage AS (
  SELECT pkey, year_date, days_open, days_open_pct,
    CAST(CASE WHEN days_open_pct >= 0.75 THEN 1 ELSE 0 END AS BIGINT) AS model_cohort
  FROM (
    SELECT pkey, year_date, days_open,
      CASE WHEN year_date = 2022 THEN days_open / 365.0
           WHEN year_date = 2023 THEN days_open / (SELECT dayofyear(CAST(t AS DATE)) FROM clock)
      END AS days_open_pct
    FROM (
      SELECT pkey, CAST(year(occupancy_date) AS BIGINT) AS year_date,
        CAST(count(DISTINCT occupancy_date) AS DOUBLE) AS days_open
      FROM keyed WHERE pkey IS NOT NULL GROUP BY 1, 2
    )
  )
)"""


def _flagged_cte(match_year: bool) -> str:
    on = "k.pkey = c.pkey" + (" AND c.year_date = year(k.occupancy_date)" if match_year else "")
    return f"""flagged AS (
  SELECT k.x_id, k.occupancy_date, c.year_date, k.pkey, {_attrs_of("k")},
    k.service_user_count, k.capacity_actual, k.capacity_funding, k.occupied, k.unavailable,
    k.occupancy_rate, c.days_open, c.days_open_pct, c.model_cohort,
    CAST(CASE WHEN k.organization_id IS NULL OR k.shelter_id IS NULL OR k.location_id IS NULL
           OR k.program_id IS NULL OR k.sector_id IS NULL OR k.program_model_id IS NULL
           OR k.program_area_id IS NULL OR k.overnight_service_type_id IS NULL
           OR k.capacity_type_id IS NULL THEN 0 ELSE c.model_cohort END AS BIGINT) AS model_cohort_adj
  FROM keyed k LEFT JOIN coverage c ON {on}
)"""


STATION_CTE = """station AS (
  SELECT DISTINCT date, min AS temp_min, max AS temp_max, temp AS temp_avg FROM (
    SELECT date, min, max, temp FROM weather_2022 WHERE stn = '990417'
    UNION ALL
    SELECT date, min, max, temp FROM weather_2023 WHERE stn = '990417'
  )
)"""

FILLED_CTE = """spine AS (SELECT DISTINCT pkey, occupancy_date FROM flagged WHERE pkey IS NOT NULL),
spine_w AS (
  SELECT s.pkey, s.occupancy_date, w.temp_min, w.temp_max, w.temp_avg
  FROM spine s LEFT JOIN station w ON s.occupancy_date = w.date
),
filled AS (
  SELECT pkey, occupancy_date,
    coalesce(temp_min, avg(temp_min) OVER win) AS temp_min,
    coalesce(temp_max, avg(temp_max) OVER win) AS temp_max,
    coalesce(temp_avg, avg(temp_avg) OVER win) AS temp_avg
  FROM spine_w
  WINDOW win AS (
    PARTITION BY pkey
    ORDER BY occupancy_date, temp_min ASC NULLS LAST, temp_max ASC NULLS LAST, temp_avg ASC NULLS LAST
    ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING
  )
),
integrated AS (
  SELECT f.*, d.temp_min, d.temp_max, d.temp_avg
  FROM flagged f LEFT JOIN filled d ON f.pkey = d.pkey AND f.occupancy_date = d.occupancy_date
)"""

FORECAST_CTE = f"""bounds AS (
  SELECT pkey, max(occupancy_date) AS max_date FROM integrated WHERE pkey IS NOT NULL GROUP BY 1
),
trail AS (
  SELECT b.pkey, b.max_date, CAST(b.max_date - 7 AS DATE) AS start_date,
    round(avg(i.capacity_actual)) AS avg_capacity_actual_l7d,
    round(avg(i.occupied)) AS avg_occupied_l7d,
    round(avg(i.occupancy_rate)) AS avg_occupancy_rate_l7d
  FROM bounds b JOIN integrated i
    ON i.pkey = b.pkey AND i.occupancy_date BETWEEN b.max_date - 7 AND b.max_date
  GROUP BY 1, 2
),
anchor AS (
  SELECT CASE WHEN e > l THEN CAST(e - 1 AS DATE) ELSE l END AS a
  FROM (SELECT CAST(t - INTERVAL 5 HOUR AS DATE) AS e FROM clock),
       (SELECT max(occupancy_date) AS l FROM integrated)
),
horizon AS (
  SELECT CAST(h AS INTEGER) AS horizon_day, CAST(a + CAST(h AS INTEGER) AS DATE) AS occupancy_date,
    a AS anchor_date
  FROM anchor, range(1, 6) r(h)
),
attrs AS (
  SELECT DISTINCT pkey, {_ATTRS} FROM integrated WHERE model_cohort_adj = 1
),
features AS (
  SELECT h.occupancy_date, a.pkey, {_attrs_of("a")},
    t.avg_capacity_actual_l7d, t.avg_occupied_l7d, t.avg_occupancy_rate_l7d
  FROM attrs a LEFT JOIN trail t ON a.pkey = t.pkey, horizon h
)"""

RANKED_CTE = r"""log_distinct AS (SELECT DISTINCT * FROM occupancy_predictions),
parsed AS (
  SELECT *, strptime(upper(trim(regexp_replace(pred_time, '\s+', ' ', 'g'))), '%Y-%m-%d %I:%M %p')
    AS pred_time_dt
  FROM log_distinct
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY pkey ORDER BY pred_time_dt DESC NULLS LAST) AS BIGINT)
    AS pred_rank
  FROM parsed
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_FLAG_BASE = (CLOCK_CTE, CLEAN_CTE, DICTIONARY_CTE, KEYED_CTE, COVERAGE_CTE)
_FLAGGED = _FLAG_BASE + (_flagged_cte(False),)
_INTEGRATED = _FLAGGED + (STATION_CTE, FILLED_CTE)
_FEATURES = _INTEGRATED + (FORECAST_CTE,)

CLEAN_OCCUPANCY_SQL = _with(CLEAN_CTE) + "SELECT * FROM clean"

WEATHER_YEAR_VIEW_SQL = "SELECT * FROM weather_2022"

STATION_WEATHER_SQL = _with(STATION_CTE) + "SELECT * FROM station ORDER BY date"

CATEGORY_DICTIONARY_SQL = _with(CLEAN_CTE, DICTIONARY_CTE) + "SELECT * FROM dict"

FLAG_COHORT_SQL = _with(*_FLAGGED) + "SELECT * FROM flagged"

FLAG_COHORT_SCOPED_SQL = (
    _with(CLOCK_CTE, CLEAN_CTE, DICTIONARY_CTE, SCOPED_KEYED_CTE, COVERAGE_CTE, _flagged_cte(False))
    + "SELECT * FROM flagged"
)

FLAG_COHORT_MATCH_YEAR_SQL = _with(*_FLAG_BASE, _flagged_cte(True)) + "SELECT * FROM flagged"

FLAG_COHORT_CORRECTED_SQL = (
    _with(CLOCK_CTE, CLEAN_CTE, DICTIONARY_CTE, SCOPED_KEYED_CTE, COVERAGE_CTE, _flagged_cte(True))
    + "SELECT * FROM flagged"
)

KEY_YEAR_COVERAGE_SQL = _with(*_FLAG_BASE) + "SELECT * FROM coverage"

COHORT_KEYS_SQL = _with(*_FLAGGED) + """SELECT pkey, min(occupancy_date) AS first_date,
  max(occupancy_date) AS last_date, CAST(count(DISTINCT occupancy_date) AS BIGINT) AS dates_reported
FROM flagged WHERE pkey IS NOT NULL GROUP BY pkey HAVING max(model_cohort_adj) = 1"""

INCOMPLETE_KEY_ROWS_SQL = _with(*_FLAGGED) + """SELECT id_column, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'organization_id' AS id_column, count(*) FILTER (WHERE organization_id IS NULL) AS rows FROM flagged
  UNION ALL SELECT 'shelter_id', count(*) FILTER (WHERE shelter_id IS NULL) FROM flagged
  UNION ALL SELECT 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM flagged
  UNION ALL SELECT 'program_id', count(*) FILTER (WHERE program_id IS NULL) FROM flagged
  UNION ALL SELECT 'sector_id', count(*) FILTER (WHERE sector_id IS NULL) FROM flagged
  UNION ALL SELECT 'program_model_id', count(*) FILTER (WHERE program_model_id IS NULL) FROM flagged
  UNION ALL SELECT 'program_area_id', count(*) FILTER (WHERE program_area_id IS NULL) FROM flagged
  UNION ALL SELECT 'overnight_service_type_id', count(*) FILTER (WHERE overnight_service_type_id IS NULL) FROM flagged
  UNION ALL SELECT 'capacity_type_id', count(*) FILTER (WHERE capacity_type_id IS NULL) FROM flagged
)"""

DICTIONARY_COLLISIONS_SQL = _with(CLEAN_CTE, DICTIONARY_CTE) + """SELECT lower(value) AS folded_value,
  CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT name) AS BIGINT) AS names
FROM dict WHERE value IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

INTEGRATE_WEATHER_SQL = _with(*_INTEGRATED) + "SELECT * FROM integrated"

KEY_DATE_WEATHER_SQL = _with(*_INTEGRATED) + "SELECT * FROM filled"

TRAILING_AVERAGES_SQL = _with(*_FEATURES) + "SELECT * FROM trail"

FORECAST_HORIZON_SQL = _with(*_FEATURES) + "SELECT * FROM horizon"

COHORT_ATTRIBUTES_SQL = _with(*_FEATURES) + "SELECT * FROM attrs"

ATTRIBUTE_VARIANTS_SQL = _with(*_FEATURES) + """SELECT pkey, CAST(count(*) AS BIGINT) AS variants
FROM attrs GROUP BY pkey HAVING count(*) >= 2"""

STALE_COHORT_KEYS_SQL = _with(*_INTEGRATED) + """SELECT pkey, max(occupancy_date) AS last_date,
  CAST((SELECT max(occupancy_date) FROM integrated) - max(occupancy_date) AS INTEGER) AS days_behind
FROM integrated WHERE pkey IS NOT NULL GROUP BY pkey
HAVING max(model_cohort_adj) = 1
  AND (SELECT max(occupancy_date) FROM integrated) - max(occupancy_date) > 7"""

FORECAST_FEATURES_SQL = _with(*_FEATURES) + "SELECT * FROM features"

RANK_PREDICTIONS_SQL = _with(RANKED_CTE) + "SELECT * FROM ranked"

LATEST_PREDICTIONS_SQL = _with(RANKED_CTE) + "SELECT * FROM ranked WHERE pred_rank = 1"

PREDICTION_RUN_SUMMARY_SQL = _with(RANKED_CTE) + """SELECT pred_time_dt, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT pkey) AS BIGINT) AS keys, min(occupancy_date) AS first_target,
  max(occupancy_date) AS last_target, CAST(count(DISTINCT model_name) AS BIGINT) AS models
FROM ranked GROUP BY pred_time_dt"""

PREDICTION_ACCURACY_SQL = _with(*_FLAGGED, RANKED_CTE) + """, actuals AS (
  SELECT pkey, occupancy_date, CAST(max(occupied) AS DOUBLE) AS actual
  FROM flagged WHERE pkey IS NOT NULL GROUP BY 1, 2 HAVING max(occupied) IS NOT NULL
)
SELECT r.model_name, r.horizon_day, CAST(count(*) AS BIGINT) AS pairs,
  avg(abs(r.pred_occupied - a.actual)) AS mae, avg(r.pred_occupied - a.actual) AS bias,
  avg(CASE WHEN a.actual BETWEEN r.pred_lower_80 AND r.pred_upper_80 THEN 1.0 ELSE 0.0 END)
    AS covered_80
FROM ranked r JOIN actuals a ON r.pkey = a.pkey AND r.occupancy_date = a.occupancy_date
WHERE r.pred_occupied IS NOT NULL
GROUP BY 1, 2"""

PREDICTION_TIME_CHECK_SQL = r"""SELECT pred_time,
  try_strptime(upper(trim(regexp_replace(pred_time, '\s+', ' ', 'g'))), '%Y-%m-%d %I:%M %p')
    AS pred_time_dt,
  pred_time IS NULL OR try_strptime(upper(trim(regexp_replace(pred_time, '\s+', ' ', 'g'))),
    '%Y-%m-%d %I:%M %p') IS NOT NULL AS ok,
  CAST(count(*) AS BIGINT) AS rows
FROM occupancy_predictions GROUP BY pred_time"""

ORPHAN_PREDICTION_KEYS_SQL = _with(*_FLAGGED) + r"""SELECT pkey, CAST(count(*) AS BIGINT) AS rows,
  max(try_strptime(upper(trim(regexp_replace(pred_time, '\s+', ' ', 'g'))), '%Y-%m-%d %I:%M %p'))
    AS last_run_time
FROM occupancy_predictions
WHERE pkey IS NOT NULL AND pkey NOT IN (SELECT pkey FROM flagged WHERE pkey IS NOT NULL)
GROUP BY pkey"""

_RECORDS_CTE = f"""records AS (
  SELECT {_FIRST20},
    {_MEASURES}
  FROM (SELECT DISTINCT * FROM (SELECT * FROM occupancy_2022 UNION ALL SELECT * FROM occupancy_2023))
)"""

DAILY_SECTOR_OCCUPANCY_SQL = _with(_RECORDS_CTE) + """SELECT occupancy_date, sector, programs,
  capacity_actual, occupied,
  CASE WHEN capacity_actual <> 0 THEN 100.0 * CAST(occupied AS DOUBLE) / capacity_actual END
    AS occupancy_pct
FROM (
  SELECT occupancy_date, lower(trim(sector)) AS sector,
    CAST(count(DISTINCT program_id) AS BIGINT) AS programs,
    CAST(sum(CASE WHEN capacity_actual IS NOT NULL AND occupied IS NOT NULL THEN capacity_actual END) AS BIGINT) AS capacity_actual,
    CAST(sum(CASE WHEN capacity_actual IS NOT NULL AND occupied IS NOT NULL THEN occupied END) AS BIGINT) AS occupied
  FROM records GROUP BY 1, 2
)"""

DAILY_OCCUPANCY_WEATHER_SQL = _with(_RECORDS_CTE, STATION_CTE) + """, daily AS (
  SELECT occupancy_date,
    CAST(sum(CASE WHEN capacity_actual IS NOT NULL AND occupied IS NOT NULL THEN capacity_actual END) AS BIGINT) AS capacity_actual,
    CAST(sum(CASE WHEN capacity_actual IS NOT NULL AND occupied IS NOT NULL THEN occupied END) AS BIGINT) AS occupied
  FROM records GROUP BY 1
)
SELECT d.occupancy_date, d.capacity_actual, d.occupied, s.temp_min, s.temp_max, s.temp_avg
FROM daily d LEFT JOIN station s ON d.occupancy_date = s.date"""

OCCUPANCY_DUPLICATES_SQL = """SELECT x_id, min(occupancy_date) AS occupancy_date, min(program_id) AS program_id,
  CAST(count(*) FILTER (WHERE f = 2022) AS BIGINT) AS copies_2022,
  CAST(count(*) FILTER (WHERE f = 2023) AS BIGINT) AS copies_2023
FROM (
  SELECT x_id, occupancy_date, program_id, 2022 AS f FROM occupancy_2022
  UNION ALL SELECT x_id, occupancy_date, program_id, 2023 FROM occupancy_2023
) GROUP BY x_id HAVING count(*) >= 2"""


def _quality(file: str, year: int) -> str:
    cap = "CASE WHEN lower(capacity_type) LIKE '%bed%' THEN capacity_actual_bed ELSE capacity_actual_room END"
    occ = "CASE WHEN lower(capacity_type) LIKE '%bed%' THEN occupied_beds ELSE occupied_rooms END"
    return f"""SELECT '{file}' AS file, 'repeated_row' AS rule, (SELECT count(*) FROM {file}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {file})) AS rows
  UNION ALL SELECT '{file}', 'wrong_year', count(*) FILTER (WHERE year(occupancy_date) <> {year}) FROM {file}
  UNION ALL SELECT '{file}', 'no_location', count(*) FILTER (WHERE location_id IS NULL) FROM {file}
  UNION ALL SELECT '{file}', 'no_capacity_type', count(*) FILTER (WHERE capacity_type IS NULL) FROM {file}
  UNION ALL SELECT '{file}', 'no_measures', count(*) FILTER (WHERE {cap} IS NULL) FROM {file}
  UNION ALL SELECT '{file}', 'zero_capacity', count(*) FILTER (WHERE {cap} = 0) FROM {file}
  UNION ALL SELECT '{file}', 'over_capacity', count(*) FILTER (WHERE {occ} > {cap}) FROM {file}"""


OCCUPANCY_QUALITY_REPORT_SQL = (
    "SELECT file, rule, CAST(rows AS BIGINT) AS rows FROM (\n"
    + _quality("occupancy_2022", 2022)
    + "\n  UNION ALL "
    + _quality("occupancy_2023", 2023)
    + "\n)"
)

WEATHER_CONFLICTS_SQL = """SELECT stn, date, CAST(count(DISTINCT (temp, min, max)) AS BIGINT) AS readings,
  CAST(count(*) AS BIGINT) AS rows
FROM (SELECT stn, date, temp, min, max FROM weather_2022
      UNION ALL SELECT stn, date, temp, min, max FROM weather_2023)
GROUP BY stn, date HAVING count(DISTINCT (temp, min, max)) >= 2"""

BUILD_ALL_LAYERS_SQL = _with(*_FEATURES, RANKED_CTE) + """SELECT 'clean_occupancy' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean
UNION ALL SELECT 'station_weather', count(*) FROM station
UNION ALL SELECT 'category_dictionary', count(*) FROM dict
UNION ALL SELECT 'flag_cohort', count(*) FROM flagged
UNION ALL SELECT 'integrate_weather', count(*) FROM integrated
UNION ALL SELECT 'forecast_features', count(*) FROM features
UNION ALL SELECT 'rank_predictions', count(*) FROM ranked"""

PROGRAM_COVERAGE_SQL = _with(CLOCK_CTE) + """SELECT program_id, year_date, days_open,
  CASE WHEN year_date = 2022 THEN days_open / 365.0
       WHEN year_date = 2023 THEN days_open / (SELECT dayofyear(CAST(t AS DATE)) FROM clock)
  END AS days_open_pct,
  CAST(CASE WHEN (CASE WHEN year_date = 2022 THEN days_open / 365.0
       WHEN year_date = 2023 THEN days_open / (SELECT dayofyear(CAST(t AS DATE)) FROM clock)
  END) >= 0.75 THEN 1 ELSE 0 END AS BIGINT) AS model_cohort
FROM (
  SELECT program_id, CAST(year(occupancy_date) AS BIGINT) AS year_date,
    CAST(count(DISTINCT occupancy_date) AS DOUBLE) AS days_open
  FROM (SELECT program_id, occupancy_date FROM occupancy_2022
        UNION ALL SELECT program_id, occupancy_date FROM occupancy_2023)
  WHERE program_id IS NOT NULL GROUP BY 1, 2
)"""

_CAPACITY_CTE = """capacity AS (
  SELECT program_id, occupancy_date, CAST(sum(capacity_actual) AS BIGINT) AS capacity_actual
  FROM records WHERE capacity_actual IS NOT NULL GROUP BY 1, 2
)"""

PROGRAM_CAPACITY_CHANGES_SQL = _with(_RECORDS_CTE, _CAPACITY_CTE) + """SELECT c.program_id, c.occupancy_date,
  p.occupancy_date AS previous_date, p.capacity_actual AS previous_capacity, c.capacity_actual,
  c.capacity_actual - p.capacity_actual AS change
FROM capacity c ASOF JOIN capacity p ON c.program_id = p.program_id AND c.occupancy_date > p.occupancy_date
WHERE c.capacity_actual <> p.capacity_actual"""

_HISTORY_NAMES = (
    "organization_id", "organization_name", "shelter_id", "shelter_group", "location_id",
    "location_name", "location_address", "location_postal_code", "location_city",
    "location_province", "program_name", "sector", "program_model", "overnight_service_type", "program_area",
)

PROGRAM_HISTORY_SQL = _with(_RECORDS_CTE) + f"""SELECT program_id, occupancy_date AS valid_from,
  CAST(lead(occupancy_date) OVER (PARTITION BY program_id ORDER BY occupancy_date) - 1 AS DATE) AS valid_to,
  {", ".join(_HISTORY_NAMES)}
FROM (
  SELECT n.*, row_number() OVER w = 1
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _HISTORY_NAMES)} AS starts
  FROM (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY program_id, occupancy_date ORDER BY x_id DESC) = 1
  ) n WINDOW w AS (PARTITION BY program_id ORDER BY occupancy_date)
) WHERE starts"""

EXPECTED_VACANCIES_SQL = _with(_RECORDS_CTE, _CAPACITY_CTE, RANKED_CTE) + """, forecasts AS (
  SELECT TRY_CAST(split_part(pkey, '-', 4) AS BIGINT) AS program_id, occupancy_date, pred_time_dt, pred_occupied
  FROM ranked
  WHERE len(string_split(pkey, '-')) = 9 AND regexp_full_match(split_part(pkey, '-', 4), '[0-9]+')
    AND pred_occupied IS NOT NULL AND occupancy_date > (SELECT max(occupancy_date) FROM records)
),
newest AS (
  SELECT * FROM forecasts
  QUALIFY rank() OVER (PARTITION BY program_id, occupancy_date ORDER BY pred_time_dt DESC NULLS LAST) = 1
),
latest AS (
  SELECT * FROM capacity QUALIFY row_number() OVER (PARTITION BY program_id ORDER BY occupancy_date DESC) = 1
)
SELECT n.program_id, n.occupancy_date, n.pred_time_dt, avg(n.pred_occupied) AS expected_occupied,
  l.capacity_actual, l.capacity_actual - avg(n.pred_occupied) AS expected_free
FROM newest n LEFT JOIN latest l ON n.program_id = l.program_id
GROUP BY n.program_id, n.occupancy_date, n.pred_time_dt, l.capacity_actual"""

SECTOR_OCCUPANCY_WEEKLY_SQL = _with(_RECORDS_CTE) + """, weekly AS (
  SELECT CAST(date_trunc('week', occupancy_date) AS DATE) AS week_start, lower(trim(sector)) AS sector,
    CAST(count(DISTINCT occupancy_date) AS BIGINT) AS nights,
    CAST(sum(capacity_actual) AS BIGINT) AS capacity_actual, CAST(sum(occupied) AS BIGINT) AS occupied
  FROM records WHERE capacity_actual IS NOT NULL AND occupied IS NOT NULL GROUP BY 1, 2
),
rates AS (
  SELECT *, CASE WHEN capacity_actual <> 0 THEN 100.0 * CAST(occupied AS DOUBLE) / capacity_actual END AS occupancy_pct
  FROM weekly
)
SELECT r.*, r.occupancy_pct - b.occupancy_pct AS change_points
FROM rates r LEFT JOIN rates b ON b.week_start = r.week_start - 7 AND b.sector IS NOT DISTINCT FROM r.sector"""

SECTOR_WEATHER_CORRELATION_SQL = _with(_RECORDS_CTE, STATION_CTE) + f""", daily AS (
  SELECT * FROM ({DAILY_SECTOR_OCCUPANCY_SQL}) WHERE occupancy_pct IS NOT NULL
),
pairs AS (
  SELECT d.sector, d.occupied, s.temp_min, s.temp_max, s.temp_avg
  FROM daily d JOIN station s ON d.occupancy_date = s.date
  WHERE s.temp_min <> 9999.9 AND s.temp_max <> 9999.9 AND s.temp_avg <> 9999.9
)
SELECT sector, CAST(count(*) AS BIGINT) AS pairs,
  {", ".join(
      f"CASE WHEN min(occupied) < max(occupied) AND min({c}) < max({c}) THEN corr(occupied, {c}) END AS corr_{c}"
      for c in ("temp_min", "temp_max", "temp_avg")
  )}
FROM pairs GROUP BY 1"""

FORECAST_VS_ACTUAL_LATEST_SQL = _with(*_FLAGGED, RANKED_CTE) + """, actuals AS (
  SELECT pkey, occupancy_date, CAST(max(occupied) AS BIGINT) AS actual_occupied
  FROM flagged WHERE pkey IS NOT NULL AND occupied IS NOT NULL GROUP BY 1, 2
),
newest AS (SELECT * FROM ranked WHERE pred_rank = 1)
SELECT n.pkey, n.occupancy_date, n.pred_time_dt, n.model_name, n.horizon_day, n.pred_occupied, n.pred_lower_80,
  n.pred_upper_80, a.actual_occupied, n.pred_occupied - a.actual_occupied AS error,
  CASE WHEN n.pred_lower_80 IS NOT NULL AND n.pred_upper_80 IS NOT NULL
    THEN a.actual_occupied BETWEEN n.pred_lower_80 AND n.pred_upper_80 END AS in_band
FROM newest n LEFT JOIN actuals a ON n.pkey = a.pkey AND n.occupancy_date = a.occupancy_date
UNION ALL
SELECT a.pkey, a.occupancy_date, r.pred_time_dt, NULL, NULL, NULL, NULL, NULL, a.actual_occupied, NULL, NULL
FROM actuals a JOIN (SELECT DISTINCT pkey, pred_time_dt FROM newest) r ON a.pkey = r.pkey
WHERE a.occupancy_date > CAST(r.pred_time_dt AS DATE)
  AND NOT EXISTS (SELECT 1 FROM newest n WHERE n.pkey = a.pkey AND n.occupancy_date = a.occupancy_date)"""

FORECAST_FEATURE_HISTORY_SQL = _with(*_INTEGRATED) + """, chosen AS (
  SELECT * FROM integrated WHERE pkey IN (SELECT pkey FROM integrated WHERE model_cohort_adj = 1)
),
nights AS (SELECT pkey, occupancy_date, max(occupied) AS occupied FROM chosen GROUP BY 1, 2),
known AS (
  SELECT n.pkey, n.occupancy_date, round(avg(c.capacity_actual)) AS avg_capacity_actual_l7d,
    round(avg(c.occupied)) AS avg_occupied_l7d, round(avg(c.occupancy_rate)) AS avg_occupancy_rate_l7d
  FROM nights n JOIN chosen c
    ON c.pkey = n.pkey AND c.occupancy_date BETWEEN n.occupancy_date - 7 AND n.occupancy_date
  GROUP BY 1, 2
)
SELECT k.pkey, o.occupancy_date, CAST(o.occupancy_date - k.occupancy_date AS BIGINT) AS horizon_day,
  k.avg_capacity_actual_l7d, k.avg_occupied_l7d, k.avg_occupancy_rate_l7d, CAST(o.occupied AS BIGINT) AS occupied
FROM known k JOIN nights o
  ON o.pkey = k.pkey AND o.occupancy_date BETWEEN k.occupancy_date + 1 AND k.occupancy_date + 5
WHERE o.occupied IS NOT NULL"""


SILENT_PROGRAMS_SQL = """WITH nights AS (
  SELECT program_id, occupancy_date FROM occupancy_2022 UNION SELECT program_id, occupancy_date FROM occupancy_2023
),
gaps AS (
  SELECT program_id, occupancy_date AS last_reported, lead(occupancy_date) OVER (PARTITION BY program_id ORDER BY occupancy_date) AS back_on
  FROM nights
)
SELECT program_id, last_reported, CAST(last_reported + 3 AS DATE) AS alert_date, back_on,
  CAST(coalesce(back_on - 1, (SELECT max(occupancy_date) FROM nights)) - last_reported AS BIGINT) AS missed_nights
FROM gaps WHERE coalesce(back_on - 1, (SELECT max(occupancy_date) FROM nights)) - last_reported >= 3"""

PREDICTIONS_WITH_ATTRIBUTES_SQL = _with(RANKED_CTE) + f""", history AS ({PROGRAM_HISTORY_SQL}),
coded AS (
  SELECT *, CASE WHEN len(string_split(pkey, '-')) = 9 AND regexp_full_match(split_part(pkey, '-', 4), '[0-9]+')
    THEN TRY_CAST(split_part(pkey, '-', 4) AS BIGINT) END AS run_program
  FROM ranked
)
SELECT {", ".join(f"c.{n}" for n in ("pkey", "occupancy_date", "pred_time", "pred_occupied", "pred_lower_80", "pred_upper_80", "model_name", "horizon_day", "pred_time_dt", "pred_rank"))},
  c.run_program AS program_id, h.valid_from, {", ".join(f"h.{n}" for n in _HISTORY_NAMES)}
FROM coded c LEFT JOIN history h ON h.program_id = c.run_program
  AND CAST(c.pred_time_dt AS DATE) BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-01-01')"""

COMPLETE_STATION_WEATHER_SQL = """WITH readings AS (SELECT * FROM weather_2022 UNION ALL SELECT * FROM weather_2023),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM readings),
measured AS (
  SELECT stn, date, 'temp_min' AS measure, min AS v FROM readings
  UNION SELECT stn, date, 'temp_max', max FROM readings UNION SELECT stn, date, 'temp_avg', temp FROM readings
),
daily AS (SELECT stn, date, measure, avg(v) AS v FROM measured WHERE v <> 9999.9 GROUP BY ALL),
city AS (SELECT * FROM daily WHERE stn = '990417'),
lines AS (
  SELECT o.stn, o.measure, corr(c.v, o.v) AS likeness, regr_slope(c.v, o.v) AS slope, regr_intercept(c.v, o.v) AS start
  FROM daily o JOIN city c USING (date, measure) WHERE o.stn <> '990417'
  GROUP BY ALL HAVING count(*) >= 30 AND min(c.v) < max(c.v) AND min(o.v) < max(o.v)
),
estimates AS (
  SELECT o.date, o.measure, start + slope * o.v AS v
  FROM daily o JOIN lines USING (stn, measure) ANTI JOIN city c ON c.date = o.date AND c.measure = o.measure
  QUALIFY row_number() OVER (PARTITION BY o.date, o.measure ORDER BY likeness DESC, o.stn) = 1
),
complete AS (SELECT date, measure, v, 0 AS estimate FROM city UNION ALL SELECT date, measure, v, 1 FROM estimates)
SELECT date, max(v) FILTER (measure = 'temp_min') AS temp_min, max(v) FILTER (measure = 'temp_max') AS temp_max,
  max(v) FILTER (measure = 'temp_avg') AS temp_avg, CAST(coalesce(sum(estimate), 0) AS BIGINT) AS estimated
FROM days LEFT JOIN complete USING (date) GROUP BY date"""

OCCUPANCY_OUTLOOK_SQL = _with(_RECORDS_CTE) + f""", counts AS (
  SELECT program_id, occupancy_date, sum(occupied) AS occupied FROM records
  WHERE occupied IS NOT NULL AND occupancy_date >= (SELECT max(occupancy_date) FROM records) - 7 GROUP BY ALL
),
newest AS (
  SELECT program_id, lower(trim(sector)) AS sector FROM records
  QUALIFY row_number() OVER (PARTITION BY program_id ORDER BY occupancy_date DESC, x_id DESC) = 1
),
programs AS (
  SELECT n.sector, u.program_id, h.occupancy_date, coalesce(v.expected_occupied, u.usual) AS expected_occupied,
    (v.expected_occupied IS NOT NULL)::BIGINT AS forecast
  FROM (SELECT program_id, avg(occupied) AS usual FROM counts GROUP BY 1) u
  JOIN newest n USING (program_id) CROSS JOIN ({FORECAST_HORIZON_SQL}) h
  LEFT JOIN ({EXPECTED_VACANCIES_SQL}) v ON v.program_id = u.program_id AND v.occupancy_date = h.occupancy_date
)
SELECT CASE grouping(sector, program_id) WHEN 0 THEN 'program' WHEN 1 THEN 'sector' ELSE 'city' END AS level,
  sector, program_id, occupancy_date, sum(expected_occupied) AS expected_occupied, CAST(count(*) AS BIGINT) AS programs,
  CAST(sum(forecast) AS BIGINT) AS forecast_programs
FROM programs GROUP BY GROUPING SETS ((sector, program_id, occupancy_date), (sector, occupancy_date), (occupancy_date))"""

REKEY_PREDICTIONS_SQL = _with(*_FLAGGED, RANKED_CTE) + """, keys AS (
  SELECT pkey AS current_pkey, string_split(pkey, '-') AS now, max(occupancy_date) AS last FROM flagged WHERE pkey IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT l.pkey, k.current_pkey, CAST(len(list_filter(range(1, 10), lambda i: l.parts[i] = k.now[i])) AS BIGINT) AS equal_parts
  FROM (SELECT DISTINCT pkey, string_split(pkey, '-') AS parts FROM ranked) l JOIN keys k ON l.parts[4] = k.now[4] AND len(l.parts) = 9
  QUALIFY row_number() OVER (PARTITION BY l.pkey ORDER BY equal_parts DESC, k.last DESC, k.current_pkey) = 1
)
SELECT r.pkey, r.occupancy_date, r.pred_time, r.pred_occupied, r.pred_lower_80, r.pred_upper_80, r.model_name, r.horizon_day, r.pred_time_dt,
  b.current_pkey, b.equal_parts
FROM ranked r LEFT JOIN best b USING (pkey)"""
