"""Each job against an independently written DuckDB statement of its result."""

import decimal
import math

import duckdb
import pytest

from sheltercast import jobs
from sheltercast.plans import check_sql as q

EXTRACTS = ("occupancy_2022", "occupancy_2023", "weather_2022", "weather_2023", "occupancy_predictions")

CASES = {
    "clean_occupancy": (jobs.clean_occupancy, q.CLEAN_OCCUPANCY_SQL),
    "weather_year_view": (jobs.weather_year_view, q.WEATHER_YEAR_VIEW_SQL),
    "station_weather": (jobs.station_weather, q.STATION_WEATHER_SQL),
    "category_dictionary": (jobs.category_dictionary, q.CATEGORY_DICTIONARY_SQL),
    "flag_cohort": (jobs.flag_cohort, q.FLAG_COHORT_SQL),
    "flag_cohort_scoped": (jobs.flag_cohort_scoped, q.FLAG_COHORT_SCOPED_SQL),
    "flag_cohort_match_year": (jobs.flag_cohort_match_year, q.FLAG_COHORT_MATCH_YEAR_SQL),
    "flag_cohort_corrected": (jobs.flag_cohort_corrected, q.FLAG_COHORT_CORRECTED_SQL),
    "key_year_coverage": (jobs.key_year_coverage, q.KEY_YEAR_COVERAGE_SQL),
    "cohort_keys": (jobs.cohort_keys, q.COHORT_KEYS_SQL),
    "incomplete_key_rows": (jobs.incomplete_key_rows, q.INCOMPLETE_KEY_ROWS_SQL),
    "dictionary_collisions": (jobs.dictionary_collisions, q.DICTIONARY_COLLISIONS_SQL),
    "integrate_weather": (jobs.integrate_weather, q.INTEGRATE_WEATHER_SQL),
    "key_date_weather": (jobs.key_date_weather, q.KEY_DATE_WEATHER_SQL),
    "trailing_averages": (jobs.trailing_averages, q.TRAILING_AVERAGES_SQL),
    "forecast_horizon": (jobs.forecast_horizon, q.FORECAST_HORIZON_SQL),
    "cohort_attributes": (jobs.cohort_attributes, q.COHORT_ATTRIBUTES_SQL),
    "attribute_variants": (jobs.attribute_variants, q.ATTRIBUTE_VARIANTS_SQL),
    "stale_cohort_keys": (jobs.stale_cohort_keys, q.STALE_COHORT_KEYS_SQL),
    "forecast_features": (jobs.forecast_features, q.FORECAST_FEATURES_SQL),
    "rank_predictions": (jobs.rank_predictions, q.RANK_PREDICTIONS_SQL),
    "latest_predictions": (jobs.latest_predictions, q.LATEST_PREDICTIONS_SQL),
    "prediction_run_summary": (jobs.prediction_run_summary, q.PREDICTION_RUN_SUMMARY_SQL),
    "prediction_accuracy": (jobs.prediction_accuracy, q.PREDICTION_ACCURACY_SQL),
    "prediction_time_check": (jobs.prediction_time_check, q.PREDICTION_TIME_CHECK_SQL),
    "orphan_prediction_keys": (jobs.orphan_prediction_keys, q.ORPHAN_PREDICTION_KEYS_SQL),
    "daily_sector_occupancy": (jobs.daily_sector_occupancy, q.DAILY_SECTOR_OCCUPANCY_SQL),
    "daily_occupancy_weather": (jobs.daily_occupancy_weather, q.DAILY_OCCUPANCY_WEATHER_SQL),
    "occupancy_duplicates": (jobs.occupancy_duplicates, q.OCCUPANCY_DUPLICATES_SQL),
    "occupancy_quality_report": (jobs.occupancy_quality_report, q.OCCUPANCY_QUALITY_REPORT_SQL),
    "weather_conflicts": (jobs.weather_conflicts, q.WEATHER_CONFLICTS_SQL),
    "build_all_layers": (jobs.build_all_layers, q.BUILD_ALL_LAYERS_SQL),
    "program_capacity_changes": (jobs.program_capacity_changes, q.PROGRAM_CAPACITY_CHANGES_SQL),
    "program_history": (jobs.program_history, q.PROGRAM_HISTORY_SQL),
    "expected_vacancies": (jobs.expected_vacancies, q.EXPECTED_VACANCIES_SQL),
    "sector_occupancy_weekly": (jobs.sector_occupancy_weekly, q.SECTOR_OCCUPANCY_WEEKLY_SQL),
    "sector_weather_correlation": (jobs.sector_weather_correlation, q.SECTOR_WEATHER_CORRELATION_SQL),
    "forecast_vs_actual_latest": (jobs.forecast_vs_actual_latest, q.FORECAST_VS_ACTUAL_LATEST_SQL),
    "predictions_with_attributes": (jobs.predictions_with_attributes, q.PREDICTIONS_WITH_ATTRIBUTES_SQL),
    "complete_station_weather": (jobs.complete_station_weather, q.COMPLETE_STATION_WEATHER_SQL),
    "silent_programs_stream": (jobs.silent_programs_stream, q.SILENT_PROGRAMS_SQL),
    "occupancy_outlook": (jobs.occupancy_outlook, q.OCCUPANCY_OUTLOOK_SQL),
    "rekey_predictions": (jobs.rekey_predictions, q.REKEY_PREDICTIONS_SQL),
    "clean_occupancy_stream": (jobs.clean_occupancy_stream, q.CLEAN_OCCUPANCY_SQL),
    "station_weather_stream": (jobs.station_weather_stream, q.STATION_WEATHER_SQL),
    "program_coverage_stream": (jobs.program_coverage_stream, q.PROGRAM_COVERAGE_SQL),
    "latest_predictions_stream": (jobs.latest_predictions_stream, q.LATEST_PREDICTIONS_SQL),
}


def _value(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(rows):
    """Rows in a fixed order: by their exact columns first, floats rounded coarsely last."""
    out = [tuple(_value(v) for v in r) for r in rows]

    def key(r):
        exact = tuple((x is None, str(x)) for x in r if not isinstance(x, float))
        approx = tuple((x is None, round(x, 3) if x is not None else 0) for x in r if isinstance(x, float) or x is None)
        return exact + approx

    return sorted(out, key=key)


def _same(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def duck(folder):
    con = duckdb.connect()
    for t in EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _check(spark, folder, name):
    job, sql = CASES[name]
    result = job(spark, folder)
    cur = duck(folder).execute(sql)
    expected_cols = [d[0] for d in cur.description]
    assert result.columns == expected_cols
    assert _same(_rows(result.collect()), _rows(cur.fetchall()))


@pytest.fixture(scope="module")
def irregular(spark, data_dir):
    """The irregular tables carry nulls, repeated rows and repeated keys; one build serves all jobs."""
    folder = f"{data_dir}/odd"
    with jobs.shared_build(spark, folder, as_of="2023-11-15 12:00:00"):
        yield folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_irregular_tables(spark, irregular, name):
    _check(spark, irregular, name)


@pytest.mark.parametrize("name", ["build_all_layers", "prediction_accuracy", "expected_vacancies"])
def test_job_matches_sql_on_smallest_tables(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


def test_feature_history_matches_sql(spark, irregular):
    """A mean rate within floating-point error of a half may round either way."""
    got = _rows(jobs.forecast_feature_history(spark, irregular).collect())
    expected = _rows(duck(irregular).execute(q.FORECAST_FEATURE_HISTORY_SQL).fetchall())
    assert _same([r[:5] + r[6:] for r in got], [r[:5] + r[6:] for r in expected])
    rates = [(a[5], b[5]) for a, b in zip(got, expected) if a[5] != b[5]]
    assert all(abs(a - b) == 1 for a, b in rates)
    assert len(rates) < len(got) / 100
