"""Reports per entity key work on one key of each entity and give rows for all its keys."""

import datetime as dt

import pytest

from sheltercast import jobs
from sheltercast.operators.coverage import days_open
from sheltercast.schemas import PREDICTION_SCHEMA
from tests.conftest import occupancy_rows, weather_rows

AS_OF = "2023-11-15 12:00:00"
REPORTS = [
    "trailing_averages",
    "attribute_variants",
    "forecast_feature_history",
    "cohort_attributes",
    "forecast_features",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One program on every night of both years, its sector spelt in two ways and its name changed once."""
    folder = str(tmp_path_factory.mktemp("one-key"))
    for year, nights in ((2022, 365), (2023, 318)):
        days = [dt.date(year, 1, 1) + dt.timedelta(n) for n in range(nights)]
        rows = [{"x_id": i, "occupancy_date": d, "sector": ("Men", "men")[i % 2], "program_name": f"Program {year}"} for i, d in enumerate(days)]
        occupancy_rows(spark, rows).write.parquet(f"{folder}/occupancy_{year}.parquet")
        weather_rows(spark, [{"date": d, "min": 1.0, "max": 3.0, "temp": 2.0} for d in days[:-9]]).write.parquet(f"{folder}/weather_{year}.parquet")
    forecast = ("1-10-100-1000-1-1-1-1-1", dt.date(2023, 10, 2), "2023-10-01 07:35 AM", 5.0, 4.0, 6.0, "model", 1)
    spark.createDataFrame([forecast], PREDICTION_SCHEMA).write.parquet(f"{folder}/occupancy_predictions.parquet")
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_covers_every_key_without_the_wide_tables(spark, folder, name):
    with jobs.shared_build(spark, folder, as_of=AS_OF) as build:
        keys = {r.pkey for r in getattr(jobs, name)(spark, folder).select("pkey").distinct().collect()}
        assert keys == {"1-10-100-1000-1-1-1-1-1", "1-10-100-1000-2-1-1-1-1"}
        assert not {"flagged", "integrated"} & build._done.keys()


def test_forecaster_trains_on_one_key_and_scores_every_key(spark, folder):
    with jobs.shared_build(spark, folder, as_of=AS_OF) as build:
        jobs.train_occupancy_forecaster(spark, folder)
        scored = jobs.score_forecast_features(spark, folder).where("pkey LIKE '1-10-100-1000-%'")
        assert {r.pkey for r in scored.select("pkey").distinct().collect()} == {"1-10-100-1000-1-1-1-1-1", "1-10-100-1000-2-1-1-1-1"}
        assert {r.pkey for r in build.forecaster_history().select("pkey").distinct().collect()} == {"1-10-100-1000-1-1-1-1-1"}
        assert not {"flagged", "integrated"} & build._done.keys()


@pytest.mark.parametrize("limit", ["2000000", "0"])
@pytest.mark.parametrize("match_year", [False, True])
def test_wide_tables_flag_each_entity_once(spark, folder, match_year, limit):
    spark.conf.set("sheltercast.broadcast.maxRows", limit)
    try:
        with jobs.shared_build(spark, folder, as_of=AS_OF) as build:
            stored, each_row = build.flagged(match_year=match_year), build.flagged_rows(match_year=match_year)
            assert stored.count() == each_row.count() == 2 * 683 * (1 if match_year else 2)
            assert stored.exceptAll(each_row).isEmpty()
            # two spellings with two keys each, in two years
            assert build._done["entity_flags" + "_match_year" * match_year].count() == 2 * 2 * 2
    finally:
        spark.conf.unset("sheltercast.broadcast.maxRows")


def test_weather_integration_needs_no_stored_cohort_table(spark, folder):
    with jobs.shared_build(spark, folder, as_of=AS_OF) as build:
        assert jobs.integrate_weather(spark, folder).count() == 2 * 2 * 683
        assert "flagged" not in build._done


def test_incomplete_keys_are_counted_from_entities(spark, folder):
    with jobs.shared_build(spark, folder, as_of=AS_OF) as build:
        assert {r.rows for r in jobs.incomplete_key_rows(spark, folder).collect()} == {0}
        assert build._done["entity_flags"].count() == 2 * 2 * 2


@pytest.mark.parametrize("name", [
    "stale_cohort_keys",
    "cohort_attributes",
    "cohort_keys",
    "key_year_coverage",
    "prediction_accuracy",
    "rekey_predictions",
    "category_dictionary",
    "orphan_prediction_keys",
    "key_date_weather",
    "forecast_vs_actual_latest",
    "forecast_features",
    "forecast_feature_history",
    "occupancy_outlook",
    "approx_key_year_coverage",
    "flag_cohort",
])
def test_report_reads_extracts_without_storing_the_clean_table(spark, folder, name):
    with jobs.shared_build(spark, folder, as_of=AS_OF) as build:
        getattr(jobs, name)(spark, folder).collect()
        assert "clean" not in build._done


def test_coverage_counts_every_night_once(spark):
    # the last day of a leap year, a repeated night and a row without a date
    nights = [dt.date(2023, 12, 31), dt.date(2024, 12, 31), dt.date(2024, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 3, 2), None]
    rows = spark.createDataFrame([("a", n) for n in nights] + [(None, nights[0])], "pkey string, night date")
    got = {r.year_date: (r.days_open, r.first_date, r.last_date) for r in days_open(rows, "pkey", "night").collect()}
    assert got == {2023: (1.0, nights[0], nights[0]), 2024: (3.0, nights[3], nights[1]), None: (1.0, None, None)}
