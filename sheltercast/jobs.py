"""Runnable jobs: one function per published table or report.

Each job takes a Spark session and the folder holding the extracts
(``occupancy_<year>.parquet``, ``weather_<year>.parquet``,
``occupancy_predictions.parquet``), runs the stages it needs through a
``LayeredBuild`` (storing the layers those stages own) and returns the result
as a DataFrame.  ``as_of`` pins the build clock; see ``functions.clock``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheltercast.operators.sets import union_distinct
from sheltercast.plans import forecast as fc
from sheltercast.plans import monitoring as mon
from sheltercast.plans import occupancy as occ
from sheltercast.plans import predictions as pred
from sheltercast.plans import programs as prog
from sheltercast.plans import sectors as sec
from sheltercast.plans import weather as wx
from sheltercast.plans.build import LayeredBuild


_SHARED: dict[str, LayeredBuild] = {}


@contextmanager
def shared_build(spark: SparkSession, folder: str, as_of=None) -> Iterator[LayeredBuild]:
    """Within the block, jobs over ``folder`` reuse one build.

    Each stage is then built and stored once however many jobs need it, which
    suits running several reports in one session.  Outside the block every job
    starts a build of its own.
    """
    build = LayeredBuild(spark, folder, as_of=as_of)
    previous = _SHARED.get(folder)
    _SHARED[folder] = build
    try:
        yield build
    finally:
        if previous is None:
            _SHARED.pop(folder, None)
        else:
            _SHARED[folder] = previous


def _build(spark: SparkSession, folder: str, as_of=None) -> LayeredBuild:
    shared = _SHARED.get(folder)
    if shared is not None and shared.spark is spark and as_of is None:
        return shared
    return LayeredBuild(spark, folder, as_of=as_of)


# -- published layers ---------------------------------------------------------
def clean_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Merged occupancy extracts with one family of measures (stored in ``clean``)."""
    return _build(spark, folder).clean()


def weather_year_view(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """One year's all-station weather under the view name ``weather_view_<year>``."""
    b = _build(spark, folder)
    return b.weather_views()[b.years.index(year)]


def station_weather(spark: SparkSession, folder: str) -> DataFrame:
    """City station temperatures over both years, read through the yearly views."""
    return _build(spark, folder).station_weather().orderBy("date")


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Integer dictionary of the five categorical columns (stored in ``clean``)."""
    return _build(spark, folder).dictionary()


def flag_cohort(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Entity keys and cohort flags, with the year fan-out of the coverage join."""
    return _build(spark, folder, as_of).flagged()


def flag_cohort_scoped(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Cohort flagging with each lookup limited to its own column's entries."""
    return _build(spark, folder, as_of).flagged(scoped=True)


def flag_cohort_match_year(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Cohort flagging with each row joined to its own year's coverage only."""
    return _build(spark, folder, as_of).flagged(match_year=True)


def flag_cohort_corrected(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Cohort flagging with both corrections: one row per clean occupancy row."""
    return _build(spark, folder, as_of).flagged(scoped=True, match_year=True)


def key_year_coverage(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Distinct nights, share of the year and cohort flag per entity key and year."""
    return _build(spark, folder, as_of).key_year_coverage()


def approx_key_year_coverage(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Key-year coverage from approximate distinct counts of nights."""
    b = _build(spark, folder, as_of)
    return b.every_key(occ.approx_key_year_coverage(b.encoded(scoped=True), b.coverage_day, threshold=b.threshold, **b.coverage_years))


def cohort_keys(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Keys that enter forecasting, with their reporting span."""
    b = _build(spark, folder, as_of)
    return b.every_key(b.one_key_cohort())


def incomplete_key_rows(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Flagged rows missing each of the nine key ids."""
    return occ.incomplete_key_rows(_build(spark, folder, as_of).wide_flagged_rows())


def dictionary_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Category texts that match several dictionary entries ignoring case."""
    return occ.dictionary_collisions(_build(spark, folder).dictionary())


def integrate_weather(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Flagged occupancy rows with gap-filled city temperatures (stored in ``features``)."""
    return _build(spark, folder, as_of).integrated()


def key_date_weather(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Gap-filled temperatures per observed (pkey, night)."""
    return _build(spark, folder, as_of).key_date_weather()


def trailing_averages(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per key: latest night and rounded eight-date means of capacity, occupancy and rate."""
    b = _build(spark, folder, as_of)
    return b.every_key(fc.trailing_averages(b.one_key_history()))


def forecast_horizon(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The five future nights the forecast covers."""
    b = _build(spark, folder, as_of)
    return fc.forecast_horizon(b.records(), b.forecast_day)


def cohort_attributes(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Distinct descriptive variants of cohort keys."""
    b = _build(spark, folder, as_of)
    return b.every_key(b.one_key_attributes())


def attribute_variants(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Cohort keys with more than one descriptive variant."""
    b = _build(spark, folder, as_of)
    return b.every_key(fc.attribute_variants(b.one_key_attributes()))


def stale_cohort_keys(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Cohort keys whose latest report lies more than a week behind the data."""
    b = _build(spark, folder, as_of)
    return b.every_key(fc.stale_cohort_keys(b.one_key_cohort(), b.records()))


def forecast_features(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Five future nights per cohort variant with trailing averages (stored in ``features``)."""
    return _build(spark, folder, as_of).forecast_features()


def rank_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct forecast log rows ranked per key from the newest run (stored in ``prediction``)."""
    return _build(spark, folder).ranked()


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest run's predictions for each key."""
    return pred.latest_predictions(_build(spark, folder).ranked())


def prediction_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per forecasting run."""
    return pred.prediction_run_summary(_build(spark, folder).ranked())


def prediction_accuracy(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Forecast error against later reported nights, per model and horizon."""
    b = _build(spark, folder, as_of)
    nights = pred.reported_nights(b.encoded(scoped=True), since=b.ranked())
    return pred.prediction_accuracy(b.ranked(), b.every_key(nights, among=b.ranked()))


def prediction_time_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each run-time spelling and its parse; unparseable rows are set aside."""
    b = _build(spark, folder)
    b.time_rejects()
    return pred.prediction_time_check(b.prediction_log())


def orphan_prediction_keys(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Log keys that the current build does not produce."""
    b = _build(spark, folder, as_of)
    return pred.orphan_prediction_keys(b.prediction_log(), b.entity_keys())


# -- monitoring ---------------------------------------------------------------
def daily_sector_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly capacity and occupancy per folded client sector, records counted once."""
    return mon.daily_sector_occupancy(_build(spark, folder).occupancy_shards())


def daily_occupancy_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly system totals beside the city station's temperatures."""
    b = _build(spark, folder)
    weather = b.station_weather()
    return mon.daily_occupancy_weather(b.occupancy_shards(), weather, broadcast=b.fits_broadcast(weather))


def approx_daily_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct programs reporting each night."""
    return mon.approx_daily_programs(_build(spark, folder).occupancy_shards())


def occupancy_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, within an extract or across extracts."""
    b = _build(spark, folder)
    return mon.occupancy_duplicates(list(zip([str(y) for y in b.years], b.occupancy_shards())))


def occupancy_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each quality rule per extract; failing rows go to a quarantine table."""
    b = _build(spark, folder)
    return mon.quality_report(b.quarantine(), [f"occupancy_{y}" for y in b.years])


def weather_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days with two or more different readings."""
    return wx.weather_conflicts(_build(spark, folder).weather_shards())


def build_all_layers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Run the whole build, storing every layer; returns each stored table's row count."""
    return _build(spark, folder, as_of).build_all()


# -- programs and sectors -----------------------------------------------------
def program_capacity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Nights on which a program's capacity changed, and by how much."""
    return prog.program_capacity_changes(mon.distinct_records(_build(spark, folder).occupancy_shards()))


def program_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each program's names, site and categories with the dates every version holds."""
    return prog.program_history(_build(spark, folder).occupancy_shards())


def expected_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Places to expect free per program on the coming nights."""
    b = _build(spark, folder)
    return prog.expected_vacancies(b.ranked(), mon.distinct_records(b.occupancy_shards()))


def predictions_with_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged prediction with its program's names, site and categories as of the run."""
    b = _build(spark, folder)
    return prog.predictions_with_attributes(b.ranked(), prog.program_history(b.occupancy_shards()))


def program_month_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many programs report in both of any two months, from one stored summary per month."""
    b = _build(spark, folder)
    nights = union_distinct([s.select("program_id", "occupancy_date") for s in b.occupancy_shards()])
    return prog.program_month_overlap(b.warehouse.replace(prog.monthly_programs(nights), "features", "monthly_programs"))


def monthly_occupancy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Low, middle and high occupancy per month and sector, from one stored summary per night and sector."""
    b = _build(spark, folder)
    nightly = sec.nightly_rates(mon.distinct_records(b.occupancy_shards()))
    return sec.monthly_occupancy_quantiles(b.warehouse.replace(nightly, "features", "nightly_rates"))


def complete_station_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The city station's daily temperatures with gaps estimated from the station most like it."""
    b = _build(spark, folder)
    return wx.complete_station_weather(b.weather_shards(), b.station)


def occupancy_outlook(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Places expected to be occupied on the coming nights per program, sector and city."""
    b = _build(spark, folder, as_of)
    records = mon.distinct_records(b.occupancy_shards())
    return prog.occupancy_outlook(records, prog.expected_vacancies(b.ranked(), records), fc.forecast_horizon(b.records(), b.forecast_day))


def rekey_predictions(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The forecast log under the entity keys of the current build."""
    b = _build(spark, folder, as_of)
    last = b.encoded(scoped=True).groupBy("pkey").agg(F.max("occupancy_date").alias("occupancy_date"))
    return pred.rekey_predictions(b.ranked(), b.every_key(last))


def sector_occupancy_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly occupancy percent per client sector and its change from the week before."""
    return sec.sector_occupancy_weekly(mon.distinct_records(_build(spark, folder).occupancy_shards()))


def sector_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the people sheltered per sector move with the city's temperatures."""
    b = _build(spark, folder)
    return sec.sector_weather_correlation(mon.daily_sector_occupancy(b.occupancy_shards()), b.station_weather())


def occupancy_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How temperature, capacity, weekends and trend together explain the places occupied per sector."""
    b = _build(spark, folder)
    return sec.occupancy_factors(mon.daily_sector_occupancy(b.occupancy_shards()), b.station_weather())


def occupancy_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Nights from which a program's occupancy stays at a different level."""
    return prog.occupancy_level_shifts(mon.distinct_records(_build(spark, folder).occupancy_shards()))


def forecast_vs_actual_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's newest predictions beside the nights since reported."""
    b = _build(spark, folder)
    nights = pred.reported_nights(b.encoded(scoped=True), since=b.ranked())
    return pred.forecast_vs_actual_latest(pred.latest_predictions(b.ranked()), b.every_key(nights, among=b.ranked()))


def forecast_feature_history(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Training table: trailing averages known on every past night and the five nights after it."""
    b = _build(spark, folder, as_of)
    return b.warehouse.replace(b.every_key(fc.forecast_feature_history(b.one_key_history())), "features", "forecast_feature_history")


def extend_category_dictionary(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Add the category values of ``occupancy_<year>`` to the stored dictionary; ids once given stay."""
    b = LayeredBuild(spark, folder, years=(year,))
    stored = b.warehouse.table("clean", "category_dictionary")
    extended = occ.extend_category_dictionary(stored, b.occupancy_shards()[0])
    return b.warehouse.replace(extended, "clean", "category_dictionary")


# -- streams ------------------------------------------------------------------
def clean_occupancy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Merged occupancy table maintained from extract files as they arrive."""
    from sheltercast.streaming.occupancy import run_clean_occupancy

    return run_clean_occupancy(spark, folder)


def program_coverage_stream(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Running distinct nights per program and year, and its share of the year."""
    from sheltercast.streaming.occupancy import run_program_coverage

    return run_program_coverage(spark, folder, _build(spark, folder, as_of).instant)


def silent_programs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One alert for every time a program misses three nights or more, as occupancy files arrive."""
    from sheltercast.streaming.occupancy import run_silent_programs

    return run_silent_programs(spark, folder)


def station_weather_stream(spark: SparkSession, folder: str) -> DataFrame:
    """City station temperatures maintained from weather files as they arrive."""
    from sheltercast.streaming.weather import run_station_weather

    return run_station_weather(spark, folder)


def latest_predictions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's newest-run predictions, kept current as the log grows."""
    from sheltercast.streaming.predictions import run_latest_predictions

    return run_latest_predictions(spark, folder)


# -- forecaster ---------------------------------------------------------------
def train_occupancy_forecaster(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Fit the occupancy forecaster on the weather-integrated history, in which every entity counts once.

    Returns its held-out report: test and training pairs, mean absolute error
    beside the trailing-mean baseline, the residual quantiles of the 80% band, and
    where the fitted model is saved.  The report is stored as ``models.occupancy_forecaster``.
    """
    from sheltercast.plans.forecaster import train_forecaster

    b = _build(spark, folder, as_of)
    model, report = train_forecaster(
        b.forecaster_history(), store=lambda pairs: b.warehouse.replace(pairs, "models", "training_pairs")
    )
    path = b.warehouse.location("models", "fitted_forecaster")
    model.write().overwrite().save(path)
    return b.warehouse.replace(report.withColumn("model_path", F.lit(path)), "models", "occupancy_forecaster")


def score_forecast_features(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Forecast every forecast-feature row, add the rows to the log of scored runs and return that log.

    The forecaster trained last is used; where there is none, one is trained first.  A run
    scored again for the same time replaces its earlier rows.  Ranking the log with
    ``rank_predictions`` makes these runs compete with the external ones.
    """
    from pyspark.ml import PipelineModel

    from sheltercast.plans.forecaster import add_run, score_features

    b = _build(spark, folder, as_of)
    if spark.catalog.tableExists("models.occupancy_forecaster"):
        trained = b.warehouse.table("models", "occupancy_forecaster").first()
    else:
        trained = train_occupancy_forecaster(spark, folder, as_of).first()
    features = fc.forecast_features(b.one_key_history(), b.forecast_day, attributes=b.one_key_attributes())
    rows = score_features(
        PipelineModel.load(trained["model_path"]), features, b.forecaster_history(), b.forecast_day, b.instant,
        trained["residual_q10"] or 0.0, trained["residual_q90"] or 0.0,
    )
    return add_run(b.every_key(rows), f"{b.warehouse.root}/prediction/scored_runs", b.instant)


def occupancy_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows that break a quality rule, with their file and rule."""
    return _build(spark, folder).quarantine()


def run_time_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast log rows whose run time does not parse."""
    return _build(spark, folder).time_rejects()
