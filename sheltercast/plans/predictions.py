"""Stages over the external forecast log: ranking, latest runs, run summaries and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheltercast.functions import parse_run_time, try_parse_run_time
from sheltercast.operators.ranking import rank_by_recency


def rank_predictions(log: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Distinct log rows with their parsed run time and recency rank per key.

    Rows equal in every column are kept once; every rank is kept, so callers pick
    ``pred_rank = 1`` for the newest run.  Text that does not parse fails.
    """
    distinct = log.distinct()
    parsed = distinct.withColumn("pred_time_dt", parse_run_time("pred_time"))
    ranked = rank_by_recency(parsed, "pkey", "pred_time_dt", "pred_rank", broadcast=broadcast)
    return ranked.select(*log.columns, "pred_time_dt", "pred_rank")


def latest_predictions(ranked: DataFrame) -> DataFrame:
    """Rows of each key's newest run (all rows of a key whose times are all null)."""
    return ranked.where(F.col("pred_rank") == 1)


def prediction_run_summary(ranked: DataFrame) -> DataFrame:
    """One line per run time: distinct rows, keys, first and last target night, models."""
    return ranked.groupBy("pred_time_dt").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("pkey").cast("long").alias("keys"),
        F.min("occupancy_date").alias("first_target"),
        F.max("occupancy_date").alias("last_target"),
        F.countDistinct("model_name").cast("long").alias("models"),
    )


def prediction_accuracy(ranked: DataFrame, flagged: DataFrame) -> DataFrame:
    """Error of logged predictions against later reported occupancy, per model and horizon.

    The actual of a (pkey, night) is its largest reported occupied count.
    """
    actuals = (
        flagged.where(F.col("pkey").isNotNull())
        .groupBy("pkey", "occupancy_date")
        .agg(F.max("occupied").cast("double").alias("__actual"))
        .where(F.col("__actual").isNotNull())
    )
    pairs = ranked.where(F.col("pred_occupied").isNotNull()).join(
        actuals, ["pkey", "occupancy_date"], "inner"
    )
    err = F.col("pred_occupied") - F.col("__actual")
    covered = F.col("__actual").between(F.col("pred_lower_80"), F.col("pred_upper_80"))
    return pairs.groupBy("model_name", "horizon_day").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(F.when(covered, F.lit(1.0)).otherwise(F.lit(0.0))).alias("covered_80"),
    )


def reported_nights(keyed: DataFrame, since: DataFrame) -> DataFrame:
    """The largest reported occupied count of every (pkey, night) from the first run or target night of the log ``since``."""
    first = since.agg(F.min(F.least("occupancy_date", F.to_date("pred_time_dt")))).scalar()
    return keyed.where(F.col("occupancy_date") >= first).where(F.col("pkey").isNotNull()).groupBy("pkey", "occupancy_date").agg(F.max("occupied").alias("occupied"))


def forecast_vs_actual_latest(latest: DataFrame, keyed: DataFrame) -> DataFrame:
    """Each key's newest predictions beside what was reported, then reported nights nobody forecast.

    The actual of a (pkey, night) is its largest reported occupied count.  Nights after a
    key's newest run that the run has no row for carry only the key, night, run time and
    actual, so a model that stopped shows.
    """
    actuals = (
        keyed.where(F.col("pkey").isNotNull())
        .groupBy("pkey", "occupancy_date")
        .agg(F.max("occupied").cast("long").alias("actual_occupied"))
        .where(F.col("actual_occupied").isNotNull())
    )
    actual = F.col("actual_occupied")
    bounds = F.col("pred_lower_80").isNotNull() & F.col("pred_upper_80").isNotNull()
    forecast = latest.join(actuals, ["pkey", "occupancy_date"], "left").select(
        "pkey", "occupancy_date", "pred_time_dt", "model_name", "horizon_day",
        "pred_occupied", "pred_lower_80", "pred_upper_80", "actual_occupied",
        (F.col("pred_occupied") - actual).alias("error"),
        F.when(bounds, actual.between(F.col("pred_lower_80"), F.col("pred_upper_80"))).alias("in_band"),
    )
    runs = latest.groupBy("pkey").agg(F.max("pred_time_dt").alias("pred_time_dt"))
    missed = (
        actuals.join(runs, "pkey")
        .where(F.col("occupancy_date") > F.to_date("pred_time_dt"))
        .join(latest.select("pkey", "occupancy_date"), ["pkey", "occupancy_date"], "left_anti")
    )
    return forecast.unionByName(missed, allowMissingColumns=True)


def prediction_time_check(log: DataFrame) -> DataFrame:
    """Every distinct run-time spelling, what it parses to, whether it parses, and its rows."""
    spellings = log.groupBy("pred_time").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    parsed = try_parse_run_time("pred_time")
    return spellings.select(
        "pred_time",
        parsed.alias("pred_time_dt"),
        (F.col("pred_time").isNull() | parsed.isNotNull()).alias("ok"),
        "rows",
    )


def unparsed_run_times(log: DataFrame) -> DataFrame:
    """Log rows whose run time text does not parse, to be set aside."""
    return log.where(F.col("pred_time").isNotNull() & try_parse_run_time("pred_time").isNull())


def orphan_prediction_keys(log: DataFrame, flagged: DataFrame) -> DataFrame:
    """Log keys that no current build produces, with their rows and latest run time."""
    produced = flagged.where(F.col("pkey").isNotNull()).select("pkey").distinct()
    per_key = (
        log.where(F.col("pkey").isNotNull())
        .groupBy("pkey")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.max(try_parse_run_time("pred_time")).alias("last_run_time"),
        )
    )
    return per_key.join(produced, ["pkey"], "left_anti")


def rekey_predictions(ranked: DataFrame, encoded: DataFrame) -> DataFrame:
    """Every prediction with the entity key that the current build gives its program.

    Of a program's current keys, the one that agrees with the logged key in most of the
    nine parts counts; then the one reported last, then the first in code point order.
    """
    def parts(key: str) -> Column:
        found = F.split(key, "-", -1)
        return F.when(F.size(found) == 9, found)

    current = encoded.where(F.col("pkey").isNotNull()).groupBy(F.col("pkey").alias("current_pkey")).agg(F.max("occupancy_date").alias("last"))
    current = current.withColumn("now", parts("current_pkey")).withColumn("program", F.col("now")[3])
    logged = ranked.select("pkey").distinct().withColumn("then", parts("pkey")).withColumn("program", F.col("then")[3])
    equal = F.size(F.filter(F.zip_with("then", "now", lambda a, b: a == b), lambda same: same)).cast("long")
    best = F.min(F.struct((-equal).alias("less"), F.date_diff(F.lit("9999-01-01").cast("date"), "last"), "current_pkey")).alias("best")
    found = logged.join(current, "program").groupBy("pkey").agg(best).select("pkey", "best.current_pkey", (-F.col("best.less")).alias("equal_parts"))
    return ranked.drop("pred_rank").join(found, "pkey", "left")
