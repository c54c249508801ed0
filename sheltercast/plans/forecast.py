"""Forecast stages: horizon, trailing averages, cohort attributes and feature rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheltercast.operators.trailing import trailing_averages as _trailing
from sheltercast.schemas import ATTRIBUTE_COLUMNS, FORECAST_FEATURE_COLUMNS

TRAILING_SOURCES = (
    ("capacity_actual", "avg_capacity_actual_l7d"),
    ("occupied", "avg_occupied_l7d"),
    ("occupancy_rate", "avg_occupancy_rate_l7d"),
)


def latest_night(history: DataFrame) -> Column:
    """The latest occupancy night over all rows, null keys included, as a scalar subquery."""
    return history.agg(F.max("occupancy_date")).scalar()


def anchor_date(history: DataFrame, forecast_day: dt.date) -> Column:
    """The night before the horizon: yesterday if the data ends earlier, else the latest night.

    Computed in one scalar subquery over the history's date column.
    """
    latest = F.max("occupancy_date")
    today = F.lit(forecast_day)
    return history.agg(F.when(today > latest, F.date_sub(today, 1)).otherwise(latest)).scalar()


def forecast_horizon(history: DataFrame, forecast_day: dt.date, horizon: int = 5) -> DataFrame:
    """One row per future night: horizon_day 1..horizon and its date after the anchor."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    anchor = anchor_date(history, forecast_day)
    days = history.sparkSession.range(1, horizon + 1, numPartitions=1)
    return days.select(
        F.col("id").cast("int").alias("horizon_day"),
    ).select(
        "horizon_day",
        F.date_add(anchor, F.col("horizon_day")).alias("occupancy_date"),
        anchor.alias("anchor_date"),
    )


def trailing_averages(history: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Per key: latest night, start of the trailing window and rounded means inside it."""
    return _trailing(history, "pkey", "occupancy_date", TRAILING_SOURCES, lookback_days)


def cohort_attributes(history: DataFrame) -> DataFrame:
    """Distinct (pkey, 22 attributes) rows of cohort keys: one per descriptive variant."""
    return (
        history.where(F.col("model_cohort_adj") == 1)
        .select("pkey", *ATTRIBUTE_COLUMNS)
        .distinct()
    )


def forecast_features(
    history: DataFrame,
    forecast_day: dt.date,
    horizon: int = 5,
    lookback_days: int = 7,
    attributes: DataFrame | None = None,
    averages: DataFrame | None = None,
) -> DataFrame:
    """Future rows for cohort keys: each attribute variant times each horizon night.

    The horizon nights are generated per row from the anchor (a scalar
    subquery), so no cross join is needed.  Trailing averages are joined per key.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    attrs = attributes if attributes is not None else cohort_attributes(history)
    avgs = averages if averages is not None else trailing_averages(history, lookback_days)
    anchor = anchor_date(history, forecast_day)
    joined = attrs.join(
        avgs.select("pkey", *[out for _, out in TRAILING_SOURCES]), ["pkey"], "left"
    )
    ahead = joined.withColumn("__day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.withColumn("occupancy_date", F.date_add(anchor, F.col("__day"))).select(
        *FORECAST_FEATURE_COLUMNS
    )


def attribute_variants(attributes: DataFrame) -> DataFrame:
    """Cohort keys with two or more descriptive variants, and how many."""
    return (
        attributes.groupBy("pkey")
        .agg(F.count(F.lit(1)).cast("long").alias("variants"))
        .where(F.col("variants") >= 2)
    )


def stale_cohort_keys(cohort: DataFrame, history: DataFrame, max_days_behind: int = 7) -> DataFrame:
    """Those ``cohort_keys`` whose latest night lies more than a week before the latest night of ``history``."""
    behind = F.datediff(latest_night(history), F.col("last_date")).cast("int")
    return cohort.select("pkey", "last_date", behind.alias("days_behind")).where(F.col("days_behind") > max_days_behind)


def forecast_feature_history(
    integrated: DataFrame, horizon: int = 5, lookback_days: int = 7
) -> DataFrame:
    """What was known on every past night beside what each of the next nights brought.

    One row per cohort key, night B it reported and ``horizon_day`` h with an occupied
    count on B + h.  The averages are those of ``trailing_averages`` were B the key's
    latest night.  Rows are summed per (key, night) first, so one window over at most one
    row per night gives both the averages and the outcomes.
    """
    measures = dict(TRAILING_SOURCES)
    sums = [F.sum(F.col(c).cast("double")).alias(f"__s_{c}") for c in measures]
    counts = [F.count(c).alias(f"__n_{c}") for c in measures]
    daily = (
        integrated.where(F.col("pkey").isNotNull())
        .groupBy("pkey", "occupancy_date")
        .agg(*sums, *counts, F.max("occupied").alias("__occupied"), F.max("model_cohort_adj").alias("__cohort"))
        .withColumn("__day", F.unix_date("occupancy_date"))
    )
    key = Window.partitionBy("pkey")
    nights = key.orderBy("__day")
    before = nights.rangeBetween(-lookback_days, 0)
    means = []
    for c, name in measures.items():
        n = F.sum(f"__n_{c}").over(before)
        means.append(F.when(n > 0, F.round(F.sum(f"__s_{c}").over(before) / n, 0)).alias(name))
    outcomes = F.array(*[
        F.struct(F.lit(h).cast("long").alias("horizon_day"), F.max("__occupied").over(nights.rangeBetween(h, h)).alias("occupied"))
        for h in range(1, horizon + 1)
    ])
    return (
        daily.select("pkey", "occupancy_date", *means, outcomes.alias("__next"), F.max("__cohort").over(key).alias("__cohort"))
        .where(F.col("__cohort") == 1)
        .withColumn("__next", F.explode("__next"))
        .where(F.col("__next.occupied").isNotNull())
        .select(
            "pkey", F.date_add("occupancy_date", F.col("__next.horizon_day").cast("int")).alias("occupancy_date"),
            "__next.horizon_day", *measures.values(), F.col("__next.occupied").cast("long").alias("occupied"),
        )
    )
