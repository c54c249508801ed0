"""Weather stages: yearly views, the city station's temperatures and their gap-filled join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheltercast.operators.fill import (
    entity_date_spine,
    impute_from_preceding,
    join_daily_covariates,
)
from sheltercast.operators.sets import union_distinct
from sheltercast.schemas import MISSING_TEMPERATURE, TEMPERATURE_COLUMNS, WEATHER_INTEGRATED_COLUMNS, WEATHER_SCHEMA

TEMPERATURE_SOURCES = (("temp_min", "min"), ("temp_max", "max"), ("temp_avg", "temp"))


def weather_view(shard: DataFrame) -> DataFrame:
    """The 33 standard daily-summary columns of one yearly shard, every row kept."""
    return shard.select(*WEATHER_SCHEMA.fieldNames())


def station_weather(shards: Sequence[DataFrame], station: str) -> DataFrame:
    """Distinct (date, min, max, mean temperature) of one station over all shards.

    The station filter and the four columns reach each Parquet scan.  Values pass
    through unchanged, missing-value codes included; two different readings of
    one date both stay.  Rows come in ascending date order.
    """
    picked = [
        s.where(F.col("stn") == F.lit(station)).select(
            "date", *[F.col(src).alias(out) for out, src in TEMPERATURE_SOURCES]
        )
        for s in shards
    ]
    return union_distinct(picked).orderBy("date")


def fill_key_date_weather(
    flagged: DataFrame, weather: DataFrame, rows: int = 2, broadcast: bool | None = None
) -> DataFrame:
    """Temperatures on every observed (pkey, night), gaps filled from earlier nights.

    A night with k readings gives k spine rows.  Missing temperatures take the
    mean of the two preceding spine rows of the same key (see
    ``impute_from_preceding``).  Null keys are left out.
    """
    spine = entity_date_spine(flagged, "pkey", "occupancy_date")
    with_weather = join_daily_covariates(
        spine, weather, "occupancy_date", "date", TEMPERATURE_COLUMNS, broadcast=broadcast
    )
    filled = impute_from_preceding(
        with_weather,
        "pkey",
        "occupancy_date",
        TEMPERATURE_COLUMNS,
        rows,
        tiebreak=TEMPERATURE_COLUMNS,
    )
    return filled.select("pkey", "occupancy_date", *TEMPERATURE_COLUMNS)


def complete_reading_dates(weather: DataFrame) -> DataFrame:
    """Dates whose every reading has all three temperatures: filling never changes them."""
    complete = F.col("temp_min").isNotNull() & F.col("temp_max").isNotNull() & F.col("temp_avg").isNotNull()
    return (
        weather.groupBy("date")
        .agg(F.min(complete.cast("int")).alias("__complete"))
        .where(F.col("__complete") == 1)
        .select(F.col("date").alias("__complete_date"))
    )


def integrate_weather(
    flagged: DataFrame,
    filled: DataFrame,
    weather: DataFrame | None = None,
    broadcast_weather: bool = False,
    broadcast_gaps: bool | None = None,
) -> DataFrame:
    """Every flagged row with the filled temperatures of its (pkey, night).

    Rows with a null key never match and appear once with null temperatures.

    Given the station ``weather`` (small enough to broadcast), rows on nights
    whose readings are complete take those readings through a broadcast join:
    filling leaves such nights unchanged.  Only rows on the remaining nights take
    the filled (pkey, night) temperatures.  Where these fit a broadcast too, the
    flagged rows are read once and never shuffled; else only rows on those nights are.
    """
    keyed = flagged.where(F.col("pkey").isNotNull())
    if weather is None or not broadcast_weather:
        unkeyed = flagged.where(F.col("pkey").isNull()).withColumns(
            {c: F.lit(None).cast("double") for c in TEMPERATURE_COLUMNS}
        )
        joined = keyed.join(filled, ["pkey", "occupancy_date"], "left")
        return joined.unionByName(unkeyed).select(*WEATHER_INTEGRATED_COLUMNS)
    complete = F.broadcast(complete_reading_dates(weather))
    readings = weather.join(complete, weather["date"] == complete["__complete_date"], "left_semi").select(
        F.col("date").alias("__w_date"), *TEMPERATURE_COLUMNS
    )
    night = F.when(F.col("pkey").isNotNull(), F.col("occupancy_date"))
    observed = flagged.join(F.broadcast(readings), night == F.col("__w_date"), "left")
    gaps = gap_fills(filled, weather)
    if broadcast_gaps:
        fills = F.broadcast(gaps.select(
            F.col("pkey").alias("__pkey"), F.col("occupancy_date").alias("__night"), *[F.col(c).alias(f"__{c}") for c in TEMPERATURE_COLUMNS]
        ))
        both = observed.join(fills, (F.col("pkey") == F.col("__pkey")) & (F.col("occupancy_date") == F.col("__night")), "left")
        return both.withColumns({c: F.coalesce(c, f"__{c}") for c in TEMPERATURE_COLUMNS}).select(*WEATHER_INTEGRATED_COLUMNS)
    on_gaps = keyed.join(complete, keyed["occupancy_date"] == complete["__complete_date"], "left_anti")
    imputed = on_gaps.join(gaps, ["pkey", "occupancy_date"], "left")
    settled = observed.where(F.col("__w_date").isNotNull() | F.col("pkey").isNull()).drop("__w_date")
    return settled.unionByName(imputed).select(*WEATHER_INTEGRATED_COLUMNS)


def gap_fills(filled: DataFrame, weather: DataFrame) -> DataFrame:
    """Filled (pkey, night) temperatures on nights without complete readings."""
    complete = F.broadcast(complete_reading_dates(weather))
    return filled.join(
        complete, filled["occupancy_date"] == complete["__complete_date"], "left_anti"
    )


def weather_conflicts(shards: Sequence[DataFrame]) -> DataFrame:
    """Station-days holding two or more different (temp, min, max) readings.

    Readings are first reduced to distinct triples per station-day with their row
    counts, so a heavily repeated reading is combined before any shuffle.
    """
    rows = None
    for s in shards:
        part = s.select("stn", "date", "temp", "min", "max")
        rows = part if rows is None else rows.unionByName(part)
    triples = rows.groupBy("stn", "date", "temp", "min", "max").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return (
        triples.groupBy("stn", "date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("readings"),
            F.sum("__n").cast("long").alias("rows"),
        )
        .where(F.col("readings") >= 2)
    )


#: Days that a station must share with the city's to stand in for it.
SHARED_DAYS = 30


def complete_station_weather(shards: Sequence[DataFrame], station: str) -> DataFrame:
    """The station's daily temperatures without gaps: missing ones are estimated from the station most like it.

    Likeness is the correlation over days on which both have a value.  For a missing value,
    the most alike station with one that day gives it, through the line fitted over the shared days.
    ``estimated`` counts a day's estimates; where no station can stand in the value is null.
    """
    rows = reduce(DataFrame.unionByName, [s.select("stn", "date", "min", "max", "temp") for s in shards])
    values = (
        rows.select("stn", "date", F.explode(F.create_map(*[c for name, source in TEMPERATURE_SOURCES for c in (F.lit(name), source)])).alias("measure", "value"))
        .where(F.col("value") != MISSING_TEMPERATURE).distinct()
        .groupBy("stn", "date", "measure").agg(F.avg("value").alias("value"))
    )
    city = values.where(F.col("stn") == station).select("date", "measure", F.col("value").alias("city"))
    beside = values.where(F.col("stn") != station).join(city, ["date", "measure"], "left")
    lines = beside.where(F.col("city").isNotNull()).groupBy("stn", "measure").agg(
        F.count("*").alias("days"), F.corr("city", "value").alias("likeness"), F.regr_slope("city", "value").alias("slope"), F.regr_intercept("city", "value").alias("start"),
        ((F.min("city") < F.max("city")) & (F.min("value") < F.max("value"))).alias("varies"),
    ).where((F.col("days") >= SHARED_DAYS) & F.col("varies"))
    estimates = beside.where(F.col("city").isNull()).join(lines, ["stn", "measure"]).groupBy("date", "measure").agg(
        F.min(F.struct(-F.col("likeness"), "stn", (F.col("start") + F.col("slope") * F.col("value")).alias("value")))["value"].alias("value")
    )
    found = city.select("date", "measure", F.col("city").alias("value"), F.lit(0).alias("estimate")).unionByName(estimates.withColumn("estimate", F.lit(1)))
    days = rows.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    daily = found.groupBy("date").agg(*[F.max(F.when(F.col("measure") == n, F.col("value"))).alias(n) for n in TEMPERATURE_COLUMNS], F.sum("estimate").alias("estimated"))
    return days.join(daily, "date", "left").select("date", *TEMPERATURE_COLUMNS, F.coalesce("estimated", F.lit(0)).cast("long").alias("estimated"))
