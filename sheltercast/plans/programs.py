"""Programs over time: capacity changes, versions of their attributes, places free on coming nights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheltercast.operators.sets import union_distinct

PROGRAM_ATTRIBUTES = (
    "organization_id", "organization_name", "shelter_id", "shelter_group", "location_id",
    "location_name", "location_address", "location_postal_code", "location_city", "location_province",
    "program_name", "sector", "program_model", "overnight_service_type", "program_area",
)


def program_of(pkey: str) -> Column:
    """The program id in an entity key; null for keys without nine parts or a whole number there."""
    parts = F.split(pkey, "-", -1)
    return F.when((F.size(parts) == 9) & parts[3].rlike("^[0-9]+$"), parts[3].try_cast("long"))


def nightly_capacity(records: DataFrame) -> DataFrame:
    """Capacity per program and night, over the nights that report any."""
    return (
        records.groupBy("program_id", "occupancy_date")
        .agg(F.sum("capacity_actual").cast("long").alias("capacity_actual"))
        .where(F.col("capacity_actual").isNotNull())
    )


def program_capacity_changes(records: DataFrame) -> DataFrame:
    """Nights on which a program's capacity differs from its nearest earlier night with a capacity."""
    w = Window.partitionBy("program_id").orderBy("occupancy_date")
    return (
        nightly_capacity(records)
        .withColumns({
            "previous_date": F.lag("occupancy_date").over(w),
            "previous_capacity": F.lag("capacity_actual").over(w),
        })
        .where(F.col("capacity_actual") != F.col("previous_capacity"))
        .select(
            "program_id", "occupancy_date", "previous_date", "previous_capacity", "capacity_actual",
            (F.col("capacity_actual") - F.col("previous_capacity")).alias("change"),
        )
    )


def program_history(shards: Sequence[DataFrame]) -> DataFrame:
    """Versions of each program's attributes with the first and last date each holds.

    Of several records of a night the one with the largest ``x_id`` counts.  A version
    ends the day before the next one starts; a program's last version is open.
    """
    rows = union_distinct([s.select("program_id", "occupancy_date", "x_id", *PROGRAM_ATTRIBUTES) for s in shards])
    nights = rows.groupBy("program_id", "occupancy_date").agg(F.max(F.struct("x_id", F.struct(*PROGRAM_ATTRIBUTES).alias("as_of"))).alias("record"))
    by_night = Window.partitionBy("program_id").orderBy("occupancy_date")
    starts = nights.select("program_id", "occupancy_date", "record.as_of").withColumn("__before", F.lag("as_of").over(by_night))
    starts = starts.where(~F.col("as_of").eqNullSafe(F.col("__before")))
    return starts.select(
        "program_id",
        F.col("occupancy_date").alias("valid_from"),
        F.date_sub(F.lead("occupancy_date").over(by_night), 1).alias("valid_to"),
        "as_of.*",
    )


def expected_vacancies(ranked: DataFrame, records: DataFrame) -> DataFrame:
    """Places to expect free per program on each night after the latest reported one.

    The newest forecast of a program and night counts, averaged over the program's keys,
    against the capacity of the program's latest night that has one.  Keys without nine
    parts or a whole program number are left out.
    """
    last_night = records.agg(F.max("occupancy_date")).scalar()
    forecasts = (
        ranked.where(F.col("pred_occupied").isNotNull() & (F.col("occupancy_date") > last_night))
        .withColumn("program_id", program_of("pkey"))
        .where(F.col("program_id").isNotNull())
        .groupBy("program_id", "occupancy_date", "pred_time_dt")
        .agg(F.avg("pred_occupied").alias("expected_occupied"))
        .groupBy("program_id", "occupancy_date")
        .agg(F.max(F.struct("pred_time_dt", "expected_occupied")).alias("newest"))
    )
    capacity = nightly_capacity(records).groupBy("program_id").agg(F.max_by("capacity_actual", "occupancy_date").alias("capacity_actual"))
    return forecasts.join(capacity, "program_id", "left").select(
        "program_id", "occupancy_date", "newest.*", "capacity_actual",
        (F.col("capacity_actual") - F.col("newest.expected_occupied")).alias("expected_free"),
    )


def predictions_with_attributes(ranked: DataFrame, history: DataFrame) -> DataFrame:
    """Every prediction with the version of its program's attributes that held on the day of its run.

    Versions are looked up for each program and day with a run, by one pass over both in
    order of time; predictions then meet exactly one row each.  Attributes are null where
    no version held.
    """
    rows = ranked.withColumns({"program_id": program_of("pkey"), "__day": F.to_date("pred_time_dt")})
    versions = history.select("program_id", F.col("valid_from").alias("__day"), F.struct("valid_from", *PROGRAM_ATTRIBUTES).alias("version"))
    days = rows.where(F.col("program_id").isNotNull() & F.col("__day").isNotNull()).select("program_id", "__day").distinct()
    so_far = Window.partitionBy("program_id").orderBy("__day", F.col("version").isNull())
    held = (
        versions.unionByName(days, allowMissingColumns=True)
        .select("program_id", "__day", F.col("version").isNull().alias("run"), F.last("version", ignorenulls=True).over(so_far).alias("held"))
        .where("run").drop("run")
    )
    return rows.join(held, ["program_id", "__day"], "left").select(*ranked.columns, "program_id", "held.*")


def monthly_programs(nights: DataFrame) -> DataFrame:
    """One summary per month: a theta sketch of the programs that report in it, from (program_id, occupancy_date)."""
    # 2^16 entries: exact up to that many programs, within 1% beyond
    return nights.groupBy(F.trunc("occupancy_date", "month").alias("month")).agg(F.theta_sketch_agg("program_id", 16).alias("programs"))


def program_month_overlap(months: DataFrame) -> DataFrame:
    """How many programs report in both of any two months, from ``monthly_programs``: a row per pair of months."""
    a = months.select(F.col("month").alias("month_a"), F.col("programs").alias("a"))
    b = months.select(F.col("month").alias("month_b"), F.col("programs").alias("b"))
    return a.join(b, F.col("month_a") < F.col("month_b")).select(
        "month_a", "month_b", F.theta_sketch_estimate("a").alias("programs_a"), F.theta_sketch_estimate("b").alias("programs_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("programs_both"),
    )


def occupancy_outlook(records: DataFrame, vacancies: DataFrame, horizon: DataFrame) -> DataFrame:
    """Places expected to be occupied on the coming nights per program, sector and city, in figures that add up.

    Programs are those that reported a count in the last eight nights.  Each takes its
    forecast, or else the mean of those counts; sectors and the city are sums of programs.
    """
    last_night = records.agg(F.max("occupancy_date")).scalar()
    counts = records.where(F.col("occupied").isNotNull() & (F.col("occupancy_date") >= F.date_sub(last_night, 7))).groupBy("program_id", "occupancy_date").agg(F.sum("occupied").alias("occupied"))
    sectors = records.groupBy("program_id").agg(F.max_by(F.struct(F.lower(F.trim("sector")).alias("sector")), F.struct("occupancy_date", "x_id")).alias("newest"))
    usual = counts.groupBy("program_id").agg(F.avg("occupied").alias("usual")).join(sectors, "program_id").select("program_id", "newest.sector", "usual")
    nights = horizon.agg(F.sort_array(F.collect_list("occupancy_date"))).scalar()
    forecasts = vacancies.where(F.col("expected_occupied").isNotNull()).select("program_id", "occupancy_date", "expected_occupied")
    programs = usual.withColumn("occupancy_date", F.explode(nights)).join(forecasts, ["program_id", "occupancy_date"], "left").select(
        F.lit("program").alias("level"), "sector", "program_id", "occupancy_date", F.coalesce("expected_occupied", "usual").alias("expected_occupied"),
        F.lit(1).cast("long").alias("programs"), F.when(F.col("expected_occupied").isNotNull(), 1).otherwise(0).cast("long").alias("forecast_programs"),
    )

    def summed(level: str, *by: str) -> DataFrame:
        sums = programs.groupBy(*by, "occupancy_date").agg(*[F.sum(c).alias(c) for c in ("expected_occupied", "programs", "forecast_programs")])
        return sums.withColumn("level", F.lit(level))

    sums = summed("sector", "sector").unionByName(summed("city"), allowMissingColumns=True)
    return programs.unionByName(sums, allowMissingColumns=True)


def occupancy_level_shifts(records: DataFrame, nights: int = 28, certainty: float = 7.0) -> DataFrame:
    """Nights from which a program's occupancy stays at a different level.

    Every night splits the program's reported nights into the ``nights`` before it and as
    many from it on.  It is a shift if the two means differ by more than ``certainty``
    standard errors and no split within ``nights`` differs more; of equal ones the first
    counts.  Nights with fewer than that many on either side are not judged, so a shift is
    reported once it has lasted.  Nights without occupancy are left out.
    """
    nightly = records.groupBy("program_id", "occupancy_date").agg(F.sum("occupied").cast("long").alias("occupied")).where("occupied is not null")
    by_night = Window.partitionBy("program_id").orderBy("occupancy_date")
    before, after = by_night.rowsBetween(-nights, -1), by_night.rowsBetween(0, nights - 1)
    levels = nightly.select(
        "program_id",
        "occupancy_date",
        F.when((F.count("*").over(before) == nights) & (F.count("*").over(after) == nights), F.avg("occupied").over(after) - F.avg("occupied").over(before)).alias("change"),
        F.avg("occupied").over(before).alias("level_before"),
        F.avg("occupied").over(after).alias("level_after"),
        F.sqrt((F.var_samp("occupied").over(before) + F.var_samp("occupied").over(after)) / nights).alias("error"),
    )
    size = F.struct(F.round(F.abs("change"), 9), -F.unix_date("occupancy_date"))
    largest = F.max(F.when(F.col("change").isNotNull(), size)).over(by_night.rowsBetween(1 - nights, nights - 1))
    return (
        levels.withColumn("largest", size == largest)
        .where(F.col("largest") & (F.abs("change") > F.greatest(certainty * F.col("error"), F.lit(1e-9))))
        .select("program_id", F.col("occupancy_date").alias("shift_date"), "level_before", "level_after", "change")
    )
