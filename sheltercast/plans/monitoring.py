"""System-wide daily figures and data-quality checks of the occupancy extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheltercast.operators.measures import merge_measure_families
from sheltercast.operators.sets import rows_with_repeated_ids, union_distinct
from sheltercast.schemas import MEASURE_FAMILIES, OCCUPANCY_SCHEMA, TEMPERATURE_COLUMNS


def distinct_records(shards: Sequence[DataFrame]) -> DataFrame:
    """Nightly counts of all extracts together, with the measures merged by capacity type.

    A record delivered twice counts once: rows equal in ``x_id`` are copies, so the few
    columns needed here tell records apart.
    """
    families = [f for f in MEASURE_FAMILIES if f[0] in ("capacity_actual", "occupied")]
    columns = ["x_id", "occupancy_date", "program_id", "sector", "capacity_type", *(c for f in families for c in f[1:])]
    rows = union_distinct([s.select(*columns) for s in shards])
    return merge_measure_families(rows, "capacity_type", families)


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def daily_sector_occupancy(shards: Sequence[DataFrame]) -> DataFrame:
    """Nightly programs, capacity, occupancy and occupancy percent per folded sector."""
    records = distinct_records(shards)
    both = _both("capacity_actual", "occupied")
    daily = records.groupBy(
        "occupancy_date", F.lower(F.trim(F.col("sector"))).alias("sector")
    ).agg(
        F.countDistinct("program_id").cast("long").alias("programs"),
        F.sum(F.when(both, F.col("capacity_actual"))).cast("long").alias("capacity_actual"),
        F.sum(F.when(both, F.col("occupied"))).cast("long").alias("occupied"),
    )
    pct = F.when(
        F.col("capacity_actual") != 0,
        F.lit(100.0) * F.col("occupied") / F.col("capacity_actual"),
    )
    return daily.withColumn("occupancy_pct", pct.cast("double"))


def daily_occupancy_weather(
    shards: Sequence[DataFrame], weather: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    """Nightly system capacity and occupancy beside the station's temperatures (unfilled)."""
    records = distinct_records(shards)
    both = _both("capacity_actual", "occupied")
    daily = records.groupBy("occupancy_date").agg(
        F.sum(F.when(both, F.col("capacity_actual"))).cast("long").alias("capacity_actual"),
        F.sum(F.when(both, F.col("occupied"))).cast("long").alias("occupied"),
    )
    temps = weather.select(F.col("date").alias("__date"), *TEMPERATURE_COLUMNS)
    if broadcast:
        temps = F.broadcast(temps)
    return daily.join(temps, daily["occupancy_date"] == temps["__date"], "left").select(
        "occupancy_date", "capacity_actual", "occupied", *TEMPERATURE_COLUMNS
    )


def approx_daily_programs(shards: Sequence[DataFrame]) -> DataFrame:
    """Approximate distinct programs reporting each night, over all extracts."""
    rows = None
    for s in shards:
        part = s.select("occupancy_date", "program_id")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("occupancy_date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("program_id", 16)), F.lit(0)).cast("long").alias("programs")
    )


def occupancy_duplicates(shards: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Records (by x_id) delivered more than once, with their copies per extract.

    ``shards`` pairs each extract's label (such as ``2022``) with its rows.
    """
    rows = None
    for label, s in shards:
        part = s.select("x_id", "occupancy_date", "program_id", F.lit(label).alias("__file"))
        rows = part if rows is None else rows.unionByName(part)
    counts = [
        F.sum((F.col("__file") == F.lit(label)).cast("long")).alias(f"copies_{label}")
        for label, _ in shards
    ]
    return (
        rows.groupBy("x_id")
        .agg(
            F.min("occupancy_date").alias("occupancy_date"),
            F.min("program_id").alias("program_id"),
            F.count(F.lit(1)).alias("__total"),
            *counts,
        )
        .where(F.col("__total") >= 2)
        .drop("__total")
    )


QUALITY_RULES = (
    "repeated_row",
    "wrong_year",
    "no_location",
    "no_capacity_type",
    "no_measures",
    "zero_capacity",
    "over_capacity",
)


def quarantine_rows(shards: Sequence[tuple[str, int, DataFrame]], repeated: DataFrame | None = None) -> DataFrame:
    """Every extract row that breaks a rule, tagged with its file and rule.

    ``shards`` holds (file name, file year, rows).  A row breaking several rules
    appears once per rule; a row present k times in one file gives k - 1
    ``repeated_row`` rows.  Copies are counted by an aggregate, so a large group
    of copies is combined where it is read.  ``repeated`` may hold the ``repeated_ids``
    of ``x_id`` (small enough to broadcast); then only rows with such ids are compared.
    """
    columns = OCCUPANCY_SCHEMA.fieldNames()
    out = None
    for number, (file_name, year, s) in enumerate(shards):
        merged = merge_measure_families(
            s.select(*columns, *[F.col(c).alias(f"__{c}") for c in ("capacity_actual_bed", "capacity_actual_room", "occupied_beds", "occupied_rooms")]),
            "capacity_type",
            [
                ("__cap", "__capacity_actual_bed", "__capacity_actual_room"),
                ("__occ", "__occupied_beds", "__occupied_rooms"),
            ],
        )
        rules = F.array(
            F.when(F.year("occupancy_date") != F.lit(year), F.lit("wrong_year")),
            F.when(F.col("location_id").isNull(), F.lit("no_location")),
            F.when(F.col("capacity_type").isNull(), F.lit("no_capacity_type")),
            F.when(F.col("__cap").isNull(), F.lit("no_measures")),
            F.when(F.col("__cap") == 0, F.lit("zero_capacity")),
            F.when(F.col("__occ") > F.col("__cap"), F.lit("over_capacity")),
        )
        broken = merged.select(
            *columns,
            F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"),
        )
        alike = s if repeated is None else rows_with_repeated_ids(s, number, repeated, "x_id")
        repeats = (
            alike.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("__k"))
            .where(F.col("__k") >= 2)
            .select(*columns, F.explode(F.sequence(F.lit(2), F.col("__k"))).alias("__copy"))
            .select(*columns, F.lit("repeated_row").alias("rule"))
        )
        tagged = broken.unionByName(repeats).withColumn("file", F.lit(file_name))
        out = tagged if out is None else out.unionByName(tagged)
    return out.select("file", "rule", *columns)


def quality_report(quarantine: DataFrame, files: Sequence[str]) -> DataFrame:
    """Rows breaking each rule per file, zero counts included."""
    spark = quarantine.sparkSession
    grid = spark.createDataFrame(
        [(f, r) for f in files for r in QUALITY_RULES], "file string, rule string"
    )
    counts = quarantine.groupBy("file", "rule").agg(F.count(F.lit(1)).alias("__n"))
    return grid.join(counts, ["file", "rule"], "left").select(
        "file", "rule", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("rows")
    )
