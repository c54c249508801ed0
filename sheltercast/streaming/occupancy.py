"""Occupancy streams: the merged table, running program coverage and silent programs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheltercast.functions import as_of_instant, coverage_date, coverage_ratio, threshold_flag
from sheltercast.operators.measures import merge_measure_families
from sheltercast.schemas import CLEAN_COLUMNS, MEASURE_FAMILIES, OCCUPANCY_SCHEMA
from sheltercast.streaming.common import (
    BATCH_COLUMN,
    row_digest,
    store_batch,
    stream_extract,
    stream_locations,
)

_FILE = "__file"
COVERAGE_KEYS = ("program_id", "year_date")


def _tagged_extracts(spark: SparkSession, folder: str, years: Sequence[int]) -> DataFrame:
    streams = [
        stream_extract(spark, folder, f"occupancy_{y}", OCCUPANCY_SCHEMA).withColumn(
            _FILE, F.lit(f"occupancy_{y}")
        )
        for y in years
    ]
    return reduce(DataFrame.unionByName, streams)


def clean_occupancy_stream(spark: SparkSession, folder: str, years: Sequence[int] = (2022, 2023)) -> DataFrame:
    """Streaming form of the merged occupancy table.

    Exact repeats are dropped within each file, across micro-batches too: the
    dedupe state holds a SHA-256 digest per distinct (file, row), not the row.
    A row present in both files stays twice, as in the batch stage.
    """
    rows = _tagged_extracts(spark, folder, years)
    columns = OCCUPANCY_SCHEMA.fieldNames()
    deduped = rows.withColumn("__digest", row_digest(columns)).dropDuplicates([_FILE, "__digest"])
    merged = merge_measure_families(deduped, "capacity_type", MEASURE_FAMILIES)
    return merged.select(*CLEAN_COLUMNS)


def start_clean_occupancy(spark: SparkSession, folder: str, available_now: bool = True) -> tuple[StreamingQuery, str]:
    checkpoint, sink = stream_locations(spark, "clean_occupancy", folder)
    writer = (
        clean_occupancy_stream(spark, folder)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def run_clean_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Process every extract file present and return the merged table so far."""
    query, sink = start_clean_occupancy(spark, folder)
    query.awaitTermination()
    return spark.read.parquet(sink).select(*CLEAN_COLUMNS)


def program_nights_stream(spark: SparkSession, folder: str, years: Sequence[int] = (2022, 2023)) -> DataFrame:
    """Running distinct nights per program and year, with the latest night seen.

    A night delivered twice, or by both files, counts once; a late row for an
    earlier night raises that program's count.
    """
    rows = _tagged_extracts(spark, folder, years)
    nights = (
        rows.where(F.col("program_id").isNotNull())
        .select("program_id", "occupancy_date")
        .dropDuplicates(["program_id", "occupancy_date"])
    )
    return nights.groupBy(
        "program_id", F.year("occupancy_date").cast("long").alias("year_date")
    ).agg(
        F.count(F.lit(1)).cast("double").alias("days_open"),
        F.max("occupancy_date").alias("last_date"),
    )


def start_program_coverage(spark: SparkSession, folder: str, available_now: bool = True) -> tuple[StreamingQuery, str]:
    checkpoint, sink = stream_locations(spark, "program_coverage", folder)
    writer = (
        program_nights_stream(spark, folder)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: store_batch(batch, sink, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count of every program and year; each is complete in itself."""
    newest = F.max_by(F.struct("days_open", "last_date"), BATCH_COLUMN).alias("newest")
    return spark.read.parquet(sink).groupBy(*COVERAGE_KEYS).agg(newest).select(*COVERAGE_KEYS, "newest.*")


def program_coverage(
    counts: DataFrame,
    as_of_date: dt.date,
    threshold: float = 0.75,
    closed_years: Sequence[int] = (2022,),
    open_year: int = 2023,
) -> DataFrame:
    """Share of the year and cohort flag from running program-night counts."""
    ratio = coverage_ratio("days_open", "year_date", as_of_date, closed_years, open_year)
    return counts.select(
        "program_id",
        "year_date",
        "days_open",
        ratio.alias("days_open_pct"),
    ).withColumn("model_cohort", threshold_flag("days_open_pct", threshold))


def run_program_coverage(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Process every extract file present and return coverage per program and year."""
    query, sink = start_program_coverage(spark, folder)
    query.awaitTermination()
    return program_coverage(current_counts(spark, sink), coverage_date(as_of_instant(spark, as_of)))


def start_program_nights(spark: SparkSession, folder: str, years: Sequence[int] = (2022, 2023), available_now: bool = True) -> tuple[StreamingQuery, str]:
    """Store the nights on which each program reports as their rows arrive."""
    checkpoint, sink = stream_locations(spark, "program_nights", folder)
    nights = _tagged_extracts(spark, folder, years).select("program_id", "occupancy_date")
    writer = nights.writeStream.foreachBatch(lambda batch, batch_id: store_batch(batch.distinct(), sink, batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def silences(nights: DataFrame, least_nights: int = 3) -> DataFrame:
    """Runs of ``least_nights`` or more nights that a program misses, from (program_id, occupancy_date) of all reports.

    A program still silent on the latest night of all has a row too, without ``back_on``.
    A late report shortens, splits or removes the silence it falls into.
    """
    nights = nights.distinct()
    after = F.lead("occupancy_date").over(Window.partitionBy("program_id").orderBy("occupancy_date"))
    until = F.coalesce("back_on", F.date_add("latest", 1))
    return (
        nights.where(F.col("program_id").isNotNull())
        .select("program_id", F.col("occupancy_date").alias("last_reported"), after.alias("back_on"), nights.agg(F.max("occupancy_date")).scalar().alias("latest"))
        .withColumn("missed_nights", (F.date_diff(until, "last_reported") - 1).cast("long"))
        .where(F.col("missed_nights") >= least_nights)
        .select("program_id", "last_reported", F.date_add("last_reported", least_nights).alias("alert_date"), "back_on", "missed_nights")
    )


def run_silent_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Process every extract file present and return one alert per silence so far."""
    query, sink = start_program_nights(spark, folder)
    query.awaitTermination()
    return silences(spark.read.parquet(sink).select("program_id", "occupancy_date"))
