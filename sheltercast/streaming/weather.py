"""Station weather stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheltercast.plans.build import CITY_STATION, STATION_SETTING
from sheltercast.plans.weather import TEMPERATURE_SOURCES
from sheltercast.schemas import WEATHER_SCHEMA
from sheltercast.streaming.common import stream_extract, stream_locations


def station_weather_stream(
    spark: SparkSession, folder: str, station: str, years: Sequence[int] = (2022, 2023)
) -> DataFrame:
    """Distinct (date, min, max, mean) readings of one station as weather files arrive.

    The station filter runs before the dedupe, so the dedupe state only holds
    that station's readings.
    """
    streams = [stream_extract(spark, folder, f"weather_{y}", WEATHER_SCHEMA) for y in years]
    rows = reduce(DataFrame.unionByName, streams)
    picked = rows.where(F.col("stn") == F.lit(station)).select(
        "date", *[F.col(src).alias(out) for out, src in TEMPERATURE_SOURCES]
    )
    return picked.dropDuplicates()


def start_station_weather(
    spark: SparkSession, folder: str, station: str | None = None, available_now: bool = True
) -> tuple[StreamingQuery, str]:
    station = station or spark.conf.get(STATION_SETTING, None) or CITY_STATION
    checkpoint, sink = stream_locations(spark, f"station_weather_{station}", folder)
    writer = (
        station_weather_stream(spark, folder, station)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def run_station_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Process every weather file present and return the station's readings."""
    query, sink = start_station_weather(spark, folder)
    query.awaitTermination()
    return spark.read.parquet(sink).select("date", "temp_min", "temp_max", "temp_avg")
