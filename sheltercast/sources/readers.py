"""Readers of the yearly extracts and the prediction log.

Columns are matched by name and cast to the declared type, so a reordered or
widened file still reads correctly and a missing column fails loudly instead of
turning into nulls.  Only the selected columns reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheltercast.schemas import OCCUPANCY_SCHEMA, PREDICTION_SCHEMA, WEATHER_SCHEMA


def extract_path(folder: str, name: str) -> str:
    """Location of the extract ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, open_schema: bool = False) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    With ``open_schema`` the remaining input columns follow unchanged.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    cols = [F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    if open_schema:
        declared = {f.name.lower() for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


def _scan(spark: SparkSession, location: str, schema: T.StructType, open_schema: bool) -> DataFrame:
    return conform(spark.read.parquet(location), schema, open_schema)


def scan_occupancy_shards(spark: SparkSession, locations: Sequence[str]) -> list[DataFrame]:
    """One DataFrame per yearly occupancy extract, with the 32 declared columns."""
    return [_scan(spark, loc, OCCUPANCY_SCHEMA, False) for loc in locations]


def scan_weather_shards(spark: SparkSession, locations: Sequence[str]) -> list[DataFrame]:
    """One DataFrame per yearly all-station weather extract, 33 declared columns."""
    return [_scan(spark, loc, WEATHER_SCHEMA, False) for loc in locations]


def scan_predictions(spark: SparkSession, location: str) -> DataFrame:
    """The prediction log: declared columns first, unknown columns passed through."""
    return _scan(spark, location, PREDICTION_SCHEMA, True)
