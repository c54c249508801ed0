"""Stream sources, stable locations and the sink for results that change per key."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheltercast.sources.layers import checkpoint_root, warehouse_root

BATCH_COLUMN = "__batch"


def stream_extract(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Extract ``name`` as it lands in ``folder``: files ``<name>*.parquet``, or folders of that name with files in them."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stream_locations(spark: SparkSession, stream: str, folder: str) -> tuple[str, str]:
    """(checkpoint, sink) locations of one stream over one source folder.

    Both are stable, so a restarted stream resumes where it stopped; a different
    source folder gets its own pair.
    """
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    checkpoint = f"{checkpoint_root(spark)}/streams/{stream}-{tag}"
    sink = f"{warehouse_root(spark)}/streams/{stream}-{tag}"
    return checkpoint, sink


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values: a compact state key for exact-duplicate removal."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def store_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows as a partition of their own; a batch that is retried replaces only that.

    Used inside ``foreachBatch``.  No batch reads the table: whoever does picks each key's
    current rows from those of all batches.
    """
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)
    )
