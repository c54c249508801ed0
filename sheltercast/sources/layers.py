"""Stored layers.

Every stage of a build writes its result as a table in a layer (a catalog
database: ``clean``, ``features``, ``prediction``) and the next stage reads that
stored table back.  That cuts lineage between stages, lets a restarted build
pick up whole tables, and gives the planner real sizes for the small sides of
joins.

Each write goes to a new location under the layer root and re-points the
catalog table at it, so replacing a table never edits or deletes files that a
reader may be using.  The root is the ``sheltercast.warehouse`` setting, else
Spark's ``spark.sql.warehouse.dir``; on a cluster both name shared storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "sheltercast.warehouse"
BROADCAST_ROWS_SETTING = "sheltercast.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Root of the stored layers: ``root``, else the warehouse setting, else Spark's warehouse."""
    root = root or spark.conf.get(WAREHOUSE_SETTING, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and RDD checkpoints.

    Taken from the session's ``spark.checkpoint.dir``; where that is unset, a
    ``_checkpoints`` folder under the warehouse root.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = f"{warehouse_root(spark)}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


class Warehouse:
    """Catalog layers with whole-table replacement."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = warehouse_root(spark, root)
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.run_id = run_id or f"{stamp}-{uuid.uuid4().hex[:8]}"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/run={self.run_id}"

    def replace(self, df: DataFrame, layer: str, name: str, sort_by: str | None = None) -> DataFrame:
        """Store ``df`` whole as ``layer.name`` and return the rows just written.

        The catalog is pointed at the new files once all are in place, so a write that
        fails leaves the table as it was.
        """
        location = self.location(layer, name)
        (df.orderBy(sort_by) if sort_by else df).write.mode("overwrite").parquet(location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
        self.spark.catalog.createTable(f"`{layer}`.`{name}`", path=location, source="parquet")
        return self.spark.read.parquet(location)

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` under ``name`` without storing rows."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"`{layer}`.`{name}`")
