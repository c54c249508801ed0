"""Latest-run predictions kept current as the forecast log grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sheltercast.functions import parse_run_time
from sheltercast.schemas import PREDICTION_SCHEMA
from sheltercast.streaming.common import store_batch, stream_extract, stream_locations

OUTPUT_SCHEMA = T.StructType(
    PREDICTION_SCHEMA.fields
    + [
        T.StructField("pred_time_dt", T.TimestampNTZType()),
        T.StructField("pred_rank", T.LongType()),
    ]
)


def newest_runs(rows: DataFrame) -> DataFrame:
    """Distinct rows of each key's newest run; rows without a run time only where a key has no other."""
    newest = rows.groupBy("pkey").agg(F.max("pred_time_dt").alias("__newest"))
    kept = rows.alias("r").join(
        newest.alias("n"),
        F.col("r.pkey").eqNullSafe(F.col("n.pkey")) & F.col("r.pred_time_dt").eqNullSafe(F.col("n.__newest")),
        "left_semi",
    )
    return kept.distinct()


def current_predictions(spark: SparkSession, sink: str) -> DataFrame:
    """Each key's newest run over all batches so far."""
    columns = [f.name for f in OUTPUT_SCHEMA.fields if f.name != "pred_rank"]
    return newest_runs(spark.read.parquet(sink).select(*columns)).withColumn("pred_rank", F.lit(1).cast("long"))


def start_latest_predictions(
    spark: SparkSession, folder: str, available_now: bool = True
) -> tuple[StreamingQuery, str]:
    checkpoint, sink = stream_locations(spark, "latest_predictions", folder)
    log = stream_extract(spark, folder, "occupancy_predictions", PREDICTION_SCHEMA)
    writer = (
        log.withColumn("pred_time_dt", parse_run_time("pred_time"))
        .writeStream.foreachBatch(lambda batch, batch_id: store_batch(newest_runs(batch), sink, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def run_latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Process every log file present and return each key's newest run."""
    query, sink = start_latest_predictions(spark, folder)
    query.awaitTermination()
    return current_predictions(spark, sink)
