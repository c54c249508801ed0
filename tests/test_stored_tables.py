"""Stored tables and the batches of a stream survive writes that fail."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from sheltercast import jobs
from sheltercast.sources.layers import Warehouse
from sheltercast.streaming.common import BATCH_COLUMN, store_batch


def _rows(df):
    return sorted((r.k is not None, r.k or 0, r.v) for r in df.collect())


def _batch(spark, keys, value):
    return spark.createDataFrame([(k, value) for k in keys], "k long, v string").repartition(3)


def _newest(spark, path):
    return spark.read.parquet(path).groupBy("k").agg(F.max_by("v", BATCH_COLUMN).alias("v"))


def test_batches_keep_other_keys_and_repeat_safely(spark, tmp_path):
    path = str(tmp_path / "table")
    store_batch(_batch(spark, [*range(50), None], "a"), path, 0)
    store_batch(_batch(spark, [1, 2, None], "b"), path, 1)
    for _ in range(2):
        store_batch(_batch(spark, [2, 70], "c"), path, 2)
    want = {**{k: "a" for k in range(50)}, 1: "b", 2: "c", 70: "c"}
    assert _rows(_newest(spark, path)) == [(False, 0, "b"), *((True, k, want[k]) for k in sorted(want))]
    assert spark.read.parquet(path).count() == 51 + 3 + 2


def test_unfinished_write_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    store_batch(_batch(spark, range(20), "a"), path, 0)
    broken = F.when(F.col("k") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("v"))
    for batch_id in (0, 1):
        with pytest.raises(Exception):
            store_batch(_batch(spark, range(5), "b").withColumn("v", broken), path, batch_id)
        assert _rows(_newest(spark, path)) == [(True, k, "a") for k in range(20)]


def test_unreadable_file_stops_the_read(spark, tmp_path):
    path = str(tmp_path / "table")
    store_batch(_batch(spark, range(20), "a"), path, 0)
    broken = glob.glob(f"{path}/{BATCH_COLUMN}=0/part-*")[0]
    os.truncate(broken, 10)
    with pytest.raises(Exception):
        _newest(spark, path).collect()


def test_failed_replace_keeps_the_table(spark):
    Warehouse(spark).replace(_batch(spark, range(7), "old"), "clean", "kept")
    broken = _batch(spark, range(7), "new").withColumn("k", F.when(F.col("k") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("k")))
    with pytest.raises(Exception):
        Warehouse(spark).replace(broken, "clean", "kept")
    assert {r.v for r in spark.table("clean.kept").collect()} == {"old"}


def test_station_weather_comes_in_date_order(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        dates = [r.date for r in jobs.station_weather(spark, f"{data_dir}/sf0.1").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(dates) > 300 and dates == sorted(dates)
