"""Extract readers: match columns by name, fail on a missing column, pass unknown log columns."""

import pytest

from sheltercast.plans import predictions as pred
from sheltercast.sources import scan_occupancy_shards, scan_predictions


def test_missing_declared_column_fails(spark, data_dir, scratch):
    src = spark.read.parquet(f"{data_dir}/sf0.001/occupancy_2022.parquet").drop("capacity_type")
    path = f"{scratch}/no_capacity_type.parquet"
    src.write.mode("errorifexists").parquet(path)
    with pytest.raises(ValueError, match="capacity_type"):
        scan_occupancy_shards(spark, [path])


def test_columns_matched_by_name_not_position(spark, data_dir, scratch):
    src = spark.read.parquet(f"{data_dir}/sf0.001/occupancy_2022.parquet")
    path = f"{scratch}/reordered.parquet"
    src.select(*reversed(src.columns)).write.mode("errorifexists").parquet(path)
    [shard] = scan_occupancy_shards(spark, [path])
    assert shard.columns == src.columns
    assert sorted(map(tuple, shard.collect())) == sorted(map(tuple, src.collect()))


def test_unknown_log_columns_pass_through_ranking(spark, data_dir, scratch):
    src = spark.read.parquet(f"{data_dir}/sf0.001/occupancy_predictions.parquet")
    path = f"{scratch}/log_with_extra.parquet"
    src.selectExpr("*", "'batch-7' AS upload_tag").write.mode("errorifexists").parquet(path)
    ranked = pred.rank_predictions(scan_predictions(spark, path))
    assert ranked.columns[-3:] == ["upload_tag", "pred_time_dt", "pred_rank"]
    assert ranked.where("upload_tag = 'batch-7'").count() == ranked.count()
