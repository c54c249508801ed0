"""Physical plans: pushdown, broadcast of checked small sides, no Python in batch stages."""

import re

from sheltercast.plans import forecast as fc
from sheltercast.plans import occupancy as occ
from sheltercast.plans import predictions as pred
from sheltercast.plans import weather as wx
from sheltercast.plans.build import LayeredBuild
from sheltercast.sources import scan_weather_shards

AS_OF = "2023-11-15 12:00:00"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_filter_and_columns_reach_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    shards = scan_weather_shards(spark, [f"{folder}/weather_2022.parquet", f"{folder}/weather_2023.parquet"])
    text = plan(wx.station_weather(shards, "990417"))
    assert "PushedFilters: [IsNotNull(stn), EqualTo(stn,990417)]" in text
    assert "ReadSchema: struct<stn:string,date:date,temp:double,max:double,min:double>" in text


def test_dictionary_lookups_are_broadcast(spark, data_dir):
    b = LayeredBuild(spark, f"{data_dir}/sf0.001", as_of=AS_OF)
    dictionary = b.dictionary()
    keyed = occ.encode_entities(b.clean(), dictionary, broadcast=b.fits_broadcast(dictionary))
    text = plan(keyed)
    assert text.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in text


def test_large_dictionary_falls_back_to_shuffle_join(spark, data_dir):
    spark.conf.set("sheltercast.broadcast.maxRows", "1")
    try:
        b = LayeredBuild(spark, f"{data_dir}/sf0.001", as_of=AS_OF)
        assert not b.fits_broadcast(b.dictionary())
    finally:
        spark.conf.unset("sheltercast.broadcast.maxRows")


def test_batch_stages_run_without_python(spark, data_dir):
    b = LayeredBuild(spark, f"{data_dir}/sf0.001", as_of=AS_OF)
    flagged = occ.flag_cohort(b.clean(), b.dictionary(), b.coverage_day)
    filled = wx.fill_key_date_weather(b.flagged(), b.station_weather())
    stages = (
        flagged,
        filled,
        wx.integrate_weather(b.flagged(), filled),
        fc.forecast_features(b.integrated(), b.forecast_day),
        pred.rank_predictions(b.prediction_log()),
    )
    for df in stages:
        text = plan(df)
        assert "Exchange" in text
        assert "Python" not in text and "ArrowEval" not in text
        # Every window is partitioned: none gathers all rows into one task.
        for line in text.splitlines():
            if "Window [" in line:
                assert not re.search(r"\], \[\]", line), line


def test_rebuild_gives_same_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = {r.table_name: r.row_count for r in LayeredBuild(spark, folder, as_of=AS_OF).build_all().collect()}
    again = {r.table_name: r.row_count for r in LayeredBuild(spark, folder, as_of=AS_OF).build_all().collect()}
    assert first == again
    assert spark.table("features.forecast_features").count() == first["forecast_features"]


def test_flagged_rows_reach_weather_without_a_shuffle(spark, data_dir):
    b = LayeredBuild(spark, f"{data_dir}/sf0.001", as_of=AS_OF)
    weather = b.station_weather()
    filled = b.key_date_weather()
    text = plan(
        wx.integrate_weather(b.flagged(), filled, weather=weather, broadcast_weather=True, broadcast_gaps=True)
    )
    assert "Exchange hashpartitioning" not in text.split("BroadcastExchange")[0]
    assert "SortMergeJoin" not in text


def test_weather_join_reads_the_flagged_rows_once(spark, data_dir):
    b = LayeredBuild(spark, f"{data_dir}/sf0.001", as_of=AS_OF)
    weather = b.station_weather()
    filled = b.key_date_weather()
    text = plan(wx.integrate_weather(b.flagged(), filled, weather=weather, broadcast_weather=True, broadcast_gaps=True))
    assert len([line for line in text.splitlines() if "FileScan" in line and "x_id" in line]) == 1
