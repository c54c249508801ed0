"""Streams fed file by file, with repeats across files and a restart between files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sheltercast import jobs
from sheltercast.plans import occupancy as occ
from sheltercast.plans import predictions as pred
from sheltercast.plans import weather as wx
from sheltercast.schemas import PREDICTION_SCHEMA
from sheltercast.sources import scan_occupancy_shards, scan_predictions, scan_weather_shards
from sheltercast.streaming.occupancy import (
    current_counts,
    program_coverage,
    silences,
    start_clean_occupancy,
    start_program_coverage,
    start_program_nights,
)
from sheltercast.streaming.common import store_batch
from sheltercast.streaming.predictions import current_predictions, start_latest_predictions
from sheltercast.streaming.weather import start_station_weather
from tests.conftest import occupancy_rows, weather_rows


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


@pytest.fixture
def landing(scratch, request):
    import tempfile

    return tempfile.mkdtemp(prefix=f"{request.node.name[:20]}-", dir=scratch)


def _split_copy(spark, src, dst, name, pieces):
    """Copy extract ``name`` into ``dst`` as several files, the last one repeating rows of the first."""
    df = spark.read.parquet(f"{src}/{name}.parquet").withColumn("__part", F.abs(F.xxhash64(*[F.col(c) for c in spark.read.parquet(f"{src}/{name}.parquet").columns])) % pieces)
    paths = []
    for i in range(pieces):
        part = df.where(F.col("__part") == i).drop("__part")
        if i == pieces - 1:
            part = part.unionByName(df.where(F.col("__part") == 0).drop("__part").limit(50))
        out = f"{dst}/staged/{name}-{i}"
        part.coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def _arrive(spark, staged, dst, name, i):
    """Make staged piece ``i`` of ``name`` visible to the stream as ``<name>-part<i>.parquet``.

    The file is written aside first and then moved in whole, as a landing folder expects.
    """
    aside = f"{dst}/aside-{name}-{i}"
    spark.read.parquet(staged).coalesce(1).write.parquet(aside)
    part = [f for f in os.listdir(aside) if f.endswith(".parquet")][0]
    os.rename(os.path.join(aside, part), f"{dst}/{name}-part{i}.parquet")


def _feed(spark, data_dir, landing, names, pieces=3):
    staged = {n: _split_copy(spark, f"{data_dir}/odd", landing, n, pieces) for n in names}
    return staged


def test_clean_occupancy_stream_restart(spark, data_dir, landing):
    names = ["occupancy_2022", "occupancy_2023"]
    staged = _feed(spark, data_dir, landing, names)
    for n in names:
        _arrive(spark, staged[n][0], landing, n, 0)
    q, sink = start_clean_occupancy(spark, landing)
    q.awaitTermination()
    for n in names:
        for i in (1, 2):
            _arrive(spark, staged[n][i], landing, n, i)
    q, sink = start_clean_occupancy(spark, landing)
    q.awaitTermination()
    got = spark.read.parquet(sink)
    shards = scan_occupancy_shards(spark, [f"{data_dir}/odd/{n}.parquet" for n in names])
    want = occ.clean_occupancy(shards)
    assert _sorted(got.select(*want.columns).collect()) == _sorted(want.collect())


def test_station_weather_stream_restart(spark, data_dir, landing):
    names = ["weather_2022", "weather_2023"]
    staged = _feed(spark, data_dir, landing, names)
    for n in names:
        _arrive(spark, staged[n][0], landing, n, 0)
    q, sink = start_station_weather(spark, landing, "990417")
    q.awaitTermination()
    for n in names:
        for i in (1, 2):
            _arrive(spark, staged[n][i], landing, n, i)
    q, sink = start_station_weather(spark, landing, "990417")
    q.awaitTermination()
    got = spark.read.parquet(sink).select("date", "temp_min", "temp_max", "temp_avg")
    want = wx.station_weather(
        scan_weather_shards(spark, [f"{data_dir}/odd/{n}.parquet" for n in names]), "990417"
    )
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_program_coverage_stream_counts_late_nights_once(spark, data_dir, landing):
    names = ["occupancy_2022", "occupancy_2023"]
    staged = _feed(spark, data_dir, landing, names)
    for i in range(3):
        for n in names:
            _arrive(spark, staged[n][i], landing, n, i)
        q, sink = start_program_coverage(spark, landing)
        q.awaitTermination()
    got = program_coverage(current_counts(spark, sink), dt.date(2023, 11, 15))
    rows = (
        spark.read.parquet(*[f"{data_dir}/odd/{n}.parquet" for n in names])
        .where("program_id IS NOT NULL")
        .groupBy("program_id", F.year("occupancy_date").cast("long").alias("year_date"))
        .agg(F.countDistinct("occupancy_date").cast("double").alias("days_open"))
    )
    want = {(r.program_id, r.year_date): r.days_open for r in rows.collect()}
    assert {(r.program_id, r.year_date): r.days_open for r in got.collect()} == want


def test_latest_predictions_stream_matches_batch(spark, data_dir, landing):
    name = "occupancy_predictions"
    staged = _feed(spark, data_dir, landing, [name])
    # Newest pieces first: an older run arriving later must not displace a newer one.
    for i in (2, 0, 1):
        _arrive(spark, staged[name][i], landing, name, i)
        q, sink = start_latest_predictions(spark, landing)
        q.awaitTermination()
    got = current_predictions(spark, sink)
    want = pred.latest_predictions(
        pred.rank_predictions(scan_predictions(spark, f"{data_dir}/odd/{name}.parquet"))
    )
    assert _sorted(got.select(*want.columns).collect()) == _sorted(want.collect())


def test_any_batch_can_be_retried(spark, landing):
    """A batch that is written again, first, last or the fiftieth, replaces its own rows only."""
    sink = f"{landing}/counts"
    batch = lambda n: spark.createDataFrame([(n % 7, 2023, float(n), dt.date(2023, 1, 1))], "program_id long, year_date long, days_open double, last_date date")
    for n in (0, 1, 48, 49, 50, 49, 0, 50):
        store_batch(batch(n), sink, n)
    assert {r.program_id: r.days_open for r in current_counts(spark, sink).collect()} == {0: 49.0, 1: 50.0, 6: 48.0}
    assert spark.read.parquet(sink).count() == 5


def test_silences_while_they_last_and_after_late_rows(spark, landing):
    """Made-up nights: program 2 reports every night, program 1 falls silent and is heard of again."""
    day = lambda n: dt.date(2023, 3, n)

    def alerts(nights, name):
        occupancy_rows(spark, [{"program_id": p, "occupancy_date": day(d)} for p, d in nights]).coalesce(1).write.parquet(f"{landing}/aside-{name}")
        part = [f for f in os.listdir(f"{landing}/aside-{name}") if f.endswith(".parquet")][0]
        os.rename(f"{landing}/aside-{name}/{part}", f"{landing}/occupancy_2023-{name}.parquet")
        query, sink = start_program_nights(spark, landing)
        query.awaitTermination()
        return sorted(tuple(r) for r in silences(spark.read.parquet(sink).select("program_id", "occupancy_date")).collect())

    assert alerts([(1, 1), *((2, d) for d in range(1, 4))], "a") == []
    assert alerts([(2, 4), (2, 4)], "b") == [(1, day(1), day(4), None, 3)]
    assert alerts([(2, d) for d in range(5, 10)], "c") == [(1, day(1), day(4), None, 8)]
    assert alerts([(1, 9)], "d") == [(1, day(1), day(4), day(9), 7)]
    assert alerts([(1, 5)], "e") == [(1, day(1), day(4), day(5), 3), (1, day(5), day(8), day(9), 3)]
    assert alerts([(1, 3), (1, 7)], "f") == []


def _occupancy_folders(spark, landing):
    """Both occupancy extracts as folders of several files; program 1 misses the nights from 3 to 6 March."""
    nights = [(1, 1), (1, 2), (1, 7), *((2, d) for d in range(1, 8))]
    rows = [{"x_id": i, "program_id": p, "occupancy_date": dt.date(2023, 3, d)} for i, (p, d) in enumerate(nights)]
    for year in (2022, 2023):
        occupancy_rows(spark, rows).repartition(3).write.parquet(f"{landing}/occupancy_{year}.parquet")


def test_clean_occupancy_stream_reads_extracts_of_many_files(spark, landing):
    _occupancy_folders(spark, landing)
    assert _sorted(jobs.clean_occupancy_stream(spark, landing).select("x_id").collect()) == sorted(2 * [(i,) for i in range(10)])


def test_latest_predictions_stream_reads_a_log_of_many_files(spark, landing):
    """A made-up log of two runs for each of three keys."""
    log = [(str(k), dt.date(2023, 3, 9), f"2023-03-0{run} 07:00 AM", float(run), 0.0, 9.0, "m", 1) for k in range(3) for run in (1, 2)]
    spark.createDataFrame(log, PREDICTION_SCHEMA).repartition(3).write.parquet(f"{landing}/occupancy_predictions.parquet")
    assert _sorted(jobs.latest_predictions_stream(spark, landing).select("pkey", "pred_occupied").collect()) == [(str(k), 2.0) for k in range(3)]


def test_station_weather_stream_reads_extracts_of_many_files(spark, landing):
    days = [{"date": dt.date(2023, 3, d), "min": 1.0, "max": 3.0, "temp": 2.0} for d in range(1, 7)]
    for year in (2022, 2023):
        weather_rows(spark, days).repartition(3).write.parquet(f"{landing}/weather_{year}.parquet")
    assert _sorted(jobs.station_weather_stream(spark, landing).select("date").collect()) == [(d["date"],) for d in days]


def test_silent_programs_stream_reads_extracts_of_many_files(spark, landing):
    _occupancy_folders(spark, landing)
    assert [(r.program_id, r.missed_nights) for r in jobs.silent_programs_stream(spark, landing).collect()] == [(1, 4)]


def test_program_coverage_stream_reads_extracts_of_many_files(spark, landing):
    _occupancy_folders(spark, landing)
    assert _sorted(jobs.program_coverage_stream(spark, landing).select("program_id", "days_open").collect()) == [(1, 3.0), (2, 7.0)]
