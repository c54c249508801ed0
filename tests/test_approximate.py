"""Approximate counts and quantiles stay within their stated bounds of exact ones."""

import datetime as dt

from pyspark.sql import functions as F

from sheltercast import jobs
from sheltercast.plans import monitoring as mon
from sheltercast.plans import occupancy as occ
from sheltercast.plans.build import LayeredBuild
from sheltercast.sources import scan_occupancy_shards

AS_OF = "2023-11-15 12:00:00"


def test_approx_key_year_coverage_close_to_exact(spark, data_dir):
    b = LayeredBuild(spark, f"{data_dir}/sf0.1", as_of=AS_OF)
    exact = {(r.pkey, r.year_date): r for r in b.key_year_coverage().collect()}
    approx = occ.approx_key_year_coverage(b.encoded(), b.coverage_day).collect()
    assert {(r.pkey, r.year_date) for r in approx} == set(exact)
    for r in approx:
        e = exact[(r.pkey, r.year_date)]
        assert abs(r.days_open - e.days_open) <= 0.02 * e.days_open
        if e.days_open_pct is not None and abs(e.days_open_pct - 0.75) > 0.02 * 0.75:
            assert r.model_cohort == e.model_cohort


def test_approx_daily_programs_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    shards = scan_occupancy_shards(spark, [f"{folder}/occupancy_2022.parquet", f"{folder}/occupancy_2023.parquet"])
    approx = {r.occupancy_date: r.programs for r in mon.approx_daily_programs(shards).collect()}
    both = shards[0].unionByName(shards[1])
    exact = {
        r.occupancy_date: r.n
        for r in both.groupBy("occupancy_date").agg(F.countDistinct("program_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_month_overlap_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/occupancy_2022.parquet", f"{folder}/occupancy_2023.parquet").select("program_id", F.trunc("occupancy_date", "month").alias("m")).distinct().collect()
    programs = {}
    for r in rows:
        programs.setdefault(r.m, set()).add(r.program_id)
    found = {(r.month_a, r.month_b): r for r in jobs.program_month_overlap(spark, folder).collect()}
    assert set(found) == {(a, b) for a in programs for b in programs if a < b}
    for (a, b), r in found.items():
        assert abs(r.programs_a - len(programs[a])) <= 0.01 * len(programs[a])
        assert abs(r.programs_both - len(programs[a] & programs[b])) <= 0.01 * len(programs[a] | programs[b])


def test_monthly_quantiles_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    shards = scan_occupancy_shards(spark, [f"{folder}/occupancy_2022.parquet", f"{folder}/occupancy_2023.parquet"])
    rates = {}
    for r in mon.distinct_records(shards).where("occupied IS NOT NULL AND capacity_actual <> 0").collect():
        key = (r.occupancy_date.replace(day=1), r.sector.strip(" ").lower() if r.sector is not None else None)
        rates.setdefault(key, []).append(100.0 * r.occupied / r.capacity_actual)
    found = {(r.month_start, r.sector): r for r in jobs.monthly_occupancy_quantiles(spark, folder).collect()}
    assert set(found) == set(rates)
    for key, r in found.items():
        values = rates[key]
        assert r.records == len(values) and min(values) <= r.p10 <= r.p50 <= r.p90 <= max(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(x < v for x in values) <= (q + 0.02) * len(values) and sum(x <= v for x in values) >= (q - 0.02) * len(values)


def test_build_clock_is_now_unless_given(spark, data_dir):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert abs(LayeredBuild(spark, f"{data_dir}/sf0.001").instant - now) < dt.timedelta(minutes=5)
    assert LayeredBuild(spark, f"{data_dir}/sf0.001", as_of=AS_OF).instant == dt.datetime(2023, 11, 15, 12, 0)
