"""Small hand-built inputs with results derived by hand from each stage's definition."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheltercast.functions import parse_run_time
from sheltercast.operators.fill import impute_from_preceding
from sheltercast.plans import forecast as fc
from sheltercast.plans import occupancy as occ
from sheltercast.plans import predictions as pred
from sheltercast.plans import weather as wx
from tests.conftest import occupancy_rows, weather_rows

D = dt.date
AS_OF = D(2023, 11, 15)


def test_repeat_within_shard_kept_once_across_shards_twice(spark):
    row = {"x_id": 7, "occupancy_date": D(2022, 12, 31)}
    a = occupancy_rows(spark, [row, row])
    b = occupancy_rows(spark, [row])
    assert occ.clean_occupancy([a, b]).count() == 2


def test_measure_family_follows_capacity_type(spark):
    base = {"capacity_actual_bed": 10, "capacity_actual_room": 4, "occupancy_date": D(2022, 1, 1)}
    rows = [
        {**base, "x_id": 1, "capacity_type": "BED based"},
        {**base, "x_id": 2, "capacity_type": "Room"},
        {**base, "x_id": 3, "capacity_type": None},
        {"x_id": 4, "occupancy_date": D(2022, 1, 1), "capacity_type": "Bed",
         "capacity_actual_bed": None, "capacity_actual_room": 4},
    ]
    out = occ.clean_occupancy([occupancy_rows(spark, rows)])
    got = {r.x_id: r.capacity_actual for r in out.collect()}
    assert got == {1: 10, 2: 4, 3: 4, 4: None}


def test_dictionary_ids_ordered_null_last(spark):
    rows = [
        {"x_id": i, "occupancy_date": D(2022, 1, 1), "sector": s}
        for i, s in enumerate(["Women", "Men", None, "Men"])
    ]
    d = occ.category_dictionary(occ.clean_occupancy([occupancy_rows(spark, rows)]))
    got = {(r.value, r.id) for r in d.where("name = 'sector'").collect()}
    assert got == {("Men", 1), ("Women", 2), (None, 3)}
    sector_ids = {r.sector_id for r in d.where("name <> 'sector'").collect()}
    assert sector_ids == {None}


def _flag(spark, rows, **kw):
    clean = occ.clean_occupancy([occupancy_rows(spark, rows)])
    return occ.flag_cohort(clean, occ.category_dictionary(clean), AS_OF, **kw)


def test_case_variants_multiply_rows_unless_scoped(spark):
    rows = [
        {"x_id": 1, "occupancy_date": D(2022, 1, 1), "sector": "Men"},
        {"x_id": 2, "occupancy_date": D(2022, 1, 2), "sector": "men"},
    ]
    assert _flag(spark, rows).count() == 4
    assert _flag(spark, rows, scoped=True).count() == 2


def test_text_shared_by_two_columns(spark):
    rows = [{"x_id": 1, "occupancy_date": D(2022, 1, 1),
             "program_model": "Emergency", "program_area": "Emergency"}]
    out = _flag(spark, rows).collect()
    assert len(out) == 4
    assert sum(r.pkey is not None for r in out) == 1
    assert _flag(spark, rows, scoped=True).count() == 1


def test_missing_location_gives_null_key_and_no_temperatures(spark):
    rows = [{"x_id": 1, "occupancy_date": D(2022, 6, 1), "location_id": None}]
    flagged = _flag(spark, rows)
    weather = wx.station_weather(
        [weather_rows(spark, [{"date": D(2022, 6, 1), "min": 1.0, "max": 2.0, "temp": 1.5}])],
        "990417",
    )
    out = wx.integrate_weather(flagged, wx.fill_key_date_weather(flagged, weather)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.pkey is None and r.year_date is None and r.model_cohort is None
    assert r.model_cohort_adj == 0
    assert (r.temp_min, r.temp_max, r.temp_avg) == (None, None, None)


def test_key_in_two_years_doubles_rows_unless_match_year(spark):
    rows = [
        {"x_id": 1, "occupancy_date": D(2022, 6, 1)},
        {"x_id": 2, "occupancy_date": D(2023, 6, 1)},
    ]
    assert _flag(spark, rows).count() == 4
    matched = _flag(spark, rows, match_year=True).collect()
    assert len(matched) == 2
    assert all(r.year_date == r.occupancy_date.year for r in matched)


@pytest.mark.parametrize("days,flag", [(273, 0), (274, 1)])
def test_closed_year_threshold(spark, days, flag):
    start = D(2022, 1, 1)
    rows = [{"x_id": i, "occupancy_date": start + dt.timedelta(days=i)} for i in range(days)]
    out = _flag(spark, rows).select("model_cohort").distinct().collect()
    assert [r.model_cohort for r in out] == [flag]


@pytest.mark.parametrize("as_of,ratio", [(D(2023, 4, 10), 0.75), (D(2024, 1, 10), 7.5)])
def test_open_year_divides_by_day_of_year(spark, as_of, ratio):
    rows = [{"x_id": i, "occupancy_date": D(2023, 1, 1) + dt.timedelta(days=i)} for i in range(75)]
    clean = occ.clean_occupancy([occupancy_rows(spark, rows)])
    out = occ.flag_cohort(clean, occ.category_dictionary(clean), as_of)
    got = out.select("days_open_pct", "model_cohort").distinct().collect()
    assert [(r.days_open_pct, r.model_cohort) for r in got] == [(ratio, 1)]


def test_other_years_have_no_ratio(spark):
    rows = [{"x_id": i, "occupancy_date": D(2021, 1, 1) + dt.timedelta(days=i)} for i in range(365)]
    got = _flag(spark, rows).select("days_open_pct", "model_cohort").distinct().collect()
    assert [(r.days_open_pct, r.model_cohort) for r in got] == [(None, 0)]


def test_fill_uses_two_preceding_original_values(spark):
    temps = [None, 10.0, 20.0, None, None, None, 40.0, None]
    df = spark.createDataFrame(
        [("k", D(2022, 1, 1) + dt.timedelta(days=i), t) for i, t in enumerate(temps)],
        "pkey string, occupancy_date date, temp_min double",
    )
    out = impute_from_preceding(df, "pkey", "occupancy_date", ["temp_min"]).orderBy("occupancy_date")
    assert [r.temp_min for r in out.collect()] == [None, 10.0, 20.0, 15.0, 20.0, None, 40.0, 40.0]


def test_station_weather_keeps_different_readings(spark):
    day = D(2022, 3, 1)
    w = weather_rows(spark, [
        {"date": day, "min": 1.0, "max": 5.0, "temp": 3.0},
        {"date": day, "min": 1.0, "max": 5.0, "temp": 3.0},
        {"date": day, "min": 2.0, "max": 6.0, "temp": 4.0},
        {"stn": "111111", "date": day, "min": 9.0, "max": 9.0, "temp": 9.0},
    ])
    assert wx.station_weather([w], "990417").count() == 2


def _history(spark, values, start=D(2023, 1, 1)):
    rows = [{"x_id": i, "occupancy_date": start + dt.timedelta(days=i),
             "occupied_beds": v} for i, v in enumerate(values)]
    clean = occ.clean_occupancy([occupancy_rows(spark, rows)])
    flagged = occ.flag_cohort(clean, occ.category_dictionary(clean), AS_OF)
    return flagged.withColumns({c: F.lit(None).cast("double") for c in ("temp_min", "temp_max", "temp_avg")})


def test_trailing_window_spans_eight_dates(spark):
    out = fc.trailing_averages(_history(spark, list(range(1, 11)))).collect()
    assert out[0].avg_occupied_l7d == 7.0
    out = fc.trailing_averages(_history(spark, [900, 80] + [0] * 7)).collect()
    assert out[0].avg_occupied_l7d == 10.0


@pytest.mark.parametrize(
    "latest,first",
    [(D(2023, 11, 1), D(2023, 11, 15)), (D(2023, 11, 14), D(2023, 11, 15)),
     (D(2023, 11, 15), D(2023, 11, 16))],
)
def test_horizon_anchor(spark, latest, first):
    hist = _history(spark, [1], start=latest)
    out = fc.forecast_horizon(hist, D(2023, 11, 15)).orderBy("horizon_day").collect()
    assert [r.occupancy_date for r in out] == [first + dt.timedelta(days=i) for i in range(5)]


def test_forecast_day_uses_fixed_offset():
    from sheltercast.functions import coverage_date, forecast_date

    instant = dt.datetime(2023, 7, 1, 4, 30)
    assert coverage_date(instant) == D(2023, 7, 1)
    assert forecast_date(instant) == D(2023, 6, 30)


def test_renamed_program_repeats_forecast(spark):
    start = D(2023, 1, 1)
    rows = [{"x_id": i, "occupancy_date": start + dt.timedelta(days=i),
             "program_name": "A" if i < 200 else "B"} for i in range(300)]
    clean = occ.clean_occupancy([occupancy_rows(spark, rows)])
    flagged = occ.flag_cohort(clean, occ.category_dictionary(clean), AS_OF)
    hist = flagged.withColumns({c: F.lit(None).cast("double") for c in ("temp_min", "temp_max", "temp_avg")})
    assert fc.forecast_features(hist, D(2023, 11, 15)).count() == 10


def test_rank_ties_share_rank_and_null_time_ranks_last(spark):
    schema = "pkey string, occupancy_date date, pred_time string, pred_occupied double, " \
             "pred_lower_80 double, pred_upper_80 double, model_name string, horizon_day bigint"
    day = D(2023, 11, 6)
    rows = [
        ("k", day, "2023-11-05 01:30 PM", 1.0, 0.0, 2.0, "m", 1),
        ("k", day, "2023-11-05 01:30 PM", 2.0, 0.0, 2.0, "m", 1),
        ("k", day, "2023-11-05 01:30 PM", 2.0, 0.0, 2.0, "m", 1),
        ("k", day, "2023-11-05 11:00 AM", 3.0, 0.0, 2.0, "m", 1),
        ("k", day, None, 4.0, 0.0, 2.0, "m", 1),
    ]
    out = pred.rank_predictions(spark.createDataFrame(rows, schema))
    assert sorted(r.pred_rank for r in out.collect()) == [1, 1, 3, 4]


def test_run_time_parsing(spark):
    df = spark.createDataFrame(
        [("2023-11-05 12:05 AM",), ("2023-11-05 12:05 PM",), ("2023-11-05  1:30 pm ",)], "t string"
    )
    got = [r.x for r in df.select(parse_run_time("t").alias("x")).collect()]
    assert got == [dt.datetime(2023, 11, 5, 0, 5), dt.datetime(2023, 11, 5, 12, 5),
                   dt.datetime(2023, 11, 5, 13, 30)]
    bad = spark.createDataFrame([("junk",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_run_time("t")).collect()


def test_split_weather_join_equals_plain_join(spark):
    start = D(2022, 1, 1)
    rows = [{"x_id": i, "occupancy_date": start + dt.timedelta(days=i)} for i in range(6)]
    rows.append({"x_id": 99, "occupancy_date": start + dt.timedelta(days=2), "location_id": None})
    flagged = _flag(spark, rows)
    weather = wx.station_weather(
        [weather_rows(spark, [
            {"date": start, "min": 1.0, "max": 5.0, "temp": 3.0},
            {"date": start + dt.timedelta(days=1), "min": 2.0, "max": 6.0, "temp": 4.0},
            # one reading lacking its minimum: that column is filled, the others kept
            {"date": start + dt.timedelta(days=2), "min": None, "max": 7.0, "temp": 5.0},
            # two readings of one night
            {"date": start + dt.timedelta(days=3), "min": 3.0, "max": 8.0, "temp": 6.0},
            {"date": start + dt.timedelta(days=3), "min": 4.0, "max": 9.0, "temp": 7.0},
            # day 4 has no reading
            {"date": start + dt.timedelta(days=5), "min": 5.0, "max": 9.0, "temp": 7.0},
        ])],
        "990417",
    )
    filled = wx.fill_key_date_weather(flagged, weather)
    plain = wx.integrate_weather(flagged, filled)
    split = wx.integrate_weather(flagged, filled, weather=weather, broadcast_weather=True, broadcast_gaps=True)
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    shuffled = wx.integrate_weather(flagged, filled, weather=weather, broadcast_weather=True, broadcast_gaps=False)
    assert sorted(map(tuple, shuffled.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    day2 = [r for r in split.collect() if r.occupancy_date == start + dt.timedelta(days=2) and r.pkey]
    assert [(r.temp_min, r.temp_max) for r in day2] == [(1.5, 7.0)]


def test_outlook_adds_up(spark):
    """Made-up counts: program 1 has a forecast for one night, program 2 none, program 3 reported too long ago."""
    from sheltercast.plans.programs import occupancy_outlook

    day = lambda n: dt.date(2023, 11, n)
    records = spark.createDataFrame(
        [(1, day(14), 1, "Men", 10), (2, day(13), 1, "Men", 20), (3, day(14), 2, " men", 4), (4, day(6), 3, "Women", 9)],
        "x_id long, occupancy_date date, program_id long, sector string, occupied long",
    )
    vacancies = spark.createDataFrame([(1, day(15), 12.5), (3, day(15), 99.0)], "program_id long, occupancy_date date, expected_occupied double")
    horizon = spark.createDataFrame([(day(15),), (day(16),)], "occupancy_date date")
    found = {(r.level, r.sector, r.program_id, r.occupancy_date.day): tuple(r)[4:] for r in occupancy_outlook(records, vacancies, horizon).collect()}
    assert found == {
        ("program", "men", 1, 15): (12.5, 1, 1), ("program", "men", 1, 16): (15.0, 1, 0),
        ("program", "men", 2, 15): (4.0, 1, 0), ("program", "men", 2, 16): (4.0, 1, 0),
        ("sector", "men", None, 15): (16.5, 2, 1), ("sector", "men", None, 16): (19.0, 2, 0),
        ("city", None, None, 15): (16.5, 2, 1), ("city", None, None, 16): (19.0, 2, 0),
    }
