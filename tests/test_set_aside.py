"""Rows set aside for a look: broken occupancy records, run times that do not parse."""

import datetime as dt

from sheltercast.operators.sets import repeated_ids, union_shards
from sheltercast.plans import monitoring as mon
from sheltercast.plans import occupancy as occ
from sheltercast.plans import predictions as pred
from tests.conftest import occupancy_rows

D = dt.date


def test_quarantine_has_each_broken_row_with_its_rule(spark):
    # records made up for the test, each breaking one rule
    day = {"occupancy_date": D(2022, 3, 1)}
    rows = [
        {**day, "x_id": 1},
        {**day, "x_id": 2}, {**day, "x_id": 2},
        {"occupancy_date": D(2023, 3, 1), "x_id": 3},
        {**day, "x_id": 4, "location_id": None},
        {**day, "x_id": 5, "capacity_type": None, "capacity_actual_room": 3},
        {**day, "x_id": 6, "capacity_actual_bed": None},
        {**day, "x_id": 7, "capacity_actual_bed": 0, "occupied_beds": 0},
        {**day, "x_id": 8, "occupied_beds": 11},
    ]
    out = mon.quarantine_rows([("occupancy_2022", 2022, occupancy_rows(spark, rows))])
    assert {(r.file, r.rule, r.x_id) for r in out.collect()} == {
        ("occupancy_2022", rule, x_id)
        for rule, x_id in [
            ("repeated_row", 2), ("wrong_year", 3), ("no_location", 4), ("no_capacity_type", 5),
            ("no_measures", 6), ("zero_capacity", 7), ("over_capacity", 8),
        ]
    }
    assert out.count() == 7


def test_only_rows_that_share_an_id_are_compared_for_repeats(spark):
    # records made up for the test: repeats, different rows of one id, and rows without an id
    day = {"occupancy_date": D(2022, 3, 1)}
    first = [{**day, "x_id": 1}, {**day, "x_id": 2}, {**day, "x_id": 2}, {**day, "x_id": 2, "occupied_beds": 6}, {**day, "x_id": None}, {**day, "x_id": None}]
    shards = [occupancy_rows(spark, first), occupancy_rows(spark, [{**day, "x_id": 1}, {**day, "x_id": None}])]
    ids = repeated_ids(shards, "x_id")
    assert sorted(map(tuple, ids.collect()), key=str) == [(0, 2), (0, None)]
    kept = union_shards(shards, "x_id", ids)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, union_shards(shards).collect()), key=str)
    assert kept.count() == 6
    files = [("a", 2022, shards[0]), ("b", 2022, shards[1])]
    assert sorted(map(tuple, mon.quarantine_rows(files, ids).collect()), key=str) == sorted(map(tuple, mon.quarantine_rows(files).collect()), key=str)


def test_only_unreadable_run_times_are_set_aside(spark):
    # run times made up for the test
    log = spark.createDataFrame([("2023-11-01 09:30 AM", 1), ("soon", 2), (None, 3)], "pred_time string, n int")
    assert [r.n for r in pred.unparsed_run_times(log).collect()] == [2]


def test_extended_dictionary_keeps_ids_and_repeats_nothing(spark):
    old, new = (
        occupancy_rows(spark, [{"x_id": i, "occupancy_date": D(2022, 1, 1), "sector": s} for i, s in enumerate(sectors)])
        for sectors in (["Men", "Women"], ["Youth", None, "Families", "Men", "men", None])
    )
    stored = occ.category_dictionary(occ.clean_occupancy([old]))
    extended = occ.extend_category_dictionary(stored, new)
    got = {r.value: r.id for r in extended.where("name = 'sector'").collect()}
    assert got == {"Men": 1, "Women": 2, "Families": 3, "Youth": 4, "men": 5, None: 6}
    assert occ.extend_category_dictionary(extended, new).count() == extended.count()
