"""Properties over generated small extracts."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheltercast.operators.fill import impute_from_preceding
from sheltercast.plans import forecast as fc
from sheltercast.plans import occupancy as occ
from tests.conftest import occupancy_rows

AS_OF = dt.date(2023, 11, 15)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Category texts with case and spacing variants, as the extracts carry them.
SECTORS = st.sampled_from(["Men", "men", "Women", "Families", "Mixed Adult", None])
MODELS = st.sampled_from(["Emergency", "Emergency ", "Transitional", None])
AREAS = st.sampled_from(["Base Shelter System", "Transitional", "Winter Programs"])

rows_strategy = st.lists(
    st.fixed_dictionaries(
        {
            "program_id": st.integers(1, 4),
            "location_id": st.one_of(st.none(), st.integers(1, 2)),
            "day": st.integers(0, 700),
            "sector": SECTORS,
            "program_model": MODELS,
            "program_area": AREAS,
            "occupied_beds": st.one_of(st.none(), st.integers(0, 50)),
        }
    ),
    min_size=1,
    max_size=30,
)


def _extract(spark, rows):
    start = dt.date(2022, 1, 1)
    return occupancy_rows(
        spark,
        [
            {**{k: v for k, v in r.items() if k != "day"}, "x_id": i,
             "occupancy_date": start + dt.timedelta(days=r["day"])}
            for i, r in enumerate(rows)
        ],
    )


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_ids_dense_and_independent_of_partitioning(spark, rows, parts):
    clean = occ.clean_occupancy([_extract(spark, rows)])
    one = {(r.name, r.value, r.id) for r in occ.category_dictionary(clean.coalesce(1)).collect()}
    many = {(r.name, r.value, r.id) for r in occ.category_dictionary(clean.repartition(parts)).collect()}
    assert one == many
    by_name = {}
    for name, _, i in one:
        by_name.setdefault(name, []).append(i)
    assert all(sorted(ids) == list(range(1, len(ids) + 1)) for ids in by_name.values())


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-40, 40, allow_nan=False)), min_size=1, max_size=25))
def test_fill_never_changes_observed_values(spark, values):
    df = spark.createDataFrame(
        [("k", dt.date(2022, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
        "pkey string, occupancy_date date, t double",
    )
    out = [r.t for r in impute_from_preceding(df, "pkey", "occupancy_date", ["t"]).orderBy("occupancy_date").collect()]
    for i, (before, after) in enumerate(zip(values, out)):
        if before is not None:
            assert after == before
        else:
            prev = [v for v in values[max(0, i - 2):i] if v is not None]
            assert (after is None) == (not prev)


@SETTINGS
@given(rows=rows_strategy)
def test_corrected_flagging_keeps_one_row_per_clean_row(spark, rows):
    clean = occ.clean_occupancy([_extract(spark, rows)])
    d = occ.category_dictionary(clean)
    flagged = occ.flag_cohort(clean, d, AS_OF, scoped=True, match_year=True)
    assert flagged.count() == clean.count()


@SETTINGS
@given(rows=rows_strategy)
def test_forecast_has_five_dated_rows_per_variant(spark, rows):
    clean = occ.clean_occupancy([_extract(spark, rows)])
    flagged = occ.flag_cohort(clean, occ.category_dictionary(clean), AS_OF)
    history = flagged.withColumns({c: F.lit(None).cast("double") for c in ("temp_min", "temp_max", "temp_avg")})
    features = fc.forecast_features(history, AS_OF)
    variants = fc.cohort_attributes(history).count()
    assert features.count() == 5 * variants
    assert features.where("occupancy_date IS NULL").count() == 0
