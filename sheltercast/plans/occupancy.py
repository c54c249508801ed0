"""Occupancy stages: merged extract, category dictionary, entity keys and cohort flags."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheltercast.functions import completeness_gate, composite_key, coverage_ratio, threshold_flag
from sheltercast.operators.coverage import attach_coverage, days_open
from sheltercast.operators.dictionary import assign_ids, spread_ids, stack_distinct_values
from sheltercast.operators.lookup import encode_categories
from sheltercast.operators.measures import merge_measure_families
from sheltercast.operators.sets import union_shards
from sheltercast.schemas import (
    CATEGORY_COLUMNS,
    CLEAN_COLUMNS,
    DICTIONARY_COLUMNS,
    FLAGGED_COLUMNS,
    KEY_ID_COLUMNS,
    MEASURE_FAMILIES,
)

COVERAGE_FIGURES = ("days_open", "days_open_pct", "model_cohort")
#: All that a row's entity keys and ids depend on.
ENTITY_COLUMNS = (*[c for c in KEY_ID_COLUMNS if c in CLEAN_COLUMNS], *CATEGORY_COLUMNS)


def clean_occupancy(shards: Sequence[DataFrame], repeated: DataFrame | None = None) -> DataFrame:
    """One occupancy table with a single family of measures.

    Exact repeats are removed within each extract, then the extracts are stacked,
    so a night delivered in both extracts stays twice.  The six measures come
    from the bed family when the capacity type mentions beds (ignoring case) and
    from the room family otherwise.  ``repeated`` may hold the ``repeated_ids`` of
    ``x_id``; then only rows with such ids are compared.
    """
    return _merged(union_shards(shards, "x_id", repeated))


def records(shards: Sequence[DataFrame]) -> DataFrame:
    """The rows of ``clean_occupancy`` with exact repeats left in, for results that repeats do not change."""
    return _merged(reduce(DataFrame.unionByName, shards))


def _merged(stacked: DataFrame) -> DataFrame:
    return merge_measure_families(stacked, "capacity_type", MEASURE_FAMILIES).select(*CLEAN_COLUMNS)


def category_dictionary(clean: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Integer ids of the distinct values of each categorical column.

    Values are taken exactly as stored (case and spaces matter) and null gets an
    id too.  Ids are dense per column, in code-point order with null last.
    """
    values = stack_distinct_values(clean, columns)
    return spread_ids(assign_ids(values), columns).select(*DICTIONARY_COLUMNS)


def extend_category_dictionary(
    dictionary: DataFrame, extract: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """``dictionary`` with the values of ``extract`` that it lacks; ids once given stay.

    New ids go on from the highest id of their column, in code-point order with null last.
    """
    known = dictionary.select(F.col("name").alias("__name"), F.col("value").alias("__value"))
    values = stack_distinct_values(extract, columns)
    new = values.join(known, (values["name"] == known["__name"]) & values["value"].eqNullSafe(known["__value"]), "left_anti")
    highest = dictionary.groupBy("name").agg(F.max("id").alias("__highest"))
    numbered = assign_ids(new).join(highest, "name", "left").withColumn("id", F.col("id") + F.coalesce("__highest", F.lit(0)))
    return dictionary.unionByName(spread_ids(numbered, columns).select(*DICTIONARY_COLUMNS))


def encode_entities(
    clean: DataFrame, dictionary: DataFrame, scoped: bool = False, broadcast: bool | None = None
) -> DataFrame:
    """Add the five category ids and the nine-part entity key ``pkey``."""
    encoded = encode_categories(clean, dictionary, CATEGORY_COLUMNS, scoped=scoped, broadcast=broadcast)
    return encoded.withColumn("pkey", composite_key(KEY_ID_COLUMNS))


def entity_keys(clean: DataFrame, dictionary: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Every key of each entity, with its category ids, beside ``one_key``: the key that scoped lookups give.

    Category texts that differ only in case give an entity one key for each combination of
    their ids, and all its keys have the same rows.
    """
    entities = clean.select(*ENTITY_COLUMNS).distinct()
    one = encode_entities(entities, dictionary, scoped=True, broadcast=broadcast)
    every = encode_entities(one.select(*entities.columns, F.col("pkey").alias("one_key")), dictionary, broadcast=broadcast)
    return every.where(F.col("pkey").isNotNull()).select("one_key", "pkey", *[f"{c}_id" for c in CATEGORY_COLUMNS]).distinct()


def key_year_coverage(
    keyed: DataFrame,
    as_of_date: dt.date,
    threshold: float = 0.75,
    closed_years: Sequence[int] = (2022,),
    open_year: int = 2023,
) -> DataFrame:
    """Distinct nights, share of the year and cohort flag per entity key and year, with its first and last night."""
    counts = days_open(keyed, "pkey", "occupancy_date")
    ratio = coverage_ratio("days_open", "year_date", as_of_date, closed_years, open_year)
    return (
        counts.withColumn("days_open_pct", ratio)
        .withColumn("model_cohort", threshold_flag("days_open_pct", threshold))
        .select("pkey", "year_date", *COVERAGE_FIGURES, "first_date", "last_date")
    )


def flag_cohort(
    clean: DataFrame,
    dictionary: DataFrame,
    as_of_date: dt.date,
    scoped: bool = False,
    match_year: bool = False,
    threshold: float = 0.75,
    closed_years: Sequence[int] = (2022,),
    open_year: int = 2023,
    broadcast_dictionary: bool | None = None,
    store_coverage: Callable[[DataFrame], DataFrame] | None = None,
    broadcast_limit: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    """Encode entity keys and flag keys that reported on enough of a year's days.

    Each row takes the coverage figures of its key: by default for every year in
    which the key reported (so a key seen in two years doubles its rows), or with
    ``match_year`` only for the row's own year.  ``scoped`` limits each lookup to
    its own column's dictionary entries.  ``model_cohort_adj`` is the flag, forced
    to 0 where any of the nine key ids is missing.

    ``store_coverage`` may persist the per key-year figures before they are
    joined back; ``broadcast_limit`` then decides from the stored table whether
    the figures are shipped to every task.
    """
    keyed = encode_entities(clean, dictionary, scoped=scoped, broadcast=broadcast_dictionary)
    coverage = key_year_coverage(keyed, as_of_date, threshold, closed_years, open_year)
    small = None
    if store_coverage is not None:
        coverage = store_coverage(coverage)
        small = broadcast_limit(coverage) if broadcast_limit else None
    flagged = attach_coverage(
        keyed, coverage, "pkey", COVERAGE_FIGURES, match_year=match_year, broadcast=small
    )
    flagged = flagged.withColumn(
        "model_cohort_adj", completeness_gate("model_cohort", KEY_ID_COLUMNS)
    )
    return flagged.select(*FLAGGED_COLUMNS)


def one_row_by_entity(clean: DataFrame, by_year: bool = False) -> DataFrame:
    """One of the rows of every entity, or with ``by_year`` of every entity and year."""
    others = [F.first(c).alias(c) for c in clean.columns if c not in (*ENTITY_COLUMNS, "occupancy_date")]
    groups = clean.groupBy(*ENTITY_COLUMNS, *[F.year("occupancy_date")] * by_year)
    return groups.agg(F.min("occupancy_date").alias("occupancy_date"), *others).select(*clean.columns)


def entity_flags(flagged: DataFrame) -> DataFrame:
    """What flagging adds to the rows of ``one_row_by_entity``, beside the columns that tell the entity and year."""
    added = [c for c in FLAGGED_COLUMNS if c not in CLEAN_COLUMNS]
    return flagged.select(*ENTITY_COLUMNS, F.year("occupancy_date").alias("of_year"), *added)


def flag_by_entity(clean: DataFrame, flags: DataFrame, match_year: bool = False, broadcast: bool = False) -> DataFrame:
    """The rows of ``flag_cohort`` from the ``entity_flags`` of each entity.

    Ids, keys and coverage are the same for all rows of an entity (with ``match_year``: of an
    entity and year), so each row takes them in one join, however many lookups they need.
    """
    of = flags.withColumnsRenamed({c: f"__{c}" for c in ENTITY_COLUMNS})
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in ENTITY_COLUMNS]
    if match_year:
        same.append(F.year("occupancy_date").eqNullSafe(F.col("of_year")))
    return clean.join(F.broadcast(of) if broadcast else of, same).select(*FLAGGED_COLUMNS)


def coverage_from_flagged(flagged: DataFrame, as_of_date: dt.date, **kw) -> DataFrame:
    """Key-year coverage recomputed from flagged rows (lookup copies do not count twice)."""
    return key_year_coverage(flagged, as_of_date, **kw)


def approx_key_year_coverage(
    keyed: DataFrame,
    as_of_date: dt.date,
    threshold: float = 0.75,
    closed_years: Sequence[int] = (2022,),
    open_year: int = 2023,
) -> DataFrame:
    """Key-year coverage from HyperLogLog sketches of nights.

    One partial aggregate per task and a fixed-size sketch per key-year, instead
    of an exact distinct, for histories too long to deduplicate.
    """
    counts = (
        keyed.where(F.col("pkey").isNotNull())
        .groupBy("pkey", F.year("occupancy_date").cast("long").alias("year_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("occupancy_date"), 16)).cast("double").alias("days_open"))
    )
    ratio = coverage_ratio("days_open", "year_date", as_of_date, closed_years, open_year)
    return (
        counts.withColumn("days_open_pct", ratio)
        .withColumn("model_cohort", threshold_flag("days_open_pct", threshold))
        .select("pkey", "year_date", *COVERAGE_FIGURES)
    )


def cohort_keys(coverage: DataFrame) -> DataFrame:
    """Keys that ``key_year_coverage`` puts in the cohort in some year, their first and last night and nights reported."""
    return (
        coverage.groupBy("pkey")
        .agg(
            F.max("model_cohort").alias("__cohort"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("days_open").cast("long").alias("dates_reported"),
        )
        .where(F.col("__cohort") == 1)
        .drop("__cohort")
    )


def incomplete_key_rows(flagged: DataFrame) -> DataFrame:
    """Rows without each of the nine key ids; one row per id column, zeros included."""
    counts = flagged.agg(
        *[
            F.coalesce(F.sum(F.col(c).isNull().cast("long")), F.lit(0)).alias(c)
            for c in KEY_ID_COLUMNS
        ]
    )
    return counts.unpivot([], list(KEY_ID_COLUMNS), "id_column", "rows").select(
        "id_column", F.col("rows").cast("long")
    )


def dictionary_collisions(dictionary: DataFrame) -> DataFrame:
    """Folded category texts that match two or more dictionary entries ignoring case."""
    return (
        dictionary.where(F.col("value").isNotNull())
        .groupBy(F.lower("value").alias("folded_value"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("entries"),
            F.countDistinct("name").cast("long").alias("names"),
        )
        .where(F.col("entries") >= 2)
    )
