"""Reporting coverage of entities per calendar year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def days_open(
    df: DataFrame, key: str, date_col: str, year_col: str = "year_date", out_col: str = "days_open"
) -> DataFrame:
    """Exact number of distinct dates per non-null key and calendar year, as a double, and the first and last.

    Repeated rows and lookup copies do not change the count.  Every date sets one bit of
    its year, 61 bits to a column, so rows are reduced to one per key and year where they
    are read, whatever their order.  Rows without a date count as one date of no year.
    """
    day = F.dayofyear(date_col) - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % 61)
    words = [F.bit_or(F.when(F.floor(day / 61) == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"__days_{i}") for i in range(6)]
    years = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, F.year(date_col).cast("long").alias(year_col))
        .agg(*words, F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
    )
    counted = sum((F.bit_count(f"__days_{i}") for i in range(6)), F.lit(0))
    days = F.when(F.col(year_col).isNull(), 1).otherwise(counted).cast("double")
    return years.select(key, year_col, days.alias(out_col), "first_date", "last_date")


def attach_coverage(
    rows: DataFrame,
    coverage: DataFrame,
    key: str,
    figure_cols: Sequence[str],
    match_year: bool = False,
    date_col: str = "occupancy_date",
    year_col: str = "year_date",
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join per key-year figures onto rows.

    By default the join is on the key alone, so a row repeats once per year in
    which its key reported and takes that year's figures.  ``match_year`` adds the
    row's own calendar year to the join, giving at most one match.  Rows with a
    null key never match.  When the figures are broadcast that costs nothing;
    when they are shuffled, null-key rows bypass the join with null figures so
    that they do not pile up in one join task.
    """
    figures = coverage.select(key, year_col, *figure_cols)
    if match_year:
        figures = figures.withColumnRenamed(year_col, "__year")
    if broadcast:
        return _join(rows, F.broadcast(figures), key, figure_cols, match_year, date_col, year_col)
    keyed = _join(
        rows.where(F.col(key).isNotNull()), figures, key, figure_cols, match_year, date_col, year_col
    )
    types = {f.name: f.dataType for f in coverage.schema.fields}
    unkeyed = rows.where(F.col(key).isNull()).withColumns(
        {c: F.lit(None).cast(types.get(c, T.DoubleType())) for c in (year_col, *figure_cols)}
    )
    return keyed.unionByName(unkeyed)


def _join(rows, figures, key, figure_cols, match_year, date_col, year_col):
    if not match_year:
        return rows.join(figures, [key], "left")
    dated = rows.withColumn("__year", F.year(date_col).cast("long"))
    joined = dated.join(figures, [key, "__year"], "left")
    return joined.withColumn(
        year_col, F.when(F.col(figure_cols[0]).isNotNull(), F.col("__year"))
    ).drop("__year")
