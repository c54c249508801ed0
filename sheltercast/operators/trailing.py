"""Trailing means ending at each entity's latest date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_averages(
    df: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[tuple[str, str]],
    lookback_days: int = 7,
    max_col: str = "max_date",
    start_col: str = "start_date",
) -> DataFrame:
    """Per non-null key: its latest date M and rounded means over [M - lookback, M].

    ``columns`` pairs each input column with its output name.  Every row in the
    window counts, repeats too; nulls are skipped; a mean with no value is
    null.  Means are rounded to whole numbers, halves away from zero.

    Rows are first summed per (key, date) where they are read, so the window that
    finds each key's latest date runs over at most one row per date and a key
    holding many rows stays cheap.
    """
    aggs = []
    for c, _ in columns:
        aggs.append(F.sum(F.col(c).cast("double")).alias(f"__s_{c}"))
        aggs.append(F.count(F.col(c)).alias(f"__n_{c}"))
    daily = df.where(F.col(key).isNotNull()).groupBy(key, date_col).agg(*aggs)
    latest = F.max(date_col).over(Window.partitionBy(key))
    windowed = daily.withColumn(max_col, latest).where(
        F.col(date_col) >= F.date_sub(F.col(max_col), lookback_days)
    )
    means = []
    for c, out in columns:
        n = F.sum(f"__n_{c}")
        means.append(
            F.when(n > 0, F.round(F.sum(f"__s_{c}") / n, 0)).cast("double").alias(out)
        )
    return windowed.groupBy(key, max_col).agg(*means).select(
        key,
        max_col,
        F.date_sub(F.col(max_col), lookback_days).alias(start_col),
        *[out for _, out in columns],
    )
