"""Gap filling of daily covariates along each entity's observed dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def entity_date_spine(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Distinct (key, date) pairs actually observed, null keys left out.

    Dates an entity never reported are not added.
    """
    return df.where(F.col(key).isNotNull()).select(key, date_col).distinct()


def join_daily_covariates(
    spine: DataFrame,
    covariates: DataFrame,
    date_col: str,
    cov_date_col: str,
    columns: Sequence[str],
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join daily covariates by exact date; k readings of a date give k rows."""
    cov = covariates.select(F.col(cov_date_col).alias("__cov_date"), *columns)
    if broadcast:
        cov = F.broadcast(cov)
    return spine.join(cov, spine[date_col] == cov["__cov_date"], "left").drop("__cov_date")


def impute_from_preceding(
    df: DataFrame,
    key: str,
    order_col: str,
    columns: Sequence[str],
    rows: int = 2,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Replace nulls by the mean of the previous ``rows`` rows of the same key.

    The frame counts rows, not days, so the preceding rows may lie far back.  The
    mean reads original values only: a filled value never feeds a later fill,
    and observed values never change.  If all preceding values are null the
    value stays null.  All columns share one window, hence one sort.  Rows of one
    date are ordered by ``tiebreak`` (ascending, nulls last), so a date with
    several readings fills the same way on every run.
    """
    order = [F.col(order_col).asc()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(-rows, -1)
    return df.withColumns({c: F.coalesce(F.col(c), F.avg(F.col(c)).over(w)) for c in columns})
