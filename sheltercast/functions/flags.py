"""Coverage ratio, cohort flag and completeness gate."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(col: Column | str) -> Column:
    """Case folding used for matching only; stored text is never recased."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def coverage_ratio(
    days_open: Column | str,
    year: Column | str,
    as_of_date: dt.date,
    closed_years: Sequence[int] = (2022,),
    open_year: int = 2023,
) -> Column:
    """Share of a year's days on which an entity reported.

    A closed year divides by its length; the open year divides by the day of
    year of ``as_of_date`` (so it can exceed 1 when ``as_of_date`` lies in a later
    year); any other year gives null.
    """
    days = (F.col(days_open) if isinstance(days_open, str) else days_open).cast("double")
    yr = F.col(year) if isinstance(year, str) else year
    expr = None
    for y in closed_years:
        length = 366.0 if calendar.isleap(y) else 365.0
        branch = (yr == F.lit(y), days / F.lit(length))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    day_of_year = float(as_of_date.timetuple().tm_yday)
    branch = (yr == F.lit(open_year), days / F.lit(day_of_year))
    expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr.otherwise(F.lit(None).cast("double"))


def threshold_flag(value: Column | str, threshold: float = 0.75) -> Column:
    """1 at or above ``threshold``; 0 below it or when the value is null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("long")


def completeness_gate(flag: Column | str, id_columns: Sequence[str]) -> Column:
    """Force ``flag`` to 0 where any id is null or renders as empty text."""
    f = F.col(flag) if isinstance(flag, str) else flag
    missing = None
    for c in id_columns:
        cond = F.col(c).isNull() | (F.col(c).cast("string") == F.lit(""))
        missing = cond if missing is None else (missing | cond)
    return F.when(missing, F.lit(0).cast("long")).otherwise(f.cast("long"))
