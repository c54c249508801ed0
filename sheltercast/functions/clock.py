"""The build clock.

Coverage ratios and the forecast horizon depend on "today".  A build takes one
instant and derives both dates from it, so every stage of one build agrees.  The
instant is, in order of preference: the ``as_of`` argument, the session setting
``sheltercast.as_of`` (text such as ``2023-11-15 12:00:00``, read as UTC), or now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

AS_OF_SETTING = "sheltercast.as_of"

# Forecast dates are taken at a fixed offset of five hours behind UTC.
FORECAST_UTC_OFFSET_HOURS = -5


def _to_instant(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, 12, 0)
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    return _to_instant(dt.datetime.fromisoformat(text))


def as_of_instant(spark: SparkSession, as_of=None) -> dt.datetime:
    """Resolve the build instant as a naive UTC ``datetime``."""
    chosen = as_of if as_of is not None else spark.conf.get(AS_OF_SETTING, None)
    return _to_instant(chosen or dt.datetime.now(dt.timezone.utc))


def coverage_date(instant: dt.datetime) -> dt.date:
    """UTC calendar date of the instant: the divisor date of coverage ratios."""
    return instant.date()


def forecast_date(instant: dt.datetime) -> dt.date:
    """Calendar date of the instant at the fixed forecast offset (UTC-5)."""
    return (instant + dt.timedelta(hours=FORECAST_UTC_OFFSET_HOURS)).date()
