"""Parsing of forecast run times such as ``2023-11-05 01:30 PM``.

Run times are wall-clock text without a zone, written by hand-rolled export code:
the hour may have one or two digits, AM/PM may be in any case, and spaces may be
doubled or trailing.  Text is trimmed, inner runs of spaces collapsed and the
marker upper-cased before it is parsed as a zone-less timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day, 12-hour clock with one or two hour digits, minutes, AM/PM.
RUN_TIME_PATTERN = "yyyy-M-d h:mm a"


def normalize_spaces(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def _clean(col: Column | str) -> Column:
    return F.upper(normalize_spaces(col))


def try_parse_run_time(col: Column | str) -> Column:
    """Zone-less parse; null for null text and for text that does not parse."""
    text = _clean(col)
    valid = F.try_to_timestamp(text, F.lit(RUN_TIME_PATTERN)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(RUN_TIME_PATTERN))).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def parse_run_time(col: Column | str) -> Column:
    """Zone-less parse that fails the query on text that does not parse."""
    text = _clean(col)
    valid = F.try_to_timestamp(text, F.lit(RUN_TIME_PATTERN)).isNotNull()
    return F.when(
        text.isNotNull() & ~valid,
        F.raise_error(F.concat(F.lit("run time does not parse: "), text)),
    ).otherwise(F.to_timestamp_ntz(text, F.lit(RUN_TIME_PATTERN)))
