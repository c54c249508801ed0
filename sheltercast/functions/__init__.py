"""Column expressions shared by the stages: keys, clocks, coverage ratios and time parsing."""

from sheltercast.functions.clock import as_of_instant, coverage_date, forecast_date
from sheltercast.functions.flags import (
    completeness_gate,
    coverage_ratio,
    fold_text,
    threshold_flag,
)
from sheltercast.functions.keys import composite_key
from sheltercast.functions.timeparse import (
    RUN_TIME_PATTERN,
    normalize_spaces,
    parse_run_time,
    try_parse_run_time,
)

__all__ = [
    "RUN_TIME_PATTERN",
    "as_of_instant",
    "completeness_gate",
    "composite_key",
    "coverage_date",
    "coverage_ratio",
    "fold_text",
    "forecast_date",
    "normalize_spaces",
    "parse_run_time",
    "threshold_flag",
    "try_parse_run_time",
]
