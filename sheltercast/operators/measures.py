"""Merging of alternative measure families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_measure_families(
    df: DataFrame,
    selector: str,
    families: Sequence[tuple[str, str, str]],
    token: str = "bed",
) -> DataFrame:
    """Replace each (output, first, second) column pair by one column.

    A row takes ``first`` when ``selector`` contains ``token`` ignoring case, and
    ``second`` otherwise, including when the selector is null.  A null in the
    chosen column stays null: the other family is never used as a fallback.
    """
    pick_first = F.lower(F.col(selector)).contains(token.lower())
    merged = {
        out: F.when(pick_first, F.col(first)).otherwise(F.col(second))
        for out, first, second in families
    }
    dropped = [c for _, first, second in families for c in (first, second)]
    return df.withColumns(merged).drop(*dropped)
