"""Dictionary lookups that turn category text into ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_categories(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    scoped: bool = False,
    broadcast: bool | None = None,
    name_col: str = "name",
    value_col: str = "value",
    id_col: str = "id",
) -> DataFrame:
    """Add ``<column>_id`` for each category column by a case-insensitive lookup.

    Unscoped (the default), a row pairs with every dictionary row whose value
    equals its own ignoring case, whatever that row's name, and takes that row's
    ``<column>_id``: null when the entry belongs to another column.  Case
    variants and texts shared by two columns therefore multiply rows.  Scoped,
    each lookup only sees its own column's entries and takes the smallest id
    among case variants, so the row count never changes.

    ``broadcast`` says whether the dictionary is small enough to ship to every
    task (decide it from a count of the stored dictionary); ``None`` leaves the
    choice to the planner.
    """
    out = df
    for c in columns:
        key = f"__{c}_key"
        if scoped:
            look = (
                dictionary.where(F.col(name_col) == F.lit(c))
                .where(F.col(value_col).isNotNull())
                .groupBy(F.lower(F.col(value_col)).alias(key))
                .agg(F.min(id_col).alias(f"{c}_id"))
            )
        else:
            look = dictionary.where(F.col(value_col).isNotNull()).select(
                F.lower(F.col(value_col)).alias(key), F.col(f"{c}_id")
            )
        if broadcast:
            look = F.broadcast(look)
        out = out.join(look, F.lower(out[c]) == look[key], "left").drop(key)
    return out
