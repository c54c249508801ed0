"""Integer dictionaries of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stack_distinct_values(
    df: DataFrame, columns: Sequence[str], name_col: str = "name", value_col: str = "value"
) -> DataFrame:
    """Distinct (column name, value) pairs of ``columns``, nulls included, in one scan."""
    return (
        df.select(*columns)
        .unpivot([], list(columns), name_col, value_col)
        .distinct()
    )


def assign_ids(
    values: DataFrame, name_col: str = "name", value_col: str = "value", id_col: str = "id"
) -> DataFrame:
    """Number the values of each name 1, 2, ... in code-point order, null last.

    The order makes ids repeat between builds on equal input.
    """
    w = Window.partitionBy(name_col).orderBy(F.col(value_col).asc_nulls_last())
    return values.withColumn(id_col, F.row_number().over(w).cast("long"))


def spread_ids(
    dictionary: DataFrame, names: Sequence[str], name_col: str = "name", id_col: str = "id"
) -> DataFrame:
    """Add one ``<name>_id`` column per name, set only on rows of that name."""
    return dictionary.withColumns(
        {f"{n}_id": F.when(F.col(name_col) == F.lit(n), F.col(id_col)) for n in names}
    )
