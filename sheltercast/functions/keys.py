"""Composite entity keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(columns: Sequence[str], sep: str = "-") -> Column:
    """Join the decimal text of ``columns`` with ``sep``.

    ``concat`` (not ``concat_ws``) is deliberate: one missing part makes the whole
    key null, so an entity with an unknown id never shares a key with another.
    """
    parts: list[Column] = []
    for i, name in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(name).cast("string"))
    return F.concat(*parts)
