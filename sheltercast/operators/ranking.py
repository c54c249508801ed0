"""Recency ranking of forecast runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_recency(
    df: DataFrame, key: str, ts_col: str, rank_col: str = "pred_rank", broadcast: bool | None = None
) -> DataFrame:
    """Rank rows within each key from the newest ``ts_col`` down, as SQL ``rank``.

    rank = 1 + number of rows of the same key with a strictly later time; rows
    with a null time come after all others of their key and share one rank; a
    null key forms one group.  Ties share a rank and leave gaps.

    Rows are counted per (key, time) first, so the window sorts one row per run
    rather than every prediction; the ranks are joined back on (key, time).  A
    key holding a large share of the log therefore never lands whole in one
    sorting task.
    """
    runs = df.groupBy(key, ts_col).agg(F.count(F.lit(1)).alias("__n"))
    w = (
        Window.partitionBy(key)
        .orderBy(F.col(ts_col).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = runs.select(
        F.col(key).alias("__k"),
        F.col(ts_col).alias("__t"),
        (F.lit(1) + F.coalesce(F.sum("__n").over(w), F.lit(0))).cast("long").alias(rank_col),
    )
    if broadcast:
        ranks = F.broadcast(ranks)
    cond = df[key].eqNullSafe(ranks["__k"]) & df[ts_col].eqNullSafe(ranks["__t"])
    return df.join(ranks, cond, "inner").drop("__k", "__t")
