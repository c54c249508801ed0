"""Stacking of yearly shards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARD = "__shard"


def _tagged(shards: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [s.withColumn(_SHARD, F.lit(i)) for i, s in enumerate(shards)])


def repeated_ids(shards: Sequence[DataFrame], id_col: str) -> DataFrame:
    """Each shard's values of ``id_col`` that several of its rows have, null included."""
    ids = _tagged([s.select(id_col) for s in shards])
    return ids.groupBy(_SHARD, id_col).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).drop("__n")


def union_shards(shards: Sequence[DataFrame], id_col: str | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """Remove exact repeats within each shard, then stack the shards.

    A row present in two shards survives once per shard.  Shards are aligned by
    column name.  Tagging rows with their shard lets one aggregation do the
    per-shard deduplication for all shards together, in a single exchange.

    A row whose id no other row of its shard has repeats none.  Given ``repeated``, the
    ``repeated_ids`` of ``id_col`` (small enough to broadcast), only rows with such ids are
    compared, and the others are not shuffled.
    """
    tagged = _tagged(shards)
    if repeated is None:
        return tagged.distinct().drop(_SHARD)
    alone = _by_id(tagged, repeated, id_col, "left_anti")
    return alone.unionByName(_by_id(tagged, repeated, id_col, "left_semi").distinct()).drop(_SHARD)


def rows_with_repeated_ids(shard: DataFrame, number: int, repeated: DataFrame, id_col: str) -> DataFrame:
    """Rows of shard ``number`` whose id is among its ``repeated_ids``: all that can repeat each other."""
    return _by_id(shard.withColumn(_SHARD, F.lit(number)), repeated, id_col, "left_semi").drop(_SHARD)


def _by_id(tagged: DataFrame, repeated: DataFrame, id_col: str, how: str) -> DataFrame:
    ids = F.broadcast(repeated.select(F.col(_SHARD).alias("__in"), F.col(id_col).alias("__id")))
    return tagged.join(ids, (tagged[_SHARD] == ids["__in"]) & tagged[id_col].eqNullSafe(ids["__id"]), how)


def union_distinct(shards: Sequence[DataFrame]) -> DataFrame:
    """Set union of the shards, aligned by column name."""
    return reduce(DataFrame.unionByName, shards).distinct()
