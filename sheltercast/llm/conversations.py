"""Prefix tree of conversations with subtree totals, by parallel tree contraction.

Conversations that begin with the same turns share a path from the root.  Totals over
subtrees come from contracting the tree in join rounds, each of which does two things:

* rake: every leaf hands its total to its parent and leaves the tree;
* compress: in chains of nodes with one child each, nodes that are no neighbours are
  taken out, and what they hold travels on with their child.

The number of rounds grows with the logarithm of the longest conversation, not with its
length.  Then the rounds are gone through backwards: a node taken out of a chain gets its
total from that of the child it had then.

Turns are sorted once, in ranges that also divide a single very long conversation, and
leave only digests behind.  A prefix is identified by sums over the digests of its turns
and their places; like the turns' places, these sums are put together from parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheltercast.llm.common import integers, stored
from sheltercast.llm.mixing import word_count

#: Turns of one conversation that are added up together, and turns sorted together, about.
STRETCH, RANGE_ROWS = 1_000, 100_000
#: Ids joined to one string before they are sent.
IDS_AT_ONCE = 10_000
SUMS = ("s0", "s1", "s2", "s3")
TOTALS = ("n_leaves", "saved_tokens")


def ordered_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Turns with their ``place`` in their conversation, from 1: (conv, place, role, text digests ``a`` and ``b``, words).

    Ordered by turn, null first, then by role and text; null roles and texts are empty.
    """
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    order = [F.asc("conv"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    ranges = rows.count() // RANGE_ROWS + 1
    # the number of a row counts through its range
    rows = stored(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select(
        "conv", F.monotonically_increasing_id().alias("at"), F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"), word_count(F.col("text")).alias("words"),
    )).withColumn("range", F.shiftright("at", 33))
    earlier = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv", "range").agg(F.min("at").alias("first"), F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return rows.join(parts, ["conv", "range"]).select("conv", (F.col("at") - F.col("first") + F.col("before") + 1).alias("place"), "a", "b", "words")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the keys of the prefix it ends and of the prefix before it."""
    halves = []
    for k, digest in enumerate((F.xxhash64("place", "a", "b"), F.xxhash64("b", "a", "place"))):
        halves += [F.shiftrightunsigned(digest, 32).alias(SUMS[2 * k]), digest.bitwiseAND(0xFFFFFFFF).alias(SUMS[2 * k + 1])]
    rows = stored(turns.select("conv", "place", "words", F.floor(F.col("place") / STRETCH).alias("stretch"), *halves))
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv", "stretch").agg(*[F.sum(s).alias(s) for s in SUMS])
    parts = parts.select("conv", "stretch", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"before_{s}") for s in SUMS])
    within = Window.partitionBy("conv", "stretch").orderBy("place")
    rows = rows.select("*", *[F.sum(s).over(within).alias(f"sum_{s}") for s in SUMS]).join(parts, ["conv", "stretch"])
    here = [F.col(f"before_{s}") + F.col(f"sum_{s}") for s in SUMS]
    before = [total - F.col(s) for total, s in zip(here, SUMS)]
    return rows.select("conv", "place", "words", _key(F.col("place"), here).alias("key"), _key(F.col("place") - 1, before).alias("parent_key"))


def _key(depth: Column, sums: list[Column]) -> Column:
    """A prefix's key from its length and the sums over its turns; that of the empty prefix is the root's."""
    return F.when(depth == 0, _root_key()).otherwise(F.struct(F.xxhash64(depth, *sums).alias("a"), F.xxhash64(*sums, depth).alias("b")))


def _root_key() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _runs_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, tuple[int, int]]]:
    """(first row, end, key) of every run of rows with one key."""
    key = batch.column("key")
    a, b = (integers(key.field(k)) for k in ("a", "b"))
    if len(a):
        starts = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
        yield from zip(starts.tolist(), [*starts[1:].tolist(), len(a)], zip(a[starts].tolist(), b[starts].tolist()))


_KEY = pa.struct([("a", pa.int64()), ("b", pa.int64())])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each key as comma-joined strings of limited length."""
    for batch in batches:
        ids = integers(batch.column("conv"))
        rows = [
            ({"a": key[0], "b": key[1]}, int(ids[k]), ",".join(map(str, ids[k : min(k + IDS_AT_ONCE, end)].tolist())))
            for start, end, key in _runs_of(batch) for k in range(start, end, IDS_AT_ONCE)
        ]
        if rows:
            key, first, listed = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(key, _KEY), pa.array(first, pa.int64()), pa.array(listed)], names=["key", "first", "listed"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's strings, joined as they pass by."""
    last, digest = None, None
    for batch in batches:
        out: list[tuple] = []
        listed = batch.column("listed")
        for start, end, key in _runs_of(batch):
            if key != last:
                if last:
                    out.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(listed[start:end].to_pylist()).encode())
        if out:
            yield _digest_rows(out)
    if last:
        yield _digest_rows([(last, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    keys, found = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array([{"a": a, "b": b} for a, b in keys], _KEY), pa.array(found)], names=["key", "ends_sha256"])


def _ends(last: DataFrame, ranges: int) -> DataFrame:
    """For every prefix that is a whole conversation, the SHA-256 of those conversations' ids in order.

    A hash over many ids is taken in one pass; the ids arrive joined to few long strings.
    """
    lists = last.repartitionByRange(ranges, "key", "conv").sortWithinPartitions("key", "conv").mapInArrow(_listed, "key struct<a:long,b:long>, first long, listed string")
    return lists.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hashed, "key struct<a:long,b:long>, ends_sha256 string")


def _turn(depth: Column) -> Column:
    """When a node at ``depth`` leaves its chain: every second one first, then every second of the rest, and so on."""
    return F.struct(F.bit_count(depth.bitwiseAND(-depth) - 1), F.xxhash64(depth))


def subtree_totals(tree: DataFrame) -> DataFrame:
    """(node, *TOTALS): the sums of TOTALS over every node's subtree, the node included.

    ``tree`` has node, parent and parent_depth (null for the root), depth, n_children and
    the nodes' own values.
    """
    up = {t: f"up_{t}" for t in TOTALS}  # passes to the parent beside the node's total, from nodes taken out between them
    alive = stored(tree.select(
        "node", "parent", "depth", "parent_depth", F.col("n_children").alias("kids"), *TOTALS, *[F.lit(0).cast("long").alias(u) for u in up.values()],
    ))
    known, taken = [], []
    while not alive.isEmpty():
        leaf = F.col("kids") == 0
        known.append(alive.where(leaf).select("node", *TOTALS))
        below = alive.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
            *[F.coalesce(F.sum(F.when(leaf, F.col(t) + F.col(up[t]))), F.lit(0)).alias(f"raked_{t}") for t in TOTALS],
            F.count(F.when(~leaf, 1)).alias("left"),
            F.max(F.when(~leaf, F.col("node"))).alias("child"),
            F.max(F.when(~leaf, F.col("depth"))).alias("child_depth"),
        )
        # of two neighbours in a chain, only the one whose turn comes before the other's may go
        goes = (F.col("left") == 1) & (_turn(F.col("depth")) < _turn(F.col("parent_depth"))) & (_turn(F.col("depth")) < _turn(F.col("child_depth")))
        inner = stored(alive.where(~leaf).join(below, "node").select(
            "node", "parent", "depth", "parent_depth", F.col("left").alias("kids"), *[(F.col(t) + F.col(f"raked_{t}")).alias(t) for t in TOTALS], *up.values(),
            F.when(goes, F.col("child")).alias("child"),
        ))
        gone = inner.where(F.col("child").isNotNull()).select(
            F.col("child").alias("node"), F.struct(F.col("node"), "parent", "parent_depth", *TOTALS, *up.values()).alias("gone")
        )
        bridged = F.col("gone").isNotNull()
        alive = stored(inner.where(F.col("child").isNull()).join(gone, "node", "left").select(
            "node", F.when(bridged, F.col("gone.parent")).otherwise(F.col("parent")).alias("parent"), "depth",
            F.when(bridged, F.col("gone.parent_depth")).otherwise(F.col("parent_depth")).alias("parent_depth"), "kids", *TOTALS,
            *[F.when(bridged, F.col(up[t]) + F.col(f"gone.{t}") + F.col(f"gone.{up[t]}")).otherwise(F.col(up[t])).alias(up[t]) for t in TOTALS],
            # the total of a node taken out is its child's and this
            F.when(bridged, F.struct("gone.node", *[(F.col(f"gone.{t}") + F.col(up[t])).alias(t) for t in TOTALS])).alias("over"),
        ))
        taken.append(alive.where(F.col("over").isNotNull()).select(F.col("node").alias("child"), "over"))
    totals = None
    for raked, over in zip(reversed(known), reversed(taken)):
        if totals is not None and not over.isEmpty():
            back = over.join(totals.withColumnRenamed("node", "child"), "child")
            totals = totals.unionByName(stored(back.select("over.node", *[(F.col(t) + F.col(f"over.{t}")).alias(t) for t in TOTALS])))
        totals = raked if totals is None else totals.unionByName(raked)
    return totals if totals is not None else tree.select("node", *TOTALS)


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """The tree of all beginnings of conversations, and what sharing them saves.

    A node at depth d stands for one sequence of d first turns (role and text); the
    conversations that begin with it are its members.  Returns per node ``conv_id`` (its
    smallest member) and ``depth``, which together name the node's last turn, its parent's
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (over the
    subtree, words of last turns times members beyond the first) and ``ends_sha256`` (of
    the ids, ascending and comma-joined, of conversations that end here).

    ``conversations`` (``id_column``) adds conversations without turns: they end at the
    root.  Turns are ordered by turn, null first, then role and text; repeated turns stay.
    Null roles and texts are empty; turns without a conversation id take no part.  An
    empty table has no tree.
    """
    placed = ordered_turns(turns, id_column, turn_column, role_column, text_column)
    prefixes = stored(_prefixes(placed))
    ids = prefixes.where("place = 1").select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv"))).distinct()
    ids = stored(ids)
    root = ids.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        _root_key().alias("key"), F.lit(None).cast("struct<a:long,b:long>").alias("parent_key"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("saved_tokens"),
    )
    nodes = prefixes.groupBy("key").agg(
        F.max("parent_key.a").alias("a"), F.max("parent_key.b").alias("b"), F.max("place").alias("depth"), F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")
    ).select("key", F.struct("a", "b").alias("parent_key"), "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    nodes = stored(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    family = stored(nodes.join(parents, "parent_key", "left"))
    children = family.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stored(family.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    totals = subtree_totals(tree.select(
        "node", "parent", "depth", F.when(F.col("parent").isNotNull(), F.col("depth") - 1).alias("parent_depth"), "n_children",
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), "saved_tokens",
    ))
    lengths = prefixes.groupBy("conv").agg(F.max("place").alias("place"))
    last = prefixes.join(lengths, ["conv", "place"], "left_semi").select("key", "conv")
    last = last.unionByName(ids.join(lengths, "conv", "left_anti").select(_root_key().alias("key"), "conv"))
    ends = _ends(last, ids.count() // RANGE_ROWS + 1)
    return tree.drop("saved_tokens").join(totals, "node").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
