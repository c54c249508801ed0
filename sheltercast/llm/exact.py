"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed size.  All different blocks are sorted, and a
block's place in that order is its name: equal blocks have one name and different blocks
never share one.  Neighbouring names of a document are then paired, the different pairs
are sorted and named in the same way, and so on until every document has one name left.
Two texts are equal exactly if they come to the same name after equally many rounds.

Texts are shuffled once, as different blocks; everything later moves integers.  A block
finds its name through a digest.  Digests are first checked against the sorted blocks, and
taken anew with another seed if two blocks share one, so that no result rests on them.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheltercast.llm.common import NO_ID, original_id, stored

#: Bytes of a block.
BLOCK = 4096


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(r"[\x09-\x0D]|\x20\x20"), F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")).otherwise(text)


def text_blocks(text: Column, size: int) -> Column:
    """The UTF-8 bytes of ``text`` in blocks of ``size``, the last one shorter; an empty text is one empty block."""
    last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text.cast("binary"), i * size + 1, F.lit(size)))


def digest(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(seed)).alias("b"))


def in_order(rows: DataFrame) -> DataFrame:
    """The different ones of ``rows``, each with its place among the sorted ones as ``name``.

    Equal rows meet before they are sent.  Places count within the partition that a row
    hashes to, after those of all earlier partitions.
    """
    return rows.distinct().sortWithinPartitions(*rows.columns).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Documents with the digests of their blocks, and every digest's name."""
    for seed in count():
        names = in_order(docs.select(F.explode(text_blocks(F.col("text"), size)).alias("block")))
        names = stored(names.select(digest(F.col("block"), seed).alias("digest"), "name"))
        if names.groupBy("digest").count().where("count > 1").isEmpty():
            break
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(text_blocks(F.col("text"), size), lambda b: digest(b, seed)).alias("digests"),
    )
    return stored(rows), names


def _identities(parts: DataFrame) -> DataFrame:
    """(row, rounds, name) of every document from its numbered names (row, place, name, left).

    ``left`` is how many names the document has; every round halves it.
    """
    done = []
    for rounds in count():
        done.append(parts.where("left = 1").select("row", F.lit(rounds).alias("rounds"), "name"))
        parts = parts.where("left > 1")
        if parts.isEmpty():
            break
        second = F.col("place") % 2 == 1
        pairs = parts.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(~second, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("b"),  # an odd last name stands alone
            F.ceil(F.max("left") / 2).alias("left"),
        )
        pairs = stored(pairs)
        parts = stored(pairs.join(in_order(pairs.select("a", "b")), ["a", "b"]).select("row", "place", "name", "left"))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_size: int = BLOCK) -> DataFrame:
    """Groups of documents whose texts are equal but for the kind and length of white space.

    Returns one row per document: the id column, ``keep_id`` (the smallest id of its
    group), ``group_size``, ``kept`` (true for one row of each group, the one that stays)
    and ``text_sha256`` (hexadecimal, of the text with single spaces).

    A null text equals an empty one.  A null id counts as larger than all others; of rows
    that repeat an id, one is kept.  Very long texts only take more rounds.  An empty table
    stays empty, and further columns play no part.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), normalised(F.col(text_column)).alias("text"))
    rows, names = _named_blocks(texts, block_size)
    blocks = rows.select("row", F.size("digests").cast("long").alias("left"), F.posexplode("digests").alias("place", "digest"))
    parts = stored(blocks.join(names, "digest").select("row", F.col("place").cast("long"), "name", "left"))
    members = stored(_identities(parts).join(rows.select("row", "id", "text_sha256"), "row"))
    groups = members.groupBy("rounds", "name").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("group_size"))
    # most texts have no copy and need no look at their group
    shared = groups.where("group_size > 1")
    return members.join(shared, ["rounds", "name"], "left").select(
        original_id().alias(id_column),
        F.when(F.coalesce("first.id", "id") != NO_ID, F.coalesce("first.id", "id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
