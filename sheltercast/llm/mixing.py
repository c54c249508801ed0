"""Mixing of document sources to target weights.

Documents get hash-random keys and lie in key order within their source.  Running
word totals in that order tell where each source's budget is used up: a source with
a budget above its size repeats whole, the last epoch stops at the exact word.

Running totals are distributed: keys fall into equal ranges, the ranges' totals add
up per source, and only documents of one range of one source are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheltercast.llm.common import NO_ID, WORD, stored

#: Documents per key range of the largest source, about.
RANGE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """The budget of every row of ``sizes`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times the total by weight.  A budget stops at ``most_repeats`` times the
    source's size; what is over goes to the others by weight until none is above.
    That ends where full sources, those with the least size per weight, leave the rest
    at one common ratio of budget to weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.select("source", "source_size", weight.cast("double").alias("weight"))
    rows = rows.withColumn("cap", F.col("source_size") * float(most_repeats))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # the common ratio if exactly the sources before this one were full
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    rows = rows.withColumn("ratio", left / F.sum("weight").over(later))
    full_at = F.col("cap") / F.col("weight")
    fits = F.when(F.col("ratio") <= full_at, F.struct(full_at, "ratio"))
    rows = rows.withColumn("level", F.min(fits).over(everything)["ratio"])
    return rows.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    row_column: str | None = None,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns one row per document: the id column, ``tie`` (a hash of the text, which tells
    apart documents that share an id), ``size`` (its words), ``source_size``, ``target``
    (its source's budget in words, see ``source_targets``) and ``taken``: its size for
    every whole epoch, and what the last, partial epoch takes of it.  The same rows and
    ``seed`` give the same mix.  ``row_column``, a key of every row, is returned too.

    A null source is a source of its own, a null text has no words, a null id is an id
    like any other; an empty table gives an empty mix.  Rows equal in id and text are
    taken one by one, in any order.  Texts of any length are counted whole.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash(F.coalesce(text, F.lit(""))).alias("tie"),
        F.col(source_column).alias("source"),
        word_count(text).alias("size"),
        *([F.col(row_column).alias("row")] if row_column else []),
    )
    order = ["key", "id", "tie", *(["row"] if row_column else [])]
    rows = stored(rows.withColumn("key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "tie"), 1)))
    largest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    ranges = largest // RANGE_ROWS + 1
    rows = rows.withColumn("range", F.floor(F.col("key") / 2.0**63 * ranges))
    range_sizes = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = range_sizes.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = range_sizes.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    plan = plan.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.source", "range", "before", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("r")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    last = F.greatest(F.lit(0), F.least("size", rest - F.col("before") - F.col("inside")))
    return (
        placed.join(plan.alias("p"), F.expr("r.source <=> p.source AND r.range = p.range"))
        .withColumn("epochs", epochs)
        .select(
            F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column), "tie", "size", "source_size", "target",
            (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"),
            *([F.col("row").alias(row_column)] if row_column else []),
        )
    )


def first_words(text: Column, number: Column) -> Column:
    """``text`` up to the end of its word ``number``."""
    words = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*" + WORD + ")"), F.lit(1))
    return F.array_join(F.slice(words, F.lit(1), number.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``mix_sources`` takes, once for every epoch, with the columns of ``docs``.

    A document where a budget ends is cut after its last taken word.  Documents without
    words are in no mix.  Repeated rows are documents of their own.
    """
    text_column = options.get("text_column", "text")
    # rows can repeat in every column; their keys must not change between the two reads
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    mix = mix_sources(rows, row_column="__row", **options).where("taken > 0").select("__row", F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    words = F.explode(F.expr("transform(sequence(0, CAST((__taken - 1) DIV __size AS int)), e -> least(__size, __taken - e * __size))"))
    text = F.when(F.col("__words") < F.col("__size"), first_words(F.col(text_column), F.col("__words"))).otherwise(F.col(text_column))
    return rows.join(mix, "__row").withColumn("__words", words).withColumn(text_column, text).select(*docs.columns)
