"""Exact largest inner products between query vectors and a whole table.

Vectors are rotated so that their first dimensions carry most of their length.  A task
takes a block of queries and a chunk of vectors and goes through the chunk by
descending length: the inner product is at most the partial sum over the first
dimensions plus the product of what is left of both lengths (Cauchy-Schwarz), so only
vectors whose bound reaches a query's k-th best score so far are multiplied out.

The longest vectors of all give every query first scores to beat, and with them the least
length that a vector needs to enter its result.  Chunks are cut by length and blocks by
needed length, so a chunk is only sent to the blocks that it is long enough for.

Bounds only ever skip vectors that cannot enter a result; scores are whole numbers,
computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheltercast.llm.common import integers, stored

#: Vectors the rotation is fitted to, and the longest ones that give first scores to beat.
FITTED, LONGEST = 10_000, 1_000
#: Queries and vectors that meet in one task.
QUERY_BLOCK, CHUNK = 1_000, 10_000
_STEP = 1_024


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows, short ones filled up with zeros, in units of 1/1024 rounded down."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = integers(pc.list_value_length(column)).astype(np.int64)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = integers(column.flatten())
    return np.floor(1024 * out)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[-1] < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def first_scores(q: np.ndarray, q_ids: np.ndarray, longest: np.ndarray, longest_ids: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best score among the longest vectors, minus infinity if there are fewer."""
    found = np.where(longest_ids[None, :] == q_ids[:, None], -np.inf, products(q, longest))
    return np.partition(found, -k, axis=1)[:, -k] if found.shape[1] >= k else np.full(len(q), -np.inf)


def _measured(measure: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors with a number computed from their ids and values."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                size = measure(integers(batch.column("vec")), matrix(batch.column("v"), width))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(size, pa.float64())], names=["vec", "v", "size"])

    return measured


def cut(rows: DataFrame, most: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``rows`` (vec, v, size) with a ``part`` of about ``most`` rows, in order of size; and every part's least and greatest size.

    Many rows of one size are dealt out over several parts.
    """
    parts = -(-rows.count() // most)
    points = [k / parts for k in range(1, parts)]
    bounds, times = np.unique(rows.approxQuantile("size", points, 0.2 / parts) if points else np.zeros(0), return_counts=True)
    # a size that fills whole parts gets a range of its own
    bounds = np.unique(np.concatenate((bounds, np.nextafter(bounds[times > 1], np.inf))))

    def range_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.searchsorted(bounds, integers(batch.column("size")), side="right")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(range_of(batch)), batch.column("size")], names=["range", "size"])

    found = rows.select("size").mapInArrow(ranges, "range long, size double").groupBy("range").agg(F.count("*").alias("n"), F.min("size"), F.max("size")).orderBy("range").collect()
    several = np.zeros(len(bounds) + 1, np.int64)
    several[[r[0] for r in found]] = [-(-r["n"] // most) for r in found]
    first = np.cumsum(several) - several

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, mixed = range_of(batch), (integers(batch.column("vec")).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            part = first[at] + (mixed % several[at].astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec"), batch.column("v"), pa.array(part)], names=["vec", "v", "part"])

    least, greatest = (np.repeat([r[c] for r in found], [-(-r["n"] // most) for r in found]) for c in (2, 3))
    return rows.mapInArrow(numbered, "vec long, v array<double>, part long"), least, greatest


def meetings(asked: DataFrame, table: DataFrame, query_block: int, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Queries (``size``: the length they need) and vectors (``size``: their length), each once for every block and chunk that meet."""
    queries, needs, _ = cut(asked, query_block)
    vectors, _, lengths = cut(table, chunk)
    # both ascend: a block meets the chunks from some length on, a chunk the blocks up to some need
    from_, to = np.searchsorted(np.maximum.accumulate(lengths), needs), np.searchsorted(needs, np.maximum.accumulate(lengths), side="right")
    session = asked.sparkSession

    def copies(rows: DataFrame, own: str, other: str, starts: np.ndarray, ends: np.ndarray) -> DataFrame:
        reach = session.createDataFrame([(i, int(a), int(b) - 1) for i, (a, b) in enumerate(zip(starts, ends)) if a < b], "part long, a long, b long")
        return rows.join(reach, "part").select("vec", "v", F.col("part").alias(own), F.explode(F.sequence("a", "b")).alias(other))

    return (
        copies(queries, "block", "chunk", from_, np.full(len(needs), len(lengths))),
        copies(vectors, "chunk", "block", np.zeros(len(lengths), int), to),
    )


def _search(rotation: np.ndarray, longest: np.ndarray, longest_ids: np.ndarray, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    width = len(rotation)
    head = max(1, width // 4)

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            q_ids, q = integers(queries.column("vec").combine_chunks()), matrix(queries.column("v"), width)
            ids, x = integers(vectors.column("vec").combine_chunks()), matrix(vectors.column("v"), width)
            length = np.linalg.norm(x, axis=1)
            order = np.argsort(-length, kind="stable")
            ids, x, length = ids[order], x[order], length[order]
            q_length = np.linalg.norm(q, axis=1)
            q_head, x_head = q @ rotation[:, :head], x @ rotation[:, :head]
            q_rest = np.sqrt(np.maximum(q_length**2 - (q_head**2).sum(1), 0)) * (1 + 1e-9) + 1e-3
            x_rest = np.sqrt(np.maximum(length**2 - (x_head**2).sum(1), 0)) * (1 + 1e-9) + 1e-3
            floor = first_scores(q, q_ids, longest, longest_ids, k)
            tops: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q)
            for at in range(0, len(x), _STEP):
                part = slice(at, at + _STEP)
                live = np.flatnonzero(q_length * length[at] * (1 + 1e-9) + 1 >= floor)
                if not len(live):
                    break
                bound = q_head[live] @ x_head[part].T + np.outer(q_rest[live], x_rest[part])
                near = bound * (1 + 1e-9) + 1 >= floor[live, None]
                near &= ids[part][None, :] != q_ids[live, None]
                for row in np.flatnonzero(near.any(1)):
                    i, some = live[row], np.flatnonzero(near[row]) + at
                    scores = products(q[i][None, :], x[some])[0]
                    keep = scores >= floor[i]
                    all_ids = np.concatenate((tops[i][0], ids[some[keep]]))
                    all_scores = np.concatenate((tops[i][1], scores[keep]))
                    top = best(all_ids, all_scores, k)
                    tops[i] = all_ids[top], all_scores[top]
                    if len(top) == k:
                        floor[i] = max(floor[i], tops[i][1][-1])
            found = [(np.full(len(t[0]), i), *t) for i, t in zip(q_ids, tops)]
        query, vec, score = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.int64())})

    return search


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner products for every query, as (query_id, rank, vec_id, score).

    Components are floor(1024 * x); ranks start at 1 and ties go to the smaller id.  A
    query never finds vectors with its own id.  Vectors that are null or hold a null or
    non-finite component, and rows without an id, take no part; shorter vectors count as
    filled up with zeros.  Rows that repeat an id count each; an empty table finds nothing.
    """

    def whole(df: DataFrame) -> DataFrame:
        df = df.select(df[id_column].cast("long").alias("vec"), df[vector_column].cast("array<double>").alias("v"))
        broken = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.where(F.col("vec").isNotNull() & F.col("v").isNotNull() & ~broken)

    table, asked = whole(vectors), whole(queries)
    count, width, n_asked = table.agg(F.count("*"), F.max(F.size("v"))).first() + (asked.count(),)
    width = max(width or 1, (asked.agg(F.max(F.size("v"))).first()[0] or 1) if n_asked else 1)
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + F.floor(1024 * x).cast("double") * F.floor(1024 * x).cast("double"))
    longest = table.withColumn("length", square).orderBy(F.desc("length"), "vec").select("vec", "v").limit(LONGEST).toArrow()
    share = F.pmod(F.xxhash64("vec"), F.lit(max(1, count // FITTED)))
    sample = matrix(table.where(share == 0).limit(2 * FITTED).select("v").toArrow().column("v"), width)
    rotation = np.linalg.svd(sample.T @ sample)[0]
    top, top_ids = matrix(longest.column("v"), width), integers(longest.column("vec").combine_chunks()) if len(longest) else np.zeros(0, np.int64)

    def need(ids: np.ndarray, q: np.ndarray) -> np.ndarray:
        floor = first_scores(q, ids, top, top_ids, k)
        return np.maximum((floor - 1) / (np.linalg.norm(q, axis=1) * (1 + 1e-9) + 1e-300), 0)

    sized = "vec long, v array<double>, size double"
    asked = stored(asked.mapInArrow(_measured(need, width), sized))
    table = stored(table.mapInArrow(_measured(lambda ids, x: np.linalg.norm(x, axis=1), width), sized))
    queries, table = meetings(asked, table, QUERY_BLOCK, CHUNK)
    met = queries.groupBy("block", "chunk").cogroup(table.groupBy("block", "chunk")).applyInArrow(
        _search(rotation, top, top_ids, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
