"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``most_bits`` of each other are found exactly with vantage-point
trees.  Two fingerprints that close differ by at most a third of the bits in one of
three bands, so each band has a tree over its own Hamming distance.  A node splits
fingerprints by their distance to a vantage point; by the triangle inequality a query
skips a side that lies wholly out of reach, and near the boundary it visits both.

The upper levels of a tree deal fingerprints out to shards.  Every fingerprint lives
in one shard of a band and also queries the shards its reach overlaps.  Shards go on
splitting in the same way and compare what is left bit by bit.  A shard returns a
forest that connects what it found close, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheltercast.llm.common import NO_ID, integers, stored
from sheltercast.llm.components import connected_components

BANDS = tuple(np.uint64(m) for m in (0x3FFFFF, 0x7FFFFC00000, 0xFFFFF80000000000))
#: Fingerprints a shard aims at, and the most shards a band aims at; uneven splits make more.
SHARD, MOST_SHARDS = 20_000, 32_768
#: Fingerprints read for the upper levels of the trees: at least, and for every shard (at
#: most twice as many, so 16 MB).
SAMPLE, SAMPLE_A_SHARD = 20_000, 30
#: A shard with more residents or visitors is compared block by block.
BLOCK = 60_000
_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the words' shingles; bits set in more than half of the hashes."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(len(words) - shingle + 1, 1)
    stops = ends[-n:].tolist()
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    for k in range(0, n, 100_000):
        hashes = np.array([digest(data[a:b], 42) for a, b in zip(starts[k : k + 100_000], stops[k : k + 100_000])], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int, row: Column | None = None) -> DataFrame:
    """``id``, ``row`` (zero if not given) and ``print`` of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.array(prints.view(np.int64))], names=["id", "row", "print"])

    number = F.lit(0).cast("long") if row is None else row
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), number.alias("row"), F.col(text_column).alias("text"))
    return texts.mapInArrow(hashed, "id long, row long, print long")


def distance(a: np.ndarray, b: np.ndarray, band: np.uint64) -> np.ndarray:
    return np.bitwise_count((a ^ b) & band)


class Node:
    """One split of a tree: left are fingerprints within ``bound`` of ``point``."""

    def __init__(self, point: np.uint64, bound: int, left: "Node | int", right: "Node | int"):
        self.point, self.bound, self.left, self.right = point, bound, left, right


def split(prints: np.ndarray, band: np.uint64, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """Of a few vantage points the one whose boundary has the fewest fingerprints near; None if none divides them."""
    best = None
    for point in rng.choice(prints, min(8, len(prints)), replace=False):
        count = np.bincount(distance(prints, point, band), minlength=66)
        below = np.cumsum(count)
        even = np.minimum(below, len(prints) - below) / len(prints)
        if even.max() > 0.25:
            near = np.where(even > 0.25, count + np.append(count[1:], 0), 2 * len(prints))
            bound = int(np.argmin(near))
            if best is None or near[bound] < best[0]:
                best = (near[bound], point, bound)
    return best and (best[1], best[2])


def build(sample: np.ndarray, band: np.uint64, least: float) -> tuple[Node | int, int]:
    """Upper levels of a band's tree and its number of shards."""
    rng, shards = np.random.default_rng(5), 0

    def grow(part: np.ndarray) -> Node | int:
        nonlocal shards
        cut = split(part, band, rng) if len(part) > least else None
        if cut is None:
            shards += 1
            return shards - 1
        near = distance(part, cut[0], band) <= cut[1]
        return Node(*cut, grow(part[near]), grow(part[~near]))

    return grow(sample), shards


def visits(tree: Node | int, prints: np.ndarray, band: np.uint64, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, fingerprints that visit it, whether each lives there)."""

    def walk(node: Node | int, index: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(index):
            return
        if isinstance(node, int):
            yield node, index, home
            return
        d = distance(prints[index], node.point, band).astype(np.int64)
        for side, reached, inside in ((node.left, d - reach <= node.bound, d <= node.bound), (node.right, d + reach > node.bound, d > node.bound)):
            yield from walk(side, index[reached], (home & inside)[reached])

    yield from walk(tree, np.arange(len(prints)), np.ones(len(prints), bool))


def close_pairs(homes: np.ndarray, guests: np.ndarray, band: np.uint64, reach: int, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of residents and guests within ``most_bits``, the shard split on by vantage points."""
    rng = np.random.default_rng(9)
    work = [(np.arange(len(homes)), np.arange(len(guests)))]
    while work:
        h, g = work.pop()
        if not len(h) or not len(g):
            continue
        cut = split(homes[h], band, rng) if len(h) > 256 and len(h) * len(g) > 1 << 18 else None
        if cut is not None:
            dh, dg = distance(homes[h], cut[0], band), distance(guests[g], cut[0], band).astype(np.int64)
            work.append((h[dh <= cut[1]], g[dg - reach <= cut[1]]))
            work.append((h[dh > cut[1]], g[dg + reach > cut[1]]))
            continue
        step = max(1, _AT_ONCE // len(g))
        for k in range(0, len(h), step):
            some = h[k : k + step]
            a, b = np.nonzero(np.bitwise_count(homes[some][:, None] ^ guests[g][None, :]) <= most_bits)
            yield some[a], g[b]


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of ``a`` and ``b``; ``label`` has every element's smallest member."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def _shard_links(most_bits: int, reach: int) -> Callable[[pa.Table], pa.Table]:
    def links(table: pa.Table) -> pa.Table:
        prints = integers(table.column("print").combine_chunks()).view(np.uint64)
        home = integers(table.column("home").combine_chunks())
        band = BANDS[table.column("band")[0].as_py()]
        nodes, at = np.unique(prints.view(np.int64), return_inverse=True)
        label = np.arange(len(nodes))
        h = np.flatnonzero(home)
        for a, b in close_pairs(prints[h], prints, band, reach, most_bits):
            unite(label, at[h[a]], at[b])
        moved = label != np.arange(len(nodes))
        return pa.table({"u": nodes[moved], "v": nodes[label[moved]]})

    return links


def print_links(nodes: DataFrame, most_bits: int) -> DataFrame:
    """Links (u, v) that connect all different fingerprints (column ``print``) within ``most_bits``."""
    reach, count = most_bits // len(BANDS), nodes.count()
    shards = min(MOST_SHARDS, -(-count // SHARD))
    read = max(SAMPLE, SAMPLE_A_SHARD * shards)
    part = F.pmod(F.xxhash64("print"), F.lit(max(1, count // read)))
    sample = nodes.where(part == 0).select("print").limit(2 * read).toPandas()["print"].to_numpy(np.int64).view(np.uint64)
    trees = [build(sample, band, max(len(sample) / max(shards, 1) * 1.5, 16)) for band in BANDS] if shards > 1 else [(0, 1)] * len(BANDS)
    first = np.cumsum([0, *(n for _, n in trees)]).tolist()  # number of each band's first shard

    def routes(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        prints = integers(batch.column("print")).view(np.uint64)
        for k, (band, (tree, _)) in enumerate(zip(BANDS, trees)):
            for shard, index, home in visits(tree, prints, band, reach):
                yield k, shard, prints[index], home

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, s, int(home.sum()), len(p)) for k, s, p, home in routes(batch)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=["band", "shard", "homes", "guests"])

    # one row per shard
    found = nodes.mapInArrow(sizes, "band long, shard long, homes long, guests long").groupBy("band", "shard").sum("homes", "guests").collect()
    blocks = {(r[0], r[1]): (-(-r[2] // BLOCK) or 1, -(-r[3] // BLOCK)) for r in found}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, shard, prints, home in routes(batch):
                rows, columns = blocks[k, shard]
                mixed = (prints * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
                row, column = (mixed % np.uint64(n) for n in (rows, columns))
                for i in range(rows):
                    for j in range(columns):
                        lives, comes = home & (row == i), column == j
                        # a resident that is also a guest of the block is one row
                        kept = lives | comes
                        if kept.any():
                            n = int(kept.sum())
                            cell = ((first[k] + shard) << 40) + (i << 20) + j
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(n, cell)), pa.array(np.full(n, k, np.int32)), pa.array(prints[kept].view(np.int64)), pa.array(lives[kept])],
                                names=["cell", "band", "print", "home"],
                            )

    cells = nodes.mapInArrow(dealt, "cell long, band int, print long, home boolean")
    return cells.groupBy("cell").applyInArrow(_shard_links(most_bits, reach), "u long, v long")


def _linked(prints: DataFrame, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """The group (``root``) of every different fingerprint, and each group's ``first``: its smallest id, then row."""
    nodes = stored(prints.groupBy("print").agg(F.min(F.struct("id", "row")).alias("least")))
    roots = connected_components(print_links(nodes.select("print"), most_bits))
    placed = nodes.join(roots, nodes["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    return placed, placed.groupBy("root").agg(F.min("least").alias("first"))


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, most_bits: int = 4
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``most_bits``.

    Returns one row per document: the id column, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id of its group.  Words are split at ASCII white
    space and A-Z count as a-z; a text of fewer than ``shingle`` words is one shingle.

    A null or wordless text has fingerprint zero and is linked like any other.  A null id
    counts as larger than all others.  Rows that repeat an id are one document each, with
    the same id; an empty table stays empty.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle))
    placed, groups = _linked(prints, most_bits)
    named = placed.join(groups, "root").select("print", F.col("first.id").alias("component"))
    return prints.join(named, "print").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.when(F.col("component") != NO_ID, F.col("component")).alias("component_id"),
    )


def one_of_each_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, most_bits: int = 4
) -> DataFrame:
    """``docs`` without near duplicates: of every group one row stays, the first with the smallest id.

    Rows that repeat an id, or have none, are documents like any other.
    """
    # written once, so that every row keeps its number
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    prints = stored(fingerprints(rows, id_column, text_column, shingle, F.col("__row")))
    _, groups = _linked(prints, most_bits)
    return rows.join(groups.select(F.col("first.row").alias("__row")), "__row", "left_semi").select(*docs.columns)
