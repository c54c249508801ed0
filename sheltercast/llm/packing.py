"""Packing of tokenised documents into sequences of bounded length.

Documents longer than a sequence give whole sequences; what remains of each document
is packed with others by multiway differencing (Karmarkar-Karp): every part starts as
a partition of its own, the two partitions with the largest imbalance merge so that
the fullest window of one meets the emptiest of the other, and the last one left
holds near-equal windows.  If a window exceeds the capacity, the count of windows
rises and the parts are divided again.

Parts are packed within the task that read them, some hundred windows at a time, so
token ids are never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sheltercast.llm.bpe import PairMerger, TextEncoder
from sheltercast.llm.common import text_buffer

#: Windows packed together, and the shortest part that is still halved.
WINDOWS_AT_ONCE, SHORTEST_HALVED = 192, 32


def halving_cuts(begin: int, end: int) -> list[int]:
    """Cuts that halve what is left again and again: parts of many sizes balance best."""
    cuts = [begin]
    while end - begin > SHORTEST_HALVED:
        begin += -(-(end - begin) // 2)
        cuts.append(begin)
    return [*cuts, end]


def near_equal_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of every part, their sums near-equal."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64)
    # a partition: its windows' sums in descending order; a merge remembers which window went where
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    sums: list[np.ndarray | None] = [None] * len(sizes)
    merges: list[tuple[int, int, np.ndarray]] = []
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        pair = []
        for k in (a, b):
            if sums[k] is None:
                pair.append(np.zeros(windows, np.int64))
                pair[-1][0] = sizes[k]
            else:
                pair.append(sums[k])
                sums[k] = None
        total = pair[0] + pair[1][::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        merges.append((a, b, order))
        sums.append(total - total[-1])
        heapq.heappush(heap, (-int(total[0] - total[-1]), len(sums) - 1))
    place: dict[int, np.ndarray] = {heap[0][1]: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        own = place.pop(len(sizes) + k)
        at = np.empty(windows, np.int64)
        at[order] = own
        place[a], place[b] = at, at[::-1]
    return np.fromiter((place[i][0] for i in range(len(sizes))), np.int64, len(sizes))


def fitting_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Near-equal windows of at most ``capacity``, as few as differencing finds."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = near_equal_windows(sizes, windows)
        if np.bincount(window, sizes, minlength=windows).max() <= capacity:
            return window
        windows += 1


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Token pieces of all documents and their places in sequences of at most ``capacity`` tokens.

    Every document is its text's tokens and ``end_id``.  Returns one row per piece: the
    id column, ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian 32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset``,
    the piece's place in its sequence; pieces fill a sequence from 0 without gaps.

    A null or empty text is a document of ``end_id`` alone.  Rows are documents of their
    own even if ids repeat or are null; an empty table gives no pieces.
    """
    merger = PairMerger(tokenizer)
    id_type = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(merger)
        sequence = TaskContext.get().partitionId() << 36
        parts: list[tuple] = []
        waiting = 0

        def rows(columns: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            doc, start, length, total, number, offset = columns
            return pa.RecordBatch.from_arrays(
                [doc, pa.array(start), pa.array(length), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(total), pa.array(number), pa.array(offset)],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            doc, start, ids, total = zip(*parts)
            length = np.fromiter(map(len, ids), np.int64)
            window = fitting_windows(length, capacity)
            order = np.argsort(window, kind="stable")
            before = np.cumsum(length[order]) - length[order]
            first = np.searchsorted(window[order], window[order])
            offset = np.empty(len(order), np.int64)
            offset[order] = before - before[first]
            number = sequence + np.unique(window, return_inverse=True)[1]
            sequence = int(number.max()) + 1
            return rows([pa.array(doc, batch_type), start, length, total, number, offset], ids)

        batch_type = None
        for batch in batches:
            batch_type = batch.column("id").type
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                tokens, counts = encoder.encode(*text_buffer(some.column("text")))
                ends = np.cumsum(counts)
                whole: list[tuple] = []
                for doc, end, count in zip(some.column("id").to_pylist(), ends.tolist(), counts.tolist()):
                    ids = np.append(tokens[end - count : end], end_id).astype("<u4")
                    full = len(ids) - len(ids) % capacity
                    whole.extend((doc, s, ids[s : s + capacity], len(ids)) for s in range(0, full, capacity))
                    rest = len(ids) - full
                    if rest:
                        cuts = halving_cuts(full, len(ids))
                        parts.extend((doc, a, ids[a:b], len(ids)) for a, b in zip(cuts, cuts[1:]))
                        waiting += rest
                    if waiting >= WINDOWS_AT_ONCE * capacity:
                        yield packed()
                        parts.clear()
                        waiting = 0
                if whole:
                    doc, start, ids, total = zip(*whole)
                    n = len(whole)
                    yield rows([pa.array(doc, batch_type), start, np.full(n, capacity), total, sequence + np.arange(n), np.zeros(n, np.int64)], ids)
                    sequence += n
        if parts:
            yield packed()

    return (
        docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
        .mapInArrow(pack, f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
        .withColumnRenamed("id", id_column)
    )
