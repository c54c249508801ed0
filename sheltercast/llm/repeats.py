"""Removal of passages that repeat across or within documents.

A depth-limited radix sort of the corpus' suffixes: suffixes are compared through
their first ``length`` bytes only, by most-significant-digit passes, and a bucket
left with one suffix takes no part in later passes.  Buckets that are still shared
after the last digit are exactly the windows that occur more than once.

* Pass 1 buckets windows by their anchor (see ``windows``), a run of windows at a time.
* Pass 2 splits a bucket by the whole run.  Every run equal to an earlier one is repeated.
* Pass 3 sorts what is left, the first of each different run in a shared bucket, by
  the bytes of its single windows, eight bytes a digit.

Each pass is one shuffle.  Equal runs meet once in every task before they are sent,
so a passage that a third of all documents share arrives as one row from each task;
buckets with very many different runs are dealt out by single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheltercast.llm.common import integers, keyed, original_id, stored, text_buffer
from sheltercast.llm.windows import anchored_runs, window_digests

RUNS = "id long, tie int, start long, windows int, at int, bucket long, digit long, repeated boolean"
PIECES = "bucket long, id long, tie int, start long, windows int, at int, bytes binary, repeated boolean"
SPANS = "id long, tie int, start long, windows int"

#: Different runs in one anchor bucket beyond which it is dealt out by single windows.
WIDE_BUCKET = 20_000
#: Windows sorted at a time in one task.
SORTED_AT_ONCE = 1_000_000


def _later_copies(keys: list[np.ndarray], position: list[np.ndarray]) -> np.ndarray:
    """True for rows whose ``keys`` equal those of a row with a smaller ``position``."""
    order = np.lexsort([*position[::-1], *keys])
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in keys:
        same &= k[order][1:] == k[order][:-1]
    for_rows = np.zeros(len(order), bool)
    for_rows[order[1:]] = same
    here = np.ones(len(same), bool)
    for p in position:  # a row given twice is one document
        here &= p[order][1:] == p[order][:-1]
    if (same & here).any():
        group = np.cumsum(np.concatenate(([True], ~same)))
        first = order[np.searchsorted(group, group)]
        for_rows[order] = ~np.logical_and.reduce([p[order] == p[first] for p in position])
    return for_rows


def _runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            ids, ties = integers(batch.column("id")), integers(batch.column("tie"))
            found = list(anchored_runs(data, offsets, length))
            if not found:
                continue
            text, start, count, at, bucket, digit = (np.concatenate(x) for x in zip(*found))
            known = _later_copies([digit, bucket], [ids[text], ties[text], start])
            # known repeats need no company: each gets a bucket of its own
            alone = np.where(known, digit + (ids[text] * 1_000_003 + start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), bucket)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[text], ties[text], start, count.astype(np.int32), at.astype(np.int32), alone.view(np.int64), digit.view(np.int64), known)],
                names=["id", "tie", "start", "windows", "at", "bucket", "digit", "repeated"],
            )

    return runs


def _pieces(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes of the runs listed beside each text; runs of wide buckets as single windows."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            runs = batch.column("runs")
            values, ends = runs.flatten(), np.diff(integers(runs.offsets))
            text = np.repeat(np.arange(batch.num_rows), ends)
            start, count, at, bucket, wide = (integers(values.field(k)) for k in ("start", "windows", "at", "bucket", "wide"))
            if wide.any():
                parts = np.where(wide, count, 1)
                row = np.repeat(np.arange(len(start)), parts)
                step = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                text, wide, bucket = text[row], wide[row], bucket[row].copy()
                start, at, count = start[row] + step, at[row] - step, np.where(wide, 1, count[row])
                a, b = window_digests(data, offsets[text[wide]] + start[wide], length)
                bucket[wide] = a.view(np.int64)
            else:
                a = b = np.zeros(0, np.uint64)
            ids, ties = integers(batch.column("id"))[text], integers(batch.column("tie"))[text]
            known = np.zeros(len(start), bool)
            known[wide] = _later_copies([a, b], [ids[wide], ties[wide], start[wide]])
            begin = offsets[text] + start
            size = np.where(known, 0, count + length - 1)
            ends = np.concatenate(([0], np.cumsum(size)))
            taken = data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(taken)])
            bucket = np.where(known, bucket + begin * 0x9E3779B97F4A7C1, bucket)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), pa.array(ids), pa.array(ties), pa.array(start), pa.array(count.astype(np.int32)), pa.array(at.astype(np.int32)), raw.cast(pa.binary()), pa.array(known)],
                names=["bucket", "id", "tie", "start", "windows", "at", "bytes", "repeated"],
            )

    return pieces


def repeated_windows(buckets: np.ndarray, data: np.ndarray, at: np.ndarray, position: list[np.ndarray], length: int) -> np.ndarray:
    """Rows whose window equals one of the same bucket with a smaller position, by radix passes over its bytes."""
    repeated = np.zeros(len(at), bool)
    digits = np.ndarray((max(len(data) - 7, 0),), "<u8", data, 0, (1,))
    left, group = np.arange(len(at)), np.unique(buckets, return_inverse=True)[1]
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        digit = digits[at[left] + depth]
        order = np.lexsort([digit, group])
        g, d = group[order], digit[order]
        new = np.concatenate(([True], (g[1:] != g[:-1]) | (d[1:] != d[:-1])))
        shared = ~(new & np.append(new[1:], True))
        left, group = left[order][shared], np.cumsum(new)[shared]
        if not len(left):
            return repeated
    repeated[left] = _later_copies([group], [p[left] for p in position])
    return repeated


def _sorted_windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        data, offsets = text_buffer(table.column("bytes").chunk(0))
        data = data.copy()
        known = integers(table.column("repeated").chunk(0))
        bucket, ids, ties, start, count, at = (integers(table.column(k).chunk(0)) for k in ("bucket", "id", "tie", "start", "windows", "at"))
        parts = np.where(known, 1, count)
        row = np.repeat(np.arange(len(start)), parts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        repeated = known[row]
        open_ = np.flatnonzero(~repeated)
        r, s = row[open_], step[open_]
        # windows of one anchor are equal only where the anchor lies equally deep in them
        key = bucket[r] * 128 + at[r] - s
        repeated[open_] = repeated_windows(key, data, offsets[r] + s, [ids[r], ties[r], start[r] + s], length)
        joined = np.concatenate(([False], repeated[1:] & repeated[:-1] & (row[1:] == row[:-1])))
        first = np.flatnonzero(repeated & ~joined)
        run = np.diff(np.append(first, len(row))) if len(first) else np.zeros(0, int)
        kept = np.add.reduceat(repeated.astype(np.int32), first) if len(first) else run
        size = np.where(known[row[first]], count[row[first]], kept)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids[row[first]], ties[row[first]], start[row[first]] + step[first], size.astype(np.int32))], names=["id", "tie", "start", "windows"]
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        waiting = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = integers(batch.column("bucket"))
            if waiting > SORTED_AT_ONCE:
                # rows come sorted by bucket: cut where a new one begins
                cut = int(np.searchsorted(buckets, held[-1].column("bucket")[-1].as_py(), side="right"))
                if cut < batch.num_rows:
                    yield spans(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held, waiting, batch = [], 0, batch.slice(cut)
            held.append(batch)
            waiting += int(np.sum(integers(batch.column("windows"))))
        if held:
            yield spans(pa.Table.from_batches(held))

    return sort


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text").cast(pa.binary()), batch.column("spans")
            starts, counts = (integers(spans.flatten().field(k)) for k in ("start", "windows"))
            offsets = integers(spans.offsets)
            kept, removed, runs = [], np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for i, text in enumerate(texts):
                text = text.as_py()
                a, b = offsets[i], offsets[i + 1]
                if a == b:
                    kept.append(text)
                    continue
                edge = np.zeros(len(text) + 1, np.int32)
                np.add.at(edge, starts[a:b], 1)
                np.add.at(edge, starts[a:b] + counts[a:b] + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed[i] = gone.sum()
                runs[i] = np.sum(gone[1:] & ~gone[:-1]) + gone[0]
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(integers(pc.binary_length(texts)).astype(np.int64)), pa.array(removed), pa.array(runs)],
                names=["id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return cut


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts earlier.

    Earlier means a smaller id or, in one document, a smaller start.  Texts are judged
    as given, as UTF-8 bytes, and windows never cross documents.  Returns one row per
    input row: the id column, ``kept`` (the remaining bytes; a cut may split a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    A null text is empty.  A null id sorts last.  Rows that share id and text are one
    document and are not held against each other; rows that share only the id are
    ordered by a hash of their texts.  An empty table gives an empty result.
    """
    if not 64 <= length <= 127:
        raise ValueError("length must be between 64 and 127 bytes")
    texts = keyed(docs, id_column, text_column)
    runs = texts.mapInArrow(_runs(length), RUNS)
    same_run, same_bucket = Window.partitionBy("bucket", "digit"), Window.partitionBy("bucket")
    place = F.struct("id", "tie", "start")
    judged = (
        runs.withColumn("first", F.min(place).over(same_run))
        .withColumn("repeated", F.col("repeated") | (place != F.col("first")))
        .withColumn("mixed", F.min("digit").over(same_bucket) != F.max("digit").over(same_bucket))
        .withColumn("wide", F.sum(F.when(~F.col("repeated"), 1).otherwise(0)).over(same_bucket) > WIDE_BUCKET)
        .where(F.col("repeated") | F.col("mixed"))
        .select("id", "tie", "start", "windows", "at", "bucket", "wide", "repeated")
    )
    judged = stored(judged)
    unsettled = (
        judged.where(~F.col("repeated"))
        .groupBy("id", "tie")
        .agg(F.collect_set(F.struct("start", "windows", "at", "bucket", "wide")).alias("runs"))
    )
    pieces = texts.join(unsettled, ["id", "tie"]).mapInArrow(_pieces(length), PIECES)
    settled = pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sorted_windows(length), SPANS)
    spans = (
        judged.where("repeated").select("id", "tie", "start", "windows").unionByName(settled)
        .groupBy("id", "tie")
        .agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    )
    none = F.array().cast("array<struct<start:long,windows:int>>")
    return (
        texts.join(spans, ["id", "tie"], "left")
        .select("id", "text", F.coalesce("spans", none).alias("spans"))
        .mapInArrow(_cut(length), "id long, kept binary, n_bytes long, n_removed long, n_spans long")
        .select(original_id().alias(id_column), "kept", "n_bytes", "n_removed", "n_spans")
    )
