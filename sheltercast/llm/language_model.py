"""Text scores from an interpolated n-gram model of the corpus.

The model mixes maximum-likelihood estimates by deleted interpolation.  A word's
probability mixes how often it follows the two words before it, how often it follows
the last of them, its share of the training tokens, an equal share for every known word,
and a share for the one event that stands for all unknown words.  The weights depend on how
often the longest known context was seen; expectation-maximisation learns them on counts
from which the token that is predicted has been held out.

Nearly every three words in a row are new, so texts stay where they are and only counts
move.  Texts are dealt into chunks.  Each chunk sends every different n-gram once, as a
hash with its count, to the task that adds up that range of hashes, and gets the totals
back in the same order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheltercast.llm.bpe import piece_hashes
from sheltercast.llm.common import NO_ID, integers, stored, text_buffer

ROUNDS = 30
#: Bytes of text whose words are cut at a time, in a chunk, and for each range of hashes.
AT_ONCE, CHUNK, RANGE = 1 << 22, 1 << 23, 1 << 23
#: Bits of a hash that are kept: among 10^12 n-grams, one in 70,000 shares its hash.
BITS = 56
#: Levels of how often a context was seen, each twice the one before.
LEVELS = 24
#: Steps per factor of ten, and most steps either way, to which estimates are rounded for learning weights.
STEPS, MOST = 20, 240
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def batch_words(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Words of some texts at a time in their order, each text's end a word without letters.

    Yields (first text, the texts' bytes, and for every word: text, hash, start, stop).
    The hash of an end is 0.
    """
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + AT_ONCE, side="right")) - 1)
        part = _LOWER[data[offsets[begin] : offsets[end]]]
        inside = np.concatenate(([False], (part != 32) & ((part < 9) | (part > 13)), [False]))
        inner = offsets[begin : end + 1] - offsets[begin]
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        stops = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        cuts = inner[1:-1][(inner[1:-1] > 0) & (inner[1:-1] < len(part))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # a word never crosses texts
        starts, stops = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((stops, cuts)))
        text = np.searchsorted(inner, starts, side="right") - 1
        n = end - begin
        hashes = np.concatenate((piece_hashes(part, starts, stops) if len(part) else np.zeros(0, np.uint64), np.zeros(n, np.uint64)))
        starts, stops = (np.concatenate((x, np.zeros(n, np.int64))) for x in (starts, stops))
        text = np.concatenate((text, np.arange(n)))
        order = np.argsort(text, kind="stable")
        yield begin, part, text[order], hashes[order], starts[order], stops[order]
        begin = end


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    h = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of some whole texts: its pair with the word before, the triple, and whether it opens a text.

    Before a text's first word stands an end.  No triple ends there; the pair takes its place.
    """
    before = np.roll(words, 1)
    pair = joined(before, words)
    first = before == 0
    return pair, np.where(first, pair, joined(np.roll(pair, 1), words)), first


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed; small ones take little room."""
    return pa.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(packs: pa.ChunkedArray, sizes: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers behind each of some packs."""
    planes = (np.frombuffer(pa.decompress(p.as_buffer(), 8 * n.as_py(), codec="zstd"), np.uint8).reshape(8, -1) for p, n in zip(packs, sizes))
    return [np.ascontiguousarray(p.T).view(np.uint64)[:, 0] for p in planes]


class ChunkWords:
    """Words and n-grams of a chunk of texts.

    ``keys`` are the different n-grams in order, words odd and longer ones even; ``place``
    has a row each for words, pairs and triples and says which key every token has.
    """

    def __init__(self, texts: pa.Table):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in texts.column("text").chunks])
        found = [(begin + text, words) for begin, _, text, words, _, _ in batch_words(*text_buffer(column))]
        self.text, words = (np.concatenate(x) for x in zip(*found))
        pair, triple, self.first = word_grams(words)
        self.trains = integers(texts.column("trains"))[self.text] > 0
        grams = (np.concatenate((words, pair, triple)) >> np.uint64(64 - BITS)) << np.uint64(1)
        grams[: len(words)] |= np.uint64(1)
        order = np.argsort(grams)
        grams = grams[order]
        new = np.concatenate(([True], grams[1:] != grams[:-1]))
        self.keys = grams[new]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        self.place = place.reshape(3, -1)

    def counts(self) -> np.ndarray:
        """How often the chunk's training texts have each key."""
        some = np.concatenate((self.trains, self.trains, self.trains & ~self.first))
        return np.bincount(self.place.ravel()[some], minlength=len(self.keys))


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a chunk number; a chunk holds texts of one task, up to ``CHUNK`` bytes and one text more."""
    size = 0
    for batch in batches:
        _, offsets = text_buffer(batch.column("text"))
        starts = offsets - offsets[0] + size
        size = int(starts[-1])
        chunk = (integers(batch.column("task")).astype(np.int64) << 32) + starts[:-1] // CHUNK
        columns = [batch.column("id"), batch.column("trains"), batch.column("text"), pa.array(np.diff(starts)), pa.array(chunk)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "trains", "text", "size", "chunk"])


def _sent(ranges: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """A chunk's n-grams and their counts, one row for each range of hashes."""
    width = (2 << BITS) // ranges + 1

    def sent(key: tuple, texts: pa.Table) -> pa.Table:
        words = ChunkWords(texts)
        counts = words.counts()
        cuts = np.searchsorted(words.keys, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(width))
        rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        columns = {
            "range": pa.array([i for i, _, _ in rows], pa.int32()),
            "chunk": pa.array([key[0].as_py()] * len(rows), pa.int64()),
            "size": pa.array([b - a for _, a, b in rows], pa.int64()),
            "keys": pa.array([packed(np.diff(words.keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
            "counts": pa.array([packed(counts[a:b]) for _, a, b in rows], pa.binary()),
        }
        return pa.table(columns)

    return sent


def _totals(sent: pa.Table) -> pa.Table:
    """Totals over all chunks for one range of hashes, sent back to each chunk in its own order.

    The first row also says how many words have each total.
    """
    keys = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in unpacked(sent.column("keys"), sent.column("size"))])
    counts = np.concatenate(unpacked(sent.column("counts"), sent.column("size")))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    total = np.add.reduceat(counts[order], starts)
    back = np.empty(len(order), np.uint64)
    back[order] = np.repeat(total, np.diff(np.append(starts, len(order))))
    times, words = np.unique(total[(keys[starts] & np.uint64(1) > 0) & (total > 0)], return_counts=True)
    ends = np.cumsum(integers(sent.column("size")))[:-1]
    rest = [None] * (sent.num_rows - 1)
    return pa.table(
        {
            "range": sent.column("range"),
            "chunk": sent.column("chunk"),
            "size": sent.column("size"),
            "totals": pa.array([packed(x) for x in np.split(back, ends)], pa.binary()),
            "seen": pa.array([[{"times": t, "words": w} for t, w in zip(times.tolist(), words.tolist())], *rest], pa.list_(pa.struct({"times": pa.int64(), "words": pa.int64()}))),
        }
    )


def mixture(parts: np.ndarray, weights: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
    """Weights of each bucket (rows) for estimates ``parts`` (events by estimates), by expectation-maximisation."""
    mixed = np.full((buckets, parts.shape[1]), 1 / parts.shape[1])
    for _ in range(ROUNDS):
        share = parts * mixed[bucket]
        share *= (weights / np.maximum(share.sum(1), 1e-300))[:, None]
        total = np.stack([np.bincount(bucket, share[:, k], minlength=buckets) for k in range(parts.shape[1])], 1) + 1e-3
        mixed = total / total.sum(1, keepdims=True)
    return mixed


class Estimates:
    """What a chunk's tokens are judged by, from the totals sent back to it."""

    def __init__(self, texts: pa.Table, totals: pa.Table):
        self.words = ChunkWords(texts)
        totals = totals.sort_by("range")
        total = np.concatenate(unpacked(totals.column("totals"), totals.column("size"))).astype(np.int64)
        self.n, self.pairs, self.triples = total[self.words.place]
        # a context is followed by a word or an end, so it was seen as often as it was counted itself
        self.after_word = np.roll(self.n, 1)
        self.after_pair = np.where(self.words.first, 0, np.roll(self.pairs, 1))

    def shares(self, unigram: Unigram, held: int) -> tuple[np.ndarray, np.ndarray]:
        """Shares after two words, after one and alone, as if ``held`` occurrences had not been seen, and the context's level."""
        two, one = self.after_pair - held, self.after_word - held
        shares = [np.where(seen > 0, np.maximum(n - held, 0) / np.maximum(seen, 1), 0.0) for n, seen in ((self.triples, two), (self.pairs, one))]
        return np.stack([*shares, unigram.share(self.n, held)], 1), context_level(two, one)


def context_level(two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Level of the longest context that was seen: of two words, else of one (from LEVELS + 1), else 0."""
    longest = np.where(two > 0, two, one)
    level = 1 + np.minimum(np.log2(np.maximum(longest, 1)).astype(int), LEVELS - 1)
    return np.where(two > 0, level, np.where(one > 0, level + LEVELS, 0))


class Unigram:
    """Shares of single words: of ``tokens`` in training, mixed with an equal share for each of ``kinds`` words and one for the unknown.

    A word seen once is unknown while it is held out, which teaches how likely unknown words are.
    """

    def __init__(self, tokens: int, kinds: int, times: np.ndarray, weights: np.ndarray):
        self.tokens, self.kinds = tokens, kinds
        self.weights = mixture(self.parts(times, 1), weights, np.zeros(len(times), int), 1)[0] if tokens else np.array([0.0, 0.0, 1.0])

    def parts(self, n: np.ndarray, held: int) -> np.ndarray:
        known = n > held
        return np.stack((np.maximum(n - held, 0) / max(self.tokens - held, 1), known / max(self.kinds, 1), ~known), 1)

    def share(self, n: np.ndarray, held: int) -> np.ndarray:
        return self.parts(n, held) @ self.weights

    def base(self, n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / (self.tokens + 0.5 * (self.kinds + 1)))


def _events(unigram: Unigram) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Training tokens by level and by how their shares compare with the single word's, rounded."""

    def events(texts: pa.Table, totals: pa.Table) -> pa.Table:
        found = Estimates(texts, totals)
        shares, level = (x[found.words.trains] for x in found.shares(unigram, 1))
        ratio = np.log10(np.maximum(shares[:, :2], 1e-300) / shares[:, 2:])
        step = np.where(shares[:, :2] > 0, np.clip(np.rint(ratio * STEPS), -MOST, MOST) + MOST + 1, 0).astype(np.int64)
        event, n = np.unique((level * 1000 + step[:, 0]) * 1000 + step[:, 1], return_counts=True)
        return pa.table({"event": event, "n": n})

    return events


def context_weights(event: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For every level, the weights of the shares after two words, after one and alone."""
    steps = np.stack((event // 1000 % 1000, event % 1000), 1)
    parts = np.where(steps > 0, 10.0 ** ((steps - MOST - 1) / STEPS), 0.0)
    weights = mixture(np.column_stack((parts, np.ones(len(event)))), n.astype(float), event // 1_000_000, 1 + 2 * LEVELS)
    weights[LEVELS + 1 :, 0] = 0  # contexts that were not seen have no share to give
    weights[0, :2] = 0
    return weights / weights.sum(1, keepdims=True)


def _scores(unigram: Unigram, weights: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def scores(texts: pa.Table, totals: pa.Table) -> pa.Table:
        found = Estimates(texts, totals)
        shares, level = found.shares(unigram, 0)
        score = np.log10((shares * weights[level]).sum(1))
        text, rows = found.words.text, texts.num_rows
        sums = {"base_score": np.bincount(text, unigram.base(found.n), minlength=rows), "score": np.bincount(text, score, minlength=rows)}
        tokens, known = (np.bincount(x, minlength=rows) for x in (text, text[found.n > 0]))
        return pa.table({"id": texts.column("id"), "n_tokens": tokens, "n_known": known, **sums})

    return scores


@contextmanager
def _dealt(df: DataFrame, buckets: int) -> Iterator[DataFrame]:
    """``df`` as a table dealt out by chunk, so that its chunks meet others without moving; dropped afterwards."""
    name = f"text_scores_{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").bucketBy(buckets, "chunk").saveAsTable(name)
    try:
        yield df.sparkSession.table(name)
    finally:
        df.sparkSession.sql(f"DROP TABLE {name}")


def held_out(id_column: Column, folds: int = 5, fold: int = 1) -> Column:
    """Whether a document takes no part in training: the checksum of its id falls into ``fold``."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not held out.

    A text is its words, A-Z lower-cased, and one end.  Returns one row per id:
    the id column, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with 0.5 added to every count)
    and ``score`` (this model).

    A null text has only its end.  Rows that share an id are scored as one document; rows
    without an id are one document too, used in training.  A text of any length is scored
    whole, in one task.  An empty table stays empty.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(docs[text_column], F.lit("")).alias("text"),
        (~held_out(docs[id_column])).cast("int").alias("trains"),
        F.spark_partition_id().alias("task"),
    ).mapInArrow(_in_chunks, "id long, trains int, text string, size long, chunk long")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _dealt(texts, buckets) as texts:
        ranges = (texts.agg(F.sum("size")).first()[0] or 0) // RANGE + 1
        texts = texts.select("chunk", "id", "trains", "text")
        sent = texts.groupBy("chunk").applyInArrow(_sent(ranges), "range int, chunk long, size long, keys binary, counts binary")
        totals = sent.groupBy("range").applyInArrow(
            _totals, "range int, chunk long, size long, totals binary, seen array<struct<times: long, words: long>>"
        )
        with _dealt(totals.repartition(buckets, "chunk"), buckets) as totals:
            seen = totals.select(F.inline("seen"))
            steps = seen.groupBy(F.round(F.log2("times") * 20)).agg(F.sum(F.col("times") * F.col("words")).alias("n"), F.sum("words").alias("words")).toArrow()
            n, words = (integers(steps.column(c)).astype(np.int64) for c in ("n", "words"))
            unigram = Unigram(int(n.sum()), int(words.sum()), n / np.maximum(words, 1), n.astype(float))
            met = texts.groupBy("chunk").cogroup(totals.drop("seen").groupBy("chunk"))
            events = met.applyInArrow(_events(unigram), "event long, n long").groupBy("event").agg(F.sum("n").alias("n")).toArrow()
            weights = context_weights(*(integers(events.column(c)).astype(np.int64) for c in ("event", "n")))
            scored = met.applyInArrow(_scores(unigram, weights), "id long, n_tokens long, n_known long, base_score double, score double")
            sums = stored(scored.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]))
    own = F.when(F.col("id") != NO_ID, F.col("id"))
    train_tokens = F.lit(unigram.tokens).cast("long").alias("train_tokens")
    return sums.select(own.alias(id_column), held_out(own).alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")
