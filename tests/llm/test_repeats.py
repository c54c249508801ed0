import hashlib
import random

from sheltercast.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, kept string, start long"


def by_hand(rows, length):
    """Every window against all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            w = data[i : i + length]
            if w in seen:
                gone[i : i + length] = [True] * length
            seen.add(w)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in df.collect()}


def corpus(seed, n=60):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 9)))
    passages = [" ".join(word() for _ in range(r.randint(10, 60))) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "a" * 99), (3, "a" * 350), (4, "ab" * 200), (None, passages[0])]
    for i in range(5, n):
        parts = [r.choice(passages) if r.random() < 0.4 else " ".join(word() for _ in range(r.randint(1, 50))) for _ in range(r.randint(1, 6))]
        rows.append((i * 3, " ".join(parts)))
    rows += [(1000 + i, rows[20 + i % 3][1][i % 7 :]) for i in range(12)]
    return rows


def test_matches_brute_force(spark):
    for seed in (1, 2):
        rows = corpus(seed)
        docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA).repartition(5)
        assert result(remove_repeats(docs)) == by_hand(rows, 100)


def test_wide_buckets_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr("sheltercast.llm.repeats.WIDE_BUCKET", 1)
    rows = corpus(3)
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA).repartition(4)
    assert result(remove_repeats(docs)) == by_hand(rows, 100)


def test_repeated_rows_are_one_document(spark):
    r = random.Random(5)
    text = "".join(r.choice("abcdefgh ") for _ in range(400))
    docs = spark.createDataFrame([(1, text, "x", 7)] * 3 + [(2, text, "x", 7)], SCHEMA)
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0)] * 3 + [(2, 400)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
