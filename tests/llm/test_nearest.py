import math
import random

from sheltercast.llm import nearest
from sheltercast.llm.nearest import top_products

SCHEMA = "vec_id long, embedding array<float>, score int, v string"


def by_hand(rows, k):
    import struct

    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(1024 * struct.unpack("f", struct.pack("f", x))[0]) for x in v]
    out = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CHUNK", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    monkeypatch.setattr(nearest, "LONGEST", 30)
    r = random.Random(6)
    for spread in (0.0, 1.5):
        rows = []
        for i in range(600):
            size = math.exp(spread * r.gauss(0, 1))
            rows.append((i * 3 + 1, [size * r.gauss(0, 0.3) * 0.8**d for d in range(12)]))
        rows += [(5000 + i, rows[7][1]) for i in range(40)]
        rows += [(9990, None), (9980, [1.0, None] * 6), (9970, [math.nan] * 12), (9960, [math.inf] * 12), (None, [1.0] * 12), (9950, [0.0] * 12)]
        df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
        got = sorted(tuple(x) for x in top_products(df, df.where("vec_id % 10 = 0"), k=7).collect())
        assert got == by_hand(rows, 7)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], 1, "x"), (1, [1.0], 1, "x")], SCHEMA)
    assert [tuple(r) for r in top_products(two, two.where("vec_id = 0")).collect()] == [(0, 1, 1, 1024 * 1024)]
    empty = spark.createDataFrame([], SCHEMA)
    assert top_products(empty, empty).collect() == []


def test_short_vectors_are_not_sent_to_queries_they_cannot_reach(spark):
    """Made-up lengths: a few long vectors, many short ones, half of these equally long."""
    vectors = spark.createDataFrame([(i, [1.0], 100.0 if i < 50 else 1.0 if i % 2 else i / 1000) for i in range(1000)], "vec long, v array<double>, size double")
    asked = spark.createDataFrame([(i, [1.0], 0.0 if i < 20 else 50.0) for i in range(200)], "vec long, v array<double>, size double")
    queries, table = nearest.meetings(asked, vectors, 20, 50)
    sent = table.groupBy("vec").count().collect()
    assert len(sent) == 1000
    blocks = {r.vec: r["count"] for r in sent}
    assert min(blocks[i] for i in range(50)) >= 10 and max(blocks[i] for i in range(50, 1000)) <= 2
    assert max(r["count"] for r in table.groupBy("chunk", "block").count().collect()) < 150
    long_ones = {(r.block, r.chunk) for r in queries.where("vec >= 20").select("block", "chunk").collect()}
    assert {(r.block, r.chunk) for r in table.where("vec < 50").join(queries.where("vec >= 20").select("block").distinct(), "block").select("block", "chunk").collect()} <= long_ones
