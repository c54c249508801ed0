"""All documents here are made up for the tests."""

import random
from collections import defaultdict

import pytest

from sheltercast.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, taken int"


def budgets(sizes, weights, share, most):
    """Each source's target, by giving out what full sources leave until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return {**target, **{s: most * sizes[s] for s in full}}
        full |= above


@pytest.mark.parametrize("share", [1.5, 0.4])
def test_budgets_are_met(spark, monkeypatch, share):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    r = random.Random(2)
    sources = ["b", "b", "b", "b", "b", "a", None, "é", "tiny", "no words"]
    rows = [(i, " ".join("w" * r.randint(0, 60)), r.choice(sources[:-2])) for i in range(300)]
    rows += [(300, "a b c", "tiny"), (301, None, "no words"), (302, " \t", "no words"), (None, "x y", "a"), (None, "x y", "a")]
    size, found = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        size[source] += len((text or "").split())
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    mix = mixing.mix_sources(docs, (3, 1, 2), share, 2.0).collect()
    assert sorted(map(tuple, mix), key=repr) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5), (3, 1, 2), share, 2.0).collect()), key=repr)
    source_of = {row[0]: row[2] for row in rows}
    target = budgets(size, (3, 1, 2), share, 2.0)
    for m in mix:
        source = source_of[m.doc_id]
        found[source] += m.taken
        assert 0 <= m.taken <= 2 * m.size and m.source_size == size[source] and abs(m.target - target[source]) < 1e-6
    assert len(mix) == len(rows) and all(abs(found[s] - target[s]) <= 0.5 for s in size)


def test_repeated_rows_are_taken_once_each(spark):
    docs = spark.createDataFrame([(1, "one two three four", "a", "kept", 5)] * 40 + [(2, "five six", "a", "kept", 5)], SCHEMA).repartition(4)
    out = mixing.mixed_documents(docs, weights=(1,), share=1.5, most_repeats=2.0).collect()
    assert sum(len(r.text.split()) for r in out) == 243 and {(r.size, r.taken) for r in out} == {("kept", 5)}
    assert mixing.mixed_documents(docs.where("false")).collect() == []
