import hashlib
import re
from collections import defaultdict

import pytest

from sheltercast.llm import exact

#: Texts made up for the tests: copies that differ in white space, block edges, odd rows.
TEXTS = [
    (5, "one two  three"), (3, "one\ttwo\nthree"), (9, "one two three "), (1, None), (2, ""), (4, " "), (6, "\n\t"),
    (7, "a" * 40), (8, "a" * 41), (10, "a" * 40), (11, "b" + "a" * 39), (12, "é" * 20), (13, "é" * 20), (14, "a" * 8), (15, "a" * 16),
    (16, "ab" * 5000), (17, "ab" * 5000), (18, "ab" * 4999 + "ba"), (None, "one two three"), (None, "nobody"), (3, "one two three"), (19, "x y"), (20, "x y"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    out = []
    for text, docs in groups.items():
        keep = min((d for d in docs if d is not None), default=None)
        out += [(d, keep, len(docs), hashlib.sha256(text.encode()).hexdigest()) for d in docs]
    return sorted(out, key=repr)


@pytest.mark.parametrize("size", [8, 4096])
def test_groups_equal_brute_force(spark, size):
    docs = spark.createDataFrame([(d, t, i) for i, (d, t) in enumerate(TEXTS)], "doc_id long, text string, name int")
    found = exact.exact_duplicates(docs, block_size=size).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected(TEXTS)
    kept = defaultdict(int)
    for r in found:
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1}


def test_blocks_that_share_a_digest_stay_apart(spark, monkeypatch):
    real = exact.digest
    seeds = []

    def weak(block, seed):
        seeds.append(seed)
        return real(exact.F.substring(block, 1, exact.F.lit(1)) if seed == 0 else block, seed)

    monkeypatch.setattr(exact, "digest", weak)
    docs = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "abc")], "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in exact.exact_duplicates(docs).collect()}
    assert found == {1: 1, 2: 2, 3: 1} and max(seeds) == 1


def test_empty_table(spark):
    assert exact.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
