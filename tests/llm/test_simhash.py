import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from sheltercast.llm import simhash
from sheltercast.llm.components import connected_components
from sheltercast.llm.simhash import near_duplicate_groups, one_of_each_group, print_links

SCHEMA = "doc_id long, text string, fingerprint string, print int"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints, most_bits):
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= most_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def texts():
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcÄÉdefGH") for _ in range(r.randint(1, 7)))
    rows = [None, "", " \n", "One", "one two", "a b c d e", "A B C D E"]
    for _ in range(25):
        base = [word() for _ in range(r.randint(5, 300))]
        for _ in range(r.randint(1, 5)):
            copy = list(base)
            if r.random() < 0.6:
                copy[r.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    r.shuffle(rows)
    return rows


def test_groups_match_brute_force(spark):
    rows = [(i * 2 + 3, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    label = groups_by_hand(prints, 4)
    assert got == {i: (f"{p:016x}", label[i]) for i, p in prints}
    kept = sorted(r.doc_id for r in one_of_each_group(docs).collect())
    assert kept == sorted(set(label.values()))


@pytest.mark.parametrize("most_shards, block", [(1024, 400), (8, 60_000)])
def test_sharded_search_loses_no_link(spark, monkeypatch, most_shards, block):
    monkeypatch.setattr(simhash, "MOST_SHARDS", most_shards)
    shard_links = simhash._shard_links

    def of_one_band(*args):
        links = shard_links(*args)

        def checked(table):
            assert len(table.column("band").unique()) == 1
            return links(table)

        return checked

    monkeypatch.setattr(simhash, "_shard_links", of_one_band)
    monkeypatch.setattr(simhash, "SHARD", 300)
    monkeypatch.setattr(simhash, "SAMPLE", 2000)
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    flips = prints[rng.integers(0, 1500, 1500)]
    for _ in range(4):
        flips = flips ^ (np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64))
    crowd = np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    prints = np.unique(np.concatenate((prints, flips, crowd)))
    nodes = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long").repartition(4)
    roots = {r.node: r.root for r in connected_components(print_links(nodes, 4)).collect()}
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    label = np.arange(len(prints))
    simhash.unite(label, *np.nonzero(close))
    found = {}
    for p, want in zip(prints.view(np.int64).tolist(), label.tolist()):
        assert found.setdefault(roots.get(p, p), want) == want
    assert len(found) == len(set(label.tolist()))


def test_one_row_of_each_group_stays(spark):
    text = lambda k: " ".join(f"{k}word{i * k}" for i in range(40))
    rows = [(7, text(1))] * 5 + [(None, text(1)), (None, text(2)), (None, text(2)), (None, text(3)), (4, text(3)), (9, text(3))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter((r.text, r.doc_id) for r in kept.collect()) == Counter([(text(1), 7), (text(2), None), (text(3), 4)])


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
