import hashlib
import random
from collections import defaultdict

from sheltercast.llm import conversations as c


def brute(turns, extra=()):
    """All nodes by walking every conversation; ``turns`` is (conv, turn, role, text)."""
    convs = defaultdict(list)
    for conv in extra:
        convs[conv]
    for conv, turn, role, text in turns:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        path = tuple((r, t) for _, _, r, t in sorted(convs[conv]))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
        ends[path].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        saved[path] = own + sum(saved[k] for k in children[path])
        leaves[path] = sum(leaves[k] for k in children[path]) or 1
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(children[p]), leaves[p], saved[p], hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    )


def found(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in df.collect())


SCHEMA = "conv_id long, turn long, role string, text string"


def test_tree_equals_brute_force(spark, monkeypatch):
    """Made-up turns: shared beginnings, a chain of 70 turns, repeats, nulls and conversations without turns."""
    monkeypatch.setattr(c, "RANGE_ROWS", 60)
    monkeypatch.setattr(c, "STRETCH", 7)
    monkeypatch.setattr(c, "IDS_AT_ONCE", 3)
    rng = random.Random(3)
    turns = [(conv, t, "u" if t % 2 else "a", rng.choice(["a b", "c", "d e f"])) for conv in range(60) for t in range(rng.randrange(1, 7))]
    turns += [(conv, t, "u", f"long {t}" if t < 50 or conv == 100 else f"other {t}") for conv in (100, 101) for t in range(70)]
    turns += [(k, 0, "u", "same start") for k in range(200, 230)] + [(7, None, None, None), (7, None, None, None), (8, 0, "", "")]
    conversations = spark.createDataFrame([(300,), (-4,), (7,), (None,)], "conv_id long")
    df = spark.createDataFrame([*turns, (None, 1, "u", "nobody's")], SCHEMA)
    assert found(c.prefix_tree(df, conversations)) == brute(turns, (300, -4, 7))


def test_small_and_empty_tables(spark):
    assert found(c.prefix_tree(spark.createDataFrame([], SCHEMA))) == []
    turns = [(5, 1, "u", "hello there")]
    assert found(c.prefix_tree(spark.createDataFrame(turns, SCHEMA))) == brute(turns)
    none = spark.createDataFrame([], SCHEMA)
    assert found(c.prefix_tree(none, spark.createDataFrame([(9,)], "conv_id long"))) == brute([], (9,))
