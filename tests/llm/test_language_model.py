import math
import random
import re
import zlib
from collections import Counter

from sheltercast.llm import language_model
from sheltercast.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, score string, id int"


def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [*words, None]


def held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 1


def corpus():
    r = random.Random(12)
    parts = ["tion", "er", "an", "the", "é", "in", "Ou", "st"]
    word = lambda: "the" if r.random() < 0.3 else "".join(r.choice(parts) for _ in range(r.randint(1, 4)))
    rows = [(1, None), (2, ""), (3, "one"), (4, " \x0b a\tb\n")]
    return rows + [(i, r.choice([" ", "\n"]).join(word() for _ in range(r.randint(1, 120)))) for i in range(5, 400)]


def test_base_matches_brute_force_and_model_beats_it(spark):
    rows = corpus()
    seen = Counter(t for i, x in rows if not held_out(i) for t in tokens(x))
    total = sum(seen.values())
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        t = tokens(text)
        base = sum(math.log10((seen[x] + 0.5) / (total + 0.5 * (len(seen) + 1))) for x in t)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i), len(t), sum(seen[x] > 0 for x in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    unseen = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def mixed(events, parts):
    """Weights of ``parts`` estimates for the events of one level, by expectation-maximisation."""
    weights = [1 / parts] * parts
    for _ in range(30):
        total = [1e-3] * parts
        for e in events:
            p = sum(w * x for w, x in zip(weights, e))
            total = [t + w * x / p for t, w, x in zip(total, weights, e)]
        weights = [t / sum(total) for t in total]
    return weights


class Model:
    """The interpolated model over plain dictionaries, one token at a time."""

    def __init__(self, texts):
        self.seen = Counter()
        for text in texts:
            t = [None, *tokens(text)]
            self.seen.update((x,) for x in t[1:])
            self.seen.update(zip(t, t[1:]))
            self.seen.update(zip(t, t[1:], t[2:]))
        words = [n for g, n in self.seen.items() if len(g) == 1]
        self.total, self.kinds = sum(words), len(words)
        self.single = mixed([self.alone(n, 1) for n in words for _ in range(n)], 3)
        events = {}
        for text in texts:
            for level, parts in self.estimates(text, 1):
                events.setdefault(level, []).append(parts)
        self.weights = {level: mixed(e, len(e[0])) for level, e in events.items()}

    def alone(self, n, held):
        return ((n - held) / (self.total - held), 1 / self.kinds, 0) if n > held else (0, 0, 1)

    def estimates(self, text, held):
        """Level of the longest context seen and the estimates from it down to the single word."""
        t = [None, *tokens(text)]
        for i in range(1, len(t)):
            parts, level = [sum(w * p for w, p in zip(self.single, self.alone(self.seen[t[i],], held)))], (0, 0)
            for back in (1, 2)[:i]:
                before = self.seen[tuple(t[i - back : i])] - held
                if before > 0:
                    parts.insert(0, max(self.seen[tuple(t[i - back : i + 1])] - held, 0) / before)
                    level = (back, int(math.log2(before)))
            yield level, parts

    def score(self, text):
        return sum(math.log10(sum(w * p for w, p in zip(self.weights.get(level, [1 / len(parts)] * len(parts)), parts))) for level, parts in self.estimates(text, 0))


def test_scores_match_a_plain_model(spark, monkeypatch):
    r = random.Random(3)
    names = ["stone", "River", "tree", "été", "cloud", "the", "a"]
    rows = [(i, " ".join(r.choice(names) if r.random() < 0.9 else f"w{r.randint(1, 99)}" for _ in range(r.randint(0, 60)))) for i in range(200)]
    model = Model([t for i, t in rows if not held_out(i)])
    monkeypatch.setattr(language_model, "RANGE", 500)  # many ranges of hashes
    monkeypatch.setattr(language_model, "CHUNK", 900)
    got = {x.doc_id: x.score for x in score_texts(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()}
    # estimates are rounded to a twentieth of a factor of ten before weights are learned from them
    assert [i for i, text in rows if not math.isclose(got[i], model.score(text), rel_tol=0.01)] == []
    assert math.isclose(sum(got.values()), sum(model.score(text) for _, text in rows), rel_tol=0.001)


def test_a_text_longer_than_a_chunk(spark):
    text = " ".join(f"n{i % 40_000} of" for i in range(1_200_000))
    got = score_texts(spark.createDataFrame([(2, text, "x", 1), (4, "of", "x", 1)], SCHEMA)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(2_400_001, 2_400_001, 2_400_003), (2, 2, 2_400_003)]


def test_order_of_words_counts(spark):
    r = random.Random(5)
    names, verbs = ["stone", "river", "tree", "house", "cloud"], ["falls", "rises", "turns", "stays"]
    line = lambda: " ".join(f"the {r.choice(names)} {r.choice(verbs)} and" for _ in range(12))
    rows = [(i, line()) for i in range(300)]
    new = [i for i in range(1000, 1100) if held_out(i)][:2]
    words = line().split()
    mixed = r.sample(words, len(words))
    rows += zip(new, [" ".join(words), " ".join(mixed)])
    got = {x.doc_id: x for x in score_texts(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()}
    ordered, shuffled = (got[i] for i in new)
    assert math.isclose(ordered.base_score, shuffled.base_score) and ordered.score > shuffled.score + 10


def test_empty_and_repeated(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = spark.createDataFrame([(None, "a b", "x", 1), (None, "c", "x", 1)], SCHEMA)
    assert [(r.doc_id, r.n_tokens, r.held_out) for r in score_texts(twice).collect()] == [(None, 5, False)]
