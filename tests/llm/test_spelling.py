"""All texts here are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from sheltercast.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(texts, least_length, times=10):
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= least_length)
    words = {w: n for w, n in words.items() if n >= 2}
    form, rows = {}, {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= times * n else None
        rows[w] = [n, len(others), words.get(form[w])]
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, *rows[w])
    return rows


@pytest.mark.parametrize("part_words, part_letters", [(2_000, 48), (3, 2)])
def test_variants_equal_brute_force(spark, monkeypatch, part_words, part_letters):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling, "PART_LETTERS", part_letters)
    r = random.Random(5)
    pool = ["".join(r.choice("abé") for _ in range(r.randint(3, 8))) for _ in range(150)]
    texts = [" ".join(r.choices(pool, k=30)) + r.choice([".", "1", "ω"]) for _ in range(40)]
    texts += ["abbbbb " * 400, "Abbbb-" * 30, "abbb\n" * 2, "aaaa" * 40, "aaaa" * 40 + "b", ("aaaa" * 40 + " ") * 11, "aaaa" * 40 + "b", None, "", "ÉtÉÉ étéé ÉtÉÉ"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, least_length=4).collect()}
    assert found == by_hand(texts, 4)


def test_chain_of_forms_and_empty_table(spark):
    docs = spark.createDataFrame([("separate " * 300 + "seperate " * 30 + "seperatee " * 3,)], "text string")
    found = {r.word: (r.form, r.root, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert found == {"separate": (None, "separate", None), "seperate": ("separate", "separate", 300), "seperatee": ("seperate", "separate", 30)}
    assert spelling.spelling_variants(docs.where("false")).collect() == []
