"""All personal data here is made up for the tests."""

import random
import re

from sheltercast.llm import privacy
from sheltercast.llm.privacy import find_personal_data, listed, sanitise

SCHEMA = "doc_id long, text string, spans string, id int"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def by_hand(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(out))


def test_patterns_match_plain_search(spark):
    r = random.Random(4)
    bits = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "001.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567.", "+1", "é", "😀", " ", " ", "-", ".", "_d@e.f", "7", "+12345678901"]
    texts = [None, "", "a" * 20000, "1" * 5000, "me@x.org " * 1300, *("".join(r.choice(bits) for _ in range(r.randint(1, 14))) for _ in range(500))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.base for r in find_personal_data(docs).select("doc_id", listed("base").alias("base")).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}


def test_disclosing_terms_and_masks(spark):
    rows = [(i, f"Number {i} says that captain Zanzibar writes from zan@ship.example today {i * 7}") for i in range(4)]
    rows += [(10 + i, f"Plain text {i} that says nothing today about anyone, from nowhere") for i in range(60)]
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in rows], SCHEMA)
    out = {r.doc_id: r for r in sanitise(docs).collect()}
    assert out[2].text == "Number 2 says that [term] [term] [term] from [email] today 14"
    assert out[2].spans == "kept" and len(out) == len(rows)
    assert all(out[i].text == t for i, t in rows if i >= 10)


def test_terms_are_marked_in_every_text(spark, monkeypatch):
    far = "nothing to see here, only filler words, " * 3
    rows = [(i, f"Zanzibar {far} captain Zanzibar: zan@ship.example, {i} {far} Zanzibar") for i in range(6)] + [(6, "zanzibar"), (7, "Zanzibars of Zanzibar5")]
    rows += [(10 + i, f"Captain of text {i}: {far}") for i in range(60)]
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in rows], SCHEMA)
    for most in (100_000, 0):
        monkeypatch.setattr(privacy, "MOST_SENT", most)
        out = {r.doc_id: r.text for r in sanitise(docs).collect()}
        assert out[3] == f"[term] {far} captain [term]: [email], 3 {far} [term]"
        assert out[6] == "[term]" and all(out[i] == t for i, t in rows if i >= 7)


def test_empty_and_repeated(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(None, "a@b.cd", "x", 1)] * 2, SCHEMA)
    assert [r.text for r in sanitise(docs).collect()] == ["[email]"] * 2
