import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sheltercast.llm.quality import judge_quality

SCHEMA = "doc_id long, text string, lang string, quality string, row int"


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    inside = {k for i, w in enumerate(windows) if count[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_measures_and_verdicts(spark):
    r = random.Random(3)
    some = "the of and to in that is with stone river walks slowly under green trees é 😀 near old houses".split()
    prose = lambda n: " ".join(r.choice(some) + r.choice(["", "", "", ",", "."]) for _ in range(n))
    rows = [None, "", "a b c a b c a b c", "x\nx\n\n \nx", "one two " * 5000, *(prose(r.choice([r.randint(1, 49), r.randint(200, 300)])) for _ in range(120))]
    junk = ["*** ".join(prose(100).split()) for _ in range(6)]
    docs = spark.createDataFrame([(i, t, r.choice(["en", "en", "xx", None]) if i < 60 else "en", "q", 1) for i, t in enumerate(rows + junk)], SCHEMA)
    judged = judge_quality(docs)
    got = {x.doc_id: x for x in judged.select("row.doc_id", "quality.*").collect()}
    for i, t in enumerate(rows + junk):
        g = got[i]
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words, g.base_failed) == by_hand(t), t
        assert g.kept == (not g.base_failed and i < len(rows))
    kept = judged.where("quality.kept").select("row.*")
    assert kept.columns == docs.columns and kept.count() == sum(g.kept for g in got.values())


def test_junk_and_copies_do_not_move_the_reference(spark):
    r = random.Random(6)
    some = "the of and to in that is with stone river walks slowly under green trees near old houses".split()
    prose = [" ".join(r.choice(some) for _ in range(200)) for _ in range(40)]
    # made up for the test: one page of repeated symbols, and one of symbols that never repeat
    repeated = "#### $$$$ " * 300
    varied = " ".join("".join(r.choice("#$%&*<>|=~^") for _ in range(6)) for _ in range(300))
    for page in (repeated, varied):
        docs = spark.createDataFrame([(i, t, "en", "q", 1) for i, t in enumerate(prose + [page] * 60)], SCHEMA)
        kept = judge_quality(docs).where("quality.kept").select("row.doc_id").collect()
        assert sorted(x.doc_id for x in kept) == list(range(40))


def test_long_text_without_repeats_and_other_white_space(spark):
    r = random.Random(8)
    some = "the of and to in that is with stone river walks slowly under green trees near old houses".split()
    prose = [" ".join(r.choice(some) for _ in range(200)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "q", 1) for i, t in enumerate([*prose, *(re.sub(" ", r.choice("\t\n"), t) for t in prose)])], SCHEMA)
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_500_000)), lambda i: F.concat(F.lit("w"), i)), " ")
    long_ = spark.range(1).select(F.lit(99).cast("long").alias("doc_id"), words.alias("text"), F.lit("en").alias("lang"), F.lit("q").alias("quality"), F.lit(1).alias("row"))
    got = {x.doc_id: x for x in judge_quality(docs.unionByName(long_), keep=["doc_id"]).select("row.*", "quality.*").collect()}
    assert (got[99].n_words, got[99].n_repeat_words) == (1_500_000, 0)
    assert all(got[i].kept and round(got[i].word_distance, 9) == round(got[i + 40].word_distance, 9) for i in range(40))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).where(F.col("quality.kept")).collect() == []
