"""Rules that tell running text from junk by its distributions.

A document's shares of character classes and of common words are compared with those
of its language by Jensen-Shannon distance.  The language references are the mean shares
of all different texts of that language that pass the plain rules, so they follow the
corpus and neither junk nor copies move them.  Which words are common is learned first.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheltercast.llm.common import WORD, stored

#: Characters of running text; all other classes are counted in what is left without them.
PLAIN = r"[\p{Ll}\p{Lo}\p{M}\s]+"
#: Further character classes; what is in none is the rest.
CHARACTER_CLASSES = {
    "upper case": r"\p{Lu}+",
    "digit": r"\p{Nd}+",
    "sentence mark": r"[.,;:'\"()?-]+",
    "other mark": r"[\p{P}\p{S}&&[^.,;:'\"()?-]]+",
}
SYMBOLS = r"[#*$%&|<>]+"
#: Words that can be common ones: short and in lower case, between white space.
SHORT_WORD = r"(?<![^\s])\p{Ll}{1,6}+(?![^\s])"
#: Common words of a language; a shorter list is filled up with empty words.
COMMON = 16
#: Sizes of languages' groups up to which they are sent to every task.
MOST_SENT = 100_000
#: Groups of texts whose middle share decides which words are common.
GROUPS = 9


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, wherever the optimiser moves the expression."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def shares(counts: Column) -> Column:
    """An array of counts as shares of their sum."""
    return let(counts, lambda c: let(F.greatest(total(c), F.lit(1.0)), lambda n: F.transform(c, lambda x: x / n)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance (0 to 1) of two distributions given as arrays: the root of their divergence in bits."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    return F.sqrt(F.greatest(total(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))) / 2, F.lit(0.0)))


def _matched(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that ``pattern`` covers."""
    return F.length(text) - F.length(F.regexp_replace(text, F.lit(pattern), F.lit("")))


def character_shares(text: Column, marked: Column) -> Column:
    """Characters by class; ``marked`` is ``text`` without the plain ones."""
    named = F.array(F.length(text) - F.length(marked), *(_matched(marked, p) for p in CHARACTER_CLASSES.values()))
    counts = F.transform(named, lambda c: c.cast("double"))
    return shares(let(counts, lambda c: F.concat(c, F.array(F.length(text) - total(c)))))


def common_words(texts: DataFrame) -> DataFrame:
    """(language, common): the most frequent short words of every language in ``texts`` (language, text).

    All copies of a text fall into one of GROUPS groups, and a word counts by its middle
    share over the groups, so that one text, however often repeated, doesn't decide.
    """
    words = texts.select("language", F.pmod(F.xxhash64("text"), F.lit(GROUPS)).alias("group"), F.explode(F.regexp_extract_all("text", F.lit(SHORT_WORD), F.lit(0))).alias("word"))
    counts = stored(words.groupBy("language", "group", "word").agg(F.count("*").alias("n")))
    sizes = counts.groupBy("language", "group").agg(F.sum("n").alias("all"))
    # a common word is one in a thousand or more; that leaves few of any language
    shares = counts.join(F.broadcast(sizes) if sizes.count() <= MOST_SENT else sizes, ["language", "group"]).where("n * 1000 >= all")
    groups = sizes.groupBy("language").agg(F.count("*").alias("groups"))
    ranked = shares.groupBy("language", "word").agg(F.sort_array(F.collect_list(F.col("n") / F.col("all")), asc=False).alias("shares")).join(groups, "language")
    middle = F.coalesce(F.try_element_at("shares", (F.floor(F.col("groups") / 2) + 1).cast("int")), F.lit(0.0))
    lists = ranked.where(middle > 0).groupBy("language").agg(F.sort_array(F.collect_list(F.struct((-middle).alias("less"), "word"))).alias("words"))
    filled = F.concat(F.transform("words", lambda w: w["word"]), F.array_repeat(F.lit(""), COMMON))
    return lists.select("language", F.slice(filled, 1, COMMON).alias("common"))


def common_word_shares(words: Column, common: Column) -> Column:
    """How often each word of ``common`` is in ``words``, then all others, as shares."""
    counts = F.transform(common, lambda w: (F.size(words) - F.size(F.array_remove(words, w))).cast("double"))
    return shares(let(counts, lambda c: F.concat(c, F.array(F.size(words) - total(c)))))


#: Words inside three-word windows that a list of words holds more than once.
#: Sorting the windows' hashes with their positions brings equal windows together.
REPEATED_WORDS = r"""
transform(array(regexp_extract_all(__text, '[^\\x20\\x09-\\x0D]+', 0)), w -> CASE WHEN size(w) < 4 THEN 0L ELSE aggregate(
  array(sort_array(transform(sequence(0, size(w) - 3), i -> named_struct('h', xxhash64(w[i], w[i + 1], w[i + 2]), 'i', i)))),
  0L,
  (none, s) -> aggregate(
    array_sort(array_distinct(flatten(transform(filter(sequence(1, size(s) - 1), k -> s[k].h = s[k - 1].h), k -> array(s[k - 1].i, s[k].i))))),
    named_struct('covered', 0L, 'end', 0),
    (a, i) -> named_struct('covered', a.covered + i + 3 - greatest(a.end, i), 'end', i + 3),
    a -> a.covered)) END)[0]
"""


def judge_quality(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    keep: Sequence[str] | None = None,
    least_words: int = 50,
    most_repeated: float = 0.5,
    most_distant: float = 0.4,
) -> DataFrame:
    """Every row of ``docs`` with measures of its text and whether it is worth keeping.

    Returns a struct ``row``, the row as it was (or its columns ``keep``), and a struct
    ``quality``: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or more than
    ``most_repeated`` of them in repeated three-word windows), ``character_distance``
    and ``word_distance`` (to the language's reference) and ``kept``: the plain rules hold
    and both distances together are at most ``most_distant``.  Texts shorter than
    ``least_words`` are never compared, their shares say little.

    A null text has no words and fails; rows without a language share one reference, and
    languages without spaces between words are judged by characters alone.  Rows are
    judged one by one, so repeated rows and ids do not matter; texts are judged whole,
    however long; an empty table stays empty.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"),
        F.coalesce(docs[text_column], F.lit("")).alias("__text"),
        F.coalesce(docs[language_column].cast("string"), F.lit("")).alias("__language"),
    )
    common = stored(common_words(rows.select(F.col("__language").alias("language"), F.col("__text").alias("text"))))
    rows = rows.join(common.withColumnRenamed("language", "__language"), "__language", "left")
    text = F.col("__text")
    marked = F.regexp_replace(text, F.lit(PLAIN), F.lit(""))
    facts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.expr(REPEATED_WORDS).alias("repeated"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
        marked.alias("marked"),
    )

    def measures(f: Column) -> Column:
        n_words = F.size(f["words"]).cast("long")
        short = n_words < least_words
        return F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join(f["words"], "")).cast("long").alias("word_chars"),
            _matched(f["marked"], SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(f["lines"]) - F.size(F.array_distinct(f["lines"]))).cast("long").alias("n_dup_lines"),
            f["repeated"].alias("n_repeat_words"),
            (short | (f["repeated"] > most_repeated * n_words)).alias("base_failed"),
            F.when(~short, character_shares(text, f["marked"])).alias("characters"),
            F.when(~short & F.col("common").isNotNull(), common_word_shares(f["words"], F.col("common"))).alias("words"),
        )

    # read twice: for the references, then for the verdicts
    measured = stored(rows.select("row", "__language", F.xxhash64(text).alias("__tie"), let(facts, measures).alias("m")))
    references = stored(_references(measured.where(~F.col("m.base_failed"))))
    near = F.struct(*[F.coalesce(jensen_shannon(F.col(f"m.{name}"), F.col(f"r.{name}")), F.lit(0.0)).alias(name) for name in SIZES])
    plain = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    quality = let(near, lambda d: F.struct(
        *[F.col(f"m.{name}").alias(name) for name in plain],
        d["characters"].alias("character_distance"),
        d["words"].alias("word_distance"),
        (~F.col("m.base_failed") & (d["characters"] + d["words"] <= most_distant)).alias("kept"),
    ))
    return measured.join(references, "__language", "left").select("row", quality.alias("quality"))


#: Numbers in each kind of shares.
SIZES = {"characters": len(CHARACTER_CLASSES) + 2, "words": COMMON + 1}


def _references(measured: DataFrame) -> DataFrame:
    """(__language, r): mean shares over the different texts of each language."""
    texts = measured.groupBy("__language", "__tie").agg(*[F.first(f"m.{name}").alias(name) for name in SIZES])
    means = {name: F.array(*[F.avg(F.col(name)[i]) for i in range(size)]) for name, size in SIZES.items()}
    return texts.groupBy("__language").agg(F.struct(*[mean.alias(name) for name, mean in means.items()]).alias("r"))
