r"""Personal data in texts, and the terms that give it away.

Addresses and numbers are found by patterns.  Beside them the corpus itself tells which
terms disclose a protected entity: over all documents, a term's pointwise mutual
information with the entity is set against the entity's own information content.  At 1
the term implies the entity; terms at or above the threshold are marked and generalised
wherever they occur, in every text.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheltercast.llm.common import NO_ID, stored

#: Kinds in the order in which spans with one start are listed, and their patterns.  Possessive
#: repeats and the look-behinds change no match; they keep long runs of characters cheap.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text without any match of the kind lacks.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
TERM = r"(?<![\p{L}\p{N}])\p{L}{4,}+(?![\p{L}\p{N}])"
#: Disclosing terms up to which they are sent to every task: a few MB.
MOST_SENT = 100_000
LABELS = {"email": "[email]", "ip": "[address]", "card": "[card]", "phone": "[phone]", "term": "[term]"}

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,found:string>"
#: Places of all matches, from the texts between them; long lists grow by blocks.
PLACES = """
aggregate(array(named_struct('gaps', {gaps}, 'matches', {matches})), {none}, (nothing, t) -> aggregate(
  sequence(0, size(t.matches) DIV 512),
  named_struct('at', 0L, 'out', {none}),
  (a, block) -> aggregate(
    zip_with(
      slice(t.gaps, block * 512 + 1, least(512, size(t.matches) - block * 512)), slice(t.matches, block * 512 + 1, 512),
      (g, m) -> named_struct('g', g, 'm', m)),
    named_struct('at', a.at, 'out', {none}),
    (b, x) -> named_struct(
      'at', b.at + length(x.g) + length(x.m),
      'out', concat(b.out, array(named_struct(
        'start', b.at + length(x.g), 'rank', {rank}, 'kind', '{kind}', 'end', b.at + length(x.g) + length(x.m), 'found', x.m)))),
    b -> named_struct('at', b.at, 'out', concat(a.out, b.out))),
  a -> a.out))
"""


def _places(text: str, pattern: str, kind: str, rank: int) -> str:
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return (
        PLACES.replace("{matches}", f"regexp_extract_all({text}, '{quoted}', 0)")
        .replace("{gaps}", f"split({text}, '{quoted}', -1)")
        .replace("{none}", f"CAST(array() AS array<{SPAN}>)").replace("{kind}", kind).replace("{rank}", str(rank))
    )


def _holding(spans: Column, kind: str) -> Column:
    """Spans whose match has the digits its kind asks for."""
    return F.filter(spans, lambda s: _holds(kind, s["found"]))


def _holds(kind: str, found: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(found, r"\."), lambda part: ~part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))
    digits = F.regexp_replace(found, F.lit("[^0-9]+"), F.lit(""))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def pattern_spans(text: str) -> Column:
    """Personal data in the column ``text``: structs sorted by start, then kind; code points, end exclusive."""
    kinds = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        possible = F.col(text).rlike("[0-9]") if NEEDS[kind] is None else F.contains(F.col(text), F.lit(NEEDS[kind]))
        found = _holding(F.expr(_places(text, pattern, kind, rank)), kind)
        kinds.append(F.when(possible, found).otherwise(F.expr(f"CAST(array() AS array<{SPAN}>)")))
    return F.array_sort(F.concat(*kinds))


def _terms(text: Column) -> Column:
    """The different terms of ``text`` in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _context(text: str, span: Column, width: int) -> Column:
    """Up to ``width`` characters on both sides of a span, without words that they would cut."""
    from_, to = F.greatest(span["start"] - width, F.lit(0)), span["end"] + width
    before = F.substring(text, from_ + 1, span["start"] - from_)
    after = F.substring(text, span["end"] + 1, F.lit(width))
    return F.concat_ws(
        " ",
        F.when(from_ > 0, F.regexp_replace(before, F.lit(r"^[\p{L}\p{N}]+"), F.lit(""))).otherwise(before),
        F.when(to < F.length(text), F.regexp_replace(after, F.lit(r"[\p{L}\p{N}]++$"), F.lit(""))).otherwise(after),
    )


def disclosing_terms(found: DataFrame, texts: DataFrame, threshold: float, least_texts: int) -> DataFrame:
    """Different terms that disclose some entity to ``threshold`` or more.

    ``found`` has for every text a hash ``tie``, its ``entities`` and the ``pairs`` of
    entity and term near it.  Every document counts, but a pair needs ``least_texts``
    different texts.  Terms are counted before they meet the pairs.
    """
    n_texts = float(max(found.count(), 2))
    together = found.select("tie", F.explode("pairs").alias("p")).groupBy("p.entity", "p.term").agg(F.count("*").alias("n_both"), F.countDistinct("tie").alias("n_different"))
    n_entity = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    n_term = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    information = F.log2(F.lit(n_texts) / F.col("n_entity"))
    mutual = F.log2(F.col("n_both") * F.lit(n_texts) / (F.col("n_term") * F.col("n_entity")))
    return (
        together.where(F.col("n_different") >= least_texts).join(n_entity, "entity").join(n_term, "term")
        .where((information > 0) & (mutual >= threshold * information))
        .select("term").distinct()
    )


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.9,
    least_texts: int = 3,
    context: int = 40,
) -> DataFrame:
    """Spans of personal data, and of terms that disclose it, in every text.

    Returns one row per document: the id column, ``tie`` (a hash of the text, which tells
    apart documents that share an id), ``base`` (spans found by pattern) and ``spans``
    (those and all disclosing terms outside them).  A span is a struct of start, rank,
    kind, end and found, in code points, end exclusive.

    A term discloses an entity if it stands within ``context`` characters of it in
    ``least_texts`` different texts or more, and their mutual information is at least
    ``threshold`` times the entity's information content.  It is then marked in every
    text, with the entity or without.

    A null text is empty and has no spans; null ids are ids like any other; rows equal in
    id and text are one document and give one row each; an empty table stays empty.  Texts
    of any length are searched whole.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    pairs = F.flatten(F.transform("base", lambda s: F.transform(
        _terms(_context("text", s, context)), lambda t: F.struct(F.lower(s["found"]).alias("entity"), t.alias("term"))
    )))
    found = stored(texts.select("id", "tie", "text", pattern_spans("text").alias("base")).select(
        "id", "tie", "base", F.array_distinct(F.transform("base", lambda s: F.lower(s["found"]))).alias("entities"), F.array_distinct(pairs).alias("pairs")
    ))
    disclosing = stored(disclosing_terms(found, texts, threshold, least_texts))
    if disclosing.count() <= MOST_SENT:
        disclosing = F.broadcast(disclosing)
    holding = texts.select("id", "tie", F.explode(_terms(F.col("text"))).alias("term")).join(disclosing, "term").groupBy("id", "tie").agg(F.collect_set("term").alias("terms"))
    places = F.expr(_places("text", TERM, "term", len(PATTERNS)))
    extra = texts.join(holding, ["id", "tie"]).select(
        "id", "tie", F.filter(places, lambda s: F.array_contains("terms", F.lower(s["found"]))).alias("extra")
    ).dropDuplicates(["id", "tie"])
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")
    clear = F.filter(F.coalesce("extra", none), lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return found.join(extra, ["id", "tie"], "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column), "tie", "base", F.array_sort(F.concat("base", clear)).alias("spans")
    )


def listed(spans: str) -> Column:
    """``kind:start:end`` of an array of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


#: A text with its spans replaced by labels; a span inside an earlier one adds nothing.
MASKED = """
aggregate(__spans, named_struct('at', 0L, 'out', CAST(array() AS array<string>)),
  (a, s) -> named_struct(
    'at', greatest(a.at, s.end),
    'out', CASE WHEN s.start >= a.at THEN concat(a.out, array(substring({text}, CAST(a.at AS int) + 1, CAST(s.start - a.at AS int)), {label}))
                ELSE a.out END),
  a -> concat(array_join(a.out, ''), substring({text}, CAST(a.at AS int) + 1)))
"""


def sanitise(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with the spans of ``find_personal_data`` generalised to labels such as ``[email]``."""
    spans = find_personal_data(docs, id_column, text_column, **options).where(F.size("spans") > 0)
    spans = spans.select(F.col(id_column).alias("__id"), F.col("tie").alias("__tie"), F.col("spans").alias("__spans")).dropDuplicates(["__id", "__tie"])
    match = docs[id_column].cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(docs[text_column], F.lit(""))) == F.col("__tie"))
    label = "element_at(map(" + ", ".join(f"'{k}', '{v}'" for k, v in LABELS.items()) + "), s.kind)"
    masked = F.expr(MASKED.replace("{text}", f"`{text_column}`").replace("{label}", label))
    text = F.when(F.col("__spans").isNotNull(), masked).otherwise(F.col(text_column))
    return docs.join(spans, match, "left").withColumn(text_column, text).select(*docs.columns)
