"""Words that differ by one letter, found by composing automata.

The vocabulary is an acceptor: an automaton that accepts its words and nothing else.
Composed with a transducer that makes exactly one edit, and with the acceptor again, it
accepts exactly the pairs of words one insertion, deletion or replacement apart.

The composed machine is enumerated in parts.  Up to the edit both words run through the
same states, and after it they end alike.  A part therefore starts in the state that a
common beginning leads to and stops at a common ending: it holds the words with that
beginning and ending, and the edit lies between the two.  A part with too many words is
halved: either the first half of what lies between is common too, or the second is.
Every pair belongs to exactly one part, the one that covers its first difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheltercast.llm.common import stored

#: Latin letters in UTF-8: a to z and U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Different words a task counts before it hands them on.
HELD = 200_000
#: Words of a part, and letters between its common beginning and ending, beyond which it is halved.
PART_WORDS, PART_LETTERS = 2_000, 48


def word_counts(texts: DataFrame, text_column: str, least_length: int) -> DataFrame:
    """(word, n) of all runs of Latin letters of ``least_length`` or more, A to Z in lower case."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode() for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                counts.update(m[0] for m in LETTERS.finditer((text.as_py() or b"").lower()))
                if len(counts) > HELD:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    found = texts.select(text_column).mapInArrow(count, "word string, n long").where(F.length("word") >= least_length)
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton for sorted words: states with one future are one state.

    A state is a number; ``edges`` lists its (letter, next state, words before those
    that take this edge), ``final`` whether a word ends there.
    """

    def __init__(self) -> None:
        self.edges: list[tuple[tuple[str, int, int], ...]] = []
        self.final: list[bool] = []
        self.words: list[int] = []
        self._known: dict[tuple, int] = {}

    def add(self, words: list[str], depth: int = 0) -> int:
        """The state from which what follows the first ``depth`` letters of ``words`` is accepted."""
        final = bool(words) and len(words[0]) == depth
        edges, before = [], int(final)
        for letter, group in groupby(words[final:], lambda w: w[depth]):
            ahead = self.add(list(group), depth + 1)
            edges.append((letter, ahead, before))
            before += self.words[ahead]
        key = (final, tuple(edges))
        if key not in self._known:
            self._known[key] = len(self.edges)
            self.edges.append(key[1])
            self.final.append(final)
            self.words.append(before)
        return self._known[key]


def one_edit_apart(words: list[str], longer: list[str], at_end: bool) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs one edit apart, by number: of ``words`` of one length, and of these with ``longer`` by one letter.

    Both lists are sorted.  An insertion counts where the words first differ; ``at_end``
    says whether one after the last letter does.
    """
    machine = Acceptor()
    first, second = machine.add(words), machine.add(longer)
    edges, final = machine.edges, machine.final

    @cache
    def alike(p: int, q: int) -> list[tuple[int, int]]:
        """No edit left: the words that both states accept."""
        out = [(0, 0)] if final[p] and final[q] else []
        other = {letter: (ahead, before) for letter, ahead, before in edges[q]}
        for letter, ahead, before in edges[p]:
            if letter in other:
                out += [(before + i, other[letter][1] + j) for i, j in alike(ahead, other[letter][0])]
        return out

    @cache
    def replaced(p: int) -> list[tuple[int, int]]:
        """One replacement to come; both words are in one state so far."""
        out = []
        for a, p_ahead, i0 in edges[p]:
            out += [(i0 + i, i0 + j) for i, j in replaced(p_ahead)]
            for b, q_ahead, j0 in edges[p]:
                if a < b:
                    out += [(i0 + i, j0 + j) for i, j in alike(p_ahead, q_ahead)]
        return out

    @cache
    def inserted(p: int, q: int) -> list[tuple[int, int]]:
        """One letter to come that only the second word has."""
        out = []
        own = {letter: (ahead, before) for letter, ahead, before in edges[p]}
        for b, q_ahead, j0 in edges[q]:
            if b in own:
                out += [(own[b][1] + i, j0 + j) for i, j in inserted(own[b][0], q_ahead)]
            if final[p] and final[q_ahead] and at_end:
                out.append((0, j0))
            after = {letter: (ahead, before) for letter, ahead, before in edges[q_ahead]}
            for a, (p_ahead, i0) in own.items():
                if a != b and a in after:
                    out += [(i0 + i, j0 + after[a][1] + j) for i, j in alike(p_ahead, after[a][0])]
        return out

    return replaced(first), inserted(first, second)


def _between() -> Column:
    """Letters between the common beginning and ending of the shorter words of a part."""
    return F.col("length") - F.col("left") - F.col("right")


def _halves(rows: DataFrame) -> DataFrame:
    """Each word in both halves of its part."""
    half = F.ceil(_between() / 2).cast("int")
    children = F.array(
        F.struct((F.col("left") + half).alias("left"), F.col("right").alias("right")),
        F.struct(F.col("left").alias("left"), (F.col("length") - F.col("left") - half).alias("right")),
    )
    return _with_ends(rows.select("word", "n", "length", "longer", F.explode(children).alias("c")).select("word", "n", "length", "longer", "c.*"))


def _with_ends(rows: DataFrame) -> DataFrame:
    return rows.select(
        "word", "n", "length", "longer", "left", "right",
        F.expr("substring(word, 1, left)").alias("beginning"),
        F.expr("substring(word, length(word) - right + 1, right)").alias("ending"),
    )


PART = ["length", "left", "right", "beginning", "ending"]


def _parts(words: DataFrame) -> DataFrame:
    """Every word (word, n) in all its parts.

    A part is for words of one length and those longer by one, so a word is in parts for
    its own length and for the one below.
    """
    sizes = F.array(F.struct(F.length("word").alias("length"), F.lit(False).alias("longer")), F.struct((F.length("word") - 1).alias("length"), F.lit(True).alias("longer")))
    rows = words.select("word", "n", F.explode(sizes).alias("s")).select("word", "n", "s.*", F.lit(0).alias("left"), F.lit(0).alias("right")).where("length > 0")
    rows, done = _halves(rows), None
    while True:
        rows = stored(rows)
        # parts without a word of the shorter length hold no pairs; halving ends at single letters
        sizes = rows.groupBy(*PART).agg(F.count("*").alias("size"), F.min("longer").alias("none")).where("size > 1 AND NOT none")
        large = (_between() > 1) & ((F.col("size") > PART_WORDS) | (_between() > PART_LETTERS))
        sized = stored(rows.join(sizes.select(*PART, large.alias("large")), PART))
        small = sized.where("NOT large").drop("large")
        done = small if done is None else done.unionByName(small)
        rest = sized.where("large")
        if rest.isEmpty():
            return done
        rows = _halves(rest)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near) of every word of ``words`` (word, n; different words) with others one edit away.

    ``near`` is the most frequent of these as a struct of ``less`` (its n, negative) and ``word``.
    """

    def pairs(part: pa.Table) -> pa.Table:
        rows = part.select(["word", "n", "longer"]).to_pylist()
        left, right = part["left"][0].as_py(), part["right"][0].as_py()
        counts = {r["word"]: r["n"] for r in rows}
        by_size = [sorted(r["word"] for r in rows if r["longer"] == longer) for longer in (False, True)]
        inner = [[w[left : len(w) - right] for w in words] for words in by_size]
        same, longer = one_edit_apart(*inner, at_end=right == 0)
        number: Counter = Counter()
        best: dict[str, tuple[int, str]] = {}
        for found, other in ((same, by_size[0]), (longer, by_size[1])):
            for i, j in found:
                a, b = by_size[0][i], other[j]
                for word, near in ((a, b), (b, a)):
                    number[word] += 1
                    best[word] = min(best.get(word, (0, "")), (-counts[near], near))
        return pa.table({
            "word": pa.array(number.keys(), pa.string()), "n_near": pa.array(number.values(), pa.int64()),
            "less": pa.array([best[w][0] for w in number], pa.int64()), "near": pa.array([best[w][1] for w in number], pa.string()),
        })

    found = _parts(words).groupBy(*PART).applyInArrow(pairs, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", F.col("near").alias("word"))).alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where the forms' own forms lead.  Each round doubles the steps taken."""
    ahead = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, text_column: str = "text", least_length: int = 7, least_count: int = 2, times: float = 10) -> DataFrame:
    """Words of the texts with the more usual spelling each is probably a variant of.

    Words are runs of Latin letters (A to Z in lower case) of ``least_length`` letters or
    more that occur ``least_count`` times or more.  Returns per word ``form``, the most
    frequent word one edit away (ties: first in code point order) if it is at least
    ``times`` as frequent, else null; ``root``, where following the forms ends, the word
    itself if it has none; ``n``, its occurrences; ``n_near``, the number of words one
    edit away; and ``form_n``, the form's occurrences.

    A null text has no words.  Repeated rows count as often as they occur, other columns
    play no part, an empty table gives an empty result, and words may be of any length.
    """
    words = stored(word_counts(docs, text_column, least_length).where(F.col("n") >= least_count))
    usual = F.col("near.less") * -1 >= F.col("n") * F.lit(times)
    rows = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.less")).alias("form_n"),
    ))
    roots = _roots(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
