"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides blocks by
where they stand (menus, footers, adverts, forms, comments), by the share of their text
inside links and by length and stop-word density.  Class names for layout are only a hint:
long running text stays whatever they say, and a part that is mostly running text is
judged as if it had none.  Blocks too short to tell then take the
label of the nearest decided neighbour in the same part of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Frequent words of some languages; running text is full of them.
STOP_WORDS = frozenset(
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were "
    "de la le et les des en un une du est que qui dans pour pas au sur par plus ce il ne se "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch es an werden aus er hat dass "
    "el los del las por con una su para al lo como más o pero sus y "
    "di che il per non sono della i gli è het een van dat niet op te zijn e do da em os no uma com não".split()
)
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|math|iframe|object|title|textarea|select|option|button|audio|video|canvas"
#: Elements that hold what surrounds an article, and words in class, id or role that hint at it.
AROUND = frozenset("nav footer aside form dialog menu".split())
AROUND_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|adsense|banner|promo\w*|sponsor\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|sidebar|side|footer|copyright|legal|share|sharing|social|related|"
    r"recommended|widget|pagination|pager|login|signup|search|toolbar|complementary|contentinfo)(?![a-z])",
    re.I,
)
#: Names of what is never the article, however much running text it has: alone or with a word for a part of a page.
NEVER_NAMES = re.compile(
    r"(?<!\S)(?:(?:user|reader|post|page|site|wp)[-_])?(?:comments?|commentlist|replies|respond|disqus|cookies?|consent|gdpr)"
    r"(?:[-_]?(?:list|section|area|threads?|body|text|content|items?|form|wrap|wrapper|container|box|block|bar|banner|notice|overlay|popup|modal|message|dialog))*(?!\S)",
    re.I,
)
#: A note of ownership, and marks that end sentences.
OWNED = re.compile(r"(?:copyright\s*)?(?:©|\(c\) )|copyright\s+[0-9]{4}", re.I)
SENTENCE_END = re.compile(r"[.!?…](?:\W|\Z)|[。！？।؟။។]")
#: Characters of scripts that write words without spaces, about two to a word, and letters outside the stop words' alphabet.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
OTHER_LETTERS = re.compile("[\u0370-\u1cff\u2c00-\ud7ff]")
#: Elements that start a new block; of these, the ones that can hold others.
HOLDERS = frozenset("html body div section article main header nav footer aside form dialog menu ul ol dl table tbody thead tfoot tr figure fieldset details blockquote".split())
BLOCKS = HOLDERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre hr address figcaption caption summary legend center".split())
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Stands around the article, and so does any article inside: comments are articles on some sites.
NEVER = 2
MOST_LINKED, LEAST_WORDS, LEAST_STOP_WORDS = 0.35, 8, 0.15
#: Words of running text in a block, and in a part of the page, that outweigh a hint.
LONG_BLOCK, LONG_PART = 30, 50
#: Where a part of the page with a hint begins, and the next such part around it.
Hint = tuple | None


def blocks(page: str) -> Iterator[tuple[str, float, bool, bool, Hint]]:
    """(text, share in links, around the article, inside an article, innermost part with a hint) of every block with text."""
    parts: list[str] = []
    linked = in_link = 0
    open_: list[tuple[str, bool, bool, Hint]] = [("", False, False, None)]

    def flush() -> tuple[str, float, bool, bool, Hint] | None:
        nonlocal linked
        raw = "".join(parts)
        text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
        share, linked = linked / max(len(raw), 1), 0
        parts.clear()
        return (text, share, *open_[-1][1:]) if text else None

    at = 0
    for tag in TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * bool(in_link)
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            block = flush()
            if block:
                yield block
            in_link = False
            if name not in HOLDERS:
                continue
            if tag[2]:
                for depth in range(len(open_) - 1, 0, -1):
                    if open_[depth][0] == name:
                        del open_[depth:]
                        break
                continue
            _, around, article, hint = open_[-1]
            if name in ("article", "main") and around != NEVER:
                around, article, hint = False, True, None
            names = " ".join(n.strip("\"'") for n in NAMES.findall(tag[4])) if tag[4] else ""
            around = around or name in AROUND or (name == "header" and not article)
            if name not in ("html", "body", "main") and NEVER_NAMES.search(names):
                around = NEVER
            if name not in ("html", "body", "article", "main") and AROUND_NAMES.search(names):
                hint = (tag.start(), hint)
            open_.append((name, around, article, hint))
    parts.append(page[at:])
    block = flush()
    if block:
        yield block


def word_number(text: str) -> int:
    """Words of ``text``; scripts without spaces count about two characters as one."""
    words = text.count(" ") + 1
    return words if text.isascii() else max(words, len(UNSPACED.findall(text)) // 2)


def judge(text: str, linked: float, around: bool) -> bool | None:
    """Whether a block is main text, or None if it is too short to tell.

    Stop words tell running text where they are known.  Without them, whole sentences do
    in other alphabets, and in long blocks.
    """
    size = word_number(text)
    if around or linked > MOST_LINKED or (size < LONG_BLOCK and OWNED.match(text)):
        return False
    if size < LEAST_WORDS:
        return None
    words = text.lower().split()
    known = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
    if known >= LEAST_STOP_WORDS * len(words):
        return True
    foreign = not text.isascii() and 2 * len(OTHER_LETTERS.findall(text)) > len(text) - text.count(" ")
    return True if (foreign or size >= LONG_BLOCK) and SENTENCE_END.search(text) else None


def _asides(found: list[tuple[str, float, bool, bool, Hint]], labels: list[bool | None], sizes: list[int]) -> list[bool]:
    """Whether each block stands around the article: by its elements, or by a hint that running text does not outweigh."""
    around: dict[int, int | None] = {}
    words: dict[int, list[int]] = {}  # all and running ones of each part
    for (*_, hint), label, size in zip(found, labels, sizes):
        if hint:
            part = hint
            while part and part[0] not in words:
                words[part[0]], around[part[0]] = [0, 0], part[1] and part[1][0]
                part = part[1]
            words[hint[0]][0] += size
            words[hint[0]][1] += size * (label is True)
    for part in sorted(words, reverse=True):  # inner parts begin later
        outer = around[part]
        if outer is not None:
            words[outer] = [a + b for a, b in zip(words[outer], words[part])]
    aside: dict[int | None, bool] = {None: False}
    for part in sorted(words):
        whole, running = words[part]
        aside[part] = aside[around[part]] or running < LONG_PART or 2 * running < whole
    return [block[2] or aside[block[4] and block[4][0]] for block in found]


def main_text(page: str | None) -> str:
    """The page's main text, one line per block."""
    found = list(blocks(page or ""))
    labels = [judge(text, linked, around) for text, linked, around, _, _ in found]
    sizes = [word_number(text) for text, *_ in found]
    aside = _asides(found, labels, sizes)
    for i, size in enumerate(sizes):
        if aside[i] and not (labels[i] and size >= LONG_BLOCK):
            labels[i] = False
    kept = []
    # the nearest decided block before and after in the same part of the page; menus, footers
    # and what is only inserted into an article say nothing about the text beside them
    before: list[tuple[int, bool] | None] = []
    after: list[tuple[int, bool] | None] = []
    for out, order in ((before, range(len(found))), (after, range(len(found) - 1, -1, -1))):
        last: dict[bool, tuple[int, bool]] = {}
        for i in order:
            article = found[i][3]
            out.append(last.get(article))
            if labels[i] is not None and not aside[i]:
                last[article] = (i, labels[i])
    after.reverse()
    for i, (text, _, _, article, _) in enumerate(found):
        label = labels[i]
        if label is None:
            near = [(abs(i - n[0]), not n[1]) for n in (before[i], after[i]) if n]
            label = not min(near)[1] if near else article or not any(f[3] for f in found)
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_column`` in the column ``into``, which replaces one of that name.

    Character references are decoded and white space in a block becomes single spaces;
    blocks are joined by line feeds and nothing else is dropped.  A null or empty page, or
    one without main text, gives an empty text.  Rows are handled one by one, so repeated
    rows and null ids do not matter; an empty table stays empty.
    """
    others = [field for field in pages.schema.fields if field.name.lower() != into.lower()]
    schema = T.StructType([*others, T.StructField(into, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(html_column)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), texts], names=schema.names)

    return pages.mapInArrow(extract, schema)
