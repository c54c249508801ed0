import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sheltercast.llm.bpe import tokenizer_path
from sheltercast.llm.packing import near_equal_windows, pack_documents
from sheltercast.llm.tokens import count_tokens

SCHEMA = "doc_id long, text string, n_tokens string, offset long"


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(tokenizer_path())


def odd_texts():
    r = random.Random(3)
    letters = list("stremldv019 \n\t'’²½Ⅳ漢字かなκλاب　 ​😀éßñ\x1c\x85.,!") + [" "] * 12
    texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 80))) for _ in range(600)]
    return [None, "", " ", "a  b ", "x<|endoftext|> y <|endoftext|><|endoftext|>", "a" * 5000, "word " * 3000, *texts]


def test_counts_equal_the_tokenizers_library(spark, reference):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_tokens, r.counted) for r in count_tokens(docs, "text", tokenizer_path(), "counted").collect()}
    want = {i: ("kept", len(reference.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert got == want


def test_long_patterned_words_keep_their_own_tokens(spark, reference):
    """Words of two bytes in an order that many running hashes confuse with the order's reverse."""
    words = [bin(i).count("1") % 2 for i in range(2048)]
    pair = ["".join("ab"[w ^ flip] for w in words) for flip in (0, 1)]
    docs = spark.createDataFrame([(i, f"x {w} y", "old", 1) for i, w in enumerate([*pair, " ".join(pair)])], SCHEMA).coalesce(1)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, "text", tokenizer_path()).collect()}
    assert got == {r.doc_id: len(reference.encode(r.text, add_special_tokens=False).ids) for r in docs.collect()}


def test_packing_round_trip(spark, reference):
    texts = odd_texts()
    docs = spark.createDataFrame([(None if i == 9 else i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    pieces = pack_documents(docs, tokenizer_path(), capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, t in enumerate(texts):
        ids = [x for _, part in sorted(by_doc[None if i == 9 else i]) for x in part]
        assert ids == [*reference.encode(t or "", add_special_tokens=False).ids, 0]
    used = 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
        used += end
    assert used > 0.95 * 256 * len(by_sequence)


def test_differencing_balances():
    sizes = np.random.default_rng(1).integers(1, 257, 800)
    window = near_equal_windows(sizes, 100)
    sums = np.bincount(window, sizes, minlength=100)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 12


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert count_tokens(empty, "text", tokenizer_path(), "n").collect() == []
    assert pack_documents(empty, tokenizer_path()).collect() == []
