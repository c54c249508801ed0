"""The whole pipeline over documents made up for the test."""

import random
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sheltercast.llm.bpe import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def folder_of(spark, scratch, rows):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_pipeline_keeps_one_clean_copy_of_every_good_document(spark, scratch):
    r = random.Random(9)
    words = "the of and to in that is with stone river walks slowly under green trees near old houses while nobody looks".split()
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    good = [prose(r.randint(80, 200)) for _ in range(40)]
    texts = [*good, *good[:5], None, "", "too short", "#$% " * 300, prose(90) + " mail me@ship.example " + prose(90)]
    rows = [(i, t, r.choice(["en", None]), None, None if t is None else len(t), "x") for i, t in enumerate(texts)]
    rows += [rows[3]] * 3 + [(None, prose(120), None, None, None, None)]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    packed = corpus_pipeline.run(spark, folder_of(spark, scratch, rows)).collect()
    pieces = {}
    for p in packed:
        pieces.setdefault((p.sequence_id, p.offset), p)
    assert len(pieces) == len(packed) and len({p.doc_id for p in packed}) == 42
    text = "".join(tokenizer.decode(np.frombuffer(p.ids, "<u4").tolist(), skip_special_tokens=False) for _, p in sorted(pieces.items()))
    assert "[email]" in text and "me@ship" not in text and "#$%" not in text and "too short" not in text


def test_empty_table(spark, scratch):
    assert corpus_pipeline.run(spark, folder_of(spark, scratch, [])).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns(spark, scratch, name, stage):
    docs = spark.createDataFrame([(1, "a b", "en", "web", 3, "x"), (None, None, None, None, None, None)], SCHEMA)
    assert stage(spark, docs, scratch).columns == docs.columns, name
