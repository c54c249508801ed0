"""Prepares a document corpus for training: judge, deduplicate, sanitise, mix, pack.

``STAGES`` run in order, each on all documents the one before it kept; every stage but
the last returns documents with the columns they came with.

Documents need ``doc_id``, ``text``, ``lang`` and ``source``; further columns travel along.  A
null text has no words and goes with the first stage, as do short texts.  Documents without
a source form one source of their own, those without a language one language.  Rows that
repeat are near duplicates, of which one stays.  Texts of any length are worked on whole.
An empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheltercast.llm.bpe import tokenizer_path
from sheltercast.llm.common import stored
from sheltercast.llm.mixing import mixed_documents
from sheltercast.llm.packing import pack_documents
from sheltercast.llm.privacy import sanitise
from sheltercast.llm.quality import judge_quality
from sheltercast.llm.simhash import one_of_each_group


def _recounted(docs: DataFrame) -> DataFrame:
    """Documents whose texts changed, with their lengths in ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like their language."""
    return judge_quality(docs).where("quality.kept").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return one_of_each_group(docs, shingle=4, most_bits=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by labels."""
    return _recounted(sanitise(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources takes them."""
    return _recounted(mixed_documents(docs, weights=(3, 1, 2), share=1.5, most_repeats=2.0))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path(), capacity=1024)


STAGES = [
    ("quality rules", good_text),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
