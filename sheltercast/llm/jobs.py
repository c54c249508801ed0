"""Runnable corpus jobs: one function of (spark, folder) per published result.

The folder holds ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet``
(page_id, url, html) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier in the corpus."""
    from sheltercast.llm.repeats import remove_repeats

    return remove_repeats(documents(spark, folder), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    from sheltercast.llm.bpe import tokenizer_path
    from sheltercast.llm.tokens import count_tokens

    texts = documents(spark, folder).select("doc_id", "text")
    return count_tokens(texts, "text", tokenizer or tokenizer_path()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    from sheltercast.llm.bpe import tokenizer_path
    from sheltercast.llm.packing import pack_documents

    pieces = pack_documents(documents(spark, folder), tokenizer or tokenizer_path(), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text and whether it reads like its language."""
    from sheltercast.llm.quality import judge_quality

    return judge_quality(documents(spark, folder), keep=["doc_id"]).select("row.doc_id", "quality.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in a mix of all sources weighted 3, 1, 2 in turn, half as large again as the corpus."""
    from sheltercast.llm.mixing import mix_sources

    return mix_sources(documents(spark, folder), weights=(3, 1, 2), share=1.5, most_repeats=2.0).drop("tie")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document by kind and place, with the terms that disclose it."""
    from sheltercast.llm.privacy import PATTERNS, find_personal_data, listed

    found = find_personal_data(documents(spark, folder))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    from sheltercast.llm.simhash import near_duplicate_groups

    return near_duplicate_groups(documents(spark, folder), shingle=4, most_bits=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector."""
    from sheltercast.llm.nearest import top_products

    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    from sheltercast.llm.extraction import extract_text

    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document's text under a model of four fifths of the corpus."""
    from sheltercast.llm.language_model import score_texts

    return score_texts(documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal texts but for white space."""
    from sheltercast.llm.exact import exact_duplicates

    return exact_duplicates(documents(spark, folder))
