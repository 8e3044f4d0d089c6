"""Named jobs over a tables folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import (
    byte_bpe, exact_copies, html_text, katz, language_id, nearest, packing, quality, simhash, toxicity, url_filter,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A stable fold number of each document, for held-out measurements."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents, one row per piece."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), with_ids=False)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded."""
    docs = _table(spark, tables_dir, "documents")
    return byte_bpe.round_trip_digests(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, repetition and symbol measures of every document, and whether to keep it."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxicity.score_documents(docs, labels, _fold(4) == 2)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return nearest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    return language_id.identify_languages(_table(spark, tables_dir, "documents"), _fold(4) == 2)


# Verdicts for hosts and the paths on them.
URL_RULES = [
    (url_filter.ALLOW, "com/"),
    (url_filter.BLOCK, "example.com/en/"),
    (url_filter.ALLOW, "www.example.com/en/"),
    (url_filter.BLOCK, "net/es/"),
    (url_filter.BLOCK, "net/fr/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word model of nine tenths of them."""
    return katz.katz_scores(_table(spark, tables_dir, "documents"), _fold(10) == 0)


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each stays."""
    return exact_copies.exact_copies(_table(spark, tables_dir, "documents"))
