"""Corpus jobs over a folder of tables, each with its production parameters.

Every function takes ``(spark, tables_dir)`` and covers the whole table. The
tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskbook.llm import (alignment, decontamination, html_text, jaccard_join, language, licenses, line_dedup, odd_sketches,
                          packing, quality, sharding, warc, whitening)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed for."""
    return _tokenizer("word_bpe_49k.json")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the labels held out."""
    return language.held_out_languages(_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    return decontamination.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences."""
    return packing.packed(_table(spark, tables_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the web archives written from all pages."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document."""
    return sharding.sharded(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.page_texts(_table(spark, tables_dir, "pages"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard_join.similarity_report(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.alignment_report(_table(spark, tables_dir, "documents"),
                                      _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which of them stays."""
    return odd_sketches.duplicate_report(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on the four strongest components of their covariance, scaled to unit variance."""
    return whitening.whitening_report(_table(spark, tables_dir, "embeddings"))
