"""The operators applied to a folder that holds one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import decontamination, language, packing, pii, quality, secret_scan, simhash, token_counts, vectors, warc, whitening
from basketry.sources.scratch import saved, shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder, which the environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_languages(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token count of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every embedding."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whitening.whitened_report(_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secrets_report(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from web archives, where its URL is looked up in their index."""
    with shared_folder(spark) as path:
        pages = _table(spark, folder, "pages")
        warc.write_archives(pages, f"{path}/archives")
        warc.write_index(spark, f"{path}/archives", f"{path}/index")
        return saved(warc.find_captures(pages, f"{path}/index"))
