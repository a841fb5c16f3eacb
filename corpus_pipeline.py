"""Crawled documents made ready for language-model training, stage by stage.

Each stage takes (spark, docs, folder), where `folder` holds the tables, and works on all documents that the one
before it kept. Its result is written as Parquet and read again, so a lost executor costs no more than
the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontamination, language, packing, pii, simhash
from basketry.sources.scratch import saved, shared_folder


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language can be told."""
    return language.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and their length brought up to date."""
    return pii.redact(docs, pii.fit(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`: their pieces with sequence and offset."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    with shared_folder(spark) as path:
        for name, stage in STAGES[:-1]:
            stage(spark, docs, folder).write.parquet(f"{path}/{name}")
            docs = spark.read.parquet(f"{path}/{name}")
        return saved(STAGES[-1][1](spark, docs, folder))
