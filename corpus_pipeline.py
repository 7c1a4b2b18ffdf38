"""Prepare a corpus for training: from the documents table to tokens.

Every stage works on all documents that the stage before it kept.  Results
are written as Parquet and read again, so a stage that fails can be repeated
alone.  Run it with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontamination, exact_duplicates, near_duplicates, quality, token_codec
from marketlens.llm.staging import read_corpus, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like those labelled as poor."""
    return quality.drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that differ in white space only, keep the longest."""
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one document."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_texts_without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each document, with digests of the ids and of what they decode to."""
    return token_codec.token_documents(docs, token_codec.read_vocabulary())


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("benchmark", keep_texts_without_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
