"""Preparing a document corpus for training, stage by stage.

Each stage takes the documents that the one before it left, written as
Parquet in the session's shared folder, so that an interrupted stage starts
from stored rows.  All stages but the last return documents with the columns
they came with; the last returns packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from buzzscope.llm import decontamination, near_dedup, packing, pseudonyms, quality
from buzzscope.session import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out what the quality classifier rejects."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return quality.accepted_documents(docs, quality.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontamination.remove_passages(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.pseudonymize_documents(docs, pseudonyms.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return packing.pack(docs, packing.load_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
