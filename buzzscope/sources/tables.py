"""Loading the stored input tables of a monitoring data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("tweets", "tweet_json", "feed_lines", "collections", "watch_words")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table (Parquet) from ``root``.  Filters and column
    selections on the result are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))


def tweets(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "tweets")


def tweet_json(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "tweet_json")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "feed_lines")


def collections(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "collections")


def watch_words(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "watch_words")
