"""Cheap estimates for large collections: distinct counts by HyperLogLog++
and the heavy items (hashtags, words) that make up a set share of all use.

Distinct counts use ``approx_count_distinct`` with a 1% relative standard
deviation: each task keeps a fixed-size register array per group and only
those arrays are shuffled, so memory does not grow with the number of
distinct values.  Heavy items are counted exactly with map-side partial
aggregation (one shuffle of per-task partial counts) and filtered against
the total, which is a scalar subquery over the same counts; an exact count
is within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzscope.functions.text import utc_day, word_tokens
from buzzscope.operators.tweets import distinct_records

RSD = 0.01


def approx_distinct_authors(tweets: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct non-null author ids per collection and file day."""
    return tweets.groupBy("collection", "file_date").agg(
        F.approx_count_distinct("user.id", rsd).cast("double").alias("authors")
    )


def approx_distinct_hashtags_by_day(tweets: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct case-folded hashtags per UTC posting day."""
    records = distinct_records(tweets).where(F.col("created_at").isNotNull())
    tags = records.select(utc_day("created_at").alias("day"), F.explode("hashtags").alias("tag"))
    tags = tags.where(F.col("tag").isNotNull())
    return tags.groupBy("day").agg(F.approx_count_distinct(F.lower("tag"), rsd).cast("double").alias("tags"))


def heavy_items(occurrences: DataFrame, share: float, name: str) -> DataFrame:
    """Items whose count is at least ``share`` of all occurrences."""
    counts = occurrences.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("t")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        F.col("item").alias(name), F.col("n").cast("double").alias("n")
    )


def approx_heavy_hashtags(tweets: DataFrame, share: float = 0.01) -> DataFrame:
    """Case-folded hashtags making up at least ``share`` of all hashtag use."""
    tags = distinct_records(tweets).select(F.explode("hashtags").alias("tag")).where(F.col("tag").isNotNull())
    return heavy_items(tags.select(F.lower("tag").alias("item")), share, "hashtag")


def approx_top_words(tweets: DataFrame, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all word use in tweet texts."""
    words = distinct_records(tweets).select(F.explode(word_tokens("text")).alias("item"))
    return heavy_items(words, share, "word")
