"""The statistics jobs as they leave their results in storage: headerless
tab-separated datasets in one folder per job run.

* Tweet statistics: one 'n TAB item' dataset per dimension (hashtags, langs,
  reply_to_user, sources, words, users, users_mentions, media,
  tweets_by_day), the latest profiles as users_details, and on request the
  cleaned tweet texts as tweets.
* Feed statistics of one day: language, source, category and pubDate
  datasets, the parsed news, and the quarantined lines as rejects.
* Keyword search: news, words, days and sources under a folder named by the
  keyword exactly as given.

The statistics are materialised once in the run folder and each dataset is
written from that copy, so the input is scanned once however many datasets
are written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzscope.operators import feeds as feed_ops
from buzzscope.operators import search
from buzzscope.operators import tweets as tweet_ops
from buzzscope.operators.counts import count_order
from buzzscope.schemas import FEED_DIMENSIONS, KEYWORD_DIMENSIONS, PROFILE_COLUMNS, TWEET_DIMENSIONS
from buzzscope.sources import results


def write_count_datasets(stats: DataFrame, target: str, dimensions, single_file: bool = False) -> None:
    """Write each dimension of long-form statistics as its own headerless
    'n TAB item' dataset under ``target``, ordered by count when one file is
    asked for."""
    staged = os.path.join(target, "_stats")
    stats.write.mode("overwrite").parquet(staged)
    saved = stats.sparkSession.read.parquet(staged)
    for dimension in dimensions:
        part = saved.where(F.col("dimension") == dimension)
        results.write_tsv(part, os.path.join(target, dimension), ["n", "item"], count_order(), single_file)


def export_tweet_stats(
    tweets: DataFrame, target: str, min_occurs: int = 2, include_texts: bool = False, single_file: bool = False
) -> None:
    """Write the nine tweet frequency datasets, users_details and (with
    ``include_texts``) the tweets dataset under ``target``."""
    write_count_datasets(tweet_ops.tweet_stats(tweets, min_occurs=min_occurs), target, TWEET_DIMENSIONS, single_file)
    profiles = tweet_ops.latest_profiles(tweets)
    results.write_tsv(profiles, os.path.join(target, "users_details"), PROFILE_COLUMNS)
    if include_texts:
        texts = tweet_ops.tweet_texts(tweets)
        results.write_tsv(texts, os.path.join(target, "tweets"), ["text", "screen_name", "tweet_id"])


def export_feed_stats(lines: DataFrame, day: str, target: str, single_file: bool = False) -> None:
    """Write one day's feed frequency datasets, news and rejects under ``target``."""
    day_lines = feed_ops.day_lines(lines, day)
    parsed = feed_ops.parsed_lines(day_lines, keys=("line",))
    staged = os.path.join(target, "_parsed")
    parsed.write.mode("overwrite").parquet(staged)
    saved = lines.sparkSession.read.parquet(staged)
    items = saved.where(F.col("item.valid")).select("line", "item.*")
    news = feed_ops.news(items, fallback=F.lit(day).cast("date"))
    write_count_datasets(feed_ops.feed_stats(news), target, FEED_DIMENSIONS, single_file)
    columns = ["language", "source", "category", "pub_date", "title", "link", "description"]
    results.write_tsv(news, os.path.join(target, "news"), columns)
    results.write_tsv(saved.where(~F.col("item.valid")), os.path.join(target, "rejects"), ["line"])


def export_keyword_stats(tweets: DataFrame, lines: DataFrame, word: str, target: str, single_file: bool = False) -> None:
    """Write the keyword search's news, words, days and sources datasets
    under ``target``/<word as given>."""
    folder = os.path.join(target, word)
    items = search.keyword_items(tweets, lines, word)
    staged = os.path.join(folder, "_items")
    items.write.mode("overwrite").parquet(staged)
    saved = tweets.sparkSession.read.parquet(staged)
    results.write_tsv(saved, os.path.join(folder, "news"), ["day", "source", "link", "text"])
    write_count_datasets(search.keyword_stats(saved), folder, KEYWORD_DIMENSIONS, single_file)
