"""Report pages made from the collected gzip files.

One run reads the files, stores the datasets of every page as tab-separated lines
and sets lines aside that are malformed.  Pages are then built from the stored
datasets alone, so they can be made again, with other limits, without the files.  A
rerun replaces exactly the folders and periods whose files it reads.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.operators import feeds as feed_ops
from buzzscope.operators import tweets as tweet_ops
from buzzscope.plans import feed_jobs
from buzzscope.schemas import FEED_NEWS, PROFILE, PROFILE_COLUMNS
from buzzscope.session import stored
from buzzscope.sources import results
from buzzscope.sources.archive import collected_lines
from buzzscope.sources.tweets import is_blank, parsed_tweet

# A folder of collected tweets and the year and month of a file in it.
MONTH_FILE = r"^((?:searches|timelines)/[^/]+)/(\d{4})/(\d{2})/[^/]+\.gz$"
DAY_FILE = r"^(\d{4})/(\d{2})/(\d{2})\.gz$"
COUNTS = "n bigint, item string"
TEXTS = "text string, screen_name string, tweet_id bigint"
PAGE = ("month", "folder")


def _store(rows: DataFrame, store: str, name: str, columns: Sequence[str], keys: Sequence[str], pages: DataFrame) -> None:
    """One dataset of all ``pages`` as tab-separated lines, in place of their old one."""
    lines = results.tsv_lines(rows, columns, keep=keys)
    with stored(lines, name) as kept:
        results.replace_partitions(kept, os.path.join(store, name), keys, pages, kind="text")


def store_tweet_reports(spark: SparkSession, files: str, store: str, texts: bool = True) -> None:
    """Store what the monthly tweet pages need, for each folder and month that has
    gzip files below ``files``: nine frequency datasets, users_details, the tweet
    texts if wanted, and the rejected lines."""
    lines = collected_lines(spark, files)
    folder, year, month = (F.regexp_extract("path", MONTH_FILE, i) for i in (1, 2, 3))
    lines = lines.select(folder.alias("folder"), F.concat_ws("-", year, month).alias("month"), "line")
    lines = lines.where((F.col("folder") != "") & ~is_blank(F.col("line")))
    with stored(lines.withColumn("tweet", parsed_tweet(F.col("line"))), "report-tweets") as parsed:
        pages = parsed.select(*PAGE).distinct()
        tweets = parsed.where("tweet is not null").select(*PAGE, "tweet.*")
        stats = tweet_ops.tweet_stats(tweets, by=PAGE)
        _store(stats, store, "counts", ["n", "item"], [*PAGE, "dimension"], pages)
        _store(tweet_ops.latest_profiles(tweets, PAGE), store, "users_details", PROFILE_COLUMNS, PAGE, pages)
        if texts:
            _store(tweet_ops.tweet_texts(tweets, PAGE), store, "tweets", ["text", "screen_name", "tweet_id"], PAGE, pages)
        _store(parsed.where("tweet is null"), store, "rejects", ["line"], PAGE, pages)


def tweet_pages(spark: SparkSession, store: str, top: int = 20, texts: bool = True) -> DataFrame:
    """The entries of every stored monthly page: folder, month, section, rank, item
    and n.  Section 'tweets' has the linked texts, without rank and n."""
    keys = "month string, folder string"
    counts = results.read_tsv(spark, os.path.join(store, "counts"), COUNTS, f"{keys}, dimension string")
    pages = tweet_ops.report_tables(counts, top, by=PAGE).withColumnRenamed("dimension", "section")
    columns = ["folder", "month", "section", "rank", "item", "n"]
    if not texts:
        return pages.select(columns)
    said = results.read_tsv(spark, os.path.join(store, "tweets"), TEXTS, keys)
    nothing = F.lit(None).cast("bigint")
    said = said.select(
        "folder", "month", F.lit("tweets").alias("section"), nothing.alias("rank"),
        tweet_ops.tweet_link_line().alias("item"), nothing.alias("n"),
    )
    return pages.select(columns).union(said)


def stored_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The latest profiles of every stored page."""
    return results.read_tsv(spark, os.path.join(store, "users_details"), PROFILE, "month string, folder string")


def store_news_reports(spark: SparkSession, files: str, store: str) -> None:
    """Store what the daily news pages need, for each day that has a gzip file below
    ``files``: four frequency datasets, the news and the rejected lines."""
    lines = collected_lines(spark, files)
    day = F.concat_ws("-", *[F.regexp_extract("path", DAY_FILE, i) for i in (1, 2, 3)])
    lines = lines.select(F.try_to_date(day, "yyyy-MM-dd").alias("file_date"), "line").where("file_date is not null")
    with stored(feed_ops.parsed_lines(lines), "report-news") as parsed:
        days = parsed.select(F.col("file_date").alias("day")).distinct()
        items = parsed.where("item.valid").select("file_date", "item.*")
        news = feed_ops.news(items, keep=(F.col("file_date").alias("day"),))
        _store(feed_ops.feed_stats(news, by=("day",)), store, "counts", ["n", "item"], ["day", "dimension"], days)
        _store(news, store, "news", [column.split()[0] for column in FEED_NEWS.split(", ")], ["day"], days)
        rejects = parsed.where("not item.valid").select(F.col("file_date").alias("day"), "line")
        _store(rejects, store, "rejects", ["line"], ["day"], days)


def news_pages(spark: SparkSession, store: str, top: int = 10) -> DataFrame:
    """The entries of every stored daily page: day, section, rank, item and n.
    Section 'news' has the formatted items, without rank and n."""
    counts = results.read_tsv(spark, os.path.join(store, "counts"), COUNTS, "day date, dimension string")
    pages = feed_jobs.report_tables(counts, top, by=("day",)).withColumnRenamed("dimension", "section")
    news = results.read_tsv(spark, os.path.join(store, "news"), FEED_NEWS, "day date")
    nothing = F.lit(None).cast("bigint")
    items = feed_ops.news_digest(news, keep=("day",)).select(
        "day", F.lit("news").alias("section"), nothing.alias("rank"), F.col("html").alias("item"), nothing.alias("n")
    )
    return pages.select("day", "section", "rank", "item", "n").union(items)
