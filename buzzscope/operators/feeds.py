"""Feed operators: deduplicated lines, parsed news items, statistics.

Lines are deduplicated on their raw text before parsing, so each distinct
line is parsed once; the one-day jobs filter on ``file_date`` first, which
the Parquet scan applies.  Statistics count items with no threshold, and
the empty string is an ordinary value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzscope.functions.text import clean_feed_text, clean_text, feed_date, html_escape, strip_tags, tsv_value
from buzzscope.sources.feeds import parse_items

NO_DATE = "no date"


def distinct_feed_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (file_date, line), compared exactly, with the
    number of input rows (copies) that carry it."""
    return lines.groupBy("file_date", "line").agg(F.count(F.lit(1)).alias("copies"))


def day_lines(lines: DataFrame, day: str) -> DataFrame:
    """The lines of one file day (a filter the Parquet scan applies)."""
    return lines.where(F.col("file_date") == F.lit(day).cast("date"))


def parsed_lines(lines: DataFrame, keys: Sequence[str] = ("file_date", "line")) -> DataFrame:
    """Distinct ``keys`` of the lines, each parsed once; adds ``item``."""
    return parse_items(lines.select(*keys).distinct())


def valid_items(lines: DataFrame, keys: Sequence[str] = ("file_date", "line"), strict: bool = False) -> DataFrame:
    """Distinct well-formed lines with their raw fields as columns.  With
    ``strict`` the job fails when any line is malformed instead of
    quarantining it (this checks the lines at once)."""
    parsed = parsed_lines(lines, keys)
    if strict:
        bad = parsed.where(~F.col("item.valid")).select("line").first()
        if bad is not None:
            raise ValueError(f"malformed feed line: {bad['line'][:200]!r}")
    return parsed.where(F.col("item.valid")).select(*keys, "item.*").drop("valid")


def rejected_lines(lines: DataFrame, keys: Sequence[str] = ("file_date", "line")) -> DataFrame:
    """Quarantine: distinct lines that are not exactly one well-formed XML
    element.  Each distinct line is either here or in ``valid_items``."""
    parsed = parsed_lines(lines, keys)
    return parsed.where(~F.col("item.valid")).select(*keys)


def news_columns(fallback: Column) -> list[Column]:
    """The news item of a parsed line; undated items take ``fallback``."""
    return [
        F.col("rss_language").alias("language"),
        F.col("rss_source").alias("source"),
        F.col("rss_category").alias("category"),
        F.coalesce(feed_date("pubDate"), fallback).alias("pub_date"),
        clean_feed_text("title").alias("title"),
        F.col("link"),
        clean_feed_text(strip_tags("description")).alias("description"),
    ]


def news(items: DataFrame, fallback: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """News items of valid parsed lines.  ``fallback`` defaults to the line's
    own file day."""
    fb = F.col("file_date") if fallback is None else fallback
    return items.select(*keep, *news_columns(fb))


def feed_stats(news_items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Items per language, source, category and publication day, in long form
    (by..., dimension, item, n).  One generator and one aggregation serve all
    four tables."""
    pairs = F.array(
        F.struct(F.lit("language").alias("dimension"), F.col("language").alias("item")),
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("item")),
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("item")),
        F.struct(F.lit("pubDate").alias("dimension"), F.col("pub_date").cast("string").alias("item")),
    )
    exploded = news_items.select(*by, F.inline(pairs))
    return exploded.groupBy(*by, "dimension", "item").agg(F.count(F.lit(1)).alias("n"))


def day_news(lines: DataFrame, day: str) -> DataFrame:
    """Parsed news items of file day ``day`` (dates fall back to it)."""
    items = valid_items(day_lines(lines, day), keys=("line",))
    return news(items, fallback=F.lit(day).cast("date"))


def titled(news_items: DataFrame) -> DataFrame:
    """News items whose title is not empty."""
    return news_items.where(F.col("title") != "")


def news_digest(news_items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One HTML fragment per titled item: heading with category, source and
    date, the description and, when there is a link, a 'details' anchor."""
    t = titled(news_items)
    body = F.concat(
        F.lit("<h2>"),
        html_escape("title"),
        F.lit(" ("),
        html_escape("category"),
        F.lit(")</h2><i>"),
        html_escape("source"),
        F.lit(", "),
        F.col("pub_date").cast("string"),
        F.lit("</i><br />"),
        html_escape("description"),
    )
    link = F.when(
        F.col("link") != "", F.concat(F.lit(' <a href="'), html_escape("link"), F.lit('">details</a>'))
    ).otherwise(F.lit(""))
    return t.select(*keep, F.concat(body, link).alias("html"))


def news_tsv_lines(news_items: DataFrame) -> DataFrame:
    """News items as tab-separated lines (language, source, category, date,
    title, link, description)."""
    cols = ["language", "source", "category", "pub_date", "title", "link", "description"]
    return news_items.select(F.concat_ws("\t", *[tsv_value(c) for c in cols]).alias("line"))


def unified_items(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed feed items in the unified item form shared with tweets: day (or
    'no date'), source, link and title + ': ' + description, both cleaned."""
    day = F.coalesce(feed_date("pubDate").cast("string"), F.lit(NO_DATE))
    text = F.concat(clean_text("title"), F.lit(": "), clean_text(strip_tags("description")))
    return items.select(*keep, day.alias("day"), F.col("rss_source").alias("source"), "link", text.alias("text"))


def feed_items(lines: DataFrame) -> DataFrame:
    """All distinct well-formed raw lines (over all days) as unified items."""
    return unified_items(valid_items(lines, keys=("line",)))


def news_link_repeats(lines: DataFrame) -> DataFrame:
    """Links carried by two or more items (distinct (file_date, line)), with
    their number of items, days and sources and first and last file day."""
    items = valid_items(lines).where(F.col("link") != "")
    grouped = items.groupBy("link").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("file_date").alias("days"),
        F.count_distinct("rss_source").alias("sources"),
        F.min("file_date").alias("first_day"),
        F.max("file_date").alias("last_day"),
    )
    return grouped.where(F.col("items") >= 2)


def feed_source_daily_counts(lines: DataFrame) -> DataFrame:
    """Items per source and publication date across all file days; undated
    items take their file day."""
    items = valid_items(lines)
    pub = F.coalesce(feed_date("pubDate"), F.col("file_date"))
    return items.groupBy(F.col("rss_source").alias("source"), pub.alias("pub_date")).agg(
        F.count(F.lit(1)).alias("n")
    )


def text_matches(items: DataFrame, word: str) -> DataFrame:
    """Parsed items whose title or tag-stripped description contains ``word``
    ignoring case (full Unicode upper-casing); markup and links are not searched."""
    w = F.upper(F.lit(word))
    hit = F.upper("title").contains(w) | F.upper(strip_tags("description")).contains(w)
    return items.where(F.coalesce(hit, F.lit(False)))
