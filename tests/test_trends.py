"""Retweeted messages, trends and audiences on small worked cases, and the
matching of news with tweets against a plain comparison of all pairs.

All tweets and news items here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from html import escape

from pyspark.sql import functions as F

from buzzscope.functions.text import word_tokens
from buzzscope.operators import trends
from buzzscope.schemas import TWEET

DAY = 86_400_000
START = dt.date(2026, 3, 1)
TWEETS = TWEET.simpleString()[7:-1].replace(":", " ", 1)


def made_tweets(spark, rows):
    """Tweets from (id, day number, screen name, text, hashtags, followers)."""
    start = (START - dt.date(1970, 1, 1)).days
    values = [
        (i, None if day is None else (start + day) * DAY + i, text, None, None, None)
        + ((sum(map(ord, name)), name, name, None, None, followers, None, None, None, None, None) if name else None,)
        + ([(tag,) for tag in tags], None, None)
        for i, day, name, text, tags, followers in rows
    ]
    return spark.createDataFrame(values, TWEET).withColumn("collection", F.lit("x")).withColumn("file_date", F.lit(START))


def test_cut_and_nested_retweets(spark):
    long = "The tram is late again and nobody says why, so we walk"
    rows = [
        (1, "ann", long), (2, "ann", long), (3, "bob", f"RT @ann: {long[:20]}…"), (4, "cat", f"RT @ann: {long[:20]}…"),
        (5, "cat", f"RT @bob: RT @ann: {long[:20]}…"), (6, "dan", f"RT @ann: {long}"), (7, "dan", "RT @ann: "),
        (8, "dan", "RT @ann: …"), (9, "dan", "RT @nobody: hello"), (10, "dan", "rt @ann: no"), (11, "dan", "RT @ann:no"),
        (12, "ann", "line\nbreak"), (13, "dan", "RT @ann: line\nbreak"), (14, "dan", "RT @ann: line\nbreak\n"), (15, None, "RT @ann: x…"),
    ]
    tweets = made_tweets(spark, [(i, 0, name, text, [], 1) for i, name, text in rows])
    found = {(r.author, r.message): (r.original_id, r.retweets, r.accounts) for r in trends.retweeted_messages(tweets.union(tweets)).collect()}
    assert found == {
        ("ann", f"{long[:20]}…"): (1, 2, 2),
        ("bob", f"RT @ann: {long[:20]}…"): (3, 1, 1),
        ("ann", long): (1, 1, 1),
        ("ann", ""): (None, 1, 1),
        ("ann", "…"): (1, 1, 1),
        ("nobody", "hello"): (None, 1, 1),
        ("ann", "line\nbreak"): (12, 1, 1),
        ("ann", "line\nbreak\n"): (None, 1, 1),
        ("ann", "x…"): (None, 1, 0),
    }


def test_shortened_texts_are_not_gathered_before_they_match(spark):
    plan = trends.retweeted_messages(made_tweets(spark, [(1, 0, "ann", "a", [], 1)]))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not [line for line in grouped if "part#" in line.split("], [")[0]]



def test_week_before_is_a_range_of_days(spark):
    used = {0: 2, 1: 3, 8: 3, 9: 2, 30: 2}
    rows, i = [], 0
    for day, n in used.items():
        for _ in range(n):
            i += 1
            rows.append((i, day, "ann", f"t{i}", ["Trams" if i % 2 else "TRAMS", "ab"], 1))
    found = [tuple(r) for r in trends.rising_hashtags(made_tweets(spark, rows)).orderBy("day").collect()]
    days = {str(START + dt.timedelta(days=day)): day for day in used}
    assert [(days[day], rank, tag, n, before) for day, rank, tag, n, before in found] == [
        (0, 1, "trams", 2, 0),
        (1, 1, "trams", 3, 2),
        (8, 1, "trams", 3, 3),
        (9, 1, "trams", 2, 3),
        (30, 1, "trams", 2, 0),
    ]


def test_one_collection_has_no_keywords(spark):
    tweets = made_tweets(spark, [(i, 0, "ann", "tram tram bus", [], 1) for i in range(30)])
    assert trends.collection_keywords(tweets).count() == 0
    both = tweets.union(made_tweets(spark, [(i, 0, "ann", "bus boat", [], 1) for i in range(30)]).withColumn("collection", F.lit("y")))
    assert {(r.collection, r.word) for r in trends.collection_keywords(both).collect()} == {("x", "tram"), ("y", "boat")}


def item(title: str, description: str = "", day: int = 5) -> str:
    date = (START + dt.timedelta(days=day)).strftime("%d %b %Y")
    return (
        f"<item><title>{escape(title)}</title><description>{escape(description)}</description><pubDate>{date}</pubDate>"
        f"<link>https://news.example/{len(title)}</link><rss_source>Wire</rss_source></item>"
    )
