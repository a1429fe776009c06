"""Hand-worked tweet, feed and keyword cases.  The rows are made up for the
test; the expected values were worked out by hand from the job rules."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from buzzscope.operators import feeds as feed_ops

# Line 2 refetches tweet 1 with another follower count; tweet 2 is posted at
# 23:30 UTC; tweet 5 has no entity lists at all.
TWEET_LINES = [
    '{"id":1,"createdAt":1417428000000,"text":"Spark rocks #Data http://t.example/a lost words","source":"<a href=\\"http://a.example\\">Web App</a>","lang":"en","user":{"id":1,"screenName":"Ada_L","followersCount":10},"hashtagEntities":[{"text":"Data"}],"userMentionEntities":[],"mediaEntities":[{"mediaURLHttps":"https://i.example/1.jpg"}]}',
    '{"id":1,"createdAt":1417428000000,"text":"Spark rocks #Data http://t.example/a lost words","source":"<a href=\\"http://a.example\\">Web App</a>","lang":"en","user":{"id":1,"screenName":"Ada_L","followersCount":11},"hashtagEntities":[{"text":"Data"}],"userMentionEntities":[],"mediaEntities":[{"mediaURLHttps":"https://i.example/1.jpg"}]}',
    '{"id":2,"createdAt":1417476600000,"text":"SPARK 2014: \\"rocks\\" https://t.example/b","source":"<a href=\\"http://a.example\\">Web App</a>","lang":"en","inReplyToScreenName":"Bob_M","user":{"id":1,"screenName":"Ada_L","followersCount":9},"hashtagEntities":[{"text":"DATA"},{"text":"ai"}],"userMentionEntities":[{"screenName":"Bob_M"}],"mediaEntities":[{"mediaURLHttps":"https://i.example/1.jpg"}]}',
    '{"id":3,"createdAt":1417514400000,"text":"@Ada_L sparkling\\tcafé","source":"web","lang":"fr","inReplyToScreenName":"Ada_L","user":{"id":2,"screenName":"Bob_M","followersCount":5},"hashtagEntities":[{"text":"ai"}],"userMentionEntities":[{"screenName":"Ada_L"}],"mediaEntities":[]}',
    '{"id":4,"createdAt":1417518000000,"text":"@Bob_M café ok ok","source":"web","lang":"und","inReplyToScreenName":"Bob_M","user":{"id":3,"screenName":"cy","followersCount":1},"hashtagEntities":[],"userMentionEntities":[{"screenName":"Bob_M"}],"mediaEntities":[{"mediaURLHttps":"https://i.example/2.jpg"}]}',
    '{"id":5,"createdAt":1417600800000,"text":"ok","source":"<a href=\\"http://b.example\\">Phone</a>","lang":"und","user":{"id":3,"screenName":"cy","followersCount":2}}',
]

# Line 2 repeats line 1; line 3 has no date or category; line 4 an empty
# title; line 5 is truncated.
FEED_LINES = [
    "<item><title>Spark's day</title><link>http://n.example/1</link><description>&lt;p&gt;Spark rocks&lt;/p&gt;</description><pubDate>Mon, 01 Dec 2014 23:30:00 -0800</pubDate><rss_source>wire</rss_source><rss_language>en</rss_language><rss_category>tech</rss_category></item>",
    "<item><title>Spark's day</title><link>http://n.example/1</link><description>&lt;p&gt;Spark rocks&lt;/p&gt;</description><pubDate>Mon, 01 Dec 2014 23:30:00 -0800</pubDate><rss_source>wire</rss_source><rss_language>en</rss_language><rss_category>tech</rss_category></item>",
    "<item><title>Undated</title><link>http://n.example/spark</link><description><![CDATA[<b>plain</b> text]]></description><rss_source>wire</rss_source><rss_language>it</rss_language></item>",
    "<item><title/><description>no title</description><pubDate>Tue, 2 Dec 2014 08:00:00 GMT</pubDate><rss_source>blog</rss_source><rss_language>en</rss_language><rss_category>tech</rss_category></item>",
    "<item><title>broken</item>",
]


@pytest.fixture(scope="module")
def small_feed(spark):
    return spark.createDataFrame([(dt.date(2014, 12, 5), line) for line in FEED_LINES], "file_date date, line string")


def stats_of(df, dimension):
    return sorted((r.item, r.n) for r in df.where(F.col("dimension") == dimension).collect())


def test_feed_day_statistics(small_feed):
    items = feed_ops.valid_items(small_feed, keys=("line",))
    assert items.count() == 3
    assert feed_ops.rejected_lines(small_feed).count() == 1
    news = feed_ops.news(items, fallback=F.lit("2014-12-05").cast("date"))
    first = news.where("link = 'http://n.example/1'").first()
    assert (first.title, first.description) == ("Spark s day", "Spark rocks")
    stats = feed_ops.feed_stats(news)
    assert stats_of(stats, "language") == [("en", 2), ("it", 1)]
    assert stats_of(stats, "source") == [("blog", 1), ("wire", 2)]
    assert stats_of(stats, "category") == [("", 1), ("tech", 2)]
    assert stats_of(stats, "pubDate") == [("2014-12-01", 1), ("2014-12-02", 1), ("2014-12-05", 1)]
    assert feed_ops.titled(news).count() == 2


def test_strict_feed_parse_fails_fast(small_feed):
    with pytest.raises(ValueError):
        feed_ops.valid_items(small_feed, strict=True)
    assert feed_ops.valid_items(small_feed.where("line NOT LIKE '%broken%'"), strict=True).count() == 3
