"""Scalar column functions on hand-worked inputs, in a UTC and a non-UTC
session zone (results must not depend on the session zone)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from buzzscope.functions import text as T

CASES = [
    (T.clean_text, "a     b", "a   b"),
    (T.clean_text, 'say "hi"\r\nnow', "say hi  now"),
    (T.clean_text, None, None),
    (T.clean_feed_text, "it's\ta  b\r", "it s a  b\r"),
    (T.word_tokens, "Go http://x.example/a gone\nnext line", ["go", "next", "line"]),
    (T.word_tokens, "see https://x.example/a now", ["see", "https", "x", "example", "a", "now"]),
    (T.word_tokens, "B2B e-mail a_b; R&D c\\d", ["b", "b", "e", "mail", "a_b;", "r&d", "c", "d"]),
    (T.word_tokens, "one two　three", ["one", "two", "three"]),
    (T.word_tokens, "ends with http://", ["ends", "with"]),
    (T.word_tokens, "htt://typo x", []),
    (T.client_name, '<a href="u" rel="nofollow">My App</a>', "My App"),
    (T.client_name, "web", "web"),
    (T.strip_tags, "<p>a</p><p>b &amp; c</p>", "ab &amp; c"),
    (T.strip_tags, "a<b\nc>d", "a<b\nc>d"),
    (T.html_escape, 'a & <b> "c"', "a &amp; &lt;b&gt; &quot;c&quot;"),
    (T.tsv_value, "a\tb\r\nc", "a b  c"),
    (T.tsv_value, None, ""),
]

DATES = [
    ("Mon, 01 Dec 2014 23:30:00 -0800", dt.date(2014, 12, 1)),
    ("2 Dec 2014 08:00 GMT", dt.date(2014, 12, 2)),
    ("Tue, 31 Feb 2015 08:00:00 GMT", None),
    ("Wed, 3 MAR 2026 10:00:00 +0100", dt.date(2026, 3, 3)),
    ("2026-03-05T10:00:00Z", None),
    ("", None),
]


@pytest.fixture(params=["UTC", "Pacific/Kiritimati"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_text_cases(zoned):
    rows = zoned.createDataFrame([(c[1],) for c in CASES], "v string")
    got = rows.select(*[fn(F.col("v")).alias(f"c{i}") for i, (fn, _, _) in enumerate(CASES)]).collect()
    by_case = {}
    for i, (fn, value, want) in enumerate(CASES):
        by_case[i] = [r[f"c{i}"] for r in got]
    for i, (fn, value, want) in enumerate(CASES):
        result = by_case[i][i]
        if want == [] and result is not None:
            assert result == [], (fn.__name__, value, result)
        else:
            assert result == want, (fn.__name__, value, result)


def test_feed_dates(zoned):
    rows = zoned.createDataFrame([(v,) for v, _ in DATES], "v string")
    got = [r[0] for r in rows.select(T.feed_date("v")).collect()]
    assert got == [want for _, want in DATES]


def test_days_ignore_session_zone(zoned):
    rows = zoned.createDataFrame([(1417476600000,), (1417392000000,), (-1,), (None,)], "ms long")
    got = rows.select(
        T.utc_day("ms").alias("utc"), T.zoned_day("ms", "Europe/Rome").alias("rome"), T.zoned_day("ms", "UTC").alias("u2")
    ).collect()
    assert [r.utc for r in got] == ["2014-12-01", "2014-12-01", "1969-12-31", None]
    assert [r.rome for r in got] == ["2014-12-02", "2014-12-01", "1970-01-01", None]
    assert [r.u2 for r in got] == [r.utc for r in got]


def test_tweet_url_and_keyword_match(spark):
    df = spark.createDataFrame([("Ada_L", 7, "Sparkling STRASSE"), ("x", 1, None)], "sn string, id long, t string")
    got = df.select(
        T.tweet_url("sn", "id").alias("u"),
        T.upper_contains("t", "spark").alias("a"),
        T.upper_contains("t", "straße").alias("b"),
    ).collect()
    assert got[0].u == "https://twitter.com/Ada_L/status/7"
    assert (got[0].a, got[0].b) == (True, True)
    assert (got[1].a, got[1].b) == (False, False)
