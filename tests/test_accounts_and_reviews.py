"""Accounts, collector health and press reviews on small cases and against plain
Python versions.  All tweets, names and news items here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from buzzscope.functions.text import image_source
from buzzscope.operators import accounts, trends
from buzzscope.operators.collector import collection_health
from buzzscope.plans.account_jobs import TweetStore
from buzzscope.session import new_run_dir
from tests.test_trends import made_tweets


def test_names_resolve_to_their_bearer_at_the_time(spark):
    rows = [(10, 1, "ann"), (20, 2, "ann"), (30, 1, "ann"), (30, 3, "ann"), (15, 4, "bob"), (40, None, "eve")]
    tweets = spark.createDataFrame(rows, "id bigint, user_id bigint, name string")
    tweets = tweets.select("id", F.struct(F.col("user_id").alias("id"), F.col("name").alias("screenName")).alias("user"))
    asked = [(5, "ann", 1), (10, "ann", 1), (19, "ann", 1), (20, "ann", 2), (29, "ann", 2), (30, "ann", 3), (99, "ann", 3), (1, "bob", 4)]
    uses = spark.createDataFrame([(i, name) for i, name, _ in asked] + [(50, "eve"), (50, "Ann")], "id bigint, name string")
    for blocks in (1, 2, 50):
        assert {(r.id, r.name, r.user_id) for r in accounts.name_holders(tweets, uses, blocks).collect()} == set(asked)


def test_links_end_before_punctuation(spark):
    texts = ["see HTTPS://t.example/A), and http://t.example/b?x=1!", "http://cut.example/x… http:// http://...", None]
    rows = [(i, 0, f"user{i % 3}", texts[i % 3], [], 1) for i in range(6)]
    found = {(r.link, r.tweets, r.accounts) for r in trends.shared_links(made_tweets(spark, rows)).collect()}
    assert found == {("HTTPS://t.example/A", 2, 1), ("http://t.example/b?x=1", 2, 1)}


def test_erased_accounts_leave_every_dataset(spark):
    texts = {
        1: ("ann", "my own words"), 2: ("bob", "hello @Ann, @annie and x@ANN_"), 3: ("bob", "so true RT @aNN: my own words"),
        4: ("bob", "RT @ann my own words"), 5: ("cat", None), 6: ("cat", "no names here"), 7: ("cat", "no names here"),
    }
    tweets = made_tweets(spark, [(i, 0, name, text, [], 1) for i, (name, text) in texts.items()])
    store = TweetStore(spark, new_run_dir(spark, "erasure"), tweets.schema)
    store.write(tweets)
    ann = tweets.where("id = 1").select("user.id").toDF("user_id")
    before = {r.item for r in spark.read.parquet(store.path("stats")).where("dimension = 'words'").collect()}
    assert "own" in before
    for _ in range(2):
        store.erase(ann, "first")
        assert {r.id: r.text for r in store.tweets().collect()} == {
            2: "hello @erased, @annie and x@ANN_", 4: "RT @erased my own words", 5: None, 6: "no names here", 7: "no names here",
        }
        assert "own" not in {r.item for r in spark.read.parquet(store.path("stats")).collect()}
        assert {r.screen_name for r in spark.read.parquet(store.path("users_details")).collect()} == {"bob", "cat"}


def test_first_image_source(spark):
    cases = {
        '<p><img alt="src=no" src="a.png"></p><img src="b.png">': "a.png",
        "<img src=''/><IMG class=x SRC='it.png?a=1&b'>": "it.png?a=1&b",
        "<img data-src=lazy.png src = plain.png>": "plain.png",
        "<imgx src=a> <a src=b> src=c": None,
        "": None,
    }
    rows = spark.createDataFrame([(html,) for html in cases], "html string")
    assert {r[0]: r[1] for r in rows.select("html", image_source("html")).collect()} == cases
