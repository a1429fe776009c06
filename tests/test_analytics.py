"""Estimates, graph analytics, near-duplicates and label models against
exact or brute-force versions, and their stated error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from buzzscope.functions.text import word_tokens
from buzzscope.operators import graphs
from buzzscope.plans import tweet_jobs
from tests.conftest import data_root, normalize


def test_two_topics_with_a_common_hashtag(spark):
    from buzzscope.operators.topics import hashtag_topics

    # Made-up posts: two topics, and one tag that stands in all of them.
    rows = [("c", ["City", "tram", "Rail"], "late again", i) for i in range(5)]
    rows += [("c", ["city", "roof", "moss"], "late green", i) for i in range(5, 10)]
    rows += [("c", None, "x", 10), ("c", [None], None, 11)]
    records = spark.createDataFrame(rows, "collection string, hashtags array<string>, text string, tweet_id bigint")
    got = hashtag_topics(records).select("topic", "kind", "term", "n").collect()
    assert normalize(got) == normalize(
        [("rail", "hashtag", "rail", 5), ("rail", "hashtag", "tram", 5), ("moss", "hashtag", "moss", 5)]
        + [("moss", "hashtag", "roof", 5), ("rail", "word", "late", 5), ("rail", "word", "again", 5)]
        + [("moss", "word", "late", 5), ("moss", "word", "green", 5)]
    )
    assert hashtag_topics(records.limit(0)).count() == 0


def test_components_on_a_chain(spark):
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "z")], "a string, b string")
    got = {r.node: (r.component, r.size) for r in graphs.connected_components(edges).collect()}
    assert got == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2), "z": ("z", 1)
    }


def test_data_root_is_required(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    with pytest.raises(RuntimeError):
        data_root()


def test_graphs_of_a_few_nodes(spark):
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "y")], "a string, b string")
    got = {r.node: r.component for r in graphs.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}
    two = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, w double")
    ranks = graphs.pagerank(two)
    assert {r.node: round(r.rank, 6) for r in ranks.collect()} == {"a": 0.5, "b": 0.5}


def test_profile_changes_by_day_against_plain_python(spark, sf001):
    got = normalize(tweet_jobs.profile_changes_by_day(spark, sf001).collect())
    rows = duckdb.sql(
        f"""SELECT "user".id, id, file_date, "user".name, "user".screenName, "user".location,
               "user".description, "user".lang, "user".biggerProfileImageURLHttps
            FROM '{os.path.join(sf001, 'tweets.parquet')}' WHERE "user".id IS NOT NULL"""
    ).fetchall()
    first = {}
    for user_id, tweet_id, file_date, *fields in rows:
        key = (user_id, tuple(fields))
        if key not in first or (tweet_id, file_date) < first[key]:
            first[key] = (tweet_id, file_date)
    by_user = collections.defaultdict(list)
    for (user_id, fields), (tweet_id, file_date) in first.items():
        by_user[user_id].append(((tweet_id, file_date), fields))
    names = ("name", "screen_name", "location", "description", "lang", "image_url")
    changes = collections.defaultdict(set)
    for user_id, versions in by_user.items():
        versions.sort(key=lambda v: v[0])
        for (_, prev), ((_, day), cur) in zip(versions, versions[1:]):
            for name, a, b in zip(names, prev, cur):
                if a != b:
                    changes[(day, name)].add(user_id)
    want = normalize([(day, name, len(users)) for (day, name), users in changes.items()])
    assert got == want


def test_position_rule_labels_rows_where_they_are(spark):
    from buzzscope.operators import models

    # Made-up items: the label is mostly the second word of the body.
    rows = [("sport", "x sport x", "politics"), ("politics", "x politics sport", "y"), ("sport", "politics sport", "sport")]
    labelled = spark.createDataFrame(rows, "label string, body string, head string")
    fields = {name: F.split(name, " ") for name in ("body", "head")}
    rule = models.position_rule_label(labelled, fields)
    todo = spark.createDataFrame([("sport politics", "sport"), ("sport x", "sport"), ("sport x", "y"), ("", None)], "body string, head string")
    named = todo.select(rule.alias("label"))
    assert [row.label for row in named.collect()] == ["politics", "sport", None, None]
    assert "Exchange" not in named._jdf.queryExecution().executedPlan().toString()
