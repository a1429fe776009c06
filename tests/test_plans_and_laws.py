"""Plan shapes and laws the jobs must keep: one scan and two shuffles for the
tweet tables, no Python in tweet plans, pushed-down filters, and results that
do not change when input rows are repeated or a keyword changes case."""

from __future__ import annotations

from pyspark.sql import functions as F

from buzzscope.operators import feeds as feed_ops
from buzzscope.operators import tweets as ops
from buzzscope.operators.counts import top_k
from buzzscope.plans import tweet_jobs
from buzzscope.sources import tables
from tests.conftest import normalize


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tweet_stats_plan_shape(spark, sf001):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_text(tweet_jobs.tweet_stats(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan
    assert "user:struct<screenName:string>" in plan


def test_keyword_filter_before_distinct(spark, sf001):
    df = ops.tweets_matching_keyword(tables.tweets(spark, sf001), "tram")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_repeated_rows_change_nothing(spark, sf001):
    tw = tables.tweets(spark, sf001)
    twice = tw.unionByName(tw).repartition(13)
    assert normalize(ops.tweet_stats(twice).collect()) == normalize(ops.tweet_stats(tw).collect())
    assert normalize(ops.latest_profiles(twice).collect()) == normalize(ops.latest_profiles(tw).collect())
    lines = tables.feed_lines(spark, sf001)
    doubled = lines.unionByName(lines)
    assert normalize(feed_ops.rejected_lines(doubled).collect()) == normalize(feed_ops.rejected_lines(lines).collect())


def test_hashtag_case_never_matters(spark, sf001):
    tw = tables.tweets(spark, sf001)
    upper = tw.withColumn(
        "hashtagEntities", F.transform("hashtagEntities", lambda h: F.struct(F.upper(h.text).alias("text")))
    )
    assert normalize(ops.top_hashtags(upper).collect()) == normalize(ops.top_hashtags(tw).collect())


def test_top_k_is_a_prefix(spark, sf001):
    stats = tweet_jobs.tweet_stats(spark, sf001)
    k5 = {(r.dimension, r.rank): (r.item, r.n) for r in top_k(stats, 5, ("dimension",)).collect()}
    k6 = {(r.dimension, r.rank): (r.item, r.n) for r in top_k(stats, 6, ("dimension",)).collect()}
    assert all(k6[key] == value for key, value in k5.items())


def test_stats_by_collection_equals_per_collection_runs(spark, sf001):
    tw = tables.tweets(spark, sf001)
    grouped = ops.tweet_stats(tw, by=("collection",))
    name = tweet_jobs.default_collection(spark, sf001)
    one = grouped.where(F.col("collection") == name).drop("collection")
    alone = ops.tweet_stats(tw.where(F.col("collection") == name))
    assert normalize(one.collect()) == normalize(alone.collect())
