"""Jobs about accounts over a data folder, and the erasure of accounts from a store
of tweets and statistics, with the SQL that states what they return."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.operators import accounts as ops
from buzzscope.operators.tweets import latest_profiles, tweet_stats
from buzzscope.plans import tweet_jobs
from buzzscope.plans.sql import UTC_DAY
from buzzscope.session import new_run_dir, stored, subfolders
from buzzscope.sources import results, tables


def account_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its name, followers, tweets, mentions and replies."""
    return ops.account_overview(tables.tweets(spark, root))


ACCOUNT_OVERVIEW_SQL = f"""
WITH profiles AS ({tweet_jobs.USER_PROFILES_SQL}),
borne AS (
  SELECT "user".screenName AS name, id, max("user".id) AS user_id FROM tweets
  WHERE "user".id IS NOT NULL AND "user".screenName IS NOT NULL GROUP BY ALL),
uses AS (
  SELECT DISTINCT 'mentioned' AS kind, id, unnest(userMentionEntities).screenName AS name FROM tweets
  UNION SELECT 'replied_to', id, inReplyToScreenName FROM tweets),
resolved AS (
  SELECT u.kind, u.id, coalesce(b.user_id, f.user_id) AS user_id
  FROM uses u ASOF LEFT JOIN borne b ON u.name = b.name AND u.id >= b.id
  LEFT JOIN (SELECT name, arg_min(user_id, id) AS user_id FROM borne GROUP BY name) f ON f.name = u.name),
named AS (
  SELECT user_id, count(DISTINCT id) FILTER (kind = 'mentioned') AS mentioned,
    count(DISTINCT id) FILTER (kind = 'replied_to') AS replied_to
  FROM resolved GROUP BY user_id),
written AS (SELECT "user".id AS user_id, count(DISTINCT id) AS tweets FROM tweets GROUP BY ALL)
SELECT user_id, screen_name, followers, tweets, coalesce(mentioned, 0) AS mentioned, coalesce(replied_to, 0) AS replied_to
FROM profiles JOIN written USING (user_id) LEFT JOIN named USING (user_id)
"""


def collection_reach(spark: SparkSession, root: str) -> DataFrame:
    """Daily tweets, accounts, new accounts and followers reached per collection."""
    return ops.collection_reach(tables.tweets(spark, root))


COLLECTION_REACH_SQL = f"""
WITH profiles AS ({tweet_jobs.USER_PROFILES_SQL}),
present AS (
  SELECT collection, CAST({UTC_DAY.format(c='createdAt')} AS DATE) AS day, id, "user".id AS user_id
  FROM tweets WHERE "user".id IS NOT NULL AND createdAt IS NOT NULL),
accounts AS (
  SELECT DISTINCT collection, day, user_id, min(day) OVER (PARTITION BY collection, user_id) = day AS is_new FROM present),
days AS (
  SELECT collection, day, count(*) AS accounts, count(*) FILTER (is_new) AS new_accounts,
    CAST(coalesce(sum(followers), 0) AS BIGINT) AS reach, coalesce(sum(followers) FILTER (is_new), 0) AS new_reach
  FROM accounts JOIN profiles USING (user_id) GROUP BY ALL),
written AS (SELECT collection, day, count(DISTINCT id) AS tweets FROM present GROUP BY ALL)
SELECT collection, day, tweets, accounts, new_accounts, reach,
  CAST(sum(new_reach) OVER (PARTITION BY collection ORDER BY day) AS BIGINT) AS total_reach
FROM days JOIN written USING (collection, day)
"""


class TweetStore:
    """Tweets, their statistics and profiles in folders by collection, from which
    accounts can be erased.

    An erasure first writes down which accounts and names it is about: once their
    tweets are gone, the names could not be found again.  If it stops halfway,
    running it again, or any later one, finishes it from there with the same result."""

    def __init__(self, spark: SparkSession, folder: str, schema) -> None:
        self.spark, self.folder, self.schema = spark, folder, schema

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def tweets(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path("tweets"))

    def write(self, tweets: DataFrame, scope: DataFrame | None = None) -> None:
        """Replace the tweets of all collections, or of those in ``scope``, and what
        was computed from them."""
        with stored(tweets, "tweets-to-store") as rows:
            results.replace_partitions(rows, self.path("tweets"), ["collection"], scope)
            for name, part in (("stats", tweet_stats(rows, by=("collection",))), ("users_details", latest_profiles(rows, ("collection",)))):
                with stored(part, name) as computed:
                    results.replace_partitions(computed, self.path(name), ["collection"], scope)

    def erase(self, accounts: DataFrame, request: str) -> None:
        """Erase ``accounts`` (user_id) under the name ``request`` of this demand."""
        folder = self.path(f"erased/{request}")
        if request not in subfolders(self.spark, self.path("erased"), finished=True):
            ids = accounts.select("user_id").where("user_id is not null").distinct()
            names = ops.account_names(self.tweets(), ids)
            ids.unionByName(names, allowMissingColumns=True).write.mode("overwrite").parquet(folder)
        known = self.spark.read.schema("user_id bigint, name string").parquet(folder)
        erased, names = known.where("user_id is not null"), known.where("name is not null")
        self.write(ops.without_accounts(self.tweets(), erased.select("user_id"), names.select("name")))


def erase_accounts(spark: SparkSession, root: str, accounts: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Store the tweets with their statistics, erase ``accounts`` (user_id; by default the
    owners of all collections) from everything stored, and return what is left."""
    if accounts is None:
        accounts = tables.collections(spark, root).select(F.col("owner_id").alias("user_id"))
    tweets = tables.tweets(spark, root)
    kept = TweetStore(spark, new_run_dir(spark, "tweet-store") if store is None else store, tweets.schema)
    kept.write(tweets)
    kept.erase(accounts, "owners")
    return kept.tweets().select(
        "collection",
        "file_date",
        F.col("id").alias("tweet_id"),
        "text",
        F.col("inReplyToScreenName").alias("in_reply_to"),
        F.col("userMentionEntities.screenName").alias("mentions"),
    )


ERASE_ACCOUNTS_SQL = r"""
WITH ids AS (SELECT DISTINCT owner_id FROM collections WHERE owner_id IS NOT NULL),
names AS (
  SELECT coalesce(list(DISTINCT lower("user".screenName)), []) AS names FROM tweets
  WHERE "user".id IN (FROM ids) AND "user".screenName <> ''),
pieces AS (
  SELECT t.*, names, regexp_extract_all(text, '@[A-Za-z0-9_]*') AS handles, regexp_split_to_array(text, '@[A-Za-z0-9_]*') AS gaps
  FROM tweets t, names
  WHERE coalesce("user".id NOT IN (FROM ids), NOT list_contains(names, lower("user".screenName)), true)
    AND NOT coalesce(list_has_any(names, list_transform(regexp_extract_all(text, 'RT @([A-Za-z0-9_]+):', 1), lambda x: lower(x))), false))
SELECT collection, file_date, id AS tweet_id,
  CASE WHEN text IS NOT NULL THEN array_to_string(list_transform(gaps, lambda gap, i: gap || CASE
    WHEN i > len(handles) THEN '' WHEN list_contains(names, lower(handles[i][2:])) THEN '@erased' ELSE handles[i] END), '') END AS text,
  CASE WHEN NOT list_contains(names, lower(inReplyToScreenName)) THEN inReplyToScreenName END AS in_reply_to,
  list_filter(list_transform(userMentionEntities, lambda m: m.screenName),
    lambda name: name IS NULL OR NOT list_contains(names, lower(name))) AS mentions
FROM pieces
"""
