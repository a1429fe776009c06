"""Accounts: who is talked about, whom a collection reaches, and the erasure of
accounts from stored tweets."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzscope.functions.text import utc_date
from buzzscope.operators.tweets import latest_profiles

# What follows 'RT @' up to the next colon: the name of a retweeted account.
RETWEETED = r"RT @(?=([^:]*):)"
# An '@' with the longest run of name characters behind it.
MENTIONED = r"@([A-Za-z0-9_]+)"


def account_overview(tweets: DataFrame, blocks: int = 200) -> DataFrame:
    """Every account with its current name and followers, its tweets, and the
    tweets that mention it or reply to it under any of its names."""
    written = tweets.where("user.id is not null").groupBy(F.col("user.id").alias("user_id"))
    written = written.agg(F.count_distinct("id").alias("tweets"))
    kinds = F.concat(
        F.transform(
            F.coalesce("userMentionEntities.screenName", F.array().cast("array<string>")),
            lambda name: F.struct(F.lit("mentioned").alias("kind"), name.alias("name")),
        ),
        F.array(F.struct(F.lit("replied_to").alias("kind"), F.col("inReplyToScreenName").alias("name"))),
    )
    uses = tweets.select("id", F.inline(kinds)).where("name is not null").distinct()
    named = name_holders(tweets, uses, blocks).groupBy("user_id")
    named = named.agg(
        *[F.count_distinct(F.when(F.col("kind") == kind, F.col("id"))).alias(kind) for kind in ("mentioned", "replied_to")]
    )
    found = latest_profiles(tweets).select("user_id", "screen_name", "followers").join(written, "user_id")
    zero = F.lit(0).cast("bigint")
    return found.join(named, "user_id", "left").select(
        "user_id",
        "screen_name",
        "followers",
        "tweets",
        F.coalesce("mentioned", zero).alias("mentioned"),
        F.coalesce("replied_to", zero).alias("replied_to"),
    )


def name_holders(tweets: DataFrame, uses: DataFrame, blocks: int = 200) -> DataFrame:
    """``uses`` (id, name, further columns) with the account (user_id) that bore the
    name at that tweet: the author of the last tweet up to it under that name, or
    of the first one after it.  Names that nobody tweeted under are left out.

    Most names have had one bearer and need a plain join.  The tweets of the others
    are cut into ``blocks`` ranges of ids, so that a much used name is spread over
    many tasks; the last bearer before a range is carried into it."""
    rows = tweets.where("user.id is not null and user.screenName is not null")
    borne = rows.groupBy(F.col("user.screenName").alias("name"), "id").agg(F.max("user.id").alias("user_id"))
    bearers = borne.groupBy("name").agg(
        F.min_by("user_id", "id").alias("first_bearer"), (F.min("user_id") < F.max("user_id")).alias("passed_on")
    )
    uses = uses.join(bearers, "name")
    settled = uses.where("not passed_on").withColumn("user_id", F.col("first_bearer"))

    moving = borne.join(bearers.where("passed_on").select("name"), "name")
    steps = [i / blocks for i in range(1, blocks)]
    cuts = tweets.agg(F.percentile_approx("id", steps).alias("cuts")).first()["cuts"] or []
    block = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= F.col("id")))
    moving = moving.withColumn("block", block)
    wanted = uses.where("passed_on").withColumn("block", block)
    events = wanted.withColumn("user_id", F.lit(None).cast("bigint")).unionByName(moving, allowMissingColumns=True)
    is_use = F.col("first_bearer").isNotNull()
    up_to_here = Window.partitionBy("name", "block").orderBy("id", is_use)
    inside = events.withColumn("inside", F.last("user_id", ignorenulls=True).over(up_to_here)).where(is_use)
    ends = events.groupBy("name", "block").agg(F.max_by("user_id", F.when(~is_use, F.col("id"))).alias("end"))
    before = Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("name", "block", F.last("end", ignorenulls=True).over(before).alias("carried"))
    resolved = inside.join(carried, ["name", "block"]).withColumn("user_id", F.coalesce("inside", "carried", "first_bearer"))
    return settled.unionByName(resolved.select(*settled.columns)).drop("first_bearer", "passed_on")


def collection_reach(tweets: DataFrame) -> DataFrame:
    """Tweets, accounts, accounts not seen before and their followers per collection
    and UTC posting day, with the followers reached up to that day.  An account has
    its latest number of followers on every day."""
    rows = tweets.where("user.id is not null and createdAt is not null").select(
        "collection", utc_date("createdAt").alias("day"), "id", F.col("user.id").alias("user_id")
    )
    written = rows.groupBy("collection", "day").agg(F.count_distinct("id").alias("tweets"))
    first_day = F.min("day").over(Window.partitionBy("collection", "user_id"))
    present = rows.select("collection", "day", "user_id").distinct().withColumn("is_new", F.col("day") == first_day)
    followers = latest_profiles(tweets).select("user_id", F.coalesce("followers", F.lit(0)).alias("followers"))
    days = present.join(followers, "user_id").groupBy("collection", "day")
    days = days.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("is_new").alias("new_accounts"),
        F.sum("followers").alias("reach"),
        F.sum(F.when(F.col("is_new"), F.col("followers")).otherwise(0)).alias("new_reach"),
    )
    so_far = Window.partitionBy("collection").orderBy("day")
    return written.join(days, ["collection", "day"]).select(
        "collection", "day", "tweets", "accounts", "new_accounts", "reach", F.sum("new_reach").over(so_far).alias("total_reach")
    )


def _folded(name: Column) -> Column:
    """A screen name with A-Z in lower case, as names are compared."""
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def account_names(tweets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every name (name, case folded) under which the ``accounts`` (user_id) tweeted."""
    rows = tweets.select(F.col("user.id").alias("user_id"), _folded(F.col("user.screenName")).alias("name"))
    return rows.where("name <> ''").join(accounts, "user_id", "left_semi").select("name").distinct()


def without_accounts(tweets: DataFrame, accounts: DataFrame, names: DataFrame) -> DataFrame:
    """``tweets`` without the tweets of the ``accounts`` (user_id) and the retweets of
    them, and with their ``names`` (name, case folded) taken out of all others: '@erased'
    in texts, no reply target, no mention.  Repeated rows stay repeated; a second
    run changes nothing.

    Rows are matched by the list of names they hold.  Only rows that hold an
    erased name find a partner, so what is joined back is small."""
    texts = F.coalesce("text", F.lit(""))
    retweeted = F.transform(F.regexp_extract_all(texts, F.lit(RETWEETED), F.lit(1)), _folded)
    mentions = F.coalesce("userMentionEntities.screenName", F.array().cast("array<string>"))
    others = F.concat(
        F.regexp_extract_all(texts, F.lit(MENTIONED), F.lit(1)), mentions, F.array("inReplyToScreenName", "user.screenName")
    )
    held = F.array_sort(F.array_distinct(F.array_compact(F.concat(retweeted, F.transform(others, _folded)))))
    left = tweets.withColumn("_author", F.col("user.id")).withColumn("_held", held)
    left = left.join(accounts.select(F.col("user_id").alias("_author")), "_author", "left_anti")
    found = left.select("_held").distinct().select("_held", F.explode("_held").alias("name")).join(names, "name")
    found = found.groupBy("_held").agg(F.collect_set("name").alias("_erased"))
    left = left.join(found, "_held", "left").withColumn("_erased", F.coalesce("_erased", F.array().cast("array<string>")))

    def erased(name: Column) -> Column:
        return F.coalesce(F.array_contains("_erased", _folded(name)), F.lit(False))

    gone = (F.col("_author").isNull() & erased(F.col("user.screenName"))) | F.exists(retweeted, erased)
    in_text = F.array_join(F.filter("_erased", lambda name: name.rlike(r"\A[a-z0-9_]+\z")), "|")
    pattern = F.concat(F.lit("(?i)@(?:"), in_text, F.lit(")(?![A-Za-z0-9_])"))
    changed = {
        "text": F.when(in_text != "", F.regexp_replace("text", pattern, F.lit("@erased"))).otherwise(F.col("text")),
        "inReplyToScreenName": F.when(~erased(F.col("inReplyToScreenName")), F.col("inReplyToScreenName")),
        "userMentionEntities": F.filter("userMentionEntities", lambda entity: ~erased(entity.getField("screenName"))),
    }
    return left.where(~gone).withColumns(changed).select(*tweets.columns)
