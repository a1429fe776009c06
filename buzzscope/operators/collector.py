"""The tweet collector's daily output: what its files held and which are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzscope.session import saved
from buzzscope.sources.tweets import is_blank, parsed_tweet

# searches/<collection>/YYYY/MM/DD*.gz or timelines/<screen name>/YYYY/MM/DD*.gz
COLLECTED_FILE = r"(?s)\A((?:searches|timelines)/[^/]+)/(\d{4}/\d{2}/\d{2})[^/]*\.gz\z"
TWEET_ID = T.StructType([T.StructField("id", T.LongType())])


def collection_health(lines: DataFrame) -> DataFrame:
    """Per folder and day from the folder's first day to the newest day of all: its
    lines, how many of them are blank, rejected or repeated, its tweets, and how
    many of those no earlier day of the folder had.  A day without a file counts 0.

    Lines are compared by digest, so whole lines are never shuffled."""
    parsed = parsed_tweet(F.col("line"), TWEET_ID)
    rows = lines.select(
        F.regexp_extract("file_path", COLLECTED_FILE, 1).alias("folder"),
        F.try_to_date(F.regexp_extract("file_path", COLLECTED_FILE, 2), "yyyy/MM/dd").alias("day"),
        is_blank(F.col("line")).alias("blank"),
        F.when(~is_blank(F.col("line")), F.struct(parsed.alias("tweet"))).getField("tweet").alias("tweet"),
        "line",
    ).where("day is not null")
    digest = F.when(F.col("tweet").isNotNull(), F.unhex(F.sha2("line", 256)))
    different = rows.groupBy("folder", "day", "blank", digest.alias("digest"), F.col("tweet.id").alias("id"))
    different = different.agg(F.count(F.lit(1)).alias("n"))
    valid = F.col("digest").isNotNull()
    by_id = different.groupBy("folder", "day", "id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank") & ~valid, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(valid, F.col("n") - 1).otherwise(0)).alias("copies"),
    )
    first_day = F.min("day").over(Window.partitionBy("folder", "id"))
    by_id = by_id.withColumn("is_new", F.col("id").isNotNull() & (F.col("day") == first_day))
    sums = [F.sum(name).alias(name) for name in ("lines", "blank", "rejected", "copies")]
    days = by_id.groupBy("folder", "day").agg(
        *sums, F.count("id").alias("tweets"), F.count_if("is_new").alias("new_tweets")
    )
    days = saved(days, "collector-days")
    spans = days.groupBy("folder").agg(F.min("day").alias("first")).crossJoin(days.agg(F.max("day").alias("last")))
    calendar = spans.select("folder", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(days, ["folder", "day"], "left").fillna(0)
