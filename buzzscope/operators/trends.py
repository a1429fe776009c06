"""What spreads, rises and grows: retweeted messages, daily hashtag trends,
audiences, the words that set collections apart, shared links, and tweets that a
saved search missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzscope.functions.text import utc_date, word_tokens
from buzzscope.operators.search import match_words
from buzzscope.operators.tweets import distinct_records, hashtag_daily_counts

# A retweet: the author's name and everything after it, line breaks included.
RETWEET = r"(?s)\ART @([A-Za-z0-9_]+): (.*)\z"
CUT = "…"
# A link, up to the next Unicode white space.
LINK = r"(?i)https?://[^\t-\r\x85\p{Z}]*"


def retweeted_messages(tweets: DataFrame) -> DataFrame:
    """Every retweeted (author, message) with its original tweet, its retweets,
    the accounts that retweeted it and the first and last time.

    The original is the least tweet id of that author with exactly that text, or
    with a text that begins with what precedes the '…' of a cut message.  An
    author's texts are shortened to the lengths of that author's cut messages, so
    cut messages find their originals by an equality of texts too."""
    retweets = tweets.where(F.col("text").rlike(RETWEET)).select(
        F.regexp_extract("text", RETWEET, 1).alias("author"),
        F.regexp_extract("text", RETWEET, 2).alias("message"),
        "id",
        F.col("user.id").alias("account"),
        F.col("createdAt").alias("at"),
    )
    # Times and copies first: the distinct counts then see each id and account once.
    spread = retweets.groupBy("author", "message").agg(
        F.count_distinct("id").alias("retweets"),
        F.count_distinct("account").alias("accounts"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    is_cut = F.col("message").endswith(CUT)
    part = F.when(is_cut, F.expr("left(message, length(message) - 1)")).otherwise(F.col("message"))
    wanted = spread.select("author", "message", part.alias("part"), is_cut.alias("cut"))
    lengths = wanted.groupBy("author").agg(F.collect_set(F.when(F.col("cut"), F.length("part"))).alias("lengths"))
    texts = tweets.where("text is not null").select(F.col("user.screenName").alias("author"), "text", "id")
    texts = texts.groupBy("author", "text").agg(F.min("id").alias("id")).join(lengths, "author")
    shortened = F.transform(
        F.filter("lengths", lambda n: n <= F.length("text")),
        lambda n: F.struct(F.lit(True).alias("cut"), F.substring(F.col("text"), F.lit(1), n).alias("part")),
    )
    whole = F.array(F.struct(F.lit(False).alias("cut"), F.col("text").alias("part")))
    parts = texts.select("author", "id", F.inline(F.concat(whole, shortened)))
    # Most parts are no message: they go before anything is gathered by message.
    found = parts.join(wanted, ["author", "cut", "part"]).groupBy("author", "message").agg(F.min("id").alias("original_id"))
    return spread.join(found, ["author", "message"], "left").select(
        "author", "message", "original_id", "retweets", "accounts", "first_at", "last_at"
    )


def rising_hashtags(tweets: DataFrame, top: int = 20) -> DataFrame:
    """Each day's hashtags whose use rose most above their average of the seven
    calendar days before; days without a hashtag count as 0.

    The week is a range of days, not of rows, so gaps need no filling."""
    counts = hashtag_daily_counts(tweets).withColumn("number", F.datediff(F.col("day").cast("date"), F.lit("1970-01-01")))
    week = Window.partitionBy("hashtag").orderBy("number").rangeBetween(-7, -1)
    counts = counts.withColumn("week_before", F.coalesce(F.sum("n").over(week), F.lit(0)))
    rise = 7 * F.col("n") - F.col("week_before")
    rising = counts.where((F.col("n") >= 2) & (F.length("hashtag") >= 3) & (rise > 0))
    order = Window.partitionBy("day").orderBy(rise.desc(), "hashtag")
    ranked = rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("bigint").alias("rank"), "hashtag", "n", "week_before")


def collection_keywords(tweets: DataFrame, min_occurs: int = 2, min_score: float = 10.83) -> DataFrame:
    """The words that are more frequent in a collection than in all others
    together, with the log-likelihood ratio of that difference.  Chance alone gives
    10.83 once in a thousand words.  One collection alone has no keywords."""
    words = distinct_records(tweets, ("collection",)).select("collection", F.explode(word_tokens("text")).alias("word"))
    counts = words.groupBy("collection", "word").agg(F.count(F.lit(1)).alias("n"))
    # Both tables of totals are small beside the texts; words are summed from the counts.
    sizes = counts.groupBy("collection").agg(F.sum("n").alias("size"))
    sizes = sizes.crossJoin(sizes.agg(F.sum("size").alias("all_words")))
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    kept = counts.where((F.col("n") >= min_occurs) & (F.length("word") >= 3))
    both = kept.join(totals, "word").join(sizes, "collection").withColumn("others", F.col("total") - F.col("n"))
    n, others, here = F.col("n"), F.col("others"), F.col("size")
    elsewhere = F.col("all_words") - here
    share = F.col("total") / F.col("all_words")
    log_n = n * F.ln(n / (here * share))
    log_others = F.when(others > 0, others * F.ln(others / (elsewhere * share))).otherwise(0.0)
    both = both.where(elsewhere > 0).withColumn("score", 2 * (log_n + log_others))
    # Compared as whole numbers: n / here > others / elsewhere.
    return both.where((n * elsewhere > others * here) & (F.col("score") >= min_score)).select(
        "collection", "word", "n", "others", "score"
    )


def audience_growth(tweets: DataFrame) -> DataFrame:
    """Followers of every account per UTC posting day, from the day's newest tweet
    in its newest file, and the change since the account's previous day."""
    rows = tweets.select(
        F.col("user.id").alias("user_id"),
        utc_date("createdAt").alias("day"),
        F.struct("id", "file_date", F.col("user.followersCount").alias("followers")).alias("last"),
    ).where("user_id is not null and day is not null and last.followers is not null")
    days = rows.groupBy("user_id", "day").agg(F.max("last").getField("followers").alias("followers"))
    before = F.lag("followers").over(Window.partitionBy("user_id").orderBy("day"))
    return days.select("user_id", "day", "followers", (F.col("followers") - before).alias("change"))


def missed_search_tweets(tweets: DataFrame, collections: DataFrame) -> DataFrame:
    """Tweets that contain a term of a saved search but are stored only under other
    collections, with those collections.  Terms stand between ' OR ' and match
    literally, ignoring case."""
    terms = (
        collections.where("kind = 'search'")
        .select(F.col("collection").alias("word_id"), F.explode(F.split("query", " OR ")).alias("word"))
        .select("word_id", F.trim("word").alias("word"))
        .where("word <> ''")
    )
    texts = tweets.where("text is not null").select("id", "text").distinct()
    matching = match_words(texts, F.col("text"), terms).select(F.col("word_id").alias("collection"), "id").distinct()
    stored = tweets.select("id", "collection").distinct()
    missed = matching.join(stored, ["collection", "id"], "left_anti")
    places = stored.groupBy("id").agg(F.array_sort(F.collect_list("collection")).alias("found_in"))
    return missed.join(places, "id").select("collection", F.col("id").alias("tweet_id"), "found_in")


def shared_links(tweets: DataFrame, min_tweets: int = 2) -> DataFrame:
    """The links in a collection's tweets, with the tweets and accounts that carry
    them and the first and last time.  Punctuation behind a link is not part of it;
    links that a retweet cut short are left out."""
    links = F.transform(
        F.regexp_extract_all("text", F.lit(LINK), F.lit(0)), lambda link: F.regexp_replace(link, r"[.,:;!?'\")]+\z", "")
    )
    rows = tweets.select(
        "collection", F.explode(F.array_distinct(links)).alias("link"), "id", F.col("user.id").alias("account"), "createdAt"
    )
    whole = rows.where(~F.col("link").endswith(CUT) & F.col("link").rlike("(?i)https?://."))
    return (
        whole.groupBy("collection", "link")
        .agg(
            F.count_distinct("id").alias("tweets"),
            F.count_distinct("account").alias("accounts"),
            F.min("createdAt").alias("first_at"),
            F.max("createdAt").alias("last_at"),
        )
        .where(F.col("tweets") >= min_tweets)
    )
