"""Tweet operators: deduplication, frequency statistics, profiles, edges.

Statistics count *occurrences* over the distinct tweet records.  A record is
the ten analysis fields (posting time, author screen name, id, text, client,
language, reply target and the three entity lists); copies of a tweet that
differ only in profile counters, collection or file day count once.

All nine frequency tables come out of one plan: each record is exploded into
``(dimension, item)`` pairs and a single ``groupBy`` counts them, so the scan,
the distinct shuffle and the count shuffle are shared by every table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzscope.functions.text import (
    clean_text,
    client_name,
    html_escape,
    tweet_url,
    upper_contains,
    utc_date,
    utc_day,
    word_tokens,
    zoned_day,
)
from buzzscope.operators.counts import count_values, daily_series, top_k
from buzzscope.schemas import PROFILE_COLUMNS
from buzzscope.session import work_dir

RECORD_FIELDS = (
    "created_at",
    "screen_name",
    "tweet_id",
    "text",
    "source",
    "lang",
    "in_reply_to",
    "hashtags",
    "mentions",
    "media",
)

_PAIR = "array<struct<dimension:string,item:string>>"


def analysis_fields(tweets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten tweets to the ten analysis fields.  Entity lists become lists of
    strings in their order; a null list stays null, null elements stay."""
    return tweets.select(
        *keep,
        F.col("createdAt").alias("created_at"),
        F.col("user.screenName").alias("screen_name"),
        F.col("id").alias("tweet_id"),
        F.col("text"),
        F.col("source"),
        F.col("lang"),
        F.col("inReplyToScreenName").alias("in_reply_to"),
        F.col("hashtagEntities.text").alias("hashtags"),
        F.col("userMentionEntities.screenName").alias("mentions"),
        F.col("mediaEntities.mediaURLHttps").alias("media"),
    )


def distinct_records(tweets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The deduplicated tweet records that all statistics count: exact distinct
    over the analysis fields (and the grouping columns ``by``).  The shuffle
    hashes the whole record, so no single key can skew it, and exact copies
    collapse map-side before it."""
    return analysis_fields(tweets, keep=by).distinct()


def _pairs(dimension: str, items: Column) -> Column:
    """(dimension, item) pairs for every element of an array; none for null."""
    out = F.transform(items, lambda x: F.struct(F.lit(dimension).alias("dimension"), x.alias("item")))
    return F.coalesce(out, F.array().cast(_PAIR))


def _pair(dimension: str, item: Column) -> Column:
    return F.array(F.struct(F.lit(dimension).alias("dimension"), item.alias("item")))


def stat_items(records: DataFrame, by: Sequence[str] = (), day: Column | None = None) -> DataFrame:
    """One row (by..., dimension, item) per occurrence of an item in a record,
    for the nine tweet dimensions."""
    day = utc_day("created_at") if day is None else day
    pairs = F.concat(
        _pair("tweets_by_day", day),
        _pairs("hashtags", F.transform("hashtags", lambda h: F.lower(h))),
        _pair("langs", F.col("lang")),
        _pair("reply_to_user", F.col("in_reply_to")),
        _pair("sources", client_name("source")),
        _pairs("words", word_tokens("text")),
        _pairs("users_mentions", F.col("mentions")),
        _pairs("media", F.col("media")),
        _pair("users", F.col("screen_name")),
    )
    return records.select(*by, F.inline(pairs))


def dimension_min_length(langs_min_length: int = 1, min_length: int = 3) -> Column:
    """Least item length per dimension: language codes are two letters, so
    they keep a lower bound than the other dimensions."""
    return F.when(F.col("dimension") == "langs", F.lit(langs_min_length)).otherwise(F.lit(min_length))


def tweet_stats(
    tweets: DataFrame,
    min_occurs: int = 2,
    by: Sequence[str] = (),
    langs_min_length: int = 1,
    min_length: int = 3,
) -> DataFrame:
    """The nine frequency tables in long form (by..., dimension, item, n).

    ``by`` adds grouping columns (such as collection or period): the distinct
    step, the counts and the thresholds then apply within each group, exactly
    as if the job ran once per group."""
    if min_occurs < 1:
        raise ValueError("min_occurs must be at least 1")
    items = stat_items(distinct_records(tweets, by), by)
    return count_values(
        items,
        by=(*by, "dimension"),
        min_occurs=min_occurs,
        min_length=dimension_min_length(langs_min_length, min_length),
    ).select(*by, "dimension", "item", "n")


def dimension_counts(tweets: DataFrame, dimension: str, min_occurs: int = 2) -> DataFrame:
    """One tweet frequency table, (item, n): 'tweets_by_day', 'hashtags',
    'langs', 'reply_to_user', 'sources', 'words', 'users_mentions', 'media'
    or 'users'."""
    stats = tweet_stats(tweets, min_occurs=min_occurs)
    return stats.where(F.col("dimension") == dimension).select("item", "n")


def tweets_by_day(tweets: DataFrame, min_occurs: int = 2) -> DataFrame:
    """Distinct records per UTC posting day."""
    return dimension_counts(tweets, "tweets_by_day", min_occurs)


def language_counts(tweets: DataFrame, min_occurs: int = 2) -> DataFrame:
    return dimension_counts(tweets, "langs", min_occurs)


def reply_counts(tweets: DataFrame, min_occurs: int = 2) -> DataFrame:
    return dimension_counts(tweets, "reply_to_user", min_occurs)


def client_counts(tweets: DataFrame, min_occurs: int = 2) -> DataFrame:
    return dimension_counts(tweets, "sources", min_occurs)


def word_counts(tweets: DataFrame, min_occurs: int = 2, links: str = "line") -> DataFrame:
    """Word occurrences over distinct records; see ``normalize_words`` for
    the link modes."""
    words = distinct_records(tweets).select(F.explode(word_tokens("text", links)).alias("item"))
    return count_values(words, min_occurs=min_occurs)


def mention_counts(tweets: DataFrame, min_occurs: int = 2) -> DataFrame:
    return dimension_counts(tweets, "users_mentions", min_occurs)


def media_counts(tweets: DataFrame, min_occurs: int = 2) -> DataFrame:
    return dimension_counts(tweets, "media", min_occurs)


def author_counts(tweets: DataFrame, min_occurs: int = 2) -> DataFrame:
    return dimension_counts(tweets, "users", min_occurs)


def hashtag_counts(tweets: DataFrame, min_occurs: int = 2, min_length: int = 3) -> DataFrame:
    """Occurrences of each lower-cased hashtag over distinct records."""
    tags = distinct_records(tweets).select(F.explode("hashtags").alias("tag"))
    return count_values(tags.select(F.lower("tag").alias("item")), min_occurs=min_occurs, min_length=min_length)


def top_hashtags(tweets: DataFrame, k: int = 20, min_occurs: int = 2) -> DataFrame:
    """The ``k`` most frequent case-folded hashtags, ranked."""
    return top_k(hashtag_counts(tweets, min_occurs), k)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue
    from the stored copy (lineage cut, so a lost executor does not force a
    recomputation from the raw tables)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


REPORTED_TOP = ("hashtags", "users_mentions", "users", "reply_to_user", "sources", "langs")


def report_tables(stats: DataFrame, top: int = 20, media_top: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """Ranked report tables from long-form statistics: the first ``top`` rows of
    hashtags, mentions, authors, reply targets, clients and languages, the first
    ``media_top`` images and every day of the daily series.  Words are not
    reported.

    The reported statistics are checkpointed once, so the three rankings read one
    small stored table instead of each recomputing the statistics."""
    keys = (*by, "dimension")
    stats = materialize(stats.where(F.col("dimension").isin(*REPORTED_TOP, "media", "tweets_by_day")))
    ranked = top_k(stats.where(F.col("dimension").isin(*REPORTED_TOP)), top, keys)
    media = top_k(stats.where(F.col("dimension") == "media"), media_top, keys)
    days = daily_series(stats.where(F.col("dimension") == "tweets_by_day"), keys)
    return ranked.unionByName(media).unionByName(days)


def latest_profiles(tweets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest profile per user id (within the groups ``by``, if given) from all rows
    (no distinct): the row with the
    highest tweet id wins, then the greatest by the remaining columns in order,
    null lowest.  ``max`` over a struct aggregates partially on the map side,
    so a prolific account does not pile up in one task."""
    rows = profile_rows(tweets, by)
    latest = rows.groupBy(*by, "user_id").agg(F.max(F.struct(*[c for c in PROFILE_COLUMNS])).alias("p"))
    return latest.select(*by, "p.*")


def profile_rows(tweets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One profile row per tweet row, in the users_details column order."""
    return tweets.where(F.col("user.id").isNotNull()).select(
        *keep,
        F.col("id").alias("tweet_id"),
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("name"),
        F.col("user.screenName").alias("screen_name"),
        F.col("user.location").alias("location"),
        F.col("user.description").alias("description"),
        F.col("user.followersCount").alias("followers"),
        F.col("user.friendsCount").alias("friends"),
        F.col("user.favouritesCount").alias("favourites"),
        F.col("user.statusesCount").alias("statuses"),
        F.col("user.lang").alias("lang"),
        F.col("user.biggerProfileImageURLHttps").alias("image_url"),
    )


def merge_profiles(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert: a candidate replaces the stored row of its user when it is
    greater in the latest-profile order, and is inserted for a new user.
    Merging is a max, so replays and any day order give the same table."""
    both = stored.select(*PROFILE_COLUMNS).unionByName(candidates.select(*PROFILE_COLUMNS))
    return both.groupBy("user_id").agg(F.max(F.struct(*PROFILE_COLUMNS)).alias("p")).select("p.*")


def tweet_texts(tweets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleaned text of every distinct (screen name, id, raw text), within the groups
    ``by`` if given."""
    triples = tweets.select(
        *by, F.col("user.screenName").alias("screen_name"), F.col("id").alias("tweet_id"), "text"
    ).distinct()
    return triples.select(*by, clean_text("text").alias("text"), "screen_name", "tweet_id")


def keyword_records(tweets: DataFrame) -> DataFrame:
    """Distinct (created_at, screen_name, tweet_id, text): the key of the
    keyword search and of the unified item form."""
    return tweets.select(
        F.col("createdAt").alias("created_at"),
        F.col("user.screenName").alias("screen_name"),
        F.col("id").alias("tweet_id"),
        "text",
    ).distinct()


def as_items(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tweets in the unified item form (day, source, link, text)."""
    return records.select(
        *keep,
        utc_day("created_at").alias("day"),
        F.concat(F.lit("twitter/"), F.col("screen_name")).alias("source"),
        tweet_url("screen_name", "tweet_id").alias("link"),
        clean_text("text").alias("text"),
    )


def tweet_items(tweets: DataFrame) -> DataFrame:
    return as_items(keyword_records(tweets))


def tweet_digest(tweets: DataFrame) -> DataFrame:
    """One HTML link line per distinct (screen name, id, text)."""
    return tweet_texts(tweets).select(tweet_link_line().alias("html"))


def tweet_link_line() -> Column:
    """The HTML link line of a cleaned tweet text (text, screen_name, tweet_id)."""
    sn = F.coalesce(html_escape("screen_name"), F.lit(""))
    text = F.coalesce(html_escape("text"), F.lit(""))
    href = F.concat(F.lit("https://twitter.com/"), sn, F.lit("/status/"), F.col("tweet_id").cast("string"))
    return F.concat(F.lit('<a href="'), F.coalesce(href, F.lit("")), F.lit('">'), sn, F.lit("</a>: "), text)


def entity_occurrences(tweets: DataFrame) -> DataFrame:
    """One row per hashtag, mention and image entry of every distinct record,
    with its 0-based position; repeats inside a tweet are kept."""
    records = distinct_records(tweets)
    parts = []
    for kind, column in (("hashtag", "hashtags"), ("mention", "mentions"), ("media", "media")):
        parts.append(
            records.select(
                "tweet_id", F.lit(kind).alias("kind"), F.posexplode(column).alias("pos", "value")
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("tweet_id", "kind", F.col("pos").cast("int").alias("pos"), "value")


def hashtag_daily_counts(tweets: DataFrame) -> DataFrame:
    """Occurrences of each case-folded hashtag per UTC posting day."""
    records = distinct_records(tweets).where(F.col("created_at").isNotNull())
    tags = records.select(utc_day("created_at").alias("day"), F.explode("hashtags").alias("tag"))
    tags = tags.where(F.col("tag").isNotNull()).select("day", F.lower("tag").alias("hashtag"))
    return tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def author_daily_counts(tweets: DataFrame) -> DataFrame:
    """Distinct records per UTC posting day and author screen name."""
    records = distinct_records(tweets).where(F.col("created_at").isNotNull() & F.col("screen_name").isNotNull())
    return records.groupBy(utc_day("created_at").alias("day"), "screen_name").agg(F.count(F.lit(1)).alias("n"))


def tweets_by_day_in_zone(tweets: DataFrame, zone: str = "UTC", min_occurs: int = 2) -> DataFrame:
    """Distinct records per calendar day in an IANA zone, kept at ``min_occurs``."""
    records = distinct_records(tweets).where(F.col("created_at").isNotNull())
    counts = records.groupBy(zoned_day("created_at", zone).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_occurs)


def collection_overlap(tweets: DataFrame) -> DataFrame:
    """Tweet ids stored under two or more collections, with those collections
    sorted.  Pairs are deduplicated first, so the collected list per id holds
    at most the (few) collection names."""
    pairs = tweets.select(F.col("id").alias("tweet_id"), "collection").distinct()
    grouped = pairs.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("n_collections"), F.array_sort(F.collect_list("collection")).alias("collections")
    )
    return grouped.where(F.col("n_collections") >= 2)


def late_tweets(tweets: DataFrame) -> DataFrame:
    """Records per collection and lag in days between the posting day (UTC)
    and the file day; units are distinct (id, collection, file_date)."""
    units = (
        tweets.where(F.col("createdAt").isNotNull())
        .groupBy("id", "collection", "file_date")
        .agg(F.min("createdAt").alias("created_at"))
    )
    lag = F.datediff(F.col("file_date"), utc_date("created_at")).cast("int")
    return units.groupBy("collection", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_records(tweets: DataFrame) -> DataFrame:
    """Per collection: raw rows, distinct records and distinct tweet ids.
    Each is a count over a distinct that is keyed by the whole record, so the
    big collections do not concentrate in one task."""
    rows = tweets.groupBy("collection").agg(F.count(F.lit(1)).alias("rows"))
    records = (
        distinct_records(tweets, by=("collection",)).groupBy("collection").agg(F.count(F.lit(1)).alias("records"))
    )
    ids = tweets.select("collection", "id").distinct().groupBy("collection").agg(F.count(F.lit(1)).alias("tweets"))
    return rows.join(records, "collection").join(ids, "collection").select("collection", "rows", "records", "tweets")


VERSION_COLUMNS = ("user_id", "name", "screen_name", "location", "description", "lang", "image_url")


def user_profile_history(tweets: DataFrame) -> DataFrame:
    """Every distinct profile version (counters excluded) with the least and
    greatest tweet id that carried it and its number of rows."""
    rows = profile_rows(tweets)
    return rows.groupBy(*VERSION_COLUMNS).agg(
        F.min("tweet_id").alias("first_tweet_id"),
        F.max("tweet_id").alias("last_tweet_id"),
        F.count(F.lit(1)).alias("rows"),
    )


PROFILE_FIELDS = ("name", "screen_name", "location", "description", "lang", "image_url")


def profile_changes_by_day(tweets: DataFrame) -> DataFrame:
    """Per file day and profile field, the number of authors whose profile
    changed that field: each profile version (see ``user_profile_history``)
    is compared with the user's previous version, ordered by the tweet that
    first carried it, and the change is dated by that tweet's file day.
    Returns (file_date, field, users)."""
    rows = tweets.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        F.col("id").alias("tweet_id"),
        "file_date",
        *[F.col(f"user.{src}").alias(dst) for src, dst in _PROFILE_SOURCES],
    )
    versions = rows.groupBy("user_id", *PROFILE_FIELDS).agg(
        F.min(F.struct("tweet_id", "file_date")).alias("first")
    )
    order = Window.partitionBy("user_id").orderBy(F.col("first"))
    changed = versions.select(
        "user_id",
        F.col("first.file_date").alias("file_date"),
        F.array(
            *[
                F.when(~F.col(f).eqNullSafe(F.lag(f).over(order)) & F.lag("first").over(order).isNotNull(), F.lit(f))
                for f in PROFILE_FIELDS
            ]
        ).alias("fields"),
    )
    per_field = changed.select("user_id", "file_date", F.explode("fields").alias("field")).where(
        F.col("field").isNotNull()
    )
    return per_field.groupBy("file_date", "field").agg(F.count_distinct("user_id").alias("users"))


_PROFILE_SOURCES = (
    ("name", "name"),
    ("screenName", "screen_name"),
    ("location", "location"),
    ("description", "description"),
    ("lang", "lang"),
    ("biggerProfileImageURLHttps", "image_url"),
)


def screen_name_changes(tweets: DataFrame) -> DataFrame:
    """Users seen under two or more screen names, names in order of first use.
    Names are reduced to (user, name, first id, last id) before grouping, so a
    user's list holds only their distinct names."""
    rows = tweets.where(F.col("user.id").isNotNull() & F.col("user.screenName").isNotNull()).select(
        F.col("user.id").alias("user_id"), F.col("user.screenName").alias("name"), F.col("id").alias("tweet_id")
    )
    names = rows.groupBy("user_id", "name").agg(
        F.min("tweet_id").alias("first_id"), F.max("tweet_id").alias("last_id")
    )
    grouped = names.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sort_array(F.collect_list(F.struct("first_id", "name"))).alias("ordered"),
        F.max(F.struct("last_id", "name")).getField("name").alias("last_name"),
    )
    return grouped.where(F.col("n_names") >= 2).select(
        "user_id", "n_names", F.transform("ordered", lambda s: s.getField("name")).alias("names"), "last_name"
    )


def reply_edges(tweets: DataFrame) -> DataFrame:
    """Records per (author, reply target), names exactly as written."""
    records = distinct_records(tweets).where(F.col("screen_name").isNotNull() & F.col("in_reply_to").isNotNull())
    return records.groupBy(F.col("screen_name").alias("author"), F.col("in_reply_to").alias("target")).agg(
        F.count(F.lit(1)).alias("n")
    )


def mention_occurrences(tweets: DataFrame) -> DataFrame:
    """(author, mentioned) per mention occurrence of distinct records."""
    records = distinct_records(tweets).where(F.col("screen_name").isNotNull())
    pairs = records.select(F.col("screen_name").alias("author"), F.explode("mentions").alias("mentioned"))
    return pairs.where(F.col("mentioned").isNotNull())


def mention_edges(tweets: DataFrame) -> DataFrame:
    return mention_occurrences(tweets).groupBy("author", "mentioned").agg(F.count(F.lit(1)).alias("n"))


def hashtag_pairs(tweets: DataFrame, min_occurs: int = 2) -> DataFrame:
    """Records carrying each unordered pair of different case-folded hashtags.

    Pairs are formed inside each record, from that record's own (small) tag
    set, and counted with partial aggregation."""
    records = distinct_records(tweets)
    tags = records.select(
        F.array_sort(F.array_distinct(F.filter(F.transform("hashtags", lambda h: F.lower(h)), lambda h: h.isNotNull())))
        .alias("tags")
    ).where(F.size("tags") >= 2)
    indexed = tags.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = indexed.select(
        "tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b")
    )
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_occurs)


def tweets_matching_keyword(tweets: DataFrame, word: str) -> DataFrame:
    """Distinct (created_at, screen_name, tweet_id, text) whose raw text holds
    ``word`` as a literal substring, ignoring case by full Unicode
    upper-casing.  The test is applied before the distinct shuffle."""
    matching = tweets.where(upper_contains("text", word))
    return keyword_records(matching)


def like_pattern(pattern: str) -> str:
    """A search pattern as a SQL LIKE pattern: '%' and '_' stay wildcards and
    every other character, the escape character included, stands for itself."""
    return "%" + pattern.replace("\\", "\\\\") + "%"


def keyword_pattern_search(tweets: DataFrame, pattern: str) -> DataFrame:
    """Distinct tweets whose upper-cased raw text contains a substring matched
    by the upper-cased pattern ('%' any run, '_' one code point)."""
    upper_pattern = F.upper(F.lit(like_pattern(pattern)))
    matching = tweets.where(F.coalesce(F.like(F.upper("text"), upper_pattern), F.lit(False)))
    return keyword_records(matching)
