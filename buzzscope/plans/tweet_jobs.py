"""Tweet jobs over a data folder: each function takes the session and the
folder holding the stored tables and returns the job's result DataFrame.

The ``*_SQL`` constants state in DuckDB SQL what the job returns; tests run
them over the same tables and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.functions.text import tsv_value
from buzzscope.operators import collector
from buzzscope.operators import tweets as ops
from buzzscope.plans.sql import CLEAN, TWEET_RECORDS_CTE, UPPER, UTC_DAY, stat_items_cte, stats_select
from buzzscope.sources import tables
from buzzscope.schemas import PROFILE_COLUMNS
from buzzscope.sources.tweets import (
    path_collection,
    path_file_date,
    scan_tweet_lines,
    select_period,
    select_period_lines,
)
from buzzscope.sources.tweets import tweet_json_rejects as line_rejects


def top_hashtags(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty most frequent case-folded hashtags of the whole collection."""
    return ops.top_hashtags(tables.tweets(spark, root), k=k)


TOP_HASHTAGS_SQL = f"""
WITH {TWEET_RECORDS_CTE},
tags AS (SELECT lower(h) AS item FROM (SELECT unnest(hashtags) AS h FROM records)),
counts AS (
  SELECT item, count(*) AS n FROM tags WHERE item IS NOT NULL AND length(item) >= 3
  GROUP BY item HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, lower(item), item) AS BIGINT) AS rank, item, n
FROM counts QUALIFY rank <= 20
"""


def distinct_tweets(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated tweet records, flattened to their analysis fields."""
    return ops.distinct_records(tables.tweets(spark, root))


DISTINCT_TWEETS_SQL = f"WITH {TWEET_RECORDS_CTE} SELECT * FROM records"


def tweet_stats(spark: SparkSession, root: str, min_occurs: int = 2) -> DataFrame:
    """The nine frequency tables of the whole collection in long form."""
    return ops.tweet_stats(tables.tweets(spark, root), min_occurs=min_occurs)


TWEET_STATS_SQL = f"WITH {TWEET_RECORDS_CTE}, {stat_items_cte()} {stats_select()}"


def stats_by_collection(spark: SparkSession, root: str, min_occurs: int = 2) -> DataFrame:
    """The nine tables for every collection at once, each collection counted
    as its own run."""
    return ops.tweet_stats(tables.tweets(spark, root), min_occurs=min_occurs, by=("collection",))


STATS_BY_COLLECTION_SQL = (
    "WITH "
    + TWEET_RECORDS_CTE.replace("SELECT DISTINCT", "SELECT DISTINCT collection,")
    + ", "
    + stat_items_cte(by="collection")
    + stats_select(by="collection")
)


def report_sql(by: str = "") -> str:
    """SQL ranking the statistics view ``stats`` as the report tables do."""
    b = f"{by}, " if by else ""
    part = f"PARTITION BY {b}dimension"
    return f"""
SELECT {b}dimension, CAST(rank AS BIGINT) AS rank, item, n FROM (
  SELECT *, row_number() OVER ({part} ORDER BY n DESC, lower(item), item) AS rank FROM stats
  WHERE dimension IN ('hashtags', 'users_mentions', 'users', 'reply_to_user', 'sources', 'langs'))
WHERE rank <= 20
UNION ALL
SELECT {b}dimension, CAST(rank AS BIGINT), item, n FROM (
  SELECT *, row_number() OVER ({part} ORDER BY n DESC, lower(item), item) AS rank FROM stats
  WHERE dimension = 'media')
WHERE rank <= 6
UNION ALL
SELECT {b}dimension, CAST(row_number() OVER ({part} ORDER BY item) AS BIGINT), item, n FROM stats
WHERE dimension = 'tweets_by_day'
"""


def tweet_report_tables(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Ranked tables behind the tweet report."""
    return ops.report_tables(tweet_stats(spark, root), top=top)


TWEET_REPORT_TABLES_SQL = f"WITH {TWEET_RECORDS_CTE}, {stat_items_cte()}, stats AS ({stats_select()}) {report_sql()}"


def collection_report_tables(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The tweet report tables of every listed collection in one job.  Rows of
    unlisted collections are dropped by a semi join against the (small,
    fixed) collection list, which Spark may broadcast after measuring it."""
    listed = tables.collections(spark, root).select("collection")
    tw = tables.tweets(spark, root).join(listed, "collection", "left_semi")
    stats = ops.tweet_stats(tw, by=("collection",))
    return ops.report_tables(stats, top=top, by=("collection",))


COLLECTION_REPORT_TABLES_SQL = (
    "WITH "
    + TWEET_RECORDS_CTE.replace("SELECT DISTINCT", "SELECT DISTINCT collection,").replace(
        "FROM tweets", "FROM tweets WHERE collection IN (SELECT collection FROM collections)"
    )
    + ", "
    + stat_items_cte(by="collection")
    + ", stats AS ("
    + stats_select(by="collection")
    + ")"
    + report_sql(by="collection")
)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Latest profile of every author (the users_details dataset)."""
    return ops.latest_profiles(tables.tweets(spark, root))


_PROFILE_ROWS = """
SELECT id AS tweet_id, "user".id AS user_id, "user".name AS name, "user".screenName AS screen_name,
  "user".location AS location, "user".description AS description, "user".followersCount AS followers,
  "user".friendsCount AS friends, "user".favouritesCount AS favourites, "user".statusesCount AS statuses,
  "user".lang AS lang, "user".biggerProfileImageURLHttps AS image_url
FROM tweets WHERE "user".id IS NOT NULL"""

USER_PROFILES_SQL = f"""
WITH p AS ({_PROFILE_ROWS})
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY
  tweet_id DESC NULLS LAST, name DESC NULLS LAST, screen_name DESC NULLS LAST, location DESC NULLS LAST,
  description DESC NULLS LAST, followers DESC NULLS LAST, friends DESC NULLS LAST, favourites DESC NULLS LAST,
  statuses DESC NULLS LAST, lang DESC NULLS LAST, image_url DESC NULLS LAST) = 1
"""


def tweet_texts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every distinct tweet with its author and id."""
    return ops.tweet_texts(tables.tweets(spark, root))


TWEET_TEXTS_SQL = f"""
SELECT {CLEAN.format(c='text')} AS text, screen_name, tweet_id FROM (
  SELECT DISTINCT "user".screenName AS screen_name, id AS tweet_id, text FROM tweets)
"""


def entity_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every hashtag, mention and image entry of every distinct record."""
    return ops.entity_occurrences(tables.tweets(spark, root))


ENTITY_OCCURRENCES_SQL = f"""
WITH {TWEET_RECORDS_CTE}
SELECT tweet_id, 'hashtag' AS kind, CAST(generate_subscripts(hashtags, 1) - 1 AS INTEGER) AS pos,
       unnest(hashtags) AS value FROM records
UNION ALL
SELECT tweet_id, 'mention', CAST(generate_subscripts(mentions, 1) - 1 AS INTEGER), unnest(mentions) FROM records
UNION ALL
SELECT tweet_id, 'media', CAST(generate_subscripts(media, 1) - 1 AS INTEGER), unnest(media) FROM records
"""


def hashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily occurrences of each case-folded hashtag."""
    return ops.hashtag_daily_counts(tables.tweets(spark, root))


HASHTAG_DAILY_COUNTS_SQL = f"""
WITH {TWEET_RECORDS_CTE}
SELECT day, lower(h) AS hashtag, count(*) AS n FROM (
  SELECT {UTC_DAY.format(c='created_at')} AS day, unnest(hashtags) AS h FROM records WHERE created_at IS NOT NULL)
WHERE h IS NOT NULL GROUP BY ALL
"""


def author_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per author screen name and posting day."""
    return ops.author_daily_counts(tables.tweets(spark, root))


AUTHOR_DAILY_COUNTS_SQL = f"""
WITH {TWEET_RECORDS_CTE}
SELECT {UTC_DAY.format(c='created_at')} AS day, screen_name, count(*) AS n FROM records
WHERE created_at IS NOT NULL AND screen_name IS NOT NULL GROUP BY ALL
"""


def tweets_by_day_in_zone(spark: SparkSession, root: str, zone: str = "UTC", min_occurs: int = 2) -> DataFrame:
    """Distinct records per calendar day in a chosen time zone."""
    return ops.tweets_by_day_in_zone(tables.tweets(spark, root), zone=zone, min_occurs=min_occurs)


TWEETS_BY_DAY_IN_ZONE_SQL = f"""
WITH {TWEET_RECORDS_CTE}
SELECT {UTC_DAY.format(c='created_at')} AS day, count(*) AS n FROM records
WHERE created_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""


def collection_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Tweets found in more than one collection."""
    return ops.collection_overlap(tables.tweets(spark, root))


COLLECTION_OVERLAP_SQL = """
SELECT id AS tweet_id, count(*) AS n_collections, list_sort(list(collection)) AS collections
FROM (SELECT DISTINCT id, collection FROM tweets) GROUP BY id HAVING count(*) >= 2
"""


def late_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Records by collection and days between posting and file day."""
    return ops.late_tweets(tables.tweets(spark, root))


LATE_TWEETS_SQL = """
SELECT collection, CAST(file_date - CAST(epoch_ms(c) AS DATE) AS INTEGER) AS lag_days, count(*) AS n
FROM (SELECT id, collection, file_date, min(createdAt) AS c FROM tweets WHERE createdAt IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: raw rows, distinct records and distinct tweets."""
    return ops.duplicate_records(tables.tweets(spark, root))


DUPLICATE_RECORDS_SQL = (
    "WITH "
    + TWEET_RECORDS_CTE.replace("SELECT DISTINCT", "SELECT DISTINCT collection,")
    + """
SELECT r.collection, r.rows, d.records, i.tweets FROM
  (SELECT collection, count(*) AS rows FROM tweets GROUP BY ALL) r
  JOIN (SELECT collection, count(*) AS records FROM records GROUP BY ALL) d USING (collection)
  JOIN (SELECT collection, count(DISTINCT id) AS tweets FROM tweets GROUP BY ALL) i USING (collection)
"""
)


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct profile version with the span of tweets carrying it."""
    return ops.user_profile_history(tables.tweets(spark, root))


USER_PROFILE_HISTORY_SQL = f"""
SELECT user_id, name, screen_name, location, description, lang, image_url,
  min(tweet_id) AS first_tweet_id, max(tweet_id) AS last_tweet_id, count(*) AS rows
FROM ({_PROFILE_ROWS}) GROUP BY user_id, name, screen_name, location, description, lang, image_url
"""


def profile_changes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Authors changing a profile field, per file day and field."""
    return ops.profile_changes_by_day(tables.tweets(spark, root))


PROFILE_CHANGES_BY_DAY_SQL = """
WITH r AS (
  SELECT "user".id AS user_id, id AS tweet_id, file_date, "user".name AS name, "user".screenName AS screen_name,
    "user".location AS location, "user".description AS description, "user".lang AS lang,
    "user".biggerProfileImageURLHttps AS image_url
  FROM tweets WHERE "user".id IS NOT NULL),
v AS (
  SELECT user_id, name, screen_name, location, description, lang, image_url,
    min(struct_pack(t := tweet_id, d := file_date)) AS first
  FROM r GROUP BY ALL),
w AS (
  SELECT user_id, first.d AS file_date,
    lag(first) OVER u IS NOT NULL AS has_previous,
    name IS DISTINCT FROM lag(name) OVER u AS c_name,
    screen_name IS DISTINCT FROM lag(screen_name) OVER u AS c_screen_name,
    location IS DISTINCT FROM lag(location) OVER u AS c_location,
    description IS DISTINCT FROM lag(description) OVER u AS c_description,
    lang IS DISTINCT FROM lag(lang) OVER u AS c_lang,
    image_url IS DISTINCT FROM lag(image_url) OVER u AS c_image_url
  FROM v WINDOW u AS (PARTITION BY user_id ORDER BY first)),
f AS (
  SELECT user_id, file_date, 'name' AS field FROM w WHERE has_previous AND c_name
  UNION ALL SELECT user_id, file_date, 'screen_name' FROM w WHERE has_previous AND c_screen_name
  UNION ALL SELECT user_id, file_date, 'location' FROM w WHERE has_previous AND c_location
  UNION ALL SELECT user_id, file_date, 'description' FROM w WHERE has_previous AND c_description
  UNION ALL SELECT user_id, file_date, 'lang' FROM w WHERE has_previous AND c_lang
  UNION ALL SELECT user_id, file_date, 'image_url' FROM w WHERE has_previous AND c_image_url)
SELECT file_date, field, count(DISTINCT user_id) AS users FROM f GROUP BY ALL
"""


def screen_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Users seen under more than one screen name."""
    return ops.screen_name_changes(tables.tweets(spark, root))


SCREEN_NAME_CHANGES_SQL = """
WITH r AS (SELECT "user".id AS user_id, "user".screenName AS name, id AS tweet_id FROM tweets
           WHERE "user".id IS NOT NULL AND "user".screenName IS NOT NULL),
n AS (SELECT user_id, name, min(tweet_id) AS first_id, max(tweet_id) AS last_id FROM r GROUP BY ALL)
SELECT user_id, count(*) AS n_names, list(name ORDER BY first_id, name) AS names,
  arg_max(name, struct_pack(l := last_id, n := name)) AS last_name
FROM n GROUP BY user_id HAVING count(*) >= 2
"""


def reply_edges(spark: SparkSession, root: str) -> DataFrame:
    """Reply counts between author and target screen names."""
    return ops.reply_edges(tables.tweets(spark, root))


REPLY_EDGES_SQL = f"""
WITH {TWEET_RECORDS_CTE}
SELECT screen_name AS author, in_reply_to AS target, count(*) AS n FROM records
WHERE screen_name IS NOT NULL AND in_reply_to IS NOT NULL GROUP BY ALL
"""


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    """Mention counts between author and mentioned screen names."""
    return ops.mention_edges(tables.tweets(spark, root))


MENTION_EDGES_SQL = f"""
WITH {TWEET_RECORDS_CTE}
SELECT author, mentioned, count(*) AS n FROM (
  SELECT screen_name AS author, unnest(mentions) AS mentioned FROM records WHERE screen_name IS NOT NULL)
WHERE mentioned IS NOT NULL GROUP BY ALL
"""


def hashtag_pairs(spark: SparkSession, root: str, min_occurs: int = 2) -> DataFrame:
    """Records carrying each pair of case-folded hashtags."""
    return ops.hashtag_pairs(tables.tweets(spark, root), min_occurs=min_occurs)


HASHTAG_PAIRS_SQL = f"""
WITH {TWEET_RECORDS_CTE},
sets AS (SELECT row_number() OVER () AS rid, list_distinct(list_transform(hashtags, lambda h: lower(h))) AS tags
         FROM records),
tags AS (SELECT rid, unnest(tags) AS tag FROM sets)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM tags a JOIN tags b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY ALL HAVING count(*) >= 2
"""


def tweet_items(spark: SparkSession, root: str) -> DataFrame:
    """All distinct tweets in the unified item form."""
    return ops.tweet_items(tables.tweets(spark, root))


_KEYWORD_RECORDS = """SELECT DISTINCT createdAt AS created_at, "user".screenName AS screen_name, id AS tweet_id, text
FROM tweets"""

TWEET_ITEMS_SQL = f"""
SELECT {UTC_DAY.format(c='created_at')} AS day, 'twitter/' || screen_name AS source,
  'https://twitter.com/' || screen_name || '/status/' || CAST(tweet_id AS VARCHAR) AS link,
  {CLEAN.format(c='text')} AS text
FROM ({_KEYWORD_RECORDS})
"""


def tweet_digest(spark: SparkSession, root: str) -> DataFrame:
    """One HTML link line per distinct tweet text."""
    return ops.tweet_digest(tables.tweets(spark, root))


def _escape_sql(c: str) -> str:
    return (
        f"replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(34), '&quot;')"
    )


TWEET_DIGEST_SQL = f"""
SELECT '<a href=' || chr(34) || 'https://twitter.com/' || coalesce({_escape_sql('sn')}, '') || '/status/'
  || CAST(tweet_id AS VARCHAR) || chr(34) || '>' || coalesce({_escape_sql('sn')}, '') || '</a>: '
  || coalesce({_escape_sql(CLEAN.format(c='text'))}, '') AS html
FROM (SELECT DISTINCT "user".screenName AS sn, id AS tweet_id, text FROM tweets)
"""


def first_watch_word(spark: SparkSession, root: str) -> str:
    """The watched word with the least id: the keyword the one-word searches
    use when none is given."""
    row = tables.watch_words(spark, root).orderBy("word_id").select("word").first()
    if row is None:
        raise ValueError("the watch list is empty; give a keyword")
    return row["word"]


def tweets_matching_keyword(spark: SparkSession, root: str, word: str | None = None) -> DataFrame:
    """Distinct tweets whose raw text contains a keyword, ignoring case."""
    w = first_watch_word(spark, root) if word is None else word
    return ops.tweets_matching_keyword(tables.tweets(spark, root), w)


_FIRST_WORD = "(SELECT word FROM watch_words ORDER BY word_id LIMIT 1)"

TWEETS_MATCHING_KEYWORD_SQL = f"""
SELECT DISTINCT createdAt AS created_at, "user".screenName AS screen_name, id AS tweet_id, text FROM tweets
WHERE strpos({UPPER.format(c='text')}, {UPPER.format(c=_FIRST_WORD)}) > 0
"""

DEFAULT_PATTERN = "tram%line"


def keyword_pattern_search(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Tweets whose text matches a search pattern with '%' and '_' wildcards."""
    return ops.keyword_pattern_search(tables.tweets(spark, root), pattern)


KEYWORD_PATTERN_SEARCH_SQL = f"""
SELECT DISTINCT createdAt AS created_at, "user".screenName AS screen_name, id AS tweet_id, text FROM tweets
WHERE regexp_matches({UPPER.format(c='text')}, '(?s)TRAM.*LINE')
"""


def default_collection(spark: SparkSession, root: str) -> str:
    """The first listed collection by name: the collection the scheduled
    one-collection jobs use when none is given."""
    row = tables.collections(spark, root).orderBy("collection").select("collection").first()
    if row is None:
        raise ValueError("the collection list is empty; give a collection")
    return row["collection"]


def latest_month(spark: SparkSession, root: str, collection: str) -> str:
    """The newest file month of a collection, as 'yyyy-MM'."""
    tw = tables.tweets(spark, root).where(F.col("collection") == collection)
    row = tw.select(F.date_format(F.max("file_date"), "yyyy-MM").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError(f"collection {collection!r} has no rows")
    return row["m"]


def period_tweets(spark: SparkSession, root: str, collection: str | None = None, period: str | None = None):
    """One collection's records for a file day or month, as stored."""
    c = default_collection(spark, root) if collection is None else collection
    p = latest_month(spark, root, c) if period is None else period
    tw = select_period(tables.tweets(spark, root), c, p)
    return tw.select("id", "createdAt", "text", F.col("user.id").alias("user_id"), "collection", "file_date")


PERIOD_TWEETS_SQL = """
WITH c AS (SELECT min(collection) AS c FROM collections),
p AS (SELECT strftime(max(file_date), '%Y-%m') AS m FROM tweets WHERE collection = (SELECT c FROM c))
SELECT id, createdAt, text, "user".id AS user_id, collection, file_date FROM tweets
WHERE collection = (SELECT c FROM c) AND strftime(file_date, '%Y-%m') = (SELECT m FROM p)
"""


def counts_tsv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The frequency datasets as the tab-separated lines written to storage."""
    stats = tweet_stats(spark, root)
    return stats.select(
        F.col("dimension").alias("dataset"),
        F.concat(F.col("n").cast("string"), F.lit("\t"), tsv_value("item")).alias("line"),
    )


COUNTS_TSV_LINES_SQL = f"""
WITH {TWEET_RECORDS_CTE}, {stat_items_cte()}, stats AS ({stats_select()})
SELECT dimension AS dataset,
  CAST(n AS VARCHAR) || chr(9) || translate(item, chr(9) || chr(13) || chr(10), '   ') AS line
FROM stats
"""


def profiles_tsv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The latest profiles as tab-separated users_details lines."""
    p = user_profiles(spark, root)
    return p.select("user_id", F.concat_ws("\t", *[tsv_value(c) for c in PROFILE_COLUMNS]).alias("line"))


PROFILES_TSV_LINES_SQL = f"""
WITH p AS ({USER_PROFILES_SQL})
SELECT user_id, concat_ws(chr(9), {", ".join(
    f"coalesce(translate(CAST({c} AS VARCHAR), chr(9) || chr(13) || chr(10), '   '), '')"
    for c in ("tweet_id", "user_id", "name", "screen_name", "location", "description", "followers", "friends",
              "favourites", "statuses", "lang", "image_url"))}) AS line
FROM p
"""


def tweet_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Collected tweet lines that are not valid records under the fixed schema."""
    return line_rejects(tables.tweet_json(spark, root))


def raw_period_lines(spark: SparkSession, root: str, collection: str | None = None, period: str | None = None):
    """The collected tweet lines of one collection and one file day or month,
    selected by file path.  By default: the first listed collection and the
    newest file day found among its lines."""
    lines = tables.tweet_json(spark, root)
    c = default_collection(spark, root) if collection is None else collection
    if period is None:
        own = lines.where(path_collection("file_path") == c)
        row = own.select(F.max(path_file_date("file_path")).alias("d")).first()
        if row is None or row["d"] is None:
            raise ValueError(f"collection {c!r} has no lines")
        period = str(row["d"])
    return select_period_lines(lines, c, period)


RAW_PERIOD_LINES_SQL = r"""
WITH c AS (SELECT min(collection) AS c FROM collections),
l AS (SELECT file_path, line,
        regexp_extract(file_path, '(?:^|/)(?:searches|timelines)/(.+)/(\d{4})/(\d{2})/(\d{2})\.gz$', 1) AS coll,
        regexp_extract(file_path, '(?:^|/)(?:searches|timelines)/(.+)/(\d{4})/(\d{2})/(\d{2})\.gz$', 2) || '-' ||
        regexp_extract(file_path, '(?:^|/)(?:searches|timelines)/(.+)/(\d{4})/(\d{2})/(\d{2})\.gz$', 3) || '-' ||
        regexp_extract(file_path, '(?:^|/)(?:searches|timelines)/(.+)/(\d{4})/(\d{2})/(\d{2})\.gz$', 4) AS day
      FROM tweet_json),
d AS (SELECT max(day) AS d FROM l WHERE coll = (SELECT c FROM c) AND day <> '--')
SELECT file_path, line FROM l WHERE coll = (SELECT c FROM c) AND day = (SELECT d FROM d)
"""


def raw_tweet_stats(spark: SparkSession, root: str, min_occurs: int = 2) -> DataFrame:
    """The nine frequency tables computed straight from the raw collected
    JSON lines: valid lines are read with the fixed schema (malformed ones
    are left to the quarantine) and counted like the stored tweets."""
    return ops.tweet_stats(scan_tweet_lines(tables.tweet_json(spark, root)), min_occurs=min_occurs)


def collection_health(spark: SparkSession, root: str) -> DataFrame:
    """What each collected folder's file held per day, and the days without one."""
    return collector.collection_health(tables.tweet_json(spark, root))
