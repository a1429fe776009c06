"""Shared pieces of the SQL that states what each job returns.

The statements are written for DuckDB over the stored tables registered as
views under their own names; tests run them next to the Spark jobs and
compare the results.  These fragments spell out the common steps once.
"""

# The distinct tweet records over the ten analysis fields.
TWEET_RECORDS_CTE = r"""
records AS (
  SELECT DISTINCT
    createdAt AS created_at,
    "user".screenName AS screen_name,
    id AS tweet_id,
    text,
    source,
    lang,
    inReplyToScreenName AS in_reply_to,
    list_transform(hashtagEntities, lambda x: x.text) AS hashtags,
    list_transform(userMentionEntities, lambda x: x.screenName) AS mentions,
    list_transform(mediaEntities, lambda x: x.mediaURLHttps) AS media
  FROM tweets
)"""

# UTC day of epoch milliseconds.
UTC_DAY = "strftime(epoch_ms({c}), '%Y-%m-%d')"

# Words of a text: links to end of line deleted, quotes and line breaks spaced,
# lower-cased, punctuation and digits spaced, split on Unicode white space.
WORDS = (
    r"list_filter(regexp_split_to_array(regexp_replace(lower(translate("
    r"regexp_replace({c}, 'http?://[^\n]*', '', 'g'), chr(34) || chr(39) || chr(10) || chr(9) || chr(13),"
    r" '     ')), '[!' || chr(34) || '#' || chr(39) || '(),./0-9:?@\\-]', ' ', 'g'),"
    r" '[\t-\r\x1c-\x20\x85\p{{Z}}]+'), lambda x: x <> '')"
)

# Client name: an HTML anchor replaced by its label.
CLIENT = r"regexp_replace({c}, '<a href=[^\n]+>([^\n]+)</a>', '\1', 'g')"

# Cleaned text: quotes and line breaks spaced, then each pair of spaces made one.
CLEAN = r"replace(translate({c}, chr(34) || chr(39) || chr(10) || chr(9) || chr(13), '     '), '  ', ' ')"

# Upper-casing as Spark does it for the keyword match: 'ß' becomes 'SS'.
UPPER = "upper(replace({c}, 'ß', 'ss'))"


def stat_items_cte(records: str = "records", by: str = "") -> str:
    """(by, dimension, item) per occurrence of the nine tweet dimensions."""
    b = f"{by}, " if by else ""
    return f"""
items AS (
  SELECT {b}'tweets_by_day' AS dimension, {UTC_DAY.format(c='created_at')} AS item FROM {records}
  UNION ALL SELECT {b}'hashtags', lower(h) FROM (SELECT {b}unnest(hashtags) AS h FROM {records})
  UNION ALL SELECT {b}'langs', lang FROM {records}
  UNION ALL SELECT {b}'reply_to_user', in_reply_to FROM {records}
  UNION ALL SELECT {b}'sources', {CLIENT.format(c='source')} FROM {records}
  UNION ALL SELECT {b}'words', w FROM (SELECT {b}unnest({WORDS.format(c='text')}) AS w FROM {records})
  UNION ALL SELECT {b}'users_mentions', m FROM (SELECT {b}unnest(mentions) AS m FROM {records})
  UNION ALL SELECT {b}'media', m FROM (SELECT {b}unnest(media) AS m FROM {records})
  UNION ALL SELECT {b}'users', screen_name FROM {records}
)"""


def stats_select(by: str = "", min_occurs: int = 2) -> str:
    b = f"{by}, " if by else ""
    return f"""
SELECT {b}dimension, item, count(*) AS n FROM items
WHERE item IS NOT NULL AND length(item) >= CASE WHEN dimension = 'langs' THEN 1 ELSE 3 END
GROUP BY {b}dimension, item HAVING count(*) >= {min_occurs}"""
