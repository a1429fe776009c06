"""Fixed schemas of the inputs and results.

Tweets are read with an explicit schema: it avoids an inference pass over
the raw files and keeps nested columns narrow, since Spark does not prune
fields inside arrays of structs.  The media 'sizes' map of the collected JSON
is left out on purpose: maps cannot take part in a distinct.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screenName", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("followersCount", T.LongType()),
        T.StructField("friendsCount", T.LongType()),
        T.StructField("favouritesCount", T.LongType()),
        T.StructField("statusesCount", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("biggerProfileImageURLHttps", T.StringType()),
    ]
)

HASHTAG = T.StructType([T.StructField("text", T.StringType())])
MENTION = T.StructType([T.StructField("screenName", T.StringType())])
MEDIA = T.StructType([T.StructField("mediaURLHttps", T.StringType())])

TWEET = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("createdAt", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("inReplyToScreenName", T.StringType()),
        T.StructField("user", USER),
        T.StructField("hashtagEntities", T.ArrayType(HASHTAG)),
        T.StructField("userMentionEntities", T.ArrayType(MENTION)),
        T.StructField("mediaEntities", T.ArrayType(MEDIA)),
    ]
)

# The JSON type every scalar field of a tweet record must have.  Keys are
# JSON paths; 'integer' and 'string' name the allowed JSON value kinds.
TWEET_SCALAR_KINDS = {
    "$.id": "integer",
    "$.createdAt": "integer",
    "$.text": "string",
    "$.source": "string",
    "$.lang": "string",
    "$.inReplyToScreenName": "string",
    "$.user.id": "integer",
    "$.user.name": "string",
    "$.user.screenName": "string",
    "$.user.location": "string",
    "$.user.description": "string",
    "$.user.followersCount": "integer",
    "$.user.friendsCount": "integer",
    "$.user.favouritesCount": "integer",
    "$.user.statusesCount": "integer",
    "$.user.lang": "string",
    "$.user.biggerProfileImageURLHttps": "string",
}

# Entity lists: JSON path of the list and the string field read from each element.
TWEET_ENTITY_FIELDS = {
    "$.hashtagEntities": "text",
    "$.userMentionEntities": "screenName",
    "$.mediaEntities": "mediaURLHttps",
}

# Children of a feed item that the jobs read.
FEED_FIELDS = ("title", "link", "description", "pubDate", "rss_source", "rss_language", "rss_category")

FREQUENCY = "item string, n bigint"
RANKED = "rank bigint, item string, n bigint"
LONG_FREQUENCY = "dimension string, item string, n bigint"
FEED_NEWS = (
    "language string, source string, category string, pub_date date, title string, link string, description string"
)
UNIFIED_ITEM = "day string, source string, link string, text string"
PROFILE = (
    "tweet_id bigint, user_id bigint, name string, screen_name string, location string, description string, "
    "followers bigint, friends bigint, favourites bigint, statuses bigint, lang string, image_url string"
)
PROFILE_COLUMNS = (
    "tweet_id",
    "user_id",
    "name",
    "screen_name",
    "location",
    "description",
    "followers",
    "friends",
    "favourites",
    "statuses",
    "lang",
    "image_url",
)

# Tweet frequency datasets, in the order the statistics job writes them.
TWEET_DIMENSIONS = (
    "tweets_by_day",
    "hashtags",
    "langs",
    "reply_to_user",
    "sources",
    "words",
    "users_mentions",
    "media",
    "users",
)
# Feed frequency datasets.
FEED_DIMENSIONS = ("language", "source", "category", "pubDate")
# Keyword search frequency datasets.
KEYWORD_DIMENSIONS = ("words", "days", "sources")
