"""Raw tweet line validation against a strict plain-Python check, over whole
tables and over hand-made lines (made up for the test)."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from buzzscope.plans import tweet_jobs
from tests.conftest import data_root, normalize

INTEGER_FIELDS = {"id", "createdAt"}
STRING_FIELDS = {"text", "source", "lang", "inReplyToScreenName"}
USER_INTEGERS = {"id", "followersCount", "friendsCount", "favouritesCount", "statusesCount"}
USER_STRINGS = {"name", "screenName", "location", "description", "lang", "biggerProfileImageURLHttps"}
ENTITIES = {"hashtagEntities": "text", "userMentionEntities": "screenName", "mediaEntities": "mediaURLHttps"}


def _int(v) -> bool:
    return v is None or (isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63)


def _str(v) -> bool:
    return v is None or isinstance(v, str)


def valid_record(line: str) -> bool:
    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(line, parse_constant=no_constants)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    if not all(_int(obj.get(k)) for k in INTEGER_FIELDS) or not all(_str(obj.get(k)) for k in STRING_FIELDS):
        return False
    user = obj.get("user")
    if user is not None:
        if not isinstance(user, dict):
            return False
        if not all(_int(user.get(k)) for k in USER_INTEGERS) or not all(_str(user.get(k)) for k in USER_STRINGS):
            return False
    for name, field in ENTITIES.items():
        value = obj.get(name)
        if value is None:
            continue
        if not isinstance(value, list):
            return False
        for e in value:
            if e is not None and (not isinstance(e, dict) or not _str(e.get(field))):
                return False
    return True


def blank(line: str) -> bool:
    return line.strip(" \t\r\n") == ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_tweet_stats_equal_stats_of_python_parsed_lines(spark, scale):
    from buzzscope.operators import tweets as ops
    from buzzscope.schemas import TWEET

    root = os.path.join(data_root(), scale)
    lines = duckdb.sql(f"SELECT line FROM '{root}/tweet_json.parquet'").fetchall()
    records = []
    for (line,) in lines:
        if blank(line) or not valid_record(line):
            continue
        obj = json.loads(line)
        user = obj.get("user")
        records.append(
            (
                obj.get("id"),
                obj.get("createdAt"),
                obj.get("text"),
                obj.get("source"),
                obj.get("lang"),
                obj.get("inReplyToScreenName"),
                None if user is None else tuple(user.get(f.name) for f in TWEET["user"].dataType.fields),
                *[
                    None if obj.get(name) is None else [None if e is None else (e.get(field),) for e in obj[name]]
                    for name, field in ENTITIES.items()
                ],
            )
        )
    parsed = spark.createDataFrame(records, TWEET)
    assert normalize(tweet_jobs.raw_tweet_stats(spark, root).collect()) == normalize(ops.tweet_stats(parsed).collect())


def _random_value(rng):
    kind = rng.randrange(9)
    return [
        lambda: rng.randrange(-(2**40), 2**40),
        lambda: 2**63 + rng.randrange(100),
        lambda: rng.choice([1.5, -0.25, 1e3, 2.0]),
        lambda: rng.choice(["x", "", "é\\n", "2026-03-01", "12"]),
        lambda: rng.choice([True, False]),
        lambda: None,
        lambda: [rng.randrange(5)],
        lambda: {"k": 1},
        lambda: [{"text": "a"}, None],
    ][kind]()
