"""Raw feed lines: one XML element per text line of a daily feed file.

Reading an item needs a strict XML parser: a line counts only when it is
exactly one well-formed element (no bare '&', no undefined entity, no text
after the root, not a lone declaration or comment).  Spark's built-in XML
functions are lenient on these points, so the check and the field
extraction run as one Arrow-batched pandas UDF over the standard library's
expat parser.  Everything after it (cleaning, dates, counts) is Spark
expressions, and lines are deduplicated before they are parsed.
"""

from __future__ import annotations

import os
import re
import sys
import xml.etree.ElementTree as ElementTree
from xml.parsers.expat import errors as expat_errors

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzscope.schemas import FEED_FIELDS

PARSED_ITEM = T.StructType(
    [T.StructField("valid", T.BooleanType(), False)] + [T.StructField(f, T.StringType()) for f in FEED_FIELDS]
)

_XML_SPACE = " \t\r\n"
# An opening tag of an element, as opposed to a declaration or a comment.
_STARTED_ELEMENT = re.compile(r"<[A-Za-z_]")

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_item(line: str | None) -> tuple:
    """(valid, title, link, description, pubDate, rss_source, rss_language,
    rss_category) of one raw line.  A field is the full text of the root's
    first direct child of that name, entities decoded and CDATA unwrapped;
    a missing or empty child gives ''."""
    if line is None:
        return (False,) + (None,) * len(FEED_FIELDS)
    try:
        root = ElementTree.fromstring(line.strip(_XML_SPACE))
    except ElementTree.ParseError:
        return (False,) + (None,) * len(FEED_FIELDS)
    values = []
    for name in FEED_FIELDS:
        child = root.find(name)
        values.append("" if child is None else "".join(child.itertext()))
    return (True, *values)


@F.pandas_udf(PARSED_ITEM)
def parse_feed_line(lines: pd.Series) -> pd.DataFrame:
    """Vectorized wrapper of ``read_item`` over an Arrow batch of lines."""
    rows = [read_item(v) for v in lines]
    return pd.DataFrame(rows, columns=["valid", *FEED_FIELDS])


def reject_reason(line: str | None) -> str | None:
    """Why a raw line is not one well-formed XML element, in the parser's
    words ('junk after document element', 'undefined entity', ...); 'blank'
    for an empty line, 'truncated element' for a started element that never
    ends; None for a valid line."""
    if line is None or line.strip(_XML_SPACE) == "":
        return "blank"
    try:
        ElementTree.fromstring(line.strip(_XML_SPACE))
    except ElementTree.ParseError as err:
        message = expat_errors.messages.get(err.code, "not well-formed")
        if message == "no element found" and _STARTED_ELEMENT.search(line):
            return "truncated element"
        return message
    return None


@F.pandas_udf(T.StringType())
def feed_line_problem(lines: pd.Series) -> pd.Series:
    """Vectorized wrapper of ``reject_reason`` over an Arrow batch of lines."""
    return pd.Series([reject_reason(v) for v in lines])


def read_feed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan daily feed files (text, gzip included) as (file_date, line); the
    file day comes from the path 'YYYY/MM/DD.gz'."""
    df = spark.read.text(paths)
    path = F.col("_metadata.file_path")
    pattern = r"(\d{4})/(\d{2})/(\d{2})\.gz$"
    day = F.concat_ws(
        "-", F.regexp_extract(path, pattern, 1), F.regexp_extract(path, pattern, 2), F.regexp_extract(path, pattern, 3)
    )
    return df.select(F.try_to_date(day, "yyyy-MM-dd").alias("file_date"), F.col("value").alias("line"))


def feed_day_path(root: str, day: str) -> str:
    """Path of the feed file of day 'yyyy-MM-dd' under ``root``."""
    y, m, d = day.split("-")
    return os.path.join(root, y, m, f"{d}.gz")


def read_feed_day(spark: SparkSession, root: str, day: str | None = None, today=None) -> DataFrame:
    """Scan the raw feed file of one day, 'yyyy-MM-dd' (default: the day
    before ``today``, itself defaulting to the current date)."""
    import datetime as dt

    if day is None:
        base = dt.date.today() if today is None else dt.date.fromisoformat(str(today))
        day = str(base - dt.timedelta(days=1))
    return read_feed_files(spark, feed_day_path(root, day))


# The parse is deterministic, but declaring it otherwise keeps Catalyst from
# copying it into filters pushed below the line distinct, which would parse
# every raw line and then every distinct line again.
_parse_once = parse_feed_line.asNondeterministic()


def parse_items(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the struct column ``item`` (valid flag and raw fields) to lines;
    each row is parsed exactly once."""
    return lines.withColumn("item", _parse_once(F.col(line_col)))


def valid(item: Column | str = "item") -> Column:
    c = F.col(item) if isinstance(item, str) else item
    return c.getField("valid")
