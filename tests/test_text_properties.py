"""Column functions against the plain-Python rules on generated strings
built from the characters that matter (quotes, line breaks, Unicode spaces,
links, tags, digits, accented and Cyrillic letters)."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buzzscope.functions import text as T

PIECES = [
    "a", "B", "z", "é", "ß", "д", "Ж", "ら", " ", "  ", "\t", "\n", "\r", " ", "　", " ",
    '"', "'", "#", "@", "-", ".", "/", ":", "!", "?", "(", ")", ",", "\\", "_", ";", "&", "%",
    "0", "7", "http://x.example/p", "https://y.example/q", "htt://z", "<p>", "</a>", "<b\nx>", "<",
    ">", "Mon, 01 Dec 2014", " 3 MAR 2026 ", "31 Feb 2015", "12 Xyz 2014",
]

texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


def test_client_names(spark):
    # Made-up client strings for the test.
    cases = {
        '<a href="http://a.example" rel="nofollow">Web App</a>': "Web App",
        "web": "web",
        '<a href="x">A</a> and <a href="y">B</a>': "B",
        "before <a href=\"x\">Label</a> after": "before Label after",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.c for r in df.select("s", T.client_name("s").alias("c")).collect()}
    assert got == cases
