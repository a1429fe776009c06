"""Column expressions that clean and normalise tweet and feed text.

Every function takes and returns a ``Column`` built from Spark's own SQL
functions, so the work stays inside whole-stage code generation on the
executors.  The regular expressions are written for Java's engine; they use
explicit character classes instead of ``.`` and ``\\s`` because Java's ``.``
stops at CR and its ``\\s`` is ASCII only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link to delete before counting words: 'http://' (or 'htt://') up to the
# end of its line.  'https://' is not matched, so secure links survive as words.
LINK_LINE = r"http?://[^\n]*"
# A link as one token: 'http://' or 'https://' up to the next white space.
LINK_TOKEN = r"https?://[^\t-\r\x1c-\x20\x85\p{Z}]+"
# Punctuation that becomes a space before words are split: ! " # ' ( ) , . / : ? @ \ - and the digits.
WORD_PUNCTUATION = r"[!\"#'(),./0-9:?@\\-]"
# Unicode white space, as a run: the separators of words.
WHITE_SPACE_RUN = r"[\t-\r\x1c-\x20\x85\p{Z}]+"
# An HTML anchor around a client name, as in '<a href="...">Client</a>'.
ANCHOR = r"<a href=[^\n]+>([^\n]+)</a>"
# A markup tag that sits on one line.
TAG = r"<[^>\n]*>"
# The value of a src attribute in an img tag, quotes included; other attributes are
# read over whole, so that 'src=' inside a value is not taken for one.
IMAGE_SOURCE = (
    r"""(?i)<img(?=[\s/])(?:[^>"'\s]+|\s+|"[^"]*"|'[^']*')*?(?<=[\s"'/])src\s*=\s*("[^"]+"|'[^']+'|[^\s"'>]+)"""
)
# The first 'day month year' of a feed date, as in 'Mon, 01 Dec 2014 23:30:00 GMT'.
DAY_MONTH_YEAR = r"(\d{1,2} [A-Za-z]{3} \d{4})"

MILLIS_PER_DAY = 86_400_000
EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Tweet and item text as stored: both quote marks, LF, tab and CR become
    spaces, then one left-to-right pass turns each pair of spaces into one
    (a run of k spaces becomes ceil(k/2)).  No trimming; null stays null."""
    spaced = F.translate(_col(c), "\"'\n\t\r", "     ")
    return F.replace(spaced, F.lit("  "), F.lit(" "))


def clean_feed_text(c: Column | str) -> Column:
    """Feed titles and descriptions: both quote marks, LF and tab become
    spaces.  CR stays, runs of spaces stay, null stays null."""
    return F.translate(_col(c), "\"'\n\t", "    ")


def normalize_words(c: Column | str, links: str = "line") -> Column:
    """Text prepared for word counting: links deleted, quote marks and line
    breaks spaced, lower-cased, punctuation and digits spaced.

    ``links="line"`` deletes from 'http://' (or 'htt://') to the end of its
    line, as the statistics always have; ``links="token"`` deletes just the
    link itself, secure links included."""
    if links not in ("line", "token"):
        raise ValueError("links must be 'line' or 'token'")
    no_links = F.regexp_replace(_col(c), LINK_LINE if links == "line" else LINK_TOKEN, "")
    spaced = F.translate(no_links, "\"'\n\t\r", "     ")
    return F.regexp_replace(F.lower(spaced), WORD_PUNCTUATION, " ")


def tokenize(c: Column | str) -> Column:
    """Split on runs of Unicode white space; no empty tokens."""
    return F.array_remove(F.split(_col(c), WHITE_SPACE_RUN), "")


def word_tokens(c: Column | str, links: str = "line") -> Column:
    """The words of a text, as the word statistics count them."""
    return tokenize(normalize_words(c, links))


def client_name(c: Column | str) -> Column:
    """The posting client: an HTML anchor is replaced by its label; any other
    text, such as 'web', is kept as it is."""
    return F.regexp_replace(_col(c), ANCHOR, "$1")


def strip_tags(c: Column | str) -> Column:
    """Delete markup tags that sit on one line, adding no space."""
    return F.regexp_replace(_col(c), TAG, "")


def image_source(c: Column | str) -> Column:
    """The first src of an image in HTML text that is not empty, as written, or null."""
    value = F.regexp_extract(_col(c), IMAGE_SOURCE, 1)
    quoted = value.startswith('"') | value.startswith("'")
    return F.nullif(F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).otherwise(value), F.lit(""))


def feed_date(c: Column | str) -> Column:
    """The calendar date written in a feed date: the first 'day month year'
    (one- or two-digit day, English month abbreviation in any case, four-digit
    year).  Weekday, time and offset are ignored.  Null when the text has no
    such date or the date is impossible, such as 31 Feb."""
    found = F.regexp_extract(_col(c), DAY_MONTH_YEAR, 1)
    return F.try_to_date(found, "d MMM yyyy")


def utc_day(millis: Column | str) -> Column:
    """Epoch milliseconds to the UTC calendar day as 'yyyy-MM-dd'.  Pure
    integer arithmetic, so it does not depend on the session time zone."""
    m = _col(millis)
    days = ((m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_date(millis: Column | str) -> Column:
    """Epoch milliseconds to the UTC calendar date (a DATE)."""
    m = _col(millis)
    days = ((m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_wall_clock(millis: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock TIMESTAMP_NTZ, independent of
    the session time zone."""
    epoch = F.lit(EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _col(millis), epoch)


def zoned_day(millis: Column | str, zone: str = "UTC") -> Column:
    """Epoch milliseconds to the calendar day in an IANA zone (daylight-saving
    rules included) as 'yyyy-MM-dd', independent of the session time zone."""
    if zone == "UTC":
        return utc_day(millis)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(millis))
    return F.to_date(local).cast("string")


def tweet_url(screen_name: Column | str, tweet_id: Column | str) -> Column:
    """Permalink of a tweet: https://twitter.com/{screen name}/status/{id}."""
    return F.concat(
        F.lit("https://twitter.com/"), _col(screen_name), F.lit("/status/"), _col(tweet_id).cast("string")
    )


def html_escape(c: Column | str) -> Column:
    """Escape '&', '<', '>' and '"' for HTML, '&' first."""
    out = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def tsv_value(c: Column | str, null_value: str = "") -> Column:
    """A value as one tab-separated field: tab, CR and LF become spaces and
    null becomes ``null_value`` (the empty string unless asked otherwise)."""
    return F.coalesce(F.translate(_col(c).cast("string"), "\t\r\n", "   "), F.lit(null_value))


def upper_contains(text: Column | str, word: Column | str) -> Column:
    """Case-insensitive literal substring test by full Unicode upper-casing
    ('ß' matches 'SS').  Null text never matches."""
    w = F.lit(word) if isinstance(word, str) else word
    return F.coalesce(F.upper(_col(text)).contains(F.upper(w)), F.lit(False))
