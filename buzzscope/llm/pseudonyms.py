"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IP addresses, dates,
e-mail addresses and secrets are found by pattern and validated.  Each is
then permuted within its own format by a keyed Feistel network: a card number
becomes another valid card number, a date another date.  The same value gives
the same pseudonym everywhere, so records stay linked across documents, and
different values never meet in one pseudonym.

Everything is a column expression, so texts never leave the JVM, and a text
without any digit or @ costs one scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.buzzscope.pseudonymKey"
ROUNDS = 8

SECRET = r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?[A-Za-z0-9_\-]{16,}"""
EMAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)+"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([/.])[0-9]{2}\1[0-9]{4})(?![0-9])"
SSN = r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])"
PHONE = (
    r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .\-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .\-]?[0-9]{2,4}){2,4}"
    r"|\([0-9]{3}\) ?[0-9]{3}[ .\-][0-9]{4}|[0-9]{3}[.\-][0-9]{3}[.\-][0-9]{4})(?![0-9])"
)
CARD = (
    r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}([ \-])[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
    r"|[0-9]{4}([ \-])[0-9]{6}\3[0-9]{5})(?![0-9A-Za-z])"
)
ANY = "|".join([SECRET, EMAIL, ADDRESS, DATE, SSN, PHONE, CARD])

#: Dates from here on are permuted among DAY_ROOT squared days (until August 2099).
FIRST_DAY = "1900-01-01"
DAY_ROOT = 270


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _noise(key: Column, *parts: Column) -> Column:
    """A keyed digest of the parts as 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", key, *[part.cast("string") for part in parts]), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permuted_number(left: Column, right: Column, n_left: int, n_right: int, key: Column) -> Column:
    """A keyed permutation of the pairs (left below n_left, right below
    n_right), as a struct."""

    def step(state: Column, i: Column) -> Column:
        moved = F.pmod(state["left"] + _number(_noise(key, i, state["right"])), F.lit(n_left))
        return F.struct(state["right"].alias("right"), moved.alias("left"))

    def back(state: Column, i: Column) -> Column:
        moved = F.pmod(state["right"] + _number(_noise(key, -i, state["left"])), F.lit(n_right))
        return F.struct(moved.alias("right"), state["left"].alias("left"))

    start = F.struct(right.cast("bigint").alias("right"), left.cast("bigint").alias("left"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, lambda state, i: _bound(step(state, i), lambda half: back(half, i)))


def _shifted(text: Column, digest: Column) -> Column:
    """Every digit and letter moved on within its own kind by the digest."""

    def move(char: Column, i: Column) -> Column:
        by = F.conv(F.substr(digest, F.pmod(i, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        moved = char
        for first, last in (("0", "9"), ("a", "z"), ("A", "Z")):
            kinds = ord(last) - ord(first) + 1
            there = F.char(F.pmod(F.ascii(char) - ord(first) + by, F.lit(kinds)) + ord(first))
            moved = F.when(char.between(first, last), there).otherwise(moved)
        return moved

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permuted_text(text: Column, key: Column) -> Column:
    """A keyed permutation among the texts with digits, small and capital
    letters at the same places; other characters stay."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(
        F.substr(text, F.lit(1), half).alias("left"), F.substr(text, half + 1, F.length(text)).alias("right")
    )

    def step(state: Column, i: Column) -> Column:
        moved = _bound(_noise(key, i, state["right"]), lambda digest: _shifted(state["left"], digest))
        return F.struct(state["right"].alias("left"), moved.alias("right"))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.concat(state["left"], state["right"])
    )


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes ``digits`` and it a valid card number."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _refilled(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    chars = F.split(pattern, "")

    def fill(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        put = F.when(is_digit, F.substr(digits, state["at"], F.lit(1))).otherwise(char)
        return F.struct(
            F.concat(state["text"], put).alias("text"), (state["at"] + is_digit.cast("int")).alias("at")
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(chars, start, fill, lambda state: state["text"])


def _date(value: Column, key: Column) -> Column:
    formats = {"-": ("yyyy-MM-dd",), "/": ("dd/MM/yyyy", "MM/dd/yyyy"), ".": ("dd.MM.yyyy",)}
    result = value
    for mark, patterns in formats.items():
        for pattern in reversed(patterns):
            day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
            number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
            moved = permuted_number(F.floor(number / DAY_ROOT), number % DAY_ROOT, DAY_ROOT, DAY_ROOT, key)
            other = F.date_add(
                F.lit(FIRST_DAY).cast("date"),
                _bound(moved, lambda pair: pair["left"] * DAY_ROOT + pair["right"]).cast("int"),
            )
            fits = value.contains(mark) & number.between(0, DAY_ROOT * DAY_ROOT - 1)
            result = F.when(fits, F.date_format(other, pattern)).otherwise(result)
    return result


def _address(value: Column, key: Column) -> Column:
    def replaced(octets: Column) -> Column:
        moved = permuted_number(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 65536, 65536, key)
        other = _bound(moved, lambda pair: _octets(pair["left"], pair["right"]))
        return F.when(F.forall(octets, lambda x: x < 256), other).otherwise(value)

    return _bound(F.transform(F.split(value, r"\."), lambda x: x.cast("int")), replaced)


def _octets(left: Column, right: Column) -> Column:
    parts = [F.floor(left / 256), left % 256, F.floor(right / 256), right % 256]
    return F.concat_ws(".", *[part.cast("string") for part in parts])


def _card(value: Column, key: Column) -> Column:
    def with_check(body: Column) -> Column:
        return F.concat(body, luhn_digit(body))

    def replaced(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        other = _bound(_bound(permuted_text(body, key), with_check), lambda new: _refilled(value, new))
        return F.when(_bound(body, with_check) == digits, other).otherwise(value)

    return _bound(F.regexp_replace(value, "[^0-9]", ""), replaced)


def _tail(value: Column, head: str, key: Column) -> Column:
    """``value`` with the digits behind its ``head`` permuted; the marks
    between them stay and do not matter for the pseudonym."""

    def replaced(rest: Column) -> Column:
        digits = F.regexp_replace(rest, "[^0-9]", "")
        return _bound(permuted_text(digits, key), lambda new: _refilled(rest, new))

    kept = F.regexp_extract(value, head, 0)
    rest = F.substr(value, F.length(kept) + 1, F.length(value))
    return F.concat(kept, _bound(rest, replaced))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; a value that is not valid stays."""
    secret = F.regexp_extract(value, r"[A-Za-z0-9_\-]+$", 0)
    name = F.regexp_extract(value, "^[^@]+", 0)

    def full(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(
            full(SECRET),
            F.when(
                secret.rlike("[0-9]"),
                F.concat(F.substr(value, F.lit(1), F.length(value) - F.length(secret)), permuted_text(secret, key)),
            ).otherwise(value),
        )
        .when(full(EMAIL), F.concat(permuted_text(name, key), F.substr(value, F.length(name) + 1, F.length(value))))
        .when(full(ADDRESS), _address(value, key))
        .when(full(DATE), _date(value, key))
        .when(full(SSN), _tail(value, "^", key))
        .when(full(PHONE), _tail(value, r"^(?:\+[0-9]{1,3}(?=[^0-9])|\+[0-9])?", key))
        .otherwise(_card(value, key))
    )


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with every valid personal value replaced by its pseudonym.
    Null stays null; a text without such values stays as it is."""
    secret = F.lit(key)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, secret))
    between = F.split(text, ANY, -1)
    joined = F.array_join(
        F.zip_with(between, found, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), ""
    )
    return F.when(text.rlike("[0-9@]"), F.when(text.rlike(ANY), joined).otherwise(text)).otherwise(text)


def pseudonymize_documents(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal values in the text replaced, same columns
    in the same order; n_chars, where present, is counted anew for changed
    texts."""
    columns = documents.columns
    replaced = documents.select(F.struct("*").alias("row"), pseudonymize(F.col("text"), key).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in columns:
        count = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("text") != F.col("row.text"), count).otherwise(F.col("row.n_chars"))
    return replaced.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in columns])


def pseudonym_key(spark: SparkSession) -> str:
    """The key set for the session.  The fallback is public: it links values
    but protects nothing, so set a key of your own for real data."""
    return spark.conf.get(KEY_SETTING, "public example key")


def private_values_replaced(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values: doc_id,
    text and whether the text changed."""
    documents = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    new = pseudonymize(F.col("text"), pseudonym_key(spark))
    return documents.select("doc_id", F.col("text").alias("old"), new.alias("text")).select(
        "doc_id", "text", F.coalesce(F.col("text") != F.col("old"), F.lit(False)).alias("changed")
    )
