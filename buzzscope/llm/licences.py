"""Licence notices in texts, and how freely they let a text be used.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one
pass over a text's words.  What follows a tag is a licence expression; it is
put in order by the shunting-yard method and evaluated: "or" takes the freer
side, "and" the stricter one, "with" adds an exception to a licence.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from buzzscope.llm.words import ALNUM, LOWER, slices

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further notices, which add labels.
PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache-2.0",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
}

TAG = "spdx license identifier"

#: How freely a text under each licence family may be used, from 0 to 1.
FREEDOM = {
    "agpl": 0.3,
    "apache": 1.0,
    "bsd": 1.0,
    "cc-by": 0.9,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "cc-by-sa": 0.6,
    "cc0": 1.0,
    "gpl": 0.4,
    "isc": 1.0,
    "lgpl": 0.6,
    "mit": 1.0,
    "mpl": 0.7,
    "public-domain": 1.0,
    "reserved": 0.0,
}
UNKNOWN = 0.5
EXCEPTION_BONUS = 0.1

STRENGTH = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"\s*([()]|[a-z0-9.\-]+\+?)")

WORD_TABLE = bytes(int(LOWER[b]) if ALNUM[LOWER[b]] else 32 for b in range(256))


def _families(licence: str) -> list[str]:
    return [name for name in FREEDOM if licence == name or licence.startswith(name + "-")]


def freedom(licence: str) -> float:
    """The value of the longest licence family that the identifier begins with."""
    return max(((len(name), FREEDOM[name]) for name in _families(licence)), default=(0, UNKNOWN))[1]


def is_identifier(word: str) -> bool:
    """Whether a word names a licence: of a known family, or one of the text's own."""
    return word.startswith("licenseref-") or bool(_families(word.rstrip("+")))


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences named by an expression and how freely it lets the text be
    used; None where it is not an expression.  Text behind a complete
    expression, such as the end of a comment, is left out."""
    waiting: list[str] = []
    values: list[tuple[set[str], float]] = []

    def apply(operator: str) -> None:
        (right, free_right), (left, free_left) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(1.0, free_left + EXCEPTION_BONUS)))
        else:
            values.append((left | right, (max if operator == "or" else min)(free_left, free_right)))

    at, operand_next = 0, True
    while found := TOKEN.match(expression, at):
        token = found[1]
        if operand_next:
            if token in STRENGTH or token == ")":
                return None
            if token == "(":
                waiting.append(token)
            else:
                values.append(({token}, freedom(token.rstrip("+"))))
                operand_next = False
        elif token in STRENGTH:
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                apply(operator)
        else:
            break
        at = found.end()
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _tagged_expressions(text: str) -> Iterator[str]:
    """The rest of the line behind every identifier tag."""
    for found in re.finditer(r"spdx[^a-z0-9\n]+license[^a-z0-9\n]+identifier[^a-z0-9(\n]*([^\n]*)", text.lower()):
        yield found[1]


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of
    one text."""
    words = text.encode().translate(WORD_TABLE).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, free, tagged = [], set(), set(), [], False
    # Words are counted on from the last phrase, longer phrases come before those inside them.
    counted, before, covered = 0, -1, 0
    for start, end, phrase in sorted(((end - len(p), end, p) for end, p in automaton.iter(line)), key=lambda x: (x[0], -x[1])):
        before += line.count(" ", counted, start)
        counted = start
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            places.append(before)
            base.add(BASE_PHRASES[phrase])
        if end > covered:
            covered = end
            labels.add(BASE_PHRASES.get(phrase) or PHRASES[phrase])
    free = [freedom(label) for label in labels]
    for licences, value in filter(None, map(evaluate, _tagged_expressions(text) if tagged else ())):
        known = set(filter(is_identifier, licences))
        labels |= known
        free += [value] * bool(known)
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | labels)),
        min(free, default=UNKNOWN),
    )


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licence notices of every row of ``documents`` (doc_id, text; further
    columns are ignored): doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are the least and largest of them in words from 0.  The
    score says how freely the text may be used: all notices hold together, so
    the strictest decides, and a text without any has 0.5.  Of phrases inside each
    other, only the longest adds to the score and to the further labels.  Null texts count
    as empty."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            for part in slices(batch):
                rows = [scan_text(text or "", automaton) for text in part.column("text").to_pylist()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), types, strict=True)]
                ids = part.column("doc_id").cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", *names])

    schema = (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licences(spark.read.parquet(os.path.join(root, "documents.parquet")))
