"""Compact document fingerprints by one-permutation MinHash.

Each word shingle is hashed once.  The top bits of the hash choose one of 256
bins, and a bin keeps the least hash that fell into it.  An empty bin takes
the value of the first filled bin in a fixed random order of its own, which
keeps the estimate of similarity unbiased and of least variance.  Only the
four lowest bits of every bin are stored; the chance agreements that this
brings are taken out again when two fingerprints are compared.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buzzscope.llm.words import SOLID, slices, windows, words
from buzzscope.session import saved

BIN_BITS = 8
BINS = 1 << BIN_BITS
STORED_BITS = 4
SHINGLE_WORDS = 5

_rng = np.random.default_rng(7)
#: Row t holds, for every bin, the bin it looks into at its t-th try.
TRIES = np.array([_rng.permutation(BINS) for _ in range(BINS)]).T


def fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``BINS`` small numbers per text, and whether the text has
    any word.  Null, empty and wordless texts give a row of zeros."""
    found = words(texts, SOLID)
    hashes, at = windows(found, size)
    docs = np.searchsorted(found.first, at, side="right") - 1
    table = np.full(len(texts) * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(table, docs * BINS + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), hashes)
    values = (table & np.uint64((1 << STORED_BITS) - 1)).astype(np.uint8).reshape(-1, BINS)
    filled = (table != np.iinfo(np.uint64).max).reshape(-1, BINS)
    known = filled.any(axis=1)
    values[~known] = 0
    rows, bins = np.nonzero(~filled & known[:, None])
    for tries in TRIES:
        if not len(rows):
            break
        source = tries[bins]
        hit = filled[rows, source]
        values[rows[hit], bins[hit]] = values[rows[hit], source[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return values, known


def packed(values: np.ndarray) -> list[str]:
    """Fingerprints as text: two bins to a byte, in base 64."""
    return [base64.b64encode(row.tobytes()).decode() for row in values[:, ::2] << STORED_BITS | values[:, 1::2]]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two sets of
    fingerprints, row by row, with the chance agreements of the stored bits
    removed.  Two wordless texts are alike, a wordless and another are not."""
    chance = 1 / (1 << STORED_BITS)
    agreed = ((a[0] == b[0]).mean(axis=1) - chance) / (1 - chance)
    return np.where(a[1] & b[1], agreed.clip(0, 1), (a[1] == b[1]).astype(float))


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    """The result columns for texts and the text that follows each."""
    halves = [len(text) // 2 for text in texts]
    edited = [t[: len(t) - h] + n[:h] for t, h, n in zip(texts, halves, following, strict=True)]
    own, changed, after = (fingerprints(pa.array(x, pa.string())) for x in (texts, edited, following))
    return [
        pa.array(ids, pa.int64()),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(packed(own[0]), pa.string()),
        pa.array(packed(changed[0]), pa.string()),
        pa.array(likeness(own, changed), pa.float64()),
        pa.array(likeness(own, after), pa.float64()),
    ]


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited text (its last half replaced
    by the start of the next document's text) and their likeness.

    The next document is the one with the next higher doc_id, after the last
    the first.  Equal ids are ordered by text; rows without id come first.
    Null texts count as empty.

    The texts are shuffled once, into ranges of doc_id.  A task compares
    neighbours within its range and hands out the texts at its two ends, which
    are matched across ranges afterwards: two rows for each range."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    names = [field.split()[0] for field in RESULT.split(", ")]
    names += ["part", "end", "text"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def end(kind: str, doc_id, text: str) -> pa.RecordBatch:
            blank = [pa.array([doc_id], pa.int64()), pa.nulls(1, pa.int64()), *[pa.nulls(1, pa.string())] * 3]
            blank += [pa.nulls(1, pa.float64())] * 2
            marks = [pa.array([part], pa.int32()), pa.array([kind], pa.string()), pa.array([text], pa.string())]
            return pa.RecordBatch.from_arrays(blank + marks, names=names)

        ids, held = [], []
        begun = False
        for batch in batches:
            for rows in slices(batch):
                ids += rows.column("doc_id").to_pylist()
                held += rows.column("text").to_pylist()
                if not begun:
                    yield end("first", ids[0], held[0])
                    begun = True
                if len(ids) > 1:
                    columns = _compared(ids[:-1], held[:-1], held[1:])
                    n = len(ids) - 1
                    columns += [pa.array([part] * n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    ids, held = ids[-1:], held[-1:]
        if begun:
            yield end("last", ids[0], held[0])

    compared = saved(ordered.mapInArrow(compare, f"{RESULT}, part int, end string, text string"), "fingerprints")
    first = compared.where("end = 'first'").select("part", F.col("text").alias("following"))
    parts = first.select("part", F.lead("part").over(Window.orderBy("part")).alias("next_part"))
    least = first.agg(F.min("part").alias("least"))
    nexts = parts.join(F.broadcast(least)).select("part", F.coalesce("next_part", "least").alias("next_part"))
    last = compared.where("end = 'last'").select("part", "doc_id", "text").join(nexts, "part")
    last = last.join(first.withColumnRenamed("part", "next_part"), "next_part").select("doc_id", "text", "following")

    def compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                columns = _compared(*(rows.column(c).to_pylist() for c in ("doc_id", "text", "following")))
                yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    return compared.where("end is null").select(*names[:7]).union(last.mapInArrow(compare_ends, RESULT))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited text and
    to the next document."""
    return compare_with_next(spark.read.parquet(os.path.join(root, "documents.parquet")))
