"""Removing benchmark passages from training documents.

The benchmark's texts are cut into runs of consecutive words.  Their hashes
form a set that every task holds; each training text is scanned once against
it.  A hash only proposes a hit: the words themselves are compared before a
hit counts.

Benchmarks are small beside a training corpus, but their size has no proven
bound.  So their runs are sent in blocks of bounded size, and documents pass
one scan after the other, each adding to what the scans before it found,
without a shuffle in between.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.llm.words import ALNUM, slices, text_bytes, windows, words

WINDOW_WORDS = 10
BLOCK_TEXT_BYTES = 16 << 20
FILTER_BITS = 20


class PassageSet:
    """The word runs of some benchmark items, to be found in texts."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.size = size
        found = words(pa.array([text for _, text in items], pa.string()), ALNUM)
        hashes, at = windows(found, size)
        owners = np.searchsorted(found.first, at, side="right") - 1
        runs: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        lengths = set()
        for h, i, d in zip(hashes.tolist(), at.tolist(), owners.tolist(), strict=True):
            stop = min(i + size, int(found.first[d + 1]))
            lengths.add(stop - i)
            owned = runs[h][found.joined(i, stop)]
            if items[d][0] is not None:
                owned.add(items[d][0])
        self.runs = {h: dict(texts) for h, texts in runs.items()}
        self.lengths = sorted(lengths)
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, found, length: int) -> Iterator[tuple[int, set[str]]]:
        """(place of the first word, ids of the items) for each run of
        ``length`` words in the texts that is a run of the benchmark."""
        hashes, at = windows(found, length)
        for k in np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)]):
            texts = self.runs.get(int(hashes[k]))
            if texts is not None:
                begin = int(at[k])
                owners = texts.get(found.joined(begin, min(begin + length, len(found.hashes))))
                if owners is not None:
                    yield begin, owners


def benchmark_blocks(benchmark: DataFrame, size: int, block_bytes: int = BLOCK_TEXT_BYTES) -> Iterator[PassageSet]:
    """The benchmark (item_id, text) in blocks of about ``block_bytes`` of text."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    block, held = [], 0
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        held += len(row[1])
        if held >= block_bytes:
            yield PassageSet(block, size)
            block, held = [], 0
    if block:
        yield PassageSet(block, size)


SPANS = "array<struct<first: bigint, stop: bigint, first_byte: int, stop_byte: int>>"


def find_passages(
    documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, with_text: bool = True
) -> DataFrame:
    """Every row of ``documents`` with its hits: the columns ``row`` (a struct
    of all its columns), n_words, spans and item_ids.  ``with_text=False``
    leaves the text in ``row`` null, which spares moving it back.

    ``spans`` are the runs of hit words as (first word, word after the last,
    first byte, byte after the last), in order and not touching; ``item_ids``
    are the distinct benchmark items, as strings in string order.  A benchmark
    item of fewer than ``size`` words, but not none, is one run.  Null, empty
    and wordless texts have no hit; items without id cause hits but are not
    listed."""
    found = documents.select(
        F.struct("*").alias("row"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    context = found.sparkSession.sparkContext
    blocks = benchmark_blocks(benchmark, size)
    passages = next(blocks, PassageSet([], size))
    while passages is not None:
        following = next(blocks, None)
        drop_text = following is None and not with_text
        found = found.mapInArrow(_scan(context.broadcast(passages), drop_text), found.schema)
        passages = following
    return found


def _scan(shared, drop_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            for part in slices(batch, pc.struct_field(batch.column("row"), "text")):
                rows = part.column("row")
                text = pc.struct_field(rows, "text")
                found = words(text, ALNUM)
                spans = [[tuple(span.values()) for span in row] for row in part.column("spans").to_pylist()]
                items = part.column("item_ids").to_pylist()
                _, origins = text_bytes(text)
                changed = set()
                for length in passages.lengths:
                    for begin, owners in passages.hits(found, length):
                        d = int(np.searchsorted(found.first, begin, side="right")) - 1
                        base = int(found.first[d])
                        if begin + length <= found.first[d + 1]:
                            spans[d].append((begin - base, begin - base + length))
                            items[d].extend(owners)
                            changed.add(d)
                for d in changed:
                    base, origin = int(found.first[d]), int(origins[d])
                    spans[d] = [
                        (a, b, int(found.start[base + a]) - origin, int(found.end[base + b - 1]) - origin)
                        for a, b in _merged(span[:2] for span in spans[d])
                    ]
                    items[d] = sorted(set(items[d]))
                if drop_text:
                    rows = pa.StructArray.from_arrays(
                        [
                            pa.nulls(len(rows), field.type) if field.name == "text" else column
                            for field, column in zip(rows.type, rows.flatten(), strict=True)
                        ],
                        fields=list(rows.type),
                    )
                yield pa.RecordBatch.from_arrays(
                    [
                        rows,
                        pa.array(np.diff(found.first), pa.int64()),
                        pa.array(spans, part.schema.field("spans").type),
                        pa.array(items, part.schema.field("item_ids").type),
                    ],
                    schema=part.schema,
                )

    return scan


def _merged(spans) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    return [(a, b) for a, b in merged]


def remove_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without benchmark passages, same columns.

    Hit words are cut out of the text with what stands between them, and
    n_chars, where present, is counted anew.  A document goes when hits leave
    it no word.  Documents without a hit stay as they are."""
    found = find_passages(documents, benchmark, size)
    hit = F.size("spans") > 0
    kept = found.where(~hit | (F.col("n_words") > _hit_words()))
    kept = kept.select("row", hit.alias("hit"), F.when(hit, _without_spans()).otherwise(F.col("row.text")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        count = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("hit"), count).otherwise(F.col("row.n_chars"))
    return kept.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])


def _hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["first"])


def _without_spans() -> Column:
    """The text without the bytes of its spans."""
    data = F.col("row.text").cast("binary")

    def between(state: Column, span: Column) -> Column:
        part = data.substr(state["at"] + 1, span["first_byte"] - state["at"])
        return F.struct(F.concat(state["text"], part).alias("text"), span["stop_byte"].alias("at"))

    start = F.struct(F.lit("").cast("binary").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(
        "spans",
        start,
        between,
        lambda state: F.concat(state["text"], data.substr(state["at"] + 1, F.octet_length(data))).cast("string"),
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark: ten-word runs over
    all documents and all benchmark items."""
    documents = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    return find_passages(documents, benchmark, with_text=False).select(
        "row.doc_id",
        "n_words",
        _hit_words().alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
