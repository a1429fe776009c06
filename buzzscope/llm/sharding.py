"""Shards of near equal bytes, cut by sampled splitters.

Records are ordered by a hash of their text, so equal texts are neighbours.
A sample of keys, drawn in proportion to size, gives quantile boundaries; they
cut the order into many small ranges.  The ranges' exact sizes are then
measured and the ranges dealt to the shards, largest first, each to the shard
with the fewest bytes.  A text whose copies alone overfill a range gets a range
of its own, subdivided by document; any other overfull range is subdivided by
text.  Parts are numbered in separate tasks, and where their range exceeds a
shard's share they also go to separate shards.  So equal texts share a shard
unless their copies exceed its share.

Only keys and sizes are shuffled, never texts, and the driver sees one row
per range.
"""

from __future__ import annotations

import heapq
import json
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buzzscope.session import saved

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 32
#: Splitters are looked up in two steps of about this many comparisons.
FAN = 32


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``documents``
    (doc_id, text; further columns are ignored).

    The size is the text's UTF-8 bytes plus 1; a null text has none and so
    size 1.  ``slot`` numbers a shard's rows from 0 without gaps.  Rows
    without doc_id and repeated rows are placed like any other."""
    keyed = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 12).alias("key"),
    )
    keyed = saved(keyed, "shard-keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    n_ranges = shards * RANGES_PER_SHARD
    ranged = keyed.withColumn("range", _range_of(F.col("key"), _splitters(keyed, total, n_ranges)))

    full = max(2 * total // n_ranges, 1)
    bytes_of = {row["range"]: row["size"] for row in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    copied = _copied_texts(ranged, [r for r, size in bytes_of.items() if size > full], full)
    for own, (shared, _, size) in enumerate(copied, n_ranges):
        bytes_of[own] = size
        bytes_of[shared] -= size
    if copied:
        place = F.array_position(F.array(*[F.lit(key) for _, key, _ in copied]), F.col("key")).cast("int")
        among = F.col("range").isin(sorted({shared for shared, _, _ in copied}))
        ranged = ranged.withColumn("range", F.when(among & (place > 0), place + (n_ranges - 1)).otherwise(F.col("range")))
    parts = F.array(*[F.lit(max(math.ceil(bytes_of.get(r, 1) / full), 1)) for r in range(n_ranges + len(copied))])
    by_document, by_text = F.xxhash64("doc_id", "text_crc32", F.lit("part")), F.xxhash64("key", F.lit("part"))
    spread = F.when(F.col("range") >= n_ranges, by_document).otherwise(by_text)
    ranged = ranged.withColumn("part", F.pmod(spread, F.get(parts, F.col("range"))).cast("int"))

    measured = ranged.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    places = _deal([tuple(row) for row in measured.collect()], shards, total / shards)
    rows = F.from_json(F.lit(json.dumps(places)), "array<struct<range: int, part: int, shard: int, offset: bigint>>")
    table = documents.sparkSession.range(1).select(F.inline(rows))
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text_crc32")
    numbered = ranged.withColumn("number", F.row_number().over(order))
    return numbered.join(F.broadcast(table), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")
    )


def _copied_texts(ranged: DataFrame, overfull: list[int], full: int) -> list[tuple[int, int, int]]:
    """(range, key, bytes) of the texts in the ``overfull`` ranges that have
    more than ``full`` bytes with all their copies.  These are fewer than the
    ranges."""
    if not overfull:
        return []
    sizes = ranged.where(F.col("range").isin(overfull)).groupBy("range", "key").agg(F.sum("size").alias("size"))
    return sorted(tuple(row) for row in sizes.where(F.col("size") > full).collect())


def _splitters(keyed: DataFrame, total: int, n_ranges: int) -> list[int]:
    """Quantile boundaries of a sample in which a row appears in proportion to
    its size: about ``SAMPLES_PER_RANGE`` times for a range's worth of bytes."""
    if not total:
        return []
    expected = F.col("size") * F.lit(n_ranges * SAMPLES_PER_RANGE / total)
    chance = F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("sample")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = keyed.select("key", F.floor(expected + chance).alias("times")).where("times > 0")
    quantiles = F.array(*[F.lit(i / n_ranges) for i in range(1, n_ranges)])
    found = sample.agg(F.percentile("key", quantiles, F.col("times"))).first()[0]
    return [int(x) for x in found or []]


def _range_of(key: Column, splitters: list[int]) -> Column:
    """The number of splitters that are not above ``key``, found in two steps."""
    if not splitters:
        return F.lit(0)
    blocks = [splitters[i : i + FAN] for i in range(0, len(splitters), FAN)]
    heads = F.array(*[F.lit(block[0]) for block in blocks])
    fine = F.array(*[F.array(*[F.lit(x) for x in block]) for block in blocks])
    block = F.size(F.filter(heads, lambda x: x <= key)) - 1
    within = F.size(F.filter(F.get(fine, block), lambda x: x <= key))
    return F.when(block < 0, F.lit(0)).otherwise(block * FAN + within)


def _deal(measured: list[tuple], shards: int, share: float) -> list[dict]:
    """Range, part, shard and offset for (range, part, bytes, rows): ranges, or
    the parts of a range beyond a shard's share, go largest first to the shard
    with the fewest bytes; the offset counts the rows placed there before."""
    ranges: dict[int, list[tuple]] = {}
    for row in sorted(measured):
        ranges.setdefault(row[0], []).append(row)
    groups = []
    for parts in ranges.values():
        groups += [parts] if sum(p[2] for p in parts) <= share else [[p] for p in parts]
    groups.sort(key=lambda parts: (-sum(p[2] for p in parts), parts[0][:2]))
    heap = [(0, shard) for shard in range(shards)]
    rows = [0] * shards
    places = []
    for parts in groups:
        held, shard = heapq.heappop(heap)
        for number, part, size, n in parts:
            places.append({"range": number, "part": part, "shard": shard, "offset": rows[shard]})
            rows[shard] += n
            held += size
        heapq.heappush(heap, (held, shard))
    return places


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = assign_shards(spark.read.parquet(os.path.join(root, "documents.parquet")))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
