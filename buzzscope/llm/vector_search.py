"""Exact top-k search by inner product, in tiles.

Vectors are packed into shards: one row holds the ids and whole-number
components of some thousand vectors.  Queries are packed the same way.  Every
pair of a query block and a shard is one matrix product, from which only the k
best of each query are kept.  The lists are merged as a tree: first those of a
task's tiles, then those of the at most ``SPREAD`` tasks that share a query.

The tiles form a grid.  Shards are spread over ``SPREAD`` columns and query blocks
over rows of bounded size, and a task holds one field of the grid, so neither
side has to fit in memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buzzscope.session import saved

SCALE = 256
SHARD_VECTORS = 4096
QUERY_VECTORS = 1024
#: Columns of the grid: so often is a query block copied.
SPREAD = 32
#: Query blocks in one row of the grid, and whose lists a task holds at once.
ROW_BLOCKS = 64
LONG = np.iinfo(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, and all components finite,
    also after scaling."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * SCALE < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors of one length: width, ids, components."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        counts: dict[int, int] = {}

        def row(width: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*waiting.pop(width), strict=True))
            counts.pop(width)
            order = np.argsort(ids, kind="stable")
            exact = values[order].astype(np.float32)
            exact = exact if (exact == values[order]).all() else values[order]
            columns = [pa.array([width], pa.int64()), pa.array([ids[order].tobytes()]), pa.array([exact.tobytes()])]
            return pa.RecordBatch.from_arrays(columns, names=["width", "ids", "components"])

        for batch in batches:
            lists = batch.column("vector")
            ids, widths = batch.column("id").to_numpy(), np.diff(lists.offsets.to_numpy())
            scaled = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * SCALE)
            begins = np.append(0, np.cumsum(widths))[:-1]
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                values = scaled[begins[at][:, None] + np.arange(width)]
                for i in range(0, len(at), size):
                    waiting.setdefault(width, []).append((ids[at[i : i + size]], values[i : i + size]))
                    counts[width] = counts.get(width, 0) + len(at[i : i + size])
                    if counts[width] >= size:
                        yield row(width)
        for width in list(waiting):
            yield row(width)

    return vectors.mapInArrow(pack, "width bigint, ids binary, components binary")


def _unpacked(ids: bytes, components: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype=np.int64)
    kind = np.float64 if len(components) == 8 * len(ids) * width else np.float32
    return ids, np.frombuffer(components, dtype=kind).astype(np.float64).reshape(len(ids), width)


def _product(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers.  Every partial sum is at most the
    product of the two norms; the number type is chosen so that it holds that
    exactly."""
    most = max(np.sqrt((m * m).sum(axis=1)).max(initial=0) for m in (queries, shard)) ** 2
    kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else object
    if kind is object:
        queries, shard = (np.vectorize(int, otypes=[object])(m) for m in (queries, shard))
    return queries.astype(kind) @ shard.astype(kind).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``k`` highest scores and their ids.  ``ids`` ascend along each
    row where scores are equal, so the first of equals is the wanted one."""
    found = []
    scores = scores.copy()
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        found.append((scores[rows, at], ids[rows, at] if ids.ndim == 2 else ids[at]))
        scores[rows, at] = -np.inf
    return tuple(np.stack(x, axis=1) for x in zip(*found, strict=True))


def _merged(one: tuple, other: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of two lists per row; equal scores go to the smaller id."""
    scores, ids = (np.concatenate(x, axis=1) for x in zip(one, other, strict=True))
    order = np.argsort(ids, axis=1, kind="stable")
    scores, ids = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding; further columns are
    ignored) with the highest scores for every row that ``is_query`` selects:
    query_id, rank (from 1), vec_id, score.

    A component x counts as floor(256 * x); the score is the inner product.  Equal
    scores go to the smaller vec_id.  A row is never its own match, nor is
    another row with its vec_id.  Vectors that are null or hold a component that
    is null or not finite take no part, nor do rows without vec_id; vectors of
    different lengths are not compared.  Rows that repeat a vec_id count as
    separate matches; as a query the least of their vectors counts.  Scores beyond 64 bits are given as the
    nearest long."""
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    shards = saved(_packed(rows.select("id", "vector"), SHARD_VECTORS), "shards")
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = saved(_packed(asked, QUERY_VECTORS), "query-blocks")
    blocks = blocks.select("width", F.col("ids").alias("query_ids"), F.col("components").alias("queries"))
    columns = max(1, min(SPREAD, shards.count()))
    grid_rows = max(1, -(-blocks.count() // ROW_BLOCKS))

    def place(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    shards = shards.select("*", place("ids", columns).alias("column"), everywhere(grid_rows).alias("row"))
    blocks = blocks.select("*", place("query_ids", grid_rows).alias("row"), everywhere(columns).alias("column"))

    def emitted(lists: dict[bytes, tuple]) -> Iterator[pa.RecordBatch]:
        for key, (scores, ids) in lists.items():
            query_ids = np.repeat(np.frombuffer(key, dtype=np.int64), scores.shape[1])
            real = scores.ravel() > -np.inf
            exact = [min(max(int(s), LONG.min), LONG.max) for s in scores.ravel()[real].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[real]), pa.array(ids.ravel()[real]), pa.array(exact, pa.int64())],
                names=["query_id", "vec_id", "score"],
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[bytes, tuple] = {}
        for batch in batches:
            for at in range(batch.num_rows):
                tile = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                query_ids, queries = _unpacked(tile["query_ids"], tile["queries"], tile["width"])
                ids, shard = _unpacked(tile["ids"], tile["components"], tile["width"])
                scores = _product(queries, shard)
                scores[query_ids[:, None] == ids] = -np.inf
                found = _best(scores, ids, k)
                known = lists.get(tile["query_ids"])
                if known is None and len(lists) >= 2 * ROW_BLOCKS:
                    yield from emitted(lists)
                    lists = {}
                lists[tile["query_ids"]] = found if known is None else _merged(known, found, k)
        yield from emitted(lists)

    tiles = shards.join(blocks, ["width", "column", "row"])
    lists = tiles.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_matches(spark.read.parquet(os.path.join(root, "embeddings.parquet")), F.col("vec_id") % 50 == 0)
