"""Vector search against all inner products in whole numbers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from buzzscope.llm import vector_search
from tests.conftest import data_root

SCHEMA = "vec_id bigint, embedding array<double>, score string, rank int"


def plain_matches(rows, every: int, k: int = 5) -> list[tuple]:
    vectors = [
        (i, [math.floor(256 * x) for x in vector])
        for i, vector in rows
        if i is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    queries: dict[int, list[int]] = {}
    for i, vector in vectors:
        if i % every == 0:
            queries[i] = min(vector, queries.get(i, vector))
    out = []
    for query, vector in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(vector, other, strict=True)), i)
            for i, other in vectors
            if i != query and len(other) == len(vector)
        ]
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            out.append((query, rank, i, max(min(-score, 2**63 - 1), -(2**63))))
    return sorted(out)


def found(frame) -> list[tuple]:
    return sorted(tuple(row) for row in frame.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_vectors(spark, folder):
    root = os.path.join(data_root(), folder)
    rows = spark.read.parquet(os.path.join(root, "embeddings.parquet")).select("vec_id", "embedding").collect()
    assert found(vector_search.nearest_vectors(spark, root)) == plain_matches(map(tuple, rows), 50)


def test_odd_vectors_in_small_tiles(spark, monkeypatch):
    """Ties, repeated ids, other lengths, missing and not finite components, and
    products beyond doubles and longs, over many tiles and tasks."""
    for name, value in {"SHARD_VECTORS": 7, "QUERY_VECTORS": 3, "ROW_BLOCKS": 2, "SPREAD": 3}.items():
        monkeypatch.setattr(vector_search, name, value)
    rows = [(i, [0.5, -0.25 * (i % 3)]) for i in range(60)]
    rows += [(60, None), (61, [None, 1.0]), (62, [math.nan, 1.0]), (63, [math.inf, 1.0]), (64, []), (65, [])]
    rows += [(None, [1.0, 1.0]), (66, [1e7, 3e9]), (67, [2e12, 3e14]), (68, [1.0]), (5, [0.5, -0.5]), (8, [0.5, -0.5])]
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    assert found(vector_search.top_matches(vectors, F.col("vec_id") % 4 == 0)) == plain_matches(rows, 4)


def test_no_vectors(spark):
    assert found(vector_search.top_matches(spark.createDataFrame([], SCHEMA), F.lit(True))) == []
