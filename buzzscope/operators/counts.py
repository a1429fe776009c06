"""Frequency tables and their rankings.

A frequency table is ``(item, n)`` plus optional grouping columns (a
dimension, a collection, a period).  Counting is a plain ``groupBy().count()``:
Spark aggregates partially on the map side before the shuffle, so a hot item
(one account writing a tenth of all tweets) costs one partial row per task,
not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _min_length(min_length: int | Column) -> Column:
    return min_length if isinstance(min_length, Column) else F.lit(min_length)


def count_values(
    df: DataFrame,
    item: str = "item",
    by: Sequence[str] = (),
    min_occurs: int = 2,
    min_length: int | Column = 3,
) -> DataFrame:
    """Occurrences per non-null value of ``item``, kept when the count is at
    least ``min_occurs`` and the value has at least ``min_length`` code points.
    The length test runs before the shuffle, the count test after it."""
    if min_occurs < 1:
        raise ValueError("min_occurs must be at least 1")
    kept = df.where(F.col(item).isNotNull() & (F.length(item) >= _min_length(min_length)))
    counts = kept.groupBy(*by, item).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_occurs).withColumnRenamed(item, "item")


def count_field(df: DataFrame, item: str = "item", by: Sequence[str] = (), min_occurs: int = 1) -> DataFrame:
    """Occurrences per value with no null or length filter."""
    counts = df.groupBy(*by, item).agg(F.count(F.lit(1)).alias("n"))
    if min_occurs > 1:
        counts = counts.where(F.col("n") >= min_occurs)
    return counts.withColumnRenamed(item, "item")


def count_order() -> list[Column]:
    """The one total order of frequency tables: count descending, then the
    lower-cased item, then the item by code point."""
    return [F.col("n").desc(), F.lower("item").asc_nulls_last(), F.col("item").asc_nulls_last()]


def sort_counts(counts: DataFrame) -> DataFrame:
    return counts.orderBy(*count_order())


def top_k(counts: DataFrame, k: int | None, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of each group by ``count_order`` as (rank, item, n);
    ties at the cut are cut by that order; ``k=None`` keeps all.

    With a literal ``k``, Spark places a group limit before the shuffle, so
    each task sends at most ``k`` rows per group."""
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*count_order())))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("bigint").alias("rank"), "item", "n")


def daily_series(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every day of a day-keyed frequency table, ranked by day ascending
    (ISO dates sort as text); no gaps are filled."""
    w = Window.partitionBy(*by).orderBy(F.col("item").asc())
    return counts.select(*by, F.row_number().over(w).cast("bigint").alias("rank"), "item", "n")
