"""Stored and streaming jobs end in the same tables as the batch jobs, and
reruns, restarts and replays leave the stores unchanged."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from buzzscope.operators import tweets as ops
from buzzscope.sources import tables
from buzzscope.streaming.stores import CountStore, ProfileStore
from tests.conftest import normalize


def rows(df):
    return normalize(df.collect())


def add_days(spark, table, root: str, name: str, days) -> None:
    """Append one file for each of the ``days`` of a table."""
    for day in days:
        part = table.where(F.col("file_date") == F.lit(day)).coalesce(1)
        part.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def test_hundred_batches_leave_few_folders(spark, tmp_path):
    store = CountStore(str(tmp_path / "counts"), "item string, n bigint")
    for i in range(100):
        batch = spark.createDataFrame([("all", 1), (f"odd{i % 3}", i)], "item string, n bigint")
        store.add(batch, i)
        if i == 62:
            # A replayed batch, by a store that was opened anew, as after a stop.
            store = CountStore(store.path, store.schema)
            store.add(batch, i)
    assert {r.item: r.n for r in store.read(spark).collect()} == {"all": 100} | {
        f"odd{k}": sum(i for i in range(100) if i % 3 == k) for k in range(3)
    }
    assert len(os.listdir(store.path)) <= 16


def test_upserts_write_only_touched_buckets(spark, sf0001, tmp_path):
    tweets = tables.tweets(spark, sf0001)
    store = ProfileStore(str(tmp_path / "profiles"))
    store.upsert(ops.latest_profiles(tweets), 0)
    users = [r[0] for r in ops.latest_profiles(tweets).select("user_id").orderBy("user_id").limit(10).collect()]
    newer = tweets.where(F.col("user.id").isin(users)).withColumn("id", F.col("id") + 1)
    for version in (1, 2, 2, 3):
        store.upsert(ops.latest_profiles(newer), version)
    assert len([n for n in os.listdir(f"{store.path}/version=000000003") if n.startswith("bucket=")]) <= 10
    assert not [n for n in os.listdir(f"{store.path}/version=000000001") if n.startswith("bucket=")]
    assert rows(store.read(spark)) == rows(ops.latest_profiles(tweets.union(newer)))
    with pytest.raises(RuntimeError):
        store.upsert(ops.latest_profiles(newer), 9)


def test_read_feed_day(spark, tmp_path):
    import gzip

    from buzzscope.sources.feeds import read_feed_day

    folder = tmp_path / "2026" / "03"
    folder.mkdir(parents=True)
    with gzip.open(folder / "04.gz", "wt", encoding="utf-8") as out:
        out.write("<item><title>x</title></item>\n<item>\n")
    got = read_feed_day(spark, str(tmp_path), today="2026-03-05").collect()
    assert [(str(r.file_date), r.line) for r in got] == [("2026-03-04", "<item><title>x</title></item>"), ("2026-03-04", "<item>")]
