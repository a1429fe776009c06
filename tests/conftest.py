"""Shared fixtures: one local Spark session, the test data folders and a
DuckDB connection with the stored tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from buzzscope.session import build_session

TABLES = ("tweets", "tweet_json", "feed_lines", "collections", "watch_words")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; required, with no default."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "buzzscope-tests",
        master="local[8]",
        shuffle_partitions=8,
        driver_memory="8g",
        checkpoint_dir=tempfile.mkdtemp(prefix="buzzscope-tests-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    yield con
    con.close()


def normalize(rows) -> list:
    """Rows as sorted tuples, lists made tuples, so that results of the two
    engines compare as bags."""

    def value(x):
        if isinstance(x, (list, tuple)):
            return tuple(value(v) for v in x)
        if isinstance(x, float):
            return round(x, 9)
        return x

    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)
