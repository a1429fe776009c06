"""Spark session settings and the shared working folder of the jobs.

Jobs that store results or cut lineage need a folder every executor can
reach.  It is the cluster's ``spark.checkpoint.dir``, set when the session is
built.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    app_name: str = "buzzscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for: adaptive
    execution (partition coalescing and skew-join splitting) and UTC as the
    session zone.  The jobs never depend on the session zone for their
    results; the setting only fixes how timestamps print.  ``checkpoint_dir``
    is the shared folder of the jobs that store results or iterate; leave it
    out where the cluster's configuration already names one."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR, checkpoint_dir)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored results: the session's
    ``spark.checkpoint.dir``.  Every executor and the Spark driver must reach
    it, so the library never makes up one of its own; a session without the
    setting is refused."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getConf().get(CHECKPOINT_DIR, None)
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors share when the session is built, "
            "for example with build_session(checkpoint_dir=...)"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _written(frames: DataFrame | Sequence[DataFrame], name: str, by: Sequence[str] = ()) -> tuple[SparkSession, str, DataFrame]:
    frames = [frames] if isinstance(frames, DataFrame) else frames
    spark, schema = frames[0].sparkSession, frames[0].schema
    path = new_run_dir(spark, name)
    for frame in frames:
        frame.write.mode("append").partitionBy(*by).parquet(path)
    return spark, path, spark.read.schema(schema).parquet(path)


def saved(frame: DataFrame | Sequence[DataFrame], name: str) -> DataFrame:
    """``frame`` written once to a fresh shared folder and read back.  Later
    steps start from the stored rows: they neither repeat the work behind
    them nor lose it with an executor.  Several frames are written one after
    another and read back as one."""
    return _written(frame, name)[2]


@contextmanager
def stored(frame: DataFrame | Sequence[DataFrame], name: str, by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """``frame`` written once and read back, as with ``saved``, for a block that
    uses it up: its folder is deleted at the end.  Rows are kept apart by the columns
    ``by``, so that a filter on them reads only its part."""
    spark, path, rows = _written(frame, name, by)
    try:
        yield rows
    finally:
        delete_own(spark, path)


@contextmanager
def _configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """For jobs of many steps that each store their result: within the block, shuffle
    files go as soon as the query that wrote them ends, not with the next garbage
    collection."""
    with _configured(spark, SHUFFLE_CLEANUP, "true"):
        yield


@contextmanager
def batches_limited(spark: SparkSession, size: int) -> Iterator[None]:
    """For rows of several megabytes: within the block, rows go to Python in batches
    that end at about ``size`` bytes, not only after a number of rows."""
    with _configured(spark, BATCH_BYTES, str(size)):
        yield


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def subfolders(spark: SparkSession, path: str, finished: bool = False) -> list[str]:
    """The sorted names of the folders in ``path``, none if it does not exist; with
    ``finished`` only those that a completed job wrote."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder) if status.isDirectory()]
    return sorted(n for n in names if not finished or files.exists(hadoop.Path(f"{path}/{n}/_SUCCESS")))
