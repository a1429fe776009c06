"""Stores that batches keep up to date, and that stay small.

Every batch writes folders under its own number and reads only those of earlier
batches, so a batch that is stopped and replayed gives the same folders again.  What
a batch makes superfluous is deleted when the next batch begins, since only then is
it certain that the batch is not replayed.  A store deletes only folders that it
wrote itself since it was opened; those of earlier runs stay, unread.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.operators.tweets import merge_profiles
from buzzscope.schemas import PROFILE
from buzzscope.session import delete_own, stored, subfolders

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


class OwnFolders:
    """Folders written since the store was opened, and those due for deletion."""

    def __init__(self):
        self.written: set[str] = set()
        self.due: dict[str, int] = {}

    def begin_batch(self, spark: SparkSession, batch_id: int) -> None:
        """Delete what earlier batches made superfluous."""
        for path in [path for path, by in self.due.items() if by < batch_id]:
            delete_own(spark, path)
            self.written.discard(path)
            del self.due[path]

    def drop_after(self, batch_id: int, *paths: str) -> None:
        self.due |= {path: batch_id for path in paths if path in self.written}


class CountStore:
    """Counts that add up over batches.

    The folder of the n-th batch holds the sum of as many batches up to it as the
    largest power of two in n, made from the folders before it.  The sum of all
    batches is then in a few folders, and each row is rewritten a few times only,
    however many batches there are."""

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path, schema
        self.keys = [column.split()[0] for column in schema.split(", ")][:-1]
        self.own = OwnFolders()

    def _folder(self, n: int) -> str:
        return f"{self.path}/batches={n:09d}"

    @staticmethod
    def _sums(n: int, down_to: int = 0) -> Iterator[int]:
        """The folders whose sums make up the batches after ``down_to`` up to ``n``."""
        while n > down_to:
            yield n
            n -= n & -n

    def _total(self, spark: SparkSession, numbers: list[int]) -> DataFrame:
        if not numbers:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*map(self._folder, numbers))

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.keys).agg(F.sum("n").alias("n"))

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add the counts of batch ``batch_id``, which follow each other from 0."""
        spark, n = counts.sparkSession, batch_id + 1
        self.own.begin_batch(spark, batch_id)
        merged = list(self._sums(n - 1, n - (n & -n)))
        total = counts.select(*self.keys, "n").union(self._total(spark, merged))
        self._summed(total).write.mode("overwrite").parquet(self._folder(n))
        self.own.written.add(self._folder(n))
        self.own.drop_after(batch_id, *map(self._folder, merged))

    def read(self, spark: SparkSession) -> DataFrame:
        """The sums over all completed batches."""
        done = [int(name.split("=")[1]) for name in subfolders(spark, self.path, finished=True)]
        return self._summed(self._total(spark, list(self._sums(max(done, default=0)))))


class HourStore:
    """Hashtag counts of hours: open ones as their records, closed ones as final
    counts that are written once."""

    OPEN = "window_start timestamp, key string, hashtags array<string>"
    COUNTS = "window_start timestamp, hashtag string, n bigint"

    def __init__(self, path: str):
        self.path = path
        self.own = OwnFolders()

    def _folder(self, part: str, batch_id: int) -> str:
        return f"{self.path}/{part}/batch={batch_id:09d}"

    def _last(self, spark: SparkSession, part: str, schema: str, batch_id: int | None = None) -> DataFrame:
        """A part as the batch before ``batch_id`` left it, or the last one."""
        if batch_id is None:
            done = subfolders(spark, f"{self.path}/{part}", finished=True)
            batch_id = int(done[-1].split("=")[1]) + 1 if done else 0
        if not batch_id:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._folder(part, batch_id - 1))

    @staticmethod
    def _counts(records: DataFrame) -> DataFrame:
        tags = records.select("window_start", F.explode("hashtags").alias("tag")).where("tag is not null")
        return tags.groupBy("window_start", F.lower("tag").alias("hashtag")).agg(F.count(F.lit(1)).alias("n"))

    def add(self, records: DataFrame, reached: int | None, batch_id: int) -> None:
        """Add ``records`` (window_start, key, hashtags) and close all hours that end
        by ``reached`` (epoch milliseconds)."""
        spark = records.sparkSession
        self.own.begin_batch(spark, batch_id)
        before = self._last(spark, "reached", "reached bigint", batch_id).agg(F.max("reached")).first()[0]
        reached = max((at for at in (before, reached) if at is not None), default=None)
        end = F.unix_millis("window_start") + HOUR_MS
        if before is not None:
            records = records.where(end > before)
        known = self._last(spark, "open", self.OPEN, batch_id)
        with stored(known.union(records).dropDuplicates(["key"]), "hours") as all_records:
            closed = end <= reached if reached is not None else F.lit(False)
            self._write(self._counts(all_records.where(closed)), "closed", batch_id)
            self._write(all_records.where(~closed), "open", batch_id)
        self._write(spark.createDataFrame([(reached,)], "reached bigint"), "reached", batch_id)
        self.own.drop_after(batch_id, *[self._folder(part, batch_id - 1) for part in ("open", "reached")])

    def _write(self, rows: DataFrame, part: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(part, batch_id))
        if part != "closed":
            self.own.written.add(self._folder(part, batch_id))

    def closed(self, spark: SparkSession) -> DataFrame:
        """The final counts of all closed hours."""
        done = subfolders(spark, f"{self.path}/closed", finished=True)
        if not done:
            return spark.createDataFrame([], self.COUNTS)
        return spark.read.schema(self.COUNTS).parquet(*[f"{self.path}/closed/{name}" for name in done])

    def open(self, spark: SparkSession) -> DataFrame:
        """The counts so far of hours that can still grow."""
        return self._counts(self._last(spark, "open", self.OPEN))


class ProfileStore:
    """The latest profile of every user, in buckets by user id.  An upsert writes new
    versions of the buckets it touches and leaves all others as they are."""

    def __init__(self, path: str, buckets: int = 64):
        self.path, self.buckets = path, buckets
        self.own = OwnFolders()

    def _newest(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """The newest folder of every bucket, from completed versions."""
        newest = {}
        for name in subfolders(spark, self.path, finished=True):
            if before is None or int(name.split("=")[1]) < before:
                newest |= {bucket: f"{self.path}/{name}/{bucket}" for bucket in subfolders(spark, f"{self.path}/{name}")}
        return newest

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(PROFILE).parquet(*folders) if folders else spark.createDataFrame([], PROFILE)

    def upsert(self, candidates: DataFrame, version: int) -> None:
        """Merge ``candidates`` into the table as its next ``version``, from 0.  A missing
        version before it stops the job: a table begun anew would lose profiles."""
        spark = candidates.sparkSession
        self.own.begin_batch(spark, version)
        if version and f"version={version - 1:09d}" not in subfolders(spark, self.path, finished=True):
            raise RuntimeError(f"version {version - 1} of the profiles in {self.path} is missing")
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        newest = self._newest(spark, version)
        with stored(candidates, "profile-candidates") as fresh:
            touched = [f"bucket={row.bucket}" for row in fresh.select(bucket).distinct().collect()]
            replaced = [newest[name] for name in touched if name in newest]
            merged = merge_profiles(self._read(spark, replaced), fresh).select("*", bucket)
            target = f"{self.path}/version={version:09d}"
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        self.own.written |= {f"{target}/{name}" for name in touched}
        self.own.drop_after(version, *replaced)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after its last completed version."""
        return self._read(spark, list(self._newest(spark).values()))
