"""Restartable and incremental batch runs of the daily leaderboard job.

Both keep the names of processed segment files in a log next to their output and take
whatever files are not in it, however late they arrive and wherever their names sort.
Partial counts are written first, under the id of the attempt; a commit then logs the
attempt with its file names. Readers trust only logged attempts, so a stop at any point
leaves files that nothing reads - never a file counted twice or skipped.

Attempts add up over time. ``compact`` sums them into one, which a single commit puts in the place of
all; until then readers use the old ones. The folders it replaces are never read again, and
removing them is left to the owner of the storage. One run or compaction works on a folder at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.dates import segment_time
from buzzboard.operators.counting import daily_mentions
from buzzboard.operators.ranking import global_positions, leaderboards
from buzzboard.sources.boards import BOARD_SCHEMA
from buzzboard.sources.sinks import read_if_exists, shared_dir

log = logging.getLogger(__name__)


class JsonLog:
    """An append-only log. Every append is a folder of its own holding one part file.

    A part file appears complete or not at all, and a stop before that leaves a folder
    that readers see as empty and no later append uses.
    """

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def entries(self, spark: SparkSession) -> DataFrame:
        if read_if_exists(spark, self.path, "text") is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("recursiveFileLookup", "true").json(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.json(f"{self.path}/{uuid.uuid4().hex}")


class FileCounts:
    """Partial ``day, topic, count`` rows of processed segment files.

    ``<root>/counts`` has a folder for every attempt, ``<root>/commits`` names the files of every
    finished one. Each file of an attempt covers a short range of days, by which a reader of a few days
    skips the others; how many files there are depends on their size alone.
    """

    def __init__(self, root: str):
        self.counts_path = f"{root.rstrip('/')}/counts"
        self.commits = JsonLog(f"{root.rstrip('/')}/commits", "segment STRING, attempt STRING, level BIGINT")

    def pending(self, records: DataFrame) -> DataFrame:
        """Names of the files in ``records`` that no commit names."""
        done = self.commits.entries(records.sparkSession).select("segment")
        return records.select("segment").distinct().join(done, "segment", "left_anti")

    def write(self, records: DataFrame, files: DataFrame) -> str:
        """Count the records of ``files`` under a new attempt id, which is returned.

        The range of the names reaches the scan, which then skips files outside it.
        """
        first, last = files.agg(F.min("segment"), F.max("segment")).first()
        chosen = records.where(F.col("segment").between(first, last)).join(files, "segment", "left_semi")
        return self._write(daily_mentions(chosen))

    def _write(self, counts: DataFrame) -> str:
        attempt = f"run-{uuid.uuid4().hex}"
        rows = counts.repartitionByRange("day", "topic").sortWithinPartitions("day").withColumn("attempt", F.lit(attempt))
        rows.write.mode("append").partitionBy("attempt").parquet(self.counts_path)
        return attempt

    def commit(self, files: DataFrame, attempt: str, level: int = 0) -> None:
        """Make ``attempt`` the one that holds ``files``, in place of those of a lower level."""
        self.commits.append(files.select("segment", F.lit(attempt).alias("attempt"), F.lit(level).alias("level")))

    def covered(self, spark: SparkSession) -> int:
        """How many files are committed."""
        return self.commits.entries(spark).select("segment").distinct().count()

    def attempts(self, spark: SparkSession) -> DataFrame:
        """Ids of the attempts to read: for each committed file, the one of the highest level."""
        held = self.commits.entries(spark).groupBy("segment").agg(F.max(F.struct(F.coalesce("level", F.lit(0)), "attempt")).alias("held"))
        return held.select("held.attempt").distinct()

    def read(self, spark: SparkSession, attempt: str | None = None) -> DataFrame:
        """Counts of committed attempts, and of ``attempt`` before its commit."""
        table = read_if_exists(spark, self.counts_path)
        if table is None:
            return spark.createDataFrame([], "day DATE, topic STRING, count BIGINT, attempt STRING")
        valid = self.attempts(spark)
        if attempt is not None:
            valid = valid.union(spark.createDataFrame([(attempt,)], "attempt STRING"))
        return table.join(valid, "attempt", "left_semi")

    def compact(self, spark: SparkSession, prepare: Callable[[str], None] = lambda attempt: None) -> None:
        """Sum the counts of all committed attempts into one, ``prepare`` what belongs to it, and commit it in their place."""
        files = self.commits.entries(spark)
        level = files.agg(F.max(F.coalesce("level", F.lit(0)))).first()[0]
        if level is None:
            return
        attempt = self._write(_totals(self.read(spark)))
        prepare(attempt)
        self.commit(files.select("segment").distinct(), attempt, level + 1)


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "topic").agg(F.sum("count").cast("bigint").alias("count"))


def _boards(counts: DataFrame, k: int) -> DataFrame:
    return leaderboards(_totals(counts), k, "keep").withColumnRenamed("day", "date").select("date", "result")


class RestartableDailyBoards:
    """The daily mention leaderboard job, resumable after a stop at any point.

    Pending segment files are taken in name order, ``files_per_unit`` to a unit and up to
    ``units_per_pass`` units to a scan, which is committed as a whole. Boards are
    published under ``<root>/output`` when a run ends; a log written after them names the
    folder and the number of files it covers.
    """

    def __init__(
        self, root: str, k: int = 10, files_per_unit: int = 500, units_per_pass: int = 8
    ):
        self.root = root.rstrip("/")
        self.counts = FileCounts(self.root)
        self.versions = JsonLog(f"{self.root}/versions", "files BIGINT, path STRING")
        self.k = k
        self.files_per_unit = files_per_unit
        self.units_per_pass = units_per_pass

    def run(self, records: DataFrame, max_units: int | None = None) -> int:
        """Process pending files in order; stop after ``max_units``. Returns units done."""
        unit = F.floor((F.col("position") - 1) / self.files_per_unit)
        files = global_positions(self.counts.pending(records), [F.col("segment")]).withColumn("unit", unit)
        last = files.agg(F.max("unit")).first()[0]
        units = 0 if last is None else last + 1
        if max_units is not None:
            units = min(units, max_units)
        for start in range(0, units, self.units_per_pass):
            end = min(start + self.units_per_pass, units)
            group = files.where(F.col("unit").between(start, end - 1)).select("segment")
            self.counts.commit(group, self.counts.write(records, group))
        self.publish(records.sparkSession)
        return units

    def result(self, spark: SparkSession) -> DataFrame:
        """Leaderboards over every committed file."""
        return _boards(self.counts.read(spark), self.k)

    def _version(self, spark: SparkSession) -> tuple[int, str | None]:
        """How many files are committed, and the folder with boards over just these, if finished."""
        files = self.counts.covered(spark)
        found = self.versions.entries(spark).where(F.col("files") == files).agg(F.max("path")).first()[0]
        return files, found

    def publish(self, spark: SparkSession) -> None:
        """Write the boards over all committed files unless that version is finished already."""
        files, found = self._version(spark)
        if found is None:
            path = f"{self.root}/output/{uuid.uuid4().hex}"
            self.result(spark).write.parquet(path)
            self.versions.append(spark.createDataFrame([(files, path)], self.versions.schema))

    def published(self, spark: SparkSession) -> DataFrame:
        """The finished version over all committed files, computed if there is none."""
        _, found = self._version(spark)
        schema = f"date DATE, result {BOARD_SCHEMA.simpleString()}"
        return self.result(spark) if found is None else spark.read.schema(schema).parquet(found)


class IncrementalDailyBoards:
    """Keep a leaderboard table current as new segment files arrive.

    Each run counts the files that no earlier run processed, adds up the stored counts of
    the days they touch, writes those days' boards, and then commits the files. From the commit on
    the new boards take the place of the days' earlier ones. The records of earlier files are
    never read again. A run stopped before its commit changes nothing and is repeated with the same result.
    """

    def __init__(self, root: str, k: int = 10):
        self.root = root.rstrip("/")
        self.counts = FileCounts(self.root)
        self.boards_path = f"{self.root}/boards"
        self.k = k

    def run(self, records: DataFrame, until: str | None = None) -> None:
        """Process the new segment files, up to the segment time ``until`` if given.

        ``until`` is a text ``yyyy-MM-dd HH:mm:ss``.
        """
        spark = records.sparkSession
        if until is not None:
            records = records.where(segment_time("segment") <= F.lit(until).cast("timestamp_ntz"))
        shared_dir(spark)
        files = self.counts.pending(records).checkpoint()
        new = files.count()
        if not new:
            return
        attempt = self.counts.write(records, files)
        counts = self.counts.read(spark, attempt)
        # The touched days are bounded by the calendar; as values they let the scan skip files of other days.
        days = [r.day for r in counts.where(F.col("attempt") == attempt).select("day").distinct().collect()]
        self._write(_boards(counts.where(F.col("day").isin(days)), self.k), attempt, self.counts.covered(spark) + new)
        self.counts.commit(files, attempt)
        log.info("refreshed %d days", len(days))

    def _write(self, boards: DataFrame, attempt: str, files: int) -> None:
        """Store boards that ``files`` segment files went into; more files make the newer board."""
        rows = boards.select("date", "result", F.lit(files).cast("bigint").alias("files"), F.lit(attempt).alias("attempt"))
        rows.write.mode("append").partitionBy("attempt").parquet(self.boards_path)

    def boards(self, spark: SparkSession) -> DataFrame:
        """``date, result``: the newest committed board of each day."""
        table = read_if_exists(spark, self.boards_path)
        if table is None:
            return spark.createDataFrame([], f"date DATE, result {BOARD_SCHEMA.simpleString()}")
        committed = table.join(self.counts.attempts(spark), "attempt", "left_semi")
        return committed.groupBy("date").agg(F.max_by("result", "files").alias("result"))

    def compact(self, spark: SparkSession) -> None:
        """Gather the counts and boards of all runs in one folder each, so that readers open few files."""
        self.counts.compact(spark, lambda attempt: self._write(self.boards(spark), attempt, self.counts.covered(spark)))
