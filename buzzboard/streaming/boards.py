"""A daily leaderboard table maintained from partial counts.

Layout under ``root``::

    counts/day=<d>/batch=<n>/   partial (day, topic, count) of one unit of input
    totals/day=<d>/             current (topic, count) of day d, for readers of counts
    boards/date=<d>/            the current leaderboard of day d

Each unit of input (a micro-batch, a commit group) adds its partial counts under its
own ``batch`` partition with dynamic partition overwrite, so writing the same unit
twice leaves the same files. Boards are then recomputed for the days that unit
touched only, from the counts of all units for those days, and written with dynamic
partition overwrite, replacing exactly those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.operators.ranking import leaderboards
from buzzboard.sources.boards import BOARD_SCHEMA
from buzzboard.sources.sinks import overwrite_partitions, read_if_exists


class DailyBoardTable:
    """Leaderboards per day, refreshed day by day from accumulated partial counts."""

    def __init__(self, root: str, k: int = 10, ties: str = "keep", list_key: str = "result"):
        self.root = root.rstrip("/")
        self.counts_path = f"{self.root}/counts"
        self.totals_path = f"{self.root}/totals"
        self.boards_path = f"{self.root}/boards"
        self.k = k
        self.ties = ties
        self.list_key = list_key

    def add_counts(self, partial: DataFrame, batch: int) -> None:
        """Store one unit's ``day, topic, count`` rows under its batch number.

        Rows are gathered by day first, so that a day gets one file, or a few if it is large.
        """
        rows = partial.select("topic", "count", "day", F.lit(batch).cast("bigint").alias("batch")).hint("rebalance", F.col("day"))
        overwrite_partitions(rows, self.counts_path, ["day", "batch"])

    def counts(self, spark: SparkSession) -> DataFrame | None:
        """All stored partial counts (``topic, count, day, batch``), or None if none yet."""
        table = read_if_exists(spark, self.counts_path)
        if table is None:
            return None
        return table.withColumn("day", F.col("day").cast("date"))

    def totals(self, spark: SparkSession, days: DataFrame | None = None) -> DataFrame | None:
        """Current ``day, topic, count`` summed over all units, optionally for ``days`` only."""
        table = self.counts(spark)
        if table is None:
            return None
        if days is not None:
            table = table.join(days.select("day").distinct(), "day", "left_semi")
        return table.groupBy("day", "topic").agg(F.sum("count").cast("bigint").alias("count"))

    def batch_days(self, spark: SparkSession, batch: int) -> DataFrame:
        """Days that unit ``batch`` added counts for (none if nothing was stored yet)."""
        table = self.counts(spark)
        if table is None:
            return spark.createDataFrame([], "day DATE")
        return table.where(F.col("batch") == batch).select("day").distinct()

    def refresh_totals(self, spark: SparkSession, days: DataFrame) -> None:
        """Rewrite the current counts of ``days`` into the compact totals table."""
        totals = self.totals(spark, days)
        if totals is not None:
            overwrite_partitions(totals, self.totals_path, ["day"])

    def current_totals(self, spark: SparkSession) -> DataFrame:
        """Current ``day, topic, count`` as kept by ``refresh_totals`` (a plain scan)."""
        table = read_if_exists(spark, self.totals_path)
        if table is None:
            return spark.createDataFrame([], "day DATE, topic STRING, count BIGINT")
        return table.select(F.col("day").cast("date").alias("day"), "topic", "count")

    def refresh(self, spark: SparkSession, days: DataFrame) -> None:
        """Recompute and replace the boards of ``days``."""
        totals = self.totals(spark, days)
        if totals is None:
            return
        boards = leaderboards(totals, self.k, self.ties, list_key=self.list_key)
        overwrite_partitions(boards.withColumnRenamed("day", "date"), self.boards_path, ["date"])

    def boards(self, spark: SparkSession) -> DataFrame:
        """The current leaderboards: ``date`` and the entry list, one row per day."""
        table = read_if_exists(spark, self.boards_path)
        if table is None:
            schema = f"date DATE, {self.list_key} {BOARD_SCHEMA.simpleString()}"
            return spark.createDataFrame([], schema)
        return table.select(F.col("date").cast("date").alias("date"), self.list_key)
