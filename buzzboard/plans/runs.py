"""Restartable and incremental runs of the mention leaderboard job over the feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzboard.plans import tables
from buzzboard.sources.sinks import fresh_dir
from buzzboard.streaming.batch_runs import IncrementalDailyBoards, RestartableDailyBoards


def restartable_daily_top_mentions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_unit: int = 500,
    stop_after_units: int | None = None,
) -> DataFrame:
    """Daily mention leaderboards built segment file by segment file, resumable.

    Files are processed in name order, ``files_per_unit`` per committed unit. With
    ``stop_after_units`` the run stops after that many units (as a failure or a
    deadline would) and a second run resumes from the last commit. The result equals
    one uninterrupted run.
    """
    records = tables.feed_records(spark, data_dir)
    job = RestartableDailyBoards(root or fresh_dir(spark, "restartable"), files_per_unit=files_per_unit)
    if stop_after_units is not None:
        job.run(records, max_units=stop_after_units)
    job.run(records)
    return job.published(spark)


def incremental_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: str = "2015-04-30 00:00:00",
) -> DataFrame:
    """A first run over segment files up to ``cutoff``, then a refresh with the rest.

    The refresh recomputes only the days the new files touch (late records included)
    and puts their new boards in the place of the old ones.
    """
    records = tables.feed_records(spark, data_dir)
    job = IncrementalDailyBoards(root or fresh_dir(spark, "incremental"))
    job.run(records, until=cutoff)
    job.run(records)
    return job.boards(spark)
