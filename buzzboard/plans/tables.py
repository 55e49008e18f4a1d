"""Locating the input tables inside a data folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from buzzboard.sources.feed import select_segments

_PATTERN: ContextVar[str | None] = ContextVar("segment pattern", default=None)

FEED_RECORDS = "feed_records"
FEED_LINES = "feed_lines"
BOARD_FILES = "board_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@contextmanager
def segments(pattern: str | None) -> Iterator[None]:
    """Within this block, jobs see only the feed's segment files whose name matches ``pattern``."""
    token = _PATTERN.set(pattern)
    try:
        yield
    finally:
        _PATTERN.reset(token)


def _chosen(feed: DataFrame) -> DataFrame:
    pattern = _PATTERN.get()
    return feed if pattern is None else select_segments(feed, pattern)


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chosen(spark.read.parquet(table_path(data_dir, FEED_RECORDS)))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chosen(spark.read.parquet(table_path(data_dir, FEED_LINES)))


def board_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, BOARD_FILES))
