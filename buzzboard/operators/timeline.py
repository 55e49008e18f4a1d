"""Saved-leaderboard operators: the latest board per day, date ranges, calendars, slots.

These re-express what a timeline viewer does in the browser as table operations, so
the same selection and layout can be produced for any number of days and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.names import sort_entries

SLOTS = 10


def latest_per_day(boards: DataFrame) -> DataFrame:
    """One board per day: latest ``written_at``, then largest file, line_no, item.

    ``boards`` has ``file, line_no, item, written_at, date, result``; boards without a
    date are dropped. This is an aggregate (``max_by``), not a window, so all boards of
    a popular day are reduced map-side before they are shuffled.
    Returns ``date, result`` (entries by count desc, then topic), ``file, written_at``.
    """
    chosen = (
        boards.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.max_by(
                F.struct("result", "file", "written_at"),
                F.struct("written_at", "file", "line_no", "item"),
            ).alias("b")
        )
    )
    return chosen.select(
        "date", sort_entries("b.result").alias("result"), "b.file", "b.written_at"
    )


def date_extent(df: DataFrame, col: str = "date") -> DataFrame:
    """One row: ``first_day``, ``last_day`` (both NULL when there is no date)."""
    return df.agg(F.min(col).alias("first_day"), F.max(col).alias("last_day"))


def calendar(
    extent: DataFrame, step_days: int = 1, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Days from ``start`` to ``end`` at ``step_days``; the bounds default to ``extent``.

    ``extent`` is a one-row frame of ``first_day, last_day``. No rows when start is
    after end or a bound is missing. The calendar is bounded by the date range, not by
    the data, so it is generated in a single row and exploded.
    """
    if step_days < 1:
        raise ValueError("step_days must be at least 1")
    lo: Column = F.lit(start).cast("date") if start else F.col("first_day")
    hi: Column = F.lit(end).cast("date") if end else F.col("last_day")
    days = F.when(
        lo <= hi, F.sequence(lo, hi, F.make_dt_interval(F.lit(step_days)))
    ).otherwise(F.array().cast("array<date>"))
    return extent.select(F.explode(days).alias("date"))


def lookup(days: DataFrame, boards: DataFrame) -> DataFrame:
    """Attach each day's board (``date, result``), keeping days that have none."""
    return days.join(boards.select("date", "result"), "date", "left")


def slots(df: DataFrame, list_col: str = "result", n: int = SLOTS) -> DataFrame:
    """``date, slot_1 .. slot_n``: the topic of the i-th entry, or '' when absent."""
    return df.select(
        "date",
        *[
            F.coalesce(F.get(F.col(list_col), i)["topic"], F.lit("")).alias(f"slot_{i + 1}")
            for i in range(n)
        ],
    )
