"""Topic histories over the daily leaderboards: rank records, streaks, day-over-day change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.operators.counting import daily_mentions
from buzzboard.operators.ranking import top_k
from buzzboard.plans import tables


def _kept(spark: SparkSession, data_dir: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Daily mention counts and the rows kept on the daily boards (rank <= k, ties kept)."""
    counts = daily_mentions(tables.feed_records(spark, data_dir))
    return counts, top_k(counts, k, "keep", with_rank=True)


def topic_rank_history(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every topic ever kept: days kept, best rank, peak count, first and last day."""
    _, kept = _kept(spark, data_dir, k)
    return kept.groupBy("topic").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("rank").alias("best_rank"),
        F.max("count").alias("peak_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def topic_streaks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each kept topic's longest run of consecutive kept days (earliest run on a tie).

    Gaps and islands: within a run, ``day - row_number`` is constant. The window is
    per topic over its kept days only, which the calendar bounds.
    """
    _, kept = _kept(spark, data_dir, k)
    by_day = Window.partitionBy("topic").orderBy("day")
    islands = kept.select(
        "topic", "day", F.date_sub("day", F.row_number().over(by_day)).alias("island")
    )
    runs = islands.groupBy("topic", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start"), F.max("day").alias("end")
    )
    best = runs.groupBy("topic").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), "start", "end")).alias("r")
    )
    return best.select(
        "topic",
        (-F.col("r.neg")).cast("bigint").alias("streak_days"),
        F.col("r.start").alias("streak_start"),
        F.col("r.end").alias("streak_end"),
    )


def topic_day_over_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each day's kept topics with the change in mentions against the previous day.

    The previous day's count comes from ``lag`` over each topic's days, computed on the
    daily counts before ranking: one scan of the feed, and a window whose partitions
    hold at most one row per calendar day, however popular the topic.
    """
    counts = daily_mentions(tables.feed_records(spark, data_dir))
    by_topic = Window.partitionBy("topic").orderBy("day")
    previous = F.when(
        F.lag("day").over(by_topic) == F.date_sub("day", 1), F.lag("count").over(by_topic)
    ).otherwise(F.lit(0))
    with_prev = counts.withColumn("prev_count", previous.cast("bigint"))
    kept = top_k(with_prev, k, "keep", extra=["prev_count"])
    return kept.select(
        F.col("day").alias("date"),
        "topic",
        "count",
        "prev_count",
        (F.col("count") - F.col("prev_count")).alias("change"),
    )


def topic_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each topic's mentions decay after its peak, to tell lasting stories from one-day ones.

    The peak is the day with the most mentions, the first on a tie. ``lasted_days`` counts the days in a
    row, from the peak on, with more than half of the peak's mentions; a story still running
    when the feed ends has its days so far. ``later_share`` is the part of the topic's mentions that
    came after the peak. All steps work on a topic's days, which the calendar bounds, in one
    partitioning by topic.
    """
    of_topic = Window.partitionBy("topic")
    counts = daily_mentions(tables.feed_records(spark, data_dir))
    # The least of these pairs has the greatest count and, on a tie, the first day.
    peak = F.min(F.struct((-F.col("count")).alias("fewer"), "day")).over(of_topic)
    days = counts.withColumn("peak", peak).select(
        "topic", "day", "count", F.col("peak.day").alias("peak_date"), (-F.col("peak.fewer")).alias("peak_mentions")
    )
    high = (F.col("day") >= F.col("peak_date")) & (2 * F.col("count") > F.col("peak_mentions"))
    # Of the high days, those of the first unbroken row lie as far from the peak as high days came before them.
    before = F.count(F.when(high, 1)).over(of_topic.orderBy("day")) - 1
    running = high & (F.datediff("day", "peak_date") == before)
    later = F.sum(F.when(F.col("day") > F.col("peak_date"), F.col("count")).otherwise(0))
    return days.withColumn("running", running).groupBy("topic", "peak_date", "peak_mentions").agg(
        F.count(F.when(F.col("running"), 1)).alias("lasted_days"),
        F.sum("count").alias("mentions"),
        (later / F.sum("count")).alias("later_share"),
        F.max("day").alias("last_date"),
    )
