"""Approximate daily statistics for feeds too large to count exactly on every run.

* ``approx_daily_topic_cardinality`` - distinct topics per day from a HyperLogLog++
  sketch (about 1% relative error).
* ``approx_record_size_quantiles`` - median and 90th percentile of names per record
  from a quantile summary (rank error 1e-4).
* ``approx_daily_heavy_hitters`` - topics with at least 0.75% of the day's pieces, the
  midpoint of the band that the guarantees leave open, from a frequent-items sketch.
* ``approx_daily_top_mentions`` - the day's ten topics with the most mentions, within 0.5% of
  the day's pieces, ranked from frequent-items sketches.
* ``approx_trailing_topic_cardinality`` - distinct topics of the last week and month, from one
  stored sketch per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.names import name_pieces, record_topic_set
from buzzboard.operators.counting import explode_mentions, with_strict_day
from buzzboard.operators.sketches import (
    approx_distinct,
    approx_frequent,
    approx_quantiles,
    approx_top,
    distinct_summary,
    merged_distinct,
)
from buzzboard.plans import tables
from buzzboard.sources.sinks import fresh_dir, write_table

HEAVY_SHARE = 0.0075


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_strict_day(tables.feed_records(spark, data_dir).select("date", "all_names"))


def approx_daily_topic_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-empty topics per strict day with a valid record."""
    # explode_outer keeps a NULL-topic row for records without topics, so every day
    # with a valid record appears; the sketch ignores the NULLs. One scan.
    rows = _dated(spark, data_dir).select(
        "day", F.explode_outer(record_topic_set("all_names")).alias("topic")
    )
    return approx_distinct(rows, ["day"], "topic", "est_topics").withColumnRenamed("day", "date")


def approx_record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strict day: approximate median and 90th percentile of pieces per record."""
    sizes = _dated(spark, data_dir).select(
        "day", F.coalesce(F.array_size(name_pieces("all_names")), F.lit(0)).alias("size")
    )
    return approx_quantiles(sizes, ["day"], "size", {"p50": 0.5, "p90": 0.9}).withColumnRenamed(
        "day", "date"
    )


def approx_daily_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's topics holding at least 0.75% of the day's pieces, with estimated counts."""
    mentions = explode_mentions(_dated(spark, data_dir))
    frequent = approx_frequent(mentions, ["day"], "topic", HEAVY_SHARE)
    return frequent.select(F.col("day").alias("date"), "topic", F.col("count").cast("double").alias("est_count"))


def approx_daily_top_mentions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each day's ``k`` most mentioned topics with estimated counts; no count of single topics is shuffled."""
    top = approx_top(explode_mentions(_dated(spark, data_dir)), ["day"], "topic", k)
    return top.select(F.col("day").alias("date"), "topic", F.col("count").cast("double").alias("est_count"))


def _end_of(span_days: int) -> Callable[[Column], Column]:
    """The span of so many days that ends a number of days after ``day``."""
    return lambda later: F.struct(F.date_add("day", later).alias("date"), F.lit(span_days).alias("span_days"))


class TopicSummaries:
    """One small summary of each day's topics, kept in a table that outlives the feed.

    ``add`` appends the summaries of new records. A day then has one for each run that
    brought it records; they merge when read. A topic counted twice changes nothing, so
    records may be added again, after a failed run or a second delivery.
    """

    def __init__(self, path: str):
        self.path = path

    def add(self, records: DataFrame) -> None:
        dated = with_strict_day(records.select("date", "all_names"))
        topics = dated.select("day", F.explode_outer(record_topic_set("all_names")).alias("topic"))
        write_table(topics.groupBy("day").agg(distinct_summary("topic").alias("topics")), self.path, "append")

    def trailing(self, spark: SparkSession, spans: list[int]) -> DataFrame:
        """``date, span_days, est_topics``: distinct topics of the days ending with each day that has records."""
        summaries = spark.read.schema("day DATE, topics BINARY").parquet(self.path)
        days = summaries.select(F.col("day").alias("date")).distinct()
        ends = F.flatten(F.array(*(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), _end_of(n)) for n in spans)))
        counted = summaries.select("topics", F.explode(ends).alias("_e")).select("topics", "_e.*")
        # A summary also reaches days that have no records of their own.
        return counted.join(days, "date", "left_semi").groupBy("date", "span_days").agg(
            merged_distinct("topics").alias("est_topics")
        )


def approx_trailing_topic_cardinality(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Distinct topics of the 7 and 30 days ending with each day, from the summaries written to ``output``."""
    summaries = TopicSummaries(output or fresh_dir(spark, "topic-summaries"))
    summaries.add(tables.feed_records(spark, data_dir))
    return summaries.trailing(spark, [7, 30])
