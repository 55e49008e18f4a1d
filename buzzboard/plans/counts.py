"""Unranked counts and the exploded forms both jobs count from.

These jobs expose the intermediate tables of the leaderboard pipeline - per-record
topic sets, one row per piece, daily counts, ranks - for inspection and for
downstream analysis (volumes, shares, new names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.functions.dates import sliced_day, strict_day
from buzzboard.functions.names import name_pieces, piece_topics, record_topic_set
from buzzboard.operators.counting import (
    count_topics,
    daily_mentions,
    daily_records,
    explode_mentions,
    explode_record_topics,
    line_records,
    with_strict_day,
)
from buzzboard.operators.ranking import competition_rank, global_positions, top_k
from buzzboard.plans import tables



def _empty_topics():
    return F.array().cast("array<string>")


def daily_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention count of every topic on every strict day, unranked and uncut."""
    counts = daily_mentions(tables.feed_records(spark, data_dir))
    return counts.select(F.col("day").alias("date"), "topic", "count")


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw feed lines naming each non-empty topic on each sliced day."""
    counts = daily_records(line_records(tables.feed_lines(spark, data_dir)), day="sliced")
    return counts.select(F.col("day").alias("date"), "topic", "count")


def daily_topic_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic's mention count and competition rank within its day.

    The rank is computed from the per-day table of distinct counts rather than a
    window over all of a day's topics, so a hot day is not sorted in one task.
    """
    counts = daily_mentions(tables.feed_records(spark, data_dir))
    ranked = competition_rank(counts)
    return ranked.select(F.col("day").alias("date"), "topic", "count", "rank")


def daily_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All daily mention counts with their place in one global order.

    Order: count descending, then date ascending, then topic ascending. Positions are
    assigned by a distributed range sort, never by a single-partition window.
    """
    counts = daily_mentions(tables.feed_records(spark, data_dir)).select(
        F.col("day").alias("date"), "topic", "count"
    )
    return global_positions(counts, [F.col("count").desc(), F.col("date").asc(), F.col("topic").asc()])


def topic_mentions_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per piece of every record, with its strict day (NULL if invalid)."""
    records = tables.feed_records(spark, data_dir).select(
        "gkg_record_id", "segment", strict_day("date").alias("day"), "all_names"
    )
    return records.select(
        "gkg_record_id",
        "segment",
        "day",
        F.posexplode(piece_topics("all_names")).alias("pos", "topic"),
    ).select(
        "gkg_record_id", "segment", "day", (F.col("pos") + 1).cast("int").alias("position"), "topic"
    )


def record_topics_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw line (24+ fields) and distinct non-empty topic, with its sliced day."""
    lines = line_records(tables.feed_lines(spark, data_dir)).select(
        "segment", "line_no", sliced_day("date").alias("day"), "all_names"
    )
    return lines.select(
        "segment", "line_no", "day", F.explode(record_topic_set("all_names")).alias("topic")
    )


def record_topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's piece count and distinct non-empty topics in first-seen order."""
    records = tables.feed_records(spark, data_dir)
    return records.select(
        "gkg_record_id",
        "segment",
        F.coalesce(F.array_size(name_pieces("all_names")), F.lit(0)).cast("bigint").alias("pieces"),
        F.coalesce(record_topic_set("all_names"), _empty_topics()).alias("topics"),
    )


def daily_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strict day: records, named records, pieces and distinct non-empty topics.

    One scan: each record's distinct topics are exploded (a record without topics
    keeps one row), the rows are aggregated per (day, topic) - the first row of each
    record carrying its record-level figures - and the per-topic rows are summed per
    day. Distinct topics are the non-NULL topic groups of that day.
    """
    dated = with_strict_day(tables.feed_records(spark, data_dir).select("date", "all_names"))
    # Per-record values are computed before the explode; in the same select they would
    # be evaluated once per exploded row.
    per_record = dated.select(
        "day",
        F.coalesce(F.array_size(name_pieces("all_names")), F.lit(0)).alias("n_pieces"),
        record_topic_set("all_names").alias("topics"),
    )
    rows = per_record.select(
        "day", "n_pieces", F.posexplode_outer("topics").alias("pos", "topic")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_topic = rows.groupBy("day", "topic").agg(
        F.count(F.when(first, 1)).alias("records"),
        F.count(F.when(F.col("pos") == 0, 1)).alias("named_records"),
        F.sum(F.when(first, F.col("n_pieces"))).alias("pieces"),
    )
    return per_topic.groupBy("day").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("named_records").cast("bigint").alias("named_records"),
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("bigint").alias("pieces"),
        F.count("topic").alias("distinct_topics"),
    ).withColumnRenamed("day", "date")


def daily_topic_share(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each day's kept topics (rank <= k, ties kept) with their share of the day's pieces.

    A day's pieces are the sum of its topic counts, so both the ranking and the day
    totals come from the one (day, topic) aggregate of a single scan.
    """
    counts = daily_mentions(tables.feed_records(spark, data_dir))
    kept = top_k(counts, k, "keep")
    pieces = counts.groupBy("day").agg(F.sum("count").cast("bigint").alias("day_pieces"))
    return kept.join(pieces, "day").select(
        F.col("day").alias("date"),
        "topic",
        "count",
        "day_pieces",
        (F.col("count") / F.col("day_pieces")).alias("share"),
    )


def topic_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every topic: first day mentioned, mentions that day, mentions overall."""
    counts = daily_mentions(tables.feed_records(spark, data_dir))
    return counts.groupBy("topic").agg(
        F.min("day").alias("first_day"),
        F.min_by("count", "day").alias("first_count"),
        F.sum("count").cast("bigint").alias("total_count"),
    )


__all__ = [
    "daily_mention_counts",
    "daily_record_counts",
    "daily_topic_ranks",
    "daily_counts_sorted",
    "topic_mentions_exploded",
    "record_topics_exploded",
    "record_topic_sets",
    "daily_feed_volume",
    "daily_topic_share",
    "topic_first_appearance",
]
