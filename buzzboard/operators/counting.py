"""From feed rows to daily topic counts.

Two ways of counting exist and both are kept:

* by **mention**: every piece counts, repeats within a record included;
* by **record**: a record counts once for each distinct non-empty topic it names.

Counting is a ``groupBy(day, topic).count()``: Spark aggregates each map partition
first, so a name that appears in a quarter of all records ships one partial count per
partition, and the final aggregate is spread over (day, topic) - never over day alone,
which would put a hot day in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzboard.functions.dates import sliced_day, strict_day
from buzzboard.functions.names import name_pieces, piece_topics, record_topic_set, topic_of
from buzzboard.sources.feed import DATE_FIELD, NAMES_FIELD, field_text


def with_strict_day(records: DataFrame, date_col: str = "date", out: str = "day") -> DataFrame:
    """Add the strict calendar day and keep only rows that have one."""
    return records.withColumn(out, strict_day(date_col)).where(F.col(out).isNotNull())


def explode_mentions(
    records: DataFrame, keys: list[str] | None = None, names_col: str = "all_names"
) -> DataFrame:
    """One row per piece with its topic; NULL or empty ``all_names`` gives no row.

    Pieces are exploded first and the topic is cut from each exploded row, so the
    extraction runs inside whole-stage code generation instead of an interpreted
    lambda over the array.
    """
    keys = keys if keys is not None else ["day"]
    # A plain explode makes the optimizer add a filter that splits every record once more.
    pieces = records.select(*keys, F.explode_outer(name_pieces(names_col)).alias("_piece"))
    return pieces.where(F.col("_piece").isNotNull()).select(*keys, topic_of("_piece").alias("topic"))


def explode_record_topics(
    records: DataFrame, keys: list[str] | None = None, names_col: str = "all_names"
) -> DataFrame:
    """One row per distinct non-empty topic of each record."""
    keys = keys if keys is not None else ["day"]
    topics = records.select(*keys, F.explode_outer(record_topic_set(names_col)).alias("topic"))
    return topics.where(F.col("topic").isNotNull())


def explode_named(records: DataFrame, keys: list[str], names_col: str = "all_names") -> DataFrame:
    """Pieces and records in one pass: ``keys, topic, mention``.

    ``mention`` is 1 in the row of every piece, and 0 in one more row for each distinct topic of
    the record. So the sum of ``mention`` counts mentions, and its zeros count records.
    """
    records = records.select(*keys, piece_topics(names_col).alias("_topics"))

    def tagged(topics: Column, mention: int) -> Column:
        return F.transform(topics, lambda t: F.struct(t.alias("topic"), F.lit(mention).alias("mention")))

    both = F.concat(tagged(F.col("_topics"), 1), tagged(F.array_distinct("_topics"), 0))
    return records.select(*keys, F.explode(both).alias("_t")).select(*keys, "_t.*")


def count_topics(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys + topic`` with ``count`` (bigint), one row per group that occurs."""
    keys = keys if keys is not None else ["day"]
    return rows.groupBy(*keys, "topic").agg(F.count(F.lit(1)).alias("count"))


def daily_mentions(records: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Mention counts per strict day and topic: ``day, topic, count``."""
    rows = explode_mentions(with_strict_day(records.select("date", "all_names")))
    if drop_empty:
        rows = rows.where(F.col("topic") != "")
    return count_topics(rows)


def daily_records(records: DataFrame, day: str = "strict") -> DataFrame:
    """Record counts per day and topic: ``day, topic, count``.

    ``day`` picks the day rule: ``strict`` (14-digit date-time) or ``sliced`` (first
    eight characters as ``yyyyMMdd``).
    """
    rule = strict_day if day == "strict" else sliced_day
    dated = records.select(rule("date").alias("day"), "all_names").where(F.col("day").isNotNull())
    return count_topics(explode_record_topics(dated))


def line_records(lines: DataFrame) -> DataFrame:
    """Raw lines as record-job rows: ``segment, [line_no,] date, all_names``.

    Lines with fewer than 24 tab-separated fields, the last of which holds the names, are
    dropped; no other cleaning is applied. Both fields are cut out of the line, which is never
    split whole. ``line_no`` comes along when the input has it (raw files read as text do not).
    """
    keys = [c for c in ("segment", "line_no") if c in lines.columns]
    long_enough = F.substring_index("line", "\t", NAMES_FIELD) != F.col("line")
    return lines.where(long_enough).select(
        *keys, field_text("line", DATE_FIELD).alias("date"), field_text("line", NAMES_FIELD).alias("all_names")
    )
