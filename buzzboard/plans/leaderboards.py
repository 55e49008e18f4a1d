"""Daily leaderboard jobs.

The two standard jobs are presets of one pipeline::

    records -> day -> pieces/topics -> count per (day, topic) -> top k -> nest -> JSON

* ``daily_top_mentions`` (the mention job): counts every mention, keeps ties.
* ``daily_top_records`` (the record job): counts records per topic from raw lines and
  keeps one topic per distinct count.

The other functions here vary one knob (tie policy, empty topic, grain, feed) each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.operators.counting import (
    count_topics,
    explode_record_topics,
    daily_mentions,
    daily_records,
    explode_mentions,
    line_records,
    with_strict_day,
)
from buzzboard.functions.names import piece_topics, record_topic_set
from buzzboard.operators.ranking import leaderboards, top_k
from buzzboard.plans import tables
from buzzboard.sources.boards import BOARD_SCHEMA
from buzzboard.sources.feed import (
    read_segment_files,
    read_segment_lines,
    scan_typed,
    select_segments,
    typed_records,
)
from buzzboard.sources.sinks import fresh_dir, read_leaderboards, shared_dir, write_json_lines


def mention_boards(
    records: DataFrame, k: int = 10, ties: str = "keep", drop_empty: bool = False
) -> DataFrame:
    """``date, result``: each strict day's top ``k`` topics by mentions."""
    counts = daily_mentions(records, drop_empty=drop_empty)
    return leaderboards(counts, k, ties).withColumnRenamed("day", "date")


def dated_mention_boards(dated: DataFrame, k: int = 10, ties: str = "keep") -> DataFrame:
    """Like ``mention_boards`` for rows that already carry a valid ``day`` DATE."""
    counts = count_topics(explode_mentions(dated.where(F.col("day").isNotNull())))
    return leaderboards(counts, k, ties).withColumnRenamed("day", "date")


def mention_boards_flat(records: DataFrame, k: int = 10, ties: str = "keep") -> DataFrame:
    """``date, topic, count, rank``: the kept rows before nesting."""
    return top_k(daily_mentions(records), k, ties, with_rank=True).withColumnRenamed("day", "date")


def record_boards(
    records: DataFrame, k: int = 10, ties: str = "distinct", day: str = "sliced",
    list_key: str = "results",
) -> DataFrame:
    """``date, results``: each day's top ``k`` topics by records naming them."""
    counts = daily_records(records, day=day)
    return leaderboards(counts, k, ties, list_key=list_key).withColumnRenamed("day", "date")


def daily_top_mentions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = "*",
    k: int = 10,
) -> DataFrame:
    """The mention job: each day's ``k`` most-mentioned topics, ties kept.

    Selects segment files by name pattern, types the 27 fields by the fixed schema
    (records whose date does not parse are dropped), ranks, and writes JSON Lines with
    list key ``result`` to ``output`` - failing if that folder exists. Returns the
    written leaderboards, read back by schema.
    """
    records = select_segments(tables.feed_records(spark, data_dir), pattern)
    typed = typed_records(records).select(F.col("date").alias("day"), "all_names")
    boards = dated_mention_boards(typed, k)
    output = output or fresh_dir(spark, "daily_top_mentions")
    write_json_lines(boards, output, mode="errorifexists")
    return read_leaderboards(spark, output, "result")


def daily_top_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = "*",
    k: int = 10,
) -> DataFrame:
    """The record job: each day's top topics by lines naming them, one topic per count.

    Reads segment lines by name pattern, drops lines with fewer than 24 tab fields,
    takes the day from the first eight date characters, keeps the ``k`` largest
    distinct counts (smallest topic on a tie), and writes JSON Lines with list key
    ``results`` over any earlier output.
    """
    lines = select_segments(tables.feed_lines(spark, data_dir), pattern)
    boards = record_boards(line_records(lines), k, ties="distinct")
    output = output or fresh_dir(spark, "daily_top_records")
    write_json_lines(boards, output, mode="overwrite")
    return read_leaderboards(spark, output, "results")


def daily_top_mentions_from_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    output: str | None = None,
    k: int = 10,
    quote: bool = False,
) -> DataFrame:
    """The mention job over segment files on a file system.

    Reads ``<root>/<pattern>.gkg.csv`` as headerless TSV by the fixed schema (quoting
    off unless ``quote``), ranks mentions per strict day with ties kept, and writes
    JSON Lines with list key ``result``, failing if ``output`` exists.
    """
    records = read_segment_files(spark, root, pattern, quote=quote)
    typed = typed_records(records).select(F.col("date").alias("day"), "all_names")
    boards = dated_mention_boards(typed, k)
    output = output or fresh_dir(spark, "daily_top_mentions")
    write_json_lines(boards, output, mode="errorifexists")
    return read_leaderboards(spark, output, "result")


def daily_top_records_from_files(
    spark: SparkSession, root: str, pattern: str = "*", output: str | None = None, k: int = 10
) -> DataFrame:
    """The record job over segment files on a file system, read as raw lines.

    Writes JSON Lines with list key ``results`` over any earlier output.
    """
    lines = read_segment_lines(spark, root, pattern)
    boards = record_boards(line_records(lines), k, ties="distinct")
    output = output or fresh_dir(spark, "daily_top_records")
    write_json_lines(boards, output, mode="overwrite")
    return read_leaderboards(spark, output, "results")


def daily_top_records_exact(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """The record job as intended: first ``k`` topics by records, ties broken by topic."""
    boards = record_boards(line_records(tables.feed_lines(spark, data_dir)), k, ties="exact")
    output = output or fresh_dir(spark, "daily_top_records_exact")
    write_json_lines(boards, output, mode="overwrite")
    return read_leaderboards(spark, output, "results")


def daily_top_records_keep(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top topics by lines naming them, every topic tied at the cut kept."""
    return record_boards(line_records(tables.feed_lines(spark, data_dir)), k, ties="keep")


def daily_top_records_typed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The record job's ranking over the already split feed records."""
    return record_boards(tables.feed_records(spark, data_dir), k, ties="distinct")


def daily_top_mentions_distinct(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mention leaderboard keeping the ``k`` highest distinct counts, one topic each."""
    return mention_boards(tables.feed_records(spark, data_dir), k, ties="distinct")


def daily_top_mentions_exact(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mention leaderboard with exactly ``k`` entries where a day has them."""
    return mention_boards(tables.feed_records(spark, data_dir), k, ties="exact")


def daily_top_mentions_drop_empty(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mention leaderboard with the empty topic removed before ranking."""
    return mention_boards(tables.feed_records(spark, data_dir), k, drop_empty=True)


def daily_top_mentions_from_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = "*",
    k: int = 10,
) -> DataFrame:
    """The mention job run on raw segment lines: typed read (quoting off), then rank."""
    lines = select_segments(tables.feed_lines(spark, data_dir), pattern)
    typed = scan_typed(lines).select(F.col("date").alias("day"), "all_names")
    boards = dated_mention_boards(typed, k)
    output = output or fresh_dir(spark, "daily_top_mentions_from_lines")
    write_json_lines(boards, output, mode="errorifexists")
    return read_leaderboards(spark, output, "result")


def daily_top_mentions_by_feed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mention leaderboards computed separately for native and translated segments."""
    records = tables.feed_records(spark, data_dir).select(
        F.when(F.col("segment").contains(".translation."), "translation")
        .otherwise("native")
        .alias("feed"),
        "date",
        "all_names",
    )
    counts = count_topics(explode_mentions(with_strict_day(records), ["feed", "day"]), ["feed", "day"])
    return leaderboards(counts, k, group=["feed", "day"]).select(
        "feed", F.col("day").alias("date"), "result"
    )


def source_language(translation_info: str = "translation_info") -> F.Column:
    """The ``srclc`` code of a translated record's ``translation_info``, else ``native``."""
    code = F.regexp_extract(F.col(translation_info), r"srclc:([^;]*)", 1)
    return F.when(F.coalesce(code, F.lit("")) != "", code).otherwise(F.lit("native"))


def daily_top_mentions_by_language(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mention leaderboards per source language of the record and strict day, ties kept.

    Translated records carry their source language in ``translation_info``
    (``srclc:<code>;...``); records without one count as ``native``.
    """
    records = tables.feed_records(spark, data_dir).select(
        source_language().alias("language"), "date", "all_names"
    )
    keys = ["language", "day"]
    counts = count_topics(explode_mentions(with_strict_day(records), keys), keys)
    return leaderboards(counts, k, group=keys).select(
        "language", F.col("day").alias("date"), "result"
    )


def weekly_top_mentions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mention leaderboard per Monday-to-Sunday week, ties kept."""
    records = with_strict_day(tables.feed_records(spark, data_dir).select("date", "all_names"))
    weeks = records.select(F.date_trunc("week", "day").cast("date").alias("week_start"), "all_names")
    counts = count_topics(explode_mentions(weeks, ["week_start"]), ["week_start"])
    return leaderboards(counts, k, group=["week_start"])


def range_top_mentions(
    spark: SparkSession,
    data_dir: str,
    start: str = "2015-03-01",
    end: str = "2015-03-31",
    k: int = 10,
) -> DataFrame:
    """Most-mentioned topics over a span of days (both ends included), ties kept.

    Dates are also compared as text, which the Parquet scan can use to skip other months.
    """
    near = F.col("date").between(start.replace("-", ""), end.replace("-", "") + "999999")
    records = with_strict_day(tables.feed_records(spark, data_dir).select("date", "all_names").where(near))
    in_span = records.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    counts = count_topics(explode_mentions(in_span, []), [])
    return top_k(counts.withColumn("_all", F.lit(0)), k, "keep", group=["_all"], with_rank=True).select(
        "topic", "count", "rank"
    )


def monthly_leaderboard_runs(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """The mention job once per month of segment files, for feeds too large for one run.

    Each run selects its files by the name pattern ``yyyyMM*`` and writes JSON Lines to its
    own folder ``<output>/month=yyyyMM``, failing if that exists. A day whose records came in
    files of two months has a row in both.
    """
    output = output or fresh_dir(spark, "monthly_leaderboard_runs")
    months = tables.feed_records(spark, data_dir).select(F.substring("segment", 1, 6).alias("month")).distinct()
    for row in months.sort("month").collect():
        daily_top_mentions(spark, data_dir, f"{output}/month={row.month}", f"{row.month}*", k)
    schema = f"month STRING, date DATE, result {BOARD_SCHEMA.simpleString()}"
    return spark.read.schema(schema).json(output).select("month", "date", "result")


def job_result_comparison(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Both jobs' daily leaderboards side by side over the same strictly dated records.

    One row per day and topic kept by either side, with ``mention_count`` and
    ``record_count`` (NULL where that side did not keep the topic). Both counts come
    from one scan and one aggregate: each record contributes every piece as a mention
    and each distinct non-empty topic as a record, tagged in one array whose explode is
    linear in the record's pieces.
    """
    records = with_strict_day(tables.feed_records(spark, data_dir).select("date", "all_names"))

    def tagged(topics, mention: int, record: int):
        return F.transform(
            topics,
            lambda t: F.struct(
                t.alias("topic"), F.lit(mention).alias("m"), F.lit(record).alias("r")
            ),
        )

    tags = F.concat(
        tagged(piece_topics("all_names"), 1, 0), tagged(record_topic_set("all_names"), 0, 1)
    )
    rows = records.select("day", F.explode(tags).alias("t")).select("day", "t.*")
    # The two sides prune different columns from the aggregate, so Spark would compute it
    # twice; materialising it in the shared checkpoint folder reads the feed once.
    shared_dir(spark)
    both = (
        rows.groupBy("day", "topic")
        .agg(
            F.sum("m").cast("bigint").alias("mentions"),
            F.sum("r").cast("bigint").alias("records"),
        )
        .checkpoint(eager=True)
    )
    by_mention = top_k(both.withColumnRenamed("mentions", "count"), k, "keep")
    by_record = top_k(
        both.where(F.col("records") > 0).select("day", "topic", F.col("records").alias("count")),
        k,
        "distinct",
    )
    joined = by_mention.withColumnRenamed("count", "mention_count").join(
        by_record.withColumnRenamed("count", "record_count"), ["day", "topic"], "full"
    )
    return joined.select(F.col("day").alias("date"), "topic", "mention_count", "record_count")
