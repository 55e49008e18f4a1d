"""Feed intake and hygiene: scans, file selection, defect reports, quarantine, dedupe.

Raw deliveries are dirty: short or long lines, blank lines, carriage returns, bad
dates, files delivered twice, ids reissued with new content, records arriving days
late. These jobs read the feed as delivered, report what is wrong and produce clean,
typed, day-partitioned tables for the counting jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.functions.dates import epoch_seconds, sliced_day, strict_day
from buzzboard.functions.names import piece_topics
from buzzboard.plans import tables
from buzzboard.sources.feed import (
    DATE_FIELD,
    FEED_COLUMNS,
    NAMES_FIELD,
    line_fields,
    lines_as_quoted_csv,
    scan_fields,
    scan_typed,
    select_segments,
    strip_carriage_return,
)
from buzzboard.sources.sinks import fresh_dir, write_table

_FULL_FIELDS = len(FEED_COLUMNS)
#: A segment file is due every quarter of an hour.
_SEGMENT_SECONDS = 900


def scan_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines as untyped field lists split on every tab, as the record job reads them."""
    return scan_fields(tables.feed_lines(spark, data_dir))


def scan_feed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines into the 27 typed feed columns by the fixed schema, quoting off."""
    return scan_typed(tables.feed_lines(spark, data_dir))


def scan_feed_typed_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines typed by the fixed schema with CSV quoting on (the old default reader).

    Kept to show what quoting does to this feed: a field that starts with an unclosed
    ``"`` swallows every field after it, so such records lose their names.
    """
    return lines_as_quoted_csv(tables.feed_lines(spark, data_dir))


def segment_select(spark: SparkSession, data_dir: str, pattern: str = "201503*") -> DataFrame:
    """Lines of the segment files whose name matches ``pattern + '.gkg.csv'``.

    Matching uses the file name, never the date field; a pattern matching no file is
    an error.
    """
    return select_segments(tables.feed_lines(spark, data_dir), pattern).select(
        "segment", "line_no", "line"
    )


def _defects(lines: DataFrame) -> DataFrame:
    """Per line: the cleaned line, its field count and the defect flags."""
    clean = lines.select(
        "segment", "line_no", strip_carriage_return("line").alias("line")
    ).withColumn("f", line_fields("line"))
    n = F.size("f")
    date = F.get(F.col("f"), DATE_FIELD)
    return clean.select(
        "segment",
        "line_no",
        "line",
        (F.col("line") == "").alias("is_blank"),
        ((F.col("line") != "") & (n < _FULL_FIELDS)).alias("is_short"),
        (n > _FULL_FIELDS).alias("is_long"),
        ((n >= 2) & strict_day(date).isNull()).alias("is_bad_date"),
        ((n >= NAMES_FIELD + 1) & (F.get(F.col("f"), NAMES_FIELD) == "")).alias("is_no_names"),
        F.when(F.col("line") == "", "blank")
        .when(n < NAMES_FIELD + 1, "short")
        .when(strict_day(date).isNull(), "bad_date")
        .alias("reason"),
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment file: lines of each defect kind, and repeated lines."""
    # Distinct lines are counted on a 96-bit fingerprint, so line text never crosses
    # the shuffle; collisions would have to happen inside one segment file.
    flagged = _defects(tables.feed_lines(spark, data_dir)).withColumn(
        "line_print", F.struct(F.xxhash64("line"), F.hash("line"))
    )

    def n(flag: str):
        return F.count(F.when(F.col(flag), 1)).cast("bigint")

    return flagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("lines"),
        n("is_blank").alias("blank"),
        n("is_short").alias("short"),
        n("is_long").alias("long"),
        n("is_bad_date").alias("bad_date"),
        n("is_no_names").alias("no_names"),
        (F.count(F.lit(1)) - F.count_distinct("line_no", "line_print")).cast("bigint").alias(
            "repeated"
        ),
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split raw lines into clean and quarantined lines, in one pass over the input.

    Each line gets the first reason that applies - ``blank``, ``short`` (under 24
    fields), ``bad_date`` - or none. The lines are written once, partitioned into the
    two tables ``<output>/kind=clean`` and ``<output>/kind=quarantine``; clean plus
    quarantined rows equal the input rows. Returns the quarantine table.
    """
    flagged = _defects(tables.feed_lines(spark, data_dir)).select(
        F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("kind"),
        "segment",
        "line_no",
        "reason",
        "line",
    )
    output = output or fresh_dir(spark, "quarantine_bad_lines")
    write_table(flagged, output, partition_by=["kind"])
    return (
        spark.read.parquet(output)
        .where(F.col("kind") == "quarantine")
        .select("segment", "line_no", "reason", "line")
    )


def dedupe_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (segment, line_no), with how many copies were delivered."""
    lines = tables.feed_lines(spark, data_dir)
    return lines.groupBy("segment", "line_no").agg(
        F.any_value("line").alias("line"), F.count(F.lit(1)).alias("copies")
    )


def row_fingerprint(columns: list[str]) -> F.Column:
    """A 96-bit fingerprint of a row's content, NULL distinct from every value.

    Two built-in hashes (xxHash64 and Murmur3) over the columns and the positions of
    their NULLs. Fingerprints are only compared between rows sharing a record id, a
    handful at a time, so a collision (odds about 2^-96 per pair) is negligible.
    """
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    cols = [F.col(c) for c in columns]
    return F.struct(F.xxhash64(*cols, nulls).alias("h64"), F.hash(*cols, nulls).alias("h32"))


def repeated_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids held by two or more rows: how many rows, how many distinct versions.

    Versions compare all 28 columns with NULL equal to NULL. Each row is reduced to a
    fixed-size fingerprint where it is read, so wide rows never cross the shuffle.
    """
    records = tables.feed_records(spark, data_dir)
    return (
        records.select("gkg_record_id", row_fingerprint(records.columns).alias("version"))
        .groupBy("gkg_record_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("version").alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )


def segment_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment file: rows, distinct ids, span of valid record times, bad dates."""
    records = tables.feed_records(spark, data_dir)
    ts = F.when(strict_day("date").isNotNull(), F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")))
    return (
        records.select("segment", "gkg_record_id", ts.alias("ts"))
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("gkg_record_id").alias("distinct_ids"),
            F.min("ts").alias("min_date"),
            F.max("ts").alias("max_date"),
            F.count(F.when(F.col("ts").isNull(), 1)).cast("bigint").alias("bad_dates"),
        )
    )


def missing_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of quarter hours between a feed's first and last segment file that have no file.

    Names without a real time on the quarter hour are ignored. Segment times are UTC; there
    are at most 96 a day and feed, so one window over each feed stays small.
    """
    feed = F.when(F.col("segment").contains(".translation."), "translation").otherwise("native")
    names = tables.feed_records(spark, data_dir).select(
        feed.alias("feed"), epoch_seconds(F.substring("segment", 1, 14)).alias("t")
    )
    due = names.where(F.col("t") % _SEGMENT_SECONDS == 0).distinct()
    before = F.lag("t").over(Window.partitionBy("feed").orderBy("t"))
    gaps = due.withColumn("before", before).where(F.col("t") - F.col("before") > _SEGMENT_SECONDS)
    return gaps.select(
        "feed",
        F.timestamp_seconds(F.col("before") + _SEGMENT_SECONDS).alias("gap_start"),
        F.timestamp_seconds(F.col("t") - _SEGMENT_SECONDS).alias("gap_end"),
        F.expr(f"(t - before) div {_SEGMENT_SECONDS} - 1").alias("missing_files"),
    )


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strict day: records, records delivered on a later day, and the largest lag.

    Lag is the segment file's time minus the record's time in whole minutes, rounded
    down; both are wall-clock readings of the digits, independent of time zones.
    """
    records = tables.feed_records(spark, data_dir).select(
        strict_day("date").alias("day"),
        epoch_seconds("date").alias("t"),
        F.substring("segment", 1, 14).alias("seg"),
    )
    dated = records.where(F.col("day").isNotNull())
    seg_day = strict_day("seg")
    lag = F.floor((epoch_seconds("seg") - F.col("t")) / F.lit(60)).cast("bigint")
    return (
        dated.select("day", (seg_day > F.col("day")).alias("late"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("late"), 1)).cast("bigint").alias("late_records"),
            F.max("lag").alias("max_lag_minutes"),
        )
        .withColumnRenamed("day", "date")
    )


def record_day_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's day under the strict parse and under the eight-character slice."""
    return tables.feed_records(spark, data_dir).select(
        "gkg_record_id",
        "segment",
        "date",
        strict_day("date").alias("strict_day"),
        sliced_day("date").alias("sliced_day"),
    )


def feed_ingest_by_day(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write record topics as a table partitioned by day; quarantine undated records.

    Writes ``<output>/topics`` (``gkg_record_id, segment, day, topics``, partitioned by
    ``day``) and ``<output>/quarantine`` (the full rows whose date does not parse).
    Rows are written from the input splits without a shuffle: segment files hold
    records of one or two days, so each writer touches few day partitions, and a hot
    day is written by as many tasks as it has input splits. Returns the topics table.
    """
    records = tables.feed_records(spark, data_dir)
    output = output or fresh_dir(spark, "feed_ingest_by_day")
    dated = records.select(
        "gkg_record_id",
        "segment",
        strict_day("date").alias("day"),
        F.coalesce(piece_topics("all_names"), F.array().cast("array<string>")).alias("topics"),
    )
    write_table(dated.where(F.col("day").isNotNull()), f"{output}/topics", partition_by=["day"])
    write_table(records.where(strict_day("date").isNull()), f"{output}/quarantine")
    return spark.read.parquet(f"{output}/topics").select(
        "gkg_record_id", "segment", F.col("day").cast("date").alias("day"), "topics"
    )
