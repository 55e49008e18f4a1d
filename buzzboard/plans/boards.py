"""Jobs over earlier leaderboard files: load, reduce, lay out, export, check, merge.

Result files from many runs, in five shapes, are loaded into one canonical table; the
latest board per day is what a timeline shows. These jobs produce the viewer's inputs
(calendar, per-day lookup, slot grid, the single JSON array it loads), audit the files,
compare them with fresh results and merge fresh results into the saved table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.functions.names import sort_entries
from buzzboard.operators.timeline import calendar, date_extent, latest_per_day, lookup, slots
from buzzboard.plans import tables
from buzzboard.plans.leaderboards import mention_boards
from buzzboard.sources.boards import BOARD_SCHEMA, parse_board_lines, read_result_files, saved_boards
from buzzboard.sources.feed import DATE_FIELD, NAMES_FIELD, field_text, read_segment_lines
from buzzboard.sources.sinks import (
    fresh_dir,
    overwrite_partitions,
    read_if_exists,
    write_json_lines,
    write_single_text,
    write_table,
)


def load_saved_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every board of every readable result-file line, in the canonical shape."""
    return saved_boards(tables.board_files(spark, data_dir))


def latest_board_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One board per day, the most recently written (ties: file, line_no, item)."""
    return latest_per_day(load_saved_boards(spark, data_dir))


def board_date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day covered by saved boards - the timeline's default range."""
    return date_extent(load_saved_boards(spark, data_dir))


def timeline_days(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    step_days: int = 1,
) -> DataFrame:
    """Calendar days from ``start`` to ``end`` at ``step_days`` (default: saved range)."""
    extent = board_date_extent(spark, data_dir)
    return calendar(extent, step_days, start, end)


def timeline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day of the saved range with its latest board; NULL when it has none."""
    latest = latest_board_per_day(spark, data_dir)
    days = calendar(date_extent(latest))
    return lookup(days, latest)


def timeline_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved day's first ten topics by position, '' for missing slots."""
    return slots(latest_board_per_day(spark, data_dir))


def topic_timeline(
    spark: SparkSession, data_dir: str, step_days: int = 1, start: str | None = None, end: str | None = None
) -> DataFrame:
    """The viewer's grid: ten topic slots for each day from ``start`` to ``end``.

    Both are ``yyyy-MM-dd`` texts; the saved range is shown where they are missing.
    """
    latest = latest_board_per_day(spark, data_dir)
    days = calendar(date_extent(latest), step_days, start, end)
    return slots(lookup(days, latest))


def timeline_zoom(
    spark: SparkSession,
    data_dir: str,
    start: str = "2015-02-01",
    end: str = "2015-03-31",
    step_days: int = 2,
) -> DataFrame:
    """The viewer's grid after zooming: only the days that ``start``, ``end`` and the step choose."""
    return topic_timeline(spark, data_dir, step_days, start, end)


def topic_timeline_from_feed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The same grid built straight from the feed's mention leaderboards."""
    boards = mention_boards(tables.feed_records(spark, data_dir), k)
    days = calendar(date_extent(boards))
    return slots(lookup(days, boards), n=10)


def month_number(time: str) -> Column:
    """Months since January 1970, in UTC, of the month that a timestamp falls in."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return 12 * (F.year(day) - 1970) + F.month(day) - 1


def timeline_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline as it stood at the start of each month (UTC), from the first board file to the last.

    Every board was the current one of its day from when it was written until the day's next
    board was. It is listed for the months that begin in that interval, so no month is compared
    with all boards. ``replaced_at`` is NULL for boards that still stand.
    """
    dated = load_saved_boards(spark, data_dir).where(F.col("date").isNotNull())
    boards = dated.groupBy("date", "written_at").agg(
        F.max_by(F.struct("file", "result"), F.struct("file", "line_no", "item")).alias("b")
    )
    replaced = F.lead("written_at").over(Window.partitionBy("date").orderBy("written_at"))
    last = dated.agg(F.max("written_at").alias("written_at")).select(month_number("written_at") + 1).scalar()
    boards = boards.withColumn("replaced_at", replaced)
    # A board written just when a month begins is shown from the next month on.
    first, end = month_number("written_at") + 1, F.coalesce(month_number("replaced_at"), last)
    months = F.when(first <= end, F.sequence(first, end))
    listed = boards.select("date", "written_at", "replaced_at", "b.*", F.explode(months).alias("month"))
    start = F.make_date(1970 + F.floor(F.col("month") / 12), F.col("month") % 12 + 1, F.lit(1))
    return listed.select(
        F.timestamp_seconds(86_400 * F.unix_date(start).cast("bigint")).alias("as_of"),
        "date",
        sort_entries("result").alias("result"),
        "file",
        "written_at",
        "replaced_at",
    )


def timeline_feed_json(boards: DataFrame) -> DataFrame:
    """One row, ``value``: the JSON array the viewer loads, days ascending.

    Each element is ``{"data": "yyyy-MM-dd", "result": [...]}``. Elements are rendered
    to JSON text in parallel; only the final join of one short text per day happens
    in a single task, and the number of days is bounded by the calendar.
    """
    elements = boards.select(
        "date",
        F.to_json(
            F.struct(F.date_format("date", "yyyy-MM-dd").alias("data"), F.col("result"))
        ).alias("json"),
    )
    return elements.agg(
        F.concat(
            F.lit("["),
            F.coalesce(
                F.array_join(
                    F.transform(
                        F.array_sort(F.collect_list(F.struct("date", "json"))), lambda e: e["json"]
                    ),
                    ",",
                ),
                F.lit(""),
            ),
            F.lit("]"),
        ).alias("value")
    )


def timeline_feed_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest saved boards as the viewer's single JSON array, in one text file."""
    latest = latest_board_per_day(spark, data_dir)
    output = output or fresh_dir(spark, "timeline_feed_export")
    write_single_text(timeline_feed_json(latest.select("date", "result")), output)
    return spark.read.text(output)


def viewer_file_from_segments(
    spark: SparkSession, root: str, pattern: str = "*", output: str | None = None, k: int = 10
) -> DataFrame:
    """From the segment files ``<root>/<pattern>.gkg.csv`` to the single JSON array that the viewer loads.

    Ranks mentions per strict day with ties kept, writes the array to one text file in ``output`` and returns the
    boards read back from it. Lines are split on tabs only; a pattern that matches no file is an error.
    """
    lines = read_segment_lines(spark, root, pattern)
    records = lines.select(field_text("line", DATE_FIELD).alias("date"), field_text("line", NAMES_FIELD).alias("all_names"))
    output = output or fresh_dir(spark, "viewer-file")
    write_single_text(timeline_feed_json(mention_boards(records, k)), output)
    return read_result_files(spark, output).select("date", "result")


def normalize_board_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite every saved board with a valid day in the canonical JSON Lines shape.

    Writes ``<output>/boards`` (``file, line_no, item, date, result``; entries by count
    desc, then topic) and ``<output>/report``, one JSON object counting the lines read,
    lines dropped as unreadable and boards dropped for lacking a valid day.
    """
    lines = tables.board_files(spark, data_dir)
    boards = saved_boards(lines)
    canonical = boards.where(F.col("date").isNotNull()).select(
        "file", "line_no", "item", "date", sort_entries("result").alias("result")
    )
    output = output or fresh_dir(spark, "normalize_board_files")
    write_json_lines(canonical, f"{output}/boards")
    parsed = parse_board_lines(lines)
    report = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("dropped_lines"),
        F.sum(
            F.coalesce(F.array_size(F.filter("boards", lambda b: b["date"].isNull())), F.lit(0))
        ).alias("dropped_boards"),
    )
    write_json_lines(report.coalesce(1), f"{output}/report")
    schema = f"file STRING, line_no BIGINT, item INT, date DATE, result {BOARD_SCHEMA.simpleString()}"
    return spark.read.schema(schema).json(f"{output}/boards")


def board_file_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per result file: lines, unreadable lines, boards, empty and undated boards, days."""
    parsed = parse_board_lines(tables.board_files(spark, data_dir))
    per_line = parsed.select(
        "file",
        "written_at",
        F.col("valid"),
        F.coalesce(F.array_size("boards"), F.lit(0)).alias("boards"),
        F.coalesce(F.array_size(F.filter("boards", lambda b: F.array_size(b["result"]) == 0)), F.lit(0)).alias(
            "empty"
        ),
        F.coalesce(F.array_size(F.filter("boards", lambda b: b["date"].isNull())), F.lit(0)).alias(
            "undated"
        ),
        F.array_min(F.transform("boards", lambda b: b["date"])).alias("lo"),
        F.array_max(F.transform("boards", lambda b: b["date"])).alias("hi"),
    )
    return per_line.groupBy("file").agg(
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("bad_lines"),
        F.sum("boards").cast("bigint").alias("boards"),
        F.sum("empty").cast("bigint").alias("empty_boards"),
        F.sum("undated").cast("bigint").alias("undated_boards"),
        F.min("lo").alias("first_day"),
        F.max("hi").alias("last_day"),
    )


def distinct_entries(ordered: str) -> Column:
    """Of entries sorted by topic and count, the last of each topic: the one with its largest count."""
    entries = F.col(ordered)

    def last(e: Column, i: Column) -> Column:
        return (i + 1 == F.array_size(entries)) | ~F.get(entries, i + 1)["topic"].eqNullSafe(e["topic"])

    return F.filter(entries, last)


def board_rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's saved board changed from one result file to the next.

    A file's board for a day is its last one. Files of a day are ordered by that board's
    ``written_at``, then by name.
    """
    order = F.struct("written_at", "line_no", "item")
    last = (
        load_saved_boards(spark, data_dir)
        .where(F.col("date").isNotNull())
        .groupBy("date", "file")
        .agg(F.max_by(F.struct("written_at", "result"), order).alias("b"))
        .select("date", "file", "b.written_at", F.coalesce("b.result", F.array().cast(BOARD_SCHEMA)).alias("result"))
        .select("date", "file", "written_at", F.array_sort("result").alias("ordered"))
        .select("date", "file", "written_at", distinct_entries("ordered").alias("new"))
    )
    by_day = Window.partitionBy("date").orderBy("written_at", "file")
    pairs = last.select(
        "*", F.lag("file").over(by_day).alias("prev_file"), F.lag("new").over(by_day).alias("old")
    ).where(F.col("prev_file").isNotNull())

    def size(c: Column) -> Column:
        return F.array_size(c).cast("bigint")

    new, old = F.col("new.topic"), F.col("old.topic")
    unchanged = size(F.array_intersect("new", "old"))
    return pairs.select(
        "date",
        "file",
        "written_at",
        "prev_file",
        size(F.array_except(new, old)).alias("added"),
        size(F.array_except(old, new)).alias("removed"),
        (size(F.array_intersect(new, old)) - unchanged).alias("recounted"),
        unchanged.alias("unchanged"),
    )


def board_drift_check(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Days where saved boards and boards recomputed from the feed agree or differ."""
    saved = latest_board_per_day(spark, data_dir).select("date", F.col("result").alias("saved"))
    computed = mention_boards(tables.feed_records(spark, data_dir), k).select(
        "date", F.col("result").alias("computed")
    )
    both = saved.join(computed, "date")

    def topics(c: str):
        return F.transform(c, lambda e: e["topic"])

    return both.select(
        "date",
        F.array_size("saved").cast("bigint").alias("saved_topics"),
        F.array_size("computed").cast("bigint").alias("computed_topics"),
        F.array_size(F.array_intersect(topics("saved"), topics("computed"))).cast("bigint").alias("common"),
        (F.array_sort("saved") == F.array_sort("computed")).alias("same"),
    )


def board_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Merge the feed's fresh mention boards into the saved boards and write the table.

    The leaderboard table at ``output`` is partitioned by ``date``. A new table is
    first seeded with the latest saved board of each day; fresh boards are then written with
    dynamic partition overwrite, which replaces exactly the recomputed days and keeps
    all others - the upsert, done by the file layout instead of a join. Returns the
    merged table.
    """
    saved = latest_board_per_day(spark, data_dir).select(
        "date", "result", F.lit("saved").alias("origin")
    )
    computed = mention_boards(tables.feed_records(spark, data_dir), k).select(
        "date", "result", F.lit("computed").alias("origin")
    )
    output = output or fresh_dir(spark, "board_upsert")
    if read_if_exists(spark, output) is None:
        write_table(saved, output, partition_by=["date"])
    overwrite_partitions(computed, output, ["date"])
    table = spark.read.parquet(output)
    return table.select(F.col("date").cast("date").alias("date"), "result", "origin")
