"""A typed feed table from arriving line files, in which redelivered lines never appear twice.

The stream remembers lines in Spark's state store and not by reading the table again, so a
micro-batch costs the same however long the feed grows. A line's event time is that of its
segment file. The watermark follows the newest file at the distance of the longest delay: a copy that
comes within it meets the remembered line, and an older one is turned away unread.

That also turns away files that are first delivered later than the delay. ``FreshFeed.backfill``
adds them; it compares the landing folder with the table and can run once a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzboard.functions.dates import epoch_seconds
from buzzboard.sources.feed import scan_typed, strip_carriage_return
from buzzboard.sources.sinks import read_if_exists, write_table
from buzzboard.streaming.feed_stream import LINE_SCHEMA, line_stream, start_writer

LINE = ["segment", "line_no"]


def with_sent(lines: DataFrame) -> DataFrame:
    """Lines that are not blank, with the time ``sent`` in their file's name; a name without one counts as 1970."""
    sent = F.timestamp_seconds(F.coalesce(epoch_seconds(F.substring("segment", 1, 14)), F.lit(0)))
    return lines.where(strip_carriage_return("line") != "").withColumn("sent", sent)


class FreshFeed:
    """The typed table: ``<root>/feed`` is written by the stream, ``<root>/late`` by ``backfill``."""

    def __init__(self, landing: str, root: str, longest_delay_hours: int = 48):
        self.landing = landing
        self.feed_path = f"{root.rstrip('/')}/feed"
        self.late_path = f"{root.rstrip('/')}/late"
        self.longest_delay_hours = longest_delay_hours

    def table(self, spark: SparkSession) -> DataFrame:
        """``segment``, ``line_no`` and the typed feed columns, one row per line."""
        empty = scan_typed(spark.createDataFrame([], LINE_SCHEMA))
        parts = [read_if_exists(spark, path) for path in (self.feed_path, self.late_path)]
        found = [part.select(*empty.columns) for part in parts if part is not None]
        return found[0].unionAll(found[1]) if len(found) == 2 else (found or [empty])[0]

    def backfill(self, spark: SparkSession) -> None:
        """Add the lines that reached ``landing`` too late for the stream.

        Only files that the watermark has passed are looked at, so the stream may run meanwhile.
        Repeating it adds nothing.
        """
        known = self.table(spark).select(*LINE)
        newest = with_sent(known.withColumn("line", F.lit("-"))).agg(F.max("sent")).first()[0]
        if newest is None:
            return
        passed = F.lit(newest) - F.make_dt_interval(hours=F.lit(self.longest_delay_hours))
        landed = with_sent(spark.read.schema(LINE_SCHEMA).parquet(self.landing)).where(F.col("sent") <= passed)
        missed = landed.dropDuplicates(LINE).join(known, LINE, "left_anti")
        write_table(scan_typed(missed), self.late_path, "append")


def fresh_feed_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, longest_delay_hours: int = 48, **options
) -> tuple[StreamingQuery, FreshFeed]:
    """Append every line once to the typed table; the file sink's log makes a replayed batch count once."""
    feed = FreshFeed(landing, root, longest_delay_hours)
    lines = with_sent(line_stream(spark, landing, options.pop("max_files_per_trigger", None)))
    fresh = lines.withWatermark("sent", f"{longest_delay_hours} hours").dropDuplicatesWithinWatermark(LINE)
    writer = scan_typed(fresh).writeStream.format("parquet").option("path", feed.feed_path)
    return start_writer(writer, checkpoint, **options), feed
