"""What is trending now: sliding-window leaderboards over arriving segment files.

The stream keeps its state in Spark's state store: fingerprints of the records that may still be
delivered again, and the counts of the windows that may still change. The watermark, which
follows the newest record at the distance of the longest delay, forgets both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzboard.functions.dates import epoch_seconds
from buzzboard.operators.counting import explode_mentions
from buzzboard.operators.ranking import leaderboards
from buzzboard.sources.boards import BOARD_SCHEMA
from buzzboard.sources.sinks import overwrite_partitions, read_if_exists
from buzzboard.streaming.feed_stream import RECORD_SCHEMA, record_stream, start

#: The time of a record that closes a feed: later than any other, so that no window stays open.
END_OF_FEED = "99990101000000"


def timely(records: DataFrame, longest_delay_hours: int) -> DataFrame:
    """Records with their ``time``, less those dated after their segment file or longer before it than the delay."""
    sent = epoch_seconds(F.substring("segment", 1, 14))
    delay = sent - epoch_seconds("date")
    return records.withColumn("time", F.timestamp_seconds(epoch_seconds("date"))).where(delay.between(0, 3600 * longest_delay_hours))


def row_prints(columns: list[str]) -> list[F.Column]:
    """Two hashes of a whole row; hashes skip NULLs, so which columns are NULL is hashed too."""
    parts = [*map(F.col, columns), *(F.col(c).isNull() for c in columns)]
    return [F.xxhash64(*parts).alias("print"), F.hash(*parts).alias("check")]


def window_counts(records: DataFrame, window: str, every: str, longest_delay_hours: int) -> DataFrame:
    """A stream of mention counts per window and topic, each sent once when its window can no longer change.

    Records equal in every column count once, however often and in whatever run they arrive.
    """
    known = timely(records, longest_delay_hours).select("time", "all_names", *row_prints(records.columns))
    fresh = known.withWatermark("time", f"{longest_delay_hours} hours").dropDuplicatesWithinWatermark(["print", "check"])
    return explode_mentions(fresh, ["time"]).groupBy(F.window("time", window, every), "topic").agg(F.count(F.lit(1)).alias("count"))


class TrendingBoards:
    """Leaderboards of closed windows under ``<root>/boards``, one folder per micro-batch that closed some."""

    def __init__(self, root: str, k: int = 10):
        self.boards_path = f"{root.rstrip('/')}/boards"
        self.k = k

    def on_batch(self, counts: DataFrame, batch_id: int) -> None:
        keys = ["window_start", "window_end"]
        counts = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "topic", "count")
        boards = leaderboards(counts, self.k, group=keys)
        overwrite_partitions(boards.withColumn("batch", F.lit(batch_id).cast("bigint")), self.boards_path, ["batch"])

    def boards(self, spark: SparkSession) -> DataFrame:
        """``window_start, window_end, result``, one row per closed window that named a topic."""
        table = read_if_exists(spark, self.boards_path)
        if table is None:
            return spark.createDataFrame([], f"window_start TIMESTAMP, window_end TIMESTAMP, result {BOARD_SCHEMA.simpleString()}")
        return table.select("window_start", "window_end", "result")


def trending_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    k: int = 10,
    window: str = "24 hours",
    every: str = "6 hours",
    longest_delay_hours: int = 48,
    **options,
) -> tuple[StreamingQuery, TrendingBoards]:
    """The top ``k`` topics, ties kept, of the last ``window``, renewed ``every`` so often. Window times are UTC."""
    boards = TrendingBoards(root, k)
    records = record_stream(spark, landing, options.pop("max_files_per_trigger", None))
    return start(window_counts(records, window, every, longest_delay_hours), boards.on_batch, checkpoint, **options), boards


def end_feed(spark: SparkSession, landing: str) -> None:
    """Deliver a last record that names nothing; the next run then closes all windows.

    Records delivered after it come too late for any window.
    """
    values = {"date": END_OF_FEED, "segment": f"{END_OF_FEED}.gkg.csv"}
    last = spark.createDataFrame([tuple(values.get(c) for c in RECORD_SCHEMA.names)], RECORD_SCHEMA)
    last.coalesce(1).write.mode("append").parquet(landing)
