"""Structured Streaming jobs over segment files arriving in a landing folder.

Files land in a folder as they are delivered (every fifteen minutes for the feed).
The file source records which files each micro-batch read in its checkpoint, so a
restarted query resumes after the last committed batch and never reads a file twice.
Every ``foreachBatch`` handler below writes only idempotent, batch-keyed output, so
the one batch that may be replayed after a failure rewrites the same files.

Two file shapes are accepted, both as Parquet: record files (the 27 feed fields as
text plus ``segment``) and line files (``segment, line_no, line``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from buzzboard.functions.dates import segment_time, strict_day
from buzzboard.operators.counting import daily_mentions, daily_records, line_records
from buzzboard.sources.feed import FEED_COLUMNS, scan_typed
from buzzboard.sources.sinks import overwrite_partitions, read_if_exists
from buzzboard.streaming.boards import DailyBoardTable

RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("segment", T.StringType())]
)
LINE_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def record_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of feed records from Parquet record files arriving in ``landing``."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of raw lines from Parquet line files arriving in ``landing``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_writer(
    writer: DataStreamWriter, checkpoint: str, available_now: bool = True, interval: str = "15 minutes"
) -> StreamingQuery:
    """Start ``writer`` with its progress kept in ``checkpoint``.

    ``available_now`` processes everything that has landed and stops (a catch-up or
    scheduled run); otherwise the query keeps running, triggering every ``interval``.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, **options) -> StreamingQuery:
    """Run ``handler`` on every micro-batch; ``options`` are those of ``start_writer``."""
    return start_writer(stream.writeStream.foreachBatch(handler), checkpoint, **options)


def mention_counts_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, **options
) -> tuple[StreamingQuery, DailyBoardTable]:
    """Running mention counts per strict day and topic.

    Each batch adds its partial counts and rewrites the current counts of the days it
    touched; read them with ``current_totals``.
    """
    table = DailyBoardTable(root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        table.add_counts(daily_mentions(batch), batch_id)
        table.refresh_totals(session, table.batch_days(session, batch_id))

    stream = record_stream(spark, landing, options.pop("max_files_per_trigger", None))
    return start(stream.select("date", "all_names"), on_batch, checkpoint, **options), table


def mention_boards_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, k: int = 10, **options
) -> tuple[StreamingQuery, DailyBoardTable]:
    """Daily mention leaderboards (ties kept), updated for every day a batch touches.

    Late records update their day's board whenever they arrive; no day is frozen.
    """
    table = DailyBoardTable(root, k, "keep", "result")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        table.add_counts(daily_mentions(batch), batch_id)
        table.refresh(session, table.batch_days(session, batch_id))

    stream = record_stream(spark, landing, options.pop("max_files_per_trigger", None))
    return start(stream.select("date", "all_names"), on_batch, checkpoint, **options), table


def record_boards_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, k: int = 10, **options
) -> tuple[StreamingQuery, DailyBoardTable]:
    """The record job kept current as raw lines arrive: one topic per distinct count."""
    table = DailyBoardTable(root, k, "distinct", "results")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        table.add_counts(daily_records(line_records(batch), day="sliced"), batch_id)
        table.refresh(session, table.batch_days(session, batch_id))

    stream = line_stream(spark, landing, options.pop("max_files_per_trigger", None))
    return start(stream, on_batch, checkpoint, **options), table


class ClosingBoards:
    """Daily mention boards that close a day once its late-arrival window has passed.

    A record is too late when its segment file's time is more than ``close_after_hours``
    after the midnight that ends its day; such records are counted per day in
    ``<root>/dropped`` and otherwise ignored. Files are expected in delivery order; a
    record that still reaches an already emitted day (a file delivered out of order)
    is dropped and counted as ``closed``, so an emitted board never changes. The stream's progress is the greatest
    segment time seen (``<root>/progress``); a day's board is emitted once, when the
    progress passes the day's closing time. ``close_all`` closes the remaining days
    when the feed has ended.
    """

    def __init__(self, root: str, k: int = 10, close_after_hours: int = 48):
        self.root = root.rstrip("/")
        self.table = DailyBoardTable(root, k, "keep", "result")
        self.close_after_hours = close_after_hours
        self.progress_path = f"{self.root}/progress"
        self.dropped_path = f"{self.root}/dropped"
        self.closed_path = f"{self.root}/closed"

    def closes_at(self, day: F.Column) -> F.Column:
        return day.cast("timestamp_ntz") + F.make_dt_interval(
            F.lit(1), F.lit(self.close_after_hours)
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            self._handle(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _handle(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            strict_day("date").alias("day"),
            segment_time("segment").alias("seg_time"),
            "date",
            "all_names",
        ).where(F.col("day").isNotNull())
        too_late = F.coalesce(F.col("seg_time") > self.closes_at(F.col("day")), F.lit(False))
        # A day already emitted stays as emitted: rows reaching it from a file delivered
        # out of order are dropped too, and counted.
        # Days that this very batch closed before a replay are still open to it.
        closed = self.closed_days(spark, batch_id).withColumn("closed", F.lit(True))
        rows = rows.join(closed, "day", "left").withColumn("closed", F.coalesce("closed", F.lit(False)))
        reason = F.when(too_late, "late").when(F.col("closed"), "closed")
        rows = rows.withColumn("reason", reason)
        dropped = (
            rows.where(F.col("reason").isNotNull())
            .groupBy("day", "reason")
            .agg(F.count(F.lit(1)).alias("records"))
        )
        overwrite_partitions(
            dropped.withColumn("batch", F.lit(batch_id).cast("bigint")), self.dropped_path, ["batch"]
        )
        self.table.add_counts(daily_mentions(rows.where(F.col("reason").isNull())), batch_id)
        progress = rows.agg(F.max("seg_time").alias("seg_time")).withColumn(
            "batch", F.lit(batch_id).cast("bigint")
        )
        overwrite_partitions(progress, self.progress_path, ["batch"])
        self.close_days(spark, batch_id)

    def closed_days(self, spark: SparkSession, before: int) -> DataFrame:
        """Days that batches earlier than ``before`` closed."""
        closed = read_if_exists(spark, self.closed_path)
        if closed is None:
            return spark.createDataFrame([], "day DATE")
        return closed.where(F.col("batch") < before).select("day").distinct()

    def open_days(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        counts = self.table.counts(spark)
        if counts is None:
            return None
        return counts.select("day").distinct().join(self.closed_days(spark, batch_id), "day", "left_anti")

    def close_days(self, spark: SparkSession, batch_id: int) -> None:
        """Emit boards for open days whose closing time the stream has passed."""
        days = self.open_days(spark, batch_id)
        if days is None:
            return
        # One row: the greatest segment time seen so far.
        progress = spark.read.parquet(self.progress_path).agg(F.max("seg_time").alias("progress"))
        passed = self.closes_at(F.col("day")) < F.col("progress")
        self._emit(spark, days.join(F.broadcast(progress), passed, "left_semi"), batch_id)

    def _emit(self, spark: SparkSession, days: DataFrame, batch_id: int) -> None:
        closing = days.withColumn("batch", F.lit(batch_id).cast("bigint"))
        self.table.refresh(spark, days)
        overwrite_partitions(closing, self.closed_path, ["batch"])

    def close_all(self, spark: SparkSession) -> None:
        """The feed has ended: emit every day still open."""
        progress = read_if_exists(spark, self.progress_path)
        if progress is not None:
            after = progress.agg(F.max("batch")).first()[0] + 1
            self._emit(spark, self.open_days(spark, after), after)

    def dropped(self, spark: SparkSession) -> DataFrame | None:
        """Records dropped per day, reason (``late`` or ``closed``) and batch."""
        return read_if_exists(spark, self.dropped_path)

    def boards(self, spark: SparkSession) -> DataFrame:
        return self.table.boards(spark)


def late_aware_boards_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    k: int = 10,
    close_after_hours: int = 48,
    **options,
) -> tuple[StreamingQuery, ClosingBoards]:
    """Daily mention boards emitted once per day, after its late-arrival window."""
    boards = ClosingBoards(root, k, close_after_hours)
    stream = record_stream(spark, landing, options.pop("max_files_per_trigger", None))
    return start(stream.select("segment", "date", "all_names"), boards.on_batch, checkpoint, **options), boards


class SegmentIngest:
    """Typed feed table fed from arriving line files, each line ingested once.

    ``<root>/feed`` holds typed rows partitioned by batch. A batch skips lines, known by
    segment and line number, that an earlier batch ingested, and keeps one copy of each
    within itself; so a redelivered file adds nothing, and a file that first came cut short
    adds its missing lines. A replayed batch rewrites exactly the same rows.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.feed_path = f"{self.root}/feed"

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = scan_typed(batch).select(
            "segment", "line_no", "gkg_record_id", "date", "all_names"
        )
        feed = read_if_exists(spark, self.feed_path)
        if feed is not None:
            # The range of the batch's file names lets the scan skip most earlier files.
            first, last = batch.agg(F.min("segment"), F.max("segment")).first()
            earlier = feed.where((F.col("batch") < batch_id) & F.col("segment").between(first, last))
            typed = typed.join(earlier.select("segment", "line_no"), ["segment", "line_no"], "left_anti")
        fresh = typed.dropDuplicates(["segment", "line_no"]).withColumn(
            "batch", F.lit(batch_id).cast("bigint")
        )
        overwrite_partitions(fresh, self.feed_path, ["batch"])

    def table(self, spark: SparkSession) -> DataFrame:
        feed = read_if_exists(spark, self.feed_path)
        if feed is None:
            schema = "segment STRING, line_no BIGINT, gkg_record_id STRING, date DATE, all_names STRING"
            return spark.createDataFrame([], schema)
        return feed.select("segment", "line_no", "gkg_record_id", "date", "all_names")


def segment_ingest_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, **options
) -> tuple[StreamingQuery, SegmentIngest]:
    """Continuously ingest arriving line files into the typed feed table."""
    ingest = SegmentIngest(root)
    stream = line_stream(spark, landing, options.pop("max_files_per_trigger", None))
    return start(stream, ingest.on_batch, checkpoint, **options), ingest
