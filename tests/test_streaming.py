"""Streaming, restartable and incremental runs give the batch job's result."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from buzzboard.plans.leaderboards import mention_boards, record_boards
from buzzboard.operators.counting import daily_mentions, line_records
from buzzboard.streaming import feed_stream
from buzzboard.streaming.batch_runs import IncrementalDailyBoards, RestartableDailyBoards
from tests.feed_rows import SEGMENTS, records_frame, write_record_files
from tests.helpers import spark_rows


def test_boards_stream_equals_batch_and_survives_restart(spark, scratch):
    landing, root, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    write_record_files(landing, SEGMENTS[:3], start=1_000_000)
    query, table = feed_stream.mention_boards_stream(
        spark, landing, root, ckpt, max_files_per_trigger=2
    )
    query.awaitTermination()
    first = records_frame(spark).where("segment <= '20150219000000.gkg.csv'")
    assert spark_rows(table.boards(spark)) == spark_rows(mention_boards(first))
    # More files arrive; a restart on the same checkpoint reads only the new ones.
    write_record_files(landing, SEGMENTS, start=1_000_000)
    query, table = feed_stream.mention_boards_stream(
        spark, landing, root, ckpt, max_files_per_trigger=2
    )
    query.awaitTermination()
    assert spark_rows(table.boards(spark)) == spark_rows(mention_boards(records_frame(spark)))


def test_mention_counts_stream(spark, scratch):
    landing = f"{scratch}/landing"
    write_record_files(landing)
    query, table = feed_stream.mention_counts_stream(
        spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1
    )
    query.awaitTermination()
    want = spark_rows(daily_mentions(records_frame(spark)))
    assert spark_rows(table.totals(spark)) == want
    assert spark_rows(table.current_totals(spark)) == want


def test_late_aware_stream_drops_records_past_the_window(spark, scratch):
    landing = f"{scratch}/landing"
    write_record_files(landing)
    query, boards = feed_stream.late_aware_boards_stream(
        spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1
    )
    query.awaitTermination()
    # Before the feed ends, only days whose window has passed are emitted.
    emitted = {r.date.isoformat() for r in boards.boards(spark).collect()}
    assert emitted == {"2015-02-18", "2015-02-19"}
    boards.close_all(spark)
    # f1 (day 2015-02-19, delivered 2015-02-23 12:00) is over 48 hours past the day.
    on_time = records_frame(spark).where("gkg_record_id != 'f1'")
    assert spark_rows(boards.boards(spark)) == spark_rows(mention_boards(on_time))
    dropped = boards.dropped(spark).groupBy().sum("records").first()[0]
    assert dropped == 1


def test_record_boards_stream(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    lines = []
    for i, (seg, rows) in enumerate(SEGMENTS):
        part = [
            {"segment": seg, "line_no": j + 1, "line": "\t".join([rid, d or "", "1"] + [""] * 20 + [n or "", "", "", ""])}
            for j, (rid, d, n) in enumerate(rows)
        ]
        lines.extend(part)
        path = f"{landing}/{seg}.parquet"
        pq.write_table(pa.Table.from_pylist(part), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    query, table = feed_stream.record_boards_stream(
        spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=2
    )
    query.awaitTermination()
    batch = spark.createDataFrame(lines, "segment STRING, line_no BIGINT, line STRING")
    assert spark_rows(table.boards(spark)) == spark_rows(record_boards(line_records(batch)))


def test_segment_ingest_skips_redelivered_files(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Made-up lines; the second file of segment A is a redelivery of the first.
    a = [{"segment": "A.gkg.csv", "line_no": i, "line": f"id{i}\t20150218000000\t1\r"} for i in (1, 2)]
    b = [{"segment": "B.gkg.csv", "line_no": 1, "line": ""}, {"segment": "B.gkg.csv", "line_no": 2, "line": "x\tbad"}]
    for i, (name, rows) in enumerate([("a1", a), ("b1", b), ("a2", a)]):
        path = f"{landing}/{name}.parquet"
        pq.write_table(pa.Table.from_pylist(rows), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    query, ingest = feed_stream.segment_ingest_stream(
        spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1
    )
    query.awaitTermination()
    got = sorted((r.segment, r.line_no, r.gkg_record_id, str(r.date)) for r in ingest.table(spark).collect())
    assert got == [
        ("A.gkg.csv", 1, "id1", "2015-02-18"),
        ("A.gkg.csv", 2, "id2", "2015-02-18"),
        ("B.gkg.csv", 2, "x", "None"),
    ]


def test_restartable_run_resumes_without_double_counting(spark, scratch):
    records = records_frame(spark)
    job = RestartableDailyBoards(f"{scratch}/run", files_per_unit=2, units_per_pass=1)
    assert job.run(records, max_units=1) == 1
    partial = records.where("segment <= '20150218120000.translation.gkg.csv'")
    assert spark_rows(job.published(spark)) == spark_rows(mention_boards(partial))
    # An attempt cut short before its commit leaves files that are never read.
    job.counts.write(records, records.where("segment >= '20150219'").select("segment").distinct())
    assert job.run(records) == 2
    assert spark_rows(job.result(spark)) == spark_rows(mention_boards(records))
    assert spark_rows(job.published(spark)) == spark_rows(mention_boards(records))
    assert job.run(records) == 0
    # A fresh run with several units per pass gives the same result.
    other = RestartableDailyBoards(f"{scratch}/run2", files_per_unit=1, units_per_pass=4)
    assert other.run(records) == 6
    assert spark_rows(other.published(spark)) == spark_rows(mention_boards(records))


def test_incremental_refresh_equals_full_run(spark, scratch):
    records = records_frame(spark)
    job = IncrementalDailyBoards(f"{scratch}/inc")
    job.run(records, until="2015-02-20 00:00:00")
    partial = records.where("segment < '20150220'")
    assert spark_rows(job.boards(spark)) == spark_rows(mention_boards(partial))
    job.run(records)
    assert spark_rows(job.boards(spark)) == spark_rows(mention_boards(records))
    job.run(records)
    assert spark_rows(job.boards(spark)) == spark_rows(mention_boards(records))


def test_streaming_command_line(spark, scratch):
    from buzzboard.streaming.run import main

    landing = f"{scratch}/landing"
    write_record_files(landing)
    args = ["late-aware-boards", "--landing", landing, "--root", f"{scratch}/out", "--checkpoint", f"{scratch}/ckpt"]
    main(args + ["--max-files", "2", "--close-all"])
    boards = feed_stream.ClosingBoards(f"{scratch}/out").boards(spark)
    on_time = records_frame(spark).where("gkg_record_id != 'f1'")
    assert spark_rows(boards) == spark_rows(mention_boards(on_time))


def test_streams_survive_batches_without_valid_rows(spark, scratch):
    # Made-up segment whose records all have unreadable dates or no names.
    empty = [("20150218001500.gkg.csv", [("z1", "notadate", "Alpha,1"), ("z2", None, None)])]
    landing = f"{scratch}/landing"
    write_record_files(landing, empty + SEGMENTS[:2], start=1_000_000)
    query, table = feed_stream.mention_boards_stream(
        spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1
    )
    query.awaitTermination()
    first = records_frame(spark).where("segment <= '20150218120000.translation.gkg.csv'")
    assert spark_rows(table.boards(spark)) == spark_rows(mention_boards(first))
    lines = f"{scratch}/lines"
    os.makedirs(lines)
    pq.write_table(pa.Table.from_pylist([{"segment": "A.gkg.csv", "line_no": 1, "line": ""}]), f"{lines}/a.parquet")
    query, ingest = feed_stream.segment_ingest_stream(spark, lines, f"{scratch}/ing", f"{scratch}/ck2")
    query.awaitTermination()
    assert ingest.table(spark).count() == 0


def test_compaction_changes_no_result_before_or_after_its_commit(spark, scratch):
    records = records_frame(spark)
    job = IncrementalDailyBoards(f"{scratch}/inc")
    job.compact(spark)
    for until in ("2015-02-18 00:15:00", "2015-02-19 00:00:00", "2015-02-21 00:00:00"):
        job.run(records, until=until)
    partial = spark_rows(mention_boards(records.where("segment < '20150221000001'")))

    def stopped(attempt):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        job.counts.compact(spark, stopped)
    assert spark_rows(job.boards(spark)) == partial and job.counts.attempts(spark).count() == 3
    for _ in range(2):
        job.compact(spark)
        assert spark_rows(job.boards(spark)) == partial and job.counts.attempts(spark).count() == 1
    # Late records change days whose boards were compacted.
    job.run(records)
    assert spark_rows(job.boards(spark)) == spark_rows(mention_boards(records))

    restartable = RestartableDailyBoards(f"{scratch}/run", files_per_unit=2, units_per_pass=1)
    restartable.run(records, max_units=2)
    restartable.counts.compact(spark)
    assert restartable.run(records) == 1 and restartable.run(records) == 0
    assert spark_rows(restartable.published(spark)) == spark_rows(mention_boards(records))


def test_late_files_count_in_restartable_and_incremental_runs(spark, scratch):
    """A translated twin and an older file arrive one run after the newest file."""
    records = records_frame(spark)
    late = F.col("segment").contains("translation") | (F.col("segment") < "20150218120000")
    assert 0 < records.where(late).count() < records.count()
    restartable = RestartableDailyBoards(f"{scratch}/run")
    incremental = IncrementalDailyBoards(f"{scratch}/inc")
    for job in (restartable, incremental):
        job.run(records.where(~late))
        job.run(records)
    assert spark_rows(restartable.published(spark)) == spark_rows(mention_boards(records))
    assert spark_rows(incremental.boards(spark)) == spark_rows(mention_boards(records))


def test_stops_inside_a_commit_or_publish_are_repaired(spark, scratch):
    records = records_frame(spark)
    job = RestartableDailyBoards(f"{scratch}/run", files_per_unit=2, units_per_pass=1)
    job.run(records, max_units=1)
    for unfinished in ("commits/half", "versions/half", "output/half"):
        os.makedirs(f"{scratch}/run/{unfinished}/_temporary/0")
    # Boards of a version whose log entry was never written are not shown.
    mention_boards(records).limit(1).write.parquet(f"{scratch}/run/output/unlogged")
    assert job.run(records) == 2
    assert spark_rows(job.published(spark)) == spark_rows(mention_boards(records))


def test_cut_short_delivery_is_completed(spark, scratch):
    whole = [("A.gkg.csv", n, "\t".join([f"id{n}", "20150218000000"] + [""] * 25)) for n in range(1, 6)]
    frame = lambda rows: spark.createDataFrame(rows, "segment string, line_no long, line string")
    ingest = feed_stream.SegmentIngest(f"{scratch}/out")
    for batch, rows in enumerate([whole[:2], whole, whole[1:]]):
        ingest.on_batch(frame(rows), batch)
        ingest.on_batch(frame(rows), batch)
    assert sorted(r.line_no for r in ingest.table(spark).collect()) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_days_close_alike_in_every_zone_and_replays_drop_nothing(spark, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = lambda segment, day: (f"{segment}.gkg.csv", f"{day}120000", "Alpha,1")
        batches = [
            [row("20150218120000", "20150218")],
            [row("20150220233000", "20150218"), row("20150220233000", "20150220")],
            [row("20150221001500", "20150218"), row("20150221001500", "20150221")],
            [row("20150221003000", "20150221")],
        ]
        boards = feed_stream.ClosingBoards(f"{scratch}/out")
        for number, rows in enumerate(batches):
            for _ in range(2):
                boards.on_batch(spark.createDataFrame(rows, "segment string, date string, all_names string"), number)
        assert [(str(r.date), r.result[0]["count"]) for r in boards.boards(spark).collect()] == [("2015-02-18", 2)]
        assert [(str(r.day), r.reason, r.records) for r in boards.dropped(spark).collect()] == [("2015-02-18", "late", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
