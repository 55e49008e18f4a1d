"""The typed feed stream across restarts, redelivered files and late ones, on made-up lines."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from buzzboard.streaming.fresh_feed import fresh_feed_stream

LINES = pa.schema([("segment", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def deliver(root, name, segment, lines):
    os.makedirs(f"{root}/landing", exist_ok=True)
    rows = [{"segment": segment, "line_no": k, "line": line} for k, line in lines]
    pq.write_table(pa.Table.from_pylist(rows, LINES), f"{root}/landing/{name}.parquet")


def run(spark, root):
    query, feed = fresh_feed_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return feed


def ids(spark, feed):
    return sorted(r.gkg_record_id for r in feed.table(spark).collect())


def test_redeliveries_inside_and_outside_the_window(spark, scratch):
    first = [(1, "a1\t20150301000000\r"), (2, "\r"), (3, "a3\tbad"), (3, "a3\tbad")]
    deliver(scratch, "1", "20150301000000.gkg.csv", first)
    feed = run(spark, scratch)
    assert ids(spark, feed) == ["a1", "a3"]

    # Inside: the same file again with a line that had been cut off, 47 hours later.
    deliver(scratch, "2", "20150301000000.gkg.csv", [*first, (4, "a4")])
    deliver(scratch, "3", "20150302230000.gkg.csv", [(1, "b1")])
    assert ids(spark, run(spark, scratch)) == ["a1", "a3", "a4", "b1"]

    # Outside: long after the window has passed, and with it what the stream remembered.
    deliver(scratch, "4", "20150320000000.gkg.csv", [(1, "c1")])
    run(spark, scratch)
    deliver(scratch, "5", "20150301000000.gkg.csv", [*first, (4, "a4")])
    assert ids(spark, run(spark, scratch)) == ["a1", "a3", "a4", "b1", "c1"]


def test_files_that_first_come_late_are_backfilled_once(spark, scratch):
    deliver(scratch, "1", "20150320000000.gkg.csv", [(1, "a1")])
    feed = run(spark, scratch)
    deliver(scratch, "2", "20150301000000.gkg.csv", [(1, "late1"), (1, "late1"), (2, "late2"), (3, "")])
    deliver(scratch, "3", "unnamed.gkg.csv", [(1, "odd1")])
    deliver(scratch, "4", "20150319000000.gkg.csv", [(1, "b1")])
    assert ids(spark, run(spark, scratch)) == ["a1", "b1"]
    for _ in range(2):
        feed.backfill(spark)
        assert ids(spark, feed) == ["a1", "b1", "late1", "late2", "odd1"]


def test_empty_feed(spark, scratch):
    deliver(scratch, "1", "20150301000000.gkg.csv", [(1, "")])
    feed = run(spark, scratch)
    feed.backfill(spark)
    assert ids(spark, feed) == []
