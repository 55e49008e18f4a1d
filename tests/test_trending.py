"""The trending stream across restarts, late records and redeliveries, on a made-up feed."""

import datetime as dt

from buzzboard.streaming.trending import end_feed, trending_stream
from tests.feed_rows import write_record_files


def run(spark, root):
    query, boards = trending_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    rows = boards.boards(spark).collect()
    return {r.window_start.replace(tzinfo=None): {e.topic: e["count"] for e in r.result} for r in rows}, len(rows)


def day(d, hour=0):
    return dt.datetime(2015, 3, d, hour)


def test_late_and_redelivered_records_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    first = ("20150301130000.gkg.csv", [("a", "20150301120000", "Alpha,1;Alpha,5;Beta,9"), ("b", "20150301060000", "Edge,1")])
    write_record_files(landing, [first], start=1_599_999_000)
    assert run(spark, scratch) == ({}, 0)

    # The same file again under another name, a record 30 hours late, one past the delay, one from the future.
    again = ("20150301130000.gkg.csv", first[1])
    late = ("20150302180000.gkg.csv", [("c", "20150301120000", "Alpha,2"), ("d", "20150228170000", "Ghost,1"), ("e", "20150303000000", "Ghost,1")])
    write_record_files(landing, [again, late], start=1_600_000_000)
    assert run(spark, scratch) == ({}, 0)

    write_record_files(landing, [("20150305000000.gkg.csv", [("f", "20150304235959", "Gamma,1")])], start=1_600_000_100)
    closed, rows = run(spark, scratch)
    assert closed[day(1)] == {"Alpha": 3, "Beta": 1, "Edge": 1} and rows == len(closed)
    # The start of a window belongs to it, its end doesn't.
    assert closed[day(1, 6)] == closed[day(1)] and "Edge" not in closed[day(1, 12)]
    assert dt.datetime(2015, 2, 28, 6) not in closed and max(closed) == day(1, 12)

    # Long after its window closed, a redelivered file changes nothing.
    spark.read.parquet(f"{landing}/{first[0]}.parquet").write.mode("append").parquet(landing)
    assert run(spark, scratch) == (closed, rows)

    end_feed(spark, landing)
    every, rows = run(spark, scratch)
    assert rows == len(every) and {k: every[k] for k in closed} == closed
    assert {k for k, v in every.items() if v == {"Gamma": 1}} == {day(4), day(4, 6), day(4, 12), day(4, 18)}
