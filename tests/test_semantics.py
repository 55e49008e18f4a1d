"""Hand-computed leaderboards for the tie policies, and invariants between them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from buzzboard.operators.counting import daily_mentions, daily_records, explode_mentions, count_topics
from buzzboard.operators.ranking import competition_rank, leaderboards, top_k
from buzzboard.operators.timeline import calendar, date_extent, lookup, slots
from buzzboard.plans.leaderboards import mention_boards, record_boards
from tests.feed_rows import record, records_frame

# Made-up records: repeats in a record (r1), empty topics (r2, r5), empty lists
# (r4, r8), the day boundary (r3, r6), a comma inside a name, case and a leading
# space (r6), and a day without topics (r8).
ROWS = [
    ("r1", "20150218000000", "Alpha,1;Alpha,9;Alpha,20;Beta,30"),
    ("r2", "20150218120000", "Beta,1;Gamma,8;"),
    ("r3", "20150218235959", "Beta,4;Delta,7;Gamma,9"),
    ("r4", "20150218235959", ""),
    ("r5", "20150218100000", "Delta,2;Echo,5;,6"),
    ("r6", "20150219000000", "Smith, John,5;smith,9;Bare; Bare,3"),
    ("r7", "20150219010000", "Smith,1"),
    ("r8", "20150220000000", ""),
    ("r9", "20150221000000", "Zulu,1"),
]


@pytest.fixture(scope="module")
def records(spark):
    return records_frame(spark, [record(i, d, n, "20150222000000.gkg.csv") for i, d, n in ROWS])


def as_dict(df, key="result"):
    return {r.date.isoformat(): [(e.topic, e["count"]) for e in r[key]] for r in df.collect()}


def test_mentions_keep_ties(records):
    assert as_dict(mention_boards(records, k=3)) == {
        "2015-02-18": [("Alpha", 3), ("Beta", 3), ("", 2), ("Delta", 2), ("Gamma", 2)],
        "2015-02-19": [("Smith", 2), (" Bare", 1), ("Bare", 1), ("smith", 1)],
        "2015-02-21": [("Zulu", 1)],
    }


def test_records_distinct_counts(records):
    assert as_dict(record_boards(records, k=3), "results") == {
        "2015-02-18": [("Beta", 3), ("Delta", 2), ("Alpha", 1)],
        "2015-02-19": [("Smith", 2), (" Bare", 1)],
        "2015-02-21": [("Zulu", 1)],
    }


def test_records_exact(records):
    assert as_dict(record_boards(records, k=3, ties="exact"), "results") == {
        "2015-02-18": [("Beta", 3), ("Delta", 2), ("Gamma", 2)],
        "2015-02-19": [("Smith", 2), (" Bare", 1), ("Bare", 1)],
        "2015-02-21": [("Zulu", 1)],
    }


def test_timeline_over_record_boards(records):
    boards = record_boards(records, k=3).withColumnRenamed("results", "result")
    grid = slots(lookup(calendar(date_extent(boards)), boards), n=3)
    got = sorted((r.date.isoformat(), r.slot_1, r.slot_2, r.slot_3) for r in grid.collect())
    assert got == [
        ("2015-02-18", "Beta", "Delta", "Alpha"),
        ("2015-02-19", "Smith", " Bare", ""),
        ("2015-02-20", "", "", ""),
        ("2015-02-21", "Zulu", "", ""),
    ]


def test_calendar_step_and_empty_range(spark):
    extent = spark.createDataFrame(
        [(dt.date(2015, 2, 18), dt.date(2015, 2, 24))], "first_day DATE, last_day DATE"
    )
    assert [r.date.day for r in calendar(extent, 3).collect()] == [18, 21, 24]
    assert calendar(extent, 1, start="2015-03-01", end="2015-02-01").count() == 0
    with pytest.raises(ValueError):
        calendar(extent, 0)


def test_competition_rank_matches_window_rank(spark, sf001):
    from buzzboard.plans import tables

    counts = daily_mentions(tables.feed_records(spark, sf001))
    by_join = {(r.day, r.topic): r.rank for r in competition_rank(counts).collect()}
    from pyspark.sql import Window

    w = Window.partitionBy("day").orderBy(F.desc("count"))
    by_window = {(r.day, r.topic): r.rank for r in counts.withColumn("rank", F.rank().over(w)).collect()}
    assert by_join == by_window


def test_invariants_on_the_feed(spark, sf001):
    from buzzboard.plans import tables

    feed = tables.feed_records(spark, sf001)
    mentions = {(r.day, r.topic): r["count"] for r in daily_mentions(feed).collect()}
    records = {(r.day, r.topic): r["count"] for r in daily_records(feed, day="strict").collect()}
    # A topic is never named by more records than it has mentions.
    assert all(records[key] <= mentions[key] for key in records)
    counts = daily_mentions(feed)
    keep = {(r.day, r.topic) for r in top_k(counts, 10, "keep").collect()}
    exact = {(r.day, r.topic) for r in top_k(counts, 10, "exact").collect()}
    assert exact <= keep
    per_day = {}
    for r in top_k(counts, 10, "distinct").collect():
        per_day.setdefault(r.day, []).append(r["count"])
    for values in per_day.values():
        assert len(values) == len(set(values))


def test_result_does_not_depend_on_partitioning_or_time_zone(spark, sf001):
    from buzzboard.plans import tables

    feed = tables.feed_records(spark, sf001)
    base = as_dict(mention_boards(feed))
    assert as_dict(mention_boards(feed.repartition(13, "segment"))) == base
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert as_dict(mention_boards(feed)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unknown_tie_policy_is_rejected(spark, records):
    counts = count_topics(explode_mentions(records.select(F.lit(1).alias("day"), "all_names")))
    with pytest.raises(ValueError):
        top_k(counts, 3, "random")
    with pytest.raises(ValueError):
        leaderboards(counts, 0)


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_global_positions_number_rows_in_order(spark, parts):
    from buzzboard.operators.ranking import global_positions

    # Made-up rows with heavy ties on the leading sort key.
    rows = [(i % 7, f"t{(i * 37) % 101:03d}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "count INT, topic STRING, id INT")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = global_positions(df, [F.col("count").desc(), F.col("topic"), F.col("id")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ordered = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert sorted((r.position, r.id) for r in got) == [(i + 1, r[2]) for i, r in enumerate(ordered)]
