"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from buzzboard.jobs import JOBS
from buzzboard.plans import tables
from buzzboard.plans.leaderboards import dated_mention_boards, record_boards
from buzzboard.operators.counting import line_records
from buzzboard.sources.feed import scan_typed, select_segments, typed_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that write files while building their result; their returned frames only read.
WRITERS = {
    "daily_top_mentions", "daily_top_records", "daily_top_records_exact",
    "daily_top_mentions_from_lines", "quarantine_bad_lines", "feed_ingest_by_day",
    "timeline_feed_export", "normalize_board_files", "board_upsert",
    "restartable_daily_top_mentions", "incremental_daily_refresh", "daily_counts_sorted",
    "monthly_leaderboard_runs",
}
# Folding case and composed characters needs Python, on distinct topics only.
FOLDING = {"topic_spelling_map"}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_plan(spark, sf001):
    records = select_segments(tables.feed_records(spark, sf001), "*", check=False)
    typed = typed_records(records).select(F.col("date").alias("day"), "all_names")
    text = plan(dated_mention_boards(typed, 10))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2
    assert re.search(r"WindowGroupLimit.*\n.*\n.*rank\(count#\d+L\), 10, Partial", text)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<date:string,all_names:string,segment:string>"]
    assert "HashAggregate" in text


def test_record_job_plan(spark, sf001):
    text = plan(record_boards(line_records(tables.feed_lines(spark, sf001))))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2
    assert "Partial" in text and "WindowGroupLimit" in text


def test_raw_lines_are_not_split_to_filter_them(spark, sf001):
    lines = tables.feed_lines(spark, sf001)
    assert "\t, -1)" not in plan(record_boards(line_records(lines))).replace("\\t", "\t").split("Scan parquet")[0]
    typed = scan_typed(lines).select(F.col("date").alias("day"), "all_names")
    filters = re.findall(r"Condition : (.*)", plan(dated_mention_boards(typed)))
    assert filters and not any("split(" in f for f in filters)


def test_frequent_topics_are_not_shuffled_one_by_one(spark, sf001):
    text = plan(JOBS["approx_daily_heavy_hitters"](spark, sf001))
    assert re.findall(r"hashpartitioning\((.*?), \d+\)", text) and "hashpartitioning(day" in text
    assert not re.search(r"hashpartitioning\([^)]*topic", text)


def test_a_span_of_days_reaches_the_scan(spark, sf001):
    assert "GreaterThanOrEqual(date,20150301)" in plan(JOBS["range_top_mentions"](spark, sf001))


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITERS - FOLDING))
def test_no_python_on_the_data_path(spark, sf001, name):
    text = plan(JOBS[name](spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_board_refresh_reads_only_touched_days(spark, sf001, scratch):
    from buzzboard.operators.counting import daily_mentions
    from buzzboard.streaming.boards import DailyBoardTable

    records = tables.feed_records(spark, sf001)
    table = DailyBoardTable(f"{scratch}/boards")
    table.add_counts(daily_mentions(records), 0)
    table.add_counts(daily_mentions(records.where("segment > '20150501'")), 1)
    text = plan(table.totals(spark, table.batch_days(spark, 1)))
    assert "dynamicpruningexpression(day" in text
    assert re.search(r"PartitionFilters: \[.*\(batch#\d+ = 1\)", text)


@pytest.mark.parametrize(
    "name",
    [
        "daily_topic_share",
        "daily_topic_ranks",
        "daily_feed_volume",
        "job_result_comparison",
        "approx_daily_topic_cardinality",
        "approx_daily_heavy_hitters",
        "topic_source_spread",
        "topic_day_over_day",
        "topic_timeline_from_feed",
    ],
)
def test_feed_is_scanned_once(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    df.collect()
    final = plan_after_run(df)
    # At most one scan: a job that materialises a shared aggregate first reads the
    # checkpoint instead.
    assert len(re.findall(r"FileScan parquet", final)) <= 1, final


def plan_after_run(df) -> str:
    """The final adaptive plan of a DataFrame that has been run."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    return text.split("+- == Initial Plan ==")[0]
