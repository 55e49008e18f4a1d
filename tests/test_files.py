"""Readers and writers: malformed lines, file patterns, sinks, board-file shapes."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from buzzboard.operators.counting import line_records
from buzzboard.plans.boards import timeline_feed_json
from buzzboard.sources import boards as board_io
from buzzboard.sources.feed import (
    glob_to_regex,
    lines_as_quoted_csv,
    read_segment_files,
    read_segment_lines,
    scan_fields,
    scan_typed,
    select_segments,
)
from buzzboard.sources.sinks import read_leaderboards, write_json_lines


def line(date="20150218230000", names="X,1", fields=27, quotations="", code="1"):
    """A made-up feed line with the given date, names and number of fields."""
    f = ["id1", date, code] + [""] * 24
    f[22] = quotations
    f[23] = names
    f = (f + [""] * max(0, fields - 27))[:fields]
    return "\t".join(f)


# Deliberately malformed lines, made up for the test: one defect per case.
CASES = {
    "23 fields": line(fields=23),
    "24 fields": line(fields=24),
    "28 fields": line(fields=28),
    "blank": "",
    "empty names": line(names=""),
    "empty date": line(date=""),
    "short date": line(date="2015"),
    "letters": line(date="notadate000000"),
    "impossible": line(date="20150230000000"),
    "eight digits": line(date="20150218"),
    "fifteen digits": line(date="201502182300001"),
    "bad code": line(code="n/a"),
    "open quote": line(quotations='"unclosed quote'),
    "lone comma": line(names=","),
    "carriage return": line() + "\r",
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("case.gkg.csv", i + 1, text) for i, text in enumerate(CASES.values())]
    return spark.createDataFrame(rows, "segment STRING, line_no BIGINT, line STRING")


def by_case(df, col):
    names = list(CASES)
    return {names[r.line_no - 1]: r[col] for r in df.collect()}


def test_typed_scan_of_malformed_lines(lines):
    typed = scan_typed(lines)
    names = by_case(typed, "all_names")
    days = by_case(typed, "date")
    assert "blank" not in names
    assert names["23 fields"] is None and names["24 fields"] == "X,1" and names["28 fields"] == "X,1"
    assert names["empty names"] is None and names["lone comma"] == ","
    for bad in ("empty date", "short date", "letters", "impossible", "eight digits", "fifteen digits"):
        assert days[bad] is None, bad
    assert str(days["carriage return"]) == "2015-02-18"
    assert by_case(typed, "source_collection_identifier")["bad code"] is None
    assert names["open quote"] == "X,1"


def test_quoted_scan_swallows_fields_after_an_open_quote(lines):
    quoted = by_case(lines_as_quoted_csv(lines), "all_names")
    assert quoted["open quote"] is None
    assert quoted["24 fields"] == "X,1"


def test_line_scan_keeps_lines_with_24_fields(lines):
    kept = by_case(line_records(lines), "all_names")
    assert "23 fields" not in kept and "blank" not in kept
    assert kept["24 fields"] == "X,1" and kept["eight digits"] == "X,1"


def test_field_scan_round_trips_lines(lines):
    for r in scan_fields(lines).collect():
        original = list(CASES.values())[r.line_no - 1]
        assert "\t".join(r.fields) == original.removesuffix("\r")


@pytest.mark.parametrize(
    "pattern, names",
    [
        ("*", ["20150218230000.gkg.csv", "20150219000000.gkg.csv", "20160101000000.gkg.csv", "20150219000000.translation.gkg.csv"]),
        ("2015*", ["20150218230000.gkg.csv", "20150219000000.gkg.csv", "20150219000000.translation.gkg.csv"]),
        ("{20150218,2016}*", ["20150218230000.gkg.csv", "20160101000000.gkg.csv"]),
        ("2015021?000000", ["20150219000000.gkg.csv"]),
        ("201[56]0101000000", ["20160101000000.gkg.csv"]),
    ],
)
def test_glob_patterns(pattern, names):
    import re

    universe = [
        "20150218230000.gkg.csv",
        "20150219000000.gkg.csv",
        "20160101000000.gkg.csv",
        "20150219000000.translation.gkg.csv",
    ]
    regex = re.compile(glob_to_regex(pattern + ".gkg.csv"))
    assert sorted(n for n in universe if regex.match(n)) == sorted(names)


def test_select_segments_raises_when_nothing_matches(lines):
    assert select_segments(lines, "case").count() == len(CASES)
    with pytest.raises(FileNotFoundError):
        select_segments(lines, "2017*")


def test_segment_files_on_disk(spark, scratch):
    for name in ("20150218230000", "20150219000000", "20160101000000"):
        with open(os.path.join(scratch, f"{name}.gkg.csv"), "w") as f:
            f.write(line(date=name, quotations='"open') + "\n")
    assert read_segment_files(spark, scratch, "*").count() == 3
    assert read_segment_files(spark, scratch, "2015*").count() == 2
    assert read_segment_files(spark, scratch, "{20150218,2016}*").count() == 2
    typed = read_segment_files(spark, scratch, "2016*").collect()[0]
    assert typed.all_names == "X,1" and typed.segment == "20160101000000.gkg.csv"
    assert read_segment_files(spark, scratch, "2016*", quote=True).collect()[0].all_names is None
    assert read_segment_lines(spark, scratch, "2015*").count() == 2
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_segment_files(spark, scratch, "2017*").count()


def test_json_sinks(spark, scratch):
    boards = spark.createDataFrame(
        [("2015-02-18", [("Beta", 3)])], "date STRING, result ARRAY<STRUCT<topic: STRING, count: BIGINT>>"
    ).withColumn("date", F.to_date("date"))
    target = f"{scratch}/out"
    write_json_lines(boards, target)
    with pytest.raises(AnalysisException):
        write_json_lines(boards, target)
    write_json_lines(boards, target, mode="overwrite")
    back = read_leaderboards(spark, target).collect()
    assert [(r.date.isoformat(), [tuple(e) for e in r.result]) for r in back] == [("2015-02-18", [("Beta", 3)])]
    text = [json.loads(x) for p in os.listdir(target) if p.endswith(".json") for x in open(f"{target}/{p}")]
    assert text == [{"date": "2015-02-18", "result": [{"topic": "Beta", "count": 3}]}]


# The five shapes earlier result files were written in, one made-up board each.
SHAPES = [
    '{"date":"2015-02-18","result":[{"topic":"Beta","count":3}]}',
    '{"date":"2015-02-18","results":[{"topic":"Beta","count":3}]}',
    '[{"date":"2015-02-18","result":[{"topic":"Beta","count":3}]}]',
    '{"date":"2015-02-18","result":["{\\"topic\\":\\"Beta\\",\\"count\\":3}"]}',
    '[{"data":"2015-02-18","result":[{"topic":"Beta","count":3}]}]',
]


def board_lines(spark, bodies):
    rows = [(f"f{i}.json", 1, b, f"2015-07-0{i + 1} 00:00:00") for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file STRING, line_no BIGINT, body STRING, written_at STRING").withColumn(
        "written_at", F.to_timestamp("written_at")
    )


def test_every_board_shape_loads_to_the_same_board(spark):
    got = board_io.saved_boards(board_lines(spark, SHAPES)).collect()
    assert len(got) == 5
    assert {(r.date.isoformat(), tuple(tuple(e) for e in r.result)) for r in got} == {
        ("2015-02-18", (("Beta", 3),))
    }


def test_unreadable_and_undated_boards(spark):
    # Made-up bodies: a line cut off mid-text, a board without a day, an empty array and
    # an impossible day.
    bodies = ['{"date":"2015-02-18","res', '{"result":[]}', '[]', '{"date":"2015-02-30","result":[]}']
    parsed = {r.file: (r.valid, r.boards) for r in board_io.parse_board_lines(board_lines(spark, bodies)).collect()}
    assert parsed["f0.json"] == (False, None)
    assert parsed["f1.json"][1][0].date is None and parsed["f1.json"][1][0].result == []
    assert parsed["f2.json"] == (True, [])
    assert parsed["f3.json"][1][0].date is None


def test_viewer_feed_is_one_json_array(spark):
    boards = spark.createDataFrame(
        [("2015-02-19", []), ("2015-02-18", [("Beta", 3), ("Alpha", 1)])],
        "date STRING, result ARRAY<STRUCT<topic: STRING, count: BIGINT>>",
    ).withColumn("date", F.to_date("date"))
    (value,) = timeline_feed_json(boards).first()
    assert json.loads(value) == [
        {"data": "2015-02-18", "result": [{"topic": "Beta", "count": 3}, {"topic": "Alpha", "count": 1}]},
        {"data": "2015-02-19", "result": []},
    ]


def test_viewer_export_and_normalized_files(spark, sf001, scratch):
    from buzzboard.plans import boards

    exported = boards.timeline_feed_export(spark, sf001, output=f"{scratch}/viewer").collect()
    assert len(exported) == 1
    days = json.loads(exported[0].value)
    latest = boards.latest_board_per_day(spark, sf001).collect()
    assert [d["data"] for d in days] == sorted(r.date.isoformat() for r in latest)
    files = [p for p in os.listdir(f"{scratch}/viewer") if p.startswith("part-")]
    assert len(files) == 1
    normalized = boards.normalize_board_files(spark, sf001, output=f"{scratch}/norm")
    report = spark.read.json(f"{scratch}/norm/report").first()
    loaded = boards.load_saved_boards(spark, sf001)
    assert normalized.count() == loaded.where("date IS NOT NULL").count()
    assert report.dropped_boards == loaded.where("date IS NULL").count()


def test_jobs_over_segment_files_match_the_table_jobs(spark, scratch):
    from buzzboard.plans.leaderboards import (
        daily_top_mentions_from_files,
        daily_top_records_from_files,
        mention_boards,
        record_boards,
    )
    from tests.feed_rows import SEGMENTS, records_frame

    feed = f"{scratch}/feed"
    os.makedirs(feed)
    lines = []
    for seg, rows in SEGMENTS:
        with open(f"{feed}/{seg}", "w") as f:
            for rid, date, names in rows:
                text = line(date=date or "", names=names or "")
                f.write(text + "\n")
                lines.append((seg, text))
    got = daily_top_mentions_from_files(spark, feed, "*", output=f"{scratch}/m")
    want = mention_boards(records_frame(spark))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    raw = spark.createDataFrame(lines, "segment STRING, line STRING")
    got = daily_top_records_from_files(spark, feed, "2015021*", output=f"{scratch}/r")
    want = record_boards(line_records(raw.where("segment LIKE '2015021%'")))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quoted_scan_matches_python_csv(spark, request, folder):
    import csv

    from buzzboard.plans import tables

    lines = tables.feed_lines(spark, request.getfixturevalue(folder))
    got = {
        (r.segment, r.line_no): (r.gkg_record_id, r.all_names, r.extras)
        for r in lines_as_quoted_csv(lines).collect()
    }
    want = {}
    for r in lines.collect():
        text = r.line.removesuffix("\r")
        if text == "":
            continue
        fields = next(csv.reader([text], delimiter="\t", quotechar='"', strict=False))
        fields = [f if f != "" else None for f in fields] + [None] * 27
        want[(r.segment, r.line_no)] = (fields[0], fields[23], fields[26])
    assert got == want


@pytest.mark.parametrize("pattern", ["*", "2015*", "20150219000000", "2015021?000000", "{20150218,2016}*", "[!2]*"])
def test_segment_selection_agrees_with_glob_rules(spark, pattern):
    import re

    from buzzboard.sources.feed import segment_matches

    names = [
        "20150218230000.gkg.csv",
        "20150219000000.gkg.csv",
        "20160101000000.gkg.csv",
        "20150219000000.translation.gkg.csv",
        "20150219000000.gkg.csv.bak",
    ]
    df = spark.createDataFrame([(n,) for n in names], "segment STRING")
    got = sorted(r.segment for r in df.where(segment_matches(pattern)).collect())
    regex = re.compile(glob_to_regex(pattern + ".gkg.csv"))
    assert got == sorted(n for n in names if regex.match(n))


def test_prefix_and_ending_of_a_pattern_do_not_overlap(spark):
    from buzzboard.sources.feed import segment_matches

    names = ["20150301000000.gkg.csv", "20150301000000.translation.gkg.csv"]
    df = spark.createDataFrame([(n,) for n in names], "segment string")
    assert [r.segment for r in df.where(segment_matches("20150301000000.*")).collect()] == names[1:]


def test_lines_that_are_not_one_json_value_give_no_board(spark):
    board = '{"date":"2015-03-01","result":[{"topic":"a","count":1}]}'
    bodies = [board, board + board, board + " tail", f"{board},{board}", "", f" [{board},{board}] "]
    df = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "file string, line_no long, body string")
    found = board_io.saved_boards(df.withColumn("written_at", F.current_timestamp())).collect()
    assert sorted((r.line_no, r.item) for r in found) == [(0, 1), (5, 1), (5, 2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_records_without_names_have_no_pieces(spark, scratch, ansi):
    from buzzboard.plans.approximate import approx_record_size_quantiles
    from buzzboard.plans.counts import daily_feed_volume, record_topic_sets

    columns = "gkg_record_id string, segment string, date string, all_names string"
    rows = [("a", "s", "20150301000000", None), ("b", "s", "20150301000000", "x,1;y,2")]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/feed_records.parquet")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert sorted(r.pieces for r in record_topic_sets(spark, scratch).collect()) == [0, 2]
        assert daily_feed_volume(spark, scratch).first().pieces == 2
        assert approx_record_size_quantiles(spark, scratch).first().p50 == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_upsert_into_its_own_output_changes_nothing(spark, sf0001, scratch):
    from buzzboard.plans.boards import board_upsert

    first = spark_rows(board_upsert(spark, sf0001, f"{scratch}/table"))
    assert spark_rows(board_upsert(spark, sf0001, f"{scratch}/table")) == first


def test_zoomed_timeline_shows_only_chosen_days(spark, sf0001):
    from buzzboard.plans.boards import timeline_zoom, topic_timeline

    every = {r.date: r for r in topic_timeline(spark, sf0001).collect()}
    found = timeline_zoom(spark, sf0001, "2015-02-27", "2015-03-06", 3).collect()
    assert sorted(str(r.date) for r in found) == ["2015-02-27", "2015-03-02", "2015-03-05"]
    assert all(r == every[r.date] for r in found if r.date in every)
    assert timeline_zoom(spark, sf0001, "2015-03-02", "2015-03-01").count() == 0
