"""Edge cases of the place, session, drill-down and as-published jobs on made-up rows."""

import datetime as dt
import json

from buzzboard.plans.boards import timeline_as_published
from buzzboard.plans.profiles import place_cells, topic_drilldown
from buzzboard.plans.sources_view import site_publishing_sessions
from tests.feed_rows import record, records_frame


def place(lat, lon):
    return f"1#Place#XX##{lat}#{lon}#id"


def test_malformed_places_are_skipped(spark):
    given = {
        "a": None,
        "b": "",
        "c": f"{place('12', '')};{place('1e1', '5')};{place('91', '0')};{place(' 1', '2')};1#Place#XX##1#2;{place(1, 2)}#more",
        "d": f";{place('0', '0')};{place('0.0', '-0')};junk",
        "e": place("90", "180"),
        "f": place("-90", "-180"),
        "g": place("-0.5", "179.99"),
    }
    rows = spark.createDataFrame(list(given.items()), "name string, v2_locations string")
    found = {r.name: [tuple(x) for x in r.cells or []] for r in rows.select("name", place_cells(zooms=range(3)).alias("cells")).collect()}
    assert not found["a"] and not found["b"] and not found["c"]
    assert found["d"] == [(0, 0, 1), (1, 1, 2), (2, 2, 4)]
    assert found["e"] == [(0, 0, 1), (1, 1, 3), (2, 3, 7)]
    assert found["f"] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert found["g"] == [(0, 0, 1), (1, 0, 3), (2, 1, 7)]


def test_sessions_end_after_a_gap_of_more_than_an_hour(spark, scratch):
    times = ["20150301235900", "20150302005900", "20150302015901", "20150302015901", "20150302040000", "2015030204"]
    rows = [record(str(i), t, None, "x.gkg.csv") | {"source_common_name": "site", "document_identifier": d} for i, (t, d) in enumerate(zip(times, "aabbcd"))]
    rows.append(record("n", "20150301000000", None, "x.gkg.csv"))
    records_frame(spark, rows).write.parquet(f"{scratch}/feed_records.parquet")
    found = site_publishing_sessions(spark, scratch).orderBy("session_start").collect()
    at = lambda *t: dt.datetime(2015, 3, *t)
    assert [tuple(r)[1:] for r in found] == [
        (at(1, 23, 59), at(2, 0, 59), 2, 1, None),
        (at(2, 1, 59, 1), at(2, 1, 59, 1), 2, 1, 60),
        (at(2, 4), at(2, 4), 1, 1, 120),
    ]


def test_unreadable_dates_are_told_from_coarser_levels(spark, scratch):
    rows = [record("a", "20150301000000", "A,1;A,2;B,1", "1.gkg.csv"), record("b", None, "A,1", "1.gkg.csv"), record("c", "x", ";", "1.translation.gkg.csv")]
    records_frame(spark, rows).write.parquet(f"{scratch}/feed_records.parquet")
    found = {tuple(r)[:3] + (r.date and r.date.day, r.topic): tuple(r)[5:] for r in topic_drilldown(spark, scratch).collect()}
    assert found["all", None, None, None, "A"] == (3, 2, 1)
    assert found["month", "native", "2015-03", None, "A"] == (2, 1, 1)
    assert found["month", "native", None, None, "A"] == found["day", "native", None, None, "A"] == (1, 1, 1)
    assert found["day", "translation", None, None, ""] == (2, 1, 1)
    assert found["all", None, None, None, "B"] == (1, 1, 3)


def test_a_board_stands_until_its_day_is_written_again(spark, scratch):
    utc = lambda *t: dt.datetime(2015, *t, tzinfo=dt.timezone.utc)
    board = lambda topic: json.dumps({"date": "2015-01-05", "result": [{"topic": topic, "count": 1}] if topic else []})
    rows = [("a", 1, board("A"), utc(2, 10)), ("b", 1, board("B"), utc(4, 1)), ("c", 1, board(""), utc(4, 20)), ("d", 1, board("D"), utc(4, 20))]
    kind = "file string, line_no long, body string, written_at timestamp"
    spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/board_files.parquet")
    found = timeline_as_published(spark, scratch).orderBy("as_of").collect()
    assert [(r.as_of.month, r.file, r.replaced_at and r.replaced_at.month) for r in found] == [(3, "a", 4), (4, "a", 4), (5, "d", None)]
