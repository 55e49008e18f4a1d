"""Lines and dates at the edge of their formats; all are made up for the tests."""

from buzzboard.functions.dates import sliced_day, strict_day
from buzzboard.plans.boards import board_file_census
from buzzboard.sources.boards import saved_boards
from buzzboard.sources.feed import strip_carriage_return


def test_only_one_carriage_return_at_the_very_end_goes(spark):
    given = ["a\r", "a\r\r", "a\r ", "a\r\n", "\r", "a\rb", ""]
    rows = spark.createDataFrame([(x,) for x in given], "line string").select(strip_carriage_return("line")).collect()
    assert [r[0] for r in rows] == ["a", "a\r", "a\r ", "a\r\n", "", "a\rb", ""]


def test_there_is_no_year_0000(spark):
    given = ["00000101000000", "00010101000000", "20150301000000\n", "20150301"]
    rows = spark.createDataFrame([(x,) for x in given], "date string").select(strict_day("date"), sliced_day("date")).collect()
    assert [[d and d.isoformat() for d in r] for r in rows] == [
        [None, None],
        ["0001-01-01", "0001-01-01"],
        [None, "2015-03-01"],
        [None, "2015-03-01"],
    ]


def test_boards_are_json_objects(spark, scratch):
    board = '{"date":"2015-03-01","result":[{"topic":"A","count":1}]}'
    bodies = ["5", "null", '"x"', f"[1,{board}]", '{"date":"2015-03-01","date":"2015-03-02","result":[]}', "{'date':1}", f"{board} {board}", "[]"]
    lines = spark.createDataFrame(
        [("f", k, body) for k, body in enumerate(bodies)], "file string, line_no long, body string"
    ).selectExpr("*", "timestamp_seconds(0) as written_at")
    found = [(r.line_no, r.item, r.date.day, len(r.result)) for r in saved_boards(lines).orderBy("line_no").collect()]
    assert found == [(3, 2, 1, 1), (4, 1, 2, 0)]
    lines.write.parquet(f"{scratch}/board_files.parquet")
    census = board_file_census(spark, scratch).first()
    assert (census.lines, census.bad_lines, census.boards, census.undated_boards) == (8, 2, 2, 0)
