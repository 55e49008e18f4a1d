"""Result files of every layout load from a folder."""

import datetime as dt
from collections import Counter

from buzzboard.sources.boards import read_result_files
from tests.helpers import spark_rows

# Made-up result files.
FILES = {
    "array.json": """
[
  {"data": "2015-02-18",
   "result": [{"topic": "A",
               "count": 2}]},
  {"data": "no day", "result": []}
]
""",
    "lines.json": """{"date":"2015-02-19","results":["{\\"topic\\":\\"B\\",\\"count\\":1}"]}\r
{"date":"2015-02-20","result":[]} tail

[{"date":"2015-02-21","result":[]},{"date":"2015-02-22","result":[]}]
[{"date":"2015-02-23","result":[]}]""",
    "empty.json": "",
}


def test_arrays_and_lines(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    boards = read_result_files(spark, str(tmp_path)).selectExpr("substring_index(file, '/', -1)", "position", "date", "result")
    day = dt.date(2015, 2, 18)
    assert spark_rows(boards) == Counter([
        ("array.json", 1, day, (("A", 2),)),
        ("array.json", 2, None, ()),
        ("lines.json", 1, day.replace(day=19), (("B", 1),)),
        ("lines.json", 2, day.replace(day=21), ()),
        ("lines.json", 3, day.replace(day=22), ()),
        ("lines.json", 4, day.replace(day=23), ()),
    ])
