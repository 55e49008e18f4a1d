"""Readers for earlier leaderboard files.

Result files were written in five shapes over time: JSON Lines with list key ``result``
or ``results``, lines whose entries are JSON strings holding the entry object, and whole
arrays of boards on one line with the day under ``date`` or ``data``. This module turns
any of them into one canonical table:

    file, line_no, item, written_at, date DATE, result ARRAY<STRUCT<topic, count>>

Parsing stays in the JVM. Entries are read as ``array<string>``: Spark's JSON reader
returns an object's raw text for a string field and a string's content otherwise, so a
single ``from_json`` per entry handles objects and encoded strings alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("count", T.LongType())]
)
BOARD_SCHEMA = T.ArrayType(ENTRY_SCHEMA)
_RAW_BOARD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("result", T.ArrayType(T.StringType())),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)
_ISO_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_board_files(spark: SparkSession, path: str) -> DataFrame:
    """The table of result-file lines: ``file``, ``line_no``, ``body``, ``written_at``."""
    return spark.read.parquet(path)


def iso_day(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text as DATE, NULL when absent or not a real date."""
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def _board_texts(body: Column) -> Column:
    """The elements of an array line, or the line itself."""
    return F.when(F.ltrim(body).startswith("["), F.from_json(body, "array<string>")).otherwise(F.array(body))


def _entries(raw: Column) -> Column:
    """Canonical entries of one raw board, in written order; NULL if it has no list."""
    listed = F.coalesce(raw["result"], raw["results"])
    return F.transform(listed, lambda e: F.from_json(e, ENTRY_SCHEMA))


def one_json_value(text: str) -> Column:
    """True where the text is one JSON value with nothing behind it."""
    # As the only element of an array, the whole text must be one value.
    alone = F.concat(F.lit("["), text, F.lit("]"))
    values = F.from_json(alone, "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.array_size(values) == 1, F.lit(False))


def parse_board_lines(board_lines: DataFrame) -> DataFrame:
    """Per line: ``valid`` (the body is JSON) and ``boards``, the parsed board array.

    ``boards`` holds structs ``(item, date, result)`` with the 1-based array position. Only JSON
    objects are boards: other values on a line or in an array give none. Of a key that an
    object repeats the last value counts. ``boards`` is NULL for a line that is not one JSON value. No row is
    dropped, so per-line reports (bad lines, empty files) can count every line.
    """
    valid = one_json_value("body")
    numbered = F.transform(_board_texts(F.col("body")), lambda text, i: F.struct((i + 1).alias("item"), text.alias("text")))
    objects = F.filter(numbered, lambda x: F.ltrim(x["text"]).startswith("{"))
    raw = F.transform(objects, lambda x: F.struct(x["item"].alias("item"), F.from_json(x["text"], _RAW_BOARD).alias("b")))
    boards = F.transform(
        raw,
        lambda x: F.struct(
            x["item"].alias("item"),
            iso_day(F.coalesce(x["b"]["date"], x["b"]["data"])).alias("date"),
            _entries(x["b"]).alias("result"),
        ),
    )
    return board_lines.select(
        "file",
        "line_no",
        "written_at",
        valid.alias("valid"),
        F.when(valid, boards).alias("boards"),
    )


def saved_boards(board_lines: DataFrame) -> DataFrame:
    """One row per board of every readable line; lines that are not JSON give none.

    Columns: ``file, line_no, item, written_at, date, result``. ``date`` is NULL when the
    board has no valid day; entries keep their written order; repeated days all stay.
    """
    parsed = parse_board_lines(board_lines).where("valid")
    # explode_outer + a null filter: a plain explode of the parsed column would make the
    # optimizer add a size > 0 filter that evaluates the whole JSON parse a second time.
    exploded = parsed.select(
        "file", "line_no", "written_at", F.explode_outer("boards").alias("b")
    ).where(F.col("b").isNotNull())
    return exploded.select(
        "file",
        "line_no",
        F.col("b.item").cast("int").alias("item"),
        "written_at",
        F.col("b.date").alias("date"),
        F.col("b.result").cast(BOARD_SCHEMA).alias("result"),
    )


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """The boards of every result file in ``folder``: ``file, position, date, result``.

    A file that is one JSON array, over however many lines, gives a board per element; any
    other file is read line by line. ``position`` counts a file's boards from 1. Each file is
    held in memory while it is read, which suits leaderboards. ``file`` is the file's path, or
    its name where the folder is partitioned by ``file``.
    """
    texts = spark.read.text(folder, wholetext=True)
    name = F.col("file") if "file" in texts.columns else F.col("_metadata.file_path")
    files = texts.select(
        name.cast("string").alias("file"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.regexp_replace("value", r"^\s+", "").alias("text"),
    )
    whole = F.col("text").startswith("[") & one_json_value("text")
    bodies = F.when(whole, F.array("text")).otherwise(F.split("text", "\n"))
    lines = files.select("file", "written_at", F.posexplode(bodies).alias("line_no", "body"))
    written_order = Window.partitionBy("file").orderBy("line_no", "item")
    return saved_boards(lines).select("file", F.row_number().over(written_order).alias("position"), "date", "result")
