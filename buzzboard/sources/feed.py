"""Feed readers.

The feed arrives as segment files named ``yyyyMMddHHmmss.gkg.csv`` (or
``yyyyMMddHHmmss.translation.gkg.csv``): headerless, tab-separated lines of 27 fields.
It reaches this library in three forms, each with a reader here:

* ``feed_records`` - the 27 fields already split, as text, plus ``segment``;
* ``feed_lines``   - raw lines with ``segment`` and 1-based ``line_no``;
* segment files on a file system, read by name pattern.

Typing is done by expressions (``scan_typed``/``typed_records``) so that the same rules
apply to every form and never throw on dirty input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzboard.functions.dates import strict_day

# The 27 fields of a feed record, in file order (0-based field i is FEED_COLUMNS[i]).
FEED_COLUMNS = [
    "gkg_record_id",
    "date",
    "source_collection_identifier",
    "source_common_name",
    "document_identifier",
    "counts",
    "v2_counts",
    "themes",
    "v2_themes",
    "locations",
    "v2_locations",
    "persons",
    "v2_persons",
    "organizations",
    "v2_organizations",
    "v2_tone",
    "dates",
    "gcam",
    "sharing_image",
    "related_images",
    "social_image_embeds",
    "social_video_embeds",
    "quotations",
    "all_names",
    "amounts",
    "translation_info",
    "extras",
]
DATE_FIELD = FEED_COLUMNS.index("date")
NAMES_FIELD = FEED_COLUMNS.index("all_names")
_INT_PATTERN = r"^[+-]?[0-9]+$"


def feed_file_schema() -> T.StructType:
    """All 27 fields as nullable text: the schema used to read segment files."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])


def read_feed_records(spark: SparkSession, path: str) -> DataFrame:
    """The split feed table (27 text fields and ``segment``)."""
    return spark.read.parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw-line table (``segment``, ``line_no``, ``line``)."""
    return spark.read.parquet(path)


def strip_carriage_return(line: str | Column) -> Column:
    """The line without one carriage return at its end."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def line_fields(line: str | Column) -> Column:
    """Split on every tab, keeping empty fields, trailing ones too."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def field_text(line: str | Column, index: int) -> Column:
    """The field at 0-based ``index`` above 0, cut out without splitting the line; NULL if the line ends before it."""
    c = F.col(line) if isinstance(line, str) else line
    there = F.substring_index(c, "\t", index) != c
    return F.when(there, F.substring_index(F.substring_index(c, "\t", index + 1), "\t", -1))


def _int32(c: Column) -> Column:
    """A decimal integer within 32 bits, else NULL."""
    return F.when(c.rlike(_INT_PATTERN), c.try_cast("int"))


def typed_records(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type text feed fields: strict ``date`` as DATE, the collection code as INT.

    Fields are compared after mapping empty text to NULL, as a CSV reader would.
    ``extra`` columns (for example ``segment``) come along unchanged in front.
    """
    cols = []
    for name in FEED_COLUMNS:
        value = F.nullif(F.col(name), F.lit(""))
        if name == "date":
            value = strict_day(value)
        elif name == "source_collection_identifier":
            value = _int32(value)
        cols.append(value.alias(name))
    return df.select(*[F.col(c) for c in (extra or [])], *cols)


def scan_fields(lines: DataFrame) -> DataFrame:
    """Untyped field lists: one row per line, blank lines included.

    A blank line gives one empty field; joining the fields with tabs restores the line.
    """
    return lines.select(
        "segment", "line_no", line_fields(strip_carriage_return("line")).alias("fields")
    )


def scan_typed(lines: DataFrame) -> DataFrame:
    """Raw lines into the 27 typed columns, with no header and no quoting.

    Blank lines give no row. Missing fields are NULL, fields past the 27th are ignored,
    an empty field is NULL and quotes are ordinary characters.
    """
    fields = lines.select(
        "segment", "line_no", strip_carriage_return("line").alias("line")
    ).where(F.col("line") != "")
    # Jobs filter on the date, and a filter runs before the split.
    date = field_text("line", DATE_FIELD).alias("date")
    split = fields.select("segment", "line_no", date, line_fields("line").alias("f"))
    cut = [F.get(F.col("f"), i).alias(c) for i, c in enumerate(FEED_COLUMNS)]
    cut[DATE_FIELD] = F.col("date")
    text = split.select("segment", "line_no", *cut)
    return typed_records(text, extra=["segment", "line_no"])


def glob_to_regex(pattern: str) -> str:
    """Translate a file-name glob into an anchored regular expression.

    ``*`` is any run of characters, ``?`` one character, ``{a,b}`` alternatives and
    ``[...]`` a character class (``[!...]`` or ``[^...]`` negated); everything else is
    literal.
    """
    out = []
    i = 0
    depth = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        elif ch == "[":
            end = pattern.find("]", i + 2)
            if end < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        elif ch == "\\" and i + 1 < len(pattern):
            i += 1
            out.append(re.escape(pattern[i]))
        else:
            out.append(re.escape(ch))
        i += 1
    if depth:
        raise ValueError(f"unbalanced '{{' in file pattern {pattern!r}")
    return "^" + "".join(out) + "$"


_GLOB_CHARS = set("*?{}[]\\")


def segment_matches(pattern: str, segment: str | Column = "segment") -> Column:
    """True where the segment file name equals ``pattern + '.gkg.csv'`` under glob rules.

    A literal name becomes an equality and a literal prefix followed by one ``*`` a
    prefix test, both of which Parquet can push down and use to skip row groups; any
    other pattern becomes an anchored regular expression.
    """
    c = F.col(segment) if isinstance(segment, str) else segment
    stem = pattern[:-1] if pattern.endswith("*") else pattern
    if not _GLOB_CHARS & set(stem):
        if stem == pattern:
            return c == pattern + ".gkg.csv"
        if not stem:
            return c.endswith(".gkg.csv")
        # The length keeps prefix and ending from sharing characters.
        shortest = F.char_length(c) >= len(stem + ".gkg.csv")
        return c.startswith(stem) & c.endswith(".gkg.csv") & shortest
    return c.rlike(glob_to_regex(pattern + ".gkg.csv"))


def select_segments(df: DataFrame, pattern: str, check: bool = True) -> DataFrame:
    """Rows of segment files whose name matches ``pattern`` (the name, never the date).

    With ``check`` a pattern that matches no file raises ``FileNotFoundError``, as a file
    listing would; the check reads at most one matching row.
    """
    selected = df.where(segment_matches(pattern))
    if check and selected.select("segment").isEmpty():
        raise FileNotFoundError(f"no segment file matches {pattern + '.gkg.csv'!r}")
    return selected


def read_segment_files(
    spark: SparkSession, root: str, pattern: str = "*", quote: bool = False
) -> DataFrame:
    """Read segment files under ``root`` by name pattern into 27 text fields + ``segment``.

    The CSV reader is given the fixed schema and no header. Quoting is off by default:
    a field that starts with an unclosed ``"`` would otherwise swallow the fields after it.
    A pattern that matches nothing raises Spark's PATH_NOT_FOUND error.
    """
    reader = spark.read.schema(feed_file_schema()).option("sep", "\t").option("header", "false")
    reader = reader.option("quote", '"' if quote else "")
    df = reader.csv(f"{root.rstrip('/')}/{pattern}.gkg.csv")
    return df.withColumn(
        "segment", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    )


def read_segment_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read segment files as raw lines: ``segment`` and ``line`` (no line numbers)."""
    df = spark.read.text(f"{root.rstrip('/')}/{pattern}.gkg.csv")
    return df.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("segment"),
        F.col("value").alias("line"),
    )


def lines_as_quoted_csv(lines: DataFrame) -> DataFrame:
    """Parse raw lines as CSV with quoting on, by the fixed 27-field schema.

    This is how a CSV reader with default options sees the files: a field that starts
    with ``"`` is quoted text, and an unclosed quote runs on to the end of the line,
    swallowing the fields after it. ``from_csv`` parses in the JVM, line by line, so
    ``segment`` and ``line_no`` stay attached. Blank lines give no row.
    """
    schema = ", ".join(f"`{c}` STRING" for c in FEED_COLUMNS)
    options = {"sep": "\t", "quote": '"', "mode": "PERMISSIVE"}
    parsed = (
        lines.select("segment", "line_no", strip_carriage_return("line").alias("line"))
        .where(F.col("line") != "")
        .select("segment", "line_no", F.from_csv(F.col("line"), schema, options).alias("r"))
        .select("segment", "line_no", "r.*")
    )
    return typed_records(parsed, extra=["segment", "line_no"])
