"""What the text operators share: reading tables, storing intermediate tables, words, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.plans.tables import table_path
from buzzboard.sources.sinks import fresh_dir

#: A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder: later reads neither recompute nor depend on an executor."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(key: Column) -> Column:
    """True for the third of the keys that no model learns from; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def bounded_sample(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """About ``rows`` rows at most, the same in every run: those whose hash of ``by`` is small enough."""
    share = rows / max(df.count(), 1)
    if share >= 1:
        return df
    unit = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *by), 11) / F.lit(float(1 << 53))
    return df.where(unit < share)
