"""Writers for leaderboards and tables, and the session's shared work folder.

Jobs that must leave files behind write them under a folder the caller names. When a
job is run without one, it takes a fresh folder inside the shared folder the cluster
names in ``spark.checkpoint.dir``, so that every executor can reach it.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from buzzboard.sources.boards import BOARD_SCHEMA

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local session (``local[...]`` master) gets a fresh scratch folder
    and the setting is filled in; any other session must configure it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    scratch = tempfile.mkdtemp(prefix="buzzboard-")
    log.warning("spark.checkpoint.dir is unset; using local scratch folder %s", scratch)
    sc.setCheckpointDir(scratch)
    return (sc.getCheckpointDir() or scratch).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines, one object per row.

    ``errorifexists`` (the default) fails when the target folder exists; ``overwrite``
    replaces earlier output.
    """
    df.write.mode(mode).json(path)


def read_leaderboards(spark: SparkSession, path: str, list_key: str = "result") -> DataFrame:
    """Read JSON Lines leaderboards written by ``write_json_lines``, by the fixed schema."""
    schema = f"date DATE, {list_key} {BOARD_SCHEMA.simpleString()}"
    return spark.read.schema(schema).json(path)


def write_single_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column text frame as a single part file."""
    df.coalesce(1).write.mode(mode).text(path)


def write_table(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> None:
    """Write a Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Read a table folder, or return None when it does not exist yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


__all__ = [
    "shared_dir",
    "fresh_dir",
    "write_json_lines",
    "read_leaderboards",
    "write_single_text",
    "write_table",
    "read_if_exists",
    "overwrite_partitions",
]
