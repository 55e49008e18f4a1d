"""Helpers to compare Spark results with DuckDB results as multisets of plain rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("feed_records", "feed_lines", "board_files")


def plain(value):
    """A hashable, comparable form of a Spark or DuckDB value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> Counter:
    return Counter(plain(r) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(plain(r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in duckdb: {only_b}"
