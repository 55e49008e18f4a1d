"""DuckDB SQL stating what several jobs return, kept beside the jobs as ``<job>.sql``.

Each file is one query over views named after the input tables (``feed_records``,
``feed_lines``, ``board_files``). The test suite runs them with DuckDB and compares the
rows with the Spark job's; they are never used to compute results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
