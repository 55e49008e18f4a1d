"""Small feed rows built for tests, with the odd cases the real feed has.

All names, sites and ids here are made up for the tests.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from buzzboard.sources.feed import FEED_COLUMNS


def record(rid: str, date: str | None, names: str | None, segment: str) -> dict:
    row = {c: None for c in FEED_COLUMNS}
    row.update(gkg_record_id=rid, date=date, all_names=names, segment=segment)
    return row


# (segment, [(id, date, all_names)]) in delivery order.
SEGMENTS = [
    ("20150218001500.gkg.csv", [
        ("a1", "20150218000100", "Alpha,1;Alpha,9;Beta,30"),
        ("a2", "20150218000200", "Beta,1;Gamma,8;"),
        ("a3", "2015021800", "Alpha,3"),
        ("a4", None, "Alpha,4"),
    ]),
    ("20150218120000.translation.gkg.csv", [
        ("b1", "20150218115900", "Delta,2;Echo,5;,6"),
        ("b2", "20150218115900", ""),
        ("b2", "20150218115900", ""),
    ]),
    ("20150219000000.gkg.csv", [
        ("c1", "20150218235959", "Beta,4;Delta,7;Gamma,9"),
        ("c2", "20150219000000", "Smith, John,5;smith,9;Bare; Bare,3"),
    ]),
    ("20150220100000.gkg.csv", [
        ("d1", "20150219010000", "Smith,1"),
        ("d2", "20150230000000", "Ghost,1"),
    ]),
    ("20150221000000.gkg.csv", [
        ("e1", "20150218230000", "Alpha,1"),
        ("e2", "20150221000000", "Zulu,1"),
    ]),
    ("20150223120000.gkg.csv", [
        ("f1", "20150219120000", "Late,1;Late,2"),
        ("f2", "20150223110000", "Zulu,2;Yankee,1"),
    ]),
]


def all_records() -> list[dict]:
    return [record(rid, d, n, seg) for seg, rows in SEGMENTS for rid, d, n in rows]


def write_record_files(landing: str, segments=SEGMENTS, start: float | None = None) -> None:
    """One Parquet file per segment, modification times in delivery order."""
    os.makedirs(landing, exist_ok=True)
    base = start if start is not None else time.time() - 10_000
    for i, (seg, rows) in enumerate(segments):
        kinds = pa.schema([(c, pa.string()) for c in [*FEED_COLUMNS, "segment"]])
        table = pa.Table.from_pylist([record(r, d, n, seg) for r, d, n in rows], kinds)
        path = os.path.join(landing, f"{seg}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def records_frame(spark, rows=None):
    rows = rows if rows is not None else all_records()
    schema = ", ".join(f"`{c}` STRING" for c in FEED_COLUMNS + ["segment"])
    return spark.createDataFrame([tuple(r[c] for c in FEED_COLUMNS + ["segment"]) for r in rows], schema)
