"""Labelled documents that a text classifier may learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzboard.llm.common import bounded_sample, held_out, stored
from buzzboard.llm.linear import SparseRows

Features = Callable[[str | None], tuple[np.ndarray, np.ndarray]]


def training_rows(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """About ``rows`` labelled ``text`` rows at most outside the held-out third, with their label ``columns``.

    Rows with a null in a label column are left out. The chosen labels are broadcast: ``rows``
    bounds their number, and no text needs a shuffle.
    """
    known = labels.where(~held_out(F.col("doc_id"))).dropna(subset=["doc_id", *columns])
    chosen = bounded_sample(known, rows, "doc_id").select("doc_id", *columns)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def featured(sample: DataFrame, columns: list[str], features: Features) -> tuple[SparseRows, dict[str, np.ndarray]]:
    """Features of a bounded sample, computed on the executors, and its label columns, in a fixed order."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in batch.column("text").to_pylist()]
            lists = [pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32()))]
            rest = [batch.column(c) for c in ("doc_id", *columns)]
            yield pa.RecordBatch.from_arrays([*rest, *lists], ["doc_id", *columns, "buckets", "weights"])

    kinds = {f.name: f.dataType.simpleString() for f in sample.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("doc_id", *columns)) + ", buckets array<int>, weights array<float>"
    table = stored(sample.mapInArrow(hashed, schema), "training-features").toArrow().sort_by("doc_id").combine_chunks()
    lists = [[x.values.to_numpy() for x in table[c]] for c in ("buckets", "weights")]
    return SparseRows(*lists), {c: table[c].to_numpy().astype("f8") for c in columns}
