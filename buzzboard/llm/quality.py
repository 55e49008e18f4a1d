"""Quality rules: base counts of a text, then a calibrated classifier on hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from buzzboard.llm.common import read_table
from buzzboard.llm.features import Characters, character_grams, word_grams
from buzzboard.llm.linear import SparseRows, fit_logistic, minimize, sigmoid
from buzzboard.llm.training import featured, training_rows

SAMPLE_ROWS = 6000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
MIN_PROBABILITY = 0.5
SCALE = 20.0
PENALTY = 0.05
SYMBOLS = np.array([ord(c) for c in "#*$%&|<>"])


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's word and character n-grams with their share among each kind."""
    chars = Characters(text)
    found, values = [], []
    for grams in (word_grams(chars), character_grams(chars)):
        distinct, counts = np.unique(grams, return_counts=True)
        found.append(distinct)
        values.append(SCALE * counts / max(1, len(grams)))
    return np.concatenate(found), np.concatenate(values).astype("f4")


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of five words found twice or more."""
    if len(hashes) <= WINDOW_WORDS:
        return 0
    windows = np.zeros(len(hashes) - WINDOW_WORDS + 1, "u8")
    for k in range(WINDOW_WORDS):
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + hashes[k : k + len(windows)]
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(hashes) + 1, "i8")
    starts = np.flatnonzero(counts[place] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def base_counts(text: str | None, chars: Characters) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows."""
    starts, ends = chars.words()
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return (
        len(starts),
        int((ends - starts).sum()),
        int(np.isin(chars.codes, SYMBOLS).sum()),
        len(lines) - len(set(lines)),
        repeated_words(chars.hashes(starts, ends)),
    )


def fit_quality(rows: SparseRows, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept whose log-odds are calibrated on every fifth row, which the weights don't see.

    Without labelled rows every text gets one half.
    """
    aside = np.arange(rows.size) % 5 == 4
    seen = ~aside[rows.row]
    part = SparseRows([], [])
    part.size, part.row = int((~aside).sum()), (np.cumsum(~aside) - 1)[rows.row[seen]]
    part.column, part.value = rows.column[seen], rows.value[seen]
    weights, bias = fit_logistic(part, label[~aside], PENALTY)
    odds, truth = (rows.times(weights) + bias)[aside], label[aside]

    def cost(ab: np.ndarray) -> tuple[float, np.ndarray]:
        x = ab[0] * odds + ab[1]
        error = sigmoid(x) - truth
        pull = np.array([ab[0] - 1, ab[1]])
        return (np.logaddexp(0, x) - truth * x).sum() + pull @ pull / 2, np.array([error @ odds, error.sum()]) + pull

    slope, shift = minimize(cost, np.array([1.0, 0.0]))
    return (slope * weights).astype("f4"), float(slope * bias + shift)


def score_quality(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Base counts, ``base_failed``, ``probability`` of good quality and ``kept`` for every whole text.

    Null and empty texts have no words and fail the base rules.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = {"base_failed": T.BooleanType(), "kept": T.BooleanType(), "probability": T.DoubleType()}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in counts)])
    schema = T.StructType([*schema, *(T.StructField(c, kind) for c, kind in verdicts.items())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, odds = [], []
            for text in batch.column("text").to_pylist():
                chars = Characters(text)
                found.append(base_counts(text, chars))
                grams = (word_grams(chars), character_grams(chars))
                odds.append(bias + SCALE * sum(float(weights[g].mean()) for g in grams if len(g)))
            table = np.array(found, "i8").reshape(-1, 5)
            chance = sigmoid(np.array(odds))
            failed = (table[:, 0] < MIN_WORDS) | (100 * table[:, 4] > MAX_REPEAT_PERCENT * table[:, 0])
            columns = [*(x.copy() for x in table.T), failed, ~failed & (chance >= MIN_PROBABILITY), chance]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with a classifier fitted on at most about ``SAMPLE_ROWS`` labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    sample = training_rows(docs, read_table(spark, data_dir, "labels"), ["quality"], SAMPLE_ROWS)
    rows, labels = featured(sample, ["quality"], shares)
    return score_quality(docs, *fit_quality(rows, labels["quality"]))
