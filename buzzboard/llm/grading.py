"""Quality classifier for graded ratings: ordinal regression with cumulative links.

All grades share one weight for each hashed feature and differ only in ordered thresholds, so
the model gives both an expected grade and the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzboard.llm.common import held_out, read_table
from buzzboard.llm.features import BUCKETS, Characters, character_grams, word_presence
from buzzboard.llm.linear import SparseRows, evidence, minimize, sigmoid
from buzzboard.llm.training import featured, training_rows

SAMPLE_ROWS = 6000
TOP_GRADE = 2
WANTED_GRADE = 1
MIN_PROBABILITY = 0.5
SCALE = 20.0
PENALTY = 1.0


def graded_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words with value 1 and character n-grams with their share."""
    words = word_presence(text)
    grams, counts = np.unique(character_grams(Characters(text)), return_counts=True)
    values = [np.ones(len(words)), SCALE * counts / max(1, counts.sum())]
    return np.concatenate([words, grams]), np.concatenate(values).astype("f4")


def fit_grades(rows: SparseRows, grade: np.ndarray, top: int = TOP_GRADE) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds for grades 0 to ``top``: P(grade <= k) = sigmoid(threshold[k] - score).

    The first threshold is free and each further one lies a positive step above. Without
    rows, weights are zero and the thresholds keep their start.
    """
    grade = grade.astype(int)
    scale = evidence(rows, (grade == top).astype("f8"))
    rows = rows.scaled(scale)
    start = np.zeros(BUCKETS + top)
    start[BUCKETS] = -1.0

    def thresholds(w: np.ndarray) -> np.ndarray:
        return w[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(w[BUCKETS + 1 :]))])

    def cost(w: np.ndarray) -> tuple[float, np.ndarray]:
        score, cuts = rows.times(w[:BUCKETS]), thresholds(w)
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = sigmoid(bounds[grade] - score), sigmoid(bounds[grade + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grade + 1, -high * (1 - high) / chance)
        np.add.at(by_cut, grade, low * (1 - low) / chance)
        above = np.cumsum(by_cut[1:-1][::-1])[::-1]
        steps = np.concatenate([above[:1], above[1:] * np.exp(w[BUCKETS + 1 :])])
        pull = np.append(PENALTY * w[:BUCKETS], 0.01 * w[BUCKETS:])
        loss = -np.log(chance).sum() + pull @ w / 2
        return loss, np.concatenate([rows.summed(1 - high - low), steps]) + pull

    found = minimize(cost, start) if rows.size else start
    return (found[:BUCKETS] * scale).astype("f4"), thresholds(found)


def grade_documents(docs: DataFrame, weights: np.ndarray, thresholds: np.ndarray) -> DataFrame:
    """``expected_grade``, ``tail_probability`` of reaching ``WANTED_GRADE`` and ``kept`` for every whole text.

    Null and empty texts have no features and get the grade that the thresholds alone give.
    """
    added = {"expected_grade": T.DoubleType(), "tail_probability": T.DoubleType(), "kept": T.BooleanType()}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, kind) for c, kind in added.items())])

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                grams = character_grams(Characters(text))
                shares = SCALE * float(weights[grams].mean()) if len(grams) else 0.0
                scores.append(float(weights[word_presence(text)].sum()) + shares)
            reached = 1 - sigmoid(thresholds[None, :] - np.array(scores)[:, None])
            tail = reached[:, WANTED_GRADE - 1].copy()
            columns = [reached.sum(axis=1), tail, tail >= MIN_PROBABILITY]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(graded, schema)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document: 0 for poor text, 1 for good but toxic text, 2 for good text.

    The model is fitted on at most about ``SAMPLE_ROWS`` labelled documents.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    graded = labels.withColumn("grade", F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic")))
    rows, found = featured(training_rows(docs, graded, ["grade"], SAMPLE_ROWS), ["grade"], graded_features)
    grades = grade_documents(docs, *fit_grades(rows, found["grade"]))
    return grades.withColumn("held_out", held_out(F.col("doc_id")))
