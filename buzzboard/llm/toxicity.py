"""Toxicity by weak supervision: many voters, a generative model of their votes, a linear classifier.

Voters come from a bounded labelled sample: each is a word, or the beginning of longer words,
that toxic texts use far more often than others. One voter alone proves little and many
agree only because they belong together. The label model treats the true label as
unknown: it estimates how often each voter fires on either side, how reliable the given
labels are, and how far voters fire together, and gives every sampled text a probability. The
classifier learns from these probabilities, on words that no voter knows too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzboard.llm.common import held_out, read_table
from buzzboard.llm.features import BUCKETS, word_presence
from buzzboard.llm.linear import SparseRows, evidence, fit_logistic, sigmoid
from buzzboard.llm.training import featured, training_rows

SAMPLE_ROWS = 20_000
MOST_VOTERS = 512
MIN_FIRES = 3
MIN_LIFT = 5.0
ROUNDS = 15
PENALTY = 1.0
THRESHOLD = 0.7


def present_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    found = word_presence(text)
    return found, np.ones(len(found), "f4")


def choose_voters(rows: SparseRows, toxic: np.ndarray) -> np.ndarray:
    """Buckets that fire at least ``MIN_FIRES`` times on toxic texts, and ``MIN_LIFT`` times as often as on others."""
    on_toxic, on_clean = rows.summed(toxic), rows.summed(1 - toxic)
    lift = (on_toxic / max(1.0, toxic.sum())) / ((on_clean + 0.5) / max(1.0, (1 - toxic).sum()))
    able = np.flatnonzero((on_toxic >= MIN_FIRES) & (lift >= MIN_LIFT))
    return able[np.argsort(-(on_toxic * np.log(lift.clip(1)))[able], kind="stable")][:MOST_VOTERS]


def label_model(votes: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic, from a texts x voters matrix of votes and the given labels.

    A voter's word counts for less the more it correlates with others among texts of one
    class, so that voters that copy each other count about once together.
    """
    chance = 0.05 + 0.9 * given
    for _ in range(ROUNDS):
        total = np.array([(1 - chance).sum(), chance.sum()])
        sides = np.stack([1 - chance, chance]).astype("f4")  # as the votes, which would be copied otherwise
        fires = (sides @ votes).astype("f8")
        rate = (fires + np.array([[0.02], [0.1]])) / (total[:, None] + 1)
        spread = np.sqrt(rate[1] * (1 - rate[1]))
        together = (votes * sides[1][:, None]).T @ votes / max(1.0, total[1]) - np.outer(rate[1], rate[1])
        alike = np.clip(together / np.maximum(np.outer(spread, spread), 1e-6), 0, 1)
        np.fill_diagonal(alike, 1)
        weight = 1 / np.where(alike > 0.2, alike, 0).sum(axis=0)
        wrong = ((given * (1 - chance)).sum() + 1) / (total[0] + 2), (((1 - given) * chance).sum() + 1) / (total[1] + 2)
        label = np.where(given == 1, np.log((1 - wrong[1]) / wrong[0]), np.log(wrong[1] / (1 - wrong[0])))
        fired, silent = np.log(rate[1] / rate[0]) * weight, np.log((1 - rate[1]) / (1 - rate[0])) * weight
        chance = sigmoid(np.log((total[1] + 1) / (total[0] + 1)) + label + votes @ (fired - silent).astype("f4") + silent.sum())
    return chance


def fit_toxicity(rows: SparseRows, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept learned from the label model's probabilities, for even odds before reading a text."""
    voters = choose_voters(rows, toxic)
    number = np.full(BUCKETS, -1)
    number[voters] = np.arange(len(voters))
    votes = np.zeros((rows.size, len(voters)), "f4")
    for row, column, _ in rows.parts():
        fired = number[column] >= 0
        votes[row[fired], number[column[fired]]] = 1
    chance = label_model(votes, toxic)
    scale = evidence(rows, chance)
    weights, bias = fit_logistic(rows.scaled(scale), chance, PENALTY)
    even = np.log(((1 - chance).sum() + 1) / (chance.sum() + 1))
    return (weights * scale).astype("f4"), bias + float(even)


def score_toxicity(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``score`` from 0 to 1 and ``predicted`` for every whole text; texts without words get the intercept's score."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [float(weights[word_presence(text)].sum()) for text in batch.column("text").to_pylist()]
            score = sigmoid(np.array(odds, "f8") + bias)
            columns = [pa.array(score), pa.array((score >= THRESHOLD).astype("i4"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted on at most about ``SAMPLE_ROWS`` labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    sample = training_rows(docs, read_table(spark, data_dir, "labels"), ["toxic"], SAMPLE_ROWS)
    rows, labels = featured(sample, ["toxic"], present_words)
    scores = score_toxicity(docs, *fit_toxicity(rows, labels["toxic"]))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
