"""Held-out accuracy of the trained models, and their handling of odd texts."""

import random

import numpy as np
import pytest

from buzzboard.llm import linear
from buzzboard.llm.features import Characters
from buzzboard.llm.grading import document_grades
from buzzboard.llm.language import document_languages, keep_identified
from buzzboard.llm.linear import minimize
from buzzboard.llm.quality import base_counts, quality_verdicts
from buzzboard.llm.toxicity import toxicity_scores
from tests.llm.tables import documents, write

ODD = [(9001, None, None, None), (9002, "", None, None), (9003, "123 ½ !!", "en", None), (9004, "wort " * 40000, "de", None)]
LETTERS = {"de": "abcdeß", "en": "defghi", "fr": "ghijké"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts: ``vile`` words mark toxic ones, trailing signs poor ones."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    docs, labels = [], []
    for i in range(1500):
        lang = rng.choice(list(LETTERS))
        words = ["".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(rng.randint(12, 80))]
        toxic, poor = rng.random() < 0.15, rng.random() < 0.2
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["vileone", "viletwo", "vilesix", "vileten"]))
        docs.append((i, " ".join(w + "###" if poor else w for w in words), lang, "s"))
        labels.append((i, int(not poor), int(toxic)))
    labels += [(9001, 1, 1), (9002, None, 0), (None, 1, 0)]
    write(documents(spark, docs + ODD), folder, "documents")
    write(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), folder, "labels")
    return folder, {r[0]: r for r in labels}, {r[0]: r for r in docs}


def accuracy(rows, right):
    return np.mean([right(r) for r in rows])


def test_languages(spark, corpus):
    folder, _, docs = corpus
    found = {r.doc_id: r for r in document_languages(spark, folder).collect()}
    assert len(found) == 1504
    assert accuracy([r for r in found.values() if r.held_out and r.doc_id in docs], lambda r: r.lang_pred == docs[r.doc_id][2]) > 0.97
    assert all(found[i].lang_pred == "und" for i in (9001, 9002, 9003)) and found[9004].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_unidentified_documents_go(spark):
    docs = documents(spark, [(i, "der die das", "de", "s") for i in range(30)] + ODD[:3])
    assert keep_identified(docs).count() == 30
    assert keep_identified(docs.limit(0)).count() == 0


def test_quality(spark, corpus):
    folder, labels, docs = corpus
    found = {r.doc_id: r for r in quality_verdicts(spark, folder).collect()}
    assert len(found) == 1504 and not any(found[i].kept for i, *_ in ODD)
    assert accuracy([found[i] for i in docs], lambda r: r.kept == (labels[r.doc_id][1] == 1)) > 0.97


def test_base_counts():
    text = "a b c d e f a b c d e\n\n x | #\n x | #\n"
    assert base_counts(text, Characters(text)) == (17, 17, 4, 1, 10)
    words = [random.Random(3).choice("abc") for _ in range(200)]
    windows = [tuple(words[i : i + 5]) for i in range(196)]
    inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    assert base_counts(" ".join(words), Characters(" ".join(words)))[4] == len(inside)
    assert base_counts(None, Characters(None)) == (0, 0, 0, 0, 0)


def test_grades(spark, corpus):
    folder, labels, docs = corpus
    rows = [r for r in document_grades(spark, folder).collect() if r.doc_id in docs and r.held_out]
    grade = lambda r: 0 if labels[r.doc_id][1] == 0 else 2 - labels[r.doc_id][2]
    means = [np.mean([r.expected_grade for r in rows if grade(r) == k]) for k in range(3)]
    assert means[0] < 0.3 and means[0] < means[1] < means[2] and means[2] > 1.7
    assert accuracy(rows, lambda r: r.kept == (grade(r) > 0)) > 0.95


def test_toxicity(spark, corpus):
    folder, labels, docs = corpus
    found = {r.doc_id: r for r in toxicity_scores(spark, folder).collect()}
    assert len(found) == 1504 and all(0 <= r.score <= 1 for r in found.values())
    assert accuracy([r for r in found.values() if r.doc_id in docs and r.held_out], lambda r: r.predicted == labels[r.doc_id][2]) > 0.97


def test_no_labels_and_no_documents(spark, scratch):
    write(documents(spark, []), scratch, "documents")
    write(spark.createDataFrame([], "doc_id long, quality int, toxic int"), scratch, "labels")
    for query in (quality_verdicts, document_grades, toxicity_scores, document_languages):
        assert query(spark, scratch).count() == 0


def test_minimizer_finds_the_minimum():
    scale = np.array([1.0, 30.0, 0.2])
    found = minimize(lambda x: (float(scale @ (x - 3) ** 2), 2 * scale * (x - 3)), np.zeros(3))
    assert np.allclose(found, 3, atol=0.02)


def test_sums_and_slopes_match_plain_ones(monkeypatch):
    """Sums over few entries at a time against a full matrix, and the fit's slope against finite differences."""
    monkeypatch.setattr(linear, "ENTRIES_AT_ONCE", 7)
    random = np.random.default_rng(3)
    columns = [np.unique(random.integers(0, 30, random.integers(0, 9))).astype("i4") for _ in range(40)]
    rows = linear.SparseRows(columns, [random.random(len(c), "f4") for c in columns])
    full = np.zeros((40, linear.BUCKETS))
    full[rows.row, rows.column] = rows.value
    weights, factors = random.random(linear.BUCKETS), random.random(40)
    assert np.allclose(rows.times(weights), full @ weights) and np.allclose(rows.summed(factors), factors @ full)
    assert (rows.found() == (full > 0).sum(axis=0)).all()
    label = (random.random(40) < 0.4).astype("f8")
    weights, bias = linear.fit_logistic(rows, label, 1.0)

    def loss(w, b):
        x = full @ w + b
        return (np.logaddexp(0, x) - label * x).sum() + w @ w / 2

    lowest = loss(weights, bias)
    for bucket in [*range(30), None]:
        for step in (-0.05, 0.05):
            moved = weights.astype("f8")
            if bucket is not None:
                moved[bucket] += step
            assert loss(moved, bias + step * (bucket is None)) > lowest
