"""Language identification, word first: known words by frequency, unseen words by ever shorter n-grams.

A model holds how often each language uses a word, and how often its words contain a character
n-gram. A word that the model doesn't know is scored by its longest n-grams that it does
know; only where none of one length is known, the next shorter length is tried.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzboard.llm.common import bounded_sample, held_out, read_table, stored

UNKNOWN = "und"
SAMPLE_ROWS = 20_000
#: Words and n-grams that the model keeps of each language.
MOST_WORDS = 40_000
MOST_GRAMS = 40_000
MIN_COUNT = 3
LONGEST_GRAM = 5
CACHED_WORDS = 200_000
LETTERS = re.compile(r"[^\W\d_]+")


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


class WordRows(dict):
    """Row of each word in ``logs``; a word that is not known gets one from its n-grams when it is first seen."""

    def __init__(self, words: dict[str, int], logs: np.ndarray, grams: dict[str, int], gram_logs: np.ndarray):
        super().__init__(words)
        self.grams, self.gram_logs = grams, gram_logs
        self.logs = np.concatenate([logs, np.zeros((CACHED_WORDS, logs.shape[1]))])

    def full(self) -> bool:
        return len(self) >= len(self.logs) - CACHED_WORDS // 2

    def __missing__(self, word: str) -> int:
        """The mean log frequency of the longest known n-grams; zero for a word without any."""
        row = len(self)
        if row == len(self.logs):
            self.logs = np.concatenate([self.logs, np.zeros_like(self.logs)])
        for size in range(LONGEST_GRAM, 0, -1):
            known = [self.grams[g] for g in grams(word, size) if g in self.grams]
            if known:
                self.logs[row] = self.gram_logs.take(known, axis=0).sum(axis=0) / len(known)
                break
        self[word] = row
        return row


class LanguageModel:
    """Log frequencies of words and n-grams, one row for each and one column for each language."""

    def __init__(self, languages: list[str], counts: list[tuple[str, str, int]], gram_counts: list[tuple[str, str, int]]):
        self.languages = sorted(languages)
        self.tables = [*self.table(counts), *self.table(gram_counts)]
        self.rows: WordRows | None = None

    def table(self, counts: list[tuple[str, str, int]]) -> tuple[dict[str, int], np.ndarray]:
        column = {x: k for k, x in enumerate(self.languages)}
        rows = {x: k for k, x in enumerate(sorted({text for text, _, _ in counts}))}
        times = np.full((len(rows), len(column)), 0.5)
        for text, language, n in counts:
            times[rows[text], column[language]] += n
        return rows, np.log(times / times.sum(axis=0, keepdims=True)) if rows else times

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters or a model without languages."""
        words = Counter(LETTERS.findall((text or "").lower()))
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        if self.rows is None or self.rows.full():
            self.rows = WordRows(*self.tables)
        at = [self.rows[word] for word in words]
        logs = np.fromiter(words.values(), "f8", len(words)) @ self.rows.logs.take(at, axis=0)
        chance = np.exp(logs - logs.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def _frequent(counted: DataFrame, most: int) -> list[tuple[str, str, int]]:
    """Counts by language of texts found ``MIN_COUNT`` times or more: the ``most`` most frequent of each language.

    So a language with few texts keeps its words beside one with many. The sample that was
    counted bounds their number.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "token"))
    often = counted.groupBy("token").agg(F.sum("n").alias("total")).where(F.col("total") >= MIN_COUNT)
    top = counted.withColumn("place", place).where(F.col("place") <= most).select("token").distinct()
    found = counted.join(often.join(top, "token", "left_semi"), "token").select("token", "lang", "n").toPandas()
    return list(found.itertuples(index=False, name=None))


def fit_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``rows`` whole texts at most, outside the held-out third and with a language."""
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.col("lang") != UNKNOWN))
    sample = bounded_sample(known.select("doc_id", "lang", "text"), rows, "doc_id")
    lowered = F.lower(F.coalesce("text", F.lit("")))
    words = sample.select("lang", F.explode(F.regexp_extract_all(lowered, F.lit(r"(\p{L}+)"))).alias("token"))
    counted = stored(words.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n")), "language-words")
    marked = F.concat(F.lit("<"), "token", F.lit(">"))

    def pieces(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(marked) - size + 1, F.lit(1)))
        return F.filter(F.transform(starts, lambda i: F.substring(marked, i, F.lit(size))), lambda x: F.char_length(x) == size)

    every = F.explode(F.concat(*map(pieces, range(1, LONGEST_GRAM + 1))))
    parts = counted.select("lang", "n", every.alias("token")).groupBy("lang", "token").agg(F.sum("n").alias("n"))
    languages = [row[0] for row in counted.select("lang").distinct().collect()]
    return LanguageModel(languages, _frequent(counted, MOST_WORDS), _frequent(stored(parts, "language-grams"), MOST_GRAMS))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text, then the other columns of ``docs``.

    A column that already has one of these names is replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    names = schema.names

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for text in batch.column(names.index("text")).to_pylist()]
            added = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    return docs.mapInArrow(predicted, schema)


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language the model tells with ``min_score`` or more, unchanged."""
    model = fit_languages(docs)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(model.predict, batch.column("text").to_pylist())
            yield batch.filter(pa.array([language != UNKNOWN and score >= min_score for language, score in found], pa.bool_()))

    return docs.mapInArrow(identified, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = with_language(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
