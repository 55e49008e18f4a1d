"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) that is at least ``MIN_WORDS`` words and three periods long and that no neighbouring
word extends. Periods up to ``SMALL`` are compared directly. Longer ones are proposed by string
synchronising sets: at each scale ``P``, a power of two, a place is selected where the
hash of the next ``P`` words is the lowest at either end of a window. Selection depends only on
the words near a place, so equal contexts are selected alike, and every run with a period
between ``P`` and ``2 P`` has two selected places one period apart with equal contexts. Such
neighbours propose their distance as a period, which is then compared word by word. Places
inside a run already found with a period of a third of the scale or less are not selected:
the smaller scales have supplied those periods.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 24
SMALL = 8
CHUNK_WORDS = 400_000
NONE = np.uint64(2**64 - 1)
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    found = left * np.uint64(0x9E3779B97F4A7C15) + right
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(29)
    return found


def lowest_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest of every ``size`` values in a row."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values, width = np.minimum(values[:-step], values[step:]), width + step
    return values


def runs_of_period(words: np.ndarray, period: int) -> list[tuple[int, int]]:
    """Start and end of every stretch of ``words`` that repeats after ``period`` words and is long enough for a run."""
    breaks = np.flatnonzero(words[period:] != words[:-period])
    edges = np.concatenate([[-1], breaks, [len(words) - period]])
    long = np.flatnonzero(np.diff(edges) > max(MIN_WORDS, 3 * period) - period)
    return [(int(edges[k]) + 1, int(edges[k + 1]) + period) for k in long]


def proposed_periods(prints: np.ndarray, scale: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected places whose context comes again, with the distance to its next place.

    ``prints`` are hashes of ``scale`` words from each place on, ``NONE`` where places are not to be selected.
    """
    lowest = lowest_ahead(prints, window + 1)
    near, far = prints[: len(lowest)], prints[window:]
    places = np.flatnonzero(((near == lowest) | (far == lowest)) & (lowest != NONE))
    bits = np.uint64(len(prints).bit_length())
    in_order = np.sort(joined(near[places], far[places]) >> bits << bits | places.astype("u8"))
    place = (in_order & ((np.uint64(1) << bits) - np.uint64(1))).astype("i8")
    again = np.flatnonzero(in_order[1:] >> bits == in_order[:-1] >> bits)
    return place[again], place[again + 1] - place[again]


def text_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of each text, given as arrays of word hashes, by start, then period."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) + 1 for k in order], "i8")
    starts = np.cumsum(sizes) - sizes
    # A word of its own behind each text keeps neighbours apart.
    ends = joined(np.arange(len(order), dtype="u8"), np.full(len(order), NONE))
    words = np.concatenate([x for k, end in zip(order, ends) for x in (texts[k], [end])] or [np.zeros(0, "u8")]).astype("u8", copy=False)
    periods: dict[tuple[int, int], int] = {}

    def found(at: int, stretches: list[tuple[int, int]], period: int) -> None:
        for start, end in stretches:
            periods.setdefault((at + start, at + end), period)

    for period in range(1, min(SMALL, len(words) - 1) + 1):
        found(0, runs_of_period(words, period), period)
    prints, width, scale = words, 1, SMALL
    while (kept := int(np.searchsorted(-sizes, -3 * scale))):
        prints = prints[: starts[kept - 1] + sizes[kept - 1]]
        while width < scale:
            prints, width = joined(prints[:-width], prints[width:]), 2 * width
        usable = prints
        if scale >= MIN_WORDS:
            usable = prints.copy()
            for (start, end), period in periods.items():
                if 3 * period <= scale:
                    usable[start : max(start, end - scale + 1)] = NONE
        proposals = set()
        for window, least in ((scale // 2, scale), (scale, scale + scale // 2)):
            place, distance = proposed_periods(usable, scale, window)
            near = (distance > least) & (distance <= scale + window)
            proposals.update(zip((np.searchsorted(starts, place[near], "right") - 1).tolist(), distance[near].tolist()))
        for k, period in sorted(proposals, key=lambda x: x[1]):
            found(int(starts[k]), runs_of_period(texts[order[k]], period), period)
        scale *= 2
    each = defaultdict(list)
    for (start, end), period in periods.items():
        k = int(np.searchsorted(starts, start, "right")) - 1
        each[order[k]].append((start - int(starts[k]), end - start, period))
    return [sorted(each[k], key=lambda x: (x[0], x[2])) for k in range(len(texts))]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words less those that a run contains after its first period."""
    if not runs:
        return words
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period : start + length] = True
    return [words[k] for k in np.flatnonzero(~gone).tolist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of its text, and the ``collapsed`` text, which keeps the first period of every run.

    A run gives the number of its first word (from 0), its length in words, and its period. Words
    of the collapsed text are separated by single spaces. A null, empty or blank text has no
    runs and an empty collapsed text. Every row is handled by itself, so repeated rows and null
    ids give a row each; other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def chunk(words: list[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], bytes]]:
        runs = text_runs([np.fromiter(map(hash, x), "i8", len(x)).view("u8") for x in words])
        return [(own, b" ".join(without_repeats(x, own))) for x, own in zip(words, runs)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for text in batch.column("text").cast(pa.binary()):
                waiting.append((text.as_py() or b"").split())
                size += len(waiting[-1])
                if size >= CHUNK_WORDS:
                    rows += chunk(waiting)
                    waiting, size = [], 0
            rows += chunk(waiting)
            offsets = np.cumsum([0, *(len(own) for own, _ in rows)]).astype("i4")
            columns = np.array([x for own, _ in rows for x in own], "i8").reshape(-1, 3).T
            fields = [pa.field(x.name, pa.int64(), False) for x in RUNS.elementType]
            values = pa.StructArray.from_arrays([pa.array(x.copy()) for x in columns], fields=fields)
            runs = pa.ListArray.from_arrays(pa.array(offsets), values, type=pa.list_(pa.field("element", values.type, False)))
            texts = pa.array([text for _, text in rows], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, texts], schema.names)

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """One row for each text: how many runs it has, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; on a tie the first, then the one
    of the smallest period. A text without runs has nulls there.
    """
    ranked = F.transform("runs", lambda x: F.struct((x.length / x.period).alias("times"), -x.start, -x.period, x.alias("run")))
    best = F.array_max(ranked).getField("run")
    line = lambda x: F.concat_ws(",", x.start.cast("string"), x.length.cast("string"), x.period.cast("string"))
    lines = F.array_join(F.transform("runs", lambda x: F.concat(line(x), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
