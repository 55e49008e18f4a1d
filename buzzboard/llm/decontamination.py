"""Find passages of benchmark items in training texts with an FM-index of each shard of the texts.

A task joins its texts into shards of bounded size and builds a full-text index of each: the
words in the order of the suffixes that follow them, held in a wavelet matrix that
counts any word before any place, and the text position of every eighth suffix. All benchmark
phrases are searched at once, from their last word to their first. Each step narrows the
range of suffixes that begin with the words so far; the suffixes left are occurrences, and
steps back through the text lead from each to one whose position is known. The occurrences'
spans are merged for each text.

Words that no phrase has can't be part of an occurrence. The index keeps one separator for any
number of them in a row, and one at each end of a text, so no occurrence spans two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzboard.llm.common import read_table
from buzzboard.llm.line_dedup import span_hashes

PHRASE_WORDS = 10
SAMPLE_EVERY = 8
SHARD_BYTES = 4_000_000
SHARD_WORDS = 1_000_000
#: Benchmark text that is searched in one pass over the training texts.
BLOCK_BYTES = 16_000_000
#: Letters, digits and all characters beyond ASCII form words; capital letters count as small ones.
LOWER = np.arange(256, dtype="u1")
LOWER[65:91] += 32
IN_WORD = np.isin(LOWER, [*range(48, 58), *range(97, 123), *range(128, 256)])
SPANS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "end")]), False)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and how many words each text has; a null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    borders = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[borders[0] : borders[-1]]
    borders = borders - borders[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    # Where one text ends in a word and the next begins with one, the word is divided.
    joints = np.unique(borders[1:-1])
    joints = joints[inside[joints] & inside[joints + 1]]
    first[joints] = last[joints] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return span_hashes(LOWER[data], starts, ends), np.diff(np.searchsorted(starts, borders))


@dataclass
class Phrases:
    """Distinct phrases to search: their words as numbers from 1 on, and in ``items[named]`` the items that have each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    named: np.ndarray
    items: list[tuple[str, ...]]


def phrases_of(items: list[tuple[object, str | None]], size: int = PHRASE_WORDS) -> Phrases:
    """Every ``size`` words in a row of each item; an item of fewer words is one phrase, one without words none."""
    hashes, counts = text_words(pa.array([text for _, text in items], pa.string()))
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    found: dict[tuple[int, ...], set[str]] = {}
    ends = np.cumsum(counts).tolist()
    for (name, _), end, count in zip(items, ends, counts.tolist()):
        words = (numbers[end - count : end] + 1).tolist()
        for k in range(max(1, count - size + 1) if count else 0):
            named = found.setdefault(tuple(words[k : k + size]), set())
            if name is not None:
                named.add(str(name))
    words = np.zeros((len(found), size), "i8")
    for row, phrase in zip(words, found):
        row[: len(phrase)] = phrase
    groups: dict[tuple[str, ...], int] = {}
    named = np.array([groups.setdefault(tuple(sorted(x)), len(groups)) for x in found.values()], "i8")
    return Phrases(vocabulary, words, (words > 0).sum(axis=1), named, list(groups))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in alphabetical order; each 0 counts as a letter of its own, in order of position.

    Suffixes sorted by their first letters are sorted by twice as many with the places of what
    follows, until no two are equal. Only those still equal are sorted again.
    """
    n = len(symbols)
    bits = np.uint64(n.bit_length())
    before = np.cumsum(np.bincount(symbols)) - np.bincount(symbols)
    place = before[symbols].astype("u8")
    zeros = np.flatnonzero(symbols == 0)
    place[zeros] = np.arange(len(zeros))
    open_, ahead = np.flatnonzero(symbols), 1
    low = (np.uint64(1) << bits) - np.uint64(1)
    while len(open_):
        # A suffix that has not ended has a later one ``ahead``: the last letter is always a 0.
        keys = np.sort(place[open_] << (bits + bits) | place[open_ + ahead] << bits | open_.astype("u8"))
        here, pair, group = (keys & low).astype("i8"), keys >> bits, keys >> (bits + bits)
        new_pair = np.concatenate([[True], pair[1:] != pair[:-1]])
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        number = np.arange(len(keys))
        first = np.maximum.accumulate(np.where(new_pair, number, 0)) - np.maximum.accumulate(np.where(new_group, number, 0))
        place[here] = group + first.astype("u8")
        alone = new_pair & np.append(new_pair[1:], True)
        open_, ahead = here[~alone], 2 * ahead
    order = np.empty(n, "i8")
    order[place.astype("i8")] = np.arange(n)
    return order


class WaveletMatrix:
    """Counts of any value before any place of a sequence, from one row of bits for each binary digit."""

    def __init__(self, values: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            ones = (values >> digit & 1).astype(bool)
            upto = np.zeros(len(values) + 1, "i4")
            np.cumsum(ones, out=upto[1:])
            self.levels.append((digit, upto, len(values) - int(upto[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``value`` occurs before each ``place``."""
        start = np.zeros_like(place)
        for digit, ones, zeros in self.levels:
            one = (value >> digit & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - start

    def value_and_rank(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each ``place``, and how often it occurs before."""
        value, start = np.zeros_like(place), np.zeros_like(place)
        for digit, ones, zeros in self.levels:
            one = ones[place + 1] > ones[place]
            value |= one.astype("i8") << digit
            start = np.where(one, zeros + ones[start], start - ones[start])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return value, place - start


class ShardIndex:
    """FM-index of a sequence of word numbers in which every 0 separates."""

    def __init__(self, symbols: np.ndarray, highest: int):
        order = suffix_order(symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 1))])
        self.size = len(symbols)
        before = symbols[order - 1]
        self.before = WaveletMatrix(before, highest.bit_length())
        # No step back leads over a separator, so the position behind each is known too.
        known = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.known_upto = np.concatenate([[0], np.cumsum(known)]).astype("i4")
        self.positions = order[known]

    def search(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the phrase and position of every occurrence."""
        phrase = np.arange(len(words))
        first, end = np.zeros(len(words), "i8"), np.full(len(words), self.size)
        for k in reversed(range(words.shape[1])):
            word = words[phrase, k]
            used = k < lengths[phrase]
            low = np.where(used, self.smaller[word] + self.before.rank(word, first), first)
            high = np.where(used, self.smaller[word] + self.before.rank(word, end), end)
            left = low < high
            phrase, first, end = phrase[left], low[left], high[left]
        times = end - first
        rows = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
        return np.repeat(phrase, times), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        found, walking, steps = np.empty_like(rows), np.arange(len(rows)), 0
        while len(walking):
            known = self.known_upto[rows + 1] > self.known_upto[rows]
            found[walking[known]] = self.positions[self.known_upto[rows[known]]] + steps
            walking, rows = walking[~known], rows[~known]
            word, rank = self.before.value_and_rank(rows)
            rows, steps = self.smaller[word] + rank, steps + 1
        return found


def occurrences(words: np.ndarray, counts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, first word and end of every occurrence in texts with so many ``words`` each; words are numbered through all texts."""
    if not len(words) or not len(phrases.words):
        return (np.zeros(0, "i8"),) * 3
    near = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    numbers = np.where(phrases.vocabulary[near] == words, near + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    found = []
    for start in range(0, len(words), SHARD_WORDS):
        # A shard also holds the beginnings of the next one that a phrase may reach into.
        own = slice(start, start + SHARD_WORDS + phrases.words.shape[1] - 1)
        edge = np.flatnonzero(np.diff(text[own])) + 1
        symbols = np.insert(numbers[own], edge, 0)
        places = np.insert(np.arange(start, start + len(numbers[own])), edge, -1)
        kept = (symbols > 0) | (np.append(0, symbols[:-1]) > 0)
        symbols, places = np.append(symbols[kept], 0), places[kept]
        phrase, at = ShardIndex(symbols, len(phrases.vocabulary)).search(phrases.words, phrases.lengths)
        found.append((phrase, places[at], places[at] + phrases.lengths[phrase]))
    return tuple(np.concatenate(x) for x in zip(*found))


def by_text(numbers: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Offsets into ascending word ``numbers`` at which each text begins, and their end."""
    return np.searchsorted(numbers, borders).astype("i4")


def merged_spans(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that cover the same words without overlapping or touching, save where a text ends."""
    total = int(borders[-1])
    depth = np.cumsum(np.bincount(starts, minlength=total + 1) - np.bincount(ends, minlength=total + 1))
    covered = depth > 0
    first, last = covered.copy(), np.append(~covered[1:], True) & covered
    inner = borders[1:-1]
    first[1:] &= ~covered[:-1]
    first[inner] |= covered[inner]
    inner = inner[inner > 0]
    last[inner - 1] |= covered[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def text_slices(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, in order, in slices of so much text or of one row."""
    upto = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        reach = most_bytes + (upto[start - 1] if start else 0)
        end = max(start + 1, int(np.searchsorted(upto, reach, "right")))
        yield batch.slice(start, end - start)
        start = end


def searched(texts: DataFrame, phrases: Phrases) -> DataFrame:
    """The rows of ``texts`` with the spans and items of ``phrases`` added to theirs."""
    names = texts.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, SHARD_BYTES):
                words, counts = text_words(rows.column("text"))
                borders = np.concatenate([[0], np.cumsum(counts)])
                phrase, starts, ends = occurrences(words, counts, phrases)
                earlier = rows.column("spans")
                behind = np.repeat(borders[:-1], pc.list_value_length(earlier).to_numpy(zero_copy_only=False))
                known = [earlier.flatten().field(k).to_numpy() + behind for k in range(2)]
                starts, ends, found = np.append(starts, known[0]), np.append(ends, known[1]), starts
                items = [set(x) for x in rows.column("items").to_pylist()]
                text = np.searchsorted(borders, found, "right") - 1
                for pair in np.unique(text * len(phrases.items) + phrases.named[phrase]).tolist():
                    items[pair // len(phrases.items)].update(phrases.items[pair % len(phrases.items)])
                starts, ends = merged_spans(starts, ends, borders)
                behind = borders[np.searchsorted(borders, starts, "right") - 1]
                kind = rows.schema.field("spans").type
                spans = pa.StructArray.from_arrays([pa.array(starts - behind), pa.array(ends - behind)], fields=list(kind.value_type))
                spans = pa.ListArray.from_arrays(pa.array(by_text(starts, borders)), spans, type=kind)
                items = pa.array([sorted(x) for x in items], rows.schema.field("items").type)
                columns = [rows.column("doc_id"), rows.column("text"), pa.array(counts.astype("i8")), spans, items]
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(search, texts.schema)


def item_blocks(items: DataFrame, most_bytes: int) -> Iterator[list[tuple[object, str | None]]]:
    """Benchmark items in blocks of about so much text; one block at a time is in memory."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= most_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, the word ``spans`` that benchmark items share with each text, and the ``items`` as strings.

    A shared span is made of phrases, which are ``PHRASE_WORDS`` words in a row of an item, or the
    whole item if it is shorter. Spans give the numbers of their first word and of the word
    behind their last, do not overlap, and are in order, as the items are. A null or empty text
    has no words; an item without words is never found. Every row of ``docs`` is handled by
    itself, so repeated rows and null ids give a row each. An item without an id marks its spans
    but is not listed. Other columns are ignored.

    Benchmarks larger than a block are searched block by block, each in a pass over the texts.
    """
    n_words, spans = F.lit(0).cast("bigint").alias("n_words"), F.array().cast(SPANS).alias("spans")
    found = docs.select("doc_id", "text", n_words, spans, F.array().cast("array<string>").alias("items"))
    found = found.select(*(F.col(c) for c in found.columns))
    for block in item_blocks(benchmark, block_bytes) if benchmark.take(1) else [[]]:
        found = searched(found, phrases_of(block))
    return found.drop("text")


def contamination(found: DataFrame) -> DataFrame:
    """One row for each text: how many words benchmark items share with it, and how many items."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, x: total + x.end - x.start)
    return found.withColumn("n_hit", hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words and items of the benchmark that it repeats."""
    return contamination(benchmark_spans(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))))
