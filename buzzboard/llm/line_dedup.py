"""Remove passages that an earlier document already holds.

A passage is ``min_words`` words in a row or more, wherever it starts and ends in a line. Its
key is the lowest hash of half as many words within it, so that neighbouring passages
mostly share one, and equal passages always do. Passages whose key only one document has
are left out. Where all holders of a key agree on all passages around it, the first of them
is the first holder of each; elsewhere the first holder of every single passage is looked
up. The first holder of a passage keeps it, and it is deleted from all later documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzboard.llm.common import read_table, stored

MIN_WORDS = 50
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
SPACES = b" \t\n\v\f\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))


@cache
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, modulo 2 to the 64."""
    factors = np.full(size, base, "u8")
    factors[0] = 1
    return np.multiply.accumulate(factors)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``; equal spans have equal hashes wherever they stand."""
    size = 1 << len(values).bit_length()
    upto = np.zeros(len(values) + 1, "u8")
    np.cumsum((values.astype("u8") + np.uint64(1)) * powers(BASE, size)[: len(values)], out=upto[1:])
    found = (upto[ends] - upto[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts]
    found = (found ^ found >> np.uint64(32)) * MIX
    return found ^ found >> np.uint64(32)


def split_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word."""
    data = np.frombuffer(text, "u1")
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return span_hashes(data, edges[::2], edges[1::2]), edges[::2], edges[1::2]


def row_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` words in a row."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)


def passage_keys(words: np.ndarray, min_words: int) -> np.ndarray:
    """For every ``min_words`` words in a row, the lowest hash of half as many words within them."""
    if len(words) < min_words:
        return np.zeros(0, "u8")
    half = (min_words + 1) // 2
    lowest, width, wanted = row_hashes(words, half), 1, min_words - half + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    return lowest


def stretches(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key with the hash of the words of all neighbouring passages that share it."""
    keys = passage_keys(words, min_words)
    edges = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    return keys[edges], span_hashes(words, edges, np.append(edges[1:], len(keys))[: len(edges)] + min_words - 1)


def without_words(text: bytes, gone: np.ndarray) -> tuple[bytes, list[int]]:
    """The text less the words marked in ``gone``, and the places of the lines that held them.

    A line of which no word is left goes with its line break; one cut in part loses the
    white space at its end. A text of which nothing but white space would be left becomes empty.
    """
    _, starts, _ = split_words(text)
    breaks = np.append(np.flatnonzero(np.frombuffer(text, "u1") == 10), len(text))
    line = np.searchsorted(breaks, starts)
    change = np.zeros(len(text) + 1, "i1")
    change[starts[gone]] += 1
    change[np.minimum(np.append(starts[1:], len(text)), breaks[line])[gone]] -= 1
    left = np.frombuffer(text, "u1")[np.cumsum(change[:-1], dtype="i1") == 0].tobytes().split(b"\n")
    cut = np.unique(line[gone]).tolist()
    for k in cut:
        left[k] = left[k].rstrip(SPACES) or None
    rest = b"\n".join(x for x in left if x is not None)
    return rest if rest.strip(SPACES) else b"", cut


def keyed_stretches(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``key`` and the hash ``stretch`` of all stretches of all texts."""
    schema = T.StructType([texts.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in ("key", "stretch"))])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(split_words(x)[0], min_words) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            if found:
                ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x, _ in found])))
                columns = [pa.array(np.concatenate(side).view("i8")) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([ids, *columns], schema.names)

    return texts.select("doc_id", "text").mapInArrow(keyed, schema)


def likely_overlapping(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with keys that others have too: ``doc_id``, ``text``, its ``version``, ``repeated`` and ``keys``.

    ``repeated`` are keys whose passages an earlier document has all; ``keys`` are those whose
    passages may have different first holders.
    """
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    each = stored(keyed_stretches(texts, min_words), "passage-keys")
    shared = each.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("stretch") == F.max("stretch")).alias("alike")
    )
    shared = shared.where(F.col("first") < F.col("last")).drop("last")
    repeated = F.when(F.col("alike") & (F.col("first") < F.col("doc_id")), F.col("key"))
    found = each.select("doc_id", "key").join(shared, "key").groupBy("doc_id").agg(
        F.collect_set(repeated).alias("repeated"), F.collect_set(F.when(~F.col("alike"), F.col("key"))).alias("keys")
    )
    found = found.where((F.size("repeated") > 0) | (F.size("keys") > 0))
    return texts.join(stored(found, "shared-keys"), "doc_id").withColumn("version", F.xxhash64("text"))


def traced_passages(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and the distinct hashes ``runs`` of its passages with one of its ``keys``."""
    schema = T.StructType([texts.schema["doc_id"], T.StructField("runs", T.ArrayType(T.LongType()))])

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, keys in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("keys")):
                words = split_words(text)[0]
                known = np.isin(passage_keys(words, min_words), keys.values.to_numpy().view("u8"))
                found.append(np.unique(row_hashes(words, min_words)[known]).view("i8"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], schema.names)

    return texts.where(F.size("keys") > 0).select("doc_id", "text", "keys").mapInArrow(traced, schema)


def repeated_passages(passages: DataFrame) -> DataFrame:
    """``doc_id`` and those of its ``runs`` that an earlier document has."""
    each = passages.select("doc_id", F.explode("runs").alias("run"))
    first = each.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last"))
    first = first.where(F.col("earlier") < F.col("last")).drop("last")
    later = each.join(first, "run").where(F.col("doc_id") > F.col("earlier"))
    return later.groupBy("doc_id").agg(F.collect_set("run").alias("runs"))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``version``, the ``rest`` of the text and the ``removed_lines`` of every document that repeats an earlier one."""
    texts = stored(likely_overlapping(docs, min_words), "overlapping-texts")
    runs = stored(repeated_passages(stored(traced_passages(texts, min_words), "passages")), "repeated-passages")
    found = texts.drop("keys").join(runs, "doc_id", "left").withColumn("runs", F.coalesce("runs", F.array().cast("array<bigint>")))
    added = {"rest": T.StringType(), "removed_lines": T.ArrayType(T.IntegerType())}
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("version", T.LongType()), *(T.StructField(name, kind) for name, kind in added.items())]
    )

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            sides = (batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeated"), batch.column("runs"))
            for text, *lists in zip(*sides):
                words = split_words(text)[0]
                keys, single = (x.values.to_numpy().view("u8") for x in lists)
                starts = np.flatnonzero(np.isin(passage_keys(words, min_words), keys) | np.isin(row_hashes(words, min_words), single))
                depth = np.zeros(len(words) + 1, "i8")
                depth[starts] += 1
                depth[starts + min_words] -= 1
                left.append(without_words(text, np.cumsum(depth[:-1]) > 0))
            rest, lines = (pa.array([x[k] for x in left], kind) for k, kind in enumerate((pa.binary(), pa.list_(pa.int32()))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), rest.cast(pa.string()), lines], schema.names)

    found = found.where((F.size("repeated") > 0) | (F.size("runs") > 0)).select("doc_id", "version", "text", "repeated", "runs")
    cut = found.mapInArrow(shortened, schema).where(F.size("removed_lines") > 0)
    return stored(cut.dropDuplicates(["doc_id", "version"]), "shortened-texts")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, places: str = "removed_lines") -> DataFrame:
    """The documents with their ``text`` less the repeated passages; ``places`` names a column with the places of the lines they were cut from.

    A passage may start and end within a line, which then keeps its other words. Documents are
    ordered by ``doc_id``. Rows without an id, and rows that share an id, are not compared
    with each other. Null and empty texts stay; a text of which nothing but blank lines
    would be left becomes empty. The places are null where nothing was removed; a column of ``docs`` with
    their name is replaced.
    """
    whole = docs.drop(places).select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("version"))
    cut = whole.join(without_repeats(docs, min_words), ["doc_id", "version"], "left")
    text = F.when(F.col("removed_lines").isNull(), F.col("document.text")).otherwise(F.col("rest"))
    cut = cut.select(F.col("document").withField("text", text).alias("document"), F.col("removed_lines").alias(places))
    return cut.select("document.*", places)


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of fifty words or more that an earlier document holds."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
