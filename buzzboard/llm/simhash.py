"""Near duplicates by SimHash: all fingerprints within a few bits of each other, found with vantage-point trees.

A vantage-point tree divides values by their distance to one of them: nearer ones go left,
the others right. By the triangle inequality a search with a small radius enters the other
side only near the boundary. Distances between whole fingerprints crowd around half the
bits, so that nearly every search would enter both sides. The fingerprint is therefore
divided into blocks: two fingerprints within ``max_distance`` bits are within a bit or so in
one block at least, and one tree for each block is searched with that small radius. The
leaves are the shards. A fingerprint lives in one of them and visits those that its radius
touches, where whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzboard.llm.common import bounded_sample, read_table, stored
from buzzboard.llm.components import roots

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BITS = 64
SEED = 42
SHARD_ROWS = 2048
SAMPLE_ROWS = 1 << 16
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, "u1") == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts, ends[last:]))
    ones = np.zeros(BITS, "int64")
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at : at + HASHES_AT_ONCE]]
        bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every whole text, as a signed long."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in batch.column("text").to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("i8"))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(hashed, schema)


class Node(NamedTuple):
    """A leaf has a ``shard`` and its number of ``parts``; another node a vantage point and two sides."""

    shard: int = -1
    parts: int = 1
    vantage: int = 0
    boundary: int = 0
    near: Node | None = None
    far: Node | None = None


def grow(values: np.ndarray, leaf_rows: int, radius: int, numbers: Iterator[int], random: np.random.Generator) -> Node:
    """A tree over sampled block values, with the vantage point and boundary that fewest searches cross."""
    best = (0.0, 0, 0)
    if len(values) > leaf_rows:
        for vantage in random.choice(values, min(8, len(values)), replace=False):
            upto = np.cumsum(np.bincount(np.bitwise_count(values ^ vantage), minlength=BITS + 1)) / len(values)
            for boundary in range(1, BITS + 1):
                near = upto[boundary - 1]
                crossing = near - (upto[boundary - 1 - radius] if boundary > radius else 0)
                best = max(best, (min(near, 1 - near) * (1 - crossing), int(vantage), boundary))
    if best[0] < 0.05:
        return Node(shard=next(numbers), parts=-(-len(values) // (4 * leaf_rows)) or 1)
    _, vantage, boundary = best
    near = np.bitwise_count(values ^ np.uint64(vantage)) < boundary
    sides = [grow(values[side], leaf_rows, radius, numbers, random) for side in (near, ~near)]
    return Node(vantage=vantage, boundary=boundary, near=sides[0], far=sides[1])


def shards(root: Node, values: np.ndarray, radius: int, whole: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard, the positions of the values that live in it and of those that visit it.

    Only the near side visits across a boundary, so that a pair meets once. A shard that a dense
    region fills beyond its size is dealt into parts by the ``whole`` fingerprints, so that equal
    values are spread as well. Every two parts meet in a shard of their own; each holds two parts at most
    beside its visitors.
    """
    stack = [(root, np.arange(len(values)), np.arange(0))]
    while stack:
        node, home, guests = stack.pop()
        if not len(home) and not len(guests):
            continue
        if node.near is None:
            part = fingerprint_part(whole[home], node.parts)
            for k in range(node.parts):
                own = home[part == k]
                yield node.shard + ((k * node.parts + k) << 24), own, guests
                for other in range(k if len(home) else 0):
                    yield node.shard + ((k * node.parts + other) << 24), own, home[part == other]
            continue
        point = np.uint64(node.vantage)
        own = np.bitwise_count(values[home] ^ point).astype("int16")
        other = np.bitwise_count(values[guests] ^ point).astype("int16")
        near = own < node.boundary
        crossing = near & (own + radius >= node.boundary)
        stack.append((node.near, home[near], guests[other - radius < node.boundary]))
        stack.append((node.far, home[~near], np.concatenate([home[crossing], guests[other + radius >= node.boundary]])))


def fingerprint_part(fingerprints: np.ndarray, parts: int) -> np.ndarray:
    return (fingerprints * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)


def spanning_links(home: np.ndarray, guests: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all with those at home; fewer links than values, which connect what the close pairs connect."""
    members = np.concatenate([home, guests])
    root = np.arange(len(members))
    step = max(1, (1 << 21) // max(1, len(home)))
    for at in range(0, len(members), step):
        close = np.bitwise_count(members[at : at + step, None] ^ home[None, :]) <= max_distance
        a, b = np.nonzero(close)
        a += at
        while len(a):
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(members))
    return members[linked], members[root[linked]]


def close_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``-``b`` that connect all ``fingerprint`` values within ``max_distance`` bits of each other.

    The trees are grown on a sample of ``SAMPLE_ROWS`` fingerprints at most, and every
    fingerprint is placed by them. Beyond about ``SAMPLE_ROWS * SHARD_ROWS / 8`` distinct
    fingerprints, shards outgrow ``SHARD_ROWS``; raise the sample with the corpus.
    """
    count = max_distance // 2 + 1
    radius, width = max_distance // count, -(-BITS // count)
    mask = np.uint64((1 << width) - 1)
    total = distinct.count()
    sample = bounded_sample(distinct, SAMPLE_ROWS, "fingerprint").toPandas()["fingerprint"].to_numpy("int64").view("u8")
    leaf_rows = max(8, SHARD_ROWS * len(sample) // max(total, 1))
    random, numbers = np.random.default_rng(SEED), iter(range(1 << 24))
    sample = np.sort(sample)
    trees = [grow(sample >> np.uint64(k * width) & mask, leaf_rows, radius, numbers, random) for k in range(count)]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view("u8")
            for k, tree in enumerate(trees):
                for shard, home, guests in shards(tree, own >> np.uint64(k * width) & mask, radius, own):
                    if not len(home) and not len(guests):
                        continue
                    at = np.concatenate([home, guests])
                    columns = [np.full(len(at), shard), np.arange(len(at)) < len(home), own[at].view("i8")]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shard", "home", "fingerprint"])

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        own, home = shard["fingerprint"].to_numpy("int64").view("u8"), shard["home"].to_numpy(bool)
        a, b = spanning_links(own[home], own[~home], max_distance)
        return pd.DataFrame({"a": a.view("i8"), "b": b.view("i8")})

    dealt = distinct.select("fingerprint").mapInArrow(placed, "shard long, home boolean, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` of every document.

    Documents with equal fingerprints become one before the search. A component's id is the
    smallest ``doc_id`` that links reach, null if all its ids are null. Texts without words
    have fingerprint zero and link like others.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    tree = roots(stored(close_links(distinct, max_distance), "close-fingerprints"))
    classes = (
        distinct.join(tree.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    )
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each component, the one with the smallest id; documents without an id stay."""
    first = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    known = docs.where(F.col("doc_id").isNotNull()).join(first, "doc_id", "left_semi")
    return known.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
