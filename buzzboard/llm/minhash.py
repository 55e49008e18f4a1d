"""Document fingerprints: one-permutation MinHash with optimal densification and packed low bits.

Each five-word shingle is hashed once. The highest bits choose one of ``BINS`` bins, which keeps
its smallest hash. An empty bin borrows from the first non-empty bin on a random walk that
belongs to its number, so that equal bins stay equal and the estimate stays unbiased. Of
each bin only the lowest ``LOW_BITS`` bits are stored; likeness subtracts the share of bins
that agree in so few bits by chance. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.llm.common import WORD, bounded_sample, read_table

SHINGLE_WORDS = 5
BINS = 256
LOW_BITS = 4
PROBES = 6
BIN_SHIFT = 63 - (BINS - 1).bit_length()


def _bin(value: Column) -> Column:
    return F.shiftright(value, BIN_SHIFT).cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value computed once; a column used in a lambda may be computed for each element."""
    return F.transform(F.array(value), body)[0]


def _shingle_hashes(text: Column) -> Column:
    """Non-negative hashes of all shingles."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda x: F.xxhash64(x))

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
        hashed = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(hashed(i), 1))

    return _let(words, shingles)


def _bins(hashes: Column) -> Column:
    """The lowest hash of each bin, null for an empty one.

    Each bin also gets the highest hash that it can hold, so that every bin has a first one.
    """
    highest = F.array(*(F.lit(((k + 1) << BIN_SHIFT) - 1) for k in range(BINS)))
    in_order = F.sort_array(F.concat(hashes, highest))
    other_bin = lambda x, before: x.bitwiseXOR(before) >= 1 << BIN_SHIFT
    first = lambda every: F.filter(every, lambda x, i: (i == 0) | other_bin(x, F.get(every, i - 1)))
    low = (1 << BIN_SHIFT) - 1
    empty = lambda x: x.bitwiseAND(F.lit(low)) == low
    return F.transform(_let(in_order, first), lambda x: F.when(~empty(x), x))


def _filled(bins: Column) -> Column:
    """The same bins, with the hash of another one in each that is empty."""
    probe = lambda k, step: F.get(bins, F.pmod(F.xxhash64(k, F.lit(step)), F.lit(BINS)).cast("int"))
    there = lambda: F.filter(bins, lambda x: x.isNotNull())
    nearest = lambda k: F.array_min(F.transform(there(), lambda x: F.struct(F.xxhash64(k, _bin(x)), x.alias("hash"))))
    return F.transform(
        bins, lambda x, k: F.coalesce(x, *(probe(k, step) for step in range(PROBES)), nearest(k).getField("hash"))
    )


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as ``BINS`` hexadecimal digits.

    Equal texts get equal fingerprints. A text of fewer than five words is one shingle; null,
    empty and blank texts share one fingerprint of their own.
    """
    bins = _let(_bins(_shingle_hashes(F.coalesce(text, F.lit("")))), _filled)
    digit = lambda x: F.substring(F.lit("0123456789abcdef"), x.bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))
    return F.array_join(F.transform(bins, digit), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, of two fingerprints."""
    starts = F.array(*(F.lit(k) for k in range(1, BINS, 16)))
    packed = lambda x, start: F.conv(F.substring(x, start, F.lit(16)), 16, -10).cast("bigint")

    def differing(start: Column) -> Column:
        bits = packed(a, start).bitwiseXOR(packed(b, start))
        digits = F.array(*(F.shiftrightunsigned(bits, k) for k in range(LOW_BITS)))
        joined = F.aggregate(digits, F.lit(0).cast("bigint"), lambda x, y: x.bitwiseOR(y))
        return F.bit_count(joined.bitwiseAND(F.lit(0x1111111111111111)))

    apart = F.aggregate(F.transform(starts, differing), F.lit(0), lambda sofar, n: sofar + n)
    chance = 1 / (1 << LOW_BITS)
    return F.greatest((1 - apart / BINS - chance) / (1 - chance), F.lit(0.0))


def _at_most(value: Column, ascending: Column) -> Column:
    """How many elements of an array in ascending order are ``value`` or less, by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(31))))
    further = lambda at, step: F.get(ascending, at + step - 1) <= value
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(further(at, step), at + step).otherwise(at))


def with_next(docs: DataFrame, columns: list[str], buckets: int | None = None) -> DataFrame:
    """``doc_id``, ``columns``, and each as ``next_<column>`` from the next higher ``doc_id``; the first follows the last.

    Rows without an id have no place in the order and are left out. Rows with the same id follow one another.

    The order is divided into about ``buckets`` ranges of ids, by default four for each shuffle
    partition. They start at documents chosen by a hash of the id, so their sizes are alike however the ids are
    spread. The first document of a bucket also visits the bucket before it, which is then complete.
    """
    ids = docs.select("doc_id", *columns).where(F.col("doc_id").isNotNull())
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = bounded_sample(ids.select("doc_id"), buckets, "doc_id").union(ids.agg(F.min("doc_id")))
    starts = firsts.agg(F.sort_array(F.collect_set("doc_id"))).scalar()

    def homes(starts: Column) -> Column:
        own = _at_most(F.col("doc_id"), starts)
        before = lambda own: F.when(own == 1, F.size(starts)).otherwise(own - 1)
        is_first = lambda own: F.get(starts, own - 1) == F.col("doc_id")
        return _let(own, lambda own: F.when(is_first(own), F.array(own, before(own))).otherwise(F.array(own)))

    divided = ids.withColumn("starts", starts)
    placed = divided.select(*ids.columns, F.posexplode(_let(F.col("starts"), homes)).alias("guest", "bucket"))
    order = Window.partitionBy("bucket").orderBy("guest", "doc_id")
    return placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("guest = 0").drop("guest", "bucket")


def edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text, whose last quarter is the next document's beginning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    both = both.withColumn("n_chars", F.char_length("text").cast("bigint"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
        F.substring("next_text", F.lit(1), quarter),
    )
    both = both.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
