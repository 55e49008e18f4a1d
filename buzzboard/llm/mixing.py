"""Mix sources to target weights with thresholds on a hash of the document id.

Every source has a target number of words. Whole passes over a source come first; the rest
of its target goes to the documents whose hash lies below a threshold. The threshold is found
from histograms: words by source and hash bucket show the bucket in which the target is
reached, only that bucket is divided further, and no document list is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.llm.common import read_table, stored, word_count
from buzzboard.operators.ranking import global_positions

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
HASH_BITS = 60
STEP_BITS = 12


def place(doc_id: Column) -> Column:
    """A document's place among 2^60 hash values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - HASH_BITS)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Share all words among sources by weight: ``source``, ``source_size`` -> and ``target``.

    Sources take the weights in turn by code point order, null last. A target stops at
    ``max_repeats`` times the source's size, and what lies above is shared again by weight
    among the others. One number per round, the words per unit of weight, returns to the
    session; it only rises, so the rounds end.
    """
    ordered = global_positions(sizes, [F.col("source").asc_nulls_last()])
    turn = (F.col("position") - 1) % len(weights) + 1
    weighted = stored(
        ordered.select(
            "source",
            "source_size",
            F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight"),
            (F.col("source_size") * max_repeats).alias("most"),
        ),
        "source-weights",
    )
    per_weight, before = 0.0, -1.0
    while per_weight > before:
        full = F.col("weight") * per_weight >= F.col("most")
        left, weight = weighted.agg(
            F.sum("source_size") - F.sum(F.when(full, F.col("most")).otherwise(0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))),
        ).first()
        before, per_weight = per_weight, (left / weight if weight else per_weight)
    return weighted.select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.lit(per_weight)).alias("target"),
    )


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which documents hold about ``budget`` words: ``source``, ``threshold``.

    ``sized`` has ``source``, ``place`` and ``size``. Documents that share one hash stay on
    one side; that group joins the side that brings the sum nearer to the budget.
    """
    edges = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("bigint").alias("bucket"))
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        edge = edges.select(F.col("source").alias("edge_source"), "left", F.col("bucket").alias("edge_bucket"))
        inside = sized.join(
            edge,
            F.col("source").eqNullSafe(F.col("edge_source"))
            & (F.shiftright("place", shift + STEP_BITS) == F.col("edge_bucket")),
        )
        histogram = inside.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents"), F.first("left").alias("left")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        reached = histogram.withColumn("upto", upto).where(F.col("upto") > F.col("left"))
        first = F.min(
            F.struct("bucket", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words", "documents")
        )
        edges = stored(reached.groupBy("source").agg(first.alias("edge")).select("source", "edge.*"), "mix-edges")
        if (edges.agg(F.max("documents")).first()[0] or 0) <= 1:
            break
    nearer = (F.col("words") < 2 * F.col("left")).cast("bigint")
    return edges.select("source", F.shiftleft(F.col("bucket") + nearer, shift).alias("threshold"))


def mixing_plan(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source: size, target, whole ``passes`` and the ``threshold`` for one more copy.

    A source without words has target 0, no passes and no threshold.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    targets = targets.withColumn(
        "passes",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"),
    )
    budgets = targets.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    thresholds = hash_thresholds(sized, budgets).withColumnRenamed("source", "threshold_source")
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("threshold_source")), "left")
    return stored(plan.drop("threshold_source"), "mix-plan")


def with_copies(docs: DataFrame, place_of: Column, plan: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes each document whole."""
    plan = plan.withColumnRenamed("source", "plan_source")
    one_more = F.coalesce(place_of < F.col("threshold"), F.lit(False)).cast("int")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "copies", F.least(F.col("passes") + one_more, F.lit(max_repeats))
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """Id, source, hash place and word count of each document; a null text has no words."""
    return stored(
        docs.select("doc_id", "source", place(F.col("doc_id")).alias("place"), word_count(F.col("text")).alias("size")),
        "document-sizes",
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its source's target asks, with the columns of ``docs``.

    Empty input gives empty output. Documents without words follow their hash like others.
    """
    plan = mixing_plan(sized_documents(docs)).select("source", "passes", "threshold")
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "source")
    taken = with_copies(whole, place(F.col("doc_id")), plan)
    return taken.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    sized = sized_documents(read_table(spark, data_dir, "documents"))
    mixed = with_copies(sized, F.col("place"), mixing_plan(sized))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
