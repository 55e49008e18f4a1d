"""Ranking, top-k under a tie policy, and nesting into leaderboards.

Tie policies for keeping ``k`` topics per group:

* ``keep``     - competition rank (1 + topics with a larger count) <= k; every topic
  tied at the cut stays, so a group may keep more than k.
* ``distinct`` - the k largest *distinct* counts, each with one topic: the smallest in
  code-point order. Counts in a kept list strictly decrease.
* ``exact``    - the first k by count descending, then topic ascending.

All three filter a window rank against a literal ``k``, which lets Spark insert a
partial ``WindowGroupLimit`` before the shuffle on the group key: each map partition
forwards only its local top k per group, so the exchange carries O(partitions x k)
rows per day instead of every topic of the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzboard.functions.names import entry, sort_entries

TIES = ("keep", "distinct", "exact")


def top_k(
    counts: DataFrame,
    k: int = 10,
    ties: str = "keep",
    group: list[str] | None = None,
    with_rank: bool = False,
    extra: list[str] | None = None,
) -> DataFrame:
    """Keep each group's top ``k`` rows of ``(group..., topic, count)``.

    With ``with_rank`` the competition rank (``keep``), dense rank of the count
    (``distinct``) or row number (``exact``) is returned as ``rank`` (bigint).
    ``extra`` columns ride along with each kept row (not with ``distinct``, which
    merges rows).
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}, not {ties!r}")
    if k < 1:
        raise ValueError("k must be at least 1")
    group = group if group is not None else ["day"]
    by_count = Window.partitionBy(*group).orderBy(F.col("count").desc())
    if ties == "keep":
        ranked = counts.withColumn("rank", F.rank().over(by_count))
    elif ties == "exact":
        order = Window.partitionBy(*group).orderBy(F.col("count").desc(), F.col("topic").asc())
        ranked = counts.withColumn("rank", F.row_number().over(order))
    else:
        # Dense rank first, so the per-count minimum runs on data already partitioned
        # by the group and needs no further exchange.
        ranked = (
            counts.withColumn("rank", F.dense_rank().over(by_count))
            .where(F.col("rank") <= k)
            .groupBy(*group, "count", "rank")
            .agg(F.min("topic").alias("topic"))
        )
    extra = extra or []
    if extra and ties == "distinct":
        raise ValueError("extra columns cannot ride along with ties='distinct'")
    kept = ranked.where(F.col("rank") <= k)
    cols = [*group, "topic", "count", *extra] + (["rank"] if with_rank else [])
    return kept.select(
        *group, "topic", "count", *extra, F.col("rank").cast("bigint").alias("rank")
    ).select(*cols)


def nest(
    flat: DataFrame, group: list[str] | None = None, list_key: str = "result"
) -> DataFrame:
    """One row per group with its entries ordered by count desc, then topic asc.

    Only call this on already cut rows: the collected list is held in one row.
    """
    group = group if group is not None else ["day"]
    return flat.groupBy(*group).agg(
        sort_entries(F.collect_list(entry("topic", "count"))).alias(list_key)
    )


def leaderboards(
    counts: DataFrame,
    k: int = 10,
    ties: str = "keep",
    group: list[str] | None = None,
    list_key: str = "result",
) -> DataFrame:
    """Top ``k`` under ``ties`` and nested, one row per group."""
    return nest(top_k(counts, k, ties, group), group, list_key)


def competition_rank(counts: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Every row's competition rank within its group, without a per-group window.

    A window over a whole day would sort all of that day's topics in one task. Instead,
    rank = 1 + the number of the group's rows with a larger count is computed from the
    small table of ``(group, count) -> rows`` (one row per distinct count), and joined
    back on ``(group, count)``. The join is planned at run time: broadcast when the
    table is small, otherwise a sort-merge join whose hot keys adaptive execution
    splits.
    """
    group = group if group is not None else ["day"]
    per_count = counts.groupBy(*group, "count").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy(*group).orderBy(F.col("count").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = per_count.select(
        *group,
        "count",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("bigint").alias("rank"),
    )
    return counts.join(ranks, [*group, "count"])


def global_positions(df: DataFrame, order: list, out: str = "position") -> DataFrame:
    """Number rows 1..n in one global order, without funnelling them through one task.

    Rows are range-partitioned on the full order and sorted inside each partition;
    the frame is then checkpointed to the shared checkpoint folder so its partitions
    are fixed. A row's position is the number of rows in earlier partitions (a table
    with one row per partition) plus its place inside its own partition.
    """
    spark = df.sparkSession
    from buzzboard.sources.sinks import shared_dir

    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    fixed = laid_out.checkpoint(eager=True)
    indexed = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a size-bounded broadcast.
    numbered = indexed.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_pid", "_local", "_offset"
    )
