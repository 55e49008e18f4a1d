"""Approximate daily statistics with fixed-size, mergeable partial aggregates.

Each estimate is a Spark aggregate whose partial state has a fixed size (a
HyperLogLog++ register array, a Greenwald-Khanna quantile summary), so a hot day is
summarised map-side and the final merge per day moves a few kilobytes, never the day's
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% (2^14 registers).
CARDINALITY_RSD = 0.01
# Rank accuracy of the quantile summary: relative rank error 1 / 10000.
QUANTILE_ACCURACY = 10000
# Registers of a stored distinct-count sketch, as a power of two: a relative error of about 0.8%.
SKETCH_REGISTERS = 14
# Sketches that share a group's values, and the values each of them tracks.
SHARES, TRACKED_IN_SHARE = 16, 1000
# Values that a frequent-items sketch tracks: counts err by less than 0.1% of the group's rows.
TRACKED_ITEMS = 3000


def approx_distinct(rows: DataFrame, group: list[str], col: str, out: str) -> DataFrame:
    """Estimated number of distinct ``col`` values per group (HyperLogLog++)."""
    return rows.groupBy(*group).agg(
        F.approx_count_distinct(col, rsd=CARDINALITY_RSD).cast("double").alias(out)
    )


def approx_quantiles(
    rows: DataFrame, group: list[str], col: str, quantiles: dict[str, float]
) -> DataFrame:
    """Approximate quantiles of ``col`` per group; each output is a value of the data."""
    names = list(quantiles)
    summary = rows.groupBy(*group).agg(
        F.percentile_approx(col, [quantiles[n] for n in names], QUANTILE_ACCURACY).alias("_q")
    )
    return summary.select(
        *group, *[F.get(F.col("_q"), i).cast("double").alias(n) for i, n in enumerate(names)]
    )


def approx_frequent(rows: DataFrame, group: list[str], col: str, share: float) -> DataFrame:
    """Values with about ``share`` of their group's rows or more: ``group..., col, count``."""
    most = int(1 / share) + 1
    sketches = rows.groupBy(*group).agg(
        F.expr(f"approx_top_k({col}, {most}, {TRACKED_ITEMS})").alias("_top"), F.count(F.lit(1)).alias("_rows")
    )
    found = sketches.select(*group, "_rows", F.explode("_top").alias("_item"))
    counts = found.select(*group, "_rows", F.col("_item.item").alias(col), F.col("_item.count").alias("count"))
    return counts.where(F.col("count") >= F.lit(share) * F.col("_rows")).drop("_rows")


def approx_top(rows: DataFrame, group: list[str], col: str, k: int) -> DataFrame:
    """About the ``k`` most frequent values per group: ``group..., col, count``, fewer only where fewer exist.

    Values are dealt to ``SHARES`` frequent-items sketches by their hash, so a hot group is merged
    by several tasks. A sketch that has seen more values than it tracks forgets the rare
    ones, and reports nothing if all are rare; its smallest value then stands in with a
    count of 1. Counts err by less than 0.2% of the group's rows. No shuffle carries a row for
    each value.
    """
    share = F.pmod(F.xxhash64(col), F.lit(SHARES)).alias("_share")
    sketches = rows.select(*group, col, share).groupBy(*group, "_share").agg(
        F.expr(f"approx_top_k({col}, {k}, {max(TRACKED_IN_SHARE, k)})").alias("_top"), F.min(col).alias("_any")
    )
    top = F.transform("_top", lambda x: F.struct(x["item"].alias(col), x["count"].alias("count")))
    other = F.array(F.struct(F.col("_any").alias(col), F.lit(1).cast("bigint").alias("count")))
    known = F.exists("_top", lambda x: x["item"] == F.col("_any"))
    found = F.when((F.size("_top") >= k) | known, top).otherwise(F.concat(top, other))
    few = sketches.select(*group, F.explode(found).alias("_item")).select(*group, "_item.*")
    order = Window.partitionBy(*group).orderBy(F.desc("count"), col)
    return few.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def distinct_summary(col: str) -> Column:
    """An aggregate that keeps what counting distinct values needs, in a few kilobytes that merge with others."""
    return F.hll_sketch_agg(col, SKETCH_REGISTERS)


def merged_distinct(summary: str) -> Column:
    """An aggregate: the estimated number of distinct values that any of the summaries has seen."""
    return F.hll_sketch_estimate(F.hll_union_agg(summary)).cast("double")
