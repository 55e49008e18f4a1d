"""Connected components of a graph whose links stay in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzboard.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """For every ``centre``, the smallest ``root`` among itself and its ``other`` ends."""
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    return lowest.select(F.col("node").alias("centre"), F.least("node", "lowest").alias("root"))


def _moved(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """The ``other`` ends of every node, linked to the node's ``root`` instead."""
    joined = links.join(lowest, F.col("node") == F.col("centre"))
    return joined.select(F.col("other").alias("node"), F.col("root").alias("other")).where("node > other")


def roots(links: DataFrame) -> DataFrame:
    """For links ``a``-``b``, the smallest value that every ``node`` reaches, as ``root``.

    Smallest values themselves have no row. Each round first moves the larger neighbours of
    every node to the lowest one, then the smaller neighbours, until nothing changes. Minima
    are formed before the shuffle, and the joins split nodes with very many links. Only a
    count and a checksum return to the session.
    """
    tree = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node > other")
    before = None
    while True:
        both = tree.union(tree.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _moved(both.where("other > node"), _lowest(both)).distinct()
        lowest = _lowest(larger)
        own = lowest.select(F.col("centre").alias("node"), F.col("root").alias("other"))
        tree = stored(_moved(larger, lowest).union(own).distinct(), "components")
        now = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.withColumnRenamed("other", "root")
        before = now
