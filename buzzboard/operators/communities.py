"""Groups in a graph of topics that are linked by being named together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.sources.sinks import fresh_dir, write_table


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new folder, so that later steps neither repeat nor depend on the work behind them."""
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def label_propagation(topics: DataFrame, links: DataFrame, rounds: int = 50) -> DataFrame:
    """``topic, label``: the group of every topic, found by taking over the neighbours' most frequent label.

    ``links`` has ``topic, other`` in both directions, without a topic's link to itself. At first each topic is its own label. In
    each round all topics at once take the most frequent label among their own and their
    neighbours', the smallest on a tie. It ends when no label changes, or after ``rounds`` rounds, as
    labels may swap for ever.
    """
    own = topics.select("topic", F.col("topic").alias("other"))
    reach = written(links.select("topic", "other").union(own), "topic-links")
    labels = topics.select("topic", F.col("topic").alias("label"))
    kept = F.max(F.when(F.col("topic") == F.col("other"), F.col("label")))
    for _ in range(rounds):
        heard = reach.join(labels.select(F.col("topic").alias("other"), "label"), "other")
        chosen = heard.groupBy("topic").agg(F.mode("label", True).alias("label"), kept.alias("before"))
        found = written(chosen, "topic-labels")
        labels = found.select("topic", "label")
        if found.where(F.col("label") != F.col("before")).isEmpty():
            break
    return labels
