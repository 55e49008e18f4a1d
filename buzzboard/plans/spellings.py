"""Topics whose mentions are split over several spellings of one name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.operators.counting import count_topics, explode_mentions
from buzzboard.plans import tables

#: The characters that Unicode calls white space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def spelling_key(topic: str) -> str:
    """Equal for topics that differ only in case, white space or composed characters."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", topic).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


def topic_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic with its name's most frequent spelling; blank topics are left out.

    Spark has no full case folding, so a pandas function folds the distinct topics, not
    their mentions.
    """
    counts = count_topics(explode_mentions(tables.feed_records(spark, data_dir), []), [])

    @F.pandas_udf("string")
    def key(topics: pd.Series) -> pd.Series:
        return topics.map(spelling_key)

    keyed = counts.withColumn("key", key("topic")).where(F.col("key") != "")
    name = Window.partitionBy("key")
    main = F.first("topic").over(name.orderBy(F.col("count").desc(), "topic"))
    total = F.sum("count").over(name)
    return keyed.select("topic", main.alias("main_topic"), "count", total.alias("name_count"))
