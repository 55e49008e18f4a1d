"""Jobs that look behind a leaderboard: tone, articles, topics named together, rising topics.

Each starts from the mention job's leaderboard: strict day, ten topics by mentions, ties kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.functions.names import piece_topics
from buzzboard.operators.communities import label_propagation, written
from buzzboard.operators.counting import daily_mentions, explode_mentions, explode_named, with_strict_day
from buzzboard.operators.ranking import top_k
from buzzboard.plans import tables
from buzzboard.sources.sinks import fresh_dir, write_table

DAYS_BEFORE = 7


def first_tone(v2_tone: str = "v2_tone") -> Column:
    """The first number of a record's tone list; NULL unless it is a plain decimal number."""
    first = F.substring_index(F.col(v2_tone), ",", 1)
    return F.when(first.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), first.try_cast("double"))


def daily_topic_tone(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How favourably records wrote about each day's top topics.

    One aggregate counts mentions and records together: each record gives a row for every
    piece, and one more with its tone for every distinct topic.
    """
    feed = tables.feed_records(spark, data_dir).select("date", "all_names", first_tone().alias("tone"))
    rows = explode_named(with_strict_day(feed), ["day", "tone"])
    tone = F.when(F.col("mention") == 0, F.col("tone"))
    counts = rows.groupBy("day", "topic").agg(
        F.sum("mention").alias("count"),
        F.count(F.when(F.col("mention") == 0, 1)).alias("records"),
        F.count(tone).alias("toned_records"),
        F.avg(tone).alias("avg_tone"),
    )
    kept = top_k(counts, k, extra=["records", "toned_records", "avg_tone"])
    return kept.withColumnRenamed("day", "date")


def board_topics(spark: SparkSession, records: DataFrame, k: int = 10) -> DataFrame:
    """``day, topic`` of every leaderboard entry, written once.

    Spark knows the written table's true size: it broadcasts a small one into the next pass
    over the feed and shuffles a large one.
    """
    path = fresh_dir(spark, "board-topics")
    write_table(top_k(daily_mentions(records), k).select("day", "topic"), path)
    return spark.read.schema("day DATE, topic STRING").parquet(path)


def leaderboard_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The articles behind every leaderboard entry, with the mentions each one adds to it."""
    records = tables.feed_records(spark, data_dir)
    keys = ["day", "document_identifier"]
    mentions = explode_mentions(with_strict_day(records.select("date", "all_names", "document_identifier")), keys)
    named = mentions.join(board_topics(spark, records, k), ["day", "topic"], "left_semi")
    counts = named.groupBy("day", "topic", "document_identifier").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.withColumnRenamed("day", "date")


def topic_comentions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Pairs of a day's top topics that records name together, the empty topic left out.

    Only leaderboard topics of a record form pairs. A topic paired with itself counts the
    records that name it, which the overlap needs.
    """
    records = tables.feed_records(spark, data_dir)
    boards = board_topics(spark, records, k).where(F.col("topic") != "")
    by_day = boards.groupBy("day").agg(F.collect_list("topic").alias("board"))
    path = fresh_dir(spark, "board-lists")
    write_table(by_day, path)
    topics = with_strict_day(records.select("date", "all_names")).select("day", piece_topics("all_names").alias("topics"))
    named = topics.join(spark.read.schema("day DATE, board ARRAY<STRING>").parquet(path), "day").select(
        "day", F.array_sort(F.array_intersect("topics", "board")).alias("named")
    )
    firsts = named.select("day", "named", F.posexplode("named").alias("place", "topic_a"))
    later = F.slice("named", F.col("place") + 1, F.array_size("named"))
    pairs = firsts.select("day", "topic_a", F.explode(later).alias("topic_b"))
    path = fresh_dir(spark, "topic-pairs")
    write_table(pairs.groupBy("day", "topic_a", "topic_b").agg(F.count(F.lit(1)).alias("records")), path)
    counts = spark.read.schema("day DATE, topic_a STRING, topic_b STRING, records BIGINT").parquet(path)
    alone = counts.where(F.col("topic_a") == F.col("topic_b"))
    either = F.col("records_a") + F.col("records_b") - F.col("records")
    return (
        counts.where(F.col("topic_a") != F.col("topic_b"))
        .join(alone.select("day", "topic_a", F.col("records").alias("records_a")), ["day", "topic_a"])
        .join(alone.select("day", "topic_b", F.col("records").alias("records_b")), ["day", "topic_b"])
        .select(F.col("day").alias("date"), "topic_a", "topic_b", "records", (F.col("records") / either).alias("overlap"))
    )


def rising_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each day's topics that rose most above their own daily average of the week before.

    Ranks compare seven times the rise, a whole number, so that equal rises tie exactly.
    """
    day_number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("topic").orderBy(day_number).rangeBetween(-DAYS_BEFORE, -1)
    counts = daily_mentions(tables.feed_records(spark, data_dir)).withColumn(
        "week_count", F.coalesce(F.sum("count").over(week), F.lit(0))
    )
    risen = counts.select(
        "day",
        "topic",
        F.col("count").alias("mentions"),
        "week_count",
        (DAYS_BEFORE * F.col("count") - F.col("week_count")).alias("count"),
    ).where(F.col("count") > 0)
    kept = top_k(risen, k, with_rank=True, extra=["mentions", "week_count"])
    return kept.select(
        F.col("day").alias("date"),
        "topic",
        F.col("mentions").alias("count"),
        "week_count",
        (F.col("mentions") - F.col("week_count") / DAYS_BEFORE).alias("rise"),
        "rank",
    )


def topic_overlaps(records: DataFrame, topics: DataFrame) -> DataFrame:
    """``topic_a, topic_b, both, records_a, records_b`` for every pair of ``topics`` that strictly dated records name together.

    A topic paired with itself counts the records naming it. Of each record only the given
    topics form pairs; they are gathered again where the record was read, before anything is shuffled.
    """
    numbered = with_strict_day(records.select("date", "all_names")).select(
        F.monotonically_increasing_id().alias("record"), F.array_distinct(piece_topics("all_names")).alias("topics")
    )
    named = numbered.select("record", F.explode("topics").alias("topic"))
    lists = named.join(topics, "topic", "left_semi").groupBy("record").agg(F.array_sort(F.collect_list("topic")).alias("named"))
    firsts = lists.select("named", F.posexplode("named").alias("place", "topic_a"))
    later = F.slice("named", F.col("place") + 1, F.array_size("named"))
    pairs = firsts.select("topic_a", F.explode(later).alias("topic_b"))
    counts = written(pairs.groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("both")), "topic-overlaps")
    alone = counts.where(F.col("topic_a") == F.col("topic_b"))
    return counts.join(alone.select("topic_a", F.col("both").alias("records_a")), "topic_a").join(
        alone.select("topic_b", F.col("both").alias("records_b")), "topic_b"
    )


def story_groups(spark: SparkSession, data_dir: str, k: int = 10, companions: int = 3) -> DataFrame:
    """Topics of all leaderboards grouped into stories, each named after the member that most records name.

    A topic's companions are those with the largest overlap: records naming both, of those naming
    either. Topics are linked if either is the other's companion, and linked topics are grouped by label propagation.
    """
    feed = tables.feed_records(spark, data_dir)
    topics = written(board_topics(spark, feed, k).where(F.col("topic") != "").select("topic").distinct(), "timeline-topics")
    pairs = written(topic_overlaps(feed, topics), "topic-pairs")
    sizes = pairs.where(F.col("topic_a") == F.col("topic_b")).select(F.col("topic_a").alias("topic"), F.col("both").alias("records"))
    overlap = F.col("both") / (F.col("records_a") + F.col("records_b") - F.col("both"))
    near = pairs.where(F.col("topic_a") != F.col("topic_b")).select("topic_a", "topic_b", overlap.alias("count"))
    swapped = near.select(F.col("topic_b").alias("of"), F.col("topic_a").alias("topic"), "count")
    both_ways = near.select(F.col("topic_a").alias("of"), F.col("topic_b").alias("topic"), "count").union(swapped)
    chosen = top_k(both_ways, companions, group=["of"]).select(F.col("of").alias("topic"), F.col("topic").alias("other"))
    links = chosen.union(chosen.select("other", "topic")).distinct()
    members = label_propagation(topics, links).join(sizes, "topic")
    by_story = members.groupBy("label").agg(
        F.min(F.struct((-F.col("records")).alias("fewer"), "topic")).getField("topic").alias("story"),
        F.count(F.lit(1)).alias("story_topics"),
    )
    return members.join(by_story, "label").select("topic", "story", "story_topics")
