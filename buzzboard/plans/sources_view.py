"""Who drives a day's leaderboard: the publishing sites behind the mentions.

* ``daily_top_sources`` - each day's ten most active sites by records, ties kept.
* ``topic_source_spread`` - for each topic kept on a day's mention board, how many
  distinct sites named it that day, telling a story carried by many outlets from one
  pushed by a single site.
* ``site_publishing_sessions`` - each site's bursts of publishing and the silences between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.functions.dates import epoch_seconds
from buzzboard.operators.counting import count_topics, explode_mentions, with_strict_day
from buzzboard.operators.ranking import leaderboards, top_k
from buzzboard.plans import tables


def daily_top_sources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each strict day's ``k`` sites with the most records, ties kept.

    ``result`` lists ``(topic, count)`` entries where the topic is the site name, in
    the usual leaderboard shape; records without a site are not counted.
    """
    dated = with_strict_day(
        tables.feed_records(spark, data_dir).select("date", "source_common_name")
    ).where(F.col("source_common_name").isNotNull())
    counts = count_topics(dated.select("day", F.col("source_common_name").alias("topic")))
    return leaderboards(counts, k, "keep").withColumnRenamed("day", "date")


def topic_source_spread(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Kept topics per day with their mentions and the number of distinct sites naming them.

    One scan: pieces are counted per (day, topic, site); summing those per (day, topic)
    gives the mention count, and counting the groups with a site gives the sites. The
    empty topic names no site.
    """
    records = with_strict_day(
        tables.feed_records(spark, data_dir).select("date", "source_common_name", "all_names")
    )
    pieces = explode_mentions(records, ["day", "source_common_name"])
    by_site = pieces.groupBy("day", "topic", "source_common_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    named_by_site = F.col("source_common_name").isNotNull() & (F.col("topic") != "")
    per_topic = by_site.groupBy("day", "topic").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.when(named_by_site, 1)).alias("sites"),
    )
    kept = top_k(per_topic, k, "keep", extra=["sites"])
    return kept.select(F.col("day").alias("date"), "topic", "count", "sites")


def site_publishing_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Each site's runs of records that follow one another within ``gap_minutes``, a gap of just that length included.

    Two records in one clock period of ``gap_minutes`` are always of one session. So a site's records
    are first added up by period, and only one row for each site and period goes through the
    session window: a site with a tenth of the feed is no large group there. The records are then
    counted by the session of their period.
    """
    gap = 60 * gap_minutes
    feed = tables.feed_records(spark, data_dir).select(
        F.col("source_common_name").alias("site"), epoch_seconds("date").alias("second"), "document_identifier"
    )
    feed = feed.where(F.col("site").isNotNull() & F.col("second").isNotNull()).withColumn("period", F.floor(F.col("second") / gap))
    periods = feed.groupBy("site", "period").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    # Half a second more than the gap: times are whole seconds, so none falls on the end of a session.
    lasting = F.concat((F.col("last") - F.col("first") + gap).cast("string"), F.lit(" seconds 500 milliseconds"))
    window = F.session_window(F.timestamp_seconds("first"), lasting)
    sessions = periods.groupBy("site", window).agg(
        F.min("first").alias("start"), F.max("last").alias("end"), F.collect_list("period").alias("periods")
    )
    before = F.lag("end").over(Window.partitionBy("site").orderBy("start"))
    sessions = sessions.select("site", "start", "end", F.floor((F.col("start") - before) / 60).alias("silent"), "periods")
    members = sessions.select("site", "start", "end", "silent", F.explode("periods").alias("period"))
    counts = feed.join(members, ["site", "period"]).groupBy("site", "start", "end", "silent").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("document_identifier").alias("articles")
    )
    return counts.select(
        "site",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        "records",
        "articles",
        F.col("silent").alias("silent_minutes"),
    )
