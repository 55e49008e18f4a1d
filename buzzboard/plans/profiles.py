"""Jobs that look into topics: through the levels of the feed, by theme and by place.

Topics, days and leaderboards are those of the mention job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.functions.dates import strict_day
from buzzboard.functions.names import piece_topics
from buzzboard.operators.counting import explode_named, with_strict_day
from buzzboard.operators.ranking import competition_rank, top_k
from buzzboard.plans import tables
from buzzboard.plans.stories import board_topics

#: Levels from coarse to fine, with the bits that ``grouping_id`` gives for feed, month, date and topic.
LEVELS = {"all": 0b1110, "feed": 0b0110, "month": 0b0010, "day": 0b0000}
ZOOMS = range(5)


def topic_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic's mentions, records and rank in the whole feed, each feed, month and day.

    Grouping sets add up all levels in one aggregate over the daily counts. ``grouping_id``
    tells a coarser level from records without a readable date, whose month and date are NULL too.
    """
    translated = F.col("segment").contains(".translation.")
    records = tables.feed_records(spark, data_dir).select(
        F.when(translated, "translation").otherwise("native").alias("feed"), strict_day("date").alias("date"), "all_names"
    )
    named = explode_named(records, ["feed", "date"]).groupBy("feed", "date", "topic").agg(
        F.sum("mention").alias("mentions"), F.count(F.when(F.col("mention") == 0, 1)).alias("records")
    )
    named = named.withColumn("month", F.date_format("date", "yyyy-MM"))
    keys = ["feed", "month", "date", "topic"]
    sets = [["topic"], ["feed", "topic"], ["feed", "month", "topic"], keys]
    levels = named.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("_id"), F.sum("mentions").alias("count"), F.sum("records").alias("records")
    )
    level = F.coalesce(*(F.when(F.col("_id") == bits, name) for name, bits in LEVELS.items()))
    levels = levels.withColumn("level", level)
    # Ranks are joined on the group, which must not be NULL.
    levels = levels.withColumn("_group", F.concat_ws("/", "level", "feed", "month", "date"))
    return competition_rank(levels, ["_group"]).select(
        "level", "feed", "month", "date", "topic", F.col("count").alias("mentions"), "records", "rank"
    )


def topic_theme_profile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The themes that set the records naming a leaderboard topic apart from the day's other records.

    A theme's lead is its share among the records naming the topic less its share among all of the
    day's. Leads of one topic are compared as whole numbers, multiplied by both totals, so
    equal ones tie exactly. Each record goes through one aggregate twice: for the day
    as a whole, where the topic is NULL, and for each leaderboard topic that it names. The theme is
    NULL in the row that counts the record itself.
    """
    feed = tables.feed_records(spark, data_dir)
    boards = board_topics(spark, feed, k).groupBy("day").agg(F.collect_list("topic").alias("board"))
    themes = F.array_distinct(F.array_remove(F.split(F.coalesce("themes", F.lit("")), ";", -1), ""))
    records = with_strict_day(feed.select("date", "all_names", "themes")).select(
        "day", piece_topics("all_names").alias("topics"), themes.alias("themes")
    )
    none = F.array(F.lit(None).cast("string"))
    named = F.coalesce(F.array_intersect("topics", "board"), F.array().cast("array<string>"))
    rows = records.join(boards, "day", "left").select(
        "day", F.explode(F.concat(none, named)).alias("topic"), F.concat(none, "themes").alias("themes")
    )
    counts = rows.select("day", "topic", F.explode("themes").alias("theme")).groupBy("day", "topic", "theme").agg(
        F.count(F.lit(1)).alias("records")
    )
    of_topic = Window.partitionBy("day", "topic")
    counts = counts.withColumn("total", F.max(F.when(F.col("theme").isNull(), F.col("records"))).over(of_topic))
    counts = counts.where(F.col("theme").isNotNull())
    day = counts.where(F.col("topic").isNull()).select(
        "day", "theme", F.col("records").alias("day_records"), F.col("total").alias("day_total")
    )
    both = counts.where(F.col("topic").isNotNull()).join(day, ["day", "theme"])
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    lead = wide("records") * wide("day_total") - wide("day_records") * wide("total")
    leading = both.select(
        "day",
        F.col("topic").alias("of"),
        F.col("theme").alias("topic"),
        lead.alias("count"),
        "records",
        (F.col("records") / F.col("total")).alias("share"),
        (F.col("day_records") / F.col("day_total")).alias("day_share"),
    ).where(F.col("count") > 0)
    kept = top_k(leading, k, group=["day", "of"], with_rank=True, extra=["records", "share", "day_share"])
    return kept.select(
        F.col("day").alias("date"), F.col("of").alias("topic"), F.col("topic").alias("theme"), "records", "share", "day_share", "rank"
    )


def place_cells(v2_locations: str | Column = "v2_locations", zooms: range = ZOOMS) -> Column:
    """Distinct map cells ``(zoom, cell_row, cell_column)`` of a record's places.

    A place is an entry of exactly seven ``#``-separated fields whose fifth and sixth are a latitude
    and a longitude in plain decimals; other entries are skipped. Zoom ``z`` has ``2^z`` rows from
    the south and twice as many columns from the west. Points on a border belong to the cell
    north or east of it, the map's own northern and eastern edges to the last one.
    """
    column = F.col(v2_locations) if isinstance(v2_locations, str) else v2_locations
    number = lambda text: F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
    entries = F.transform(F.split(column, ";", -1), lambda entry: F.split(entry, "#", -1))
    places = F.transform(
        F.filter(entries, lambda f: F.size(f) == 7),
        lambda f: F.struct(number(F.get(f, 4)).alias("lat"), number(F.get(f, 5)).alias("lon")),
    )
    on_map = F.filter(places, lambda p: p["lat"].between(-90, 90) & p["lon"].between(-180, 180))

    def cell(place: Column, zoom: int) -> Column:
        part = lambda degrees, size, parts: F.least(F.floor(degrees / (size / parts)), F.lit(parts - 1)).cast("int")
        rows = 1 << zoom
        return F.struct(
            F.lit(zoom).alias("zoom"),
            part(place["lat"] + 90, 180, rows).alias("cell_row"),
            part(place["lon"] + 180, 360, 2 * rows).alias("cell_column"),
        )

    return F.array_distinct(F.flatten(F.transform(on_map, lambda p: F.array(*(cell(p, z) for z in zooms)))))


def daily_topic_places(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """In how many records naming a leaderboard topic each map cell occurs, for five zoom levels.

    Cells are counted from the records' leaderboard topics; places of other records never leave the scan.
    """
    feed = tables.feed_records(spark, data_dir)
    boards = board_topics(spark, feed, k)
    located = with_strict_day(feed.select("date", "all_names", "v2_locations")).select(
        "day", F.array_distinct(piece_topics("all_names")).alias("topics"), place_cells().alias("cells")
    )
    named = located.where(F.size("cells") > 0).select("day", "cells", F.explode("topics").alias("topic"))
    cells = named.join(boards, ["day", "topic"], "left_semi").select("day", "topic", F.explode("cells").alias("cell"))
    counts = cells.select("day", "topic", "cell.*").groupBy("day", "topic", "zoom", "cell_row", "cell_column")
    return counts.agg(F.count(F.lit(1)).alias("records")).withColumnRenamed("day", "date")
