"""Find the periods in which a topic was in the news far more than usual.

On a usual day a topic has its share of all mentions: its mentions over all days, spread as the
whole feed's are. In a burst it has twice as many. Counts that vary at random around either rate
gain ``m ln 2 - e`` in likelihood on a day with ``m`` mentions, ``e`` of them expected, and entering a burst
costs ``ln n`` for ``n`` days. The best choice of days is found per topic in one pass over the days that name it:
the state keeps the best choice that ends before a day and the best one whose last burst still runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzboard.operators.counting import daily_mentions
from buzzboard.plans import tables

BURST = "struct<start:date,end:date,mentions:bigint,before:bigint,upto:bigint>"
STATE = f"struct<closed:struct<score:double,bursts:array<{BURST}>>,open:struct<score:double,earlier:array<{BURST}>,burst:{BURST}>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _closed(state: Column) -> Column:
    """The best choice of bursts if none runs on."""
    ended = F.struct(
        state["open"]["score"].alias("score"),
        F.concat(state["open"]["earlier"], F.array(state["open"]["burst"])).alias("bursts"),
    )
    return F.when(state["open"]["score"] > state["closed"]["score"], ended).otherwise(state["closed"])


def best_bursts(days: Column, total: Column, all_mentions: Column, n_days: Column) -> Column:
    """The bursts of one topic, given the days that name it in order.

    ``days`` are structs of ``day``, the topic's ``count``, and the mentions of all topics ``before`` the day and ``upto``
    its end. ``total`` are the topic's mentions over all days, ``all_mentions`` those of all topics.
    """
    cost = F.ln(n_days)
    expected = lambda mentions: total * mentions / all_mentions

    def step(state: Column, day: Column) -> Column:
        gain = day["count"] * math.log(2) - expected(day["upto"] - day["before"])
        fresh = F.struct(day["day"].alias("start"), day["day"].alias("end"), day["count"].alias("mentions"), day["before"], day["upto"])

        def choose(closed: Column) -> Column:
            burst = state["open"]["burst"]
            longer = F.struct(
                burst["start"].alias("start"),
                day["day"].alias("end"),
                (burst["mentions"] + day["count"]).alias("mentions"),
                burst["before"].alias("before"),
                day["upto"].alias("upto"),
            )
            # Days between the last one and this do not name the topic, but its mentions were expected there.
            running = state["open"]["score"] - expected(day["before"] - burst["upto"]) + gain
            entering = closed["score"] + gain - cost
            going_on = F.struct(running.alias("score"), state["open"]["earlier"].alias("earlier"), longer.alias("burst"))
            begun = F.struct(entering.alias("score"), closed["bursts"].alias("earlier"), fresh.alias("burst"))
            return F.struct(closed.alias("closed"), F.when(running >= entering, going_on).otherwise(begun).alias("open")).cast(STATE)

        return _let(_closed(state), choose)

    none = F.array().cast(f"array<{BURST}>")
    start = F.struct(
        F.struct(F.lit(0.0).alias("score"), none.alias("bursts")).alias("closed"),
        F.struct(F.lit(None).cast("double").alias("score"), none.alias("earlier"), F.lit(None).cast(BURST).alias("burst")).alias("open"),
    ).cast(STATE)
    return F.aggregate(days, start, step, lambda state: _closed(state)["bursts"])


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every burst of every topic: its first and last day, mentions, expected mentions and strength.

    A topic's days meet in one row, which the calendar bounds. Topics whose mentions could not
    pay for a burst even if none were expected are left out first.
    """
    counts = daily_mentions(tables.feed_records(spark, data_dir))
    # One row for each day of the calendar at most.
    days = counts.groupBy("day").agg(F.sum("count").alias("mentions"))
    ever, so_far = Window.partitionBy(), Window.orderBy("day")
    days = days.select(
        "day",
        (F.sum("mentions").over(so_far) - F.col("mentions")).alias("before"),
        F.sum("mentions").over(so_far).alias("upto"),
        F.sum("mentions").over(ever).alias("all_mentions"),
        (F.datediff(F.max("day").over(ever), F.min("day").over(ever)) + 1).alias("n_days"),
    )
    topics = counts.join(days, "day").groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("day", "count", "before", "upto"))).alias("days"),
        F.sum("count").alias("total"),
        F.max("all_mentions").alias("all_mentions"),
        F.max("n_days").alias("n_days"),
    )
    topics = topics.where(F.col("total") * math.log(2) > F.ln("n_days"))
    bursts = best_bursts(F.col("days"), F.col("total"), F.col("all_mentions"), F.col("n_days"))
    found = topics.select("topic", "total", "all_mentions", "n_days", F.explode(bursts).alias("b"))
    expected = F.col("total") * (F.col("b.upto") - F.col("b.before")) / F.col("all_mentions")
    return found.select(
        "topic",
        F.col("b.start").alias("start_date"),
        F.col("b.end").alias("end_date"),
        F.col("b.mentions").alias("mentions"),
        expected.alias("expected"),
        (F.col("b.mentions") * math.log(2) - expected - F.ln("n_days")).alias("strength"),
    )
