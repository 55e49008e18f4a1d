"""buzzboard: daily top-topic leaderboards over a news-knowledge feed, built on Spark.

The library reads the feed (typed records, raw tab-separated segment lines, or earlier
leaderboard files), extracts the names each record mentions, counts them per day by
mention or by record, ranks them under an explicit tie policy and writes JSON
leaderboards and day-by-day timelines. Every step is a DataFrame transformation, so
Catalyst prunes columns, pushes filters and plans partial aggregation on its own.

Layout:

* ``functions`` - column expressions (day parsing, name pieces, topics, entries).
* ``sources``   - readers for feed tables and files, board files, and sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (counting, ranking, nesting,
  timelines, quality checks, sketches).
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming and restartable incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
