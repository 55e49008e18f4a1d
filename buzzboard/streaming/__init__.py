"""Continuously maintained and restartable leaderboard jobs.

* ``boards``      - a day-partitioned leaderboard table kept current from partial
  counts; every write is idempotent, so a replayed micro-batch or a rerun changes
  nothing.
* ``feed_stream`` - Structured Streaming jobs over arriving segment files.
* ``batch_runs``  - restartable and incremental batch runs with a commit log.
"""
