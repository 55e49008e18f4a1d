"""Command line for the streaming jobs.

    python -m buzzboard.streaming.run mention-boards --landing /feed/landing \\
        --root /feed/boards --checkpoint /feed/checkpoints/boards [--continuous]

Without ``--continuous`` the job processes every file that has landed and stops (a
scheduled catch-up run); with it the query keeps running, triggering every
``--interval``. ``late-aware-boards --close-all`` closes the remaining days when the
feed has ended. ``fresh-feed --backfill`` then adds files that came too late for the stream.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from buzzboard.streaming import feed_stream, fresh_feed, trending

STREAMS = {
    "mention-counts": feed_stream.mention_counts_stream,
    "mention-boards": feed_stream.mention_boards_stream,
    "record-boards": feed_stream.record_boards_stream,
    "late-aware-boards": feed_stream.late_aware_boards_stream,
    "segment-ingest": feed_stream.segment_ingest_stream,
    "fresh-feed": fresh_feed.fresh_feed_stream,
    "trending-topics": trending.trending_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a buzzboard streaming job.")
    parser.add_argument("job", choices=sorted(STREAMS))
    parser.add_argument("--landing", required=True, help="folder where segment files arrive")
    parser.add_argument("--root", required=True, help="folder of the job's tables")
    parser.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--continuous", action="store_true", help="keep running")
    parser.add_argument("--interval", default="15 minutes", help="trigger interval")
    parser.add_argument("--close-all", action="store_true", help="late-aware-boards: feed ended")
    parser.add_argument("--backfill", action="store_true", help="fresh-feed: add files that came too late")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"buzzboard-{args.job}").getOrCreate()
    query, state = STREAMS[args.job](
        spark,
        args.landing,
        args.root,
        args.checkpoint,
        max_files_per_trigger=args.max_files,
        available_now=not args.continuous,
        interval=args.interval,
    )
    query.awaitTermination()
    if args.close_all and hasattr(state, "close_all"):
        state.close_all(spark)
    if args.backfill and hasattr(state, "backfill"):
        state.backfill(spark)


if __name__ == "__main__":
    main()
