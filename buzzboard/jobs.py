"""The catalogue of jobs, and a command line to run one.

    python -m buzzboard.jobs daily_top_mentions --data /path/to/tables --output /path/out
    python -m buzzboard.jobs daily_top_mentions_from_files --data s3a://feed/gkg --pattern '201503*'

Table jobs read the Parquet tables in ``--data``, file jobs the segment files under it;
both see only feed files whose name matches ``--pattern``. Jobs that produce files write them to
``--output``; for the others ``--output`` saves the result there as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from buzzboard.plans import (
    approximate,
    boards,
    bursts,
    counts,
    feed_checks,
    history,
    leaderboards,
    profiles,
    runs,
    sources_view,
    spellings,
    stories,
    tables,
)

FILE_JOBS = {
    "daily_top_mentions_from_files": leaderboards.daily_top_mentions_from_files,
    "daily_top_records_from_files": leaderboards.daily_top_records_from_files,
    "viewer_file_from_segments": boards.viewer_file_from_segments,
}

JOBS = {
    "daily_top_mentions": leaderboards.daily_top_mentions,
    "daily_top_records": leaderboards.daily_top_records,
    "daily_top_records_exact": leaderboards.daily_top_records_exact,
    "daily_top_records_keep": leaderboards.daily_top_records_keep,
    "daily_top_records_typed": leaderboards.daily_top_records_typed,
    "daily_top_mentions_distinct": leaderboards.daily_top_mentions_distinct,
    "daily_top_mentions_exact": leaderboards.daily_top_mentions_exact,
    "daily_top_mentions_drop_empty": leaderboards.daily_top_mentions_drop_empty,
    "daily_top_mentions_from_lines": leaderboards.daily_top_mentions_from_lines,
    "daily_top_mentions_by_feed": leaderboards.daily_top_mentions_by_feed,
    "daily_top_mentions_by_language": leaderboards.daily_top_mentions_by_language,
    "weekly_top_mentions": leaderboards.weekly_top_mentions,
    "range_top_mentions": leaderboards.range_top_mentions,
    "job_result_comparison": leaderboards.job_result_comparison,
    "daily_mention_counts": counts.daily_mention_counts,
    "daily_record_counts": counts.daily_record_counts,
    "daily_topic_ranks": counts.daily_topic_ranks,
    "daily_counts_sorted": counts.daily_counts_sorted,
    "topic_mentions_exploded": counts.topic_mentions_exploded,
    "record_topics_exploded": counts.record_topics_exploded,
    "record_topic_sets": counts.record_topic_sets,
    "daily_feed_volume": counts.daily_feed_volume,
    "daily_topic_share": counts.daily_topic_share,
    "topic_first_appearance": counts.topic_first_appearance,
    "scan_feed_fields": feed_checks.scan_feed_fields,
    "scan_feed_typed": feed_checks.scan_feed_typed,
    "scan_feed_typed_quoted": feed_checks.scan_feed_typed_quoted,
    "segment_select": feed_checks.segment_select,
    "feed_quality_report": feed_checks.feed_quality_report,
    "quarantine_bad_lines": feed_checks.quarantine_bad_lines,
    "dedupe_feed_lines": feed_checks.dedupe_feed_lines,
    "repeated_record_report": feed_checks.repeated_record_report,
    "segment_manifest": feed_checks.segment_manifest,
    "late_record_report": feed_checks.late_record_report,
    "record_day_parse": feed_checks.record_day_parse,
    "feed_ingest_by_day": feed_checks.feed_ingest_by_day,
    "load_saved_boards": boards.load_saved_boards,
    "latest_board_per_day": boards.latest_board_per_day,
    "board_date_extent": boards.board_date_extent,
    "timeline_days": boards.timeline_days,
    "timeline_lookup": boards.timeline_lookup,
    "timeline_slots": boards.timeline_slots,
    "topic_timeline": boards.topic_timeline,
    "timeline_zoom": boards.timeline_zoom,
    "topic_timeline_from_feed": boards.topic_timeline_from_feed,
    "timeline_feed_export": boards.timeline_feed_export,
    "normalize_board_files": boards.normalize_board_files,
    "board_file_census": boards.board_file_census,
    "board_drift_check": boards.board_drift_check,
    "board_upsert": boards.board_upsert,
    "topic_rank_history": history.topic_rank_history,
    "topic_streaks": history.topic_streaks,
    "topic_day_over_day": history.topic_day_over_day,
    "topic_lifecycle": history.topic_lifecycle,
    "approx_daily_topic_cardinality": approximate.approx_daily_topic_cardinality,
    "approx_record_size_quantiles": approximate.approx_record_size_quantiles,
    "approx_daily_heavy_hitters": approximate.approx_daily_heavy_hitters,
    "approx_daily_top_mentions": approximate.approx_daily_top_mentions,
    "restartable_daily_top_mentions": runs.restartable_daily_top_mentions,
    "incremental_daily_refresh": runs.incremental_daily_refresh,
    "daily_top_sources": sources_view.daily_top_sources,
    "topic_source_spread": sources_view.topic_source_spread,
    "monthly_leaderboard_runs": leaderboards.monthly_leaderboard_runs,
    "board_rerun_changes": boards.board_rerun_changes,
    "missing_segment_report": feed_checks.missing_segment_report,
    "daily_topic_tone": stories.daily_topic_tone,
    "leaderboard_articles": stories.leaderboard_articles,
    "topic_comentions": stories.topic_comentions,
    "rising_topics": stories.rising_topics,
    "topic_spelling_map": spellings.topic_spelling_map,
    "approx_trailing_topic_cardinality": approximate.approx_trailing_topic_cardinality,
    "topic_drilldown": profiles.topic_drilldown,
    "topic_theme_profile": profiles.topic_theme_profile,
    "daily_topic_places": profiles.daily_topic_places,
    "topic_bursts": bursts.topic_bursts,
    "story_groups": stories.story_groups,
    "site_publishing_sessions": sources_view.site_publishing_sessions,
    "timeline_as_published": boards.timeline_as_published,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS) + sorted(FILE_JOBS))
    parser.add_argument("--data", required=True, help="folder with the input Parquet tables")
    parser.add_argument("--output", help="folder for the job's files or its saved result")
    parser.add_argument("--pattern", help="segment file name pattern; all files by default")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"buzzboard-{args.job}").getOrCreate()
    if args.job in FILE_JOBS:
        result = FILE_JOBS[args.job](spark, args.data, pattern=args.pattern or "*", output=args.output)
        result.show(args.show, truncate=False)
        return
    job = JOBS[args.job]
    writes = args.output and "output" in inspect.signature(job).parameters
    with tables.segments(args.pattern):
        result = job(spark, args.data, output=args.output) if writes else job(spark, args.data)
    if args.output and not writes:
        result.write.mode("errorifexists").parquet(args.output)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
