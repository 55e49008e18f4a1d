"""The jobs command line runs table jobs, file jobs and saves results."""

import os

from buzzboard.jobs import FILE_JOBS, JOBS, main


def test_catalogue_names_are_unique_and_callable():
    assert not set(JOBS) & set(FILE_JOBS)
    assert all(callable(f) for f in {**JOBS, **FILE_JOBS}.values())


def test_table_job_saves_its_result(spark, sf0001, scratch):
    main(["daily_topic_ranks", "--data", sf0001, "--output", f"{scratch}/ranks", "--show", "1"])
    saved = spark.read.parquet(f"{scratch}/ranks")
    assert saved.columns == ["date", "topic", "count", "rank"] and saved.count() > 0


def test_writing_job_writes_its_own_output(spark, sf0001, scratch):
    main(["daily_top_mentions", "--data", sf0001, "--output", f"{scratch}/boards", "--show", "1"])
    assert any(p.endswith(".json") for p in os.listdir(f"{scratch}/boards"))


def test_pattern_selects_the_files_of_table_jobs(spark, sf0001, scratch):
    main(["segment_manifest", "--data", sf0001, "--pattern", "201503*", "--output", f"{scratch}/files", "--show", "1"])
    names = {r.segment for r in spark.read.parquet(f"{scratch}/files").collect()}
    every = spark.read.parquet(f"{sf0001}/feed_records.parquet").select("segment").distinct().collect()
    assert names == {r.segment for r in every if r.segment.startswith("201503")} and len(names) < len(every)
