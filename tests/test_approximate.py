"""The approximate jobs stay within their stated error bounds of the exact answers."""

import math
from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest

from buzzboard.plans import approximate
from tests.feed_rows import record, records_frame

EXACT_COUNTS = """
WITH dated AS (
    SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day, all_names
    FROM read_parquet('{d}/feed_records.parquet') WHERE regexp_full_match(date, '[0-9]{{14}}')
), pieces AS (
    SELECT day, unnest(string_split(nullif(all_names, ''), ';')) AS piece FROM dated WHERE day IS NOT NULL
)
SELECT day, split_part(piece, ',', 1) AS topic, count(*) AS cnt FROM pieces GROUP BY ALL
"""
RECORD_SIZES = """
SELECT CAST(try_strptime(date, '%Y%m%d%H%M%S') AS DATE) AS day,
       coalesce(len(string_split(nullif(all_names, ''), ';')), 0) AS size
FROM read_parquet('{d}/feed_records.parquet')
WHERE regexp_full_match(date, '[0-9]{{14}}') AND try_strptime(date, '%Y%m%d%H%M%S') IS NOT NULL
"""


def exact_counts(data_dir):
    per_day = defaultdict(dict)
    for day, topic, cnt in duckdb.sql(EXACT_COUNTS.format(d=data_dir)).fetchall():
        per_day[day][topic] = cnt
    return per_day


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cardinality_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = exact_counts(data_dir)
    days_with_records = {d for d, _ in duckdb.sql(RECORD_SIZES.format(d=data_dir)).fetchall()}
    got = {r.date: r.est_topics for r in approximate.approx_daily_topic_cardinality(spark, data_dir).collect()}
    assert set(got) == days_with_records
    for day in days_with_records:
        true = len([t for t in exact.get(day, {}) if t != ""])
        assert abs(got[day] - true) <= 0.05 * true, (day, got[day], true)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_are_values_near_their_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sizes = defaultdict(list)
    for day, size in duckdb.sql(RECORD_SIZES.format(d=data_dir)).fetchall():
        sizes[day].append(size)
    got = approximate.approx_record_size_quantiles(spark, data_dir).collect()
    assert {r.date for r in got} == set(sizes)
    for r in got:
        values = sorted(sizes[r.date])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo, hi = max(1, math.ceil(target - 0.01 * n)), min(n, math.floor(target + 0.01 * n))
            assert any(values[j - 1] == v for j in range(lo, hi + 1)), (r.date, q, v, target)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_meet_the_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = exact_counts(data_dir)
    got = defaultdict(dict)
    for r in approximate.approx_daily_heavy_hitters(spark, data_dir).collect():
        got[r.date][r.topic] = r.est_count
    for day, counts in exact.items():
        n = sum(counts.values())
        for topic, cnt in counts.items():
            if cnt >= 0.01 * n:
                assert topic in got[day], (day, topic)
            if cnt < 0.005 * n:
                assert topic not in got[day], (day, topic)
            if topic in got[day]:
                assert abs(got[day][topic] - cnt) <= 0.005 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_mentions_meet_the_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = exact_counts(data_dir)
    got = defaultdict(dict)
    for r in approximate.approx_daily_top_mentions(spark, data_dir).collect():
        got[r.date][r.topic] = r.est_count
    assert set(got) == set(exact)
    for day, counts in exact.items():
        n = sum(counts.values())
        ordered = sorted(counts.values(), reverse=True)
        c10 = ordered[min(10, len(ordered)) - 1]
        assert len(got[day]) == min(10, len(counts))
        for topic, est in got[day].items():
            assert counts[topic] >= c10 - 0.005 * n
            assert abs(est - counts[topic]) <= 0.005 * n


def test_top_mentions_of_a_day_with_only_rare_topics(spark, scratch):
    rare = ";".join(f"t{k},1" for k in range(1000))
    rows = [record(f"r{i}", "20150301120000", rare.replace("t", f"{i}-"), "20150301120000.gkg.csv") for i in range(300)]
    rows += [record("s", "20150302120000", "Alpha,1;Alpha,2;Beta,1;,5", "20150302120000.gkg.csv")]
    records_frame(spark, rows).write.parquet(f"{scratch}/feed_records.parquet")
    top = approximate.approx_daily_top_mentions(spark, scratch)
    found = defaultdict(dict)
    for r in top.collect():
        found[r.date.day][r.topic] = r.est_count
    assert len(found[1]) == 10 and all(est <= 1 + 0.005 * 300_000 for est in found[1].values())
    assert found[2] == {"Alpha": 2, "Beta": 1, "": 1}
    plan = top._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("topic" in line.split("ENSURE")[0] for line in exchanges)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trailing_cardinality_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = exact_counts(data_dir)
    days = {d for d, _ in duckdb.sql(RECORD_SIZES.format(d=data_dir)).fetchall()}
    got = approximate.approx_trailing_topic_cardinality(spark, data_dir).collect()
    assert {(r.date, r.span_days) for r in got} == {(d, n) for d in days for n in (7, 30)} and len(got) == 2 * len(days)
    for r in got:
        span = [r.date - timedelta(days=i) for i in range(r.span_days)]
        true = len({t for d in span for t in exact.get(d, ())} - {""})
        assert abs(r.est_topics - true) <= 0.05 * true


def test_spans_come_from_stored_summaries(spark, scratch):
    summaries = approximate.TopicSummaries(f"{scratch}/summaries")
    rows = lambda *given: records_frame(spark, [record("a", f"201503{d}120000", names, "20150301120000.gkg.csv") for d, names in given])
    summaries.add(rows(("01", "Alpha,1;Beta,1"), ("03", None)))
    summaries.add(rows(("02", "Beta,1;Gamma,1"), ("01", "Alpha,7")))
    summaries.add(rows(("02", "Beta,1;Gamma,1"), ("01", "Alpha,7")))
    trailing = summaries.trailing(spark, [1, 2])
    assert {(r.date.day, r.span_days): r.est_topics for r in trailing.collect()} == {
        (1, 1): 2, (2, 1): 2, (3, 1): 0, (1, 2): 2, (2, 2): 3, (3, 2): 2,
    }
    assert all(path.startswith(f"file://{scratch}/summaries") for path in trailing.inputFiles())
