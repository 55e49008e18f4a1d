"""Jobs behind the leaderboard, against plain Python over whole tables and against made-up rows."""

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from buzzboard.plans import boards, feed_checks, leaderboards, spellings, stories
from tests.feed_rows import record, records_frame
from tests.helpers import spark_rows


def day_of(date):
    if not re.fullmatch(r"[0-9]{14}", date or ""):
        return None
    try:
        return dt.datetime.strptime(date, "%Y%m%d%H%M%S").date()
    except ValueError:
        return None


class Feed:
    """Everything the jobs need, counted one record at a time."""

    def __init__(self, data_dir):
        table = pq.read_table(f"{data_dir}/feed_records.parquet", columns=["date", "all_names", "v2_tone", "document_identifier"])
        self.rows = []
        self.counts = defaultdict(Counter)
        for r in table.to_pylist():
            day = day_of(r["date"])
            if day and r["all_names"]:
                topics = [p.split(",")[0] for p in r["all_names"].split(";")]
                self.rows.append((day, topics, r["v2_tone"], r["document_identifier"]))
                self.counts[day].update(topics)
        self.kept = {day: self.top(counts) for day, counts in self.counts.items()}

    @staticmethod
    def top(scores, k=10):
        return {t: 1 + sum(other > s for other in scores.values()) for t, s in scores.items()
                if sum(other > s for other in scores.values()) < k}


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def feed(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, Feed(data_dir)


def test_tone_is_the_mean_over_records(spark, feed):
    data_dir, known = feed
    tones, records = defaultdict(list), Counter()
    for day, topics, tone, _ in known.rows:
        first = (tone or "").split(",")[0]
        for topic in set(topics) & set(known.kept[day]):
            records[day, topic] += 1
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", first):
                tones[day, topic].append(float(first))
    got = {(r.date, r.topic): r for r in stories.daily_topic_tone(spark, data_dir).collect()}
    assert set(got) == {(d, t) for d, kept in known.kept.items() for t in kept}
    for key, r in got.items():
        assert (r["count"], r.records, r.toned_records) == (known.counts[key[0]][key[1]], records[key], len(tones[key]))
        mean = sum(tones[key]) / len(tones[key]) if tones[key] else None
        assert r.avg_tone == (mean if mean is None else pytest.approx(mean))


def test_articles_add_up_to_the_board(spark, feed):
    data_dir, known = feed
    want = Counter()
    for day, topics, _, article in known.rows:
        want.update((day, t, article) for t in topics if t in known.kept[day])
    got = stories.leaderboard_articles(spark, data_dir).collect()
    assert {(r.date, r.topic, r.document_identifier): r.mentions for r in got} == want and len(got) == len(want)


def test_comentions_count_records_naming_both(spark, feed):
    data_dir, known = feed
    alone, both = Counter(), Counter()
    for day, topics, _, _ in known.rows:
        named = sorted(t for t in set(topics) & set(known.kept[day]) if t)
        alone.update((day, t) for t in named)
        both.update((day, a, b) for a, b in combinations(named, 2))
    got = stories.topic_comentions(spark, data_dir).collect()
    assert {(r.date, r.topic_a, r.topic_b): r.records for r in got} == both and len(got) == len(both)
    for r in got:
        either = alone[r.date, r.topic_a] + alone[r.date, r.topic_b] - r.records
        assert r.overlap == pytest.approx(r.records / either)


def test_rising_topics_beat_their_week(spark, feed):
    data_dir, known = feed
    want = {}
    for day, counts in known.counts.items():
        before = [known.counts[d] for i in range(1, 8) if (d := day - dt.timedelta(i)) in known.counts]
        weeks = {t: sum(c[t] for c in before) for t in counts}
        rise = {t: 7 * n - weeks[t] for t, n in counts.items() if 7 * n > weeks[t]}
        want |= {(day, t): (counts[t], weeks[t], rank) for t, rank in known.top(rise).items()}
    got = stories.rising_topics(spark, data_dir).collect()
    assert {(r.date, r.topic): (r["count"], r.week_count, r["rank"]) for r in got} == want
    assert all(r.rise == pytest.approx(r["count"] - r.week_count / 7) for r in got)


def saved(spark, scratch, rows):
    records_frame(spark, rows).write.parquet(f"{scratch}/feed_records.parquet")
    return scratch


def test_spellings_share_a_main_topic(spark, scratch):
    # Made-up names.
    names = "Zoë Straße,1;Zoë Straße,9;ZOË  STRASSE,2; zoë straße ,3;Zoe Strasse,4; ,5;,6"
    got = spellings.topic_spelling_map(spark, saved(spark, scratch, [record("a", None, names, "x.gkg.csv")]))
    assert {(r.topic, r.main_topic, r["count"], r.name_count) for r in got.collect()} == {
        ("Zoë Straße", "Zoë Straße", 2, 4),
        ("ZOË  STRASSE", "Zoë Straße", 1, 4),
        (" zoë straße ", "Zoë Straße", 1, 4),
        ("Zoe Strasse", "Zoe Strasse", 1, 1),
    }


def test_missing_segments(spark, scratch):
    names = ["20150218000000", "20150218001500", "20150218010000", "20150218010700", "20150230010000", "odd",
             "20150218233000.translation", "20150219000000.translation", "20150219000000.translation"]
    rows = [record(str(i), None, None, f"{n}.gkg.csv") for i, n in enumerate(names)]
    got = feed_checks.missing_segment_report(spark, saved(spark, scratch, rows))
    at = dt.datetime
    assert spark_rows(got.selectExpr("feed", "string(gap_start)", "string(gap_end)", "missing_files")) == Counter({
        ("native", str(at(2015, 2, 18, 0, 30)), str(at(2015, 2, 18, 0, 45)), 2): 1,
        ("translation", str(at(2015, 2, 18, 23, 45)), str(at(2015, 2, 18, 23, 45)), 1): 1,
    })


def test_monthly_runs_count_their_own_files(spark, scratch):
    rows = [
        record("a", "20150228230000", "Alpha,1;Alpha,2", "20150228234500.gkg.csv"),
        record("b", "20150228235900", "Alpha,1;Beta,2", "20150301000000.gkg.csv"),
    ]
    data_dir = saved(spark, scratch, rows)
    got = leaderboards.monthly_leaderboard_runs(spark, data_dir, f"{scratch}/runs")
    day = dt.date(2015, 2, 28)
    assert spark_rows(got) == Counter({
        ("201502", day, (("Alpha", 2),)): 1, ("201503", day, (("Alpha", 1), ("Beta", 1))): 1,
    })
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        leaderboards.monthly_leaderboard_runs(spark, data_dir, f"{scratch}/runs")


def test_board_changes_between_files(spark, scratch):
    at = dt.datetime
    day = '"date":"2015-02-18"'
    lines = [
        ("a", 1, '{%s,"result":[{"topic":"X","count":9}]}' % day, at(2015, 3, 1)),
        ("a", 2, '{%s,"result":[{"topic":"X","count":3},{"topic":"Y","count":2},{"topic":"Z","count":1}]}' % day, at(2015, 3, 1)),
        ("b", 1, '{%s,"results":[{"topic":"X","count":1},{"topic":"X","count":3},{"topic":"Y","count":5},{"topic":"W","count":1}]}' % day, at(2015, 3, 2)),
        ("c", 1, '{%s,"result":[]}' % day, at(2015, 3, 3)),
        ("c", 2, "not json", at(2015, 3, 3)),
    ]
    schema = "file STRING, line_no BIGINT, body STRING, written_at TIMESTAMP"
    spark.createDataFrame(lines, schema).write.parquet(f"{scratch}/board_files.parquet")
    got = boards.board_rerun_changes(spark, scratch).drop("written_at")
    date = dt.date(2015, 2, 18)
    assert spark_rows(got) == Counter({(date, "b", "a", 1, 1, 1, 1): 1, (date, "c", "b", 0, 3, 0, 0): 1})
