"""Bursts against a search over all choices of days, and against the two-state recurrence written plainly."""

import datetime as dt
import math
import random
from itertools import combinations, groupby

from buzzboard.plans.bursts import topic_bursts
from tests.feed_rows import record, records_frame

START = dt.date(2015, 3, 1)


def plain_bursts(counts, days):
    """``(topic, first day, last day)`` of every burst, day by day over the whole calendar."""
    everything = sum(sum(series) for series in counts.values())
    share = [sum(series[d] for series in counts.values()) / everything for d in range(days)]
    found = []
    for topic, series in counts.items():
        total = sum(series)
        out, inside = (0.0, []), (-math.inf, [])
        for d in range(days):
            gain = series[d] * math.log(2) - total * share[d]
            entered = max((inside[0], inside[1]), (out[0] - math.log(days), out[1]), key=lambda x: x[0])
            inside = (entered[0] + gain, entered[1] + [d])
            out = max(out, inside, key=lambda x: x[0])
        marked = sorted(set(out[1]))
        for _, run in groupby(enumerate(marked), lambda x: x[1] - x[0]):
            run = [d for _, d in run]
            found.append((topic, run[0], run[-1]))
    return sorted(found)


def by_trial(series, shares, days):
    """The best total over all choices of days of one topic."""
    gains = [m * math.log(2) - sum(series) * s for m, s in zip(series, shares)]
    best = 0.0
    for size in range(1, days + 1):
        for chosen in combinations(range(days), size):
            runs = 1 + sum(b - a > 1 for a, b in zip(chosen, chosen[1:]))
            best = max(best, sum(gains[d] for d in chosen) - runs * math.log(days))
    return best


def feed(spark, counts):
    rows = []
    for topic, series in counts.items():
        for d, n in enumerate(series):
            date = f"{START + dt.timedelta(days=d):%Y%m%d}120000"
            rows += [record(f"{topic}-{d}", date, ";".join([f"{topic},1"] * n), f"{date}.gkg.csv")] if n else []
    return records_frame(spark, rows)


def random_counts(rng, topics, days):
    counts = {}
    for k in range(topics):
        high = range(*sorted(rng.sample(range(days + 1), 2)))
        counts[f"t{k}"] = [rng.choice([0, 0, 1, 2]) + (rng.randrange(12) if d in high else 0) for d in range(days)]
    return counts


def test_matches_the_plain_recurrence(spark, scratch):
    rng = random.Random(3)
    counts = random_counts(rng, 40, 30)
    feed(spark, counts).write.parquet(f"{scratch}/feed_records.parquet")
    rows = topic_bursts(spark, scratch).collect()
    got = sorted((r.topic, (r.start_date - START).days, (r.end_date - START).days) for r in rows)
    assert got == plain_bursts(counts, 30) and len(got) > 10
    assert all(r.strength > 0 and r.mentions == sum(counts[r.topic][(r.start_date - START).days :][: (r.end_date - r.start_date).days + 1]) for r in rows)


def test_no_choice_of_days_is_better(spark, scratch):
    rng = random.Random(4)
    counts = random_counts(rng, 12, 9)
    feed(spark, counts).write.parquet(f"{scratch}/feed_records.parquet")
    strength = {}
    for r in topic_bursts(spark, scratch).collect():
        strength[r.topic] = strength.get(r.topic, 0) + r.strength
    everything = sum(map(sum, counts.values()))
    shares = [sum(series[d] for series in counts.values()) / everything for d in range(9)]
    for topic, series in counts.items():
        assert math.isclose(strength.get(topic, 0), by_trial(series, shares, 9), abs_tol=1e-9)


def test_a_feed_without_names_has_no_bursts(spark, scratch):
    records_frame(spark, [record("a", "20150301120000", None, "20150301120000.gkg.csv")]).write.parquet(f"{scratch}/feed_records.parquet")
    assert topic_bursts(spark, scratch).count() == 0
