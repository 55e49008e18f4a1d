"""Story groups against a single-machine version, on random graphs and on the feed."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from buzzboard.operators.communities import label_propagation
from buzzboard.plans.leaderboards import daily_top_mentions
from buzzboard.plans.stories import story_groups


def propagated(topics, links, rounds=50):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    labels = {t: t for t in topics}
    for _ in range(rounds):
        heard = {t: Counter([labels[t], *(labels[o] for o in near[t])]) for t in topics}
        after = {t: min(c, key=lambda label: (-c[label], label)) for t, c in heard.items()}
        if after == labels:
            break
        labels = after
    return labels


def test_labels_match_a_plain_version(spark):
    rng = random.Random(2)
    for size, links in ((1, 0), (9, 6), (40, 55)):
        topics = [f"{rng.choice('aBé')}{k}" for k in range(size)]
        pairs = {tuple(rng.sample(topics, 2)) for _ in range(links)}
        both = {(a, b) for a, b in pairs} | {(b, a) for a, b in pairs}
        given = spark.createDataFrame([(t,) for t in topics], "topic string")
        got = label_propagation(given, spark.createDataFrame(list(both), "topic string, other string"), rounds=12)
        assert {r.topic: r.label for r in got.collect()} == propagated(topics, pairs, 12)


def test_two_topics_that_swap_labels_stop(spark):
    topics = spark.createDataFrame([("a",), ("b",)], "topic string")
    links = spark.createDataFrame([("a", "b"), ("b", "a")], "topic string, other string")
    assert {r.label for r in label_propagation(topics, links, rounds=3).collect()} == {"a"}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stories_match_a_plain_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    topics = {e.topic for r in daily_top_mentions(spark, data_dir).collect() for e in r.result} - {""}
    rows = spark.read.parquet(f"{data_dir}/feed_records.parquet").where(
        "date rlike '^[0-9]{14}$' and try_to_timestamp(date, 'yyyyMMddHHmmss') is not null"
    )
    naming, both = Counter(), Counter()
    for r in rows.select("all_names").collect():
        named = sorted({p.split(",")[0] for p in (r.all_names or "").split(";")} & topics)
        naming.update(named)
        both.update(combinations(named, 2))
    near = defaultdict(dict)
    for (a, b), n in both.items():
        near[a][b] = near[b][a] = n / (naming[a] + naming[b] - n)
    links = set()
    for a, others in near.items():
        cut = sorted(others.values(), reverse=True)[:3][-1]
        links |= {(a, b) for b, overlap in others.items() if overlap >= cut}
    labels = propagated(topics, links)
    members = defaultdict(list)
    for topic, label in labels.items():
        members[label].append(topic)
    want = {t: (min(m, key=lambda x: (-naming[x], x)), len(m)) for m in members.values() for t in m}
    assert {r.topic: (r.story, r.story_topics) for r in story_groups(spark, data_dir).collect()} == want
