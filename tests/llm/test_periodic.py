import random
import re

import numpy as np

from buzzboard.llm.periodic import periodic_runs, run_summary, text_runs
from tests.llm.tables import documents


def every_run(words):
    """All runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda x: (x[0], x[2]))


def repetitive(rng):
    letters = rng.choice([2, 3, 9, 50])
    words = [rng.randrange(letters) for _ in range(rng.randrange(0, 80))]
    for _ in range(rng.randrange(0, 4)):
        block = [rng.randrange(letters) for _ in range(rng.choice([rng.randrange(1, 12), rng.randrange(8, 140)]))]
        if rng.random() < 0.3:
            block = block[: max(1, len(block) // 5)] * 4 + [7]
        words += (block * 6)[: int(len(block) * rng.uniform(2.5, 5))]
        words += [rng.randrange(letters) for _ in range(rng.randrange(0, 10))]
    return words


def test_runs_match_brute_force():
    rng = random.Random(11)
    for _ in range(25):
        texts = [repetitive(rng) for _ in range(12)]
        hashes = [np.array([hash(("word", x)) for x in words], "i8").view("u8") for words in texts]
        assert text_runs(hashes) == [every_run(words) for words in texts]


def test_collapsed_texts_and_summary(spark):
    rng = random.Random(12)
    texts = [" ".join(f"w{x}" for x in repetitive(rng)) for _ in range(40)] + [None, "", " \n ", "a\tb\x0bc d", "la " * 30_000]
    rows = {r.doc_id: r for r in periodic_runs(documents(spark, list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in rows[k].runs] == runs
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert rows[len(texts) - 1].collapsed == "la" and [tuple(x) for x in rows[len(texts) - 1].runs] == [(0, 30_000, 1)]


def test_most_repetitive_run(spark):
    kind = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    rows = [(1, [(0, 30, 9), (40, 40, 12), (90, 30, 9)], "a"), (2, [(5, 40, 12), (5, 30, 9)], ""), (None, [], "")]
    found = run_summary(spark.createDataFrame(rows, kind)).collect()
    assert [r[:6] for r in found] == [(1, 3, 0, 30, 9, 3333), (2, 2, 5, 30, 9, 3333), (None, 0, None, None, None, None)]


def test_empty_table(spark):
    assert run_summary(periodic_runs(documents(spark, []))).count() == 0
