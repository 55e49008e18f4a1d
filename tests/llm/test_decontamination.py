import random
import re

import numpy as np
import pytest

from buzzboard.llm import decontamination
from buzzboard.llm.decontamination import ShardIndex, WaveletMatrix, benchmark_spans, contamination, suffix_order
from tests.llm.tables import documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORDS.findall(low)


def plainly(docs, items, size):
    """Word count, hit words and items of each text, by trying every phrase at every word."""
    found = []
    for text in docs:
        words, hit, named = words_of(text), set(), set()
        for name, item in items:
            own = words_of(item)
            for k in range(max(1, len(own) - size + 1) if own else 0):
                phrase = own[k : k + size]
                for i in range(len(words) - len(phrase) + 1):
                    if words[i : i + len(phrase)] == phrase:
                        hit.update(range(i, i + len(phrase)))
                        named |= {str(name)} - {"None"}
        found.append((len(words), hit, sorted(named)))
    return found


def test_suffix_order_and_counts_match_plain_ones():
    rng = random.Random(4)
    for _ in range(60):
        symbols = [rng.choice([0, 1, 1, 2, 3, 9]) for _ in range(rng.randrange(0, 60))] * rng.randrange(1, 4) + [0]
        keys = [[(s, i if s == 0 else 0) for i, s in enumerate(symbols)][k:] for k in range(len(symbols))]
        assert suffix_order(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=keys.__getitem__)
        matrix = WaveletMatrix(np.array(symbols), 4)
        for value in range(10):
            places = np.arange(len(symbols) + 1)
            assert matrix.rank(np.full(len(places), value), places).tolist() == [symbols[:k].count(value) for k in places]


def test_index_finds_every_occurrence():
    rng = random.Random(5)
    symbols = np.array([rng.choice([0, 1, 2, 2, 3]) for _ in range(3000)] + [0])
    phrases = np.array([[1, 2, 2], [2, 2, 0], [3, 3, 1], [2, 0, 0]])
    phrase, at = ShardIndex(symbols, 3).search(phrases, (phrases > 0).sum(axis=1))
    found = sorted(zip(phrase.tolist(), at.tolist()))
    plain = [[x for x in p if x] for p in phrases.tolist()]
    assert found == [(k, i) for k, p in enumerate(plain) for i in range(len(symbols)) if symbols[i : i + len(p)].tolist() == p]


@pytest.mark.parametrize("shard_words, block_bytes", [(1_000_000, 1_000_000), (30, 40)])
def test_spans_match_brute_force(spark, monkeypatch, shard_words, block_bytes):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    rng = random.Random(6)
    some = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(["a", "B", "ñu", "7x", "É", "c"]) for _ in range(n))
    items = [(k, some(rng.randrange(1, 16))) for k in range(12)] + [(20, None), (21, "-- !"), (None, "a 7x"), (10, "zz a")]
    texts = [None, "", " .. ", "a", *(some(rng.randrange(1, 90)) for _ in range(60))]
    texts += [f"{some(3)} zz-{items[k][1].upper()}. {items[k][1]}" for k in range(12)] * 2
    docs = documents(spark, list(enumerate(texts))).withColumnRenamed("lang", "spans").withColumnRenamed("source", "items")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_spans(docs, benchmark, block_bytes).collect()}
    for k, (n_words, hit, named) in enumerate(plainly(texts, items, 10)):
        spans = found[k].spans
        assert (found[k].n_words, found[k]["items"]) == (n_words, named)
        assert [i for s in spans for i in range(s.start, s.end)] == sorted(hit)
        assert all(a.end < b.start for a, b in zip(spans, spans[1:]))


def test_long_text_and_empty_tables(spark):
    passage = " ".join(f"w{k}" for k in range(30))
    long = " ".join(f"x{k % 977}" for k in range(700_000))
    docs = documents(spark, [(1, f"{long} {passage}"), (1, f"{passage} {long}"), (None, passage)])
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    rows = contamination(benchmark_spans(docs, benchmark)).collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in rows] == [(1, 700_030, 30, 1), (1, 700_030, 30, 1), (None, 30, 30, 1)]
    rows = contamination(benchmark_spans(docs, benchmark.limit(0))).collect()
    assert [(r.n_words, r.contaminated) for r in rows] == [(700_030, False), (700_030, False), (30, False)]
    assert benchmark_spans(docs.limit(0), benchmark).count() == 0
