import random

import pytest
from pyspark.sql import functions as F

from buzzboard.llm.minhash import edited_likeness, fingerprint, likeness, with_next
from tests.llm.tables import documents, prose, write


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_estimate_is_close_and_unbiased(spark):
    rng = random.Random(2)
    pairs = []
    for k in range(120):
        a = prose(rng, rng.choice([8, 30, 200, 900])).split()
        b = a[: len(a) * (k % 11) // 10] + prose(rng, len(a) - len(a) * (k % 11) // 10).split()
        pairs.append((" ".join(a), " \n".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.withColumns({"x": fingerprint(F.col("a")), "y": fingerprint(F.col("b"))})
    errors = []
    for r in df.withColumn("near", likeness(F.col("x"), F.col("y"))).collect():
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.02


def test_edited_text_comes_from_the_next_document(spark, scratch):
    rng = random.Random(4)
    texts = {i * 3: prose(rng, rng.randint(0, 40), "abé😀") for i in range(200)} | {700: None, 701: "", 702: "a", 703: "a"}
    write(documents(spark, list(texts.items())), scratch, "documents")
    found = {r.doc_id: r for r in edited_likeness(spark, scratch).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    import hashlib

    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, other = texts[i] or "", texts[after] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + other[:quarter]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i].near_edited == 1) or edited != text
    assert found[702].fingerprint == found[703].fingerprint and found[702].near_next == 1
    assert found[700].fingerprint == found[701].fingerprint
    assert len(found[0].fingerprint) == 256


@pytest.mark.parametrize("buckets", [1, 40, None, 5000])
def test_buckets_of_many_rows_meet(spark, buckets):
    ids = [*range(0, 5000, 7), *range(10**12, 10**12 + 300), 2**62]
    docs = spark.createDataFrame([(i, i) for i in ids] + [(None, 1)], "doc_id long, value long")
    found = {r.doc_id: r.next_value for r in with_next(docs, ["value"], buckets).collect()}
    assert found == dict(zip(ids, [*ids[1:], 0]))
    assert with_next(docs.limit(0), ["value"], buckets).count() == 0


def test_repeated_ids_follow_one_another(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (5, "c"), (5, "d"), (9, "e")], "doc_id long, value string")
    found = {r.value: r.next_value for r in with_next(docs, ["value"]).collect()}
    assert sorted(found) == list("abcde") == sorted(found.values())
    assert {found["a"], found["b"]} & set("cd") and found["e"] in "ab"
