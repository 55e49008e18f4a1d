import random

from pyspark.sql import functions as F

from buzzboard.llm.mixing import mix_documents, mixing_plan, sized_documents, source_mix
from tests.llm.tables import documents, prose, write


def shared_targets(sizes, weights, most):
    """Targets by repeated sharing, written plainly."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes if s not in full}
        over = {s for s, t in share.items() if t > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else share[s] for s in sizes}
        full |= over


def test_targets_and_taken_words(spark, scratch):
    rng = random.Random(5)
    sources = ["a", "é", "Z", "b", None]
    shares = [0.02, 0.3, 0.35, 0.3, 0.03]
    rows = [(i, prose(rng, rng.randint(0, 60)), "en", rng.choices(sources, shares)[0]) for i in range(3000)]
    rows += [(4000, None, "en", "a"), (4001, "", None, None)]
    write(documents(spark, rows), scratch, "documents")
    found = source_mix(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    for source, want in shared_targets(sizes, (5, 2, 1), 3).items():
        assert abs(target[source] - want) < 1e-6 * want + 1e-6
        assert abs(taken[source] - want) <= 60
    again = {r.doc_id: r.taken for r in source_mix(spark, scratch).collect()}
    assert again == {r.doc_id: r.taken for r in found}


def test_mix_repeats_documents_and_keeps_columns(spark):
    rows = [(i, "one two three", "en", "a" if i < 20 else "b") for i in range(100)]
    docs = documents(spark, rows).withColumn("passes", F.lit("own"))
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    by_source = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert by_source["a"] == 60 and by_source["b"] == 40


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [(1, "a b c", "en", "x")] * 7 + [(None, "a", "en", "y")])
    assert mixing_plan(sized_documents(docs)).count() == 2
    assert mix_documents(docs.limit(0)).count() == 0
