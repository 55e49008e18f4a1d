import random

import numpy as np
import xxhash

from buzzboard.llm.simhash import close_links, drop_near_duplicates, fingerprint, grow, near_duplicates, shards
from tests.llm.tables import documents, prose


def plain_fingerprint(text):
    """One bit at a time."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({c: 32 for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, most):
    """Smallest position reachable, by comparing all pairs."""
    own = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= most:
                a, b = sorted((own[i], own[j]))
                own = [a if x == b else x for x in own]
    return own


def groups(values, pairs):
    """The smallest member of each value's group."""
    own = {int(v): int(v) for v in values}

    def root(x):
        while own[x] != x:
            x = own[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        own[high] = low
    return {v: root(v) for v in own}


def test_components_match_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", "  \n", "One", "one two", "É é\x0bx y z w v", prose(rng, 5000)]
    for _ in range(25):
        words = prose(rng, rng.randint(5, 150)).split()
        for _ in range(rng.randint(1, 12)):
            words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    values = [plain_fingerprint(t) for t in texts]
    want = {i: (v, c) for i, v, c in zip(range(len(texts)), values, components(values, 4))}
    found = near_duplicates(documents(spark, [*rows, (None, "one two")])).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        if r.doc_id is not None:
            assert (r.fingerprint % (1 << 64), r.component_id) == want[r.doc_id]
    assert len({c for _, c in want.values()}) < len(texts) - 20
    kept = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({c for _, c in want.values()})


def test_every_close_pair_is_connected(spark):
    """Many values in dense groups and at random, so that the trees have several shards."""
    random_ = np.random.default_rng(7)
    centres = random_.integers(0, 1 << 63, 300, dtype="u8")
    values = {int(c) for c in random_.integers(0, 1 << 63, 9000, dtype="u8")}
    for c in centres:
        value = int(c)
        for _ in range(10):
            for bit in random_.integers(0, 63, 4):
                value ^= 1 << int(bit)
            values.add(value)
    values = np.array(sorted(values), "u8")
    df = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    pairs = []
    for k, value in enumerate(values):
        near = values[k + 1 :][np.bitwise_count(values[k + 1 :] ^ value) <= 4]
        pairs += [(int(value), int(other)) for other in near]
    assert len(pairs) > 2000
    assert groups(values, [(r.a, r.b) for r in close_links(df).collect()]) == groups(values, pairs)


def test_a_large_family_in_one_block_is_compared_in_parts(spark):
    random_ = np.random.default_rng(8)
    values = random_.integers(0, 1 << 42, 16000, dtype="u8") << np.uint64(22)
    for bit in range(3):
        near = values[bit * 4000 : bit * 4000 + 2000] ^ np.uint64(1 << 30 + bit) ^ np.uint64(1 << 50 + bit)
        values = np.concatenate([values, near])
    values = np.unique(values)
    pairs = [(k, j + k + 1) for k in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values[k + 1 :] ^ values[k]) <= 4)]
    df = spark.createDataFrame([(int(v),) for v in values.view("i8")], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in close_links(df).collect()]
    assert len(pairs) >= 6000 and groups(values, links) == groups(values, [(int(values[a]), int(values[b])) for a, b in pairs])
    low = values & np.uint64((1 << 22) - 1)
    sizes = [len(home) + len(guests) for _, home, guests in shards(grow(low, 512, 1, iter(range(9)), random_), low, 1, values)]
    assert sum(sizes) > len(values) and max(sizes) < 3 * 4 * 512


def test_empty_table_and_long_text(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    text = prose(random.Random(1), 70000)
    assert fingerprint(text) == plain_fingerprint(text)
