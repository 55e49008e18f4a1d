"""The trained models against plain versions that count, loop and search one by one; all texts are made up."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from buzzboard.llm import grading
from buzzboard.llm.language import LONGEST_GRAM, MIN_COUNT, fit_languages
from buzzboard.llm.linear import SparseRows, evidence
from buzzboard.llm.toxicity import ROUNDS, label_model
from tests.llm.tables import documents


def plain_language(text, known):
    """The language with the greatest sum of log frequencies, and its probability; ``known`` are learned (language, text) pairs."""
    words, parts = Counter(), Counter()
    for lang, learned in known:
        for word in re.findall(r"[^\W\d_]+", learned.lower()):
            words[word, lang] += 1
            for size in range(1, LONGEST_GRAM + 1):
                for i in range(len(word) + 3 - size):
                    parts[f"<{word}>"[i : i + size], lang] += 1
    languages = sorted({lang for lang, _ in known})

    def logs(counts):
        often = {t for t, _ in counts if sum(counts[t, x] for x in languages) >= MIN_COUNT}
        totals = {x: sum(counts[t, x] + 0.5 for t in often) for x in languages}
        return {t: [math.log((counts[t, x] + 0.5) / totals[x]) for x in languages] for t in often}

    word_logs, part_logs, score = logs(words), logs(parts), [0.0] * len(languages)
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        rows = [word_logs[word]] if word in word_logs else []
        for size in range(LONGEST_GRAM, 0, -1):
            if not rows:
                pieces = [f"<{word}>"[i : i + size] for i in range(len(word) + 3 - size)]
                rows = [part_logs[p] for p in pieces if p in part_logs]
        for row in rows:
            score = [s + x / len(rows) for s, x in zip(score, row)]
    chances = [math.exp(s - max(score)) for s in score]
    best = chances.index(max(chances))
    return languages[best], chances[best] / sum(chances)


def test_language_model_matches_plain_backoff(spark):
    rng = random.Random(5)
    letters = {"de": "abcdß", "en": "cdefg", "fr": "fghéa"}
    make = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=rng.randint(1, 6))) for _ in range(n))
    rows = [(k, make(lang, 30), lang, "s") for k in range(60) for lang in [rng.choice(list(letters))]]
    known = [(lang, text) for k, text, lang, _ in rows if crc32(str(k).encode()) % 3 != 1]
    model = fit_languages(documents(spark, rows))
    for text in [*(make(lang, n) for lang in letters for n in (1, 2, 5) for _ in range(6)), "Ab zz 12", "zzz"]:
        lang, score = plain_language(text, known)
        found = model.predict(text)
        assert math.isclose(found[1], score, rel_tol=1e-6) and (found[0] == lang or score < 0.5)


def test_grades_are_at_the_least_loss():
    """The loss of ordered grades, written out for each row, rises whichever way a weight or threshold moves."""
    rng = np.random.default_rng(2)
    columns = [np.unique(rng.integers(0, 12, rng.integers(1, 6))).astype("i4") for _ in range(90)]
    grade = np.array([min(2, int((c < 5).sum())) if rng.random() < 0.8 else int(rng.integers(3)) for c in columns])
    rows = SparseRows(columns, [np.ones(len(c), "f4") for c in columns])
    weights, cuts = grading.fit_grades(rows, grade)
    assert cuts[0] < cuts[1] and not weights[12:].any()
    scale = evidence(rows, (grade == 2).astype("f8"))

    def loss(w, cuts):
        total = 0.0
        for own, k in zip(columns, grade):
            upto = [0.0, *(1 / (1 + math.exp(w[own].sum() - cut)) for cut in cuts), 1.0]
            total -= math.log(upto[k + 1] - upto[k])
        used = np.flatnonzero(scale)
        free = cuts[0] ** 2 + math.log(cuts[1] - cuts[0]) ** 2
        return total + grading.PENALTY / 2 * ((w[used] / scale[used]) ** 2).sum() + 0.005 * free

    weights = weights.astype("f8")
    lowest = loss(weights, cuts)
    for bucket in np.flatnonzero(scale):
        for step in (-0.1, 0.1):
            moved = weights.copy()
            moved[bucket] += step * scale[bucket]
            assert loss(moved, cuts) > lowest
    for k in range(2):
        for step in (-0.1, 0.1):
            assert loss(weights, cuts + step * (np.arange(2) == k)) > lowest


def plain_label_model(votes, given):
    """Expectation and maximisation, one text and one voter at a time."""
    texts, voters = range(len(votes)), range(len(votes[0]))
    chance = [0.05 + 0.9 * g for g in given]
    for _ in range(ROUNDS):
        toxic, clean = sum(chance), sum(1 - c for c in chance)
        on_toxic = [(sum(chance[i] * votes[i][v] for i in texts) + 0.1) / (toxic + 1) for v in voters]
        on_clean = [(sum((1 - chance[i]) * votes[i][v] for i in texts) + 0.02) / (clean + 1) for v in voters]

        def alike(a, b):
            if a == b:
                return 1.0
            both = sum(chance[i] * votes[i][a] * votes[i][b] for i in texts) / max(1.0, toxic) - on_toxic[a] * on_toxic[b]
            spread = math.sqrt(on_toxic[a] * (1 - on_toxic[a]) * on_toxic[b] * (1 - on_toxic[b]))
            found = min(1.0, max(0.0, both / max(spread, 1e-6)))
            return found if found > 0.2 else 0.0

        weight = [1 / sum(alike(a, b) for a in voters) for b in voters]
        marked_clean = (sum(g * (1 - c) for g, c in zip(given, chance)) + 1) / (clean + 2)
        missed_toxic = (sum((1 - g) * c for g, c in zip(given, chance)) + 1) / (toxic + 2)
        after = []
        for i in texts:
            odds = math.log((toxic + 1) / (clean + 1))
            odds += math.log((1 - missed_toxic) / marked_clean if given[i] else missed_toxic / (1 - marked_clean))
            for v in voters:
                ratio = on_toxic[v] / on_clean[v] if votes[i][v] else (1 - on_toxic[v]) / (1 - on_clean[v])
                odds += weight[v] * math.log(ratio)
            after.append(1 / (1 + math.exp(-odds)))
        chance = after
    return chance


def test_label_model_matches_plain_one_and_mends_wrong_labels():
    rng = np.random.default_rng(7)
    toxic = rng.random(150) < 0.3
    votes = (rng.random((150, 8)) < np.where(toxic[:, None], 0.6, 0.03)).astype("f4")
    votes[:, 6:] = votes[:, :2]  # two voters that copy others
    given = np.where(rng.random(150) < 0.1, ~toxic, toxic).astype("f8")
    found = label_model(votes, given)
    assert np.allclose(found, plain_label_model(votes.tolist(), given.tolist()), atol=1e-3)
    assert ((found > 0.5) != toxic).sum() < (given != toxic).sum() / 2
    assert len(label_model(np.zeros((0, 3), "f4"), np.zeros(0))) == 0
