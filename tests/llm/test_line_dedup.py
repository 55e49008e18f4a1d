import random

from pyspark.sql import functions as F

from buzzboard.llm.line_dedup import remove_repeated_lines
from tests.llm.tables import documents, prose


def test_later_copies_go_and_the_first_stays(spark):
    rng = random.Random(1)
    passage = [prose(rng, 20) for _ in range(4)]
    single = prose(rng, 60)
    own = [[prose(rng, 12) for _ in range(3)] for _ in range(8)]
    texts = {
        1: [own[0][0], *passage, own[0][1]],
        2: [own[1][0], "", *passage, own[1][1], single],
        3: [*passage[2:], own[2][0], single + "\r", *passage[:2]],
        4: [own[3][0], passage[0], own[3][1]],
        5: [single],
        6: own[4],
        7: own[4] + own[5],
    }
    rows = [(i, "\n".join(lines)) for i, lines in texts.items()] + [(8, None), (9, ""), (None, "\n".join(passage))]
    docs = documents(spark, rows).withColumn("places", F.lit("own")).withColumn("repeated", F.lit(1))
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    left = {r.doc_id: r.text for r in found.collect()}
    assert left[1] == "\n".join(texts[1]) and left[4] == "\n".join(texts[4]) and left[6] == "\n".join(own[4])
    assert left[2] == "\n".join([own[1][0], "", own[1][1], single])
    assert left[3] == "\n".join([*passage[2:], own[2][0], *passage[:2]])
    assert left[5] == "" and left[9] == "" and left[8] is None and left[None] == "\n".join(passage)
    assert left[7] == "\n".join(own[4] + own[5])


def test_common_passage_in_many_documents(spark):
    rng = random.Random(6)
    passage = prose(rng, 55)
    docs = documents(spark, [(i, f"{prose(rng, 9)}\n{passage}") for i in range(300)])
    assert [r.doc_id for r in remove_repeated_lines(docs).where(F.col("text").contains(passage)).collect()] == [0]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_passage_within_lines(spark):
    rng = random.Random(4)
    passage, short = prose(rng, 50), prose(rng, 49)
    before, after, other = prose(rng, 30), prose(rng, 20), prose(rng, 40)
    start, end = prose(rng, 8), prose(rng, 8)
    halves = passage.split(" ", 20)
    wrapped = " ".join(halves[:20]) + "\n" + halves[20]
    texts = {
        1: f"{other} {passage} {short} {prose(rng, 9)}",
        2: f"{before} {passage} {after}\n{other}",
        3: f"{start} {wrapped}\n\n{end}",
        4: f"{prose(rng, 5)} {short} {prose(rng, 5)}",
    }
    found = {r.doc_id: r for r in remove_repeated_lines(documents(spark, list(texts.items()))).collect()}
    assert found[1].text == texts[1] and found[4].text == texts[4] and found[4].removed_lines is None
    assert found[2].text == f"{before} {after}\n{other}" and found[2].removed_lines == [0]
    assert found[3].text == f"{start}\n\n{end}" and found[3].removed_lines == [0, 1]


def test_every_repeated_passage_goes_whoever_held_it_first(spark):
    rng = random.Random(8)
    source = [prose(rng, 1) for _ in range(400)]
    texts = {}
    for i in range(120):
        words = []
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(350)
            words += source[at : at + rng.randint(20, 90)] + prose(rng, rng.randint(1, 9)).split()
        texts[i] = words
    seen, left = set(), {}
    for i, words in texts.items():
        passages = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + n for k, x in enumerate(passages) if x in seen for n in range(50)}
        left[i] = " ".join(x for k, x in enumerate(words) if k not in gone)
        seen.update(passages)
    docs = documents(spark, [(i, " ".join(words)) for i, words in texts.items()])
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == left
