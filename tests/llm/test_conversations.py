import heapq
import random
import re

import pytest

from buzzboard.llm.conversations import cheapest_edits, faults_of, gathered, repair_digest, repaired_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def by_search(messages):
    """Cost and edits of the cheapest repair, ties by letters: tries edits in order of cost until a sound result appears."""
    faults = faults_of(messages)
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, audit, k, roles = heapq.heappop(waiting)
        if k == len(messages) and SOUND.fullmatch(roles):
            return cost, audit
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        for r in "ua":
            heapq.heappush(waiting, (cost + 2, audit + "I", k, roles + r))
        if k < len(messages):
            heapq.heappush(waiting, (cost + 3, audit + "D", k + 1, roles))
            if faults[k] not in ("blank", "duplicate"):
                more = faults[k] == "truncated"
                heapq.heappush(waiting, (cost + more, audit + "K", k + 1, roles + (messages[k][0][:1] or "?")))
                for r in "ua":
                    heapq.heappush(waiting, (cost + more + 2, audit + "R", k + 1, roles + r))


@pytest.fixture(scope="module")
def chats():
    # Made-up messages.
    rng = random.Random(8)
    role = lambda: rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None])
    text = lambda: rng.choice(["Hi.", "Why?", "Yes!", "so", "a", " \n", "", None, "No. ", "b", "c", "d.", "e."])
    return [[(rng.choice([None, *range(9)]), role(), text()) for _ in range(rng.randrange(0, 8))] for _ in range(250)]


def test_repairs_match_a_search_by_cost(spark, chats):
    kinds = "conv_id long, messages array<struct<turn:long,role:string,text:string>>, cost string"
    df = spark.createDataFrame([(k, chat, "own") for k, chat in enumerate(chats)], kinds)
    found = {r.conv_id: r for r in repaired_conversations(df).collect()}
    assert len(found) == len(chats)
    for k, chat in enumerate(chats):
        messages = [(role or "", text or "") for _, role, text in chat]
        assert (found[k].cost, found[k].audit) == by_search(messages)
        assert SOUND.fullmatch("".join(m.role[0] for m in found[k].repaired))
        left = iter(found[k].repaired)
        rest = iter(messages)
        for letter in found[k].audit:
            role, text = ("", "") if letter == "I" else next(rest)
            if letter != "D":
                now = next(left)
                assert now.text == text and (letter != "K" or now.role == role)
        turns = {t for t, _, _ in chat if t is not None}
        assert found[k].gaps == (len(set(range(min(turns), max(turns) + 1)) - turns) if turns else 0)


def test_faults_and_pairs(spark):
    # Made-up messages, some of them faulty on purpose.
    rows = [(1, None, "system", "Be kind."), (1, 1, "user", "Hello"), (1, 2, "user", " "), (1, 5, "assistant", "Hi."), (1, 5, "assistant", "Hi.")]
    df = spark.createDataFrame(rows + [(2, None, None, None)], "conv_id long, turn int, role string, text string")
    one, two = repair_digest(repaired_conversations(gathered(df))).orderBy("conv_id").collect()
    assert one[1:8] == (2, 1, 1, 1, 2, 7, "KKDKD")
    assert two[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert gathered(df.limit(0)).count() == 0


def test_long_conversation(spark):
    # Made-up messages.
    rows = [(7, k, "user", f"Part {k}.") for k in range(20_000)] + [(8, 1, "user", "Hi.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    long, short = repaired_conversations(gathered(df)).orderBy("conv_id").collect()
    assert (long.cost, long.audit) == (20_000, "KR" * 10_000)
    assert (short.cost, short.audit) == (2, "KI")
    assert cheapest_edits([], [])[:2] == (0, 0)
