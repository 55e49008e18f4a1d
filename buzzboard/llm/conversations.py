"""Repair the order of speakers in conversations with the cheapest edits.

A sound conversation is empty or has an optional system message, then user and assistant in turn, ending with
the assistant. Edits keep a message, give it the other speaker (rerole), delete it, or insert an empty
one. Going back from the last message, a table of costs holds for every message and every
speaker before it what the rest costs at least, and so which edits lie on a cheapest way.

Among equally cheap repairs the one whose edits come first in the alphabet is taken. Edits of a node of
that table have different letters, so its least letter names its next node. Nodes are then ranked by
the first 1, 2, 4, 8 … letters of their edits, each round from the ranks of the one before
and pointers over twice as many edits. Conversations of equal rank have equal edits, which are
read once along the doubled pointers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = float("inf")
#: What has been said so far: nothing, a system message alone, or who spoke last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Who has to speak next.
NEXT = (USER, USER, ASSISTANT, USER)
MESSAGES = "array<struct<turn:bigint,role:string,text:string>>"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def faults_of(messages: list[tuple[str, str]]) -> list[str]:
    """The first fault of each message, or an empty text: blank, duplicate, truncated."""
    seen, found = set(), []
    for message in messages:
        said = message[1].rstrip(SPACES)
        found.append("blank" if not said else "duplicate" if message in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add(message)
    return found


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, int, bytearray, list[int]]:
    """Cost and number of the least edits, and the letter and next node of each node.

    Node ``4 * k + state`` stands before message ``k``. The two nodes at which a sound
    conversation ends have the letter 0 and lead to themselves.
    """
    n = len(initials)
    letters, heads = bytearray(4 * n + 4), [0] * (4 * n + 4)
    costs, steps = [], []
    for k in range(n, -1, -1):
        best = []
        for state in range(4):
            if k == n:
                options = [(0 if state in (NOTHING, ASSISTANT) else NEVER, 0, 4 * n + state, -1)]
            else:
                options = [(DELETE + costs[state], 68, 4 * k + 4 + state, steps[state])]
                if faults[k] not in ("blank", "duplicate"):
                    extra, speaker = TRUNCATED * (faults[k] == "truncated"), SPEAKERS.get(initials[k])
                    if speaker == NEXT[state] or speaker == SYSTEM and state == NOTHING:
                        options.append((extra + costs[speaker], 75, 4 * k + 4 + speaker, steps[speaker]))
                    options.append((REROLE + extra + costs[NEXT[state]], 82, 4 * k + 4 + NEXT[state], steps[NEXT[state]]))
            best.append(min(options))
        for state in (USER, ASSISTANT, NOTHING, SYSTEM):
            after = best[NEXT[state]]
            best[state] = min(best[state], (INSERT + after[0], 73, 4 * k + NEXT[state], after[3] + 1))
        for state, (_, letter, head, _) in enumerate(best):
            letters[4 * k + state], heads[4 * k + state] = letter, head
        costs, steps = [x[0] for x in best], [x[3] + 1 for x in best]
    return costs[NOTHING], steps[NOTHING], letters, heads


def least_edits(letters: np.ndarray, heads: np.ndarray, starts: np.ndarray, longest: int) -> list[str]:
    """The letters from each start on, of which there are ``longest`` at most."""
    rank, jump, jumps = letters.astype("i8"), heads, []
    while 1 << len(jumps) < longest:
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jumps.append(jump)
        jump = jump[jump]
    _, first, which = np.unique(rank[starts], return_index=True, return_inverse=True)
    path = starts[first][:, None]
    for jump in reversed(jumps):
        path = np.stack([path, jump[path]], axis=2).reshape(len(path), -1)
    read = [row.tobytes().rstrip(b"\0").decode() for row in letters[path]]
    return [read[k] for k in which.tolist()]


def edited(messages: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The messages after the edits."""
    found, state, rest = [], NOTHING, iter(messages)
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        state = SPEAKERS[role[0]] if letter == "K" else NEXT[state]
        found.append({"role": role if letter == "K" else NAMES[state], "text": text})
    return found


def gathered(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``messages`` by turn, those without a turn first; equal turns by role, then text.

    A conversation is one training example, so its messages meet in one row.
    """
    message = F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text")
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages")).select(
        "conv_id", F.transform("messages", lambda x: x).cast(MESSAGES).alias("messages")
    )


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults, the cheapest repair and the repaired messages of every conversation.

    Takes ``conv_id`` and ``messages`` in order, with ``turn``, ``role`` and ``text``. Returns ``conv_id``; ``gaps``, the
    turns missing between the first and the last; how many messages are ``blank``, ``duplicate``
    or ``truncated``, counting the first of these for each; ``illegal`` pairs of neighbouring
    speakers; the ``cost`` of the repair; its ``audit``, one letter for each edit (Delete,
    Insert, Keep, Rerole); and ``repaired`` messages.

    Blank and duplicate messages are always deleted. A speaker is known by the first letter of the
    role; any other role has to be changed or deleted. A null role or text counts as empty. A
    conversation without messages has zeros and an empty audit. Every row is handled by itself,
    and other columns are ignored.
    """
    role_text = T.StructType([T.StructField(name, T.StringType()) for name in ("role", "text")])
    added = [*((name, T.LongType()) for name in COUNTS), ("audit", T.StringType()), ("repaired", T.ArrayType(role_text))]
    schema = T.StructType([conversations.schema["conv_id"], *(T.StructField(name, kind) for name, kind in added)])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, classes = [], [], defaultdict(list)
            for k, messages in enumerate(batch.column("messages").to_pylist()):
                turns = {x["turn"] for x in messages or []} - {None}
                texts.append([(x["role"] or "", x["text"] or "") for x in messages or []])
                initials, faults = [role[:1] for role, _ in texts[k]], faults_of(texts[k])
                pairs = [a + b for a, b in zip(initials, initials[1:])]
                cost, length, letters, heads = cheapest_edits(initials, faults)
                gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
                counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
                rows.append([gaps, *counts, sum(x not in ("su", "ua", "au") for x in pairs), cost])
                classes[length.bit_length()].append((k, length, letters, heads))
            audits = [""] * len(rows)
            for alike in classes.values():  # of about one length, so that a long one does not widen the others
                sizes = np.array([len(x[2]) for x in alike])
                starts = np.cumsum(sizes) - sizes
                letters = np.frombuffer(b"".join(x[2] for x in alike), "u1")
                heads = np.concatenate([x[3] for x in alike]) + np.repeat(starts, sizes)
                for (k, *_), audit in zip(alike, least_edits(letters, heads, starts, max(x[1] for x in alike))):
                    audits[k] = audit
            counts = np.array(rows, "i8").reshape(-1, len(COUNTS)).T
            repaired = [edited(messages, audit) for messages, audit in zip(texts, audits)]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            columns = [batch.column("conv_id"), *(pa.array(x.copy()) for x in counts), pa.array(audits, pa.string()), pa.array(repaired, kind)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return conversations.select("conv_id", "messages").mapInArrow(repair, schema)


def repair_digest(found: DataFrame) -> DataFrame:
    """The same rows with a digest of the repaired messages, written as ``role:text`` lines, in their place."""
    lines = F.transform("repaired", lambda x: F.concat(x.role, F.lit(":"), x.text))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n").cast("binary"), 256)).drop("repaired")
