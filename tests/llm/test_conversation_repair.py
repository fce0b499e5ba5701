"""Conversation repairs against a search through all edits. All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from socialscope.llm import conversation_repair, jobs

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and repaired turns, by trying edits from the cheapest and alphabetically first on."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip()[-1:]
        faults.append("gone" if not end or (role, text) in seen else "cut" if end not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        for initial, role in ROLES.items():
            if initial in NEXT[last]:
                heapq.heappush(heap, (cost + 2, edits + "I", at, initial, (*out, (role, ""))))
        if at < len(turns):
            (role, text), extra = turns[at], faults[at] == "cut"
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, out))
            if faults[at] != "gone":
                if role[:1] and role[:1] in NEXT[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[:1], (*out, (role, text))))
                for initial, new in ROLES.items():
                    if initial in NEXT[last]:
                        heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, initial, (*out, (new, text))))


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(12)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "Why?\n", "cut", "", " \t", "So it is. "]
    made = {i: [(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.randrange(9))] for i in range(150)}
    made[500] = [(t, "user" if t % 3 else "assistant", f"Turn {t}.") for t in range(3000)]
    return made


def test_repairs_equal_a_search_through_all_edits(spark, conversations):
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"audit": F.lit("x"), "id": F.lit(0)})
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = {r.conv_id: r for r in jobs.conversation_repairs(turns, ids).collect()}
    assert set(found) == set(conversations)
    for i, own in conversations.items():
        cost, edits, left = cheapest([turn[1:] for turn in own])
        text = "\n".join(f"{role}:{text}" for role, text in left)
        assert (found[i].cost, found[i].audit, found[i].repaired_sha256) == (cost, edits, hashlib.sha256(text.encode()).hexdigest())


def test_faults_gaps_and_order(spark):
    rows = [(1, 4, "user", "Hi."), (1, None, None, None), (1, 9, "assistant", "cut"), (1, 4, "user", "Hi."), (1, 6, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversation_repair.repairs(turns)
    row = found.first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (3, 2, 1, 1, 3)
    assert (row.audit, row.cost) == ("DKDDK", 10)
    left = [(r.position, r.turn, r.role, r.text, r.edit) for r in conversation_repair.repaired_turns(turns, found).collect()]
    assert left == [(1, 4, "user", "Hi.", "K"), (2, 9, "assistant", "cut", "K")]


def test_no_turns_and_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(3,)], "conv_id long")
    row = jobs.conversation_repairs(nothing, ids).first()
    assert (row.cost, row.gaps, row.audit, row.repaired_sha256) == (0, 0, "", hashlib.sha256(b"").hexdigest())
    assert jobs.conversation_repairs(nothing, nothing).count() == 0
