"""Conversation repair against a search over all edits, on signatures and turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from tessera.llm import conversations

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(signature: str) -> tuple[int, str]:
    """The first way to a legal end, taking ways by cost, then by their letters."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(ways)
        if at == len(signature) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        due = AFTER[last][-1]
        heapq.heappush(ways, (cost + 2, audit + "I", at, due))
        if at < len(signature):
            sign = signature[at]
            heapq.heappush(ways, (cost + 3, audit + "D", at + 1, last))
            if sign not in "-=":
                heapq.heappush(ways, (cost + 2 + sign.isupper(), audit + "R", at + 1, due))
                if sign.lower() in AFTER[last]:
                    heapq.heappush(ways, (cost + sign.isupper(), audit + "K", at + 1, sign.lower()))


def test_automaton_finds_the_cheapest_edits():
    draw = random.Random(3)
    signatures = {"".join(draw.choices("suaxSUAX-=uaua", k=draw.randint(0, 9))) for _ in range(3000)}
    automaton = conversations.SuffixAutomaton()
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        assert automaton.solve(signature) == cheapest(signature), signature
    assert automaton.nodes_met < sum(map(len, signatures)) * 0.7


def repaired(spark, rows):
    # Columns with names that the operator uses itself.
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, conv string, same int")
    return {r.conv_id: r for r in conversations.repair_conversations(turns).collect()}


def sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    got = repaired(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "cut of"),
        (3, 5, "assistant", "No question."), (4, 0, None, None),
        (None, None, "user", "No id."), (None, 2, "assistant", "None.  "), (None, 3, "user", " \t"),
    ])
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello?", "assistant:Hello."))
    assert tuple(got[2])[1:] == (3, 0, 1, 1, 1, 4, "KDK", sha("user:Hi.", "assistant:cut of"))
    assert (got[3].cost, got[3].audit, got[3].repaired_sha256) == (2, "IK", sha("user:", "assistant:No question."))
    assert (got[4].blank, got[4].cost, got[4].audit, got[4].repaired_sha256) == (1, 3, "D", sha(""))
    assert (got[None].gaps, got[None].blank, got[None].audit) == (0, 1, "KKD")


def test_long_conversation(spark):
    n = 30_000
    got = repaired(spark, [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(n)])[7]
    assert (got.cost, got.audit) == (0, "K" * n)
    assert got.repaired_sha256 == sha(*(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(n)))


def test_empty_table(spark):
    assert repaired(spark, []) == {}
