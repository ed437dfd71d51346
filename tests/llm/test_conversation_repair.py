"""Repair of turn orders, against a search over all edits in order of cost and letters."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from sellwave.llm import conversation_repair
from sellwave.llm.jobs import conversation_repair_digests

BLANKS = " \t\n\x0b\x0c\r"


def cheapest_repair(rows: list[tuple]) -> tuple:
    """Counts, cost, letters and digest for rows ``(turn, role, text)`` in order, by Dijkstra's algorithm on (cost, letters)."""
    turns = {turn for turn, _, _ in rows if turn is not None}
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(BLANKS)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    counts = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, place, state, lines = heapq.heappop(queue)
        if (place, state) in done:
            continue
        done.add((place, state))
        if place == len(rows) and state in ("", "a"):
            return *counts, cost, letters, sha256("\n".join(lines).encode()).hexdigest()
        due = "assistant" if state == "u" else "user"
        steps = [(2, "I", 0, due[0], (f"{due}:",))]
        if place < len(rows):
            _, role, text = rows[place]
            steps.append((3, "D", 1, state, ()))
            if faults[place] in ("", "truncated"):
                cut = int(faults[place] == "truncated")
                steps.append((2 + cut, "R", 1, due[0], (f"{due}:{text}",)))
                if role[:1] == due[0] or (role[:1] == "s" and not state):
                    steps.append((cut, "K", 1, role[:1], (f"{role}:{text}",)))
        for more, letter, ahead, then, line in steps:
            heapq.heappush(queue, (cost + more, letters + letter, place + ahead, then, lines + line))


# Made-up turns: roles that fit, roles that never fit, and texts with every fault.
ROLES = [["user", "assistant"], ["tool"], ["user"], ["system", "user", "assistant", "x"], [" "]]


@pytest.mark.parametrize("chunk", [4, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
    rng = random.Random(12)
    turns = [
        (conversation, turn, rng.choice(ROLES[conversation % 5]), rng.choice(["Yes.", "No", f"a{turn}.", f"b{turn}! ", f"c{turn}", "", " \n"]))
        for conversation in range(60) for turn in range(rng.choice([1, 2, 5, 40])) if rng.random() < 0.9
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    expected: dict[int, list] = {}
    for conversation, *row in turns:
        expected.setdefault(conversation, []).append(tuple(row))
    got = {row["conv_id"]: tuple(row)[1:] for row in conversation_repair_digests(rows).collect()}
    assert got == {conversation: cheapest_repair(rows) for conversation, rows in expected.items()}


def test_a_very_long_conversation_is_searched_in_chunks(spark):
    # Made up: no turn has a known role, so what each chunk costs depends on all that follow.
    turns = [(7, n, "tool", f"{n}.") for n in range(5001)]
    row = conversation_repair_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert (row["cost"], row["audit"]) == (3 + 5000 * 2, "D" + "R" * 5000)


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string, n long"
    turns = [(None, 1, "assistant", "Fine.", 0), (None, None, "user", "How?", 0), (1, 0, None, None, 0), (2, 3, "user", "Hi.", 0), (2, 3, "user", "Hi.", 0)]
    got = {row["conv_id"]: tuple(row)[1:8] for row in conversation_repair_digests(spark.createDataFrame(turns, schema)).collect()}
    assert got == {None: (0, 0, 0, 0, 0, 0, "KK"), 1: (0, 1, 0, 0, 0, 3, "D"), 2: (0, 0, 1, 0, 1, 5, "KDI")}
    assert conversation_repair_digests(spark.createDataFrame([], schema)).collect() == []
