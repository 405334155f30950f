"""Repair of conversations against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import md5, sha256

import pytest

from schemadrift.llm import conversation_repair as repair
from schemadrift.llm.queries import conversation_repairs

DDL = "conv_id long, turn long, role string, text string, place string"
ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def brute_force(rows):
    """The report and the repaired lines of one conversation, by keeping the best way to each last role."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], md5(r[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    def best(ways):
        found = {}
        for last, *way in ways:
            found[last] = min(found.get(last, way), way)
        return found

    def with_insertions(ways):
        for _ in range(3):
            ways = best([(s, *w) for s, w in ways.items()] + [(ROLE[s][0], c + 5, a + "I", out + [f"{ROLE[s]}:"]) for s, (c, a, out) in ways.items()])
        return ways

    ways = with_insertions({"": [0, "", []]})
    for (_, role, text), fault in zip(rows, faults):
        after = []
        for last, (cost, audit, out) in ways.items():
            after.append((last, cost + 2, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                after.append((ROLE[last][0], cost + 1 + more, audit + "R", [*out, f"{ROLE[last]}:{text}"]))
                if role[:1] == ROLE[last][0] or role[:1] == "s" and not last:
                    after.append((role[0], cost + more, audit + "K", [*out, f"{role}:{text}"]))
        ways = with_insertions(best(after))
    cost, audit, out = min(ways[s] for s in ("", "a") if s in ways)
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()


def reports(spark, rows):
    """Computed and expected reports by conversation."""
    table = spark.createDataFrame([(*r, "clashing name") for r in rows], DDL)
    given = defaultdict(list)
    for conv, turn, role, text in rows:
        given[conv].append((turn, " " if role is None else role, " " if text is None else text))
    return {r.conv_id: tuple(r)[1:] for r in conversation_repairs(table, table).collect()}, {c: brute_force(g) for c, g in given.items()}


def test_short_conversations_with_every_fault(spark):
    make = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", "", None, "User"], ["Yes.", "No", " \n", "", None, "Why?\t", "　", "é!"]
    rows = [
        (conv, make.choice([None, *range(6)]), make.choice(roles[: make.choice((2, 7))]), make.choice(texts))
        for conv in range(300) for _ in range(make.randrange(9))
    ]
    found, expected = reports(spark, rows)
    assert found == expected


def test_long_conversations_reach_over_tasks(spark):
    make = random.Random(6)
    # Half of all turns are in one conversation, and a third of those repeat one text.
    rows = [
        (conv, make.randrange(900), make.choice(("user", "assistant")), make.choice(("Again.", f"{i}.", f"{i}")))
        for conv, n in ((1, 40), (2, 1500), (3, 700), (4, 700), (5, 20)) for i in range(n)
    ]
    found, expected = reports(spark, rows)
    assert found == expected


def test_equally_cheap_edits_are_taken_in_order(spark):
    # Deleting either of two turns, or changing the second, would do.
    found, expected = reports(spark, [(1, 0, "user", "a."), (1, 1, "user", "b."), (1, 2, "assistant", "c.")])
    assert found == expected and found[1][5:7] == (2, "DKK")


def test_turns_without_an_id_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, 1, "user", "a.", ""), (None, 0, "system", "b.", ""), (0, 0, "user", "c", "")], DDL)
    turns, report = repair.repair_conversations(rows)
    assert [(r.conv_id, r.role, r.text) for r in turns.orderBy("place").collect()] == [(None, "user", "b."), (None, "assistant", "a.")]
    assert {(r.conv_id, r.audit) for r in report.collect()} == {(None, "RR"), (0, "D")}
    turns, report = repair.repair_conversations(rows.where("false"))
    assert turns.count() == report.count() == 0


def test_conversations_without_turns_are_reported(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a.", "")], DDL)
    assert conversation_repairs(rows.where("false"), rows).collect() == [(1, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())]


@pytest.mark.parametrize("length", [1, 2, 7, 64])
def test_halves_meet_at_the_least_cost(length):
    make = random.Random(length)
    for _ in range(50):
        kinds = bytes(make.randrange(9) for _ in range(length))
        costs, _ = repair.forward(kinds, repair.START)
        for end in (s for s in range(4) if costs[s] < float("inf")):
            total, state = 0, repair.START
            for kind, edits in zip(kinds, repair.least_edits(kinds, repair.START, end)):
                cost, state = next((c, a) for a, (c, e) in enumerate(repair.moves(kind)[state]) if e == edits and c < float("inf"))
                total += cost
            assert (total, state) == (costs[end], end)
