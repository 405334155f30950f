"""Least-cost repair of conversations by divide and conquer.

A conversation is in order when the initials of its roles read
``(s?(ua)+)?``: perhaps a system turn, then user and assistant in turn.
Between two turns it is in one of four states, so all that has to be known of
the turns before a point are four costs, and four more of those after it. The
two cost vectors meet in the middle, the cheapest crossing is taken, and each
half is solved in the same way, in memory that grows with the turns alone.

Every edit consumes one turn, with any insertions before it, so no way to a
crossing is the beginning of another. Which of two equally cheap ways is first
in ASCII order is therefore known at the crossing, and each state carries its
rank in that order beside its cost.

Turns are sorted into ranges, not grouped, so a very long conversation spreads
over many tasks. Each task reports for its first and last conversation how
costs pass through its turns, four numbers by four; the driver joins these few
and tells every task in which state its part begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schemadrift.llm.common import map_batches, materialize

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user's or assistant's turn: whichever is due.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
CODES = {"s": 1, "u": 2, "a": 3}
#: Kinds of turns: twice the code of the role's initial, plus 1 if the text is cut off; and two more.
LOST, END = 8, 9
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
LEGAL = {"su", "ua", "au"}
WHITE = " \t\n\x0b\x0c\r"
#: Turns of one task, which holds them in memory.
MOST_TURNS = 200_000


@cache
def moves(kind: int) -> list[list[tuple[float, str]]]:
    """From each state to each: the least cost of passing a turn, and the edits, least in ASCII order."""
    best = [[(inf, "")] * 4 for _ in range(4)]
    for before in range(4):
        state, cost, inserted = before, 0, ""
        for _ in range(3):  # more insertions come back to a state
            for edit, more, after in _edits(kind, state):
                best[before][after] = min(best[before][after], (cost + more, inserted + edit))
            state, cost, inserted = NEXT[state], cost + INSERT, inserted + "I"
    return best


def _edits(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    if kind == END:
        if state in (START, ASSISTANT):
            yield "", 0, START
        return
    yield "D", DELETE, state
    if kind != LOST:
        role, cut = divmod(kind, 2)
        yield "R", REROLE + CUT_OFF * cut, NEXT[state]
        if role == SYSTEM and state == START or role > SYSTEM and role == NEXT[state]:
            yield "K", CUT_OFF * cut, role


#: For each state the least cost to reach it and the rank of that way in ASCII order.
Vector = tuple[tuple[float, ...], tuple[int, ...]]


def only(state: int) -> Vector:
    """Costs and ranks where one state is certain."""
    return tuple(0 if s == state else inf for s in range(4)), (0, 0, 0, 0)


def _joined(vector: Vector, through: list[list[tuple[float, object]]]) -> Vector:
    """Costs and ranks of the states after a passage with a cost and an order for each pair of states."""
    costs, ranks = vector
    found = [min((costs[b] + through[b][a][0], ranks[b], through[b][a][1]) for b in range(4)) for a in range(4)]
    order = sorted({f[1:] for f in found if f[0] < inf})
    return tuple(f[0] for f in found), tuple(order.index(f[1:]) if f[0] < inf else 0 for f in found)


@cache
def _after(vector: Vector, kind: int) -> tuple[Vector, float]:
    """The costs after a turn as differences, of which there are few, and what all have in common."""
    costs, ranks = _joined(vector, moves(kind))
    return (tuple(c - min(costs) for c in costs), ranks), min(costs)


@cache
def _before(costs: tuple[float, ...], kind: int) -> tuple[float, ...]:
    found = [min(cost + costs[a] for a, (cost, _) in enumerate(row)) for row in moves(kind)]
    return tuple(f - min(found) for f in found)


def forward(kinds: bytes, state: int) -> Vector:
    """The vector after some turns that begin in a state."""
    vector, total = only(state), 0.0
    for kind in kinds:
        vector, more = _after(vector, kind)
        total += more
    return tuple(c + total for c in vector[0]), vector[1]


def backward(kinds: bytes, state: int) -> tuple[float, ...]:
    """How much more each state costs than the best, before some turns that end in a state."""
    costs = only(state)[0]
    for kind in reversed(kinds):
        costs = _before(costs, kind)
    return costs


def crossing(before: Vector, after: tuple[float, ...]) -> int:
    """The state with the least cost on both sides, ties to the first way there in ASCII order."""
    return min(range(4), key=lambda s: (before[0][s] + after[s], before[1][s]))


def least_edits(kinds: bytes, start: int, end: int) -> list[str]:
    """The edits at each turn that lead from one state to another."""
    if len(kinds) == 1:
        return [moves(kinds[0])[start][end][1]]
    left, right = kinds[: len(kinds) // 2], kinds[len(kinds) // 2 :]
    middle = crossing(forward(left, start), backward(right, end))
    return least_edits(left, start, middle) + least_edits(right, middle, end)


TURN = ["known", "conv", "timed", "turn", "role", "text_id"]


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with keys that are never null; a null turn comes first."""
    conv, turn = F.col(conv_col).cast("long"), F.col(turn_col).cast("long")
    text = F.coalesce(F.col(text_col), F.lit(" "))
    return rows.select(
        conv.isNotNull().alias("known"), F.coalesce(conv, F.lit(0)).alias("conv"),
        turn.isNotNull().alias("timed"), F.coalesce(turn, F.lit(0)).alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), F.md5(text).alias("text_id"), text.alias("text"),
    )


def _marked(turns: DataFrame) -> DataFrame:
    """Each different turn once, with its number of copies and its faults."""
    text = F.btrim("text", F.lit(WHITE))
    groups = turns.withColumns({"blank": text == "", "cut": ~F.right(text, F.lit(1)).isin(".", "!", "?")}).groupBy(*TURN).agg(
        F.count("*").alias("n"), F.bool_or("blank").alias("blank"), F.bool_or("cut").alias("cut")
    )
    first = groups.groupBy("known", "conv", "role", "text_id").agg(F.bool_and("timed").alias("timed"), F.min(F.when(F.col("timed"), F.col("turn"))).alias("turn"))
    # Joined with its turn, so that one text's many copies don't meet in one task.
    first = first.withColumn("turn", F.when(F.col("timed"), F.col("turn")).otherwise(0)).withColumn("first", F.lit(True))
    return groups.join(first, TURN, "left").withColumn("first", F.col("first").isNotNull())


def _conversations(batches: Iterator[pa.RecordBatch]):
    """Each conversation's rows in a task, as tuples in the order of ``_marked``'s columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return ((key, list(run)) for key, run in groupby(rows, itemgetter(0, 1)))


def _kinds(run: list[tuple]) -> bytes:
    kinds = bytearray()
    for *_, role, _, n, blank, cut, first in run:
        kinds.append(LOST if blank or not first else 2 * CODES.get(role[:1], 0) + cut)
        kinds.extend([LOST] * (n - 1))
    return bytes(kinds)


def _passages(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[dict]:
    """How costs pass through the first and the last conversation of a task."""
    ends: list[tuple] = []
    for key, run in _conversations(batches):
        ends[1:] = [(key, run)]
    for key, run in ends:
        through = [forward(_kinds(run), state) for state in range(4)]
        _, _, timed, turn, role, *_ = run[-1]
        costs, ranks = ([x for vector in through for x in vector[i]] for i in (0, 1))
        yield {"part": part, "known": key[0], "conv": key[1], "turn": turn if timed else None, "initial": role[:1], "costs": costs, "ranks": ranks}


PASSAGES = "part int, known boolean, conv long, turn long, initial string, costs array<double>, ranks array<int>"


@dataclass(frozen=True)
class Part:
    """What a task must know of a conversation that other tasks share: its states at both ends, and the turn before."""

    start: int = START
    end: int | None = None  # None: the conversation ends here
    turn: int | None = None
    initial: str | None = None


def _shared(passages: list) -> dict[tuple[int, tuple[bool, int]], Part]:
    """The parts of conversations that reach over several tasks."""
    parts = {}
    for key, chain in groupby(sorted(passages, key=lambda p: (p.part, p.known, p.conv)), lambda p: (p.known, p.conv)):
        chain = list(chain)
        through = [[[(p.costs[4 * b + a], p.ranks[4 * b + a]) for a in range(4)] for b in range(4)] for p in chain]
        before, after = [only(START)], [backward(bytes([END]), START)]
        for passage in through[:-1]:
            before.append(_joined(before[-1], passage))
        for passage in reversed(through[1:]):
            after.append(tuple(min(cost + more for (cost, _), more in zip(row, after[-1])) for row in passage))
        states = [START, *(crossing(b, a) for b, a in zip(before[1:], reversed(after[1:]))), None]
        for i, p in enumerate(chain):
            last = chain[i - 1] if i else None
            parts[p.part, key] = Part(states[i], states[i + 1], last and last.turn, last and last.initial)
    return parts


def _repaired(run: list[tuple], part: Part) -> Iterator[dict]:
    """The turns left of one conversation in a task, each with its new role, and a report on them."""
    kinds = _kinds(run)
    edits = iter(least_edits(kinds + bytes([END] if part.end is None else []), part.start, part.end or START))
    report = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "n_turns"), 0)
    state, last, initial, audit, turns = part.start, part.turn, part.initial, [], []

    def insertions(edit: str) -> Iterator[dict]:
        nonlocal state
        for _ in range(edit.count("I")):
            state = NEXT[state]
            yield {"new_role": ROLES[state]}

    for known, conv, timed, turn, role, text_id, n, blank, cut, first in run:
        report["blank" if blank else "duplicate"] += n if blank else n - first
        report["truncated"] += first and cut and not blank
        report["illegal"] += n - 1 + (initial is not None and initial + role[:1] not in LEGAL)
        initial = role[:1]
        if timed and turn != last:
            last = turn
            turns.append(turn)
        for _ in range(n):
            audit.append(edit := next(edits))
            yield from insertions(edit)
            if edit[-1] != "D":
                state = NEXT[state] if edit[-1] == "R" else CODES[role[0]]
                yield {"timed": timed, "turn": turn, "role": role, "text_id": text_id, "new_role": ROLES[state] if edit[-1] == "R" else role}
                report["cost"] += CUT_OFF * cut
    for edit in edits:
        audit.append(edit)
        yield from insertions(edit)
    report["audit"] = "".join(audit)
    report["cost"] += sum(report["audit"].count(e) * price for e, price in (("D", DELETE), ("R", REROLE), ("I", INSERT)))
    yield {"report": report | {"first_turn": turns[0] if turns else None, "last_turn": last, "n_turns": len(turns)}}


REPORT = ", ".join(f"{c}: long" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "n_turns", "first_turn", "last_turn"))
REPAIRED = f"known boolean, conv long, place long, timed boolean, turn long, role string, text_id string, new_role string, report struct<{REPORT}, audit: string>"


def _per_task(ordered: DataFrame, function, schema: str) -> DataFrame:
    """Rows that a function of a task's batches and number gives."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function(batches, TaskContext.get().partitionId())
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return map_batches(ordered, run, schema)


def repair_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Mend conversations with the fewest edits; returns the turns left, and a report on each conversation.

    Turns are taken by number, null first, and equal numbers by role and text.
    Keeping a turn costs nothing, giving it the role user or assistant 1,
    deleting it 2 and inserting an empty one 5. Blank turns, and those whose
    role and text came before, have to be deleted; a text that doesn't end in
    ``.``, ``!`` or ``?`` costs 5 more if it stays. Of equally cheap edits the
    first in ASCII order are taken.

    The turns are ``conv_id, place, role, text``; places rise within a
    conversation. The report is ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit``: missing turn numbers, turns by their first fault,
    neighbours whose roles may not follow each other, and the edits' initials.

    A null role or text is one space, so such a text is blank. Rows without a
    conversation id are one conversation; an empty table gives no rows; other
    columns are not read.
    """
    turns = _turns(rows, conv_col, turn_col, role_col, text_col)
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // MOST_TURNS))
    order = ["known", "conv", "timed", "turn", "role", "text_id"]
    ordered = materialize(_marked(turns).repartitionByRange(tasks, *order).sortWithinPartitions(*order))
    # At most two rows for each task.
    parts = _shared(_per_task(ordered, lambda batches, part: _passages(batches, part), PASSAGES).collect())

    def repaired(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[dict]:
        place = part << 33
        for key, run in _conversations(batches):
            for place, row in enumerate(_repaired(run, parts.get((part, key), Part())), place + 1):
                yield row | {"known": key[0], "conv": key[1], "place": place}

    found = materialize(_per_task(ordered, repaired, REPAIRED))
    conv = F.when(F.col("known"), F.col("conv")).alias(conv_col)
    kept, inserted = (found.where(f"report is null and text_id is {x} null") for x in ("not", ""))
    # Copies are one before they are shuffled.
    texts = turns.groupBy(*TURN).agg(F.any_value("text").alias("text"))
    columns = [conv, "place", F.col("new_role").alias("role")]
    left = kept.join(texts, TURN).select(*columns, "text").union(inserted.select(*columns, F.lit("")))
    of = lambda name: F.sum(f"report.{name}").alias(name)
    pieces = F.sort_array(F.collect_list(F.struct("place", "report.audit")))
    reports = found.where("report is not null").groupBy("known", "conv").agg(
        F.coalesce(F.max("report.last_turn") - F.min("report.first_turn") + 1 - F.sum("report.n_turns"), F.lit(0)).alias("gaps"),
        *map(of, ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.concat_ws("", F.transform(pieces, lambda p: p["audit"])).alias("audit"),
    )
    return left, reports.select(conv, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _hashed(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[dict]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv, run in groupby(rows, itemgetter(0)):
        found = sha256()
        for i, (_, role, text) in enumerate(run):
            found.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield {"conv_id": conv, "sha256": found.hexdigest()}


def checksums(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, joined by line ends.

    A checksum needs its text in order, so each conversation passes through one
    task; it is read as a stream and never held.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return _per_task(ordered, _hashed, "conv_id long, sha256 string")
