"""Repair of chat conversations whose turns are missing, repeated, cut short or mislabelled.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Turns are kept, given another role,
deleted, or inserted without text, at the least total cost.  The edits, one letter
each, make up the conversation's audit; of equally cheap audits the alphabetically
first one counts.

The dynamic program keeps one audit for each state the conversation can be in.
Audits share their beginnings: each is a node that links to the audit it extends,
with links to its 1st, 2nd, 4th, ... ancestor and a rolling hash.  Two audits are
compared by searching the end of their common beginning in a logarithmic number
of steps, so a long conversation takes little more than linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANK = " \t\n\v\f\r"
SHORT = 32
ENDINGS = (".", "!", "?")

#: What may follow in each state: nothing yet, after a system turn, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

_PRIME, _BASE = 2**61 - 1, 911382323


class Audit:
    """A string of edits: the audit it extends, and one more letter."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: Audit | None = None, letter: str = ""):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME if before else 0
        self.up = []  # ancestors 1, 2, 4, ... letters back
        while before is not None:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def cut(self, length: int) -> Audit:
        """The first ``length`` letters."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def letters(self) -> str:
        out, node = [], self
        while node.length:
            out.append(node.letter)
            node = node.up[0]
        return "".join(reversed(out))

    def _same(self, other: Audit) -> bool:
        """Whether both have the same letters; ends where their nodes meet."""
        a, b = self, other
        while a is not b:
            if a.letter != b.letter:
                return False
            a, b = a.up[0], b.up[0]
        return True

    def __lt__(self, other: Audit) -> bool:
        length = min(self.length, other.length)
        a, b = self.cut(length), other.cut(length)
        if a.hash == b.hash:
            if a._same(b):
                return self.length < other.length
            return a.letters() < b.letters()
        for k in range(len(a.up) - 1, -1, -1):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        # the hashes agree up to here; different letters before would mean a collision
        if a.up[0]._same(b.up[0]):
            return a.letter < b.letter
        return a.letters() < b.letters()


@dataclass
class Turn:
    role: str
    text: str
    fault: str | None = None


def mark_faults(turns: list[Turn]) -> None:
    """Name each turn's first fault: blank, duplicate or truncated."""
    seen = set()
    for turn in turns:
        end = turn.text.rstrip(BLANK)
        if not end:
            turn.fault = "blank"
        elif (turn.role, turn.text) in seen:
            turn.fault = "duplicate"
        elif not end.endswith(ENDINGS):
            turn.fault = "truncated"
        seen.add((turn.role, turn.text))


def cheapest_audit(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, (K)eep, (R)erole, (D)elete and (I)nsert."""
    steps = tuple((turn.role[:1], turn.fault) for turn in turns)
    return _audit_of_short(steps) if len(steps) <= SHORT else _audit_of(steps)


def _audit_of(steps: tuple[tuple[str, str | None], ...]) -> tuple[int, str]:
    """The cheapest audit for turns of which the role's initial and the fault are known."""
    best: dict[int, tuple[int, Audit]] = {NOTHING: (0, Audit())}

    def offer(into: dict, state: int, cost: int, before: Audit, letter: str) -> bool:
        if state in into and into[state][0] < cost:
            return False
        audit = Audit(before, letter)
        if state in into and into[state][0] == cost and not audit < into[state][1]:
            return False
        into[state] = cost, audit
        return True

    def insert(states: dict) -> None:
        open_states = list(states)
        while open_states:
            state = open_states.pop()
            cost, audit = states[state]
            if offer(states, NEXT[state], cost + INSERT, audit, "I"):
                open_states.append(NEXT[state])

    insert(best)
    for letter, fault in steps:
        after: dict[int, tuple[int, Audit]] = {}
        initial = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(letter)
        for state, (cost, audit) in best.items():
            offer(after, state, cost + DELETE, audit, "D")
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED * (fault == "truncated")
            if initial == NEXT[state] or (initial, state) == (SYSTEM, NOTHING):
                offer(after, initial, cost, audit, "K")
            offer(after, NEXT[state], cost + REROLE, audit, "R")
        insert(after)
        best = after
    ends = [best[s] for s in (NOTHING, ASSISTANT) if s in best]
    least = min(cost for cost, _ in ends)
    return least, min(audit for cost, audit in ends if cost == least).letters()


#: Most conversations are short and alike in roles and faults, so their audits are worked out once.
_audit_of_short = lru_cache(maxsize=20_000)(_audit_of)


def repaired(turns: list[Turn], audit: str) -> list[Turn]:
    """The turns after the edits of ``audit``."""
    out, state, rest = [], NOTHING, iter(turns)
    for letter in audit:
        turn = next(rest) if letter != "I" else Turn("", "")
        if letter == "D":
            continue
        if letter == "K":
            state = SYSTEM if turn.role.startswith("s") else NEXT[state]
            out.append(turn)
        else:
            state = NEXT[state]
            out.append(Turn(ROLES[state], turn.text))
    return out


SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, turns array<struct<role: string, text: string>>")


def _repair(conv_id: int | None, numbers: list, turns: list[Turn]) -> dict:
    mark_faults(turns)
    faults = [turn.fault for turn in turns]
    known = {n for n in numbers if n is not None}
    initials = [turn.role[:1] for turn in turns]
    cost, audit = cheapest_audit(turns)
    return {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "turns": [{"role": turn.role, "text": turn.text} for turn in repaired(turns, audit)]}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns -> one row per conversation; a conversation may go on in the next batch."""
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    current, numbers, turns, done = None, [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            if turns and row["conv_id"] != current:
                done.append(_repair(current, numbers, turns))
                numbers, turns = [], []
            current = row["conv_id"]
            numbers.append(row["turn"])
            turns.append(Turn(row["role"], row["text"]))
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if turns:
        yield pa.RecordBatch.from_pylist([_repair(current, numbers, turns)], schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): what was wrong with it,
    the cheapest edits, their cost, and its turns after them.

    Turns count in the order of ``turn``, a missing number first, equal ones by
    role and text.  A missing role or text is a single blank.  ``gaps`` is how many numbers
    are missing between the first and the last.  Rows without a conv_id form one
    conversation.  Conversations are read one after another, so a task holds one at a time, which
    is as large as the row that is returned for it.
    """
    blank = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        blank("role"), blank("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .mapInArrow(_conversations, SCHEMA)
