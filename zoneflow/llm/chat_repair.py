"""Cheapest edits that turn damaged conversations into alternating turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. A Viterbi search goes through the turns in order and keeps the cheapest edits up to
each state; of equally cheap ones, those whose initials come first in the alphabet.

The survivors' edits form a tree. Once all survivors build on the same edit it is final and
leaves the tree, so that memory depends on how long a choice stays open and not on the
length of the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.session import ship_package

# What edits cost; a truncated turn that stays costs CUT more.
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5
# States: nothing yet, after a system, a user and an assistant turn; and where each role's initial leads.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
# (better, worse, d): whatever follows, going on from the better state costs at most d more than from the worse.
AHEAD = ((3, 0, DELETE), (3, 1, 0), (3, 2, INSERT), (2, 3, INSERT))
# Turns after which final edits are looked for again.
SETTLE = 64
# Places for a turn and the turns inserted before it.
STEPS = 4
ROWS_AT_ONCE = 4096

EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                   ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("misplaced", pa.bool_()),
                   ("cost", pa.int64())])
AUDITS = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Edit:
    """An edit in the tree. ``uses`` counts the edits and survivors that build on it, ``forced``
    the turns so far that had to be deleted; these are in no tree."""

    __slots__ = ("before", "letter", "forced", "depth", "uses", "row")

    def __init__(self, before: Edit | None, letter: str, forced: int, row: tuple):
        self.before, self.letter, self.forced, self.row = before, letter, forced, row
        self.depth, self.uses = before.depth + 1 if before else 0, 0
        if before:
            before.uses += 1


def release(edit: Edit | None) -> None:
    """Let go of an edit, and of those before it that nothing builds on any more."""
    while edit:
        edit.uses -= 1
        edit = None if edit.uses else edit.before


class Repair:
    """The search over one conversation. ``done`` gets the rows of final edits, not always in order."""

    def __init__(self, done: list[tuple]):
        self.done, self.turns, self.forced, self.last = done, 0, 0, None
        self.root = Edit(None, "", 0, ())
        self.root.uses = 1
        self.ends = {0: (0, self.root)}

    def earlier(self, a: Edit, b: Edit) -> bool:
        """Whether the initials up to edit ``a`` come before those up to ``b``, from where they part."""
        initials = [["D" * (self.forced - e.forced)] for e in (a, b)]
        while a is not b:
            if a.depth >= b.depth:
                initials[0].append("D" * (a.forced - a.before.forced) + a.letter)
                a = a.before
            else:
                initials[1].append("D" * (b.forced - b.before.forced) + b.letter)
                b = b.before
        left, right = ("".join(reversed(x)) for x in initials)
        return left < right

    def offer(self, ends: dict, state: int, cost: int, edit: Edit) -> None:
        """Let an edit be the survivor of a state unless the present one is better."""
        edit.uses += 1
        known = ends.get(state)
        if known is None or cost < known[0] or (cost == known[0] and self.earlier(edit, known[1])):
            ends[state] = cost, edit
            edit = known and known[1]
        release(edit)

    def insert(self) -> None:
        """Survivors that an inserted turn leads to."""
        for step in range(STEPS - 1):
            found = dict(self.ends)
            for state, (cost, edit) in found.items():
                for initial in ROLES:
                    there = NEXT[state].get(initial)
                    if there and self.ends[state][1] is edit and (there not in self.ends or cost + INSERT <= self.ends[there][0]):
                        row = STEPS * self.turns + step, "I", None, ROLES[initial], "", None, False, INSERT
                        self.offer(self.ends, there, cost + INSERT, Edit(edit, "I", self.forced, row))
            if self.ends == found:
                break

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """Take in the next turn."""
        initial, ink = role[:1], text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not ink else "duplicate" if repeated else None if ink[-1] in ".!?" else "truncated"
        misplaced = self.last is not None and self.last + initial not in ("su", "ua", "au")
        place, self.last = STEPS * self.turns + STEPS - 1, initial
        if fault in ("blank", "duplicate"):
            self.done.append((place, "D", turn, role, text, fault, misplaced, DELETE))
            self.forced += 1
            self.turns += 1
            return
        self.insert()
        ends, stay = {}, CUT if fault else 0
        for state, (cost, edit) in self.ends.items():
            choices = [(state, "D", role, DELETE), (NEXT[state].get(initial), "K", role, stay),
                       *((NEXT[state].get(i), "R", name, REROLE + stay) for i, name in ROLES.items())]
            for there, letter, given, price in choices:
                if there is not None:
                    row = place, letter, turn, given, text, fault, misplaced, price
                    self.offer(ends, there, cost + price, Edit(edit, letter, self.forced, row))
        for better, worse, ahead in AHEAD:
            if better in ends and worse in ends and ends[worse][0] > ends[better][0] + ahead:
                release(ends.pop(worse)[1])
        for _, edit in self.ends.values():
            release(edit)
        self.ends = ends
        self.turns += 1
        if self.turns % SETTLE == 0:
            self.settle()

    def settle(self) -> None:
        """Hand on the edits that all survivors build on."""
        path, edit = [], next(iter(self.ends.values()))[1]
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.before = None
            self.done.append(self.root.row)

    def finish(self) -> None:
        """Decide between the survivors that are complete conversations."""
        self.insert()
        last: dict = {}
        for state in COMPLETE:
            if state in self.ends:
                self.offer(last, 0, *self.ends[state])
        for _, edit in self.ends.values():
            release(edit)
        self.ends = last
        self.settle()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _streamed(df: DataFrame, answer: Callable[[int | None, Iterator[tuple]], Iterator[tuple]], schema: pa.Schema) -> DataFrame:
    """The rows that ``answer`` gives for each conversation of a table sorted by conv_id, its first column."""
    from pyspark.sql.pandas.types import from_arrow_schema

    ship_package(df.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(0))
        yield from _batches((row for conv_id, rows in groups for row in answer(conv_id, rows)), schema)

    return df.mapInArrow(work, from_arrow_schema(schema))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    One row per turn, deleted ones included, and per inserted turn: conv_id, ``place`` (their order),
    ``edit`` (K keep, R other role, D delete, I insert), turn, ``role`` and ``text`` after the edit,
    ``fault`` (blank, duplicate, truncated or null), ``misplaced`` (the role doesn't follow the
    one before) and ``cost``. Blank turns and those whose role and text came before are deleted.

    Turns are taken by number, those without one first, equal ones by role and text. A null role
    or text counts as empty, and rows without a conv_id are one conversation. Further columns
    are left out. A conversation is read by one task, a few thousand turns at a time.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (turns.withColumn("repeated", F.row_number().over(alike) > 1)
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))

    def edits(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        done: list[tuple] = []
        repair = Repair(done)
        for row in rows:
            repair.add(*row[1:])
            yield from ((conv_id, *d) for d in done)
            done.clear()
        repair.finish()
        yield from ((conv_id, *d) for d in done)

    return _streamed(ordered, edits, EDITS)


def audit_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`.

    ``gaps`` counts the turn numbers missing between the least and the greatest; blank, duplicate,
    truncated and ``illegal`` (misplaced) count turns before the repair. ``cost`` adds up the edits,
    ``audit`` joins their initials, and ``repaired_sha256`` is the digest of the repaired turns,
    each written role:text, with line ends between them.
    """
    def audit(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        faults, initials, digest = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", None), 0), [], hashlib.sha256()
        cost = distinct = 0
        first = last = None
        between = b""
        for _, _, edit, turn, role, text, fault, misplaced, price in rows:
            faults[fault] += 1
            faults["illegal"] += misplaced
            cost += price
            initials.append(edit)
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        gaps = 0 if first is None else last - first + 1 - distinct
        yield (conv_id, gaps, *(faults[f] for f in ("blank", "duplicate", "truncated", "illegal")), cost, "".join(initials), digest.hexdigest())

    # Each conversation is already in one partition.
    return _streamed(edits.select(EDITS.names).sortWithinPartitions("conv_id", "place"), audit, AUDITS)
