"""Repair of conversations against every possible edit, on chat turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from zoneflow.llm import chat_repair

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def by_trying_all(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, initials and repaired turns of the best edits: each turn in every way, with up to one turn inserted anywhere."""
    seen, best = set(), None
    options = []
    for _, role, text in turns:
        ink = text.strip(" \t\n\v\f\r")
        cut = 0 if ink[-1:] in (".", "!", "?") else 5
        choices = [(2, "D", "")]
        if ink and (role, text) not in seen:
            choices += [(cut, "K", f"{role}:{text}"), (1 + cut, "R", f"user:{text}"), (1 + cut, "R", f"assistant:{text}")]
        seen.add((role, text))
        options.append(choices)
    gaps = [[(0, "", ""), (5, "I", "user:"), (5, "I", "assistant:")]]
    every = gaps + [x for choices in options for x in (choices, *gaps)]
    for picked in product(*every):
        kept = [line for _, _, line in picked if line]
        if re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in kept)):
            found = sum(p[0] for p in picked), "".join(p[1] for p in picked), kept
            best = min(best, found) if best else found
    return best


def repaired(turns: list[tuple]) -> tuple[int, str, list[str]]:
    done, seen = [], set()
    search = chat_repair.Repair(done)
    for turn, role, text in turns:
        search.add(turn, role, text, (role, text) in seen)
        seen.add((role, text))
    search.finish()
    done.sort()
    return sum(d[-1] for d in done), "".join(d[1] for d in done), [f"{d[3]}:{d[4]}" for d in done if d[1] != "D"]


@pytest.mark.parametrize("settle", [1, 64])
def test_edits_are_the_cheapest_and_first_of_equals(settle, monkeypatch):
    monkeypatch.setattr(chat_repair, "SETTLE", settle)
    chance = random.Random(4)
    for _ in range(150):
        turns = [(i, chance.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                  chance.choice(["a.", "b!", "c?", "d.", "e.", "f.", "cut", " ", ""])) for i in range(chance.randint(0, 4))]
        assert repaired(turns) == by_trying_all(turns), turns


@pytest.mark.parametrize("insert", [1, 2])
def test_inserted_turns_when_they_are_cheap(insert, monkeypatch):
    monkeypatch.setattr(chat_repair, "INSERT", insert)
    monkeypatch.setattr(chat_repair, "AHEAD", ())
    chance = random.Random(6)
    lengths = set()
    for _ in range(40):
        turns = [(i, chance.choice(["system", "user", "assistant"]), f"{i}." if chance.random() < 0.7 else "") for i in range(chance.randint(1, 4))]
        cost, initials, _ = repaired(turns)
        assert (cost, initials) == cheapest_with(turns, insert), turns
        lengths.add("I" in initials)
    assert lengths == {True, False}


def cheapest_with(turns: list[tuple], insert: int) -> tuple[int, str]:
    """Cost and initials of the best edits with up to two inserted turns in a row."""
    fill = [(0, "", ""), *((insert, "I", r) for r in "ua"), *((2 * insert, "II", r) for r in ("ua", "au"))]
    every = [fill]
    for _, role, text in turns:
        every += [[(2, "D", ""), *([(0, "K", role[0]), (1, "R", "u"), (1, "R", "a")] if text else [])], fill]
    return min((sum(p[0] for p in picked), "".join(p[1] for p in picked)) for picked in product(*every)
               if re.fullmatch("(s?(ua)+)?", "".join(p[2] for p in picked)))


def test_long_conversations_leave_the_tree():
    done = []
    search = chat_repair.Repair(done)
    for i in range(3000):
        search.add(i, ("user", "assistant")[i % 2] if i % 7 else "user", f"{i}." if i % 5 else " ", i % 11 == 0)
        done.clear()
        depth, edit = 0, next(iter(search.ends.values()))[1]
        while edit is not search.root:
            depth, edit = depth + 1, edit.before
        assert depth < 4 * chat_repair.SETTLE


def test_audits_of_odd_conversations(spark):
    rows = [(1, 2, "assistant", "Fine."), (1, 0, "user", "How are you?"), (1, 0, "user", "How are you?"), (1, 4, "user", "And"),
            (2, None, None, None), (3, None, "assistant", "Hello."), (3, None, "user", "Hi."), (None, 1, "system", "Be kind.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    edits = chat_repair.repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in chat_repair.audit_repairs(edits).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KDKD", digest("user:How are you?\nassistant:Fine.")),
        2: (0, 1, 0, 0, 0, 2, "D", digest("")),
        3: (0, 0, 0, 0, 0, 2, "RR", digest("user:Hello.\nassistant:Hi.")),
        None: (0, 0, 0, 0, 0, 2, "D", digest("")),
    }
    assert chat_repair.audit_repairs(chat_repair.repair_conversations(turns.limit(0))).count() == 0
