"""Repairs against the cheapest of all edit sequences, worked out with whole strings."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import dialogues

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
made = lambda state: "assistant" if state == "u" else "user"


def cheapest(turns):
    """(cost, audit, lines) of the best repair of (role, text, fault) turns."""
    def inserted(ways):
        for _ in range(3):
            for state in ways:
                cost, audit, lines = ways[made(state)[0]]
                ways[state] = min(ways[state], (cost + 3, "I" + audit, (made(state) + ":", *lines)))
        return ways

    never = (99, "", ())
    ways = inserted({"": (0, "", ()), "s": never, "u": never, "a": (0, "", ())})
    for role, text, fault in reversed(turns):
        before = {}
        for state, (cost, audit, lines) in ways.items():
            found = [(cost + 4, "D" + audit, lines)]
            if fault not in ("blank", "duplicate"):
                for letter, name, to in (("K", role, NEXT.get((state, role[:1]))), ("R", made(state), made(state)[0])):
                    if to:
                        cost, audit, lines = ways[to]
                        found.append((cost + 3 * (letter == "R") + 3 * (fault == "truncated"), letter + audit, (f"{name}:{text}", *lines)))
            before[state] = min(found)
        ways = inserted(before)
    return ways[""]


def expected(rows):
    """The summary of one conversation's (turn, role, text) rows in order."""
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = (" " if x is None else x for x in (role, text))
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, audit, lines = cheapest(turns)
    counts = [sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


# Made-up chats with every kind of damage; chunks of three turns make most of them reach over several.
@pytest.mark.parametrize("chunk", [3, 1024])
def test_summaries_equal_the_cheapest_edits(spark, monkeypatch, chunk):
    monkeypatch.setattr(dialogues, "CHUNK", chunk)
    draw, chats = random.Random(chunk), {}
    for number in range(150):
        rows, turn = [], draw.choice([None, 0, 5])
        for _ in range(draw.randint(1, 14)):
            row = (turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), draw.choice(["Hi.", "So?", "well", " ", None, "Oh!\n", f"{turn}."]))
            rows += [row] * draw.choice([1, 1, 1, 2, 5])
            turn = (turn or 0) + draw.choice([1, 1, 1, 4])
        chats[number if number else None] = rows
    chats[7] = [(i, ("user", "assistant")[i % 2], f"{i}." if i != 20 else "x" * 2_000_000) for i in range(41)]
    table = spark.createDataFrame([(c, *row, 1) for c, rows in chats.items() for row in rows], "conv_id long, turn long, role string, text string, place int")
    found = {r["conv_id"]: tuple(r)[1:] for r in dialogues.summarise(dialogues.repair_turns(table)).collect()}
    assert found == {c: expected(rows) for c, rows in chats.items()}


def test_no_turns(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert dialogues.summarise(dialogues.repair_turns(table)).count() == 0


@settings(deadline=None)
@given(st.text(st.sampled_from(sorted(dialogues.CODES)), max_size=40), st.sampled_from([dialogues.END, "3300", "0369"]))
def test_correction_equals_a_new_start(codes, later):
    guessed = dialogues.costs_before(codes, dialogues.END)
    assert dialogues.costs_before(codes, later, dialogues.END, guessed) == dialogues.costs_before(codes, later)
