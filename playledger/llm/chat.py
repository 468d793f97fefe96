"""Repairing the roles of chat turns at the least cost, and rendering them.

A legal conversation is an optional system turn, then user and assistant in turn.  Where
the recorded roles break that, a turn may join the one before it, change its role, or
follow an empty turn put in between.  Dynamic programming over the automaton of legal
turns finds the cheapest repair.

A conversation may be too long for one task.  The turns are sorted by range, and a
partition sums up its part of a conversation as the least cost from each state to each
other state.  Such tables combine like matrices, so two small ones per partition tell
every part where it starts and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.session import checkpointed

ROLES = ("system", "user", "assistant")
START = 3  # the state before any turn; states 0 to 2 are the role of the last turn
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 0.5, 3.0  # NAME: a role that isn't one of the three gets one
NEVER = float("inf")


def _inserts() -> dict[tuple[int, int], tuple[int, ...]]:
    """The fewest empty turns that make a turn of one role legal after a state."""
    found: dict[tuple[int, int], tuple[int, ...]] = {}
    for state in FOLLOWS:
        ways = [((), state)]
        while ways:
            between, last = ways.pop(0)
            for role in FOLLOWS[last]:
                if (state, role) not in found:
                    found[state, role] = between
                    ways.append(((*between, role), role))
    return found


INSERTS = _inserts()


def _step(role: int) -> tuple[np.ndarray, np.ndarray]:
    """Cost of a turn recorded as ``role`` (3: unknown) from each state to each state, and whether it joins the turn before."""
    cost, joins = np.full((4, 4), NEVER), np.zeros((4, 4), dtype=bool)
    for (state, to), between in INSERTS.items():
        cost[state, to] = INSERT * len(between)
    for state in range(3):
        if MERGE < cost[state, state]:
            cost[state, state], joins[state, state] = MERGE, True
    for to in range(3):
        cost[:, to] += 0 if role == to else NAME if role == 3 else RELABEL
    return cost, joins


STEPS = [_step(role) for role in range(4)]


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


NOTHING = np.where(np.eye(4, dtype=bool), 0.0, NEVER)


def _path(roles: list[int], start: int, end: int | None) -> list[int]:
    """The states after each turn on the cheapest way from ``start`` to ``end`` (None: any); ties go to the lower state."""
    cost = np.where(np.arange(4) == start, 0.0, NEVER)
    back = []
    for role in roles:
        total = cost[:, None] + STEPS[role][0]
        back.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    states = [int(cost.argmin()) if end is None else end]
    for before in reversed(back[1:]):
        states.append(int(before[states[-1]]))
    return states[::-1]


def _number(role) -> int:
    name = role.strip().lower() if isinstance(role, str) else ""
    return ROLES.index(name) if name in ROLES else 3


def _ends(tables: list[tuple[int, str, np.ndarray]]) -> dict[tuple[int, str], tuple[int, int | None, bool]]:
    """For parts of conversations (partition, conversation, table): start, end and whether more follows."""
    out = {}
    for conversation, parts in groupby(sorted(tables, key=lambda t: (t[1], t[0])), key=lambda t: t[1]):
        parts = list(parts)
        costs = [np.where(np.arange(4) == START, 0.0, NEVER)]
        for _, _, table in parts:
            costs.append((costs[-1][:, None] + table).min(axis=0))
        state = int(costs[-1].argmin())
        for i in reversed(range(len(parts))):
            before = int((costs[i] + parts[i][2][:, state]).argmin())
            out[parts[i][0], conversation] = (before, state, i + 1 < len(parts))
            state = before
    return out


def render_chats(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, repair and rendered for every row of ``turns``: the repaired conversations in pieces.

    A conversation's pieces, joined in the order of ``turn`` (then of role, nulls first, and
    of ``xxhash64(text)``), are its whole rendering: ``<|role|>``, the text and ``<|end|>``
    for each turn.
    ``repair`` is null for a turn that stays as it was, or names what was done: ``merged``,
    ``relabelled`` and ``inserted``, joined by +.  Unknown and null roles get the role that
    fits best; null texts are empty; rows without conv_id form one conversation; repeated
    rows are turns of their own.
    """
    # Bounds of the ranges are sampled from these columns, so no whole text is among them.
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    dealt = turns.select("conv_id", "turn", "role", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = checkpointed(dealt.withColumn("part", F.spark_partition_id()))
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))

    def tables(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The tables of the first and the last conversation of a partition."""
        first = last = None
        for frame in frames:
            for conversation, part, role in zip(frame["key"], frame["part"], frame["role"]):
                if last is None or last[0] != conversation:
                    last = [conversation, part, NOTHING]
                    first = first or last
                last[2] = _then(last[2], STEPS[_number(role)][0])
        if last:
            ends = [first] if first is last else [first, last]
            yield pd.DataFrame({"key": [e[0] for e in ends], "part": [e[1] for e in ends], "costs": [e[2].ravel().tolist() for e in ends]})

    keyed = dealt.withColumn("key", key)
    rows = keyed.select("key", "part", "role").mapInPandas(tables, "key string, part int, costs array<double>").collect()  # two per partition at most
    ends = _ends([(r["part"], r["key"], np.array(r["costs"]).reshape(4, 4)) for r in rows])

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, part, rows in _conversations(frames):
            start, end, more = ends.get((part, key), (START, None, False))
            roles = [_number(r) for r in rows["role"]]
            out, state = [], start
            for i, (role, to, text) in enumerate(zip(roles, _path(roles, start, end), rows["text"])):
                joins = bool(STEPS[role][1][state, to])
                between = () if joins else INSERTS[state, to]
                done = ["merged"] * joins + ["relabelled"] * (role != to) + ["inserted"] * bool(between)
                opened = "\n" if joins else "<|end|>\n" * (state != START)
                opened += "".join(f"<|{ROLES[r]}|>\n<|end|>\n" for r in between) + ("" if joins else f"<|{ROLES[to]}|>\n")
                closed = "" if more or i + 1 < len(roles) else "<|end|>\n"
                out.append((ROLES[to], "+".join(done) or None, opened + (text if isinstance(text, str) else "") + closed))
                state = to
            made = pd.DataFrame(out, columns=["role", "repair", "rendered"])
            yield pd.concat([rows[["conv_id", "turn"]].reset_index(drop=True), made], axis=1)

    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, repair string, rendered string"
    return keyed.mapInPandas(repair, schema)


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, pd.DataFrame]]:
    """(key, partition, rows) of each conversation in sorted frames; one may reach over several frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for key, rows in frame.groupby("key", sort=False):
            if held and held[0]["key"].iloc[0] != key:
                yield held[0]["key"].iloc[0], int(held[0]["part"].iloc[0]), pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield held[0]["key"].iloc[0], int(held[0]["part"].iloc[0]), pd.concat(held)
