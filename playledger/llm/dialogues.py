"""Repairing the structure of damaged conversations with the fewest, least-audited edits.

A whole conversation is nothing, or an optional system turn followed by user and assistant
in turn, ending with the assistant.  Blank and repeated turns are deleted; others are kept,
get another role or are deleted, and empty turns are inserted, at the least total cost.

The costs to go are worked out from a conversation's end to its start.  Long conversations
are cut into chunks that all start at once from a guess.  Passes of correction follow: a
chunk runs again from what its right neighbour found, until its costs differ from the
earlier ones by a constant only, because from there on nothing changes any more.  With these
costs each chunk tells where every state leads, and the edits are read from start to end.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.llm.texts import row_key
from playledger.session import new_work_dir

#: Costs of edits; a truncated turn that stays adds its own.
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
COSTS = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FAULTS = ("", "blank", "duplicate", "truncated")
# States: nothing yet, then after a system, a user and an assistant turn.
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# An inserted or relabelled turn is a user's, or an assistant's after a user's.
MADE = (2, 2, 3, 2)
#: Costs to go after the last turn, one hexadecimal digit per state.
END = "0630"
#: Turns that are worked through in one go.
CHUNK = 1024
# Bytes of text that are handed on at once.
PIECE = 1 << 20
GAP = r"\x20\x09-\x0D"

# A turn's code says how its role begins, its fault and whether copies of it follow.
code = lambda initial, fault, copies: "suao".index(initial) + 4 * FAULTS.index(fault) + 16 * copies
CODES = {chr(48 + code(i, f, c)): (i, f, c) for i in "suao" for f in FAULTS for c in (False, True)}


def _ways(turn: str, state: int, later: list[int]) -> dict[str, int]:
    """Costs to go for each edit of a turn, in the order of their letters."""
    initial, fault, _ = CODES[turn]
    ways = {"D": DELETE + later[state]}
    if fault not in ("blank", "duplicate"):
        stays = TRUNCATED * (fault == "truncated")
        if (state, initial) in KEPT:
            ways["K"] = stays + later[KEPT[state, initial]]
        ways["R"] = RELABEL + stays + later[MADE[state]]
    return ways


def _costs(turn: str, later: str) -> list[int]:
    """Costs to go before a turn from each state, with turns inserted where that is cheaper."""
    after = [int(c, 16) for c in later]
    found = [min(_ways(turn, state, after).values()) for state in range(4)]
    found[2], found[3] = min(found[2], INSERT + found[3]), min(found[3], INSERT + found[2])
    return [min(found[state], INSERT + found[2]) for state in (0, 1)] + found[2:]


@functools.lru_cache(maxsize=None)
def _before(turn: str, later: str) -> str:
    """Costs to go before a turn, less their minimum; they never differ by more than a few edits."""
    costs = _costs(turn, later)
    return "".join(f"{c - min(costs):x}" for c in costs)


def costs_before(codes: str, later: str, guess: str | None = None, found: str | None = None) -> str:
    """Costs to go before a chunk of turns, from those after it.

    If ``guess`` led to ``found`` earlier, the work ends where both lead to the same.
    """
    for turn in reversed(codes):
        if later == guess:
            return found
        later = _before(turn, later)
        guess = guess and _before(turn, guess)
    return later


@functools.lru_cache(maxsize=None)
def _edit(turn: str, state: int, later: str) -> tuple[str, str, int]:
    """The first of the cheapest edits by their letters, the roles they leave, and the next state."""
    costs, after = _costs(turn, later), [int(c, 16) for c in later]
    edits = roles = ""
    while True:
        ways = _ways(turn, state, after)
        ways["I"] = INSERT + costs[MADE[state]]
        letter = min(w for w, cost in ways.items() if cost == costs[state])
        if letter != "D":
            state = KEPT[state, CODES[turn][0]] if letter == "K" else MADE[state]
        edits += letter
        roles += "-" if letter == "D" else "-sua"[state]
        if letter != "I":
            copies = CODES[turn][2]
            return edits + "d" * copies, roles + "-" * copies, state


def edits_of(codes: str, state: int, later: str) -> tuple[list[tuple[str, str]], int]:
    """For each turn of a chunk its edits (d: its copies are deleted) and the roles they leave; and the last state."""
    costs = [later]
    for turn in reversed(codes[1:]):
        costs.append(_before(turn, costs[-1]))
    found = []
    for turn in codes:
        edits, roles, state = _edit(turn, state, costs.pop())
        found.append((edits, roles))
    return found, state


def _closing(state: int) -> tuple[str, str]:
    """Turns inserted after the last one, and their roles."""
    roles = ""
    while END[state] != "0":
        state = MADE[state]
        roles += "-sua"[state]
    return "I" * len(roles), roles


def _chunks(placed: DataFrame) -> DataFrame:
    """Coded turns of each conversation in chunks, with the chunk after each and the turn before it."""
    said = placed.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), 1).when(F.col("new").isNull(), 2).when(F.col("cut"), 3).otherwise(0)
    number = F.col("initial") + 4 * fault + F.when(F.col("copies") > 1, 16).otherwise(0)
    coded = placed.join(said, "place", "left").select("conv_id", "place", F.char(48 + number).alias("code"))
    listed = F.array_sort(F.collect_list(F.struct("place", "code")))
    chunks = coded.groupBy("conv_id", F.expr(f"place div {CHUNK}").alias("chunk")).agg(F.min("place").alias("first"), listed.alias("turns"))
    along = Window.partitionBy("conv_id").orderBy("first")
    return chunks.select("conv_id", "first", F.array_join("turns.code", "").alias("codes")).select(
        "*", F.lead("first").over(along).alias("next"), F.lag(F.right("codes", F.lit(1))).over(along).alias("previous")
    )


def _settle(spans: DataFrame, folder: str) -> DataFrame:
    """first and later: the costs to go after each chunk of long conversations, once no pass changes them."""
    run = F.pandas_udf(lambda codes, later, guess, found: pd.Series([costs_before(*c) for c in zip(codes, later, guess, found)]), "string")
    spark, none = spans.sparkSession, F.lit(None).cast("string")
    current = spans.withColumn("later", F.lit(END)).withColumn("found", run("codes", "later", none, none))
    for number in range(spans.count() + 1):
        current.write.parquet(f"{folder}/costs-{number}")
        current = spark.read.parquet(f"{folder}/costs-{number}")
        right = current.select(F.col("first").alias("next"), F.col("found").alias("new"))
        fixed = current.join(right, "next", "left").withColumn("new", F.coalesce("new", F.lit(END)))
        if fixed.where("new <> later").isEmpty():
            break
        found = F.when(F.col("new") == F.col("later"), F.col("found")).otherwise(run("codes", "new", "later", "found"))
        current = fixed.select("conv_id", "first", "codes", "next", F.col("new").alias("later"), found.alias("found"))
    return current


def _states(settled: DataFrame) -> DataFrame:
    """first, later and state: the state in which each chunk of a long conversation starts."""
    leads = F.pandas_udf(lambda codes, later: pd.Series(["".join(str(edits_of(c, s, l)[1]) for s in range(4)) for c, l in zip(codes, later)]), "string")

    def follow(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks, state, states = chunks.sort_values("first"), 0, []
        for to in chunks["leads"]:
            states.append(state)
            state = int(to[state])
        return chunks[["first", "later"]].assign(state=states)

    # A few bytes for every thousand turns of a conversation.
    short = settled.select("conv_id", "first", "later", leads("codes", "later").alias("leads"))
    return short.groupBy("conv_id").applyInPandas(follow, "first long, later string, state int")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit that makes the conversations of ``turns`` (conv_id, turn, role, text) whole, one row each.

    Turns are ordered by ``turn``, nulls first; those with the same number by a hash.  Null
    roles and texts count as one space, and rows without conv_id as one conversation.
    Further columns are ignored.  Returns conv_id; ``place`` and ``step``, which order the
    edits; ``edit`` (K keep, R relabel, D delete, I insert); ``times`` (how many copies of a
    turn a deletion takes out); ``turn``; ``fault`` (blank, duplicate, truncated or empty);
    ``follows`` (whether the recorded role may come after the one before it, null for first
    and inserted turns); ``role`` and ``text`` as they are after the repair, null if deleted;
    and ``long``, whether the conversation has more turns than are worked through in one go.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "dialogues")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    keyed = rows.withColumn("key", row_key(rows))
    initial = F.coalesce(*[F.when(F.col("role").startswith(i), n) for n, i in enumerate("sua")], F.lit(3))
    short = keyed.select(
        "conv_id", "turn", "key", row_key(rows.select("role", "text")).alias("said"), initial.alias("initial"),
        (~F.col("text").rlike(f"[^{GAP}]")).alias("blank"), (~F.col("text").rlike(rf"[.!?][{GAP}]*\z")).alias("cut"),
    )
    # Equal rows become one, so that the sort finds no key that it can't split.
    single = short.groupBy(*short.columns).agg(F.count(F.lit(1)).alias("copies"))
    order = ["conv_id", "turn", "key"]
    single.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    _chunks(placed).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    states = _states(_settle(chunks.where("next IS NOT NULL OR previous IS NOT NULL").drop("previous"), folder))

    def edit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for first, codes, last, previous, later, state in frame.itertuples(index=False, name=None):
                edits, state = edits_of(codes, state, later)
                if last:
                    edits[-1] = tuple(a + b for a, b in zip(edits[-1], _closing(state)))
                before, is_long = CODES[previous][0] if previous else "", bool(previous or not last)
                for i, (turn, (letters, roles)) in enumerate(zip(codes, edits)):
                    now, fault, _ = CODES[turn]
                    out.append((first + i, letters, roles, fault, before + now in ("su", "ua", "au") if before else None, is_long))
                    before = now
            yield pd.DataFrame(out, columns=["place", "edits", "roles", "fault", "follows", "long"]).astype({"place": "int64", "follows": object})

    begun = chunks.join(states, "first", "left").select(
        "first", "codes", F.isnull("next").alias("last"), "previous", F.coalesce("later", F.lit(END)).alias("later"), F.coalesce("state", F.lit(0)).alias("state")
    )
    edits = begun.mapInPandas(edit, "place long, edits string, roles string, fault string, follows boolean, long boolean")
    whole = keyed.groupBy("key").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    found = placed.select("conv_id", "turn", "place", "key", "copies").join(edits, "place").join(whole, "key")
    steps = found.select("*", F.posexplode(F.split("edits", "")).alias("step", "letter"))
    letter, to = F.col("letter"), F.substring("roles", F.col("step") + 1, F.lit(1))
    named = F.coalesce(*[F.when(to == i, name) for i, name in ROLES.items()])
    own = letter != "I"
    return steps.select(
        "conv_id", "place", "step", F.upper("letter").alias("edit"),
        F.when(letter == "d", F.col("copies") - 1).otherwise(1).alias("times"),
        F.when(own, F.col("turn")).alias("turn"),
        F.when(letter == "d", F.when(F.col("fault") == "blank", "blank").otherwise("duplicate")).when(own, F.col("fault")).alias("fault"),
        F.when(letter == "d", False).when(own, F.col("follows")).alias("follows"),
        F.when(letter == "K", F.col("role")).otherwise(named).alias("role"),
        F.when(letter == "I", "").when(letter.isin("K", "R"), F.col("text")).alias("text"),
        "long",
    )


def _map_rows(rows: DataFrame, make: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """What ``make`` yields for the rows of each partition, one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(schema)
        made = make(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while some := list(islice(made, 256)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds.types)], schema=kinds)

    return rows.mapInArrow(run, schema)


def _pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits and text of each chunk: a digest for a whole conversation, else the lines in pieces of bounded size."""
    for (conversation, _, is_long), chunk in groupby(rows, key=lambda row: row[:3]):
        digest, lines, audit, start, begun = hashlib.sha256(), bytearray(), [], None, False
        for *_, place, step, edit, times, line in chunk:
            start = start or (place, step)
            audit.append(edit * times)
            if line is None:
                continue
            if not is_long:
                digest.update(b"\n" * begun + line)
                begun = True
                continue
            lines += b"\n" + line
            if len(lines) > PIECE:
                yield conversation, *start, "".join(audit), bytes(lines), None
                lines, audit, start = bytearray(), [], None
        if start:
            yield conversation, *start, "".join(audit), *((bytes(lines), None) if is_long else (None, digest.hexdigest()))


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits and digest of each conversation from its pieces in order."""
    for conversation, pieces in groupby(rows, key=lambda row: row[0]):
        digest, audit, begun, known = hashlib.sha256(), [], False, None
        for *_, part, lines, known in pieces:
            audit.append(part)
            if lines:
                digest.update(lines if begun else lines[1:])
                begun = True
        yield conversation, "".join(audit), known or digest.hexdigest()


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``: faults, cost, edits and a digest of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose recorded roles may not follow each other; ``audit`` lists the edits by
    their letters.  ``repaired_sha256`` digests the lines ``role:text`` of all turns that are left.
    """
    faults = [F.sum(F.when(F.col("fault") == f, F.col("times")).otherwise(0)).alias(f) for f in FAULTS[1:]]
    illegal = F.sum(F.when(~F.col("follows"), F.col("times")).otherwise(0)).alias("illegal")
    stays = F.when((F.col("fault") == "truncated") & F.col("edit").isin("K", "R"), TRUNCATED).otherwise(0)
    price = F.coalesce(*[F.when(F.col("edit") == e, c) for e, c in COSTS.items()])
    # By turn first, so that distinct turns are counted without sending them to one task.
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]
    by_turn = edits.groupBy("conv_id", "turn").agg(*faults, illegal, F.sum(F.col("times") * price + stays).alias("cost"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    counts = by_turn.groupBy("conv_id").agg(gaps, *[F.sum(c).alias(c) for c in sums])

    line = F.when(F.col("role").isNotNull(), F.concat("role", F.lit(":"), "text"))
    lines = edits.select("conv_id", F.expr(f"place div {CHUNK}").alias("chunk"), "long", "place", "step", "edit", "times", line.cast("binary").alias("line"))
    kind = StructType([edits.schema["conv_id"]])
    order = ["conv_id", "place", "step"]
    pieces = _map_rows(
        lines.repartition("conv_id", "chunk").sortWithinPartitions(*order),
        _pieces,
        StructType([*kind, *StructType.fromDDL("place long, step int, audit string, lines binary, repaired_sha256 string")]),
    )
    digests = _map_rows(
        pieces.repartition("conv_id").sortWithinPartitions(*order), _digests, StructType([*kind, *StructType.fromDDL("audit string, repaired_sha256 string")])
    )
    return counts.join(digests, counts["conv_id"].eqNullSafe(digests["conv_id"])).select(
        counts["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
