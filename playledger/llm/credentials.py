"""Secrets in texts: by pattern, and by formats learned from those that patterns find.

Patterns know a secret by what stands around it or by a fixed beginning.  The strings
they find are labelled examples of credential formats.  For each kind a probabilistic
automaton is inferred from them: their prefix tree, in which states that continue alike,
within the bounds of chance, become one.  Others learn ordinary words and numbers.
Every other string of eight characters or more is then scored by how much likelier a
format makes it than they do.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import TextFunction, WordMemory, free_name, map_texts
from playledger.session import checkpointed

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# What a credential without a known mark may look like, and the signs that join it to its neighbours.
LEAST_LENGTH = 8
STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
JOINTS = "+/_=-"
# Public identifiers and times look like keys but are none: UUIDs, dates with or without a time, ISBNs and IBANs.
PUBLIC = re.compile(
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}([T_-]?[0-9]{2}(-?[0-9]{2}){0,2}Z?)?"
    r"|97[89]-?([0-9]-?){9}[0-9]|([0-9]-?){9}[0-9X]"
    r"|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"
)
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")

SPAN = "struct<kind:string,start:int,end:int,secret_start:int,secret:string>"
ONE_WORD_IN = 16
# Part of a state's examples whose remaining lengths another must know to be like it.
KNOWN_LENGTHS = 0.75
# Log probability of ending where no example does.
OTHER_LENGTH = math.log(0.05)


def base_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret itself) of what the patterns find."""
    found = [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]


def other_strings(text: str, found: list[tuple[str, int, int, int]]) -> Iterator[tuple[int, str]]:
    """(start, string) of all that could be a credential outside the ``found`` spans, without signs that join it to one."""
    starts, ends = {start for _, start, _, _ in found}, {end for _, _, end, _ in found}
    if found:
        parts, at = [], 0
        for _, start, end, _ in sorted(found, key=lambda span: span[1]):
            if end > at:
                parts += [text[at:start], " " * (end - max(start, at))]
                at = end
        text = "".join([*parts, text[at:]])
    for run in STRING.finditer(text):
        start, string = run.start(), run[0]
        if start in ends:
            string = string.lstrip(JOINTS)
            start = run.end() - len(string)
        if run.end() in starts:
            string = string.rstrip(JOINTS)
        if len(string) >= LEAST_LENGTH:
            yield start, string


def is_public(string: str) -> bool:
    """Whether a string is an identifier that anyone may know; IBANs must have the right check digits."""
    if not PUBLIC.fullmatch(string):
        return False
    is_iban = string[:2].isalpha() and string.isalnum() and string[2:4].isdigit() and string.isupper()
    return not is_iban or int("".join(str(int(c, 36)) for c in string[4:] + string[:4])) % 97 == 1


def _examples(raw: bytes) -> list[dict]:
    """Kind and string of what the patterns find in one text, and of a sample of its ordinary words and numbers."""
    text = raw.decode("utf-8", "replace")
    found = base_spans(text)
    examples = {(kind, text[secret:end]) for kind, _, end, secret in found}
    for string in {string for _, string in other_strings(text, found)}:
        if crc32(string.encode()) % ONE_WORD_IN == 0:
            letters = LETTER.search(string)
            if not (letters and DIGIT.search(string)):
                examples.add(("word" if letters else "number", string))
    return [{"kind": kind, "secret": string} for kind, string in examples]


@dataclass
class Automaton:
    """States with, for each character, the log probability and the next state; ``ends`` holds those of ending."""

    steps: list[dict[str, tuple[float, int]]]
    ends: list[float]
    unseen: float = math.log(1e-4)

    def likelihood(self, text: str) -> float:
        """Log likelihood of the whole text; a character never seen in a state keeps that state."""
        state, total = 0, 0.0
        for c in text:
            cost, state = self.steps[state].get(c, (self.unseen, state))
            total += cost
        return total + self.ends[state]


@dataclass
class Ordinary(Automaton):
    """An automaton that also expects runs such as ``aaaa`` and ``1234``, which people type and random keys lack."""

    #: Log probability of a character in states that never saw it, if others did.
    elsewhere: dict[str, float] = field(default_factory=dict)
    run: float = math.log(0.5)

    def likelihood(self, text: str) -> float:
        state, total, before = 0, 0.0, -2
        for c in text:
            cost, state = self.steps[state].get(c) or (self.elsewhere.get(c, self.unseen), state)
            code = ord(c)
            total += max(cost, self.run) if 0 <= code - before <= 1 else cost
            before = code
        return total + self.ends[state]


def infer(examples: list[str], alpha: float = 0.01, few: int = 8) -> Automaton:
    """Merge the compatible states of the examples' prefix tree.

    States are compared by Hoeffding's bound at level ``alpha``: how often they end, and
    how often they go on with each character, there and in all states that follow.  Fewer
    than ``few`` examples say nothing of that.  But how much of them is left tells states
    apart from the first example on: of two states, the rarer must mostly go on for lengths
    that the other knows.  So a format's length is learned even where its characters are random.
    """
    # By state: how many examples pass it and end in it, and by character how many go on to which state.
    passed, ended, ways = [len(examples)], [0], [{}]
    left = [Counter(map(len, examples))]  # how many examples go on for how long
    for example in examples:
        at = 0
        for rest, c in zip(range(len(example) - 1, -1, -1), example):
            way = ways[at].setdefault(c, [0, len(ways)])
            if way[1] == len(ways):
                passed.append(0)
                ended.append(0)
                ways.append({})
                left.append({})
            way[0] += 1
            at = way[1]
            passed[at] += 1
            left[at][rest] = left[at].get(rest, 0) + 1
        ended[at] += 1
    spread = math.sqrt(0.5 * math.log(2 / alpha))
    none = (0, None)

    def alike(a: int, b: int) -> bool:
        rare, other = sorted((a, b), key=passed.__getitem__)
        if sum(n for rest, n in left[rare].items() if rest in left[other]) < KNOWN_LENGTHS * passed[rare]:
            return False
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = passed[a], passed[b]
            if min(n, m) < few:
                continue
            bound = spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(ended[a] / n - ended[b] / m) > bound:
                return False
            for c in ways[a].keys() | ways[b].keys():
                (x, to), (y, other) = ways[a].get(c, none), ways[b].get(c, none)
                if abs(x / n - y / m) > bound:
                    return False
                if x and y and to != other:
                    waiting.append((to, other))
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            passed[a] += passed[b]
            ended[a] += ended[b]
            for rest, n in left[b].items():
                left[a][rest] = left[a].get(rest, 0) + n
            for c, (n, to) in ways[b].items():
                if c in ways[a]:
                    ways[a][c][0] += n
                    waiting.append((ways[a][c][1], to))
                else:
                    ways[a][c] = [n, to]

    kept = {0: 0}  # final states, numbered in the order found
    while border := [(passed[to], -state, c) for state in kept for c, (_, to) in ways[state].items() if to not in kept]:
        _, state, c = max(border)
        way = ways[-state][c]
        same = next((k for k in kept if alike(k, way[1])), None)
        if same is None:
            kept[way[1]] = len(kept)
        else:
            tree, way[1] = way[1], same
            fold(same, tree)
    log = lambda x, state: math.log((x + 0.01) / (passed[state] + 1))
    return Automaton(
        [{c: (log(n, state), kept[to]) for c, (n, to) in ways[state].items()} for state in kept],
        [max(log(ended[state], state), OTHER_LENGTH) for state in kept],
    )


def infer_ordinary(examples: list[str], share: float = 0.05) -> Ordinary:
    """An automaton of ordinary strings, in which ``share`` of the characters may stand where no example has them."""
    automaton, times = infer(examples), Counter("".join(examples))
    return Ordinary(automaton.steps, automaton.ends, elsewhere={c: math.log(share * n / times.total()) for c, n in times.items()})


@dataclass
class Formats:
    """Automata by kind of credential, and those of ordinary words and of numbers, which have no letters."""

    kinds: list[Automaton]
    words: Ordinary | None
    numbers: Ordinary | None

    def evidence(self, text: str) -> float:
        """How much likelier, in nats, the best format makes a string than ordinary ones of its sort do."""
        ordinary = self.words if LETTER.search(text) else self.numbers
        if not self.kinds or ordinary is None or is_public(text):
            return 0.0
        # Words in capitals are as ordinary as others.
        return max(a.likelihood(text) for a in self.kinds) - ordinary.likelihood(text.lower() if text.isupper() else text)


def learn_formats(docs: DataFrame, per_kind: int = 1500, longest: int = 200) -> Formats:
    """Infer formats from the texts of ``docs``: up to ``per_kind`` different strings of each kind, by the order of a hash.

    Strings over ``longest`` characters are no examples.  A kind with fewer than ten gets no format.
    Ordinary words and numbers are first taken from those found in three texts or more,
    because a credential without a digit seldom is.
    """
    found = map_texts(docs, lambda: lambda texts: {"examples": list(map(_examples, texts))}, "examples array<struct<kind:string,secret:string>>", [])
    strings = checkpointed(
        found.select(F.inline("examples")).where(F.length("secret") <= longest).groupBy("kind", "secret").agg(F.count(F.lit(1)).alias("n"))
    )
    often = F.when(F.col("kind").isin("word", "number"), F.least("n", F.lit(3))).otherwise(0)
    pick = lambda kind: strings.where(F.col("kind") == kind).orderBy(often.desc(), F.xxhash64("secret"), "secret").limit(per_kind)
    examples: dict[str, list[str]] = {}
    for row in reduce(DataFrame.unionByName, map(pick, ("assign", "access", "hex", "word", "number"))).collect():
        examples.setdefault(row["kind"], []).append(row["secret"])
    enough = {kind: sorted(found) for kind, found in sorted(examples.items()) if len(found) >= 10}
    words, numbers = (infer_ordinary(enough.pop(kind)) if kind in enough else None for kind in ("word", "number"))
    return Formats(list(map(infer, enough.values())), words, numbers)


def span_finder(formats: Formats, least: float) -> Callable[[str], list[dict]]:
    """A function that lists the secrets of a text by start: what patterns find, and what has ``least`` nats of evidence."""
    known = WordMemory(formats.evidence, 100_000)

    def find(text: str) -> list[dict]:
        found = base_spans(text)
        likely = []
        for start, string in other_strings(text, found) if formats.kinds else ():
            if known[string] >= least:
                likely.append(("format", start, start + len(string), start))
        spans = sorted(found + likely, key=lambda s: (s[1], KINDS.index(s[0])))
        return [{"kind": k, "start": a, "end": b, "secret_start": s, "secret": text[s:b]} for k, a, b, s in spans]

    return find


def find_secrets(docs: DataFrame, keep: list[str], least: float = 25.0) -> DataFrame:
    """``keep`` columns and ``spans``, an array of kind, start, end, secret_start and secret, by start.

    Positions count code points; the end is exclusive.  Strings that no pattern covers are
    of kind ``format`` and are listed with at least ``least`` nats of evidence.  Null and
    empty texts have none.  The texts are read once to learn the formats and once to be searched.
    """
    formats = learn_formats(docs)

    def make() -> TextFunction:
        find = span_finder(formats, least)
        return lambda texts: {"spans": [find(t.decode("utf-8", "replace")) for t in texts]}

    return map_texts(docs, make, f"spans array<{SPAN}>", keep)


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[secret]") -> str:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, least: float = 25.0) -> DataFrame:
    """``docs`` with ``[secret]`` in place of every secret; names such as ``password=`` stay, and so do null texts.

    The texts are read once to learn the formats and once to be rewritten.
    """
    formats = learn_formats(docs)

    def make() -> TextFunction:
        find = span_finder(formats, least)

        def clean(raw: bytes) -> bytes:
            text = raw.decode("utf-8", "replace")
            spans = [(s["secret_start"], s["end"]) for s in find(text)]
            return redact(text, spans).encode() if spans else raw

        return lambda texts: {new: list(map(clean, texts))}

    new = free_name(docs, "_clean")
    text = F.when(F.col("text").isNotNull(), F.col(new).cast("string")).alias("text")
    made = map_texts(docs, make, f"{new} binary", docs.columns)
    return made.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns])
