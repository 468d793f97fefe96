"""Toxicity of texts whose words may be disguised.

Writers hide words behind digits and signs (1d10t), gaps (i d i o t) and repetition
(idiooot).  Such spots become lattices: every sign may be itself, a letter that it looks
like, or nothing.  The path that the character language model of the whole corpus finds
likeliest, counting what each disguise costs, is the restored text.  Word beginnings that
labelled toxic documents use and others don't then score it.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import TextFunction, WordMemory, map_texts, slices

# Letters that digits and signs are used for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i"}
# Costs in nats: a letter left out of a repetition, a sign read as a letter, a gap left out, such a sign left out or left as it is.
REPEATED, DISGUISED, GAP, DROPPED = 0.5, 1.5, 0.3, 8.0

EDGE, OTHER = 0, 27  # symbol numbers: word edge, a to z, any other letter
SYMBOLS = 28
LONGEST = 12  # letters of a word beginning, unless it is a whole word
EDGES = """.,;:?!"'()[]{}<>%&#*=/\\|_~^`-"""
SUSPECT = re.compile(r"[^\W\d_][^\w\s]+[^\W\d_]|[^\W\d_]_+[^\W\d_]|[\d@$!|+(€£¡][^\W\d_]|[^\W\d_][\d@$!|+(€£¡]|([^\W\d_])\1\1")
DOUBLED = re.compile(r"([^\W\d_])\1")
DECORATED = re.compile(r"([^\w\s])\1\1+$|^([^\w\s])\2\2+")


def _symbol_table() -> np.ndarray:
    table = np.full(256, EDGE, dtype=np.int64)
    for i in range(26):
        table[97 + i] = table[65 + i] = i + 1
    table[0xC0:] = OTHER  # first byte of a character outside ASCII
    return table


def letter_costs(docs: DataFrame) -> np.ndarray:
    """Cost in nats of each symbol after the two before it, counted over all whole texts."""
    table = _symbol_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                joined = b"  ".join(t or b"" for t in part.column(0).to_pylist()).translate(None, bytes(range(0x80, 0xC0)))
                s = table[np.frombuffer(joined, dtype=np.uint8)]
                if len(s) > 2:
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["code", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))
    counts = np.full(SYMBOLS**3, 0.5)
    for row in counted.collect():  # at most SYMBOLS ** 3 rows
        counts[row["code"]] += row["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Finds the likeliest plain reading of disguised words."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()
        # The same word comes with many marks and capitals.
        self.decoded = WordMemory(self.decode, 50_000)

    def decode(self, span: str) -> str:
        """Viterbi search over the readings of ``span``; gaps that remain are spaces."""
        costs = self.costs
        number = lambda c: ord(c) - 96 if "a" <= c <= "z" else OTHER
        # Readings share their beginnings, as (all before, last letter), so that long spans stay cheap.
        best: dict = {(EDGE, EDGE): (0.0, ())}
        before = ""
        for c in span + " ":
            if c.isalpha():
                ways = [(c, number(c), 0.0)] + [("", None, REPEATED)] * (c == before)
            else:
                ways = [(" ", EDGE, DROPPED if c in LOOKS_LIKE else 0.0), ("", None, DROPPED if c in LOOKS_LIKE else GAP)] + [(x, number(x), DISGUISED) for x in LOOKS_LIKE.get(c, "")]
                ways += [("", None, REPEATED)] * (c == before)
            after: dict = {}
            for (a, b), (cost, text) in best.items():
                for shown, s, price in ways:
                    state, new = ((a, b), cost + price) if s is None else ((b, s), cost + price + costs[a][b][s])
                    if state not in after or new < after[state][0]:
                        after[state] = (new, (text, shown) if shown else text)
            best, before = after, c
        _, text = min((way for (_, last), way in best.items() if last == EDGE), key=lambda way: way[0])
        letters = []
        while text:
            text, shown = text
            letters.append(shown)
        return " ".join("".join(reversed(letters)).split())

    def word(self, word: bytes) -> str:
        """Readings of a word in lower case, apart by spaces: without marks at its ends, and restored where it looks disguised.

        A sign at an end may be a mark or stand for a letter, and a doubled letter may be meant or not; both are readings.
        """
        text = word.decode("utf-8", "replace").lower()
        if text.isalpha() and not SUSPECT.search(text):
            return " ".join(dict.fromkeys([text, self.decoded[text]])) if DOUBLED.search(text) else text
        core = DECORATED.sub("", text).strip(EDGES)
        readings = [self.decoded[core] if SUSPECT.search(core) else core]
        if DOUBLED.search(core):
            readings.append(self.decoded[core])
        if any(c.isalpha() for c in core):
            before, _, after = text.partition(core)
            for first in _letter_signs(before[::-1]):
                for last in _letter_signs(after):
                    if first or last:
                        readings.append(self.decoded[first[::-1] + core + last])
        return " ".join(dict.fromkeys(readings))

    def spaced(self, words: list[bytes]) -> list[str]:
        """Readings of runs of three or more single characters, at least two of them different."""
        short = bytes(len(w) == 1 or len(w) < 5 and w[0] >= 0xC0 and len(w.decode("utf-8", "replace")) == 1 for w in words)
        runs = [b" ".join(words[m.start() : m.end()]).decode("utf-8", "replace").lower() for m in re.finditer(rb"\x01{3,}", short)]
        return [self.decode(run) for run in runs if len(set(run)) > 2]


def _letter_signs(signs: str) -> set[str]:
    """What of the ``signs`` beside a word, nearest first, may be letters of it: none, the nearest, or all up to one that can't be."""
    n = next((i for i, c in enumerate(signs) if c not in LOOKS_LIKE), len(signs))
    return {"", signs[: min(n, 1)], signs[:n]}


def beginnings(restored: str) -> set[str]:
    """The words of a restored spot, and their beginnings of four letters or more."""
    return {w[:n] for w in restored.split() for n in range(min(4, len(w)), min(len(w), LONGEST) + 1)} | set(restored.split())


@dataclass
class Model:
    costs: np.ndarray
    #: Evidence of toxicity by word beginning, in nats.
    evidence: dict[str, float]
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter, or 0 for other characters; and whether it is a mark that never stands for a letter."""
    lower, marks = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, bool)
    for c in map(chr, range(1 << 16)):
        # Where the lower-case form has several characters or depends on the word, the word is read in full.
        if c.isalpha() and len(c.lower()) == 1 and c != "Σ":
            lower[ord(c)] = ord(c.lower())
    marks[[ord(c) for c in EDGES if c not in LOOKS_LIKE]] = True
    return lower, marks


def _starts(letters: np.ndarray) -> np.ndarray:
    """A 22-bit hash of the first one, two, ... letters of each column."""
    hashed = letters.copy()
    for i in range(1, len(letters)):
        hashed[i] += hashed[i - 1] * np.uint32(0x01000193)
    return hashed * np.uint32(0x9E3779B1) >> 10


class Reader:
    """Evidence of texts by the words in them."""

    def __init__(self, model: Model):
        self.restorer, self.evidence = Restorer(model.costs), model.evidence
        self.known = WordMemory(lambda w: self.weigh(self.restorer.word(w.encode())))
        self.telling = np.zeros(1 << 22, bool)
        for beginning in self.evidence:
            letters = re.sub(r"(.)\1+", r"\1", beginning)[:LONGEST]
            self.telling[_starts(np.array([[ord(c)] for c in letters], np.uint32))[-1]] = True

    def weigh(self, restored: str) -> tuple[float, str]:
        """The strongest evidence of a restored spot and the beginning that gives it."""
        return max(((self.evidence[b], b) for b in beginnings(restored) if b in self.evidence), default=(0.0, ""))

    def doubtful(self, chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which words, by where they start among all characters, may hold evidence.

        The readings of a word of letters, with or without marks around it, differ from it in
        repeated letters only.  So if, repetitions aside, no evidence starts like it, it holds none.
        """
        lower, marks = _characters()
        chars = np.minimum(chars, len(lower) - 1)
        letters = lower[chars]
        before = np.concatenate([[0], letters[:-1]])
        is_letter = letters > 0
        # Counts the runs of letters; any other sign counts as two.
        usual = is_letter | marks[chars] | (chars == 32) | (chars - 9 < 5)
        odd = np.where(usual, is_letter & (before == 0), np.uint8(2))
        single = is_letter & (letters != before)
        kept, place = np.concatenate([letters[single], np.zeros(LONGEST, np.uint32)]), np.concatenate([[0], np.cumsum(single)])
        first, size = place[starts], np.diff(place[np.append(starts, len(chars))])
        ahead = np.arange(LONGEST)[:, None]
        likely = self.telling[_starts(kept[first + ahead])] & (ahead < size)
        return (np.add.reduceat(odd, starts, dtype=np.int64) > 1) | likely.any(axis=0)

    def strongest(self, texts: list[bytes]) -> list[tuple[float, float]]:
        """For each text, evidence of the strongest spot, and of the next two with other words."""
        decoded = [t.decode("utf-8", "replace") for t in texts]
        joined = " ".join(["", *decoded, ""])
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        space = (chars == 32) | (chars - 9 < 5)
        starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
        spots: list[set] = [set() for _ in texts]
        if len(starts):
            text = np.searchsorted(np.cumsum([1 + len(t) for t in decoded]), starts)
            some = self.doubtful(chars, starts)
            for i, a, b in zip(text[some].tolist(), starts[some].tolist(), ends[some].tolist()):
                spots[i].add(self.known[joined[a:b]])
            short = ends - starts == 1
            for i in np.unique(text[2:][short[:-2] & short[1:-1] & short[2:] & (text[:-2] == text[2:])]).tolist():
                spots[i].update(map(self.weigh, self.restorer.spaced(texts[i].split())))
        top = [sorted((e for e, _ in found), reverse=True)[:3] or [0.0] for found in spots]
        return [(first, sum(more)) for first, *more in top]


def _document_counts(sample: DataFrame, costs: np.ndarray) -> DataFrame:
    """feature, toxic and clean: in how many sampled documents of each label a word beginning occurs.

    Near copies would count the same passage again and again; those that share the
    smallest hash of their three-word runs count once.
    """

    def make() -> TextFunction:
        restorer = Restorer(costs)
        known = WordMemory(lambda w: beginnings(restorer.word(w)))

        def of(texts: list[bytes]) -> dict:
            found, marks = [], []
            for text in texts:
                words = text.split()
                features = set().union(*map(known.__getitem__, set(words)), *map(beginnings, restorer.spaced(words)))
                found.append(sorted(features))
                marks.append(min(map(crc32, map(b" ".join, zip(words, words[1:], words[2:]))), default=0))
            return {"features": found, "mark": marks}

        return of

    docs = map_texts(sample, make, "features array<string>, mark long", ["doc_id", "label"])
    single = docs.groupBy("label", "mark").agg(F.min_by("features", "doc_id").alias("features"))
    return single.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("label").cast("long").alias("toxic"), F.sum(1 - F.col("label")).cast("long").alias("clean")
    )


def fit(sample: DataFrame, costs: np.ndarray, most_words: int = 20_000) -> Model:
    """Learn evidence and its weighting from a bounded sample of doc_id, text and label.

    Evidence is the lower bound of a word beginning's log odds, of the ``most_words``
    strongest that occur in at least three toxic documents.  The weighting is fitted on
    documents left out of that.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4))
    learn, rest = sample.where(part > 0), sample.where(part == 0)
    sizes = {r["label"]: r["count"] for r in learn.groupBy("label").count().collect()}
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (sizes.get(1, 0) + 1)) - F.log(clean / (sizes.get(0, 0) + 1))
    bound = odds - F.sqrt(1 / toxic + 1 / clean)
    strong = _document_counts(learn, costs).where("toxic >= 3").select("feature", bound.alias("e")).where("e > 1")
    evidence = {r["feature"]: r["e"] for r in strong.orderBy(F.desc("e"), "feature").limit(most_words).collect()}
    model = Model(costs, evidence)

    def make() -> TextFunction:
        reader = Reader(model)
        return lambda texts: dict(zip(("one", "more"), zip(*reader.strongest(texts))))

    seen = map_texts(rest, make, "one double, more double", ["label"]).toPandas()
    model.weights = _logistic(seen[["one", "more"]].to_numpy(float), seen["label"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights and bias of a logistic regression by Newton steps; a small penalty keeps them finite."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.array([0.5, 0.5, -3.0])
    start = w.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.5 * (w - start)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3), slope)
    return tuple(map(float, w))


def score(docs: DataFrame, model: Model, keep: list[str], name: str = "score") -> DataFrame:
    """``keep`` columns and a score (0 to 1, higher where toxicity is likelier) of every whole text.

    Null and empty texts hold no evidence and score as low as a text can.
    """

    def make() -> TextFunction:
        reader = Reader(model)
        a, b, c = model.weights
        chance = lambda one, more: 1 / (1 + np.exp(-np.clip(a * one + b * more + c, -500, 500)))
        return lambda texts: {name: [float(chance(*found)) for found in reader.strongest(texts)]}

    return map_texts(docs, make, f"`{name}` double", keep)
