"""A text classifier on learned vectors of words and their parts.

A word stands for itself and for the character n-grams inside it, each hashed to a row
of a table of vectors.  A text is the average of all of these; a softmax on top gives the
label.  Vectors and softmax are learned together by stochastic gradient descent.  As the
output is linear in the average, scoring needs one number per row.  Hashing works on all
characters of a text at once, so that its cost does not depend on how many different
words there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from playledger.llm.texts import map_texts

SPACE = 32
#: Row of the vector table for a word that repeats the one before it.
AGAIN = 0
# Odd multipliers that spread the bits of a hash.
STEP, SPREAD, WORD_SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1), np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Settings:
    buckets: int = 1 << 16
    width: int = 12
    shortest: int = 3
    longest: int = 5
    epochs: int = 8
    rate: float = 40.0
    seed: int = 11


def text_parts(text: bytes, settings: Settings) -> np.ndarray:
    """Rows of the vector table for every word of a text and for the character n-grams of each.

    N-grams take in the edges of a word, so those at its start and end differ from inner ones.
    """
    chars = np.frombuffer(f" {text.decode('utf-8', 'replace')} ".encode("utf-32-le"), "<u4").copy()
    space = (chars == SPACE) | ((chars >= 9) & (chars <= 13))
    chars[space] = SPACE
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    if not len(starts):
        return np.empty(0, np.int64)
    row = lambda mixed: (mixed >> 12) % settings.buckets
    found, grams = [], chars[:-1] * STEP + chars[1:]
    for n in range(3, settings.longest + 1):
        grams = grams[: len(chars) - n + 1] * STEP + chars[n - 1 :]
        inside = ~space[1:-1] if n == 3 else inside[:-1] & ~space[n - 2 : -1]
        mixed = grams * SPREAD
        if n == 3:
            # The three-character n-grams of a word, added up, tell it from others.
            words = np.add.reduceat(np.where(inside, mixed, 0), starts, dtype=np.uint64) * WORD_SPREAD
            found += [row(words >> 20), np.full(np.count_nonzero(words[1:] == words[:-1]), AGAIN)]
        if n >= settings.shortest:
            found.append(row(mixed[inside]))
    return np.concatenate(found).astype(np.int64)


def part_shares(docs: DataFrame, keep: list[str], settings: Settings) -> DataFrame:
    """``keep`` columns, ``parts`` (rows of the vector table as 32-bit integers) and ``shares`` (32-bit floats that sum to 1)."""

    def of(texts: list[bytes]) -> dict:
        rows, shares = [], []
        for text in texts:
            counts = np.bincount(text_parts(text, settings), minlength=settings.buckets)
            used = np.flatnonzero(counts)
            rows.append(used.astype("<i4").tobytes())
            shares.append((counts[used] / max(counts.sum(), 1)).astype("<f4").tobytes())
        return {"parts": rows, "shares": shares}

    return map_texts(docs, lambda: of, "parts binary, shares binary", keep)


@dataclass
class Model:
    settings: Settings
    #: For each row of the vector table, how far it moves the score towards label 1.
    pull: np.ndarray
    bias: float


def train(examples: list[tuple[bytes, bytes, int]], prior: float, settings: Settings = Settings()) -> Model:
    """Fit the classifier to (parts, shares, label) rows.

    ``prior`` is the share of label 1 among all labelled rows; the scores are set right for
    it where the examples hold the labels in another proportion.  Without examples of both
    labels every text scores ``prior``.
    """
    draw = np.random.default_rng(settings.seed)
    vectors = draw.uniform(-1, 1, (settings.buckets, settings.width)).astype(np.float32) / settings.width
    output, offset = np.zeros((settings.width, 2), np.float32), np.zeros(2, np.float32)
    data = [(np.frombuffer(p, "<i4"), np.frombuffer(s, "<f4"), y) for p, s, y in examples if p]
    share = sum(y for _, _, y in data) / max(len(data), 1)
    odds = lambda p: float(np.log(np.clip(p, 1e-3, 1 - 1e-3) / (1 - np.clip(p, 1e-3, 1 - 1e-3))))
    if share in (0, 1):
        return Model(settings, np.zeros(settings.buckets), odds(prior))
    steps, total = 0, settings.epochs * len(data)
    for _ in range(settings.epochs):
        for i in draw.permutation(len(data)):
            parts, shares, label = data[i]
            left = 1 - steps / total
            steps += 1
            mean = shares @ vectors[parts]
            raw = mean @ output + offset
            chance = np.exp(raw - raw.max())
            chance /= chance.sum()
            chance[label] -= 1
            back = output @ chance
            output -= 0.5 * left * np.outer(mean, chance)
            offset -= 0.05 * left * chance
            vectors[parts] -= settings.rate * left * np.outer(shares, back)
    towards = output[:, 1] - output[:, 0]
    return Model(settings, (vectors @ towards).astype(np.float64), float(offset[1] - offset[0]) + odds(prior) - odds(share))


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1, higher where label 1 is likelier) of every whole text.

    Null and empty texts have nothing to average and get the score of the bias alone.
    """

    def of(texts: list[bytes]) -> dict:
        parts = [text_parts(text, model.settings) for text in texts]
        raw = np.array([model.pull[p].sum() / max(len(p), 1) for p in parts]) + model.bias
        return {"score": 1 / (1 + np.exp(-np.clip(raw, -500, 500)))}

    return map_texts(docs, lambda: of, "score double", keep)
