"""Naming the language of a text with error-correcting output codes.

Every language gets a codeword of bits, far from all others.  For each bit a binary
classifier on character n-grams learns which side a text's language is on.  A text gets
the language whose codeword its bits lose least against, where each bit counts by how
well it tells that language; a few wrong bits don't change the answer.  A second
codeword almost as near marks the text as ambiguous.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import map_texts

UNKNOWN = "und"
BUCKETS_LOG2 = 14
SPACE = 32
STEP, SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)
#: A text is ambiguous if its language is less likely than this.
CLEAR = 0.9


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(text: bytes) -> np.ndarray | None:
    """Hashed counts of the one- to three-character n-grams of a text's words; None without a letter."""
    chars = np.frombuffer(f" {text.decode('utf-8', 'replace').lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[chars]
    if not letter.any():
        return None
    # A single space between words stands for everything that isn't a letter.
    used = letter.copy()
    used[:-1] |= letter[1:]
    used[-1] = True
    chars = np.where(letter, chars, SPACE)[used]
    grams, found = np.zeros_like(chars), []
    for n in range(1, 4):
        grams = grams[: len(chars) - n + 1] * STEP + chars[n - 1 :]
        found.append((grams + np.uint32(n)) * SPREAD >> np.uint32(32 - BUCKETS_LOG2))
    return np.bincount(np.concatenate(found), minlength=1 << BUCKETS_LOG2)


def _unit(counts: np.ndarray) -> np.ndarray:
    """Counts damped by their root, at length 1."""
    damped = np.sqrt(counts)
    return damped / np.linalg.norm(damped)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of -1 and 1 per language: all ways to part up to six languages in two, or else the best of random codes."""
    if languages <= 6:
        columns = range(1, 1 << max(languages - 1, 0))
        return np.array([[1 if i and c >> (i - 1) & 1 else -1 for c in columns] for i in range(languages)]).reshape(languages, len(columns))
    draw = np.random.default_rng(seed)
    bits = 12 * int(np.ceil(np.log2(languages)))
    codes = [draw.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return max(codes, key=lambda c: bits - (c @ c.T - 2 * bits * np.eye(languages, dtype=int)).max())


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    #: A row per n-gram bucket and a column per bit.
    pull: np.ndarray
    bias: np.ndarray
    #: How much a bit counts for a language.
    trust: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """For each row of bit margins the chance of every language."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None])
        raw = -(loss * self.trust).sum(axis=2)
        chance = np.exp(raw - raw.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)


def train(examples: list[tuple[bytes, bytes, str]], epochs: int = 12, rate: float = 6.0, seed: int = 3) -> Model:
    """Learn the bits from (n-gram buckets, weights, language) rows by stochastic gradient descent."""
    languages = sorted({e[2] for e in examples})
    codes = codewords(len(languages))
    pull, bias = np.zeros((1 << BUCKETS_LOG2, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    data = [(np.frombuffer(b, "<i4"), np.frombuffer(w, "<f4"), languages.index(name)) for b, w, name in examples]
    per_language = np.bincount([y for _, _, y in data], minlength=len(languages))
    draw = np.random.default_rng(seed)
    for epoch in range(epochs):
        for i in draw.permutation(len(data)):
            buckets, weights, y = data[i]
            margin = weights @ pull[buckets] + bias
            # Every language has the same say, however many examples it has.
            back = codes[y] / (1 + np.exp(codes[y] * margin)) * (rate * (1 - epoch / epochs) * per_language.min() / per_language[y])
            pull[buckets] += np.outer(weights, back).astype(np.float32)
            bias += 0.1 * back.astype(np.float32)
    right = np.zeros(codes.shape)
    for buckets, weights, y in data:
        right[y] += (weights @ pull[buckets] + bias) * codes[y] > 0
    # A bit that guesses a language no better than chance says nothing of it.
    sure = np.clip(2 * right / np.maximum(per_language, 1)[:, None] - 1, 0.01, None)
    return Model(languages, codes, pull, bias, sure / sure.mean(axis=1, keepdims=True) if sure.size else sure)


def labelled_ngrams(docs: DataFrame, learn: Column, per_language: int) -> DataFrame:
    """n-grams and lang of about ``per_language`` documents for each language, chosen by a hash of their ids.

    ``learn`` says which rows may be used; those without a language are left out.
    """
    usable = docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    share = usable.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # One row per language.
    chosen = usable.join(F.broadcast(share), "lang").where(place < F.col("_share"))

    def of(texts: list[bytes]) -> dict:
        buckets, weights = [], []
        for counts in map(ngram_counts, texts):
            used = np.flatnonzero(counts) if counts is not None else np.empty(0, int)
            buckets.append(used.astype("<i4").tobytes())
            weights.append(_unit(counts)[used].astype("<f4").tobytes() if len(used) else b"")
        return {"buckets": buckets, "weights": weights}

    return map_texts(chosen, lambda: of, "buckets binary, weights binary", ["lang"]).where(F.length("buckets") > 0)


def fit(docs: DataFrame, learn: Column, per_language: int) -> Model:
    """A model of the languages in ``docs``, learned from up to about ``per_language`` documents of each."""
    rows = labelled_ngrams(docs, learn, per_language).toLocalIterator()
    return train(sorted((bytes(r["buckets"]), bytes(r["weights"]), r["lang"]) for r in rows))


def name_languages(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``lang_pred``, ``score`` (0 to 1: how likely it is) and ``ambiguous`` of every whole text.

    Texts that are null or have no letter get ``und``, the score 0 and count as ambiguous,
    and so do all texts if the model knows no language.  Every row stands for itself, so
    repeated rows get equal answers.
    """

    def of(texts: list[bytes]) -> dict:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        counts = {i: c for i, c in enumerate(map(ngram_counts, texts)) if c is not None}
        if counts and model.languages:
            margins = np.array([_unit(c).astype(np.float32) @ model.pull for c in counts.values()]) + model.bias
            chances = model.chances(margins)
            for i, best, chance in zip(counts, chances.argmax(axis=1), chances.max(axis=1)):
                names[i], scores[i] = model.languages[best], chance
        return {"lang_pred": names, "score": scores, "ambiguous": scores < CLEAR}

    return map_texts(docs, lambda: of, "lang_pred string, score double, ambiguous boolean", keep)
