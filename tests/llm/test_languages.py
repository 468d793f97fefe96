"""Language codes, and how well held-out texts are named."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import languages

# Syllables of made-up languages.
SOUNDS = {"aa": "ka lo mi tu", "bb": "schen ber ung der", "cc": "eau que tré on", "dd": "ción ado ñez el"}


def sentence(draw, language):
    return " ".join("".join(draw.choices(SOUNDS[language].split(), k=draw.randint(1, 3))) for _ in range(draw.randint(3, 40)))


@pytest.fixture(scope="module")
def spoken(spark):
    draw = random.Random(4)
    rows = [(i, sentence(draw, name), name) for i, name in enumerate(draw.choices(list(SOUNDS), [70, 20, 8, 2], k=800))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 30])
def test_codewords_lie_apart(count):
    codes = languages.codewords(count)
    apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(apart) >= codes.shape[1] * (0.25 if count > 6 else 0.5)
    assert np.array_equal(codes, languages.codewords(count))


def test_wrong_bits_are_corrected():
    codes = languages.codewords(6)
    model = languages.Model(list("abcdef"), codes, None, None, np.ones(codes.shape))
    damaged = 4.0 * codes
    damaged[:, :7] *= -1  # 31 bits, 16 of which differ between any two languages
    assert model.chances(damaged).argmax(axis=1).tolist() == list(range(6))


def test_held_out_texts(spoken):
    model = languages.fit(spoken, F.col("doc_id") % 2 == 0, per_language=100)
    assert model.languages == sorted(SOUNDS)
    rows = languages.name_languages(spoken, model, ["doc_id", "lang"]).where("doc_id % 2 = 1").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98
    assert all(0 <= r["score"] <= 1 and r["ambiguous"] == (r["score"] < languages.CLEAR) for r in rows)


def test_odd_texts(spoken, odd_documents, no_documents):
    model = languages.fit(spoken, F.lit(True), per_language=20)
    rows = languages.name_languages(odd_documents, model, ["text"]).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        unknown = not any(c.isalpha() for c in row["text"] or "")
        assert (row["lang_pred"] == languages.UNKNOWN) == unknown and (row["score"] == 0) == unknown
    none = languages.fit(no_documents, F.lit(True), per_language=20)
    assert {r["lang_pred"] for r in languages.name_languages(odd_documents, none, ["doc_id"]).collect()} == {languages.UNKNOWN}
    assert languages.name_languages(no_documents, model, ["doc_id"]).count() == 0
