"""Rows made up for these tests, odd ones included."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, _row int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    syllables = ["ba", "lo", "mi", "tra", "ven", "sol", "der", "ki", "pu", "ne"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return [
        None, "", " ", "\n\t ", "one", "Two words", "a  b\t\tc\n\n d", "▁▁a", "日本語のテキスト", "ΣΑΣ ΌΣΟΣ", "H̱ İ é É",
        "a\x1cb\x85c\xa0d", "<|endoftext|>a<|startoftext|> b", "<s> </s> <0x41>", "it's I'LL ''s", "!!!... ---", "\x00x", "👩‍👩‍👧 x",
        "x" * 3000, prose(1, 30_000), "ab " * 5000,
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Odd texts, repeated rows, null ids and columns whose names clash with those that jobs add."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"s{i % 4}", None, "x", "y", i) for i, t in enumerate(odd_texts)]
    rows += [rows[5], rows[5], rows[-2], (None, "Two words", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer():
    def read(name: str) -> bytes:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return read
