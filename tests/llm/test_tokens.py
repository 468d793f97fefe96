"""Encoding and counting against the libraries that define the tokens."""

from __future__ import annotations

import random

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playledger.llm import pieces, token_counts
from playledger.llm.texts import SLICE_BYTES, SLICE_ROWS, WordMemory, slices


def test_pieces_equal_the_library(spark, odd_documents, odd_texts, tokenizer):
    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.encode_texts(odd_documents, model, ["doc_id", "text"]).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        ids = library.encode(row["text"] or "")
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)


def test_digest_of_ids(spark):
    row = spark.createDataFrame([([1, 22, 3],), ([],)], "ids array<int>").select(
        pieces.ids_digest() == F.sha2(F.when(F.size("ids") > 0, "1,22,3").otherwise(""), 256)
    )
    assert [r[0] for r in row.collect()] == [True, True]


def test_any_text_cuts_as_the_library_does(tokenizer):
    model = tokenizer("piece_bpe_32k.model")
    encoder = pieces.PieceEncoder(model)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("abcdehlinorst  .'▁\nüß漢é1-"), max_size=60) | st.text(st.characters(exclude_categories=["Cs"]), max_size=30))
    def check(text):
        raw = text.encode()
        chunks = pieces.CHUNK.findall(b" " + raw.replace("▁".encode(), b" ")) if raw else []
        joined = b"".join(map(encoder.encode, chunks))
        assert [int.from_bytes(joined[i : i + 4], "little") for i in range(0, len(joined), 4)] == encoder.processor.encode(text)

    check()


def test_new_words_are_cut_without_merging(tokenizer, monkeypatch):
    encoder = pieces.PieceEncoder(tokenizer("piece_bpe_32k.model"))
    monkeypatch.setattr(encoder, "merge", None)
    text = "unforeseeably interwoven thistledown"
    assert [encoder.processor.piece_to_id(p) for word in text.split() for p in encoder.cut("▁" + word)] == encoder.processor.encode(text)


def test_texts_share_their_chunks(tokenizer):
    encoder = pieces.PieceEncoder(tokenizer("piece_bpe_32k.model"))
    texts = [" thistledown漢 é\n".encode() * 3, b"", b" thistledown", b"\n", " 漢".encode()]
    chunks, bounds = encoder.chunks(texts)
    assert [b"".join(chunks[a:b].to_pylist()) for a, b in zip(bounds, bounds[1:])] == texts
    # The sign after a word is no part of it, so that the word is the same in all texts.
    assert chunks.to_pylist().count(b" thistledown") == 4 and len(chunks.dictionary) < len(chunks) / 2


def test_long_texts_are_not_held_together():
    texts = [b"x" * (SLICE_BYTES // 2), None, b"y" * (SLICE_BYTES // 2), b"z" * 2 * SLICE_BYTES, b"", b"one"] + [b"short"] * SLICE_ROWS
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts}).slice(1)
    parts = [*slices(batch, 1)]
    assert [p.num_rows for p in parts] == [2, 1, SLICE_ROWS, 2]
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist() and [*slices(batch.slice(0, 0), 1)] == []


def test_neighbours_stay_apart_as_merging_leaves_them(tokenizer):
    encoder = pieces.PieceEncoder(tokenizer("piece_bpe_32k.model"))
    draw, known = random.Random(5), sorted(encoder.code)
    alike = [p for p in known if len(set(p)) == 1 and len(p) > 1]
    pairs = [(draw.choice(known), draw.choice(known)) for _ in range(5000)] + [(a, b) for a in alike for b in alike]
    merged = [encoder.merge(a + b)[0] == [a, b] for a, b in pairs]
    assert {*merged} == {True, False}
    assert [encoder.stay_apart(pair) for pair in pairs] == merged
    encoder.unordered = set(known)
    assert [encoder.stay_apart(pair) for pair in pairs] == merged


def test_words_in_use_are_not_forgotten():
    found = []
    memory = WordMemory(lambda word: found.append(word) or len(word), most=10)
    for i in range(100):
        assert memory["often"] == 5 and memory[f"once{i}"] == len(f"once{i}")
        assert len(memory) + len(memory.older) <= 10
    assert found.count("often") == 1


def test_counts_equal_the_library(odd_documents, tokenizer):
    rules = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(rules.decode())
    for row in token_counts.count_tokens(odd_documents, rules, ["text"]).collect():
        text = row["text"] or ""
        assert row["n_bytes"] == len(text.encode())
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)


def test_empty_tables(no_documents, tokenizer):
    assert pieces.encode_texts(no_documents, tokenizer("piece_bpe_32k.model"), ["doc_id"]).count() == 0
    assert token_counts.count_tokens(no_documents, tokenizer("word_bpe_49k.json"), ["doc_id"]).count() == 0
