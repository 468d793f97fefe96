"""Ready-made jobs and the pipeline over whole small tables, odd ones included, against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
from zlib import crc32

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playledger.llm import jobs
from playledger.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r["doc_id"], r["text"] or "") for r in read_table(spark, folder, "documents").collect()]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tokens(spark, folder, texts, tokenizer):
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer("piece_bpe_32k.model"))
    coded = [(i, library.encode(text)) for i, text in texts]
    expected = [(i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))) for i, ids in coded]
    assert rows(jobs.piece_round_trip(spark, folder)) == sorted(expected, key=repr)
    words = Tokenizer.from_str(tokenizer("word_bpe_49k.json").decode())
    counts = [(i, len(text.encode()), len(words.encode(text, add_special_tokens=False).ids)) for i, text in texts]
    assert rows(jobs.document_token_counts(spark, folder)) == sorted([(*c, c[2] > 2048) for c in counts], key=repr)


def test_quality_counts(spark, folder, texts):
    found = jobs.quality_outliers(spark, folder)
    expected = []
    for i, text in texts:
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 2000 else None
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        expected.append((i, *counts, None if repeated is None else len(repeated)))
    got = {(r["doc_id"], *tuple(r)[1:5]): r for r in found.collect()}
    for i, *counts, repeated in expected:
        row = got[(i, *counts)]
        assert repeated is None or row["n_repeat_words"] == repeated
        assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])


@pytest.mark.parametrize("job, folds, held, limit", [(jobs.quality_scores, 4, 2, 0.7), (jobs.toxicity_scores, 5, 0, 0.5), (jobs.document_languages, 4, 2, None)])
def test_scores_and_held_out_rows(spark, folder, texts, job, folds, held, limit):
    found = job(spark, folder).collect()
    assert sorted(repr(r["doc_id"]) for r in found) == sorted(repr(i) for i, _ in texts)
    for row in found:
        assert row["held_out"] == (row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % folds == held)
        assert 0 <= row["score"] <= 1
        assert limit is None or row["predicted"] == (row["score"] >= limit)


def test_nearest(spark, folder):
    vectors = {(r[0], tuple(r[1])) for r in jobs.topk.whole_vectors(read_table(spark, folder, "embeddings")).collect()}
    found = jobs.nearest_embeddings(spark, folder).collect()
    plain = []
    for query, a in vectors:
        if query % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), other) for other, b in vectors if other != query)[:10]
            plain += [(query, rank, other, -score) for rank, (score, other) in enumerate(scores, 1)]
    if len({i for i, _ in vectors}) == len(vectors):
        assert sorted(map(tuple, found)) == sorted(plain)


def test_pipeline(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_copies", "secrets", "mix", "tokens"]
    out = corpus_pipeline.run(spark, folder)
    assert out.count() > 0 and out.where(~F.col("intact")).count() == 0 and out.where(F.size("ids") != F.col("n_tokens")).count() == 0


def test_stages_take_further_columns(spark, folder):
    docs = read_table(spark, folder, "documents").withColumn("extra", F.create_map(F.lit("a"), F.col("source"))).withColumn("score", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count()
