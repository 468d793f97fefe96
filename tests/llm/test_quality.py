"""Statistics, outliers and both classifiers on texts made up for the tests."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playledger.llm import labelled, outliers, subwords, toxicity

from .conftest import prose


def test_statistics_of_odd_texts(odd_texts):
    for text in odd_texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 3000 else {}
        repeated = {i + k for i, w in enumerate(windows) if seen.get(w, 0) > 1 for k in range(3)}
        got = outliers.text_statistics(text.encode())[:5]
        assert got[:4] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert len(windows) >= 3000 or got[4] == len(repeated)


def test_outliers_go_and_the_rest_stays(spark, odd_documents, no_documents):
    rows = [(i, prose(i, 200 + i), "en", "a" if i % 3 else None) for i in range(400)]
    rows += [(1000 + i, " ".join(w + "##$" for w in prose(i, 200).upper().split()), "en", "a") for i in range(40)]  # made-up junk
    rows += [(2000, "word " * 300, "en", "a"), (2001, None, None, None)]
    found = {r["doc_id"]: r for r in outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["kept"] for i in range(400)) and not any(found[1000 + i]["kept"] for i in range(40))
    assert found[2000]["base_failed"] and not found[2000]["kept"] and found[2001]["base_failed"]
    assert outliers.judge_quality(odd_documents).count() == odd_documents.count()
    assert outliers.judge_quality(no_documents).count() == 0


def test_new_sources_and_small_languages_are_judged_by_other_texts(spark):
    # Texts made up for the test: junk is in capitals and full of signs.
    junk = lambda i: " ".join(w + "##$" for w in prose(i, 200).upper().split())
    rows = [(i, prose(i, 150 + i), "en", "old") for i in range(300)] + [(1000 + i, junk(i), "en", "new") for i in range(60)]
    rows += [(2000 + i, prose(900 + i, 200), "xx", None) for i in range(5)] + [(3000, junk(1), "xx", None), (3001, junk(2), None, None)]
    kept = {r["doc_id"] for r in outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect() if r["kept"]}
    assert kept == {*range(300), *range(2000, 2005)}


def test_estimate_has_the_least_determinant_of_all_subsets(spark):
    draw = np.random.default_rng(3)
    traits, k = draw.normal(5, 1, (12, len(outliers.TRAITS))), len(outliers.TRAITS)
    traits[9:] += 30
    schema = "pool string, " + ", ".join(f"{t} double" for t in outliers.TRAITS)
    found = outliers.covariance_estimates(spark.createDataFrame([("p", *map(float, r)) for r in traits], schema)).first()
    floor = np.diag(np.square(list(outliers.TRAITS.values()))) * outliers.ENOUGH / 9
    size = lambda rows: np.linalg.slogdet(np.cov(traits[list(rows)].T, bias=True) + floor)[1]
    best = min(combinations(range(12), 9), key=size)
    assert found["logdet"] == pytest.approx(size(best)) and np.allclose([found[f"m{i}"] for i in range(k)], traits[list(best)].mean(axis=0))


def test_estimate_ignores_a_fifth_of_bad_rows(spark):
    draw = np.random.default_rng(1)
    good = draw.normal(5, 1, (800, len(outliers.TRAITS)))
    bad = draw.normal(40, 1, (200, len(outliers.TRAITS)))
    rows = [("p", *map(float, r)) for r in np.vstack([good, bad])]
    schema = "pool string, " + ", ".join(f"{t} double" for t in outliers.TRAITS)
    found = outliers.covariance_estimates(spark.createDataFrame(rows, schema)).first()
    assert all(abs(found[f"m{i}"] - 5) < 0.2 for i in range(len(outliers.TRAITS)))


@pytest.fixture(scope="module")
def labelled_texts(spark):
    """Made-up insults mark the toxic texts; capitals with marks the bad ones."""
    rows, labels = [], []
    for i in range(600):
        toxic, good, text = int(i % 4 == 0), int(i % 5 > 0), prose(i, 80)
        if toxic:
            words = text.split()
            words[10], words[40], words[60] = "grumbel", "zonkhead" if i % 8 else "z0nkh3ad", "flubber"
            text = " ".join(words)
        rows.append((i, text if good else " ".join(w.upper() + "!!" for w in text.split())))
        labels.append((i, good, toxic))
    labels += [(1, 0, 1), (None, 1, 1), (9999, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_classifier_on_held_out_rows(labelled_texts, odd_documents, no_documents):
    docs, labels = labelled_texts
    settings = subwords.Settings(epochs=4)
    sample = labelled.labelled_sample(docs, labels, "quality", labelled.fold("doc_id", 4) != 2, 150)
    assert sample.count() <= 300 and sample.where("doc_id = 1").count() == 0
    examples = [(bytes(r["parts"]), bytes(r["shares"]), r["label"]) for r in subwords.part_shares(sample, ["label"], settings).collect()]
    model = subwords.train(sorted(examples), 0.8, settings)
    held = subwords.score(docs.where(labelled.fold("doc_id", 4) == 2), model, ["doc_id"]).join(labels.where("doc_id != 1"), "doc_id").collect()
    assert np.mean([(r["score"] >= 0.7) == bool(r["quality"]) for r in held]) > 0.97
    odd = subwords.score(odd_documents, model, ["doc_id"]).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert subwords.score(no_documents, model, ["doc_id"]).count() == 0
    assert subwords.score(odd_documents, subwords.train([], 0.5), ["doc_id"]).first()["score"] == 0.5


def test_disguised_toxicity_on_held_out_rows(labelled_texts, odd_documents, no_documents):
    docs, labels = labelled_texts
    costs = toxicity.letter_costs(docs)
    model = toxicity.fit(labelled.labelled_sample(docs, labels, "toxic", labelled.fold("doc_id", 5) != 0, 400), costs)
    scored = toxicity.score(docs.where(labelled.fold("doc_id", 5) == 0), model, ["doc_id"]).join(labels.where("doc_id != 1"), "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["toxic"]) for r in scored]) > 0.97
    odd = toxicity.score(odd_documents, model, odd_documents.columns, "_toxicity").collect()
    assert len(odd) == odd_documents.count() and all(r["_toxicity"] < 0.5 for r in odd)
    assert toxicity.score(no_documents, model, ["doc_id"]).count() == 0


def test_readings_of_disguised_words(spark, labelled_texts):
    reader = toxicity.Restorer(toxicity.letter_costs(labelled_texts[0]))
    assert reader.decode("z0nkh3ad") == "zonkhead"
    assert reader.decode("f l u b b e r").replace(" ", "") == "flubber"
    assert reader.word(b"zzo" + b"n" * 5000 + b"khead") == "zonkhead"
    assert reader.spaced(b"f l u b b e r".split() * 100)[0].replace(" ", "") == "flubber" * 100
    assert reader.word("Solder,".encode()) == "solder" and reader.word(b"123") == "123"


def test_disguises_at_word_ends_in_short_runs_and_by_doubling(spark):
    # Made-up texts, in which the words to be restored are ordinary ones.
    texts = [(i, f"{prose(i, 60)} the idiot sat on an ass with a nazi and was blöd as an idiot is") for i in range(200)]
    reader = toxicity.Restorer(toxicity.letter_costs(spark.createDataFrame(texts, "doc_id long, text string")))
    readings = lambda word: reader.word(word.encode()).split()
    assert all("idiot" in readings(w) for w in ("!diot", "|diot,", "(!diot)", "iidiot", "idiot!"))
    assert "nazi" in readings("naz!") and readings("sat.") == ["sat"]
    assert reader.spaced(b"on a s s on".split()) == ["ass"]
    assert reader.spaced("so b l ö d is".encode().split()) == ["blöd"]


def test_words_that_cannot_hold_evidence_are_not_read(odd_texts):
    costs = np.random.default_rng(2).uniform(1, 6, (toxicity.SYMBOLS,) * 3)
    model = toxicity.Model(costs, {"abba": 2.0, "ab": 1.5, "baba": 3.0, "bö": 1.25, "aab": 4.0, "σας": 1.75, "a-b": 5.0, "abababababababab": 6.0})
    reader = toxicity.Reader(model)

    def by_every_word(text):
        words = text.split()
        spots = {reader.weigh(reader.restorer.word(w)) for w in words} | set(map(reader.weigh, reader.restorer.spaced(words)))
        top = sorted((e for e, _ in spots), reverse=True) or [0.0]
        return top[0], sum(top[1:3])

    # Letters and signs put together at random.
    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(st.sampled_from("aabbABöÖΣσας  \n.,!&_-'4@8İß\x1c\xa0𝒜"), max_size=40), max_size=4))
    def check(texts):
        raw = [t.encode() for t in texts]
        assert reader.strongest(raw) == [by_every_word(t) for t in raw]

    check()
    raw = [(t or "").encode() for t in odd_texts]
    assert reader.strongest(raw) == [by_every_word(t) for t in raw]
    reader.known.clear()
    assert reader.strongest([b"plain words, [Ordinary] ones and abba."]) == [(2.0, 0)] and [*reader.known] == ["abba."]


def test_parts_of_a_text_are_those_of_its_words():
    settings = subwords.Settings()
    parts = lambda text: sorted(subwords.text_parts(text.encode(), settings).tolist())
    assert parts("") == parts(" \n\t") == []
    assert parts("  one\ttwo\n é") == sorted(parts("one") + parts("two") + parts("é"))
    assert parts("one one") == sorted(2 * parts("one") + [subwords.AGAIN])
