"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from playledger.llm import simhash

from .conftest import prose


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [words[i : i + size] for i in range(len(words) - size + 1)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list, prints: list[int], bits: int) -> list:
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    best = {g: min((x for x, h in zip(ids, group) if h == g and x is not None), default=None) for g in group}
    return [best[g] for g in group]


def test_odd_rows_group_as_all_pairs_do(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    want = sorted(zip((r["doc_id"] for r in rows), prints, plain_components([r["doc_id"] for r in rows], prints, 2)), key=str)
    found = simhash.near_copies(odd_documents, 3, 2).collect()
    assert sorted(((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in found), key=str) == want


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_are_all_close_pairs(spark, bits):
    draw = random.Random(bits)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):  # crowds around each value, near and just too far
        values |= {value ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for _ in range(8)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"), bits).collect()
    want = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= bits}
    assert {(r["src"], r["dst"]) for r in found} == want and len(found) == len(want)


def test_thresholds_are_the_cheapest_that_sum_up():
    crowds = np.array([[1.0, 1, 1], [5000, 1, 1], [5000, 5000, 1]])
    chosen = simhash.thresholds(crowds, [1.0, 1.0, 1.0], [21, 21, 22], 0)
    assert chosen.sum(axis=1).tolist() == [0, 0, 0]
    assert chosen[0].tolist() == [0, 0, 0] and chosen[1][0] == -1 and chosen[2].tolist() == [-1, -1, 2]


def test_one_row_of_each_group_stays(spark, odd_documents, no_documents):
    kept = simhash.drop_near_copies(odd_documents, 3, 2)
    assert kept.columns == odd_documents.columns
    groups = {r["component_id"] for r in simhash.near_copies(odd_documents, 3, 2).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(groups)
    assert simhash.drop_near_copies(no_documents, 3, 2).count() == 0
    assert simhash.near_copies(no_documents, 3, 2).count() == 0


def test_a_changed_word_keeps_a_long_text_in_its_group(spark):
    text = prose(3, 3000)
    rows = [(1, text), (2, text.replace(" ba ", " bo ", 1)), (3, prose(4, 3000))]
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()}
    assert found == {1: 1, 2: 1, 3: 3}
