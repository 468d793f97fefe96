"""Token alignment against a walk over both token lists, with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm import alignment

sorted_ends = st.sets(st.integers(0, 300)).map(lambda s: np.array(sorted(s), np.int64))


@given(sorted_ends, sorted_ends)
def test_common_ends_are_the_intersection(a, b):
    rank_a, rank_b = alignment.common_ends(a, b)
    assert a[rank_a].tolist() == b[rank_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def groups(text, a_side, b_side):
    """The groups of a text, found by always taking the next token of the side that lags behind."""
    letters = alignment.byte_letters()
    coded = a_side.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in token)) for i, token in zip(coded.ids, coded.tokens)]
    b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text)]
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
        return []
    found, at_a, at_b, a, b = [([], [])], 0, 0, a[::-1], b[::-1]
    while a or b:
        side, tokens = (0, a) if at_a <= at_b else (1, b)
        i, token = tokens.pop()
        at_a, at_b = at_a + len(token) * (side == 0), at_b + len(token) * (side == 1)
        found[-1][side].append(i)
        if at_a == at_b and (a or b):
            found.append(([], []))
    return found


def test_alignment_equals_a_walk(odd_documents, tokenizer):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    a_side, b_side = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_side.encode_special_tokens = True
    known = {r["text"] or "": None for r in odd_documents.select("text").collect()}
    known = {text: groups(text, a_side, b_side) for text in known}
    links = {text: [(x, y) for xs, ys in found for x in xs for y in ys] for text, found in known.items()}
    docs = Counter(link for r in odd_documents.select("text").collect() for link in set(links[r["text"] or ""]))
    most = Counter()
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    for frequent in (1_000_000, 20):  # with 20, nearly all pairs are joined instead of looked up
        rows = alignment.align_tokens(odd_documents, *files, ["doc_id", "text", "score"], frequent).collect()
        assert len(rows) == odd_documents.count()
        for row in rows:
            found, of = known[row["text"] or ""], links[row["text"] or ""]
            written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in found)
            assert row["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if written else "")
            assert (row["n_a"], row["n_b"]) == (sum(len(xs) for xs, _ in found), sum(len(ys) for _, ys in found))
            assert (row["n_groups"], row["n_links"]) == (len(found), len(of))
            assert row["count_sum"] == sum(docs[link] for link in of)
            assert row["n_best"] == sum(docs[link] == most[link[0]] for link in of)


def test_no_documents(no_documents, tokenizer):
    assert alignment.align_tokens(no_documents, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), ["doc_id"]).count() == 0
