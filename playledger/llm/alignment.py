"""Aligning the tokens that two tokenizers cut a text into.

Both lists of token ends are sorted byte offsets into the same text.  Every end of the
shorter list gallops into the longer one; ends found there cut the text into groups, and
the differences of their ranks say which tokens of either side a group holds.  All texts
of a batch are searched at once, laid end to end.

How telling a pair of token ids is depends on the number of documents that link it, over
the whole corpus.  Pairs are counted per task before they are shuffled.  Frequent pairs, of
which there can only be so many, are then looked up in place; the rare rest is joined.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.pieces import SPACE
from playledger.llm.texts import map_texts
from playledger.session import new_work_dir

#: How byte-level tokenizers split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: At most so many pairs are looked up in place: those that make up at least this part of all entries.
FREQUENT_PAIRS = 1_500_000
# Pairs that a counting task holds before it merges or hands them on.
HELD_PAIRS = 4_000_000
SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Encodes texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        rules = json.loads(byte_level)
        vocabulary, letters = rules["model"]["vocab"], byte_letters()
        special = {t["content"] for t in rules["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in rules["model"]["merges"]]
        order = [vocabulary[token] for token in merged]
        if order != sorted(order):
            raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
        # This library takes the vocabulary as it is, and encodes several times faster.
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(SPACE, " ").encode()
        self.bytes_b = [piece(i) for i in range(b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Each id as it is written inside a group and at the end of a side.
        ids = lambda tokens, end: [f"{i}{end}" for i in range(len(tokens))]
        self.written = ids(self.bytes_a, ",") + ids(self.bytes_a, "|") + ids(self.bytes_b, ",") + ids(self.bytes_b, ";")

    def encode(self, texts: list[bytes]) -> list[tuple[list[int], list[int]]]:
        """The ids of each text by A (after a space) and by B; none where either doesn't spell the text."""
        known = [t.decode("utf-8", "replace") for t in texts]
        found = []
        for raw, text, b in zip(texts, known, self.b.encode(known, num_threads=1)):
            a = self.a.encode_ordinary(" " + text) if raw else []
            spelled = all(b"".join(map(tokens.__getitem__, ids)) == b" " + raw for tokens, ids in ((self.bytes_a, a), (self.bytes_b, b)))
            found.append((a, b) if spelled else ([], []))
        return found


@functools.lru_cache(maxsize=1)
def _tokenizers(byte_level: bytes, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def gallop(keys: np.ndarray, into: np.ndarray) -> np.ndarray:
    """How many values of ``into`` are less than each key; both are sorted.

    Each key starts where the lengths of the lists suggest, doubles its steps until the
    place is passed on both sides, and halves what lies between.
    """
    size, step = len(into), 1
    low = np.arange(len(keys)) * size // max(len(keys), 1)
    high, moving = low.copy(), np.arange(len(keys))
    while len(moving):
        left, right, key = low[moving], high[moving], keys[moving]
        before = (left > 0) & (into[left - 1] >= key)
        after = (right < size) & (into[np.minimum(right, size - 1)] < key)
        high[moving[before]], low[moving[before]] = left[before], np.maximum(left[before] - step, 0)
        low[moving[after]], high[moving[after]] = right[after], np.minimum(right[after] + step, size)
        moving = moving[before | after]
        step *= 2
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        less = into[middle] < keys[open_]
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranks in ``a`` and in ``b`` of the ends that both hold."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = gallop(a, b)
    found = np.flatnonzero(b[np.minimum(at, len(b) - 1)] == a)
    return found, at[found]


def align(pair: TokenPair, texts: list[bytes]) -> dict[str, list]:
    """For each text the summary columns, and its linked id pairs (A id in the upper 32 bits) with their numbers of links."""
    coded = pair.encode(texts)
    a, b = (np.array([i for ids in side for i in ids], np.int64) for side in zip(*coded))
    rank_a, rank_b = common_ends(pair.sizes_a[a].cumsum(), pair.sizes_b[b].cumsum())
    in_a, in_b = np.diff(rank_a, prepend=-1), np.diff(rank_b, prepend=-1)
    group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)
    # Every A token meets all B tokens of its group.
    meets = in_b[group_a]
    first = (rank_b - in_b + 1)[group_a] - (meets.cumsum() - meets)
    links = np.repeat(a << 32, meets) | b[np.arange(meets.sum()) + np.repeat(first, meets)]
    # The groups as text: the A ids of a group, then its B ids.
    order = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[rank_a] = last_b[rank_b] = 1
    order[np.arange(len(a)) + (rank_b - in_b + 1)[group_a]] = a + last_a * len(pair.bytes_a)
    order[np.arange(len(b)) + (rank_a + 1)[group_b]] = b + last_b * len(pair.bytes_b) + 2 * len(pair.bytes_a)

    out: dict[str, list] = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times")}
    ends_a, ends_b = (np.cumsum([0, *map(len, side)]) for side in zip(*coded))
    ends_groups, ends_links = np.searchsorted(rank_a, ends_a), np.concatenate([[0], meets.cumsum()])[ends_a]
    ends = np.stack([ends_a, ends_b, ends_groups, ends_links])
    for (a0, b0, _, l0), (a1, b1, _, l1), sizes in zip(ends.T, ends.T[1:], np.diff(ends).T.tolist()):
        for name, size in zip(out, sizes):
            out[name].append(size)
        written = "".join(map(pair.written.__getitem__, order[a0 + b0 : a1 + b1].tolist()))[:-1]
        out["groups_sha256"].append(hashlib.sha256(written.encode()).hexdigest() if written else "")
        pairs, times = np.unique(links[l0:l1], return_counts=True)
        out["pairs"].append(pairs.astype("<i8").tobytes())
        out["times"].append(times.astype("<i4").tobytes())
    return out


def _documents_per_pair(aligned: DataFrame) -> DataFrame:
    """pair and docs: how many documents link each pair of ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = lambda: pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])
        pairs, docs = none = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8"))
            if sum(map(len, waiting)) > HELD_PAIRS:
                pairs, docs = _merged(pairs, docs, waiting)
                waiting = []
                if len(pairs) > HELD_PAIRS // 2:
                    yield send()
                    pairs, docs = none
        pairs, docs = _merged(pairs, docs, waiting)
        yield send()

    return aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def _merged(pairs: np.ndarray, docs: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of pairs with one more document for each pair in ``more``."""
    new, times = np.unique(np.concatenate([pairs[:0], *more]), return_counts=True)
    every, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
    return every, np.bincount(at, np.concatenate([docs, times]), len(every)).astype(np.int64)


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, keep: list[str], frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers line up in every whole text.

    ``byte_level`` is the content of a byte-level BPE file of the tokenizers library, which
    encodes a space and the text; ``pieces`` is a SentencePiece model, which adds that space
    itself.  Offsets where tokens of both end cut them into groups, and all tokens of a
    group are linked across the sides.  Returns the ``keep`` columns, and as long unless said
    otherwise:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links of the text
    * ``groups_sha256``: a digest (string) of its groups, written as ``a1,a2|b1;a3|b2,b3``
    * ``n_best``: links for whose first id no other pair occurs in more documents
    * ``count_sum``: documents that hold the pair of a link, summed over links

    Texts that are null, empty or not spelled exactly by both tokenizers (such as invalid
    UTF-8, or those with a piece's sign for a space) have zeros and an empty digest.
    Repeated rows count as documents of their own.  ``frequent`` bounds the pairs that
    are broadcast; it changes no result.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "alignment")
    row, kept = "_row", [f"_kept{i}" for i in range(len(keep))]
    found = map_texts(
        docs.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(keep, kept)], F.col("text")),
        lambda: lambda texts: align(_tokenizers(byte_level, pieces), texts),
        SUMMARY + ", pairs binary, times binary",
        kept,
    )
    found.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")

    counted = _documents_per_pair(aligned)
    counted.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # One row for each id of the first vocabulary at most.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("highest"))
    pairs = counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    entries = counts.agg(F.sum("docs")).first()[0] or 0
    # Each of these has at least one in ``frequent`` of all entries, so there can't be more than that.
    often = F.col("docs") * frequent >= entries
    table = pairs.where(often).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "docs", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, docs, best = known.value
        for batch in batches:
            best_links, sums, rare, times = [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for p, t in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                p, t = np.frombuffer(p, "<i8"), np.frombuffer(t, "<i4").astype(np.int64)
                at = np.searchsorted(pair, p)
                hit = at < len(pair)
                hit[hit] = pair[at[hit]] == p[hit]
                best_links.append(int(t[hit] @ best[at[hit]]))
                sums.append(int(t[hit] @ docs[at[hit]]))
                rare.append(p[~hit])
                times.append(t[~hit])
            ends = pa.array(np.cumsum(list(map(len, rare))), pa.int32())
            links = pa.StructArray.from_arrays([np.concatenate(rare), np.concatenate(times)], names=["pair", "times"])
            columns = [batch.column(0), pa.array(best_links, pa.int64()), pa.array(sums, pa.int64()), pa.ListArray.from_arrays(ends, links)]
            yield pa.RecordBatch.from_arrays(columns, names=[row, "n_best", "count_sum", "rare"])

    schema = f"{row} long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"
    aligned.select(row, "pairs", "times").mapInArrow(look_up, schema).write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")
    rare = sums.select(row, F.explode("rare").alias("of")).select(row, "of.*").join(pairs.where(~often), "pair")
    rest = rare.select(row, (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum"))
    whole = sums.drop("rare").unionByName(rest).groupBy(row).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    names = [F.col(k).alias(c) for k, c in zip(kept, keep)]
    summary = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.drop("pairs", "times").join(whole, row).select(*names, *summary)
