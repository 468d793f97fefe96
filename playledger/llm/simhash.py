"""SimHash near-copies: fingerprints, and groups linked at a few differing bits.

Comparing every pair of fingerprints is out of the question.  The bits are dealt into
parts, and two fingerprints that differ in at most ``k`` of all bits must, for any
thresholds whose sum is ``k`` minus the number of parts plus one, differ in at most
the threshold in at least one part (a threshold of -1 rules a part out).  So every
fingerprint looks itself up in each part by its own value and by the values within
that part's threshold.  Bits that tend to agree share a part, and each fingerprint
gets the thresholds that promise it the fewest lookups and candidates: a crowded value
in one part moves the search into the others.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import TextFunction, free_name, map_texts, row_key
from playledger.operators.graph import connected_components
from playledger.session import checkpointed

BITS = 64


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of words with A-Z in lower case, repeats included; a text with
    fewer words is one shingle, and a text without words has fingerprint 0.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int) -> DataFrame:
    """``keep`` columns and ``fingerprint`` (the 64 bits as a signed long) of every whole text; null counts as empty."""

    def make() -> TextFunction:
        return lambda texts: {"fingerprint": [text_fingerprint(t, shingle_words) for t in texts]}

    return map_texts(docs, make, "fingerprint long", keep)


def bit_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """The bit positions of each part, of about equal size, with correlated bits together."""
    import numpy as np
    import pandas as pd

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for frame in frames:
            bits = np.unpackbits(frame["fp"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = np.hstack([np.ones((len(bits), 1)), bits])
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel()})

    rows = prints.mapInPandas(products, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    m = np.zeros((BITS + 1) ** 2)
    for row in rows:
        m[row["cell"]] = row["n"]
    m = m.reshape(BITS + 1, BITS + 1) / max(m[0], 1)
    mean = m[0, 1:]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    alike = np.abs(m[1:, 1:] - np.outer(mean, mean)) / np.outer(spread, spread)
    left, dealt = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        part = [max(left, key=lambda b: (sum(alike[b, x] for x in left), -b))]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: (sum(alike[b, x] for x in part), -b)))
            left.remove(part[-1])
        dealt.append(sorted(part))
    return dealt


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _masks(part: list[int], threshold: int) -> list[int]:
    """Bit masks that change at most ``threshold`` bits of a part, as signed longs, the empty one first."""
    changes = (bits for n in range(threshold + 1) for bits in itertools.combinations(part, n))
    return [_signed(sum(1 << b for b in bits)) for bits in changes]


def thresholds(crowds, averages: list[float], sizes: list[int], budget: int):
    """For every row of ``crowds`` the cheapest thresholds, one per part, that sum to ``budget``.

    ``crowds`` holds how many fingerprints have the row's own value in each part.
    Dynamic programming over the parts: ``cost[s]`` is the least cost of the parts so far
    with thresholds that sum to ``s``.  A threshold costs its lookups and the candidates
    they are likely to meet: the crowd of the own value, and an average crowd for each
    changed value.
    """
    import numpy as np

    n, parts = crowds.shape
    cost, picks = {0: np.zeros(n)}, []
    for i, size in enumerate(sizes):
        prices = {-1: np.zeros(n)}
        for t in range(budget + parts):
            changed = sum(math.comb(size, x) for x in range(1, t + 1))
            prices[t] = 1 + crowds[:, i] + changed * averages[i]
        best: dict[int, np.ndarray] = {}
        pick: dict[int, np.ndarray] = {}
        for (s, so_far), (t, price) in itertools.product(cost.items(), prices.items()):
            new = so_far + price
            better = new < best.get(s + t, np.inf)
            best[s + t] = np.where(better, new, best.get(s + t, np.inf))
            pick[s + t] = np.where(better, t, pick.get(s + t, 0))
        cost = best
        picks.append(pick)
    chosen = np.zeros((n, parts), dtype=np.int64)
    rest = np.full(n, budget)
    for i in reversed(range(parts)):
        for s in np.unique(rest):
            chosen[rest == s, i] = picks[i][int(s)][rest == s]
        rest = rest - chosen[:, i]
    return chosen


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) with src < dst: all pairs of the distinct fingerprints ``fp`` within ``max_bits`` bits."""
    import pandas as pd

    # Parts about as wide as the number of fingerprints needs to tell them apart.
    wide = max(1, math.ceil(math.log2(prints.count() + 1)))
    parts = min(max_bits + 1, max(2, BITS // wide))
    budget = max_bits - parts + 1
    dealt = bit_parts(prints, parts)
    bits_of = [_signed(sum(1 << b for b in part)) for part in dealt]
    own = lambda i: F.col("fp").bitwiseAND(F.lit(bits_of[i]))
    index = prints.select("fp", F.posexplode(F.array(*map(own, range(parts)))).alias("part", "value"))
    crowd = index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    seen = {r["part"]: r["n"] for r in crowd.groupBy("part").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("n")).collect()}
    # Most values are a single fingerprint's; only larger crowds are carried over to it.
    crowded = (
        index.join(crowd.where("n > 1"), ["part", "value"])
        .groupBy("fp")
        .agg(*[F.max(F.when(F.col("part") == i, F.col("n"))).alias(f"n{i}") for i in range(parts)])
    )
    crowds = prints.join(crowded, "fp", "left").na.fill(1, [f"n{i}" for i in range(parts)])
    names, sizes, averages = [f"t{i}" for i in range(parts)], [len(p) for p in dealt], [seen.get(i, 1.0) for i in range(parts)]

    def allocate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            chosen = thresholds(frame.iloc[:, 1:].to_numpy(dtype=float), averages, sizes, budget)
            yield pd.concat([frame[["fp"]], pd.DataFrame(chosen, columns=names)], axis=1)

    allotted = crowds.mapInPandas(allocate, "fp long, " + ", ".join(f"{t} int" for t in names))

    def lookups(i: int) -> Column:
        masks = F.array().cast("array<bigint>")
        for t in range(budget + parts):
            masks = F.when(F.col(names[i]) == t, F.expr(f"array({', '.join(f"bigint('{m}')" for m in _masks(dealt[i], t))})")).otherwise(masks)
        return F.transform(masks, lambda m: F.struct(F.lit(i).alias("part"), own(i).bitwiseXOR(m).alias("value")))

    asked = allotted.select(F.col("fp").alias("asks"), F.inline(F.concat(*map(lookups, range(parts)))))
    near = F.bit_count(F.col("asks").bitwiseXOR(F.col("fp"))) <= max_bits
    return (
        asked.join(index, ["part", "value"])
        .where((F.col("asks") != F.col("fp")) & near)
        .select(F.least("asks", "fp").alias("src"), F.greatest("asks", "fp").alias("dst"))
        .distinct()
    )


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, group): every distinct non-null ``fingerprint`` of ``prints`` and the smallest one reachable over links."""
    distinct = checkpointed(prints.select(F.col("fingerprint").alias("fp")).distinct())
    grouped = connected_components(distinct.select(F.col("fp").alias("id")), links(distinct, max_bits))
    return grouped.select(F.col("id").alias("fp"), F.col("label").alias("group"))


def near_copies(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (long) and component_id.

    Two documents belong together if a chain of documents leads from one to the other,
    each within ``max_bits`` bits of the next.  ``component_id`` is the smallest doc_id of
    the component, or null if it has none.  Empty and null texts share fingerprint 0;
    repeated rows stay.
    """
    prints = checkpointed(fingerprints(docs.select("doc_id", "text"), ["doc_id"], shingle_words))
    # Copies meet here first, so the search and the joins see each fingerprint once.
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = fingerprint_groups(prints, max_bits)
    named = first.join(groups, first["fingerprint"] == groups["fp"]).select("fp", "group", "first")
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "group").select("fp", "component_id")
    return prints.join(names, prints["fingerprint"] == names["fp"]).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with one row left of each group of near-copies: the one with the smallest doc_id.

    Rows that share that doc_id are told apart by a hash of the whole row; of identical
    rows one stays.  A group without any doc_id keeps one row too.
    """
    row, copies = free_name(docs, "_row"), free_name(docs, "_copies")
    marked = docs.withColumn(row, row_key(docs))
    prints = checkpointed(fingerprints(marked, ["doc_id", row], shingle_words))
    groups = fingerprint_groups(prints, max_bits)
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row)
    best = prints.groupBy("fingerprint").agg(F.min(key).alias("best"))
    winners = best.join(groups, best["fingerprint"] == groups["fp"]).groupBy("group").agg(F.min("best").alias("best"))
    count = prints.groupBy(row).agg(F.count(F.lit(1)).alias(copies))
    kept = marked.join(checkpointed(winners.select(F.col(f"best.{row}")).join(count, row)), row)
    once = kept.where(F.col(copies) == 1).select(*docs.columns)
    return once.unionByName(kept.where(F.col(copies) > 1).dropDuplicates([row]).select(*docs.columns))
