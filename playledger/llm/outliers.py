"""Base rules for text quality, and robust outliers among the texts that pass them.

Each passing text becomes a short vector of transformed statistics.  For every language
and source, the minimum-covariance-determinant estimate describes what is usual: the
mean and covariance of that three quarters of the texts whose covariance has the least
determinant.  Concentration steps find it: measure all texts' Mahalanobis distances,
keep the nearest three quarters, estimate anew, until the determinant stops falling.
Texts far from the centre by the final estimate are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import TextFunction, map_texts
from playledger.operators.joins import catalogue_join, fits_broadcast
from playledger.session import checkpointed

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Transformed statistics, and the spread below which differences don't matter.
TRAITS = {"size": 0.5, "word_length": 0.05, "symbols": 0.05, "capitals": 0.05, "marks": 0.05, "variety": 0.05, "repeats": 0.1}
CHI_SQUARE_MEDIAN = len(TRAITS) * (1 - 2 / (9 * len(TRAITS))) ** 3
ENOUGH = 75  # nearest rows from which on a pool's own spread counts in full
PAIRS = [(i, j) for i in range(len(TRAITS)) for j in range(i, len(TRAITS))]

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
INSIDE = bytes(range(0x80, 0xC0))  # bytes inside a character's UTF-8 form


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """COUNTS of one text, then the values of TRAITS."""
    words = text.split()
    n, chars = len(words), len(text.translate(None, SPACE + INSIDE))
    if not n:
        return (0,) * (len(COUNTS) + len(TRAITS))
    share = lambda drop: ((len(text) - len(text.translate(None, drop))) / chars) ** 0.5
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    repeats = repeated_words(words)
    counts = (n, chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats)
    variety = np.log(len(set(words))) / np.log(n + 1)
    return (*counts, np.log(n), np.log(chars / n), share(SYMBOLS), share(CAPITALS), share(MARKS), variety, (repeats / n) ** 0.5)


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, COUNTS and TRAITS of every whole text; null counts as empty."""

    def make() -> TextFunction:
        return lambda texts: dict(zip([*COUNTS, *TRAITS], zip(*map(text_statistics, texts))))

    new = ", ".join([f"{c} long" for c in COUNTS] + [f"{t} double" for t in TRAITS])
    return map_texts(docs, make, new, keep)


def _pools(rows: DataFrame, least: int) -> DataFrame:
    """``rows`` with ``pool``, by which each is judged, and ``teaches``, the pools that it helps to describe.

    A source is judged by its own texts.  With fewer than ``least`` of them it is judged by
    all texts of its language, and a language with fewer than ``least`` by all texts.
    """
    name = lambda kind, *of: F.concat(F.lit(kind), F.to_json(F.struct(*of)))
    rows = rows.withColumn("_own", name("source", "lang", "source"))
    sized = rows.groupBy("_own", name("language", "lang").alias("_lang")).agg(F.count(F.lit(1)).alias("n"))
    spoken = sized.groupBy("_lang").agg(F.sum("n").alias("all"), F.min("n").alias("fewest"))
    common, everyone = F.col("all") >= least, F.lit("all")
    rare = not spoken.where(F.col("all") < least).isEmpty()
    pool = F.when(F.col("n") >= least, F.col("_own")).when(common, F.col("_lang")).otherwise(everyone)
    speaks = common & (F.col("fewest") < least)
    teaches = F.array_compact(F.array(F.when(F.col("n") >= least, F.col("_own")), F.when(speaks, F.col("_lang")), F.when(F.lit(rare), everyone)))
    named = checkpointed(sized.join(spoken, "_lang").select("_own", pool.alias("pool"), teaches.alias("teaches")))
    return catalogue_join(rows, named, ["_own"]).drop("_own")


def _distance() -> Column:
    """Squared Mahalanobis distance of a row to the estimate joined to it."""
    off = [F.col(t) - F.col(f"m{i}") for i, t in enumerate(TRAITS)]
    return reduce(add, [F.col(f"p{i}_{j}") * off[i] * off[j] * (1 if i == j else 2) for i, j in PAIRS])


ESTIMATE = ", ".join(
    ["pool string", "logdet double"] + [f"m{i} double" for i in range(len(TRAITS))] + [f"p{i}_{j} double" for i, j in PAIRS]
)


def _estimates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sums over a pool's nearest rows (``n``, ``s*`` and ``c*_*`` around ``m*``) to its estimate."""
    floor = np.diag(np.square(list(TRAITS.values())))
    k = len(TRAITS)
    for frame in frames:
        out = []
        for row in frame.to_dict("records"):
            shift = np.array([row[f"s{i}"] for i in range(k)]) / row["n"]
            cov = np.zeros((k, k))
            for i, j in PAIRS:
                cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] / row["n"]
            # Few rows can't tell how far texts vary, so less is read into small differences.
            cov = cov - np.outer(shift, shift) + floor * max(1, ENOUGH / row["n"])
            precision = np.linalg.inv(cov)
            made = {"pool": row["pool"], "logdet": np.linalg.slogdet(cov)[1]}
            made |= {f"m{i}": row[f"m{i}"] + shift[i] for i in range(k)} | {f"p{i}_{j}": precision[i, j] for i, j in PAIRS}
            out.append(made)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in ESTIMATE.split(", ")])


def covariance_estimates(rows: DataFrame, share: float = 0.75, tolerance: float = 0.01) -> DataFrame:
    """The minimum-covariance-determinant estimate of every ``pool`` of ``rows`` (ESTIMATE columns)."""
    # Start from medians and the spread of the middle two thirds.
    quantiles = rows.groupBy("pool").agg(*[F.percentile_approx(t, [0.16, 0.5, 0.84], 1000).alias(f"q{i}") for i, t in enumerate(TRAITS)])
    width = lambda i, least: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 2, F.lit(least))
    estimate = checkpointed(
        quantiles.select(
            "pool",
            F.lit(float("inf")).alias("logdet"),
            *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(len(TRAITS))],
            *[(1 / width(i, list(TRAITS.values())[i]) ** 2 if i == j else F.lit(0.0)).alias(f"p{i}_{j}") for i, j in PAIRS],
        )
    )
    # With few pools, every task gets all estimates, and a large pool's rows stay where they are.
    side = F.broadcast if fits_broadcast(estimate) else lambda df: df
    while True:
        measured = rows.join(side(estimate), "pool").withColumn("d", _distance())
        cut = measured.groupBy("pool").agg(F.percentile_approx("d", share, 1000).alias("cut"))
        off = [F.col(t) - F.col(f"m{i}") for i, t in enumerate(TRAITS)]
        sums = (
            measured.join(side(cut), "pool")
            .where(F.col("d") <= F.col("cut"))
            .groupBy("pool")
            .agg(
                F.count(F.lit(1)).alias("n"),
                *[F.first(f"m{i}").alias(f"m{i}") for i in range(len(TRAITS))],
                *[F.sum(off[i]).alias(f"s{i}") for i in range(len(TRAITS))],
                *[F.sum(off[i] * off[j]).alias(f"c{i}_{j}") for i, j in PAIRS],
            )
        )
        better = checkpointed(sums.mapInPandas(_estimates, ESTIMATE))
        fall = better.join(estimate.select("pool", F.col("logdet").alias("before")), "pool").agg(F.max(F.col("before") - F.col("logdet")))
        estimate = better
        if (fall.first()[0] or 0) <= tolerance:
            return estimate


def judge_quality(docs: DataFrame, farthest: float = 200.0, least: int = 100) -> DataFrame:
    """Per row of ``docs``: doc_id, COUNTS, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or if over half of its words
    lie in repeated three-word windows; null and empty texts do.  Of the others, those
    stay whose squared distance is at most ``farthest``, on a scale on which a pool's median
    is that of normal vectors.  Statistics of texts have long tails, so the limit is far
    beyond what normal vectors reach.
    A source with fewer than ``least`` passing texts is judged by the estimate over all
    passing texts of its language, and one of a language with fewer by that over all texts.
    Null languages and sources count as values of their own; repeated rows are judged and
    returned like others.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = checkpointed(measure(docs.select("doc_id", "lang", "source", "text"), ["doc_id", "lang", "source"]).withColumn("base_failed", failed))
    passing = checkpointed(_pools(rows.where(~F.col("base_failed")), least))
    teachers = passing.select(F.explode("teaches").alias("pool"), *TRAITS)
    estimate = covariance_estimates(teachers)
    side = F.broadcast if fits_broadcast(estimate) else lambda df: df
    middle = teachers.join(side(estimate), "pool").groupBy("pool").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("middle"))
    scaled = _distance() * CHI_SQUARE_MEDIAN / F.greatest("middle", F.lit(1.0))
    judged = passing.join(side(estimate), "pool").join(side(middle), "pool").withColumn("distance", scaled)
    shown = ["doc_id", *COUNTS, "base_failed", "distance"]
    return (
        judged.select(*shown)
        .unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")).select(*shown))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest))
    )
