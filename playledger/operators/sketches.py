"""Approximate aggregates with bounded memory per task.

* distinct listeners per day: Apache DataSketches HLL sketches (``hll_sketch_agg``),
  exact while a day has few listeners and about 0.8% relative error beyond, in a
  fixed few kilobytes per day;
* play-length quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter songs: Misra-Gries summaries built per partition in one scan and
  merged by a grouped sum (Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.timeparts import utc_date
from playledger.operators.star import filter_plays
from playledger.session import checkpointed


def daily_listener_sketches(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of non-empty userIds per UTC date.

    Sketches of several days (or of several loads of one day) merge with
    ``hll_union_agg``, so they can be stored and rolled up without the raw rows.
    """
    return (
        events.where((F.col("userId") != "") & F.col("ts").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("date"))
        .agg(F.hll_sketch_agg("userId", lg_k).alias("sketch"))
    )


def approx_daily_listeners(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty userIds per UTC date."""
    return daily_listener_sketches(events, lg_k).select(
        "date", F.hll_sketch_estimate("sketch").cast("double").alias("active_users_est")
    )


def weekly_listeners_from_daily_sketches(daily: DataFrame) -> DataFrame:
    """Estimated distinct listeners per Monday-start week, merged from daily sketches.

    Only the stored daily sketches are read, never the raw events, so weekly (or
    monthly) active listeners can be refreshed cheaply as days are added.
    """
    week = F.date_trunc("week", F.col("date").cast("timestamp")).cast("date")
    return daily.groupBy(week.alias("week")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("listeners_est")
    )


def approx_weekly_listeners(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per Monday-start UTC week."""
    return weekly_listeners_from_daily_sketches(daily_listener_sketches(events, lg_k))


def approx_play_length_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """One row per quantile with an estimate whose rank error is at most N / accuracy."""
    est = filter_plays(events).where(F.col("length").isNotNull()).agg(
        F.percentile_approx("length", list(quantiles), accuracy).alias("_est")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_est").alias("v"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.v").cast("double").alias("length_est")
    )


_SUMMARY_SCHEMA = "song string, cnt bigint, is_total boolean"


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            songs = batch["song"].dropna()
            seen += len(songs)
            counters = counters.add(songs.value_counts(), fill_value=0)
            if len(counters) > k:
                # Subtracting the (k+1)-th largest counter keeps at most k keys and
                # undercounts any key by at most seen / (k + 1).
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"song": counters.index.astype(object), "cnt": counters.values.astype("int64")})
        out["is_total"] = False
        total = pd.DataFrame({"song": [None], "cnt": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitter_summaries(events: DataFrame, k: int = 2000) -> DataFrame:
    """Per-partition Misra-Gries counters (at most k per partition) plus play totals."""
    plays = filter_plays(events).select("song")
    return plays.mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)


def approx_heavy_hitter_songs(events: DataFrame, support: float = 0.01, k: int = 2000) -> DataFrame:
    """Songs with at least ``support`` of all plays, with estimated play counts.

    Estimates undercount by at most N / (k + 1).  Songs are kept when the estimate
    reaches ``support - 1 / (2 (k + 1))`` of N, so every song at or above the
    support is reported and none below ``support - 1/(k+1)``.
    """
    # The summaries (at most k + 1 rows per partition) are written once, so the
    # scan of the plays happens a single time.
    summaries = checkpointed(heavy_hitter_summaries(events, k))
    n = summaries.where(F.col("is_total")).agg(F.sum("cnt").alias("n")).first()["n"] or 0
    merged = summaries.where(~F.col("is_total")).groupBy("song").agg(F.sum("cnt").alias("plays_est"))
    threshold = n * (support - 0.5 / (k + 1))
    return merged.where(F.col("plays_est") >= F.lit(threshold)).select(
        "song", F.col("plays_est").cast("bigint").alias("plays_est")
    )
