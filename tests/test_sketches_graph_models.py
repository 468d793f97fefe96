"""Approximate reports within their error bounds, graph components against a
union-find, and the listener models' outputs."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.sql import functions as F

from playledger.operators import activity, graph, sketches, star
from playledger.schemas import LISTEN_EVENTS
from playledger.sources import tables

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def events(spark, request):
    return tables.listen_events(spark, data_dir(request.param))


def test_daily_listener_estimates_within_five_percent(events):
    exact = {r.date: r.active_users for r in activity.daily_active_users(events).collect()}
    est = {r.date: r.active_users_est for r in sketches.approx_daily_listeners(events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_length_quantiles_within_rank_error(events):
    values = sorted(
        r.length for r in star.filter_plays(events).where("length IS NOT NULL").select("length").collect()
    )
    n = len(values)
    for row in sketches.approx_play_length_quantiles(events).collect():
        lo = bisect.bisect_left(values, row.length_est)
        hi = bisect.bisect_right(values, row.length_est)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(events):
    plays = star.filter_plays(events).where("song IS NOT NULL")
    n = plays.count()
    exact = {r.song: r["count"] for r in plays.groupBy("song").count().collect()}
    got = {r.song: r.plays_est for r in sketches.approx_heavy_hitter_songs(events).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {s for s in got if exact[s] < 0.009 * n}
    assert all(abs(got[s] - exact[s]) <= 0.001 * n for s in got)


def test_heavy_hitters_with_tiny_summaries(spark):
    # Made-up plays: one song a third of all plays, many singletons, several partitions.
    rows = [("hot" if i % 3 == 0 else f"s{i}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "song string").repartition(6).withColumn("page", F.lit("NextSong"))
    got = {r.song: r.plays_est for r in sketches.approx_heavy_hitter_songs(df, support=0.01, k=50).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 1000) <= 3000 / 51


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in comps.values() for v in members}


def test_components_match_union_find(events):
    plays = star.filter_plays(events).where("artist IS NOT NULL").select("userId", "session_id", "artist").distinct()
    sessions = {}
    for r in plays.collect():
        sessions.setdefault((r.userId, r.session_id), []).append(r.artist)
    vertices = {a for arts in sessions.values() for a in arts}
    pairs = [(arts[0], a) for arts in sessions.values() for a in arts[1:]]
    want = _union_find(pairs, vertices)
    got = {r.artist: (r.component, r.size) for r in graph.artist_colisten_components(events).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # Made-up sessions linking a0-a1, a1-a2, ... so labels must travel far.
    rows = []
    for i in range(40):
        for a in (f"a{i:02d}", f"a{i + 1:02d}"):
            rows.append((a, "Logged In", None, None, 0, None, 1.0, "free", None, "PUT", "NextSong", None, i, "s", 200, 1, "ua", "7"))
    df = spark.createDataFrame(rows, LISTEN_EVENTS)
    got = {tuple(r) for r in graph.artist_colisten_components(df).select("component", "size").distinct().collect()}
    assert got == {("a00", 41)}


def test_churned_users_with_split_listeners(events):
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(activity.churned_users(events, broadcast_max_rows=0, hot_key_rows=50)) == rows(activity.churned_users(events))


def test_weekly_listeners_from_daily_sketches_within_five_percent(events):
    weeks = events.where("userId <> '' AND ts IS NOT NULL").select(
        F.date_trunc("week", F.date_from_unix_date(F.floor(F.col("ts") / 86_400_000).cast("int")).cast("timestamp"))
        .cast("date").alias("week"),
        "userId",
    )
    exact = {r.week: r.n for r in weeks.groupBy("week").agg(F.countDistinct("userId").alias("n")).collect()}
    est = {r.week: r.listeners_est for r in sketches.approx_weekly_listeners(events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)
