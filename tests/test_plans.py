"""Physical plan shape: pushed filters, pruned columns, no row-at-a-time Python,
no Cartesian products, and the skew-splitting join path."""

from __future__ import annotations

from pyspark.sql import functions as F

from playledger import jobs
from playledger.operators import joins, keyfinder, star
from playledger.sources import tables

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_pushes_filters_and_prunes(spark):
    plan = _plan(jobs.fact_songplays(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "registration" not in plan and "firstName" not in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_report_aggregates_before_joining(spark):
    plan = _plan(jobs.plays_per_title(spark, data_dir("sf0.01")))
    assert plan.count("HashAggregate") >= 4
    assert "BatchEvalPython" not in plan


def test_key_candidates_are_shuffled_as_hashes(spark, monkeypatch):
    plans, written = [], keyfinder.checkpointed
    monkeypatch.setattr(keyfinder, "checkpointed", lambda df: plans.append(_plan(df)) or written(df))
    keyfinder.table_keys(tables.song_records(spark, data_dir("sf0.001")))
    assert any("xxhash64(c" in p for p in plans) and not any("hashpartitioning(c" in p for p in plans)


def test_no_python_udfs_in_reports(spark):
    root = data_dir("sf0.01")
    for job in (jobs.session_summary, jobs.daily_active_users, jobs.match_rate_by_day, jobs.user_level_history):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_salted_join_equals_broadcast_join(spark):
    root = data_dir("sf0.01")
    events, songs = tables.listen_events(spark, root), tables.song_records(spark, root)
    plain = star.matched_plays(events, songs).drop("songplay_id")
    salted = star.matched_plays(events, songs, broadcast_max_rows=0, hot_key_rows=50)
    # Beyond the broadcast bound the catalogue is shuffled, not broadcast.
    assert "SortMergeJoin" in _plan(salted) or "ShuffledHashJoin" in _plan(salted)
    cols = [c for c in plain.columns]
    assert plain.select(cols).exceptAll(salted.select(cols)).count() == 0
    assert salted.select(cols).exceptAll(plain.select(cols)).count() == 0


def test_size_check_reads_a_bounded_prefix(spark):
    df = spark.range(1000)
    assert joins.has_at_most(df, 1000) and not joins.has_at_most(df, 999)
    assert joins.has_at_most(df.where(F.col("id") < 0), 0)


def test_bucketed_neighbours_match_whole_sequence_windows(spark, duck):
    from playledger.operators import activity

    from .compare import assert_same_rows

    folder = data_dir("odd")
    events = tables.listen_events(spark, folder)
    con = duck(folder)
    # Tiny buckets: almost every row's neighbour comes from another bucket.
    assert_same_rows(
        activity.page_transition_counts(events, block=2),
        con.execute(activity.PAGE_TRANSITION_COUNTS_SQL).fetchdf(),
    )
    assert_same_rows(
        activity.user_level_history(events, bucket_ms=60_000),
        con.execute(activity.USER_LEVEL_HISTORY_SQL).fetchdf(),
    )



def test_broadcast_check_bounds_rows_and_bytes(spark):
    df = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("title"))
    assert joins.fits_broadcast(df, max_rows=100, max_bytes=1_000_000)
    assert not joins.fits_broadcast(df, max_rows=99, max_bytes=1_000_000)
    assert not joins.fits_broadcast(df, max_rows=100, max_bytes=50_000)


def test_year_slices_reach_the_parquet_scan(spark):
    from playledger.sources.jdbc import range_predicates, scan_by_predicates

    songs = tables.song_records(spark, data_dir("sf0.01"))
    sliced = scan_by_predicates(songs, range_predicates("year", 0, 2020, 3))
    plan = _plan(sliced)
    assert plan.count("PushedFilters: [") >= 3 and "LessThan(year" in plan and "GreaterThanOrEqual(year" in plan
