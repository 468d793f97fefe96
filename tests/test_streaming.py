"""Streams fed in several files, stopped and restarted, against batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playledger.operators import checks, star
from playledger.schemas import EVENT_COLUMNS
from playledger.sources import tables
from playledger.streaming import jobs as sjobs

from .conftest import data_dir


def _split(spark, df, folder, parts):
    # Each part lands as its own file, in stored order.
    tagged = df.withColumn("_part", F.floor(F.monotonically_increasing_id() % parts))
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i}")
    return [f"{folder}/part-{i}" for i in range(parts)]


def _land(src_dirs, dest):
    os.makedirs(dest, exist_ok=True)
    for i, d in enumerate(src_dirs):
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(dest, f"{i:03d}-{name}"))


@pytest.fixture(scope="module")
def events(spark):
    return tables.listen_events(spark, data_dir("sf0.001"))


def test_running_counts_and_dedup_across_restart(spark, events, scratch):
    parts = _split(spark, events, f"{scratch}/parts", 4)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    dedup_out, dedup_ckpt = f"{scratch}/dedup", f"{scratch}/dedup_ckpt"

    def run_both():
        stream = sjobs.event_stream(spark, landing, max_files_per_trigger=1)
        sjobs.run(sjobs.plays_per_song_stream(stream), out, ckpt, "update")
        sjobs.run(sjobs.dedup_stream(stream), dedup_out, dedup_ckpt, "append")

    _land(parts[:2], landing)
    run_both()
    # The queries stop; two more files land; the queries restart from their checkpoints.
    _land(parts[2:], landing)
    run_both()
    want = star.filter_plays(events).where("song IS NOT NULL").groupBy("song").count()
    got = sjobs.read_plays_per_song(spark, out)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    deduped = sjobs.read_batches(spark, dedup_out, "x int").select(*EVENT_COLUMNS)
    assert deduped.count() == checks.dedupe_repeated_events(events).count()
    assert deduped.exceptAll(checks.dedupe_repeated_events(events)).count() == 0


@pytest.mark.parametrize("bounds", [{}, {"broadcast_max_rows": 0, "hot_key_rows": 3}])
def test_matched_facts_once_each_with_unique_ids(spark, events, scratch, bounds):
    songs = tables.song_records(spark, data_dir("sf0.001"))
    parts = _split(spark, events, f"{scratch}/parts", 3)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def run_once():
        stream = sjobs.event_stream(spark, landing, max_files_per_trigger=1)
        sjobs.run(stream, out, ckpt, "append", writer=sjobs.fact_batch_writer(songs, out, **bounds))

    _land(parts[:1], landing)
    run_once()
    _land(parts[1:], landing)
    run_once()
    got = sjobs.read_batches(spark, out, "x int").drop("batch")
    want = star.fact_songplays(events, songs).drop("songplay_id")
    assert got.select("songplay_id").distinct().count() == got.count()
    assert got.drop("songplay_id").exceptAll(want).count() == 0
    assert want.exceptAll(got.drop("songplay_id")).count() == 0


def test_session_windows_match_gap_rule(spark, events, scratch):
    landing = f"{scratch}/landing"
    _land(_split(spark, events, f"{scratch}/parts", 2), landing)
    stream = sjobs.event_stream(spark, landing, max_files_per_trigger=1)
    sjobs.run(sjobs.listening_sessions_stream(stream), f"{scratch}/out", f"{scratch}/ckpt", "complete")
    got = sjobs.read_latest_batch(spark, f"{scratch}/out", "userId string, start_ts bigint, end_ts bigint, plays bigint")
    plays = (
        star.filter_plays(events).where("userId <> '' AND ts IS NOT NULL")
        .select("userId", "ts").orderBy("userId", "ts").collect()
    )
    sessions, prev = [], None
    for r in plays:
        if prev is None or r.userId != prev[0] or r.ts - prev[2] >= 1_800_000:
            sessions.append([r.userId, r.ts, r.ts, 0])
        sessions[-1][2] = r.ts
        sessions[-1][3] += 1
        prev = (r.userId, None, r.ts)
    want = sorted((u, s, e + 1_800_000, n) for u, s, e, n in sessions)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_sessions_end_at_the_exact_gap(spark, scratch):
    # Made-up plays of three listeners, two each, a millisecond around the gap apart.
    apart = {"a": 1_799_999, "b": 1_800_000, "c": 1_800_001}
    rows = [("NextSong", user, 1_700_000_000_000 + after) for user, gap in apart.items() for after in (0, gap)]
    spark.createDataFrame(rows, "page string, userId string, ts long").coalesce(1).write.parquet(f"{scratch}/plays")
    stream = spark.readStream.schema("page string, userId string, ts long").parquet(f"{scratch}/plays")
    sjobs.run(sjobs.listening_sessions_stream(stream), f"{scratch}/out", f"{scratch}/checkpoint", "complete")
    found = sjobs.read_latest_batch(spark, f"{scratch}/out", "userId string, start_ts bigint, end_ts bigint, plays bigint")
    first = 1_700_000_000_000
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", first, first + 1_799_999 + 1_800_000, 2),
        *[(user, first + start, first + start + 1_800_000, 1) for user in "bc" for start in (0, apart[user])],
    ]


def test_hourly_counts_drop_rows_behind_the_watermark(spark, scratch):
    from playledger.schemas import LISTEN_EVENTS

    def plays(ts_list):
        # Made-up plays at the given epoch-ms times.
        return spark.createDataFrame(
            [("a", "Logged In", None, None, 0, None, 1.0, "free", None, "PUT", "NextSong", None, 1, "s", 200, t, "ua", "1") for t in ts_list],
            LISTEN_EVENTS,
        )

    hour = 3_600_000
    base = 1_700_000_000_000 - 1_700_000_000_000 % hour
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def land(df, name):
        df.coalesce(1).write.parquet(f"{scratch}/{name}")
        _land([f"{scratch}/{name}"], landing)

    def run_once():
        stream = sjobs.event_stream(spark, landing, max_files_per_trigger=1)
        sjobs.run(sjobs.hourly_plays_stream(stream), out, ckpt, "update")

    land(plays([base + 10, base + 20, base + 5 * hour]), "first")
    run_once()
    # Arrives after the watermark moved to base + 4h: the row at base + 30 is dropped,
    # the row at base + 4h + 1 is not.
    land(plays([base + 30, base + 4 * hour + 1]), "second")
    run_once()
    got = {r.window_start_ms: r.plays for r in sjobs.read_hourly_plays(spark, out).collect()}
    assert got == {base: 2, base + 4 * hour: 1, base + 5 * hour: 1}


def test_hourly_counts_of_a_stored_table_over_several_triggers(spark, scratch):
    # Made-up plays, one every ten minutes; the part files hold the latest first.
    hour = 3_600_000
    rows = spark.range(600).select(F.lit("NextSong").alias("page"), (F.lit(1_541_000_000_000) + (599 - F.col("id")) * 600_000).alias("ts"))
    # One of them is dated far ahead of any clock.
    rows = rows.withColumn("ts", F.when(F.col("ts") == 1_541_180_000_000, 32_503_680_000_000).otherwise(F.col("ts")))
    table, out = f"{scratch}/stored_plays", f"{scratch}/stored_hourly"
    rows.repartitionByRange(6, F.desc("ts")).write.parquet(table)
    step = lambda arrived: sjobs.run(sjobs.hourly_plays_stream(arrived, ahead=None), out, f"{scratch}/stored_ckpt", "update")
    sjobs.replay_by_time(spark.read.parquet(table), f"{scratch}/replayed", step, files_per_trigger=2)
    expected = {r.h * hour: r.n for r in rows.groupBy(F.floor(F.col("ts") / hour).alias("h")).agg(F.count("*").alias("n")).collect()}
    assert {r.window_start_ms: r.plays for r in sjobs.read_hourly_plays(spark, out).collect()} == expected
    assert spark.read.parquet(out).select("batch").distinct().count() >= 3


def test_session_windows_with_watermark_emit_closed_sessions_once(spark, scratch):
    from playledger.schemas import LISTEN_EVENTS

    def plays(ts_list):
        # Made-up plays of one listener at the given epoch-ms times.
        return spark.createDataFrame(
            [("a", "Logged In", None, None, 0, None, 1.0, "free", None, "PUT", "NextSong", None, 1, "s", 200, t, "ua", "9") for t in ts_list],
            LISTEN_EVENTS,
        )

    minute = 60_000
    base = 1_700_000_000_000
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def land(df, name):
        df.coalesce(1).write.parquet(f"{scratch}/{name}")
        _land([f"{scratch}/{name}"], landing)

    def run_once():
        stream = sjobs.event_stream(spark, landing, max_files_per_trigger=1)
        sjobs.run(sjobs.listening_sessions_stream(stream, watermark="1 hour"), out, ckpt, "append")

    land(plays([base, base + 10 * minute]), "first")
    run_once()
    land(plays([base + 300 * minute]), "second")
    run_once()
    run_once()
    got = sorted(tuple(r) for r in sjobs.read_batches(spark, out, "x int").drop("batch").collect())
    assert got == [("9", base, base + 40 * minute, 2)]


def test_daily_listeners_with_watermark_match_batch(spark, events, scratch):
    from playledger.operators import activity

    landing = f"{scratch}/landing"
    _land(_split(spark, events, f"{scratch}/parts", 2), landing)
    stream = sjobs.event_stream(spark, landing, max_files_per_trigger=1)
    sjobs.run(sjobs.daily_user_stream(stream, watermark="3650 days"), f"{scratch}/out", f"{scratch}/ckpt", "update")
    got = sorted(tuple(r) for r in sjobs.read_daily_active_users(spark, f"{scratch}/out").collect())
    want = sorted(tuple(r) for r in activity.daily_active_users(events).collect())
    assert got == want


def test_landed_lines_keep_only_what_is_written(spark, scratch, monkeypatch):
    files = tables.landed_files(spark, data_dir("sf0.001"))
    kind, kept = type(files), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    sjobs.landed_lines_writer(f"{scratch}/staging", f"{scratch}/quarantine")(files, 0)
    assert len(kept) == 1
    assert set(kept[0].columns) == {"path", "line_no", "page", "userId", "ts", "line", "bad_reason"}
    assert kept[0].where("bad_reason is null and line is not null").count() == 0
