"""Publishing, reuse, failure isolation, history, appends, merges and ingest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playledger.operators import star
from playledger.plans import daily, ingest, merge, warehouse
from playledger.schemas import LISTEN_EVENTS
from playledger.sources import tables

from .conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    root = data_dir("sf0.001")
    return tables.listen_events(spark, root), tables.song_records(spark, root), root


def _bad_user_events(spark):
    # A made-up play whose user id is not a number.
    row = ("A", "Logged In", "F", "F", 0, "L", 1.0, "free", "X", "PUT", "NextSong", 1.0, 1, "S", 200, 1, "ua", "u-1")
    return spark.createDataFrame([row], LISTEN_EVENTS)


def test_build_reuse_force_and_failure(spark, small, scratch):
    events, songs, _ = small
    run1, report1 = daily.daily_build_or_reuse_report(spark, events, songs, scratch)
    run2, report2 = daily.daily_build_or_reuse_report(spark, events, songs, scratch)
    assert run1 == run2
    assert sorted(report1.collect()) == sorted(report2.collect())
    run3, _ = daily.daily_build_or_reuse_report(spark, events, songs, scratch, force=True)
    assert run3 != run1 and warehouse.latest_run(spark, scratch) == run3
    # A failing build (bad user id) publishes nothing and leaves run3 readable.
    with pytest.raises(Exception):
        daily.build_star_schema(spark, _bad_user_events(spark), songs, scratch)
    assert warehouse.latest_run(spark, scratch) == run3
    facts = warehouse.read_run_table(spark, scratch, run3, "songplays")
    assert facts.count() == star.fact_songplays(events, songs).count()


def test_a_failure_between_any_two_writes_keeps_the_run_and_its_report(spark, small, scratch, monkeypatch):
    events, songs, _ = small
    run, report = daily.daily_build_or_reuse_report(spark, events, songs, scratch)
    before = sorted(report.collect())
    later = events.where("ts < 1672531200000")
    for step in ("write_tables", "save_report", "publish", "_append_ledger"):
        original = getattr(warehouse, step)
        calls = []

        def failing(*args, **kwargs):
            # The second call of a step that runs twice, such as staging before the star tables.
            calls.append(step)
            if len(calls) == (2 if step == "write_tables" else 1):
                raise RuntimeError("stopped")
            return original(*args, **kwargs)

        monkeypatch.setattr(warehouse, step, failing)
        with pytest.raises(RuntimeError, match="stopped"):
            daily.daily_build_or_reuse_report(spark, later, songs, scratch, force=True)
        monkeypatch.setattr(warehouse, step, original)
        assert warehouse.latest_run(spark, scratch) == run
        assert sorted(warehouse.read_report(spark, scratch).collect()) == before
    run2, report2 = daily.daily_build_or_reuse_report(spark, later, songs, scratch, force=True)
    assert run2 != run and sorted(report2.collect()) != before


def test_report_is_gzip_and_counts_match(spark, small, scratch):
    events, songs, _ = small
    run, counts = daily.build_star_schema(spark, events, songs, scratch)
    got = {r.table_name: r.row_count for r in counts.collect()}
    plays = star.filter_plays(events).count()
    assert got["users"] == plays and got["time"] == plays and got["songs"] == songs.count()
    warehouse.write_report(spark, scratch, daily.run_report(spark, scratch, run))
    import glob

    files = glob.glob(f"{scratch}/reports/*/*.parquet")
    assert files and all(".gz." in f for f in files)


def test_archive_replaces_only_its_run(spark, scratch):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "title string, count bigint")
    b = spark.createDataFrame([("z", 3)], "title string, count bigint")
    warehouse.archive_report(spark, scratch, a, "20240101T000000Z")
    warehouse.archive_report(spark, scratch, b, "20240102T000000Z")
    again = warehouse.archive_report(spark, scratch, a, "20240101T000000Z")
    assert sorted(tuple(r) for r in again.collect()) == [("20240101T000000Z", "x", 1), ("20240101T000000Z", "y", 2)]
    assert warehouse.read_history(spark, scratch).count() == 3


def test_append_numbers_above_stored_maximum(spark, small, scratch):
    events, songs, root = small
    path = f"{scratch}/songplays"
    tables.songplay_history(spark, root).write.parquet(path)
    stored_max = spark.read.parquet(path).agg(F.max("songplay_id")).first()[0]
    stored_n = spark.read.parquet(path).count()
    new = star.fact_songplays(events, songs)
    n_new = new.count()
    merge.append_songplays(spark, path, new)
    out = merge.append_songplays(spark, path, new)
    assert out.count() == stored_n + 2 * n_new
    assert out.select("songplay_id").distinct().count() == out.count()
    assert out.where(F.col("songplay_id") > stored_max).count() == 2 * n_new


def test_upsert_users_is_idempotent_and_latest(spark, small):
    events, _, _ = small
    cutoff = 1673740800000
    existing = merge.latest_user_attributes(events.where(F.col("ts") < cutoff))
    batch = events.where(F.col("ts") >= cutoff)
    once = merge.upsert_users(existing, batch)
    twice = merge.upsert_users(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.select("user_id").distinct().count() == once.count()
    assert sorted(once.collect()) == sorted(merge.latest_user_attributes(events).collect())


def test_reset_publishes_empty_tables_and_forces_rebuild(spark, small, scratch):
    events, songs, _ = small
    first, _ = daily.daily_build_or_reuse_report(spark, events, songs, scratch)
    empty_run = warehouse.reset_tables(spark, scratch)
    assert warehouse.read_run_table(spark, scratch, empty_run, "songplays").count() == 0
    assert warehouse.read_run_table(spark, scratch, first, "songplays").count() > 0
    rebuilt, _ = daily.daily_build_or_reuse_report(spark, events, songs, scratch)
    assert rebuilt not in (first, empty_run)


def test_append_rows_by_position_and_by_columns(spark, scratch):
    from playledger.schemas import USERS

    path = f"{scratch}/users"
    by_pos = spark.createDataFrame([("7", "A", "B", "F", "free")], "a string, b string, c string, d string, e string")
    warehouse.append_rows(spark, path, by_pos, USERS)
    by_name = spark.createDataFrame([(8, "paid")], "x int, y string")
    out = warehouse.append_rows(spark, path, by_name, USERS, columns=["user_id", "level"])
    assert sorted(tuple(r) for r in out.collect()) == [(7, "A", "B", "F", "free"), (8, None, None, None, "paid")]
    bad = spark.createDataFrame([("x7", "A", "B", "F", "free")], "a string, b string, c string, d string, e string")
    with pytest.raises(Exception, match="cannot convert"):
        warehouse.append_rows(spark, path, bad, USERS)
    assert spark.read.parquet(path).count() == 2


def test_rejected_build_writes_no_fact_table(spark, small, scratch):
    import glob

    _, songs, _ = small
    with pytest.raises(Exception):
        daily.build_star_schema(spark, _bad_user_events(spark), songs, scratch)
    assert warehouse.latest_run(spark, scratch) is None
    assert not glob.glob(f"{scratch}/runs/*/songplays/*.parquet")


def test_command_line_daily_and_run(spark, scratch):
    from playledger.__main__ import available_jobs, main

    assert {"fact_songplays", "top_titles", "daily_build_or_reuse_report"} <= set(available_jobs())
    root = data_dir("sf0.001")
    assert main(["daily", "--data", root, "--root", f"{scratch}/wh"]) == 0
    assert warehouse.latest_run(spark, f"{scratch}/wh") is not None
    assert main(["run", "top_titles", "--data", root, "--out", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() == 5


def test_utc_run_ids():
    import datetime as dt
    import re

    stamp = dt.datetime(2024, 1, 1, 1, 2, 3, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert warehouse.utc_run_id(stamp) == "20231231T230203Z"
    assert re.fullmatch(r"\d{8}T\d{6}Z", warehouse.utc_run_id())


def test_readiness_probe_false_when_absent_and_raises_on_corrupt_table(spark, scratch):
    import os

    from playledger.operators import checks

    assert checks.facts_ready(spark, f"{scratch}/missing").first()["ready"] is False
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as fh:
        fh.write("made-up bytes that are not Parquet")
    with pytest.raises(Exception):
        checks.facts_ready(spark, f"{scratch}/broken").collect()


def test_ingest_of_clean_files_leaves_an_empty_quarantine(spark, scratch):
    files = tables.clean_files(spark, data_dir("sf0.001"))
    ingest.ingest_pending(spark, files, scratch)
    bad = ingest.committed_rows(spark, scratch, "quarantine")
    assert bad.columns == ["path", "line_no", "line", "reason"] and bad.count() == 0
    assert ingest.committed_rows(spark, scratch).count() > 0
