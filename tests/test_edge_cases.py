"""Hand-written inputs that pin matching, time parts, dimensions and reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playledger.operators import joins, reports, star
from playledger.schemas import LISTEN_EVENTS, SONG_RECORDS

# Made-up catalogue and plays for the tests.
SONGS = [
    ("S1", "Alpha", 2001, 200.7, "A1", 35.14968, None, None, "Ann", 1),
    ("S2", "Alpha", 0, 180.2, "A2", None, None, None, "Bob", 1),
    ("S3", "Beta", None, 150.0, "A1", None, None, None, "Ann", 1),
    ("S4", "Gamma", 1999, 99.1, "A3", None, None, None, "Cy", 1),
    ("S5", "Gamma", 1999, 99.4, "A3", None, None, None, "Cy", 1),
    ("S6", "Delta", 2005, 300.0, "A2", None, None, None, "Bob", 1),
]


def _event(page, artist, song, length, level, ts, user):
    return (artist, "Logged In", "F", "F", 0, "L", length, level, "X", "PUT", page, 1.0, 1, song, 200, ts, "ua", user)


EVENTS = [
    _event("NextSong", "Ann", "Alpha", 200.7, "free", 1546214399999, "1"),
    _event("NextSong", "Ann", "Alpha", 200.2, "paid", 1546214400000, "1"),
    _event("NextSong", "Bob", "Alpha", 180.2, "free", 1609459200500, "2"),
    _event("NextSong", "Ann", "Beta", 150.0, "free", 1609459200900, "2"),
    _event("NextSong", "Cy", "Gamma", 99.1, "paid", 1582934400000, "3"),
    _event("NextSong", "Ann", "alpha", 200.7, "free", 1582934400000, "3"),
    _event("Home", "Bob", "Delta", 300.0, "free", 1582934400000, ""),
    _event("NextSong", None, None, None, "free", 1582934400000, "4"),
]


@pytest.fixture()
def tiny(spark):
    return spark.createDataFrame(EVENTS, LISTEN_EVENTS), spark.createDataFrame(SONGS, SONG_RECORDS)


@pytest.mark.parametrize("mode,expected", [("truncate", 6), ("round", 5), ("exact", 4)])
def test_fact_rows_per_duration_mode(tiny, mode, expected):
    events, songs = tiny
    assert star.fact_songplays(events, songs, mode).count() == expected


def test_unmatched_plays_never_join(tiny):
    events, songs = tiny
    facts = star.fact_songplays(events, songs)
    users = {r.user_id for r in facts.select("user_id").collect()}
    assert "4" not in users and "" not in users


def test_dimensions_keep_repeats(tiny):
    events, songs = tiny
    assert star.dim_users(events).count() == 7
    assert star.dim_time(events).count() == 7
    assert star.dim_songs(songs).count() == 6
    assert star.dim_artists(songs).count() == 6
    assert star.dim_artists(songs, distinct=True).count() == 4


def test_time_parts_at_calendar_edges(spark):
    rows = [(1546214399999,), (1546214400000,), (1582934400000,), (1609459200500,), (None,)]
    df = spark.createDataFrame(rows, "ts bigint").withColumn("page", F.lit("NextSong"))
    got = {tuple(r) for r in star.dim_time(df).collect()}
    assert got == {
        ("2018-12-30 23:59:59", 23, 30, 52, 12, 2018, 0),
        ("2018-12-31 00:00:00", 0, 31, 1, 12, 2018, 1),
        ("2020-02-29 00:00:00", 0, 29, 9, 2, 2020, 6),
        ("2021-01-01 00:00:00", 0, 1, 53, 1, 2021, 5),
        (None, None, None, None, None, None, None),
    }


def test_time_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(1546214400000,)], "ts bigint").withColumn("page", F.lit("NextSong"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert star.dim_time(df).first()["start_time"] == "2018-12-31 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_bad_user_id_fails_dimension(spark):
    # A made-up play with a non-numeric user id.
    events = spark.createDataFrame([_event("NextSong", "a", "b", 1.0, "free", 1, "12x")], LISTEN_EVENTS)
    with pytest.raises(Exception, match="userId"):
        star.dim_users(events).collect()


def test_empty_user_id_on_other_pages_is_ignored(tiny):
    events, _ = tiny
    assert star.dim_users(events).where("user_id IS NULL").count() == 0


def test_null_title_fails_songs_dimension(spark):
    # A made-up catalogue record without a title.
    songs = spark.createDataFrame([("S9", None, 1, 1.0, "A", None, None, None, "n", 1)], SONG_RECORDS)
    with pytest.raises(Exception, match="title"):
        star.dim_songs(songs).collect()


def test_plays_per_title_merges_titles_and_scopes(tiny):
    events, songs = tiny
    facts = star.fact_songplays(events, songs)
    dim = star.dim_songs(songs)
    assert {tuple(r) for r in reports.plays_per_title(facts, dim).collect()} == {("Alpha", 3), ("Gamma", 2), ("Beta", 1)}
    assert {tuple(r) for r in reports.plays_per_title_scoped(facts, dim).collect()} == {("Alpha", 2)}


def test_top_titles_breaks_ties_by_title_and_ranks_all(spark):
    # A made-up report with ties and a null title.
    report = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 5), ("d", 1)], "title string, count bigint")
    top = [tuple(r) for r in reports.top_titles(report, 3).collect()]
    assert top == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]
    full = [tuple(r) for r in reports.top_titles(report, None).orderBy("rank").collect()]
    assert full == [(1, "c", 5), (2, "a", 2), (3, "b", 2), (4, None, 2), (5, "d", 1)]


def test_surrogate_keys_unique_across_partitions(spark):
    df = spark.range(10_000).repartition(7).select(F.lit("NextSong").alias("page"), F.col("id").alias("ts"), F.lit("1").alias("userId"))
    ids = star.surrogate_keys(df).select("songplay_id")
    assert ids.distinct().count() == 10_000 and ids.where("songplay_id < 0").count() == 0


def test_artist_coordinates_as_plain_decimal_text(spark):
    # Made-up records with a tiny and an integral coordinate.
    songs = spark.createDataFrame(
        [("S", "t", 1, 1.0, "A", 0.00042, -104.15464, None, "n", 1), ("S", "t", 1, 1.0, "A", 12.0, None, None, "n", 1)],
        SONG_RECORDS,
    )
    got = [(r.latitude, r.longitude) for r in star.dim_artists(songs).collect()]
    assert got == [("0.00042", "-104.15464"), ("12.0", None)]


def test_invariants_on_the_given_tables(spark):
    from playledger.sources import tables

    from .conftest import data_dir

    root = data_dir("sf0.01")
    events, songs = tables.listen_events(spark, root), tables.song_records(spark, root)
    plays = star.filter_plays(events).count()
    assert star.dim_users(events).count() == plays and star.dim_time(events).count() == plays
    # With one record per song id, report counts add up to the facts with a catalogue song.
    unique_songs = songs.dropDuplicates(["song_id"])
    facts = tables.songplay_history(spark, root)
    report = reports.plays_per_title(facts, star.dim_songs(unique_songs))
    in_catalogue = facts.join(unique_songs.select("song_id"), "song_id", "left_semi").count()
    assert report.agg(F.sum("count")).first()[0] == in_catalogue
    # Repartitioning the inputs changes nothing but the surrogate ids.
    a = star.fact_songplays(events, songs).drop("songplay_id")
    b = star.fact_songplays(events.repartition(7), songs.repartition(3)).drop("songplay_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_weeks_keep_unreadable_times_visible(spark):
    from playledger.operators import activity

    # Made-up stored facts: one readable time, one unreadable, one missing.
    facts = spark.createDataFrame(
        [("1640995200000", "free"), ("not-a-time", "free"), (None, "paid")], "start_time string, level string"
    )
    got = {tuple(r) for r in activity.history_plays_per_week(facts).collect()}
    assert got == {(None, None, "free", 1), (2022, 52, "free", 1)}


def test_repeated_hits_are_dealt_out_over_tasks(spark):
    # Made-up plays of one song, all in one partition; its artist has 30 records.
    plays = spark.range(200, numPartitions=1).select(
        F.lit("NextSong").alias("page"), F.col("id").alias("ts"), F.lit("1").alias("userId"), F.lit("t0").alias("song"), F.lit("a").alias("artist"), F.lit(10.5).alias("length")
    )
    records = spark.range(30).select(
        F.format_string("s%d", "id").alias("song_id"), F.format_string("t%d", "id").alias("title"), F.lit("A").alias("artist_id"), F.lit(2000).alias("year"), F.lit(10.2).alias("duration"),
        F.lit("a").alias("artist_name"), F.lit("").alias("artist_location"), F.lit(1.0).alias("artist_latitude"), F.lit(1.0).alias("artist_longitude"),
    )
    tasks = star.lookup_song_ids(plays, records).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200 * 30
    assert max(r["count"] for r in tasks) < 200 * 30 / 2


def test_unique_keys_need_no_search_for_hot_ones(spark, monkeypatch):
    monkeypatch.setattr(joins, "salted_join", None)
    left = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k int, a string")
    right = spark.createDataFrame([(1, 5), (1, 6), (3, 7), (None, 8)], "k int, b int")
    found = joins.catalogue_join(left, right, ["k"], broadcast_max_rows=0, unique=True)
    assert sorted(map(tuple, found.collect())) == [(1, "x", 5), (1, "x", 6)]
