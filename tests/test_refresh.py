"""Facts kept up to date run by run, against facts built at once; and erasure of listeners."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from playledger.plans import erasure, merge, refresh
from playledger.sources import tables

from .conftest import data_dir


@pytest.fixture(scope="module")
def files(spark):
    root = data_dir("sf0.001")
    return tables.landed_files(spark, root).unionByName(tables.clean_files(spark, root)).cache()


def rows(facts) -> Counter:
    return Counter(tuple(r) for r in facts.drop("songplay_id").collect())


def test_facts_follow_their_songs(spark, scratch):
    # Made-up files: plays of two songs, whose records arrive late and change afterwards.
    play = lambda song, ts: {"page": "NextSong", "song": song, "artist": "Ann", "length": 200.5, "userId": "7", "ts": ts, "level": "free", "sessionId": 1}
    song = lambda i, title, duration, year: json.dumps({"song_id": i, "title": title, "artist_id": "A", "artist_name": "Ann", "duration": duration, "year": year})
    day = lambda n: dt.datetime(2023, 1, n)
    columns = "path string, landed_at timestamp, content string"

    def take(*new):
        known.extend(new)
        return {(r["song_id"], r["start_time"]): r["songplay_id"] for r in refresh.refresh_star(spark, spark.createDataFrame(known, columns), scratch).collect()}

    known: list = []
    lines = "\n".join(json.dumps(play(s, t)) for t, s in enumerate(["Sun", "Moon", "Sun"]))
    assert take(("log_data/a.json", day(1), lines + "\nnot json\n")) == {}
    first = take(("song_data/sun.json", day(2), song("S", "Sun", 200.1, 1999)), ("song_data/moon.json", day(2), song("M", "Moon", 200.9, 2000)))
    assert set(first) == {("S", "0"), ("M", "1"), ("S", "2")}
    # Another year leaves the facts of S alone; another length takes those of M.
    second = take(("song_data/sun2.json", day(3), song("S", "Sun", 200.1, 2001)), ("song_data/moon2.json", day(3), song("M", "Moon", 100.0, 2000)))
    assert second == {key: i for key, i in first.items() if key[0] == "S"}
    # A repeated log file adds nothing; the old length brings the facts of M back.
    third = take(("log_data/a-retry.json", day(4), lines + "\nnot json\n"), ("song_data/moon3.json", day(4), song("M", "Moon", 200.9, 2000)))
    assert set(third) == set(first) and {key: third[key] for key in second} == second
    assert refresh.quarantined_lines(spark, scratch).count() == 1
