"""Reloaded days and the keys of raw files, against plain versions."""

from __future__ import annotations

import json
from collections import Counter

from playledger import jobs
from playledger.operators import star
from playledger.plans import backfill
from playledger.sources import tables

from .conftest import data_dir


def test_reloaded_days_replace_whole_days(spark, scratch):
    root = data_dir("sf0.001")
    stored, events, songs = tables.songplay_history(spark, root), tables.listen_events(spark, root), tables.song_records(spark, root)
    day = lambda ms: int(ms) // 86_400_000
    days = {day(r["ts"]) for r in star.filter_plays(events).where("ts IS NOT NULL").select("ts").collect()}
    kept = [tuple(r) for r in stored.collect() if r["start_time"] is None or day(r["start_time"]) not in days]
    new = Counter(tuple(r)[1:] for r in star.fact_songplays(events, songs).collect() if r["start_time"] is not None)
    top = max(r[0] for r in stored.select("songplay_id").collect())
    for _ in range(2):
        found = [tuple(r) for r in backfill.reload_days(spark, stored, events, songs, scratch).collect()]
        assert len({r[0] for r in found}) == len(found)
        assert Counter(r for r in found if r[0] <= top) == Counter(kept)
        assert Counter(r[1:] for r in found if r[0] > top) == new


def test_drift_equals_reading_every_record(spark):
    root = data_dir("sf0.001")
    names = {int: "integer", float: "number", str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    counts: Counter = Counter()
    for r in tables.landed_files(spark, root).unionByName(tables.clean_files(spark, root)).collect():
        is_log = r["path"].startswith("log_data/")
        for record in r["content"].split("\n") if is_log else [r["content"]]:
            try:
                found = json.loads(record)
            except ValueError:
                continue
            counts.update(("events" if is_log else "songs", key, names[type(value)]) for key, value in found.items())
    rows = jobs.landed_schema_drift(spark, root).collect()
    assert {tuple(r)[:3]: r["records"] for r in rows} == counts
    told = {(r["kind"], r["json_key"]): r["column_name"] for r in rows}
    assert told["events", "sessionId"] == "session_id" and told["songs", "song_id"] == "song_id"
