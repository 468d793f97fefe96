"""The landed-file loader against a plain Python reading of the same files."""

from __future__ import annotations

import json
import datetime as dt

import pytest

from playledger.operators import checks
from playledger.schemas import LANDED_FILES

EVENT_INTS = {"iteminsession", "sessionid", "status", "ts"}
SONG_INTS = {"year", "numsongs"}
SONG_REQUIRED = {"title", "songid", "artistid"}


def _norm(k: str) -> str:
    return k.replace("_", "").lower()


def _load_object(text: str):
    """The single JSON object in ``text`` with its key list, or None."""
    pairs_seen = []

    def hook(pairs):
        pairs_seen.append(pairs)
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=hook, parse_float=lambda s: ("float", s))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _is_int(v, bits: int) -> bool:
    if v is None:
        return True
    if isinstance(v, bool) or not isinstance(v, int):
        return False
    return -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def event_line_bad(line: str) -> bool:
    obj = _load_object(line)
    if obj is None:
        return True
    norm = [_norm(k) for k in obj]
    if len(norm) != len(set(norm)):
        return True
    for k, v in obj.items():
        if _norm(k) in EVENT_INTS and not _is_int(v, 64 if _norm(k) == "ts" else 32):
            return True
    return False


def song_file_bad(content: str) -> bool:
    obj = _load_object(content)
    if obj is None:
        return True
    by_norm = {}
    for k in sorted(obj):
        # Of keys that normalize alike, the first in code-point order binds.
        by_norm.setdefault(_norm(k), obj[k])
    if any(by_norm.get(k) is None for k in SONG_REQUIRED):
        return True
    return any(not _is_int(by_norm.get(k), 32) for k in SONG_INTS)


def brute_force(files):
    out = {}
    for path, content in files:
        if path.startswith("log_data/"):
            lines = [ln for ln in content.split("\n") if ln.strip()]
            out[path] = ("events", len(lines), sum(event_line_bad(ln) for ln in lines))
        elif path.startswith("song_data/"):
            out[path] = ("songs", 1, int(song_file_bad(content)))
    return out


# Made-up landed files for the tests.
T0 = dt.datetime(2023, 1, 1)
GOOD = '{"artist":"A","auth":"Logged In","itemInSession":1,"length":200.5,"page":"NextSong","sessionId":7,"song":"S","status":200,"ts":1672531200000,"userid":"3","Extra":1}'
EDGE_LINES = [
    GOOD,
    '{"page":"Home","session_id":8,"ts":1672531200001,"userId":""}',
    '{"page":"Home","itemInSession":"2"}',
    '{"page":"Home","status":"x"}',
    '{"page":"Home","ts":1.5}',
    '{"page":"Home"',
    '{"page":"Home"}{"page":"Home"}',
    '{"page":"Home","sessionId":1,"session_id":2}',
    '   ',
    '{"page":"Home","status":3000000000}',
    '{"song":"caf\\u00e9","page":"NextSong"}',
    '{"page":"Home","itemInSession":5.0}',
    '{"page":"Home","ts":1e3}',
]


def _files(spark, rows):
    return spark.createDataFrame([(p, T0, c) for p, c in rows], LANDED_FILES)


def test_retry_copies_point_to_the_earliest_delivery(spark):
    later = dt.datetime(2023, 1, 2)
    rows = [
        ("log_data/a.json", T0, "same"),
        ("log_data/a-retry.json", later, "same"),
        ("log_data/b.json", T0, "same"),  # same time as a.json: the lesser path is kept
        ("log_data/c.json", T0, "other"),
    ]
    files = spark.createDataFrame(rows, LANDED_FILES)
    got = sorted((r.path, r.kept_path) for r in checks.dedupe_retry_files(files).collect())
    assert got == [("log_data/a-retry.json", "log_data/a.json"), ("log_data/b.json", "log_data/a.json")]
