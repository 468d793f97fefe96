"""Property tests: slices cover every value once; the JSON loader agrees with
Python's json module on generated records."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from playledger.sources.jdbc import bound_predicates, range_predicates

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-50, 3000)), min_size=1, max_size=40),
    n=st.integers(1, 6),
)
def test_range_slices_cover_every_row_once(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "year int")
    present = [v for v in values if v is not None]
    lo, hi = (min(present), max(present)) if present else (None, None)
    preds = range_predicates("year", lo, hi, n)
    hits = df.select(sum(F.when(F.expr(p), 1).otherwise(0) for p in preds).alias("h"))
    assert {r.h for r in hits.collect()} == {1}


@SETTINGS
@given(levels=st.lists(st.one_of(st.none(), st.sampled_from(["free", "paid", "f", "p", "FREE", "g", ""])), min_size=1, max_size=30))
def test_bound_slices_keep_rows_inside_bounds(spark, levels):
    df = spark.createDataFrame([(v,) for v in levels], "level string")
    preds = bound_predicates("level", ["f", "p"])
    got = sorted(r.level for r in df.where(F.expr(" OR ".join(f"({p})" for p in preds))).collect())
    assert got == sorted(v for v in levels if v is not None and "f" <= v <= "p")


KEYS = ["artist", "page", "userId", "userid", "sessionId", "session_id", "SessionID", "ts", "status", "itemInSession", "extra"]
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**40), 2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="abc \"\\é", max_size=5),
)


@st.composite
def json_lines(draw):
    keys = draw(st.lists(st.sampled_from(KEYS), max_size=5, unique=True))
    obj = {k: draw(SCALARS) for k in keys}
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none", "none", "none", "cut", "double", "trail"]))
    if damage == "cut" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif damage == "double":
        text = text + text
    elif damage == "trail":
        text = text + "]"
    return text


SONG_KEYS = ["song_id", "songId", "title", "Title", "artist_id", "year", "num_songs", "numSongs", "duration", "artist_latitude", "extra"]


@st.composite
def song_files(draw):
    keys = draw(st.lists(st.sampled_from(SONG_KEYS), max_size=7, unique=True))
    obj = {k: draw(SCALARS) for k in keys}
    text = json.dumps(obj, indent=draw(st.sampled_from([None, 2])))
    if draw(st.booleans()) and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    return text
