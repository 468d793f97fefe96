"""Declared schemas of the raw, staging and star tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()
DEC = DecimalType(18, 5)

# Parsed activity log, one row per logged user action, in the declared staging order.
LISTEN_EVENTS = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("session_id", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S),
)
EVENT_COLUMNS = LISTEN_EVENTS.fieldNames()

# staging_events as loaded from JSON: the numeric fields keep five decimals.
STAGING_EVENTS = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", DEC), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", DEC), ("session_id", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S),
)
# Integer-typed event fields: a JSON value there must be null or a JSON integer.
EVENT_INT_FIELDS = ("itemInSession", "session_id", "status", "ts")

# Song catalogue records as given.
SONG_RECORDS = _struct(
    ("song_id", S), ("title", S), ("year", I), ("duration", D), ("artist_id", S),
    ("artist_latitude", D), ("artist_longitude", D), ("artist_location", S),
    ("artist_name", S), ("num_songs", I),
)
SONG_COLUMNS = SONG_RECORDS.fieldNames()

# staging_songs as loaded from JSON.
STAGING_SONGS = _struct(
    ("song_id", S), ("title", S), ("year", I), ("duration", DEC), ("artist_id", S),
    ("artist_latitude", S), ("artist_longitude", S), ("artist_location", S),
    ("artist_name", S), ("num_songs", I),
)
SONG_INT_FIELDS = ("year", "num_songs")
SONG_REQUIRED_FIELDS = ("title", "song_id", "artist_id")

SONGPLAYS = _struct(
    ("songplay_id", L), ("start_time", S), ("user_id", S), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", S), ("location", S), ("user_agent", S),
)
USERS = _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", I))
ARTISTS = _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", S), ("longitude", S))
TIME = _struct(
    ("start_time", S), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
    ("weekday", I),
)
REPORT = _struct(("title", S), ("count", L))

LANDED_FILES = StructType([
    StructField("path", S, True),
    StructField("landed_at", TimestampType(), True),
    StructField("content", S, True),
])

STAR_TABLES = {
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}
ALL_TABLES = {"staging_events": STAGING_EVENTS, "staging_songs": STAGING_SONGS, **STAR_TABLES}

# Declared constraints: required columns and key columns per star table.
NOT_NULL = {"songs": ("title", "artist_id")}
KEYS = {"songs": "song_id", "artists": "artist_id"}

BOOL = BooleanType()
