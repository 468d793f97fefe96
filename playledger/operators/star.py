"""The star schema: play filter, four dimensions and the songplays fact table.

Inputs are the activity log (``listen_events`` or ``staging_events``: the same 18
columns) and the song catalogue (``song_records`` or ``staging_songs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.conform import decimal_text, number_text, strict_int, whole_seconds
from playledger.functions.keys import add_surrogate_key
from playledger.functions.timeparts import calendar_parts, utc_text
from playledger.operators.joins import BROADCAST_MAX_ROWS, HOT_KEY_ROWS, catalogue_join

PLAY_PAGE = "NextSong"
FACT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
    "location", "user_agent",
]


def filter_plays(events: DataFrame) -> DataFrame:
    """Song plays only: rows whose page is exactly 'NextSong'; all columns unchanged."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def dim_users(events: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per play with the listener's id and attributes; repeats kept.

    ``userId`` must be a decimal integer; an empty or non-numeric id fails the job.
    """
    users = filter_plays(events).select(
        strict_int(F.col("userId"), "userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    return users.distinct() if distinct else users


def dim_songs(catalogue: DataFrame, enforce: bool = True) -> DataFrame:
    """One row per catalogue record; duration truncated to whole seconds.

    ``title`` and ``artist_id`` are required: with ``enforce`` a null in either fails
    the job; without it nulls pass through (for constraint reports).
    """

    def required(c: str):
        if not enforce:
            return F.col(c)
        return F.when(F.col(c).isNotNull(), F.col(c)).otherwise(
            F.raise_error(F.lit(f"songs.{c} is required but null")).cast("string")
        )

    return catalogue.select(
        "song_id",
        required("title").alias("title"),
        required("artist_id").alias("artist_id"),
        F.col("year").cast("int").alias("year"),
        whole_seconds(F.col("duration"), "truncate").cast("int").alias("duration"),
    )


def dim_artists(catalogue: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per catalogue record with the artist's attributes; repeats kept.

    Coordinates that are text already, as staged from files, stay as they are.
    """
    kinds = dict(catalogue.dtypes)
    text = lambda c: F.col(c) if kinds[c] == "string" else number_text(F.col(c))
    artists = catalogue.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        text("artist_latitude").alias("latitude"),
        text("artist_longitude").alias("longitude"),
    )
    return artists.distinct() if distinct else artists


def dim_time(events: DataFrame) -> DataFrame:
    """One row per play: its UTC instant as text and its calendar parts."""
    ts = F.col("ts")
    return filter_plays(events).select(utc_text(ts).alias("start_time"), *calendar_parts(ts))


def play_keys(plays: DataFrame, mode: str = "truncate") -> DataFrame:
    """Plays with the three match keys: song text, artist text, comparable length."""
    return plays.withColumn("_k_song", F.col("song")).withColumn(
        "_k_artist", F.col("artist")
    ).withColumn("_k_secs", whole_seconds(F.col("length"), mode))


def catalogue_keys(catalogue: DataFrame, mode: str = "truncate") -> DataFrame:
    """Catalogue records reduced to the match keys and the ids they contribute."""
    return catalogue.select(
        F.col("title").alias("_k_song"),
        F.col("artist_name").alias("_k_artist"),
        whole_seconds(F.col("duration"), mode).alias("_k_secs"),
        "song_id",
        "artist_id",
    )


MATCH_KEYS = ["_k_song", "_k_artist", "_k_secs"]


def matched_plays(
    events: DataFrame,
    catalogue: DataFrame,
    mode: str = "truncate",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Every (play, catalogue record) pair that matches on title, artist and length.

    Texts compare exactly; lengths compare per ``mode`` (see ``whole_seconds``).
    Null keys never match, and repeated records multiply rows.
    """
    plays = play_keys(filter_plays(events), mode)
    return catalogue_join(plays, catalogue_keys(catalogue, mode), MATCH_KEYS, broadcast_max_rows, hot_key_rows)


def fact_songplays(
    events: DataFrame,
    catalogue: DataFrame,
    mode: str = "truncate",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """The songplays fact table: one row per matching play and catalogue record."""
    pairs = matched_plays(events, catalogue, mode, broadcast_max_rows, hot_key_rows)
    facts = pairs.select(
        decimal_text(F.col("ts")).alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        decimal_text(F.col("session_id")).alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    return add_surrogate_key(facts, "songplay_id")


def lookup_song_ids(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each play, the (song_id, artist_id) of matching songs through both dimensions.

    A hit is a songs row and an artists row sharing ``artist_id`` whose title, name and
    whole-second duration equal the play's song, artist and truncated length; each hit
    repeats once per artists row of that artist.  The songs-artists pairs are grouped
    per (title, name, duration, song_id, artist_id) with a multiplicity first, so a
    prolific artist never produces the full pair list before the play join.
    """
    songs = dim_songs(catalogue)
    artists = dim_artists(catalogue).select("artist_id", "name")
    # artists rows per (artist_id, name): the repeat factor of each hit.
    artist_rows = artists.groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("_arows"))
    song_rows = songs.groupBy("title", "artist_id", "duration", "song_id").agg(
        F.count(F.lit(1)).alias("_srows")
    )
    hits = song_rows.join(artist_rows, "artist_id").select(
        F.col("title").alias("_k_song"),
        F.col("name").alias("_k_artist"),
        F.col("duration").cast("bigint").alias("_k_secs"),
        "song_id",
        "artist_id",
        (F.col("_srows") * F.col("_arows")).alias("_mult"),
    )
    plays = play_keys(filter_plays(events).select("ts", "userId", "song", "artist", "length"))
    joined = catalogue_join(plays, hits, MATCH_KEYS).select("ts", "userId", "song_id", "artist_id", "_mult")
    # A much-played song of a prolific artist makes most of the rows: its plays are dealt
    # out over all tasks before they are repeated.
    parts = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), events.sparkSession.sparkContext.defaultParallelism)
    return joined.repartition(parts).select(
        "ts", "userId", "song_id", "artist_id",
        F.explode(F.sequence(F.lit(1), F.col("_mult"))).alias("_rep"),
    ).drop("_rep")


def conform_staging_types(events: DataFrame) -> DataFrame:
    """Play rows converted to the declared fact and dimension types.

    ``userId`` must be a decimal integer in int range; anything else fails the job.
    """
    return filter_plays(events).select(
        decimal_text(F.col("ts")).alias("start_time"),
        strict_int(F.col("userId"), "userId").alias("user_id"),
        decimal_text(F.col("session_id")).alias("session_id"),
        whole_seconds(F.col("length"), "truncate").alias("length_seconds"),
        "level",
    )


def surrogate_keys(events: DataFrame) -> DataFrame:
    """Each play with a unique non-negative 64-bit id; repeats stay separate rows."""
    return add_surrogate_key(filter_plays(events).select("ts", "userId"), "songplay_id")


# Reference SQL (DuckDB, over tables registered under their own names) that states
# what each operator returns; the test suite compares the operators with it.
_PLAYS = "(SELECT * FROM listen_events WHERE page = 'NextSong')"
_UTC_SECOND = "date_trunc('second', make_timestamp(ts * 1000))"

FILTER_PLAYS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"

DIM_USERS_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM {_PLAYS} p
"""

DIM_USERS_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({DIM_USERS_SQL}) u"

DIM_SONGS_SQL = """
SELECT song_id, title, artist_id, year, CAST(trunc(CAST(duration AS DECIMAL(18,5))) AS INTEGER) AS duration
FROM song_records
"""

DIM_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS VARCHAR) AS latitude, CAST(artist_longitude AS VARCHAR) AS longitude
FROM song_records
"""

DIM_ARTISTS_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({DIM_ARTISTS_SQL}) a"

DIM_TIME_SQL = f"""
SELECT strftime({_UTC_SECOND}, '%Y-%m-%d %H:%M:%S') AS start_time,
       CAST(hour({_UTC_SECOND}) AS INTEGER) AS hour,
       CAST(day({_UTC_SECOND}) AS INTEGER) AS day,
       CAST(week({_UTC_SECOND}) AS INTEGER) AS week,
       CAST(month({_UTC_SECOND}) AS INTEGER) AS month,
       CAST(year({_UTC_SECOND}) AS INTEGER) AS year,
       CAST(dayofweek({_UTC_SECOND}) AS INTEGER) AS weekday
FROM {_PLAYS} p
"""

EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT ts, {_UTC_SECOND} AS event_time FROM listen_events"

CALENDAR_PARTS_SQL = f"""
SELECT ts,
       CAST(hour({_UTC_SECOND}) AS INTEGER) AS hour,
       CAST(day({_UTC_SECOND}) AS INTEGER) AS day,
       CAST(week({_UTC_SECOND}) AS INTEGER) AS week,
       CAST(month({_UTC_SECOND}) AS INTEGER) AS month,
       CAST(year({_UTC_SECOND}) AS INTEGER) AS year,
       CAST(dayofweek({_UTC_SECOND}) AS INTEGER) AS weekday
FROM listen_events
"""


def _fact_sql(length_key: str, duration_key: str) -> str:
    return f"""
SELECT CAST(p.ts AS VARCHAR) AS start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id,
       CAST(p.session_id AS VARCHAR) AS session_id, p.location, p.userAgent AS user_agent
FROM {_PLAYS} p
JOIN song_records s
  ON s.title = p.song AND s.artist_name = p.artist
 AND {duration_key} = {length_key}
"""


# Fact rows without their (arbitrary) songplay_id.
FACT_SONGPLAYS_SQL = _fact_sql(
    "trunc(CAST(p.length AS DECIMAL(18,5)))", "trunc(CAST(s.duration AS DECIMAL(18,5)))"
)
FACT_SONGPLAYS_EXACT_SQL = _fact_sql("CAST(p.length AS DECIMAL(18,5))", "CAST(s.duration AS DECIMAL(18,5))")
FACT_SONGPLAYS_ROUNDED_SQL = _fact_sql(
    "round(CAST(p.length AS DECIMAL(18,5)), 0)", "round(CAST(s.duration AS DECIMAL(18,5)), 0)"
)

LOOKUP_SONG_IDS_SQL = f"""
SELECT p.ts, p.userId, s.song_id, s.artist_id
FROM {_PLAYS} p
JOIN ({DIM_SONGS_SQL}) s ON s.title = p.song AND s.duration = trunc(CAST(p.length AS DECIMAL(18,5)))
JOIN ({DIM_ARTISTS_SQL}) a ON a.artist_id = s.artist_id AND a.name = p.artist
"""

CONFORM_STAGING_TYPES_SQL = f"""
SELECT CAST(ts AS VARCHAR) AS start_time, CAST(userId AS INTEGER) AS user_id,
       CAST(session_id AS VARCHAR) AS session_id,
       CAST(trunc(CAST(length AS DECIMAL(18,5))) AS BIGINT) AS length_seconds, level
FROM {_PLAYS} p
"""
