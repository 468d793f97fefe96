"""Listening-activity reports over the event log and the fact table.

Distinct counts are written as two grouped aggregations (first per key and user,
then per key) so each step combines on the map side and a heavy listener or a hot
day never sends all its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.timeparts import utc_date, utc_hour, utc_weekday
from playledger.operators.joins import BROADCAST_MAX_ROWS, HOT_KEY_ROWS, catalogue_join, fits_broadcast
from playledger.operators.sequences import with_neighbours
from playledger.operators.star import (
    MATCH_KEYS,
    PLAY_PAGE,
    catalogue_keys,
    filter_plays,
    play_keys,
)

CANCEL_CONFIRMED = "Cancellation Confirmation"


def _timed_plays(events: DataFrame) -> DataFrame:
    return filter_plays(events).where(F.col("ts").isNotNull())


def plays_per_hour_of_day(events: DataFrame) -> DataFrame:
    return _timed_plays(events).groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def plays_per_weekday(events: DataFrame) -> DataFrame:
    return _timed_plays(events).groupBy(utc_weekday(F.col("ts")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def plays_by_level_per_day(events: DataFrame) -> DataFrame:
    return _timed_plays(events).groupBy(utc_date(F.col("ts")).alias("date"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date: distinct non-empty userIds and NextSong rows (any userId)."""
    per_user_day = (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("date"), "userId")
        .agg(F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("_plays"))
    )
    return (
        per_user_day.groupBy("date")
        .agg(
            F.count(F.when(F.col("userId") != "", 1)).alias("active_users"),
            F.sum("_plays").cast("bigint").alias("plays"),
        )
        .where(F.col("active_users") > 0)
    )


def top_users_by_plays(events: DataFrame, k: int = 10) -> DataFrame:
    per_user = (
        filter_plays(events).where(F.col("userId") != "")
        .groupBy("userId").agg(F.count(F.lit(1)).alias("plays"))
    )
    order = [F.col("plays").desc(), F.col("userId").asc()]
    return per_user.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "userId", "plays"
    )


def plays_per_location(events: DataFrame) -> DataFrame:
    per_user = filter_plays(events).groupBy("location", "userId").agg(F.count(F.lit(1)).alias("_plays"))
    return per_user.groupBy("location").agg(
        F.sum("_plays").cast("bigint").alias("plays"),
        F.count(F.when(F.col("userId") != "", 1)).alias("listeners"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per (userId, session_id): events, plays, first/last ts, duration and distinct songs."""
    is_play = F.col("page") == PLAY_PAGE
    per_song = (
        events.where(F.col("ts").isNotNull())
        .groupBy("userId", "session_id", F.when(is_play, F.col("song")).alias("_song"))
        .agg(
            F.count(F.lit(1)).alias("_events"),
            F.count(F.when(is_play, 1)).alias("_plays"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
        )
    )
    return per_song.groupBy("userId", "session_id").agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_plays").cast("bigint").alias("plays"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        (F.max("_last") - F.min("_first")).alias("duration_ms"),
        F.count("_song").alias("songs"),
    )


POSITION_BLOCK = 1024
HOUR_MS = 3_600_000


def page_transition_counts(events: DataFrame, block: int = POSITION_BLOCK) -> DataFrame:
    """Counts of (page, next page) within each session; identical rows count once.

    Rows are ordered by itemInSession, then ts (nulls last), then page.  Sessions
    are cut into blocks of ``block`` positions so a long session never sits in one
    task (see ``sequences.with_neighbours``).
    """
    # Identical rows count once.  Rather than shuffling whole rows, each row keeps
    # the five columns used here plus two independent hashes of all its columns;
    # rows are merged only when those agree, which for different rows of one
    # session would need a 96-bit collision.
    # Hashes skip nulls, so each column is followed by whether it is null.
    every = [v for c in events.columns for v in (F.col(c), F.col(c).isNull())]
    rows = events.select(
        "userId", "session_id", "itemInSession", "ts", "page",
        F.xxhash64(*every).alias("_h1"), F.hash(*every).alias("_h2"),
    ).dropDuplicates()
    order = [F.col("itemInSession"), F.col("ts").isNull(), F.col("ts"), F.col("page"), F.col("_h1"), F.col("_h2")]
    bucket = F.floor(F.col("itemInSession") / F.lit(block))
    steps = with_neighbours(rows, ["userId", "session_id"], bucket, order, ["page"])
    return steps.where(F.col("_has_next")).groupBy(
        F.col("page").alias("from_page"), F.col("next_page").alias("to_page")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def skip_rate_by_song(events: DataFrame, catalogue: DataFrame, share: float = 0.5, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Per song id: plays, those left before ``share`` of the song had played, and their rate.

    A play lasts until the next greater ts of a play in its session; the last plays of a
    session, and those without ts, say nothing and are left out.  Next plays are found
    within hour buckets, and plays are counted per match key before the catalogue join.
    """
    plays = play_keys(filter_plays(events)).where(F.col("ts").isNotNull())
    # As a struct, a session without an id is a session too.
    session = F.struct("userId", "session_id").alias("session")
    counted = plays.groupBy(session, "ts", *MATCH_KEYS).agg(F.count(F.lit(1)).alias("n"))
    # Dealt out by session and hour once, for the moments and for their neighbours.
    hours = counted.withColumn("hour", F.floor(F.col("ts") / F.lit(bucket_ms))).repartition("session", "hour")
    moments = hours.groupBy("session", "hour", "ts").agg(F.collect_list(F.struct(*MATCH_KEYS, "n")).alias("played"))
    linked = with_neighbours(moments, ["session"], F.col("hour"), [F.col("ts")], ["ts"])
    heard = linked.where("_has_next").select((F.col("next_ts") - F.col("ts")).alias("heard_ms"), F.inline("played"))
    left = F.col("heard_ms") < F.col("_k_secs") * 1000 * F.lit(share)
    per_key = heard.groupBy(*MATCH_KEYS).agg(F.sum("n").alias("plays"), F.sum(F.when(left, F.col("n")).otherwise(0)).alias("skipped"))
    songs = catalogue_keys(catalogue).select(*MATCH_KEYS, "song_id").distinct()
    per_song = catalogue_join(per_key, songs, MATCH_KEYS, unique=True).groupBy("song_id").agg(F.sum("plays").alias("plays"), F.sum("skipped").alias("skipped"))
    return per_song.withColumn("skip_rate", F.col("skipped") / F.col("plays"))


def user_level_history(events: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Each listener's maximal runs of one level, with validity from/to times.

    Rows are ordered by ts, then level.  A run starts where the level differs from
    the previous row's; it is valid until the next run starts.  Both neighbours are
    found within hour buckets of event time, so a heavy listener is spread over
    as many tasks as it has active hours.
    """
    rows = events.where((F.col("userId") != "") & F.col("ts").isNotNull()).select("userId", "ts", "level")
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms))
    order = [F.col("ts"), F.col("level")]
    marked = with_neighbours(rows, ["userId"], bucket, order, ["level"])
    starts = marked.where(~F.col("_has_prev") | ~F.col("prev_level").eqNullSafe(F.col("level"))).select(
        "userId", "ts", "level"
    )
    linked = with_neighbours(starts, ["userId"], bucket, order, ["ts"])
    return linked.select("userId", "level", F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"))


def churned_users(
    events: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Listeners with a cancellation confirmation, when it happened and plays before it."""
    churners = (
        events.where((F.col("page") == CANCEL_CONFIRMED) & (F.col("userId") != ""))
        .groupBy("userId").agg(F.min("ts").alias("churn_ts"))
    )
    # Plays are first counted per (user, ts) so repeated rows collapse map-side.
    plays = filter_plays(events).groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        catalogue_join(plays, churners, ["userId"], broadcast_max_rows, hot_key_rows, distinct=True)
        .where(F.col("ts") < F.col("churn_ts"))
        .groupBy("userId").agg(F.sum("_n").cast("bigint").alias("plays_before"))
    )
    return churners.join(before, "userId", "left").select(
        "userId", "churn_ts", F.coalesce(F.col("plays_before"), F.lit(0)).cast("bigint").alias("plays_before")
    )


def history_plays_per_week(songplays: DataFrame) -> DataFrame:
    """Stored facts per (calendar year, ISO week, level) of their text play times.

    Rows without a start time are left out; a start time that is not a number is
    counted under a null year and week rather than dropped, so totals stay whole.
    """
    ms = F.expr("try_cast(start_time as decimal(38,3))")
    d = utc_date(F.floor(ms))
    return (
        songplays.where(F.col("start_time").isNotNull())
        .groupBy(F.year(d).cast("int").alias("year"), F.weekofyear(d).cast("int").alias("week"), "level")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def play_key_counts(events: DataFrame, *extra: str, mode: str = "truncate") -> DataFrame:
    """Plays counted per match key (and any extra grouping columns); nulls kept."""
    return (
        play_keys(filter_plays(events), mode)
        .groupBy(*extra, *MATCH_KEYS)
        .agg(F.count(F.lit(1)).alias("_plays"))
    )


def top_artists_by_plays(events: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """Artists with the most songplays fact rows.

    Plays are counted per match key before the catalogue join, so the join moves one
    row per distinct (song, artist, length) rather than one per play.
    """
    keyed = play_key_counts(events)
    pairs = catalogue_join(keyed, catalogue_keys(catalogue), MATCH_KEYS, distinct=True)
    per_artist = pairs.groupBy("artist_id").agg(F.sum("_plays").cast("bigint").alias("plays"))
    order = [F.col("plays").desc(), F.col("artist_id").asc()]
    return per_artist.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "artist_id", "plays"
    )


def _distinct_keys(catalogue: DataFrame, cols: list[str]) -> DataFrame:
    return catalogue_keys(catalogue).select(*cols).distinct().withColumn("_hit", F.lit(True))


def _left_lookup(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    side = F.broadcast(right) if fits_broadcast(right) else right
    return left.join(side, cols, "left")


def match_rate_by_day(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per UTC date: plays, plays with at least one fact row, and their ratio."""
    keyed = play_key_counts(
        events.where(F.col("ts").isNotNull()).withColumn("_date", utc_date(F.col("ts"))), "_date"
    )
    looked = _left_lookup(keyed, _distinct_keys(catalogue, MATCH_KEYS), MATCH_KEYS)
    return looked.groupBy(F.col("_date").alias("date")).agg(
        F.sum("_plays").cast("bigint").alias("plays"),
        F.sum(F.when(F.col("_hit"), F.col("_plays")).otherwise(0)).cast("bigint").alias("matched"),
    ).withColumn("rate", F.col("matched") / F.col("plays"))


def unmatched_plays_audit(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays per outcome: matched, or why not (null_key, no_song, duration)."""
    keyed = play_key_counts(events)
    pair_cols = ["_k_song", "_k_artist"]
    pairs = _distinct_keys(catalogue, pair_cols).withColumnRenamed("_hit", "_pair")
    looked = _left_lookup(_left_lookup(keyed, _distinct_keys(catalogue, MATCH_KEYS), MATCH_KEYS), pairs, pair_cols)
    null_key = F.col("_k_song").isNull() | F.col("_k_artist").isNull() | F.col("_k_secs").isNull()
    reason = (
        F.when(F.col("_hit"), F.lit("matched"))
        .when(null_key, F.lit("null_key"))
        .when(F.col("_pair").isNull(), F.lit("no_song"))
        .otherwise(F.lit("duration"))
    )
    return looked.groupBy(reason.alias("reason")).agg(F.sum("_plays").cast("bigint").alias("plays"))




def artist_daily_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogue artist and UTC date: songplays fact rows and distinct listeners.

    Plays are counted per (date, listener, match key) before the catalogue join, so
    the join moves one row per distinct combination rather than one per play.
    """
    keyed = play_key_counts(events.where(F.col("ts").isNotNull()).withColumn("_date", utc_date(F.col("ts"))), "_date", "userId")
    pairs = catalogue_join(keyed, catalogue_keys(catalogue).select(*MATCH_KEYS, "artist_id"), MATCH_KEYS, distinct=True)
    per_listener = pairs.groupBy("artist_id", "_date", "userId").agg(F.sum("_plays").alias("_plays"))
    return per_listener.groupBy("artist_id", F.col("_date").alias("date")).agg(
        F.sum("_plays").cast("bigint").alias("plays"),
        F.count(F.when(F.col("userId") != "", 1)).alias("listeners"),
    )


def listener_retention_cohorts(events: DataFrame) -> DataFrame:
    """Weekly retention: listeners grouped by the ISO week of their first play, and
    how many of them play again 0, 1, 2, ... weeks later.

    Weeks start on Monday (UTC).  Each listener contributes one row per active week
    before the cohort counts, so a heavy listener adds at most one row per week.
    """
    plays = filter_plays(events).where((F.col("userId") != "") & F.col("ts").isNotNull())
    weeks = plays.select("userId", F.date_trunc("week", utc_date(F.col("ts")).cast("timestamp")).cast("date").alias("week")).distinct()
    first = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(first, "userId")
    return active.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("listeners"))


def weekday_hour_plays(events: DataFrame) -> DataFrame:
    """Plays per (UTC weekday, UTC hour): the listening heat map of a week."""
    ts = F.col("ts")
    return _timed_plays(events).groupBy(utc_weekday(ts).alias("weekday"), utc_hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def upgrade_funnel_by_week(events: DataFrame) -> DataFrame:
    """Per Monday-start UTC week: listeners who opened the Upgrade page, listeners
    who submitted an upgrade, and the share of openers who also submitted that week.

    Each listener is first reduced to one row per week, so a heavy listener adds one
    row per week to the final grouping.
    """
    rows = events.where((F.col("userId") != "") & F.col("ts").isNotNull())
    week = F.date_trunc("week", utc_date(F.col("ts")).cast("timestamp")).cast("date")
    per_user = rows.groupBy(week.alias("week"), "userId").agg(
        F.max(F.when(F.col("page") == "Upgrade", 1).otherwise(0)).alias("_opened"),
        F.max(F.when(F.col("page") == "Submit Upgrade", 1).otherwise(0)).alias("_submitted"),
    )
    return per_user.groupBy("week").agg(
        F.sum("_opened").cast("bigint").alias("opened"),
        F.sum("_submitted").cast("bigint").alias("submitted"),
        F.sum(F.col("_opened") * F.col("_submitted")).cast("bigint").alias("opened_and_submitted"),
    ).withColumn(
        "conversion", F.when(F.col("opened") > 0, F.col("opened_and_submitted") / F.col("opened"))
    ).where((F.col("opened") > 0) | (F.col("submitted") > 0))


def session_length_distribution(events: DataFrame) -> DataFrame:
    """How many sessions hold each number of plays, with their mean length in ms.

    Built on ``session_summary``: one row per session first, so the final grouping
    sees one row per session, never the raw events.
    """
    return session_summary(events).groupBy("plays").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )

# Reference SQL (DuckDB, tables registered under their own names) for the reports.
_PLAYS = "(SELECT * FROM listen_events WHERE page = 'NextSong')"
_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_KEYED_PLAYS = f"""(SELECT *, trunc(CAST(length AS DECIMAL(18,5))) AS secs FROM {_PLAYS} p)"""
_CATALOGUE_KEYS = """(SELECT DISTINCT title, artist_name, trunc(CAST(duration AS DECIMAL(18,5))) AS secs
                      FROM song_records)"""

PLAYS_PER_HOUR_OF_DAY_SQL = f"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays
FROM {_PLAYS} p WHERE ts IS NOT NULL GROUP BY 1
"""

PLAYS_PER_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday, count(*) AS plays
FROM {_PLAYS} p WHERE ts IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS date,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events WHERE ts IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE userId <> '') > 0
"""

PLAYS_BY_LEVEL_PER_DAY_SQL = f"""
SELECT {_DAY} AS date, level, count(*) AS plays
FROM {_PLAYS} p WHERE ts IS NOT NULL GROUP BY 1, 2
"""

TOP_USERS_BY_PLAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, userId) AS INTEGER) AS rank, userId, count(*) AS plays
FROM {_PLAYS} p WHERE userId <> '' GROUP BY userId ORDER BY rank LIMIT 10
"""

PLAYS_PER_LOCATION_SQL = f"""
SELECT location, count(*) AS plays, count(DISTINCT userId) FILTER (WHERE userId <> '') AS listeners
FROM {_PLAYS} p GROUP BY location
"""

SESSION_SUMMARY_SQL = """
SELECT userId, session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS duration_ms,
       count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS songs
FROM listen_events WHERE ts IS NOT NULL GROUP BY userId, session_id
"""

MATCH_RATE_BY_DAY_SQL = f"""
SELECT {_DAY} AS date, count(*) AS plays,
       count(*) FILTER (WHERE c.title IS NOT NULL) AS matched,
       count(*) FILTER (WHERE c.title IS NOT NULL) / count(*) AS rate
FROM {_KEYED_PLAYS} p
LEFT JOIN {_CATALOGUE_KEYS} c ON c.title = p.song AND c.artist_name = p.artist AND c.secs = p.secs
WHERE p.ts IS NOT NULL GROUP BY 1
"""

UNMATCHED_PLAYS_AUDIT_SQL = f"""
SELECT CASE WHEN c.title IS NOT NULL THEN 'matched'
            WHEN p.song IS NULL OR p.artist IS NULL OR p.length IS NULL THEN 'null_key'
            WHEN t.title IS NULL THEN 'no_song'
            ELSE 'duration' END AS reason,
       count(*) AS plays
FROM {_KEYED_PLAYS} p
LEFT JOIN {_CATALOGUE_KEYS} c ON c.title = p.song AND c.artist_name = p.artist AND c.secs = p.secs
LEFT JOIN (SELECT DISTINCT title, artist_name FROM song_records) t ON t.title = p.song AND t.artist_name = p.artist
GROUP BY 1
"""

TOP_ARTISTS_BY_PLAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, s.artist_id) AS INTEGER) AS rank, s.artist_id, count(*) AS plays
FROM {_KEYED_PLAYS} p
JOIN (SELECT *, trunc(CAST(duration AS DECIMAL(18,5))) AS secs FROM song_records) s
  ON s.title = p.song AND s.artist_name = p.artist AND s.secs = p.secs
GROUP BY s.artist_id ORDER BY rank LIMIT 10
"""

PAGE_TRANSITION_COUNTS_SQL = """
SELECT from_page, to_page, count(*) AS transitions FROM (
  SELECT page AS from_page,
         lead(page) OVER (PARTITION BY userId, session_id ORDER BY itemInSession, ts NULLS LAST, page) AS to_page,
         lead(1) OVER (PARTITION BY userId, session_id ORDER BY itemInSession, ts NULLS LAST, page) AS has_next
  FROM (SELECT DISTINCT * FROM listen_events) d
) t WHERE has_next IS NOT NULL GROUP BY 1, 2
"""

USER_LEVEL_HISTORY_SQL = """
SELECT userId, level, ts AS valid_from, lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) AS valid_to
FROM (
  SELECT userId, level, ts,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev,
         lag(1) OVER (PARTITION BY userId ORDER BY ts, level) AS has_prev
  FROM listen_events WHERE userId <> '' AND ts IS NOT NULL
) r WHERE has_prev IS NULL OR prev IS DISTINCT FROM level
"""

CHURNED_USERS_SQL = """
WITH churn AS (
  SELECT userId, min(ts) AS churn_ts FROM listen_events
  WHERE page = 'Cancellation Confirmation' AND userId <> '' GROUP BY userId
)
SELECT c.userId, c.churn_ts,
       (SELECT count(*) FROM listen_events e
        WHERE e.userId = c.userId AND e.page = 'NextSong' AND e.ts < c.churn_ts) AS plays_before
FROM churn c
"""

HISTORY_PLAYS_PER_WEEK_SQL = """
SELECT CAST(year(t) AS INTEGER) AS year, CAST(week(t) AS INTEGER) AS week, level, count(*) AS plays
FROM (SELECT make_timestamp(CAST(floor(CAST(start_time AS DECIMAL(38,3)) / 1000) AS BIGINT) * 1000000) AS t, level
      FROM songplay_history WHERE start_time IS NOT NULL) h
GROUP BY 1, 2, 3
"""

ARTIST_DAILY_PLAYS_SQL = f"""
SELECT s.artist_id, {_DAY} AS date, count(*) AS plays,
       count(DISTINCT p.userId) FILTER (WHERE p.userId <> '') AS listeners
FROM {_KEYED_PLAYS} p
JOIN (SELECT *, trunc(CAST(duration AS DECIMAL(18,5))) AS secs FROM song_records) s
  ON s.title = p.song AND s.artist_name = p.artist AND s.secs = p.secs
WHERE p.ts IS NOT NULL
GROUP BY 1, 2
"""

LISTENER_RETENTION_COHORTS_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
  FROM {_PLAYS} p WHERE userId <> '' AND ts IS NOT NULL
), firsts AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId)
SELECT f.cohort_week, CAST(datediff('day', f.cohort_week, w.week) / 7 AS INTEGER) AS week_offset, count(*) AS listeners
FROM weeks w JOIN firsts f USING (userId)
GROUP BY 1, 2
"""

WEEKDAY_HOUR_PLAYS_SQL = f"""
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays
FROM {_PLAYS} p WHERE ts IS NOT NULL GROUP BY 1, 2
"""

UPGRADE_FUNNEL_BY_WEEK_SQL = f"""
SELECT week, sum(opened) AS opened, sum(submitted) AS submitted,
       sum(opened * submitted) AS opened_and_submitted,
       CASE WHEN sum(opened) > 0 THEN sum(opened * submitted) / sum(opened) END AS conversion
FROM (
  SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week, userId,
         max(CASE WHEN page = 'Upgrade' THEN 1 ELSE 0 END) AS opened,
         max(CASE WHEN page = 'Submit Upgrade' THEN 1 ELSE 0 END) AS submitted
  FROM listen_events WHERE userId <> '' AND ts IS NOT NULL GROUP BY 1, 2
) u
GROUP BY week HAVING sum(opened) > 0 OR sum(submitted) > 0
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
SELECT plays, count(*) AS sessions, avg(duration_ms) AS avg_duration_ms
FROM ({SESSION_SUMMARY_SQL}) s GROUP BY plays
"""

SKIP_RATE_BY_SONG_SQL = """
WITH plays AS (
    SELECT userId, session_id, ts, song, artist, trunc(CAST(length AS DECIMAL(18,5))) AS secs
    FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
), moments AS (
    SELECT *, lead(ts) OVER (PARTITION BY userId, session_id ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT userId, session_id, ts FROM plays) m
), songs AS (
    SELECT DISTINCT song_id, title, artist_name, trunc(CAST(duration AS DECIMAL(18,5))) AS secs FROM song_records
)
SELECT song_id, count(*) AS plays, count(*) FILTER (next_ts - p.ts < 500 * p.secs) AS skipped,
       count(*) FILTER (next_ts - p.ts < 500 * p.secs) / count(*) AS skip_rate
FROM plays p
JOIN moments m ON m.userId IS NOT DISTINCT FROM p.userId AND m.session_id IS NOT DISTINCT FROM p.session_id AND m.ts = p.ts
JOIN songs s ON s.title = p.song AND s.artist_name = p.artist AND s.secs = p.secs
WHERE next_ts IS NOT NULL
GROUP BY song_id
"""
