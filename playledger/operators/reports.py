"""Plays-per-title report, its scoped variant, top-k ranking and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.keys import add_dense_index
from playledger.functions.timeparts import utc_date
from playledger.operators.joins import catalogue_join
from playledger.session import checkpointed


def plays_per_title(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count joined (fact row, songs row) pairs per title; titles with no play are absent.

    Facts are first counted per ``song_id`` with a map-side partial aggregate, so the
    join moves one row per played song instead of one row per play, and a hot song
    never concentrates play rows in one task.
    """
    per_song = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("_plays")
    )
    titled = catalogue_join(per_song, songs.select("song_id", "title"), ["song_id"], unique=True)
    return titled.groupBy("title").agg(F.sum("_plays").cast("bigint").alias("count"))


def join_plays_to_songs(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Each stored fact row with the attributes of every songs row of its song_id.

    Facts with no song vanish and repeated song records multiply rows.  The songs
    side is broadcast only under a proven row bound; beyond it hot song ids are
    split over several tasks (see ``catalogue_join``).
    """
    facts = songplays.select("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id")
    attrs = songs.select("song_id", "title", "year", "duration")
    return catalogue_join(facts, attrs, ["song_id"]).select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "title", "year", "duration"
    )


def report_scope(songplays: DataFrame, songs: DataFrame, low: str = "f", high: str = "p") -> tuple[DataFrame, DataFrame]:
    """Facts whose level lies in [low, high] as text, and songs with a known year."""
    return (
        songplays.where(F.col("level").between(F.lit(low), F.lit(high))),
        songs.where(F.col("year").isNotNull()),
    )


def weekly_title_chart(songplays: DataFrame, songs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played titles of every week that starts on Monday (UTC), with their history on the chart.

    Ties go to the lesser title.  ``previous_rank`` is the rank in the calendar week before,
    ``best_rank`` the best one up to this week, and ``weeks_on_chart`` counts the weeks so far.
    """
    day = utc_date(F.col("start_time").cast("bigint"))
    week = F.date_sub(day, F.weekday(day)).alias("week_start")
    per_song = songplays.where(F.col("start_time").isNotNull() & F.col("song_id").isNotNull()).groupBy("song_id", week).agg(F.count(F.lit(1)).alias("_plays"))
    titled = catalogue_join(per_song, songs.select("song_id", "title"), ["song_id"], distinct=True)
    plays = titled.groupBy("week_start", "title").agg(F.sum("_plays").alias("plays"))
    # Spark keeps only the first few rows of each week before it shuffles them.
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("plays"), "title"))
    chart = plays.withColumn("rank", rank).where(F.col("rank") <= k)
    so_far = Window.partitionBy("title").orderBy("week_start")
    last_week = F.lag("week_start").over(so_far) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", "title", "plays",
        F.when(last_week, F.lag("rank").over(so_far)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("best_rank"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


def plays_per_title_scoped(songplays: DataFrame, songs: DataFrame, low: str = "f", high: str = "p") -> DataFrame:
    facts, scoped_songs = report_scope(songplays, songs, low, high)
    return plays_per_title(facts, scoped_songs)


def _report_order() -> list[Column]:
    return [F.col("count").desc(), F.col("title").asc_nulls_last()]


def top_titles(report: DataFrame, k: int | None = 5) -> DataFrame:
    """The k rows with the largest count, ties by title (nulls last), ranked 1..k.

    With a k, Spark plans a distributed top-k (``TakeOrderedAndProject``): each task
    keeps k rows and only those reach the final ranking.  With ``k=None`` every row
    is ranked through a range-partitioned sort and distributed dense numbering.
    """
    if k is not None:
        top = report.orderBy(*_report_order()).limit(k)
        ranked = top.select(
            F.row_number().over(Window.orderBy(*_report_order())).cast("int").alias("rank"),
            "title",
            "count",
        )
        return ranked
    # The sorted report is written once so that the numbering sees a fixed order.
    ordered = checkpointed(report.orderBy(*_report_order()))
    return add_dense_index(ordered, "rank", base=1).select(
        F.col("rank").cast("int").alias("rank"), "title", "count"
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A handful of rows for a quick look; which rows is left to the engine."""
    return df.limit(n)


# Reference SQL (DuckDB) for the reports.
_SONGS = "(SELECT song_id, title, year FROM song_records)"

PLAYS_PER_TITLE_SQL = f"""
SELECT s.title, CAST(count(*) AS BIGINT) AS count
FROM songplay_history f JOIN {_SONGS} s ON s.song_id = f.song_id
GROUP BY s.title
"""

PLAYS_PER_TITLE_SCOPED_SQL = f"""
SELECT s.title, CAST(count(*) AS BIGINT) AS count
FROM (SELECT * FROM songplay_history WHERE level >= 'f' AND level <= 'p') f
JOIN (SELECT * FROM {_SONGS} x WHERE year IS NOT NULL) s ON s.song_id = f.song_id
GROUP BY s.title
"""

TOP_TITLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, title ASC NULLS LAST) AS INTEGER) AS rank, title, count
FROM ({PLAYS_PER_TITLE_SQL}) r
ORDER BY count DESC, title ASC NULLS LAST
LIMIT 5
"""

ARCHIVE_REPORT_RUN_SQL = f"SELECT '20240101T000000Z' AS run_id, title, count FROM ({PLAYS_PER_TITLE_SQL}) r"

JOIN_PLAYS_TO_SONGS_SQL = """
SELECT f.songplay_id, f.start_time, f.user_id, f.level, f.song_id, f.artist_id, s.title, s.year,
       CAST(trunc(CAST(s.duration AS DECIMAL(18,5))) AS INTEGER) AS duration
FROM songplay_history f JOIN song_records s ON s.song_id = f.song_id
"""

SCAN_SONGPLAYS_BY_LEVEL_BOUNDS_SQL = "SELECT * FROM songplay_history WHERE level >= 'f' AND level <= 'p'"

WEEKLY_TITLE_CHART_SQL = """
WITH plays AS (
  SELECT CAST(date_trunc('week', to_timestamp(floor(CAST(h.start_time AS BIGINT) / 1000))) AS DATE) AS week_start, s.title, count(*) AS plays
  FROM songplay_history h JOIN song_records s ON s.song_id = h.song_id WHERE h.start_time IS NOT NULL GROUP BY ALL
), chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, title) AS INTEGER) AS rank FROM plays QUALIFY rank <= 5
)
SELECT c.week_start, c.rank, c.title, c.plays, any_value(p.rank) AS previous_rank, min(o.rank) AS best_rank, count(*) AS weeks_on_chart
FROM chart c JOIN chart o ON o.title = c.title AND o.week_start <= c.week_start
LEFT JOIN chart p ON p.title = c.title AND p.week_start = c.week_start - 7
GROUP BY c.week_start, c.rank, c.title, c.plays
"""
