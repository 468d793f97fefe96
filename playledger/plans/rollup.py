"""A stored rollup of plays per artist and day, of which only changed days are written again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.timeparts import utc_date


def fact_date() -> Column:
    """The UTC date of a fact, from its start time as text."""
    return utc_date(F.col("start_time").cast("bigint"))


def roll_up(facts: DataFrame) -> DataFrame:
    """date, artist_id, plays (repeats counted) and listeners (distinct, null and empty not counted) of dated facts."""
    dated = facts.where(F.col("start_time").isNotNull()).withColumn("date", fact_date())
    # By listener first, so that no artist's listeners meet in one task.
    by_listener = dated.groupBy("date", "artist_id", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    return by_listener.groupBy("date", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.when(F.col("user_id") != "", 1)).alias("listeners")
    )


def store_days(rollup: DataFrame, path: str) -> None:
    """Write the days of a rollup, each into a folder of its own; other days' files stay as they are."""
    dealt = rollup.repartition("date")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def refresh_days(spark: SparkSession, path: str, stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add ``new`` facts to the rollup of ``stored`` ones at ``path``, and return all of it.

    Days with a new fact are computed again from all their facts, since listeners can't be
    added up; ``refreshed`` tells these days from the others.  Running it again after a
    failure gives the same rows.
    """
    # One row per calendar day.
    days = F.broadcast(new.where(F.col("start_time").isNotNull()).select(fact_date().alias("date")).distinct())
    facts = stored.select("start_time", "artist_id", "user_id").unionByName(new.select("start_time", "artist_id", "user_id"))
    store_days(roll_up(facts.where(F.col("start_time").isNotNull()).join(days, fact_date() == F.col("date"), "left_semi")), path)
    rollup = spark.read.parquet(path).join(days.withColumn("refreshed", F.lit(True)), "date", "left")
    return rollup.select("date", "artist_id", "plays", "listeners", F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


# Reference SQL (DuckDB): the rollup of all facts at once.
ARTIST_DAILY_PLAYS_ROLLUP_SQL = """
WITH new AS (
  SELECT CAST(p.ts AS VARCHAR) AS start_time, p.userId AS user_id, s.artist_id
  FROM listen_events p JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist
   AND trunc(CAST(s.duration AS DECIMAL(18,5))) = trunc(CAST(p.length AS DECIMAL(18,5)))
  WHERE p.page = 'NextSong'
), facts AS (
  SELECT start_time, user_id, artist_id, true AS fresh FROM new
  UNION ALL SELECT start_time, user_id, artist_id, false FROM songplay_history
), dated AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(CAST(start_time AS BIGINT) / 86400000) AS INTEGER) AS DATE) AS date, *
  FROM facts WHERE start_time IS NOT NULL
)
SELECT date, artist_id, count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners,
       date IN (SELECT date FROM dated WHERE fresh) AS refreshed
FROM dated GROUP BY date, artist_id
"""
