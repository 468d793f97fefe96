"""Listeners whose sessions play at the same time, found by sweeping over play starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.conform import whole_seconds
from playledger.operators.sequences import with_running_total
from playledger.operators.star import filter_plays

# Running counts are carried from one such span of time to the next.
SPAN_MS = 3_600_000


def _changes(steps: DataFrame, keys: list[str]) -> DataFrame:
    """``playing`` after each instant at which the number of things playing changes, and ``before`` it."""
    summed = steps.groupBy(*keys, "at").agg(F.sum("step").alias("step")).where("step <> 0")
    counted = with_running_total(summed, keys, F.floor(F.col("at") / SPAN_MS), "at", "step", "playing")
    return counted.withColumn("before", F.col("playing") - F.col("step"))


def simultaneous_listening(events: DataFrame) -> DataFrame:
    """Listeners with two or more sessions playing at the same moment.

    A play runs from its time for its whole seconds; a session plays while any of its plays
    runs.  Returns userId, ``peak_sessions`` (most sessions at one moment) and
    ``overlap_ms`` (total time with two or more).  Plays without listener, time or length
    are left out; repeated rows change nothing.
    """
    plays = filter_plays(events).where((F.col("userId") != "") & F.col("ts").isNotNull() & F.col("length").isNotNull())
    end = F.col("ts") + whole_seconds(F.col("length"), "truncate").cast("bigint") * 1000
    ends = F.inline(F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step"))))
    in_session = _changes(plays.select("userId", "session_id", ends), ["userId", "session_id"])
    # A session starts playing with its first running play and stops with its last.
    turns = in_session.where((F.col("playing") > 0) != (F.col("before") > 0))
    sessions = _changes(turns.select("userId", "at", F.when(F.col("playing") > 0, 1).otherwise(-1).alias("step")), ["userId"])
    several, had_several = F.col("playing") > 1, F.col("before") > 1
    # The time between all starts and ends of such spells, without pairing them.
    time = F.when(several & ~had_several, -F.col("at")).when(had_several & ~several, F.col("at"))
    found = sessions.where(several | had_several).groupBy("userId")
    return found.agg(F.max("playing").cast("bigint").alias("peak_sessions"), F.sum(time).alias("overlap_ms"))


# Reference SQL (DuckDB): every stretch between two neighbouring starts or ends, with the sessions playing in it.
SIMULTANEOUS_LISTENING_SQL = """
WITH plays AS (
  SELECT DISTINCT userId, session_id, ts AS a, ts + CAST(trunc(CAST(length AS DECIMAL(18,5))) AS BIGINT) * 1000 AS b
  FROM listen_events WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL AND length IS NOT NULL
), points AS (
  SELECT userId, a AS t FROM plays UNION SELECT userId, b FROM plays
), stretches AS (
  SELECT userId, t, lead(t) OVER (PARTITION BY userId ORDER BY t) AS until FROM points
), playing AS (
  SELECT s.userId, s.t, s.until, count(DISTINCT p.session_id) AS n
  FROM stretches s JOIN plays p ON p.userId = s.userId AND p.a <= s.t AND p.b > s.t
  GROUP BY ALL
)
SELECT userId, max(n) AS peak_sessions, CAST(sum(until - t) AS BIGINT) AS overlap_ms
FROM playing WHERE n >= 2 GROUP BY userId
"""
