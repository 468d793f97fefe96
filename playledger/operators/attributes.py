"""Facts with their listener's attributes as they were when it was played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import fits_broadcast
from playledger.operators.sequences import with_last_known

BUCKET_MS = 3_600_000
FACT = ["songplay_id", "start_time", "user_id", "song_id"]


def plays_with_listener_attributes(facts: DataFrame, events: DataFrame) -> DataFrame:
    """One row per fact with first_name, last_name, gender and listener_level from the log.

    They come from the listener's latest log row that is not after the play; of rows with
    the same time the greatest (level, first name, last name, gender) counts.  Before a
    listener's first log row, that row gives the names and the level is null.  All four are
    null where the fact has no time or listener, or the log no row of them.
    """
    known = events.where((F.col("userId") != "") & F.col("ts").isNotNull())
    seen = known.groupBy(F.col("userId").alias("user_id"), F.col("ts").alias("at")).agg(
        F.max(F.struct("level", "firstName", "lastName", "gender")).alias("attributes")
    )
    placed = F.col("start_time").isNotNull() & (F.col("user_id") != "")
    dated = facts.select(*FACT, F.when(placed, F.col("start_time").cast("bigint")).alias("at"))
    # Log rows and plays in one sequence per listener; a play follows log rows of its time.
    both = dated.where("at IS NOT NULL").withColumn("is_play", F.lit(True)).unionByName(seen.withColumn("is_play", F.lit(False)), allowMissingColumns=True)
    found = with_last_known(both, ["user_id"], F.floor(F.col("at") / BUCKET_MS), ["at", "is_play"], "attributes", "latest").where("is_play")

    first = seen.groupBy("user_id").agg(F.min_by("attributes", "at").alias("first"))
    early = found.where("latest IS NULL").join(F.broadcast(first) if fits_broadcast(first) else first, "user_id", "left")
    names = lambda source: [F.col(f"{source}.{c}").alias(n) for c, n in (("firstName", "first_name"), ("lastName", "last_name"), ("gender", "gender"))]
    none = F.lit(None).cast("string")
    return (
        found.where("latest IS NOT NULL").select(*FACT, *names("latest"), F.col("latest.level").alias("listener_level"))
        .unionByName(early.select(*FACT, *names("first"), none.alias("listener_level")))
        .unionByName(dated.where("at IS NULL").select(*FACT, *[none.alias(c) for c in ("first_name", "last_name", "gender", "listener_level")]))
    )


# Reference SQL (DuckDB) over the stored facts: an as-of join.
STORED_PLAYS_WITH_ATTRIBUTES_SQL = """
WITH seen AS (
  SELECT userId, ts, max({'a': level, 'b': firstName, 'c': lastName, 'd': gender}) AS x
  FROM (SELECT userId, ts, coalesce(level, '') AS level, coalesce(firstName, '') AS firstName,
               coalesce(lastName, '') AS lastName, coalesce(gender, '') AS gender
        FROM listen_events WHERE userId <> '' AND ts IS NOT NULL) GROUP BY userId, ts
), first AS (SELECT userId, arg_min(x, ts) AS x FROM seen GROUP BY userId),
facts AS (SELECT *, CASE WHEN user_id <> '' THEN CAST(start_time AS BIGINT) END AS at FROM songplay_history)
SELECT f.songplay_id, f.start_time, f.user_id, f.song_id,
       nullif(coalesce(s.x.b, e.x.b), '') AS first_name, nullif(coalesce(s.x.c, e.x.c), '') AS last_name,
       nullif(coalesce(s.x.d, e.x.d), '') AS gender, nullif(s.x.a, '') AS listener_level
FROM facts f ASOF LEFT JOIN seen s ON s.userId = f.user_id AND f.at >= s.ts
LEFT JOIN first e ON e.userId = f.user_id AND f.at IS NOT NULL
"""
