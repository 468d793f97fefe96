"""Sequences of titles that many sessions play in the same order, by growing them title by title."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.star import filter_plays
from playledger.session import checkpointed

SESSION = ["userId", "session_id"]


def frequent_title_sequences(events: DataFrame, share: float = 0.02) -> DataFrame:
    """Title sequences that at least ``share`` of all sessions hold, with the number of these sessions.

    Repeated log rows count once.  Plays of a session are ordered by time, position and
    title; a session holds a sequence if its titles occur in this order, with any plays in
    between.  A sequence can only be frequent if it is so without its last title.  So each
    round takes the frequent ones, with the earliest place where each session completes
    them, and adds the titles that follow there.
    """
    rows = filter_plays(events.distinct()).where((F.col("userId") != "") & F.col("song").isNotNull() & F.col("ts").isNotNull())
    # The hash tells plays apart that agree in all three.
    place = F.struct("ts", "itemInSession", "song", F.xxhash64(*events.columns).alias("row"))
    plays = checkpointed(rows.select(*SESSION, F.col("song").alias("title"), place.alias("place")))
    titles = plays.select(*SESSION, "title").distinct()
    total = plays.select(*SESSION).distinct().count()
    often = lambda held, key: held.groupBy(key).agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= share * total)
    # Each of these takes up ``share`` of all sessions, so there are few.
    plays = checkpointed(plays.join(F.broadcast(often(titles, "title").select("title")), "title"))
    held = plays.groupBy(*SESSION, F.array("title").alias("titles")).agg(F.min("place").alias("end"))
    found = []
    while not found or not found[-1].isEmpty():
        later = plays.join(held, SESSION).where(F.col("place") > F.col("end"))
        longer = checkpointed(later.groupBy(*SESSION, F.array_append("titles", F.col("title")).alias("titles")).agg(F.min("place").alias("end")))
        found.append(checkpointed(often(longer, "titles")))
        held = longer.join(F.broadcast(found[-1].select("titles")), "titles")
    return reduce(DataFrame.unionByName, found).withColumn("session_share", F.col("sessions") / F.lit(total))
