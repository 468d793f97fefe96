"""Appends and keyed merges into stored tables.

Merged tables are versioned: each merge writes a complete new version folder and
then appends one ledger row naming it, so readers switch versions atomically and
a failed merge leaves the current version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.conform import strict_int
from playledger.functions.keys import add_surrogate_key
from playledger.operators.activity import play_key_counts
from playledger.operators.checks import try_read_parquet
from playledger.operators.joins import catalogue_join
from playledger.operators.star import MATCH_KEYS, catalogue_keys, filter_plays
from playledger.plans import warehouse
from playledger.schemas import SONG_COLUMNS

VERSION_LEDGER = "_versions"


def append_songplays(spark: SparkSession, facts_path: str, new_facts: DataFrame) -> DataFrame:
    """Append facts to a stored fact table, numbering them above its maximum id.

    Stored rows are never rewritten.  New ids are the stored maximum plus one plus
    a per-row unique offset, so they are unique, non-negative and above every
    stored id; appending the same facts twice adds them twice with new ids.
    """
    stored = try_read_parquet(spark, facts_path)
    base = 0
    if stored is not None:
        top = stored.agg(F.max("songplay_id").alias("m")).first()["m"]
        base = 0 if top is None else int(top) + 1
    columns = [c for c in new_facts.columns if c != "songplay_id"]
    numbered = add_surrogate_key(new_facts.select(*columns), "songplay_id", base=base)
    numbered.write.mode("append").parquet(facts_path)
    return spark.read.parquet(facts_path)


def publish_version(spark: SparkSession, table_path: str, df: DataFrame) -> str:
    """Write ``df`` as a new complete version of the table at ``table_path``."""
    version = warehouse._stamp()
    df.write.mode("errorifexists").parquet(f"{table_path}/v={version}")
    warehouse._append_ledger(spark, f"{table_path}/{VERSION_LEDGER}", {"version": version, "published_at": version})
    return version


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    row = warehouse._latest(spark, f"{table_path}/{VERSION_LEDGER}", "version")
    if row is None:
        return None
    return spark.read.parquet(f"{table_path}/v={row['version']}")


def latest_user_attributes(plays: DataFrame) -> DataFrame:
    """One row per user id with the attributes of the user's latest play.

    Ties on ts go to the greatest (level, first_name, last_name, gender), nulls
    lowest.  The pick is a grouped max over a struct, combined on the map side.
    """
    rows = filter_plays(plays).where((F.col("userId") != "") & F.col("ts").isNotNull())
    best = rows.groupBy(strict_int(F.col("userId"), "userId").alias("user_id")).agg(
        F.max(F.struct("ts", "level", "firstName", "lastName", "gender")).alias("_best")
    )
    return best.select(
        "user_id",
        F.col("_best.firstName").alias("first_name"),
        F.col("_best.lastName").alias("last_name"),
        F.col("_best.gender").alias("gender"),
        F.col("_best.level").alias("level"),
        F.col("_best.ts").alias("last_ts"),
    )


def upsert_users(existing: DataFrame, batch_plays: DataFrame) -> DataFrame:
    """Merge a batch of plays into a users table keyed by user_id.

    Each user keeps the attributes of the latest play known, which ``last_ts`` dates, so
    a batch that arrives late changes nobody seen since.  Merging a batch again gives
    the same table.
    """
    columns = existing.columns
    newest = F.struct("last_ts", "level", "first_name", "last_name", "gender")
    both = existing.unionByName(latest_user_attributes(batch_plays))
    best = both.groupBy("user_id").agg(F.max(newest).alias("_best"))
    return best.select("user_id", "_best.*").select(*columns)


def catalogue_updates(parsed_songs: DataFrame) -> DataFrame:
    """Valid parsed song files reduced to one winning record per song_id.

    The latest ``landed_at`` wins, ties by the greatest path; values are held in the
    catalogue's types.
    """
    valid = parsed_songs.where(F.col("bad_reason").isNull())
    typed = valid.select(
        "song_id", "landed_at", "path",
        F.struct(
            F.col("song_id"),
            F.col("title"),
            F.col("year").cast("int").alias("year"),
            F.col("duration").cast("double").alias("duration"),
            F.col("artist_id"),
            F.expr("try_cast(artist_latitude as double)").alias("artist_latitude"),
            F.expr("try_cast(artist_longitude as double)").alias("artist_longitude"),
            F.col("artist_location"),
            F.col("artist_name"),
            F.col("num_songs").cast("int").alias("num_songs"),
        ).alias("_rec"),
    )
    winners = typed.groupBy("song_id").agg(F.max(F.struct("landed_at", "path", "_rec")).alias("_win"))
    return winners.select(*[F.col(f"_win._rec.{c}").alias(c) for c in SONG_COLUMNS])


def upsert_catalogue(existing: DataFrame, parsed_songs: DataFrame) -> DataFrame:
    """Replace the records of updated song ids and add new ones; repeats elsewhere kept."""
    updates = catalogue_updates(parsed_songs)
    kept = existing.join(updates.select("song_id"), "song_id", "left_anti")
    return kept.select(*SONG_COLUMNS).unionByName(updates)


def update_impact(events: DataFrame, existing: DataFrame, parsed_songs: DataFrame) -> DataFrame:
    """Facts that each updated song has now and would have after the update; nothing is changed.

    One row per song_id with a valid song file: is_new (the catalogue lacks it), facts_before
    and facts_after.  Plays are counted per match key before they meet the catalogue.
    """
    updates = catalogue_updates(parsed_songs)
    held = existing.join(updates.select("song_id"), "song_id", "left_semi")
    plays = play_key_counts(events)
    keys = lambda catalogue, name: catalogue_keys(catalogue).select(*MATCH_KEYS, "song_id", F.lit(name).alias("when"))
    matched = catalogue_join(plays, keys(held, "before").unionByName(keys(updates, "after")), MATCH_KEYS, distinct=True)
    facts = lambda name: F.sum(F.when(F.col("when") == name, F.col("_plays")).otherwise(0)).alias(f"facts_{name}")
    counts = matched.groupBy("song_id").agg(facts("before"), facts("after"))
    known = held.select("song_id").distinct().withColumn("known", F.lit(True))
    return updates.select("song_id").join(known, "song_id", "left").join(counts, "song_id", "left").select(
        "song_id", F.col("known").isNull().alias("is_new"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("facts_before", "facts_after")]
    )
