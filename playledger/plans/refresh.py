"""Keeping the facts up to date as raw files land, without building them anew.

Files are taken in the order in which they landed, in any number of runs.  The texts of all
pending files are read in one pass, which writes the lines and song records of each run
apart.  A run then adds and withdraws only what it changes:

* its own plays are matched with the catalogue as it now stands;
* songs whose matching columns changed lose their facts, and all earlier plays are
  matched with the new records of these songs only.

So no stored fact is ever rewritten: a withdrawal hides the facts of a song from earlier
runs, and every other fact keeps its id.  A run counts only once its ledger row is written;
what a stopped run left behind is ignored, and its files are taken again.

Layout under ``root``: ``lines``, ``songs``, ``plays``, ``files``, ``facts`` and
``withdrawn``, each with a folder ``run=<id>`` per run; run ids sort by age.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.conform import whole_seconds
from playledger.functions.keys import add_surrogate_key
from playledger.operators.checks import try_read_parquet
from playledger.operators.joins import fits_broadcast
from playledger.operators.star import FACT_COLUMNS, fact_songplays, filter_plays
from playledger.plans import merge, warehouse
from playledger.schemas import STAGING_EVENTS, STAGING_SONGS
from playledger.sources.landed import event_file_lines, parse_event_lines, parse_song_files

_typed = lambda schema: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
PLAY_COLUMNS = ["page", "ts", "userId", "level", "session_id", "location", "userAgent", "song", "artist", "length"]
TABLES = {
    "lines": f"landed_at timestamp_ntz, digest string, path string, line_no bigint, line string, {_typed(STAGING_EVENTS)}, bad_reason string",
    "songs": f"path string, landed_at timestamp_ntz, {_typed(STAGING_SONGS)}, bad_reason string",
    "files": "path string, landed_at timestamp_ntz, digest string, repeats boolean",
    "plays": _typed(STAGING_EVENTS[c] for c in PLAY_COLUMNS),
    "facts": ", ".join(f"{c} {'bigint' if c == 'songplay_id' else 'string'}" for c in FACT_COLUMNS),
    "withdrawn": "song_id string",
}


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """Ids of all runs that took effect, oldest first."""
    ledger = try_read_parquet(spark, f"{root}/{warehouse.LEDGER}")
    return [] if ledger is None else sorted(r["run_id"] for r in ledger.select("run_id").collect())


def read_runs(spark: SparkSession, root: str, table: str, runs: list[str]) -> DataFrame:
    """The rows that ``runs`` wrote to a table, with their run."""
    schema = f"{TABLES[table]}, run string"
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}").where(F.col("run").isin(runs))


def pending_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Files that no run has taken yet; only their paths are compared."""
    runs = published_runs(spark, root)
    if not runs:
        return files
    paths = files.select("path").join(read_runs(spark, root, "files", runs).select("path"), "path", "left_anti")
    return files.join(F.broadcast(paths) if fits_broadcast(paths) else paths, "path", "left_semi")


def _write(rows: DataFrame, root: str, table: str) -> None:
    rows.write.mode("append").partitionBy("run").parquet(f"{root}/{table}")


def stage_files(spark: SparkSession, files: DataFrame, root: str, runs: int = 1) -> list[str]:
    """Stage all pending files for up to ``runs`` runs of about equal size, and return the runs' ids in order.

    Files that landed at the same moment stay together.  Nothing takes effect yet.
    """
    at = F.col("landed_at").cast("timestamp_ntz").alias("landed_at")
    pending = pending_files(spark, files, root).select("path", at, "content")
    cuts = [i / runs for i in range(1, runs)] + [1.0]
    found = pending.agg(F.percentile_approx("landed_at", cuts, 10_000)).first()[0]
    if not found:
        return []
    *bounds, _ = found
    bounds, old = sorted(set(bounds) - {found[-1]}), published_runs(spark, root)
    ids = [f"r{len(old) + i:08d}-{uuid.uuid4().hex[:8]}" for i in range(len(bounds) + 1)]
    run: Column = F.lit(ids[0])
    for bound, name in zip(bounds, ids[1:]):
        run = F.when(F.col("landed_at") > F.lit(bound.isoformat()).cast("timestamp_ntz"), name).otherwise(run)
    run = run.alias("run")

    digested = pending.withColumn("digest", F.sha2("content", 256))
    _write(parse_event_lines(event_file_lines(digested, ("landed_at", "digest"))).select("*", run), root, "lines")
    _write(parse_song_files(pending).select("*", run), root, "songs")

    # A file is a repeat if one with the same text landed before it.
    lines = read_runs(spark, root, "lines", ids)
    digests = lines.select("path", "digest").distinct()
    new = pending.select("path", "landed_at", run).join(digests, "path", "left")
    known = read_runs(spark, root, "files", old).select("path", "landed_at", "digest").unionByName(new.drop("run"))
    first = known.where("digest IS NOT NULL").groupBy("digest").agg(F.min(F.struct("landed_at", "path")).alias("first"))
    told = new.join(first, "digest", "left").withColumn("repeats", F.coalesce(F.col("first.path") != F.col("path"), F.lit(False)))
    _write(told.select("path", "landed_at", "digest", "repeats", "run"), root, "files")

    plays = filter_plays(lines.where("bad_reason IS NULL")).select("path", *PLAY_COLUMNS, "run")
    _write(plays.join(_repeats(spark, root, ids), "path", "left_anti").drop("path"), root, "plays")
    return ids


def _repeats(spark: SparkSession, root: str, runs: list[str]) -> DataFrame:
    paths = read_runs(spark, root, "files", runs).where("repeats").select("path")
    return F.broadcast(paths) if fits_broadcast(paths) else paths


def apply_run(spark: SparkSession, root: str, run: str) -> None:
    """Bring the facts up to date with one staged run; it takes effect with its ledger row."""
    old = published_runs(spark, root)
    catalogue = lambda runs: merge.catalogue_updates(read_runs(spark, root, "songs", runs))
    matching = F.struct("title", "artist_name", whole_seconds(F.col("duration")).alias("secs"), "artist_id")
    now = catalogue([*old, run])
    before = catalogue(old).select("song_id", matching.alias("before"))
    touched = read_runs(spark, root, "songs", [run]).select("song_id").distinct()
    compared = now.join(touched, "song_id").join(before, "song_id", "left")
    changed = compared.where(~F.col("before").eqNullSafe(matching))
    changed.where("before IS NOT NULL").select("song_id").write.parquet(f"{root}/withdrawn/run={run}")

    plays = lambda runs: read_runs(spark, root, "plays", runs).drop("run")
    facts = fact_songplays(plays([run]), now).unionByName(fact_songplays(plays(old), changed.drop("before")))
    top = read_runs(spark, root, "facts", old).agg(F.max("songplay_id")).first()[0]
    numbered = add_surrogate_key(facts.drop("songplay_id"), "songplay_id", base=0 if top is None else top + 1)
    numbered.write.parquet(f"{root}/facts/run={run}")
    warehouse.publish(spark, root, run)


def refresh_star(spark: SparkSession, files: DataFrame, root: str, runs: int = 1) -> DataFrame:
    """Take in all pending files in ``runs`` runs, and return the facts as they then stand.

    ``files`` (path, landed_at, content) may hold files of earlier calls; each is taken once.
    However the files are split into runs, the facts are the same but for their ids.
    """
    for run in stage_files(spark, files, root, runs):
        apply_run(spark, root, run)
    return current_facts(spark, root)


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    """All facts that no later run has withdrawn."""
    runs = published_runs(spark, root)
    gone = read_runs(spark, root, "withdrawn", runs).groupBy("song_id").agg(F.max("run").alias("gone"))
    gone = F.broadcast(gone) if fits_broadcast(gone) else gone
    facts = read_runs(spark, root, "facts", runs).join(gone, "song_id", "left")
    return facts.where("gone IS NULL OR run >= gone").select(*FACT_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bad lines (path, line_no, line, reason) of the files that were taken, repeats left out."""
    runs = published_runs(spark, root)
    bad = read_runs(spark, root, "lines", runs).where("bad_reason IS NOT NULL")
    return bad.join(_repeats(spark, root, runs), "path", "left_anti").select("path", "line_no", "line", F.col("bad_reason").alias("reason"))
