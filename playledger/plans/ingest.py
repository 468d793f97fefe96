"""Incremental, restartable loading of landed event files.

Progress lives in a ledger table under ``state_root``: one row per loaded file and
commit, written as the last step of each commit.  All lines of a commit, good and bad,
are written first, in one pass, into a folder named by the commit id, and readers only
take files that the ledger lists for that commit.  A load stopped at any point
therefore leaves each file either loaded or not; the next run skips every path in the
ledger and redoes the rest, so each file is loaded exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.checks import try_read_parquet
from playledger.schemas import STAGING_EVENTS
from playledger.sources.landed import EVENT_PREFIX, event_file_lines, parse_event_lines

LEDGER = "_loaded_files"
LINES = "staging_events"
STAGED = "source_path string, line_no bigint, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAGING_EVENTS)
QUARANTINED = "path string, line_no bigint, line string, reason string"


def _written_lines(spark: SparkSession, state_root: str) -> DataFrame | None:
    """Lines of all commits, finished or not; ``reason`` and ``line`` are null for good ones."""
    path = f"{state_root}/{LINES}"
    if try_read_parquet(spark, path) is None:
        return None
    return spark.read.schema(f"{STAGED}, line string, reason string, commit string").parquet(path)


def loaded_ledger(spark: SparkSession, state_root: str) -> DataFrame | None:
    return try_read_parquet(spark, f"{state_root}/{LEDGER}")


def pending_files(spark: SparkSession, files: DataFrame, state_root: str) -> DataFrame:
    events = files.where(F.col("path").startswith(EVENT_PREFIX))
    ledger = loaded_ledger(spark, state_root)
    if ledger is None:
        return events
    return events.join(ledger.select("path").distinct(), "path", "left_anti")


def ingest_once(spark: SparkSession, files: DataFrame, state_root: str, max_files: int | None = None) -> int:
    """Load the next pending files (earliest ``landed_at`` first) as one commit.

    Returns the number of files committed (0 when nothing is pending).
    """
    pending = pending_files(spark, files, state_root)
    if max_files is not None:
        chosen = pending.select("path", "landed_at").orderBy("landed_at", "path").limit(max_files)
        pending = pending.join(chosen.select("path"), "path", "left_semi")
    pending = pending.select("path", "landed_at", "content")
    if pending.limit(1).count() == 0:
        return 0
    commit = "c" + uuid.uuid4().hex
    parsed = parse_event_lines(event_file_lines(pending))
    parsed.select(
        F.col("path").alias("source_path"),
        "line_no",
        *STAGING_EVENTS.fieldNames(),
        F.when(F.col("bad_reason").isNotNull(), F.col("line")).alias("line"),
        F.col("bad_reason").alias("reason"),
        F.lit(commit).alias("commit"),
    ).write.mode("append").partitionBy("commit").parquet(f"{state_root}/{LINES}")
    # The ledger rows are derived from what was written; files without lines count too.
    loaded = pending.select("path")
    written = _written_lines(spark, state_root)
    if written is not None:
        per_file = written.where(F.col("commit") == commit).groupBy(F.col("source_path").alias("path")).agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"), F.count("reason").alias("bad_lines")
        )
        loaded = loaded.join(per_file, "path", "left")
    else:
        loaded = loaded.select("path", F.lit(0).alias("good_lines"), F.lit(0).alias("bad_lines"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    loaded.select("path", F.lit(commit).alias("commit"), count("good_lines"), count("bad_lines")).write.mode("append").parquet(
        f"{state_root}/{LEDGER}"
    )
    return loaded_ledger(spark, state_root).where(F.col("commit") == commit).count()


def ingest_pending(spark: SparkSession, files: DataFrame, state_root: str, max_files: int | None = None) -> DataFrame:
    """Commit pending files until none is left; return the per-file summary."""
    while ingest_once(spark, files, state_root, max_files) > 0:
        pass
    return loaded_summary(spark, state_root)


def loaded_summary(spark: SparkSession, state_root: str) -> DataFrame:
    ledger = loaded_ledger(spark, state_root)
    if ledger is None:
        return spark.createDataFrame([], "source_path string, good_lines bigint, bad_lines bigint")
    return ledger.select(F.col("path").alias("source_path"), "good_lines", "bad_lines")


def committed_rows(spark: SparkSession, state_root: str, which: str = "staging") -> DataFrame:
    """Good ("staging") or bad ("quarantine") lines of loaded files only; no rows before the first load."""
    ledger, rows = loaded_ledger(spark, state_root), _written_lines(spark, state_root)
    if ledger is None or rows is None:
        return spark.createDataFrame([], STAGED if which == "staging" else QUARANTINED)
    loaded = rows.join(ledger.select("commit", F.col("path").alias("source_path")), ["commit", "source_path"], "left_semi")
    if which == "staging":
        return loaded.where(F.col("reason").isNull()).select("source_path", "line_no", *STAGING_EVENTS.fieldNames())
    return loaded.where(F.col("reason").isNotNull()).select(F.col("source_path").alias("path"), "line_no", "line", "reason")
