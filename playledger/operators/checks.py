"""Data checks: declared constraints, table audits, readiness probe, duplicates."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from playledger.operators.star import dim_artists, dim_songs
from playledger.session import checkpointed

AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("exists", BooleanType()),
    StructField("row_count", LongType()),
])


def _not_null_rule(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"not_null:{column}").alias("rule"), "violations"
    )


def _unique_rule(df: DataFrame, table: str, column: str) -> DataFrame:
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"unique:{column}").alias("rule"), "violations"
    )


def check_constraints(df: DataFrame, table: str, not_null: tuple[str, ...] = (), key: str | None = None) -> DataFrame:
    """One row per rule with its violation count (null rows, or repeated key values)."""
    parts = [_not_null_rule(df, table, c) for c in not_null]
    if key is not None:
        parts.append(_unique_rule(df, table, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_catalogue_constraints(catalogue: DataFrame) -> DataFrame:
    songs = dim_songs(catalogue, enforce=False)
    artists = dim_artists(catalogue)
    return check_constraints(songs, "songs", ("title", "artist_id"), "song_id").unionByName(
        check_constraints(artists, "artists", (), "artist_id")
    )


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None if the path does not exist or holds no files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        condition = (exc.getCondition() or "") if hasattr(exc, "getCondition") else ""
        if condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Path does not exist" in str(exc):
            return None
        raise


def load_audit_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """For each named table path: whether it exists and its row count (null if absent).

    Counts are Spark aggregates over each table, unioned into one result.
    """
    parts = []
    for name, path in tables.items():
        df = try_read_parquet(spark, path)
        if df is None:
            parts.append(spark.createDataFrame([(name, False, None)], AUDIT_SCHEMA))
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "row_count"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def facts_ready(spark: SparkSession, path: str) -> DataFrame:
    """One row: ``ready`` is true if the fact table exists with a non-null song_id.

    Stops at the first qualifying row.  A missing or file-less table is not ready;
    any other read error propagates.
    """
    facts = try_read_parquet(spark, path)
    if facts is None:
        return spark.createDataFrame([(False,)], "ready boolean")
    return facts.where(F.col("song_id").isNotNull()).limit(1).agg(
        (F.count(F.lit(1)) > 0).alias("ready")
    )


def duplicate_song_id_report(catalogue: DataFrame) -> DataFrame:
    """Song ids held by two or more records, with their record and distinct-version counts."""
    versions = catalogue.groupBy(*catalogue.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("song_id")
        .agg(F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("records") > 1)
    )


def dedupe_repeated_events(events: DataFrame) -> DataFrame:
    """One copy of each identical row (all columns, nulls equal); idempotent."""
    return events.distinct()


def dedupe_retry_files(files: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file, with the file that is kept.

    Contents are compared by SHA-256 digest and length, so only digests, not file
    texts, are shuffled.  In each group the least (landed_at, path) is kept.  The
    digests are written once, so the file texts are read a single time.
    """
    digested = checkpointed(
        files.select(
            "path", "landed_at",
            F.sha2(F.col("content"), 256).alias("_digest"),
            F.length("content").alias("_len"),
        )
    )
    kept = digested.groupBy("_digest", "_len").agg(
        F.min(F.struct("landed_at", "path")).alias("_kept"), F.count(F.lit(1)).alias("_files")
    ).where(F.col("_files") > 1)
    return digested.join(kept, ["_digest", "_len"]).where(
        F.col("path") != F.col("_kept.path")
    ).select("path", F.col("_kept.path").alias("kept_path"), "landed_at")


# Reference SQL (DuckDB) for the checks.
CHECK_CATALOGUE_CONSTRAINTS_SQL = """
SELECT 'songs' AS table_name, 'not_null:title' AS rule, count(*) FILTER (WHERE title IS NULL) AS violations FROM song_records
UNION ALL
SELECT 'songs', 'not_null:artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM song_records
UNION ALL
SELECT 'songs', 'unique:song_id', count(*) FROM (
  SELECT song_id FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1) d
UNION ALL
SELECT 'artists', 'unique:artist_id', count(*) FROM (
  SELECT artist_id FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1) d
"""

LOAD_AUDIT_ROW_COUNTS_SQL = """
SELECT 'listen_events' AS table_name, true AS "exists", count(*) AS row_count FROM listen_events
UNION ALL SELECT 'song_records', true, count(*) FROM song_records
UNION ALL SELECT 'landed_files', true, count(*) FROM landed_files
UNION ALL SELECT 'songplay_history', true, count(*) FROM songplay_history
UNION ALL SELECT 'missing_table', false, CAST(NULL AS BIGINT)
"""

FACTS_READY_PROBE_SQL = "SELECT count(song_id) > 0 AS ready FROM songplay_history"

DUPLICATE_SONG_ID_REPORT_SQL = """
SELECT song_id, CAST(sum(n) AS BIGINT) AS records, count(*) AS versions
FROM (SELECT song_id, title, year, duration, artist_id, artist_latitude, artist_longitude,
             artist_location, artist_name, num_songs, count(*) AS n
      FROM song_records GROUP BY ALL) v
GROUP BY song_id HAVING sum(n) > 1
"""

DEDUPE_REPEATED_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"

DEDUPE_RETRY_FILES_SQL = """
SELECT path, kept_path, landed_at FROM (
  SELECT path, landed_at,
         first_value(path) OVER (PARTITION BY content ORDER BY landed_at, path) AS kept_path
  FROM landed_files
) f WHERE path <> kept_path
"""
