"""The daily build: stage, build the star schema, publish it, report on it.

``daily_build_or_reuse_report`` is the entry point a scheduler calls once a day.
It reuses the newest published run when that run already holds usable facts, and
otherwise builds a new run from the staged sources.  Either way it then publishes
the plays-per-title report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import checks, reports, star
from playledger.plans import warehouse
from playledger.schemas import STAR_TABLES
from playledger.sources import landed

STAR_ORDER = list(STAR_TABLES)


def star_tables(events: DataFrame, catalogue: DataFrame, mode: str = "truncate") -> dict[str, DataFrame]:
    """The five star tables as DataFrames (nothing is computed yet)."""
    return {
        "songplays": star.fact_songplays(events, catalogue, mode),
        "users": star.dim_users(events),
        "songs": star.dim_songs(catalogue),
        "artists": star.dim_artists(catalogue),
        "time": star.dim_time(events),
    }


def build_star_schema(
    spark: SparkSession, events: DataFrame, catalogue: DataFrame, root: str, mode: str = "truncate"
) -> tuple[str, DataFrame]:
    """Write all five star tables as one new published run.

    Returns the run id and a (table_name, row_count) DataFrame.  A bad user id (or
    any other failed cast or required column) fails the job before publishing, so
    readers keep seeing the previous run.
    """
    run_id = warehouse.publish_run(spark, root, star_tables(events, catalogue, mode))
    return run_id, warehouse.row_counts(spark, root, run_id, STAR_ORDER)


def build_from_sources(
    spark: SparkSession, sources: dict[str, DataFrame], root: str, mode: str = "truncate"
) -> tuple[str, DataFrame]:
    """Stage ``staging_events`` and ``staging_songs``, build the star tables from what was staged, and report.

    Tables and report become visible in one step after all of them are written.  A rejected
    file, a bad user id or any other failure publishes nothing, so readers keep the previous
    run and its report.
    Returns the run id and the published report.
    """
    run_id = warehouse.new_run_id()
    warehouse.write_tables(root, run_id, sources)
    events, catalogue = (warehouse.read_run_table(spark, root, run_id, n) for n in ("staging_events", "staging_songs"))
    warehouse.write_tables(root, run_id, star_tables(events, catalogue, mode))
    report_id = warehouse.save_report(root, run_report(spark, root, run_id))
    warehouse.publish(spark, root, run_id, report_id)
    return run_id, warehouse.read_report(spark, root)


def raw_files_to_star_report(spark: SparkSession, files: DataFrame, root: str) -> tuple[str, DataFrame]:
    """From raw JSON files (path, landed_at, content) to the plays-per-title report, as one new run."""
    staged = {"staging_events": landed.stage_event_logs(files), "staging_songs": landed.stage_song_files(files)}
    return build_from_sources(spark, staged, root)


def facts_ready(spark: SparkSession, root: str) -> tuple[str | None, bool]:
    """The newest run and whether its songplays hold a row with a non-null song_id."""
    run_id = warehouse.latest_run(spark, root)
    if run_id is None:
        return None, False
    probe = checks.facts_ready(spark, warehouse.run_path(root, run_id, "songplays"))
    return run_id, bool(probe.first()["ready"])


def run_report(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Plays per title over a published run's songplays and songs."""
    return reports.plays_per_title(
        warehouse.read_run_table(spark, root, run_id, "songplays"),
        warehouse.read_run_table(spark, root, run_id, "songs"),
    )


def daily_build_or_reuse_report(
    spark: SparkSession,
    events: DataFrame,
    catalogue: DataFrame,
    root: str,
    force: bool = False,
    mode: str = "truncate",
) -> tuple[str, DataFrame]:
    """Reuse or build the star schema, then publish and return the report.

    Returns the run id used and the published report read back from its files.
    Only a missing or fact-less run, or ``force``, triggers a rebuild; read errors
    other than a missing table propagate instead of forcing a rebuild.
    """
    run_id, ready = facts_ready(spark, root)
    if force or not ready:
        return build_from_sources(spark, {"staging_events": events, "staging_songs": catalogue}, root, mode)
    warehouse.write_report(spark, root, run_report(spark, root, run_id))
    return run_id, warehouse.read_report(spark, root)


def plays_per_title_report(spark: SparkSession, songplays: DataFrame, songs: DataFrame, root: str) -> DataFrame:
    """Count plays per title, save the report as gzip Parquet, return what was saved."""
    warehouse.write_report(spark, root, reports.plays_per_title(songplays, songs))
    return warehouse.read_report(spark, root)


def top_titles_chart_data(spark: SparkSession, root: str, run_id: str | None = None, k: int = 5) -> DataFrame:
    """Top titles of the saved report for the chart; the report is also archived.

    The current report stays in place; the history gains (or replaces) ``run_id``,
    by default the current UTC time such as ``20240101T000000Z``.
    """
    report = warehouse.read_report(spark, root)
    warehouse.archive_report(spark, root, report, run_id or warehouse.utc_run_id())
    return reports.top_titles(report, k)


# Reference SQL (DuckDB) for the daily build.
_FACTS = """(SELECT s.song_id FROM (SELECT * FROM listen_events WHERE page = 'NextSong') p
             JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist
              AND trunc(CAST(s.duration AS DECIMAL(18,5))) = trunc(CAST(p.length AS DECIMAL(18,5))))"""

BUILD_STAR_SCHEMA_SQL = f"""
SELECT 'songplays' AS table_name, count(*) AS row_count FROM {_FACTS} f
UNION ALL SELECT 'users', count(*) FROM listen_events WHERE page = 'NextSong'
UNION ALL SELECT 'songs', count(*) FROM song_records
UNION ALL SELECT 'artists', count(*) FROM song_records
UNION ALL SELECT 'time', count(*) FROM listen_events WHERE page = 'NextSong'
"""

DAILY_BUILD_OR_REUSE_REPORT_SQL = f"""
SELECT s.title, count(*) AS count
FROM {_FACTS} f JOIN song_records s ON s.song_id = f.song_id
GROUP BY s.title
"""
