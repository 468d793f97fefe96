"""Ready-to-run jobs over a data folder holding the raw tables as Parquet.

Each function takes a SparkSession and the folder holding ``listen_events``,
``song_records``, ``landed_files`` and ``songplay_history`` and returns the job's
result as a DataFrame.  Jobs that write (star tables, reports, history, ingest
ledgers, stream sinks) write into a new folder under the session's shared folder
(``spark.checkpoint.dir``) and return a DataFrame read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.timeparts import calendar_parts, epoch_ms_to_timestamp as _to_ts
from playledger.operators import activity, attributes, checks, graph, keyfinder, learning, overlaps, patterns, reports, similarity, sketches, star
from playledger.plans import backfill, daily, erasure, ingest, merge, refresh, rollup, warehouse
from playledger.session import new_work_dir
from playledger.sources import landed, tables
from playledger.sources.jdbc import scan_by_predicates, range_predicates, bound_predicates
from playledger.schemas import EVENT_COLUMNS, LANDED_FILES, LISTEN_EVENTS, SONGPLAYS
from playledger.streaming import jobs as sjobs

REPORT_RUN_ID = "20240101T000000Z"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.listen_events(spark, root)


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return tables.song_records(spark, root)


# --- star schema -----------------------------------------------------------

def filter_plays(spark: SparkSession, root: str) -> DataFrame:
    """Song plays only: event rows whose page is exactly NextSong, all 18 columns."""
    return star.filter_plays(_events(spark, root)).select(*EVENT_COLUMNS)


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension: one row per play with the listener's id and attributes, repeats kept."""
    return star.dim_users(_events(spark, root))


def dim_users_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension without repeated rows."""
    return star.dim_users(_events(spark, root), distinct=True)


def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension: one row per catalogue record, duration in whole seconds."""
    return star.dim_songs(_catalogue(spark, root))


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: one row per catalogue record with the artist's attributes."""
    return star.dim_artists(_catalogue(spark, root))


def dim_artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension without repeated rows."""
    return star.dim_artists(_catalogue(spark, root), distinct=True)


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: one row per play with its UTC instant and calendar parts."""
    return star.dim_time(_events(spark, root))


def fact_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Songplays fact table: plays matched to catalogue records on title, artist and whole-second length."""
    return star.fact_songplays(_events(spark, root), _catalogue(spark, root))


def fact_songplays_exact_duration(spark: SparkSession, root: str) -> DataFrame:
    """Songplays with length matched to duration at five decimals."""
    return star.fact_songplays(_events(spark, root), _catalogue(spark, root), mode="exact")


def fact_songplays_rounded_duration(spark: SparkSession, root: str) -> DataFrame:
    """Songplays with length and duration rounded half away from zero before matching."""
    return star.fact_songplays(_events(spark, root), _catalogue(spark, root), mode="round")


def lookup_song_ids(spark: SparkSession, root: str) -> DataFrame:
    """Song and artist ids of each play's matches through the songs and artists dimensions."""
    return star.lookup_song_ids(_events(spark, root), _catalogue(spark, root))


def conform_staging_types(spark: SparkSession, root: str) -> DataFrame:
    """Play rows converted to the declared fact and dimension types; bad user ids fail the job."""
    return star.conform_staging_types(_events(spark, root))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each play with a unique non-negative 64-bit id."""
    return star.surrogate_keys(_events(spark, root))


def epoch_ms_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each event time as a UTC timestamp at whole-second precision."""
    return _events(spark, root).select("ts", _to_ts(F.col("ts")).alias("event_time"))


def calendar_parts_of_events(spark: SparkSession, root: str) -> DataFrame:
    """Hour, day, ISO week, month, year and Sunday-based weekday of each event's UTC time."""
    return _events(spark, root).select("ts", *calendar_parts(F.col("ts")))


# --- reports ---------------------------------------------------------------

def plays_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Stored plays per song title, songs sharing a title merged."""
    return reports.plays_per_title(tables.songplay_history(spark, root), star.dim_songs(_catalogue(spark, root)))


def join_plays_to_songs(spark: SparkSession, root: str) -> DataFrame:
    """Each stored fact row with the attributes of the songs sharing its song id."""
    return reports.join_plays_to_songs(tables.songplay_history(spark, root), star.dim_songs(_catalogue(spark, root)))


def plays_per_title_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Plays per title for levels between 'f' and 'p' and songs with a known year."""
    return reports.plays_per_title_scoped(
        tables.songplay_history(spark, root), star.dim_songs(_catalogue(spark, root))
    )


def top_titles(spark: SparkSession, root: str) -> DataFrame:
    """The five most-played titles, ranked, ties by title."""
    return reports.top_titles(plays_per_title(spark, root), k=5)


def weekly_title_chart(spark: SparkSession, root: str) -> DataFrame:
    """The five most played titles of every week, with their history on the chart."""
    return reports.weekly_title_chart(tables.songplay_history(spark, root), _catalogue(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ten rows of the event log for a quick look."""
    return reports.preview(_events(spark, root), 10)


def plays_per_title_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays per title saved as a gzip Parquet report, read back."""
    work = new_work_dir(spark, "plays_per_title_report")
    return daily.plays_per_title_report(
        spark, tables.songplay_history(spark, root), star.dim_songs(_catalogue(spark, root)), work
    )


def archive_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The plays-per-title report stored in the report history under a fixed UTC run id."""
    work = new_work_dir(spark, "archive_report_run")
    return warehouse.archive_report(spark, work, plays_per_title(spark, root), REPORT_RUN_ID)


def top_titles_chart_data(spark: SparkSession, root: str) -> DataFrame:
    """Top five titles of the saved report for the chart; the report is archived."""
    work = new_work_dir(spark, "top_titles_chart_data")
    daily.plays_per_title_report(
        spark, tables.songplay_history(spark, root), star.dim_songs(_catalogue(spark, root)), work
    )
    return daily.top_titles_chart_data(spark, work, REPORT_RUN_ID)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """All five star tables written as one published run, with their row counts."""
    work = new_work_dir(spark, "warehouse")
    _, counts = daily.build_star_schema(spark, _events(spark, root), _catalogue(spark, root), work)
    return counts


def daily_build_or_reuse_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily job on a fresh warehouse: build the star schema, publish the report."""
    work = new_work_dir(spark, "warehouse")
    _, report = daily.daily_build_or_reuse_report(spark, _events(spark, root), _catalogue(spark, root), work)
    return report


# --- checks ----------------------------------------------------------------

def check_catalogue_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the songs and artists required columns and keys."""
    return checks.check_catalogue_constraints(_catalogue(spark, root))


def load_audit_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each given table exists and how many rows it holds."""
    names = ["listen_events", "song_records", "landed_files", "songplay_history", "missing_table"]
    return checks.load_audit_row_counts(spark, {n: tables.table_path(root, n) for n in names})


def facts_ready_probe(spark: SparkSession, root: str) -> DataFrame:
    """Whether the stored fact table holds a row with a song id."""
    return checks.facts_ready(spark, tables.table_path(root, "songplay_history"))


def discover_table_keys(spark: SparkSession, root: str) -> DataFrame:
    """The smallest column sets that identify the rows of each catalogue and star table."""
    events, catalogue = _events(spark, root), _catalogue(spark, root)
    return keyfinder.discover_table_keys({
        "staging_songs": catalogue,
        "songplays": tables.songplay_history(spark, root).drop("songplay_id"),
        "songs": star.dim_songs(catalogue),
        "artists": star.dim_artists(catalogue),
        "users": star.dim_users(events),
        "time": star.dim_time(events),
    })


def duplicate_song_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue song ids with more than one record, and their distinct versions."""
    return checks.duplicate_song_id_report(_catalogue(spark, root))


def dedupe_repeated_events(spark: SparkSession, root: str) -> DataFrame:
    """The event log with re-delivered identical rows removed."""
    return checks.dedupe_repeated_events(_events(spark, root))


def dedupe_retry_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose content repeats an earlier delivery, with the file kept."""
    return checks.dedupe_retry_files(tables.landed_files(spark, root))


def unmatched_plays_audit(spark: SparkSession, root: str) -> DataFrame:
    """Plays per match outcome: matched, or the reason no fact row was produced."""
    return activity.unmatched_plays_audit(_events(spark, root), _catalogue(spark, root))


def link_misspelt_plays(spark: SparkSession, root: str) -> DataFrame:
    """The most similar song for plays whose spelling matches no catalogue record."""
    return similarity.link_misspelt_plays(_events(spark, root), _catalogue(spark, root))


# --- activity ----------------------------------------------------------------

def simultaneous_listening(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who play music in several sessions at the same moment, and for how long."""
    return overlaps.simultaneous_listening(_events(spark, root))


def plays_per_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day."""
    return activity.plays_per_hour_of_day(_events(spark, root))


def plays_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC weekday, Sunday as 0."""
    return activity.plays_per_weekday(_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays per UTC day."""
    return activity.daily_active_users(_events(spark, root))


def plays_by_level_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC day and level."""
    return activity.plays_by_level_per_day(_events(spark, root))


def top_artists_by_plays(spark: SparkSession, root: str) -> DataFrame:
    """The ten artists with the most songplays fact rows."""
    return activity.top_artists_by_plays(_events(spark, root), _catalogue(spark, root))


def top_users_by_plays(spark: SparkSession, root: str) -> DataFrame:
    """The ten listeners with the most plays."""
    return activity.top_users_by_plays(_events(spark, root))


def plays_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per listener location."""
    return activity.plays_per_location(_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: events, plays, first and last time, length and distinct songs."""
    return activity.session_summary(_events(spark, root))


def match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: plays, plays with a catalogue match, and the match rate."""
    return activity.match_rate_by_day(_events(spark, root), _catalogue(spark, root))


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each page follows another within a session."""
    return activity.page_transition_counts(_events(spark, root))


def skip_rate_by_song(spark: SparkSession, root: str) -> DataFrame:
    """How often listeners leave each catalogue song before half of it has played."""
    return activity.skip_rate_by_song(_events(spark, root), _catalogue(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's free and paid periods with validity times."""
    return activity.user_level_history(_events(spark, root))


def frequent_title_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Title sequences that at least 2% of all sessions play in the same order."""
    return patterns.frequent_title_sequences(_events(spark, root))


def plays_with_listener_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every fact, stored or new, with its listener's name, gender and level when it was played."""
    facts = f"{new_work_dir(spark, 'facts')}/songplays"
    tables.songplay_history(spark, root).write.parquet(facts)
    return attributes.plays_with_listener_attributes(merge.append_songplays(spark, facts, fact_songplays(spark, root)), _events(spark, root))


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who cancelled, when, and how many plays they had before."""
    return activity.churned_users(_events(spark, root))


def artist_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per artist and UTC day: fact rows and distinct listeners."""
    return activity.artist_daily_plays(_events(spark, root), _catalogue(spark, root))


def artist_daily_plays_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per artist and day as a stored table, brought up to date with the log's facts."""
    work = new_work_dir(spark, "artist_daily_plays")
    stored = tables.songplay_history(spark, root)
    rollup.store_days(rollup.roll_up(stored), f"{work}/rollup")
    fact_songplays(spark, root).write.parquet(f"{work}/new_facts")
    return rollup.refresh_days(spark, f"{work}/rollup", stored, spark.read.parquet(f"{work}/new_facts"))


def listener_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Listeners by week of first play and how many return each later week."""
    return activity.listener_retention_cohorts(_events(spark, root))


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per number of plays, with their mean length."""
    return activity.session_length_distribution(_events(spark, root))


def weekday_hour_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC weekday and hour."""
    return activity.weekday_hour_plays(_events(spark, root))


def upgrade_funnel_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per week: listeners opening the Upgrade page, submitting an upgrade, and conversion."""
    return activity.upgrade_funnel_by_week(_events(spark, root))


def history_plays_per_week(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact rows per calendar year, ISO week and level."""
    return activity.history_plays_per_week(tables.songplay_history(spark, root))


# --- landed files ------------------------------------------------------------

def validate_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: kind, records, bad records and validity."""
    return landed.validate_landed_files(tables.landed_files(spark, root))


def landed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Keys and value types that the raw files really use, and since when."""
    return landed.schema_drift(tables.landed_files(spark, root).unionByName(tables.clean_files(spark, root)))


def backfill_songplay_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts, with every day of the event log loaded again."""
    stored = tables.songplay_history(spark, root)
    return backfill.reload_days(spark, stored, _events(spark, root), _catalogue(spark, root), new_work_dir(spark, "backfill"))


def _staged(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write a staging table into a new folder and read it; a bad record fails the job."""
    path = f"{new_work_dir(spark, 'staging')}/{name}"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def stage_event_logs(spark: SparkSession, root: str) -> DataFrame:
    """All event lines of the clean raw files loaded into staging; any bad line fails the load."""
    return _staged(spark, landed.stage_event_logs(tables.clean_files(spark, root)), "staging_events")


def stage_song_files(spark: SparkSession, root: str) -> DataFrame:
    """All song files of the clean raw files loaded into staging; any bad file fails the load."""
    return _staged(spark, landed.stage_song_files(tables.clean_files(spark, root)), "staging_songs")


def raw_files_to_star_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays per title from raw JSON files: staging, star schema and report as one published run."""
    _, report = daily.raw_files_to_star_report(spark, tables.clean_files(spark, root), new_work_dir(spark, "warehouse"))
    return report


def quarantine_bad_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bad event lines set aside with file, line number, text and reason."""
    work = new_work_dir(spark, "log_ingest")
    ingest.ingest_pending(spark, tables.landed_files(spark, root), work)
    return ingest.committed_rows(spark, work, "quarantine")


def incremental_log_ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    """Event files loaded once each through the restartable ingest, with line counts."""
    work = new_work_dir(spark, "log_ingest")
    return ingest.ingest_pending(spark, tables.landed_files(spark, root), work)


def refresh_star_incrementally(spark: SparkSession, root: str) -> DataFrame:
    """Facts kept up to date as raw files land, in four runs from an empty warehouse."""
    files = tables.landed_files(spark, root).unionByName(tables.clean_files(spark, root))
    return refresh.refresh_star(spark, files, new_work_dir(spark, "refreshed_star"), runs=4)


def erase_cancelled_listeners(spark: SparkSession, root: str) -> DataFrame:
    """What was removed of each listener who cancelled, from event log, facts and raw files."""
    given = _events(spark, root), tables.songplay_history(spark, root), tables.landed_files(spark, root)
    return erasure.erase_cancelled_listeners(spark, *given, new_work_dir(spark, "erasure"))[1]


def upsert_song_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with valid landed song files merged in by song id."""
    parsed = landed.parse_song_files(tables.landed_files(spark, root))
    return merge.upsert_catalogue(_catalogue(spark, root), parsed)


def catalogue_update_impact(spark: SparkSession, root: str) -> DataFrame:
    """Facts that each song with a landed song file has now and would have after the catalogue update."""
    files = tables.landed_files(spark, root).unionByName(tables.clean_files(spark, root))
    return merge.update_impact(_events(spark, root), _catalogue(spark, root), landed.parse_song_files(files))


# --- slices ------------------------------------------------------------------

def scan_songs_by_year_range(spark: SparkSession, root: str) -> DataFrame:
    """The songs dimension read in three slices of release year."""
    songs = star.dim_songs(_catalogue(spark, root))
    bounds = songs.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).first()
    return scan_by_predicates(songs, range_predicates("year", bounds["lo"], bounds["hi"], 3))


def scan_songplays_by_level_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts read in the level range 'f' to 'p'."""
    return scan_by_predicates(tables.songplay_history(spark, root), bound_predicates("level", ["f", "p"]))


# --- approximate and graph reports --------------------------------------------

def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per UTC day from HLL sketches."""
    return sketches.approx_daily_listeners(_events(spark, root))


def approx_weekly_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per week, merged from daily HLL sketches."""
    return sketches.approx_weekly_listeners(_events(spark, root))


def approx_play_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of play length."""
    return sketches.approx_play_length_quantiles(_events(spark, root))


def approx_heavy_hitter_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs with at least 1% of plays, with estimated counts, in one bounded-memory pass."""
    return sketches.approx_heavy_hitter_songs(_events(spark, root))


def artist_colisten_components(spark: SparkSession, root: str) -> DataFrame:
    """Artists grouped into clusters linked by being played in the same session."""
    return graph.artist_colisten_components(_events(spark, root))


# --- streaming -------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    work = new_work_dir(spark, purpose)
    return f"{work}/out", f"{work}/checkpoint"


def streaming_plays_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Running plays per song from the event stream."""
    out, ckpt = _stream_dirs(spark, "stream_plays_per_song")
    events = sjobs.table_stream(spark, tables.table_path(root, "listen_events"), LISTEN_EVENTS)
    sjobs.run(sjobs.plays_per_song_stream(events), out, ckpt, "update")
    return sjobs.read_plays_per_song(spark, out)


def streaming_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct listeners and plays per UTC day from the event stream."""
    out, ckpt = _stream_dirs(spark, "stream_daily_active_users")
    events = sjobs.table_stream(spark, tables.table_path(root, "listen_events"), LISTEN_EVENTS)
    sjobs.run(sjobs.daily_user_stream(events), out, ckpt, "update")
    return sjobs.read_daily_active_users(spark, out)


def streaming_hourly_plays_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour window from the stream, late rows beyond one hour dropped."""
    out, ckpt = _stream_dirs(spark, "stream_hourly_plays")
    events = tables.listen_events(spark, root).select("page", "ts")
    step = lambda arrived: sjobs.run(sjobs.hourly_plays_stream(arrived, ahead=None), out, ckpt, "update")
    sjobs.replay_by_time(events, new_work_dir(spark, "replayed_events"), step)
    return sjobs.read_hourly_plays(spark, out)


def streaming_session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions closed by 30 minutes of silence, from the stream."""
    out, ckpt = _stream_dirs(spark, "stream_sessions")
    events = sjobs.table_stream(spark, tables.table_path(root, "listen_events"), LISTEN_EVENTS)
    sjobs.run(sjobs.listening_sessions_stream(events), out, ckpt, "complete")
    return sjobs.read_latest_batch(spark, out, "userId string, start_ts bigint, end_ts bigint, plays bigint")


def streaming_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """The event stream with re-delivered identical rows removed."""
    out, ckpt = _stream_dirs(spark, "stream_dedup")
    events = sjobs.table_stream(spark, tables.table_path(root, "listen_events"), LISTEN_EVENTS)
    sjobs.run(sjobs.dedup_stream(events), out, ckpt, "append")
    return sjobs.read_batches(spark, out, LISTEN_EVENTS).select(*EVENT_COLUMNS)


def streaming_match_plays(spark: SparkSession, root: str) -> DataFrame:
    """Songplays fact rows appended as play events stream in."""
    out, ckpt = _stream_dirs(spark, "stream_match_plays")
    events = sjobs.table_stream(spark, tables.table_path(root, "listen_events"), LISTEN_EVENTS)
    sjobs.run(events, out, ckpt, "append", writer=sjobs.fact_batch_writer(_catalogue(spark, root), out))
    return sjobs.read_batches(spark, out, SONGPLAYS).select(*SONGPLAYS.fieldNames())


def streaming_stage_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Good lines of landed event files staged as they arrive, bad lines quarantined."""
    work = new_work_dir(spark, "stream_landed_files")
    staging, quarantine = f"{work}/staging", f"{work}/quarantine"
    files = sjobs.table_stream(spark, tables.table_path(root, "landed_files"), LANDED_FILES)
    sjobs.run(files, staging, f"{work}/checkpoint", "append", writer=sjobs.landed_lines_writer(staging, quarantine))
    return sjobs.read_batches(
        spark, staging, "source_path string, line_no bigint, page string, userId string, ts bigint"
    ).select("source_path", "line_no", "page", "userId", "ts")


# --- models ----------------------------------------------------------------------

def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of each held-out listener from a model trained on the others."""
    return learning.churn_prediction(_events(spark, root))


def upgrade_propensity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each free listener is to move to the paid level."""
    return learning.upgrade_propensity(_events(spark, root))


def listener_segments(spark: SparkSession, root: str) -> DataFrame:
    """Listeners clustered into behaviour segments by page and level mix."""
    return learning.listener_segments(_events(spark, root))


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten catalogue songs per listener from implicit play counts."""
    return learning.song_recommendations(_events(spark, root), _catalogue(spark, root))
