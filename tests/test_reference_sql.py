"""Each job against the DuckDB reference SQL that states its result."""

from __future__ import annotations

import pytest

from playledger import jobs
from playledger.operators import activity, checks, overlaps, reports, similarity, star
from playledger.plans import daily, rollup
from playledger.streaming import jobs as sjobs

from .compare import assert_same_rows
from .conftest import data_dir

# job, reference SQL, columns left out of the comparison (arbitrary ids)
CASES = {
    "filter_plays": (jobs.filter_plays, star.FILTER_PLAYS_SQL, ()),
    "dim_users": (jobs.dim_users, star.DIM_USERS_SQL, ()),
    "dim_users_distinct": (jobs.dim_users_distinct, star.DIM_USERS_DISTINCT_SQL, ()),
    "dim_songs": (jobs.dim_songs, star.DIM_SONGS_SQL, ()),
    "dim_artists": (jobs.dim_artists, star.DIM_ARTISTS_SQL, ()),
    "dim_artists_distinct": (jobs.dim_artists_distinct, star.DIM_ARTISTS_DISTINCT_SQL, ()),
    "dim_time": (jobs.dim_time, star.DIM_TIME_SQL, ()),
    "epoch_ms_to_timestamp": (jobs.epoch_ms_to_timestamp, star.EPOCH_MS_TO_TIMESTAMP_SQL, ()),
    "calendar_parts": (jobs.calendar_parts_of_events, star.CALENDAR_PARTS_SQL, ()),
    "fact_songplays": (jobs.fact_songplays, star.FACT_SONGPLAYS_SQL, ("songplay_id",)),
    "fact_songplays_exact_duration": (jobs.fact_songplays_exact_duration, star.FACT_SONGPLAYS_EXACT_SQL, ("songplay_id",)),
    "fact_songplays_rounded_duration": (jobs.fact_songplays_rounded_duration, star.FACT_SONGPLAYS_ROUNDED_SQL, ("songplay_id",)),
    "lookup_song_ids": (jobs.lookup_song_ids, star.LOOKUP_SONG_IDS_SQL, ()),
    "conform_staging_types": (jobs.conform_staging_types, star.CONFORM_STAGING_TYPES_SQL, ()),
    "plays_per_title": (jobs.plays_per_title, reports.PLAYS_PER_TITLE_SQL, ()),
    "plays_per_title_scoped": (jobs.plays_per_title_scoped, reports.PLAYS_PER_TITLE_SCOPED_SQL, ()),
    "join_plays_to_songs": (jobs.join_plays_to_songs, reports.JOIN_PLAYS_TO_SONGS_SQL, ()),
    "top_titles": (jobs.top_titles, reports.TOP_TITLES_SQL, ()),
    "plays_per_title_report": (jobs.plays_per_title_report, reports.PLAYS_PER_TITLE_SQL, ()),
    "archive_report_run": (jobs.archive_report_run, reports.ARCHIVE_REPORT_RUN_SQL, ()),
    "top_titles_chart_data": (jobs.top_titles_chart_data, reports.TOP_TITLES_SQL, ()),
    "scan_songs_by_year_range": (jobs.scan_songs_by_year_range, star.DIM_SONGS_SQL, ()),
    "scan_songplays_by_level_bounds": (jobs.scan_songplays_by_level_bounds, reports.SCAN_SONGPLAYS_BY_LEVEL_BOUNDS_SQL, ()),
    "check_catalogue_constraints": (jobs.check_catalogue_constraints, checks.CHECK_CATALOGUE_CONSTRAINTS_SQL, ()),
    "load_audit_row_counts": (jobs.load_audit_row_counts, checks.LOAD_AUDIT_ROW_COUNTS_SQL, ()),
    "facts_ready_probe": (jobs.facts_ready_probe, checks.FACTS_READY_PROBE_SQL, ()),
    "duplicate_song_id_report": (jobs.duplicate_song_id_report, checks.DUPLICATE_SONG_ID_REPORT_SQL, ()),
    "dedupe_repeated_events": (jobs.dedupe_repeated_events, checks.DEDUPE_REPEATED_EVENTS_SQL, ()),
    "dedupe_retry_files": (jobs.dedupe_retry_files, checks.DEDUPE_RETRY_FILES_SQL, ()),
    "plays_per_hour_of_day": (jobs.plays_per_hour_of_day, activity.PLAYS_PER_HOUR_OF_DAY_SQL, ()),
    "plays_per_weekday": (jobs.plays_per_weekday, activity.PLAYS_PER_WEEKDAY_SQL, ()),
    "daily_active_users": (jobs.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL, ()),
    "plays_by_level_per_day": (jobs.plays_by_level_per_day, activity.PLAYS_BY_LEVEL_PER_DAY_SQL, ()),
    "top_users_by_plays": (jobs.top_users_by_plays, activity.TOP_USERS_BY_PLAYS_SQL, ()),
    "plays_per_location": (jobs.plays_per_location, activity.PLAYS_PER_LOCATION_SQL, ()),
    "session_summary": (jobs.session_summary, activity.SESSION_SUMMARY_SQL, ()),
    "match_rate_by_day": (jobs.match_rate_by_day, activity.MATCH_RATE_BY_DAY_SQL, ()),
    "unmatched_plays_audit": (jobs.unmatched_plays_audit, activity.UNMATCHED_PLAYS_AUDIT_SQL, ()),
    "top_artists_by_plays": (jobs.top_artists_by_plays, activity.TOP_ARTISTS_BY_PLAYS_SQL, ()),
    "page_transition_counts": (jobs.page_transition_counts, activity.PAGE_TRANSITION_COUNTS_SQL, ()),
    "skip_rate_by_song": (jobs.skip_rate_by_song, activity.SKIP_RATE_BY_SONG_SQL, ()),
    "user_level_history": (jobs.user_level_history, activity.USER_LEVEL_HISTORY_SQL, ()),
    "churned_users": (jobs.churned_users, activity.CHURNED_USERS_SQL, ()),
    "history_plays_per_week": (jobs.history_plays_per_week, activity.HISTORY_PLAYS_PER_WEEK_SQL, ()),
    "artist_daily_plays": (jobs.artist_daily_plays, activity.ARTIST_DAILY_PLAYS_SQL, ()),
    "listener_retention_cohorts": (jobs.listener_retention_cohorts, activity.LISTENER_RETENTION_COHORTS_SQL, ()),
    "weekday_hour_plays": (jobs.weekday_hour_plays, activity.WEEKDAY_HOUR_PLAYS_SQL, ()),
    "session_length_distribution": (jobs.session_length_distribution, activity.SESSION_LENGTH_DISTRIBUTION_SQL, ()),
    "upgrade_funnel_by_week": (jobs.upgrade_funnel_by_week, activity.UPGRADE_FUNNEL_BY_WEEK_SQL, ()),
    "simultaneous_listening": (jobs.simultaneous_listening, overlaps.SIMULTANEOUS_LISTENING_SQL, ()),
    "link_misspelt_plays": (jobs.link_misspelt_plays, similarity.LINK_MISSPELT_PLAYS_SQL, ()),
    "artist_daily_plays_rollup": (jobs.artist_daily_plays_rollup, rollup.ARTIST_DAILY_PLAYS_ROLLUP_SQL, ()),
    "weekly_title_chart": (jobs.weekly_title_chart, reports.WEEKLY_TITLE_CHART_SQL, ()),
    "build_star_schema": (jobs.build_star_schema, daily.BUILD_STAR_SCHEMA_SQL, ()),
    "daily_build_or_reuse_report": (jobs.daily_build_or_reuse_report, daily.DAILY_BUILD_OR_REUSE_REPORT_SQL, ()),
    "streaming_plays_per_song": (jobs.streaming_plays_per_song, sjobs.PLAYS_PER_SONG_SQL, ()),
    "streaming_daily_active_users": (jobs.streaming_daily_active_users, activity.DAILY_ACTIVE_USERS_SQL, ()),
    "streaming_session_windows": (jobs.streaming_session_windows, sjobs.LISTENING_SESSIONS_SQL, ()),
    "streaming_dedup_events": (jobs.streaming_dedup_events, checks.DEDUPE_REPEATED_EVENTS_SQL, ()),
    "streaming_match_plays": (jobs.streaming_match_plays, star.FACT_SONGPLAYS_SQL, ("songplay_id",)),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name, scale):
    job, sql, drop = CASES[name]
    folder = data_dir(scale)
    want = duck(folder).execute(sql).fetchdf()
    got = job(spark, folder)
    if "songplay_id" in drop:
        ids = got.select("songplay_id").toPandas()["songplay_id"]
        assert ids.is_unique and (ids >= 0).all()
    assert_same_rows(got, want, drop)
