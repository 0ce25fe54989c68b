"""Every query that has SQL of its own is checked against DuckDB on two data folders."""

import pytest

from playmart.plans import activity, analyses, checks
from tests.oracle import assert_same, duck

CASES = {
    "peak_listening_hour": (analyses.run_peak_listening_hour, analyses.PEAK_LISTENING_HOUR_SQL),
    "avg_time_between_plays": (analyses.run_avg_time_between_plays, analyses.AVG_TIME_BETWEEN_PLAYS_SQL),
    "new_song_percentage": (analyses.run_new_song_percentage, analyses.NEW_SONG_PERCENTAGE_SQL),
    "analysis_report": (analyses.run_analysis_report, analyses.ANALYSIS_REPORT_SQL),
    "plays_per_hour": (analyses.run_plays_per_hour, analyses.PLAYS_PER_HOUR_SQL),
    "plays_by_weekday_hour": (analyses.run_plays_by_weekday_hour, analyses.PLAYS_BY_WEEKDAY_HOUR_SQL),
    "user_new_song_ratio": (analyses.run_user_new_song_ratio, analyses.USER_NEW_SONG_RATIO_SQL),
    "top_songs": (analyses.run_top_songs, analyses.TOP_SONGS_SQL),
    "top_artists": (analyses.run_top_artists, analyses.TOP_ARTISTS_SQL),
    "songs_never_played": (analyses.run_songs_never_played, analyses.SONGS_NEVER_PLAYED_SQL),
    "artist_reach_by_region": (analyses.run_artist_reach_by_region,
                               analyses.ARTIST_REACH_BY_REGION_SQL),
    "daily_active_users": (activity.run_daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    "page_counts_by_day": (activity.run_page_counts_by_day, activity.PAGE_COUNTS_BY_DAY_SQL),
    "paid_free_plays_by_day": (activity.run_paid_free_plays_by_day, activity.PAID_FREE_PLAYS_BY_DAY_SQL),
    "error_rate_by_hour": (activity.run_error_rate_by_hour, activity.ERROR_RATE_BY_HOUR_SQL),
    "user_activity_span": (activity.run_user_activity_span, activity.USER_ACTIVITY_SPAN_SQL),
    "listening_seconds_per_user": (activity.run_listening_seconds_per_user,
                                   activity.LISTENING_SECONDS_PER_USER_SQL),
    "plays_by_region": (activity.run_plays_by_region, activity.PLAYS_BY_REGION_SQL),
    "session_summary": (activity.run_session_summary, activity.SESSION_SUMMARY_SQL),
    "churned_users": (activity.run_churned_users, activity.CHURNED_USERS_SQL),
    "upgrade_conversions": (activity.run_upgrade_conversions, activity.UPGRADE_CONVERSIONS_SQL),
    "level_change_history": (activity.run_level_change_history, activity.LEVEL_CHANGE_HISTORY_SQL),
    "song_transitions": (activity.run_song_transitions, activity.SONG_TRANSITIONS_SQL),
    "weekly_cohort_retention": (activity.run_weekly_cohort_retention, activity.WEEKLY_COHORT_RETENTION_SQL),
    "dedupe_log_events": (activity.run_dedupe_log_events, activity.DEDUPE_LOG_EVENTS_SQL),
    "session_level_mix": (activity.run_session_level_mix, activity.SESSION_LEVEL_MIX_SQL),
    "upgrade_listening_change": (activity.run_upgrade_listening_change,
                                 activity.UPGRADE_LISTENING_CHANGE_SQL),
    "unmatched_plays": (checks.run_unmatched_plays, checks.UNMATCHED_PLAYS_SQL),
    "multi_match_plays": (checks.run_multi_match_plays, checks.MULTI_MATCH_PLAYS_SQL),
    "catalog_key_conflicts": (checks.run_catalog_key_conflicts, checks.CATALOG_KEY_CONFLICTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    run, sql = CASES[name]
    got = run(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same(got, expected)
