"""Jobs compared with independent DuckDB statements over the same tables."""

import os

import pytest

from earshot.plans import jobs
from earshot.plans import expected_sql as sql
from tests.compare import diff

CASES = {
    "stage_events": sql.STAGED_EVENTS_SQL,
    "quarantine_events": sql.QUARANTINED_EVENTS_SQL,
    "dead_letters": sql.DEAD_LETTER_LINES_SQL,
    "fact_events": sql.EVENT_FACT_SQL,
    "user_sessions": sql.LISTENING_SESSIONS_SQL,
    "user_session_metrics": sql.USER_SESSION_METRICS_SQL,
    "episode_engagement": sql.EPISODE_ENGAGEMENT_SQL,
    "top_episodes": sql.TOP_TEN_EPISODES_SQL,
    "invalid_counts": sql.QUARANTINE_COUNTS_BY_REASON_SQL,
    "daily_event_counts": sql.DAILY_EVENT_COUNTS_SQL,
    "podcast_engagement": sql.PODCAST_ENGAGEMENT_SQL,
    "country_engagement": sql.COUNTRY_ENGAGEMENT_SQL,
    "session_metrics_by_country": sql.SESSION_METRICS_BY_COUNTRY_SQL,
    "orphan_fact_events": sql.ORPHAN_FACT_EVENTS_SQL,
    "source_freshness": sql.SOURCE_FRESHNESS_SQL,
    "replayed_files": sql.REPLAYED_FILES_SQL,
    "top_episodes_per_podcast": sql.TOP_THREE_EPISODES_PER_PODCAST_SQL,
    "snapshot_users": sql.USER_HISTORY_SQL,
    "refresh_sessions_incremental": sql.LISTENING_SESSIONS_SQL,
    "upsert_changed_days": sql.FACT_BY_DAY_SQL,
    "snapshot_episodes": sql.EPISODE_HISTORY_SQL,
    "episode_title_edits": sql.EPISODE_TITLE_EDITS_SQL,
    "user_country_moves": sql.USER_COUNTRY_MOVES_SQL,
    "events_with_user_as_of": sql.EVENTS_WITH_USER_AS_OF_SQL,
    "events_with_episode_as_of": sql.EVENTS_WITH_EPISODE_AS_OF_SQL,
    "enrich_events": sql.ENRICHED_EVENTS_SQL,
    "dim_date": sql.CALENDAR_SQL,
    "late_events": sql.LATE_EVENTS_SQL,
    "file_load_report": sql.FILE_LOAD_REPORT_SQL,
    "user_sessions_deduplicated": sql.DEDUPLICATED_SESSIONS_SQL,
    "append_fact": sql.APPEND_FACT_SQL,
    "check_results": sql.CHECK_RESULTS_SQL,
    "episode_launch_players": sql.LAUNCH_PLAYERS_SQL,
    "podcast_audience_overlap": sql.AUDIENCE_OVERLAP_SQL,
    "unload_podcast_engagement": sql.PODCAST_UNLOAD_SQL,
    "export_kpi_csv": sql.KPI_EXPORT_REPORT_SQL,
    "load_volume_anomalies": sql.LOAD_VOLUME_SQL,
    "episode_seek_hotspots": sql.SEEK_HOTSPOTS_SQL,
    "refresh_after_load": sql.CHANGED_MODEL_ROWS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert diff(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name]) is None
