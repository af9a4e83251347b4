"""Every job with a SQL statement of its result equals that SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from eventide.plans import actions, companies, friends, requests, scores, sensors, words
from tests.compare import assert_same

CASES = [
    (sensors.reading_projection, sensors.READING_PROJECTION_SQL),
    (sensors.replicate_by_id, sensors.REPLICATE_BY_ID_SQL),
    (sensors.temperature_band_routing, sensors.TEMPERATURE_BAND_ROUTING_SQL),
    (sensors.union_low_high, sensors.UNION_LOW_HIGH_SQL),
    (sensors.merge_normal_alarm, sensors.MERGE_NORMAL_ALARM_SQL),
    (sensors.hourly_band_counts, sensors.HOURLY_BAND_COUNTS_SQL),
    (sensors.running_sum, sensors.RUNNING_SUM_SQL),
    (sensors.running_max, sensors.RUNNING_MAX_SQL),
    (sensors.running_max_by, sensors.RUNNING_MAX_BY_SQL),
    (sensors.running_min_by, sensors.RUNNING_MIN_BY_SQL),
    (sensors.final_sensor_aggregates, sensors.FINAL_SENSOR_AGGREGATES_SQL),
    (sensors.temperature_jump_alerts, sensors.TEMPERATURE_JUMP_ALERTS_SQL),
    (sensors.jump_alerts_ttl, sensors.JUMP_ALERTS_TTL_SQL),
    (sensors.daily_jump_alert_counts, sensors.DAILY_JUMP_ALERT_COUNTS_SQL),
    (sensors.band_transitions, sensors.BAND_TRANSITIONS_SQL),
    (sensors.idle_sensor_alerts, sensors.IDLE_SENSOR_ALERTS_SQL),
    (sensors.dedupe_resent_readings, sensors.DEDUPE_RESENT_READINGS_SQL),
    (sensors.reading_interval_join, sensors.READING_INTERVAL_JOIN_SQL),
    (sensors.sensor_daily_stats, sensors.SENSOR_DAILY_STATS_SQL),
    (sensors.late_row_report, sensors.LATE_ROW_REPORT_SQL),
    (sensors.event_time_window_min, sensors.EVENT_TIME_WINDOW_MIN_SQL),
    (sensors.tumbling_min_first, sensors.TUMBLING_MIN_FIRST_SQL),
    (sensors.ordered_time_window_min, sensors.ORDERED_TIME_WINDOW_MIN_SQL),
    (sensors.unkeyed_window, sensors.UNKEYED_WINDOW_SQL),
    (sensors.tumbling_ingest_time, sensors.TUMBLING_INGEST_TIME_SQL),
    (sensors.processing_time_sliding_sum, sensors.PROCESSING_TIME_SLIDING_SUM_SQL),
    (sensors.window_max, sensors.WINDOW_MAX_SQL),
    (sensors.window_sum_last, sensors.WINDOW_SUM_LAST_SQL),
    (sensors.session_windows, sensors.SESSION_WINDOWS_SQL),
    (sensors.count_tumbling, sensors.COUNT_TUMBLING_SQL),
    (sensors.count_sliding, sensors.COUNT_SLIDING_SQL),
    (sensors.reading_line_ingest, sensors.READING_LINE_INGEST_SQL),
    (sensors.ingest_reject_summary, sensors.INGEST_REJECT_SUMMARY_SQL),
    (sensors.running_min_from_lines, sensors.RUNNING_MIN_FROM_LINES_SQL),
    (sensors.reading_line_rejects, sensors.READING_LINE_REJECTS_SQL),
    (sensors.late_rows_per_sensor, sensors.LATE_ROWS_PER_SENSOR_SQL),
    (sensors.overheating_incidents, sensors.OVERHEATING_INCIDENTS_SQL),
    (scores.class_ranking, scores.CLASS_RANKING_SQL),
    (actions.purchase_funnel, actions.PURCHASE_FUNNEL_SQL),
    (actions.abandoned_carts, actions.ABANDONED_CARTS_SQL),
    (friends.friend_suggestions, friends.FRIEND_SUGGESTIONS_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
    (requests.site_traffic_hourly, requests.SITE_TRAFFIC_HOURLY_SQL),
    (companies.city_name_corrections, companies.CITY_NAME_CORRECTIONS_SQL),
    (sensors.temperature_outliers, sensors.TEMPERATURE_OUTLIERS_SQL),
    (sensors.sensor_hourly_grid, sensors.SENSOR_HOURLY_GRID_SQL),
    (actions.user_retention, actions.USER_RETENTION_SQL),
    (actions.peak_concurrent_users, actions.PEAK_CONCURRENT_USERS_SQL),
    (companies.company_register, companies.COMPANY_REGISTER_SQL),
    (scores.filter_scores, scores.FILTER_SCORES_SQL),
    (scores.best_score_so_far, scores.BEST_SCORE_SO_FAR_SQL),
    (scores.class_course_leaderboard, scores.CLASS_COURSE_LEADERBOARD_SQL),
    (scores.grade_routing, scores.GRADE_ROUTING_SQL),
    (scores.grade_distribution, scores.GRADE_DISTRIBUTION_SQL),
    (companies.prefix_lookup_snapshot, companies.PREFIX_LOOKUP_SNAPSHOT_SQL),
    (companies.company_city_enrichment, companies.COMPANY_CITY_ENRICHMENT_SQL),
    (companies.city_company_counts, companies.CITY_COMPANY_COUNTS_SQL),
    (companies.city_snapshot, companies.CITY_SNAPSHOT_SQL),
    (companies.dedupe_resent_companies, companies.DEDUPE_RESENT_COMPANIES_SQL),
    (requests.request_classification, requests.REQUEST_CLASSIFICATION_SQL),
    (requests.request_label_counts, requests.REQUEST_LABEL_COUNTS_SQL),
    (actions.action_pattern_match, actions.ACTION_PATTERN_MATCH_SQL),
    (actions.pattern_match_daily, actions.PATTERN_MATCH_DAILY_SQL),
    (actions.user_sessions, actions.USER_SESSIONS_SQL),
    (friends.topic_decode, friends.TOPIC_DECODE_SQL),
    (friends.friend_edges, friends.FRIEND_EDGES_SQL),
    (friends.friend_degree, friends.FRIEND_DEGREE_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.running_word_count, words.STREAMING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
