"""Each named job against its SQL statement of the same result, on sf0.01 and on
the small table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from danmuflow.plans import activity, catalog, ingest, sentiment, streams
from tests.compare import assert_same, duck

CASES = [
    (activity.count_per_episode, activity.COUNT_PER_EPISODE_SQL),
    (activity.avg_length_per_episode, activity.AVG_LENGTH_PER_EPISODE_SQL),
    (activity.episode_summary, activity.EPISODE_SUMMARY_SQL),
    (activity.list_episodes, activity.LIST_EPISODES_SQL),
    (activity.daily_distribution, activity.DAILY_DISTRIBUTION_SQL),
    (activity.hourly_distribution, activity.HOURLY_DISTRIBUTION_SQL),
    (activity.weekday_distribution, activity.WEEKDAY_DISTRIBUTION_SQL),
    (activity.weekday_hour_matrix, activity.WEEKDAY_HOUR_MATRIX_SQL),
    (activity.playback_histogram, activity.PLAYBACK_HISTOGRAM_SQL),
    (activity.playback_minutes, activity.PLAYBACK_MINUTES_SQL),
    (activity.peak_playback_minutes, activity.PEAK_PLAYBACK_MINUTES_SQL),
    (activity.filter_episode, activity.FILTER_EPISODE_SQL),
    (activity.filter_time_range, activity.FILTER_TIME_RANGE_SQL),
    (activity.filter_date_range, activity.FILTER_DATE_RANGE_SQL),
    (activity.activity_dashboard, activity.ACTIVITY_DASHBOARD_SQL),
    (activity.episode_retention, activity.EPISODE_RETENTION_SQL),
    (activity.comment_texts, activity.COMMENT_TEXTS_SQL),
    (activity.export_episode_summary, activity.EXPORT_EPISODE_SUMMARY_SQL),
    (catalog.list_titles, catalog.LIST_TITLES_SQL),
    (catalog.search_titles, catalog.SEARCH_TITLES_SQL),
    (catalog.search_titles_like, catalog.SEARCH_TITLES_LIKE_SQL),
    (catalog.lookup_title, catalog.LOOKUP_TITLE_SQL),
    (catalog.title_keys, catalog.TITLE_KEYS_SQL),
    (catalog.catalog_coverage, catalog.CATALOG_COVERAGE_SQL),
    (catalog.title_activity_ranking, catalog.TITLE_ACTIVITY_RANKING_SQL),
    (catalog.activity_by_type_nation, catalog.ACTIVITY_BY_TYPE_NATION_SQL),
    (ingest.extract_script, ingest.EXTRACT_SCRIPT_SQL),
    (ingest.extract_cover_url, ingest.EXTRACT_COVER_URL_SQL),
    (ingest.store_key_violations, ingest.STORE_KEY_VIOLATIONS_SQL),
    (ingest.dedupe_store, ingest.DEDUPE_STORE_SQL),
    (ingest.extract_metadata, ingest.EXTRACT_METADATA_SQL),
    (ingest.page_rejects, ingest.PAGE_REJECTS_SQL),
    (ingest.extract_episodes, ingest.EXTRACT_EPISODES_SQL),
    (ingest.video_episode_map, ingest.VIDEO_EPISODE_MAP_SQL),
    (ingest.title_key_collisions, ingest.TITLE_KEY_COLLISIONS_SQL),
    (ingest.segments_until_gap, ingest.SEGMENTS_UNTIL_GAP_SQL),
    (ingest.catalog_changes, ingest.CATALOG_CHANGES_SQL),
    (ingest.upsert_catalog, ingest.UPSERT_CATALOG_SQL),
    (ingest.parse_segments, ingest.PARSE_SEGMENTS_SQL),
    (ingest.segment_rejects, ingest.SEGMENT_REJECTS_SQL),
    (ingest.write_comments, ingest.WRITE_COMMENTS_SQL),
    (ingest.crawl_episode_report, ingest.CRAWL_EPISODE_REPORT_SQL),
    (ingest.playback_profile, ingest.PLAYBACK_PROFILE_SQL),
    (ingest.crawl_backlog, ingest.CRAWL_BACKLOG_SQL),
    (ingest.audit_comment_store, ingest.AUDIT_COMMENT_STORE_SQL),
    (sentiment.index_labels, sentiment.INDEX_LABELS_SQL),
    (sentiment.char_vocabulary, sentiment.CHAR_VOCABULARY_SQL),
    (sentiment.decode_sequences, sentiment.DECODE_SEQUENCES_SQL),
    (sentiment.encode_sequences, sentiment.ENCODE_SEQUENCES_SQL),
    (sentiment.train_test_split, sentiment.TRAIN_TEST_SPLIT_SQL),
    (streams.stream_episode_counts, streams.STREAM_EPISODE_COUNTS_SQL),
    (streams.stream_hourly_activity, streams.STREAM_HOURLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
