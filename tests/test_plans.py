"""Every query with reference SQL, compared with DuckDB on the small and the odd tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same

CASES = [
    ("counts", "agg_word_totals", "AGG_WORD_TOTALS_SQL"),
    ("counts", "agg_first_word_count", "AGG_FIRST_WORD_COUNT_SQL"),
    ("counts", "word_totals_case_sensitive", "WORD_TOTALS_CASE_SENSITIVE_SQL"),
    ("counts", "word_totals_by_channel", "WORD_TOTALS_BY_CHANNEL_SQL"),
    ("counts", "top_words_overall", "TOP_WORDS_OVERALL_SQL"),
    ("counts", "top_words_per_channel", "TOP_WORDS_PER_CHANNEL_SQL"),
    ("counts", "distinct_words_per_channel", "DISTINCT_WORDS_PER_CHANNEL_SQL"),
    ("counts", "case_variant_report", "CASE_VARIANT_REPORT_SQL"),
    ("counts", "daily_word_totals", "DAILY_WORD_TOTALS_SQL"),
    ("counts", "line_length_stats", "LINE_LENGTH_STATS_SQL"),
    ("counts", "channel_activity_windows", "CHANNEL_ACTIVITY_WINDOWS_SQL"),
    ("counts", "key_hash_bucket", "KEY_HASH_BUCKET_SQL"),
    ("counts", "agg_bucket_counts", "AGG_BUCKET_COUNTS_SQL"),
    ("quality", "line_quality_by_channel", "LINE_QUALITY_BY_CHANNEL_SQL"),
    ("quality", "dedupe_redelivered_lines", "DEDUPE_REDELIVERED_LINES_SQL"),
    ("quality", "event_time_line_counts", "EVENT_TIME_LINE_COUNTS_SQL"),
    ("running", "tokenize_space", "TOKENIZE_SPACE_SQL"),
    ("running", "tokenize_whitespace", "TOKENIZE_WHITESPACE_SQL"),
    ("running", "first_word_upper", "FIRST_WORD_UPPER_SQL"),
    ("running", "running_count_ignore_case", "RUNNING_COUNT_IGNORE_CASE_SQL"),
    ("running", "running_sum_by_key", "RUNNING_SUM_BY_KEY_SQL"),
    ("running", "running_count_per_channel", "RUNNING_COUNT_PER_CHANNEL_SQL"),
    ("running", "new_word_first_seen", "NEW_WORD_FIRST_SEEN_SQL"),
    ("running", "limit_first_n", "LIMIT_FIRST_N_SQL"),
    ("messages", "decode_feed_messages", "DECODE_FEED_MESSAGES_SQL"),
    ("messages", "topic_partition_progress", "TOPIC_PARTITION_PROGRESS_SQL"),
    ("messages", "message_log_first_words", "MESSAGE_LOG_FIRST_WORDS_SQL"),
    ("people", "source_collection", "SOURCE_COLLECTION_SQL"),
    ("people", "filter_min_age", "FILTER_MIN_AGE_SQL"),
    ("people", "people_validation", "PEOPLE_VALIDATION_SQL"),
    ("people", "adults_by_source", "ADULTS_BY_SOURCE_SQL"),
    ("people", "adults_rendered", "ADULT_FILTER_JOB_SQL"),
    ("files", "source_text_file", "SOURCE_TEXT_FILE_SQL"),
    ("files", "file_versions_latest", "FILE_VERSIONS_LATEST_SQL"),
    ("files", "latest_file_word_totals", "LATEST_FILE_WORD_TOTALS_SQL"),
    ("cutoffs", "stream_until_sentinel", "STREAM_UNTIL_SENTINEL_SQL"),
    ("cutoffs", "per_channel_stop_cutoff", "PER_CHANNEL_STOP_CUTOFF_SQL"),
    ("snapshots", "snapshot_growth", "SNAPSHOT_GROWTH_SQL"),
    ("snapshots", "snapshot_upsert_counts", "SNAPSHOT_UPSERT_COUNTS_SQL"),
    ("routing", "channel_routed_word_count_job", "CHANNEL_ROUTED_WORD_COUNT_JOB_SQL"),
    ("routing", "topic_word_totals", "TOPIC_WORD_TOTALS_SQL"),
    ("jobs", "file_word_count_job", "FILE_WORD_COUNT_JOB_SQL"),
    ("models", "channel_naive_bayes", "CHANNEL_NAIVE_BAYES_SQL"),
    ("routing", "unrouted_lines", "UNROUTED_LINES_SQL"),
    ("messages", "message_quarantine", "QUARANTINED_MESSAGES_SQL"),
    ("files", "unreadable_text_files", "UNREADABLE_TEXT_FILES_SQL"),
    ("sql_views", "sink_csv_table", "SINK_CSV_TABLE_SQL"),
    ("silences", "channel_silences_job", "CHANNEL_SILENCES_SQL"),
    ("phrases", "feed_phrases_job", "FEED_PHRASES_SQL"),
    ("archives", "feed_archive_job", "ARCHIVED_LINES_SQL"),
]


@pytest.mark.parametrize("module,function,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, module, function, sql):
    data_dir = request.getfixturevalue(folder)
    mod = importlib.import_module(f"linetally.plans.{module}")
    assert_same(getattr(mod, function)(spark, data_dir), data_dir, getattr(mod, sql))
