"""Every job with a reference SQL statement gives the same rows as that SQL on DuckDB."""

import pytest

from runnel.plans import lines, topics, users, words
from tests.compare import assert_same

CASES = [
    (lines.word_count_totals, lines.WORD_TOTALS_SQL),
    (lines.tokenize_runs, lines.TOKENIZE_RUNS_SQL),
    (lines.tokenize_single, lines.TOKENIZE_SINGLE_SQL),
    (lines.unit_weight_pairs, lines.UNIT_WEIGHT_PAIRS_SQL),
    (lines.format_pairs, lines.FORMAT_PAIRS_SQL),
    (lines.print_word_count, lines.RUNNING_WORD_COUNT_SQL),
    (lines.socket_word_count, lines.RUNNING_WORD_COUNT_SINGLE_SQL),
    (lines.value_state_word_count, lines.RUNNING_WORD_COUNT_SQL),
    (lines.list_state_word_count, lines.RUNNING_WORD_COUNT_SQL),
    (lines.map_state_word_count, lines.RUNNING_WORD_COUNT_SQL),
    (lines.reducing_state_word_count, lines.RUNNING_WORD_COUNT_SQL),
    (lines.aggregating_state_word_count, lines.RUNNING_WORD_COUNT_SQL),
    (lines.ttl_state_word_count, lines.TTL_STATE_WORD_COUNT_SQL),
    (lines.count_trigger_word_count, lines.COUNT_TRIGGER_WORD_COUNT_SQL),
    (lines.buffered_sink_word_count, lines.BUFFERED_SINK_WORD_COUNT_SQL),
    (lines.tumbling_word_count, lines.TUMBLING_WORD_COUNT_SQL),
    (lines.window_reduce_word_count, lines.TUMBLING_WORD_COUNT_SQL),
    (lines.sent_time_tumbling_word_count, lines.SENT_TIME_TUMBLING_WORD_COUNT_SQL),
    (lines.sliding_word_count, lines.SLIDING_WORD_COUNT_SQL),
    (lines.session_word_count, lines.SESSION_WORD_COUNT_SQL),
    (lines.dynamic_session_word_count, lines.DYNAMIC_SESSION_WORD_COUNT_SQL),
    (lines.word_count_text_sink, lines.WORD_COUNT_TEXT_SINK_SQL),
    (lines.word_count_csv_sink, lines.RUNNING_WORD_COUNT_SQL),
    (lines.word_count_time_buckets, lines.WORD_COUNT_TIME_BUCKETS_SQL),
    (lines.windowed_counts_to_time_buckets, lines.WINDOWED_COUNTS_TO_TIME_BUCKETS_SQL),
    (lines.word_count_topic_values, lines.WORD_COUNT_TOPIC_VALUES_SQL),
    (lines.word_count_topic_records, lines.WORD_COUNT_TOPIC_RECORDS_SQL),
    (lines.windowed_counts_to_topic, lines.WINDOWED_COUNTS_TO_TOPIC_SQL),
    (words.keyed_totals, words.KEYED_TOTALS_SQL),
    (words.keyed_totals_multi_key, words.KEYED_TOTALS_MULTI_KEY_SQL),
    (words.running_sum, words.RUNNING_SUM_SQL),
    (words.running_value, words.RUNNING_VALUE_SQL),
    (words.running_history, words.RUNNING_HISTORY_SQL),
    (words.running_by_subkey, words.RUNNING_BY_SUBKEY_SQL),
    (words.running_reduce, words.RUNNING_REDUCE_SQL),
    (words.running_aggregate, words.RUNNING_AGGREGATE_SQL),
    (words.running_sum_ttl, words.RUNNING_SUM_TTL_SQL),
    (words.count_trigger, words.COUNT_TRIGGER_SQL),
    (words.emit_full_batches, words.EMIT_FULL_BATCHES_SQL),
    (words.emit_full_batches_per_key, words.EMIT_FULL_BATCHES_PER_KEY_SQL),
    (words.tumbling_window, words.TUMBLING_WINDOW_SQL),
    (words.sliding_window, words.SLIDING_WINDOW_SQL),
    (words.session_window, words.SESSION_WINDOW_SQL),
    (words.session_dynamic_gap, words.SESSION_DYNAMIC_GAP_SQL),
    (words.window_reduce, words.WINDOW_REDUCE_SQL),
    (words.dedup_word_events, words.DEDUP_WORD_EVENTS_SQL),
    (words.word_events_quarantine, words.WORD_EVENTS_QUARANTINE_SQL),
    (topics.committed_offsets_latest, topics.COMMITTED_OFFSETS_LATEST_SQL),
    (topics.consumer_group_lag, topics.CONSUMER_GROUP_LAG_SQL),
    (topics.topic_offset_audit, topics.TOPIC_OFFSET_AUDIT_SQL),
    (topics.topic_key_running_count, topics.TOPIC_KEY_RUNNING_COUNT_SQL),
    (topics.dedup_topic_records, topics.DEDUP_TOPIC_RECORDS_SQL),
    (topics.topic_utf8_quarantine, topics.TOPIC_UTF8_QUARANTINE_SQL),
    (users.users_from_records, users.USERS_FROM_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[30:32], ids=[c[0].__name__ for c in CASES[:4] + CASES[30:32]])
def test_job_matches_sql_at_small_scale(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
