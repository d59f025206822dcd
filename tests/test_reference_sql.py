"""Every query with reference SQL returns exactly the SQL's multiset of rows.

Both the sf0.01 tables and the small odd tables (nulls, repeated rows and keys)
are checked.
"""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, sql_rows
from wordmill.plans import batches, consumers, dumps, feeds, model, online
from wordmill.streaming import hourly, jobs

CASES = {
    "record_decode": (dumps.record_decode, dumps.RECORD_DECODE_SQL),
    "duplicate_offset_records": (dumps.duplicate_offset_records, dumps.DUPLICATE_OFFSET_RECORDS_SQL),
    "partition_offset_summary": (dumps.partition_offset_summary, dumps.PARTITION_OFFSET_SUMMARY_SQL),
    "offset_gap_report": (dumps.offset_gap_report, dumps.OFFSET_GAP_REPORT_SQL),
    "out_of_order_records": (dumps.out_of_order_records, dumps.OUT_OF_ORDER_RECORDS_SQL),
    "hourly_topic_volume": (dumps.hourly_topic_volume, dumps.HOURLY_TOPIC_VOLUME_SQL),
    "record_quality_report": (dumps.record_quality_report, dumps.RECORD_QUALITY_REPORT_SQL),
    "record_validation": (dumps.record_validation, dumps.RECORD_VALIDATION_SQL),
    "topic_route": (dumps.topic_route, dumps.TOPIC_ROUTE_SQL),
    "rebalance": (dumps.rebalance_online, dumps.REBALANCE_SQL),
    "word_counts": (online.online_word_counts, online.ONLINE_WORD_COUNTS_SQL),
    "pending_candidates": (online.pending_candidates, online.PENDING_CANDIDATES_SQL),
    "threshold_sweep": (online.threshold_sweep, online.THRESHOLD_SWEEP_SQL),
    "top_online_values": (online.top_online_values, online.TOP_ONLINE_VALUES_SQL),
    "value_lifetime": (online.value_lifetime, online.VALUE_LIFETIME_SQL),
    "promotion_events": (online.promotion_events, online.PROMOTION_EVENTS_SQL),
    "promotions_per_hour": (online.promotions_per_hour, online.PROMOTIONS_PER_HOUR_SQL),
    "online_promoted": (online.online_promoted, online.ONLINE_PROMOTED_SQL),
    "word_model": (model.word_model, model.WORD_MODEL_SQL),
    "word_model_batch_replay": (model.word_model_batch_replay, model.WORD_MODEL_SQL),
    "model_word_frequency": (model.model_word_frequency, model.MODEL_WORD_FREQUENCY_SQL),
    "unigram_word_model": (model.unigram_word_model, model.UNIGRAM_WORD_MODEL_SQL),
    "new_vocabulary_from_online": (model.new_vocabulary_from_online, model.NEW_VOCABULARY_FROM_ONLINE_SQL),
    "offline_online_overlap": (model.offline_online_overlap, model.OFFLINE_ONLINE_OVERLAP_SQL),
    "offline_record_token_stats": (model.offline_record_token_stats, model.OFFLINE_RECORD_TOKEN_STATS_SQL),
    "consumer_latest_commits": (consumers.consumer_latest_commits, consumers.CONSUMER_LATEST_COMMITS_SQL),
    "consumer_commit_regressions": (
        consumers.consumer_commit_regressions,
        consumers.CONSUMER_COMMIT_REGRESSIONS_SQL,
    ),
    "consumer_lag": (consumers.consumer_lag, consumers.CONSUMER_LAG_SQL),
    "random_word_feed": (feeds.random_word_feed, feeds.RANDOM_WORD_FEED_SQL),
    "offline_model_publish": (jobs.offline_model_publish, model.OFFLINE_TOKEN_RECORDS_SQL),
    "online_promotion_publish": (jobs.online_promotion_publish, online.ONLINE_PROMOTED_SQL),
    "model_log_collect": (jobs.model_log_collect, model.HISTORY_WORDS_SQL),
    "word_model_build": (jobs.word_model_build, model.WORD_MODEL_SQL),
    "word_counts_table": (jobs.word_counts_table, online.ONLINE_WORD_COUNTS_SQL),
    "stream_union": (jobs.stream_union_job, dumps.STREAM_UNION_SQL),
    "offline_resume_from_commits": (jobs.offline_resume_from_commits, jobs.OFFLINE_RESUME_FROM_COMMITS_SQL),
    "online_promotion_from_commits": (
        jobs.online_promotion_from_commits,
        jobs.ONLINE_PROMOTION_FROM_COMMITS_SQL,
    ),
    "model_log_from_commits": (jobs.model_log_from_commits, jobs.MODEL_LOG_FROM_COMMITS_SQL),
    "hot_value_share_by_hour": (online.hot_value_share_by_hour, online.HOT_VALUE_SHARE_BY_HOUR_SQL),
    "model_growth_by_day": (model.model_growth_by_day, model.MODEL_GROWTH_BY_DAY_SQL),
    "promotion_publish_delay": (batches.promotion_publish_delay, batches.PROMOTION_PUBLISH_DELAY_SQL),
    "restart_publish_differences": (batches.restart_publish_differences, batches.RESTART_PUBLISH_DIFFERENCES_SQL),
    "counts_table_as_of": (batches.counts_table_as_of, batches.COUNTS_TABLE_AS_OF_SQL),
    "restart_offsets": (consumers.restart_offsets, consumers.RESTART_OFFSETS_SQL),
    "model_log_by_hour": (hourly.model_log_by_hour, hourly.MODEL_LOG_BY_HOUR_SQL),
    "online_promotion_next_dump": (jobs.online_promotion_next_dump, jobs.ONLINE_PROMOTION_NEXT_DUMP_SQL),
    "live_model_start": (jobs.live_model_start, jobs.LIVE_MODEL_START_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    fn, sql = CASES[name]
    assert rows_of(fn(spark, sf01)) == sql_rows(duck(sf01), sql)


ODD_CASES = [
    "record_quality_report",
    "record_validation",
    "duplicate_offset_records",
    "out_of_order_records",
    "word_model",
    "word_model_build",
    "consumer_lag",
    "consumer_commit_regressions",
    "online_promotion_publish",
    "promotion_events",
    "promotion_publish_delay",
    "restart_publish_differences",
    "counts_table_as_of",
    "restart_offsets",
    "model_log_by_hour",
    "online_promotion_next_dump",
    "live_model_start",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    assert rows_of(fn(spark, odd)) == sql_rows(duck(odd), sql)


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_offset_scans_across_small_blocks(spark, sf01, block_size):
    con = duck(sf01)
    late = dumps.out_of_order_records(spark, sf01, block_size=block_size)
    assert rows_of(late) == sql_rows(con, dumps.OUT_OF_ORDER_RECORDS_SQL)
    gaps = dumps.offset_gap_report(spark, sf01, block_size=block_size)
    assert rows_of(gaps) == sql_rows(con, dumps.OFFSET_GAP_REPORT_SQL)
