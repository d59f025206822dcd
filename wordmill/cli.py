"""Run one job over a folder of topic dumps and write its result as a table, or start the live word model.

    python -m wordmill.cli word_model /data/dumps /data/out/word_model
    spark-submit --py-files wordmill.zip wordmill/cli.py consumer_lag /data/dumps /data/out/lag

    python -m wordmill.cli live /data/dumps /data/deployment --run-for 600
    python -m wordmill.cli live broker1:9092,broker2:9092 /data/deployment --kafka

``live`` starts splitter, counter, promoter and collector together and runs them
for a set time, or until it is stopped; the deployment folder keeps the model log
and the checkpoints. Over dumps, each partition begins at its group's committed
position, else at its first record. On Kafka, a first start begins at the earliest
records. A later start on the same folder goes on where the last one stopped.

The result of the other jobs is written as a new version of the output table (see
``wordmill.sources.tables``), so reruns never delete earlier results. Spark
settings, including ``spark.checkpoint.dir`` for the streaming jobs, come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import signal
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordmill.plans import batches, consumers, dumps, feeds, findings, model, online
from wordmill.sources.tables import write_snapshot
from wordmill.streaming import hourly, jobs
from wordmill.streaming.kafka import start_kafka_pipeline

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # The word model and its statistics.
    "word_model": model.word_model,
    "word_model_batch_replay": model.word_model_batch_replay,
    "model_word_frequency": model.model_word_frequency,
    "unigram_word_model": model.unigram_word_model,
    "new_vocabulary_from_online": model.new_vocabulary_from_online,
    "offline_online_overlap": model.offline_online_overlap,
    "offline_record_token_stats": model.offline_record_token_stats,
    "model_growth_by_day": model.model_growth_by_day,
    # Online counts and promotion.
    "word_counts": online.online_word_counts,
    "pending_candidates": online.pending_candidates,
    "threshold_sweep": online.threshold_sweep,
    "top_online_values": online.top_online_values,
    "value_lifetime": online.value_lifetime,
    "promotion_events": online.promotion_events,
    "promotions_per_hour": online.promotions_per_hour,
    "value_variant_groups": online.value_variant_groups,
    "hot_value_share_by_hour": online.hot_value_share_by_hour,
    "approx_distinct_values": online.approx_distinct_values,
    "approx_heavy_hitters": online.approx_heavy_hitters,
    "approx_count_quantiles": online.approx_count_quantiles,
    "value_bursts": findings.value_bursts,
    "misspelled_candidates": findings.misspelled_candidates,
    "word_list_mentions": findings.word_list_mentions,
    "offline_phrases": findings.offline_phrases,
    "distinct_values_for_hours": findings.distinct_values_for_hours,
    # Dump audits.
    "dump_differences": findings.dump_differences,
    "late_records_by_watermark": findings.late_records_by_watermark,
    "record_decode": dumps.record_decode,
    "duplicate_offset_records": dumps.duplicate_offset_records,
    "partition_offset_summary": dumps.partition_offset_summary,
    "offset_gap_report": dumps.offset_gap_report,
    "out_of_order_records": dumps.out_of_order_records,
    "hourly_topic_volume": dumps.hourly_topic_volume,
    "record_quality_report": dumps.record_quality_report,
    "record_validation": dumps.record_validation,
    "topic_route": dumps.topic_route,
    # Consumer groups.
    "consumer_latest_commits": consumers.consumer_latest_commits,
    "consumer_commit_regressions": consumers.consumer_commit_regressions,
    "consumer_lag": consumers.consumer_lag,
    "restart_offsets": consumers.restart_offsets,
    # The online counter's micro-batches.
    "counts_table_as_of": batches.counts_table_as_of,
    "promotion_publish_delay": batches.promotion_publish_delay,
    "restart_publish_differences": batches.restart_publish_differences,
    # Feeds.
    "random_word_feed": feeds.random_word_feed,
    # Streams, drained over the dumps.
    "offline_model_publish": jobs.offline_model_publish,
    "online_promotion_publish": jobs.online_promotion_publish,
    "model_log_collect": jobs.model_log_collect,
    "word_model_build": jobs.word_model_build,
    "word_counts_table": jobs.word_counts_table,
    "stream_union": jobs.stream_union_job,
    "offline_resume_from_commits": jobs.offline_resume_from_commits,
    "online_promotion_from_commits": jobs.online_promotion_from_commits,
    "model_log_from_commits": jobs.model_log_from_commits,
    "approx_promoted_values": jobs.approx_promoted_values,
    "sketch_promotion_accuracy": jobs.sketch_promotion_accuracy,
    "online_promotion_next_dump": jobs.online_promotion_next_dump,
    "model_log_by_hour": hourly.model_log_by_hour,
}


def run_live(spark: SparkSession, source: str, base: str, kafka: bool = False, run_for: float | None = None) -> str:
    """Run the live word model over dumps or Kafka brokers; return the folder of its model log."""
    dep = jobs.Deployment(base)
    # SIGTERM, as a cluster sends it, stops the streams as cleanly as Ctrl-C does.
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        queries = start_kafka_pipeline(spark, source, base) if kafka else jobs.start_from_commits(spark, source, dep)
        jobs.run_for_a_time(spark, queries, run_for)
    except KeyboardInterrupt:
        pass
    return dep.table("model_log")


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="wordmill", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["live", *sorted(JOBS)])
    parser.add_argument("tables_dir", help="folder holding online_input.parquet, offline_input.parquet, ...; with --kafka, the brokers")
    parser.add_argument("output", help="output table folder, where each run adds a version; for live, the deployment folder")
    parser.add_argument("--run-for", type=float, metavar="SECONDS", help="live: stop after this time (default: run until stopped)")
    parser.add_argument("--kafka", action="store_true", help="live: read and write Kafka topics")
    args = parser.parse_args(argv)
    if args.job != "live" and (args.kafka or args.run_for is not None):
        parser.error("--run-for and --kafka belong to live")
    spark = SparkSession.builder.appName(f"wordmill-{args.job}").getOrCreate()
    if args.job == "live":
        folder = run_live(spark, args.tables_dir, args.output, args.kafka, args.run_for)
    else:
        folder = write_snapshot(JOBS[args.job](spark, args.tables_dir), args.output)
    print(folder)
    return folder


if __name__ == "__main__":
    main()
