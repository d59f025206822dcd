"""The word-model dataflow on Kafka topics.

Four queries, each with its own checkpoint under the deployment folder:

- splitter: offline topic -> tokens -> model topic (Kafka sink)
- counter: online topic -> counts change log (``foreachBatch``)
- promoter: counts change log -> promoted values -> model topic (Kafka sink)
- collector: model topic -> model log table (file sink)

The Kafka source never re-delivers an offset within a query, so no record
dedupe runs. The Kafka sink is at-least-once: after a failure between a write
and its commit, a publisher can write a record to the model topic twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordmill.schemas import MODEL_TOPIC, OFFLINE_TOPIC, ONLINE_TOPIC, PROMOTION_THRESHOLD
from wordmill.sources.topics import kafka_records, kafka_sink, kafka_sink_options, kafka_source_options
from wordmill.streaming.flows import model_log_entries, offline_tokens
from wordmill.streaming.jobs import LIVE, Deployment, promoted_records, start_counter


def start_kafka_pipeline(
    spark: SparkSession,
    bootstrap_servers: str,
    base: str,
    trigger: Mapping = LIVE,
    threshold: int = PROMOTION_THRESHOLD,
    starting_offsets: Mapping[str, object] | None = None,
    max_offsets_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start splitter, counter, promoter and collector on Kafka; return the queries.

    ``starting_offsets`` maps a topic to "earliest", "latest" or a
    ``{topic: {partition: offset}}`` map (see ``committed_starting_offsets``);
    topics not named start at the earliest offset. Stop the queries with
    ``StreamingQuery.stop`` (``wordmill.streaming.jobs.await_all`` stops them
    all if one fails).
    """
    dep = Deployment(base)
    starts = dict(starting_offsets or {})

    def source(topic: str):
        opts = kafka_source_options(
            bootstrap_servers, topic, starts.get(topic, "earliest"), max_offsets_per_trigger
        )
        return kafka_records(spark, opts)

    to_model = kafka_sink_options(bootstrap_servers, MODEL_TOPIC)
    queries: list[StreamingQuery] = []
    try:
        tokens = offline_tokens(source(OFFLINE_TOPIC), dedupe=False)
        queries.append(
            kafka_sink(tokens, to_model, dep.checkpoint("offline_publisher"))
            .queryName("offline_publisher")
            .trigger(**trigger)
            .start()
        )
        queries.append(start_counter(source(ONLINE_TOPIC), dep, trigger, dedupe=False))
        promoted = promoted_records(spark, dep, threshold)
        queries.append(
            kafka_sink(promoted, to_model, dep.checkpoint("online_promoter"))
            .queryName("online_promoter")
            .trigger(**trigger)
            .start()
        )
        entries = model_log_entries(source(MODEL_TOPIC), dedupe=False)
        queries.append(
            entries.writeStream.format("parquet")
            .outputMode("append")
            .option("path", dep.table("model_log"))
            .option("checkpointLocation", dep.checkpoint("model_collector"))
            .queryName("model_collector")
            .trigger(**trigger)
            .start()
        )
    except BaseException:
        for q in queries:
            q.stop()
        raise
    return queries
