"""Streaming transforms of the three jobs, independent of sources and sinks.

Each takes a DataFrame of topic records (streaming or not) and returns what the
job publishes or appends:

- ``offline_tokens``: records of the offline topic to token records
  (key null, value token) for the model topic; stateless apart from the
  optional record dedupe.
- ``online_promotions``: records of the online topic to promoted records
  (key null, value) for the model topic; one long of state per value.
- ``model_log_entries``: records of the model topic to model-log rows (word).

``dedupe`` collapses records with the same (partition, offset), which replayed
segments of a dump repeat: ``"ranges"`` (the default) keeps the seen offsets
of each partition as ranges (Python, state grows with offset gaps, not with
records); ``"ids"`` (or True) keeps every seen id in the state store (JVM,
state grows with records). A Kafka source never yields an offset twice within
one query, so it can run with ``dedupe=False`` and keep no dedupe state. In
batch every mode is a plain distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import decode_utf8
from wordmill.operators.offsets import drop_seen_offsets
from wordmill.operators.records import distinct_records, record_encode
from wordmill.operators.words import split_words, threshold_emit
from wordmill.schemas import MODEL_TOPIC, OFFLINE_TOPIC, ONLINE_TOPIC, PROMOTION_THRESHOLD


def topic_payloads(records: DataFrame, topic: str, dedupe: bool | str = "ranges") -> DataFrame:
    """Non-null payloads of exactly ``topic``, one per record, decoded: (partition, offset, value)."""
    kept = records.where(F.col("topic") == F.lit(topic)).select("partition", "offset", "value")
    # Null payloads go last on a stream: their offsets count as seen, whatever a later copy holds.
    if not kept.isStreaming:
        kept = kept.where(F.col("value").isNotNull())
    if dedupe == "ranges" and kept.isStreaming:
        kept = drop_seen_offsets(kept, ("partition",))
    elif dedupe:
        kept = distinct_records(kept, ("partition", "offset"))
    kept = kept.where(F.col("value").isNotNull())
    return kept.withColumn("value", decode_utf8("value"))


def offline_tokens(records: DataFrame, dedupe: bool | str = "ranges", topic: str = OFFLINE_TOPIC) -> DataFrame:
    """Token records for the model topic: one (key null, value) row per token."""
    return record_encode(split_words(topic_payloads(records, topic, dedupe), "value", "message"))


def online_promotions(
    records: DataFrame, threshold: int = PROMOTION_THRESHOLD, dedupe: bool | str = "ids", topic: str = ONLINE_TOPIC
) -> DataFrame:
    """Promoted records for the model topic: (key null, value), once per value.

    Records of other topics, including the model topic, never reach the counts.
    The promotion keeps per-value state in Python, and Spark allows one such
    operator per query, so dumps are deduped by id here.
    """
    return threshold_emit(topic_payloads(records, topic, dedupe), "value", threshold)


def model_log_entries(records: DataFrame, dedupe: bool | str = "ranges", topic: str = MODEL_TOPIC) -> DataFrame:
    """Model-log rows (word) for every model-topic record, values unchanged."""
    return topic_payloads(records, topic, dedupe).select(F.col("value").alias("word"))
