"""Schemas, topic names and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Record schema of a message-bus topic, as the topic dumps store it and as the
# Kafka source exposes it (timestampType renamed to timestamp_type).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Columns that name one record; equal ids mean exact copies (replayed segments).
RECORD_ID = ("topic", "partition", "offset")

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# What each micro-batch of a consumer read and when its output was appended.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("appended_at", T.TimestampType()),
    ]
)

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("word_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]
)

# Output of the publishers: a record for the model topic.
OUTPUT_RECORD_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

# Topic names of the dataflow.
OFFLINE_TOPIC = "offline.input"
ONLINE_TOPIC = "online.input"
MODEL_TOPIC = "current.model"

# Consumer groups of the three jobs.
OFFLINE_GROUP = "offline-splitter"
ONLINE_GROUP = "online-counter"
MODEL_GROUP = "model-collector"

# Names of the topic dumps and side tables in a tables folder.
ONLINE_TABLE = "online_input"
LATER_ONLINE_TABLE = "online_input_later"
BATCHES_TABLE = "online_batches"
OFFLINE_TABLE = "offline_input"
MODEL_TABLE = "model_history"
COMMITS_TABLE = "consumer_offsets"
VOCABULARY_TABLE = "vocabulary"

# The topic each dump carries.
TABLE_TOPICS = {
    ONLINE_TABLE: ONLINE_TOPIC,
    OFFLINE_TABLE: OFFLINE_TOPIC,
    MODEL_TABLE: MODEL_TOPIC,
}

# A value is promoted to the model once, when it has been seen this many times.
PROMOTION_THRESHOLD = 5

# The token delimiter: one literal space, nothing else.
TOKEN_DELIMITER = " "
