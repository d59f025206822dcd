"""Topic readers and writers: Parquet topic dumps and folders, and Kafka.

A topic is an append-only stream of records with ``RECORD_SCHEMA``. In
production it is a Kafka topic; for replays and tests it is a Parquet dump or a
folder that a publisher appends to. Readers always apply the fixed schema, so
nothing is inferred, and the same downstream operators accept batch and
streaming DataFrames.

Folder layout of a file-backed model topic: each writer appends to its own
subfolder (``<topic>/<writer>/``), because two streaming file sinks sharing one
folder share one commit log and lose each other's files. Readers union one
source per writer.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wordmill.schemas import COMMIT_SCHEMA, RECORD_SCHEMA, VOCABULARY_SCHEMA
from wordmill.sources.storage import is_directory, list_children


def _split_file(path: str) -> tuple[str, str]:
    head, _, name = path.rstrip("/").rpartition("/")
    return head or ".", name


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic dump (a Parquet file or folder) with the record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_records(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a topic dump or topic folder, from the earliest record.

    A streaming file source needs a folder; a single dump file is read through
    its parent folder with a file-name filter, so sibling tables are not picked
    up. New files that appear in the folder are read by later micro-batches.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith("/*") or is_directory(spark, path):
        return reader.parquet(path)
    folder, name = _split_file(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_dump(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a finished topic dump whose checkpoint can go on with a dump in another folder.

    A plain folder path would tie the checkpoint to that folder; a pattern for
    the files in it does not. Folders that a streaming sink writes need
    ``stream_records``, which heeds the sink's commit log.
    """
    return stream_records(spark, f"{path}/*" if is_directory(spark, path) else path, max_files_per_trigger)


def writer_folders(spark: SparkSession, topic_dir: str) -> list[str]:
    """Writer subfolders of a file-backed topic that hold committed output."""
    found = []
    for name in list_children(spark, topic_dir):
        if name.startswith((".", "_")):
            continue
        sub = f"{topic_dir.rstrip('/')}/{name}"
        if is_directory(spark, sub) and "_spark_metadata" in list_children(spark, sub):
            found.append(sub)
    return found


def read_topic_folder(spark: SparkSession, topic_dir: str, streaming: bool = False) -> DataFrame | None:
    """Union of every writer's records in a file-backed topic, or None if empty."""
    frames = [
        stream_records(spark, sub) if streaming else read_records(spark, sub)
        for sub in writer_folders(spark, topic_dir)
    ]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a consumer-group commit log."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of the word lists used by the test-word feed."""
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(path)


def to_topic_records(df: DataFrame, topic: str, key: str = "key", value: str = "value") -> DataFrame:
    """Shape publisher output ``(key string, value string)`` as records of ``topic``.

    The broker would assign partition and offset; file-backed topics leave them
    null, and consumers of such folders treat each row as one record (the file
    sink writes every row exactly once). The timestamp is the append time.
    """
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestamp_type"),
        F.col(key).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
    )


def topic_folder_sink(
    df: DataFrame, folder: str, checkpoint: str, topic: str
) -> DataStreamWriter:
    """Streaming append of publisher output to a file-backed topic folder."""
    return (
        to_topic_records(df, topic)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )


# --- Kafka -----------------------------------------------------------------

def kafka_source_options(
    bootstrap_servers: str,
    topics: Sequence[str] | str,
    starting_offsets: str | Mapping[str, Mapping[int, int]] = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    ``starting_offsets`` is "earliest", "latest" or a per-partition map
    ``{topic: {partition: offset}}`` (for example committed positions). Records
    that expired before they were read stop the query, unless
    ``fail_on_data_loss`` is false; then they are skipped.
    """
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": subscribe}
    if isinstance(starting_offsets, str):
        opts["startingOffsets"] = starting_offsets
    else:
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()},
            sort_keys=True,
        )
    opts["failOnDataLoss"] = str(bool(fail_on_data_loss)).lower()
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


# Kafka's startingOffsets code for "the earliest available offset".
KAFKA_EARLIEST = -2


def committed_starting_offsets(
    positions: DataFrame, topic: str, partitions: Iterable[int] = ()
) -> dict[str, dict[int, int]]:
    """Kafka ``startingOffsets`` for one topic from a (partition, position) table.

    ``partitions`` lists all partitions of the topic: Kafka's source wants an
    offset for each, and those without a commit, or whose commit was deleted
    (a null position), start at the earliest record. The table has one row per
    partition, which the broker itself bounds.
    """
    starts = {int(partition): KAFKA_EARLIEST for partition in partitions}
    for row in positions.select("partition", "position").collect():
        starts[int(row.partition)] = KAFKA_EARLIEST if row.position is None else int(row.position)
    return {topic: starts}


def kafka_records(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Streaming read of Kafka topics, exposed with the record schema."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
        "key",
        "value",
    )


def kafka_sink_options(bootstrap_servers: str, topic: str, acks: str = "1") -> dict[str, str]:
    """Options for Spark's Kafka sink writing to one fixed topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": acks}


def kafka_sink(df: DataFrame, options: Mapping[str, str], checkpoint: str) -> DataStreamWriter:
    """Streaming append of ``(key, value)`` publisher output to a Kafka topic."""
    return (
        df.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .writeStream.format("kafka")
        .options(**options)
        .option("checkpointLocation", checkpoint)
    )
