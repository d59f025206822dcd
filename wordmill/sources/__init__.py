"""Readers and writers: topic dumps and folders, Kafka, commit logs, tables."""

from wordmill.sources.storage import run_folder, storage_root, table_path
from wordmill.sources.tables import (
    append_changes,
    compact_changes,
    latest_snapshot,
    read_merged,
    read_snapshot,
    write_snapshot,
)
from wordmill.sources.topics import (
    committed_starting_offsets,
    kafka_records,
    kafka_sink,
    kafka_sink_options,
    kafka_source_options,
    read_commits,
    read_records,
    read_topic_folder,
    read_vocabulary,
    stream_dump,
    stream_records,
    to_topic_records,
    topic_folder_sink,
)

__all__ = [
    "committed_starting_offsets",
    "append_changes",
    "compact_changes",
    "kafka_records",
    "kafka_sink",
    "kafka_sink_options",
    "kafka_source_options",
    "latest_snapshot",
    "read_commits",
    "read_merged",
    "read_records",
    "read_snapshot",
    "read_topic_folder",
    "read_vocabulary",
    "run_folder",
    "storage_root",
    "stream_dump",
    "stream_records",
    "table_path",
    "to_topic_records",
    "topic_folder_sink",
    "write_snapshot",
]
