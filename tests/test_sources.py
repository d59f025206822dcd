"""Readers, writers and connector options.

Every record and word here is made up for the test.
"""

from __future__ import annotations

import json

from wordmill.sources.storage import make_dirs, table_path
from wordmill.sources.tables import read_snapshot, write_snapshot
from wordmill.sources.topics import (
    committed_starting_offsets,
    kafka_sink_options,
    kafka_source_options,
    read_records,
    stream_records,
    writer_folders,
)


def test_kafka_source_options_earliest():
    opts = kafka_source_options("broker:9092", ["online.input", "current.model"])
    assert opts["subscribe"] == "online.input,current.model"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


def test_kafka_source_options_from_positions(spark):
    positions = spark.createDataFrame([(0, 120), (1, None), (3, 7)], "partition int, position long")
    start = committed_starting_offsets(positions, "offline.input")
    assert start == {"offline.input": {0: 120, 1: -2, 3: 7}}
    opts = kafka_source_options("broker:9092", "offline.input", start, max_offsets_per_trigger=1000)
    assert json.loads(opts["startingOffsets"]) == {"offline.input": {"0": 120, "1": -2, "3": 7}}
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_every_partition_gets_a_starting_offset(spark):
    positions = spark.createDataFrame([(0, 120)], "partition int, position long")
    assert committed_starting_offsets(positions, "t", range(3)) == {"t": {0: 120, 1: -2, 2: -2}}


def test_lost_kafka_records_stop_the_query_unless_told_otherwise():
    assert kafka_source_options("broker:9092", "t")["failOnDataLoss"] == "true"
    assert kafka_source_options("broker:9092", "t", fail_on_data_loss=False)["failOnDataLoss"] == "false"


def test_kafka_sink_options():
    assert kafka_sink_options("broker:9092", "current.model") == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "current.model",
        "kafka.acks": "1",
    }


def test_stream_reads_a_single_dump_file_and_not_its_siblings(spark, sf01):
    stream = stream_records(spark, table_path(sf01, "model_history"))
    assert stream.isStreaming
    q = stream.writeStream.format("memory").queryName("history_rows").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("history_rows").count() == read_records(spark, table_path(sf01, "model_history")).count()


def test_writer_folders_need_a_commit_log(spark, tmp_path):
    topic = tmp_path / "topic"
    make_dirs(spark, str(topic / "empty"))
    assert writer_folders(spark, str(topic)) == []


def test_snapshot_table_versions(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_snapshot(spark, table) is None
    write_snapshot(spark.createDataFrame([("a",)], "word string"), table)
    write_snapshot(spark.createDataFrame([("b",), ("c",)], "word string"), table)
    assert sorted(r.word for r in read_snapshot(spark, table).collect()) == ["b", "c"]


def test_command_line_writes_a_table_version(spark, sf01, tmp_path):
    from wordmill.cli import main

    out = str(tmp_path / "counts")
    folder = main(["word_counts", sf01, out])
    assert folder.startswith(out)
    assert read_snapshot(spark, out).count() == spark.read.parquet(folder).count() > 0


def test_kafka_pipeline_reaches_the_kafka_source(spark, tmp_path):
    """Without the Kafka connector on the classpath, starting fails at the source lookup."""
    import pytest
    from pyspark.errors import AnalysisException

    from wordmill.streaming.kafka import start_kafka_pipeline

    with pytest.raises(AnalysisException, match="(?i)kafka"):
        start_kafka_pipeline(spark, "broker:9092", str(tmp_path / "deploy"))
    assert spark.streams.active == []
