"""Streaming behaviour: emit-once across batches and restarts, full pipeline, drains.

All records, sentences and words here are made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wordmill.plans.model import word_model
from wordmill.sources.topics import stream_records
from wordmill.streaming.jobs import (
    ONLINE_WRITER,
    Deployment,
    await_all,
    drain_online_publisher,
    offline_model_publish,
    read_published,
    start_counter,
    start_online_publisher,
    start_promoter,
    word_model_build,
)


def drain_single_query(stream, dep):
    await_all([start_online_publisher(stream, dep)])


def drain_with_compaction(stream, dep):
    await_all([start_counter(stream, dep, compact_every=1)])
    await_all([start_promoter(stream.sparkSession, dep)])


PUBLISHERS = {
    "counter_and_promoter": drain_online_publisher,
    "compacting_counter": drain_with_compaction,
    "single_query": drain_single_query,
}

ARROW_RECORD_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestamp_type", pa.int32()),
        ("key", pa.binary()),
        ("value", pa.binary()),
    ]
)


def write_records(path: str, topic: str, values, first_offset: int = 0, partition: int = 0) -> None:
    """Write made-up records of ``topic`` with consecutive offsets to one Parquet file."""
    n = len(values)
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "topic": [topic] * n,
            "partition": pa.array([partition] * n, pa.int32()),
            "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
            "timestamp": pa.array([t0 + dt.timedelta(seconds=i) for i in range(n)], pa.timestamp("us", tz="UTC")),
            "timestamp_type": pa.array([0] * n, pa.int32()),
            "key": pa.array([None] * n, pa.binary()),
            "value": pa.array([None if v is None else v.encode("utf-8") for v in values], pa.binary()),
        },
        schema=ARROW_RECORD_SCHEMA,
    )
    pq.write_table(table, path)


# batches that jump the threshold, a restart, and values that recur.
F2_BATCHES = [
    ["a"] * 4 + ["b"] * 5 + ["c"] * 4 + [""] * 5 + [None] * 3,
    ["a"] * 2 + ["b"] + [None] * 2,
    ["a"] * 4 + ["d"] * 12,
    ["c"] + ["a"] * 5,
]


@pytest.mark.parametrize("form", sorted(PUBLISHERS))
def test_threshold_across_batches_and_restart(spark, tmp_path, form):
    publish = PUBLISHERS[form]
    src = tmp_path / "online"
    src.mkdir()
    dep = Deployment(str(tmp_path / "deploy"))
    offset = 0
    for i, batch in enumerate(F2_BATCHES[:3]):
        write_records(str(src / f"part-{i}.parquet"), "online.input", batch, offset)
        offset += len(batch)
        time.sleep(0.05)
    publish(stream_records(spark, str(src), max_files_per_trigger=1), dep)
    first = [r.value for r in read_published(spark, dep.writer(ONLINE_WRITER)).collect()]
    assert collections.Counter(first) == {"b": 1, "": 1, "a": 1, "d": 1}

    # A second drain with no new input adds nothing.
    publish(stream_records(spark, str(src), max_files_per_trigger=1), dep)
    assert read_published(spark, dep.writer(ONLINE_WRITER)).count() == 4

    # Restart with a new file: counts survive in the checkpoint.
    time.sleep(0.05)
    write_records(str(src / "part-3.parquet"), "online.input", F2_BATCHES[3], offset)
    os.utime(src / "part-3.parquet")
    publish(stream_records(spark, str(src), max_files_per_trigger=1), dep)
    final = collections.Counter(r.value for r in read_published(spark, dep.writer(ONLINE_WRITER)).collect())
    assert final == {"b": 1, "": 1, "a": 1, "d": 1, "c": 1}


@pytest.mark.parametrize("form", sorted(PUBLISHERS))
def test_stream_equals_batch_for_any_batching(spark, tmp_path, form):
    import random

    rng = random.Random(11)
    values = [rng.choice(["w1", "w2", "w3", "w4", "W1", " w1", ""]) for _ in range(120)]
    values += ["hot"] * 40
    rng.shuffle(values)
    src = tmp_path / "online"
    src.mkdir()
    cuts = sorted(rng.sample(range(1, len(values)), 4))
    offset = 0
    for i, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(values)])):
        write_records(str(src / f"part-{i}.parquet"), "online.input", values[lo:hi], offset)
        offset += hi - lo
        time.sleep(0.05)
    dep = Deployment(str(tmp_path / "deploy"))
    PUBLISHERS[form](stream_records(spark, str(src), max_files_per_trigger=1), dep)
    streamed = collections.Counter(r.value for r in read_published(spark, dep.writer(ONLINE_WRITER)).collect())
    counts = collections.Counter(values)
    assert streamed == {v: 1 for v, n in counts.items() if n >= 5}


# both writers reach the model, duplicates survive, feedback stops.
def test_full_pipeline(spark, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    write_records(str(tables / "offline_input.parquet"), "offline.input", ["red blue", "red red red red green"])
    write_records(
        str(tables / "online_input.parquet"), "online.input", ["blue"] * 5 + ["green"] * 4 + ["gold"] * 7
    )
    write_records(str(tables / "model_history.parquet"), "current.model", [])
    base = str(tmp_path / "deploy")
    model = collections.Counter(r.word for r in word_model_build(spark, str(tables), base).collect())
    assert model == {"red": 5, "blue": 2, "green": 1, "gold": 1}
    again = collections.Counter(r.word for r in word_model_build(spark, str(tables), base).collect())
    assert again == model
    batch = collections.Counter(r.word for r in word_model(spark, str(tables)).collect())
    assert batch == model


def test_offline_publish_second_run_adds_nothing(spark, tmp_path, sf01):
    base = str(tmp_path / "deploy")
    first = offline_model_publish(spark, sf01, base).count()
    second = offline_model_publish(spark, sf01, base).count()
    assert first == second > 0


@pytest.mark.parametrize("width,compact_every", [(4, 1), (1 << 16, 2), (1 << 16, 20)])
def test_sketch_promoter_never_misses(spark, tmp_path, width, compact_every):
    from wordmill.streaming.jobs import start_sketch_promoter

    values = ["v%d" % (i % 23) for i in range(90)] + ["hot"] * 30 + ["rare"] * 4
    src = tmp_path / "online"
    src.mkdir()
    for i in range(3):
        chunk = values[i::3]
        write_records(str(src / f"part-{i}.parquet"), "online.input", chunk, first_offset=1000 * i)
        time.sleep(0.05)
    dep = Deployment(str(tmp_path / "deploy"))
    await_all([start_sketch_promoter(stream_records(spark, str(src), 1), dep, width=width, compact_every=compact_every)])
    out = [r.word for r in spark.read.parquet(dep.table("sketch_promoted")).dropDuplicates(["word"]).collect()]
    counts = collections.Counter(values)
    exact = {v for v, n in counts.items() if n >= 5}
    assert len(out) == len(set(out))
    assert exact <= set(out)
    if width > 1000:
        assert set(out) == exact


def test_replayed_batches_leave_outputs_unchanged(spark, tmp_path):
    """Forget the last committed batch of each query, as after a crash between
    writing and committing, and run again: the replay must add nothing."""
    from wordmill.sources.tables import read_merged

    src = tmp_path / "online"
    src.mkdir()
    offset = 0
    for i, batch in enumerate(F2_BATCHES):
        write_records(str(src / f"part-{i}.parquet"), "online.input", batch, offset)
        offset += len(batch)
        time.sleep(0.05)
    dep = Deployment(str(tmp_path / "deploy"))
    drain_online_publisher(stream_records(spark, str(src), max_files_per_trigger=1), dep)
    counts = {r.word: r.n for r in read_merged(spark, dep.table("word_counts"), ["word"], "n").collect()}
    published = collections.Counter(r.value for r in read_published(spark, dep.writer(ONLINE_WRITER)).collect())
    assert counts == {"a": 15, "b": 6, "c": 5, "d": 12, "": 5}
    assert published == {"a": 1, "b": 1, "c": 1, "d": 1, "": 1}

    for query in ("online_counter", "online_promoter"):
        commits = tmp_path / "deploy" / "checkpoints" / query / "commits"
        last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
        last.unlink()
        (commits / f".{last.name}.crc").unlink(missing_ok=True)
    drain_online_publisher(stream_records(spark, str(src), max_files_per_trigger=1), dep)
    again = {r.word: r.n for r in read_merged(spark, dep.table("word_counts"), ["word"], "n").collect()}
    assert again == counts
    replayed = collections.Counter(r.value for r in read_published(spark, dep.writer(ONLINE_WRITER)).collect())
    assert replayed == published


def test_timed_run_stops_every_stream(spark, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    write_records(str(tables / "offline_input.parquet"), "offline.input", ["red blue", "red red red red green"])
    write_records(
        str(tables / "online_input.parquet"), "online.input", ["blue"] * 5 + ["green"] * 4 + ["gold"] * 7
    )
    write_records(str(tables / "model_history.parquet"), "current.model", ["teal", None])
    from wordmill.streaming.jobs import word_model_timed_run

    log = word_model_timed_run(spark, str(tables), str(tmp_path / "deploy"), run_for=12.0, interval="1 second")
    assert spark.streams.active == []
    got = collections.Counter(r.word for r in log.collect())
    assert got <= collections.Counter({"red": 5, "blue": 2, "green": 1, "gold": 1, "teal": 1})
    assert got["teal"] == 1


@pytest.mark.parametrize("dedupe", ["ranges", "ids"])
def test_replayed_segment_in_a_later_batch_counts_once(spark, tmp_path, dedupe):
    from wordmill.streaming.flows import topic_payloads

    src = tmp_path / "online"
    src.mkdir()
    values = ["w%d" % (i % 7) for i in range(40)]
    write_records(str(src / "part-0.parquet"), "online.input", values[:25], first_offset=100)
    time.sleep(0.05)
    write_records(str(src / "part-1.parquet"), "online.input", values[25:], first_offset=125)
    time.sleep(0.05)
    # A replayed segment: offsets 110..129 again, exact copies, in a later file.
    write_records(str(src / "part-2.parquet"), "online.input", values[10:30], first_offset=110)
    stream = stream_records(spark, str(src), max_files_per_trigger=1)
    payloads = topic_payloads(stream, "online.input", dedupe)
    q = payloads.writeStream.format("memory").queryName(f"replayed_{dedupe}").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted(r.offset for r in spark.table(f"replayed_{dedupe}").collect())
    assert got == list(range(100, 140))


def test_sketch_promoter_replay_reuses_its_delta(spark, tmp_path):
    from wordmill.streaming.jobs import start_sketch_promoter

    values = ["v%d" % (i % 9) for i in range(60)]
    src = tmp_path / "online"
    src.mkdir()
    for i in range(3):
        write_records(str(src / f"part-{i}.parquet"), "online.input", values[i::3], first_offset=1000 * i)
        time.sleep(0.05)
    dep = Deployment(str(tmp_path / "deploy"))

    def run():
        stream = stream_records(spark, str(src), 1)
        await_all([start_sketch_promoter(stream, dep, width=1 << 16, compact_every=0)])

    run()
    commits = tmp_path / "deploy" / "checkpoints" / "sketch_promoter" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    run()
    attempts = list((tmp_path / "deploy" / "tables" / "value_sketch" / "deltas" / f"batch_id={last.name}").iterdir())
    assert len(attempts) == 1
    words = {r.word for r in spark.read.parquet(dep.table("sketch_promoted")).collect()}
    assert words == {"v%d" % i for i in range(9)}


def test_range_dedupe_across_tiny_blocks(spark, tmp_path):
    from wordmill.operators.offsets import drop_seen_offsets

    src = tmp_path / "online"
    src.mkdir()
    values = ["w%d" % (i % 5) for i in range(50)]
    write_records(str(src / "part-0.parquet"), "online.input", values[:30], first_offset=7)
    time.sleep(0.05)
    write_records(str(src / "part-1.parquet"), "online.input", values[20:], first_offset=27)
    stream = stream_records(spark, str(src), max_files_per_trigger=1).select("topic", "partition", "offset", "value")
    fresh = drop_seen_offsets(stream, block_size=4)
    q = fresh.writeStream.format("memory").queryName("tiny_blocks").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted(r.offset for r in spark.table("tiny_blocks").collect())
    assert got == list(range(7, 57))


def write_partitioned(path: str, rows) -> None:
    """Write made-up (partition, offset, value) records of the online topic to one file."""
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    n = len(rows)
    table = pa.table(
        {
            "topic": ["online.input"] * n,
            "partition": pa.array([p for p, _, _ in rows], pa.int32()),
            "offset": pa.array([o for _, o, _ in rows], pa.int64()),
            "timestamp": pa.array([t0 + dt.timedelta(seconds=o) for _, o, _ in rows], pa.timestamp("us", tz="UTC")),
            "timestamp_type": pa.array([0] * n, pa.int32()),
            "key": pa.array([None] * n, pa.binary()),
            "value": pa.array([v.encode("utf-8") for _, _, v in rows], pa.binary()),
        },
        schema=ARROW_RECORD_SCHEMA,
    )
    pq.write_table(table, path)


@pytest.mark.parametrize("seed", [5, 17])
def test_counts_and_promotions_match_batch_with_replays_across_partitions(spark, tmp_path, seed):
    import random

    from wordmill.sources.tables import read_merged

    rng = random.Random(seed)
    records = []
    for part in range(3):
        offset = rng.randint(0, 50)
        for _ in range(80):
            offset += rng.choice([1, 1, 1, 2, 5])
            records.append((part, offset, rng.choice(["hot"] * 6 + ["a", "b", "c", "d", "e", "A", " a"])))
    # Replayed segments: exact copies of some earlier runs of records.
    replays = [r for i, r in enumerate(records) if 30 <= i % 80 < 45]
    stream_rows = records + replays
    cuts = sorted(rng.sample(range(1, len(stream_rows)), 3))
    src = tmp_path / "online"
    src.mkdir()
    for i, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(stream_rows)])):
        write_partitioned(str(src / f"part-{i}.parquet"), stream_rows[lo:hi])
        time.sleep(0.05)
    dep = Deployment(str(tmp_path / "deploy"))
    drain_online_publisher(stream_records(spark, str(src), max_files_per_trigger=1), dep)
    exact = collections.Counter(v for _, _, v in records)
    counts = {r.word: r.n for r in read_merged(spark, dep.table("word_counts"), ["word"], "n").collect()}
    assert counts == dict(exact)
    published = collections.Counter(r.value for r in read_published(spark, dep.writer(ONLINE_WRITER)).collect())
    assert published == {v: 1 for v, n in exact.items() if n >= 5}


def test_sketch_promoter_emits_values_that_first_appear_late(spark, tmp_path):
    from wordmill.streaming.jobs import start_sketch_promoter

    src = tmp_path / "online"
    src.mkdir()
    for i in range(2):
        write_records(str(src / f"part-{i}.parquet"), "online.input", [f"v{i}-{k}" for k in range(400)] * 5, first_offset=10_000 * i)
        time.sleep(0.05)
    dep = Deployment(str(tmp_path / "deploy"))
    await_all([start_sketch_promoter(stream_records(spark, str(src), 1), dep, width=256)])
    out = [r.word for r in spark.read.parquet(dep.table("sketch_promoted")).collect()]
    assert sorted(out) == sorted(f"v{i}-{k}" for i in range(2) for k in range(400))


def test_collector_takes_up_publishers_that_start_later(spark, tmp_path):
    from wordmill.streaming.jobs import model_log_collect, online_promotion_publish

    tables = tmp_path / "tables"
    tables.mkdir()
    write_records(str(tables / "offline_input.parquet"), "offline.input", ["red blue"])
    write_records(str(tables / "online_input.parquet"), "online.input", ["gold"] * 5)
    write_records(str(tables / "model_history.parquet"), "current.model", ["teal"])
    base = str(tmp_path / "deploy")
    collect = lambda: sorted(r.word for r in model_log_collect(spark, str(tables), base).collect())
    assert collect() == ["teal"]
    offline_model_publish(spark, str(tables), base)
    assert collect() == ["blue", "red", "teal"]
    online_promotion_publish(spark, str(tables), base)
    assert collect() == collect() == ["blue", "gold", "red", "teal"]


def test_live_command_runs_for_a_set_time_and_stops(spark, sf01, tmp_path):
    from wordmill.cli import run_live

    folder = run_live(spark, sf01, str(tmp_path / "deploy"), run_for=15.0)
    assert not spark.streams.active
    assert spark.read.schema("word string").parquet(folder).count() > 0


def test_next_dump_publishes_nothing_twice(spark, sf01, tmp_path):
    from wordmill.schemas import LATER_ONLINE_TABLE
    from wordmill.streaming.jobs import ONLINE_WRITER, Deployment, drain_online_publisher, online_promotion_next_dump, read_published

    base = str(tmp_path / "deploy")
    online_promotion_next_dump(spark, sf01, base)
    published = read_published(spark, Deployment(base).writer(ONLINE_WRITER)).count()
    drain_online_publisher(stream_records(spark, f"{sf01}/{LATER_ONLINE_TABLE}.parquet"), Deployment(base))
    assert read_published(spark, Deployment(base).writer(ONLINE_WRITER)).count() == published


@pytest.mark.parametrize("folders", [False, True])
def test_next_dump_keeps_to_what_the_first_dump_held(spark, tmp_path, folders):
    from wordmill.schemas import RECORD_SCHEMA
    from wordmill.streaming.jobs import online_promotion_next_dump

    def write(name, values):
        now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
        rows = [("online.input", 0, offset, now, 0, None, value) for offset, value in values]
        path = tmp_path / "tables" / f"{name}.parquet"
        path.parent.mkdir(exist_ok=True)
        if folders:
            spark.createDataFrame(rows, RECORD_SCHEMA).repartition(2).write.parquet(str(path))
        else:
            pq.write_table(spark.createDataFrame(rows, RECORD_SCHEMA).toArrow(), path)

    # Offset 4 is null in the first dump, so "x" stays at four records; "y" reaches five, "z" did before.
    write("online_input", [*((k, b"x") for k in range(4)), (4, None), *((k, b"y") for k in range(5, 8)), *((k, b"z") for k in range(8, 13))])
    write("online_input_later", [(4, b"x"), (7, b"y"), (13, b"y"), (14, b"y"), (15, b"z"), (16, None)])
    published = online_promotion_next_dump(spark, str(tmp_path / "tables"), str(tmp_path / "deploy"))
    assert [tuple(row) for row in published.collect()] == [(None, "y")]


def test_sketch_accuracy_never_misses_and_keeps_its_error(spark, sf01):
    from wordmill.plans.online import online_word_counts
    from wordmill.streaming.jobs import sketch_promotion_accuracy

    counts = online_word_counts(spark, sf01)
    rare = counts.where("n < 5").count()
    narrow, wide = sketch_promotion_accuracy(spark, sf01, widths=(4_096, 1 << 20)).orderBy("width").collect()
    for row in (narrow, wide):
        assert row.missed == 0 and row.promoted == counts.count() - rare
        assert row.reported == row.promoted + row.false_promotions
    assert wide.false_promotions <= rare / 10
