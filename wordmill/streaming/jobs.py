"""Runnable streaming jobs over file-backed topics.

Layout of one deployment folder (``base``):

    base/topics/current.model/offline/   token records published by the splitter
    base/topics/current.model/online/    promoted records published by the promoter
    base/tables/model_log/               the model log (append-only)
    base/tables/word_counts/             change log of the counts table (by batch id)
    base/tables/word_counts_snapshots/   its periodic compactions
    base/checkpoints/<query>/            one checkpoint per streaming query

Publishers and the collector append through checkpointed, exactly-once file
sinks; the counter's ``foreachBatch`` writes are idempotent per batch. A
restart resumes where it stopped and a second drain over the same input adds
nothing. ``trigger`` is passed to ``DataStreamWriter.trigger``: the default
``{"availableNow": True}`` drains what is there and stops; ``{"processingTime":
"2 seconds"}`` keeps running.

The ``start_*`` functions start one query against any record stream (file
folders or Kafka). The functions of (spark, tables_dir) run a job over the
topic dumps of a tables folder, in a fresh deployment folder unless ``base``
is given, and return what the job wrote. ``max_files_per_trigger`` cuts a drain
into micro-batches of so many files, so that a failure repeats one of them only.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.functions.text import decode_utf8
from wordmill.operators.offsets import drop_seen_offsets
from wordmill.operators.records import record_encode, stream_union
from wordmill.operators.sketches import count_min_cells, count_min_estimates
from wordmill.functions.duckdb_text import duckdb_decode as _sql_decode
from wordmill.plans.consumers import from_positions, group_positions, group_positions_cte_sql
from wordmill.plans.feeds import draw_words, word_list
from wordmill.plans.online import online_word_counts
from wordmill.schemas import (
    LATER_ONLINE_TABLE,
    MODEL_GROUP,
    MODEL_TABLE,
    MODEL_TOPIC,
    OFFLINE_GROUP,
    OFFLINE_TABLE,
    OFFLINE_TOPIC,
    ONLINE_GROUP,
    ONLINE_TABLE,
    ONLINE_TOPIC,
    PROMOTION_THRESHOLD,
)
from wordmill.sources.storage import list_children, make_dirs, run_folder, table_path
from wordmill.sources.tables import append_changes, compact_changes, read_merged, read_snapshot, write_snapshot
from wordmill.sources.topics import read_records, stream_dump, stream_records, topic_folder_sink
from wordmill.streaming.flows import model_log_entries, offline_tokens, online_promotions, topic_payloads

DRAIN = {"availableNow": True}
LIVE = {"processingTime": "2 seconds"}

OFFLINE_WRITER = "offline"
ONLINE_WRITER = "online"

# What the three jobs read: dump, consumer group and topic of splitter, counter and collector.
MODEL_STREAMS = (
    (OFFLINE_TABLE, OFFLINE_GROUP, OFFLINE_TOPIC),
    (ONLINE_TABLE, ONLINE_GROUP, ONLINE_TOPIC),
    (MODEL_TABLE, MODEL_GROUP, MODEL_TOPIC),
)


class Deployment:
    """Paths of one deployment folder."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")

    def topic(self, topic: str = MODEL_TOPIC) -> str:
        return f"{self.base}/topics/{topic}"

    def writer(self, writer: str, topic: str = MODEL_TOPIC) -> str:
        return f"{self.topic(topic)}/{writer}"

    def table(self, name: str) -> str:
        return f"{self.base}/tables/{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.base}/checkpoints/{job}"


# --- starting queries ----------------------------------------------------------

def _append_records(df: DataFrame, folder: str, checkpoint: str, topic: str, trigger: Mapping, name: str) -> StreamingQuery:
    return topic_folder_sink(df, folder, checkpoint, topic).queryName(name).trigger(**trigger).start()


def start_offline_publisher(
    records: DataFrame, dep: Deployment, trigger: Mapping = DRAIN, dedupe: bool | str = "ranges", name: str = "offline_publisher"
) -> StreamingQuery:
    """Split offline sentences and append every token to the model topic."""
    tokens = offline_tokens(records, dedupe)
    return _append_records(tokens, dep.writer(OFFLINE_WRITER), dep.checkpoint(name), MODEL_TOPIC, trigger, name)


COUNTS_LOG_SCHEMA = "word string, n long, batch_id long"


def start_counter(
    records: DataFrame,
    dep: Deployment,
    trigger: Mapping = DRAIN,
    dedupe: bool | str = "ranges",
    name: str = "online_counter",
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep all-time counts of online values; after every micro-batch, upsert them.

    The streaming aggregation is partial before its shuffle (a hot value is
    combined map-side) and keeps one count per value in the state store. In
    update mode each micro-batch yields the new absolute count of every value
    it touched; ``foreachBatch`` appends those rows to the counts change log,
    whose current table is the greatest count per word. Counts only grow, so
    a replayed micro-batch appends rows the merge absorbs. Every
    ``compact_every`` batches the log is folded into a snapshot, so reading
    the table stays proportional to the table, not to the number of batches.
    """
    log_dir = dep.table("word_counts")
    make_dirs(records.sparkSession, log_dir)
    values = topic_payloads(records, ONLINE_TOPIC, dedupe)
    counts = values.groupBy(F.col("value").alias("word")).agg(F.count(F.lit(1)).alias("n"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, log_dir, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_changes(batch.sparkSession, log_dir, ["word"], "n", batch_id)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", dep.checkpoint(name))
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def start_promoter(
    spark: SparkSession,
    dep: Deployment,
    trigger: Mapping = DRAIN,
    threshold: int = PROMOTION_THRESHOLD,
    name: str = "online_promoter",
) -> StreamingQuery:
    """Publish each value once, when its count reaches the threshold.

    Streams the counter's change log: a value's logged count reaches the
    threshold in the micro-batch where it crosses it and stays there, so
    keeping counts at or above the threshold and dropping words already seen
    emits every promoted value exactly once, whatever the batching, replays
    or restarts. The dedupe state holds promoted values only.
    """
    out = promoted_records(spark, dep, threshold)
    return _append_records(out, dep.writer(ONLINE_WRITER), dep.checkpoint(name), MODEL_TOPIC, trigger, name)


def promoted_records(spark: SparkSession, dep: Deployment, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Stream of (key null, value) records for values whose logged count reached the threshold, once each."""
    log = spark.readStream.schema(COUNTS_LOG_SCHEMA).parquet(dep.table("word_counts"))
    promoted = log.where(F.col("n") >= F.lit(int(threshold))).select("word").dropDuplicates(["word"])
    return record_encode(promoted, "word")


def drain_online_publisher(
    records: DataFrame, dep: Deployment, threshold: int = PROMOTION_THRESHOLD, dedupe: bool | str = "ranges"
) -> None:
    """Drain the counter, then the promoter, over the records available now."""
    await_all([start_counter(records, dep, DRAIN, dedupe)])
    await_all([start_promoter(records.sparkSession, dep, DRAIN, threshold)])


def start_online_publisher(
    records: DataFrame,
    dep: Deployment,
    trigger: Mapping = DRAIN,
    threshold: int = PROMOTION_THRESHOLD,
    dedupe: bool | str = "ids",
    name: str = "online_publisher",
) -> StreamingQuery:
    """Single-query counter and publisher with per-value state in Python.

    Emits the same records as the counter and promoter pair in one query,
    through ``applyInPandasWithState``; it pays a Python call per value and
    micro-batch, so the pair is the default for the jobs.
    """
    promoted = online_promotions(records, threshold, dedupe)
    return _append_records(promoted, dep.writer(ONLINE_WRITER), dep.checkpoint(name), MODEL_TOPIC, trigger, name)


def start_model_collector(
    history: DataFrame | None,
    published: Iterable[DataFrame],
    dep: Deployment,
    trigger: Mapping = DRAIN,
    name: str = "model_collector",
) -> StreamingQuery:
    """Append every model-topic record's value to the model log.

    ``history`` is the brokered part of the topic (a dump with replayed copies,
    deduped by offset ranges); ``published`` are the publishers' folders, whose
    rows are one record each.
    """
    parts = []
    if history is not None:
        parts.append(model_log_entries(history, dedupe="ranges"))
    parts.extend(model_log_entries(p, dedupe=False) for p in published)
    entries = stream_union(*parts)
    return (
        entries.writeStream.format("parquet")
        .outputMode("append")
        .option("path", dep.table("model_log"))
        .option("checkpointLocation", dep.checkpoint(name))
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for draining queries; stop every query if one fails or time runs out."""
    try:
        deadline = None if timeout is None else time.monotonic() + timeout
        for q in queries:
            left = None if deadline is None else max(0.0, deadline - time.monotonic())
            if left is None:
                q.awaitTermination()
            else:
                q.awaitTermination(left)
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


# --- reading results back ---------------------------------------------------------

def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher output as (key, value) text."""
    recs = read_records(spark, folder)
    return recs.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def read_model_log(spark: SparkSession, dep: Deployment) -> DataFrame:
    return spark.read.schema("word string").parquet(dep.table("model_log"))


# --- jobs over a tables folder ----------------------------------------------------

def _dump_stream(spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_dump(spark, table_path(tables_dir, table), max_files_per_trigger)


def _published_streams(spark: SparkSession, dep: Deployment) -> list[DataFrame]:
    """Streams of both publishers' folders, made now if need be.

    A restarted collector needs the sources it had before, in the same order,
    whichever publisher has run by then.
    """
    folders = [dep.writer(OFFLINE_WRITER), dep.writer(ONLINE_WRITER)]
    for folder in folders:
        make_dirs(spark, folder)
    return [stream_records(spark, folder) for folder in folders]


def offline_model_publish(
    spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the offline dump, publish every token, return the published records."""
    dep = Deployment(base or run_folder(spark, "offline_model_publish"))
    await_all([start_offline_publisher(_dump_stream(spark, tables_dir, OFFLINE_TABLE, max_files_per_trigger), dep)])
    return read_published(spark, dep.writer(OFFLINE_WRITER))


def online_promotion_publish(
    spark: SparkSession, tables_dir: str, base: str | None = None, threshold: int = PROMOTION_THRESHOLD, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the online dump, publish each value once at the threshold, return them."""
    dep = Deployment(base or run_folder(spark, "online_promotion_publish"))
    drain_online_publisher(_dump_stream(spark, tables_dir, ONLINE_TABLE, max_files_per_trigger), dep, threshold)
    return read_published(spark, dep.writer(ONLINE_WRITER))


def model_log_collect(
    spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the model topic (history plus any published folders) into the model log."""
    dep = Deployment(base or run_folder(spark, "model_log_collect"))
    await_all([start_model_collector(_dump_stream(spark, tables_dir, MODEL_TABLE, max_files_per_trigger), _published_streams(spark, dep), dep)])
    return read_model_log(spark, dep)


def word_model_build(
    spark: SparkSession, tables_dir: str, base: str | None = None, threshold: int = PROMOTION_THRESHOLD, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run splitter, counter and collector until drained; return the model log.

    The splitter and the counter start together; the promoter starts as soon
    as the counter has drained, while the splitter may still run. Each
    publisher appends to its own folder of the model topic. Then the
    collector drains the history and both folders. The
    collector never feeds back into counting, so one pass is complete. Running
    it again on the same ``base`` resumes from the checkpoints and adds nothing.
    """
    dep = Deployment(base or run_folder(spark, "word_model_build"))
    splitter = start_offline_publisher(_dump_stream(spark, tables_dir, OFFLINE_TABLE, max_files_per_trigger), dep)
    try:
        await_all([start_counter(_dump_stream(spark, tables_dir, ONLINE_TABLE, max_files_per_trigger), dep)])
        promoter = start_promoter(spark, dep, DRAIN, threshold)
    except BaseException:
        splitter.stop()
        raise
    await_all([splitter, promoter])
    await_all([start_model_collector(_dump_stream(spark, tables_dir, MODEL_TABLE, max_files_per_trigger), _published_streams(spark, dep), dep)])
    return read_model_log(spark, dep)


def start_word_model(
    spark: SparkSession, dep: Deployment, offline: DataFrame, online: DataFrame, history: DataFrame, trigger: Mapping = LIVE, threshold: int = PROMOTION_THRESHOLD
) -> list[StreamingQuery]:
    """Start splitter, counter, promoter and collector together; return them in the order in which records pass them."""
    make_dirs(spark, dep.table("word_counts"))
    published = _published_streams(spark, dep)
    queries: list[StreamingQuery] = []
    try:
        queries.append(start_offline_publisher(offline, dep, trigger))
        queries.append(start_counter(online, dep, trigger))
        queries.append(start_promoter(spark, dep, trigger, threshold))
        queries.append(start_model_collector(history, published, dep, trigger))
    except BaseException:
        stop_all(queries)
        raise
    return queries


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop the queries that still run, and raise the first failure among all of them."""
    queries = list(queries)
    for q in queries:
        if q.isActive:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_for_a_time(spark: SparkSession, queries: list[StreamingQuery], seconds: float | None) -> None:
    """Let live queries run for ``seconds``, or with None until one ends or the caller is interrupted; stop them all."""
    try:
        if seconds is None:
            spark.streams.awaitAnyTermination()
        elif seconds > 0:
            queries[-1].awaitTermination(seconds)
    finally:
        stop_all(queries)


def word_model_timed_run(
    spark: SparkSession,
    tables_dir: str,
    base: str | None = None,
    run_for: float | None = 20.0,
    interval: str = "2 seconds",
    threshold: int = PROMOTION_THRESHOLD,
) -> DataFrame:
    """Run all three streams on a processing-time trigger for ``run_for`` seconds.

    ``run_for=None`` runs until a query stops or fails. Every query is stopped
    in the end, and the model log collected so far is returned.
    """
    dep = Deployment(base or run_folder(spark, "word_model_timed_run"))
    started = time.monotonic()
    sources = [_dump_stream(spark, tables_dir, table) for table in (OFFLINE_TABLE, ONLINE_TABLE, MODEL_TABLE)]
    queries = start_word_model(spark, dep, *sources, {"processingTime": interval}, threshold)
    run_for_a_time(spark, queries, None if run_for is None else run_for - (time.monotonic() - started))
    return read_model_log(spark, dep)


def start_from_commits(
    spark: SparkSession, tables_dir: str, dep: Deployment, interval: str = "2 seconds", threshold: int = PROMOTION_THRESHOLD
) -> list[StreamingQuery]:
    """Start the live word model; each partition begins at its group's committed position, else at its first record."""
    sources = [from_positions(_dump_stream(spark, tables_dir, table), group_positions(spark, tables_dir, group, topic)) for table, group, topic in MODEL_STREAMS]
    return start_word_model(spark, dep, *sources, {"processingTime": interval}, threshold)


def live_model_start(spark: SparkSession, tables_dir: str, base: str | None = None, interval: str = "1 second") -> DataFrame:
    """Start the live word model from committed positions, stop once it has caught up, and return the model log.

    The ``live`` command runs the same streams for a set time or until stopped.
    """
    dep = Deployment(base or run_folder(spark, "live_model_start"))
    queries = start_from_commits(spark, tables_dir, dep, interval)
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        stop_all(queries)
    return read_model_log(spark, dep)


def online_promotion_next_dump(
    spark: SparkSession, tables_dir: str, base: str | None = None, threshold: int = PROMOTION_THRESHOLD
) -> DataFrame:
    """Count a first dump, go on later with the next one, and return what only the second run published.

    The counter's checkpoint holds the counts and the offsets seen, so records that
    both dumps hold count once, and reading the next dump again publishes nothing.
    """
    dep = Deployment(base or run_folder(spark, "online_promotion_next_dump"))
    drain_online_publisher(_dump_stream(spark, tables_dir, ONLINE_TABLE), dep, threshold)
    write_snapshot(read_published(spark, dep.writer(ONLINE_WRITER)), dep.table("published_before"))
    drain_online_publisher(_dump_stream(spark, tables_dir, LATER_ONLINE_TABLE), dep, threshold)
    before = read_snapshot(spark, dep.table("published_before")).select("value")
    return read_published(spark, dep.writer(ONLINE_WRITER)).join(before, "value", "left_anti").select("key", "value")


def word_counts_table(
    spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the online dump into the counts table and return the table: (word, n)."""
    dep = Deployment(base or run_folder(spark, "word_counts_table"))
    await_all([start_counter(_dump_stream(spark, tables_dir, ONLINE_TABLE, max_files_per_trigger), dep)])
    return read_merged(spark, dep.table("word_counts"), ["word"], "n")


def stream_union_job(
    spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed online-subscription and model-topic records to one consumer as one stream.

    Each dump's replayed copies collapse within that dump; records are never
    matched across the two. Every topic and null values are kept.
    """
    dep = Deployment(base or run_folder(spark, "stream_union"))
    tagged = [
        _dump_stream(spark, tables_dir, table, max_files_per_trigger)
        .select("topic", "partition", "offset", "value")
        .withColumn("dump", F.lit(table))
        for table in (ONLINE_TABLE, MODEL_TABLE)
    ]
    fresh = drop_seen_offsets(stream_union(*tagged), ("dump", "topic", "partition"))
    merged = fresh.select("topic", "partition", "offset", decode_utf8("value").alias("value"))
    out = dep.table("consumer_input")
    q = (
        merged.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", dep.checkpoint("stream_union"))
        .trigger(**DRAIN)
        .start()
    )
    await_all([q])
    return spark.read.schema("topic string, partition int, offset long, value string").parquet(out)


# --- restarts from committed positions ---------------------------------------------

def offline_resume_from_commits(
    spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Restart the splitter at its group's committed positions and publish the rest."""
    dep = Deployment(base or run_folder(spark, "offline_resume_from_commits"))
    positions = group_positions(spark, tables_dir, OFFLINE_GROUP, OFFLINE_TOPIC)
    records = from_positions(_dump_stream(spark, tables_dir, OFFLINE_TABLE, max_files_per_trigger), positions)
    await_all([start_offline_publisher(records, dep)])
    return read_published(spark, dep.writer(OFFLINE_WRITER))


def online_promotion_from_commits(
    spark: SparkSession, tables_dir: str, base: str | None = None, threshold: int = PROMOTION_THRESHOLD, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Restart the counter at its group's committed positions with empty counts."""
    dep = Deployment(base or run_folder(spark, "online_promotion_from_commits"))
    positions = group_positions(spark, tables_dir, ONLINE_GROUP, ONLINE_TOPIC)
    records = from_positions(_dump_stream(spark, tables_dir, ONLINE_TABLE, max_files_per_trigger), positions)
    drain_online_publisher(records, dep, threshold)
    return read_published(spark, dep.writer(ONLINE_WRITER))


def model_log_from_commits(
    spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Restart the collector at its group's committed positions and append the rest."""
    dep = Deployment(base or run_folder(spark, "model_log_from_commits"))
    positions = group_positions(spark, tables_dir, MODEL_GROUP, MODEL_TOPIC)
    records = from_positions(_dump_stream(spark, tables_dir, MODEL_TABLE, max_files_per_trigger), positions)
    await_all([start_model_collector(records, [], dep)])
    return read_model_log(spark, dep)


# --- promotion with bounded memory -------------------------------------------------

CELLS_SCHEMA = "row int, cell long, n long"


def _complete_attempts(spark: SparkSession, deltas_dir: str) -> dict[int, str]:
    """First complete attempt folder of every batch in a delta log."""
    found: dict[int, str] = {}
    for name in list_children(spark, deltas_dir):
        if not name.startswith("batch_id="):
            continue
        bid = int(name[len("batch_id="):])
        folder = f"{deltas_dir}/{name}"
        for attempt in list_children(spark, folder):
            if "_SUCCESS" in list_children(spark, f"{folder}/{attempt}"):
                found[bid] = f"{folder}/{attempt}"
                break
    return found


def _latest_cells_snapshot(spark: SparkSession, snapshots_dir: str, upto: int) -> tuple[int, str] | None:
    best = None
    for name in list_children(spark, snapshots_dir):
        if not name.startswith("upto="):
            continue
        bid = int(name[len("upto="):].split("-")[0])
        folder = f"{snapshots_dir}/{name}"
        if bid <= upto and (best is None or bid > best[0]) and "_SUCCESS" in list_children(spark, folder):
            best = (bid, folder)
    return best


def _sketch_cells(spark: SparkSession, sketch_dir: str, upto: int) -> DataFrame | None:
    """The sketch after batch ``upto``: newest snapshot plus one attempt of each later delta."""
    snap = _latest_cells_snapshot(spark, f"{sketch_dir}/snapshots", upto)
    start = -1 if snap is None else snap[0]
    deltas = [f for bid, f in sorted(_complete_attempts(spark, f"{sketch_dir}/deltas").items()) if start < bid <= upto]
    parts = ([spark.read.schema(CELLS_SCHEMA).parquet(snap[1])] if snap else []) + (
        [spark.read.schema(CELLS_SCHEMA).parquet(*deltas)] if deltas else []
    )
    if not parts:
        return None
    cells = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return cells.groupBy("row", "cell").agg(F.sum("n").cast("long").alias("n"))


def start_sketch_promoter(
    records: DataFrame,
    dep: Deployment,
    trigger: Mapping = DRAIN,
    threshold: int = PROMOTION_THRESHOLD,
    depth: int = 4,
    width: int = 1 << 20,
    compact_every: int = 20,
    name: str = "sketch_promoter",
) -> StreamingQuery:
    """Promote online values with state bounded by a count-min sketch.

    The only state kept across micro-batches is the sketch (at most depth x
    width cells). Each batch writes only its own cell counts (a delta, as
    large as the batch's distinct values times depth); every
    ``compact_every`` batches the deltas are folded into a snapshot. A replayed
    batch finds its complete delta and reuses it, so each batch counts once.
    A batch emits those of its values whose estimate is at least the threshold
    and that are not among the published ones yet. Estimates never undercount,
    so every value with ``threshold`` records is emitted, however narrow the
    sketch. A value with fewer can be emitted when hash collisions lift its
    estimate, which stays rare while e * N / width is below one; choose
    ``width`` for the number of records expected. Record ids are not remembered (that would be per-record state),
    so replayed copies in later batches count again and can only raise
    estimates.
    """
    spark = records.sparkSession
    sketch_dir = dep.table("value_sketch")
    out_dir = dep.table("sketch_promoted")
    values = topic_payloads(records, ONLINE_TOPIC, dedupe=False)

    def step(batch: DataFrame, batch_id: int) -> None:
        vals = batch.distinct().select("value")
        prev = _sketch_cells(spark, sketch_dir, batch_id - 1)
        delta_dir = _complete_attempts(spark, f"{sketch_dir}/deltas").get(batch_id)
        if delta_dir is None:
            delta_dir = f"{sketch_dir}/deltas/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
            count_min_cells(vals, "value", depth, width).write.parquet(delta_dir)
        delta = spark.read.schema(CELLS_SCHEMA).parquet(delta_dir)
        cells = delta if prev is None else prev.unionByName(delta).groupBy("row", "cell").agg(
            F.sum("n").cast("long").alias("n")
        )
        if compact_every and batch_id % compact_every == compact_every - 1:
            folder = f"{sketch_dir}/snapshots/upto={batch_id}-{uuid.uuid4().hex[:8]}"
            cells.write.parquet(folder)
            cells = spark.read.schema(CELLS_SCHEMA).parquet(folder)
        after = count_min_estimates(vals, "value", cells, depth, width)
        # What has been published decides, not the estimate before this batch: other
        # values in the same cells may have raised that above the threshold already.
        make_dirs(spark, out_dir)
        published = spark.read.schema("word string, n_estimate long").parquet(out_dir).select("word")
        reached = after.where(F.col("n_estimate") >= F.lit(int(threshold))).select(F.col("value").alias("word"), "n_estimate")
        reached.join(published, "word", "left_anti").write.mode("append").parquet(out_dir)

    return (
        values.writeStream.foreachBatch(step)
        .option("checkpointLocation", dep.checkpoint(name))
        .queryName(name)
        .trigger(**trigger)
        .start()
    )


def approx_promoted_values(
    spark: SparkSession, tables_dir: str, base: str | None = None, threshold: int = PROMOTION_THRESHOLD, width: int = 1 << 20, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the online dump through the sketch promoter; return (word, n_estimate).

    A replayed micro-batch can append its emitted rows twice; they are equal,
    and a value crosses the threshold in one batch only, so reading keeps one
    row per word.
    """
    dep = Deployment(base or run_folder(spark, "approx_promoted_values"))
    make_dirs(spark, dep.table("sketch_promoted"))
    await_all([start_sketch_promoter(_dump_stream(spark, tables_dir, ONLINE_TABLE, max_files_per_trigger), dep, threshold=threshold, width=width)])
    out = spark.read.schema("word string, n_estimate long").parquet(dep.table("sketch_promoted"))
    return out.dropDuplicates(["word"])


def sketch_promotion_accuracy(
    spark: SparkSession, tables_dir: str, widths: Iterable[int] = (4_096, 65_536, 1_048_576), threshold: int = PROMOTION_THRESHOLD
) -> DataFrame:
    """Promotions of the sketch against exact counts, one row per sketch width, to choose a width by."""
    widths = sorted({int(width) for width in widths})
    published = [
        approx_promoted_values(spark, tables_dir, threshold=threshold, width=width).select(F.lit(width).alias("width"), "word") for width in widths
    ]
    counts = online_word_counts(spark, tables_dir).where(F.col("n") >= F.lit(int(threshold))).select("word", F.lit(1).alias("right"))
    found = stream_union(*published).join(counts, "word", "left").groupBy("width").agg(F.count(F.lit(1)).alias("reported"), F.count("right").alias("hits"))
    promoted = counts.agg(F.count(F.lit(1)).alias("promoted"))
    sizes = spark.createDataFrame([(width,) for width in widths], "width int").crossJoin(F.broadcast(promoted))
    reported, hits = (F.coalesce(F.col(name), F.lit(0)) for name in ("reported", "hits"))
    return sizes.join(found, "width", "left").select(
        "width",
        "promoted",
        reported.alias("reported"),
        (F.col("promoted") - hits).alias("missed"),
        (reported - hits).alias("false_promotions"),
        F.when(reported > 0, (reported - hits) / reported).otherwise(F.lit(0.0)).alias("false_share"),
    )


# --- live test-word source ------------------------------------------------------------

def random_word_rate_stream(
    spark: SparkSession,
    tables_dir: str,
    base: str | None = None,
    list_name: str = "default",
    seed: int = 42,
    rows_per_second: int = 10,
    run_for: float = 5.0,
) -> DataFrame:
    """Stream feed words at ``rows_per_second`` for ``run_for`` seconds; return what was written.

    Rows carry the rate source's value as the feed id, so the words equal those
    of the batch feed for the same ids.
    """
    dep = Deployment(base or run_folder(spark, "random_word_rate_stream"))
    # Numbered once, not in every micro-batch.
    write_snapshot(word_list(spark, tables_dir, list_name), dep.table("feed_words"))
    words = read_snapshot(spark, dep.table("feed_words"))
    n = words.count()
    ticks = spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)).load()
    feed = draw_words(ticks.select(F.col("value").alias("id")), words, n, seed)
    out = dep.table("feed")
    q = (
        feed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", dep.checkpoint("feed"))
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        q.awaitTermination(run_for)
        if q.exception() is not None:
            raise q.exception()
    finally:
        if q.isActive:
            q.stop()
    return spark.read.schema("id long, word string").parquet(out)



# --- reference SQL (DuckDB, tables registered as views under their names) ------

def _resume_values_cte_sql(table: str, topic: str) -> str:
    return f"""resumed AS (
  SELECT {_sql_decode('r.value')} AS value
  FROM (SELECT "partition", "offset", any_value(value) AS value FROM {table}
        WHERE topic = '{topic}' AND value IS NOT NULL GROUP BY "partition", "offset") r
  LEFT JOIN positions p ON r."partition" = p."partition"
  WHERE p.position IS NULL OR r."offset" >= p.position)"""


OFFLINE_RESUME_FROM_COMMITS_SQL = f"""WITH {group_positions_cte_sql(OFFLINE_GROUP, OFFLINE_TOPIC)},
{_resume_values_cte_sql('offline_input', OFFLINE_TOPIC)}
SELECT CAST(NULL AS VARCHAR) AS "key", unnest(string_split(value, ' ')) AS value FROM resumed"""

ONLINE_PROMOTION_FROM_COMMITS_SQL = f"""WITH {group_positions_cte_sql(ONLINE_GROUP, ONLINE_TOPIC)},
{_resume_values_cte_sql('online_input', ONLINE_TOPIC)}
SELECT CAST(NULL AS VARCHAR) AS "key", value FROM resumed GROUP BY value HAVING count(*) >= 5"""

ONLINE_PROMOTION_NEXT_DUMP_SQL = f"""WITH first AS (
  SELECT "partition", "offset", any_value(value) AS value, true AS early FROM online_input
  WHERE topic = 'online.input' GROUP BY "partition", "offset"),
later AS (
  SELECT "partition", "offset", any_value(value) AS value, false AS early FROM online_input_later
  WHERE topic = 'online.input' GROUP BY "partition", "offset"),
records AS (
  SELECT * FROM first UNION ALL SELECT * FROM later ANTI JOIN first USING ("partition", "offset")),
counts AS (
  SELECT {_sql_decode('value')} AS value, count(*) FILTER (early) AS before, count(*) AS n
  FROM records WHERE value IS NOT NULL GROUP BY 1)
SELECT CAST(NULL AS VARCHAR) AS "key", value FROM counts WHERE before < 5 AND n >= 5"""

_LIVE_PARTS_SQL = [
    f"(WITH {group_positions_cte_sql(group, topic)},\n{_resume_values_cte_sql(table, topic)}\nSELECT value FROM resumed)"
    for table, group, topic in MODEL_STREAMS
]
LIVE_MODEL_START_SQL = f"""SELECT unnest(string_split(value, ' ')) AS word FROM {_LIVE_PARTS_SQL[0]}
UNION ALL SELECT value FROM {_LIVE_PARTS_SQL[1]} GROUP BY value HAVING count(*) >= 5
UNION ALL SELECT value FROM {_LIVE_PARTS_SQL[2]}"""

MODEL_LOG_FROM_COMMITS_SQL = f"""WITH {group_positions_cte_sql(MODEL_GROUP, MODEL_TOPIC)},
{_resume_values_cte_sql('model_history', MODEL_TOPIC)}
SELECT value AS word FROM resumed"""

__all__ = [
    "Deployment",
    "approx_promoted_values",
    "await_all",
    "live_model_start",
    "model_log_collect",
    "model_log_from_commits",
    "offline_model_publish",
    "offline_resume_from_commits",
    "online_promotion_from_commits",
    "online_promotion_publish",
    "online_promotion_next_dump",
    "random_word_rate_stream",
    "run_for_a_time",
    "sketch_promotion_accuracy",
    "start_from_commits",
    "start_model_collector",
    "start_offline_publisher",
    "start_online_publisher",
    "start_counter",
    "start_word_model",
    "start_promoter",
    "start_sketch_promoter",
    "promoted_records",
    "drain_online_publisher",
    "stream_union_job",
    "word_counts_table",
    "word_model_build",
    "word_model_timed_run",
]
