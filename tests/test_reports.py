"""Reports without reference SQL, checked against brute force or stated bounds."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from conftest import duck, sql_rows
from wordmill.functions.duckdb_text import duckdb_decode
from wordmill.functions.text import normal_form_of
from wordmill.plans import dumps, model, online
from wordmill.sources.tables import append_changes, compact_changes, read_merged, read_snapshot
from wordmill.plans.feeds import random_word_feed
from wordmill.streaming.jobs import random_word_rate_stream


def exact_counts(sf: str) -> dict[str, int]:
    return {w: n for (w, n) in sql_rows(duck(sf), online.ONLINE_WORD_COUNTS_SQL).elements()}


def test_value_variant_groups_brute_force(spark, sf01):
    counts = exact_counts(sf01)
    groups = collections.defaultdict(list)
    for w in counts:
        groups[normal_form_of(w)].append(w)
    expected = {}
    for nf, ws in groups.items():
        if len(ws) >= 2:
            variants = tuple(sorted(ws, key=lambda s: s.encode("utf-8")))
            expected[nf] = (variants, sum(counts[w] for w in ws), sum(1 for w in ws if counts[w] >= 5))
    got = {
        r.normal_form: (tuple(r.variants), r.n, r.promoted_variants)
        for r in online.value_variant_groups(spark, sf01).collect()
    }
    assert got == expected and got


def test_approx_distinct_within_five_percent(spark, sf01):
    decoded = duckdb_decode("value")
    exact = dict(
        duck(sf01)
        .sql(f"SELECT topic, count(DISTINCT {decoded}) FROM online_input WHERE value IS NOT NULL GROUP BY topic")
        .fetchall()
    )
    got = {r.topic: r.distinct_estimate for r in online.approx_distinct_values(spark, sf01).collect()}
    assert set(got) == set(exact)
    for topic, n in exact.items():
        assert abs(got[topic] - n) <= 0.05 * n


def test_approx_heavy_hitters_bounds(spark, sf01):
    counts = exact_counts(sf01)
    total = sum(counts.values())
    got = {r.word: r.share_estimate for r in online.approx_heavy_hitters(spark, sf01).collect()}
    for w, n in counts.items():
        if n / total >= 0.01:
            assert w in got
    for w, share in got.items():
        assert counts[w] / total >= 0.009
        assert abs(share - counts[w] / total) <= 0.001


def test_approx_count_quantiles_rank_bound(spark, sf01):
    ns = sorted(exact_counts(sf01).values())
    d = len(ns)
    for r in online.approx_count_quantiles(spark, sf01).collect():
        ranks = [i + 1 for i, n in enumerate(ns) if n == r.n_estimate]
        assert ranks, r
        assert min(abs(k - r.q * d) for k in ranks) <= 0.01 * d


def test_rebalance_partition_count_and_spread(spark, sf01):
    df = dumps.rebalance_online(spark, sf01, 64)
    assert df.rdd.getNumPartitions() == 64
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    n = sum(r["count"] for r in sizes)
    assert max(r["count"] for r in sizes) <= 2 * n / 64


def test_validation_splits_every_record_once(spark, sf01, tmp_path):
    out = str(tmp_path / "validated")
    failed = dumps.record_validation(spark, sf01, out)
    clean = spark.read.parquet(f"{out}/status=clean").count()
    quarantined = spark.read.parquet(f"{out}/status=quarantine").count()
    distinct = duck(sf01).sql(
        """SELECT count(*) FROM (SELECT DISTINCT 'a', topic, "partition", "offset" FROM online_input
           UNION ALL SELECT DISTINCT 'b', topic, "partition", "offset" FROM offline_input
           UNION ALL SELECT DISTINCT 'c', topic, "partition", "offset" FROM model_history)"""
    ).fetchall()[0][0]
    assert clean + quarantined == distinct
    assert failed.select("table_name", "topic", "partition", "offset").distinct().count() == quarantined


def test_validation_of_sound_records_only_is_empty(spark, tmp_path):
    from tests.test_streaming import write_records

    for name, topic in (("online_input", "online.input"), ("offline_input", "offline.input"), ("model_history", "current.model")):
        write_records(str(tmp_path / f"{name}.parquet"), topic, ["word"])
    assert dumps.record_validation(spark, str(tmp_path), str(tmp_path / "out")).collect() == []


def test_model_table_rerun_leaves_same_rows(spark, sf01, tmp_path):
    table = str(tmp_path / "model")
    first = collections.Counter(r.word for r in model.word_model_batch_replay(spark, sf01, table).collect())
    second = collections.Counter(r.word for r in model.word_model_batch_replay(spark, sf01, table).collect())
    assert first == second
    assert collections.Counter(r.word for r in read_snapshot(spark, table).collect()) == first


def test_counts_change_log_absorbs_replay(spark, tmp_path):
    log = str(tmp_path / "counts")
    b0 = spark.createDataFrame([("a", 3), ("b", 1)], "word string, n long")
    b1 = spark.createDataFrame([("a", 5)], "word string, n long")
    append_changes(b0, log, 0)
    append_changes(b1, log, 1)
    before = {r.word: r.n for r in read_merged(spark, log, ["word"], "n").collect()}
    append_changes(b1, log, 1)
    after = {r.word: r.n for r in read_merged(spark, log, ["word"], "n").collect()}
    assert before == after == {"a": 5, "b": 1}
    compact_changes(spark, log, ["word"], "n", 1)
    compact_changes(spark, log, ["word"], "n", 1)
    append_changes(spark.createDataFrame([("b", 2), ("c", 1)], "word string, n long"), log, 2)
    merged = {r.word: r.n for r in read_merged(spark, log, ["word"], "n").collect()}
    assert merged == {"a": 5, "b": 2, "c": 1}


def test_unigram_probabilities_sum_to_one(spark, sf01):
    p = model.unigram_word_model(spark, sf01).agg(F.sum("p")).first()[0]
    assert math.isclose(p, 1.0, rel_tol=1e-9)


def test_rate_stream_matches_batch_feed(spark, sf01, tmp_path):
    streamed = random_word_rate_stream(spark, sf01, str(tmp_path / "rate"), rows_per_second=20, run_for=3.0)
    rows = {r.id: r.word for r in streamed.collect()}
    assert rows
    batch = {r.id: r.word for r in random_word_feed(spark, sf01, rows=max(rows) + 1).collect()}
    assert all(batch[i] == w for i, w in rows.items())


def test_positions_upsert_in_two_steps_equals_one(spark, sf01, tmp_path):
    from wordmill.plans.consumers import upsert_positions
    from wordmill.sources.topics import read_commits

    commits = read_commits(spark, f"{sf01}/consumer_offsets.parquet")
    cut = commits.approxQuantile("committed_offset", [0.5], 0.0)[0]
    early = commits.where(F.col("committed_offset").isNull() | (F.col("committed_offset") < cut))
    late = commits.where(F.col("committed_offset") >= cut)
    table = str(tmp_path / "positions")
    upsert_positions(spark, early, table)
    stepwise = upsert_positions(spark, late, table)
    once = upsert_positions(spark, commits, str(tmp_path / "positions_once"))
    cols = ["group_id", "topic", "partition", "committed_offset", "committed_at", "commits"]
    assert sorted(stepwise.select(*cols).collect()) == sorted(once.select(*cols).collect())


def test_the_same_commit_log_again_leaves_positions_unchanged(spark, sf01, tmp_path):
    from wordmill.plans.consumers import consumer_latest_commits

    table = str(tmp_path / "positions")
    first = sorted(consumer_latest_commits(spark, sf01, table).collect())
    assert first and sorted(consumer_latest_commits(spark, sf01, table).collect()) == first


def test_word_lists_are_numbered_by_position_order(spark, tmp_path):
    from wordmill.plans.feeds import random_word_feed, word_list

    # Made-up entries: positions start at 3, have gaps and span several blocks.
    rows = [(1, "own", 70_000, "c"), (2, "own", 3, "a"), (3, "own", 9, "b"), (4, "other", 0, "x"), (5, "own", 900_000, "a")]
    spark.createDataFrame(rows, "word_id long, list_name string, position int, word string").write.parquet(str(tmp_path / "vocabulary.parquet"))
    assert sorted(map(tuple, word_list(spark, str(tmp_path), "own").collect())) == [(0, "a"), (1, "b"), (2, "c"), (3, "a")]
    assert random_word_feed(spark, str(tmp_path), "own", rows=500).count() == 500


def test_lag_adds_whole_blocks_and_part_of_one(spark, tmp_path, monkeypatch):
    from datetime import datetime

    from wordmill.plans import consumers
    from wordmill.schemas import COMMIT_SCHEMA, ONLINE_TOPIC, RECORD_SCHEMA

    monkeypatch.setattr(consumers, "LAG_BLOCK", 10)
    at = datetime(2024, 1, 1)
    # Made-up offsets: copies of 12, and a gap from 20 to 29.
    offsets = [3, 9, 10, 12, 12, 19, 30, 31, 45]
    record = lambda offset: tuple({"topic": ONLINE_TOPIC, "partition": 0, "offset": offset, "timestamp": at, "timestamp_type": 0}.get(name) for name in RECORD_SCHEMA.names)
    for table, rows in (("online_input", map(record, offsets)), ("offline_input", []), ("model_history", [])):
        spark.createDataFrame(list(rows), RECORD_SCHEMA).write.parquet(str(tmp_path / f"{table}.parquet"))
    positions = {"inside": 12, "edge": 10, "gap": 25, "end": 46, "deleted": None}
    commit = lambda group, offset: tuple({"group_id": group, "topic": ONLINE_TOPIC, "partition": 0, "committed_offset": offset, "committed_at": at}.get(name) for name in COMMIT_SCHEMA.names)
    spark.createDataFrame([commit(*p) for p in positions.items()], COMMIT_SCHEMA).write.parquet(str(tmp_path / "consumer_offsets.parquet"))
    lag = {r.group_id: (r.position, r.end_offset, r.behind) for r in consumers.consumer_lag(spark, str(tmp_path)).collect()}
    assert lag == {"inside": (12, 46, 5), "edge": (10, 46, 6), "gap": (25, 46, 3), "end": (46, 46, 0), "deleted": (3, 46, 8)}
