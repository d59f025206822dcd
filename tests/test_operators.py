"""Operator-level cases built from small hand-made rows.

Every record, sentence and word here is made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from wordmill.functions.text import decode_utf8, normal_form_of, token_count, empty_token_count
from wordmill.operators import ordered
from wordmill.operators.records import (
    record_encode,
    topic_route,
    topic_values,
    value_projection,
    with_branch,
)
from wordmill.operators.words import model_merge, running_count, split_words, threshold_emit
from wordmill.plans.feeds import draw_words, literal_word_list
from wordmill.schemas import RECORD_SCHEMA
from wordmill.streaming.flows import model_log_entries, online_promotions

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def records(spark, rows):
    """Rows of (topic, value[, partition, offset]) as a record DataFrame; values are text or None."""
    out = []
    for i, r in enumerate(rows):
        topic, value = r[0], r[1]
        part = r[2] if len(r) > 2 else 0
        off = r[3] if len(r) > 3 else i
        payload = value.encode("utf-8") if isinstance(value, str) else value
        out.append((topic, part, off, T0 + dt.timedelta(seconds=i), 0, None, payload))
    return spark.createDataFrame(out, RECORD_SCHEMA)


# splitting at single spaces keeps empty tokens and inner white space.
SPLIT_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a ", ["", "a", ""]),
    ("", [""]),
    (" ", ["", ""]),
    ("a\tb\nc", ["a\tb\nc"]),
    ("A a a,", ["A", "a", "a,"]),
    (None, []),
]


@pytest.mark.parametrize("value,tokens", SPLIT_CASES)
def test_split_words(spark, value, tokens):
    df = spark.createDataFrame([(value,)], "value string")
    got = [r.message for r in split_words(df).collect()]
    assert collections.Counter(got) == collections.Counter(tokens)
    if value is not None:
        stats = df.select(token_count("value").alias("n"), empty_token_count("value").alias("e")).first()
        assert stats.n == len(tokens)
        assert stats.e == sum(1 for t in tokens if t == "")


def test_split_words_round_trip(spark):
    values = ["x  y ", "  ", "solo", "tab\there end", "é ü  ö"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")
    joined = (
        df.select("id", F.posexplode(F.split("value", " ", -1)).alias("pos", "tok"))
        .groupBy("id")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "tok"))), lambda s: s["tok"]), " ").alias("v"))
    )
    back = {r.id: r.v for r in joined.collect()}
    assert back == dict(enumerate(values))


# routing by exact topic; the model branch never counts.
def test_routing_and_counting(spark):
    rows = (
        [("current.model", "x")] * 5
        + [("online.input", "x")] * 4
        + [("online.input", "X")]
        + [("online.input", "p q")] * 5
        + [("other", "x")] * 5
        + [(None, "x")] * 5
    )
    recs = records(spark, rows)
    branches = collections.Counter(r.branch for r in with_branch(recs).collect())
    assert branches == {"model": 5, "online": 10, "ignored": 10}
    promoted = [r.value for r in online_promotions(recs).collect()]
    assert promoted == ["p q"]
    counts = {r.word: r.n for r in running_count(topic_values(recs, "online.input")).collect()}
    assert counts == {"x": 4, "X": 1, "p q": 5}
    assert [r.word for r in model_log_entries(recs).collect()] == ["x"] * 5


def test_route_without_topic_column(spark):
    df = spark.createDataFrame([("x",)], "value string")
    assert topic_route(df, "online.input").count() == 0
    assert {r.branch for r in with_branch(df).collect()} == {"ignored"}


def test_replayed_copies_count_once(spark):
    rows = [("online.input", "w", 0, k) for k in range(4)] + [("online.input", "w", 0, 3)] * 3
    recs = records(spark, rows)
    assert online_promotions(recs).count() == 0
    rows.append(("online.input", "w", 1, 3))
    assert [r.value for r in online_promotions(records(spark, rows)).collect()] == ["w"]


# decoding with one U+FFFD per maximal invalid subsequence; encoding.
DECODE_CASES = [
    (b"\xc3\xa9", "\u00e9"),
    (b"a\xff", "a\ufffd"),
    (None, None),
    (b"", ""),
    (b"\xed\xa0\x80", "\ufffd\ufffd\ufffd"),
    (b"\xe2\x82", "\ufffd"),
    (b"\xf0\x9f\x98\x80!", "\U0001f600!"),
    (b"caf\xe9", "caf\ufffd"),
]


@pytest.mark.parametrize("raw,text", DECODE_CASES)
def test_decode_utf8(spark, raw, text):
    df = spark.createDataFrame([(raw,)], "b binary")
    assert df.select(decode_utf8("b").alias("s")).first().s == text
    if raw is not None:
        assert raw.decode("utf-8", "replace") == text


def test_record_encode_and_projection(spark):
    df = spark.createDataFrame([("a",), (None,)], "message string")
    out = record_encode(value_projection(df, "message", "message")).collect()
    assert [(r.key, r.value) for r in out] == [(None, "a")]
    keyed = spark.createDataFrame([("k1", "a")], "key string, message string")
    assert [(r.key, r.value) for r in record_encode(keyed).collect()] == [("k1", "a")]


def test_batch_threshold_emit_once(spark):
    df = spark.createDataFrame([(v,) for v in ["a"] * 7 + ["b"] * 4 + [""] * 5 + [None] * 9], "value string")
    got = collections.Counter(r.value for r in threshold_emit(df).collect())
    assert got == {"a": 1, "": 1}


def test_model_merge_keeps_duplicates(spark):
    a = spark.createDataFrame([("x",), ("x",)], "message string")
    b = spark.createDataFrame([("x",), ("y",)], "word string")
    assert collections.Counter(r.word for r in model_merge(a, b).collect()) == {"x": 3, "y": 1}


# the generator depends only on seed and id, and spreads evenly.
def test_feed_words_balanced_and_partition_free(spark):
    words = literal_word_list(spark, ["alpha", "bravo", "charlie", "delta", "echo"])
    one = draw_words(spark.range(0, 10_000, numPartitions=1), words, 5, seed=42)
    many = draw_words(spark.range(0, 10_000, numPartitions=7), words, 5, seed=42)
    a = {r.id: r.word for r in one.collect()}
    b = {r.id: r.word for r in many.collect()}
    assert a == b and len(a) == 10_000
    shares = collections.Counter(a.values())
    assert all(1800 <= c <= 2200 for c in shares.values()), shares


def test_normal_form_rules():
    assert normal_form_of("  \uff2f\uff4b\u3000") == "ok"
    assert normal_form_of("Stra\u00dfe") == "strasse"
    assert normal_form_of("\u00e9") == normal_form_of("e\u0301")
    assert normal_form_of("\u200bok") == "\u200bok"
    assert normal_form_of(None) is None


def test_ascii_normal_form_matches_python(spark):
    from wordmill.functions.text import ascii_normal_form, is_ascii

    values = ["  OK\t", "ok", "\x0bMiXeD\x0c", "a b", "\x1cx\x1f", "", " ", "café", " ok"]
    rows = spark.createDataFrame([(v,) for v in values], "w string").select(
        "w", is_ascii("w").alias("a"), ascii_normal_form("w").alias("nf")
    )
    for r in rows.collect():
        assert r.a == r.w.isascii()
        if r.a:
            assert r.nf == normal_form_of(r.w)


def test_utc_floor_ignores_the_session_zone(spark):
    from wordmill.functions.text import DAY_MICROS, HOUR_MICROS, utc_floor

    df = spark.createDataFrame([(T0 + dt.timedelta(hours=5, minutes=47, seconds=3),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(
            F.unix_micros(utc_floor("ts", HOUR_MICROS)).alias("h"), F.unix_micros(utc_floor("ts", DAY_MICROS)).alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.h == base + 5 * HOUR_MICROS
    assert row.d == base


@pytest.mark.parametrize("scan", [ordered.late_records, ordered.offset_gaps])
def test_offset_scans_take_more_tasks_for_more_rows(spark, monkeypatch, scan):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1_000, raising=False)
    # Offsets are absent between any two records, and each record is earlier than the one before it.
    rows = spark.range(20_000).select((F.col("id") % 2).alias("topic"), (F.col("id") * 2).alias("offset"), F.timestamp_micros(-F.col("id")).alias("timestamp"))
    found = scan(rows, ["topic"], block_size=100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in found) == 19_998
    assert max(row["count"] for row in found) < 5_000
