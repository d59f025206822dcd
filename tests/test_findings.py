"""Bursts, typing errors, mentions and dump differences against plain calculations."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of, sql_rows
from wordmill.functions.duckdb_text import duckdb_decode
from wordmill.operators.bursts import bursts
from wordmill.operators.differences import record_differences
from wordmill.operators.mentions import entry_mentions
from wordmill.operators.near_values import one_edit_pairs
from wordmill.operators.phrases import phrases
from wordmill.plans import findings, online
from wordmill.schemas import RECORD_SCHEMA

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def cheapest_bursts(counts: dict[str, list[int]]) -> set[tuple]:
    """Tries every path of every value through all hours."""
    per_hour = [sum(column) for column in zip(*counts.values())]
    found = set()
    for word, own in counts.items():
        p = sum(own) / sum(per_hour)
        shares = p, 10 * p / (1 + 9 * p)
        best = None
        for path in itertools.product((0, 1), repeat=len(own)):
            cost = 0.0
            for k, burst in enumerate(path):
                share = shares[burst]
                cost -= own[k] * math.log(share) + ((per_hour[k] - own[k]) * math.log(1 - share) if per_hour[k] > own[k] else 0)
                cost += math.log(len(own)) if burst and not (k and path[k - 1]) else 0
            if best is None or (cost + 1e-9, sum(path)) < (best[0], best[1]) or (abs(cost - best[0]) <= 1e-9 and sum(path) < best[1]):
                best = cost, sum(path), path
        for burst, run in itertools.groupby(range(len(own)), key=lambda k: best[2][k]):
            run = list(run)
            if burst:
                found.add((word, run[0], run[-1], sum(own[k] for k in run)))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_bursts_equal_the_cheapest_of_all_paths(spark, seed):
    rng = random.Random(seed)
    n_hours = 9
    counts = {f"w{k}": [rng.choice([0, 0, 1, 2, rng.choice([0, 30])]) for _ in range(n_hours)] for k in range(25)}
    counts["common"] = [rng.randrange(50, 90) for _ in range(n_hours)]
    # Hours without records lie between these.
    at = lambda hour: MONDAY + dt.timedelta(hours=3 * hour, minutes=59)
    rows = [(at(k), word) for word, own in counts.items() for k, n in enumerate(own) for _ in range(n)]
    got = bursts(spark.createDataFrame(rows, "timestamp timestamp, value string")).select("word", F.unix_seconds("first_hour"), F.unix_seconds("last_hour"), "n")
    hour = lambda seconds: (seconds - int(MONDAY.timestamp())) // 3600 // 3
    expected = cheapest_bursts({word: own for word, own in counts.items() if any(own)})
    assert {(word, hour(first), hour(last), n) for word, first, last, n in got.collect()} == expected and len(expected) > 5


def test_a_single_value_and_no_values_have_no_bursts(spark):
    rows = spark.createDataFrame([(MONDAY, "a")] * 50, "timestamp timestamp, value string")
    assert bursts(rows).count() == 0
    assert bursts(rows.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :] and len(a) == len(b)


def test_one_edit_pairs_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = {"", "a", "é", "é", "🙂", "🙂a"} | {"".join(rng.choice("ab🙂") for _ in range(rng.randrange(1, 7))) for _ in range(150)}
    for length in (63, 64, 65, 66, 67, 400):
        base = "".join(rng.choice("abcdefé") for _ in range(length))
        words |= {base}
        for place in (0, length // 2 - 1, length // 2, length // 2 + 1, length - 1):
            words |= {base[:place] + base[place + 1 :], base[:place] + "X" + base[place + 1 :], base[:place] + "Y" + base[place:]}
    left, right = sorted(words)[::2], sorted(words)[1::2]
    frame = lambda some: spark.createDataFrame([(word, k) for k, word in enumerate(some)] + [(None, 0)], "word string, n int")
    got = one_edit_pairs(frame(left), frame(right)).collect()
    expected = {(a, b) for a in left for b in right if one_edit(a, b)}
    assert len(got) == len(expected) > 100
    assert {(r.word, r.near_word) for r in got} == expected


def test_misspelled_candidates_equal_comparing_all_pairs(spark, odd):
    counts = {word: n for word, n in sql_rows(duck(odd), online.ONLINE_WORD_COUNTS_SQL).elements()}
    promoted = [word for word, n in counts.items() if n >= 5]
    expected = {(word, n, other, counts[other]) for word, n in counts.items() if n < 5 for other in promoted if one_edit(word, other)}
    got = findings.misspelled_candidates(spark, odd).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def plain_mentions(sentences, entries):
    found = collections.Counter()
    for key, text in sentences:
        for number, entry in entries:
            padded, sought = f" {text} ", f" {entry} "
            if text is not None and entry is not None:
                found[(*key, number)] += sum(padded.startswith(sought, place) for place in range(len(padded)))
    return {(*key, n) for key, n in found.items() if n}


def test_mentions_equal_substring_search_at_every_position(spark, odd):
    texts = ["a a a", "", " ", "  ", "b a  a b", "A a\tb", None, "x a a a a"]
    entries = [(1, "a"), (2, "a a"), (3, ""), (4, "a  a"), (5, "a"), (6, "a\tb"), (7, None), (8, " "), (9, "a a a a a a")]
    sentences = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "id int, value string")
    got = entry_mentions(sentences, spark.createDataFrame(entries, "word_id int, word string"), ("id",))
    assert set(map(tuple, got.collect())) == plain_mentions([((k,), text) for k, text in enumerate(texts)], entries)
    con = duck(odd)
    records = con.sql(f"""SELECT DISTINCT "partition", "offset", {duckdb_decode('value')} FROM offline_input WHERE topic = 'offline.input'""").fetchall()
    expected = plain_mentions([((a, b), text) for a, b, text in records], con.sql("SELECT word_id, word FROM vocabulary").fetchall())
    got = findings.word_list_mentions(spark, odd).collect()
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def plain_differences(first, later):
    sides = [{row[:3]: row[3:] for row in rows} for rows in (first, later)]
    runs, last, open_run = [], None, None
    for key in sorted(sides[0].keys() | sides[1].keys()):
        if key[:2] != last:
            last, open_run = key[:2], None
        held = [key in side for side in sides]
        if all(held) and sides[0][key] == sides[1][key]:
            open_run = None
            continue
        if open_run is None:
            open_run = [*key, key[2], 0, 0, 0]
            runs.append(open_run)
        open_run[3] = key[2]
        open_run[4 if not held[1] else 5 if not held[0] else 6] += 1
    return sorted(map(tuple, runs))


@pytest.mark.parametrize("block_size", [4, 1 << 20])
def test_differences_equal_comparing_offset_by_offset(spark, block_size):
    rng = random.Random(block_size)
    row = lambda partition, offset: ("t", partition, offset, MONDAY, 0, None, b"v%d" % offset)
    first = [row(partition, offset) for partition in (0, 1) for offset in range(0, 60, 1 + partition)]
    changed = lambda r: rng.choice([(*r[:6], None), (*r[:5], b"", r[6]), (*r[:4], 1, *r[5:]), (*r[:3], MONDAY + dt.timedelta(microseconds=1), *r[4:])])
    later = [changed(r) if rng.random() < 0.2 else r for r in first if rng.random() < 0.8] + [row(0, 61), row(2, 5), row(1, 7)]
    frames = [spark.createDataFrame(rows + rows[:9], RECORD_SCHEMA) for rows in (first, later)]
    order = ("topic", "partition", "first_offset", "last_offset", "only_first", "only_later", "changed")
    got = sorted(map(tuple, record_differences(*frames, block_size).select(*order).collect()))
    assert got == plain_differences(first, later)
    swapped = record_differences(*frames[::-1], block_size).select(*order[:4], "only_later", "only_first", "changed")
    assert sorted(map(tuple, swapped.collect())) == got
    assert record_differences(frames[0], frames[0], block_size).count() == 0


def test_differences_of_the_online_dumps(spark, odd):
    con = duck(odd)
    tables = [con.sql(f"SELECT DISTINCT * FROM {name}").fetchall() for name in ("online_input", "online_input_later")]
    order = ("topic", "partition", "first_offset", "last_offset", "only_first", "only_later", "changed")
    assert sorted(map(tuple, findings.dump_differences(spark, odd).select(*order).collect())) == plain_differences(*tables)


def test_phrases_equal_a_direct_calculation(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["new york", "new", "york", "a", "b", "", "c"]) for _ in range(rng.randrange(9))) for _ in range(300)] + [None, "", " "]
    pairs = [pair for text in texts if text is not None for pair in itertools.pairwise(text.split(" "))]
    counts, total = collections.Counter(pairs), len(pairs)
    expected = {}
    for (first, second), n in counts.items():
        a, b = sum(pair[0] == first for pair in pairs), sum(pair[1] == second for pair in pairs)
        cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
        score = 2 * sum(o * math.log(o / (e / total)) for o, e in cells if o)
        if n >= 2 and n > a * b / total and score >= 10.83:
            expected[first, second] = n, pytest.approx(score)
    got = {(r.first_word, r.second_word): (r.n, r.score) for r in phrases(spark.createDataFrame([(text,) for text in texts], "value string")).collect()}
    assert got == expected and ("new", "york") in got


@pytest.mark.parametrize("name", ["offline_phrases", "late_records_by_watermark"])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_findings_match_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    sql = getattr(findings, f"{name.upper()}_SQL")
    assert rows_of(getattr(findings, name)(spark, folder)) == sql_rows(duck(folder), sql)


def test_a_longer_delay_never_drops_more(spark, sf01):
    dropped = [findings.late_records_by_watermark(spark, sf01, delay).agg(F.sum("dropped")).first()[0] for delay in (0, 3_600, 14_400, 10**9)]
    assert dropped == sorted(dropped, reverse=True) and dropped[0] > dropped[2] and dropped[-1] == 0


def test_distinct_values_of_ranges_come_from_stored_summaries(spark, sf01, tmp_path):
    rows = duck(sf01).sql(f"""SELECT DISTINCT epoch("timestamp")::BIGINT // 3600, {duckdb_decode('value')} FROM online_input
        WHERE topic = 'online.input' AND value IS NOT NULL""").fetchall()
    by_hour = collections.defaultdict(set)
    for hour, value in rows:
        by_hour[hour].add(value)
    table = str(tmp_path / "hours")
    got = findings.distinct_values_for_hours(spark, sf01, table=table).select(F.unix_seconds("range_start"), F.unix_seconds("range_end"), "distinct_estimate").collect()
    assert len(got) == len(by_hour)
    for start, end, estimate in got:
        exact = len(set().union(*(by_hour[hour] for hour in range(start // 3600, end // 3600) if hour in by_hour)))
        assert end - start == 24 * 3600 and abs(estimate - exact) <= 0.05 * exact
    # A later question needs no records any more.
    week = spark.createDataFrame([(MONDAY, MONDAY + dt.timedelta(days=7))], "range_start timestamp, range_end timestamp")
    (answer,) = findings.distinct_values_for_hours(spark, str(tmp_path / "no records"), week, table).collect()
    first = int(MONDAY.timestamp()) // 3600
    exact = len(set().union(*(values for hour, values in by_hour.items() if first <= hour < first + 168)))
    assert abs(answer.distinct_estimate - exact) <= 0.05 * exact
