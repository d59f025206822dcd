"""Property tests: tokenizer and decoder agree with Python's semantics on any input."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from wordmill.functions.text import decode_utf8, empty_token_count, is_valid_utf8, token_count
from wordmill.operators.words import split_words

TEXT = st.text(
    alphabet=st.sampled_from(["a", "B", " ", "\t", "\n", "\u00e9", "\u0301", "\u3000", "\U0001f600", ","]), max_size=12
)
BYTES = st.binary(max_size=10) | st.lists(
    st.sampled_from([0x20, 0x61, 0x80, 0xBF, 0xC2, 0xC3, 0xE0, 0xED, 0xEF, 0xF0, 0xF4, 0xF5, 0xFF, 0xA0, 0x9F]),
    max_size=10,
).map(bytes)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=15))
def test_split_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")
    tokens = collections.Counter(r.message for r in split_words(df).collect())
    assert tokens == collections.Counter(t for v in values for t in v.split(" "))
    stats = {r.id: (r.n, r.e) for r in df.select("id", token_count("value").alias("n"), empty_token_count("value").alias("e")).collect()}
    for i, v in enumerate(values):
        pieces = v.split(" ")
        assert stats[i] == (len(pieces), sum(1 for p in pieces if p == ""))


@settings(max_examples=25, deadline=None)
@given(st.lists(BYTES, min_size=1, max_size=15))
def test_decode_matches_python(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id long, b binary")
    got = {r.id: (r.s, r.ok) for r in df.select("id", decode_utf8("b").alias("s"), is_valid_utf8("b").alias("ok")).collect()}
    for i, p in enumerate(payloads):
        try:
            p.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert got[i] == (p.decode("utf-8", "replace"), valid)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=80), max_size=20), max_size=6))
def test_offset_ranges_match_a_set(batches):
    import numpy as np

    from wordmill.operators.offsets import merge_ranges, unseen_mask

    lo = np.empty(0, dtype=np.int64)
    hi = np.empty(0, dtype=np.int64)
    seen: set[int] = set()
    for batch in batches:
        offsets = np.array(batch, dtype=np.int64)
        keep = unseen_mask(lo, hi, offsets)
        expected, local = [], set()
        for o in batch:
            expected.append(o not in seen and o not in local)
            local.add(o)
        assert keep.tolist() == expected
        lo, hi = merge_ranges(lo, hi, np.sort(offsets[keep]))
        seen |= set(batch)
        covered = {o for a, b in zip(lo.tolist(), hi.tolist()) for o in range(a, b + 1)}
        assert covered == seen
        assert all(lo[i + 1] > hi[i] + 1 for i in range(len(lo) - 1))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.sampled_from(["x", "y", "z", "w", "v", "u", ""]), min_size=1, max_size=200), st.integers(1, 64))
def test_count_min_never_undercounts(spark, values, width):
    from wordmill.operators.sketches import count_min_cells, count_min_estimates

    df = spark.createDataFrame([(v,) for v in values], "value string")
    cells = count_min_cells(df, "value", depth=3, width=width)
    got = {r.value: r.n_estimate for r in count_min_estimates(df, "value", cells, depth=3, width=width).collect()}
    counts = collections.Counter(values)
    assert set(got) == set(counts)
    assert all(got[v] >= n for v, n in counts.items())
