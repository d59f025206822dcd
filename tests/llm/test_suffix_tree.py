"""Suffix tree scores against a plain calculation over all contexts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordmill.llm import suffix_tree


def plain_scores(rows, depth):
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) by dictionaries of all runs."""
    texts = []
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        texts.append((doc_id, ["<start>", *(word for word in re.split(r"[\x20\x09-\x0D]+", lowered) if word), "<end>"]))
    runs, following = Counter(), {}
    for doc_id, tokens in texts:
        if doc_id % 4 != 1:
            for i in range(len(tokens)):
                for k in range(min(i, depth) + 1):
                    runs[tuple(tokens[i - k : i + 1])] += 1
                    if k:
                        following.setdefault(tuple(tokens[i - k : i]), Counter())[tokens[i]] += 1
    words = {run[0]: n for run, n in runs.items() if len(run) == 1 and run[0] != "<start>"}
    total = sum(words.values())
    states = {}
    for context, after in following.items():
        seen, gain = runs[context], 0.0
        for word, n in after.items():
            shorter = runs[(*context[1:], word)] / (runs[context[1:]] if len(context) > 1 else total)
            gain += n * math.log((n - 1 + shorter) / (seen * shorter))
        if seen > 1 and gain > 1e-3:
            states[context] = len(after)
    out = []
    for doc_id, tokens in texts:
        base = score = 0.0
        for i in range(1, len(tokens)):
            p = (words.get(tokens[i], 0) + 0.5) / (total + 0.5 * (len(words) + 1))
            base += math.log10(p)
            for k in range(1, min(i, depth) + 1):
                context = tuple(tokens[i - k : i])
                if context in states:
                    p = (runs[(*context, tokens[i])] + states[context] * p) / (runs[context] + states[context])
            score += math.log10(p)
        out.append((doc_id, len(tokens) - 1, sum(word in words for word in tokens[1:]), total, base, score))
    return out


@pytest.mark.parametrize("depth", [0, 1, 3, 4])
def test_scores_equal_a_plain_calculation(spark, depth):
    rng = random.Random(depth)
    rows = []
    for i in range(60):
        words = ["a"]
        while len(words) < rng.randrange(2, 70):
            # The next word depends on the two before it, most of the time.
            words.append(rng.choice("abcdE") if rng.random() < 0.3 else "abcde"[(ord(words[-1][0]) + 3 * ord(words[-2 % len(words)][0])) % 5])
        rows.append((i, rng.choice([" ", "\n\t"]).join(words)))
    rows += [(100, None), (101, ""), (102, " \x0b "), (103, "new words only"), (3, "a b a b a b"), (3, "a b a b a b"), (104, "漢字 É é a")]
    table = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, block int").repartition(5)
    scored = suffix_tree.score_texts(table, F.col("doc_id") % 4 != 1, depth=depth).collect()
    expected = sorted(plain_scores(rows, depth))
    assert len(scored) == len(expected)
    for row, plain in zip(sorted(map(tuple, scored)), expected):
        assert row[:4] == plain[:4]
        assert row[4:] == pytest.approx(plain[4:], abs=1e-4)


def test_no_rows_and_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_tree.score_texts(empty, F.lit(True)).count() == 0
    row = suffix_tree.score_texts(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), F.lit(None).cast("boolean")).first()
    assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (None, 3, 0, 0) and row.score == row.base_score


def test_keys_are_numbered_in_ascending_order():
    rng = np.random.default_rng(3)
    for keys in (rng.integers(0, 1 << 63, 5_000) * 2, rng.integers(0, 40, 900), (1 << 50) + rng.integers(0, 4_000, 3_000), np.empty(0, int), np.array([7])):
        keys = keys.astype(np.uint64)
        distinct, numbers = suffix_tree.numbered(keys)
        expected = np.unique(keys, return_inverse=True)
        assert distinct.tolist() == expected[0].tolist() and numbers.tolist() == expected[1].tolist()
