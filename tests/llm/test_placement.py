"""Token alignment, shard trees and ranked search against plain calculations, on rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from wordmill.llm import hash_tree, ranked_search, token_alignment

DOCS = "doc_id long, text string, shard string, slot int, a_ids string"


def tokenizer_paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(4)
    noise = ["".join(rng.choice("ab é漢🙂\n\t'1,<|endoftext|>▁") for _ in range(rng.randrange(60))) for _ in range(60)]
    return [None, "", " ", "The same text", "The same text", "<|endoftext|> stays text", "a▁b", "ab" * 3_000, "word " * 9_000, "x y \x00 z", *noise]


def plain_groups(text, tokenizer, pieces, tokens):
    """Groups by walking along both token rows; none where a tokenizer changes the text."""
    if not text:
        return []
    sides = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
    if any(own.joined(np.array(ids)) != f" {text}".encode() for ids, own in zip(sides, tokens)):
        return []
    groups, group, ends, at = [], ([], []), [0, 0], [0, 0]
    while at[0] < len(sides[0]) or at[1] < len(sides[1]):
        k = 0 if ends[0] <= ends[1] else 1
        token = sides[k][at[k]]
        group[k].append(token)
        ends[k] += int(tokens[k].sizes[token])
        at[k] += 1
        if ends[0] == ends[1]:
            groups.append(group)
            group = ([], [])
    return groups


def test_alignment_equals_walking_along_both_rows_of_tokens(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    a_path, b_path = tokenizer_paths()
    tokenizer, pieces = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    tokenizer.encode_special_tokens = True
    with open(a_path, "rb") as a, open(b_path, "rb") as b:
        tokens = token_alignment.byte_level_tokens(a.read()), token_alignment.sentence_piece_tokens(b.read())
    texts = odd_texts()
    docs = spark.createDataFrame([(i, text, "clash", 1, None) for i, text in enumerate(texts)], DOCS).repartition(3)
    groups = [plain_groups(text, tokenizer, pieces, tokens) for text in texts]
    assert sum(map(bool, groups)) > 20 and not groups[6]
    counts = collections.Counter(pair for own in groups for pair in {(a, b) for left, right in own for a in left for b in right})
    highest = collections.Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    found = {r.doc_id: r for r in token_alignment.link_statistics(docs, a_path, b_path).collect()}
    spans = {r.doc_id: r for r in token_alignment.align_documents(docs, a_path, b_path).collect()}
    assert len(found) == len(spans) == len(texts)
    for i, own in enumerate(groups):
        left = collections.Counter((k, a) for k, (side, _) in enumerate(own) for a in side)
        links = [((a, b), n) for (k, a), n in left.items() for b in own[k][1]]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(left.values()), sum(len(b) for _, b in own), len(own))
        assert row.n_links == sum(n for _, n in links)
        assert row.n_best == sum(n for pair, n in links if counts[pair] == highest[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in links)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if own else "")
        assert spans[i].a_ids == [a for side, _ in own for a in side]
        assert spans[i].b_groups == [k for k, (_, side) in enumerate(own) for _ in side]


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert token_alignment.link_statistics(docs, *tokenizer_paths()).count() == 0


def test_shards_are_filled_by_weight_and_slots_have_no_gaps(spark):
    tree = [hash_tree.Shard("r1", "a", 0), hash_tree.Shard("r1", "b", 1, 2.0), hash_tree.Shard("r2", "a", 2), hash_tree.Shard("r2", "a", 3, 0.0)]
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit("x").alias("shard")).repartition(5)
    rows = hash_tree.assign_shards(docs, tree).toPandas()
    sizes = rows.groupby("shard").size().to_dict()
    assert set(sizes) == {0, 1, 2}
    assert all(abs(sizes[number] - share) < 300 for number, share in ((0, 5_000), (1, 10_000), (2, 5_000)))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard").slot)
    assert set(rows["size"]) == {3} and rows.later_shard.isna().all()


def test_a_changed_weight_moves_documents_only_along_its_own_branch(spark):
    tree = hash_tree.even_tree()
    heavier = [shard._replace(weight=2.5) if shard.number == 5 else shard for shard in tree]
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    place = {shard.number: shard for shard in tree}
    moved = [(place[r.shard], place[r.later_shard]) for r in hash_tree.assign_shards(docs, tree, heavier).collect() if r.shard != r.later_shard]
    assert len(moved) > 500
    for old, new in moved:
        assert new.region == "region 0"
        if old.region == new.region:
            assert new.rack == "rack 1"
            if old.rack == new.rack:
                assert new.number == 5


def test_a_new_shard_takes_documents_only_into_itself(spark):
    tree, sizes = hash_tree.even_tree(1, 2, 2), []
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    for _ in range(3):
        later = hash_tree.with_new_shard(tree)
        moved = [r.later_shard for r in hash_tree.assign_shards(docs, tree, later).collect() if r.shard != r.later_shard]
        assert set(moved) == {later[-1].number}
        sizes.append(len(moved) * len(later))
        tree = later
    assert all(abs(size - 5_000) < 900 for size in sizes)


def test_null_and_repeated_rows_are_placed_and_written(spark, tmp_path):
    rows = [(None, None, "a", 1, None), (None, "x", "a", 1, None), (3, "same", "b", 2, "c"), (3, "same", "b", 2, "c")]
    docs = spark.createDataFrame(rows, DOCS)
    placed = hash_tree.assign_shards(docs, hash_tree.even_tree()).collect()
    assert sorted((r.doc_id is None, r.size) for r in placed) == [(False, 5), (False, 5), (True, 1), (True, 2)]
    assert len({(r.shard, r.slot) for r in placed}) == 4
    assert hash_tree.assign_shards(docs.limit(0), hash_tree.even_tree()).count() == 0
    hash_tree.write_shards(docs, hash_tree.even_tree(), str(tmp_path / "shards"), files=2)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, written.select("document.*").collect())) == sorted(map(str, docs.collect()))


TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, count):
    """Scores every document for every item."""
    held = [(doc_id, collections.Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    n_documents, n_words = sum(bool(own) for _, own in held), sum(own.total() for _, own in held)
    holders = collections.Counter(term for _, own in held for term in own)
    rows = []
    for item_id, text in items:
        terms = TERM.findall((text or "").translate(LOWER))
        scores = []
        for doc_id, own in held:
            length = 25 + 75 * own.total() * n_documents // max(n_words, 1)
            weight = lambda term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[term] + 1)))
            score = sum(weight(term) * (10**9 * own[term] // (1000 * own[term] + 8 * length)) for term in terms)
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return rows


def test_search_equals_scoring_every_document(spark, tmp_path, monkeypatch):
    rng = random.Random(7)
    text = lambda n, k: " ".join(f"{rng.choice(['W', 'é', 'x-'])}{int(rng.paretovariate(0.6)) % 300 + 40 * k}" for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80), i % 5)) for i in range(1_500)]
    docs += [(None, docs[3][1]), (3, docs[3][1]), (2_000, None), (2_001, ""), (2_002, "- . -"), (2_003, "w1 " * 20_000), *((3_000 + i, docs[8][1]) for i in range(40))]
    items = [(1, docs[3][1]), (2, docs[8][1]), (2, docs[8][1]), (3, None), (4, "unheard"), (5, "W1 w1 w2"), *((10 + i, text(30, i % 5)) for i in range(20))]
    table = spark.createDataFrame([(i, t, "clash", 1, None) for i, t in docs], DOCS).repartition(3)
    ranked_search.write_index(table, str(tmp_path / "index"))
    index = spark.read.schema(ranked_search.INDEX_SCHEMA).parquet(str(tmp_path / "index"))
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 900)
    found = ranked_search.search_index(spark.createDataFrame(items, "item_id long, text string"), index, 7)
    order = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_search(docs, items, 7), key=order)


def test_search_in_an_empty_table(spark, tmp_path):
    ranked_search.write_index(spark.createDataFrame([], DOCS), str(tmp_path / "index"))
    index = spark.read.schema(ranked_search.INDEX_SCHEMA).parquet(str(tmp_path / "index"))
    assert ranked_search.search_index(spark.createDataFrame([(1, "a")], "item_id long, text string"), index).count() == 0
