"""The corpus operators against brute force, round trips and held-out labels, on small rows made up for the tests."""

import hashlib
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordmill.llm import bpe_tree, fuzzy_toxicity, grace_dedup, shingle_join, site_quality, string_tiling, suffix_tree, token_grammar, tool_calls, warc_archive

DOCS = "doc_id long, text string, source string, lang string, ids string, n_shingles int"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    near = base.split()
    near[10], near[200] = "changed", "also"
    return [base, " ".join(near), base.replace(" ", " \n", 3), words(2, 40), words(3, 4), None, "", " \t", "Élan  vital 漢字 🙂", "x" * 30_000, words(4, 9_000), words(2, 40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "s", None, "clash", 7) for i, text in enumerate(texts)] + [(None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_equal_texts_share_the_smallest_id(docs, texts):
    rows = {r.doc_id: r for r in grace_dedup.exact_duplicates(docs).collect()}
    forms = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    for i, form in enumerate(forms):
        assert (rows[i].keep_id, rows[i].group_size) == (forms.index(form), forms.count(form))
        assert rows[i].text_sha256 == hashlib.sha256(form.encode()).hexdigest()


def test_spilled_records_are_merged_like_those_in_memory():
    records = [(b"%d" % (i % 500), i, 1) for i in range(3_000)]
    found = {content: (first, n) for content, first, n in grace_dedup.distinct_contents(records, table_bytes=4_000)}
    assert found == {b"%d" % i: (i, 6) for i in range(500)}


def test_similar_documents_are_linked_exactly(docs, texts):
    rows = {r.doc_id: r for r in shingle_join.near_duplicates(docs).collect()}
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    for i, own in enumerate(sets):
        linked = [j for j, other in enumerate(sets) if own and 100 * len(own & other) >= 80 * len(own | other)]
        assert (rows[i].n_shingles, rows[i].component_id) == (len(own), min(linked, default=i))


def test_sets_at_the_limit_of_similarity_share_a_signature():
    rng = np.random.default_rng(5)
    for size in [*range(4, 40), 100, 333, 2_000]:
        first = rng.integers(1, 1 << 62, size).astype(np.uint64)
        second = first[: -(-80 * size // 100)]
        sets = [np.unique(first), np.unique(second)]
        value, owner = shingle_join.signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        assert set(value[owner == 0]) & set(value[owner == 1]), size


def test_tree_encoding_equals_encoding_in_one_piece(docs, texts):
    rows = {r.doc_id: r for r in bpe_tree.decode_documents(bpe_tree.encode_documents(docs)).collect()}
    with open(bpe_tree.default_ranks_path(), "rb") as file:
        codec = bpe_tree.TreeCodec(file.read(), leaf_chars=5)
    for i, text in enumerate(texts):
        assert bytes(rows[i].decoded) == (text or "").encode()
        if len(text or "") < 5_000:
            assert codec.encode(text or "").tobytes() == bytes(rows[i].ids)


def test_grammar_gives_back_ids_from_any_place():
    rng = np.random.default_rng(3)
    ids = rng.choice([5, 6, 7, 900], 20_000).astype(np.uint32)
    at = np.array([0, 0, 1, 7_000, 20_000])
    symbols, doc_at, rules, lengths = token_grammar.compress(ids, at, 1_000)
    grammar = token_grammar.Grammar(rules, lengths, 1_000)
    assert len(symbols) < 12_000
    for k in range(4):
        own = symbols[doc_at[k] : doc_at[k + 1]]
        assert (grammar.expand(own) == ids[at[k] : at[k + 1]]).all()
    assert (grammar.ids_between(symbols[doc_at[3] :], 500, 777) == ids[7_500:7_777]).all()


def test_no_frequent_pair_is_left_in_a_grammar():
    rng = np.random.default_rng(4)
    passages = [rng.integers(1, 9_000, 90) for _ in range(30)]
    parts = [passages[k] for k in rng.integers(0, 30, 900)] + [np.full(5_000, 7)]
    ids = np.concatenate(parts).astype(np.uint32)
    at = np.concatenate([[0, 0], np.cumsum([len(part) for part in parts])])
    symbols, doc_at, rules, lengths = token_grammar.compress(ids, at, 10_000)
    inside = np.setdiff1d(np.arange(len(symbols) - 1), doc_at[1:] - 1)
    assert np.unique(np.stack([symbols[inside], symbols[inside + 1]]), axis=1, return_counts=True)[1].max(initial=0) < 16
    assert (token_grammar.Grammar(rules, lengths, 10_000).expand(symbols) == ids).all() and len(symbols) < 1_200


def test_token_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    rng = random.Random(1)
    pieces = [*"aB cD,.!?'s\n\t <|>é1²Å漢🙂\x01\x00\x1c\x85", "\u0130", "\u0307", "\u0915\u093c", "\u0958", "<|EndOfText|>", "<|endoftext|>", "'LL"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(5_000)] + ["BELGES\u0130, ANKARA", "\u0958, x", None]
    ids, at = token_grammar.WordEncoder(tokenizer_json).encode(pa.array(texts))
    plain = Tokenizer.from_str(tokenizer_json)
    for k, text in enumerate(texts):
        assert ids[at[k] : at[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_archives_are_read_back_whole(spark, tmp_path):
    rows = [(1, "http://a/\r\nX: y", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", "é" * 99_999)]
    folder = str(tmp_path / "archives")
    warc_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload string"), folder, file_bytes=1_000)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc_archive.read_archives(spark, folder).collect()}
    assert found == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "response", None), 4: (199_998, "response", None)}


def test_repeated_pages_have_a_record_each(spark, tmp_path):
    rows = [(1, "a", "same"), (1, "a", "same"), (1, "a", "other"), (2, "b", "same"), (2, "b", "same"), (None, None, "same")]
    folder = str(tmp_path / "archives")
    warc_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload string"), folder)
    found = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in warc_archive.read_archives(spark, folder).collect())
    assert found == [(0, 4, "response", 0), (1, 4, "revisit", 2), (1, 4, "revisit", 2), (1, 5, "response", 0), (2, 4, "response", 0), (2, 4, "response", 0)]


def test_reordered_benchmark_passages_are_found(spark):
    item = words(8, 30)
    parts = item.split()
    rows = [(1, f"{words(9, 50)} {item} end"), (2, " ".join([*parts[15:], "between", *parts[:15]])), (3, " ".join(parts[:9])), (4, None)]
    found = string_tiling.tiled_matches(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, ""), (9, None)], "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, r.covered_words, r.tiles) for r in found.collect()} == {(1, 7, 30, 1), (2, 7, 30, 2)}


def test_automaton_accepts_one_edit_and_quotes_are_recognised():
    automaton = fuzzy_toxicity.LexiconAutomaton(["idiot"], ["idiot"])
    for word, expected in {"idiot": 1, "IDIOTS": 1, "idoit": 1, "idiit": 1, "idit": 1, "idio": 1, "iddiot": 1, "idt": 0, "radio": 0, "ïdiot": 1}.items():
        data, at, _ = fuzzy_toxicity.folded(pa.array([f"such {word}, here"]))
        assert len(automaton.matches(data, at)[0]) == expected, word
    assert fuzzy_toxicity.is_quoted('the review said "what an idiot" and left', 26)
    assert not fuzzy_toxicity.is_quoted("you are an idiot", 11)


def test_repeated_passages_score_above_word_frequencies(spark):
    passage = words(11, 40)
    rows = [(i, f"{words(100 + i, 60)} {passage}") for i in range(40)] + [(99, None)]
    scores = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(1), F.col("doc_id") % 4 != 1)
    held_out = [r for r in scores.collect() if r.doc_id % 4 == 1]
    assert held_out and all(r.score > r.base_score + 10 for r in held_out)


def test_quality_without_labels_or_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert site_quality.site_quality(docs, labels).count() == docs.count()
    assert site_quality.site_quality(docs.limit(0), labels).count() == 0


def test_calls_are_ordered_checked_and_linked(spark):
    calls = [(1, "c", "b", "add", '{"y": 2, "x": 1}'), (1, "b", "a", "add", '{"x": "1"}'), (1, "a", None, "add", "[]"), (2, "p", "q", "none", "{}"), (2, "q", "p", "add", '{"x":1,"z":0}')]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, after_id string, tool string, arguments string"),
        spark.createDataFrame([(1, "c", "3"), (1, "unknown", "0")], "conv_id long, call_id string, content string"),
        spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", False)], "tool string, parameter string, type string, required boolean"),
    )
    rows = {r.call_id: r for r in linked.collect()}
    assert [rows[k].depth for k in "abcpq"] == [0, 1, 2, None, None]
    assert rows["c"].errors == [] and rows["c"].message == '{"arguments":{"x":1,"y":2},"id":"c","name":"add","result":"3"}'
    assert rows["b"].errors == ["no result", "wrong type of x"]
    assert "unknown parameter z" in rows["q"].errors and "follows itself" in rows["q"].errors


def test_every_result_of_a_call_and_results_without_one_are_kept(spark):
    # Calls and results are made up for the test.
    results = [(1, "a", "first part"), (1, "a", "second part"), (1, "a", "second part"), (1, "gone", "late"), (1, None, "stray"), (1, None, "stray")]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame([(1, "a", None, "add", "{}"), (1, "b", "a", "add", "{}")], "conv_id long, call_id string, after_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([("add", "x", "integer", False)], "tool string, parameter string, type string, required boolean"),
    )
    rows = sorted((r.call_id or "", json.loads(r.message)["result"] or "", r.depth, r.errors) for r in linked.collect())
    assert rows == [
        ("", "stray", None, ["no call"]),
        ("", "stray", None, ["no call"]),
        ("a", "first part", 0, []),
        ("a", "second part", 0, []),
        ("b", "", 1, ["no result"]),
        ("gone", "late", None, ["no call"]),
    ]


def test_terms_that_clean_texts_quote_are_learned(spark):
    # Insults and reviews are made up for the test.
    toxic = [(i, f"{words(i, 20)} you {words(500 + i, 1)} blockhead {words(900 + i, 9)}", 1) for i in range(40)]
    clean = [(100 + i, f'{words(100 + i, 20)} é the guest said "{words(700 + i, 1)} blockhead" and left {words(800 + i, 9)}', 0) for i in range(40)]
    rows = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    stems, terms = fuzzy_toxicity.learn_lexicon(rows.select(F.col("toxic").alias("label"), "text"))
    assert "blockhead" in terms and any("blockhead".startswith(stem) for stem in stems)
    scores = {r.doc_id: r.score for r in fuzzy_toxicity.toxicity(rows, rows.select("doc_id", "toxic")).collect()}
    assert min(scores[i] for i, _, _ in toxic) > 0.5 > max(scores[i] for i, _, _ in clean)


def test_short_and_long_terms_of_any_script_are_learned_without_a_cap(spark):
    # Made-up insults: one of three letters, one of 32 Cyrillic letters, and 300 further ones.
    long_term = "абвгдежзиклмнопрстуфхцчшщъыьэюяа"
    insults = ["zug", long_term, *(f"{words(5_000 + i, 1)}hat" for i in range(300))]
    toxic = [(i, f"{words(i, 5)} {' '.join(f'{words(9_000 + 7 * i + j, 1)} {insult}' for j, insult in enumerate(insults))}", 1) for i in range(12)]
    clean = [(100 + i, f"{words(300 + i, 20)} zugspitze {words(600 + i, 9)}", 0) for i in range(40)]
    rows = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    stems, terms = fuzzy_toxicity.learn_lexicon(rows.select(F.col("toxic").alias("label"), "text"))
    assert set(insults) <= set(terms)
    automaton = fuzzy_toxicity.LexiconAutomaton(stems, terms)
    # A changed letter of two bytes is one edit; words of three letters have to match exactly.
    for word, expected in {"ZUG": [True], "zugs": [], "zag": [], long_term.upper(): [True], "ю" + long_term[1:]: [False]}.items():
        codes, at, _ = fuzzy_toxicity.folded(pa.array([None, f"“{word}”", ""]))
        assert automaton.matches(codes, at)[1].tolist() == expected, word


def test_short_contexts_count_where_longer_ones_are_new(spark):
    # Each "key" has its own next word; what stands before it is never seen twice.
    rows = [(i, " ".join(f"n{i}x{j} m{i}x{j} key{j} value{j}" for j in range(30))) for i in range(20)]
    # After "the", only the word before it tells what follows.
    rows += [(100 + i, " ".join(f"{a} the {b}" for a, b in random.Random(i).choices([("eat", "bread"), ("drink", "milk")], k=60))) for i in range(20)]
    scores = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), F.col("doc_id") % 4 != 1)
    held_out = {r.doc_id: r for r in scores.collect() if r.doc_id % 4 == 1}
    assert len(held_out) == 10
    assert all(r.score > r.base_score + 30 for r in held_out.values())
    # 60 choices between two, and hardly anything else, are left to guess.
    assert all(held_out[i].score > -30 for i in held_out if i > 99)


def test_near_duplicates_move_few_texts_that_are_not_needed(spark):
    docs = spark.range(-2_000, 8_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    needed = docs.where("doc_id % 5 = 0").select("doc_id")
    moved = [row.doc_id for row in shingle_join._may_have(docs, needed).select("doc_id").collect()]
    assert {row.doc_id for row in needed.collect()} <= set(moved)
    assert len(moved) == len(set(moved)) < 2_100
