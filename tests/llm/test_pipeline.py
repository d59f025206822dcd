"""The corpus pipeline against a plain version of its stages, on documents made up for the test."""

import os
import random
import re

import numpy as np
import tiktoken

import corpus_pipeline
from wordmill.llm import bpe_tree, shingle_join


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(n))


def shingles(text):
    own = (text or "").lower().split()
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def plain_survivors(rows, items):
    """Ids of the documents that are left without copies, near copies and benchmark items."""
    first = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        first.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), (doc_id, text))
    left, component = list(first.values()), {}
    sets = {doc_id: shingles(text) for doc_id, text in left}
    for doc_id in sorted(sets):
        if doc_id in component:
            continue
        reached = [doc_id]
        while reached:
            one = reached.pop()
            component[one] = doc_id
            reached += [other for other in sets if other not in component and sets[one] and 100 * len(sets[one] & sets[other]) >= 80 * len(sets[one] | sets[other])]
    return {doc_id for doc_id, text in left if component[doc_id] == doc_id and not any(item in (text or "") for item in items)}


def write_tables(spark, folder, rows, items):
    docs = spark.createDataFrame([(doc_id, text, "en", f"site{doc_id % 3}", len(text or "")) for doc_id, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_kept_documents_and_their_ids_equal_a_plain_version(spark, tmp_path):
    items = [words(500 + k, 60) for k in range(3)]
    rows = [(k, words(k, 40 + k)) for k in range(60)]
    rows += [(100 + k, re.sub(" ", " \n", rows[k][1], count=3)) for k in range(0, 60, 7)]
    for k in range(0, 60, 5):
        own = rows[k][1].split()
        own[len(own) // 2] = "changed"
        rows.append((200 + k, " ".join([*own, *words(300 + k, k // 8).split()])))
    rows += [(300 + k, f"{words(400 + k, 30)} {items[k % 3]} {words(450 + k, 20)}") for k in range(6)]
    rows += [(400, None), (401, ""), (402, " "), (403, words(9, 30_000)), (404, "short"), (404, "short")]
    write_tables(spark, str(tmp_path), rows, items)
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    expected = plain_survivors(rows, items)
    assert set(found) == expected and 60 <= len(expected) < 75
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coding = bpe_tree.TreeCodec(file.read())._coding
    assert isinstance(coding, tiktoken.Encoding)
    for doc_id, text in rows:
        if doc_id in found:
            assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == coding.encode_ordinary(text or "")
            assert found[doc_id].n_tokens == len(coding.encode_ordinary(text or ""))


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_an_id_repeated_with_another_text_names_one_of_them_only(spark):
    text = words(1, 100)
    rows = [(5, text), (5, words(2, 100)), (6, f"{text} more"), (7, words(2, 100) + " more")]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(5, 5), (5, 5), (6, 5), (7, 5)]
