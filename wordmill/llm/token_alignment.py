"""Aligns the tokens that two tokenizers, A and B, make of the same texts.

Both make tokens that cover the same bytes. All tokens are sorted by their start;
where one starts at the greatest end so far, no token crosses that place, and a new
group begins. Overlapping tokens stay in one group. Every A token is linked with
every B token of its group.

How often two token ids are linked is counted over the whole corpus. The table of
linked ids grows with the corpus, so documents go in blocks: a block keeps its
documents' links as places in its own list of distinct id pairs, the pairs are
counted by Spark, and each block gets back the counts of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.bpe_tree import SPLIT_PATTERN
from wordmill.llm.fitting import stored
from wordmill.llm.suffix_tree import from_planes, planes
from wordmill.llm.words import slices
from wordmill.llm.worker import kept
from wordmill.sources.storage import table_path

#: Text in a block of documents, and text tokenised at once.
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20

#: Links of one slice made at once.
LINKS_AT_ONCE = 1 << 20


class Tokens:
    """The bytes of each token id, and the encoder that makes them."""

    def __init__(self, encode: Callable[[list[str]], list], pieces: list[bytes]):
        self.encode = encode
        self.sizes = np.array([len(piece) for piece in pieces], np.int64)
        self._data = np.frombuffer(b"".join(pieces), np.uint8)
        self._at = np.cumsum(self.sizes) - self.sizes

    def joined(self, ids: np.ndarray) -> bytes:
        """The bytes of a run of tokens."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self._data[np.repeat(self._at[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()


def byte_level_tokens(tokenizer_json: bytes) -> Tokens:
    """A byte-level BPE from a ``tokenizer.json``; special tokens inside texts are plain text.

    Each text gets a space in front. Merged tokens have to be numbered in the order
    of their merges, so that ids serve as merge ranks.
    """
    import tiktoken

    model = json.loads(tokenizer_json)["model"]
    merged = [model["vocab"]["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary isn't numbered in the order of its merges")
    # Printable bytes stand for themselves, the others for the characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}
    pieces = [b""] * (max(model["vocab"].values()) + 1)
    for piece, number in model["vocab"].items():
        if all(character in byte_of for character in piece):
            pieces[number] = bytes(byte_of[character] for character in piece)
    special = {entry["id"] for entry in json.loads(tokenizer_json)["added_tokens"]}
    ranks = {piece: number for number, piece in enumerate(pieces) if piece and number not in special}
    coding = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda texts: [coding.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts], pieces)


def sentence_piece_tokens(model: bytes) -> Tokens:
    """A SentencePiece model, which puts a space in front of each text itself."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = []
    for number in range(processor.get_piece_size()):
        piece = processor.id_to_piece(number)
        pieces.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(number) else piece.replace("▁", " ").encode())
    return Tokens(lambda texts: processor.encode(texts, num_threads=1), pieces)


def cut_places(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Where groups of overlapping tokens begin."""
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.ones(len(starts), bool)
    first[1:] = starts[1:] >= reach[:-1]
    return starts[first]


class Alignment:
    """The tokens of some texts and the groups they form, numbered through all texts.

    Texts that are null, empty or not given back whole by both tokenizers have no tokens.
    """

    def __init__(self, texts: list[str | None], a: Tokens, b: Tokens):
        texts = [text or "" for text in texts]
        found = []
        for tokens in (a, b):
            ids = [np.asarray(own, np.int64) for own in tokens.encode(texts)]
            counts = np.array([len(own) for own in ids])
            found.append((np.concatenate(ids), counts, tokens))
        wanted = [f" {text}".encode() if text else b"" for text in texts]
        whole = np.array([len(text) > 0 for text in wanted])
        for ids, counts, tokens in found:
            data = tokens.joined(ids)
            token_ends = np.concatenate([[0], np.cumsum(tokens.sizes[ids])])
            at = token_ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
            whole &= [data[start:end] == text for start, end, text in zip(at[:-1], at[1:], wanted)]
        (self.a, self.n_a, a_ends), (self.b, self.n_b, b_ends) = (
            (own := ids[np.repeat(whole, counts)], np.where(whole, counts, 0), np.cumsum(tokens.sizes[own])) for ids, counts, tokens in found
        )
        a_starts, b_starts = a_ends - a.sizes[self.a], b_ends - b.sizes[self.b]
        cuts = cut_places(a_starts, a_ends, b_starts, b_ends)
        self.a_group, self.b_group = (np.searchsorted(cuts, starts, side="right") - 1 for starts in (a_starts, b_starts))
        #: For each group, the text that it is in.
        self.text = np.zeros(len(cuts), np.int64)
        self.text[self.a_group] = np.repeat(np.arange(len(texts)), self.n_a)

    @cached_property
    def n_groups(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.n_a))

    def written(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        ids, group = np.concatenate([self.a, self.b]), np.concatenate([self.a_group, self.b_group])
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        order = np.lexsort((side, group))
        ids, group, side = ids[order], group[order], side[order]
        if not len(ids):
            return [b""] * len(self.n_a)
        mark = np.full(len(ids), ord(";"), np.uint8)
        same = group[1:] == group[:-1]
        mark[:-1][same] = np.where(side[1:] == side[:-1], ord(","), ord("|"))[same]
        text = self.text[group]
        mark[np.flatnonzero(np.append(text[1:] != text[:-1], True))] = 0
        digits = np.concatenate([kept(("decimals", bits := int(ids.max()).bit_length()), lambda: _decimals(1 << bits))[ids], mark[:, None]], axis=1)
        filled = digits != 0
        data = digits[filled].tobytes()
        ends = np.cumsum(np.bincount(text, filled.sum(axis=1), len(self.n_a))).astype(np.int64).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def links(self, b_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (text, pair) and how often the text links the pair; a pair is the A id times ``b_ids`` plus the B id."""
        (a_group, a, a_times), (b_group, b, b_times) = (_counted(*side) for side in ((self.a_group, self.a), (self.b_group, self.b)))
        first = np.searchsorted(b_group, np.arange(len(self.text) + 1))
        many = np.diff(first)[a_group]
        before = np.cumsum(many) - many
        total = int(many.sum())
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for rows in np.split(np.arange(len(a)), np.searchsorted(before, np.arange(LINKS_AT_ONCE, total, LINKS_AT_ONCE))):
            left = np.repeat(rows, many[rows])
            right = np.arange(len(left)) + np.repeat(first[a_group[rows]] - before[rows] + before[rows[:1]].sum(), many[rows])
            found.append(_summed(self.text[a_group[left]], a[left] * b_ids + b[right], a_times[left] * b_times[right]))
        return found[0] if len(found) == 1 else _summed(*map(np.concatenate, zip(*found)))


def _decimals(count: int) -> np.ndarray:
    """The digits of the numbers below ``count``, aligned to the right, with zero bytes before them."""
    width = len(str(count - 1))
    digits = np.array([b"%*d" % (width, number) for number in range(count)]).view(np.uint8).reshape(count, width)
    return np.where(digits == ord(" "), 0, digits).astype(np.uint8)


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group and how often they occur in it."""
    both, times = np.unique((group << 32) | ids, return_counts=True)
    return both >> 32, both & 0xFFFFFFFF, times


def _summed(text: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])
    heads = np.flatnonzero(first)
    return text[heads], pair[heads], np.add.reduceat(times, heads) if len(heads) else times


def _tokenizers(files: tuple[bytes, bytes]) -> tuple[Tokens, Tokens]:
    """Both tokenizers, built once in each Python worker."""
    return kept(("token alignment", hash(files)), lambda: (byte_level_tokens(files[0]), sentence_piece_tokens(files[1])))


def _shared_files(spark: SparkSession, a_path: str, b_path: str):
    """The vocabularies, a few MB, for all executors."""
    contents = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    return spark.sparkContext.broadcast(tuple(contents))


def align_documents(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, and for each side the token ids and the group that each is in.

    Groups are numbered from 0 in each text. ``a_path`` names a byte-level BPE
    (``tokenizer.json``), ``b_path`` a SentencePiece model. A text that is null,
    empty or changed by a tokenizer has empty arrays.
    """
    shared = _shared_files(docs.sparkSession, a_path, b_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(start, end - start)
                found = Alignment(part.column(1).to_pylist(), *_tokenizers(shared.value))
                base = np.cumsum(found.n_groups) - found.n_groups
                columns = [part.column(0)]
                for counts, ids, group in ((found.n_a, found.a, found.a_group), (found.n_b, found.b, found.b_group)):
                    at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    for values in (ids, group - np.repeat(base, counts)):
                        columns.append(pa.ListArray.from_arrays(at, values.astype(np.int32)))
                yield pa.record_batch(columns, ["doc_id", "a_ids", "a_groups", "b_ids", "b_groups"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, "doc_id long, a_ids array<int>, a_groups array<int>, b_ids array<int>, b_groups array<int>")


def _block(part: pa.RecordBatch, number: int, a: Tokens, b: Tokens) -> pa.RecordBatch:
    figures, digests, links, rows = [], [], [], 0
    for start, end in slices(part.column(1), SLICE_BYTES):
        found = Alignment(part.column(1)[start:end].to_pylist(), a, b)
        text, pair, times = found.links(len(b.sizes))
        n_links = np.zeros(end - start, np.int64)
        np.add.at(n_links, text, times)
        figures.append(np.stack([found.n_a, found.n_b, found.n_groups, n_links], axis=1))
        digests += [hashlib.sha256(groups).hexdigest() if groups else "" for groups in found.written()]
        links.append((text + rows, pair, times))
        rows += end - start
    text, pair, times = map(np.concatenate, zip(*links))
    pairs, place, holders = np.unique(pair, return_inverse=True, return_counts=True)
    at = np.searchsorted(text, np.arange(rows + 1))
    row = {
        "block": pa.array([number], pa.int64()),
        "pairs": pa.array([pairs], pa.list_(pa.int64())),
        "holders": pa.array([holders], pa.list_(pa.int64())),
        "doc_ids": pa.array([part.column(0)], pa.list_(pa.int64())),
        "digests": pa.array([digests], pa.list_(pa.string())),
    }
    packed = {"figures": np.concatenate(figures).ravel(), "at": at, "places": place.astype(np.uint32), "times": times}
    return pa.RecordBatch.from_pydict(row | {name: pa.array([planes(values)], pa.binary()) for name, values in packed.items()})


def _judged(pairs: pa.Table, blocks: pa.Table) -> pa.Table:
    """The rows of one block's documents, from its links and the counts of its pairs."""
    row = {name: blocks[name][0] for name in blocks.column_names}
    figures, at, times = (from_planes(row[name].as_py(), np.int64) for name in ("figures", "at", "times"))
    place = from_planes(row["places"].as_py(), np.uint32)
    order = np.argsort(pairs["pair"].to_numpy())
    columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), figures.reshape(-1, 4).T))
    for name, source in (("n_best", "best"), ("count_sum", "n")):
        values = pairs[source].to_numpy()[order].astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(times * values[place])])[at]
        columns[name] = np.diff(sums)
    return pa.table({"doc_id": row["doc_ids"].values} | {name: pa.array(values) for name, values in columns.items()} | {"groups_sha256": row["digests"].values})


def link_statistics(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: how its tokens are aligned, and how usual its links are in all documents.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.
    The count of an id pair is the number of rows that link it. ``count_sum`` adds
    up the counts of all links; ``n_best`` is the number of links whose count is the
    highest that their A id has with any B id, ties included. ``groups_sha256`` is
    the digest of ``a1,a2|b1;a3|b2,b3``. A text that is null, empty or changed by a
    tokenizer has zeros and an empty digest. Repeated rows count each.
    """
    shared = _shared_files(docs.sparkSession, a_path, b_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in slices(batch.column(1), BLOCK_BYTES):
                yield _block(batch.slice(start, end - start), number, *_tokenizers(shared.value))
                number += 1

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = (
        "block long, pairs array<long>, holders array<long>, doc_ids array<long>, digests array<string>, "
        "figures binary, at binary, places binary, times binary"
    )
    blocks = stored(rows.mapInArrow(align, schema), "token_alignment")
    own = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("own")).select("block", F.col("own.pairs").alias("pair"), F.col("own.holders").alias("holders"))
    b_ids = len(_tokenizers(shared.value)[1].sizes)
    counts = stored(own.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("a", F.expr(f"pair div {b_ids}")), "token_alignment")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    judged = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best"))
    answers = own.select("block", "pair").join(judged, "pair")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    # Blocks without any link get no answer, but keep their documents.
    documents = blocks.drop("pairs", "holders").withColumnRenamed("block", "home")
    return answers.groupBy("block").cogroup(documents.groupBy("home")).applyInArrow(_judged, result)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level BPE and a SentencePiece model cut the documents, and how usual their links are."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = os.environ["TOKENIZER_DIR"]
    return link_statistics(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
