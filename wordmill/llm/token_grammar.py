"""Token ids stored as Re-Pair grammars that can be decoded from any document on.

Documents are ordered by id and cut into blocks of about a million ids. In each
block, frequent pairs of neighbouring symbols are replaced by a new symbol, round
after round, until no pair is frequent. A block stores its rules, the number of ids that each rule expands
to, and each document's place in the shortened sequence; no rule spans two
documents. Finding a position inside a document only adds up expansion lengths.

File format: a Parquet dataset with one row per block. ``shard`` and ``block``
order the blocks, ``start`` counts the ids before the block within its shard,
``doc_ids`` (int64), ``doc_at`` (int64, n + 1 offsets into ``symbols``),
``rules`` (pairs of int32), ``lengths`` (int64, one per rule) and ``symbols``
(int32) are little-endian arrays. Symbols below ``first_rule`` are token ids;
the others are rules.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm.words import slices
from wordmill.llm.worker import kept
from wordmill.sources.storage import run_folder, table_path

BLOCK_SCHEMA = (
    "shard int, block int, start long, n_ids long, first_rule int, doc_ids binary, doc_at binary, "
    "rules binary, lengths binary, symbols binary"
)

#: Words whose ids a worker remembers, in about 200 bytes each; beyond it the memory starts anew.
WORD_MEMORY = 1_000_000

#: Text encoded at once.
ENCODED_BYTES = 1 << 20

#: Largest size of the table that counts pairs, as a power of two.
SLOT_BITS = 20

#: Stands between words that are encoded together; a word that holds it is encoded alone.
_BETWEEN = " \x01 "


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    Such a tokenizer encodes the words between white space independently of each
    other, so a text's ids are those of its words in a row. Special tokens are
    recognised inside words as the tokenizer does in whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        (self._mark,) = self._encode_batch([_BETWEEN])[0]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, np.uint16 if self._tokenizer.get_vocab_size() < 1 << 16 else np.uint32)
        self._at = np.zeros(1, np.int64)

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if "\x01" not in word]
        odd = [word for word in words if "\x01" in word]
        parts, counts = [], []
        for start in range(0, len(plain), 2_000):
            some = plain[start : start + 2_000]
            ids = np.array(self._encode_batch([_BETWEEN.join(some)])[0], np.int64)
            marks = np.flatnonzero(ids == self._mark)
            counts.append(np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1)
            parts.append(np.delete(ids, marks))
        for ids in self._encode_batch(odd):
            counts.append(np.array([len(ids)]))
            parts.append(np.array(ids, np.int64))
        first = len(self._known)
        self._known.update(zip(plain + odd, range(first, first + len(words))))
        self._ids = np.concatenate([self._ids, *(part.astype(self._ids.dtype) for part in parts)])
        self._at = np.concatenate([self._at, self._at[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n + 1 offsets of each text's ids."""
        texts = texts.fill_null("")
        # Lower case makes fewer distinct words, but special tokens are recognised by their own spelling.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        # Such a mark after an ASCII letter or digit always begins a word of its own. Other letters may
        # fall apart into letter and accent, and the accent then belongs to the mark.
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-z0-9])([,.!?;:%&#$*])", r"\1 \2"))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) + len(distinct) > WORD_MEMORY:
            self._forget()
        new = [word for word in distinct if word not in self._known]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        codes = coded.indices.to_numpy(zero_copy_only=False)
        # 32 bits are enough for one batch and for the remembered words' ids.
        begins, sizes = self._at[slots].astype(np.int32), np.diff(self._at)[slots].astype(np.int32)
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int32)])
        take = np.repeat(begins[codes] - ends[:-1], counts)
        take += np.arange(len(take), dtype=np.int32)
        word_at = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))])
        return self._ids[take].astype(np.uint32), ends[word_at].astype(np.int64)


Batches = Iterator[pa.RecordBatch]


def _encoding(spark: SparkSession, tokenizer_path: str, end_id: int) -> Callable[[Batches], Batches]:
    """Turns batches of (id, text) into batches of ``doc_id`` and ``ids``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(batches: Batches) -> Batches:
        encoder = kept(("word encoder", hash(shared.value)), lambda: WordEncoder(shared.value))
        for batch in batches:
            for start, end in slices(batch.column(1), ENCODED_BYTES):
                part = batch.slice(start, end - start)
                ids, at = encoder.encode(part.column(1))
                ids = np.insert(ids, at[1:], np.uint32(end_id))
                offsets = (at + np.arange(len(at))) * 4
                column = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.record_batch([part.column(0), column.cast(pa.binary())], ["doc_id", "ids"])

    return encode


def _in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit, ``end_id`` last), in ascending order of id."""
    encode = _encoding(docs.sparkSession, tokenizer_path, end_id)
    return _in_order(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids binary")


def compress(ids: np.ndarray, at: np.ndarray, first_rule: int, least: int = 16) -> tuple:
    """Re-Pair over one block: (symbols, at, rules, lengths); ``at`` has each document's offsets.

    Each round replaces pairs seen at least ``least`` times; where two of them
    overlap, the more frequent one. It ends when no such pair is left. Only pairs
    that may be frequent are counted again: those that were, and those beside a
    replaced one. The counts of all others can only fall.
    """
    symbols, at = ids.astype(np.int64), at.copy()
    rules, lengths = [np.empty((0, 2), np.int64)], np.ones(0, np.int64)
    next_rule, factor = first_rule, 0x9E3779B97F4A7C15
    #: Places whose pair with the next symbol may be frequent.
    eligible = np.ones(len(symbols), bool)
    while True:
        eligible[at[1:][at[1:] > 0] - 1] = False
        places = np.flatnonzero(eligible)
        if not len(places):
            return symbols, at, np.concatenate(rules), lengths
        pairs = (symbols[places] << 32) | symbols[places + 1]
        # Each pair has a slot by its hash. Of pairs with the same slot one counts; the others wait a round.
        bits = min(SLOT_BITS, len(places).bit_length())
        slot = ((pairs.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - bits)).view(np.int64)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        holder = np.zeros(1 << bits, np.int64)
        holder[slot] = pairs
        counted = holder[slot] == pairs
        counts = np.bincount(slot[counted], minlength=1 << bits)
        frequent = np.flatnonzero(counts >= least)
        frequent = frequent[np.argsort(counts[frequent], kind="stable")]
        found = holder[frequent]
        rank = np.zeros(1 << bits, np.int32)
        rank[frequent] = np.arange(1, len(frequent) + 1)
        weight = np.where(counted, rank[slot], 0)
        eligible[places] = ~counted | (weight > 0)
        before, after = np.zeros_like(weight), np.zeros_like(weight)
        beside = places[1:] == places[:-1] + 1
        before[1:][beside], after[:-1][beside] = weight[:-1][beside], weight[1:][beside]
        # In a run of one repeated symbol every other pair is replaced.
        number = np.arange(len(places))
        odd = (number - np.maximum.accumulate(np.where(weight != before, number, 0))) & 1
        best = np.flatnonzero((weight > 0) & (odd == 0) & (weight >= before) & (weight >= after))
        if not len(best):
            continue
        chosen, place = places[best], weight[best] - 1
        used = np.flatnonzero(np.bincount(place, minlength=len(found)))
        names = np.zeros(len(found), np.int64)
        names[used] = np.arange(next_rule, next_rule + len(used))
        symbols[chosen] = names[place]
        eligible[chosen], eligible[np.maximum(chosen - 1, 0)] = True, True
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, eligible, at = symbols[keep], eligible[keep], at - np.searchsorted(chosen + 1, at)
        made = np.stack([found[used] >> 32, found[used] & 0xFFFFFFFF], axis=1)
        of = lambda symbol: np.where(symbol < first_rule, 1, np.append(lengths, 1)[np.maximum(symbol - first_rule, 0).clip(0, len(lengths))])
        lengths = np.concatenate([lengths, of(made[:, 0]) + of(made[:, 1])])
        rules.append(made)
        next_rule += len(made)


class Grammar:
    """The rules of one block, ready to decode any run of its symbols."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray, first_rule: int):
        self.first_rule = first_rule
        self._lengths = lengths
        symbols = np.arange(first_rule, first_rule + len(rules))
        while (is_rule := symbols >= first_rule).any():
            ends = np.cumsum(np.where(is_rule, 2, 1))
            wider = np.empty(ends[-1], np.int64)
            wider[ends - 1] = np.where(is_rule, 0, symbols)
            pair = rules[symbols[is_rule] - first_rule]
            wider[ends[is_rule] - 2], wider[ends[is_rule] - 1] = pair[:, 0], pair[:, 1]
            symbols = wider
        # A token id stands for itself; the expansions of all rules follow.
        self._ids = np.concatenate([np.arange(first_rule), symbols]).astype(np.uint32)
        self._at = np.concatenate([np.arange(first_rule), first_rule + np.cumsum(lengths) - lengths]).astype(np.int64)

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        return np.where(symbols < self.first_rule, 1, np.append(self._lengths, 1)[np.maximum(symbols - self.first_rule, -1)])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that a run of symbols stands for."""
        counts = self.sizes(symbols)
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self._ids[np.arange(total) + np.repeat(self._at[symbols] - ends + counts, counts)]

    def ids_between(self, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of a run of symbols; only the symbols that cover them are expanded."""
        ends = np.cumsum(self.sizes(symbols))
        first, last = np.searchsorted(ends, [start, end - 1], side="right")
        before = int(ends[first - 1]) if first else 0
        return self.expand(symbols[first : last + 1])[start - before : end - before]


def _blocks(batches: Iterator[pa.RecordBatch], block_ids: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc ids, ids, offsets) of consecutive documents with at least ``block_ids`` ids, but for the last."""
    doc_ids, parts, sizes, held = [], [], [], 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array(doc_ids, np.int64), np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)])

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.frombuffer(ids.as_buffer() or b"", "<u4")
            doc_ids.append(-1 if doc_id is None else doc_id)
            parts.append(ids)
            sizes.append(len(ids))
            held += len(ids)
            if held >= block_ids:
                yield block()
                doc_ids, parts, sizes, held = [], [], [], 0
    if doc_ids:
        yield block()


def _packing(first_rule: int, block_ids: int) -> Callable[[Batches], Batches]:
    """Turns one shard's batches of ``doc_id`` and ``ids`` into grammar blocks."""

    def pack(batches: Batches) -> Batches:
        shard, start = TaskContext.get().partitionId(), 0
        for number, (doc_ids, ids, at) in enumerate(_blocks(batches, block_ids)):
            symbols, doc_at, rules, lengths = compress(ids, at, first_rule)
            row = {
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([number], pa.int32()),
                "start": pa.array([start], pa.int64()),
                "n_ids": pa.array([len(ids)], pa.int64()),
                "first_rule": pa.array([first_rule], pa.int32()),
            }
            for name, values, kind in (
                ("doc_ids", doc_ids, "<i8"),
                ("doc_at", doc_at, "<i8"),
                ("rules", rules, "<i4"),
                ("lengths", lengths, "<i8"),
                ("symbols", symbols, "<i4"),
            ):
                row[name] = pa.array([values.astype(kind).tobytes()], pa.binary())
            yield pa.RecordBatch.from_pydict(row)
            start += len(ids)

    return pack


def write_tokens(tokens: DataFrame, path: str, first_rule: int, block_ids: int = 1 << 20) -> None:
    """Write (``doc_id``, ``ids``) rows, whose partitions are in ascending order, as grammar blocks.

    ``first_rule`` is above every token id. A null id is stored as -1.
    """
    tokens.select("doc_id", "ids").mapInArrow(_packing(first_rule, block_ids), BLOCK_SCHEMA).write.parquet(path)


def write_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, path: str, first_rule: int, block_ids: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """``encode_documents`` and ``write_tokens`` in one pass, so that ids go straight into their block."""
    encode, pack = _encoding(docs.sparkSession, tokenizer_path, end_id), _packing(first_rule, block_ids)
    _in_order(docs, id_col, text_col).mapInArrow(lambda batches: pack(encode(batches)), BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, summarise: Callable[[np.ndarray], object], summary_type: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``summary``, made by ``summarise`` from each document's ids.

    ``start`` counts the ids of all documents before this one in the dataset.
    """
    blocks = spark.read.parquet(path)
    # One row per shard, so the running total is small however many ids there are.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                array = lambda name, kind: np.frombuffer(block[name], kind).astype(np.int64)
                grammar = Grammar(array("rules", "<i4").reshape(-1, 2), array("lengths", "<i8"), block["first_rule"])
                symbols, at = array("symbols", "<i4"), array("doc_at", "<i8")
                ids = grammar.expand(symbols)
                ends = np.concatenate([[0], np.cumsum(grammar.sizes(symbols))])[at]
                doc_ids = array("doc_ids", "<i8")
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.full(len(doc_ids), block["shard"], np.int32)),
                    "doc_id": pa.array(doc_ids, mask=doc_ids == -1),
                    "start": pa.array(block["start"] + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "summary": pa.array([summarise(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]),
                })

    schema = f"shard int, doc_id long, start long, n_tokens long, summary {summary_type}"
    rows = blocks.drop("n_ids").mapInArrow(unpack, schema)
    return rows.join(F.broadcast(shards), "shard").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "summary")


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def document_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents, store them as grammars, and report what reading the files gives back."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_folder(spark, "token_grammar")
    write_documents(docs, tokenizer_path, end_id=1, path=path, first_rule=1 << 16)
    return read_tokens(spark, path, ids_checksum, "long").withColumnRenamed("summary", "ids_crc32")
