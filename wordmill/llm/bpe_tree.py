"""Byte-level BPE by tree reduction: encode halves of a text, then join them.

Encoded pieces of text form a monoid. Its join re-encodes only a window around
the seam. The split pattern never lets a token span the point between a visible
character and a following blank, and splits the text after such a point the same
way whatever stands before it. The window therefore grows to the nearest such
point on both sides (or the end of the text); all tokens outside it are final.
Decoding concatenates the bytes of the halves up the same tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.words import slices
from wordmill.sources.storage import table_path

#: How the text is cut before byte pairs are merged (the pattern published with the vocabulary).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A visible character followed by a blank: tokens always end between the two.
_SEAM = re.compile(r"\S(?=[ \n])")


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TreeCodec:
    """Encodes and decodes with the merge ranks of a ``.tiktoken`` file's content."""

    def __init__(self, ranks: bytes, leaf_chars: int = 16_384):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self._coding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={},
        )
        self.leaf_chars = leaf_chars

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self._coding.encode_ordinary(text), dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, equal to encoding it in one piece."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        window_start = self._seam_before(text, start, middle)
        window_end = self._seam_after(text, middle, end)
        stale_left = len(left) if window_start == start else len(self._leaf(text[window_start:middle]))
        stale_right = len(right) if window_end == end else len(self._leaf(text[middle:window_end]))
        window = self._leaf(text[window_start:window_end])
        return np.concatenate([left[: len(left) - stale_left], window, right[stale_right:]])

    @staticmethod
    def _seam_before(text: str, start: int, middle: int) -> int:
        width = 64
        while True:
            begin = max(start, middle - width)
            seams = [found.end() for found in _SEAM.finditer(text, begin, middle)]
            if seams:
                return seams[-1]
            if begin == start:
                return start
            width *= 4

    @staticmethod
    def _seam_after(text: str, middle: int, end: int) -> int:
        found = _SEAM.search(text, middle, end)
        return found.end() if found else end

    def decode(self, ids: np.ndarray, leaf_ids: int = 65_536) -> bytes:
        if len(ids) <= leaf_ids:
            return self._coding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf_ids) + self.decode(ids[middle:], leaf_ids)


_codecs: dict[int, TreeCodec] = {}


def _codec(ranks: bytes) -> TreeCodec:
    """The codec of a vocabulary, built once in each Python worker."""
    key = hash(ranks)
    if key not in _codecs:
        _codecs[key] = TreeCodec(ranks)
    return _codecs[key]


def _read_ranks(ranks_path: str | None) -> bytes:
    with open(ranks_path or default_ranks_path(), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids as little-endian unsigned 32-bit numbers.

    One row for each input row, repeated and null ids included; a null or empty
    text has no ids. The vocabulary file (under 2 MB) is read on the driver and
    broadcast, so executors need no copy of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                ids = [codec.encode(text or "").tobytes() for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the UTF-8 bytes that the ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(_read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                texts = [codec.decode(np.frombuffer(ids or b"", "<u4")) for ids in part.column(1).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return decode_documents(encode_documents(docs)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
