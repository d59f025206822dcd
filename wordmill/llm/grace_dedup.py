"""Exact deduplication of texts by Grace hashing.

Every task reads its records into a hash table that compares complete contents.
When the table is full, records it does not hold go to spill files by hash, and
each file is treated in the same way in turn, until its records fit. This runs
twice: on the rows of each input partition, so that a text repeated any number
of times leaves one record per partition, and again after a shuffle by content.
Spill files are anonymous, belong to one running task and vanish with it; a lost
task starts anew from its input.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.sources.storage import table_path

#: Content held in one table before records spill, and spill files at each level.
TABLE_BYTES = 96 << 20
FANOUT = 16

_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def normal_form(text: bytes) -> bytes:
    """The text with every run of blanks (space, tab, line breaks) replaced by one space."""
    text = text.translate(_BLANKS)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _spilled(file) -> Iterator[tuple]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def distinct_contents(records: Iterable[tuple], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[tuple]:
    """Merge (content, id, rows) records: one per distinct content, with the smallest id and all rows.

    Memory is bounded by ``table_bytes`` plus one record, whatever the number of
    records or of copies.
    """
    table: dict[bytes, list] = {}
    used, files = 0, None
    for content, first, rows in records:
        entry = table.get(content)
        if entry is not None:
            entry[0], entry[1] = _smaller(entry[0], first), entry[1] + rows
        elif used < table_bytes:
            table[content] = [first, rows]
            used += len(content) + 200
        else:
            files = files or [tempfile.TemporaryFile() for _ in range(FANOUT)]
            bucket = hashlib.blake2b(content, digest_size=4, salt=b"%d" % level).digest()[0] % FANOUT
            pickle.dump((content, first, rows), files[bucket])
    yield from ((content, first, rows) for content, (first, rows) in table.items())
    table.clear()
    for file in files or ():
        with file:
            yield from distinct_contents(_spilled(file), table_bytes, level + 1)


def _batches(records: Iterable[tuple], with_content: bool) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 4 MB of content; without it, of 20,000 rows."""
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        contents, firsts, counts = zip(*rows)
        columns = {
            "digest": pa.array([hashlib.sha256(c).digest() for c in contents], pa.binary()),
            "keep_id": pa.array(firsts, pa.int64()),
            "group_size": pa.array(counts, pa.int64()),
        }
        if with_content:
            columns["content"] = pa.array(contents, pa.binary())
        return pa.RecordBatch.from_pydict(columns)

    for record in records:
        rows.append(record)
        size += len(record[0])
        if size >= 4 << 20 or len(rows) >= 20_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _text_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield normal_form(text.as_py() or b""), doc_id, 1


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(normal_form(text.as_py() or b"")).digest() for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct normalised text: ``digest`` (SHA-256), ``keep_id``, ``group_size``."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    in_partition = rows.mapInArrow(
        lambda batches: _batches(distinct_contents(_text_records(batches)), True),
        "digest binary, keep_id long, group_size long, content binary",
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (content.as_py(), first, count)
            for batch in batches
            for content, first, count in zip(batch.column(3), batch.column(1).to_pylist(), batch.column(2).to_pylist())
        )
        return _batches(distinct_contents(records), False)

    return in_partition.repartition("digest").mapInArrow(merge, "digest binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the smallest id stays. A null id is larger than
    any other. Rows that repeat an id and its text are all marked as kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return (
        rows.mapInArrow(_digests, "doc_id long, digest binary")
        .join(text_groups(docs, id_col, text_col), "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of which, up to white space."""
    return exact_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
