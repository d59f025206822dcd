"""Benchmark texts inside documents, found by greedy string tiling.

Word runs that a document shares with a benchmark item are found by Karp-Rabin
fingerprints and extended as far as both agree. The longest match is marked
first, then the longest of what is left unmarked, and so on. The share of an
item's words that end up marked shows a leak even when its sentences stand in
another order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.words import run_hashes, slices, word_hashes
from wordmill.sources.storage import table_path

#: Benchmark text that is sent to the executors at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20


def tile(doc_at: np.ndarray, item_at: np.ndarray, size: int, least: int) -> list[tuple[int, int, int]]:
    """(place in document, place in item, length) of tiles, longest first.

    ``doc_at`` and ``item_at`` are where equal runs of ``size`` words begin. No
    word of either side is in two tiles, and no tile is under ``least`` words.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    shift = doc_at - item_at
    heads = np.flatnonzero(np.concatenate([[True], (shift[1:] != shift[:-1]) | (doc_at[1:] != doc_at[:-1] + 1)]))
    lengths = np.diff(np.concatenate([heads, [len(doc_at)]])) + size - 1
    waiting = [(-int(n), int(d), int(i)) for n, d, i in zip(lengths, doc_at[heads], item_at[heads])]
    heapq.heapify(waiting)
    doc_marked, item_marked, tiles = set(), set(), []
    while waiting:
        length, doc, item = heapq.heappop(waiting)
        free = [doc + k not in doc_marked and item + k not in item_marked for k in range(-length)]
        if all(free):
            tiles.append((doc, item, -length))
            doc_marked.update(range(doc, doc - length))
            item_marked.update(range(item, item - length))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= least:
                    heapq.heappush(waiting, (start - k, doc + start, item + start))
                start = None
    return tiles


class Items:
    """The fingerprints of a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None], run_words: int):
        words, at = word_hashes(pa.array(texts, pa.string()))
        self.ids, self.n_words, self.vocabulary = ids, np.diff(at), np.unique(words)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True
        #: By run length (shorter only for items that are shorter): sorted hashes, items and places.
        self.runs = {}
        for size in sorted({min(run_words, int(n)) for n in self.n_words if n}):
            items = np.flatnonzero(np.minimum(self.n_words, run_words) == size)
            counts = self.n_words[items] - size + 1
            place = np.concatenate([np.arange(n) for n in counts])
            owner = np.repeat(items, counts)
            hashes = run_hashes(words, at[owner] + place, size)
            order = np.argsort(hashes, kind="stable")
            self.runs[size] = hashes[order], owner[order], place[order]

    def shared(self, words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, place in it, item, place in it) of all shared runs of ``size`` words."""
        known = np.concatenate([[0], np.cumsum(self.filter[(words >> np.uint64(44)).astype(np.int64)])])
        firsts = np.flatnonzero(known[size:] - known[:-size] == size) if len(words) >= size else np.empty(0, np.int64)
        doc = np.searchsorted(at, firsts, side="right") - 1
        inside = firsts + size <= at[doc + 1]
        firsts, doc = firsts[inside], doc[inside]
        hashes, owner, place = self.runs[size]
        found = run_hashes(words, firsts, size)
        low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
        times = high - low
        hit = np.repeat(np.arange(len(found)), times)
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[hit]
        return doc[hit], firsts[hit] - at[doc[hit]], owner[entry], place[entry]


def _item_blocks(benchmark: DataFrame, run_words: int, block_bytes: int) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len((text or "").encode())
        if size >= block_bytes:
            yield Items(ids, texts, run_words)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts, run_words)


def tiled_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    run_words: int = 5,
    coverage: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``item_words``, ``covered_words``, ``tiles``, ``coverage`` of each leak.

    ``benchmark`` has ``item_id`` and ``text``. An item leaks into a document
    when tiles of at least ``run_words`` words cover the given share of its words;
    a shorter item has to occur whole. Items without words never match. Rows that
    repeat an id are compared one by one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, item_words int, covered_words int, tiles int, coverage double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(benchmark.select(F.col("item_id").cast("long"), "text"), run_words, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for start, end in slices(batch.column(1)):
                    words, at = word_hashes(batch.column(1)[start:end])
                    leaks = []
                    for size in items.runs:
                        doc, doc_place, item, item_place = items.shared(words, at, size)
                        pair = doc * len(items.ids) + item
                        order = np.argsort(pair, kind="stable")
                        for same in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1) if len(order) else ():
                            tiles = tile(doc_place[same], item_place[same], size, size)
                            covered, of = sum(t[2] for t in tiles), int(items.n_words[item[same[0]]])
                            if covered >= coverage * of:
                                leaks.append((start + int(doc[same[0]]), items.ids[item[same[0]]], of, covered, len(tiles), covered / of))
                    if leaks:
                        columns = list(zip(*leaks))
                        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64())
                        rest = [pa.array(values, kind) for values, kind in zip(columns[1:], kinds)]
                        yield pa.record_batch([batch.column(0).take(pa.array(columns[0])), *rest], ["doc_id", "item_id", "item_words", "covered_words", "tiles", "coverage"])

        found = found.union(rows.mapInArrow(match, schema))
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items occur in which documents."""
    return tiled_matches(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark")))
