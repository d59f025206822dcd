"""Ranked search for words in documents, exact, with blocks of similar documents that can be skipped.

The index holds the posting lists of every word, written once in segments of
documents. A search reads only the lists of its own words. A long list is cut into
blocks of documents that are alike, and each block is summed up by the greatest
weight that any of its documents gives to each word. The score that a query could
reach in a block follows from that summary. The block is skipped only if this is less
than the score of the last document on the query's list of best ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm.suffix_tree import from_planes, planes
from wordmill.llm.words import slices, word_hashes
from wordmill.sources.storage import run_folder, table_path

#: Text in a row of the index.
SEGMENT_BYTES = 1 << 20

#: Postings searched together.
POSTINGS_AT_ONCE = 1 << 21

#: Documents in a block of a posting list, and planes that tell similar documents from others.
BLOCK_DOCUMENTS = 32
PLANES = 12

#: Text of queries searched in one pass over the index.
QUERY_BYTES = 8 << 20

INDEX_SCHEMA = "doc_ids array<long>, n_documents long, n_words long, sizes binary, words binary, holders binary, documents binary, times binary"

_codes = np.arange(256)
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
LETTERS = (_codes >= 128) | np.isin(_codes, [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, in a row."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Exact sums of consecutive runs of values."""
    ends = np.cumsum(counts)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - counts]


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index every word of every text; a null text has none.

    Each row of the index holds some documents: their ids and sizes in words, the
    hashes of their words, and for each word its documents and how often each has it.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), SEGMENT_BYTES):
                words, at = word_hashes(batch.column(1)[start:end], LETTERS)
                sizes = np.diff(at)
                document = np.repeat(np.arange(end - start), sizes)
                order = np.lexsort((document, words))
                words, document = words[order], document[order]
                new_word = np.append(True, words[1:] != words[:-1])[: len(words)]
                heads = np.flatnonzero(new_word | np.append(True, document[1:] != document[:-1])[: len(words)])
                firsts = np.flatnonzero(new_word)
                arrays = {
                    "sizes": sizes,
                    "words": np.diff(words[firsts], prepend=np.uint64(0)),
                    "holders": np.diff(np.searchsorted(heads, np.append(firsts, len(words)))).astype(np.int32),
                    "documents": document[heads].astype(np.int32),
                    "times": np.diff(np.append(heads, len(words))).astype(np.int32),
                }
                row = {
                    "doc_ids": pa.array([batch.column(0)[start:end]], pa.list_(pa.int64())),
                    "n_documents": pa.array([int((sizes > 0).sum())]),
                    "n_words": pa.array([int(sizes.sum())]),
                }
                yield pa.RecordBatch.from_pydict(row | {name: pa.array([planes(values)], pa.binary()) for name, values in arrays.items()})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.mapInArrow(index, INDEX_SCHEMA).write.parquet(path)


class Queries(NamedTuple):
    """Queries as words, sorted by hash, and each query's weights: ``weights[at[i] : at[i + 1]]`` of ``terms``."""

    words: np.ndarray
    at: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    n_documents: int
    n_words: int


class Segment:
    """The postings of the queries' words in some documents, by document and by word."""

    def __init__(self, doc_ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.doc_ids, self.n_terms = doc_ids, n_terms
        order = np.lexsort((term, document))
        self.term, self.impact = term[order], impact[order]
        self.counts = np.bincount(document, minlength=len(doc_ids))
        self.starts = np.cumsum(self.counts) - self.counts
        # Which side of some random planes a document is on: the more sides two share, the more alike they are.
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (PLANES, n_terms))
        side = np.zeros(len(doc_ids), np.int64)
        for sign in signs:
            side = side * 2 + (np.bincount(document, impact * sign[term], len(doc_ids)) > 0)
        order = np.lexsort((document, side[document], term))
        self.listed = document[order]
        self.list_at = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.greatest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.greatest, term, impact)
        self._summaries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def scores(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        counts = self.counts[documents]
        at = _ranges(self.starts[documents], counts)
        return _sums(weights[self.term[at]] * self.impact[at], counts)

    def bounds(self, word: int, weights: np.ndarray) -> np.ndarray:
        """The most that a document in each block of a word's list can score."""
        if word not in self._summaries:
            documents = self.listed[self.list_at[word] : self.list_at[word + 1]]
            counts = self.counts[documents]
            at = _ranges(self.starts[documents], counts)
            place = np.repeat(np.arange(len(documents)) // BLOCK_DOCUMENTS, counts) * self.n_terms + self.term[at]
            # Impacts have less than 20 bits, so that one sort brings the greatest of each word last.
            both = np.sort(place << 20 | self.impact[at])
            both = both[np.append(np.diff(both >> 20) > 0, True)]
            block, term = np.divmod(both >> 20, self.n_terms)
            self._summaries[word] = np.bincount(block), term, both & ((1 << 20) - 1)
        counts, term, greatest = self._summaries[word]
        return _sums(weights[term] * greatest, counts)


class Best:
    """The best documents found so far for one query."""

    def __init__(self, count: int):
        self.count = count
        self.scores = self.doc_ids = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs, at least, to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, doc_ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.doc_ids, doc_ids[good]])
        order = np.lexsort((doc_ids, -scores))[: self.count]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_segment(segment: Segment, terms: np.ndarray, term_weights: np.ndarray, best: Best) -> None:
    """Add to ``best`` the segment's documents that belong there."""
    most = term_weights * segment.greatest[terms]
    order = np.argsort(-most)
    terms, term_weights, most = terms[order], term_weights[order], most[order]
    weights = np.zeros(segment.n_terms, np.int64)
    weights[terms] = term_weights
    # A document in a later list only has no word of the earlier ones.
    left = weights.copy()
    rest = np.cumsum(most[::-1])[::-1]
    seen = np.zeros(len(segment.doc_ids), bool)

    def look_at(documents: np.ndarray) -> None:
        documents = documents[~seen[documents]]
        seen[documents] = True
        best.add(segment.scores(documents, weights), segment.doc_ids[documents])

    for word, reachable in zip(terms.tolist(), rest.tolist()):
        if reachable < best.least:
            break
        documents = segment.listed[segment.list_at[word] : segment.list_at[word + 1]]
        if len(documents) <= BLOCK_DOCUMENTS:
            look_at(documents)
        else:
            bounds = segment.bounds(word, left)
            blocks, many = np.argsort(-bounds, kind="stable"), 2
            while len(blocks) and bounds[blocks[0]] >= best.least:
                some = blocks[:many][bounds[blocks[:many]] >= best.least]
                starts = some * BLOCK_DOCUMENTS
                look_at(documents[_ranges(starts, np.minimum(starts + BLOCK_DOCUMENTS, len(documents)) - starts)])
                blocks, many = blocks[many:], many * 4
        left[word] = 0


def _segments(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[Segment]:
    """The queries' postings in an index, some rows at a time."""
    parts: list[tuple[np.ndarray, ...]] = []
    held = base = 0

    def segment() -> Segment:
        doc_ids, sizes, document, term, times = map(np.concatenate, zip(*parts))
        # Python's integers, since the product can pass 64 bits.
        length = 25 + (75 * sizes.astype(object) * queries.n_documents // queries.n_words).astype(np.int64)
        impact = 1_000_000_000 * times // (1_000 * times + 8 * length[document])
        return Segment(doc_ids, document, term, impact, len(queries.words))

    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            words = np.cumsum(from_planes(row["words"].as_py(), np.uint64))
            holders, documents, times = (from_planes(row[name].as_py(), np.int32).astype(np.int64) for name in ("holders", "documents", "times"))
            _, mine, found = np.intersect1d(queries.words, words, assume_unique=True, return_indices=True)
            at = _ranges((np.cumsum(holders) - holders)[found], holders[found])
            doc_ids = row["doc_ids"].values.fill_null(np.iinfo(np.int64).min).to_numpy()
            parts.append((doc_ids, from_planes(row["sizes"].as_py(), np.int64), documents[at] + base, np.repeat(mine, holders[found]), times[at]))
            base, held = base + len(doc_ids), held + len(at)
            if held >= POSTINGS_AT_ONCE:
                yield segment()
                parts, held, base = [], 0, 0
    if held:
        yield segment()


def _prepared(index: DataFrame, texts: list[str | None]) -> Queries | None:
    """The queries with weights from all documents; None where nothing can be found."""
    n_documents, n_words = index.agg(F.sum("n_documents"), F.sum("n_words")).first()
    words, at = word_hashes(pa.array(texts, pa.string()), LETTERS)
    asked, term = np.unique(words, return_inverse=True)
    if not n_words or not len(asked):
        return None
    shared = index.sparkSession.sparkContext.broadcast(asked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for words, holders in zip(*(column.to_pylist() for column in batch.columns)):
                _, mine, found = np.intersect1d(shared.value, np.cumsum(from_planes(words, np.uint64)), assume_unique=True, return_indices=True)
                total[mine] += from_planes(holders, np.int32)[found]
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "n"])

    # At most one row for each word of the queries.
    found = index.select("words", "holders").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    holders = np.zeros(len(asked), np.int64)
    holders[found["term"]] = found["n"]
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    query, own, repeats = np.repeat(np.arange(len(texts)), np.diff(at)), term, np.ones(len(term), np.int64)
    both, repeats = np.unique(query * len(asked) + own, return_counts=True)
    query, own = np.divmod(both, len(asked))
    return Queries(asked, np.searchsorted(query, np.arange(len(texts) + 1)), own, weight[own] * repeats, n_documents, n_words)


def search_index(queries: DataFrame, index: DataFrame, count: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``count`` best documents of each query: its id, ``rank`` from 1, ``doc_id`` and ``score`` above 0.

    Equal scores are ranked by ascending ``doc_id``, a null id first. A query without
    words, or whose words no document has, has no rows. Repeated queries are answered
    each, and repeated documents ranked each. Queries go through the driver
    ``QUERY_BYTES`` at a time; each such part reads the index once.
    """
    spark = queries.sparkSession
    result = spark.createDataFrame([], f"query long, {id_col} {queries.schema[id_col].dataType.simpleString()}, doc_id long, score long")
    part, held, first = [], 0, 0
    for row in chain(queries.select(id_col, text_col).toLocalIterator(), [None]):
        if row is not None:
            part.append(row)
            held += len(row[1] or "")
        if part and (row is None or held >= QUERY_BYTES):
            result = result.union(_search_part(index, part, count, first, result))
            first, part, held = first + len(part), [], 0
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    return result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(id_col, "rank", "doc_id", "score")


def _search_part(index: DataFrame, rows: list, count: int, first: int, result: DataFrame) -> DataFrame:
    prepared = _prepared(index, [row[1] for row in rows])
    if prepared is None:
        return result.limit(0)
    spark = index.sparkSession
    # A plain tuple: executors know this class only from within a task.
    shared = spark.sparkContext.broadcast(tuple(prepared))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(*shared.value)
        best = [Best(count) for _ in queries.at[1:]]
        for segment in _segments(batches, queries):
            for own, start, end in zip(best, queries.at[:-1], queries.at[1:]):
                search_segment(segment, queries.terms[start:end], queries.weights[start:end], own)
        number = np.repeat(np.arange(len(best)), [len(own.scores) for own in best]) + first
        doc_ids = np.concatenate([own.doc_ids for own in best])
        columns = [pa.array(number), pa.array(doc_ids, mask=doc_ids == np.iinfo(np.int64).min), pa.array(np.concatenate([own.scores for own in best]))]
        yield pa.record_batch(columns, ["query", "doc_id", "score"])

    ids = spark.createDataFrame([(first + k, row[0]) for k, row in enumerate(rows)], result.select(result.columns[:2]).schema)
    return index.drop("n_documents", "n_words").mapInArrow(search, "query long, doc_id long, score long").join(ids, "query").select(result.columns)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    path = run_folder(spark, "ranked_search")
    write_index(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return search_index(spark.read.parquet(table_path(tables_dir, "benchmark")), spark.read.schema(INDEX_SCHEMA).parquet(path))
