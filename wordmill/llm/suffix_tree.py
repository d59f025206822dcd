"""Scores texts with a probabilistic suffix tree over words.

Every run of one to three words before a word is a context of it. A context is a
state of the tree if its next words diverge from those of the context one word
shorter: each of them, left out in turn, has to be likelier by the others, on the
whole, than by the shorter context. A word is scored in the longest state before
it, smoothed with the shorter ones and at last with word frequencies (Witten-Bell).

The tree grows with the corpus, so it is never brought together. Blocks of
documents ask for the counts of the runs of words they contain; parts of the tree,
divided by a hash of the run, answer with packed arrays. Blocks ask for single words
and pairs first. Longer runs follow only where every pair in their context was
learned twice, since a context learned once is no state. The same way, blocks then
learn which of their contexts are states. Each run counts by itself, so a common
context is no more work for a part than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.fitting import shuffles_freed, stored
from wordmill.llm.words import mix, slices, word_hashes
from wordmill.sources.storage import table_path

#: Text in a block of documents.
BLOCK_BYTES = 6 << 20

_END, _START = np.uint64(1), np.uint64(2)
_SALT = 0x9E3779B97F4A7C15


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes between a start and an end token for each text, and the n + 1 offsets."""
    words, ends = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    # Hashing takes many times the memory of its text, so it goes a little at a time.
    for start, end in slices(texts, 1 << 20):
        some, at = word_hashes(texts[start:end])
        rows = np.arange(len(at) - 1)
        both = np.empty(len(some) + 2 * len(rows), np.uint64)
        inside = np.ones(len(both), bool)
        for marks, mark in ((at[:-1] + 2 * rows, _START), (at[1:] + 2 * rows + 1, _END)):
            both[marks], inside[marks] = mark, False
        both[inside] = some
        words.append(both)
        ends.append(ends[-1][-1] + at[1:] + 2 * (rows + 1))
    return np.concatenate(words), np.concatenate(ends)


def planes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all second bytes, and so on, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def shortened(values: np.ndarray) -> np.ndarray:
    """Values rounded to 12 significant bits, which pack better."""
    bits = values.astype(np.float32).view(np.uint32)
    return ((bits + np.uint32(1 << 11)) & ~np.uint32((1 << 12) - 1)).view(np.float32)


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct unsigned 64-bit keys in ascending order, and the number of each key among them.

    Sorting first bits and places as one number is faster than sorting places by key.
    """
    if not len(keys):
        return keys, np.empty(0, np.int64)
    place_bits = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort((keys & ~place_bits) | np.arange(len(keys), dtype=np.uint64)) & place_bits).astype(np.int64)
    ascending = keys[order]
    if (ascending[1:] < ascending[:-1]).any():  # keys that differ in their last bits only
        order = order[np.argsort(ascending, kind="stable")]
        ascending = keys[order]
    new = np.concatenate([[True], ascending[1:] != ascending[:-1]])
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return ascending[new], numbers


class Runs:
    """The distinct runs of words in a block, and how often its learned texts have them.

    Runs are numbered as they are asked for: single words and pairs at once, longer
    ones by ``lengthen``. Arrays with a value for each run end with one more, 0, for
    all runs that are not asked for.
    """

    def __init__(self, texts: pa.Array, learned: np.ndarray, depth: int):
        self.depth = depth
        self.words, self.at = tokens(texts)
        self.place = np.arange(len(self.words)) - np.repeat(self.at[:-1], np.diff(self.at))
        self.taught = np.repeat(learned, np.diff(self.at))
        self.hashes = np.zeros(len(self.words), np.uint64)
        self.keys = np.empty(0, np.uint64)
        #: For each length and each word that ends a run: the run's number, or -1.
        self.entry = np.full((depth + 1, len(self.words)), -1, np.int32)
        self.short = self._number({k: self.place >= k for k in range(min(depth, 1) + 1)})

    def _number(self, wanted: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ascending keys and the counts of the runs of ``k`` words and one more that end where ``wanted[k]`` says."""
        found = []
        for k, ends in wanted.items():
            self.hashes = mix(self.hashes + (np.roll(self.words, k) ^ np.uint64(_SALT * (k + 1) % (1 << 64))))
            # 56 bits tell runs apart as well, and take a byte less of disk.
            found.append(self.hashes[ends] & ~np.uint64(255))
        keys, numbers = numbered(np.concatenate(found)) if found else (self.keys[:0], None)
        counts, start = np.zeros(len(keys), np.uint32), 0
        for ends, own in zip(wanted.values(), found):
            some = numbers[start : start + len(own)]
            start += len(own)
            counts += np.bincount(some[self.taught[ends]], minlength=len(keys)).astype(np.uint32)
        start = 0
        for (k, ends), own in zip(wanted.items(), found):
            self.entry[k, ends] = numbers[start : start + len(own)] + len(self.keys)
            start += len(own)
        self.keys = np.concatenate([self.keys, keys])
        return keys, counts

    def lengthen(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of the longer runs whose context can have been learned twice, by the counts of pairs."""
        wanted, ends = {}, np.ones(len(self.words), bool)
        often = seen[self.entry[min(self.depth, 1)]] > 1
        for k in range(2, self.depth + 1):
            ends = ends & (self.place >= k) & np.roll(often, k - 1)
            wanted[k] = ends
        return self._number(wanted)

    def contexts(self, seen: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Words whose context of ``k`` words was learned at least twice, and the contexts' numbers.

        What followed a context only once can't be told from chance, so it is no state.
        """
        at = np.flatnonzero(self.place >= k)
        context = self.entry[k - 1, at - 1]
        often = seen[context] > 1
        return at[often], context[often]

    def asked_contexts(self, seen: np.ndarray) -> np.ndarray:
        """The numbers of all such contexts, by ascending key."""
        used = np.zeros(len(self.keys), bool)
        for k in range(1, self.depth + 1):
            used[self.contexts(seen, k)[1]] = True
        asked = np.flatnonzero(used)
        return asked[np.argsort(self.keys[asked])]

    def evidence(self, seen: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
        """This block's share in each context's divergence and in its number of different next words."""
        gain, kinds = np.zeros(len(self.keys)), np.zeros(len(self.keys))
        for k in range(1, self.depth + 1):
            at, context = self.contexts(seen, k)
            taught = self.taught[at]
            at, context = at[taught], context[taught]
            here = seen[self.entry[k, at]].astype(float)
            shorter = seen[self.entry[k - 1, at]] / (seen[self.entry[k - 2, at - 1]].astype(float) if k > 1 else total)
            gain += np.bincount(context, np.log((here - 1 + shorter) / (seen[context] * shorter)), len(gain))
            kinds += np.bincount(context, 1 / here, len(kinds))
        return gain, kinds


def _split(block: int, parts: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Ascending keys and their values, packed for each part of the tree."""
    bounds = np.searchsorted(keys, (np.arange(1, parts, dtype=object) * (1 << 64) // parts).astype(np.uint64))
    cuts = [0, *bounds.tolist(), len(keys)]
    # Keys ascend, so their differences are short.
    packed = [[planes(np.diff(keys[a:b], prepend=np.uint64(0))), *(planes(value[a:b]) for value in values)] for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.record_batch([pa.array([block] * parts, pa.int64()), pa.array(range(parts), pa.int32()), pa.array(packed, pa.list_(pa.binary()))], ["block", "part", "asked"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Numbered blocks of documents; reading the same files again gives the same blocks."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, end in slices(batch.column(2), BLOCK_BYTES):
            yield number, batch.slice(start, end - start)
            number += 1


def _answers(asked: DataFrame, kinds: list[type], answer: Callable[..., np.ndarray]) -> DataFrame:
    """``answer`` to each asked key, from the sums over all blocks of the values sent with it."""

    def answer_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last = [], None
        for batch in batches:
            for block, part, asked in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and last != part:
                    yield from answer_part(rows, last)
                    rows = []
                last = part
                rows.append((block, np.cumsum(from_planes(asked[0], np.uint64)), *map(from_planes, asked[1:], kinds)))
        if rows:
            yield from answer_part(rows, last)

    def answer_part(rows: list[tuple], part: int) -> Iterator[pa.RecordBatch]:
        keys, entry = numbered(np.concatenate([row[1] for row in rows]))
        found = answer(*(np.bincount(entry, np.concatenate([row[i] for row in rows]), len(keys)) for i in range(2, len(kinds) + 2)))
        start = 0
        for block, own, *_ in rows:
            values = found[entry[start : start + len(own)]].astype(np.uint32)
            start += len(own)
            yield pa.record_batch([pa.array([block]), pa.array([part], pa.int32()), pa.array([planes(values)], pa.binary())], ["block", "part", "found"])

    # Sorted, so that a task holds one part at a time and adds up in the same order each time.
    return asked.repartition("part").sortWithinPartitions("part", "block").mapInArrow(answer_all, "block long, part int, found binary")


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, list[bytes]]]:
    """The number and the packed documents of each block, with the answers to it."""
    block, documents, answers = None, None, []
    for batch in batches:
        for k in range(batch.num_rows):
            data = batch.column(2)[k].as_py()
            if batch.column(1)[k].as_py() >= 0:
                answers.append(data)
                continue
            if answers:
                yield block, documents, answers
            block, documents, answers = batch.column(0)[k].as_py(), data, []
    if answers:
        yield block, documents, answers


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = 3) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The tree is learned from rows where ``learn_from`` holds (null counts as
    false). ``docs`` has to give the same rows in the same partitions when read
    again, as tables in files do. Scores are log10 probabilities; an empty text
    consists of its end. ``base_score`` uses word frequencies only. ``depth`` is
    the number of words in the longest contexts; with 0, both scores are equal.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("learned"), F.col(text_col).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ask_schema = "block long, part int, asked array<binary>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _blocks(batches):
            words, at = tokens(part.column(2))
            taught = np.repeat(part.column(1).to_numpy(zero_copy_only=False), np.diff(at)) & (words != _START)
            word, n = np.unique(words[taught], return_counts=True)
            yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = rows.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    with shuffles_freed(docs.sparkSession):
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def ask_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in _blocks(batches):
            yield _split(block, parts, *Runs(part.column(2), part.column(1).to_numpy(zero_copy_only=False), depth).short)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in _blocks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            yield pa.record_batch([pa.array([block]), pa.array([-1], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "part", "found"])

    def opened(documents: bytes, answers: list[bytes]) -> tuple[pa.RecordBatch, Runs, list[np.ndarray]]:
        """Documents, their single words and pairs, and the answers to each time that the block asked."""
        part = pa.ipc.open_stream(documents).read_next_batch()
        runs = Runs(part.column(2), part.column(1).to_numpy(zero_copy_only=False), depth)
        found = [np.concatenate([from_planes(answer, np.uint32) for answer in answers[k : k + parts]]) for k in range(0, len(answers), parts)]
        if len(found[0]) != len(runs.keys):
            raise RuntimeError("the documents changed between two reads; write them to a table first")
        return part, runs, found

    def with_longer(runs: Runs, found: list[np.ndarray]) -> np.ndarray:
        """The counts of all runs, after ``runs`` has numbered the longer ones."""
        runs.lengthen(np.append(found[0], np.uint32(0)))
        runs.words = runs.hashes = None
        return np.concatenate([*found[:2], np.zeros(1, np.uint32)])

    def ask_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, documents, answers in _answered(batches):
            _, runs, found = opened(documents, answers)
            yield _split(block, parts, *runs.lengthen(np.append(found[0], np.uint32(0))))

    def ask_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, documents, answers in _answered(batches):
            _, runs, found = opened(documents, answers)
            seen = with_longer(runs, found)
            asked = runs.asked_contexts(seen)
            gain, kinds = runs.evidence(seen, total)
            yield _split(block, parts, runs.keys[asked], shortened(gain[asked]), shortened(kinds[asked]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, documents, answers in _answered(batches):
            part, runs, found = opened(documents, answers)
            seen = with_longer(runs, found)
            kinds = np.zeros(len(seen), np.uint32)
            kinds[runs.asked_contexts(seen)] = found[2]
            known = seen[runs.entry[0]]
            by_frequency = (known + 0.5) / (total + 0.5 * (distinct + 1))
            best = by_frequency.copy()
            for k in range(1, depth + 1):
                at, context = runs.contexts(seen, k)
                state = kinds[context] > 0
                at, context = at[state], context[state]
                best[at] = (seen[runs.entry[k, at]] + kinds[context] * best[at]) / (seen[context].astype(float) + kinds[context])
            scored = runs.place > 0
            sums = [np.add.reduceat(np.where(scored, values, 0), runs.at[:-1]) for values in (np.log10(by_frequency), np.log10(best), (known > 0).astype(np.int64))]
            size = np.diff(runs.at) - 1
            columns = [part.column(0), pa.array(size), pa.array(sums[2]), pa.array(np.full(len(size), total)), pa.array(sums[0]), pa.array(sums[1])]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def by_block(*answers: DataFrame) -> DataFrame:
        together = rows.mapInArrow(pack, "block long, part int, found binary")
        for number, some in enumerate(answers):
            together = together.union(some.withColumn("part", F.col("part") + number * parts))
        # Sorted, so that a task holds one block at a time, its documents before the answers to it.
        return together.repartition("block").sortWithinPartitions("block", "part")

    with shuffles_freed(docs.sparkSession):
        short = stored(_answers(rows.mapInArrow(ask_short, ask_schema), [np.uint32], lambda n: n), "suffix_tree")
        long = stored(_answers(by_block(short).mapInArrow(ask_long, ask_schema), [np.uint32], lambda n: n), "suffix_tree")
        states = _answers(by_block(short, long).mapInArrow(ask_states, ask_schema), [np.float32, np.float32], lambda gain, kinds: np.where(gain > 1e-3, np.rint(kinds), 0))
        states = stored(states, "suffix_tree")
    return by_block(short, long, states).mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a tree learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(spark.read.parquet(table_path(tables_dir, "documents")), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
