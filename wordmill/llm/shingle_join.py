"""Near-duplicate documents: an exact Jaccard join on sets of word shingles.

Two sets with Jaccard similarity of at least ``t`` differ in at most
``(1 - t) / (1 + t)`` of their joint size. All shingles are hashed into one
segment more than that, by bands of set size, so at least one segment of two
similar sets is equal, and equal segments are found by hash. What a set indexes
is the cheapest choice that keeps this certain:

* its occupied segments, when there are enough of them (nearly always);
* otherwise also each of its segments with one shingle left out, which finds
  segments that differ in a single shingle;
* for the few sets where even that is too little, empty segments too.

Documents with equal sets count as one. Candidates are compared by their whole
sets. First each set is compared with the set it shares most segments with, which
joins most groups of copies. Sets that share a segment but are still apart are
then compared, after a bound from coarse counts of their shingles has ruled most
pairs out: first each with the nearest set of another component, and last, for
what is apart even then, all that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm.components import components
from wordmill.llm.fitting import stored
from wordmill.llm.suffix_tree import from_planes, planes
from wordmill.llm.words import grams, mix, slices, word_hashes
from wordmill.sources.storage import table_path

SHINGLE_WORDS = 5

#: Similarity from which two documents are linked, in percent.
PERCENT = 80

#: Signatures a task gathers before it sends them off, and parts of each partition they are dealt to.
SIGNATURES_AT_ONCE = 1 << 21
PARTS = 4

#: Bytes of a shingle's hash that move when two sets are compared. Of two sets with ``m`` shingles
#: each, about ``m**2 / 2**40`` different ones then look equal: one in 7 million pairs with 400 shingles.
MOVED_BYTES = 5

#: Coarse counts per set, for the bound on how much two sets differ.
BINS = 256

#: Bits of the summary of ids that tells which texts may be needed: at most 16 MB for every executor.
SUMMARY_BITS = 1 << 27

#: Sets that share a signature: up to here compared many groups at a time, beyond it set by set.
SMALL_GROUP = 100


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their n + 1 offsets."""
    shingles, at = grams(*word_hashes(texts), SHINGLE_WORDS)
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((shingles, doc)) if len(at) > 2 else np.argsort(shingles)
    shingles = shingles[order]
    first = np.ones(len(shingles), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    return shingles[first], np.concatenate([[0], np.cumsum(first)])[at]


def set_names(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 63-bit name for each set, from its content alone; equal sets have equal names."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    return (mix((total[at[1:]] - total[at[:-1]]) ^ np.diff(at).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def packed(shingles: np.ndarray) -> bytes:
    """The first ``MOVED_BYTES`` bytes of each hash."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :MOVED_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    hashes = np.zeros((len(data) // MOVED_BYTES, 8), np.uint8)
    hashes[:, :MOVED_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, MOVED_BYTES)
    return hashes.view(">u8").ravel().astype(np.uint64)


def size_bands(largest: int, percent: int = PERCENT) -> np.ndarray:
    """First size of each band. A set and one similar to it are in the same band or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // percent + 1))
    return np.array(starts, np.int64)


def signatures(shingles: np.ndarray, at: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """(signature, set) pairs; similar sets share at least one signature."""
    sizes = np.diff(at)
    bands = size_bands(int(sizes.max(initial=1)) + 1, percent)
    own = np.searchsorted(bands, sizes, side="right") - 1
    spread = mix(shingles + np.uint64(1))
    found, sets = [], []
    # A set looks for smaller ones in the band below, and for the others in its own.
    for below in (0, 1):
        band = own - below
        used = (sizes > 0) & (band >= 0)
        top = bands[np.minimum(band + 1, len(bands) - 1)] - 1
        # The smaller set has at most `top` shingles, the larger one 100 / percent times as many.
        differ = top * (100 - percent) // percent
        counts = np.where(used, differ + 1 + differ // 16 + (differ > 1), 0)
        first = np.concatenate([[0], np.cumsum(counts)])
        doc = np.repeat(np.arange(len(sizes)), np.where(used, sizes, 0))
        inside = np.repeat(used, sizes)
        place = first[doc] + ((shingles[inside] >> np.uint64(24)) % counts[doc].astype(np.uint64)).astype(np.int64)
        value = np.zeros(first[-1], np.uint64)
        np.add.at(value, place, spread[inside])
        held = np.bincount(place, minlength=first[-1])
        owner = np.repeat(np.arange(len(sizes)), counts)
        salt = mix((np.arange(first[-1]) - first[owner]).astype(np.uint64) * np.uint64(1024) + band[owner].astype(np.uint64))
        occupied = np.bincount(owner[held > 0], minlength=len(sizes))
        weight = occupied + np.bincount(owner[held > 1], minlength=len(sizes))
        thin = occupied <= differ
        shown = (held > 0) | (thin & (weight <= differ))[owner]
        found.append(mix(value[shown] ^ salt[shown]))
        sets.append(owner[shown])
        without = thin[doc] & (held[place] > 1)
        if without.any():
            found.append(mix((value[place[without]] - spread[inside][without]) ^ salt[place[without]]))
            sets.append(doc[without])
    return np.concatenate(found), np.concatenate(sets)


def _named_sets(docs: DataFrame) -> DataFrame:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                shingles, at = shingle_sets(part.column(1))
                yield pa.record_batch([part.column(0), pa.array(set_names(shingles, at)), pa.array(np.diff(at))], ["doc_id", "node", "n_shingles"])

    return docs.mapInArrow(name, "doc_id long, node long, n_shingles long")


def _candidates(docs: DataFrame, percent: int) -> DataFrame:
    """Sets that share signatures. ``part`` null: ``b`` shares ``n`` signatures with ``a``, the least
    set of a group. Else ``b`` belongs to group ``part`` of sets that share one."""
    parts = _parts(docs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, nodes, held = [], [], 0

        def dealt() -> pa.RecordBatch:
            value, node = np.concatenate(values), np.concatenate(nodes)
            part = (value >> np.uint64(32)) % np.uint64(parts)
            order = np.lexsort((value, part))
            value, node = value[order], node[order]
            cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            # In ascending order only short differences move. 48 bits suffice, since sets that meet are compared.
            steps = [planes(np.diff(value[a:b] >> np.uint64(16), prepend=np.uint64(0))) for a, b in zip(cuts[:-1], cuts[1:])]
            names = [node[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            return pa.record_batch([pa.array(np.arange(parts, dtype=np.int32)), pa.array(steps, pa.binary()), pa.array(names, pa.binary())], ["part", "signatures", "nodes"])

        for batch in batches:
            for start, end in slices(batch.column(0)):
                shingles, at = shingle_sets(batch.column(0)[start:end])
                name = set_names(shingles, at)
                value, owner = signatures(shingles, at, percent)
                values.append(value)
                nodes.append(name[owner])
                held += len(value)
                if held >= SIGNATURES_AT_ONCE:
                    yield dealt()
                    values, nodes, held = [], [], 0
        if held:
            yield dealt()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in batches:
            values += [np.cumsum(from_planes(blob.as_buffer(), np.uint64)) for blob in batch.column(1)]
            nodes += [np.frombuffer(blob.as_buffer(), np.int64) for blob in batch.column(2) if len(blob.as_buffer())]
        value, node = np.concatenate(values), np.concatenate(nodes)
        del values, nodes
        order = np.argsort(value)
        value = value[order]
        shared = np.zeros(len(value), bool)
        same = value[1:] == value[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        value, node = value[shared], node[order[shared]]
        order = np.lexsort((node, value))
        value, node = value[order], node[order]
        fresh = np.ones(len(value), bool)
        fresh[1:] = (value[1:] != value[:-1]) | (node[1:] != node[:-1])
        value, node = value[fresh], node[fresh]
        heads = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.empty(0, np.int64)
        sizes = np.diff(np.concatenate([heads, [len(value)]]))
        centre = np.repeat(node[heads], sizes)
        other = centre != node
        pairs, times = np.unique(np.stack([centre[other], node[other]], axis=1), axis=0, return_counts=True) if other.any() else (np.empty((0, 2), np.int64), np.empty(0, np.int64))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(node.astype(np.uint64)))])
        group = (total[heads + sizes] - total[heads]).view(np.int64)
        _, once = np.unique(group, return_index=True)
        once = once[sizes[once] > 1]
        take = np.repeat(heads[once], sizes[once]) + np.arange(sizes[once].sum()) - np.repeat(np.cumsum(sizes[once]) - sizes[once], sizes[once])
        for start in range(0, len(pairs), 100_000):
            some = pairs[start : start + 100_000]
            yield pa.record_batch(
                [pa.nulls(len(some), pa.int64()), pa.array(some[:, 0]), pa.array(some[:, 1]), pa.array(times[start : start + 100_000])],
                ["part", "a", "b", "n"],
            )
        named = np.repeat(group[once], sizes[once])
        for start in range(0, len(take), 100_000):
            some = node[take[start : start + 100_000]]
            yield pa.record_batch(
                [pa.array(named[start : start + 100_000]), pa.nulls(len(some), pa.int64()), pa.array(some), pa.nulls(len(some), pa.int64())],
                ["part", "a", "b", "n"],
            )

    dealt = docs.select("text").mapInArrow(sign, "part int, signatures binary, nodes binary")
    return dealt.repartition("part").mapInArrow(meet, "part long, a long, b long, n long")


def _may_have(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    A bit for each hash of an id tells them apart before texts move for a join.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SUMMARY_BITS))
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marked = docs.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket")
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = unpacked(left.as_buffer()), unpacked(right.as_buffer())
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Only the sets that are needed move.
    pairs = stored(pairs, "near_duplicates")
    needed = stored(pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct(), "near_duplicates")
    sets = sets.join(needed, "node", "left_semi")
    given = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_shingles"))
    joined = pairs.join(given("b"), "b").join(given("a"), "a").select("a", "b", "a_shingles", "b_shingles")
    return joined.mapInArrow(compare, "a long, b long")


def _may_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that a bound from coarse counts of their shingles leaves open."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16) for k in (3, 4))
            apart = np.abs(left - right).sum(axis=1, dtype=np.int64)
            close = apart * (100 + percent) <= (100 - percent) * batch.column(2).to_numpy()
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(close))

    given = lambda side: sets.select(F.col("node").alias(side), F.col("counts").alias(f"{side}_counts"), F.col("n_shingles").alias(f"{side}_size"))
    joined = pairs.join(given("b"), "b").join(given("a"), "a")
    return joined.select("a", "b", F.col("a_size") + F.col("b_size"), "a_counts", "b_counts").mapInArrow(bound, "a long, b long")


def _still_apart(groups: DataFrame, sets: DataFrame, found: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of sets that share a signature, are in different components, and may be similar.

    With ``nearest``, only enough of them to join what may belong together.
    """
    rows = groups.join(found, groups["b"] == found["node"], "left").select("part", F.col("b").alias("node"), F.coalesce("component", "b").alias("component"))
    mixed = rows.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("part")
    rows = rows.join(mixed, "part").distinct().join(sets.select("node", "counts", "n_shingles"), "node")

    def pair(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([("part", "ascending"), ("n_shingles", "ascending"), ("node", "ascending")])
        part, node, component, size = (groups[name].to_numpy() for name in ("part", "node", "component", "n_shingles"))
        counts = np.frombuffer(b"".join(groups["counts"].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
        # Sums of eight counts each rule out most pairs at an eighth of the cost.
        counts = counts.reshape(len(node), -1, 8).sum(axis=2, dtype=np.int16), counts
        heads = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        widths = np.diff(np.concatenate([heads, [len(part)]]))
        # Where sizes stop being close enough, within each group.
        rank = np.repeat(np.arange(len(heads)), widths) * (int(size.max()) * 2 + 1)
        ends = np.searchsorted(rank + size, rank + size * 100 // percent, side="right")
        found = list(_close_pairs(np.flatnonzero(np.repeat(widths <= SMALL_GROUP, widths)), ends, component, size, counts, percent, nearest))
        for head, width in zip(heads[widths > SMALL_GROUP], widths[widths > SMALL_GROUP]):
            joined = component.copy()
            for k in range(head, head + width):
                for left, right in _close_pairs(np.array([k]), ends, joined, size, counts, percent, nearest):
                    found.append((left, right))
                    if nearest and len(right):
                        own = joined[head : head + width]
                        own[own == joined[right[0]]] = joined[k]
        left, right = (node[np.concatenate([np.empty(0, np.int64), *side])] for side in (zip(*found) if found else ((), ())))
        return pa.table({"a": np.minimum(left, right), "b": np.maximum(left, right)})

    # Most groups are small; many of them are handled at a time.
    return rows.groupBy(F.pmod(F.xxhash64("part"), F.lit(_parts(rows)))).applyInArrow(pair, "a long, b long").distinct()


def _close_pairs(rows, ends, component, size, counts, percent, nearest) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of each row with the rows after it, up to its end, that a bound from ``counts`` can't tell apart.

    With ``nearest``, only the closest for each row.
    """
    many = ends[rows] - rows - 1
    for some in np.split(rows, np.searchsorted(np.cumsum(many), np.arange(1 << 17, many.sum(), 1 << 17))):
        many = ends[some] - some - 1
        left = np.repeat(some, many)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many)
        open_pairs = component[left] != component[right]
        left, right = left[open_pairs], right[open_pairs]
        for bins in counts:
            apart = np.abs(bins[left] - bins[right]).sum(axis=1, dtype=np.int64)
            close = apart * (100 + percent) <= (100 - percent) * (size[left] + size[right])
            left, right, apart = left[close], right[close], apart[close]
        if nearest and len(left):
            order = np.lexsort((apart, left))
            first = order[np.concatenate([[True], left[order][1:] != left[order][:-1]])]
            left, right = left[first], right[first]
        if len(left):
            yield left, right


def _parts(df: DataFrame) -> int:
    return PARTS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the least id it is linked with.

    A text under five words is one shingle; a text without words has none and
    stands alone. A row with a null id belongs to the component of documents with
    the same set, and is not compared with others; it never names a component with
    another id in it.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = stored(_named_sets(docs), "near_duplicates")
    candidates = stored(_candidates(docs, percent), "near_duplicates")
    pairs = candidates.where("part IS NULL").groupBy("a", "b").agg(F.sum("n").alias("n"))
    involved = candidates.select(F.col("a").alias("node")).union(candidates.select(F.col("b").alias("node"))).where("node IS NOT NULL").distinct()
    carriers = stored(named.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(involved, "node"), "near_duplicates")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                shingles, at = shingle_sets(part.column(1))
                # An id that is repeated with another text must not lend that text its set's name.
                own = pa.array(set_names(shingles, at) == part.column(0).to_numpy())
                doc = np.repeat(np.arange(len(part)), np.diff(at))
                bins = doc * BINS + (shingles & np.uint64(BINS - 1)).astype(np.int64)
                counts = np.minimum(np.bincount(bins, minlength=len(part) * BINS), 255).astype(np.uint8).reshape(-1, BINS)
                blobs = pa.array([packed(shingles[a:b]) for a, b in zip(at[:-1], at[1:])], pa.binary())
                yield pa.record_batch([part.column(0), pa.array(np.diff(at)), blobs, pa.array([row.tobytes() for row in counts], pa.binary())], ["node", "n_shingles", "shingles", "counts"]).filter(own)

    texts = _may_have(docs, carriers).join(carriers, "doc_id")
    sets = stored(texts.select("node", "text").mapInArrow(whole, "node long, n_shingles long, shingles binary, counts binary"), "near_duplicates")

    best = Window.partitionBy("b").orderBy(F.desc("n"), "a")
    closest = pairs.withColumn("rank", F.row_number().over(best)).where("rank = 1").select("a", "b")
    first = stored(_linked(_may_link(closest, sets, percent), sets, percent), "near_duplicates")
    links, groups = first, candidates.where("part IS NOT NULL").select("part", "b").distinct()
    for nearest in (True, False):
        more = _still_apart(groups, sets, components(links), percent, nearest)
        links = links.union(stored(_linked(more, sets, percent), "near_duplicates"))
    found = components(links)

    own = named.withColumn("alone", F.col("n_shingles") == 0).join(found, "node", "left")
    own = own.select("doc_id", "n_shingles", "alone", F.coalesce("component", "node").alias("component"))
    least = own.where("NOT alone").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return own.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are copies of each other but for small changes."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
