"""Shards chosen by descending a weighted tree of regions, racks and shards.

At each level every child makes a draw from a hash of the document's id and the
child's own name, divided by the child's weight, and the least draw wins. A child
wins in proportion to its weight, and its draws don't depend on its siblings. When
a shard's weight changes, so do those of its rack and region: documents move only
between these and their siblings, and the rest of the tree stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.llm.fitting import stored
from wordmill.sources.storage import table_path


class Shard(NamedTuple):
    """A leaf of the tree. ``number`` is unique in the tree, ``rack`` in its region."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> list[Shard]:
    """Equal shards, numbered from 0: ``shards`` in each of ``racks`` racks in each of ``regions`` regions."""
    places = [(region, rack) for region in range(regions) for rack in range(racks) for _ in range(shards)]
    return [Shard(f"region {region}", f"rack {rack}", number) for number, (region, rack) in enumerate(places)]


def with_new_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own, so that documents move only into that shard.

    A shard added to an existing rack would draw documents to its neighbours too.
    """
    number = max((shard.number for shard in tree), default=-1) + 1
    return [*tree, Shard(f"region of shard {number}", "rack 0", number, weight)]


def _children(tree: Sequence[Shard]) -> Column:
    """For each inner node, its children as (name, weight, node); a leaf's node is its shard number."""
    nodes: list[dict[str, list]] = [{}]
    for shard in tree:
        if not shard.weight > 0:
            continue
        path, at = "", 0
        for name in (shard.region, shard.rack):
            path += f"/{name}"
            if path not in nodes[at]:
                nodes[at][path] = [0.0, len(nodes)]
                nodes.append({})
            nodes[at][path][0] += shard.weight
            at = nodes[at][path][1]
        nodes[at][f"{path}/{shard.number}"] = [shard.weight, shard.number]
    if not nodes[0]:
        raise ValueError("a tree needs at least one shard with a weight above 0")
    entry = lambda name, weight, node: F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), F.lit(node).alias("node"))
    return F.array(*(F.array(*(entry(name, *child) for name, child in node.items())) for node in nodes))


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to; it depends on the key and the tree only.

    Equal keys share a shard. All null keys count as one key.
    """
    children, node = _children(tree), F.lit(0)

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node"))

    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.get(children, node), draw))["node"]
    return node


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], later_tree: Sequence[Shard] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``later_shard``.

    ``size`` is the text's bytes plus 1; a null text has none and counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps, in the order in which
    they were read; repeated rows have a slot each. ``later_shard`` is the shard in
    ``later_tree``, or null without one. Texts are read once and never shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    later = F.lit(None).cast("int") if later_tree is None else shard_of(F.col(id_col), later_tree)
    # Stored, so that every later step sees the same order of rows.
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of(F.col(id_col), tree).alias("shard"),
            later.alias("later_shard"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "hash_tree",
    )
    # A group is one shard's share of one task's rows, so that no shard is numbered in one place.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = rows.groupBy("shard", "part").count()
    shares = shares.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place"))
    return rows.withColumn("within", within).join(shares, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"), "later_shard"
    )


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str, files: int = 1, id_col: str = "doc_id") -> None:
    """Write whole rows as Parquet, ``files`` files to a folder ``shard=<number>``; the row is in column ``document``."""
    rows = docs.select(shard_of(F.col(id_col), tree).alias("shard"), F.struct("*").alias("document"))
    part = F.pmod(F.xxhash64("document"), F.lit(files))
    rows.repartition(files * len(tree), "shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 16 shards, and show where they would be with one shard more."""
    tree = even_tree()
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    placed = assign_shards(docs, tree, with_new_shard(tree))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", F.col("later_shard").alias("grown_shard")
    )
