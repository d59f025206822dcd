"""Scans in offset order within each topic partition, split into offset blocks.

A topic partition can hold a large share of all records, so a window over a
whole partition would put it in one task. These operators cut each partition
into blocks of ``block_size`` consecutive offsets, scan every block within one
task, and carry what a block needs from earlier blocks (a running maximum, the
next block's first offset) through a small per-block table. The big side is
shuffled once, by (partition keys, block); the dedupe, the window and the join
with the per-block table all reuse that partitioning. The number of tasks follows
the number of rows, so a task needs no more memory when the input grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16

#: Rows that a task scans on average.
ROWS_PER_TASK = 1 << 18


def _with_block(df: DataFrame, block_size: int) -> DataFrame:
    return df.withColumn("block", F.expr(f"`offset` div {int(block_size)}"))


def _tasks(df: DataFrame) -> int:
    """How many tasks scan ``df``.

    Offsets take so few bytes once compressed that Spark, left to itself, would
    bring many millions of rows together in one task.
    """
    return df.count() // ROWS_PER_TASK + 1


def _blocked(df: DataFrame, keys: list[str], block_size: int, tasks: int) -> DataFrame:
    """Distinct rows, hash-partitioned by (keys, block) for the per-block scans."""
    return _with_block(df, block_size).repartition(tasks, *keys, "block").distinct()


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def late_records(
    df: DataFrame, keys: list[str], block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Records whose timestamp is earlier than that of a record with a lower offset.

    Input: ``keys`` (for example table, topic, partition), offset, timestamp;
    repeated rows are allowed. Output: keys, offset, timestamp and lateness_us,
    the greatest earlier timestamp minus the record's own, for rows where it is
    positive.
    """
    tasks = _tasks(df)
    rows = _blocked(df.select(*keys, "offset", "timestamp"), keys, block_size, tasks)
    # A maximum ignores copies, so the block summary reads the raw rows and
    # combines them map-side down to one row per block.
    raw = _with_block(df.select(*keys, "offset", "timestamp"), block_size)
    per_block = raw.groupBy(*keys, "block").agg(F.max("timestamp").alias("block_max"))
    before_block = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "block", F.max("block_max").over(before_block).alias("carry"))
    # Partitioned like the rows, so that the join leaves these where they are.
    carry = carry.repartition(tasks, *keys, "block")
    before_row = Window.partitionBy(*keys, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("inner_max", F.max("timestamp").over(before_row))
    joined = scanned.join(carry, [*keys, "block"], "left")
    prior = F.greatest(F.col("inner_max"), F.col("carry"))
    lateness = micros(prior) - micros(F.col("timestamp"))
    return (
        joined.select(*keys, "offset", "timestamp", lateness.alias("lateness_us"))
        .where(F.col("lateness_us") > 0)
    )


def offset_gaps(df: DataFrame, keys: list[str], block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Maximal runs of absent offsets between each partition's least and greatest offset.

    Input: ``keys`` and offset (repeated rows allowed). Output: keys,
    gap_start, gap_end, size.
    """
    rows = _blocked(df.select(*keys, "offset"), keys, block_size, _tasks(df))
    in_block = Window.partitionBy(*keys, "block").orderBy("offset")
    inner = (
        rows.withColumn("next_offset", F.lead("offset").over(in_block))
        .where(F.col("next_offset") > F.col("offset") + 1)
        .select(*keys, (F.col("offset") + 1).alias("gap_start"), (F.col("next_offset") - 1).alias("gap_end"))
    )
    raw = _with_block(df.select(*keys, "offset"), block_size)
    bounds = raw.groupBy(*keys, "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    next_block = Window.partitionBy(*keys).orderBy("block")
    across = (
        bounds.withColumn("next_lo", F.lead("lo").over(next_block))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select(*keys, (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(across)
    return gaps.withColumn("size", F.col("gap_end") - F.col("gap_start") + 1)
