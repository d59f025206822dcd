"""Offset ranges in which two dumps of the same topics differ.

Payloads never leave the task that reads them: each record becomes a digest, and
one aggregation by offset brings the digests of both dumps together. Runs of
differing offsets are separated by the offsets that agree, so a run is named by the
number of agreeing offsets before it. These are counted by blocks of offsets, so
that no task has to hold a whole topic partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.ordered import DEFAULT_BLOCK_SIZE

_ID = ["topic", "partition", "offset"]


def _digest(part: int) -> Column:
    """60 bits of the SHA-256 digest of everything a record holds besides its id."""
    fields = (F.unix_micros("timestamp").cast("string"), F.col("timestamp_type").cast("string"), F.hex("key"), F.hex("value"))
    # No field has a comma or a minus sign alone, so different records are written differently.
    written = F.concat_ws(",", *(F.coalesce(field, F.lit("-")) for field in fields))
    return F.conv(F.substring(F.sha2(written, 256), 1 + 15 * part, 15), 16, 10).cast("long")


def record_differences(first: DataFrame, later: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per longest run of offsets at which two record tables differ.

    Columns: topic, partition, first_offset, last_offset, and how many offsets are
    ``only_first``, ``only_later`` or ``changed``. Records agree if timestamp, its
    type, key and value are equal, null only to null. Offsets that neither table
    has don't end a run. Copies of a record count once.
    """
    marked = [df.select(*_ID, F.lit(number).alias("dump"), _digest(0).alias("a"), _digest(1).alias("b")) for number, df in enumerate((first, later))]
    of = lambda dump, name: F.max(F.when(F.col("dump") == dump, F.col(name)))
    sides = marked[0].unionByName(marked[1]).groupBy(*_ID).agg(*(of(dump, name).alias(f"{name}{dump}") for dump in (0, 1) for name in "ab"))
    agree = F.coalesce((F.col("a0") == F.col("a1")) & (F.col("b0") == F.col("b1")), F.lit(False))
    rows = sides.select(
        *_ID,
        F.expr(f"`offset` div {int(block_size)}").alias("block"),
        agree.cast("long").alias("agrees"),
        F.isnull("a1").cast("long").alias("only_first"),
        F.isnull("a0").cast("long").alias("only_later"),
    )
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("topic", "partition", "block").agg(F.sum("agrees").alias("agreed"))
    blocks = blocks.select("topic", "partition", "block", F.coalesce(F.sum("agreed").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    numbered = rows.withColumn("within", F.sum("agrees").over(within)).where("agrees = 0").join(blocks, ["topic", "partition", "block"])
    runs = numbered.groupBy("topic", "partition", (F.col("before") + F.col("within")).alias("run")).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("only_first").alias("only_first"),
        F.sum("only_later").alias("only_later"),
        F.sum(1 - F.col("only_first") - F.col("only_later")).alias("changed"),
    )
    return runs.drop("run")
