"""Record-level operators: identity, decoding, routing, projection, encoding.

All of them accept batch and streaming DataFrames. ``distinct_records`` is the
only one that keeps state on a stream (the ids it has seen); the rest are
narrow, so they fuse into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import decode_utf8
from wordmill.schemas import MODEL_TOPIC, ONLINE_TOPIC, RECORD_ID

BRANCH_MODEL = "model"
BRANCH_ONLINE = "online"
BRANCH_IGNORED = "ignored"


def distinct_records(df: DataFrame, keys: tuple[str, ...] | list[str] = RECORD_ID) -> DataFrame:
    """One row per record id: replayed copies collapse to one.

    Copies with the same id are exact, so project to the id and the columns
    the caller needs before calling this. In batch the frame is then made
    distinct on all its columns: a hash aggregate with a map-side combine,
    keyed by the (nearly unique) id plus payload, so a hot value cannot skew
    it; keeping one row per id instead would force a sort-based aggregate for
    binary and string payloads. On a stream only the ids are kept, in the
    state store (use the RocksDB provider at scale).
    """
    if df.isStreaming:
        return df.dropDuplicates(list(keys))
    return df.distinct()


def decode_records(df: DataFrame) -> DataFrame:
    """topic, partition, offset and the key and value decoded as UTF-8 text."""
    return df.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def branch_of(topic: Column) -> Column:
    """Which branch of the online consumer a record takes, by exact topic."""
    return (
        F.when(topic == F.lit(MODEL_TOPIC), F.lit(BRANCH_MODEL))
        .when(topic == F.lit(ONLINE_TOPIC), F.lit(BRANCH_ONLINE))
        .otherwise(F.lit(BRANCH_IGNORED))
    )


def topic_route(df: DataFrame, topic: str) -> DataFrame:
    """Records of exactly ``topic``; a frame without a topic column routes nothing."""
    if "topic" not in df.columns:
        return df.where(F.lit(False))
    return df.where(F.col("topic") == F.lit(topic))


def with_branch(df: DataFrame) -> DataFrame:
    """Add the routing branch ('model', 'online' or 'ignored') of each record."""
    topic = F.col("topic") if "topic" in df.columns else F.lit(None).cast("string")
    return df.withColumn("branch", branch_of(topic))


def value_projection(df: DataFrame, col: str = "value", alias: str = "message") -> DataFrame:
    """Keep the non-null payload only, named ``alias``."""
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias))


def record_encode(df: DataFrame, col: str = "message", key_col: str = "key") -> DataFrame:
    """Publisher output: the message as the record value, keyed by ``key_col``.

    The key is taken from ``key_col`` when the frame has that column and is
    null otherwise, as for every message the word-model jobs publish.
    """
    key = F.col(key_col).cast("string") if key_col in df.columns else F.lit(None).cast("string")
    return df.select(key.alias("key"), F.col(col).cast("string").alias("value"))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over exactly ``partitions`` partitions.

    Placement ignores every column, so a hot value is spread like any other.
    """
    return df.repartition(int(partitions))


def stream_union(*frames: DataFrame) -> DataFrame:
    """Concatenate record streams (UNION ALL); rows are never matched."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def topic_values(df: DataFrame, topic: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records of exactly ``topic`` with a non-null value, decoded.

    Columns: partition, offset, the ``extra`` columns and value (text). The
    filters reach the Parquet scan; the id shuffle carries only these columns.
    """
    cols = ["partition", "offset", *extra, "value"]
    kept = df.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull()).select(*cols)
    return distinct_records(kept, ("partition", "offset")).withColumn("value", decode_utf8("value"))
