"""Versioned tables on plain Parquet, without deleting anything.

``write_snapshot`` replaces a table as a whole: it writes a new version folder
and readers pick the newest complete one (marked by ``_SUCCESS``). A rerun that
writes the same rows leaves the same table. Older versions stay until an
operator prunes them.

``append_changes`` / ``read_merged`` implement an upsert-by-key table as an
append-only change log merged on read. It suits values that only grow (running
counts), where the merge is a max: replaying a change set appends a duplicate
that the merge absorbs, so a replayed micro-batch leaves the table unchanged.
``compact_changes`` folds the log into a snapshot now and then, so a read
touches one snapshot plus the change sets written after it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.sources.storage import list_children

_VERSION_PREFIX = "version="


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the new current version of the table; return its folder."""
    seconds, nanoseconds = divmod(time.time_ns(), 1_000_000_000)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"{nanoseconds:09d}"
    folder = f"{table_dir.rstrip('/')}/{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version, or None if there is none."""
    base = table_dir.rstrip("/")
    for name in reversed(list_children(spark, base)):
        if name.startswith(_VERSION_PREFIX) and "_SUCCESS" in list_children(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def read_snapshot(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The table's current version, or None when it has never been written."""
    folder = latest_snapshot(spark, table_dir)
    if folder is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def append_changes(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Append one change set to a change log, in the folder of its batch id.

    Change sets live in ``<log>/batch_id=<n>/``, so readers prune the batches a
    snapshot already holds. A replayed batch appends to its own folder again.
    """
    df.write.mode("append").parquet(f"{log_dir.rstrip('/')}/batch_id={int(batch_id)}")


def _snapshot_dir(log_dir: str) -> str:
    return f"{log_dir.rstrip('/')}_snapshots"


def _latest_compaction(spark: SparkSession, log_dir: str) -> tuple[int, str] | None:
    best = None
    base = _snapshot_dir(log_dir)
    for name in list_children(spark, base):
        if not name.startswith("upto="):
            continue
        upto = int(name[len("upto="):].split("-")[0])
        folder = f"{base}/{name}"
        if (best is None or upto > best[0]) and "_SUCCESS" in list_children(spark, folder):
            best = (upto, folder)
    return best


def _merge(frame: DataFrame, keys: list[str], value: str) -> DataFrame:
    return frame.groupBy(*keys).agg(F.max(value).alias(value))


def _merged_sources(spark: SparkSession, log_dir: str, keys: list[str], value: str, upto: int | None = None):
    snap = _latest_compaction(spark, log_dir)
    log = spark.read.parquet(log_dir).select(*keys, value, "batch_id")
    if snap is not None:
        log = log.where(F.col("batch_id") > F.lit(snap[0]))
    if upto is not None:
        log = log.where(F.col("batch_id") <= F.lit(int(upto)))
    frame = log.select(*keys, value)
    if snap is not None:
        frame = spark.read.parquet(snap[1]).select(*keys, value).unionByName(frame)
    return frame


def read_merged(spark: SparkSession, log_dir: str, keys: list[str], value: str) -> DataFrame:
    """Current table of a max-merged change log: one row per key, greatest value.

    Reads the newest compaction plus the change sets after it only.
    """
    return _merge(_merged_sources(spark, log_dir, keys, value), keys, value)


def compact_changes(spark: SparkSession, log_dir: str, keys: list[str], value: str, upto: int) -> str:
    """Fold the change log up to batch ``upto`` into a new snapshot; return its folder.

    Idempotent: compacting the same batches again writes an equal snapshot.
    Change sets are kept (nothing is deleted); readers skip the folded ones.
    """
    merged = _merge(_merged_sources(spark, log_dir, keys, value, upto), keys, value)
    folder = f"{_snapshot_dir(log_dir)}/upto={int(upto)}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(folder)
    return folder
