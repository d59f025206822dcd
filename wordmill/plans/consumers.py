"""Consumer groups: committed positions, regressions and lag from the commit log.

The current position of a (group, topic, partition) is its latest commit: the
greatest committed_at, ties going to the largest committed_offset, with a null
(deleted) offset counting lowest. ``max`` over a struct ordered that way is a
partial aggregate, so a partition with many commits is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators.sizing import broadcast_if_small
from wordmill.schemas import (
    COMMITS_TABLE,
    LATER_ONLINE_TABLE,
    MODEL_GROUP,
    MODEL_TABLE,
    MODEL_TOPIC,
    OFFLINE_GROUP,
    OFFLINE_TABLE,
    OFFLINE_TOPIC,
    ONLINE_GROUP,
    ONLINE_TABLE,
    ONLINE_TOPIC,
)
from wordmill.sources.storage import run_folder, table_path
from wordmill.sources.tables import read_snapshot, write_snapshot
from wordmill.sources.topics import read_commits, read_records

POSITION_KEYS = ["group_id", "topic", "partition"]

# Offsets counted together when measuring lag.
LAG_BLOCK = 1 << 18

# Which dump holds each consumed topic.
TOPIC_DUMPS = {ONLINE_TOPIC: ONLINE_TABLE, OFFLINE_TOPIC: OFFLINE_TABLE, MODEL_TOPIC: MODEL_TABLE}


def _commit_order(at: Column, offset: Column) -> Column:
    """Sort key of a commit: time, then offset with null lowest."""
    return F.struct(at.alias("at"), offset.isNotNull().alias("has_offset"), offset.alias("offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Winning commit and commit count per (group_id, topic, partition)."""
    best = commits.groupBy(*POSITION_KEYS).agg(
        F.max(_commit_order(F.col("committed_at"), F.col("committed_offset"))).alias("best"),
        F.count(F.lit(1)).alias("commits"),
    )
    return best.select(
        *POSITION_KEYS,
        F.col("best.offset").alias("committed_offset"),
        F.col("best.at").alias("committed_at"),
        "commits",
    )


def upsert_positions(spark: SparkSession, commits: DataFrame, table_dir: str) -> DataFrame:
    """Merge new commits into the positions table keyed by group, topic and partition.

    Winning commits are associative (the latest of the latest), so the merge is
    one aggregation over the current table and the new commits; the result is
    written as the table's new version and returned.
    """
    new = latest_commits(commits)
    current = read_snapshot(spark, table_dir)
    merged = new
    if current is not None:
        both = current.select(*new.columns).unionByName(new)
        merged = both.groupBy(*POSITION_KEYS).agg(
            F.max(_commit_order(F.col("committed_at"), F.col("committed_offset"))).alias("best"),
            F.sum("commits").cast("long").alias("commits"),
        ).select(
            *POSITION_KEYS,
            F.col("best.offset").alias("committed_offset"),
            F.col("best.at").alias("committed_at"),
            "commits",
        )
    write_snapshot(merged, table_dir)
    return read_snapshot(spark, table_dir)


def replace_positions(spark: SparkSession, commits: DataFrame, table_dir: str) -> DataFrame:
    """Set the positions of every group, topic and partition in a whole commit log.

    Their rows in the table are replaced and all others stay, so giving the same
    log again changes nothing. For commits that follow those already merged, use
    ``upsert_positions``.
    """
    new = latest_commits(commits)
    current = read_snapshot(spark, table_dir)
    if current is not None:
        new = new.unionByName(current.join(new, POSITION_KEYS, "left_anti").select(*new.columns))
    write_snapshot(new, table_dir)
    return read_snapshot(spark, table_dir)


def consumer_latest_commits(spark: SparkSession, tables_dir: str, positions_table: str | None = None) -> DataFrame:
    """Each group's current committed position per topic partition, kept as a table."""
    table = positions_table or f"{run_folder(spark, 'consumer_latest_commits')}/positions"
    return replace_positions(spark, read_commits(spark, table_path(tables_dir, COMMITS_TABLE)), table)


def consumer_commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a position backwards or deleted it.

    Exact duplicate rows count once. Within a (group, topic, partition) the
    commits are ordered by time, then offset (null first); the running maximum
    of earlier offsets is a window over the commit log of one partition.
    """
    commits = read_commits(spark, table_path(tables_dir, COMMITS_TABLE)).distinct()
    order = (
        Window.partitionBy(*POSITION_KEYS)
        .orderBy(F.col("committed_at"), F.col("committed_offset").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev = commits.withColumn("previous_max", F.max("committed_offset").over(order))
    kind = (
        F.when(F.col("committed_offset").isNull(), F.lit("deleted"))
        .when(F.col("committed_offset") < F.col("previous_max"), F.lit("backwards"))
    )
    return (
        with_prev.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(*POSITION_KEYS, "committed_at", "committed_offset", "previous_max", "kind")
    )


def group_positions(spark: SparkSession, tables_dir: str, group_id: str, topic: str) -> DataFrame:
    """Committed position per partition of one group and topic: (partition, position).

    A null winning offset (a deleted commit) yields a null position, which
    means "start at the earliest record".
    """
    commits = read_commits(spark, table_path(tables_dir, COMMITS_TABLE)).where(
        (F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic))
    )
    return latest_commits(commits).select("partition", F.col("committed_offset").alias("position"))


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's committed position.

    Partitions without a position, or with a null one, start at the earliest
    record. ``positions`` holds one row per partition, so it is broadcast after
    a size check and the records are not shuffled.
    """
    pos = broadcast_if_small(positions)
    joined = records.join(pos, "partition", "left")
    keep = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return joined.where(keep).drop("position")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group is behind the end of every partition of the topics it reads.

    For each (group, topic) in the commit log whose topic has a dump, and each
    partition of that dump: position (latest commit, else the least offset),
    end_offset (greatest offset + 1) and behind (distinct records at or above
    the position).

    Records are counted once per block of offsets. A group adds up the whole
    blocks above its position and looks at single records only in the block that
    holds it, so the work doesn't grow with records times groups, and no task
    gets a whole topic partition.
    """
    commits = read_commits(spark, table_path(tables_dir, COMMITS_TABLE)).where(
        F.col("topic").isin(list(TOPIC_DUMPS))
    )
    latest = latest_commits(commits).select(*POSITION_KEYS, "committed_offset")
    groups = commits.select("group_id", "topic").distinct()

    offsets = None
    for topic, table in TOPIC_DUMPS.items():
        recs = read_records(spark, table_path(tables_dir, table)).where(F.col("topic") == F.lit(topic))
        part = recs.select("topic", "partition", "offset").distinct()
        offsets = part if offsets is None else offsets.unionByName(part)
    offsets = offsets.withColumn("block", F.expr(f"`offset` div {LAG_BLOCK}"))

    blocks = offsets.groupBy("topic", "partition", "block").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )
    per_partition = blocks.groupBy("topic", "partition").agg(
        F.sum("records").alias("records"), F.min("min_offset").alias("min_offset"), F.max("max_offset").alias("max_offset")
    )
    committed = latest.where(F.col("committed_offset").isNotNull()).withColumn(
        "own_block", F.expr(f"committed_offset div {LAG_BLOCK}")
    )
    above = committed.join(blocks, ["topic", "partition"]).where(F.col("block") > F.col("own_block"))
    inside = committed.withColumnRenamed("own_block", "block").join(offsets, ["topic", "partition", "block"])
    inside = inside.where(F.col("offset") >= F.col("committed_offset")).withColumn("records", F.lit(1).cast("long"))
    behind_committed = (
        above.select(*POSITION_KEYS, "records")
        .unionByName(inside.select(*POSITION_KEYS, "records"))
        .groupBy(*POSITION_KEYS)
        .agg(F.sum("records").alias("behind_committed"))
    )
    # Every (group, topic) pair meets every partition of its topic's dump.
    grid = groups.join(per_partition, "topic")
    with_commit = grid.join(latest, POSITION_KEYS, "left").join(behind_committed, POSITION_KEYS, "left")
    behind = F.when(F.col("committed_offset").isNull(), F.col("records")).otherwise(
        F.coalesce(F.col("behind_committed"), F.lit(0))
    )
    return with_commit.select(
        *POSITION_KEYS,
        F.coalesce(F.col("committed_offset"), F.col("min_offset")).alias("position"),
        (F.col("max_offset") + 1).alias("end_offset"),
        behind.cast("long").alias("behind"),
    )


# The streams that restart together: group, topic and the dump that holds what the topic has now.
RESTARTED_STREAMS = (
    (ONLINE_GROUP, ONLINE_TOPIC, LATER_ONLINE_TABLE),
    (OFFLINE_GROUP, OFFLINE_TOPIC, OFFLINE_TABLE),
    (MODEL_GROUP, MODEL_TOPIC, MODEL_TABLE),
)


def restart_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each partition of the three input topics begins after a restart.

    That is the group's committed position, or the earliest record where there is
    none or where it has expired. ``expired`` counts the offsets between a position
    and the earliest record left: what was lost before it was read.
    """
    earliest = None
    for group_id, topic, table in RESTARTED_STREAMS:
        records = read_records(spark, table_path(tables_dir, table)).where(F.col("topic") == F.lit(topic))
        part = records.groupBy("topic", "partition").agg(F.min("offset").alias("earliest")).withColumn("group_id", F.lit(group_id))
        earliest = part if earliest is None else earliest.unionByName(part)
    commits = read_commits(spark, table_path(tables_dir, COMMITS_TABLE))
    positions = latest_commits(commits).select(*POSITION_KEYS, F.col("committed_offset").alias("position"))
    kept = F.col("position") >= F.col("earliest")
    return earliest.join(positions, POSITION_KEYS, "left").select(
        *POSITION_KEYS,
        F.when(kept, F.col("position")).otherwise(F.col("earliest")).alias("start_offset"),
        F.when(kept, F.lit("committed")).otherwise(F.lit("earliest")).alias("origin"),
        F.greatest(F.coalesce(F.col("earliest") - F.col("position"), F.lit(0)), F.lit(0)).cast("long").alias("expired"),
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ------

# Latest commit per (group_id, topic, partition) with its commit count, as a CTE.
LATEST_COMMITS_CTE_SQL = """latest AS (
  SELECT group_id, topic, "partition", committed_offset, committed_at, commits FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC NULLS LAST) AS rn,
              count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
    FROM consumer_offsets)
  WHERE rn = 1)"""

CONSUMER_LATEST_COMMITS_SQL = f"""WITH {LATEST_COMMITS_CTE_SQL}
SELECT group_id, topic, "partition", committed_offset, committed_at, commits FROM latest"""

CONSUMER_COMMIT_REGRESSIONS_SQL = """WITH commits AS (SELECT DISTINCT * FROM consumer_offsets),
scanned AS (
  SELECT *, max(committed_offset) OVER (
              PARTITION BY group_id, topic, "partition"
              ORDER BY committed_at, committed_offset NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM commits)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_max,
       CASE WHEN committed_offset IS NULL THEN 'deleted' ELSE 'backwards' END AS kind
FROM scanned WHERE committed_offset IS NULL OR committed_offset < previous_max"""

CONSUMER_LAG_SQL = f"""WITH {LATEST_COMMITS_CTE_SQL},
dumps AS (
  SELECT DISTINCT topic, "partition", "offset" FROM online_input WHERE topic = 'online.input'
  UNION ALL SELECT DISTINCT topic, "partition", "offset" FROM offline_input WHERE topic = 'offline.input'
  UNION ALL SELECT DISTINCT topic, "partition", "offset" FROM model_history WHERE topic = 'current.model'),
parts AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM dumps GROUP BY ALL),
groups AS (
  SELECT DISTINCT group_id, topic FROM consumer_offsets
  WHERE topic IN ('online.input', 'offline.input', 'current.model')),
positions AS (
  SELECT g.group_id, g.topic, p."partition", coalesce(l.committed_offset, p.lo) AS position,
         p.hi + 1 AS end_offset
  FROM groups g JOIN parts p ON g.topic = p.topic
  LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = g.topic AND l."partition" = p."partition")
SELECT q.group_id, q.topic, q."partition", q.position, q.end_offset,
       (SELECT count(*) FROM dumps d
        WHERE d.topic = q.topic AND d."partition" = q."partition" AND d."offset" >= q.position) AS behind
FROM positions q"""


RESTART_OFFSETS_SQL = f"""WITH {LATEST_COMMITS_CTE_SQL},
earliest AS (
  SELECT 'online-counter' AS group_id, topic, "partition", min("offset") AS lo
  FROM online_input_later WHERE topic = 'online.input' GROUP BY ALL
  UNION ALL SELECT 'offline-splitter', topic, "partition", min("offset")
  FROM offline_input WHERE topic = 'offline.input' GROUP BY ALL
  UNION ALL SELECT 'model-collector', topic, "partition", min("offset")
  FROM model_history WHERE topic = 'current.model' GROUP BY ALL)
SELECT e.group_id, e.topic, e."partition", greatest(coalesce(l.committed_offset, e.lo), e.lo) AS start_offset,
       CASE WHEN l.committed_offset >= e.lo THEN 'committed' ELSE 'earliest' END AS origin,
       CASE WHEN l.committed_offset < e.lo THEN e.lo - l.committed_offset ELSE 0 END AS expired
FROM earliest e LEFT JOIN latest l USING (group_id, topic, "partition")"""


def group_positions_cte_sql(group_id: str, topic: str) -> str:
    """CTE ``positions(partition, position)`` of one group and topic, for reference SQL."""
    return f"""positions AS (
  SELECT "partition", committed_offset AS position FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC NULLS LAST) AS rn
    FROM consumer_offsets WHERE group_id = '{group_id}' AND topic = '{topic}')
  WHERE rn = 1)"""
