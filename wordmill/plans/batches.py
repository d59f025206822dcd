"""What the online counter's micro-batches did, from the log of offsets they read.

Each row of the batch log says which offsets of a topic partition one micro-batch
covered, in which run of the counter, and when its output was appended. Batches
overlap where a restart read records again; a record belongs to the first batch
that covers it.

Records meet their batches by blocks of offsets about as long as a usual batch, so
a record is compared with a few batches only and a hot partition spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.plans.online import ONLINE_COUNTS_CTES_SQL, counted_online
from wordmill.schemas import BATCH_SCHEMA, BATCHES_TABLE, ONLINE_TOPIC, PROMOTION_THRESHOLD
from wordmill.sources.storage import run_folder, table_path


def online_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets of the online topic that each micro-batch covered, one row per batch and partition."""
    batches = spark.read.schema(BATCH_SCHEMA).parquet(table_path(tables_dir, BATCHES_TABLE))
    return batches.where((F.col("topic") == F.lit(ONLINE_TOPIC)) & (F.col("start_offset") < F.col("end_offset"))).drop("topic").distinct()


def covered_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """``records`` with the ``batch_id`` and ``run_id`` of every batch that covers them, one row for each."""
    usual = batches.agg(F.avg(F.col("end_offset") - F.col("start_offset"))).first()[0]
    length = max(1, round(usual or 1))
    spans = batches.select(
        "partition",
        "start_offset",
        "end_offset",
        "batch_id",
        "run_id",
        F.explode(F.expr(f"sequence(start_offset div {length}, (end_offset - 1) div {length})")).alias("block"),
    )
    inside = (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    blocks = records.withColumn("block", F.expr(f"`offset` div {length}"))
    return blocks.join(spans, ["partition", "block"]).where(inside).drop("block", "start_offset", "end_offset")


def records_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted online records with the first batch that covers each; uncovered records are left out."""
    records = counted_online(spark, tables_dir, ("timestamp",))
    covered = covered_records(records, online_batches(spark, tables_dir))
    return covered.groupBy("partition", "offset", "timestamp", "value").agg(F.min("batch_id").alias("batch_id"))


def promotion_publish_delay(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Time from the record with which a value reached the threshold to the append that published it.

    Records count in the order of their batches. Spark keeps at most ``threshold``
    records per value and task before the shuffle. Producers set record times, so
    a delay can be negative.
    """
    order = Window.partitionBy("value").orderBy("batch_id", "timestamp", "partition", "offset")
    reached = records_by_batch(spark, tables_dir).withColumn("rank", F.row_number().over(order)).where(F.col("rank") == F.lit(int(threshold)))
    appended = online_batches(spark, tables_dir).select("batch_id", "partition", F.col("appended_at").alias("published_at"))
    return reached.join(appended, ["batch_id", "partition"]).select(
        F.col("value").alias("word"),
        "batch_id",
        F.col("timestamp").alias("reached_at"),
        "published_at",
        (F.unix_micros("published_at") - F.unix_micros("timestamp")).alias("delay_us"),
    )


def restart_publish_differences(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Values that a counter starting from zero in every run publishes more or less often than one that keeps its counts.

    ``n`` is the number of the value's records that any batch covers, ``published``
    the number of runs in which the forgetful counter published it. Records read
    again in a run count again there.
    """
    covered = covered_records(counted_online(spark, tables_dir), online_batches(spark, tables_dir))
    by_run = covered.groupBy("value", "run_id").agg(F.count(F.lit(1)).alias("seen"))
    published = by_run.groupBy("value").agg(F.count_if(F.col("seen") >= F.lit(int(threshold))).alias("published"))
    totals = records_by_batch(spark, tables_dir).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    once = (F.col("n") >= F.lit(int(threshold))).cast("long")
    return totals.join(published, "value").where(F.col("published") != once).select(F.col("value").alias("word"), "n", "published")


HISTORY_SCHEMA = "word string, n long, crossed_in long, batch_id long"


class CountHistory:
    """The counts table after any micro-batch, from a change log and a few snapshots.

    The log holds a value's new count for each batch that changed it, and the batch
    in which the count reached the threshold. Counts only grow, so a table is the
    greatest count of each value. ``snapshots`` cut the log into parts of about
    equal size; a read takes one snapshot and at most one part.
    """

    def __init__(self, spark: SparkSession, folder: str, changes: DataFrame, snapshots: int = 8):
        self._spark, self._folder, self._cuts = spark, folder, []
        shares = [k / snapshots for k in range(1, snapshots + 1)]
        cuts = sorted(set(changes.agg(F.percentile_approx("batch_id", shares)).first()[0] or []))
        part = sum((F.when(F.col("batch_id") > F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
        changes.withColumn("part", part).write.partitionBy("part").parquet(f"{folder}/log")
        for cut in cuts:
            self.as_of(cut).write.parquet(f"{folder}/snapshots/upto={cut}")
            self._cuts.append(cut)

    def as_of(self, batch_id: int) -> DataFrame:
        """(``word``, ``n``, ``crossed_in``) after ``batch_id``: the last snapshot before it and the changes since."""
        before = [cut for cut in self._cuts if cut <= batch_id]
        log = self._spark.read.schema(f"{HISTORY_SCHEMA}, part int").parquet(f"{self._folder}/log")
        rows = log.where((F.col("part") == F.lit(len(before))) & (F.col("batch_id") <= F.lit(int(batch_id)))).select("word", "n", "crossed_in")
        if before:
            table = self._spark.read.schema("word string, n long, crossed_in long").parquet(f"{self._folder}/snapshots/upto={before[-1]}")
            rows = table.unionByName(rows)
        return rows.groupBy("word").agg(F.max("n").alias("n"), F.min("crossed_in").alias("crossed_in"))


def count_changes(records: DataFrame, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """(``word``, ``n``, ``crossed_in``, ``batch_id``): each value's count after every batch that changed it."""
    order = Window.partitionBy("word").orderBy("batch_id")
    added = records.groupBy(F.col("value").alias("word"), "batch_id").agg(F.count(F.lit(1)).alias("added"))
    counted = added.withColumn("n", F.sum("added").over(order))
    crossed = F.min(F.when(F.col("n") >= F.lit(int(threshold)), F.col("batch_id"))).over(order)
    return counted.select("word", "n", crossed.alias("crossed_in"), "batch_id")


def counts_table_as_of(spark: SparkSession, tables_dir: str, batch_id: int = 4000, base: str | None = None) -> DataFrame:
    """The counts table as it stood after micro-batch ``batch_id``, with the batch in which each value reached the threshold."""
    folder = base or run_folder(spark, "counts_table_as_of")
    return CountHistory(spark, folder, count_changes(records_by_batch(spark, tables_dir))).as_of(batch_id)


# --- reference SQL (DuckDB, tables registered as views under their names) ------

BATCHES_CTES_SQL = f"""{ONLINE_COUNTS_CTES_SQL},
batches AS (SELECT DISTINCT * FROM online_batches WHERE topic = 'online.input'),
covered AS (
  SELECT c.*, b.batch_id, b.run_id FROM counted c JOIN batches b
  ON c."partition" = b."partition" AND c."offset" >= b.start_offset AND c."offset" < b.end_offset),
assigned AS (
  SELECT "partition", "offset", any_value(value) AS value, any_value("timestamp") AS "timestamp", min(batch_id) AS batch_id
  FROM covered GROUP BY "partition", "offset")"""

PROMOTION_PUBLISH_DELAY_SQL = f"""WITH {BATCHES_CTES_SQL},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY batch_id, "timestamp", "partition", "offset") AS rn FROM assigned)
SELECT o.value AS word, o.batch_id, o."timestamp" AS reached_at, b.appended_at AS published_at,
       epoch_us(b.appended_at) - epoch_us(o."timestamp") AS delay_us
FROM ordered o JOIN batches b ON o.batch_id = b.batch_id AND o."partition" = b."partition"
WHERE o.rn = 5"""

RESTART_PUBLISH_DIFFERENCES_SQL = f"""WITH {BATCHES_CTES_SQL},
runs AS (SELECT value, run_id, count(*) AS seen FROM covered GROUP BY value, run_id),
published AS (SELECT value, count(*) FILTER (seen >= 5) AS published FROM runs GROUP BY value),
totals AS (SELECT value, count(*) AS n FROM assigned GROUP BY value)
SELECT value AS word, n, published FROM totals JOIN published USING (value)
WHERE published <> CASE WHEN n >= 5 THEN 1 ELSE 0 END"""

COUNTS_TABLE_AS_OF_SQL = f"""WITH {BATCHES_CTES_SQL},
ordered AS (SELECT value, batch_id, row_number() OVER (PARTITION BY value ORDER BY batch_id) AS rn FROM assigned)
SELECT value AS word, count(*) AS n, min(batch_id) FILTER (rn = 5) AS crossed_in
FROM ordered WHERE batch_id <= 4000 GROUP BY value"""
