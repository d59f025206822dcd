"""Hourly growth of the model log by origin, kept up to date while the streams run.

History and offline records are counted by a streaming aggregate. The hour of a
promotion is that of the value's fifth record in time, which late records can
still move; so each micro-batch of the online topic adds the earliest few records
of each value it holds, and reading takes the fifth of them all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.functions.duckdb_text import duckdb_decode as _sql_decode
from wordmill.functions.text import HOUR_MICROS, decode_utf8, token_count, utc_floor
from wordmill.operators.offsets import drop_seen_offsets
from wordmill.operators.records import stream_union
from wordmill.plans.model import SOURCE_HISTORY, SOURCE_OFFLINE, SOURCE_PROMOTED
from wordmill.plans.online import ONLINE_COUNTS_CTES_SQL
from wordmill.schemas import MODEL_TABLE, MODEL_TOPIC, OFFLINE_TABLE, OFFLINE_TOPIC, ONLINE_TABLE, ONLINE_TOPIC, PROMOTION_THRESHOLD
from wordmill.sources.storage import make_dirs, run_folder, table_path
from wordmill.sources.tables import append_changes
from wordmill.sources.topics import stream_records
from wordmill.streaming.jobs import DRAIN, Deployment, await_all

ENTRIES_SCHEMA = "hour timestamp, origin string, entries long"
EARLIEST_SCHEMA = "word string, timestamp timestamp, partition int, offset long"


def start_hourly_entries(history: DataFrame, offline: DataFrame, dep: Deployment, trigger: Mapping = DRAIN, name: str = "hourly_entries") -> StreamingQuery:
    """Count history values and offline tokens per hour; payloads are reduced to their token counts first."""

    def sized(records: DataFrame, topic: str, origin: str, entries) -> DataFrame:
        kept = records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
        return kept.select(F.lit(origin).alias("origin"), "partition", "offset", "timestamp", entries.cast("long").alias("entries"))

    log = dep.table("hourly_entries")
    make_dirs(history.sparkSession, log)
    records = stream_union(
        sized(history, MODEL_TOPIC, SOURCE_HISTORY, F.lit(1)),
        sized(offline, OFFLINE_TOPIC, SOURCE_OFFLINE, token_count(decode_utf8("value"))),
    )
    fresh = drop_seen_offsets(records, ("origin", "partition"))
    counts = fresh.groupBy(utc_floor("timestamp", HOUR_MICROS).alias("hour"), "origin").agg(F.sum("entries").alias("entries"))
    query = counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: append_changes(batch, log, batch_id))
    return query.option("checkpointLocation", dep.checkpoint(name)).queryName(name).trigger(**trigger).start()


def _earliest(records: DataFrame, threshold: int) -> DataFrame:
    """The earliest ``threshold`` records of each value, with their ``rank``."""
    order = Window.partitionBy("word").orderBy("timestamp", "partition", "offset")
    return records.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(int(threshold)))


def start_earliest_records(
    online: DataFrame, dep: Deployment, trigger: Mapping = DRAIN, threshold: int = PROMOTION_THRESHOLD, name: str = "earliest_records"
) -> StreamingQuery:
    """Keep the records that can be a value's ``threshold``-th in time. A batch done twice changes nothing."""
    log = dep.table("earliest_records")
    make_dirs(online.sparkSession, log)
    kept = online.where((F.col("topic") == F.lit(ONLINE_TOPIC)) & F.col("value").isNotNull())
    values = kept.select(decode_utf8("value").alias("word"), "timestamp", "partition", "offset")
    query = values.writeStream.foreachBatch(lambda batch, batch_id: append_changes(_earliest(batch, threshold).drop("rank"), log, batch_id))
    return query.option("checkpointLocation", dep.checkpoint(name)).queryName(name).trigger(**trigger).start()


def hourly_entries(spark: SparkSession, dep: Deployment, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Entries per hour and origin as of now: (``hour``, ``origin``, ``entries``)."""
    counted = spark.read.schema(ENTRIES_SCHEMA).parquet(dep.table("hourly_entries")).groupBy("hour", "origin").agg(F.max("entries").alias("entries"))
    earliest = spark.read.schema(EARLIEST_SCHEMA).parquet(dep.table("earliest_records"))
    promoted = _earliest(earliest.select("word", "timestamp", "partition", "offset"), threshold).where(F.col("rank") == F.lit(int(threshold)))
    by_hour = promoted.groupBy(utc_floor("timestamp", HOUR_MICROS).alias("hour")).agg(F.count(F.lit(1)).alias("entries"))
    return counted.unionByName(by_hour.select("hour", F.lit(SOURCE_PROMOTED).alias("origin"), "entries"))


def model_log_by_hour(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Stream the three dumps and return the model log's entries per UTC hour and origin."""
    dep = Deployment(base or run_folder(spark, "model_log_by_hour"))
    history, offline, online = (stream_records(spark, table_path(tables_dir, table)) for table in (MODEL_TABLE, OFFLINE_TABLE, ONLINE_TABLE))
    await_all([start_hourly_entries(history, offline, dep), start_earliest_records(online, dep)])
    return hourly_entries(spark, dep)


# --- reference SQL (DuckDB, tables registered as views under their names) ------

MODEL_LOG_BY_HOUR_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL},
history AS (
  SELECT any_value("timestamp") AS seen_at FROM model_history
  WHERE topic = 'current.model' AND value IS NOT NULL GROUP BY "partition", "offset"),
offline AS (
  SELECT any_value("timestamp") AS seen_at, any_value(value) AS value FROM offline_input
  WHERE topic = 'offline.input' AND value IS NOT NULL GROUP BY "partition", "offset"),
ordered AS (
  SELECT "timestamp" AS seen_at, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM counted),
entries AS (
  SELECT seen_at, 'history' AS origin, 1 AS n FROM history
  UNION ALL SELECT seen_at, 'offline', len(string_split({_sql_decode('value')}, ' ')) FROM offline
  UNION ALL SELECT seen_at, 'promoted', 1 FROM ordered WHERE rn = 5)
SELECT date_trunc('hour', seen_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, origin, CAST(sum(n) AS BIGINT) AS entries
FROM entries GROUP BY 1, 2"""
