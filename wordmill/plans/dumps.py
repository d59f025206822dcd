"""Audits of the topic dumps: decoding, identity, offsets, time and payload quality.

Every job takes the folder holding the dumps and returns a DataFrame. Record
ids (topic, partition, offset) name exact copies, so each job narrows rows to
the columns it needs before collapsing copies; the big payload is shuffled only
where the payload itself is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.duckdb_text import duckdb_decode as _sql_decode
from wordmill.functions.duckdb_text import duckdb_is_valid_utf8 as _sql_valid
from wordmill.functions.text import HOUR_MICROS, byte_length, is_valid_utf8, utc_floor
from wordmill.operators.ordered import DEFAULT_BLOCK_SIZE, late_records, offset_gaps
from wordmill.operators.records import decode_records, distinct_records, with_branch
from wordmill.schemas import MODEL_TABLE, OFFLINE_TABLE, ONLINE_TABLE, TABLE_TOPICS
from wordmill.sources.storage import run_folder, table_path
from wordmill.sources.topics import read_records

DUMP_TABLES = (ONLINE_TABLE, OFFLINE_TABLE, MODEL_TABLE)


def tagged_records(spark: SparkSession, tables_dir: str, tables=DUMP_TABLES) -> DataFrame:
    """The dumps as one frame with a table_name column (UNION ALL)."""
    out = None
    for name in tables:
        df = read_records(spark, table_path(tables_dir, name)).withColumn("table_name", F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out


def record_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every online_input row with key and value decoded as UTF-8 text."""
    return decode_records(read_records(spark, table_path(tables_dir, ONLINE_TABLE)))


def duplicate_offset_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids that occur in more than one row of their dump, with the row count."""
    ids = tagged_records(spark, tables_dir).select("table_name", "topic", "partition", "offset")
    return (
        ids.groupBy("table_name", "topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and topic partition: records, offset range, missing offsets, time range."""
    rows = tagged_records(spark, tables_dir).select("table_name", "topic", "partition", "offset", "timestamp")
    keys = ["table_name", "topic", "partition"]
    per_offset = rows.groupBy(*keys, "offset").agg(
        F.min("timestamp").alias("ts_lo"), F.max("timestamp").alias("ts_hi")
    )
    summary = per_offset.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("ts_lo").alias("first_ts"),
        F.max("ts_hi").alias("last_ts"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return summary.select(
        *keys, "records", "min_offset", "max_offset", missing.alias("missing"), "first_ts", "last_ts"
    )


def offset_gap_report(spark: SparkSession, tables_dir: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every maximal run of absent offsets inside each table's topic partitions."""
    rows = tagged_records(spark, tables_dir).select("table_name", "topic", "partition", "offset")
    return offset_gaps(rows, ["table_name", "topic", "partition"], block_size)


def out_of_order_records(spark: SparkSession, tables_dir: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Records stamped earlier than some record before them in their topic partition."""
    rows = tagged_records(spark, tables_dir).select("table_name", "topic", "partition", "offset", "timestamp")
    return late_records(rows, ["table_name", "topic", "partition"], block_size)


def hourly_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per topic and UTC hour over the distinct records."""
    rows = tagged_records(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp", byte_length("value").alias("bytes")
    )
    records = distinct_records(rows)
    return records.groupBy("topic", utc_floor("timestamp", HOUR_MICROS).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").cast("long").alias("bytes")
    )


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, records and payload defects per table and topic."""
    rows = tagged_records(spark, tables_dir).select(
        "table_name",
        "topic",
        "partition",
        "offset",
        F.col("value").isNull().alias("null_value"),
        (F.octet_length("value") == 0).alias("empty_value"),
        (~is_valid_utf8("value")).alias("invalid_utf8"),
        F.col("key").isNotNull().alias("keyed"),
    )
    keys = ["table_name", "topic"]
    per_record = rows.groupBy(*keys, "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("null_value").cast("int")).alias("null_value"),
        F.max(F.col("empty_value").cast("int")).alias("empty_value"),
        F.max(F.col("invalid_utf8").cast("int")).alias("invalid_utf8"),
        F.max(F.col("keyed").cast("int")).alias("keyed"),
    )
    return per_record.groupBy(*keys).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce("null_value", F.lit(0))).cast("long").alias("null_values"),
        F.sum(F.coalesce("empty_value", F.lit(0))).cast("long").alias("empty_values"),
        F.sum(F.coalesce("invalid_utf8", F.lit(0))).cast("long").alias("invalid_utf8"),
        F.sum(F.coalesce("keyed", F.lit(0))).cast("long").alias("keyed"),
    )


def _failure_reasons(expected_topic) -> F.Column:
    reasons = F.array(
        F.when(F.col("value").isNull(), F.lit("null_value")),
        F.when(~is_valid_utf8("value"), F.lit("invalid_utf8")),
        F.when(~F.col("topic").eqNullSafe(expected_topic), F.lit("unexpected_topic")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def validate_records(records: DataFrame) -> DataFrame:
    """Distinct records of the tagged dumps with their failure reasons (an array).

    Valid records have an empty array. The expected topic is the one the
    record's table carries.
    """
    expected = F.create_map(*[F.lit(x) for kv in TABLE_TOPICS.items() for x in kv])[F.col("table_name")]
    recs = distinct_records(records, ("table_name", "topic", "partition", "offset"))
    return recs.withColumn("reasons", _failure_reasons(expected))


def split_valid_records(records: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid records to ``<out>/status=clean`` and failing ones to ``status=quarantine``.

    One pass writes both folders (partitioned by status), so every record lands
    in exactly one of them. Quarantined rows keep their reasons.
    """
    checked = validate_records(records)
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.partitionBy("status").parquet(out_dir)
    return f"{out_dir}/status=clean", f"{out_dir}/status=quarantine"


def record_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing records with one row per reason; valid records go to a clean folder."""
    out = out_dir or run_folder(spark, "record_validation")
    checked = tagged_records(spark, tables_dir)
    split_valid_records(checked, out)
    # The parent folder with a fixed schema also reads when every record is valid.
    schema = validate_records(checked).schema.add("status", "string")
    failed = spark.read.schema(schema).parquet(out).where(F.col("status") == "quarantine")
    return failed.select(
        "table_name", "topic", "partition", "offset", F.explode("reasons").alias("reason")
    )


def topic_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch of every distinct record of the online subscription and the model topic."""
    parts = []
    for name in (ONLINE_TABLE, MODEL_TABLE):
        ids = read_records(spark, table_path(tables_dir, name)).select("topic", "partition", "offset")
        parts.append(ids)
    return with_branch(distinct_records(parts[0].unionByName(parts[1])))


def rebalance_online(spark: SparkSession, tables_dir: str, partitions: int = 64) -> DataFrame:
    """online_input spread round-robin over exactly ``partitions`` partitions."""
    return read_records(spark, table_path(tables_dir, ONLINE_TABLE)).repartition(int(partitions))


# --- reference SQL (DuckDB, tables registered as views under their names) ------

# The three dumps with their table name, as a CTE.
TAGGED_RECORDS_CTE_SQL = """tagged AS (
  SELECT 'online_input' AS table_name, * FROM online_input
  UNION ALL SELECT 'offline_input', * FROM offline_input
  UNION ALL SELECT 'model_history', * FROM model_history)"""

RECORD_DECODE_SQL = f"""SELECT topic, "partition", "offset", {_sql_decode('"key"')} AS "key",
       {_sql_decode('value')} AS value
FROM online_input"""

DUPLICATE_OFFSET_RECORDS_SQL = f"""WITH {TAGGED_RECORDS_CTE_SQL}
SELECT table_name, topic, "partition", "offset", count(*) AS copies
FROM tagged GROUP BY ALL HAVING count(*) > 1"""

PARTITION_OFFSET_SUMMARY_SQL = f"""WITH {TAGGED_RECORDS_CTE_SQL}
SELECT table_name, topic, "partition", count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM tagged GROUP BY table_name, topic, "partition"
"""

OFFSET_GAP_REPORT_SQL = f"""WITH {TAGGED_RECORDS_CTE_SQL},
ids AS (SELECT DISTINCT table_name, topic, "partition", "offset" FROM tagged),
nexts AS (
  SELECT *, lead("offset") OVER (PARTITION BY table_name, topic, "partition" ORDER BY "offset") AS next_offset
  FROM ids)
SELECT table_name, topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS size
FROM nexts WHERE next_offset > "offset" + 1"""

OUT_OF_ORDER_RECORDS_SQL = f"""WITH {TAGGED_RECORDS_CTE_SQL},
recs AS (
  SELECT table_name, topic, "partition", "offset", any_value("timestamp") AS "timestamp"
  FROM tagged GROUP BY ALL),
scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY table_name, topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM recs)
SELECT table_name, topic, "partition", "offset", "timestamp",
       epoch_us(prior) - epoch_us("timestamp") AS lateness_us
FROM scanned WHERE prior > "timestamp"
"""

HOURLY_TOPIC_VOLUME_SQL = f"""WITH {TAGGED_RECORDS_CTE_SQL},
recs AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts, any_value(octet_length(value)) AS bytes
  FROM tagged GROUP BY topic, "partition", "offset")
SELECT topic, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS records, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM recs GROUP BY 1, 2"""

RECORD_QUALITY_REPORT_SQL = f"""WITH {TAGGED_RECORDS_CTE_SQL},
recs AS (
  SELECT table_name, topic, "partition", "offset", count(*) AS copies,
         any_value(value) AS value, any_value("key") AS "key"
  FROM tagged GROUP BY ALL)
SELECT table_name, topic, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT {_sql_valid('value')}) AS invalid_utf8,
       count(*) FILTER (WHERE "key" IS NOT NULL) AS keyed
FROM recs GROUP BY table_name, topic"""

RECORD_VALIDATION_SQL = f"""WITH {TAGGED_RECORDS_CTE_SQL},
recs AS (
  SELECT table_name, topic, "partition", "offset", any_value(value) AS value
  FROM tagged GROUP BY ALL),
reasons AS (
  SELECT table_name, topic, "partition", "offset", 'null_value' AS reason FROM recs WHERE value IS NULL
  UNION ALL
  SELECT table_name, topic, "partition", "offset", 'invalid_utf8' FROM recs
  WHERE value IS NOT NULL AND NOT {_sql_valid('value')}
  UNION ALL
  SELECT table_name, topic, "partition", "offset", 'unexpected_topic' FROM recs
  WHERE topic IS DISTINCT FROM CASE table_name WHEN 'online_input' THEN 'online.input'
                                               WHEN 'offline_input' THEN 'offline.input'
                                               ELSE 'current.model' END)
SELECT * FROM reasons"""

TOPIC_ROUTE_SQL = """WITH ids AS (
  SELECT DISTINCT topic, "partition", "offset" FROM online_input
  UNION ALL SELECT DISTINCT topic, "partition", "offset" FROM model_history)
SELECT topic, "partition", "offset",
       CASE WHEN topic = 'current.model' THEN 'model' WHEN topic = 'online.input' THEN 'online'
            ELSE 'ignored' END AS branch
FROM ids"""

REBALANCE_SQL = "SELECT * FROM online_input"

STREAM_UNION_SQL = f"""WITH recs AS (
  SELECT topic, "partition", "offset", any_value(value) AS value FROM online_input GROUP BY ALL
  UNION ALL
  SELECT topic, "partition", "offset", any_value(value) AS value FROM model_history GROUP BY ALL)
SELECT topic, "partition", "offset", {_sql_decode('value')} AS value FROM recs"""
