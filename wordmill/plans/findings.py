"""What the topic dumps show beyond counts: bursts, typing errors, phrases, mentions, late records, differences between dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.duckdb_text import duckdb_decode as _sql_decode
from wordmill.functions.text import HOUR_MICROS, decode_utf8, utc_floor
from wordmill.operators.bursts import bursts
from wordmill.operators.differences import record_differences
from wordmill.operators.hourly_sketches import distinct_in_ranges, hourly_sketches, trailing_ranges
from wordmill.operators.mentions import entry_mentions
from wordmill.operators.near_values import one_edit_pairs
from wordmill.operators.phrases import phrases
from wordmill.operators.records import topic_values
from wordmill.plans.batches import records_by_batch
from wordmill.plans.online import counted_online, online_word_counts
from wordmill.schemas import LATER_ONLINE_TABLE, OFFLINE_TABLE, OFFLINE_TOPIC, ONLINE_TABLE, ONLINE_TOPIC, PROMOTION_THRESHOLD, VOCABULARY_TABLE
from wordmill.sources.storage import run_folder, table_path
from wordmill.sources.tables import read_snapshot, write_snapshot
from wordmill.sources.topics import read_records


def value_bursts(spark: SparkSession, tables_dir: str, strength: float = 10.0) -> DataFrame:
    """Hours in which an online value comes far more often than usual, as runs with its records there."""
    return bursts(counted_online(spark, tables_dir, ("timestamp",)), strength)


def misspelled_candidates(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Pending online values one typing error away from a promoted value, so that their counts are split."""
    counts = online_word_counts(spark, tables_dir)
    promoted = F.col("n") >= F.lit(int(threshold))
    pairs = one_edit_pairs(counts.where(~promoted), counts.where(promoted))
    return pairs.select("word", "n", F.col("near_word").alias("promoted_word"), F.col("near_n").alias("promoted_n"))


def word_list_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which entries of the word lists each offline record mentions, and how often."""
    records = read_records(spark, table_path(tables_dir, OFFLINE_TABLE))
    entries = spark.read.parquet(table_path(tables_dir, VOCABULARY_TABLE)).select("word_id", "word")
    return entry_mentions(topic_values(records, OFFLINE_TOPIC), entries, ("partition", "offset"))


def dump_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges in which the two dumps of the online topics differ, so that only these need copying again."""
    first, later = (read_records(spark, table_path(tables_dir, table)) for table in (ONLINE_TABLE, LATER_ONLINE_TABLE))
    return record_differences(first, later)


def offline_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring offline words that belong together, as phrases that splitting tears apart."""
    return phrases(topic_values(read_records(spark, table_path(tables_dir, OFFLINE_TABLE)), OFFLINE_TOPIC))


def late_records_by_watermark(spark: SparkSession, tables_dir: str, delay_seconds: int = 7_200) -> DataFrame:
    """Per UTC hour, the online records and how many of them a watermark of ``delay_seconds`` would drop.

    The watermark of a micro-batch is the latest timestamp of all batches before it,
    less the delay; an earlier record is dropped. Dropped records still move it.
    """
    records = records_by_batch(spark, tables_dir).select("timestamp", "batch_id")
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each batch, so the running maximum is small.
    latest = records.groupBy("batch_id").agg(F.max("timestamp").alias("latest"))
    seen = latest.select("batch_id", F.max("latest").over(earlier).alias("seen"))
    late = F.unix_micros("timestamp") < F.unix_micros("seen") - F.lit(delay_seconds * 1_000_000)
    return records.join(seen, "batch_id").groupBy(utc_floor("timestamp", HOUR_MICROS).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("dropped")
    )


def distinct_values_for_hours(
    spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None, table: str | None = None, hours: int = 24
) -> DataFrame:
    """Estimates of the distinct online values in ranges of whole hours, within 5%.

    The first run stores a summary of every hour in ``table``; later runs with the
    same ``table`` answer from it and read no records. ``ranges`` has range_start and
    range_end; by default, every stored hour ends a range of ``hours`` hours.
    """
    table = table or run_folder(spark, "distinct_values_for_hours")
    sketches = read_snapshot(spark, table)
    if sketches is None:
        records = read_records(spark, table_path(tables_dir, ONLINE_TABLE)).where(F.col("value").isNotNull() & (F.col("topic") == F.lit(ONLINE_TOPIC)))
        write_snapshot(hourly_sketches(records.select("timestamp", decode_utf8("value").alias("value"))), table)
        sketches = read_snapshot(spark, table)
    return distinct_in_ranges(sketches, trailing_ranges(sketches, hours) if ranges is None else ranges)


# --- reference SQL (DuckDB, tables registered as views under their names) ------

OFFLINE_PHRASES_SQL = f"""WITH texts AS (
  SELECT string_split({_sql_decode('value')}, ' ') AS t FROM (
    SELECT any_value(value) AS value FROM offline_input WHERE topic = 'offline.input' AND value IS NOT NULL
    GROUP BY "partition", "offset")),
pairs AS (SELECT unnest(t[:-2]) AS first_word, unnest(t[2:]) AS second_word FROM texts WHERE len(t) > 1),
counts AS (SELECT first_word, second_word, count(*)::DOUBLE AS n FROM pairs GROUP BY ALL),
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY first_word) AS a, sum(n) OVER (PARTITION BY second_word) AS b, sum(n) OVER () AS total
  FROM counts),
cells AS (
  SELECT *, [n, a - n, b - n, total - a - b + n] AS observed,
         [a * b, a * (total - b), (total - a) * b, (total - a) * (total - b)] AS products FROM sums),
scored AS (
  SELECT *, 2 * list_sum(list_transform([1, 2, 3, 4], lambda k:
    CASE WHEN observed[k] > 0 THEN observed[k] * ln(observed[k] * total / products[k]) ELSE 0 END)) AS score FROM cells)
SELECT first_word, second_word, n::BIGINT AS n, score FROM scored WHERE n >= 2 AND n > a * b / total AND score >= 10.83"""

LATE_RECORDS_BY_WATERMARK_SQL = """WITH records AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM online_input WHERE topic = 'online.input' AND value IS NOT NULL),
first_batch AS (
  SELECT r."partition", r."offset", r."timestamp", min(b.batch_id) AS batch_id
  FROM records r JOIN online_batches b
    ON b.topic = 'online.input' AND b."partition" = r."partition" AND r."offset" >= b.start_offset AND r."offset" < b.end_offset
  GROUP BY ALL),
latest AS (SELECT batch_id, max("timestamp") AS latest FROM first_batch GROUP BY 1),
watermarks AS (
  SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOURS AS mark
  FROM latest)
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS records,
       count(*) FILTER ("timestamp" < mark) AS dropped
FROM first_batch JOIN watermarks USING (batch_id) GROUP BY 1"""
