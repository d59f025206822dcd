"""Reports over the counted online values.

Counted records: distinct online_input records whose topic is exactly the online
topic and whose value is not null, decoded as UTF-8 and compared exactly (case,
white space and Unicode form matter; the empty string is a value). Every report
starts from ``counted_online`` or the (word, n) table of ``online_word_counts``.

Skew: one value can hold a large share of the records. Counts, minima and
maxima are partial aggregates, combined on the map side before the shuffle. The
fifth record of each value comes from a ``row_number`` filter, for which Spark
keeps at most five rows per value and input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.duckdb_text import duckdb_decode as _sql_decode
from wordmill.functions.text import HOUR_MICROS, ascii_normal_form, decode_utf8, is_ascii, normal_form, utc_floor
from wordmill.operators.records import topic_values
from wordmill.operators.words import promoted_values, running_count
from wordmill.schemas import ONLINE_TABLE, ONLINE_TOPIC, PROMOTION_THRESHOLD
from wordmill.sources.storage import table_path
from wordmill.sources.topics import read_records


def counted_online(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct counted online records: partition, offset, ``extra`` columns, value."""
    recs = read_records(spark, table_path(tables_dir, ONLINE_TABLE))
    return topic_values(recs, ONLINE_TOPIC, extra)


def online_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of each online value: (word, n)."""
    return running_count(counted_online(spark, tables_dir))


def pending_candidates(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Values counted but below the threshold, with how many more records they need."""
    counts = online_word_counts(spark, tables_dir)
    return counts.where(F.col("n") < F.lit(int(threshold))).select(
        "word", "n", (F.lit(int(threshold)) - F.col("n")).cast("long").alias("needed")
    )


def threshold_sweep(spark: SparkSession, tables_dir: str, lo: int = 1, hi: int = 10) -> DataFrame:
    """Values and records the promotion would cover at each threshold from lo to hi.

    One global aggregate computes every threshold's pair in a single pass over
    the counts, then ``stack`` turns the columns into rows.
    """
    counts = online_word_counts(spark, tables_dir)
    aggs = []
    for t in range(lo, hi + 1):
        hit = F.col("n") >= F.lit(t)
        aggs.append(F.count_if(hit).alias(f"p{t}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("long").alias(f"c{t}"))
    wide = counts.agg(*aggs)
    n = hi - lo + 1
    pairs = ", ".join(f"{t}, p{t}, c{t}" for t in range(lo, hi + 1))
    return wide.selectExpr(f"stack({n}, {pairs}) AS (threshold, promoted, covered)").select(
        F.col("threshold").cast("int"), F.col("promoted").cast("long"), F.col("covered").cast("long")
    )


def top_online_values(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent values (ties by value) with rank, count and share of records.

    ``orderBy().limit()`` becomes a per-partition top-k merged into one; the
    total is a scalar subquery over the same counts.
    """
    counts = online_word_counts(spark, tables_dir)
    total = counts.select(F.sum("n")).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "word", "n", (F.col("n") / total).cast("double").alias("share")
    )


def value_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value: records, first and last record timestamp and the span between them."""
    rows = counted_online(spark, tables_dir, ("timestamp",))
    life = rows.groupBy(F.col("value").alias("word")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    span = F.unix_micros("last_seen") - F.unix_micros("first_seen")
    return life.withColumn("span_us", span.cast("long"))


def promotion_events(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """When and by which record each value reached the threshold.

    A value's records are ordered by timestamp, partition, offset; the record
    at position ``threshold`` promotes it.
    """
    rows = counted_online(spark, tables_dir, ("timestamp",))
    order = Window.partitionBy("value").orderBy("timestamp", "partition", "offset")
    nth = (
        rows.withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") == F.lit(int(threshold)))
        .select(F.col("value").alias("word"), F.col("timestamp").alias("promoted_at"), "partition", "offset")
    )
    counts = running_count(rows)
    return nth.join(counts, "word").select("word", "promoted_at", "partition", "offset", "n")


def promotions_per_hour(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Number of values promoted in each UTC hour."""
    events = promotion_events(spark, tables_dir, threshold)
    return events.groupBy(utc_floor("promoted_at", HOUR_MICROS).alias("hour")).agg(
        F.count(F.lit(1)).alias("promoted")
    )


def value_variant_groups(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Values that differ only in case, surrounding white space or Unicode form.

    The normal form (NFKC, trimmed of Unicode white space, case-folded) is
    computed once per distinct value, after counting. ASCII values get it in
    the JVM; only values with other characters go through the Python UDF.
    Variants are sorted by code points (UTF-8 byte order).
    """
    counts = online_word_counts(spark, tables_dir)
    ascii_rows = counts.where(is_ascii("word")).withColumn("normal_form", ascii_normal_form("word"))
    other_rows = counts.where(~is_ascii("word")).withColumn("normal_form", normal_form("word"))
    normed = ascii_rows.unionByName(other_rows)
    groups = normed.groupBy("normal_form").agg(
        F.array_sort(F.collect_list("word")).alias("variants"),
        F.sum("n").cast("long").alias("n"),
        F.count_if(F.col("n") >= F.lit(int(threshold))).alias("promoted_variants"),
    )
    return groups.where(F.size("variants") >= 2)


def hot_value_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: the most frequent value, its records, all records and its share.

    Watches the skew that partitioning has to absorb. Ties go to the smaller
    value in code-point order. Both aggregations are partial, so an hour or a
    value with many records is combined map-side.
    """
    rows = counted_online(spark, tables_dir, ("timestamp",))
    per = rows.groupBy(utc_floor("timestamp", HOUR_MICROS).alias("hour"), F.col("value").alias("word")).agg(
        F.count(F.lit(1)).alias("n")
    )
    hourly = per.groupBy("hour").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("word"))).alias("top"),
        F.sum("n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("values"),
    )
    top_n = (-F.col("top.neg_n")).alias("top_n")
    return hourly.select(
        "hour",
        F.col("top.word").alias("top_word"),
        top_n,
        "records",
        "values",
        ((-F.col("top.neg_n")) / F.col("records")).cast("double").alias("top_share"),
    )


# --- bounded-error estimates -------------------------------------------------

def approx_distinct_values(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per topic of the online subscription.

    Replayed copies cannot change a distinct count, so no dedupe shuffle is
    needed. The sketch is a partial aggregate, so a hot topic or value is merged
    on the map side; the relative standard deviation is ``rsd``.
    """
    recs = read_records(spark, table_path(tables_dir, ONLINE_TABLE)).where(F.col("value").isNotNull())
    return recs.groupBy("topic").agg(
        F.approx_count_distinct(decode_utf8("value"), rsd).cast("double").alias("distinct_estimate")
    )


def approx_count_quantiles(
    spark: SparkSession, tables_dir: str, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Rank-bounded quantiles of per-value record counts (error ~ 1/accuracy of the values)."""
    counts = online_word_counts(spark, tables_dir)
    qs = [float(q) for q in quantiles]
    est = counts.agg(F.percentile_approx("n", qs, int(accuracy)).alias("est"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("est").alias("n_estimate"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("n_estimate").cast("long"))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of counted records, with their share.

    Records must be made distinct before any sketch could count them, and partial
    counts then travel as cheaply as a sketch would, so the shares are exact.
    """
    counts = online_word_counts(spark, tables_dir)
    total = counts.select(F.sum("n")).scalar()
    shares = counts.select("word", (F.col("n") / total).cast("double").alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= F.lit(min_share))


def online_promoted(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Promoted online values as publisher records (key null, value)."""
    promoted = promoted_values(online_word_counts(spark, tables_dir), threshold)
    return promoted.select(F.lit(None).cast("string").alias("key"), F.col("word").alias("value"))


# --- reference SQL (DuckDB, tables registered as views under their names) ------


# Counted online records and the (word, n) counts, as CTEs.
ONLINE_COUNTS_CTES_SQL = f"""
online_records AS (
  SELECT "partition", "offset", any_value("timestamp") AS "timestamp", any_value(value) AS value
  FROM online_input
  WHERE topic = 'online.input' AND value IS NOT NULL
  GROUP BY "partition", "offset"),
counted AS (
  SELECT "partition", "offset", "timestamp", {_sql_decode('value')} AS value FROM online_records),
counts AS (SELECT value AS word, count(*) AS n FROM counted GROUP BY value)"""

ONLINE_WORD_COUNTS_SQL = f"WITH {ONLINE_COUNTS_CTES_SQL}\nSELECT word, n FROM counts"

PENDING_CANDIDATES_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL}
SELECT word, n, 5 - n AS needed FROM counts WHERE n < 5"""

THRESHOLD_SWEEP_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL},
thresholds AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(1, 11))
SELECT t.threshold, count(c.word) AS promoted, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS covered
FROM thresholds t LEFT JOIN counts c ON c.n >= t.threshold
GROUP BY t.threshold"""

TOP_ONLINE_VALUES_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL},
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n,
         n / sum(n) OVER () AS share
  FROM counts)
SELECT rank, word, n, CAST(share AS DOUBLE) AS share FROM ranked WHERE rank <= 20"""

VALUE_LIFETIME_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL}
SELECT value AS word, count(*) AS n, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS span_us
FROM counted GROUP BY value"""

PROMOTION_EVENTS_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL},
ordered AS (
  SELECT value AS word, "timestamp", "partition", "offset",
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS n
  FROM counted)
SELECT word, "timestamp" AS promoted_at, "partition", "offset", n FROM ordered WHERE rn = 5"""

PROMOTIONS_PER_HOUR_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL},
ordered AS (
  SELECT "timestamp",
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM counted)
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS promoted
FROM ordered WHERE rn = 5 GROUP BY 1"""

ONLINE_PROMOTED_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL}
SELECT CAST(NULL AS VARCHAR) AS "key", word AS value FROM counts WHERE n >= 5"""

HOT_VALUE_SHARE_BY_HOUR_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL},
per AS (
  SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, value AS word,
         count(*) AS n
  FROM counted GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, word) AS rn,
         sum(n) OVER (PARTITION BY hour) AS records, count(*) OVER (PARTITION BY hour) AS n_values
  FROM per)
SELECT hour, word AS top_word, n AS top_n, CAST(records AS BIGINT) AS records, n_values AS "values",
       CAST(n AS DOUBLE) / records AS top_share
FROM ranked WHERE rn = 1"""
