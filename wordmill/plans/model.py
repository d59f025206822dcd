"""The word model in batch: what the model holds, where entries came from, and stats.

The model is the multiset union of
  (a) every model_history value (topic exactly the model topic),
  (b) every token of every offline value (topic exactly the offline topic),
  (c) once each, every online value (topic exactly the online topic) with at
      least ``threshold`` records,
over distinct records with non-null values decoded as UTF-8. Offline tokens
and model records never count towards promotion, and a promoted value is
added even when the model already holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.duckdb_text import duckdb_decode as _sql_decode
from wordmill.functions.text import DAY_MICROS, decode_utf8, empty_token_count, split_tokens, token_count, utc_floor
from wordmill.operators.records import distinct_records, topic_values
from wordmill.operators.words import promoted_values, split_words
from wordmill.plans.online import ONLINE_COUNTS_CTES_SQL, online_word_counts, promotion_events
from wordmill.schemas import (
    MODEL_TABLE,
    MODEL_TOPIC,
    OFFLINE_TABLE,
    OFFLINE_TOPIC,
    PROMOTION_THRESHOLD,
)
from wordmill.sources.storage import run_folder, table_path
from wordmill.sources.tables import read_snapshot, write_snapshot
from wordmill.sources.topics import read_records

SOURCE_HISTORY = "history"
SOURCE_OFFLINE = "offline"
SOURCE_PROMOTED = "promoted"


def history_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values already in the model topic, one row per distinct record: (word)."""
    recs = read_records(spark, table_path(tables_dir, MODEL_TABLE))
    return topic_values(recs, MODEL_TOPIC).select(F.col("value").alias("word"))


def offline_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct offline records with decoded values: partition, offset, value."""
    recs = read_records(spark, table_path(tables_dir, OFFLINE_TABLE))
    return topic_values(recs, OFFLINE_TOPIC)


def offline_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every offline record: (word)."""
    return split_words(offline_records(spark, tables_dir), "value", "word")


def promoted_words(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Online values with at least ``threshold`` records, once each: (word, n)."""
    return promoted_values(online_word_counts(spark, tables_dir), threshold)


def model_entries(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """The word model with each entry's origin: (word, source)."""
    return (
        history_words(spark, tables_dir).withColumn("source", F.lit(SOURCE_HISTORY))
        .unionByName(offline_tokens(spark, tables_dir).withColumn("source", F.lit(SOURCE_OFFLINE)))
        .unionByName(
            promoted_words(spark, tables_dir, threshold).select("word").withColumn("source", F.lit(SOURCE_PROMOTED))
        )
    )


def word_model(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """The word model, one row per entry: (word)."""
    return model_entries(spark, tables_dir, threshold).select("word")


def word_model_batch_replay(
    spark: SparkSession, tables_dir: str, model_table: str | None = None, threshold: int = PROMOTION_THRESHOLD
) -> DataFrame:
    """Rebuild the model in one batch pass and replace the model table as a whole.

    The table gets a new complete version; readers see the newest one, so a
    rerun over the same dumps leaves the same rows.
    """
    table = model_table or f"{run_folder(spark, 'word_model_batch_replay')}/model"
    write_snapshot(word_model(spark, tables_dir, threshold), table)
    return read_snapshot(spark, table)


def model_word_frequency(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Entries of each model word by origin: history, offline tokens, promotion."""
    entries = model_entries(spark, tables_dir, threshold)
    freq = entries.groupBy("word").agg(
        F.count_if(F.col("source") == SOURCE_HISTORY).alias("n_history"),
        F.count_if(F.col("source") == SOURCE_OFFLINE).alias("n_offline"),
        F.count_if(F.col("source") == SOURCE_PROMOTED).alias("n_promoted"),
    )
    return freq.withColumn("n", F.col("n_history") + F.col("n_offline") + F.col("n_promoted"))


def unigram_word_model(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Relative frequency of each model word: (word, n, p)."""
    counts = word_model(spark, tables_dir, threshold).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("p", (F.col("n") / total).cast("double"))


def new_vocabulary_from_online(
    spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD
) -> DataFrame:
    """Promoted online values that no offline token or history value already holds."""
    known = history_words(spark, tables_dir).unionByName(offline_tokens(spark, tables_dir)).distinct()
    return promoted_words(spark, tables_dir, threshold).join(known, "word", "left_anti").select("word", "n")


def offline_online_overlap(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Strings that are both offline tokens and online values, with both counts.

    Both sides are aggregated by word first, so the join sees one row per word
    on each side and reuses the aggregation's hash partitioning.
    """
    offline = offline_tokens(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("offline_n"))
    online = online_word_counts(spark, tables_dir).withColumnRenamed("n", "online_n")
    both = offline.join(online, "word")
    return both.select(
        "word", "offline_n", "online_n", (F.col("online_n") >= F.lit(int(threshold))).alias("promoted")
    )


def model_growth_by_day(spark: SparkSession, tables_dir: str, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """New distinct model words per UTC day and the model's vocabulary size so far.

    A word enters the model at its earliest entry: the timestamp of a history
    record holding it, of an offline record yielding it as a token, or of the
    online record that promoted it. The first-seen time is a partial minimum
    per word; the running total runs over one row per day.
    """
    hist = topic_values(read_records(spark, table_path(tables_dir, MODEL_TABLE)), MODEL_TOPIC, ("timestamp",))
    off = topic_values(read_records(spark, table_path(tables_dir, OFFLINE_TABLE)), OFFLINE_TOPIC, ("timestamp",))
    entries = (
        hist.select(F.col("value").alias("word"), "timestamp")
        .unionByName(off.select(F.explode(split_tokens("value")).alias("word"), "timestamp"))
        .unionByName(
            promotion_events(spark, tables_dir, threshold).select("word", F.col("promoted_at").alias("timestamp"))
        )
    )
    first = entries.groupBy("word").agg(F.min("timestamp").alias("first_seen"))
    daily = first.groupBy(utc_floor("first_seen", DAY_MICROS).alias("day")).agg(F.count(F.lit(1)).alias("new_words"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("model_words", F.sum("new_words").over(running).cast("long"))


def offline_record_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct offline record: tokens, empty tokens and characters it yields.

    The measures are computed on the map side and only the small result rows
    are shuffled to collapse replayed copies.
    """
    recs = read_records(spark, table_path(tables_dir, OFFLINE_TABLE))
    kept = recs.where((F.col("topic") == F.lit(OFFLINE_TOPIC)) & F.col("value").isNotNull())
    text = decode_utf8("value")
    stats = kept.select(
        "partition",
        "offset",
        token_count(text).alias("n_tokens"),
        empty_token_count(text).alias("n_empty"),
        F.char_length(text).cast("long").alias("n_chars"),
    )
    return distinct_records(stats, ("partition", "offset"))


__all__ = [
    "history_words",
    "model_entries",
    "model_word_frequency",
    "new_vocabulary_from_online",
    "offline_online_overlap",
    "offline_record_token_stats",
    "offline_records",
    "offline_tokens",
    "promoted_words",
    "unigram_word_model",
    "word_model",
    "word_model_batch_replay",
]


# --- reference SQL (DuckDB, tables registered as views under their names) ------


def _distinct_values_cte(name: str, table: str, topic: str) -> str:
    return f"""{name} AS (
  SELECT "partition", "offset", {_sql_decode('value')} AS value
  FROM (SELECT "partition", "offset", any_value(value) AS value FROM {table}
        WHERE topic = '{topic}' AND value IS NOT NULL GROUP BY "partition", "offset"))"""


# History values, offline records, offline tokens, promoted values, and the model.
MODEL_CTES_SQL = f"""{ONLINE_COUNTS_CTES_SQL},
{_distinct_values_cte('history', 'model_history', 'current.model')},
{_distinct_values_cte('offline', 'offline_input', 'offline.input')},
tokens AS (SELECT unnest(string_split(value, ' ')) AS word FROM offline),
promoted AS (SELECT word, n FROM counts WHERE n >= 5),
model AS (
  SELECT value AS word, 'history' AS source FROM history
  UNION ALL SELECT word, 'offline' FROM tokens
  UNION ALL SELECT word, 'promoted' FROM promoted)"""

WORD_MODEL_SQL = f"WITH {MODEL_CTES_SQL}\nSELECT word FROM model"

MODEL_WORD_FREQUENCY_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT word,
       count(*) FILTER (WHERE source = 'history') AS n_history,
       count(*) FILTER (WHERE source = 'offline') AS n_offline,
       count(*) FILTER (WHERE source = 'promoted') AS n_promoted,
       count(*) AS n
FROM model GROUP BY word"""

UNIGRAM_WORD_MODEL_SQL = f"""WITH {MODEL_CTES_SQL},
freq AS (SELECT word, count(*) AS n FROM model GROUP BY word)
SELECT word, n, CAST(n AS DOUBLE) / sum(n) OVER () AS p FROM freq"""

NEW_VOCABULARY_FROM_ONLINE_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT word, n FROM promoted
WHERE word NOT IN (SELECT value FROM history UNION SELECT word FROM tokens)"""

OFFLINE_ONLINE_OVERLAP_SQL = f"""WITH {MODEL_CTES_SQL},
offline_freq AS (SELECT word, count(*) AS offline_n FROM tokens GROUP BY word)
SELECT o.word, o.offline_n, c.n AS online_n, c.n >= 5 AS promoted
FROM offline_freq o JOIN counts c ON o.word = c.word"""

OFFLINE_RECORD_TOKEN_STATS_SQL = f"""WITH {_distinct_values_cte('offline', 'offline_input', 'offline.input')}
SELECT "partition", "offset",
       CAST(len(string_split(value, ' ')) AS BIGINT) AS n_tokens,
       CAST(len(list_filter(string_split(value, ' '), lambda t: t = '')) AS BIGINT) AS n_empty,
       CAST(length(value) AS BIGINT) AS n_chars
FROM offline"""

HISTORY_WORDS_SQL = f"""WITH {_distinct_values_cte('history', 'model_history', 'current.model')}
SELECT value AS word FROM history"""

OFFLINE_TOKEN_RECORDS_SQL = f"""WITH {_distinct_values_cte('offline', 'offline_input', 'offline.input')}
SELECT CAST(NULL AS VARCHAR) AS "key", unnest(string_split(value, ' ')) AS value FROM offline"""

MODEL_GROWTH_BY_DAY_SQL = f"""WITH {ONLINE_COUNTS_CTES_SQL},
hist AS (
  SELECT any_value("timestamp") AS ts, any_value(value) AS value FROM model_history
  WHERE topic = 'current.model' AND value IS NOT NULL GROUP BY "partition", "offset"),
off AS (
  SELECT any_value("timestamp") AS ts, any_value(value) AS value FROM offline_input
  WHERE topic = 'offline.input' AND value IS NOT NULL GROUP BY "partition", "offset"),
ordered AS (
  SELECT value AS word, "timestamp" AS ts,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM counted),
entries AS (
  SELECT {_sql_decode('value')} AS word, ts FROM hist
  UNION ALL SELECT unnest(string_split({_sql_decode('value')}, ' ')) AS word, ts FROM off
  UNION ALL SELECT word, ts FROM ordered WHERE rn = 5),
first_seen AS (SELECT word, min(ts) AS ts FROM entries GROUP BY word),
daily AS (
  SELECT date_trunc('day', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day, count(*) AS new_words
  FROM first_seen GROUP BY 1)
SELECT day, new_words, CAST(sum(new_words) OVER (ORDER BY day) AS BIGINT) AS model_words FROM daily"""
