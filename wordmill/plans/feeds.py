"""Reproducible test-word feeds drawn from a word list.

Row ``id`` gets the list entry at index h mod n, where n is the list length and
h the unsigned integer of the first eight hex digits of MD5('<seed>:<id>'). The
word depends only on the seed and the id, so the feed is the same at any
partitioning, in batch or as a rate-limited stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.text import feed_index
from wordmill.operators.sizing import DEFAULT_BROADCAST_ROWS
from wordmill.schemas import VOCABULARY_TABLE
from wordmill.sources.storage import table_path
from wordmill.sources.topics import read_vocabulary

# Positions of a word list that are numbered together.
POSITION_BLOCK = 1 << 16


def word_list(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Entries of one vocabulary list as (idx, word), idx counting them by position from 0.

    Positions may start anywhere and have gaps. Entries are numbered within
    blocks of positions, and each block starts after the entries before it.
    """
    vocab = read_vocabulary(spark, table_path(tables_dir, VOCABULARY_TABLE))
    entries = vocab.where(F.col("list_name") == F.lit(list_name)).select(
        F.expr(f"position div {POSITION_BLOCK}").alias("block"), "position", "word_id", "word"
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = entries.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("position", "word_id"))
    return entries.withColumn("place", place).join(starts, "block").select(
        (F.col("start") + F.col("place") - 1).alias("idx"), "word"
    )


def literal_word_list(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    """A word list given in code, as (idx, word)."""
    return spark.createDataFrame([(i, w) for i, w in enumerate(words)], "idx long, word string")


def draw_words(ids: DataFrame, words: DataFrame, n: int, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Attach a word to every id: (id, word). ``words`` is (idx, word) of length ``n``.

    ``n`` is the list's exact row count, so it doubles as the size check: a
    list within the broadcast bound is broadcast and a feed of any length never
    shuffles its ids; a longer list is joined by shuffle.
    """
    if n <= 0:
        raise ValueError("the word list is empty")
    keyed = ids.select(F.col(id_col).cast("long").alias("id")).withColumn("idx", feed_index(seed, "id", n))
    side = F.broadcast(words) if n <= DEFAULT_BROADCAST_ROWS else words
    return keyed.join(side, "idx").select("id", "word")


def random_word_feed(
    spark: SparkSession, tables_dir: str, list_name: str = "default", seed: int = 42, rows: int = 10_000
) -> DataFrame:
    """``rows`` feed rows (id 0 .. rows - 1) drawn from a vocabulary list."""
    words = word_list(spark, tables_dir, list_name)
    n = words.count()
    return draw_words(spark.range(int(rows)), words, n, seed)


# --- reference SQL (DuckDB, tables registered as views under their names) ------

RANDOM_WORD_FEED_SQL = """WITH words AS (
  SELECT row_number() OVER (ORDER BY "position", word_id) - 1 AS idx, word
  FROM vocabulary WHERE list_name = 'default')
SELECT CAST(i.range AS BIGINT) AS id, w.word
FROM range(10000) i
JOIN words w
  ON w.idx = CAST(concat('0x', substr(md5(concat('42:', i.range)), 1, 8)) AS BIGINT)
                    % (SELECT count(*) FROM words)"""
