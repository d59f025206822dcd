"""Neighbouring tokens that occur together more often than chance allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import split_tokens


def _evidence(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the log-likelihood ratio; an empty cell has none."""
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def phrases(texts: DataFrame, text_col: str = "value", least: int = 2, least_score: float = 10.83) -> DataFrame:
    """Pairs of a token and the next one: ``first_word``, ``second_word``, ``n`` and ``score``.

    ``score`` is the log-likelihood ratio of the table 'begins with the first word or
    not' by 'ends with the second or not'; 10.83 is its 0.1% level. Kept are pairs
    seen at least ``least`` times and more often than by chance. Texts are split at
    every single space and no pair spans two texts. Pairs are counted before any
    shuffle, so a frequent pair is no more work than a rare one.
    """
    tokens = texts.where(F.col(text_col).isNotNull()).select(split_tokens(text_col).alias("tokens")).where(F.size("tokens") > 1)
    pair = F.arrays_zip(F.slice("tokens", F.lit(1), F.size("tokens") - 1).alias("first_word"), F.slice("tokens", F.lit(2), F.size("tokens") - 1).alias("second_word"))
    counts = tokens.select(F.inline(pair)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    beginning = counts.groupBy("first_word").agg(F.sum("n").alias("a"))
    ending = counts.groupBy("second_word").agg(F.sum("n").alias("b"))
    rows = counts.where(F.col("n") >= F.lit(least)).join(beginning, "first_word").join(ending, "second_word")
    n, a, b, whole = (column.cast("double") for column in (F.col("n"), F.col("a"), F.col("b"), total))
    cells = ((n, a, b), (a - n, a, whole - b), (b - n, whole - a, b), (whole - a - b + n, whole - a, whole - b))
    rows = rows.where(n * whole > a * b).withColumn("score", 2 * sum((_evidence(*cell, whole) for cell in cells), F.lit(0.0)))
    return rows.where(F.col("score") >= F.lit(least_score)).select("first_word", "second_word", "n", "score")
