"""Entries of a word list, of one or more tokens, in split sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import split_tokens
from wordmill.operators.sizing import broadcast_if_small
from wordmill.schemas import TOKEN_DELIMITER


def entry_mentions(sentences: DataFrame, entries: DataFrame, keys: tuple[str, ...], text_col: str = "value", entry_col: str = "word") -> DataFrame:
    """How often each entry stands in each sentence: ``keys``, the other columns of ``entries``, ``mentions``.

    Both are split at every single space; tokens compare exactly, and mentions may
    overlap. The runs of tokens as long as some entry are looked up by equality, so
    neither side is compared with all of the other. Entries with the same words are
    found each. Sentences are told apart by ``keys``; null texts and entries have
    no mentions.
    """
    others = [name for name in entries.columns if name != entry_col]
    entries = entries.where(F.col(entry_col).isNotNull())
    # Few lengths occur, however many entries there are.
    lengths = entries.select(F.array_sort(F.collect_set(F.size(split_tokens(entry_col))))).scalar()
    tokens = sentences.where(F.col(text_col).isNotNull()).select(*keys, split_tokens(text_col).alias("tokens")).withColumn("lengths", lengths)
    run = lambda length: lambda start: F.array_join(F.slice("tokens", start, length), TOKEN_DELIMITER)
    runs = lambda length: F.transform(F.sequence(F.lit(1), F.size("tokens") - length + 1), run(length))
    fitting = F.filter("lengths", lambda length: length <= F.size("tokens"))
    found = tokens.select(*keys, F.explode(F.flatten(F.transform(fitting, runs))).alias(entry_col))
    return found.join(broadcast_if_small(entries), entry_col).groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("mentions"))
