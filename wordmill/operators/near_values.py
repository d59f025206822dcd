"""Pairs of values that are one edit apart, found by equal keys instead of comparing all pairs.

Two short values that differ by one inserted, deleted or replaced character become
equal when one character is left out of one or both. Each value is therefore filed
under itself and under everything that one deletion leaves of it. For long values
that would be many long keys; there, one edit leaves either the first or the second
half unchanged, and halves of long values are seldom shared by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters from which values are filed by halves; values of this length are filed both ways.
LONG_VALUE = 65


def _deletions(word: Column) -> Column:
    """Hashes of a value and of what each deletion leaves of it."""
    left_out = lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))
    places = F.when(F.char_length(word) > 0, F.sequence(F.lit(1), F.char_length(word))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), F.transform(places, left_out)))


def _halves(word: Column, length: Column) -> Column:
    """Hashes of the first and the second half that ``word`` shares with values of ``length`` characters."""
    half = F.floor(length / 2).cast("int")
    return F.array(F.xxhash64(length, F.lit("first"), F.substring(word, F.lit(1), half)), F.xxhash64(length, F.lit("second"), F.right(word, length - half)))


def one_edit_pairs(left: DataFrame, right: DataFrame, col: str = "word") -> DataFrame:
    """Pairs of distinct values one edit apart: the columns of ``left``, and those of ``right`` named ``near_...``.

    An edit inserts, deletes or replaces one Unicode code point. Both frames have
    each value once; null values have no pairs. The empty string is one edit from
    every single character.
    """
    word, length = F.col(col), F.char_length(col)
    short = F.when(length <= LONG_VALUE, _deletions(word)).otherwise(F.array().cast("array<bigint>"))
    none = F.array().cast("array<bigint>")
    own = F.when(length >= LONG_VALUE, _halves(word, length)).otherwise(none)
    # The other value may be a character shorter or longer.
    around = F.when(length >= LONG_VALUE, F.concat(*(_halves(word, length + F.lit(step)) for step in (-1, 0, 1)))).otherwise(none)
    left_keys = left.where(word.isNotNull()).select("*", F.explode(F.concat(short, around)).alias("edit_key"))
    right_keys = right.where(word.isNotNull()).select(*(F.col(name).alias(f"near_{name}") for name in right.columns), F.explode(F.concat(short, own)).alias("edit_key"))
    near = left_keys.join(right_keys, "edit_key").where(F.levenshtein(F.col(col), F.col(f"near_{col}"), 1) == 1)
    return near.drop("edit_key").distinct()
