"""Text expressions: UTF-8 repair, token splitting, feed hashing, normal forms.

Everything except ``normal_form`` is a built-in Spark expression, so it stays
inside whole-stage code generation. ``normal_form`` needs Unicode NFKC and full
case folding, which Spark SQL lacks; it is an Arrow-batched pandas UDF and is
meant to run over distinct values, never over raw rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.schemas import TOKEN_DELIMITER


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text; each maximal invalid byte subsequence becomes one U+FFFD.

    This is the Unicode substitution practice (also Python's
    ``bytes.decode("utf-8", "replace")`` and Kafka's string deserializer on the
    JVM). Null stays null and empty bytes give an empty string. Valid text is
    returned unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def byte_length(col: Column | str) -> Column:
    """Length in bytes of a binary or string column; null counts as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("long")


def split_tokens(col: Column | str) -> Column:
    """Array of the pieces between single spaces; k spaces give k + 1 pieces.

    Leading, trailing and doubled spaces give empty pieces, and tabs, newlines
    and other white space stay inside pieces. The limit of -1 keeps trailing
    empty pieces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, TOKEN_DELIMITER, -1)


def token_count(col: Column | str) -> Column:
    """Number of pieces ``split_tokens`` yields: the number of spaces plus one."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) - F.length(F.replace(c, F.lit(TOKEN_DELIMITER), F.lit(""))) + 1).cast("long")


def empty_token_count(col: Column | str) -> Column:
    """Number of empty pieces ``split_tokens`` yields."""
    return F.size(F.filter(split_tokens(col), lambda t: t == F.lit(""))).cast("long")


HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_floor(col: Column | str, unit_micros: int) -> Column:
    """Timestamp truncated to the start of its UTC hour, day, ... (``unit_micros`` long).

    Epoch arithmetic, so the result does not depend on the session time zone
    (``date_trunc`` truncates in the session zone).
    """
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(int(unit_micros))))


def feed_index(seed: int, id_col: Column | str, n: Column | int) -> Column:
    """Index into a word list of length ``n`` for a feed row.

    The index is h mod n, where h is the unsigned integer written by the first
    eight hex digits of the MD5 digest of the ASCII text '<seed>:<id>'. It
    depends only on the seed and the id, never on partitioning.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), c.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    size = F.lit(n) if isinstance(n, int) else n
    return F.pmod(h, size.cast("long"))


# Code points with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normal_form_of(text: str | None) -> str | None:
    """NFKC, then strip Unicode White_Space at both ends, then full case folding."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip(UNICODE_WHITE_SPACE).casefold()


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Vectorized ``normal_form_of`` for a string column."""
    return values.map(normal_form_of, na_action="ignore")


# ASCII code points with the Unicode White_Space property.
ASCII_WHITE_SPACE = "\t\n\u000b\u000c\r "


def is_ascii(col: Column | str) -> Column:
    """True when every character is ASCII (one byte per character)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c) == F.char_length(c)


def ascii_normal_form(col: Column | str) -> Column:
    """``normal_form_of`` for ASCII text, in the JVM.

    NFKC leaves ASCII unchanged and case folding ASCII is lower-casing, so the
    normal form is the lower-cased text trimmed of ASCII white space.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(ASCII_WHITE_SPACE)))
