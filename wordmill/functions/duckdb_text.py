"""DuckDB SQL text used by the reference SQL that the tests compare queries with.

DuckDB refuses to cast invalid UTF-8 to text, so ``duckdb_decode`` spells out
the Unicode substitution practice in SQL: the payload's hex digits are cut into
well-formed UTF-8 sequences, maximal prefixes of well-formed sequences, and
single bytes; well-formed sequences decode as themselves and every other piece
becomes one U+FFFD.
"""

from __future__ import annotations

# One continuation byte (80-BF) in upper-case hex.
_CONT = "[89AB][0-9A-F]"
# Lead bytes with their restricted second byte, per the UTF-8 well-formed table.
_LEAD2 = "(?:C[2-9A-F]|D[0-9A-F])"
_LEAD3_2 = f"(?:E0[AB][0-9A-F]|E[1-9A-CEF]{_CONT}|ED[89][0-9A-F])"
_LEAD4_2 = f"(?:F0(?:9[0-9A-F]|[AB][0-9A-F])|F[1-3]{_CONT}|F48[0-9A-F])"

_VALID = f"(?:[0-7][0-9A-F]|{_LEAD2}{_CONT}|{_LEAD3_2}{_CONT}|{_LEAD4_2}{_CONT}{_CONT})"
_PREFIX = f"(?:{_LEAD4_2}{_CONT}|{_LEAD4_2}|{_LEAD3_2}|{_LEAD2}|E[0-9A-F]|F[0-4])"
_PIECE = f"{_VALID}|{_PREFIX}|[0-9A-F]{{2}}"


def duckdb_decode(col: str) -> str:
    """SQL expression: BLOB column ``col`` decoded as UTF-8 with replacement."""
    pieces = f"regexp_extract_all(hex({col}), '{_PIECE}')"
    mapped = (
        f"list_transform({pieces}, lambda t: CASE WHEN regexp_full_match(t, '{_VALID}') "
        f"THEN decode(unhex(t)) ELSE chr(65533) END)"
    )
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN regexp_full_match(hex({col}), '{_VALID}*') THEN decode({col}) "
        f"ELSE array_to_string({mapped}, '') END)"
    )


def duckdb_is_valid_utf8(col: str) -> str:
    """SQL expression: true when BLOB column ``col`` is well-formed UTF-8."""
    return f"regexp_full_match(hex({col}), '{_VALID}*')"
