"""Column expressions used by the operators; all but ``normal_form`` run in the JVM."""

from wordmill.functions.text import (
    byte_length,
    decode_utf8,
    empty_token_count,
    feed_index,
    is_valid_utf8,
    normal_form,
    split_tokens,
    token_count,
    utc_floor,
)

__all__ = [
    "byte_length",
    "decode_utf8",
    "empty_token_count",
    "feed_index",
    "is_valid_utf8",
    "normal_form",
    "split_tokens",
    "token_count",
    "utc_floor",
]
