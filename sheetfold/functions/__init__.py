"""Column expressions: null tokens and the name cleaning that makes names a key."""

from sheetfold.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    WHITESPACE_CLASS,
    blank_to_null,
    capitalize_name,
    clean_name,
    full_name_key,
    null_if_token,
    null_tokens_in_array,
    snake_case,
    strip_whitespace,
    utc_day,
    utc_midnight,
)

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "WHITESPACE_CLASS",
    "blank_to_null",
    "capitalize_name",
    "clean_name",
    "full_name_key",
    "null_if_token",
    "null_tokens_in_array",
    "snake_case",
    "strip_whitespace",
    "utc_day",
    "utc_midnight",
]
