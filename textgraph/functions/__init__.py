"""Column expressions shared by the operators: whitespace, ids, hashing and formatting."""

from textgraph.functions.text import (ASCII_DELIMS, WS, is_blank, python_tuple_repr, strip_ws,
                                      tokens, UNICODE_WS_CHARS)
from textgraph.functions.ids import (digits_only, hash_bucket, id_sort_key, pair_key, parse_id,
                                     parse_int_strict)

__all__ = [
    "ASCII_DELIMS", "WS", "UNICODE_WS_CHARS", "is_blank", "python_tuple_repr", "strip_ws", "tokens",
    "digits_only", "hash_bucket", "id_sort_key", "pair_key", "parse_id", "parse_int_strict",
]
