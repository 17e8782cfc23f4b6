"""Text expressions: whitespace classes, stripping and the three tokenizers.

All of them are JVM-side regular expressions, so they run inside whole-stage code
generation; the only Python in this module is the tuple-style formatter, which is a
vectorized pandas UDF applied to aggregated rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The 29 code points Python's str.split() and str.strip() treat as whitespace:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")

# The same set as a Java (and RE2) character class.
WS = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Delimiters of the ASCII tokenizer: space, tab, LF, CR and form feed.
ASCII_DELIMS = r"[ \t\n\r\f]"

MODES = ("unicode", "ascii", "space")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode whitespace at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def is_blank(c) -> Column:
    """True when the text is empty or only Unicode whitespace."""
    return _col(c).rlike(f"^{WS}*$")


def tokens(c, mode: str = "unicode") -> Column:
    """Array of tokens of a text column.

    ``unicode``: runs of Unicode whitespace separate tokens, no empty tokens.
    ``ascii``: runs of space, tab, LF, CR and form feed separate tokens, no empty tokens.
    ``space``: every single space separates fields, so empty fields are tokens too.
    """
    c = _col(c)
    if mode == "unicode":
        return F.array_remove(F.split(c, f"{WS}+", -1), "")
    if mode == "ascii":
        return F.array_remove(F.split(c, f"{ASCII_DELIMS}+", -1), "")
    if mode == "space":
        return F.split(c, " ", -1)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")


@F.pandas_udf(StringType())
def _tuple_repr(words: pd.Series, counts: pd.Series) -> pd.Series:
    return pd.Series([repr((w, int(n))) for w, n in zip(words, counts)], dtype=object)


def python_tuple_repr(word, count) -> Column:
    """The text Python prints for the tuple (word, count), e.g. ('cat', 1) or ("it's", 1).

    Python picks the quote character and escapes unprintable code points by its own
    Unicode tables, so this one formatter runs as an Arrow-batched pandas UDF. It is
    meant for aggregated rows (one per distinct word), never per token.
    """
    return _tuple_repr(_col(word), _col(count))
