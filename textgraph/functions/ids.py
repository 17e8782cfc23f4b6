"""Id expressions: strict parsing, text pair keys, sort keys and reproducible buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c) -> Column:
    """True when the text is one or more ASCII digits."""
    return _col(c).rlike(r"^[0-9]+\z")


def parse_id(c) -> Column:
    """BIGINT value of an all-digit text; null for anything else or an overflow."""
    c = _col(c)
    return F.when(digits_only(c), c.try_cast("bigint"))


def parse_int_strict(c) -> Column:
    """BIGINT value of an optional sign followed by ASCII digits; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def pair_key(a, b) -> Column:
    """Text key of an unordered pair: both ids as text, in code point order, joined by ','."""
    sa, sb = _col(a).cast("string"), _col(b).cast("string")
    return F.concat_ws(",", F.least(sa, sb), F.greatest(sa, sb))


def hash_bucket(key, n: int) -> Column:
    """Reproducible bucket of a text key: first 8 hex digits of its MD5, modulo n."""
    first8 = F.substring(F.md5(_col(key).cast("binary")), 1, 8)
    return F.pmod(F.conv(first8, 16, 10).cast("long"), F.lit(n)).cast("int")


def id_sort_key(c) -> Column:
    """Sort key for text ids: all-digit ids first by numeric value, then by text; others by text.

    The numeric value of a digit string of any length is ordered by (length without
    leading zeros, digits), so no decimal overflow is possible.
    """
    c = _col(c)
    numeric = digits_only(c)
    stripped = F.regexp_replace(c, "^0+", "")
    return F.struct(
        F.when(numeric, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
        F.when(numeric, F.length(stripped)).alias("digits"),
        F.when(numeric, stripped).alias("value"),
        c.alias("text"),
    )
