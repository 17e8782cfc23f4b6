"""Friend-list lines ``user<TAB>f1,f2,...`` parsed into typed adjacency rows.

Rules: strip Unicode whitespace from the line and skip it when nothing remains; split on
tab; the stripped first field is the user and must be all ASCII digits. With exactly two
fields, friends are the comma-separated items of the second, each stripped, empty items
dropped and non-digit items dropped, in written order with repeats kept. Any other field
count gives the user an empty list. Lines stay separate rows, even for the same user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.text import WS, strip_ws


# A friend item made of ASCII digits, with Unicode whitespace around it, between commas.
DIGIT_ITEM = f"(?:^|,){WS}*([0-9]+){WS}*(?=,|$)"
# The first tab field of a stripped line when it is ASCII digits after stripping.
DIGIT_USER = f"^{WS}*([0-9]+){WS}*(?:\\t|$)"
# The first tab field of a stripped line, without surrounding whitespace.
TEXT_USER = f"^{WS}*([^\\t]*?){WS}*(?:\\t|$)"


def _stripped(lines: DataFrame, line_col: str, id_col: str) -> DataFrame:
    """Stripped line, its tab count and its second field; blank lines are dropped."""
    s = strip_ws(F.col(line_col))
    stripped = lines.select(F.col(id_col).alias("line_id"), s.alias("_s")).where(F.col("_s") != "")
    tabs = F.length("_s") - F.length(F.replace(F.col("_s"), F.lit("\t"), F.lit("")))
    return stripped.select("line_id", "_s", (tabs == 1).alias("_two"),
                           F.substring_index(F.col("_s"), "\t", -1).alias("_body"))


def parse_adjacency(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """``line_id BIGINT, user_id BIGINT, friends ARRAY<BIGINT>`` from raw adjacency lines.

    Items are picked out by one regular expression per line and cast together, so the
    parse stays in generated code (no per-element lambdas).
    """
    base = _stripped(lines, line_col, id_col)
    user = F.regexp_extract(F.col("_s"), DIGIT_USER, 1)
    items = F.array_compact(F.regexp_extract_all(F.col("_body"), F.lit(DIGIT_ITEM), 1).try_cast("array<bigint>"))
    parsed = base.select(
        "line_id",
        F.when(user != "", user.try_cast("bigint")).alias("user_id"),
        F.when(F.col("_two"), items).otherwise(F.array().cast("array<bigint>")).alias("friends"))
    return parsed.where(F.col("user_id").isNotNull())


def parse_adjacency_text_ids(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Adjacency rows with ids kept verbatim as text: ``user_id STRING, friends ARRAY<STRING>``.

    The user is the stripped first field if non-empty; friends are the stripped,
    non-empty items of a two-field line. No digit check, so '007' and '7' differ.
    """
    base = _stripped(lines, line_col, id_col)
    items = F.filter(F.transform(F.split("_body", ",", -1), strip_ws), lambda item: item != "")
    parsed = base.select(
        "line_id",
        F.regexp_extract(F.col("_s"), TEXT_USER, 1).alias("user_id"),
        F.when(F.col("_two"), items).otherwise(F.array().cast("array<string>")).alias("friends"))
    return parsed.where(F.col("user_id") != "")


def read_adjacency(spark: SparkSession, paths, id_type: str = "bigint") -> DataFrame:
    """Parse adjacency text files; ``line_id`` is a unique (not dense) row id taken at the scan."""
    if isinstance(paths, str):
        paths = [paths]
    lines = (spark.read.schema("line STRING").text(list(paths))
             .select(F.monotonically_increasing_id().alias("line_id"), "line"))
    if id_type == "string":
        return parse_adjacency_text_ids(lines)
    return parse_adjacency(lines)
