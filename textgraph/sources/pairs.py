"""Intermediate text formats of the recommendation job.

* pair evidence ``a,b<TAB>marker`` -- marker ``-1`` means a and b are friends, any other
  marker is one mutual friend;
* pair counts ``a,b<TAB>n``;
* scored lists ``user<TAB>c:n,c:n,...``.

Malformed lines and items are dropped silently, as the rules below describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.ids import digits_only, parse_id, parse_int_strict
from textgraph.functions.text import strip_ws


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files (or folders of part files) as ``line_id, line`` with a declared schema.

    Several paths are read as one input (a bag union of shards). ``line_id`` is a
    struct that sorts in read order: the position of the input path in ``paths``,
    then the file path (part files sort in write order), the byte offset of the
    file split and the row's position within the split. Spark packs splits into
    tasks by size, so a plain scan-time id would not follow file order.
    """
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    roots = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        uri = str(hp.getFileSystem(conf).makeQualified(hp).toUri().toString())
        roots.append(uri.replace(":///", ":/", 1))  # as file metadata spells it
    file_path = F.col("_metadata.file_path")
    index = F.lit(len(roots))
    for i, root in reversed(list(enumerate(roots))):
        inside = (file_path == root) | file_path.startswith(root.rstrip("/") + "/")
        index = F.when(inside, F.lit(i)).otherwise(index)
    df = spark.read.schema("line STRING").option("lineSep", "\n").text(paths)
    order = F.struct(index.alias("input"), file_path.alias("file"),
                     F.col("_metadata.file_block_start").alias("offset"),
                     F.monotonically_increasing_id().alias("row"))
    return df.select(order.alias("line_id"), "line")


def parse_pair_evidence(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``a BIGINT, b BIGINT, marker STRING, is_friend BOOLEAN`` from evidence lines.

    A line is used when it has exactly two tab fields and its key has exactly two
    comma items that are ASCII digits after stripping. ``a <= b`` numerically.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    ids = F.split(F.get(fields, 0), ",", -1)
    x = parse_id(strip_ws(F.get(ids, 0)))
    y = parse_id(strip_ws(F.get(ids, 1)))
    marker = strip_ws(F.get(fields, 1))
    parsed = lines.select(
        F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), marker.alias("marker"),
        (marker == "-1").alias("is_friend"),
        ((F.size(fields) == 2) & (F.size(ids) == 2) & x.isNotNull() & y.isNotNull()).alias("_valid"),
    )
    return parsed.where("_valid").drop("_valid")


def parse_pair_counts(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """``line_id, a, b, mutual`` from valid pair-count lines.

    Valid: exactly two tab fields; the count is an integer (whitespace around allowed)
    above zero; the key has exactly two comma items of ASCII digits. ``a <= b``.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    ids = F.split(F.get(fields, 0), ",", -1)
    x = parse_id(F.get(ids, 0))
    y = parse_id(F.get(ids, 1))
    n = parse_int_strict(strip_ws(F.get(fields, 1)))
    parsed = lines.select(
        F.col(id_col).alias("line_id"),
        F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), n.alias("mutual"),
        ((F.size(fields) == 2) & (F.size(ids) == 2) & x.isNotNull() & y.isNotNull()).alias("_valid"),
    )
    return parsed.where(F.col("_valid") & (F.col("mutual") > 0)).drop("_valid")


def parse_scored_lists(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """``line_id, user_id, items ARRAY<STRUCT<candidate, mutual>>`` from scored-list lines.

    A line is used when it has exactly two tab fields and its stripped first field is
    ASCII digits. Items are split at the first colon; both sides stripped must be
    non-empty, the candidate all digits and the count an optional sign and digits.
    Zero and negative counts are kept. A used line with no valid item keeps its user.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    raw_items = F.filter(F.split(F.get(fields, 1), ",", -1), lambda s: s != "")
    halves = F.transform(raw_items, lambda s: F.split(s, ":", 2))
    typed = F.transform(halves, lambda h: F.struct(
        F.when(F.size(h) == 2, parse_id(strip_ws(F.get(h, 0)))).alias("candidate"),
        F.when(F.size(h) == 2, parse_int_strict(strip_ws(F.get(h, 1)))).alias("mutual")))
    items = F.filter(typed, lambda s: s["candidate"].isNotNull() & s["mutual"].isNotNull())
    parsed = lines.select(
        F.col(id_col).alias("line_id"),
        parse_id(strip_ws(F.get(fields, 0))).alias("user_id"),
        F.when(F.size(fields) == 2, items).alias("items"),
    )
    return parsed.where(F.col("user_id").isNotNull() & F.col("items").isNotNull())


def read_pair_evidence(spark: SparkSession, paths) -> DataFrame:
    return parse_pair_evidence(read_lines(spark, paths))


def read_pair_counts(spark: SparkSession, paths) -> DataFrame:
    return parse_pair_counts(read_lines(spark, paths))


def read_scored_lists(spark: SparkSession, paths) -> DataFrame:
    return parse_scored_lists(read_lines(spark, paths))


__all__ = ["digits_only", "parse_pair_counts", "parse_pair_evidence", "parse_scored_lists",
           "read_lines", "read_pair_counts", "read_pair_evidence", "read_scored_lists"]
