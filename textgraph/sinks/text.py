"""Line-oriented text outputs.

Every ``format_*`` function turns typed rows into a one-column ``value`` DataFrame (plus
the sort columns it needs), so formats can be checked without files. ``write_lines``
writes such a frame as a folder of part files; when an order is given, the rows are
range-partitioned and sorted in parallel, so reading the parts in name order gives the
global order. ``single_file`` then concatenates the ordered parts into one file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.text import python_tuple_repr


def _ids_text(arr) -> Column:
    return F.array_join(F.transform(arr, lambda x: x.cast("string")), ",")


def format_word_counts(counts: DataFrame, style: str = "tsv", keep: tuple | list = ()) -> DataFrame:
    """``tuple``: ('w', 3) as Python prints it; ``tsv``: w<TAB>3; ``space``: w 3."""
    if style == "tuple":
        value = python_tuple_repr("word", "count")
    elif style == "tsv":
        value = F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string"))
    elif style == "space":
        value = F.concat(F.col("word"), F.lit(" "), F.col("count").cast("string"))
    else:
        raise ValueError(f"unknown word-count style {style!r}")
    return counts.select(*keep, "word", value.alias("value"))


def format_recommendations(recs: DataFrame, col: str = "recommendations") -> DataFrame:
    """``user<TAB>c1,c2``; an empty list keeps the tab."""
    return recs.select("user_id", F.concat(F.col("user_id").cast("string"), F.lit("\t"),
                                           _ids_text(F.col(col))).alias("value"))


def format_scored_lists(lists: DataFrame) -> DataFrame:
    """``user<TAB>c:n,c:n`` from ``user_id, candidates ARRAY<STRUCT<candidate, mutual>>``."""
    items = F.array_join(F.transform("candidates", lambda s: F.concat(
        s["candidate"].cast("string"), F.lit(":"), s["mutual"].cast("string"))), ",")
    return lists.select("user_id", F.concat(F.col("user_id").cast("string"), F.lit("\t"), items).alias("value"))


def format_pair_evidence(evidence: DataFrame) -> DataFrame:
    """``pair_key<TAB>marker`` with ``-1`` for friendship markers."""
    return evidence.select(F.concat("pair_key", F.lit("\t"), "marker").alias("value"))


def format_pair_counts(counts: DataFrame) -> DataFrame:
    """``pair_key<TAB>mutual``."""
    return counts.select(*[c for c in counts.columns if c == "bucket"],
                         F.concat("pair_key", F.lit("\t"), F.col("mutual").cast("string")).alias("value"))


def write_lines(lines: DataFrame, path: str, order: list | None = None, single_file: bool = False,
                partition_by: list[str] | None = None) -> None:
    """Write the ``value`` column as text, replacing any earlier output at ``path``.

    ``order``: columns or expressions giving the line order across part files.
    ``partition_by``: one sub-folder per value of these columns (``col=value``).
    ``single_file``: ``path`` becomes one file holding the ordered lines.
    """
    df = lines
    if order:
        df = df.orderBy(*order)
    keep = ["value"] + list(partition_by or [])
    df = df.select(*keep)
    if not single_file:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.text(path)
        return
    parts = f"{path.rstrip('/')}._parts-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").text(parts)
    merge_parts(lines.sparkSession, parts, path)


def merge_parts(spark: SparkSession, folder: str, target: str) -> None:
    """Concatenate the part files of ``folder`` in name order into the file ``target``.

    On HDFS the name node joins the parts without copying any bytes, and the joined file
    takes the place of an earlier ``target`` in one step. Elsewhere the bytes are streamed
    by the Hadoop client, the same work as ``hdfs dfs -getmerge``. ``folder`` is a staging
    folder this module made in the same call, and it is removed afterwards.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    src = hpath(folder)
    fs = src.getFileSystem(conf)
    files = [st for st in fs.listStatus(src) if str(st.getPath().getName()).startswith("part-") and st.getLen() > 0]
    parts = sorted((st.getPath() for st in files), key=lambda p: str(p.getName()))
    if parts and str(fs.getScheme()) == "hdfs" and _concat_on_name_node(spark, fs, parts):
        replace_file(spark, str(parts[0].toString()), target)
    else:
        out = fs.create(hpath(target), True)
        try:
            for part in parts:
                stream = fs.open(part)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
                finally:
                    stream.close()
        finally:
            out.close()
    fs.delete(src, True)


def _concat_on_name_node(spark: SparkSession, fs, parts: list) -> bool:
    """Append all ``parts`` to the first, as one step of the name node; False if it refuses."""
    rest = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
    for i, part in enumerate(parts[1:]):
        rest[i] = part
    try:
        if len(rest):
            fs.concat(parts[0], rest)
        return True
    except (Py4JJavaError, PySparkException):
        return False


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system, in place of any file there."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    path = hadoop.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.FileContext.getFileContext(path.getFileSystem(conf).getUri(), conf).rename(hadoop.Path(source), path, options)


def write_word_counts(counts: DataFrame, path: str, style: str = "tsv", sort: bool = True,
                      single_file: bool = False) -> None:
    """Word counts as ``tuple``, ``tsv`` or ``space`` lines, sorted by word unless told otherwise."""
    write_lines(format_word_counts(counts, style), path, order=["word"] if sort else None,
                single_file=single_file)


def write_pair_evidence(evidence: DataFrame, path: str) -> None:
    """Evidence rows ``pair_key, marker`` as ``pair_key<TAB>marker`` lines (repeats kept)."""
    write_lines(format_pair_evidence(evidence), path)


def add_missing_folders(spark: SparkSession, path: str, column: str, values: Iterable) -> None:
    """Give every value without lines an empty ``column=<value>`` folder in partitioned output."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder_name = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for value in values:
        folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{folder_name(column, str(value))}")
        folder.getFileSystem(conf).mkdirs(folder)


def write_pair_counts(shards: DataFrame, path: str, buckets: int = 6) -> None:
    """Pair counts ``pair_key, mutual, bucket`` as lines in one ``bucket=<n>`` folder per bucket."""
    write_lines(format_pair_counts(shards), path, partition_by=["bucket"])
    add_missing_folders(shards.sparkSession, path, "bucket", range(buckets))


def write_scored_lists(lists: DataFrame, path: str) -> None:
    """``user<TAB>c:n,...`` lines in numeric user order."""
    write_lines(format_scored_lists(lists), path, order=["user_id"])


def write_recommendations(recs: DataFrame, path: str, order: Column | None = None, col: str = "recommendations",
                          single_file: bool = False) -> None:
    """``user<TAB>c1,c2`` lines in user order (``order``: a sort expression for text ids)."""
    write_lines(format_recommendations(recs, col), path, order=[F.col("user_id") if order is None else order],
                single_file=single_file)


def write_cohort_report(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Report lines of ``position, line`` in position order, as one file unless told otherwise."""
    write_lines(report.select("position", F.col("line").alias("value")), path, order=["position"],
                single_file=single_file)


def write_runs(runs: DataFrame, path: str) -> None:
    """Run records as JSON Lines, one object per run (``read_runs`` reads this and arrays)."""
    runs.write.mode("overwrite").json(path)


def write_summary(summary_value: DataFrame, path: str) -> None:
    """A one-row ``value`` frame holding the JSON summary object, written as one file."""
    write_lines(summary_value.select("value"), path, single_file=True)
