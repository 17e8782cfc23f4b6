"""Plain text files as lines tagged with the file they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text(spark: SparkSession, paths, keep_cr: bool = False) -> DataFrame:
    """Lines of text files as ``dataset STRING, text STRING`` with a declared schema.

    ``dataset`` is the file name. Lines are split at LF, CR or CRLF by default; with
    ``keep_cr`` only LF ends a line, so a trailing CR stays in the text.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.schema("value STRING")
    if keep_cr:
        reader = reader.option("lineSep", "\n")
    df = reader.text(list(paths))
    return df.select(F.col("_metadata.file_name").alias("dataset"), F.col("value").alias("text"))


def written_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file, line_no, byte_start, line``: every line of text outputs, with its number and first byte.

    A path is a text file, or a folder of part files that make up the text in name order.
    Large files are read in splits by many tasks. Each split's lines and bytes are counted
    first, so a line's place is that within its split plus what earlier splits hold.
    """
    names = F.split("_metadata.file_path", "/")
    part = F.element_at(names, -1)
    lines = (spark.read.schema("line STRING").option("lineSep", "\n").text(paths)
             .select(F.when(part.startswith("part-"), F.element_at(names, -2)).otherwise(part).alias("file"),
                     F.struct(part.alias("part"), F.col("_metadata.file_block_start").alias("start")).alias("split"),
                     F.monotonically_increasing_id().alias("row"), "line"))
    size = F.octet_length("line") + 1
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "split").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes"))
              .select("file", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
                      F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before")))
    inside = Window.partitionBy("file", "split").orderBy("row")
    return (lines.withColumn("place", F.row_number().over(inside)).withColumn("through", F.sum(size).over(inside))
            .join(splits, ["file", "split"])
            .select("file", (F.col("lines_before") + F.col("place")).alias("line_no"),
                    (F.col("bytes_before") + F.col("through") - size).alias("byte_start"), "line"))
