"""Helpers for operators that read texts in Arrow batches inside Spark tasks.

Spark bounds each batch by rows and by bytes, so a task holds one batch of texts at a
time, however long the texts or the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of documents that no model learns from: one fifth, chosen by the id's CRC-32.
FOLDS = 5


def held_out(id_col: str) -> Column:
    """True for the fifth of ids kept apart for measuring models; null ids belong to it."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(FOLDS)) == 0


def texts_of(column: pa.Array) -> list[str]:
    """The texts of a string column, null as the empty text."""
    return [t or "" for t in column.to_pylist()]


def keep_rows(df: DataFrame, text_col: str, keep: Callable[[list[str]], Iterable[bool]]) -> DataFrame:
    """The rows whose text ``keep`` accepts, all columns as they were; no shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(list(keep(texts_of(batch.column(text_col)))), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def replace_texts(df: DataFrame, text_col: str, change: Callable[[str], str]) -> DataFrame:
    """All rows and columns, with ``change`` applied to every text that is not null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            new = pa.array([None if t is None else change(t) for t in batch.column(at).to_pylist()],
                           batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), new)

    return df.mapInArrow(run, df.schema)
