"""Finds benchmark passages in documents, also where a few characters were changed.

If a passage of m bytes occurs with at most k edits, at least m - q + 1 - k*q of its q-grams
survive, and they lie on diagonals (document position minus passage position) no further
apart than k. So shared q-grams are counted in overlapping bands of diagonals, only bands
that reach that bound are looked at, and a banded alignment confirms or rejects them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from textgraph.llm.batches import keep_rows, texts_of

#: Length of a q-gram, in bytes of normalised text.
Q = 10

#: Edits allowed, as a share of a passage's length, as far as they must leave a q-gram whole.
EDIT_SHARE = 0.06

#: Bytes of passages that one pass over the documents looks for.
PASS_BYTES = 8 << 20

_TABLE_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLANKED = bytes(32 if chr(b) in string.punctuation else b for b in range(256))


def normalise(text: str) -> bytes:
    """Lower-case text as UTF-8, with single spaces for punctuation and white space."""
    return b" ".join(text.lower().encode("utf-8").translate(_BLANKED).split())


def edit_budget(size: int) -> int:
    """Edits allowed in a passage of ``size`` bytes."""
    return max(min(int(size * EDIT_SHARE), (size - Q) // Q), 0)


def _grams(text: bytes) -> np.ndarray:
    """A number for each q-gram of ``text``, mixed from its first and last eight bytes."""
    count = len(text) - Q + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    first = np.ndarray(count, "<u8", text, 0, (1,))
    last = np.ndarray(count, "<u8", text, Q - 8, (1,))
    return first * _MIX + (last ^ (last >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)


def edits_within(passage: bytes, region: bytes, budget: int, shift: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``passage`` into some part of ``region``, and where that part ends.

    Only alignments that start at most ``2 * shift`` bytes into the region and stray by at
    most ``budget`` from their diagonal are tried. None if all need more than ``budget``.
    """
    width = 2 * shift + 2 * budget + 1
    padded = np.frombuffer(b"\0" * budget + region + b"\0" * (len(passage) + width), np.uint8)
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # column d: passage bytes so far end at region byte i + d - budget
    for i, byte in enumerate(passage):
        row_next = np.minimum(row + (padded[i:i + width] != byte), np.append(row[1:], 1 << 30) + 1)
        row = np.minimum.accumulate(row_next - steps) + steps
        if row.min() > budget:
            return None
    best = int(row.argmin())
    return int(row[best]), len(passage) + best - budget


@dataclass(frozen=True)
class Passages:
    """Passages to look for, with an index of their q-grams."""

    ids: list
    texts: list[bytes]
    grams: np.ndarray  # distinct, ascending
    starts: np.ndarray  # where each gram's places start in owners and places
    owners: np.ndarray
    places: np.ndarray
    filter: np.ndarray
    least: np.ndarray  # shared q-grams below which a passage cannot occur within its budget

    @classmethod
    def of(cls, rows: list[tuple[object, bytes]]) -> Passages:
        texts = [text for _, text in rows]
        parts = [_grams(t) for t in texts]
        grams = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        owners = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        places = np.concatenate([np.arange(len(p)) for p in parts]) if parts else np.empty(0, np.int64)
        order = np.argsort(grams, kind="stable")
        distinct, starts = np.unique(grams[order], return_index=True)
        seen = np.zeros(1 << _TABLE_BITS, bool)
        seen[(distinct * _MIX) >> np.uint64(64 - _TABLE_BITS)] = True
        sizes = np.array([len(t) for t in texts], np.int64)
        least = sizes - Q + 1 - Q * np.array(list(map(edit_budget, sizes.tolist())), np.int64)
        return cls([i for i, _ in rows], texts, distinct, np.append(starts, len(grams)), owners[order], places[order],
                   seen, least)

    def budget(self, owner: int) -> int:
        return edit_budget(len(self.texts[owner]))

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(passage, edits, start, end)`` for each passage in ``text``; places are in normalised bytes."""
        document = normalise(text)
        codes = _grams(document)
        at = np.flatnonzero(self.filter[(codes * _MIX) >> np.uint64(64 - _TABLE_BITS)])
        gram = np.searchsorted(self.grams, codes[at])
        gram[gram == len(self.grams)] = 0
        same = self.grams[gram] == codes[at] if len(self.grams) else np.zeros(0, bool)
        at, gram = at[same], gram[same]
        if not len(at):
            return []
        counts = self.starts[gram + 1] - self.starts[gram]
        entry = np.repeat(self.starts[gram] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        owner, diagonal = self.owners[entry], np.repeat(at, counts) - self.places[entry]
        found = []
        for passage in np.flatnonzero(np.bincount(owner, minlength=len(self.least)) >= self.least):
            found += self._verify(int(passage), np.sort(diagonal[owner == passage]), document)
        return found

    def _verify(self, passage: int, diagonals: np.ndarray, document: bytes) -> list[tuple[int, int, int, int]]:
        """Occurrences in bands twice the budget wide that overlap by half and hold enough q-grams."""
        text, budget = self.texts[passage], self.budget(passage)
        step = budget + 1
        bands, counts = np.unique(np.concatenate([diagonals // step, diagonals // step - 1]), return_counts=True)
        found: list[tuple[int, int, int, int]] = []
        for band in bands[counts >= self.least[passage]]:
            start = max(int(band) * step - budget, 0)
            region = document[start:start + len(text) + 2 * step + 2 * budget]
            exact = region.find(text)
            hit = (0, exact + len(text)) if exact >= 0 else edits_within(text, region, budget, step + budget)
            if hit and not (found and start + hit[1] - len(text) < found[-1][3]):
                end = min(start + hit[1], len(document))
                found.append((passage, hit[0], max(end - len(text), 0), end))
        return found


def passage_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                   block_bytes: int = PASS_BYTES) -> Iterator[Passages]:
    """The benchmark's passages in blocks of about ``block_bytes``, each small enough to broadcast.

    Null texts, and those under ``Q`` bytes, which have no q-gram, are left out. Short ones are
    sought without edits. Repeated rows each give their passage.
    """
    block, held = [], 0
    for item, text in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        passage = normalise(text)
        if len(passage) < Q:
            continue
        block.append((item, passage))
        held += len(passage)
        if held >= block_bytes:
            yield Passages.of(block)
            block, held = [], 0
    if block:
        yield Passages.of(block)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", passage_col: str = "text") -> DataFrame:
    """``doc_id, item_id, edits, start, end``: every benchmark passage found in a document.

    ``start`` and ``end`` count bytes of the normalised text. Documents without a passage,
    and null or empty texts, give no row; repeated rows each give theirs. The documents are
    read once for every ``PASS_BYTES`` of passages, without a shuffle.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, edits int, start bigint, end bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for passages in passage_blocks(benchmark, item_col, passage_col):
        found = found.unionByName(rows.mapInArrow(_finder(docs, passages, to_arrow_type(benchmark.schema[item_col].dataType)), schema))
    return found


def _finder(docs: DataFrame, passages: Passages, item_type: pa.DataType):
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [(row, *hit) for row, text in enumerate(texts_of(batch.column(1))) for hit in shared.value.find(text)]
            row, item, edits, start, end = zip(*hits) if hits else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array([shared.value.ids[i] for i in item], item_type),
                 pa.array(edits, pa.int32()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                ["doc_id", "item_id", "edits", "start", "end"])

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", passage_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged; no shuffle."""
    for passages in passage_blocks(benchmark, item_col, passage_col):
        shared = docs.sparkSession.sparkContext.broadcast(passages)
        docs = keep_rows(docs, text_col, lambda texts, shared=shared: [not shared.value.find(t) for t in texts])
    return docs
