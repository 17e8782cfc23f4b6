"""Counts the tokens of whole texts without keeping the tokens.

Texts reach the tokenizer in groups of bounded size, so a task's memory does not depend on
how long its texts are. A text longer than ``PART`` is counted in parts. It is cut before a
space, where no token of the vocabulary can reach across, so the parts add up to the whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm.batches import texts_of

#: Characters after which a text is cut, and characters that are encoded in one call.
PART = 1 << 16
GROUP = 1 << 18

#: How vocabularies write a space.
SPACE = "▁"

_BEFORE_SPACE = re.compile(r"\w(?= \w)")


def read_model(spark: SparkSession, path: str) -> bytes:
    """The serialized tokenizer in the file ``path``; its size is fixed by its vocabulary."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class Counter:
    """Counts the tokens that a SentencePiece ``model`` gives for texts."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        #: Whether a text may be cut before a space: no token holds one after another character.
        self.cuts = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        # Most models put a space before every text; it then stands for the one at the cut.
        self.skipped = int(self.processor.encode("a", out_type=str)[0].startswith(SPACE))

    def parts(self, text: str) -> Iterator[str]:
        """``text`` in parts of about ``PART`` characters that have its tokens between them."""
        start = 0
        while self.cuts and len(text) - start > PART and (found := _BEFORE_SPACE.search(text, start + PART)):
            yield text[start:found.end()]
            start = found.end() + self.skipped
        yield text[start:]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        counts = [0] * len(texts)
        owners: list[int] = []
        group: list[str] = []
        size = 0

        def encode_group() -> None:
            for owner, ids in zip(owners, self.processor.encode(group, num_threads=1)):
                counts[owner] += len(ids)

        for number, text in enumerate(texts):
            for part in self.parts(text):
                if group and size + len(part) > GROUP:
                    encode_group()
                    owners, group, size = [], [], 0
                owners.append(number)
                group.append(part)
                size += len(part)
        encode_group()
        return counts


def token_counter(model: bytes) -> Callable[[Column], Column]:
    """A column function: the number of tokens of each text, 0 if it is null or empty."""

    @F.arrow_udf("bigint")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(model)
        for texts in columns:
            yield pa.array(counter.count(texts_of(texts)), pa.int64())

    return count


def count_tokens(docs: DataFrame, model: bytes, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``: the size of every whole text, and if it has over ``limit`` tokens.

    No begin, end or other special token is added, and the names of special tokens are
    ordinary text. A null or empty text has no bytes and no tokens. Repeated rows are
    counted each, and an empty table gives no rows. Rows are read in place, without a shuffle.
    """
    text = F.col(text_col)
    counted = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
                          token_counter(model)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
