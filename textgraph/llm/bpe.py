"""Byte-level BPE encoding and decoding by a published table of ranks.

A text is cut into pieces by the split pattern, and each piece is encoded on its own: its
bytes start as single tokens, and the neighbouring pair with the lowest rank is merged
until no pair has one. A segment tree over the piece's byte positions holds every live
pair's rank, so the leftmost lowest pair is at the root and a merge changes three leaves:
a piece of n bytes takes O(n log n) steps however long it is.

Short pieces, which are nearly all, go through their trees side by side as rows of numpy
arrays. A task remembers the words that it has encoded, up to a fixed number.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm.batches import texts_of

#: The split pattern published with the rank tables: contractions, words, numbers, signs, blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text whose distinct words are encoded together; longer texts are encoded in parts.
GROUP_CHARACTERS = 1 << 19

#: Pieces of up to so many bytes are encoded side by side, at most ``ROWS`` at a time.
SHORT = 64
ROWS = 1 << 15

#: Words, or pieces, and their ids that a task remembers before it starts afresh.
KNOWN_WORDS = 1 << 18
KNOWN_IDS = 1 << 20

_NO_PAIR = np.int64(1 << 62)

#: A space at an end of the text or beside other white space, and one that is neither.
_ODD_SPACE = re.compile(r"\A | (?:\s|\Z)|\s ")
_PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line.

    The table is a tokenizer's vocabulary: its size is fixed by the tokenizer, not by data.
    """
    lines = (row.value.split() for row in spark.read.text(path).collect())
    return {base64.b64decode(parts[0]): int(parts[1]) for parts in lines if len(parts) == 2}


def parts_of(text: str) -> Iterator[str]:
    """``text`` in parts of ``GROUP_CHARACTERS`` or little more, cut where ``words_of`` cuts too."""
    start = 0
    while len(text) - start > GROUP_CHARACTERS and (found := _PLAIN_SPACE.search(text, start + GROUP_CHARACTERS)):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def words_of(text: str) -> list[str]:
    """``text`` cut before each single space between two visible characters.

    No piece of the split pattern runs across such a place, so words can be encoded alone.
    """
    first, *rest = _PLAIN_SPACE.split(text) if _ODD_SPACE.search(text) else text.split(" ")
    return [first, *(" " + word for word in rest)]


class Known:
    """Strings that were encoded before, by number, with their ids one after another."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def is_full(self) -> bool:
        return len(self.numbers) > KNOWN_WORDS or len(self.ids) > KNOWN_IDS

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """The ids of all strings that were numbered since the last call."""
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)


class Memory:
    """The words that a task has encoded, and the pieces that they were split into."""

    def __init__(self) -> None:
        self.words, self.pieces = Known(), Known()

    def make_room(self) -> None:
        """Start afresh where there are more than ``KNOWN_WORDS`` strings or ``KNOWN_IDS`` ids."""
        if self.words.is_full():
            self.words = Known()
        if self.pieces.is_full():
            self.pieces = Known()


class Encoder:
    """Encodes pieces of text by ``ranks``, which must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every two neighbouring tokens; ``_NO_PAIR`` where they do not merge."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], _NO_PAIR)

    def _encode_rows(self, pieces: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of 2 to ``width`` bytes, one after another, and how many each has."""
        count, bits = len(pieces), width.bit_length() - 1
        sizes = np.array([len(p) for p in pieces])
        text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        ids = self.of_byte[text]
        live = np.arange(width) < sizes[:, None]  # positions where a token starts
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))

        def keys(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
            # The position is in the low bits, so that ties go to the leftmost pair.
            return np.where(ranks == _NO_PAIR, _NO_PAIR, (ranks << bits) | positions)

        tree = np.full((count, 2 * width), _NO_PAIR)
        leaves = keys(self._merge_ranks(ids[:, :-1], ids[:, 1:]), np.arange(width - 1))
        tree[:, width:-1] = np.where(live[:, 1:], leaves, _NO_PAIR)
        for level in range(bits - 1, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
        while len(rows := np.flatnonzero(tree[:, 1] != _NO_PAIR)):
            root = tree[rows, 1]
            start = root & (width - 1)
            middle = after[rows, start]
            end = after[rows, middle]
            token = root >> bits
            ids[rows, start], after[rows, start], before[rows, end], live[rows, middle] = token, end, start, False
            previous = before[rows, start]
            has_next, has_previous = end < sizes[rows], previous >= 0
            next_rank = self._merge_ranks(token, ids[rows, np.minimum(end, width - 1)])
            previous_rank = self._merge_ranks(ids[rows, previous], token)
            # Where nothing stands before, the first leaf is written again with its own value.
            spots = np.stack([middle, start, np.where(has_previous, previous, start)])
            own = np.where(has_next, keys(next_rank, start), _NO_PAIR)
            nodes = spots + width
            tree[rows, nodes] = np.stack([np.full(len(rows), _NO_PAIR), own, np.where(has_previous, keys(previous_rank, previous), own)])
            for _ in range(bits):
                nodes = nodes >> 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        return ids[live], live.sum(1)

    def _encode_long(self, piece: bytes) -> list[int]:
        """Ids of one piece of any length."""
        n, ranks = len(piece), self.ranks
        width = 1 << (n - 1).bit_length()
        no_pair = int(_NO_PAIR)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [no_pair] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = ranks.get(piece[i:i + 2], no_pair // width) * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(start: int, rank: int | None) -> None:
            node = width + start
            tree[node] = no_pair if rank is None else rank * width + start
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < no_pair:
            start = tree[1] & (width - 1)
            middle = after[start]
            end = after[start] = after[middle]
            put(middle, None)
            if end < n:
                before[end] = start
            put(start, ranks.get(piece[start:after[end]]) if end < n else None)
            if before[start] >= 0:
                put(before[start], ranks.get(piece[before[start]:end]))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def encode_pieces(self, pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all distinct ``pieces``, one after another, and how many each has."""
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # piece numbers, their ids, counts
        whole: list[tuple[int, int]] = []
        waiting: dict[int, list[tuple[int, bytes]]] = {}
        number = -1
        for number, piece in enumerate(pieces):
            data = piece.encode("utf-8")
            if (rank := self.ranks.get(data)) is not None:
                whole.append((number, rank))
            elif len(data) > SHORT:
                ids = np.array(self._encode_long(data))
                done.append((np.array([number]), ids, np.array([len(ids)])))
            else:
                waiting.setdefault(max(4, 1 << (len(data) - 1).bit_length()), []).append((number, data))
        if whole:
            done.append((*np.array(whole).T, np.ones(len(whole), np.int64)))
        for width, group in waiting.items():
            for at in range(0, len(group), ROWS):
                numbers, some = zip(*group[at:at + ROWS])
                done.append((np.array(numbers), *self._encode_rows(some, width)))
        if not done:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        numbers, ids, counts = map(np.concatenate, zip(*done))
        order = np.argsort(numbers)
        return gather(ids.astype(np.int32), counts, order), counts[order]

    def encode(self, texts: list[str], memory: Memory | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts``, one after another, and how many each has.

        What is in ``memory`` is looked up there, and new words are added.
        """
        memory = memory or Memory()
        memory.make_room()
        words, cut = memory.words, []
        numbers = words.numbers
        for text in texts:
            parts = words_of(text) if text else []
            for new in set(parts).difference(numbers):
                numbers[new] = len(numbers)
            cut.append(np.fromiter(map(numbers.__getitem__, parts), np.int64, len(parts)))
        words.add(*self._encode_words(islice(numbers, len(words.counts), None), memory.pieces))
        order = np.concatenate(cut) if cut else np.empty(0, np.int64)
        ends = np.append(0, np.cumsum(words.counts[order]))
        return gather(words.ids, words.counts, order), np.diff(ends[np.cumsum([0, *map(len, cut)])])

    def _encode_words(self, words: Iterable[str], pieces: Known) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, one after another, and how many each has."""
        split = regex.compile(self.pattern).findall
        numbers = pieces.numbers
        held, sizes = [], []
        for word in words:
            parts = split(word)
            sizes.append(len(parts))
            held += [numbers.setdefault(part, len(numbers)) for part in parts]
        pieces.add(*self.encode_pieces(islice(numbers, len(pieces.counts), None)))
        order = np.array(held, np.int64)
        ends = np.append(0, np.cumsum(pieces.counts[order]))
        return gather(pieces.ids, pieces.counts, order), np.diff(ends[np.cumsum([0, *sizes])])


def gather(values: np.ndarray, counts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``values`` holds runs of ``counts`` entries; the runs numbered in ``order``, one after another."""
    starts, wanted = (np.cumsum(counts) - counts)[order], counts[order]
    ends = np.cumsum(wanted)
    return values[np.repeat(starts - (ends - wanted), wanted) + np.arange(ends[-1] if len(ends) else 0)]


class Decoder:
    """The bytes that token ids stand for."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array(list(map(len, tokens)), np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self.sizes) and self.sizes[ids].all()):
            raise ValueError("a token id is not in the table of ranks")
        return b"".join(gather(self.bytes, self.sizes, ids[at:at + GROUP_CHARACTERS]).tobytes() for at in range(0, len(ids), GROUP_CHARACTERS))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``doc_id, token_ids``: the token ids of every whole text, without special tokens.

    A null or empty text has no tokens. Rows are read in place, without a shuffle, and
    repeated rows are encoded each. ``ranks`` must hold all 256 single bytes. With
    ``decoded``, a column of that name has the bytes that the ids decode to.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Encoder(ranks, pattern), Decoder(ranks) if decoded else None))
    names = ["doc_id", "token_ids", "decoded"][:3 if decoded else 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = shared.value
        memory = Memory()
        for batch in batches:
            texts = texts_of(batch.column(1))
            bounds = np.cumsum([0, *map(len, texts)]) // GROUP_CHARACTERS
            for at, end in pairwise([*np.flatnonzero(np.diff(bounds[:-1], prepend=-1)).tolist(), len(texts)]):
                *short, last = texts[at:end]  # only the last can be longer than a group
                parts = [encoder.encode(short, memory), *(encoder.encode([part], memory) for part in parts_of(last))]
                ids = np.concatenate([some for some, _ in parts])
                ends = np.append(np.cumsum(np.append(0, parts[0][1])), len(ids))
                columns = [batch.column(0).slice(at, end - at), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))]
                if decoder:
                    columns.append(pa.array([decoder.decode(ids[a:b]) for a, b in pairwise(ends)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>"
    return rows.mapInArrow(run, schema + ", decoded binary" if decoded else schema)


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids, decoded``: the bytes that every list of token ids stands for.

    Null and empty lists give no bytes; an id outside the table is an error.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(Decoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [shared.value.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             ["doc_id", "token_ids", "decoded"])

    rows = tokens.select("doc_id", "token_ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded binary")
