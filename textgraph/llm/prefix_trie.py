"""The trie of conversations: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. Nodes are found and summed up in one pass that
peels turns off: from the greatest depth down, the conversations that end at a depth join the
nodes that survive there, each node is closed, and its last turn is stripped, which leaves it
in its parent.

Conversations are dealt to tasks in the order of their turns, so nearly all nodes lie within
one task, whatever the depth. Only the ancestors of a task's first and last conversation can
have members elsewhere. Those stay open, and a last task peels them in the same way; their
number depends on the number of tasks and on depth, not on the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.operators.spread import join_hubs
from textgraph.session import work_dir

#: Conversations are merged within ranges of so many ids before copies meet in one task.
ID_BLOCK = 4096

#: Turns after which a task closes the nodes that can get no more members.
TURNS_AT_ONCE = 1 << 18

#: Characters of a turn's digest in a path.
DIGEST = 32

NODE_SCHEMA = ("key binary, parent binary, depth bigint, last_size bigint, conv_id bigint, n_convs bigint, n_children bigint, "
               "n_leaves bigint, saved_tokens bigint, ends_sha256 string, is_open boolean")
NODE_TYPES = pa.schema([("key", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in (
    "depth", "last_size", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string()), ("is_open", pa.bool_())])

_NO_ENDS = hashlib.sha256().hexdigest()


@dataclass(slots=True)
class Node:
    """What is known so far of one node; children count once they are closed."""

    key: bytes
    parent: bytes | None
    last_size: int
    line: tuple[list[bytes], list[int]] | None = None  # keys and turn sizes on the way here from the root
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str = _NO_ENDS

    def add(self, other: Node) -> None:
        """Take in what another task, or another part of this one, knows of the same node."""
        self.conv_id = other.conv_id if self.conv_id is None else self.conv_id if other.conv_id is None else min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        if other.ends_sha256 != _NO_ENDS:
            self.ends_sha256 = other.ends_sha256

    def close(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * self.last_size

    def add_child(self, child: Node) -> None:
        """Strip the last turn of a closed node: its members go on as members of this one."""
        self.conv_id = child.conv_id if self.conv_id is None else min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens


@dataclass
class Trie:
    """Nodes by depth and key, waiting to be closed."""

    levels: defaultdict[int, dict[bytes, Node]] = field(default_factory=lambda: defaultdict(dict))

    def add(self, depth: int, node: Node) -> None:
        known = self.levels[depth].setdefault(node.key, node)
        if known is not node:
            known.add(node)

    def peel(self, still_open: set[bytes]) -> Iterator[tuple[int, Node]]:
        """Close all nodes but ``still_open``, deepest first; a parent of an open node must be open."""
        for depth in range(max(self.levels, default=-1), -1, -1):
            left = {}
            for node in self.levels.pop(depth, {}).values():
                if node.key in still_open:
                    left[node.key] = node
                    continue
                node.close()
                yield depth, node
                if depth:
                    above = self.levels[depth - 1]
                    if node.parent not in above:
                        keys, sizes = node.line
                        above[node.parent] = Node(node.parent, keys[depth - 2] if depth > 1 else None, sizes[depth - 1], node.line)
                    above[node.parent].add_child(node)
            if left:
                self.levels[depth] = left


def keys_of(path: str) -> list[bytes]:
    """A key for each prefix of a path of turn digests, from the root on."""
    state = hashlib.md5()
    keys = [state.digest()]
    for at in range(0, len(path), DIGEST):
        state.update(path[at:at + DIGEST].encode())
        keys.append(state.digest())
    return keys


def _records(nodes: Iterable[tuple[int, Node]], is_open: bool) -> Iterator[pa.RecordBatch]:
    rows = ((n.key, n.parent, depth, n.last_size, n.conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens, n.ends_sha256, is_open)
            for depth, n in nodes)
    while some := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), NODE_TYPES.types)], schema=NODE_TYPES)


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Node]]:
    """One node for each distinct path, with all conversations that end there, from rows in (path, block) order."""
    path = node = digest = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if node:
                    node.ends_sha256 = digest.hexdigest()
                    yield len(node.line[0]) - 1, node
                path, keys, sizes = row["path"], keys_of(row["path"]), [0, *row["sizes"]]
                node = Node(keys[-1], keys[-2] if len(keys) > 1 else None, sizes[-1], (keys, sizes), row["conv_id"])
                digest = hashlib.sha256(row["ids"].encode())
            else:
                digest.update(b"," + row["ids"].encode())
            node.n_convs += row["n_convs"]
    if node:
        node.ends_sha256 = digest.hexdigest()
        yield len(node.line[0]) - 1, node


def _peel_range(turns_at_once: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Close the nodes that lie within this task's range of paths; give the others as open."""
    trie, turns, first, last = Trie(), 0, None, None
    for depth, node in _ended(batches):
        first, last = first or node.line, node.line
        trie.add(depth, node)
        turns += depth + 1
        if turns >= turns_at_once:
            yield from _records(trie.peel({*first[0], *last[0]}), False)
            turns = 0
    if last:
        yield from _records(trie.peel({*first[0], *last[0]}), False)
        for keys, sizes in (first, last):  # every open node needs its ancestors
            for depth, (key, size) in enumerate(zip(keys, sizes)):
                trie.add(depth, Node(key, keys[depth - 1] if depth else None, size))
        yield from _records(((depth, node) for depth, level in trie.levels.items() for node in level.values()), True)


def _peel_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the open nodes of all tasks and close them."""
    trie = Trie()
    for batch in batches:
        for row in batch.drop_columns(["is_open"]).to_pylist():
            trie.add(row.pop("depth"), Node(**row))
    yield from _records(trie.peel(set()), False)


def turn_arrays(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: a table of single turns as one row per conversation, ordered by turn, null first.

    Turns with equal numbers are ordered by role and text. Null roles and texts become
    empty. Turns without a conversation id are left out.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-2**63)).alias("turn"), text("role"), text("text"))))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _digest(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))


def prefix_trie(conversations: DataFrame, turns_at_once: int = TURNS_AT_ONCE) -> DataFrame:
    """Every node of the trie of ``conversations``, which has ``conv_id`` and ``turns``, an array of (role, text).

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (in the subtree, itself included),
    ``saved_tokens`` (characters of last turns that members share, over the subtree) and
    ``ends_sha256`` (digest of the ascending ids of the members that end here).

    A null role or text is an empty one. A conversation whose turns are null or empty is a
    member of the root alone; one without an id is left out; repeated rows count each. No
    conversations give no nodes. The nodes are written to the checkpoint folder.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.array_join(F.transform(turns, _digest), "").alias("path"),
        F.transform(turns, lambda t: F.char_length(F.coalesce(t["text"], F.lit(""))).cast("bigint")).alias("sizes"))
    copies = (paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    ranges = copies.repartitionByRange("path").sortWithinPartitions("path", "block")
    found = work_dir(spark, "trie-ranges")
    ranges.mapInArrow(partial(_peel_range, turns_at_once), NODE_SCHEMA).write.parquet(found)
    closed, opened = (spark.read.schema(NODE_SCHEMA).parquet(found).where(F.col("is_open") == is_open) for is_open in (False, True))
    shared = opened.repartition(1).mapInArrow(_peel_open, NODE_SCHEMA)
    whole = work_dir(spark, "trie-nodes")
    closed.unionByName(shared).write.parquet(whole)
    nodes = spark.read.schema(NODE_SCHEMA).parquet(whole)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = join_hubs(nodes.where(F.col("depth") > 0), parents, "parent", "key")
    root = nodes.where(F.col("depth") == 0).withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return below.select(columns).unionByName(root.select(columns))
