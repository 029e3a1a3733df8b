"""The tree of beginnings that conversations share.

Conversations are dealt by range, at splitters taken from a sample, to shards that are read in
order. A node whose members lie in one shard is finished there. Only beginnings of a splitter can
reach over a border between shards: this skeleton is held by every task, each shard gives its share of
those nodes, and the shares are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.groups import saved

TURN_BYTES = 16
SHARD_TURNS = 4096
MAX_SHARDS = 1 << 14
SAMPLES_PER_SHARD = 8
SPLITTER_TURNS = 32
IDS_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1 << 14

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
_NUMBERS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
# Skeleton nodes have their number in ``node``; other nodes name a skeleton parent in ``parent_node``.
_FOUND_DDL = ", ".join(f"{name} long" for name in _NUMBERS) + ", ends_sha256 string, node long, parent_node long, size long"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's (role, text) in order of ``turn``, nulls first.

    ``rows`` has one row per turn. Null roles and texts become empty. Rows with the same turn
    number all stay, ordered by role and text. Rows without a conversation id are left out."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(turns.alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """(path, sizes, conv_id): 16 bytes of digest per turn, so that a beginning is a prefix, and text sizes."""
    def digest(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)

    turns = F.coalesce("turns", F.array())
    return conversations.where(F.col("conv_id").isNotNull()).select(
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0))).alias("sizes"),
        F.col("conv_id").cast("long").alias("conv_id"))


def _equal_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one path, sorted by id, as (path, sizes, first id, number, ids as text)."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

    def joined() -> Iterator[tuple]:
        for path, own in groupby(rows, itemgetter(0)):
            while some := list(islice(own, IDS_AT_ONCE)):
                yield path, some[0][1], some[0][2], len(some), ",".join(str(row[2]) for row in some)

    kinds = {"path": pa.binary(), "sizes": pa.list_(pa.int32()), "conv_id": pa.int64(), "n": pa.int64(), "ids": pa.string()}
    yield from _batches(joined(), kinds)


def _batches(rows: Iterator[tuple], kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds.values())], list(kinds))


@dataclass
class _Node:
    depth: int
    size: int  # bytes of the last text
    number: int | None  # in the skeleton
    conv_id: int
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None
    waiting: list[tuple] = field(default_factory=list)  # finished children, which lack this node's conv_id


class _Shard:
    """Reads paths in order and gives the nodes of their tree as soon as those are complete."""

    def __init__(self, skeleton: dict[bytes, int]):
        self.skeleton = skeleton
        self.open: list[_Node] = []  # the nodes of the path read last
        self.last = b""

    def add(self, path: bytes, sizes: list[int], conv_id: int, n: int, ids: str) -> Iterator[tuple]:
        shared = 0
        while shared < len(self.open) - 1 and path.startswith(self.last[shared * TURN_BYTES:(shared + 1) * TURN_BYTES],
                                                              shared * TURN_BYTES):
            shared += 1
        yield from self.close(shared + 1)
        for depth in range(len(self.open), len(sizes) + 1):
            inner = not self.open or self.open[-1].number is not None
            number = self.skeleton.get(path[:depth * TURN_BYTES]) if inner else None
            self.open.append(_Node(depth, sizes[depth - 1] if depth else 0, number, conv_id))
        self.last, node = path, self.open[-1]
        node.conv_id, node.convs = min(node.conv_id, conv_id), node.convs + n
        if node.ends:
            node.ends.update(b",")
        node.ends = node.ends or sha256()
        node.ends.update(ids.encode())

    def close(self, left: int = 0) -> Iterator[tuple]:
        """Ends the open nodes but the first ``left``."""
        while len(self.open) > left:
            node = self.open.pop()
            parent = self.open[-1] if self.open else None
            ends = node.ends.hexdigest() if node.ends else None
            if parent:
                parent.conv_id, parent.convs = min(parent.conv_id, node.conv_id), parent.convs + node.convs
            if node.number is None:
                node.leaves = node.leaves or 1
                node.saved += (node.convs - 1) * node.size
                parent.children, parent.leaves, parent.saved = \
                    parent.children + 1, parent.leaves + node.leaves, parent.saved + node.saved
                ends = ends or sha256().hexdigest()
            yield from ((child[0], child[1], node.conv_id if node.number is None else None, *child[3:9], node.number, child[10])
                        for child in node.waiting)
            row = (node.conv_id, node.depth, None, node.convs, node.children, node.leaves, node.saved, ends,
                   node.number, None, node.size)
            if node.number is None:
                parent.waiting.append(row)
            else:
                yield row


def _splitters(paths: DataFrame) -> list[bytes]:
    """Borders between shards of about ``SHARD_TURNS`` turns, from a sample of the paths."""
    turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = min(MAX_SHARDS, -(-turns // SHARD_TURNS))
    sample = paths.select(F.substring("path", 1, SPLITTER_TURNS * TURN_BYTES).alias("path")) \
        .orderBy(F.xxhash64("path"), "path").limit(shards * SAMPLES_PER_SHARD).collect()
    ordered = sorted(bytes(row.path) for row in sample)
    return sorted(set(ordered[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]))


def _skeleton_nodes(shares: DataFrame, skeleton: dict[bytes, int]) -> list[tuple]:
    """The skeleton's nodes from the sums of all shards' shares, as rows of ``_FOUND_DDL``."""
    summed = shares.groupBy("node").agg(
        F.min("conv_id"), F.max("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_bytes"),
        F.max("ends_sha256"), F.max("size")).collect()
    parents = {number: skeleton[path[:-TURN_BYTES]] for path, number in skeleton.items() if path}
    nodes, rows = {row[0]: list(row)[1:] for row in summed}, []
    for number in sorted(nodes, reverse=True):  # children have higher numbers than their parents
        conv_id, depth, convs, children, leaves, saved_bytes, ends, size = nodes[number]
        leaves, saved_bytes = leaves or 1, saved_bytes + (convs - 1) * size
        parent = nodes.get(parents.get(number))
        if parent:
            parent[3], parent[4], parent[5] = parent[3] + 1, parent[4] + leaves, parent[5] + saved_bytes
        rows.append((conv_id, depth, parent[0] if parent else None, convs, children, leaves, saved_bytes,
                     ends or sha256().hexdigest(), number, None, size))
    return rows


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree that ``conversations`` (conv_id, turns) form.

    Each different sequence of first turns (role, text) is a node, from the root without turns down. Its
    members are the conversations that begin with it. A node is named by ``conv_id``, its smallest
    member, and ``depth``, its turns. ``n_convs`` counts its members, ``n_children`` its children, and
    ``n_leaves`` the childless nodes of its subtree, itself included. ``saved_bytes`` is what storing each
    turn of the subtree once saves: (members - 1) times the UTF-8 bytes of a node's last text,
    summed. ``ends_sha256`` digests the ids, in order and joined by commas, of members that end here.

    Null turns count as none, null roles and texts as empty. Conversations without an id are left out;
    a repeated id counts as often as it occurs. Without conversations there is no node. Other columns
    aren't read. Equal conversations meet as one row per task, however many there are. At most 16,384
    splitters of 32 turns are drawn, which bounds the skeleton; beyond, shards grow. The
    digests of one conversation, and the nodes of a shard, must fit in a task's memory.
    """
    spark = conversations.sparkSession
    paths = saved(_paths(conversations), "paths")
    equal = saved(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _equal_paths, "path binary, sizes array<int>, conv_id long, n long, ids string"), "equal-paths")
    splitters = _splitters(equal)
    skeleton: dict[bytes, int] = {b"": 0}
    for splitter in splitters:
        for end in range(TURN_BYTES, len(splitter) + 1, TURN_BYTES):
            skeleton.setdefault(splitter[:end], len(skeleton))
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    def number_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right
        for batch in batches:
            shards = [bisect_right(shared.value[0], path) for path in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.int32())], [*batch.schema.names, "shard"])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

        def found() -> Iterator[tuple]:
            for _, own in groupby(rows, itemgetter(5)):
                shard = _Shard(shared.value[1])
                for row in own:
                    yield from shard.add(*row[:5])
                yield from shard.close()

        kinds = {name: pa.int64() for name in _NUMBERS} | {"ends_sha256": pa.string()} \
            | {name: pa.int64() for name in ("node", "parent_node", "size")}
        yield from _batches(found(), kinds)

    sharded = equal.mapInArrow(number_shards, "path binary, sizes array<int>, conv_id long, n long, ids string, shard int")
    found = saved(sharded.repartition(len(splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
                  .mapInArrow(nodes, _FOUND_DDL), "nodes")
    top = spark.createDataFrame(_skeleton_nodes(found.where(F.col("node").isNotNull()), skeleton), _FOUND_DDL)
    names = top.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("_parent"))
    inner = found.where(F.col("node").isNull()).join(F.broadcast(names), "parent_node", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return inner.select(*NODE_COLUMNS).unionByName(top.select(*NODE_COLUMNS))
