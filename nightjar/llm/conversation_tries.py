"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share nodes: a node at depth d is a
distinct sequence of d turns. Sorted by their turns, the conversations below a
node are neighbours, so almost every node can be finished where its part of
the order is sorted.

Splitters, taken from a bounded sample of conversations, cut the order into
shards. Only beginnings of splitters can have conversations in more than one
shard. These few nodes, the skeleton, are a small tree that every task gets.
A task walks over its sorted shard with one open node per turn, finishes all
other nodes, and reports what it saw of skeleton nodes as partial results, which
are then added up. How many conversations share a beginning makes no difference:
equal ones are counted before the sort, and a shared beginning is in the skeleton.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.llm.staging import staged

#: Distinct conversations in a shard, about; and shards at most.
SHARD_ROWS = 5_000
MAX_SHARDS = 4096
#: Sampled conversations for each splitter, and turns of a splitter that count.
OVERSAMPLING = 20
SPLITTER_TURNS = 32
ROOT = 0

NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_key(turn: Column) -> Column:
    """24 bytes that stand for a turn: a digest of role and text, and the text's code points."""
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.unhex(F.concat(digest, F.lpad(F.hex(F.length(text)), 16, "0")))


def chars_of(turn: bytes) -> int:
    return int.from_bytes(turn[16:], "big")


def id_digests(conversations: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations of each ``key``.

    Ids stream through the hash in order, so a key with very many takes no memory.
    """

    def digest(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        keys, digests = [], []
        for key, group in groupby(rows, lambda row: row[0]):
            hashed = hashlib.sha256(str(next(group)[1]).encode())
            for _, conv_id in group:
                hashed.update(b",%d" % conv_id)
            keys.append(key)
            digests.append(hashed.hexdigest())
            if len(keys) == 10_000:
                yield pa.RecordBatch.from_pydict({"key": keys, "ends_sha256": digests})
                keys, digests = [], []
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})

    in_order = conversations.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return in_order.mapInArrow(digest, "key binary, ends_sha256 string")


class Skeleton:
    """A tree of turns: proper beginnings of splitters."""

    def __init__(self, splitters: list[tuple[bytes, ...]]):
        self.children: list[dict[bytes, int]] = [{}]
        self.nodes = [(None, 0, b"")]  # parent, depth, last turn
        for splitter in splitters:
            at = ROOT
            for depth, turn in enumerate(splitter[:-1], 1):
                if turn not in self.children[at]:
                    self.children[at][turn] = len(self.nodes)
                    self.nodes.append((at, depth, turn))
                    self.children.append({})
                at = self.children[at][turn]

    def rows(self) -> list[tuple]:
        """What shards can't see of each node: its skeleton children, and that each skeleton text is needed once."""
        once = [chars_of(turn) for _, _, turn in self.nodes]
        for node in range(len(self.nodes) - 1, 0, -1):  # children have higher numbers than parents
            once[self.nodes[node][0]] += once[node]
        return [(node, parent, depth, len(self.children[node]), -once[node]) for node, (parent, depth, _) in enumerate(self.nodes)]


class OpenNode:
    """A node on the way to the current conversation, with what was seen below it so far."""

    __slots__ = ("turn", "skeleton", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "finished")

    def __init__(self, turn: bytes, skeleton: int | None):
        self.turn, self.skeleton, self.conv_id, self.ends, self.finished = turn, skeleton, None, None, []
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def shard_nodes(paths, skeleton: Skeleton):
    """Nodes of one shard from its sorted ``(path, n_convs, conv_id, ends_sha256)``.

    Yields ``(skeleton number, skeleton number of the parent, *columns of NODE)``.
    A child waits for its parent to be finished, unless the parent is in the skeleton.
    """
    way = [OpenNode(b"", ROOT)]

    def close():
        node, depth = way.pop(), len(way)
        node.saved += chars_of(node.turn) * (node.n_convs - (node.skeleton is None))
        if node.skeleton is None:
            node.n_leaves = node.n_leaves or 1
            for row in node.finished:
                yield (None, None, row[0], row[1], node.conv_id, *row[2:])
        row = (depth, node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved, node.ends)
        parent = way[-1] if way else None
        if parent:
            parent.add(node.conv_id, node.n_convs)
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
            parent.n_children += node.skeleton is None
        if node.skeleton is not None:
            yield (node.skeleton, None, row[0], row[1], None, *row[2:])
        elif parent.skeleton is not None:
            yield (None, parent.skeleton, row[0], row[1], None, *row[2:])
        else:
            parent.finished.append(row)

    for path, n_convs, conv_id, ends in paths:
        shared = 0
        while shared < min(len(path), len(way) - 1) and way[shared + 1].turn == path[shared]:
            shared += 1
        while len(way) > shared + 1:
            yield from close()
        for turn in path[shared:]:
            above = way[-1].skeleton
            way.append(OpenNode(turn, None if above is None else skeleton.children[above].get(turn)))
        way[-1].add(conv_id, n_convs)
        way[-1].ends = ends
    if way[0].n_convs or len(way) > 1:
        while way:
            yield from close()


def choose_splitters(paths: DataFrame, shard_rows: int) -> list[tuple[bytes, ...]]:
    """Ascending beginnings of conversations that cut ``paths`` into parts of about ``shard_rows``."""
    shards = min(MAX_SHARDS, -(-paths.count() // shard_rows))
    if shards < 2:
        return []
    sample = paths.where(F.size("path") > 0).orderBy(F.xxhash64("path")).select(F.slice("path", 1, SPLITTER_TURNS)).limit(shards * OVERSAMPLING)
    found = sorted(tuple(map(bytes, row[0])) for row in sample.collect())
    return sorted({found[i * len(found) // shards] for i in range(1, shards)}) if found else []


def conversation_trie(conversations: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``conversations`` has one row per conversation: ``conv_id`` (long) and ``turns``, an
    array of structs with ``role`` and ``text``, where null counts as empty.
    Rows without ``conv_id`` are left out; null turns are no turns. Other columns are ignored.

    Of each node: ``depth``; ``conv_id``, the smallest of its conversations, which
    names it together with the depth, and ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves`` below or at it; ``saved_tokens``, the code points
    that storing each text once per node saves there and below; ``ends_sha256``
    of the ids of conversations that end at it, null if none do. No
    conversations give no nodes.
    """
    paths = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.coalesce(F.transform("turns", turn_key), F.array()).alias("path"))
    paths = staged(paths.withColumn("key", F.unhex(F.md5(F.array_join(F.transform("path", F.hex), "").cast("binary")))), "conversation-paths")
    distinct = paths.groupBy("key", "path").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    distinct = staged(distinct.join(id_digests(paths), "key"), "distinct-conversations")

    splitters = choose_splitters(distinct, shard_rows)
    skeleton = Skeleton(splitters)
    shared = conversations.sparkSession.sparkContext.broadcast((splitters, skeleton))

    @F.arrow_udf("int")
    def shard_of(path: pa.Array) -> pa.Array:
        return pa.array([bisect_right(shared.value[0], tuple(p)) for p in path.to_pylist()], pa.int32())

    columns = f"skeleton long, parent long, {NODE}"
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in columns.split(", "))])

    def walk(batches):
        rows = (row for batch in batches for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)) for row in zip(*(c.to_pylist() for c in part.columns)))
        for _, shard in groupby(rows, lambda row: row[0]):
            held = []
            for node in shard_nodes((row[1:] for row in shard), shared.value[1]):
                held.append(node)
                if len(held) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                    held = []
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    sharded = distinct.select(shard_of("path").alias("shard"), "path", "n_convs", "conv_id", "ends_sha256")
    sharded = sharded.repartition(len(splitters) + 1, "shard").sortWithinPartitions("shard", "path")
    nodes = staged(sharded.mapInArrow(walk, columns), "conversation-nodes")

    unseen = conversations.sparkSession.createDataFrame(skeleton.rows(), "skeleton long, parent long, depth long, n_children long, saved_tokens long")
    partial = nodes.where("skeleton is not null").unionByName(unseen, allowMissingColumns=True)
    whole = partial.groupBy("skeleton").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                            *(F.sum(c).alias(c) for c in SUMS), F.max("ends_sha256").alias("ends_sha256"))
    whole = whole.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))  # only a root without children has no leaf below
    whole = staged(whole.where("conv_id is not null"), "conversation-skeleton")
    names = F.broadcast(whole.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("skeleton_parent")))  # a bounded number of splitters, cut to a bounded length
    every = nodes.where("skeleton is null").unionByName(whole, allowMissingColumns=True).join(names, "parent", "left")
    return every.withColumn("parent_conv_id", F.coalesce("skeleton_parent", "parent_conv_id")).select(*(c.split()[0] for c in NODE.split(", ")))
