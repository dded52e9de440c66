"""Prefix trie of conversations: which openings they share, and what sharing them would save.

1. Each turn becomes a 16-byte id of its role and text, and a conversation the string of its turns' ids.
   Equal conversations are counted together, so a frequent one is a single path.
2. Paths are dealt out in ranges of their order. Each task inserts its own into adaptive radix
   trees and reads off one node for each depth at which a turn ends, with sums over the subtree.
3. Nodes that several trees hold are summed. Neighbouring trees share exactly the nodes above the
   last path of one and the first of the next, so two paths a tree suffice to take back what was counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import ship_package, stored
from stratus.operators.joins import broadcast_if_small

#: Bytes of a turn's id, and those of the paths that one tree may hold.
WIDTH, TREE_BYTES = 16, 16 << 20
#: Ids of one conversation are joined to texts within blocks of so many numbers.
_ID_BLOCK = 1024


class SortedChildren:
    """Up to 4 or 16 children, searched by their bytes."""

    def __init__(self, room: int = 4) -> None:
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def find(self, byte: int):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: "RadixNode"):
        """Add or replace a child; gives the layout that holds it, a roomier one if need be."""
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            roomier = SortedChildren(16) if self.room == 4 else IndexedChildren()
            for old, child in self.items():
                roomier.put(old, child)
            return roomier.put(byte, node)
        at = sum(b < byte for b in self.bytes)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self):
        return zip(self.bytes, self.nodes, strict=True)


class IndexedChildren:
    """Up to 48 children behind an index of 256 one-byte places."""

    def __init__(self) -> None:
        self.places, self.nodes = bytearray(256), []

    def find(self, byte: int):
        return self.nodes[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, node: "RadixNode"):
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
            return self
        if len(self.nodes) == 48:
            roomier = DirectChildren()
            for old, child in self.items():
                roomier.put(old, child)
            return roomier.put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self):
        return [(b, self.nodes[p - 1]) for b, p in enumerate(self.places) if p]


class DirectChildren:
    """One place for each of the 256 bytes."""

    def __init__(self) -> None:
        self.nodes: list = [None] * 256

    def find(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node: "RadixNode"):
        self.nodes[byte] = node
        return self

    def items(self):
        return [(b, n) for b, n in enumerate(self.nodes) if n is not None]


class RadixNode:
    """The bytes that lead here without a branch, what ends here, and the children."""

    __slots__ = ("prefix", "value", "children")

    def __init__(self, prefix: bytes, value=None) -> None:
        self.prefix, self.value, self.children = prefix, value, SortedChildren()


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two byte strings."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


class RadixTree:
    """Adaptive radix tree from paths of turn ids to (conversations, smallest conv_id, text sizes)."""

    def __init__(self) -> None:
        self.root: RadixNode | None = None

    def insert(self, key: bytes, value: tuple[int, int, list[int]]) -> None:
        if self.root is None:
            self.root = RadixNode(key, value)
            return
        node, at, above, branch = self.root, 0, None, 0
        while True:
            prefix = node.prefix
            if not key.startswith(prefix, at):
                same = shared_bytes(prefix, key[at:at + len(prefix)])
                fork = RadixNode(prefix[:same])
                node.prefix = prefix[same + 1:]
                fork.children = fork.children.put(prefix[same], node)
                if above is None:
                    self.root = fork
                else:
                    above.children = above.children.put(branch, fork)
                node, prefix = fork, fork.prefix
            at += len(prefix)
            if at == len(key):
                node.value = value
                return
            child = node.children.find(key[at])
            if child is None:
                node.children = node.children.put(key[at], RadixNode(key[at + 1:], value))
                return
            above, branch, node, at = node, key[at], child, at + 1

    def nodes(self) -> Iterator[tuple]:
        """A row for each depth at which a turn ends: id, parent's id, depth, and sums over the subtree.

        Ids are digests of all bytes from the root. Parents are listed before children and then summed up
        backwards, so depth costs no recursion.
        """
        seen: list[tuple] = []
        waiting = [(self.root, b"", -1, 0, hashlib.md5(usedforsecurity=False), None)]
        while waiting:
            node, lead, parent, depth, digest, last = waiting.pop()
            edge = lead + node.prefix
            ids = [(last := digest.digest(), None, 0)] if parent < 0 else []
            start = 0
            while start < len(edge):
                stop = min(len(edge), start + WIDTH - depth % WIDTH)
                digest.update(edge[start:stop])
                depth += stop - start
                start = stop
                if depth % WIDTH == 0:
                    above, last = last, digest.digest()
                    ids.append((last, above, depth // WIDTH))
            number = len(seen)
            seen.append((parent, node.value, ids))
            for byte, child in node.children.items():
                waiting.append((child, bytes((byte,)), number, depth, digest.copy(), last))
        # Conversations, smallest id, leaves, text of every conversation, text of every node, nodes on top, text sizes.
        sums = [[0, None, 0, 0, 0, 0, None] for _ in seen]
        for number in range(len(seen) - 1, -1, -1):
            parent, value, ids = seen[number]
            total = sums[number]
            if value is not None:
                total[0] += value[0]
                total[1] = value[1] if total[1] is None else min(total[1], value[1])
                total[6] = value[2]
                total[2] += not total[5]
            for digest, above, depth in reversed(ids):
                size = total[6][depth - 1] if depth else 0
                total[3] += total[0] * size
                total[4] += size
                yield digest, above, depth, total[0], total[1], total[5], total[2], total[3] - total[4]
                total[5] = 1
            if parent >= 0:
                up = sums[parent]
                for k in (0, 2, 3, 4, 5):
                    up[k] += total[k]
                up[1] = total[1] if up[1] is None else min(up[1], total[1])
                up[6] = total[6]
            sums[number] = None


def counted_twice(before: bytes, after: bytes, sizes: list[int]) -> Iterator[tuple]:
    """Rows that take back what two trees both counted, from the last path of one and the first of the next."""
    shared = shared_bytes(before, after) // WIDTH
    digest = hashlib.md5(usedforsecurity=False)
    ids = [digest.digest()]
    for depth in range(shared):
        digest.update(after[depth * WIDTH:(depth + 1) * WIDTH])
        ids.append(digest.digest())
    text = 0
    for depth in range(shared, -1, -1):
        text += sizes[depth - 1] if depth else 0
        yield (ids[depth], ids[depth - 1] if depth else None, depth, 0, None, -int(depth < shared),
               -int(len(before) == shared * WIDTH), text)


_SUMS = "node binary, parent binary, depth long, n_convs long, conv_id long, n_children long, n_leaves long, saved_tokens long"
_SCHEMA = pa.schema([("node", pa.binary()), ("parent", pa.binary()),
                     *[(n, pa.int64()) for n in ("depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")]])
_EDGES = [("path", pa.binary()), ("sizes", pa.list_(pa.int32()))]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                             schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                         schema=schema)


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Nodes of the trees over sorted paths, and each tree's first and last path."""
    tree, held, last = RadixTree(), 0, None
    for batch in batches:
        for path, sizes, n, low in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "n", "low")), strict=True):
            if held > TREE_BYTES:
                yield (*[None] * 8, *last)
                for node in tree.nodes():
                    yield (*node, None, None)
                tree, held = RadixTree(), 0
            if not held:
                yield (*[None] * 8, path, sizes)
            tree.insert(path, (n, low, sizes))
            held, last = held + len(path) + 100, (path, sizes)
    if held:
        yield (*[None] * 8, *last)
        for node in tree.nodes():
            yield (*node, None, None)


def _correction_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """What neighbouring trees counted twice; the trees' first and last paths come in order."""
    before, is_first = None, True
    for batch in batches:
        for path, sizes in zip(batch.column("path").to_pylist(), batch.column("sizes").to_pylist(), strict=True):
            if is_first and before is not None:
                yield from counted_twice(before, path, sizes)
            before, is_first = path, not is_first


def _hashed_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Digest of each node's pieces of text, which come in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        for found, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist(), strict=True):
            if found != node:
                if node is not None:
                    yield node, digest.hexdigest()
                node, digest = found, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
    if node is not None:
        yield node, digest.hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's ``path`` of 16-byte turn ids and the UTF-8 ``sizes`` of its texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's digest has a fixed length, so role and text cannot run into each other.
    named = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.md5(F.concat(F.md5(role), text)).alias("id"), F.octet_length(text).alias("size")).alias("step"))
    if conversations is not None:
        bare = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        named = named.unionByName(bare, allowMissingColumns=True)
    steps = F.sort_array("steps")
    return (named.groupBy("conv_id").agg(F.collect_list("step").alias("steps"))
            .select("conv_id", F.unhex(F.array_join(F.transform(steps, lambda s: s["id"]), "")).alias("path"),
                    F.transform(steps, lambda s: s["size"]).alias("sizes")))


def _member_digests(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in rising order, joined by commas."""
    node = F.unhex(F.md5("path")).alias("node")
    pieces = (paths.select(node, "conv_id", F.floor(F.col("conv_id") / _ID_BLOCK).alias("block")).groupBy("node", "block")
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece")))
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    return (pieces.repartition("node").sortWithinPartitions("node", "block")
            .mapInArrow(lambda batches: _batches(_hashed_members(batches), schema), "node binary, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening: the first ``depth`` turns of at least one conversation.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, null first, equal numbers by an id of their
    content; repeated rows are turns of their own, and a null role or text counts as empty. ``conversations`` may name
    further conv_ids that have no turns; all conversations share the root at depth 0. Rows without a conv_id are left out, other
    columns are not read, and without any conversation there are no nodes.

    ``conv_id`` is the smallest conversation with the opening and ``parent_conv_id`` that of the opening one turn shorter.
    ``n_convs`` counts conversations, ``n_children`` openings one turn longer, ``n_leaves`` those in the subtree that nobody
    continues. ``saved_tokens`` is the text, in UTF-8 bytes, that storing each turn of the subtree once would save.
    ``ends_sha256`` is the SHA-256 of the ids of conversations that end here, rising and joined by commas. A conversation's ids
    and sizes, 20 bytes a turn, have to fit into a task.
    """
    ship_package(turns.sparkSession)
    paths = stored(conversation_paths(turns, conversations), "paths")
    distinct = stored(paths.groupBy("path", "sizes").agg(F.count("*").alias("n"), F.min("conv_id").alias("low")), "paths")
    edges = pa.schema([*_SCHEMA, *_EDGES])
    found = stored(distinct.repartitionByRange("path").sortWithinPartitions("path")
                   .mapInArrow(lambda batches: _batches(_tree_rows(batches), edges), f"{_SUMS}, path binary, sizes array<int>"),
                   "trees")
    # Two rows per tree, so one task can walk along them.
    corrections = (found.filter("node IS NULL").select("path", "sizes").coalesce(1).sortWithinPartitions("path")
                   .mapInArrow(lambda batches: _batches(_correction_rows(batches), _SCHEMA), _SUMS))
    sums = found.filter("node IS NOT NULL").drop("path", "sizes").unionByName(corrections)
    nodes = stored(sums.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # Nodes with very many children are few; they go to the children instead of gathering them.
    wide = broadcast_if_small(parents.filter("n_children >= 1000").drop("n_children"))
    narrow = parents.filter("n_children < 1000").drop("n_children")
    placed = (nodes.join(wide, "parent")
              .unionByName(nodes.join(wide, "parent", "left_anti").join(narrow, "parent", "left")))
    nobody = hashlib.sha256().hexdigest()
    return placed.join(_member_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
