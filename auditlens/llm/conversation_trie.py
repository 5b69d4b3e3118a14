"""The prefix trie of all conversations: which beginnings they share, and what sharing would save.

A beginning of a conversation is named by a digest that runs over its turns, so
equal beginnings have equal names wherever they are found. Tasks build z-fast
tries of their conversations: compacted tries whose nodes are hashed by one
prefix on their edge, the one whose length has the most trailing zero bits. A
search over lengths of that kind finds where a conversation leaves the trie in a
logarithmic number of look-ups. A task's trie is a summary: before the shuffle,
all its conversations with a common beginning become one row per turn of that
beginning. Grouping by name then puts the tries of all tasks together.

Sums over subtrees need no walk over the trie. Each node belongs to its smallest
conversation, so a subtree's sum is the sum of what its member conversations own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.tables import saved

_NAME = 16  # bytes of a beginning's digest
_ROOT = bytes(_NAME)
# Turns in a task's trie, after which its nodes go out and a new one begins.
_TURNS_AT_ONCE = 1 << 20


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


class _Node:
    """The turns of ``path`` from ``start`` to ``end``, which all conversations below have in common."""

    __slots__ = ("path", "sizes", "start", "end", "first", "sums", "ending")

    def __init__(self, path: bytes, sizes: np.ndarray, start: int, end: int, n: int):
        self.path, self.sizes, self.start, self.end = path, sizes, start, end
        self.first: int | None = None
        self.sums, self.ending = [0] * n, 0


def _name(path: bytes, length: int) -> bytes:
    return path[(length - 1) * _NAME : length * _NAME] if length else _ROOT


class ZFastTrie:
    """A compacted trie over digests of beginnings, adding up ``n`` numbers per conversation."""

    def __init__(self, n: int):
        self.n, self.turns = n, 0
        self.root = _Node(b"", np.zeros(0, np.int64), 0, 0, n)
        self.by_handle: dict[bytes, _Node] = {}
        self.by_first_turn: dict[bytes, _Node] = {}

    def _link(self, node: _Node) -> None:
        self.by_first_turn[_name(node.path, node.start + 1)] = node
        self.by_handle[_name(node.path, two_fattest(node.start, node.end))] = node

    def exit_node(self, path: bytes, length: int) -> _Node:
        """The node on whose edge, or at whose end, a conversation leaves the trie."""
        node, low, high = self.root, 0, length
        while low < high:
            at = two_fattest(low, high)
            found = self.by_handle.get(_name(path, at))
            if found is None:
                high = at - 1
            elif found.end <= length and _name(found.path, found.end) == _name(path, found.end):
                node, low = found, found.end
            else:
                return found
        # It may still take the first turns of an edge below, up to before its handle.
        return self.by_first_turn.get(_name(path, node.end + 1), node) if length > node.end else node

    def insert(self, path: bytes, sizes: np.ndarray, first: int, sums: list[int], copies: int) -> None:
        """Add equal conversations: the smallest id, the sums of their numbers, and how many they are."""
        length = len(path) // _NAME
        node = self.exit_node(path, length)
        shared, high = node.start, min(node.end, length)
        while shared < high:  # beginnings are equal up to some length, and differ from there on
            middle = (shared + high + 1) // 2
            if _name(node.path, middle) == _name(path, middle):
                shared = middle
            else:
                high = middle - 1
        if shared < node.end:
            del self.by_handle[_name(node.path, two_fattest(node.start, node.end))]
            upper = _Node(node.path, node.sizes, node.start, shared, self.n)
            node.start = shared
            self._link(upper)
            self._link(node)
            node = upper
        if shared < length:
            node = _Node(path, sizes, shared, length, self.n)
            self._link(node)
            self.turns += length
        node.first = first if node.first is None else min(node.first, first)
        node.sums = [a + b for a, b in zip(node.sums, sums)]
        node.ending += copies

    def rows(self) -> Iterator[tuple]:
        """Every beginning: its name, its parent's, depth, size of its last turn, conversations that end there, smallest id, sums."""
        nodes = [*self.by_first_turn.values(), self.root]
        at_end = {_name(node.path, node.end): node for node in nodes}
        for node in sorted(nodes, key=lambda node: -node.end):
            if node is not self.root:
                parent = at_end[_name(node.path, node.start)]
                parent.first = node.first if parent.first is None else min(parent.first, node.first)
                parent.sums = [a + b for a, b in zip(parent.sums, node.sums)]
        yield _ROOT, None, 0, 0, self.root.ending, self.root.first, *self.root.sums
        for node in self.by_first_turn.values():
            for depth in range(node.start + 1, node.end + 1):
                ending = node.ending if depth == node.end else 0
                size = int(node.sizes[depth - 1])
                yield _name(node.path, depth), _name(node.path, depth - 1), depth, size, ending, node.first, *node.sums


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path, sizes``: the names of each conversation's beginnings and the code points of its turns, packed."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, name, path, sizes = None, _ROOT, bytearray(), []
        for batch in batches:
            done = []
            for conv_id, has_turn, role, text in zip(batch["conv_id"], batch["has_turn"], batch["role"], batch["text"]):
                if conv_id != now:
                    if now is not None:
                        done.append((now, bytes(path), np.array(sizes, "<i8").tobytes()))
                    now, name, path, sizes = conv_id, _ROOT, bytearray(), []
                if has_turn:
                    speaker = role.encode()
                    turn = b"%d:%b%b" % (len(speaker), speaker, text.encode())
                    name = hashlib.blake2b(name + turn, digest_size=_NAME).digest()
                    path += name
                    sizes.append(len(text))
            yield pd.DataFrame(done, columns=["conv_id", "path", "sizes"])
        if now is not None:
            yield pd.DataFrame([(now, bytes(path), np.array(sizes, "<i8").tobytes())], columns=["conv_id", "path", "sizes"])

    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "place", F.col("place").isNotNull().alias("has_turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = ["conv_id", "place", "role", "text"]
    sorted_turns = rows.repartition("conv_id").sortWithinPartitions(*order).drop("place")
    return sorted_turns.mapInPandas(pack, f"conv_id {kind}, path binary, sizes binary")


def beginnings(paths: DataFrame, numbers: list[str]) -> DataFrame:
    """One row per distinct beginning, with the sums of ``numbers`` over the conversations that begin so.

    ``node, parent, depth, size, ending, conv_id`` and the numbers; ``ending``
    counts the conversations that end there and ``conv_id`` is the smallest.
    """
    kind = paths.schema["conv_id"].dataType.simpleString()
    columns = ["node", "parent", "depth", "size", "ending", "conv_id", *numbers]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = ZFastTrie(len(numbers))
        for batch in batches:
            # Copies within a batch are inserted once.
            copies = batch.groupby("path", sort=False).agg(
                sizes=("sizes", "first"), first=("conv_id", "min"), n=("conv_id", "size"), **{c: (c, "sum") for c in numbers}
            )
            for path, sizes, first, n, *sums in copies.itertuples(name=None):
                trie.insert(path, np.frombuffer(sizes, "<i8"), int(first), [int(s) for s in sums], int(n))
            if trie.turns >= _TURNS_AT_ONCE:
                yield from _frames(trie, columns)
                trie = ZFastTrie(len(numbers))
        if trie.root.ending or trie.by_first_turn:
            yield from _frames(trie, columns)

    parts = paths.select("conv_id", "path", "sizes", *numbers).mapInPandas(
        build,
        f"node binary, parent binary, depth long, size long, ending long, conv_id {kind}, " + ", ".join(f"{c} long" for c in numbers),
    )
    sums = [F.sum(c).alias(c) for c in ("ending", *numbers)]
    return parts.groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), *sums)


def _frames(trie: ZFastTrie, columns: list[str]) -> Iterator[pd.DataFrame]:
    rows = []
    for row in trie.rows():
        rows.append(row)
        if len(rows) == 1 << 16:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    yield pd.DataFrame(rows, columns=columns)


def _digests_of_ends(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the ids of the conversations that end at a node, ascending, as one digest.

    The ids stream through one running digest, so a text that a third of all
    conversations repeat takes no more memory than any other.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, running = None, None
        for batch in batches:
            done = []
            for node, ids in batch.groupby("node", sort=False)["conv_id"]:
                joined = ",".join(map(str, ids)).encode()
                if node == now:
                    running.update(b"," + joined)
                    continue
                if now is not None:
                    done.append((now, running.hexdigest()))
                now, running = node, hashlib.sha256(joined)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if now is not None:
            yield pd.DataFrame([(now, running.hexdigest())], columns=["node", "ends_sha256"])

    last = F.when(F.length("path") == 0, F.lit(_ROOT)).otherwise(F.substring("path", -_NAME, _NAME))
    ends = paths.select("conv_id", last.alias("node"))
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``place``, ``role`` and ``text``;
    a row without a ``place`` stands for a conversation that may have no turns.
    Two turns are equal when role and text are. Returns ``conv_id`` (the smallest
    that begins so), ``depth`` in turns, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below, itself included),
    ``saved_tokens`` (code points saved by storing each turn below once) and
    ``ends_sha256`` (digest of the ids of conversations that end there).

    NULL roles and texts count as empty, turns with equal places go by role and
    text, rows without a ``conv_id`` are left out, and an empty table gives an
    empty result.
    """
    paths = saved(conversation_paths(turns), "conversation-paths")
    nodes = saved(beginnings(paths.withColumn("n_convs", F.lit(1)), ["n_convs"]), "conversation-beginnings")

    # Each node belongs to its smallest conversation, which then owns all further ones on its path.
    own = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saving = (F.col("n_convs") - 1) * F.col("size")
    owned = nodes.groupBy("conv_id").agg(
        F.sum(saving).alias("saved"), F.count_if(F.col("ending") == F.col("n_convs")).alias("n_leaves")
    )
    numbers = paths.join(owned, "conv_id", "left").fillna(0, ["saved", "n_leaves"])
    below = beginnings(numbers, ["saved", "n_leaves"]).select("node", "saved", "n_leaves")

    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        nodes.withColumn("_above", F.coalesce(F.sum(saving).over(own), F.lit(0)))
        .join(parents, "parent", "left")
        .join(below, "node")
        .join(children, "node", "left")
        .join(_digests_of_ends(paths), "node", "left")
    )
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("saved") - F.col("_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
