"""The trie of conversations: how much of a chat corpus is shared openings.

Conversations that begin with the same turns share the nodes of a trie. Each conversation
becomes a path of turn digests, and paths are sorted into range shards. A shard encodes its
digests as small numbers and puts the paths into ternary search trees, the middle path first,
so that the trees stay balanced. One pass over a tree's nodes sums up members, leaves and
savings. Only the nodes on a tree's first and last path can continue in a neighbouring tree;
these few are merged in one ordered pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import map_rows
from cinerank.session import materialize

# Bytes of a turn's digest in a path.
TURN_BYTES = 16
# Turns in one tree; a larger shard is split over several.
TREE_TURNS = 200_000
# Conversations whose ids agree but for so many low bits have their ids joined beforehand.
ID_BITS = 12

_COUNTS = "n_convs long, n_children long, n_leaves long, saved_chars long, ends_sha256 string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class TernaryTree:
    """Ternary search tree over sequences of numbers. Node 0 is the empty prefix; every other
    node is one distinct prefix and has its last number, its siblings and its parent."""

    def __init__(self):
        self.label, self.low, self.high, self.first, self.parent = [-1], [0], [0], [0], [0]

    def _new(self, label: int, parent: int) -> int:
        self.label.append(label)
        for links in (self.low, self.high, self.first):
            links.append(0)
        self.parent.append(parent)
        return len(self.label) - 1

    def insert(self, path: Iterable[int]) -> int:
        """Adds a sequence and returns the node of the whole of it."""
        at = 0
        for label in path:
            node, links, slot = self.first[at], self.first, at
            while node and self.label[node] != label:
                links, slot = (self.low if label < self.label[node] else self.high), node
                node = links[slot]
            if not node:
                node = links[slot] = self._new(label, at)
            at = node
        return at


def middle_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, the middle of each range before its halves."""
    ranges = [(0, count)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def _path_keys(path: bytes) -> list[bytes]:
    """A digest for each prefix of a path, the empty one included."""
    running = hashlib.blake2b(digest_size=TURN_BYTES)
    keys = [running.digest()]
    for start in range(0, len(path), TURN_BYTES):
        running.update(path[start:start + TURN_BYTES])
        keys.append(running.copy().digest())
    return keys


def _tree_nodes(members: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Nodes of the trie over ``members``, sorted rows of (path, text lengths, count, smallest id,
    digest of ids): the finished ones, and those on the outer paths, in order."""
    paths = [[path[i:i + TURN_BYTES] for i in range(0, len(path), TURN_BYTES)] for path, *_ in members]
    codes = {turn: code for code, turn in enumerate(sorted({turn for path in paths for turn in path}))}
    tree = TernaryTree()
    ends = {tree.insert([codes[turn] for turn in paths[i]]): i for i in middle_first(len(paths))}

    size = len(tree.label)
    count, least, chars, digest = [0] * size, [None] * size, [0] * size, [_NO_ENDS] * size
    children, leaves, saved, depth = [0] * size, [0] * size, [0] * size, [0] * size
    for node, i in ends.items():
        _, lengths, count[node], least[node], digest[node] = members[i]
        for length in reversed(lengths):
            chars[node] = length
            node = tree.parent[node]
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1

    # Prefixes of the first path and then those of the last one are in the order of the trie.
    outer = {}
    for path in (members[0][0], members[-1][0]):
        line = [tree.insert([codes[path[i:i + TURN_BYTES]] for i in range(0, len(path), TURN_BYTES)])]
        while line[-1]:
            line.append(tree.parent[line[-1]])
        for node, key in zip(reversed(line), _path_keys(path), strict=True):
            outer.setdefault(node, key)

    # A parent is older than its children, so the newest nodes come first.
    for node in range(size - 1, 0, -1):
        parent = tree.parent[node]
        count[parent] += count[node]
        least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])
        if node in outer:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (count[node] - 1) * chars[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]

    finished = [(least[node], depth[node], None if tree.parent[node] in outer else least[tree.parent[node]],
                 None, outer.get(tree.parent[node]), count[node], children[node], leaves[node], saved[node], digest[node])
                for node in range(1, size) if node not in outer]
    border = [(depth[node], key, least[node], chars[node], count[node], children[node], leaves[node], saved[node],
               digest[node]) for node, key in outer.items()]
    return finished, border


def _shard_nodes(rows: Iterator[tuple], tree_turns: int) -> Iterator[tuple]:
    """Finished nodes of a shard's trees, and one row with the outer nodes of each tree."""
    def flush(members):
        finished, border = _tree_nodes(members)
        for node in finished:
            yield *node, None, None
        yield *[None] * 10, members[0][0], border

    members, turns = [], 0
    for path, same in groupby(rows, key=lambda row: row[0]):
        digest, count, least, lengths = hashlib.sha256(), 0, None, []
        for _, lengths, number, smallest, ids in same:
            digest.update((("," if count else "") + ids).encode())
            count += number
            least = smallest if least is None else min(least, smallest)
        members.append((path, lengths, count, least, digest.hexdigest()))
        turns += len(lengths) + 1
        if turns >= tree_turns:
            yield from flush(members)
            members, turns = [], 0
    if members:
        yield from flush(members)


def _merge_borders(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merges the outer nodes of neighbouring trees, which arrive in the order of their paths."""
    open_nodes = []

    def close(depth):
        while len(open_nodes) > depth:
            key, least, chars, count, children, leaves, saved, digest = open_nodes.pop()
            leaves = leaves or 1
            saved += (count - 1) * chars
            parent = open_nodes[-1] if open_nodes else None
            yield least, len(open_nodes), None, key, parent and parent[0], count, children, leaves, saved, digest
            if parent:
                parent[4] += 1
                parent[5] += leaves
                parent[6] += saved

    for _, border in rows:
        for node in border:
            depth, key, least, chars, count, children, leaves, saved, digest = node.values()
            if len(open_nodes) > depth and open_nodes[depth][0] == key:
                known = open_nodes[depth]
                known[1] = min(known[1], least)
                for place, more in zip(range(3, 7), (count, children, leaves, saved), strict=True):
                    known[place] += more
                known[7] = digest if known[7] == _NO_ENDS else known[7]
            else:
                yield from close(depth)
                open_nodes.append([key, least, chars, count, children, leaves, saved, digest])
    yield from close(0)


def conversation_trie(convs: DataFrame, id_col: str = "conv_id", turns_col: str = "turns",
                      tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns_col`` holds each conversation's turns in order, as structs with role and text. The
    columns are ``id_col`` (smallest conversation that begins so), depth (turns), parent_id
    (``id_col`` of the opening one turn shorter), n_convs, n_children, n_leaves (openings below or
    here that nothing continues), saved_chars (characters that need not be stored again when
    shared turns are stored once, below and here) and ends_sha256 (SHA-256 of the ids of the
    conversations that end here, ascending, joined by commas).

    A null role or text counts as empty, and a null or empty list is a conversation without turns.
    Rows without an id are left out; rows that repeat an id all count. Texts of any length become
    digests of fixed size first. An empty table has no openings. Other columns are ignored.
    """
    # The length in front keeps role and text apart.
    role, text = "coalesce(t.role, '')", "coalesce(t.text, '')"
    digest = f"left(sha2(concat(char_length({role}), ':', {role}, {text}), 256), {2 * TURN_BYTES})"
    kind = convs.schema[id_col].dataType.simpleString()
    turns = f"coalesce(`{turns_col}`, array())"
    paths = convs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.expr(f"unhex(array_join(transform({turns}, t -> {digest}), ''))").alias("path"),
        F.expr(f"transform({turns}, t -> char_length({text}))").alias("lengths"))
    # Copies of one conversation arrive as a few rows with many ids each.
    members = materialize(
        paths.groupBy("path", F.shiftright("id", ID_BITS).alias("part"))
        .agg(F.any_value("lengths").alias("lengths"), F.count(F.lit(1)).alias("n"), F.min("id").alias("least"),
             F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("ids")), "trie_paths")

    shards = members.repartitionByRange("path").sortWithinPartitions("path", "part").select(
        "path", "lengths", "n", "least", "ids")
    node = f"id long, depth long, parent_id long, key binary, parent_key binary, {_COUNTS}"
    border = f"array<struct<depth:long,key:binary,id:long,chars:long,{_COUNTS.replace(' ', ':').replace(',:', ',')}>>"
    built = materialize(map_rows(shards, partial(_shard_nodes, tree_turns=tree_turns), f"{node}, first binary, border {border}"), "trie_nodes")

    borders = built.where("border is not null").select("first", "border").repartition(1).sortWithinPartitions("first")
    merged = materialize(map_rows(borders, _merge_borders, node), "trie_borders")

    inner = built.where("border is null").drop("first", "border")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("id").alias("_parent"))
    below = (inner.where("parent_key is not null").unionByName(merged).join(parents, "parent_key", "left")
             .withColumn("parent_id", F.col("_parent")))
    columns = [F.col("id").cast(kind).alias(id_col), "depth", F.col("parent_id").cast(kind).alias("parent_id"),
               "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    return inner.where("parent_key is null").select(columns).unionByName(below.select(columns))


def turns_by_conversation(turns: DataFrame) -> DataFrame:
    """Rows of single turns (conv_id, turn, role, text) as conversations: conv_id and turns, a list
    of structs with role and text in the order of ``turn``, null first. Equal turn numbers are
    ordered by role and text."""
    return turns.groupBy("conv_id").agg(
        F.expr("transform(array_sort(collect_list(struct(turn, role, text)), (a, b) -> "
               "CASE WHEN a.turn IS NULL AND b.turn IS NOT NULL THEN -1 WHEN b.turn IS NULL AND a.turn IS NOT NULL THEN 1 "
               "WHEN a.turn < b.turn THEN -1 WHEN a.turn > b.turn THEN 1 "
               "WHEN coalesce(a.role, '') < coalesce(b.role, '') THEN -1 WHEN coalesce(a.role, '') > coalesce(b.role, '') THEN 1 "
               "WHEN coalesce(a.text, '') < coalesce(b.text, '') THEN -1 WHEN coalesce(a.text, '') > coalesce(b.text, '') THEN 1 "
               "ELSE 0 END), t -> struct(t.role, t.text))").alias("turns"))
