"""The trie of conversations against one built by brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from cinerank.llm.conversation_trie import TernaryTree, conversation_trie, middle_first, turns_by_conversation

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string, id long"


def openings(convs: list[tuple]) -> list[tuple]:
    """All distinct openings with their figures, from plain dictionaries."""
    members, ends, below = {}, {}, {}
    for key, turns, *_ in convs:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        ends.setdefault(turns, []).append(key)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)
    rows = []
    for path in sorted(members, key=len, reverse=True):
        children = [node for node in below if node[:-1] == path and len(node) == len(path) + 1]
        leaves = sum(below[node][0] for node in children) or 1
        saved = sum(below[node][1] for node in children) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        below[path] = leaves, saved
        ids = ",".join(map(str, sorted(ends.get(path, []))))
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(children), leaves, saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("tree_turns", [1, 7, 1000])
def test_openings_equal_brute_force_however_trees_are_cut(spark, tree_turns):
    # Made-up chats over few texts, so that many of them share openings or are equal.
    chance = random.Random(5)
    convs = [(i, [(chance.choice(["user", "assistant", None]), chance.choice(["a", "bb", "", None, "é" * 30]))
                  for _ in range(chance.randrange(6))], "x", i) for i in range(150)]
    convs += [(150, None, "x", 0), (151, [], None, None), (9000, convs[3][1], "x", 1), (9001, [("user", "z" * 100_000)], "", 2)]
    frame = spark.createDataFrame([*convs, (None, [("user", "no id")], "x", 3)], SCHEMA)
    got = sorted(map(tuple, conversation_trie(frame, tree_turns=tree_turns).collect()), key=str)
    assert got == openings(convs)


def test_role_and_text_are_kept_apart(spark):
    frame = spark.createDataFrame([(1, [("ab", "c")], "", 0), (2, [("a", "bc")], "", 0)], SCHEMA)
    assert {row.n_convs for row in conversation_trie(frame).collect() if row.depth == 1} == {1}


def test_empty_table_has_no_openings(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_turns_are_ordered_with_null_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, "user", None), (1, 0, None, "b"), (2, 1, None, None)]
    got = turns_by_conversation(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {row.conv_id: [tuple(turn) for turn in row.turns] for row in got.collect()} == {
        1: [("user", "a"), (None, "b"), ("user", None), ("user", "c")], 2: [(None, None)]}


def test_middle_first_keeps_the_search_tree_shallow():
    tree = TernaryTree()
    for i in middle_first(1023):
        tree.insert([i])

    def height(node: int) -> int:
        return 1 + max(height(tree.low[node]), height(tree.high[node])) if node else 0

    assert height(tree.first[0]) == 10
    assert len(tree.label) == 1024
