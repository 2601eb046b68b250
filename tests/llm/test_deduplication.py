"""Exact and near deduplication against reference SQL and brute force."""

from __future__ import annotations

import random
import time

import duckdb
import numpy as np
from cinerank.llm import exact_dedup, similar_texts
from cinerank.llm.components import connected_components

from .helpers import ODD_TEXTS, by_id, table


def test_equal_texts_against_reference_sql(spark, sf0001):
    expected = duckdb.sql(f"WITH documents AS (FROM '{sf0001}/documents.parquet') {exact_dedup.EQUAL_DOCUMENTS_SQL}")
    got = exact_dedup.equal_documents(spark, sf0001).collect()
    assert sorted(map(tuple, got)) == sorted(expected.fetchall())


def test_a_frequent_text_and_odd_rows(spark):
    texts = ODD_TEXTS + ["copy"] * 300 + [f"text {i}" for i in range(300)]
    docs = table(spark, texts)
    got = by_id(exact_dedup.group_equal_texts(docs))
    last = len(ODD_TEXTS) + 299
    assert all(got[i].keep_id == last and got[i].group_size == 300 for i in range(len(ODD_TEXTS), last + 1))
    assert (got[0].keep_id, got[0].group_size, got[0].kept) == (1, 2, False)
    assert (got[None].keep_id, got[None].group_size, got[None].kept) == (4, 3, False)
    kept = exact_dedup.drop_equal_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 4, 5, 6, 7, 8, last, *range(last + 1, len(texts))]
    assert exact_dedup.group_equal_texts(docs.limit(0)).count() == 0


def brute_force(texts: list, words: int, percent: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(found), group[i]) for i, found in enumerate(sets)]


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(12, 150))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"N{rng.randrange(9)}"
            texts.append(" ".join(copy))
    for words, percent in ((3, 90), (5, 80)):
        got = by_id(similar_texts.similar_groups(table(spark, texts), words, percent))
        assert [tuple(got[i])[1:] for i in range(len(texts))] == brute_force(texts, words, percent)


def test_a_large_group_is_dealt_over_several_trees(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "TREE_SETS", 5)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(100)] + [" ".join(base)]
    got = by_id(similar_texts.similar_groups(table(spark, texts), 3, 90))
    assert {got[i].component_id for i in range(len(texts))} == {0}


def test_repeated_and_missing_ids_lose_no_text(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (5, long + " more"), (5, "a text of its own under the same id"), (7, "twice"), (7, "twice"),
            (None, "twice"), (None, "no id"), (None, "no id"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = exact_dedup.drop_equal_texts(docs)
    assert sorted(map(str, exact.collect())) == sorted(map(str, spark.createDataFrame(
        [*rows[:4], rows[6], rows[9]], docs.schema).collect()))
    near = similar_texts.keep_one_of_similar(docs)
    assert sorted(map(str, near.collect())) == sorted(map(str, spark.createDataFrame(
        [rows[0], *rows[2:5], *rows[6:]], docs.schema).collect()))
    assert similar_texts.similar_groups(docs.limit(0)).count() == 0


def test_large_groups_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "TREE_SETS", 8)
    monkeypatch.setattr(similar_texts, "SHARED_SETS", 2)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 5, 8])):
            copy[rng.randrange(60)] = f"n{rng.randrange(99)}"
        texts.append(" ".join(copy))
    for words, percent in ((3, 90), (3, 70)):
        got = by_id(similar_texts.similar_groups(table(spark, texts), words, percent))
        assert [tuple(got[i])[1:] for i in range(len(texts))] == brute_force(texts, words, percent)


def test_near_copies_in_one_tree_take_time_in_proportion():
    rng = np.random.default_rng(1)
    base = rng.integers(1, 2**63, 200, dtype=np.uint64)

    def seconds(count: int) -> float:
        sets = [np.unique(np.append(base, np.uint64(i))) for i in range(count)]
        started = time.process_time()
        assert len(similar_texts.tree_links(list(range(count)), sets, 90)) == count - 1
        return time.process_time() - started

    seconds(100)
    assert seconds(4000) < 8 * max(seconds(1000), 0.05)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}
