"""Best items per user, against scoring every pair with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.operators import factors, ranking, top_lists
from cinerank.operators.pairs import top_products


def table(spark, key: str, vectors: np.ndarray):
    return spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], f"{key} long, features array<double>")


def every_pair(users, items, k, barred=()):
    rows = []
    for user, scores in enumerate(np.round(users @ items.T, 6)):
        order = [item for item in np.lexsort((np.arange(len(items)), -scores)) if scores[item] > 0.6 and (user, item) not in barred]
        rows += [(user, rank + 1, int(item)) for rank, item in enumerate(order[:k])]
    return rows


@pytest.mark.parametrize("group", [100, 65_536])
def test_lists_equal_those_of_every_pair(spark, monkeypatch, group):
    monkeypatch.setattr(top_lists, "GROUP", group)
    chance = np.random.default_rng(1)
    users, items = chance.standard_normal((400, 5)), chance.standard_normal((2000, 5))
    items[1000:1100] = items[0]  # equal scores go to the smaller id
    users[0] = items[0]
    barred = {(int(user), mid) for user, _, mid in every_pair(users, items, 3) if user % 2}
    exclude = spark.createDataFrame([*barred, (7, None), (None, 7), (9999, 1)], "uid long, mid long")
    for pairs, left_out in ((None, ()), (exclude, barred)):
        got = top_products(table(spark, "uid", users), table(spark, "mid", items), k=20, exclude=pairs)
        assert sorted((row.uid, row.rank, row.mid) for row in got.collect()) == every_pair(users, items, 20, left_out)


def test_only_users_within_reach_of_a_block_are_scored():
    lists = top_lists.TopLists(np.arange(2), np.array([[1.0, 0.0], [0.0, 1.0]]), np.empty((0, 2), np.int64), 1, 0.6)
    lists.meet(np.array([5, 6]), np.array([[0.9, 0.0], [0.8, 0.0]]), np.array([0.85, 0.0]), 0.05)
    assert lists.waiting == 2
    lists.raise_floors()
    assert lists.lists().to_pylist() == [{"uid": 0, "mids": [5], "scores": [0.9]}]
    lists.meet(np.array([7]), np.array([[0.7, 0.0]]), np.array([0.7, 0.0]), 0.0)
    assert lists.waiting == 0


def test_whole_lists_are_packed_without_another_shuffle(spark):
    users = spark.createDataFrame([(u, [float(u), 1.0]) for u in range(5)], "uid long, features array<double>")
    items = spark.createDataFrame([(m, [1.0, m / 4]) for m in range(9)], "mid long, features array<double>")
    packed = ranking.pack_recs(factors.user_recs(users, items, k=3, listed=True), "uid")
    assert packed.schema["recs"].dataType.simpleString() == "array<struct<mid:bigint,score:double>>"
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    rows = ranking.pack_recs(factors.user_recs(users, items, k=3), "uid")
    assert sorted(packed.collect()) == sorted(rows.collect())
