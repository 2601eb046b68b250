"""Small cases of trimming, splitting, dates, numbering of ids and lists."""

from __future__ import annotations

import numpy as np

from cinerank.functions import java_trim
from cinerank.functions.text import split_java_list
from cinerank.operators import factors
from cinerank.operators.reach import reachable_user_recs


def test_only_leading_and_trailing_controls_are_trimmed(spark):
    texts = ["abc \u0085", " \tabc\r\n", "Action,\n", "a,b,,"]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, s string")
    rows = df.select(java_trim(df.s).alias("t"), split_java_list(df.s).alias("l")).collect()
    assert [row.t for row in rows] == ["abc \u0085", "abc", "Action,", "a,b,,"]
    assert rows[2].l == ["Action", "\n"] and rows[3].l == ["a", "b"]


def test_als_trains_on_ids_beyond_32_bits(spark):
    wide = 2 ** 40
    rows = [(wide + u, -wide - m, float(1 + 4 * (u % 2 == m % 2))) for u in range(12) for m in range(12) if (u + m) % 5]
    ratings = spark.createDataFrame(rows, "uid long, mid long, score double")
    users, items = factors.train_als(ratings, rank=4, iterations=8, reg=0.02)
    u = {row.uid: np.array(row.features) for row in users.collect()}
    i = {row.mid: np.array(row.features) for row in items.collect()}
    assert u.keys() == {row[0] for row in rows} and i.keys() == {row[1] for row in rows}
    assert max(abs(u[a] @ i[b] - score) for a, b, score in rows) < 1


def test_a_tiny_user_vector_does_not_empty_the_other_lists(spark):
    rng = np.random.default_rng(5)
    users = [(i, rng.normal(size=8).tolist()) for i in range(10)] + [(99, [1e-9] * 8)]
    users = spark.createDataFrame(users, "uid long, features array<double>")
    items = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(200)], "mid long, features array<double>")
    exact = {(row.uid, row.mid) for row in factors.user_recs(users, items).collect()}
    found = {(row.uid, row.mid) for row in reachable_user_recs(users, items).collect()}
    assert len(exact & found) >= 0.9 * len(exact) > 0
