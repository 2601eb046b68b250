"""Top lists that skip what cannot reach them, against exhaustive scoring."""

from __future__ import annotations

import numpy as np

from cinerank.operators.factors import user_recs
from cinerank.operators.reach import ball, best_of_block, highest_scores, reachable_user_recs, vector_buckets, visit_blocks


def table(spark, key: str, vectors: np.ndarray):
    return spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], f"{key} long, features array<double>")


def clustered(seed: int, count: int, dims: int = 8) -> np.ndarray:
    """Made-up taste vectors around a few directions, with lengths that differ widely."""
    chance = np.random.default_rng(seed)
    middles = np.random.default_rng(0).standard_normal((12, dims))
    return (middles[chance.integers(0, 12, count)] + 0.3 * chance.standard_normal((count, dims))) * chance.lognormal(0, 0.5, (count, 1))


def test_lists_equal_exhaustive_ones_with_few_pairs_scored(spark):
    users, movies = table(spark, "uid", clustered(1, 300)), table(spark, "mid", clustered(2, 3000))
    got = {(row.uid, row.rank, row.mid) for row in reachable_user_recs(users, movies).collect()}
    assert got == {(row.uid, row.rank, row.mid) for row in user_recs(users, movies).collect()}
    visits = visit_blocks(users, movies, block_size=200).toPandas()
    assert visits["scored"].sum() < 300 * 3000 / 4
    assert len(visits) < 0.75 * 300 * visits["block"].nunique()
    assert visits["mids"].map(len).max() <= 25


def test_no_vector_of_a_bucket_exceeds_its_bound():
    users, movies = clustered(3, 50), clustered(4, 500)
    buckets = vector_buckets(movies)
    assert sorted(np.concatenate(buckets)) == list(range(500))
    for bucket in buckets:
        middle, radius = ball(movies[bucket])
        limit = highest_scores(users, middle[None], np.array([radius]))[:, 0]
        assert ((users @ movies[bucket].T).max(axis=1) <= limit).all()


def test_best_of_block_keeps_the_k_best_above_the_floor():
    users, movies = clustered(5, 40), clustered(6, 400)
    scores, counts = best_of_block(users, np.full(40, 0.5), movies, 7)
    exact = users @ movies.T
    for row, true in zip(scores, exact, strict=True):
        best = np.argsort(-true)[:7]
        assert set(np.flatnonzero(np.isfinite(row))) == set(best[true[best] > 0.5])
    assert counts.max() <= 400


def test_equal_opposite_and_zero_vectors(spark):
    same = np.tile([1.0, 0.0], (500, 1))
    movies = table(spark, "mid", np.concatenate([same, -same[:3], np.zeros((2, 2))]))
    users = table(spark, "uid", np.array([[2.0, 0.0], [-2.0, 0.0], [0.0, 0.0], [0.0, 1.0]]))
    got = reachable_user_recs(users, movies, k=5).collect()
    assert sorted((row.uid, row.rank, row.mid) for row in got) == (
        [(0, i + 1, i) for i in range(5)] + [(1, i + 1, 500 + i) for i in range(3)])


def test_empty_tables(spark):
    some, none = table(spark, "uid", clustered(7, 3)), table(spark, "mid", np.empty((0, 2)))
    assert reachable_user_recs(some, none).collect() == []
    assert reachable_user_recs(some.limit(0), table(spark, "mid", clustered(8, 3))).collect() == []
