"""Pairs at a small angle, against all products of a small table."""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.operators.angles import close_pairs, direction_blocks, meeting_blocks, pivot
from cinerank.operators.pairs import unit_vectors


def table(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)],
                                 "mid long, features array<double>")


def clustered(count: int, dims: int = 12, width: float = 0.15) -> np.ndarray:
    """Made-up taste vectors around ten directions, of any length."""
    chance = np.random.default_rng(3)
    middles = np.linalg.qr(chance.standard_normal((dims, dims)))[0][:10]
    return (middles[chance.integers(0, 10, count)] + width * chance.standard_normal((count, dims))) * chance.lognormal(
        0, 1, (count, 1))


def all_pairs(vectors: np.ndarray, threshold: float) -> set[tuple[int, int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    products = np.round(unit @ unit.T, 6)
    np.fill_diagonal(products, -2)
    return set(zip(*(at.tolist() for at in np.nonzero(products > threshold)), strict=True))


@pytest.mark.parametrize("width", [0.05, 1.0])
def test_pairs_equal_all_products(spark, width):
    vectors = clustered(900, width=width)
    got = [(row.mid, row.sim_mid) for row in close_pairs(table(spark, vectors), block_size=60).collect()]
    assert len(got) == len(set(got))
    assert set(got) == all_pairs(vectors, 0.6)


def test_blocks_of_other_directions_do_not_meet(spark):
    blocked = direction_blocks(unit_vectors(table(spark, clustered(2000, width=0.05)), "mid", "features"), 60)
    blocks = blocked.select("_blk").distinct().count()
    assert blocks > 20
    assert meeting_blocks(blocked, 0.6).count() < blocks * (blocks + 1) / 2 / 3


def test_pivot_of_opposite_vectors():
    middle, spread = pivot(np.array([[1.0, 0.0], [-1.0, 0.0]]))
    assert np.linalg.norm(middle) == 1
    assert spread == pytest.approx(np.pi)


def test_equal_opposite_and_zero_vectors(spark):
    vectors = [[2, 0]] * 7 + [[-1, 0]] * 2 + [[0, 0], [0, 3]]
    got = {(row.mid, row.sim_mid) for row in close_pairs(table(spark, vectors), block_size=2).collect()}
    assert got == {(a, b) for group in (range(7), range(7, 9)) for a in group for b in group if a != b}


def test_empty_table(spark):
    assert close_pairs(table(spark, [])).collect() == []
