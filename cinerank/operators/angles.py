"""All pairs of vectors at a small angle, without multiplying most of them.

Vectors that point in similar directions share a block. Each block has a pivot, the mean direction,
and a spread, the widest angle between the pivot and a vector of the block. Angles keep the triangle
inequality, so two blocks hold no pair within a given angle if their pivots lie further apart than that
angle and both spreads together. Such blocks never meet; all others are multiplied.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.pairs import multiply_blocks, unit_vectors
from cinerank.operators.reach import BLOCK, VectorTree, part_vectors
from cinerank.session import materialize

# Parts of one leaf at most, to number blocks by leaf and part.
_PARTS = 1 << 20
# Vectors compared with all directions at a time.
_ROWS = 2048
# Allowance for rounding, in radians.
_MARGIN = 1e-5


def pivot(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Mean direction of some unit vectors, and the widest angle between it and one of them."""
    middle = vectors.mean(axis=0)
    length = np.linalg.norm(middle)
    # Vectors that cancel out have no mean direction; any of them will do.
    middle = middle / length if length > 1e-6 else vectors[0]
    return middle, float(np.arccos(np.clip(vectors @ middle, -1, 1)).max())


class Directions:
    """Parts unit vectors by the nearest of some directions, which settle among the vectors given."""

    def __init__(self, vectors: np.ndarray, leaf: int, rounds: int = 4):
        groups = VectorTree(vectors, leaf).place(vectors)
        self.directions = np.empty((0, vectors.shape[1]))
        for _ in range(rounds if len(vectors) else 0):
            order = np.argsort(groups, kind="stable")
            starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
            sums = np.add.reduceat(vectors[order], starts)
            self.directions = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-6)[:, None]
            groups = self.place(vectors)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the direction nearest to each vector."""
        return np.concatenate([np.argmax(vectors[at:at + _ROWS] @ self.directions.T, axis=1)
                               for at in range(0, len(vectors), _ROWS)])


def direction_blocks(unit: DataFrame, size: int = BLOCK) -> DataFrame:
    """Unit vectors (_id, _v) with the number ``_blk`` of their block."""
    return part_vectors(unit, size, Directions).select((F.col("leaf") * _PARTS + F.col("part")).alias("_blk"), "_id", "_v")


def meeting_blocks(blocked: DataFrame, threshold: float) -> DataFrame:
    """(_bi, _bj), the smaller first: blocks that can hold a pair with cosine above ``threshold``.

    The pivots of all blocks go to every task. ``part_vectors`` bounds the number of blocks.
    """
    def describe(key, frame):
        middle, spread = pivot(np.vstack(frame["_v"]))
        return pd.DataFrame({"_bi": [key[0]], "pivot": [middle], "spread": [spread]})

    schema = "_bi long, pivot array<double>, spread double"
    known = blocked.groupBy("_blk").applyInPandas(describe, schema).toPandas()
    blocks = blocked.sparkSession.createDataFrame(known, schema)
    if known.empty:
        return blocks.select("_bi", F.col("_bi").alias("_bj"))
    names, pivots, spreads = known["_bi"].to_numpy(), np.vstack(known["pivot"]), known["spread"].to_numpy()
    widest = math.acos(max(-1.0, min(1.0, threshold))) + _MARGIN

    def meet(frames):
        for frame in frames:
            if len(frame):
                apart = np.arccos(np.clip(np.vstack(frame["pivot"]) @ pivots.T, -1, 1))
                own = frame["_bi"].to_numpy()
                near = apart <= widest + frame["spread"].to_numpy()[:, None] + spreads
                one, other = np.nonzero(near & (own[:, None] <= names))
                yield pd.DataFrame({"_bi": own[one], "_bj": names[other]})

    return blocks.mapInPandas(meet, "_bi long, _bj long")


def close_pairs(vectors: DataFrame, key: str = "mid", vec: str = "features", threshold: float = 0.6,
                block_size: int = BLOCK) -> DataFrame:
    """(mid, sim_mid, score): every ordered pair of different rows whose cosine, rounded, exceeds
    ``threshold``. Zero vectors take no part."""
    blocked = materialize(direction_blocks(unit_vectors(vectors, key, vec), block_size), "direction_blocks")
    grid = meeting_blocks(blocked, threshold)
    left = blocked.join(grid, blocked["_blk"] == grid["_bi"]).select(
        "_bi", "_bj", F.col("_id").alias("l_id"), F.col("_v").alias("l_v"))
    right = blocked.join(grid, blocked["_blk"] == grid["_bj"]).select(
        F.col("_bi").alias("_bi"), F.col("_bj").alias("_bj"), F.col("_id").alias("r_id"), F.col("_v").alias("r_v"))
    return multiply_blocks(left, right, ["_bi", "_bj"], threshold).select(
        F.col("a").alias("mid"), F.col("b").alias("sim_mid"), "score")
