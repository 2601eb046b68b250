"""Each user's best items by dot product, while the items pass by.

A task holds a group of users with their best items so far, and reads the catalogue block by block.
A block holds items with similar vectors, which lie within a ball. Only users for whom the ball
reaches their k-th best score are scored against the block, so nothing is missed and most pairs are never
multiplied. A user is shuffled once and leaves with one finished list; the catalogue is copied
once per group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ranking import SCORE_DECIMALS

# Users of one group at most, and in a group that is worth a task of its own.
GROUP, SMALL_GROUP = 131_072, 2048
# Users scored against a block at a time.
ROWS = 4096
# Scores this much apart may be equal after rounding.
_MARGIN = 10.0 ** -(SCORE_DECIMALS - 1)


class TopLists:
    """The ``k`` best items above ``min_score`` of some users, among the blocks met so far.

    Scores are compared after rounding unless ``rounded`` is off; ties go to the smaller item.
    ``barred`` holds (user, item) rows that must not be listed.
    """

    def __init__(self, users: np.ndarray, vectors: np.ndarray, barred: np.ndarray, k: int, min_score: float, rounded: bool = True):
        order = np.argsort(users)
        self.users, self.vectors = users[order], vectors[order]
        self.k, self.min_score, self.rounded = k, min_score, rounded
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.floors = np.full(len(users), min_score - _MARGIN)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.waiting = 0
        barred = barred[np.isin(barred[:, 0], self.users)]
        self.barred_items = np.unique(barred[:, 1])
        self.barred = np.unique(self._pairs(np.searchsorted(self.users, barred[:, 0]), barred[:, 1])[0])
        # Barred pairs may be among the best until the list is settled, so each makes room for one more.
        self.sizes = k + np.bincount(self.barred // max(1, len(self.barred_items)), minlength=len(users))

    def _pairs(self, rows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number for each pair of a row and a barred item, and whether the item is one."""
        at = np.minimum(np.searchsorted(self.barred_items, items), max(len(self.barred_items) - 1, 0))
        return rows * len(self.barred_items) + at, self.barred_items[at] == items if len(self.barred_items) else at < 0

    def _compared(self, scores: np.ndarray) -> np.ndarray:
        scale = 10.0 ** SCORE_DECIMALS
        return np.copysign(np.floor(np.abs(scores) * scale + 0.5) / scale, scores) if self.rounded else scores

    def meet(self, items: np.ndarray, vectors: np.ndarray, middle: np.ndarray, radius: float) -> None:
        """Scores a block of items within a ball for the users whose lists it can change."""
        near = np.flatnonzero(self.vectors @ middle + self.lengths * radius + _MARGIN >= self.floors)
        for start in range(0, len(near), ROWS):
            rows = near[start:start + ROWS]
            scores = self.vectors[rows] @ vectors.T
            row, item = np.nonzero(scores >= self.floors[rows][:, None])
            self.found.append((rows[row], items[item], scores[row, item]))
            self.waiting += len(row)
            if self.waiting > self.k * len(self.users):
                self.raise_floors()

    def raise_floors(self) -> None:
        """Drops what can no longer be among the k best of its user; the next items must reach the last that can."""
        rows, items, scores = map(np.concatenate, zip(*self.found, strict=True))
        span = np.ptp(scores) + 1 if len(scores) else 1
        # One number per row sorts by user, then from the best score down.
        ordered = np.sort(rows * span - scores)
        counts = np.bincount(rows, minlength=len(self.users))
        full = np.flatnonzero(counts >= self.sizes)
        self.floors[full] = full * span - ordered[(np.cumsum(counts) - counts + self.sizes - 1)[full]] - _MARGIN
        keep = scores >= self.floors[rows]
        self.found, self.waiting = [(rows[keep], items[keep], scores[keep])], 0
        if keep.sum() > 2 * self.sizes.sum():  # many equal scores
            self.settle()

    def settle(self) -> None:
        """Sorts every list, without barred pairs and scores that are too low, and cuts it to its k best."""
        rows, items, scores = map(np.concatenate, zip(*self.found, strict=True))
        keep = self._compared(scores) > self.min_score
        if len(self.barred):
            pairs, known = self._pairs(rows, items)
            keep &= ~(known & np.isin(pairs, self.barred))
        rows, items, scores = rows[keep], items[keep], scores[keep]
        order = np.lexsort((items, -self._compared(scores), rows))
        rows, items, scores = rows[order], items[order], scores[order]
        starts = np.searchsorted(rows, np.arange(len(self.users) + 1))
        best = np.arange(len(rows)) - starts[rows] < self.k
        self.found, self.waiting = [(rows[best], items[best], scores[best])], 0

    def lists(self) -> pa.RecordBatch:
        """One row (uid, mids, scores) per user with a list, the best item first."""
        self.settle()
        rows, items, scores = self.found[0]
        who, starts = np.unique(rows, return_index=True)
        offsets = pa.array(np.append(starts, len(rows)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(self.users[who], pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(items, pa.int64())),
             pa.ListArray.from_arrays(offsets, pa.array(scores, pa.float64()))], ["uid", "mids", "scores"])


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width or -1)


def _run(k: int, min_score: float, rounded: bool):
    def run(batches):
        group, people, barred, lists = None, [], [], None

        def gathered() -> TopLists:
            users, vectors = map(np.concatenate, zip(*people, strict=True))
            pairs = np.concatenate([np.empty((0, 2), np.int64), *barred])
            return TopLists(users, vectors, pairs, k, min_score, rounded)

        for batch in batches:
            groups, kinds = batch["group"].to_numpy(), batch["kind"].to_numpy()
            starts = np.flatnonzero(np.diff(groups * 3 + kinds, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(groups)], strict=True):
                part = batch.slice(start, end - start)
                if groups[start] != group:
                    if lists is not None:
                        yield lists.lists()
                    group, people, barred, lists = groups[start], [], [], None
                if kinds[start] == 0:
                    people.append((_matrix(part["ids"], 1)[:, 0], _matrix(part["vectors"])))
                elif kinds[start] == 1:
                    barred.append(_matrix(part["ids"], 2))
                elif people:
                    lists = lists or gathered()
                    for row in range(len(part)):
                        items, middle = part["ids"][row].values.to_numpy(), part["middle"][row].values.to_numpy()
                        lists.meet(items, part["vectors"][row].values.to_numpy().reshape(len(items), -1), middle,
                                   part["radius"][row].as_py())
        if lists is not None:
            yield lists.lists()
    return run


def finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def best_items(users: DataFrame, blocks: DataFrame, k: int, min_score: float, exclude: DataFrame | None = None,
               rounded: bool = True) -> DataFrame:
    """(uid, mids, scores): the k best items of each user, best first; users without any are left out.

    ``users`` (uid, features) have each id once; ``blocks`` are stored blocks of items (mids, vectors, middle,
    radius). ``exclude`` holds (uid, mid) pairs to leave out.
    """
    users = users.select("uid", F.col("features").cast("array<double>").alias("features")).where(finite("features"))
    count = users.count()
    tasks = min(2 * users.sparkSession.sparkContext.defaultParallelism, math.ceil(count / SMALL_GROUP))
    groups = max(1, tasks, math.ceil(count / GROUP))
    group = F.pmod(F.xxhash64("uid"), F.lit(groups)).cast("int").alias("group")

    def rows(df: DataFrame, group, kind: int, ids, vectors="NULL", middle="NULL", radius="NULL") -> DataFrame:
        return df.select(group, F.lit(kind).alias("kind"), F.expr(ids).alias("ids"),
                         *[F.expr(value).cast(kind_of).alias(name) for name, value, kind_of in (
                             ("vectors", vectors, "array<double>"), ("middle", middle, "array<double>"), ("radius", radius, "double"))])

    every = rows(users, group, 0, "array(uid)", "features").unionByName(
        rows(blocks, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), 2, "mids", "vectors", "middle", "radius"))
    if exclude is not None:
        every = every.unionByName(rows(exclude.select("uid", "mid").dropna(), group, 1, "array(uid, mid)"))
    return (every.repartitionById(groups, "group").sortWithinPartitions("group", "kind")
            .mapInArrow(_run(k, min_score, rounded), "uid long, mids array<long>, scores array<double>"))


def long_lists(lists: DataFrame) -> DataFrame:
    """(uid, rank, mid, score) of lists (uid, mids, scores)."""
    return lists.select("uid", F.posexplode(F.arrays_zip("mids", "scores")).alias("_pos", "_e")).select(
        "uid", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_e.mids").alias("mid"), F.col("_e.scores").alias("score"))
