"""Per-user top lists over a large catalogue without scoring most of it.

Movies with similar vectors share a bucket, which lies within a ball. No movie in the ball can score
above a bound for a given user: the score of the ball's middle, plus the user's length times
its radius. A bucket is skipped when that bound cannot reach the user's k-th best score so far,
so nothing that belongs on a list is missed. The bound works twice: a user is sent only to the
blocks of movies that can still matter, and within a block only to the buckets that can.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from cinerank.operators.ranking import SCORE_DECIMALS
from cinerank.operators.top_lists import best_items, finite, long_lists
from cinerank.session import materialize

# Movies in a block, users that meet a block in one task, and movies in a bucket.
BLOCK, USERS, BUCKET = 2048, 2048, 24
# Movies in a block that passes by users who stay in their task.
ITEMS = 96
# Blocks at most; a larger catalogue gets larger blocks. What is known of each block (a vector and
# a number) fits in a task.
MAX_BLOCKS = 4096
# Movies whose vectors settle where blocks part.
SAMPLE = 65_536
# Scores this much apart may be equal after rounding.
_MARGIN = 10.0 ** -(SCORE_DECIMALS - 1)


class VectorTree:
    """Parts vectors into halves, again and again, each time between two that lie far apart."""

    def __init__(self, vectors: np.ndarray, leaf: int):
        # A node is (direction, middle, node below, node above), or None for a leaf.
        self.nodes: list[list | None] = []
        waiting = [(vectors, None, 0)]
        while waiting:
            points, parent, side = waiting.pop()
            if parent is not None:
                self.nodes[parent][side] = len(self.nodes)
            self.nodes.append(None)
            if len(points) <= leaf:
                continue
            one = points[np.argmax(np.linalg.norm(points - points.mean(axis=0), axis=1))]
            across = points[np.argmax(np.linalg.norm(points - one, axis=1))] - one
            at = points @ across
            middle = float(np.median(at))
            above = at > middle
            if above.any():
                self.nodes[-1] = [across, middle, 0, 0]
                waiting += [(points[above], len(self.nodes) - 1, 3), (points[~above], len(self.nodes) - 1, 2)]

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        leaves = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.nodes[node] is None:
                leaves[rows] = node
            elif len(rows):
                across, middle, below, above = self.nodes[node]
                high = vectors[rows] @ across > middle
                waiting += [(below, rows[~high]), (above, rows[high])]
        return leaves


def ball(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Middle and radius of a ball around some vectors."""
    middle = vectors.mean(axis=0)
    return middle, float(np.linalg.norm(vectors - middle, axis=1).max())


def vector_buckets(vectors: np.ndarray, size: int = BUCKET, rounds: int = 5) -> list[np.ndarray]:
    """Places of vectors that lie close together, about ``size`` in each bucket: the leaves of a
    tree, after which every vector moves to the nearest middle a few times."""
    bucket = VectorTree(vectors, size).place(vectors)
    for _ in range(rounds):
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        middles = np.add.reduceat(vectors[order], starts) / np.diff(np.append(starts, len(order)))[:, None]
        bucket = np.argmin((middles ** 2).sum(axis=1) - 2 * vectors @ middles.T, axis=1)
    return [np.flatnonzero(bucket == b) for b in np.unique(bucket)]


def highest_scores(users: np.ndarray, middles: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each user and each ball a score that no vector in the ball exceeds."""
    return users @ middles.T + np.linalg.norm(users, axis=1)[:, None] * radii + _MARGIN


def best_of_block(users: np.ndarray, floors: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores of users against items, minus infinity where not above the floor or not among the
    user's k best, and how many items were scored for each user."""
    buckets = vector_buckets(items)
    bounds = highest_scores(users, *map(np.array, zip(*(ball(items[bucket]) for bucket in buckets), strict=True)))
    scores = np.full((len(users), len(items)), -np.inf)
    best = np.repeat(floors[:, None].astype(float), k, axis=1)
    counts = np.zeros(len(users), dtype=np.int64)
    # The most promising buckets of each user first, so that the rest meets a high k-th score.
    first = np.argsort(-bounds, axis=1)[:, :math.ceil(2 * k / BUCKET)]
    early = np.zeros(bounds.shape, dtype=bool)
    np.put_along_axis(early, first, True, axis=1)
    for wave in (early, ~early):
        for b, bucket in enumerate(buckets):
            rows = np.flatnonzero(wave[:, b] & (bounds[:, b] >= best[:, 0]))
            if len(rows):
                found = users[rows] @ items[bucket].T
                scores[np.ix_(rows, bucket)] = found
                counts[rows] += len(bucket)
                both = np.concatenate([best[rows], found], axis=1)
                best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
                best[rows, 0] = best[rows].min(axis=1)
    scores[scores < best[:, :1] - _MARGIN] = -np.inf
    return scores, counts


def _stack(values) -> np.ndarray:
    return np.vstack([np.asarray(value, dtype=np.float64) for value in values])


def part_vectors(vectors: DataFrame, size: int = BLOCK, parter: type = VectorTree) -> DataFrame:
    """The rows (id, vector) with ``leaf`` and ``part``: those that share both are a block of about
    ``size`` vectors that lie close together.

    ``parter`` learns from a sample where leaves part, and then places every vector.
    """
    key, vec = vectors.columns
    count = vectors.count()
    size = max(size, math.ceil(count / MAX_BLOCKS) * 2)
    sample = vectors.orderBy(F.xxhash64(key)).limit(SAMPLE).select(vec).toPandas()[vec]
    leaves = parter(_stack(sample) if len(sample) else np.empty((0, 1)), max(1, size * len(sample) // max(1, count)))

    def place(frames):
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=leaves.place(_stack(frame[vec])))

    placed = vectors.mapInPandas(place, f"{key} long, {vec} array<double>, leaf long")
    # Equal vectors always share a leaf; one that grows too large is cut by id.
    sizes = placed.groupBy(F.col("leaf").alias("leaf")).agg(F.ceil(F.count(F.lit(1)) / (2 * size)).alias("parts"))
    return placed.join(sizes, "leaf").select("leaf", F.pmod(F.xxhash64(key), "parts").alias("part"), key, vec)


def movie_blocks(item_factors: DataFrame, size: int = BLOCK) -> DataFrame:
    """One row per block of movies with similar vectors: block, mids, vectors (end to end), and the
    middle and radius of the ball that holds them."""
    parted = part_vectors(item_factors.select("mid", F.col("features").cast("array<double>").alias("features")), size)

    def pack(key, frame):
        own = _stack(frame["features"])
        middle, radius = ball(own)
        return pd.DataFrame({"block": [f"{key[0]}-{key[1]}"], "mids": [frame["mid"].to_numpy()], "vectors": [own.ravel()],
                             "middle": [middle], "radius": [radius]})

    return parted.groupBy("leaf", "part").applyInPandas(
        pack, "block string, mids array<long>, vectors array<double>, middle array<double>, radius double")


def _visit(visits: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Scores users (uid, features, floor, block) in the blocks they are sent to: uid, block, scored,
    and the best movies found as mids and scores."""
    crowds = visits.groupBy(F.col("block").alias("block")).agg(F.ceil(F.count(F.lit(1)) / USERS).cast("int").alias("parts"))
    users = visits.join(crowds, "block").withColumn("part", F.pmod(F.xxhash64("uid"), "parts").cast("int"))
    copies = blocks.join(crowds, "block").select(
        F.col("block").alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "mids", "vectors")

    def score(left, right):
        if left.empty or right.empty:
            return pd.DataFrame({"uid": [], "block": [], "scored": [], "mids": [], "scores": []})
        mids = np.asarray(right["mids"].iloc[0])
        own = _stack(left["features"])
        scores, counts = best_of_block(own, left["floor"].to_numpy(), np.asarray(right["vectors"].iloc[0]).reshape(len(mids), -1), k)
        found = [np.flatnonzero(np.isfinite(row)) for row in scores]
        return pd.DataFrame({"uid": left["uid"], "block": left["block"], "scored": counts, "mids": [mids[at] for at in found],
                             "scores": [row[at] for row, at in zip(scores, found, strict=True)]})

    return users.select("uid", "features", "floor", "block", "part").groupBy("block", "part").cogroup(
        copies.groupBy("block", "part")).applyInPandas(
            score, "uid long, block string, scored long, mids array<long>, scores array<double>")


def visit_blocks(user_factors: DataFrame, item_factors: DataFrame, k: int = 20, min_score: float = 0.6,
                 block_size: int = BLOCK) -> DataFrame:
    """Every meeting of a user and a block: uid, block, scored (movies), mids and scores of the best.

    Each user first meets the most promising block. The k-th best score there then decides which
    others can add to the list.
    """
    blocks = materialize(movie_blocks(item_factors, block_size), "movie_blocks")
    known = blocks.select("block", "middle", "radius").toPandas()
    users = user_factors.select("uid", F.col("features").cast("array<double>").alias("features"),
                                F.lit(float(min_score)).alias("floor"), F.lit("").alias("home"))
    if known.empty:
        return users.selectExpr("uid", "'' AS block", "0L AS scored", "array(0L) AS mids", "array(0D) AS scores").limit(0)
    names = known["block"].to_numpy()
    limits = _stack(known["middle"]), known["radius"].to_numpy()

    def send(others: bool):
        def run(frames):
            for frame in frames:
                if frame.empty:
                    continue
                bounds = highest_scores(_stack(frame["features"]), *limits)
                reached = bounds >= frame["floor"].to_numpy()[:, None]
                if others:
                    reached &= names != frame["home"].to_numpy()[:, None]
                else:
                    reached &= np.arange(len(names)) == bounds.argmax(axis=1)[:, None]
                user, block = np.nonzero(reached)
                yield frame.iloc[user][["uid", "features", "floor"]].assign(block=names[block])
        return run

    schema = "uid long, features array<double>, floor double, block string"
    home = materialize(_visit(users.mapInPandas(send(False), schema), blocks, k), "home_visits")
    floors = home.select("uid", F.col("block").alias("_home"), F.when(
        F.size("scores") >= k, F.sort_array("scores", asc=False)[k - 1]).alias("_floor"))
    reached = users.join(floors, "uid").select(
        "uid", "features", F.coalesce("_floor", "floor").alias("floor"), F.col("_home").alias("home"))
    return home.unionByName(_visit(reached.mapInPandas(send(True), schema), blocks, k))


def best_of_catalogue(users: DataFrame, items: DataFrame, k: int, min_score: float, exclude: DataFrame | None = None,
                      rounded: bool = True, listed: bool = False) -> DataFrame:
    """(uid, rank, mid, score): the k best items (mid, features) of each user (uid, features); see ``best_items``.
    If ``listed``, its whole lists (uid, mids, scores)."""
    vectors = items.select("mid", F.col("features").cast("array<double>").alias("features")).where(finite("features"))
    blocks = materialize(movie_blocks(vectors, ITEMS), "item_blocks")
    lists = best_items(users, blocks, k, min_score, exclude, rounded)
    return lists if listed else long_lists(lists)


def reachable_user_recs(user_factors: DataFrame, item_factors: DataFrame, k: int = 20, min_score: float = 0.6) -> DataFrame:
    """(uid, rank, mid, score): each user's k best movies by dot product above ``min_score``.

    The same list as exhaustive scoring gives, for catalogues too large for that. Users and
    movies appear once in their tables.
    """
    return best_of_catalogue(user_factors, item_factors, k, min_score)
