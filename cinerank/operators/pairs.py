"""Blocked vector products: all-pairs cosine and per-user top-k scoring.

All-pairs cosine is quadratic in its input, so it is computed block against block rather
than row against row. Rows are hashed into blocks, and each row is copied once per
partner of its block (no cross join). ``cogroup().applyInPandas`` then hands each task one
block pair, multiplied with NumPy (BLAS), and only rows that pass the threshold leave the
task. No pair becomes a Spark row unless it can be in the answer, and no task holds more
than two blocks. Top-k scoring keeps the users in place instead (``top_lists``).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import norm
from cinerank.operators.ranking import SCORE_DECIMALS
from cinerank.operators.reach import best_of_catalogue

# Raw products are kept when within this margin of a cut-off, so that the exact
# decision (after rounding to SCORE_DECIMALS) is taken by Spark, not by the kernel.
_MARGIN = 10.0 ** -(SCORE_DECIMALS - 1)


def block_count(df: DataFrame, block_size: int) -> int:
    """Number of hash blocks so that a block holds about ``block_size`` rows."""
    return max(1, math.ceil(df.count() / block_size))


def _block_of(col: str, n_blocks: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n_blocks)).cast("int")


def _stack(values) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in values])


def unit_vectors(vectors: DataFrame, key: str, vec: str) -> DataFrame:
    """(_id, _v): vectors scaled to length 1; zero-length and non-finite ones are dropped."""
    length = norm(F.col(vec).cast("array<double>"))
    scaled = vectors.select(F.col(key).alias("_id"), F.col(vec).cast("array<double>").alias("_v"),
                            length.alias("_len"))
    kept = scaled.where((F.col("_len") > 0) & ~F.isnan("_len") & (F.col("_len") < float("inf")))
    return kept.select("_id", F.transform("_v", lambda x: x / F.col("_len")).alias("_v"))


def _keys(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.int32).reshape(len(packed), -1)


def _pair_kernel(threshold: float):
    cut = threshold - _MARGIN

    def kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype="float64")})
        same = int(left["_bi"].iloc[0]) == int(left["_bj"].iloc[0])
        a_ids = left["l_id"].to_numpy(np.int64)
        b_ids = right["r_id"].to_numpy(np.int64)
        sims = _stack(left["l_v"]) @ _stack(right["r_v"]).T
        if "l_met" in left:
            for one, other in zip(_keys(left["l_met"]).T, _keys(right["r_met"]).T, strict=True):
                sims[one[:, None] == other] = -np.inf
        if same:
            # Within one block each unordered pair is seen twice: keep both directions
            # from the full square, minus the diagonal.
            ia, ib = np.nonzero(sims > cut)
            keep = a_ids[ia] != b_ids[ib]
            return pd.DataFrame({"a": a_ids[ia][keep], "b": b_ids[ib][keep], "score": sims[ia, ib][keep]})
        ia, ib = np.nonzero(sims > cut)
        a, b, s = a_ids[ia], b_ids[ib], sims[ia, ib]
        return pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([b, a]),
                             "score": np.concatenate([s, s])})
    return kernel


def multiply_blocks(left: DataFrame, right: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """(a, b, score), both ways round, of unit vectors (``l_id``, ``l_v``) and (``r_id``, ``r_v``) whose
    ``keys`` agree. The keys include the two blocks that meet, ``_bi`` and ``_bj``. With the group keys ``l_met`` and
    ``r_met`` under which vectors have met others before, pairs that agree in one of them are left out."""
    raw = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
           .applyInPandas(_pair_kernel(threshold), "a long, b long, score double"))
    return raw.where(F.round("score", SCORE_DECIMALS) > threshold)


def _block_products(blocked: DataFrame, groups: list[str], threshold: float) -> DataFrame:
    """(a, b, score) of rows ``groups, _id, _v`` that carry their block ``_blk`` and the
    number of blocks ``_nb`` of their group. Every block meets itself and each later one:
    a row is copied once per partner, so no table of block pairs has to be joined."""
    keys = [*groups, "_bi", "_bj"]
    # Each side re-aliases every column, so the two sides of the cogroup do not share
    # column ids although they come from the same rows.
    own = [F.col(g).alias(g) for g in groups]
    met = "_met" in blocked.columns
    left = blocked.select(*own, F.col("_blk").alias("_bi"), F.explode(F.sequence("_blk", F.col("_nb") - 1)).alias("_bj"),
                          F.col("_id").alias("l_id"), F.col("_v").alias("l_v"), *[F.col("_met").alias("l_met")] * met)
    right = blocked.select(*own, F.explode(F.sequence(F.lit(0), "_blk")).alias("_bi"), F.col("_blk").alias("_bj"),
                           F.col("_id").alias("r_id"), F.col("_v").alias("r_v"), *[F.col("_met").alias("r_met")] * met)
    return multiply_blocks(left, right, keys, threshold)


def grouped_cosine_pairs(unit: DataFrame, groups: list[str], threshold: float = 0.6,
                         block_size: int = 2048) -> DataFrame:
    """(a, b, score): ordered pairs of different rows of the same group whose cosine,
    rounded, exceeds ``threshold``. ``unit`` holds ``groups``, ``_id`` and unit ``_v``, and may
    hold ``_met`` (see ``hyperplane_bands``), so that a pair that shares several groups is returned once.

    Each group is cut into hash blocks of about ``block_size`` rows, so a group holding a
    large share of the rows becomes many block pairs (i <= j) rather than one task.
    """
    # Re-aliasing gives the per-group side its own column ids, so that joining it back
    # to the rows it was counted from is not an ambiguous self-join.
    sizes = unit.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(g).alias(g) for g in groups],
        F.ceil(F.col("_n") / F.lit(block_size)).cast("int").alias("_nb"))
    blocked = unit.join(sizes, groups, "inner").select(
        *unit.columns, "_nb", F.pmod(F.xxhash64("_id"), F.col("_nb")).cast("int").alias("_blk"))
    return _block_products(blocked, groups, threshold)


def cosine_pairs(vectors: DataFrame, key: str = "mid", vec: str = "features", threshold: float = 0.6,
                 block_size: int = 2048, out_key: str = "mid", out_other: str = "sim_mid") -> DataFrame:
    """Every ordered pair of different rows whose cosine, rounded, exceeds ``threshold``.

    Both directions are returned and there is no cap per row. Zero vectors take no
    part. Blocks i <= j are paired, so each unordered block pair is computed once.
    """
    unit = unit_vectors(vectors, key, vec)
    n_blocks = block_count(unit, block_size)
    blocked = unit.withColumns({"_nb": F.lit(n_blocks), "_blk": _block_of("_id", n_blocks)})
    return _block_products(blocked, [], threshold).select(
        F.col("a").alias(out_key), F.col("b").alias(out_other), "score")


def hyperplane_bands(unit: DataFrame, dim: int, bands: int, bits: int, seed: int) -> DataFrame:
    """(_band, _key, _id, _v, _met): each unit vector once per band, keyed by the signs of its
    projections on that band's ``bits`` random hyperplanes (Charikar's SimHash). ``_met`` packs its keys
    in the bands before.

    Two vectors at angle t share a band key with probability (1 - t / pi) ** bits. The
    hyperplanes come from ``seed`` alone: their number is fixed by the parameters, not
    by the data, and each task builds them itself.
    """
    weights = (1 << np.arange(bits)).astype(np.int64)

    def sign_keys(batches):
        planes = np.random.default_rng(seed).standard_normal((bands * bits, dim))
        for pdf in batches:
            if pdf.empty:
                continue
            signs = (_stack(pdf["_v"]) @ planes.T > 0).reshape(len(pdf), bands, bits)
            keys = (signs.astype(np.int64) @ weights).astype(np.int32)
            yield pd.DataFrame({
                "_band": np.tile(np.arange(bands, dtype=np.int32), len(pdf)),
                "_key": keys.reshape(-1),
                "_id": np.repeat(pdf["_id"].to_numpy(np.int64), bands),
                "_v": np.repeat(pdf["_v"].to_numpy(object), bands),
                "_met": [row[:band].tobytes() for row in keys for band in range(bands)],
            })

    return unit.mapInPandas(sign_keys, "_band int, _key int, _id long, _v array<double>, _met binary")


def bands_for_recall(threshold: float, bits: int, recall: float) -> int:
    """Bands of ``bits`` hyperplanes each so that a pair exactly at cosine ``threshold``
    shares at least one band key with probability ``recall``; pairs above it do more."""
    agree = 1.0 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    hit = agree ** bits
    return max(1, math.ceil(math.log(1.0 - recall) / math.log(1.0 - hit)))


def top_products(users: DataFrame, items: DataFrame, k: int = 20, min_score: float = 0.6,
                 exclude: DataFrame | None = None, user_key: str = "uid", item_key: str = "mid",
                 vec: str = "features", rounded: bool = True) -> DataFrame:
    """Per user, the k items with the highest dot product whose rounded value exceeds
    ``min_score``; ranks by rounded score, then item key. ``exclude`` holds (user, item)
    pairs removed before ranking. Without ``rounded`` the cut-off and the ranks go by the
    score as it is. Users and items appear once in their tables.
    """
    barred = None if exclude is None else exclude.select(F.col(user_key).alias("uid"), F.col(item_key).alias("mid"))
    best = best_of_catalogue(users.select(F.col(user_key).alias("uid"), F.col(vec).alias("features")),
                             items.select(F.col(item_key).alias("mid"), F.col(vec).alias("features")), k, min_score, barred, rounded)
    return best.select(F.col("uid").alias(user_key), "rank", F.col("mid").alias(item_key), "score")
