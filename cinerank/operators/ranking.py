"""Top-k per key, global top-n, and the nested list form of ranked rows.

Ranks use ``row_number`` over a window partitioned by the key; filtering it with
``<= k`` lets Spark plan a ``WindowGroupLimit`` that trims each partition before the
shuffle, so a hot key never ships more than k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.schemas import RECS

# Scores are compared after rounding to this many decimals so that sums computed in a
# different order rank the same way.
SCORE_DECIMALS = 6


def rank_key(score: str = "score") -> Column:
    return F.round(F.col(score), SCORE_DECIMALS)


def top_k_per_group(df: DataFrame, keys: list[str], k: int | None, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key by ``order`` (a total order); ``k=None`` keeps all."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def top_scored(df: DataFrame, keys: list[str], k: int | None, score: str = "score",
               tie: str = "mid", rank_col: str = "rank") -> DataFrame:
    """Top k per key by rounded score descending, then ``tie`` ascending."""
    return top_k_per_group(df, keys, k, [rank_key(score).desc(), F.col(tie).asc()], rank_col)


def most_similar(pairs: DataFrame, top_k: int | None) -> DataFrame:
    """Of pairs (mid, sim_mid, score) the ``top_k`` best of each mid, or all if that is None."""
    return pairs if top_k is None else top_scored(pairs, ["mid"], top_k, tie="sim_mid", rank_col="_rank").drop("_rank")


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Global first n rows in ``order`` with their position as ``rank``.

    ``orderBy().limit()`` plans a ``TakeOrderedAndProject`` (a per-partition top-n and
    a merge of n rows per partition); the rank window then runs over n rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def pack_recs(df: DataFrame, key: str, rank: str = "rank", mid: str = "mid",
              score: str = "score") -> DataFrame:
    """One row per key with ``recs``: the (mid, score) entries in rank order. Rows that hold whole lists
    already (``key``, mids, scores) are not shuffled."""
    if "mids" in df.columns:
        return df.select(key, F.transform(F.arrays_zip("mids", "scores"), lambda e: F.struct(
            e["mids"].alias("mid"), e["scores"].alias("score"))).alias("recs"))
    entries = F.struct(F.col(rank).alias("r"), F.col(mid).alias("mid"), F.col(score).alias("score"))
    packed = df.groupBy(key).agg(F.array_sort(F.collect_list(entries)).alias("_e"))
    return packed.select(key, F.transform("_e", lambda e: F.struct(
        e["mid"].alias("mid"), e["score"].alias("score"))).alias("recs"))


def best_entries(recs: Column, n: int) -> Column:
    """The ``n`` best entries of a stored list in any order: by score descending, then mid. Entries
    with a null part are left out; a null list gives an empty one."""
    whole = F.filter(F.coalesce(recs, F.array().cast(RECS)),
                     lambda e: e["mid"].isNotNull() & e["score"].isNotNull())
    ordered = F.array_sort(F.transform(whole, lambda e: F.struct((-e["score"]).alias("_order"), e["mid"].alias("mid"))))
    return F.transform(F.slice(ordered, 1, n), lambda e: F.struct(e["mid"].alias("mid"), (-e["_order"]).alias("score")))


def unpack_recs(df: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Long form ``(key, rank, mid, score)`` of a nested list: all entries as stored, or the best ``n``."""
    recs = F.col("recs") if n is None else best_entries(F.col("recs"), n)
    return df.select(key, F.posexplode(recs).alias("_pos", "_e")).select(
        key, (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_e.mid").alias("mid"),
        F.col("_e.score").alias("score"))
