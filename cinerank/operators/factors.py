"""Matrix-factorization operators: training, prediction, holdout evaluation, per-user
top lists and item similarity over factor tables.

Factor tables are ``(id, features array<double>)``. Exhaustive scoring and all-pairs
similarity go through the blocked products of ``pairs``; exact item similarity leaves out blocks
whose directions lie too far apart (``angles``). The approximate item similarity multiplies only vectors that share a random-hyperplane band key and scores every pair exactly.
User lists over large catalogues are in ``reach``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.operators.angles import close_pairs
from cinerank.operators.known_pairs import pair_scores
from cinerank.operators.pairs import bands_for_recall, grouped_cosine_pairs, hyperplane_bands, top_products, unit_vectors
from cinerank.operators.ranking import SCORE_DECIMALS, most_similar, top_scored
from cinerank.operators.reach import best_of_catalogue
from cinerank.session import checkpoint_root, materialize

# Offline training settings of the recommender: rank, alternating iterations, regularization.
ALS_RANK, ALS_ITERATIONS, ALS_REG = 50, 5, 0.1
# Tuning grid: ranks x regularizations, 5 iterations each.
TUNING_RANKS, TUNING_REGS = (100, 200, 250), (1.0, 0.1, 0.01, 0.001)
# List length per user and the prediction / cosine cut-off.
TOP_K, MIN_SCORE = 20, 0.6


def predict_scores(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """(uid, mid, prediction) for each distinct pair whose user and movie both have factors."""
    return pair_scores(pairs, user_factors, item_factors)


def rmse(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """One row (rmse, n): root mean squared error over the actual rows whose pair has a
    prediction; repeated actual rows each count."""
    joined = actual.select("uid", "mid", "score").join(
        predicted.select("uid", "mid", "prediction"), ["uid", "mid"], "inner")
    return joined.agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2))).alias("rmse"),
                      F.count(F.lit(1)).alias("n"))


def ranking_quality(recs: DataFrame, held_out: DataFrame, k: int = TOP_K) -> DataFrame:
    """(uid, n_recs, n_relevant, hits, precision, recall): each held-out user's list
    judged against the movies that user rated in the held-out part.

    ``recs`` is a long-form list (uid, rank, mid), cut to rank <= k here; ``held_out``
    holds (uid, mid) rows, repeats counted once. ``precision = hits / k`` and
    ``recall = hits / n_relevant``; a user without a list scores 0 on both. Hits and
    sizes are join and count aggregates, so no user's items are gathered into one row.
    """
    relevant = held_out.select("uid", "mid").distinct()
    head = recs.where(F.col("rank") <= k).select("uid", "mid")
    n_relevant = relevant.groupBy("uid").agg(F.count(F.lit(1)).alias("n_relevant"))
    n_recs = head.groupBy("uid").agg(F.count(F.lit(1)).alias("n_recs"))
    hits = head.join(relevant, ["uid", "mid"], "inner").groupBy("uid").agg(F.count(F.lit(1)).alias("hits"))
    per_user = (n_relevant.join(n_recs, "uid", "left").join(hits, "uid", "left")
                .select("uid", F.coalesce("n_recs", F.lit(0)).alias("n_recs"), "n_relevant",
                        F.coalesce("hits", F.lit(0)).alias("hits")))
    return per_user.select("uid", "n_recs", "n_relevant", "hits",
                           (F.col("hits") / F.lit(k)).alias("precision"),
                           (F.col("hits") / F.col("n_relevant")).alias("recall"))


def quality_summary(per_user: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row (k, users, hits, precision_at_k, recall_at_k): the user means of
    ``ranking_quality``; no users gives NULL means."""
    return per_user.agg(F.lit(k).alias("k"), F.count(F.lit(1)).alias("users"),
                        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
                        F.avg("precision").alias("precision_at_k"), F.avg("recall").alias("recall_at_k"))


def split_ratings(ratings: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Every rating row with ``part`` 'train' or 'test'.

    The part is a function of (seed, uid, mid) only: a 64-bit hash mapped to [0, 1). So
    all rows of a pair fall on one side, and the split does not depend on row order or
    partitioning, unlike ``randomSplit``.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("uid"), F.col("mid")), F.lit(1 << 30)) / float(1 << 30)
    return ratings.withColumn("part", F.when(draw < test_fraction, "test").otherwise("train"))


def user_recs(user_factors: DataFrame, item_factors: DataFrame, k: int = TOP_K,
              min_score: float = MIN_SCORE, exclude: DataFrame | None = None, rounded: bool = True,
              listed: bool = False) -> DataFrame:
    """(uid, rank, mid, score): each user's k best items by dot product above ``min_score``,
    compared after rounding unless ``rounded`` is off; ``exclude`` pairs (uid, mid) are
    removed before ranking. If ``listed``, one row (uid, mids, scores) per user, for ``pack_recs``."""
    if listed:
        return best_of_catalogue(user_factors, item_factors, k, min_score, exclude, rounded, listed=True)
    return top_products(user_factors, item_factors, k=k, min_score=min_score, exclude=exclude, rounded=rounded)


def item_similarity(item_factors: DataFrame, threshold: float = MIN_SCORE, top_k: int | None = None) -> DataFrame:
    """(mid, sim_mid, score): every ordered pair of different movies with rounded cosine
    above ``threshold``, both directions; with ``top_k`` only the best of each movie."""
    return most_similar(close_pairs(item_factors, threshold=threshold), top_k)


def approx_item_similarity(item_factors: DataFrame, threshold: float = MIN_SCORE, bits: int = 8,
                           recall: float = 0.97, seed: int = 7, block_size: int = 2048) -> DataFrame:
    """Approximate ``item_similarity`` for large catalogues.

    Unit vectors are banded by random-hyperplane signatures (``hyperplane_bands``); only
    vectors sharing a band key are multiplied, in the same blocked NumPy product as the
    exact join, so a pair is scored by the exact cosine and a returned pair is never
    false. With ``bits`` hyperplanes per band there are 2 ** bits keys per band, and the
    number of bands is chosen so that a pair at the threshold is found with probability
    ``recall``. A pair that shares several bands is returned by the first of them, so the pairs
    are never shuffled.

    More bits mean fewer products per band but more bands, each a full copy of the vectors
    in the shuffle; the number is fixed, so which pairs are found never depends on the size
    of the catalogue.
    """
    unit = unit_vectors(item_factors, "mid", "features")
    stats = unit.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_v")).alias("d")).first()
    if not stats["n"]:
        return item_factors.sparkSession.createDataFrame([], "mid long, sim_mid long, score double")
    bands = bands_for_recall(threshold, bits, recall)
    banded = hyperplane_bands(unit, int(stats["d"]), bands, bits, seed)
    pairs = grouped_cosine_pairs(banded, ["_band", "_key"], threshold, block_size)
    return pairs.select(F.col("a").alias("mid"), F.col("b").alias("sim_mid"), "score")


def _dense_ids(ids: DataFrame, col: str) -> DataFrame:
    """(col, _ix): consecutive int numbers for the distinct ids.

    The ids are written with their partition and place in it, so the numbers stay the same
    whenever they are read again; partitions then follow each other.
    """
    place = materialize(ids.select(col).distinct().withColumn("_at", F.monotonically_increasing_id()), "als_ids")
    part = F.shiftright("_at", 33)
    sizes = place.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (place.withColumn("_part", part).join(starts, "_part")
            .select(col, (F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).cast("int").alias("_ix")))


@dataclass(frozen=True)
class NumberedRatings:
    """Ratings with the int ids that ALS needs, and the tables that lead back to the own ids."""

    data: DataFrame
    users: DataFrame
    items: DataFrame


def number_ratings(ratings: DataFrame) -> NumberedRatings:
    """Numbers the users and movies of the ratings, once for any number of fits."""
    users, items = _dense_ids(ratings, "uid"), _dense_ids(ratings, "mid")
    data = (ratings.join(users.withColumnRenamed("_ix", "_u"), "uid").join(items.withColumnRenamed("_ix", "_i"), "mid")
            .select("_u", "_i", F.col("score").cast("float").alias("score")))
    return NumberedRatings(data, users, items)


def train_als(ratings: DataFrame | NumberedRatings, rank: int = ALS_RANK, iterations: int = ALS_ITERATIONS,
              reg: float = ALS_REG, seed: int = 42, checkpoint_interval: int = 1) -> tuple[DataFrame, DataFrame]:
    """Explicit-feedback ALS on every rating row, with the score as given.

    Returns (user factors, item factors), keyed by the original 64-bit ids with ``features`` as
    ``array<double>``.

    Every iteration shuffles the factors of all users. A checkpoint lets Spark delete the shuffles
    before it, so that disk use does not add up over the iterations.
    """
    numbered = ratings if isinstance(ratings, NumberedRatings) else number_ratings(ratings)
    spark = numbered.data.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="_u", itemCol="_i",
              ratingCol="score", implicitPrefs=False, coldStartStrategy="drop", seed=seed,
              checkpointInterval=checkpoint_interval, nonnegative=False)
    model = als.fit(numbered.data)

    def named(factors: DataFrame, ids: DataFrame, col: str) -> DataFrame:
        return factors.join(ids, factors["id"] == ids["_ix"]).select(
            col, F.col("features").cast("array<double>").alias("features"))

    return named(model.userFactors, numbered.users, "uid"), named(model.itemFactors, numbered.items, "mid")


def save_factors(user_factors: DataFrame, item_factors: DataFrame, path: str, **setting: float) -> None:
    """Saves a trained model: its factors under the ids of the rating table, and how it was trained."""
    user_factors.write.mode("overwrite").parquet(f"{path}/user_factors")
    item_factors.write.mode("overwrite").parquet(f"{path}/item_factors")
    rows = [(name, float(value)) for name, value in setting.items()]
    user_factors.sparkSession.createDataFrame(rows, "name string, value double").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/setting")


def load_factors(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """(user factors, item factors, setting) of a saved model."""
    setting = {row.name: row.value for row in spark.read.parquet(f"{path}/setting").collect()}
    return spark.read.parquet(f"{path}/user_factors"), spark.read.parquet(f"{path}/item_factors"), setting


def factor_table(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """The two factor tables as one (kind, id, features) table."""
    return (user_factors.select(F.lit("user").alias("kind"), F.col("uid").alias("id"), "features")
            .unionByName(item_factors.select(F.lit("item").alias("kind"), F.col("mid").alias("id"), "features")))


def tune_grid(train: DataFrame, test: DataFrame, ranks=TUNING_RANKS, regs=TUNING_REGS,
              iterations: int = ALS_ITERATIONS, seed: int = 42) -> list[tuple]:
    """RMSE on ``test`` of one ALS fit per (rank, reg) on ``train``.

    Each fit is a distributed job; the loop only collects the one-row RMSE of each.
    Returns ``[(rank, reg, rmse, n_test)]``.
    """
    out, numbered = [], number_ratings(train)
    numbered = replace(numbered, data=materialize(numbered.data, "numbered_ratings"))
    for rank in ranks:
        for reg in regs:
            uf, itf = train_als(numbered, rank=rank, iterations=iterations, reg=reg, seed=seed)
            pred = predict_scores(test, uf, itf)
            row = rmse(test, pred).first()
            out.append((int(rank), float(reg), float(row["rmse"]), int(row["n"])))
    return out


def flag_best(spark, grid: list[tuple]) -> DataFrame:
    """(rank, reg, rmse, n_test, is_best): the lowest rmse wins, ties to the smaller rank,
    then the larger reg."""
    best = min(grid, key=lambda r: (r[2], r[0], -r[1]))
    rows = [(r[0], r[1], r[2], r[3], r == best) for r in grid]
    return spark.createDataFrame(rows, "rank int, reg double, rmse double, n_test bigint, is_best boolean")


def nearest_items(seed_factors: DataFrame, item_factors: DataFrame, n: int,
                  threshold: float = MIN_SCORE) -> DataFrame:
    """(src_mid, rank, mid, score): each seed's n most similar other items by rounded
    cosine above ``threshold``, ties to the smaller mid.

    Only the seeds are scored against the catalogue (a rectangular blocked product of
    unit vectors), not the whole similarity matrix; a seed is excluded from its own list.
    """
    seeds = unit_vectors(seed_factors, "mid", "features").select(
        F.col("_id").alias("src_mid"), F.col("_v").alias("features"))
    items = unit_vectors(item_factors, "mid", "features").select(
        F.col("_id").alias("mid"), F.col("_v").alias("features"))
    self_pairs = seeds.select("src_mid", F.col("src_mid").alias("mid"))
    return top_products(seeds, items, k=n, min_score=threshold, exclude=self_pairs,
                        user_key="src_mid", item_key="mid")
