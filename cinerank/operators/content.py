"""Content features from the packed genre text: tokens, term frequencies (hashed into a
fixed number of buckets, or one dimension per distinct word), TF-IDF weights and the
cosine similarity of movies' weight vectors.

Similarity is computed between *distinct* token bags, not between movies: many movies
share a genre list, so the quadratic step runs over the few distinct bags and the
result is expanded to movies only at the end, by equi-joins on the bag id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.joins import split_join
from cinerank.operators.pairs import cosine_pairs
from cinerank.operators.ranking import SCORE_DECIMALS, most_similar
from cinerank.session import materialize

# Number of hash buckets of the content recommender's genre features.
NUM_FEATURES = 20
# Rows per sub-block of a bag when bag pairs are expanded to movie pairs.
EXPAND_BLOCK = 4096


def genre_words(genres: Column) -> Column:
    """'|' becomes a space, the text is lower-cased and split on runs of white space;
    empty tokens are dropped, order and repeats are kept."""
    text = F.lower(F.translate(F.coalesce(genres, F.lit("")), "|", " "))
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def genre_tokens(movies: DataFrame) -> DataFrame:
    """(mid, words): one row per movie; empty genres give an empty list."""
    return movies.select("mid", genre_words(F.col("genres")).alias("words"))


def term_bucket(term: Column, num_features: int) -> Column:
    """Bucket of a term: Spark's Murmur3 ``hash`` (seed 42) as a non-negative remainder.

    For a string, ``hash`` mixes each byte after the last full 4-byte block on its own,
    as a sign-extended int, which is the bucket rule of the legacy ``HashingTF``.
    """
    return F.pmod(F.hash(term), F.lit(num_features)).cast("int")


def term_frequencies(tokens: DataFrame, num_features: int | None = NUM_FEATURES) -> DataFrame:
    """(mid, feature, tf): raw token counts per hash bucket, repeats counted.

    ``num_features=None`` keeps exact terms: the feature column is then the word itself.
    """
    words = tokens.select("mid", F.explode("words").alias("term"))
    feature = term_bucket(F.col("term"), num_features) if num_features else F.col("term")
    return (words.groupBy("mid", feature.alias("feature"))
            .agg(F.count(F.lit(1)).alias("tf")))


def tfidf(tf: DataFrame, n_docs: int) -> DataFrame:
    """(mid, feature, weight) with ``weight = tf * ln((N + 1) / (df + 1))``.

    ``df`` is the number of movies holding the feature. The document-frequency table has
    one row per feature, so the join back is planned as a broadcast by adaptive execution
    when it is small and as a shuffle join otherwise.
    """
    doc_freq = tf.groupBy("feature").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((F.lit(n_docs) + 1) / (F.col("_df") + 1))
    return (tf.join(doc_freq, "feature", "inner")
            .select("mid", "feature", (F.col("tf") * idf).alias("weight")))


def token_bags(tf: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct token bags and their members.

    Returns ``(bags, members)``: ``bags(bid, feature, tf)`` one row per distinct bag and
    feature, and ``members(bid, mid)``. A bag's id is the smallest mid holding it, which
    is unique because each movie holds exactly one bag.
    """
    per_movie = (tf.groupBy("mid")
                 .agg(F.array_sort(F.collect_list(F.struct("feature", "tf"))).alias("_bag")))
    ids = per_movie.groupBy("_bag").agg(F.min("mid").alias("bid"))
    members = per_movie.join(ids, "_bag", "inner").select("bid", "mid")
    bags = ids.select("bid", F.inline("_bag"))
    return bags, members


def _expand(bag_pairs: DataFrame, members: DataFrame, block_size: int = EXPAND_BLOCK) -> DataFrame:
    """Movie pairs of scored bag pairs ``(b1, b2, score)``; a movie is never its own pair.

    Many movies can share one bag, whose movie pairs grow with the square of its size,
    so both joins split hot bags into sub-blocks (see ``split_join``). Row counts per
    key come from the bag-level tables, not from the joined rows. The bag pairs, which
    three steps read, are written once below the shared work folder, so the blocked
    product behind them runs once.
    """
    bag_pairs = materialize(bag_pairs, "content_bag_pairs")
    sizes = members.groupBy("bid").agg(F.count(F.lit(1)).alias("_n"))
    per_b1 = bag_pairs.groupBy("b1").agg(F.count(F.lit(1)).alias("_n"))
    left = split_join(bag_pairs, members.select(F.col("bid").alias("b1"), "mid"), "b1", "b2", "mid",
                       per_b1, sizes.withColumnRenamed("bid", "b1"), block_size)
    per_b2 = (bag_pairs.join(sizes.withColumnRenamed("bid", "b1"), "b1", "inner")
              .groupBy("b2").agg(F.sum("_n").alias("_n")))
    right = members.select(F.col("bid").alias("b2"), F.col("mid").alias("sim_mid"))
    both = split_join(left, right, "b2", "mid", "sim_mid", per_b2, sizes.withColumnRenamed("bid", "b2"),
                       block_size)
    return both.where(F.col("mid") != F.col("sim_mid")).select("mid", "sim_mid", "score")


def _same_bag_pairs(weights: DataFrame) -> DataFrame:
    """(b1, b2 = b1, score = 1.0) for every bag with a non-zero weight vector."""
    nonzero = weights.groupBy("bid").agg(F.sum(F.col("weight") * F.col("weight")).alias("_n2"))
    return nonzero.where(F.col("_n2") > 0).select(
        F.col("bid").alias("b1"), F.col("bid").alias("b2"), F.lit(1.0).alias("score"))


def _bag_weights(bags: DataFrame, n_docs: int, tf: DataFrame) -> DataFrame:
    """TF-IDF weights of the distinct bags; document frequencies count movies, not bags."""
    doc_freq = tf.groupBy("feature").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((F.lit(n_docs) + 1) / (F.col("_df") + 1))
    return bags.join(doc_freq, "feature", "inner").select(
        "bid", "feature", (F.col("tf") * idf).alias("weight"))


def hashed_similarity(tf: DataFrame, n_docs: int, num_features: int = NUM_FEATURES,
                      threshold: float = 0.6, expand_block: int = EXPAND_BLOCK, top_k: int | None = None) -> DataFrame:
    """(mid, sim_mid, score): ordered pairs of different movies whose hashed TF-IDF
    vectors have a cosine above ``threshold`` after rounding; both must be non-zero. With
    ``top_k`` only the best of each movie are kept.

    Distinct bags become dense vectors of ``num_features`` doubles and go through the
    blocked NumPy product; movies with the same bag pair with each other at cosine 1.
    """
    bags, members = token_bags(tf)
    weights = _bag_weights(bags, n_docs, tf)
    dense = weights.groupBy("bid").agg(F.map_from_entries(
        F.collect_list(F.struct(F.col("feature").cast("int"), "weight"))).alias("_m"))
    vectors = dense.select("bid", F.transform(
        F.sequence(F.lit(0), F.lit(num_features - 1)),
        lambda i: F.coalesce(F.try_element_at("_m", i), F.lit(0.0))).alias("features"))
    between = cosine_pairs(vectors, key="bid", vec="features", threshold=threshold,
                           out_key="b1", out_other="b2")
    return most_similar(_expand(between.unionByName(_same_bag_pairs(weights)), members, expand_block), top_k)


def exact_similarity(tf: DataFrame, n_docs: int, threshold: float = 0.6,
                     expand_block: int = EXPAND_BLOCK, top_k: int | None = None) -> DataFrame:
    """(mid, sim_mid, score) over exact-term TF-IDF vectors (one dimension per word).

    The vocabulary is open, so the dot products of distinct bags are a sparse self-join
    on the term: unit weights are multiplied per shared term and summed per bag pair. The
    bags of a common word are cut into sub-blocks, whose pairs go to different tasks. With
    ``top_k`` only the best of each movie are kept.
    """
    bags, members = token_bags(tf)
    weights = _bag_weights(bags, n_docs, tf)
    norms = weights.groupBy("bid").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_len"))
    unit = (weights.join(norms.where(F.col("_len") > 0), "bid", "inner")
            .select("bid", "feature", (F.col("weight") / F.col("_len")).alias("w")))
    a = unit.select(F.col("bid").alias("b1"), "feature", F.col("w").alias("w1"))
    b = unit.select(F.col("bid").alias("b2"), "feature", F.col("w").alias("w2"))
    held = unit.groupBy("feature").agg(F.count(F.lit(1)).alias("_n"))
    dots = (split_join(a, b, "feature", "b1", "b2", held, held, expand_block).where(F.col("b1") < F.col("b2"))
            .groupBy("b1", "b2").agg(F.sum(F.col("w1") * F.col("w2")).alias("score")))
    passing = dots.where(F.round("score", SCORE_DECIMALS) > threshold)
    both = passing.unionByName(passing.select(F.col("b2").alias("b1"), F.col("b1").alias("b2"), "score"))
    return most_similar(_expand(both.unionByName(_same_bag_pairs(weights)), members, expand_block), top_k)
