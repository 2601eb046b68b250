"""The content recommender: genre tokens, hashed TF-IDF features and content similarity
lists, plus the exact-term variant of the similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import content, ranking
from cinerank.plans.inputs import Tables
from cinerank.session import materialize, work_folder
from cinerank.sources.tables import Store, write_table


def genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    return content.genre_tokens(Tables(spark, root).movies)


def genre_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return content.term_frequencies(content.genre_tokens(Tables(spark, root).movies))


def genre_tfidf(spark: SparkSession, root: str) -> DataFrame:
    movies = Tables(spark, root).movies
    tf = content.term_frequencies(content.genre_tokens(movies))
    return content.tfidf(tf, movies.count())


def content_similarity_hashed(spark: SparkSession, root: str, out: Store | str | None = None) -> DataFrame:
    """Movie pairs whose 20-bucket hashed TF-IDF genre vectors have cosine above 0.6.

    The pairs are computed once and stored; the per-movie similarity lists are written
    from the stored pairs below ``out`` (or a fresh work folder), and the stored pairs
    are returned.
    """
    movies = Tables(spark, root).movies
    tf = content.term_frequencies(content.genre_tokens(movies))
    pairs = materialize(content.hashed_similarity(tf, movies.count()), "content_pairs")
    write_lists(pairs, out if out is not None else work_folder(spark, "content"))
    return pairs


def content_similarity_exact(spark: SparkSession, root: str) -> DataFrame:
    """Movie pairs whose exact-word TF-IDF genre vectors have cosine above 0.6."""
    movies = Tables(spark, root).movies
    tf = content.term_frequencies(content.genre_tokens(movies), num_features=None)
    return content.exact_similarity(tf, movies.count())


def write_lists(pairs: DataFrame, out: Store | str) -> str:
    """Per-movie similarity lists, best first, no cap, replacing the stored table."""
    ranked = ranking.top_scored(pairs.withColumnRenamed("sim_mid", "_other"), ["mid"], None,
                                tie="_other")
    packed = ranking.pack_recs(ranked, "mid", mid="_other")
    return write_table(packed, out, "content_movie_recs")


def run_content(spark: SparkSession, root: str, out: Store | str, top_k: int | None = None) -> str:
    """The content job: per-movie similarity lists, best first, replacing the table. With ``top_k``
    no list grows with the catalogue."""
    movies = Tables(spark, root).movies
    tf = content.term_frequencies(content.genre_tokens(movies))
    return write_lists(content.hashed_similarity(tf, movies.count(), top_k=top_k), out)


# Reference SQL (DuckDB dialect). The hashed variants need Spark's Murmur3 and have none.

_WORDS = r"list_filter(regexp_split_to_array(lower(replace(coalesce(genres, ''), '|', ' ')), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')"

GENRE_TOKENS_SQL = f"SELECT mid, {_WORDS} AS words FROM movies"

CONTENT_SIMILARITY_EXACT_SQL = f"""
WITH tok AS (SELECT mid, unnest({_WORDS}) AS term FROM movies),
tf AS (SELECT mid, term, count(*) AS tf FROM tok GROUP BY ALL),
n AS (SELECT count(*) AS n FROM movies),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT tf.mid, tf.term, tf.tf * ln((n.n + 1) / (df.df + 1)) AS w FROM tf JOIN df USING (term) CROSS JOIN n),
nrm AS (SELECT mid, sqrt(sum(w * w)) AS len FROM w GROUP BY mid HAVING sum(w * w) > 0),
dots AS (SELECT a.mid, b.mid AS sim_mid, sum(a.w * b.w) AS dot FROM w a JOIN w b ON a.term = b.term AND a.mid <> b.mid
         GROUP BY ALL)
SELECT d.mid, d.sim_mid, d.dot / (na.len * nb.len) AS score
FROM dots d JOIN nrm na ON na.mid = d.mid JOIN nrm nb ON nb.mid = d.sim_mid
WHERE round(d.dot / (na.len * nb.len), 6) > 0.6
"""
