"""Popularity statistics and per-genre top lists (the statistics job)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog, genres, ranking, stats
from cinerank.plans.inputs import Tables
from cinerank.session import work_folder
from cinerank.sources.tables import Store, write_table


def rating_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.rating_counts(Tables(spark, root).ratings)


def monthly_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.monthly_rating_counts(Tables(spark, root).ratings)


def average_scores(spark: SparkSession, root: str) -> DataFrame:
    return stats.average_scores(Tables(spark, root).ratings)


def tags_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return stats.tags_per_movie(Tables(spark, root).tags)


def distinct_raters(spark: SparkSession, root: str) -> DataFrame:
    return stats.distinct_raters(Tables(spark, root).ratings)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats.rating_histogram(t.ratings, t.users)


def genre_membership(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_membership(Tables(spark, root).movies)


def movies_with_average(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genres.movies_with_average(t.movies, t.ratings)


def genre_top_movies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genres.genre_top_movies(t.movies, t.ratings)


def genre_lists(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The per-genre top lists nested as one row per genre: (genres, recs)."""
    top = genres.genre_top_movies(movies, ratings, k)
    return ranking.pack_recs(top, "genre").withColumnRenamed("genre", "genres")


def statistics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recomputes and stores all statistics tables; returns the stored genre lists."""
    return spark.read.parquet(run_statistics(spark, root, work_folder(spark, "statistics"))["genres_top_movies"])


def run_statistics(spark: SparkSession, root: str, out: Store | str) -> dict[str, str]:
    """The statistics job: recompute and replace the four stored statistics tables."""
    t = Tables(spark, root)
    ratings = t.ratings
    written = {
        "rate_more_movies": write_table(stats.rating_counts(ratings), out, "rate_more_movies"),
        "rate_more_recently_movies": write_table(stats.monthly_rating_counts(ratings), out,
                                                 "rate_more_recently_movies"),
        "average_movies": write_table(stats.average_scores(ratings), out, "average_movies"),
        "genres_top_movies": write_table(genre_lists(t.movies, ratings), out, "genres_top_movies"),
    }
    return written


def most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.most_rated(t.ratings, t.movies, 6)


def hot_movies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.hot_movies(t.ratings, t.movies, 6)


def newest_movies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.newest_movies(t.movies, t.ratings, 6)


def cold_start_recs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genres.cold_start_recs(t.users, genres.genre_top_movies(t.movies, t.ratings), seed=0)




# Reference SQL (DuckDB dialect) of the statistics queries, over tables registered as
# views under their names.

GENRE_VALUES = ("(VALUES ('Action'), ('Adventure'), ('Animation'), ('Comedy'), ('Crime'), ('Documentary'), "
                "('Drama'), ('Family'), ('Fantasy'), ('Foreign'), ('History'), ('Horror'), ('Music'), "
                "('Mystery'), ('Romance'), ('Science'), ('Tv'), ('Thriller'), ('War'), ('Western')) AS g(genre)")

RATING_COUNTS_SQL = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"

MONTHLY_RATING_COUNTS_SQL = """
SELECT CAST(year(t) * 100 + month(t) AS INTEGER) AS yearmonth, mid, count(*) AS count
FROM (SELECT mid, epoch_ms(CASE WHEN timestamp >= 100000000000 THEN timestamp // 1000 ELSE timestamp END * 1000) AS t
      FROM ratings)
GROUP BY ALL
"""

AVERAGE_SCORES_SQL = "SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid"

TAGS_PER_MOVIE_SQL = """
SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM (SELECT DISTINCT mid, tag FROM tags) GROUP BY mid
"""

DISTINCT_RATERS_SQL = "SELECT DISTINCT uid FROM ratings"

RATING_HISTOGRAM_SQL = """
SELECT u.uid, CAST(b.bucket AS INTEGER) AS bucket, b.bucket / 2.0 AS score, count(r.uid) AS count
FROM (SELECT DISTINCT uid FROM users) u
CROSS JOIN range(1, 11) AS b(bucket)
LEFT JOIN ratings r ON r.uid = u.uid AND r.score = b.bucket / 2.0
GROUP BY u.uid, b.bucket
"""

GENRE_MEMBERSHIP_SQL = f"""
SELECT g.genre, m.mid FROM movies m JOIN {GENRE_VALUES} ON contains(lower(m.genres), lower(g.genre))
"""

MOVIES_WITH_AVERAGE_SQL = """
SELECT m.mid, m.name, m.genres, a.avg
FROM movies m JOIN (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid) a USING (mid)
"""

GENRE_TOP_MOVIES_SQL = f"""
WITH a AS (SELECT mid, avg(score) AS s FROM ratings GROUP BY mid),
mem AS (SELECT g.genre, m.mid, a.s FROM movies m JOIN a USING (mid)
        JOIN {GENRE_VALUES} ON contains(lower(m.genres), lower(g.genre))),
ranked AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(s, 6) DESC, mid) AS INTEGER) AS rank,
                  mid, s AS score FROM mem)
SELECT genre, rank, mid, score FROM ranked WHERE rank <= 10
"""

STATISTICS_REFRESH_SQL = f"""
SELECT genre AS genres, list({{'mid': mid, 'score': score}} ORDER BY rank) AS recs
FROM ({GENRE_TOP_MOVIES_SQL}) GROUP BY genre
"""

MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT mid, count(*) AS count FROM ratings GROUP BY mid),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, mid) AS INTEGER) AS rank, mid, count FROM c),
a AS (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid)
SELECT r.rank, r.mid, r.count, m.name, m.genres, a.avg AS avg_score
FROM r JOIN movies m USING (mid) JOIN a USING (mid) WHERE r.rank <= 6
"""

HOT_MOVIES_SQL = f"""
WITH mc AS ({MONTHLY_RATING_COUNTS_SQL}),
head AS (SELECT row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS rank, yearmonth, mid, count FROM mc),
firsts AS (SELECT * FROM head WHERE rank <= 6 QUALIFY row_number() OVER (PARTITION BY mid ORDER BY rank) = 1),
a AS (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid)
SELECT CAST(f.rank AS INTEGER) AS rank, f.yearmonth, f.mid, f.count, m.name, coalesce(a.avg, 0.0) AS avg_score
FROM firsts f JOIN movies m USING (mid) LEFT JOIN a USING (mid)
"""

NEWEST_MOVIES_SQL = """
WITH d AS (SELECT mid, name, issue,
                  CASE WHEN regexp_full_match(issue, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
                       THEN try_strptime(issue, '%B %d, %Y') END AS day
           FROM movies),
r AS (SELECT CAST(row_number() OVER (ORDER BY day DESC NULLS LAST, mid) AS INTEGER) AS rank, mid, name, issue FROM d),
a AS (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid)
SELECT r.rank, r.mid, r.name, r.issue, coalesce(a.avg, 0.0) AS avg_score
FROM r LEFT JOIN a USING (mid) WHERE r.rank <= 6
"""

COLD_START_RECS_SQL = f"""
WITH top AS ({GENRE_TOP_MOVIES_SQL}),
picked AS (SELECT uid, split_part(prefgenres[((uid % len(prefgenres)) + len(prefgenres)) % len(prefgenres) + 1], ' ', 1) AS genre
           FROM users WHERE prefgenres IS NOT NULL AND len(prefgenres) > 0)
SELECT p.uid, t.rank, t.mid, t.score, t.genre FROM picked p JOIN top t ON t.genre = p.genre
"""
