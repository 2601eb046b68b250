"""Per-request lookups answered for a whole table of requests at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog, realtime
from cinerank.plans.inputs import Tables
from cinerank.plans.streams import RATING_EVENT_STREAM_SQL
from cinerank.schemas import RATINGS
from cinerank.session import materialize


def movie_details(spark: SparkSession, root: str) -> DataFrame:
    """Details and average score of every movie requested through the rating page."""
    t = Tables(spark, root)
    return catalog.movie_details(t.movies, t.ratings, t.rating_requests.select("mid"))


def movie_tags_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.find_movie_tags(t.tags, t.rating_requests.select("mid"))


def user_movie_tags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    keys = catalog.resolve_users(t.rating_requests.select("username", "mid"), t.users, "inner")
    return catalog.find_user_movie_tags(t.tags, keys)


def find_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.find_users(t.users, t.rating_requests)


def rating_exists(spark: SparkSession, root: str) -> DataFrame:
    """For each rating request: the resolved uid and whether that user already rated the movie."""
    t = Tables(spark, root)
    resolved = catalog.resolve_users(t.rating_requests.select("request_id", "username", "mid"), t.users)
    return catalog.ratings_exist(resolved, t.ratings).select("request_id", "uid", "mid", "rated")


def rating_event_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The stored ratings behind the rating events of the application log, with the user's name.

    Rows come as often as they are stored, however many events their user and movie have.
    """
    t = Tables(spark, root)
    events = realtime.good_events(realtime.judge_events(realtime.log_payloads(t.app_log)))
    names = t.users.groupBy("uid").agg(F.min("username").alias("username"))
    return catalog.find_ratings(t.ratings, events.select("uid", "mid").distinct()).join(names, "uid", "left").select(
        *RATINGS.fieldNames(), "username")


def user_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.user_rated_movies(t.ratings, t.movies)


def movie_search_documents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return materialize(catalog.movies_with_tags(t.movies, t.tags), "search_documents")




# Reference SQL (DuckDB dialect) of the lookups.

_BY_NAME = "(SELECT username, min(uid) AS uid, arg_min(first, uid) AS first FROM users GROUP BY username)"
_AVERAGES = "(SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid)"

RATING_EVENT_LOOKUP_SQL = f"""
SELECT r.uid, r.mid, r.score, r.timestamp, u.username
FROM ratings r SEMI JOIN ({RATING_EVENT_STREAM_SQL}) e ON r.uid = e.uid AND r.mid = e.mid
LEFT JOIN (SELECT uid, min(username) AS username FROM users GROUP BY uid) u ON r.uid = u.uid
"""

MOVIE_DETAILS_SQL = f"""
SELECT m.mid, m.name, m.descri, m.timelong, m.issue, m.shoot, m.language, m.genres, m.actors, m.directors,
       coalesce(a.avg, 0.0) AS avg_score
FROM movies m SEMI JOIN rating_requests k ON k.mid = m.mid LEFT JOIN {_AVERAGES} a ON a.mid = m.mid
"""

RATING_EXISTS_SQL = f"""
SELECT r.request_id, u.uid, r.mid,
       EXISTS (SELECT 1 FROM ratings x WHERE x.uid = u.uid AND x.mid = r.mid) AS rated
FROM rating_requests r LEFT JOIN {_BY_NAME} u ON u.username = r.username
"""

MOVIE_TAGS_LOOKUP_SQL = "SELECT t.uid, t.mid, t.tag, t.timestamp FROM tags t SEMI JOIN rating_requests k ON k.mid = t.mid"

USER_MOVIE_TAGS_SQL = f"""
SELECT t.uid, t.mid, t.tag, t.timestamp FROM tags t
SEMI JOIN (SELECT u.uid, r.mid FROM rating_requests r JOIN {_BY_NAME} u ON u.username = r.username) k
  ON k.uid = t.uid AND k.mid = t.mid
"""

FIND_USERS_SQL = f"""
SELECT k.username, u.uid IS NOT NULL AS found, u.uid, u.first
FROM (SELECT DISTINCT username FROM rating_requests) k LEFT JOIN {_BY_NAME} u ON u.username = k.username
"""

USER_RATED_MOVIES_SQL = """
WITH r AS (SELECT uid, mid, score, CASE WHEN timestamp >= 100000000000 THEN timestamp // 1000 ELSE timestamp END AS t
           FROM ratings SEMI JOIN movies USING (mid))
SELECT r.uid, r.mid, m.name, r.score FROM r JOIN movies m USING (mid)
QUALIFY row_number() OVER (PARTITION BY r.uid, r.mid ORDER BY r.t DESC, r.score DESC) = 1
"""

MOVIE_SEARCH_DOCUMENTS_SQL = """
SELECT m.mid, m.name, m.descri, m.timelong, m.issue, m.shoot, m.language, m.genres, m.actors, m.directors, t.tags
FROM movies m LEFT JOIN (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM (SELECT DISTINCT mid, tag FROM tags)
                         GROUP BY mid) t USING (mid)
"""
