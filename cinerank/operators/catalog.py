"""Catalogue lookups, joins and home-page lists.

The serving side answers one key per request; here each lookup takes a *table* of
keys and answers all of them in one plan with semi-joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import epoch_seconds
from cinerank.operators.ranking import top_n
from cinerank.operators.stats import average_scores, monthly_rating_counts, rating_counts, tags_per_movie
from cinerank.schemas import MOVIE_COLUMNS

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
# A release date: full English month name, day of one or two digits, comma, four-digit year.
RELEASE_DATE_PATTERN = r"^(" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}\z"


def averages_for(ratings: DataFrame, mids: DataFrame) -> DataFrame:
    """Average score of just the given movies: ratings are semi-joined before aggregating."""
    return average_scores(ratings.join(mids.select("mid").distinct(), "mid", "left_semi"))


def with_average(df: DataFrame, ratings: DataFrame, name: str = "avg_score") -> DataFrame:
    """Adds the mean rating score of each row's movie, 0.0 when it has no rating."""
    avgs = averages_for(ratings, df)
    return (df.join(avgs, "mid", "left")
            .withColumn(name, F.coalesce(F.col("avg"), F.lit(0.0))).drop("avg"))


def find_movies(movies: DataFrame, keys: DataFrame) -> DataFrame:
    """Catalogue rows whose mid is a key; a repeated key gives one row."""
    return movies.join(keys.select("mid"), "mid", "left_semi")


def movie_details(movies: DataFrame, ratings: DataFrame, keys: DataFrame) -> DataFrame:
    """Catalogue rows of the requested mids with their average score (0.0 if unrated)."""
    found = find_movies(movies, keys).select(*MOVIE_COLUMNS)
    return with_average(found, ratings).select(*MOVIE_COLUMNS, "avg_score")


def find_movie_tags(tags: DataFrame, keys: DataFrame) -> DataFrame:
    """Every tag row of the key movies, duplicates kept."""
    return tags.join(keys.select("mid"), "mid", "left_semi").select("uid", "mid", "tag", "timestamp")


def find_user_movie_tags(tags: DataFrame, keys: DataFrame) -> DataFrame:
    """Every tag row whose (uid, mid) is a key pair, duplicates kept."""
    return (tags.join(keys.select("uid", "mid").where(F.col("uid").isNotNull()), ["uid", "mid"], "left_semi")
            .select("uid", "mid", "tag", "timestamp"))


def users_by_name(users: DataFrame) -> DataFrame:
    """One row per exact username: the user with the smallest uid (and its flag)."""
    best = users.groupBy("username").agg(F.min(F.struct("uid", "first")).alias("_u"))
    return best.select("username", F.col("_u.uid").alias("uid"), F.col("_u.first").alias("first"))


def find_users(users: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct requested username: found flag, and uid/first of its smallest-uid user."""
    distinct = names.select("username").distinct()
    return (distinct.join(users_by_name(users), "username", "left")
            .select("username", F.col("uid").isNotNull().alias("found"), "uid", "first"))


def find_users_by_id(users: DataFrame, keys: DataFrame) -> DataFrame:
    """User rows whose uid is a key; a repeated key gives one row."""
    return users.join(keys.select("uid"), "uid", "left_semi")


def find_ratings(ratings: DataFrame, keys: DataFrame) -> DataFrame:
    """Every rating row whose (uid, mid) is a key pair, duplicates kept."""
    return (ratings.join(keys.select("uid", "mid"), ["uid", "mid"], "left_semi")
            .select("uid", "mid", "score", "timestamp"))


def resolve_users(requests: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    """Adds ``uid`` by exact username match (smallest uid when several users share it)."""
    return requests.join(users_by_name(users).select("username", "uid"), "username", how)


def ratings_exist(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Adds ``rated``: whether the rating store holds the row's (uid, mid) pair."""
    wanted = pairs.select("uid", "mid").where(F.col("uid").isNotNull()).distinct()
    rated = ratings.select("uid", "mid").join(wanted, ["uid", "mid"], "left_semi").distinct()
    return (pairs.join(rated.withColumn("_r", F.lit(True)), ["uid", "mid"], "left")
            .withColumn("rated", F.coalesce("_r", F.lit(False))).drop("_r"))


def user_rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's rated catalogue movies once, with the score of the pair's latest row.

    "Latest" is by epoch seconds (milliseconds converted); ties go to the higher score.
    ``max(struct)`` aggregates partially, unlike a window over a hot movie.
    """
    latest = (ratings.join(movies.select("mid"), "mid", "left_semi")
              .groupBy("uid", "mid")
              .agg(F.max(F.struct(epoch_seconds(F.col("timestamp")).alias("t"), "score")).alias("_l")))
    return (latest.join(movies.select("mid", "name"), "mid", "inner")
            .select("uid", "mid", "name", F.col("_l.score").alias("score")))


def movies_with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Search documents: each catalogue movie with its distinct tags text (NULL if none)."""
    tag_text = tags_per_movie(tags.join(movies.select("mid"), "mid", "left_semi"))
    return movies.select(*MOVIE_COLUMNS).join(tag_text, "mid", "left")


def most_rated(ratings: DataFrame, movies: DataFrame, n: int = 6) -> DataFrame:
    """Top n movies by rating rows; ranks are set before unknown movies drop out."""
    ranked = top_n(rating_counts(ratings), n, [F.col("count").desc(), F.col("mid").asc()])
    found = ranked.join(movies.select("mid", "name", "genres"), "mid", "inner")
    return with_average(found, ratings).select(
        F.col("rank").cast("int").alias("rank"), "mid", "count", "name", "genres", "avg_score")


def hot_movies(ratings: DataFrame, movies: DataFrame, n: int = 6) -> DataFrame:
    """First n (yearmonth, mid) rows by month, then count, descending; a mid keeps its
    first row, unknown movies drop out, ranks keep their positions."""
    head = top_n(monthly_rating_counts(ratings), n,
                 [F.col("yearmonth").desc(), F.col("count").desc(), F.col("mid").asc()])
    first = head.groupBy("mid").agg(F.min(F.struct("rank", "yearmonth", "count")).alias("_h"))
    kept = first.select("mid", "_h.rank", "_h.yearmonth", "_h.count")
    found = kept.join(movies.select("mid", "name"), "mid", "inner")
    return with_average(found, ratings).select(
        F.col("rank").cast("int").alias("rank"), "yearmonth", "mid", "count", "name", "avg_score")


def release_date(issue):
    """``issue`` read as 'Month D, YYYY'; any other text means no date."""
    return F.when(issue.rlike(RELEASE_DATE_PATTERN), F.try_to_timestamp(issue, F.lit("MMMM d, yyyy")))


def newest_movies(movies: DataFrame, ratings: DataFrame, n: int = 6, order: str = "date") -> DataFrame:
    """Top n by release date, newest first and undated last, then mid.

    ``order="text"`` sorts the raw ``issue`` strings instead, as a plain text sort.
    """
    key = release_date(F.col("issue")) if order == "date" else F.col("issue")
    ranked = top_n(movies.select("mid", "name", "issue").withColumn("_d", key), n,
                   [F.col("_d").desc_nulls_last(), F.col("mid").asc()])
    return with_average(ranked, ratings).select(
        F.col("rank").cast("int").alias("rank"), "mid", "name", "issue", "avg_score")


def hydrate_recs(recs: DataFrame, key: str, movies: DataFrame, ratings: DataFrame,
                 extra: list[str] = ()) -> DataFrame:
    """Adds name and avg_score to ranked rows; unknown movies drop out and a repeated
    (key, mid) keeps only its best rank. Ranks keep their numbers."""
    known = recs.join(movies.select("mid"), "mid", "left_semi")
    best = known.groupBy(key, "mid").agg(F.min(F.struct("rank", "score", *extra)).alias("_b"))
    flat = best.select(key, "mid", "_b.rank", "_b.score", *[f"_b.{c}" for c in extra])
    named = flat.join(movies.select("mid", "name"), "mid", "inner")
    return with_average(named, ratings).select(key, "rank", "mid", "score", *extra, "name", "avg_score")
