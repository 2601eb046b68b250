"""Popularity statistics over the rating and tag stores.

All are ``groupBy().agg()`` with partial (map-side) aggregation, so a movie holding a
large share of the rows costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import epoch_seconds, yearmonth


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie (rows, not distinct users)."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie and UTC calendar month, over every month of the data."""
    month = yearmonth(epoch_seconds(F.col("timestamp"))).alias("yearmonth")
    return (ratings.groupBy(month, "mid").agg(F.count(F.lit(1)).alias("count"))
            .select("yearmonth", "mid", "count"))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie, with no minimum number of votes."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def rating_tallies(ratings: DataFrame) -> DataFrame:
    """(mid, yearmonth, count, total): rating rows and the sum of their scores per movie and month."""
    month = yearmonth(epoch_seconds(F.col("timestamp"))).alias("yearmonth")
    return ratings.groupBy("mid", month).agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("total"))


def corrected_tallies(tallies: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Tallies once the rating rows ``before`` have given way to ``after``; no other rating is read."""
    gone = rating_tallies(before).select("mid", "yearmonth", (-F.col("count")).alias("count"), (-F.col("total")).alias("total"))
    return tallies.unionByName(gone).unionByName(rating_tallies(after)).groupBy("mid", "yearmonth").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")).where(F.col("count") > 0)


def counts_of_tallies(tallies: DataFrame) -> DataFrame:
    """``rating_counts`` from tallies."""
    return tallies.groupBy("mid").agg(F.sum("count").alias("count"))


def averages_of_tallies(tallies: DataFrame) -> DataFrame:
    """``average_scores`` from tallies."""
    return tallies.groupBy("mid").agg((F.sum("total") / F.sum("count")).alias("avg"))


def tags_per_movie(tags: DataFrame) -> DataFrame:
    """Distinct tag strings per movie (exact comparison), sorted by code point, joined by '|'."""
    distinct = tags.select("mid", "tag").distinct()
    return distinct.groupBy("mid").agg(
        F.concat_ws("|", F.array_sort(F.collect_list("tag"))).alias("tags"))


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """Users that rated at least one movie, registered or not."""
    return ratings.select("uid").distinct()


def rating_histogram(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per registered user, rating rows in each half-star bucket 1..10 (score = bucket / 2).

    Ratings are reduced to (uid, bucket) counts before they meet the user list, so the
    join carries at most ten rows per user.
    """
    doubled = F.col("score") * 2
    bucketed = (ratings.where((doubled == F.floor(doubled)) & (doubled >= 1) & (doubled <= 10))
                .select("uid", doubled.cast("int").alias("bucket")))
    counts = bucketed.groupBy("uid", "bucket").agg(F.count(F.lit(1)).alias("count"))
    grid = users.select("uid").distinct().select("uid", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("bucket"))
    return (grid.join(counts, ["uid", "bucket"], "left")
            .select("uid", "bucket", (F.col("bucket") / 2).alias("score"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
