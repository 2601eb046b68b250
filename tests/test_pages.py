"""Stored tables after each job, and the pages that are served from them."""

from __future__ import annotations

import datetime
import os
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators import ranking, stats
from cinerank.plans import lookups, maintenance, pages
from cinerank.schemas import ACCOUNT_CHANGES, MOVIE_RECS, TAGS, USERS
from tests.oracle import assert_same_rows


def folder() -> str:
    return tempfile.mkdtemp(prefix="pages-", dir="/tmp")


def data(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_movie_pages(spark, name):
    assert_same_rows(pages.movie_page(spark, data(name)), pages.MOVIE_PAGE_SQL, data(name))


def test_best_entries_of_an_unsorted_list(spark):
    rows = [(1, [(5, 0.7), (4, 0.9), (3, 0.9), (None, 1.0), (2, None), (9, 0.8)]), (2, None), (3, [])]
    got = spark.createDataFrame(rows, MOVIE_RECS).select("mid", ranking.best_entries(F.col("recs"), 3).alias("best")).collect()
    assert {row.mid: [tuple(entry) for entry in row.best] for row in got} == {1: [(3, 0.9), (4, 0.9), (9, 0.8)], 2: [], 3: []}


def test_registration_and_preferences_keep_all_users(spark):
    root, out = data("sf0.01"), folder()
    before = spark.read.parquet(f"{root}/users.parquet")
    accepted = maintenance.user_registration(spark, root, out)
    stored = spark.read.parquet(f"{out}/users.parquet")
    assert stored.count() == before.count() + accepted.count()
    assert stored.join(before, "username", "left_anti").count() == accepted.count()

    edited = {row.uid: row for row in maintenance.preference_update(spark, root, out).collect()}
    users = {row.uid: row for row in spark.read.parquet(f"{out}/users.parquet").collect()}
    old = {row.uid: row for row in before.collect()}
    assert users.keys() == old.keys()
    for uid, row in users.items():
        expected = edited.get(uid, old[uid])
        assert (row.first, row.prefgenres, row.timestamp) == (expected.first, expected.prefgenres, old[uid].timestamp)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_first_lists_after_signups_and_choices(spark, name):
    out = folder()
    assert_same_rows(pages.first_login_lists(spark, data(name), out), pages.FIRST_LOGIN_LISTS_SQL, data(name))
    before, stored = spark.read.parquet(f"{data(name)}/users.parquet"), spark.read.parquet(f"{out}/users.parquet")
    accepted = maintenance.user_registration(spark, data(name)).count()
    assert stored.count() == stored.select("uid", "username").distinct().count() == before.count() + accepted


def test_account_changes_apply_in_order(spark):
    """Made-up names; "Aa" and "BB" have the same hash, so the same uid."""
    when = datetime.datetime(2024, 5, 1)
    users = spark.createDataFrame([(1, "ann", True, 5, None), (2, "bob", True, 6, ["War"])], USERS)
    changes = [(1, "Aa", "pref", "Crime"), (2, "Aa", "register", None), (3, "BB", "register", None), (4, "Aa", "pref", "War,,Tv,"),
               (5, "Aa", "register", None), (6, "ann", "pref", None), (7, "bob", "pref", ","), (8, "ann", "close", "War"),
               (9, "aa", "pref", "War")]
    table = spark.createDataFrame([(*change, when) for change in changes], ACCOUNT_CHANGES)
    paths = maintenance.run_account_changes(users, table, folder())
    touched = {row.username: (row.uid, row.first, row.prefgenres) for row in spark.read.parquet(paths["touched"]).collect()}
    assert touched == {"Aa": (2112, False, ["War", "", "Tv"]), "BB": (2112, True, []), "bob": (2, False, ["War"])}
    stored = {row.username: (row.uid, row.first, row.prefgenres) for row in spark.read.parquet(paths["users"]).collect()}
    assert stored == {**touched, "ann": (1, True, None)}


def test_new_tags_enter_the_tag_table_and_the_documents(spark):
    movies = spark.createDataFrame([(1, "a"), (2, "b")], "mid long, name string")
    stored, new = (spark.createDataFrame(rows, TAGS) for rows in ([(1, 1, "war", 5)], [(2, 1, "old", 7), (2, 9, "x", 8)]))
    out = maintenance.run_tag_append(movies, stored, new, ["timestamp"], folder())
    assert sorted(row.tag for row in spark.read.parquet(out["tags"]).collect()) == ["old", "war", "x"]
    assert {row.name: row.tags for row in spark.read.parquet(out["documents"]).collect()} == {"a": "war|old", "b": None}


def test_home_page_lists_follow_the_updated_ratings(spark):
    root, out = data("sf0.01"), folder()
    first = sorted(map(tuple, pages.home_page_refresh(spark, root, out).collect()))
    assert {"hot", "rate", "new", "Drama"} <= {row[0] for row in first}
    updated = spark.read.parquet(f"{out}/ratings.parquet")
    assert updated.exceptAll(maintenance.rating_upsert(spark, root)).isEmpty()
    means = {row.mid: row.mean for row in updated.groupBy("mid").agg(F.avg("score").alias("mean")).collect()}
    assert all(row[4] == pytest.approx(means.get(row[2], 0)) for row in first)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_corrected_statistics_equal_a_recomputation(spark, name):
    root, out = data(name), folder()
    before = f"{folder()}/tallies"
    stats.rating_tallies(spark.read.parquet(f"{root}/ratings.parquet")).write.parquet(before)
    pages.home_page_refresh(spark, root, out, before)
    ratings = spark.read.parquet(f"{out}/ratings.parquet")

    def stored(table: str, *keys: str) -> dict:
        return {tuple(row[key] for key in keys): row[-1] for row in spark.read.parquet(f"{out}/{table}.parquet").collect()}

    assert stored("rate_more_movies", "mid") == {(row.mid,): row[1] for row in stats.rating_counts(ratings).collect()}
    assert stored("rate_more_recently_movies", "yearmonth", "mid") == {
        (row.yearmonth, row.mid): row[2] for row in stats.monthly_rating_counts(ratings).collect()}
    assert stored("average_movies", "mid") == pytest.approx({(row.mid,): row.avg for row in stats.average_scores(ratings).collect()})

    # The same requests once more, over the refreshed ratings.
    tables = folder()
    for table in ("movies", "users", "rating_requests"):
        os.symlink(f"{root}/{table}.parquet", f"{tables}/{table}.parquet")
    os.symlink(f"{out}/ratings.parquet", f"{tables}/ratings.parquet")
    again = folder()
    pages.home_page_refresh(spark, tables, again, f"{out}/rating_tallies.parquet")
    old, new = (spark.read.parquet(f"{path}/rating_tallies.parquet") for path in (out, again))
    assert sorted(old.collect()) == sorted(new.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_search_documents_follow_tags_and_deletions(spark, name):
    out = folder()
    rows = pages.tag_search_documents(spark, data(name), out)
    assert_same_rows(rows.select("mid", "tags"), pages.TAG_DOCUMENTS_SQL, data(name))
    postings = spark.read.parquet(f"{out}/search_postings.parquet")
    assert rows.agg(F.sum("terms"), F.sum("tokens")).first() == postings.agg(F.count("*"), F.sum("tf")).first()
    untouched = lookups.movie_search_documents(spark, out)
    assert untouched.exceptAll(spark.read.parquet(f"{out}/search_documents.parquet").select(untouched.columns)).isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_a_refreshed_index_equals_a_new_one(spark, name):
    assert_same_rows(pages.search_index_upkeep(spark, data(name)), pages.SEARCH_INDEX_UPKEEP_SQL, data(name))
