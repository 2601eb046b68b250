"""Loading raw files by path, web ratings with their history, lookups by key, and plans
without nested loops."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from cinerank.operators import catalog, factors
from cinerank.plans import maintenance


def test_raw_files_are_loaded_from_their_paths(spark):
    folder = Path(tempfile.mkdtemp(prefix="raw-", dir="/tmp"))
    # Lines made up for the test, some of them broken.
    movie = "^ Name ^d^90 minutes^May 1, 2001^1999^English^Drama|War^Ann^Bo"
    (folder / "m.csv").write_text(f"7{movie}\r\nx{movie}\n8^short\n")
    (folder / "r.csv").write_text("1,7,4.5,100\n1,7,high,100\n\n2,7,3,101\n")
    (folder / "t.csv").write_text("1,7,war,100\n2,7,,100\n2,7\n")
    out = maintenance.load_files(spark, *(f"{folder}/{name}.csv" for name in "mrt"), f"{folder}/out")
    assert [(row.mid, row.name, row.directors) for row in spark.read.parquet(out["movies"]).collect()] == [(7, "Name", "Bo")]
    assert {tuple(row) for row in spark.read.parquet(out["ratings"]).collect()} == {(1, 7, 4.5, 100), (2, 7, 3.0, 101)}
    assert {row.tag for row in spark.read.parquet(out["tags"]).collect()} == {"war", ""}
    rejects = spark.read.parquet(out["rejects"]).collect()
    assert sorted(row.file for row in rejects) == ["movies.csv"] * 2 + ["ratings.csv"] * 2 + ["tags.csv"]
    assert len({row.line_id for row in rejects}) == 5
    assert [row.tags for row in spark.read.parquet(out["documents"]).collect()] == ["|war"]


def test_web_ratings_enter_the_table_and_the_history(spark):
    folder = tempfile.mkdtemp(prefix="web-", dir="/tmp")
    ratings = spark.createDataFrame([(1, 7, 2.0, 50), (2, 7, 1.0, 60)], "uid long, mid long, score double, timestamp long")
    changes = spark.createDataFrame([(1, 7, 4.0, 99, 11), (1, 8, 5.0, 99, 12)],
                                    "uid long, mid long, score double, timestamp long, seq long")
    history = spark.createDataFrame([(1, 1, 3, 2.5, 10)], "uid long, pos int, mid long, score double, seq long")
    out = maintenance.run_web_ratings(ratings, changes, folder, history)
    assert {tuple(row) for row in spark.read.parquet(out["ratings"]).collect()} == {
        (1, 7, 4.0, 50), (1, 8, 5.0, 99), (2, 7, 1.0, 60)}
    recent = spark.read.parquet(out["history"]).orderBy("pos").collect()
    assert [(row.uid, row.pos, row.mid) for row in recent] == [(1, 1, 8), (1, 2, 7), (1, 3, 3)]


def test_rows_are_found_by_key(spark):
    ratings = spark.createDataFrame([(1, 7, 2.0, 5), (1, 7, 3.0, 6), (2, 7, 1.0, 7)],
                                    "uid long, mid long, score double, timestamp long")
    keys = spark.createDataFrame([(1, 7), (1, 7), (None, 7)], "uid long, mid long")
    assert sorted(row.score for row in catalog.find_ratings(ratings, keys).collect()) == [2.0, 3.0]
    users = spark.createDataFrame([(1, "a"), (3, "b")], "uid long, username string")
    assert [row.username for row in catalog.find_users_by_id(users, keys).collect()] == ["a"]


def test_item_similarity_plans_no_nested_loop(spark):
    items = spark.createDataFrame([(i, [1.0, i / 9]) for i in range(9)], "mid long, features array<double>")
    plan = factors.item_similarity(items)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
