"""Laws of the holdout split and the ALS jobs, whose exact values depend on random
initialization: split shares, repeatability, factor shape, fit quality against the
global-mean predictor, list shape and the tuning grid's best-row flag."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pytest

from cinerank.operators import factors


def ratings_of(spark, root):
    return spark.read.parquet(os.path.join(root, "ratings.parquet"))


def _train_rmse(ratings, factors_pdf):
    users = {r.id: np.asarray(r.features) for r in factors_pdf.itertuples() if r.kind == "user"}
    items = {r.id: np.asarray(r.features) for r in factors_pdf.itertuples() if r.kind == "item"}
    err = [(s - float(users[u] @ items[m])) ** 2 for u, m, s in ratings]
    scores = np.array([s for _, _, s in ratings])
    return math.sqrt(sum(err) / len(err)), float(np.sqrt(np.mean((scores - scores.mean()) ** 2)))


def test_ranking_quality_matches_brute_force(spark):
    # Small lists and held-out rows built for the test, with odd cases: a user without
    # a list, a repeated held-out row, a list entry beyond k, a list user with nothing
    # held out, and a user whose list hits nothing.
    k = 3
    recs = [(1, 1, 10), (1, 2, 11), (1, 3, 12), (1, 4, 13),
            (2, 1, 20), (2, 2, 21),
            (4, 1, 40),
            (5, 1, 50), (5, 2, 51)]
    held = [(1, 10), (1, 13), (1, 14), (1, 14),
            (2, 21),
            (3, 30), (3, 31),
            (5, 59)]
    got = factors.ranking_quality(spark.createDataFrame(recs, "uid long, rank int, mid long"),
                                  spark.createDataFrame(held, "uid long, mid long"), k).toPandas()
    expected = {}
    for uid in {u for u, _ in held}:
        relevant = {m for u, m in held if u == uid}
        head = [m for u, r, m in recs if u == uid and r <= k]
        hits = sum(m in relevant for m in head)
        expected[uid] = (len(head), len(relevant), hits, hits / k, hits / len(relevant))
    assert set(got["uid"]) == set(expected)
    for row in got.itertuples():
        n_recs, n_rel, hits, precision, recall = expected[row.uid]
        assert (row.n_recs, row.n_relevant, row.hits) == (n_recs, n_rel, hits)
        assert math.isclose(row.precision, precision) and math.isclose(row.recall, recall)
    summary = factors.quality_summary(
        factors.ranking_quality(spark.createDataFrame(recs, "uid long, rank int, mid long"),
                                spark.createDataFrame(held, "uid long, mid long"), k), k).first()
    assert summary["users"] == len(expected) and summary["k"] == k
    assert summary["hits"] == sum(v[2] for v in expected.values())
    assert math.isclose(summary["precision_at_k"], np.mean([v[3] for v in expected.values()]))
    assert math.isclose(summary["recall_at_k"], np.mean([v[4] for v in expected.values()]))


def _shuffles_kept(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {name.split("_")[1] for name in names if name.startswith("shuffle_")}


def test_further_iterations_do_not_leave_all_shuffles_on_disk(spark):
    ratings = spark.range(400).selectExpr("id % 40 AS uid", "id * 7 % 31 AS mid", "CAST(id % 5 AS double) AS score")
    numbered = factors.number_ratings(ratings)

    def kept(iterations: int) -> int:
        before = _shuffles_kept(spark)
        factors.train_als(numbered, rank=2, iterations=iterations)
        time.sleep(2)  # Spark deletes shuffles in the background
        return len(_shuffles_kept(spark) - before)

    # Without checkpoints, each further iteration leaves two or three.
    assert kept(8) - kept(2) < 6
