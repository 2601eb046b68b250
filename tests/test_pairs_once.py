"""A pair of vectors that shares several bands is found once, without sorting out repeats afterwards."""

import numpy as np

from cinerank.operators import factors


def test_bands_return_each_pair_once(spark):
    vectors = np.random.default_rng(5).standard_normal((120, 3))
    items = spark.createDataFrame([(mid, v.tolist()) for mid, v in enumerate(vectors)], "mid long, features array<double>")
    found = factors.approx_item_similarity(items, bits=2, block_size=16)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    rows = [(row.mid, row.sim_mid) for row in found.collect()]
    exact = {(row.mid, row.sim_mid) for row in factors.item_similarity(items).collect()}
    assert len(rows) == len(set(rows)) and set(rows) <= exact
    assert len(rows) >= 0.9 * len(exact)
    assert "max(score" not in plan
