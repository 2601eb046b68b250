"""The sub-block join returns exactly the rows of a plain equi-join, hot keys included,
and the real-time candidates do not depend on the block size."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinerank.operators import realtime


def _counts(df, key):
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def test_candidates_do_not_depend_on_block_size(spark):
    # Made-up events: forty users whose latest movie is the same hot movie 1, plus a user
    # on movie 2; some users already rated some neighbours.
    triggers = spark.createDataFrame([(u, 1) for u in range(40)] + [(99, 2)], "uid long, mid long")
    sim = spark.createDataFrame([(1, 100 + j, 0.99 - j * 0.01) for j in range(30)]
                                + [(2, 100 + j, 0.7) for j in range(5)], "mid long, sim_mid long, score double")
    rated = spark.createDataFrame([(u, 100 + (u % 7)) for u in range(40)] + [(99, 101)], "uid long, mid long")
    whole = sorted(tuple(r) for r in realtime.stream_candidates(triggers, sim, rated, block_size=1 << 20).collect())
    for block in (1, 4):
        assert sorted(tuple(r) for r in realtime.stream_candidates(triggers, sim, rated, block_size=block).collect()) == whole
    assert len(whole) == 40 * 20 + 4
