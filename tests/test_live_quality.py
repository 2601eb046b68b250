"""How well lists and models foresee live ratings, against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pytest

from cinerank.operators import realtime
from cinerank.schemas import RATINGS


def plain_list(history: list[tuple[int, float]], rated: set[int], sim: dict[int, dict[int, float]]) -> list[int]:
    """The real-time list of one user after these (movie, score) events, the newest last."""
    known = rated | {mid for mid, _ in history}
    near = sorted((-round(score, 6), mid) for mid, score in sim.get(history[-1][0], {}).items() if mid not in known)[:20]
    ranked = []
    for _, mid in near:
        links = [(sim[mid][other], given) for other, given in history[-20:] if round(sim.get(mid, {}).get(other, 0), 6) > 0.6]
        if links:
            high = sum(given > 3 for _, given in links)
            score = (sum(a * b for a, b in links) / len(links) + math.log10(max(1, high)) - math.log10(max(1, len(links) - high)))
            ranked.append((-round(score, 6), mid))
    return [mid for _, mid in sorted(ranked)]


def test_places_in_the_list_before_each_rating(spark):
    chance = random.Random(4)
    events = [(seq, chance.choice([1, 1, 1, 2, 3]), chance.randrange(60), chance.randint(1, 10) / 2, 0) for seq in range(0, 400, 2)]
    sim = {a: {b: chance.uniform(0.3, 1) for b in chance.sample(range(60), 40) if b != a} for a in range(55)}
    rated = {1: {3, 4}, 2: {5}}
    expected, so_far = {}, {}
    for seq, uid, mid, score, _ in events:
        history = so_far.setdefault(uid, [])
        before = plain_list(history, rated.get(uid, set()), sim) if history else []
        expected[seq] = (uid, mid, len(before), before.index(mid) + 1 if mid in before else None)
        history.append((mid, score))

    table = spark.createDataFrame(events, "seq long, uid long, mid long, score double, timestamp long").repartition(5)
    counted = realtime.count_events(table, stretch=30)
    ratings = spark.createDataFrame([(uid, mid, 3.0, 1) for uid, mids in rated.items() for mid in mids], RATINGS)
    pairs = spark.createDataFrame([(a, b, score) for a, near in sim.items() for b, score in near.items()],
                                  "mid long, sim_mid long, score double")
    got = {row.seq: (row.uid, row.mid, row.list_size, row.position)
           for row in realtime.foreseen_events(counted, ratings, pairs).collect()}
    assert got == expected
    assert any(place for *_, place in expected.values())
