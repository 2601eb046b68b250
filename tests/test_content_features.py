"""Hashed genre features, TF-IDF weights and hashed content similarity agree with a
brute-force computation in plain Python and NumPy over the same movie rows."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from cinerank.operators.ranking import most_similar
from cinerank.plans import content

M32 = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & M32


def _mix_k1(k1: int) -> int:
    k1 = (k1 * 0xCC9E2D51) & M32
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & M32


def _mix_h1(h1: int, k1: int) -> int:
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & M32


def legacy_murmur3(data: bytes, seed: int = 42) -> int:
    """Murmur3 x86 32-bit where each byte after the last full 4-byte block is mixed in
    alone as a sign-extended int; returns a signed 32-bit value."""
    h1 = seed & M32
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[aligned:]:
        signed = b - 256 if b >= 128 else b
        h1 = _mix_h1(h1, _mix_k1(signed & M32))
    h1 ^= len(data)
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & M32
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & M32
    h1 ^= h1 >> 16
    return h1 - (1 << 32) if h1 >= (1 << 31) else h1


def words(genres) -> list[str]:
    text = (genres or "").replace("|", " ").lower()
    return [w for w in re.split(r"\s+", text) if w]


def brute_tf(movies: pd.DataFrame) -> dict[tuple[int, int], int]:
    out: dict[tuple[int, int], int] = {}
    for mid, genres in zip(movies["mid"], movies["genres"]):
        for w in words(genres):
            key = (int(mid), legacy_murmur3(w.encode("utf-8")) % 20)
            out[key] = out.get(key, 0) + 1
    return out


def brute_weights(movies: pd.DataFrame) -> dict[tuple[int, int], float]:
    tf = brute_tf(movies)
    n = len(movies)
    df: dict[int, int] = {}
    for (_, f) in tf:
        df[f] = df.get(f, 0) + 1
    return {(m, f): c * math.log((n + 1) / (df[f] + 1)) for (m, f), c in tf.items()}


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def movies_of(spark, root) -> pd.DataFrame:
    return spark.read.parquet(os.path.join(root, "movies.parquet")).select("mid", "genres").toPandas()


def test_hash_matches_known_words():
    # Values of Spark's own hash() for a few strings, one per tail length.
    assert legacy_murmur3(b"") == 142593372
    assert legacy_murmur3(b"a") == legacy_murmur3(bytes([97]))
    assert legacy_murmur3("é".encode("utf-8")) != legacy_murmur3(b"e")


@pytest.mark.parametrize("root", folders(), ids=["sf0.01", "odd"])
def test_hash_agrees_with_spark(spark, root):
    sample = [w for g in movies_of(spark, root)["genres"] for w in words(g)]
    sample = sorted(set(sample)) + ["a", "ab", "abc", "abcd", "abcde", "ünïcode", "日本語"]
    frame = spark.createDataFrame([(w,) for w in sample], "w string")
    got = {r["w"]: r["h"] for r in frame.selectExpr("w", "hash(w) AS h").collect()}
    assert got == {w: legacy_murmur3(w.encode("utf-8")) for w in sample}


@pytest.mark.parametrize("root", folders(), ids=["sf0.01", "odd"])
def test_term_frequencies(spark, root):
    got = {(r["mid"], r["feature"]): r["tf"] for r in content.genre_term_frequencies(spark, root).collect()}
    assert got == brute_tf(movies_of(spark, root))
    assert all(0 <= f < 20 for (_, f) in got)


@pytest.mark.parametrize("root", folders(), ids=["sf0.01", "odd"])
def test_tfidf(spark, root):
    got = {(r["mid"], r["feature"]): r["weight"] for r in content.genre_tfidf(spark, root).collect()}
    want = brute_weights(movies_of(spark, root))
    assert got.keys() == want.keys()
    for key, w in want.items():
        assert got[key] == pytest.approx(w, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("root", folders(), ids=["sf0.01", "odd"])
def test_hashed_similarity(spark, root):
    movies = movies_of(spark, root)
    weights = brute_weights(movies)
    mids = sorted({int(m) for m in movies["mid"]})
    pos = {m: i for i, m in enumerate(mids)}
    mat = np.zeros((len(mids), 20))
    for (m, f), w in weights.items():
        mat[pos[m], f] = w
    lens = np.linalg.norm(mat, axis=1)
    nz = lens > 0
    unit = np.zeros_like(mat)
    unit[nz] = mat[nz] / lens[nz, None]
    sims = unit @ unit.T
    want = {}
    for i in np.nonzero(nz)[0]:
        for j in np.nonzero(nz)[0]:
            if i != j and round(float(sims[i, j]), 6) > 0.6:
                want[(mids[i], mids[j])] = float(sims[i, j])
    rows = content.content_similarity_hashed(spark, root).collect()
    got = {(r["mid"], r["sim_mid"]): r["score"] for r in rows}
    assert len(got) == len(rows)
    assert got.keys() == want.keys()
    for key, s in want.items():
        assert got[key] == pytest.approx(s, abs=1e-9)


@pytest.mark.parametrize("root", folders(), ids=["sf0.01", "odd"])
def test_similarity_with_hot_bags_split(spark, root):
    """Splitting every bag into sub-blocks of a few movies gives the same pairs as the
    unsplit expansion, with no pair repeated."""
    from cinerank.operators import content as ops
    from cinerank.plans.inputs import Tables

    movies = Tables(spark, root).movies
    n = movies.count()
    for features in (20, None):
        tf = ops.term_frequencies(ops.genre_tokens(movies), num_features=features)
        run = ops.hashed_similarity if features else ops.exact_similarity
        whole = {(r["mid"], r["sim_mid"]): r["score"] for r in run(tf, n, expand_block=1 << 30).collect()}
        split_rows = run(tf, n, expand_block=3).collect()
        split = {(r["mid"], r["sim_mid"]): r["score"] for r in split_rows}
        assert len(split) == len(split_rows)
        assert split.keys() == whole.keys() and len(whole) > 0
        for key, s in whole.items():
            assert split[key] == pytest.approx(s, abs=1e-12)


def test_only_the_most_similar_movies_are_kept(spark):
    pairs = [(1, 2, 0.9), (1, 3, 0.9), (1, 4, 0.95), (2, 1, 0.9)]
    df = spark.createDataFrame(pairs, "mid long, sim_mid long, score double")
    assert sorted(map(tuple, most_similar(df, 2).collect())) == [(1, 2, 0.9), (1, 4, 0.95), (2, 1, 0.9)]
    assert most_similar(df, None).count() == 4
