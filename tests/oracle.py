"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["movies", "ratings", "tags", "users", "file_lines", "app_log", "rating_requests",
          "account_changes", "search_requests", "movie_recs", "movie_changes"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (plain Python values) of ``sql`` over the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple((k, _normal(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _normal(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    return value


def assert_same_rows(spark_df, sql: str, folder: str, tolerance: float = 1e-6) -> int:
    """The Spark result equals the SQL result as a multiset of rows (floats within
    ``tolerance``); returns the row count."""
    columns = spark_df.columns
    got = sorted((tuple(_normal(v) for v in row) for row in spark_df.collect()), key=repr)
    names, raw = duckdb_rows(sql, folder)
    order = [names.index(c) for c in columns]
    want = sorted((tuple(_normal(r[i]) for i in order) for r in raw), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        if g != w:
            assert len(g) == len(w), (g, w)
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert abs(a - b) <= tolerance * max(1.0, abs(b)), (g, w)
                else:
                    assert a == b, (g, w)
    return len(got)
