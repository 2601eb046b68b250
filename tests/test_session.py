"""Intermediate tables and their removal."""

from __future__ import annotations

import os

from cinerank.session import materialize, temporary_tables


def folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_tables_of_a_block_are_deleted_at_its_end(spark):
    before = materialize(spark.range(3), "numbers")
    with temporary_tables(spark):
        kept = materialize(spark.range(4), "numbers")
        with temporary_tables(spark):
            inner, result = materialize(spark.range(5), "numbers"), materialize(spark.range(6), "numbers", outlive=True)
            paths = [folder(df) for df in (before, kept, inner, result)]
        assert [os.path.exists(path) for path in paths] == [True, True, False, True]
        assert result.count() == 6
    assert [os.path.exists(path) for path in paths] == [True, False, False, False]
