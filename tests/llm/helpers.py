"""Rows that the tests of the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Invented texts with the cases every operator must take: null, empty, blank, repeated,
# no white space at all, other scripts and a very long text.
ODD_TEXTS = [None, "", "  \n\t ", "one", "one", "x" * 5000, "日本語 と ελληνικά ΑΣ", "a b c " * 4000,
             "Plain words make a plain sentence, which ends here."]


def table(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """Documents with the given texts, a row without an id, and columns named like internals."""
    rows = [(first_id + i, text, "x", i) for i, text in enumerate(texts)] + [(None, "one", "y", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, _words string, key int")


def by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
