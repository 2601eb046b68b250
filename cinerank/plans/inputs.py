"""Typed access to the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources.tables import read_table


class Tables:
    """Lazily scanned tables below ``root`` (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
