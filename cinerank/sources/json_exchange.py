"""Bulk exchange of tables as JSON Lines documents, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_json(df: DataFrame, path: str) -> str:
    """Write one JSON object per row (all columns as keys), replacing the folder."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines documents with a declared schema; longs and doubles stay exact."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
