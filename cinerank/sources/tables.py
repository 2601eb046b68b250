"""Typed table scans and whole-table writes.

Every scan declares its schema, so nothing is inferred and Catalyst can prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cinerank.schemas import TABLES


@dataclass(frozen=True)
class Store:
    """Where tables live: a root folder, a format and reader/writer options."""

    root: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"


def read_table(spark: SparkSession, store: Store | str, name: str, schema=None) -> DataFrame:
    """Full typed scan of table ``name``; the declared schema comes from ``schemas.TABLES``."""
    if isinstance(store, str):
        store = Store(store)
    schema = schema if schema is not None else TABLES.get(name)
    reader = spark.read.format(store.fmt).options(**store.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(store.path(name))


def write_table(df: DataFrame, store: Store | str, name: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Replace table ``name`` as a whole, flat or nested; returns its path."""
    if isinstance(store, str):
        store = Store(store)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.format(store.fmt).options(**store.options).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = store.path(name)
    writer.save(path)
    return path
