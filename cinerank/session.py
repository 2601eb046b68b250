"""Session helpers: a tuned local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for time-zone dependent functions, adaptive
# execution for runtime join selection, partition coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "cinerank", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the session's warehouse.

    Jobs write intermediate tables, stream checkpoints and exchange folders below it,
    so that lineage is cut on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/cinerank/{name}/{uuid.uuid4().hex}"


# Folders to delete, one list for each open block of temporary_tables.
_open_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("open_blocks", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes at the end of the block what :func:`materialize` wrote inside it.

    Results that read these tables must be used or written before the block ends.
    """
    folders: list[str] = []
    token = _open_blocks.set((*_open_blocks.get(), folders))
    try:
        yield
    finally:
        _open_blocks.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, name: str, outlive: bool = False):
    """Writes ``df`` below the shared work folder and returns the re-read table.

    Used for a result that several later steps read (a similarity table), so that its
    lineage is cut on shared storage rather than recomputed or kept on one machine. The table
    stays until the block of :func:`temporary_tables` around the call ends; with ``outlive``
    until the one around that block does.
    """
    path = work_folder(df.sparkSession, name)
    blocks = _open_blocks.get()
    if len(blocks) > outlive:
        blocks[-1 - outlive].append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
