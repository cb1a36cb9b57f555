"""A keyed table kept as numbered versions, for upserts without a table format.

Each upsert merges a batch into the latest complete version and writes the
result as the next version; a version counts once its ``_SUCCESS`` marker
exists, so a failed write is never read and a retry simply writes again.
Old versions are kept (cleanup is an operational choice, not the job's).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewatch import storage


def _versions(table_dir: str, complete_only: bool) -> list[int]:
    return [int(d.split("=", 1)[1]) for d in storage.children(table_dir) if d.startswith("version=") and (
        not complete_only or storage.exists(storage.join(table_dir, d, "_SUCCESS")))]


def complete_versions(table_dir: str) -> list[int]:
    return _versions(table_dir, complete_only=True)


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest complete version (``schema`` lets an empty version be read)."""
    versions = complete_versions(table_dir)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(storage.join(table_dir, f"version={versions[-1]:08d}"))


def upsert(spark: SparkSession, table_dir: str, batch: DataFrame,
           merge: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """Write ``merge(batch, latest)`` as the next version and return it."""
    schema = merge(batch, None).schema
    current = read_latest(spark, table_dir, schema)
    # Never reuse a number, not even that of an incomplete earlier attempt.
    taken = _versions(table_dir, complete_only=False)
    nxt = (taken[-1] + 1) if taken else 0
    path = storage.join(table_dir, f"version={nxt:08d}")
    merge(batch, current).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)
