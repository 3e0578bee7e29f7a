"""Idempotent micro-batch sinks for Parquet tables.

A micro-batch may be replayed after a failure, so every sink gives the same
table whether a batch is applied once or twice: keyed upserts replace rows by
key, and whole-result sinks overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.editions import hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def file_version(spark: SparkSession, path: str) -> str:
    """Size and time of change of a single file; empty for a folder or a missing path."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return ""
    status = fs.getFileStatus(p)
    return f"@{status.getLen()}-{status.getModificationTime()}"


def _marker(staging: str, batch_id: int) -> str:
    """Marker file saying that a batch is fully staged."""
    return f"{staging.rstrip('/')}/_staged_batch_{batch_id}"


def upsert_partitions(rows: DataFrame, target: str, keys: Sequence[str], partition_col: str, staging: str,
                      schema: T.StructType | None = None, batch_id: int | None = None) -> None:
    """Upsert ``rows`` (one row per key) into ``target``, partitioned by ``partition_col``.

    For each partition value the batch touches, the new partition is the batch's
    rows plus the stored rows whose key the batch does not carry; untouched
    partitions stay as they are. The merged rows are written to ``staging`` first
    (a job never overwrites what it is reading), then swapped in by dynamic
    partition overwrite. The list of touched partition values is small (days).

    With a ``batch_id``, a marker records that the batch's merged rows are fully
    staged. A replay of that batch (after a stop during the swap, when the target
    may be incomplete) skips the merge and swaps the staged rows in again."""
    spark = rows.sparkSession
    cols = rows.columns
    schema = schema if schema is not None else rows.schema
    staged = batch_id is not None and path_exists(spark, _marker(staging, batch_id))
    if not staged:
        if not path_exists(spark, target):
            # Nothing stored yet: nothing to merge with or read from, so write directly.
            (rows.hint("rebalance", partition_col).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target))
            return
        values = [r[0] for r in rows.select(partition_col).distinct().collect()]
        stored = spark.read.schema(schema).parquet(target).where(F.col(partition_col).isin(values)).select(*cols)
        merged = rows.unionByName(stored.join(rows.select(*keys), list(keys), "left_anti"))
        (merged.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(partition_col).parquet(staging))
        if batch_id is not None:
            path, fs = hadoop_path(spark, _marker(staging, batch_id))
            fs.create(path, True).close()
    (spark.read.schema(schema).parquet(staging).select(*cols).hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target))


def overwrite_result(df: DataFrame, target: str) -> None:
    """Replace ``target`` with a complete (bounded) result table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(target)
