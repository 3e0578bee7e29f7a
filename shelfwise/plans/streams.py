"""Streaming jobs over a folder of tables.

Each reads its table as a stream of Parquet files, keeps progress and output
under the cluster's shared checkpoint folder (keyed by job and input), processes
everything available and returns the job's output table.

A table that is one file is read once per version: when the file is replaced, the
job starts afresh from the new one. A table that is a folder grows by new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import output_dir
from shelfwise.sources.tables import table_path, table_stream_path
from shelfwise.streaming import sales_stream, snapshot_stream
from shelfwise.streaming.sinks import file_version

# Files that one batch takes at most, so that a long backlog is worked off in steps that are kept.
FILES_PER_BATCH = 1000


def _places(spark: SparkSession, job: str, base: str, table: str) -> tuple[str, str, str]:
    """Where a job reads, where it keeps its output and where its progress."""
    root = output_dir(spark, job, f"{base.rstrip('/')}{file_version(spark, table_path(base, table))}")
    return table_stream_path(base, table), f"{root}/table", f"{root}/checkpoint"


def sales_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    places = _places(spark, "sales_incremental_load", base, "fact_sales")
    return sales_stream.incremental_sales_load(spark, *places, max_files_per_trigger=FILES_PER_BATCH)


def streaming_store_day_sales(spark: SparkSession, base: str) -> DataFrame:
    places = _places(spark, "store_day_sales", base, "fact_sales")
    return sales_stream.store_day_sales(spark, *places, max_files_per_trigger=FILES_PER_BATCH)


def streaming_weekly_sales(spark: SparkSession, base: str) -> DataFrame:
    places = _places(spark, "weekly_sales_stream", base, "fact_sales")
    return sales_stream.weekly_sales_stream(spark, *places, max_files_per_trigger=FILES_PER_BATCH)


def arrival_running_totals(spark: SparkSession, base: str) -> DataFrame:
    places = _places(spark, "arrival_running_totals", base, "fact_sales")
    return sales_stream.arrival_running_totals(spark, *places, max_files_per_trigger=FILES_PER_BATCH)


def snapshot_upsert(spark: SparkSession, base: str) -> DataFrame:
    places = _places(spark, "snapshot_upsert", base, "stock_snapshots")
    return snapshot_stream.snapshot_upsert(spark, *places, max_files_per_trigger=FILES_PER_BATCH)


def streaming_stockout_alerts(spark: SparkSession, base: str) -> DataFrame:
    places = _places(spark, "stockout_alerts", base, "stock_snapshots")
    return snapshot_stream.stockout_alerts(spark, *places, max_files_per_trigger=FILES_PER_BATCH)
