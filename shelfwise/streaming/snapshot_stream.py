"""Structured Streaming over daily stock snapshots: keyed upserts and stockout alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import month_start
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.sales_stream import run_until_caught_up
from shelfwise.streaming.sinks import path_exists, upsert_partitions

KEY = ["snapshot_date", "sku", "store"]
SNAPSHOT_COLUMNS = [f.name for f in SCHEMAS["stock_snapshots"].fields]


def read_snapshot_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot rows read as a stream from a folder (or glob) of Parquet files, e.g. one file per day."""
    reader = spark.readStream.schema(SCHEMAS["stock_snapshots"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# ---------------------------------------------------------------- keyed upsert

def upsert_snapshots(batch: DataFrame, target: str, staging: str, batch_id: int | None = None) -> None:
    """Upsert a batch into the date-partitioned target keyed by (snapshot_date, sku, store).

    Of a key's rows the one from the newest file is kept, if the batch tells the files
    apart (columns ``loaded_at`` and ``file``), else any, as they are copies; stored rows of the
    touched dates whose key the batch lacks stay, untouched dates stay as they are."""
    if "loaded_at" in batch.columns:
        newest = F.max_by("on_hand_units", F.struct("loaded_at", "file"))
        rows = batch.groupBy(*KEY).agg(newest.alias("on_hand_units")).select(*SNAPSHOT_COLUMNS)
    else:
        rows = batch.select(*SNAPSHOT_COLUMNS).dropDuplicates(KEY)
    rows = rows.persist()
    try:
        upsert_partitions(rows, target, KEY, "snapshot_date", staging, SCHEMAS["stock_snapshots"], batch_id)
    finally:
        rows.unpersist()


def snapshot_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply arriving snapshot rows to the keyed target; reloaded days replace, not add."""
    stream = read_snapshot_stream(spark, source, max_files_per_trigger).select(
        "*", F.col("_metadata.file_modification_time").alias("loaded_at"), F.col("_metadata.file_path").alias("file"))
    staging = f"{checkpoint.rstrip('/')}/staging"
    run_until_caught_up(stream, lambda df, batch_id: upsert_snapshots(df, target, staging, batch_id), checkpoint)
    if not path_exists(spark, target):
        return spark.createDataFrame([], SCHEMAS["stock_snapshots"])
    return spark.read.schema(SCHEMAS["stock_snapshots"]).parquet(target).select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- stockout alerts

ALERT_SCHEMA = "sku string, store string, snapshot_date date, prev_on_hand long"


def _months(rows: DataFrame, column: str = "month") -> set[dt.date]:
    """The distinct months of a table, a list that only grows with the calendar."""
    return {row[0] for row in rows.select(column).distinct().collect()}


def _write_parts(rows: DataFrame, target: str, *parts: str) -> None:
    """Replaces the partitions that ``rows`` hold and leaves the others."""
    (rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(target))


def update_alerts(batch: DataFrame, target: str, batch_id: int) -> None:
    """Takes up a batch of counts and rebuilds the alerts of every month that it can change.

    Three tables lie under ``target``: all ``counts`` by month and batch, every pair's last count of
    each month (``closings``), and the ``alerts`` by month. A count decides whether there is an alert on its
    own day and on the pair's next day with a count. That day lies in the same month or in the
    pair's next one, so a late row rebuilds two months as a rule, whatever its age. The count before a month's
    first comes from the closings, so older days aren't read again. A batch replaces its own counts, and the
    other tables are made from the counts alone, so it may be applied twice."""
    spark = batch.sparkSession
    counts_at, closings_at, alerts_at = (f"{target.rstrip('/')}/{name}" for name in ("counts", "closings", "alerts"))
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SCHEMAS['stock_snapshots'])}, month date"
    _write_parts(batch.where("on_hand_units IS NOT NULL").select(
        *SNAPSHOT_COLUMNS, month_start("snapshot_date").alias("month"), F.lit(batch_id).alias("batch")),
        counts_at, "month", "batch")
    if not path_exists(spark, counts_at):
        return
    stored = spark.read.schema(f"{schema}, batch int").parquet(counts_at)
    new = stored.where(F.col("batch") == batch_id)
    touched = _months(new)
    if not touched:
        return
    closings = (spark.read.schema(schema).parquet(closings_at) if path_exists(spark, closings_at)
                else spark.createDataFrame([], schema))
    later = closings.select("sku", "store", F.col("month").alias("later")).where(F.col("later") > min(touched))
    following = (later.join(new.select("sku", "store", "month").distinct(), ["sku", "store"]).where("later > month")
                 .groupBy("sku", "store", "month").agg(F.min("later").alias("later")))
    rebuilt = touched | _months(following, "later")
    # One shuffle by pair serves the repeated rows, the order of days and the closings.
    counts = (stored.where(F.col("month").isin(rebuilt)).unionByName(
        closings.where(~F.col("month").isin(rebuilt)).withColumn("batch", F.lit(-1))).repartition("sku", "store")
        .groupBy("sku", "store", "month", "snapshot_date").agg(F.max_by("on_hand_units", "batch").alias("on_hand_units")))
    before = F.lag("on_hand_units").over(Window.partitionBy("sku", "store").orderBy("snapshot_date"))
    alerts = (counts.withColumn("prev_on_hand", before).where(F.col("month").isin(rebuilt))
              .where("on_hand_units = 0 AND (prev_on_hand IS NULL OR prev_on_hand > 0)")
              .select("sku", "store", "snapshot_date", "prev_on_hand", "month"))
    # A row without a pair stands for each month, so that a month that has lost all its alerts is replaced too.
    empty = spark.createDataFrame([(None, None, None, None, m) for m in sorted(rebuilt)], f"{ALERT_SCHEMA}, month date")
    _write_parts(alerts.unionByName(empty), alerts_at, "month")
    final = F.max_by(F.struct("snapshot_date", "on_hand_units"), "snapshot_date").alias("final")
    _write_parts(counts.where(F.col("month").isin(touched)).groupBy("sku", "store", "month").agg(final)
                 .select("final.snapshot_date", "sku", "store", "final.on_hand_units", "month"), closings_at, "month")


def stockout_alerts(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert rows (sku, store, snapshot_date, prev_on_hand) when a pair's stock reaches zero.

    An alert stands on a day with a count of zero if the pair's previous count was above zero or is
    missing. Days may arrive in any order and by any delay: a late count adds, withdraws or corrects
    alerts, so the table depends only on the counts that have arrived."""
    stream = read_snapshot_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream, lambda df, batch_id: update_alerts(df, out, batch_id), checkpoint)
    alerts = f"{out.rstrip('/')}/alerts"
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return (spark.read.schema(f"{ALERT_SCHEMA}, month date").parquet(alerts).where("snapshot_date IS NOT NULL")
            .select("sku", "store", "snapshot_date", "prev_on_hand"))


SNAPSHOT_UPSERT_SQL = "SELECT DISTINCT ON (snapshot_date, sku, store) * FROM stock_snapshots"

STREAMING_STOCKOUT_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT snapshot_date, sku, store, on_hand_units FROM stock_snapshots WHERE on_hand_units IS NOT NULL),
p AS (SELECT *, lag(on_hand_units) OVER (PARTITION BY sku, store ORDER BY snapshot_date) AS prev_on_hand FROM s)
SELECT sku, store, snapshot_date, prev_on_hand FROM p
WHERE on_hand_units = 0 AND (prev_on_hand IS NULL OR prev_on_hand > 0)
"""
