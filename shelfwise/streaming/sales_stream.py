"""Structured Streaming over arriving sales lines.

Lines land as Parquet files in ingestion order. Every job keeps its progress in
a checkpoint folder, so a restart neither loses nor repeats a file, and writes
each micro-batch idempotently (merged by key against what is stored, or a
complete bounded result rewritten whole), so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import MONEY, money_sum0, month_start, units_sum0, utc_date, utc_midnight_micros, week_start
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.sinks import overwrite_result, path_exists, upsert_partitions

SALES_COLUMNS = [f.name for f in SCHEMAS["fact_sales"].fields]


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines read as a stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["fact_sales"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, batch_fn, checkpoint: str) -> None:
    """Process everything available now through ``batch_fn`` and stop."""
    q = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- incremental load without repeats

def merge_new_lines(batch: DataFrame, target: str, then: Callable[[DataFrame], None] | None = None) -> None:
    """Append the batch's lines that the target does not hold yet, into their order-date partitions.

    Only the partitions of the batch's order dates are read (a bounded list of
    dates, so the target scan is pruned); ``subtract`` compares whole rows with
    nulls equal. Replaying a batch whose append already committed adds nothing.

    ``then`` is called once the lines are stored, with all lines that the target holds for
    the batch's order dates. In a new target these are the batch's own, which are not read again."""
    spark = batch.sparkSession
    lines = batch.select(*SALES_COLUMNS).dropDuplicates().persist()
    try:
        new, known = lines, path_exists(spark, target)
        if known:
            dates = [r[0] for r in lines.select("order_date").distinct().collect()]
            of_dates = F.col("order_date").isin(dates)
            stored = spark.read.schema(SCHEMAS["fact_sales"]).parquet(target).where(of_dates)
            new = lines.subtract(stored.select(*SALES_COLUMNS))
        new.hint("rebalance", "order_date").write.mode("append").partitionBy("order_date").parquet(target)
        if then:
            then(spark.read.schema(SCHEMAS["fact_sales"]).parquet(target).where(of_dates) if known
                 else lines.where(F.col("order_date").isNotNull()))
    finally:
        lines.unpersist()


def incremental_sales_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Load arriving sales lines into a date-partitioned table without repeated lines."""
    stream = read_sales_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream, lambda df, _id: merge_new_lines(df, target), checkpoint)
    if not path_exists(spark, target):
        return spark.createDataFrame([], SCHEMAS["fact_sales"])
    return spark.read.schema(SCHEMAS["fact_sales"]).parquet(target).select(*SALES_COLUMNS)


# ---------------------------------------------------------------- running store-day sales

STORE_DAY_SCHEMA = "store string, order_date date, lines long, sales decimal(38,2), units long, order_month date"


def store_day_sales(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running lines, sales and units per (store, order date) over distinct lines.

    Each batch's new lines go into a stored table of distinct lines, so a line counts
    once however late it or its repeat arrives. The totals of the batch's order dates
    are then computed anew from that table and upserted into ``out``, partitioned by order month (one store-day
    row is small, so a month is a well-sized partition); a late line updates its
    own day, and a batch rewrites only the months it touches."""
    stream = read_sales_stream(spark, source, max_files_per_trigger)
    lines, staging = f"{checkpoint.rstrip('/')}/lines", f"{checkpoint.rstrip('/')}/staging"

    def upsert(df: DataFrame, batch_id: int) -> None:
        def upsert_totals(stored: DataFrame) -> None:
            rows = stored.groupBy("store", "order_date").agg(
                F.count(F.lit(1)).alias("lines"), money_sum0("sales").cast(MONEY).alias("sales"),
                units_sum0("units").alias("units")).withColumn("order_month", month_start("order_date"))
            rows = rows.persist()  # the upsert uses them several times
            try:
                upsert_partitions(rows, out, ["store", "order_date"], "order_month", staging, batch_id=batch_id)
            finally:
                rows.unpersist()

        merge_new_lines(df, lines, upsert_totals)

    run_until_caught_up(stream, upsert, checkpoint)
    if not path_exists(spark, out):
        return spark.createDataFrame([], STORE_DAY_SCHEMA).drop("order_month")
    return spark.read.schema(STORE_DAY_SCHEMA).parquet(out).select("store", "order_date", "lines", "sales", "units")


# ---------------------------------------------------------------- weekly sales with a closing rule

def weekly_sales_stream(spark: SparkSession, source: str, out: str, checkpoint: str, close_after_days: int = 14,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly net sales of on-time lines; a line ingested at or after its week's close
    (week start + 14 days, UTC midnight) is only counted as late."""
    stream = read_sales_stream(spark, source, max_files_per_trigger)
    wk = stream.select(week_start("order_date").alias("week_start"), "sales", "units", "ingested_at")
    close = utc_midnight_micros(F.date_add("week_start", close_after_days))
    late = F.unix_micros("ingested_at") >= close
    agg = wk.groupBy("week_start").agg(
        money_sum0(F.when(~late, F.col("sales"))).alias("sales"),
        units_sum0(F.when(~late, F.col("units"))).alias("units"),
        F.count_if(late).cast("long").alias("late_lines"))
    # One row per week: the complete result is small, so each batch rewrites it whole.
    q = (agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, _id: overwrite_result(df, out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out).select("week_start", F.col("sales").cast(MONEY).alias("sales"), "units",
                                          "late_lines")


# ---------------------------------------------------------------- arrival running totals

def arrival_running_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines and sales per UTC load day as lines arrive, with cumulative totals."""
    stream = read_sales_stream(spark, source, max_files_per_trigger)
    agg = stream.groupBy(utc_date("ingested_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("day_lines"), money_sum0("sales").alias("day_sales"))
    # One row per load day: the complete result is small, so each batch rewrites it whole.
    q = (agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, _id: overwrite_result(df, out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    days = spark.read.parquet(out)
    # One row per load day: the running total is a window over a small, calendar-bounded table.
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "load_date", F.col("day_lines").cast("long").alias("day_lines"), F.col("day_sales").cast(MONEY).alias("day_sales"),
        F.sum("day_lines").over(w).cast("long").alias("cum_lines"),
        F.sum("day_sales").over(w).cast(MONEY).alias("cum_sales"))


SALES_INCREMENTAL_LOAD_SQL = "SELECT DISTINCT * FROM fact_sales"

STREAMING_STORE_DAY_SALES_SQL = """
SELECT store, order_date, count(*)::BIGINT AS lines, coalesce(sum(sales), 0)::DECIMAL(38,2) AS sales,
       coalesce(sum(units), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM fact_sales) GROUP BY 1, 2
"""

STREAMING_WEEKLY_SALES_SQL = """
WITH l AS (SELECT date_trunc('week', order_date)::DATE AS week_start, sales, units,
                  epoch_us(ingested_at) >= epoch_us((date_trunc('week', order_date)::DATE + 14)::TIMESTAMP) AS late
           FROM fact_sales)
SELECT week_start, coalesce(sum(sales) FILTER (WHERE NOT late), 0)::DECIMAL(38,2) AS sales,
       coalesce(sum(units) FILTER (WHERE NOT late), 0)::BIGINT AS units, count(*) FILTER (WHERE late)::BIGINT AS late_lines
FROM l GROUP BY 1
"""

ARRIVAL_RUNNING_TOTALS_SQL = """
WITH d AS (SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS load_date, count(*)::BIGINT AS day_lines,
                  coalesce(sum(sales), 0)::DECIMAL(38,2) AS day_sales FROM fact_sales GROUP BY 1)
SELECT load_date, day_lines, day_sales, sum(day_lines) OVER (ORDER BY load_date)::BIGINT AS cum_lines,
       sum(day_sales) OVER (ORDER BY load_date)::DECIMAL(38,2) AS cum_sales
FROM d
"""
