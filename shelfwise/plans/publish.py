"""Publishing jobs: they validate or check inputs, write tables and report what they wrote.

A single table replaces earlier output at its place in full. Several tables that belong
together are published as one edition, so a job that stops on the way leaves the
earlier ones whole. Row counts come from the written Parquet
footers, so no table is scanned twice.
Output goes under the folder the caller names; the ``(spark, folder)`` wrappers
put it under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import calendar
from shelfwise.functions.expr import money_sum0, month_start, units_sum0
from shelfwise.operators import inventory, pricing, quality, revenue, sales, stock_planning
from shelfwise.session import output_dir
from shelfwise.sources import csv_io
from shelfwise.sources.editions import Edition
from shelfwise.sources.tables import SCHEMAS, Star, read_star, read_table, table_path

COUNTS_SCHEMA = "table_name string, row_count long"


class ValidationFailed(ValueError):
    """The star schema failed validation; nothing was written."""


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None) -> int:
    """Write ``df`` replacing ``path`` in full and return the number of rows written.

    Parquet output is counted from the written files' footers (no data scan); CSV
    output is counted on its input, which for a stored table is also a metadata read.
    Partitioned output is first rebalanced on the partition columns: adaptive
    execution then packs small partition values into one task and splits a large
    one across several, so the table gets few, evenly sized files per value."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        df = df.sortWithinPartitions(*partition_by, *(sort_by or []))
    if fmt == "csv":
        rows = df.count()
        csv_io.write_csv(df, path)
        return rows
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


# ---------------------------------------------------------------- star report

REPORT_TABLES = ("kpi_summary", "weekly_sales_trend", "top_movers", "as_of_dates", "inventory_by_category",
                 "top_stores")


def star_tables(star: Star) -> dict[str, DataFrame]:
    """The star's four tables with the calendar and channel tables derived from its sales.

    A derived table is left out if the sales lack its column, which the validation reports."""
    tables = {"sku_dim": star.sku_dim, "store_dim": star.store_dim, "fact_sales": star.fact_sales,
              "stock_snapshots": star.stock_snapshots}
    for name, column, derive in (("calendar", "order_date", calendar.calendar_dim),
                                 ("channel", "channel", calendar.channel_dim)):
        if column in star.fact_sales.columns:
            tables[name] = derive(star.fact_sales)
    return tables


def validate_star(star: Star) -> DataFrame:
    """Validation errors of the star with its derived calendar and channel tables."""
    return quality.validate_tables(star.fact_sales.sparkSession, star_tables(star))


def require_valid(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`ValidationFailed` with every error of the star's six tables, if there is any."""
    errors = quality.validate_tables(tables["fact_sales"].sparkSession, tables).collect()
    if errors:
        lacking = quality.missing_columns(tables)
        detail = "; ".join(
            f"{r.table_name}.{r.check_name}={r.violations}"
            + (f" ({', '.join(lacking[r.table_name])})" if r.check_name == "missing_columns" else "")
            for r in errors)
        raise ValidationFailed(f"star schema failed validation: {detail}")


def _write_report(star: Star, folder: str) -> list[tuple[str, int]]:
    """Write the six report tables and count their rows."""
    position = inventory.inventory_position(star.stock_snapshots, star.fact_sales, star.sku_dim,
                                            star.store_dim).cache()
    try:
        tables = {
            "kpi_summary": sales.kpi_summary(star.fact_sales),
            "weekly_sales_trend": sales.weekly_sales_trend(star.fact_sales),
            "top_movers": sales.top_movers(star.fact_sales),
            "as_of_dates": inventory.as_of_dates(star.stock_snapshots, star.fact_sales),
            "inventory_by_category": inventory.inventory_by_category(position),
            "top_stores": inventory.top_stores(position),
        }
        return [(name, write_counted(df, f"{folder}/{name}")) for name, df in tables.items()]
    finally:
        position.unpersist()


def build_star_report(star: Star, out: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Validate the star, then publish the six report tables as one edition under ``out``.

    Validation runs first and collects every error (a handful of summary rows);
    any error fails the job before anything is written. ``tables`` gives all six
    tables where the calendar and the channels come from elsewhere than the sales."""
    require_valid(tables or star_tables(star))
    spark = star.fact_sales.sparkSession
    with Edition(spark, out) as edition:
        counts = _write_report(star, edition.folder)
    return _counts(spark, counts)


@contextmanager
def _parsed_once(spark: SparkSession, folder: str) -> Iterator[dict[str, DataFrame]]:
    """The six tables of a CSV folder, typed and kept on the executors' disks, so that no file is parsed again."""
    tables = {name: df.persist(StorageLevel.DISK_ONLY)
              for name, df in csv_io.read_star_csv(spark, folder, partial=True).items()}
    try:
        yield tables
    finally:
        for df in tables.values():
            df.unpersist()


def _star(tables: dict[str, DataFrame]) -> Star:
    return Star(tables["sku_dim"], tables["store_dim"], tables["fact_sales"], tables["stock_snapshots"])


def build_star_report_from_csv(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Read the star from a folder of CSV files, validate it and publish the report under ``out``."""
    with _parsed_once(spark, folder) as tables:
        return build_star_report(_star(tables), out, tables)


# Sections of the report's figures that hold several items: the column that names the item, and the measures.
STOCK_FIGURES = ("on_hand_units", "units_28d", "sell_through", "weeks_of_supply")
REPORT_FIGURES = {
    "weekly_sales_trend": ("week_start", ("sales",)),
    "top_movers": ("sku", ("sales", "units", "gross_margin_amt", "discount_amt")),
    "inventory_by_category": ("category", STOCK_FIGURES),
    "top_stores": ("store", STOCK_FIGURES),
}
FIGURES_SCHEMA = "section string, item string, measure string, value double"


def _figures(df: DataFrame, section: str, item: Column, measures: Sequence[str]) -> DataFrame:
    """Each measure of each row as a (section, item, measure, value) row."""
    return (df.select(item.cast("string").alias("item"), *[F.col(m).cast("double").alias(m) for m in measures])
            .unpivot(["item"], list(measures), "measure", "value")
            .select(F.lit(section).alias("section"), "item", "measure", "value"))


def publish_report_figures(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """From a folder of the star's six CSV files to the published report and a table of all its figures.

    The figures are taken from the report tables just written and published with them, so they can't differ."""
    nothing = F.lit(None)
    with _parsed_once(spark, folder) as tables:
        require_valid(tables)
        with Edition(spark, out) as edition:
            _write_report(_star(tables), edition.folder)
            report = {name: spark.read.parquet(f"{edition.folder}/{name}") for name in REPORT_TABLES}
            weekly = sales.avg_weekly_units(tables["fact_sales"]).select(
                F.round("avg_weekly_units", 2).alias("avg_weekly_units"))
            parts = [_figures(df, "kpis", nothing, df.columns)
                     for df in (report["kpi_summary"], weekly, inventory.stockout_days(tables["stock_snapshots"]))]
            parts += [_figures(report[name], name, F.col(item), measures)
                      for name, (item, measures) in REPORT_FIGURES.items()]
            parts.append(report["as_of_dates"].select(
                F.lit("latest_snapshot").alias("section"), F.col("latest_snapshot_date").cast("string").alias("item"),
                nothing.cast("string").alias("measure"), nothing.cast("double").alias("value")))
            write_counted(reduce(DataFrame.unionByName, parts), f"{edition.folder}/figures")
    return spark.read.schema(FIGURES_SCHEMA).parquet(f"{edition.folder}/figures")


def build_star_report_job(spark: SparkSession, base: str) -> DataFrame:
    return build_star_report(read_star(spark, base), output_dir(spark, "star_report", base))


# ---------------------------------------------------------------- flat revenue report

FLAT_REPORT_TABLES = ("revenue_kpis", "daily_revenue", "revenue_by_segment", "revenue_by_category",
                      "revenue_by_region")


def flat_revenue_report(orders: DataFrame, out: str) -> DataFrame:
    """Publish revenue KPIs, daily revenue and revenue by segment, category and region as one edition;
    return all of them as (breakdown, label, revenue, orders) rows."""
    tables = {
        "revenue_kpis": revenue.revenue_kpis(orders),
        "daily_revenue": revenue.daily_revenue(orders),
        "revenue_by_segment": revenue.revenue_by_segment(orders),
        "revenue_by_category": revenue.revenue_by_category(orders),
        "revenue_by_region": revenue.revenue_by_region(orders),
    }
    with Edition(orders.sparkSession, out) as edition:
        for name, df in tables.items():
            write_counted(df, f"{edition.folder}/{name}")
    return revenue.flat_revenue_breakdowns(orders)


def flat_revenue_report_job(spark: SparkSession, base: str) -> DataFrame:
    return flat_revenue_report(read_table(spark, base, "flat_orders"), output_dir(spark, "flat_revenue_report", base))


# ---------------------------------------------------------------- star export as CSV

EXPORT_NAMES = csv_io.STAR_EXPORT_NAMES


def export_star_tables(star: Star, out: str, fmt: str = "csv") -> DataFrame:
    """Write the six star tables under ``out`` and return their row counts.

    ``fmt`` is ``"csv"`` (headered text with the source's column names, as the
    CSV readers expect) or ``"parquet"`` (typed columns under their own names)."""
    counts = []
    for name, df in star_tables(star).items():
        if fmt == "csv":
            headers = dict(csv_io.STAR_HEADERS[name])
            if name == "fact_sales":
                headers["IngestedAt"] = "ingested_at"
            df = csv_io.with_headers(df, headers)
        counts.append((EXPORT_NAMES[name], write_counted(df, f"{out}/{EXPORT_NAMES[name]}", fmt=fmt)))
    return _counts(star.fact_sales.sparkSession, counts)


def export_star_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return export_star_tables(read_star(spark, base), output_dir(spark, "star_csv", base))


# ---------------------------------------------------------------- stock ledger

def _publish_by_month(df: DataFrame, date_col: str, out: str) -> DataFrame:
    """Write ``df`` in month partitions, sorted by day so that a read of few days skips row groups."""
    table = df.withColumn("partition_month", month_start(date_col))
    write_counted(table, out, partition_by=["partition_month"], sort_by=[date_col])
    return df.sparkSession.read.schema(table.schema).parquet(out).select(*df.columns)


def publish_inventory_ledger(openings: DataFrame, receipts: DataFrame, sales_lines: DataFrame, out: str,
                             end_date: dt.date | None = None) -> DataFrame:
    """Write the daily stock table built by the ledger and return the written table.

    The table is partitioned by snapshot month: one day holds one small row per
    stocked pair, so a month makes well-sized files, and a read of one date still
    prunes to one partition."""
    ledger = inventory.inventory_ledger(openings, receipts, sales_lines, end_date)
    return _publish_by_month(ledger, "snapshot_date", out)


def inventory_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    return publish_inventory_ledger(read_table(spark, base, "stock_openings"),
                                    read_table(spark, base, "stock_receipts"),
                                    read_table(spark, base, "fact_sales"),
                                    output_dir(spark, "inventory_ledger", base))


def publish_complete_stock_history(snapshots: DataFrame, openings: DataFrame, receipts: DataFrame,
                                   sales_lines: DataFrame, out: str) -> DataFrame:
    """Write the daily stock table with its gaps filled by estimates and return the written table."""
    history = stock_planning.complete_stock_history(snapshots, openings, receipts, sales_lines)
    return _publish_by_month(history, "snapshot_date", out)


def complete_stock_history_job(spark: SparkSession, base: str) -> DataFrame:
    tables = [read_table(spark, base, name)
              for name in ("stock_snapshots", "stock_openings", "stock_receipts", "fact_sales")]
    return publish_complete_stock_history(*tables, output_dir(spark, "complete_stock_history", base))


# ---------------------------------------------------------------- till line pricing

class UnknownSkuError(ValueError):
    """Till lines name SKUs that the SKU dimension lacks; nothing was written."""


def require_known_skus(lines: DataFrame, sku_dim: DataFrame) -> None:
    """Raise :class:`UnknownSkuError` when any line's SKU is missing from the dimension."""
    unknown = pricing.missing_skus(lines, sku_dim).select("sku").distinct().limit(20).collect()
    if unknown:
        raise UnknownSkuError("till lines with SKUs missing from the SKU dimension: "
                              + ", ".join(str(r.sku) for r in unknown))


def publish_priced_lines(lines: DataFrame, sku_dim: DataFrame, out: str) -> DataFrame:
    """Price till lines into a sales-fact table partitioned by order month.

    Fails before writing when any line's SKU is missing from the dimension."""
    require_known_skus(lines, sku_dim)
    priced = pricing.price_lines(lines, sku_dim)
    return _publish_by_month(priced, "order_date", out)


def price_order_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return publish_priced_lines(read_table(spark, base, "pos_lines"), read_table(spark, base, "sku_dim"),
                                output_dir(spark, "priced_lines", base))


def publish_pos_exceptions(lines: DataFrame, out: str) -> DataFrame:
    """Write till lines with out-of-range pricing inputs to an exceptions table."""
    flagged = pricing.pos_line_exceptions(lines)
    write_counted(flagged, out)
    return lines.sparkSession.read.schema(flagged.schema).parquet(out)


def pos_line_exceptions_job(spark: SparkSession, base: str) -> DataFrame:
    return publish_pos_exceptions(read_table(spark, base, "pos_lines"), output_dir(spark, "pos_exceptions", base))


# ---------------------------------------------------------------- the whole star from till lines

def rebuild_star(lines: DataFrame, sku_dim: DataFrame, store_dim: DataFrame, openings: DataFrame,
                 receipts: DataFrame, out: str) -> DataFrame:
    """Build the star's six tables from till lines and stock movements, and return each category's health.

    The priced lines become the sales and the stock ledger the snapshots. All tables are written
    into a new edition under ``out``, checked there, and published together. An unknown SKU,
    a validation error or a stop on the way leaves the earlier edition as the current one."""
    spark = lines.sparkSession
    require_known_skus(lines, sku_dim)
    types = {f.name: f.dataType for f in SCHEMAS["fact_sales"].fields}
    priced = pricing.price_lines(lines, sku_dim).withColumn("return_flag", F.lit(0))
    fact = priced.select(*[F.col(c).cast(kind).alias(c) for c, kind in types.items() if c in priced.columns])
    snapshots = inventory.inventory_ledger(openings, receipts, lines)
    with Edition(spark, out) as edition:
        for name, df in (("sku_dim", sku_dim), ("store_dim", store_dim), ("fact_sales", fact),
                         ("stock_snapshots", snapshots)):
            write_counted(df, table_path(edition.folder, name))
        star = read_star(spark, edition.folder)
        tables = star_tables(star)
        require_valid(tables)
        for name in ("calendar", "channel"):
            write_counted(tables[name], table_path(edition.folder, name))
    return category_health(star)


def category_health(star: Star) -> DataFrame:
    """Sales sums and the report's stock view side by side, per category having either."""
    stock = inventory.inventory_by_category(
        inventory.inventory_position(star.stock_snapshots, star.fact_sales, star.sku_dim, star.store_dim))
    sums = ("sales", "discount_amt", "gross_margin_amt")
    sold = (sales.with_sku_attributes(star.fact_sales.select("sku", "units", *sums), star.sku_dim, cols=["category"])
            .where(F.col("category").isNotNull()).groupBy("category")
            .agg(*[money_sum0(c).alias(c) for c in sums], units_sum0("units").alias("units")))
    return sold.join(stock, "category", "full").select(
        "category", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in sums],
        F.coalesce("units", F.lit(0)).cast("long").alias("units"), *STOCK_FIGURES)


def rebuild_star_job(spark: SparkSession, base: str) -> DataFrame:
    tables = [read_table(spark, base, name)
              for name in ("pos_lines", "sku_dim", "store_dim", "stock_openings", "stock_receipts")]
    return rebuild_star(*tables, output_dir(spark, "star_from_tills", base))


REBUILD_STAR_SQL = f"""
WITH RECURSIVE fact_sales AS ({pricing.PRICE_ORDER_LINES_SQL}),
stock_snapshots AS ({inventory.INVENTORY_LEDGER_SQL}),
h AS ({inventory.INVENTORY_BY_CATEGORY_SQL}),
f AS (SELECT d.category, coalesce(sum(sales), 0)::DOUBLE AS sales, coalesce(sum(discount_amt), 0)::DOUBLE AS discount_amt,
             coalesce(sum(gross_margin_amt), 0)::DOUBLE AS gross_margin_amt, coalesce(sum(units), 0)::BIGINT AS units
      FROM fact_sales s JOIN sku_dim d ON s.sku = d.sku WHERE d.category IS NOT NULL GROUP BY 1)
SELECT coalesce(f.category, h.category) AS category, coalesce(sales, 0) AS sales, coalesce(discount_amt, 0) AS discount_amt,
       coalesce(gross_margin_amt, 0) AS gross_margin_amt, coalesce(units, 0) AS units, on_hand_units, units_28d,
       sell_through, weeks_of_supply
FROM f FULL JOIN h ON f.category = h.category
"""

EXPORT_STAR_TABLES_SQL = """
SELECT 'DimSKU' AS table_name, count(*)::BIGINT AS row_count FROM sku_dim
UNION ALL SELECT 'DimStore', count(*) FROM store_dim
UNION ALL SELECT 'FactSales', count(*) FROM fact_sales
UNION ALL SELECT 'FactInventorySnapshot', count(*) FROM stock_snapshots
UNION ALL SELECT 'DimDate', (max(order_date) - min(order_date) + 1) FROM fact_sales
UNION ALL SELECT 'DimChannel', count(DISTINCT channel) FROM fact_sales
"""

BUILD_STAR_REPORT_SQL = f"""
WITH pos AS ({inventory.POSITION_SQL})
SELECT 'kpi_summary' AS table_name, 1::BIGINT AS row_count
UNION ALL SELECT 'weekly_sales_trend', count(DISTINCT date_trunc('week', order_date)) FROM fact_sales
UNION ALL SELECT 'top_movers', least(10, count(DISTINCT sku)) FROM fact_sales
UNION ALL SELECT 'as_of_dates', 1
UNION ALL SELECT 'inventory_by_category', count(DISTINCT category) FROM pos
UNION ALL SELECT 'top_stores', least(15, count(DISTINCT store) FILTER (WHERE region IS NOT NULL)) FROM pos
"""



def _figures_sql(query: str, section: str, item: str, measures: Sequence[str]) -> str:
    """Reference SQL of one section's figures."""
    return "\nUNION ALL\n".join(
        f"SELECT '{section}' AS section, {item}::VARCHAR AS item, '{m}' AS measure, {m}::DOUBLE AS value FROM ({query})"
        for m in measures)


REPORT_FIGURES_SQL = "\nUNION ALL\n".join([
    _figures_sql(sales.KPI_SUMMARY_SQL, "kpis", "NULL",
                 ("sales", "orders", "units", "gross_margin", "gm_pct", "markdown", "markdown_rate", "aov")),
    _figures_sql(f"SELECT round(avg_weekly_units, 2) AS avg_weekly_units FROM ({sales.AVG_WEEKLY_UNITS_SQL})", "kpis",
                 "NULL", ("avg_weekly_units",)),
    _figures_sql(inventory.STOCKOUT_DAYS_SQL, "kpis", "NULL", ("stockout_days",)),
    *[_figures_sql(query, name, *REPORT_FIGURES[name]) for name, query in (
        ("weekly_sales_trend", sales.WEEKLY_SALES_TREND_SQL), ("top_movers", sales.TOP_MOVERS_SQL),
        ("inventory_by_category", inventory.INVENTORY_BY_CATEGORY_SQL), ("top_stores", inventory.TOP_STORES_SQL))],
    "SELECT 'latest_snapshot', max(snapshot_date)::VARCHAR, NULL, NULL FROM stock_snapshots"])
