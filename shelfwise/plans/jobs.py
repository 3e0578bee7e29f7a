"""Jobs over a folder of tables: each takes a session and the folder holding
``<table>.parquet`` files, and returns the result as a lazy DataFrame.

These are the entry points a scheduler calls; the operators they wrap take and
return DataFrames and can be composed directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import calendar
from shelfwise.operators import (
    agreement,
    approx,
    customers,
    inventory,
    measures,
    models,
    pricing,
    quality,
    revenue,
    sales,
    stock_planning,
)
from shelfwise.plans import publish
from shelfwise.sources.tables import read_star, read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---------------------------------------------------------------- sales KPIs and trends

def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sales, orders, units, gross margin, GM %, markdown, markdown rate and AOV."""
    return sales.kpi_summary(_t(spark, base, "fact_sales"))


def kpi_date_slice(spark: SparkSession, base: str) -> DataFrame:
    """Headline KPIs over the lines of the fourth quarter of 2024 (the default date range)."""
    return sales.kpi_date_slice(_t(spark, base, "fact_sales"))


def kpis_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Headline KPIs per category, brand, store and channel in one pass."""
    return sales.kpis_by_dimension(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def kpis_any_grain(spark: SparkSession, base: str) -> DataFrame:
    """KPIs by category, by (region, channel), by month and in total, over all lines."""
    lines = measures.sales_lines(read_star(spark, base), ["category", "region"])
    return sales.kpis_at_grains(
        lines, [["category"], ["region", "channel"], ["month"], []])


def monthly_kpis_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Headline KPIs per store region and calendar month; lines without a region are left out."""
    return sales.monthly_kpis_by_region(_t(spark, base, "fact_sales"), _t(spark, base, "store_dim"))


def avg_weekly_units(spark: SparkSession, base: str) -> DataFrame:
    """Mean of weekly unit totals over the Monday weeks that have lines; 0.0 if none."""
    return sales.avg_weekly_units(_t(spark, base, "fact_sales"))


def weekly_sales_trend(spark: SparkSession, base: str) -> DataFrame:
    """Net sales per Monday week, oldest first; weeks without lines are not filled."""
    return sales.weekly_sales_trend(_t(spark, base, "fact_sales"))


def category_trend_slice(spark: SparkSession, base: str) -> DataFrame:
    """Weekly net sales and units per chosen category (exact match; unknown SKUs left out)."""
    return sales.category_trend_slice(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def week_over_week_category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Weekly category sales beside the sales of the week seven days earlier."""
    return sales.week_over_week_category_sales(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def sales_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Split each category's week-over-week change in net sales into effects."""
    return sales.sales_drivers(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def price_mix_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Split each category's monthly change in net sales into volume, price, product mix and discount."""
    return sales.price_mix_bridge(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def margin_return_on_stock(spark: SparkSession, base: str) -> DataFrame:
    """Gross margin that each SKU earns on the money tied up in its stock."""
    return stock_planning.margin_return_on_stock(
        _t(spark, base, "stock_snapshots"), _t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def sku_performance(spark: SparkSession, base: str) -> DataFrame:
    """Sales, units, gross margin and markdown per SKU, including SKUs missing from the dimension."""
    return sales.sku_performance(_t(spark, base, "fact_sales"))


def top_movers(spark: SparkSession, base: str) -> DataFrame:
    """The ``n`` SKUs with the highest total net sales (ties by SKU), ranked 1..n."""
    return sales.top_movers(_t(spark, base, "fact_sales"))


def top_skus_by_margin(spark: SparkSession, base: str) -> DataFrame:
    """The ``n`` SKUs with the highest gross margin, with sales, GM % and category."""
    return sales.top_skus_by_margin(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def sales_change_movers(spark: SparkSession, base: str) -> DataFrame:
    """SKUs whose net sales rose most from the prior 28 days to the latest 28 days."""
    return sales.sales_change_movers(_t(spark, base, "fact_sales"))


def brand_category_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Sales, units, margin and GM % per (category, brand), category subtotals and a total."""
    return sales.brand_category_rollup(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def sales_price_fields(spark: SparkSession, base: str) -> DataFrame:
    """Pre-discount unit price and discount rate of each line from its net sales, discount and units."""
    return sales.sales_price_fields(_t(spark, base, "fact_sales"))


def price_realization_by_category(spark: SparkSession, base: str) -> DataFrame:
    """List value realized before and after discounts per category, and promotion share."""
    return sales.price_realization_by_category(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def enriched_sales_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every sales line with calendar, SKU and store attributes (null where a key is unknown)."""
    return sales.enriched_sales_lines(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"),
                                      _t(spark, base, "store_dim"))


def daily_units_sold(spark: SparkSession, base: str) -> DataFrame:
    """Units per (order_date, sku, store) over all channels."""
    return sales.daily_units_sold(_t(spark, base, "fact_sales"))


def units_28d(spark: SparkSession, base: str) -> DataFrame:
    """Units per SKU and store in the 28 days ending at the latest order date."""
    return sales.units_28d(_t(spark, base, "fact_sales"))


def calendar_dim(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension over the first through the last date of a fact, both included."""
    return calendar.calendar_dim(_t(spark, base, "fact_sales"))


def channel_dim(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null sales channels, compared exactly."""
    return calendar.channel_dim(_t(spark, base, "fact_sales"))


def return_rate_vs_propensity(spark: SparkSession, base: str) -> DataFrame:
    """Actual return rate beside the mean rule propensity per (channel, category)."""
    return pricing.return_rate_vs_propensity(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


# ---------------------------------------------------------------- stock

def as_of_dates(spark: SparkSession, base: str) -> DataFrame:
    """Latest snapshot date and latest order date, each found on its own fact."""
    return inventory.as_of_dates(_t(spark, base, "stock_snapshots"), _t(spark, base, "fact_sales"))


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rows dated on the table's latest snapshot date (not each pair's own latest)."""
    return inventory.latest_snapshot(_t(spark, base, "stock_snapshots"))


def on_hand_by_pair(spark: SparkSession, base: str) -> DataFrame:
    """Stock per (sku, store) on the latest snapshot date; repeated rows add up."""
    return inventory.on_hand_by_pair(_t(spark, base, "stock_snapshots"))


def stockout_days(spark: SparkSession, base: str) -> DataFrame:
    """Number of snapshot dates whose total stock over all SKUs and stores is 0."""
    return inventory.stockout_days(_t(spark, base, "stock_snapshots"))


def stockout_days_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Per store as written in the snapshots, its snapshot dates with zero total stock."""
    return inventory.stockout_days_by_store(_t(spark, base, "stock_snapshots"))


def stockout_days_by_pair(spark: SparkSession, base: str) -> DataFrame:
    """Per (sku, store), its snapshot dates with zero total stock."""
    return inventory.stockout_days_by_pair(_t(spark, base, "stock_snapshots"))


def stockout_days_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Per category, snapshot dates on which the category's total stock is 0."""
    return inventory.stockout_days_by_category(_t(spark, base, "stock_snapshots"), _t(spark, base, "sku_dim"))


def _position(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_position(_t(spark, base, "stock_snapshots"), _t(spark, base, "fact_sales"),
                                        _t(spark, base, "sku_dim"), _t(spark, base, "store_dim"))


def inventory_position(spark: SparkSession, base: str) -> DataFrame:
    """Per latest-snapshot pair: stock, 28-day units, attributes, run rate, sell-through, WOS."""
    return _position(spark, base)


def governed_inventory_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per category: sums of stock and 28-day units, sell-through and WOS as ratios of sums."""
    return inventory.governed_inventory_kpis(_position(spark, base))


def inventory_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Report view per category: sums, and plain means of pair sell-through (4 places) and WOS (2 places)."""
    return inventory.inventory_by_category(_position(spark, base))


def inventory_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Report view per (store, region); pairs whose store has no region are left out."""
    return inventory.inventory_by_store(_position(spark, base))


def top_stores(spark: SparkSession, base: str) -> DataFrame:
    """The ``n`` stores with the most 28-day units (ties by store), ranked 1..n."""
    return inventory.top_stores(_position(spark, base))


def stockout_risk_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs that sold in the window but hold under ``max_weeks`` weeks of supply."""
    return inventory.stockout_risk_pairs(_position(spark, base))


def dense_stock_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every day times every stocked pair with that day's units sold, or 0."""
    return inventory.dense_stock_grid(_t(spark, base, "stock_openings"), _t(spark, base, "fact_sales"))


def stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Counted stock on the latest snapshot date beside book stock from the ledger."""
    return inventory.stock_reconciliation(_t(spark, base, "stock_openings"), _t(spark, base, "stock_receipts"),
                                          _t(spark, base, "fact_sales"), _t(spark, base, "stock_snapshots"))


def shrink_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Per store: pairs with a variance, book and counted stock, shrink and shrink rate."""
    return inventory.shrink_by_store(stock_reconciliation(spark, base), _t(spark, base, "store_dim"))


def sku_store_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One row per snapshot pair: year sales and returns, latest, average stock and stockout days."""
    return inventory.sku_store_scorecard(_t(spark, base, "stock_snapshots"), _t(spark, base, "fact_sales"))


def receipts_by_store_week(spark: SparkSession, base: str) -> DataFrame:
    """Receipts, received units and receipts dated after Monday per (store, Monday week)."""
    return inventory.receipts_by_store_week(_t(spark, base, "stock_receipts"))


def enriched_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot row with week start, SKU and store attributes (null where unknown)."""
    return inventory.enriched_snapshots(_t(spark, base, "stock_snapshots"), _t(spark, base, "sku_dim"),
                                        _t(spark, base, "store_dim"))


def snapshot_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Store-days without any snapshot row between the table's first and last snapshot dates."""
    return inventory.snapshot_gap_report(_t(spark, base, "stock_snapshots"))


# ---------------------------------------------------------------- dashboard measures

def dashboard_sales_measures(spark: SparkSession, base: str) -> DataFrame:
    """Sales, units, orders, AOV, margin, GM %, markdown, gross sales and markdown rate per group."""
    return measures.dashboard_sales_measures(read_star(spark, base))


def dashboard_on_hand(spark: SparkSession, base: str) -> DataFrame:
    """On-hand units per category and week: stock summed over every snapshot of the week."""
    return measures.dashboard_on_hand(read_star(spark, base))


def dashboard_sell_through(spark: SparkSession, base: str) -> DataFrame:
    """Units over units plus all selected stock per category and channel (stock ignores channel)."""
    return measures.dashboard_sell_through(read_star(spark, base))


def dashboard_weekly_units(spark: SparkSession, base: str) -> DataFrame:
    """Units per category and whole Monday week."""
    return measures.dashboard_weekly_units(read_star(spark, base))


def dashboard_avg_weekly_units(spark: SparkSession, base: str) -> DataFrame:
    """Per category, the mean of whole-week units over the weeks the date range touches."""
    return measures.dashboard_avg_weekly_units(read_star(spark, base))


def dashboard_wos(spark: SparkSession, base: str) -> DataFrame:
    """Per category: stock dated in the range over the mean whole-week units of touched weeks."""
    return measures.dashboard_wos(read_star(spark, base))


def dashboard_stockout_days(spark: SparkSession, base: str) -> DataFrame:
    """Per store of the store dimension, calendar days in range with zero, blank or no stock."""
    return measures.dashboard_stockout_days(read_star(spark, base))


def drill_across_region_channel(spark: SparkSession, base: str) -> DataFrame:
    """Sales per (region, channel) beside stock per region through the shared store dimension."""
    return measures.drill_across_region_channel(read_star(spark, base))


def dashboard_orders_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Orders, sales and AOV per (region, month) and per region for the whole year."""
    return measures.dashboard_orders_by_region(read_star(spark, base))


def dashboard_measures_any_grain(spark: SparkSession, base: str) -> DataFrame:
    """Every dashboard measure per category and region for the fourth quarter."""
    return measures.dashboard_measures(read_star(spark, base), by=("category", "region"),
                                       start=dt.date(2024, 10, 1), end=dt.date(2024, 12, 31))


# ---------------------------------------------------------------- flat orders

def revenue_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Total revenue, distinct orders and average order value (2 places, 0.0 without orders)."""
    return revenue.revenue_kpis(_t(spark, base, "flat_orders"))


def revenue_date_range(spark: SparkSession, base: str) -> DataFrame:
    """First and last order date and the inclusive span in days."""
    return revenue.revenue_date_range(_t(spark, base, "flat_orders"))


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per order date, oldest first; days without orders get no row."""
    return revenue.daily_revenue(_t(spark, base, "flat_orders"))


def revenue_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per customer segment, ranked."""
    return revenue.revenue_by_segment(_t(spark, base, "flat_orders"))


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per product category, ranked."""
    return revenue.revenue_by_category(_t(spark, base, "flat_orders"))


def revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per region, ranked."""
    return revenue.revenue_by_region(_t(spark, base, "flat_orders"))


def total_profit(spark: SparkSession, base: str) -> DataFrame:
    """Booked profit of orders dated in [start, end]."""
    return revenue.total_profit(_t(spark, base, "flat_orders"))


def profit_trend(spark: SparkSession, base: str) -> DataFrame:
    """Booked profit per order date for the chosen categories (all when ``None``)."""
    return revenue.profit_trend(_t(spark, base, "flat_orders"))


def revenue_by_category_region(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, orders and profit per (category, region) with the cell's share of its category."""
    return revenue.revenue_by_category_region(_t(spark, base, "flat_orders"))


def monthly_revenue_profit(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, booked profit, distinct orders and profit margin per calendar month."""
    return revenue.monthly_revenue_profit(_t(spark, base, "flat_orders"))


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    """The ``n`` customers with the highest revenue, name variants merged by normal form."""
    return revenue.top_customers(_t(spark, base, "flat_orders"))


def line_profit(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its rule-estimated profit; null sales or discount give null."""
    return revenue.line_profit(_t(spark, base, "flat_orders"))


def discount_profit_bands(spark: SparkSession, base: str) -> DataFrame:
    """Per discount rate: rows, revenue, booked and rule-estimated profit, and margin."""
    return revenue.discount_profit_bands(_t(spark, base, "flat_orders"))


# ---------------------------------------------------------------- quality

def validate_star(spark: SparkSession, base: str) -> DataFrame:
    """Validation errors of the star with its derived calendar and channel tables."""
    return publish.validate_star(read_star(spark, base))


def referential_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Orphan rows, orphan keys and null keys of each fact's SKU and store against its dimension."""
    return quality.referential_integrity_check(
        _t(spark, base, "fact_sales"), _t(spark, base, "stock_snapshots"), _t(spark, base, "stock_receipts"),
        _t(spark, base, "sku_dim"), _t(spark, base, "store_dim"))


def duplicate_row_report(spark: SparkSession, base: str) -> DataFrame:
    """Per table: total rows, distinct rows over all columns (nulls equal) and repeated rows."""
    return quality.duplicate_row_report(
        {t: _t(spark, base, t) for t in ("fact_sales", "stock_snapshots", "stock_receipts", "flat_orders")})


def late_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC load day: lines, late lines, the largest delay and the sales of late lines."""
    return quality.late_line_report(_t(spark, base, "fact_sales"))


def sales_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column: number of nulls and their share of all rows (0.0 for an empty table)."""
    return quality.null_profile(_t(spark, base, "fact_sales"))


def brand_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Brands stored in more than one spelling that differ only in case or outer blanks."""
    return quality.brand_spelling_variants(_t(spark, base, "sku_dim"))


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_orders_by_store_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct order ids per (store, month) having lines."""
    return approx.approx_distinct_orders_by_store_month(_t(spark, base, "fact_sales"))


def approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value."""
    return approx.approx_order_value_quantiles(_t(spark, base, "fact_sales"))


def approx_heavy_hitter_skus(spark: SparkSession, base: str) -> DataFrame:
    """SKUs holding at least ``share`` of all lines with a SKU, with their line counts."""
    return approx.heavy_hitter_skus(_t(spark, base, "fact_sales"))


def approx_distinct_customers_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers (name variants merged) per non-null segment."""
    return approx.approx_distinct_customers_by_segment(_t(spark, base, "flat_orders"))


# ---------------------------------------------------------------- learned models

def return_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit the return model on all labelled lines and score every line."""
    return models.return_propensity_model(_t(spark, base, "fact_sales"), _t(spark, base, "sku_dim"))


def weekly_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast weekly units per stocked pair for ``horizon_weeks`` Monday weeks from ``cutoff``."""
    return models.weekly_demand_forecast(_t(spark, base, "fact_sales"), _t(spark, base, "stock_openings"))


def approx_distinct_orders_by_region_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct orders per (region, month), merged from per-store sketches."""
    return approx.approx_distinct_orders_by_region_month(_t(spark, base, "fact_sales"), _t(spark, base, "store_dim"))


def weekly_stock_position(spark: SparkSession, base: str) -> DataFrame:
    """The report's stock position as a weekly series per category."""
    return inventory.weekly_stock_position(_t(spark, base, "stock_snapshots"), _t(spark, base, "fact_sales"),
                                           _t(spark, base, "sku_dim"))


def ledger_shortfall_by_store_week(spark: SparkSession, base: str) -> DataFrame:
    """Per store and Monday week: pair-days and units by which sales exceeded book stock."""
    return inventory.ledger_shortfall_by_store_week(
        _t(spark, base, "stock_openings"), _t(spark, base, "stock_receipts"), _t(spark, base, "fact_sales"))


def stockout_days_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Calendar days of 2024 on which a region's stock is zero, blank or missing."""
    return measures.stockout_days_by_region(read_star(spark, base))


# ---------------------------------------------------------------- stock planning, customers and agreement

def stock_transfer_plan(spark: SparkSession, base: str) -> DataFrame:
    """Units to move between stores so that each SKU's stock lies where it sells."""
    return stock_planning.stock_transfer_plan(_t(spark, base, "stock_snapshots"), _t(spark, base, "fact_sales"))


def stock_age_by_receipt(spark: SparkSession, base: str) -> DataFrame:
    """The latest stock of each SKU and store, split by the day its units arrived."""
    return stock_planning.stock_age_by_receipt(_t(spark, base, "stock_snapshots"), _t(spark, base, "stock_openings"),
                                               _t(spark, base, "stock_receipts"))


def stockout_lost_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue lost per category while products were out of stock."""
    return stock_planning.stockout_lost_sales(_t(spark, base, "stock_snapshots"), _t(spark, base, "fact_sales"),
                                              _t(spark, base, "sku_dim"))


def metric_agreement_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every governed metric by the report's and by the dashboard's definition."""
    return agreement.metric_agreement(_t(spark, base, "fact_sales"), _t(spark, base, "stock_snapshots"))


def skus_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of SKUs that share an order, and how that compares with chance."""
    return customers.skus_bought_together(_t(spark, base, "fact_sales"))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers by the month of their first order, and how many came back in each later month."""
    return customers.customer_retention(_t(spark, base, "flat_orders"))
