"""Whether report and dashboard agree: every governed metric by both definitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import blank_divide, ratio_or_zero, units_sum0, week_start
from shelfwise.operators.inventory import PAIR, daily_stock, on_hand_by_pair, stockout_days
from shelfwise.operators.measures import sales_measure_columns, sales_measure_ratios
from shelfwise.operators.sales import kpi_aggregates, units_28d

SALES_METRICS = ("sales", "orders", "units", "aov", "gross_margin", "gm_pct", "markdown", "markdown_rate")
STOCK_METRICS = ("on_hand_units", "sell_through", "weeks_of_supply", "stockout_days")
# Largest difference between two values that count as equal.
TOLERANCE = 1e-6


def _side_by_side(*rows: DataFrame) -> DataFrame:
    """One row with the columns of several one-row frames."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def _as_rows(figures: DataFrame, metrics: tuple[str, ...], value: str) -> DataFrame:
    """A one-row frame as one row per metric."""
    return figures.select(*[F.col(m).cast("double").alias(m) for m in metrics]).unpivot([], list(metrics), "metric", value)


def governed_metrics(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The report's metrics over both whole tables, unrounded; a ratio without a base is 0."""
    lines = sales.agg(*kpi_aggregates()).select(
        "*", ratio_or_zero("sales", "orders").alias("aov"), ratio_or_zero("gross_margin", "sales").alias("gm_pct"),
        ratio_or_zero("markdown", F.col("sales") + F.col("markdown")).alias("markdown_rate"))
    pairs = on_hand_by_pair(snapshots).join(units_28d(sales), PAIR, "left").agg(
        units_sum0("on_hand_units").alias("on_hand_units"), units_sum0("units_28d").alias("sold"))
    stock = pairs.select(
        "on_hand_units", ratio_or_zero("sold", F.col("sold") + F.col("on_hand_units")).alias("sell_through"),
        ratio_or_zero("on_hand_units", F.col("sold") / 4).alias("weeks_of_supply"))
    return (_as_rows(lines, SALES_METRICS, "governed_value")
            .union(_as_rows(_side_by_side(stock, stockout_days(snapshots)), STOCK_METRICS, "governed_value")))


def dashboard_metrics(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The dashboard's measures over both whole tables, unrounded; what has no base is blank."""
    lines = sales.agg(*sales_measure_columns()).select("*", *sales_measure_ratios())
    weekly = (sales.where(F.col("order_date").isNotNull()).groupBy(week_start("order_date"))
              .agg(F.sum("units").alias("units")).agg(F.avg("units").alias("weekly")))
    span = sales.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.sum("units").alias("units"))
    stocked = daily_stock(snapshots.where(F.col("snapshot_date").isNotNull()), []).agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"),
        F.count_if(F.col("total") != 0).alias("stocked_days"))
    counted = snapshots.agg(F.sum("on_hand_units").alias("on_hand_units"))
    dates = span.select("first", "last").union(stocked.select("first", "last")).agg(
        F.date_diff(F.max("last"), F.min("first")).alias("days"))
    one = _side_by_side(span.select("units"), stocked.select("stocked_days"), counted, weekly, dates)
    empty_days = F.col("days") + 1 - F.col("stocked_days")
    stock = one.select(
        "on_hand_units",
        blank_divide("units", F.col("units") + F.coalesce("on_hand_units", F.lit(0))).alias("sell_through"),
        blank_divide("on_hand_units", "weekly").alias("weeks_of_supply"),
        F.when(empty_days > 0, empty_days).alias("stockout_days"))
    return _as_rows(lines, SALES_METRICS, "dashboard_value").union(_as_rows(stock, STOCK_METRICS, "dashboard_value"))


def metric_agreement(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each governed metric as the report and as the dashboard gives it, and whether the two are equal.

    A blank counts as 0 in the comparison."""
    both = governed_metrics(sales, snapshots).join(dashboard_metrics(sales, snapshots), "metric")
    gap = F.coalesce("governed_value", F.lit(0.0)) - F.coalesce("dashboard_value", F.lit(0.0))
    return both.select("metric", "governed_value", "dashboard_value", (F.abs(gap) < TOLERANCE).alias("agree"))


METRIC_AGREEMENT_SQL = """
WITH f AS (SELECT coalesce(sum(sales), 0)::DOUBLE AS sales, count(DISTINCT order_id) AS orders, coalesce(sum(units), 0) AS units,
                  coalesce(sum(gross_margin_amt), 0)::DOUBLE AS margin, coalesce(sum(discount_amt), 0)::DOUBLE AS markdown,
                  (count(*) > count(order_id))::INTEGER AS blank, min(order_date) AS lo, max(order_date) AS hi FROM fact_sales),
d AS (SELECT snapshot_date AS day, coalesce(sum(on_hand_units), 0) AS t FROM stock_snapshots GROUP BY 1),
h AS (SELECT sku, store, coalesce(sum(on_hand_units), 0) AS t FROM stock_snapshots
      WHERE snapshot_date = (SELECT max(day) FROM d) GROUP BY 1, 2),
u AS (SELECT coalesce(sum(x.units), 0) AS u FROM fact_sales x JOIN h USING (sku, store), f WHERE order_date BETWEEN hi - 27 AND hi),
w AS (SELECT avg(u) AS w FROM (SELECT sum(units) AS u FROM fact_sales GROUP BY date_trunc('week', order_date))),
s AS (SELECT (SELECT sum(t) FROM h) AS now, (SELECT sum(t) FROM d) AS total, (SELECT count(*) FROM d WHERE t <> 0) AS stocked,
             (SELECT count(*) FROM d WHERE t = 0) AS zero, least(lo, (SELECT min(day) FROM d)) AS lo,
             greatest(hi, (SELECT max(day) FROM d)) AS hi FROM f),
m AS (SELECT unnest([
    {'m': 'sales', 'g': sales, 'd': sales}, {'m': 'orders', 'g': orders, 'd': orders + blank},
    {'m': 'units', 'g': units, 'd': units}, {'m': 'aov', 'g': sales / orders, 'd': sales / (orders + blank)},
    {'m': 'gross_margin', 'g': margin, 'd': margin}, {'m': 'gm_pct', 'g': margin / sales, 'd': margin / sales},
    {'m': 'markdown', 'g': markdown, 'd': markdown},
    {'m': 'markdown_rate', 'g': markdown / (sales + markdown), 'd': markdown / (sales + markdown)},
    {'m': 'on_hand_units', 'g': now, 'd': total}, {'m': 'sell_through', 'g': u / (u + now), 'd': units / (units + total)},
    {'m': 'weeks_of_supply', 'g': now / (u / 4), 'd': total / w},
    {'m': 'stockout_days', 'g': zero, 'd': nullif(s.hi - s.lo + 1 - stocked, 0)}]) AS x FROM f, s, u, w)
SELECT x.m AS metric, x.g::DOUBLE AS governed_value, x.d::DOUBLE AS dashboard_value,
       abs(coalesce(x.g, 0) - coalesce(x.d, 0)) < 0.000001 AS agree FROM m
"""
