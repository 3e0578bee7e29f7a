"""Flat order table operators: revenue KPIs, breakdowns, profit and customer rankings.

The flat table has one row per order (repeated rows count each time in sums but
not in distinct order counts). Its ``discount`` is a rate, unlike the star's
money ``discount_amt``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import money_sum0, month_start, normalize_name, ratio_or_zero
from shelfwise.operators.sales import ranked_top


def revenue_kpis(orders: DataFrame) -> DataFrame:
    """Total revenue, distinct orders and average order value (2 places, 0.0 without orders)."""
    agg = orders.agg(money_sum0("sales").alias("total_revenue"),
                     F.count_distinct("order_id").cast("long").alias("total_orders"))
    return agg.select("total_revenue", "total_orders",
                      F.round(ratio_or_zero("total_revenue", "total_orders"), 2).alias("avg_order_value"))


REVENUE_KPIS_SQL = """
SELECT coalesce(sum(sales), 0)::DECIMAL(38,2) AS total_revenue, count(DISTINCT order_id)::BIGINT AS total_orders,
       CASE WHEN count(DISTINCT order_id) > 0 THEN round(coalesce(sum(sales), 0)::DOUBLE / count(DISTINCT order_id), 2)
            ELSE 0.0 END AS avg_order_value
FROM flat_orders
"""


def revenue_date_range(orders: DataFrame) -> DataFrame:
    """First and last order date and the inclusive span in days."""
    agg = orders.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    return agg.select("first_date", "last_date",
                      (F.datediff("last_date", "first_date") + 1).cast("int").alias("days"))


REVENUE_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_date, max(order_date) AS last_date,
       (max(order_date) - min(order_date) + 1)::INTEGER AS days FROM flat_orders
"""


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per order date, oldest first; days without orders get no row."""
    return (orders.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(money_sum0("sales").alias("revenue")).orderBy("order_date"))


DAILY_REVENUE_SQL = """
SELECT order_date, coalesce(sum(sales), 0)::DECIMAL(38,2) AS revenue FROM flat_orders
WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def revenue_by(orders: DataFrame, key: str) -> DataFrame:
    """Revenue per non-null value of ``key`` ranked by revenue descending, ties by key."""
    agg = orders.where(F.col(key).isNotNull()).groupBy(key).agg(money_sum0("sales").alias("revenue"))
    # One row per distinct key value (a handful of segments, categories or regions).
    w = Window.orderBy(F.desc("revenue"), F.asc(key))
    return agg.select(key, "revenue", F.row_number().over(w).cast("int").alias("rank")).orderBy("rank")


def _revenue_by_sql(key: str) -> str:
    """Reference SQL of :func:`revenue_by` for one key."""
    return f"""
SELECT {key}, revenue, row_number() OVER (ORDER BY revenue DESC, {key})::INTEGER AS rank FROM (
    SELECT {key}, coalesce(sum(sales), 0)::DECIMAL(38,2) AS revenue FROM flat_orders
    WHERE {key} IS NOT NULL GROUP BY 1) ORDER BY rank
"""


def revenue_by_segment(orders: DataFrame) -> DataFrame:
    """Revenue per customer segment, ranked."""
    return revenue_by(orders, "segment")


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Revenue per product category, ranked."""
    return revenue_by(orders, "category")


def revenue_by_region(orders: DataFrame) -> DataFrame:
    """Revenue per region, ranked."""
    return revenue_by(orders, "region")


REVENUE_BY_SEGMENT_SQL = _revenue_by_sql("segment")
REVENUE_BY_CATEGORY_SQL = _revenue_by_sql("category")
REVENUE_BY_REGION_SQL = _revenue_by_sql("region")


def total_profit(orders: DataFrame, start: dt.date = dt.date(2024, 1, 1),
                 end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Booked profit of orders dated in [start, end]."""
    return (orders.where(F.col("order_date").between(F.lit(start), F.lit(end)))
            .agg(money_sum0("profit").alias("total_profit")))


TOTAL_PROFIT_SQL = """
SELECT coalesce(sum(profit), 0)::DECIMAL(38,2) AS total_profit FROM flat_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def profit_trend(orders: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Booked profit per order date for the chosen categories (all when ``None``)."""
    rows = orders if categories is None else orders.where(F.col("category").isin(list(categories)))
    return (rows.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(money_sum0("profit").alias("profit")).orderBy("order_date"))


PROFIT_TREND_SQL = """
SELECT order_date, coalesce(sum(profit), 0)::DECIMAL(38,2) AS profit FROM flat_orders
WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def revenue_by_category_region(orders: DataFrame) -> DataFrame:
    """Revenue, orders and profit per (category, region) with the cell's share of its category."""
    cells = orders.where(F.col("category").isNotNull() & F.col("region").isNotNull()).groupBy(
        "category", "region").agg(
        money_sum0("sales").alias("revenue"), F.count_distinct("order_id").cast("long").alias("orders"),
        money_sum0("profit").alias("profit"))
    # The category total is a window over the small per-cell aggregate.
    cat_total = F.sum("revenue").over(Window.partitionBy("category"))
    return cells.select("category", "region", "revenue", "orders", "profit",
                        F.try_divide(F.col("revenue").cast("double"), cat_total.cast("double")).alias("share"))


REVENUE_BY_CATEGORY_REGION_SQL = """
WITH c AS (SELECT category, region, coalesce(sum(sales), 0)::DECIMAL(38,2) AS revenue,
                  count(DISTINCT order_id)::BIGINT AS orders, coalesce(sum(profit), 0)::DECIMAL(38,2) AS profit
           FROM flat_orders WHERE category IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY category) <> 0
               THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY category))::DOUBLE END AS share
FROM c
"""


def monthly_revenue_profit(orders: DataFrame) -> DataFrame:
    """Revenue, booked profit, distinct orders and profit margin per calendar month."""
    agg = orders.where(F.col("order_date").isNotNull()).groupBy(month_start("order_date").alias("month")).agg(
        money_sum0("sales").alias("revenue"), money_sum0("profit").alias("profit"),
        F.count_distinct("order_id").cast("long").alias("orders"))
    return agg.select("month", "revenue", "profit", "orders",
                      F.try_divide(F.col("profit").cast("double"), F.col("revenue").cast("double")).alias("margin"))


MONTHLY_REVENUE_PROFIT_SQL = """
SELECT month, revenue, profit, orders, CASE WHEN revenue <> 0 THEN profit::DOUBLE / revenue::DOUBLE END AS margin
FROM (SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales), 0)::DECIMAL(38,2) AS revenue,
             coalesce(sum(profit), 0)::DECIMAL(38,2) AS profit, count(DISTINCT order_id)::BIGINT AS orders
      FROM flat_orders WHERE order_date IS NOT NULL GROUP BY 1)
"""


def top_customers(orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue, name variants merged by normal form."""
    named = orders.select(normalize_name("customer_name").alias("customer"), "sales", "order_id")
    per = named.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        money_sum0("sales").alias("revenue"), F.count_distinct("order_id").cast("long").alias("orders"))
    top = ranked_top(per, n, [F.desc("revenue"), F.asc("customer")])
    return top.select("rank", "customer", "revenue", "orders")


CUSTOMER_KEY_SQL = "nullif(lower(trim(regexp_replace(customer_name, '\\s+', ' ', 'g'))), '')"

TOP_CUSTOMERS_SQL = f"""
WITH c AS (SELECT {CUSTOMER_KEY_SQL} AS customer, sales, order_id FROM flat_orders),
p AS (SELECT customer, coalesce(sum(sales), 0)::DECIMAL(38,2) AS revenue, count(DISTINCT order_id)::BIGINT AS orders
      FROM c WHERE customer IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY revenue DESC, customer)::INTEGER AS rank, customer, revenue, orders
FROM p ORDER BY rank LIMIT 20
"""


def estimated_profit(sales, discount):
    """Rule-based profit sales * (0.15 - 0.3 * discount), rounded half away from zero to cents."""
    return F.round(sales * (F.lit(0.15).cast("decimal(3,2)") - F.lit(0.3).cast("decimal(2,1)") * discount), 2)


def line_profit(orders: DataFrame) -> DataFrame:
    """Each order with its rule-estimated profit; null sales or discount give null."""
    return orders.select("order_id", "order_date", "sales", "discount",
                         estimated_profit(F.col("sales"), F.col("discount")).cast("decimal(18,2)").alias("est_profit"))


LINE_PROFIT_SQL = """
SELECT order_id, order_date, sales, discount,
       round(sales * (0.15 - 0.3 * discount), 2)::DECIMAL(18,2) AS est_profit FROM flat_orders
"""


def discount_profit_bands(orders: DataFrame) -> DataFrame:
    """Per discount rate: rows, revenue, booked and rule-estimated profit, and margin."""
    agg = orders.where(F.col("discount").isNotNull()).groupBy("discount").agg(
        F.count(F.lit(1)).alias("order_rows"), money_sum0("sales").alias("revenue"),
        money_sum0("profit").alias("profit"),
        money_sum0(estimated_profit(F.col("sales"), F.col("discount"))).alias("est_profit"))
    return agg.select("discount", "order_rows", "revenue", "profit", "est_profit",
                      F.try_divide(F.col("profit").cast("double"), F.col("revenue").cast("double")).alias("margin"))


DISCOUNT_PROFIT_BANDS_SQL = """
SELECT discount, count(*)::BIGINT AS order_rows, coalesce(sum(sales), 0)::DECIMAL(38,2) AS revenue,
       coalesce(sum(profit), 0)::DECIMAL(38,2) AS profit,
       coalesce(sum(round(sales * (0.15 - 0.3 * discount), 2)), 0)::DECIMAL(38,2) AS est_profit,
       CASE WHEN sum(sales) <> 0 THEN sum(profit)::DOUBLE / sum(sales)::DOUBLE END AS margin
FROM flat_orders WHERE discount IS NOT NULL GROUP BY 1
"""


def flat_revenue_breakdowns(orders: DataFrame) -> DataFrame:
    """Revenue and distinct orders as (breakdown, label) rows: total, day, segment, category, region.

    One grouping-sets pass and one for the total, which has a row even without orders; groups with a null label are left out,
    except the total."""
    keyed = orders.select(
        F.date_format("order_date", "yyyy-MM-dd").alias("day"), "segment", "category", "region", "sales", "order_id")
    keys = ["day", "segment", "category", "region"]
    figures = (money_sum0("sales").alias("revenue"), F.count_distinct("order_id").cast("long").alias("orders"))
    agg = keyed.groupingSets([[k] for k in keys], *keys).agg(*figures, *[F.grouping(k).alias(f"g_{k}") for k in keys])
    breakdown = F.coalesce(*[F.when(F.col(f"g_{k}") == 0, F.lit(k)) for k in keys])
    label = F.coalesce(*[F.when(F.col(f"g_{k}") == 0, F.col(k)) for k in keys])
    out = agg.select(breakdown.alias("breakdown"), label.alias("label"), "revenue", "orders")
    total = keyed.agg(*figures).select(F.lit("total").alias("breakdown"), F.lit(None).cast("string").alias("label"),
                                       "revenue", "orders")
    return out.where(F.col("label").isNotNull()).union(total)


FLAT_REVENUE_REPORT_SQL = """
SELECT 'total' AS breakdown, NULL AS label, coalesce(sum(sales), 0)::DECIMAL(38,2) AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders FROM flat_orders
UNION ALL SELECT 'day', strftime(order_date, '%Y-%m-%d'), coalesce(sum(sales), 0)::DECIMAL(38,2), count(DISTINCT order_id)
  FROM flat_orders WHERE order_date IS NOT NULL GROUP BY order_date
UNION ALL SELECT 'segment', segment, coalesce(sum(sales), 0)::DECIMAL(38,2), count(DISTINCT order_id)
  FROM flat_orders WHERE segment IS NOT NULL GROUP BY segment
UNION ALL SELECT 'category', category, coalesce(sum(sales), 0)::DECIMAL(38,2), count(DISTINCT order_id)
  FROM flat_orders WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'region', region, coalesce(sum(sales), 0)::DECIMAL(38,2), count(DISTINCT order_id)
  FROM flat_orders WHERE region IS NOT NULL GROUP BY region
"""
