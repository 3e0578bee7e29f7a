"""Buying behaviour: SKUs bought together and customers who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import MONEY, money_sum0, month_start, normalize_name
from shelfwise.operators.revenue import CUSTOMER_KEY_SQL
from shelfwise.operators.sales import latest_value


# An order with more SKUs than this is paired in blocks of about so many, each block pair by itself.
BASKET = 1000


def basket_blocks(baskets: DataFrame) -> DataFrame:
    """``baskets`` (order_id, sku) with the blocks in which each SKU meets the others of its order.

    The SKUs of a large order are dealt into parts, and each pair of parts is a block
    (``low``, ``high``), so a placeholder order with very many SKUs is no single
    task's work. All others have one block."""
    large = (baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BASKET).alias("parts"))
             .where(F.col("parts") > 1))
    parts = F.coalesce("parts", F.lit(1))
    dealt = baskets.join(large, "order_id", "left").select(
        "order_id", "sku", F.pmod(F.xxhash64("sku"), parts).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
    return dealt.select("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                        "part", "sku")


def skus_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of SKUs that share an order, with how often they do and how that compares with chance.

    The join pairs the SKUs of one order at a time, so its output grows with the
    square of an order's SKUs, which is small, and not with how often a SKU sells.
    Large orders are paired in blocks."""
    baskets = sales.where(F.col("order_id").isNotNull()).select("order_id", "sku").distinct()
    orders = baskets.select("order_id").distinct().count()
    blocks = basket_blocks(baskets.where(F.col("sku").isNotNull()))
    first, second = (blocks.select("order_id", "low", "high", F.col("part").alias(f"part_{side}"),
                                   F.col("sku").alias(f"sku_{side}")) for side in "ab")
    # SKUs of the same part share several blocks and are paired in the part's own.
    once = (F.col("low") == F.col("high")) | (F.col("part_a") != F.col("part_b"))
    pairs = (first.join(second, ["order_id", "low", "high"]).where((F.col("sku_a") < F.col("sku_b")) & once)
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together")))
    holding = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(holding.select(F.col("sku").alias(f"sku_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"sku_{side}")
    together = F.col("orders_together")
    return pairs.select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("confidence_a"), (together / F.col("orders_b")).alias("confidence_b"),
        (together / F.col("orders_a") * orders / F.col("orders_b")).alias("lift"))


SKUS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku FROM fact_sales WHERE order_id IS NOT NULL),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS t FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku
      GROUP BY 1, 2)
SELECT sku_a, sku_b, t::BIGINT AS orders_together, a.n::BIGINT AS orders_a, c.n::BIGINT AS orders_b,
       t / a.n AS confidence_a, t / c.n AS confidence_b,
       t * (SELECT count(DISTINCT order_id) FROM b) / (a.n * c.n) AS lift
FROM p JOIN n a ON a.sku = sku_a JOIN n c ON c.sku = sku_b
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and month since then: customers, how many ordered, and their revenue.

    Orders are reduced to one row per customer and month before the first month is
    looked up. Every cohort has a row for each month through the latest order."""
    latest = latest_value(orders, "order_date")
    if latest is None:
        return orders.sparkSession.createDataFrame([], f"cohort_month date, months_since int, customers long, "
                                                       f"active_customers long, retention double, revenue {MONEY}")
    months = (orders.distinct().select(normalize_name("customer_name").alias("customer"),
                                       month_start("order_date").alias("month"), "sales")
              .where(F.col("customer").isNotNull() & F.col("month").isNotNull())
              .groupBy("customer", "month").agg(money_sum0("sales").alias("sales")))

    def since(month):
        return ((F.year(month) - F.year("cohort_month")) * 12 + F.month(month) - F.month("cohort_month")).cast("int")

    active = (months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
              .groupBy("cohort_month", since(F.col("month")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active"), money_sum0("sales").alias("sales")))
    # All customers of a cohort are active in its first month.
    cohorts = active.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active").alias("customers"),
        F.explode(F.sequence(F.lit(0), since(F.lit(latest)))).alias("months_since"))
    ordered = F.coalesce("active", F.lit(0)).cast("long")
    return cohorts.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "customers", ordered.alias("active_customers"),
        (ordered / F.col("customers")).alias("retention"),
        F.coalesce("sales", F.lit(0)).cast(MONEY).alias("revenue"))


CUSTOMER_RETENTION_SQL = f"""
WITH o AS (SELECT {CUSTOMER_KEY_SQL} AS customer, date_trunc('month', order_date)::DATE AS month, sales
           FROM (SELECT DISTINCT * FROM flat_orders)),
c AS (SELECT customer, min(month) AS cohort_month FROM o WHERE customer IS NOT NULL GROUP BY 1 HAVING min(month) IS NOT NULL),
n AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY 1),
g AS (SELECT n.*, m.month::DATE AS month
      FROM n, unnest(generate_series(n.cohort_month, (SELECT max(order_date) FROM flat_orders), INTERVAL 1 MONTH)) AS m(month))
SELECT g.cohort_month, date_diff('month', g.cohort_month, g.month)::INTEGER AS months_since, g.customers::BIGINT AS customers,
       count(DISTINCT x.customer)::BIGINT AS active_customers, count(DISTINCT x.customer) / g.customers AS retention,
       coalesce(sum(x.sales), 0)::DECIMAL(38,2) AS revenue
FROM g LEFT JOIN (SELECT o.*, c.cohort_month FROM o JOIN c USING (customer)) x
  ON x.cohort_month = g.cohort_month AND x.month = g.month
GROUP BY g.cohort_month, g.month, g.customers
"""
