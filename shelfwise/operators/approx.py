"""Approximate aggregates for large-scale dashboards.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): each
task builds a fixed-size sketch per group, so the shuffle carries sketches, not
order ids, and sketches of finer groups can be merged later. For small groups
the sketch keeps an exact list of hashed values, so rounding its estimate gives
the exact count there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import month_start, normalize_name
from shelfwise.operators.dims import attach

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative standard
# error (a 5% error is over six standard errors) in an 8 KiB sketch per group.
HLL_LG_K = 14


def approx_distinct(c, lg_k: int = HLL_LG_K):
    """Estimated distinct non-null values of ``c`` from an HLL sketch, rounded to a whole count."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))).cast("double")


def approx_distinct_orders_by_store_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct order ids per (store, month) having lines."""
    lines = sales.select("store", month_start("order_date").alias("month"), "order_id")
    return lines.groupBy("store", "month").agg(approx_distinct(F.col("order_id")).alias("approx_orders"))


def order_store_month_sketches(sales: DataFrame) -> DataFrame:
    """Per (store, month) HLL sketches of order ids, to be merged into coarser grains
    (for example with ``hll_union_agg``) without rescanning the lines."""
    lines = sales.select("store", month_start("order_date").alias("month"), "order_id")
    return lines.groupBy("store", "month").agg(F.hll_sketch_agg("order_id", HLL_LG_K).alias("orders_sketch"))


# Exact counts that the estimates approximate (for checking their error).
EXACT_ORDERS_BY_STORE_MONTH_SQL = """
SELECT store, date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_id)::DOUBLE AS approx_orders
FROM fact_sales GROUP BY 1, 2
"""


def approx_distinct_customers_by_segment(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers (name variants merged) per non-null segment."""
    named = orders.where(F.col("segment").isNotNull()).select("segment", normalize_name("customer_name").alias("c"))
    return named.groupBy("segment").agg(approx_distinct(F.col("c")).alias("approx_customers"))


EXACT_CUSTOMERS_BY_SEGMENT_SQL = """
SELECT segment, count(DISTINCT nullif(lower(trim(regexp_replace(customer_name, '\\s+', ' ', 'g'))), ''))::DOUBLE
       AS approx_customers
FROM flat_orders WHERE segment IS NOT NULL GROUP BY 1
"""


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value.

    Order values are exact sums per order id (partial aggregation before the
    shuffle); the quantiles come from a mergeable summary whose rank error is
    1/accuracy."""
    orders = (sales.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.sum("sales").alias("v")).where(F.col("v").isNotNull()))
    q = F.percentile_approx(F.col("v").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_skus(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``share`` of all lines with a SKU, with their line counts.

    Counts per SKU are combined map-side, so only one small row per SKU and task
    is shuffled; the threshold is compared with the total in the same plan."""
    per_sku = sales.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    total = per_sku.agg(F.sum("n").alias("total"))
    return (per_sku.join(total, F.col("n") >= F.lit(share) * F.col("total"), "inner")
            .select("sku", F.col("n").cast("double").alias("approx_lines")))


APPROX_HEAVY_HITTER_SKUS_SQL = """
WITH p AS (SELECT sku, count(*) AS n FROM fact_sales WHERE sku IS NOT NULL GROUP BY 1)
SELECT sku, n::DOUBLE AS approx_lines FROM p WHERE n >= 0.01 * (SELECT sum(n) FROM p)
"""


def approx_distinct_orders_by_region_month(sales: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Estimated distinct orders per (region, month), merged from per-store sketches.

    The store-month sketches are the only input of the merge: a coarser grain costs
    one small union per group instead of another pass over the order ids. Stores
    missing from the dimension (or without a region) form the null region."""
    sketches = order_store_month_sketches(sales)
    regions = attach(sketches, store_dim, "store", ["region"])
    return regions.groupBy("region", "month").agg(
        F.round(F.hll_sketch_estimate(F.hll_union_agg("orders_sketch"))).cast("double").alias("approx_orders"))
