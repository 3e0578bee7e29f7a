"""Pricing of raw till lines and the rule-based return propensity.

The pricing rules turn a till line (SKU, channel, units and raw override, promo
and margin factors) into a sales-fact line. The rates below are the documented
business rules of the pricing policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import clamp, col
from shelfwise.operators.dims import attach, bounded_dimension

# Pricing policy: list-price override band, channel discount rates, the cap on
# total discount and the band of the margin adjustment factor.
PRICE_MULTIPLIER_RANGE = (0.75, 1.35)
ONLINE_DISCOUNT_RATE = 0.08
STORE_DISCOUNT_RATE = 0.05
DISCOUNT_RATE_RANGE = (0.0, 0.45)
MARGIN_ADJUSTMENT_RANGE = (0.85, 1.20)

# Return propensity: base rate per channel, uplift for fashion categories, cap.
ONLINE_RETURN_RATE = 0.06
STORE_RETURN_RATE = 0.02
FASHION_CATEGORIES = ("Apparel", "Footwear")
FASHION_RETURN_UPLIFT = 0.02
RETURN_PROPENSITY_RANGE = (0.0, 0.20)


def round_numpy(c: Column, places: int) -> Column:
    """Round a double like NumPy: half to even on the scaled value."""
    scale = F.lit(10.0**places)
    return F.rint(c * scale) / scale


def return_propensity(channel: str | Column, category: str | Column) -> Column:
    """(0.06 Online, else 0.02) + 0.02 for Apparel or Footwear, clamped to [0, 0.20]."""
    base = F.when(col(channel) == "Online", F.lit(ONLINE_RETURN_RATE)).otherwise(F.lit(STORE_RETURN_RATE))
    uplift = F.when(col(category).isin(list(FASHION_CATEGORIES)), F.lit(FASHION_RETURN_UPLIFT)).otherwise(F.lit(0.0))
    return clamp(base + uplift, *RETURN_PROPENSITY_RANGE)


def missing_skus(lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Lines whose SKU is absent from the SKU dimension (an anti join)."""
    return lines.join(bounded_dimension(sku_dim.select("sku")), "sku", "left_anti")


def price_lines(lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Price till lines: gross, discount, net sales, margin, unit price, discount rate
    and return propensity. Money is rounded to cents only at the end.

    Callers must reject lines with unknown SKUs first (see :func:`missing_skus`);
    here an unknown SKU raises inside the task as a second guard."""
    dim = bounded_dimension(sku_dim.select(F.col("sku").alias("dim_sku"), "base_price", "base_margin_rate", "category"))
    j = lines.join(dim, lines["sku"] == dim["dim_sku"], "left")
    line_id = F.when(F.col("dim_sku").isNull(), F.raise_error(F.concat(F.lit("unknown SKU "), F.col("sku")))
                     ).otherwise(F.col("line_id"))
    m = clamp(F.col("price_multiplier"), *PRICE_MULTIPLIER_RANGE)
    gross = F.col("base_price").cast("double") * m * F.col("units")
    base_rate = F.when(F.col("channel") == "Online", F.lit(ONLINE_DISCOUNT_RATE)).otherwise(F.lit(STORE_DISCOUNT_RATE))
    rate = clamp(base_rate + F.coalesce(F.col("promo_rate"), F.lit(0.0)), *DISCOUNT_RATE_RANGE)
    discount = gross * rate
    net = gross - discount
    margin = net * F.col("base_margin_rate").cast("double") * clamp(F.col("margin_adjustment"), *MARGIN_ADJUSTMENT_RANGE)
    priced = j.select(
        line_id.alias("line_id"), "order_date", "order_id", "sku", "store", "channel", "units", "category",
        round_numpy(net, 2).alias("sales"), round_numpy(discount, 2).alias("discount_amt"),
        round_numpy(margin, 2).alias("gross_margin_amt"))
    gross_r = F.col("sales") + F.col("discount_amt")
    return priced.select(
        "line_id", "order_date", "order_id", "sku", "store", "channel", "units", "sales", "discount_amt",
        "gross_margin_amt",
        F.when(F.col("units") != 0, round_numpy(gross_r / F.col("units"), 2)).alias("unit_price"),
        F.when(gross_r > 0, round_numpy(F.col("discount_amt") / gross_r, 4)).otherwise(F.lit(0.0)).alias("discount_rate"),
        return_propensity("channel", "category").alias("return_propensity"))


PRICE_ORDER_LINES_SQL = """
WITH j AS (
    SELECT p.*, d.base_price, d.base_margin_rate, d.category,
           d.base_price::DOUBLE * least(greatest(p.price_multiplier, 0.75), 1.35) * p.units AS gross,
           least(greatest(CASE WHEN p.channel = 'Online' THEN 0.08 ELSE 0.05 END + coalesce(p.promo_rate, 0.0), 0.0), 0.45) AS rate
    FROM pos_lines p JOIN sku_dim d ON p.sku = d.sku),
r AS (
    SELECT *, round_even((gross - gross * rate) * 100, 0) / 100 AS sales,
           round_even(gross * rate * 100, 0) / 100 AS discount_amt,
           round_even((gross - gross * rate) * base_margin_rate::DOUBLE
                      * least(greatest(margin_adjustment, 0.85), 1.20) * 100, 0) / 100 AS gross_margin_amt
    FROM j)
SELECT line_id, order_date, order_id, sku, store, channel, units, sales, discount_amt, gross_margin_amt,
       CASE WHEN units <> 0 THEN round_even((sales + discount_amt) / units * 100, 0) / 100 END AS unit_price,
       CASE WHEN sales + discount_amt > 0 THEN round_even(discount_amt / (sales + discount_amt) * 10000, 0) / 10000
            ELSE 0.0 END AS discount_rate,
       least(greatest(CASE WHEN channel = 'Online' THEN 0.06 ELSE 0.02 END
                      + CASE WHEN category IN ('Apparel', 'Footwear') THEN 0.02 ELSE 0.0 END, 0.0), 0.20) AS return_propensity
FROM r
"""


def pos_line_exceptions(lines: DataFrame) -> DataFrame:
    """Till lines with at least one pricing input outside the range its rule clamps to."""
    pm, ma, pr, ch = (F.col(c) for c in ("price_multiplier", "margin_adjustment", "promo_rate", "channel"))
    flags = lines.select(
        "line_id",
        (pm.isNull() | (pm < PRICE_MULTIPLIER_RANGE[0]) | (pm > PRICE_MULTIPLIER_RANGE[1])).alias("price_out"),
        (ma.isNull() | (ma < MARGIN_ADJUSTMENT_RANGE[0]) | (ma > MARGIN_ADJUSTMENT_RANGE[1])).alias("margin_out"),
        (pr.isNull() | (pr < DISCOUNT_RATE_RANGE[0]) | (pr > DISCOUNT_RATE_RANGE[1])).alias("promo_out"),
        (ch.isNull() | ~ch.isin("Store", "Online")).alias("channel_out"))
    return flags.where(F.col("price_out") | F.col("margin_out") | F.col("promo_out") | F.col("channel_out"))


POS_LINE_EXCEPTIONS_SQL = """
SELECT * FROM (
    SELECT line_id,
           (price_multiplier IS NULL OR price_multiplier < 0.75 OR price_multiplier > 1.35) AS price_out,
           (margin_adjustment IS NULL OR margin_adjustment < 0.85 OR margin_adjustment > 1.20) AS margin_out,
           (promo_rate IS NULL OR promo_rate < 0 OR promo_rate > 0.45) AS promo_out,
           (channel IS NULL OR channel NOT IN ('Store', 'Online')) AS channel_out
    FROM pos_lines)
WHERE price_out OR margin_out OR promo_out OR channel_out
"""


def return_rate_vs_propensity(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Actual return rate beside the mean rule propensity per (channel, category)."""
    lines = attach(sales.where(F.col("channel").isNotNull()).select("sku", "channel", "return_flag"),
                   sku_dim, "sku", ["category"], "inner")
    agg = lines.groupBy("channel", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("return_flag") == 1).cast("long").alias("returns"),
        F.avg(return_propensity("channel", "category")).alias("expected_rate"))
    return agg.select("channel", "category", "lines", "returns",
                      (F.col("returns") / F.col("lines")).alias("return_rate"), "expected_rate")


RETURN_RATE_VS_PROPENSITY_SQL = """
SELECT f.channel, d.category, count(*)::BIGINT AS lines, count(*) FILTER (WHERE f.return_flag = 1)::BIGINT AS returns,
       (count(*) FILTER (WHERE f.return_flag = 1))::DOUBLE / count(*) AS return_rate,
       avg(least(greatest(CASE WHEN f.channel = 'Online' THEN 0.06 ELSE 0.02 END
                 + CASE WHEN d.category IN ('Apparel', 'Footwear') THEN 0.02 ELSE 0.0 END, 0.0), 0.20)) AS expected_rate
FROM fact_sales f JOIN sku_dim d ON f.sku = d.sku WHERE f.channel IS NOT NULL GROUP BY 1, 2
"""
