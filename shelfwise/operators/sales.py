"""Sales-fact operators: headline KPIs at any grain, trends, rankings and drivers.

All measures are sums, distinct counts and guarded divisions over the sales
lines. Repeated lines count each time and returned lines stay in the figures.
Money stays decimal, so sums do not depend on partitioning; ratios are doubles.
Aggregates run partial-then-final, so a hot SKU or store is combined map-side
before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import (
    MONEY,
    RATE,
    money_sum0,
    month_start,
    ratio_or_zero,
    units_sum0,
    week_start,
)
from shelfwise.operators.dims import attach


# ---------------------------------------------------------------- helpers

def latest_value(df: DataFrame, column: str):
    """Maximum of one column as a Python value (one row comes back to the driver).

    Using the value as a literal lets later filters reach the Parquet scan.
    """
    return df.agg(F.max(column)).first()[0]


def kpi_aggregates() -> list[Column]:
    """The additive KPI aggregates and the exact distinct order count, in one aggregate."""
    return [
        money_sum0("sales").alias("sales"),
        F.count_distinct("order_id").alias("orders"),
        units_sum0("units").alias("units"),
        money_sum0("gross_margin_amt").alias("gross_margin"),
        money_sum0("discount_amt").alias("markdown"),
    ]


def kpi_ratios(*keys: str) -> list[Column]:
    """Final projection of the headline KPIs after :func:`kpi_aggregates`."""
    return [
        *[F.col(k) for k in keys],
        "sales",
        F.col("orders").cast("long").alias("orders"),
        "units",
        "gross_margin",
        F.round(ratio_or_zero("gross_margin", "sales"), 4).alias("gm_pct"),
        "markdown",
        F.round(ratio_or_zero("markdown", F.col("sales") + F.col("markdown")), 4).alias("markdown_rate"),
        F.round(ratio_or_zero("sales", "orders"), 2).alias("aov"),
    ]


def with_sku_attributes(sales: DataFrame, sku_dim: DataFrame, how: str = "left",
                        cols: Sequence[str] = ("category", "brand")) -> DataFrame:
    """Attach SKU attributes by exact key; the projected dimension is broadcast only
    behind an exact size check (see :mod:`shelfwise.operators.dims`)."""
    return attach(sales, sku_dim, "sku", cols, how)


def ranked_top(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First ``n`` rows in ``order`` with rank 1..n. The sort is a distributed
    top-k (``TakeOrderedAndProject``); only n rows reach the ranking window."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- headline KPIs

def kpi_summary(sales: DataFrame) -> DataFrame:
    """Sales, orders, units, gross margin, GM %, markdown, markdown rate and AOV."""
    return sales.agg(*kpi_aggregates()).select(*kpi_ratios())


KPI_MEASURES_SQL = """
    coalesce(sum(sales), 0)::DECIMAL(38,2) AS sales,
    count(DISTINCT order_id)::BIGINT AS orders,
    coalesce(sum(units), 0)::BIGINT AS units,
    coalesce(sum(gross_margin_amt), 0)::DECIMAL(38,2) AS gross_margin,
    coalesce(sum(discount_amt), 0)::DECIMAL(38,2) AS markdown"""

KPI_RATIOS_SQL = """
    sales, orders, units, gross_margin,
    CASE WHEN sales > 0 THEN round(gross_margin::DOUBLE / sales::DOUBLE, 4) ELSE 0.0 END AS gm_pct,
    markdown,
    CASE WHEN sales + markdown > 0 THEN round(markdown::DOUBLE / (sales + markdown)::DOUBLE, 4) ELSE 0.0 END AS markdown_rate,
    CASE WHEN orders > 0 THEN round(sales::DOUBLE / orders, 2) ELSE 0.0 END AS aov"""

KPI_SUMMARY_SQL = f"""
WITH a AS (SELECT {KPI_MEASURES_SQL} FROM fact_sales)
SELECT {KPI_RATIOS_SQL} FROM a
"""


def kpi_date_slice(sales: DataFrame, start: dt.date = dt.date(2024, 10, 1),
                   end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Headline KPIs over lines with ``start <= order_date <= end``; the date
    filter is a literal range, so it prunes Parquet row groups and partitions."""
    return kpi_summary(sales.where(F.col("order_date").between(F.lit(start), F.lit(end))))


KPI_DATE_SLICE_SQL = f"""
WITH a AS (SELECT {KPI_MEASURES_SQL} FROM fact_sales
           WHERE order_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31')
SELECT {KPI_RATIOS_SQL} FROM a
"""


def kpis_by_dimension(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Headline KPIs per category, brand, store and channel.

    The sums need one row per value and task. Only the distinct order count has to
    hold order ids, so it is an aggregate of its own, whose rows carry no sums; it is
    taken per value, never added across values.
    """
    lines = with_sku_attributes(
        sales.select("sku", "store", "channel", "order_id", "units", "sales", "gross_margin_amt", "discount_amt"),
        sku_dim)
    measures = dict(zip(kpi_aggregates_columns(), kpi_aggregates(), strict=True))
    orders = measures.pop("orders")
    sums = _by_value(lines, "units", "sales", "gross_margin_amt", "discount_amt").agg(*measures.values())
    counts = _by_value(lines.where(F.col("order_id").isNotNull()), "order_id").agg(orders)
    return (sums.join(counts, ["dimension", "value"], "left").fillna(0, ["orders"])
            .select(*kpi_ratios("dimension", "value")))


def _by_value(lines: DataFrame, *columns: str) -> GroupedData:
    """``columns`` of the lines, grouped by each value of category, brand, store and channel."""
    values = lines.unpivot(list(columns), ["category", "brand", "store", "channel"], "dimension", "value")
    return values.where(F.col("value").isNotNull()).groupBy("dimension", "value")


def kpi_aggregates_columns() -> list[str]:
    """Names of the columns :func:`kpi_aggregates` produces."""
    return ["sales", "orders", "units", "gross_margin", "markdown"]


KPIS_BY_DIMENSION_SQL = f"""
WITH lines AS (
    SELECT f.*, d.category, d.brand FROM fact_sales f LEFT JOIN sku_dim d ON f.sku = d.sku),
g AS (
    SELECT 'category' AS dimension, category AS value, {KPI_MEASURES_SQL} FROM lines WHERE category IS NOT NULL GROUP BY category
    UNION ALL SELECT 'brand', brand, {KPI_MEASURES_SQL} FROM lines WHERE brand IS NOT NULL GROUP BY brand
    UNION ALL SELECT 'store', store, {KPI_MEASURES_SQL} FROM lines WHERE store IS NOT NULL GROUP BY store
    UNION ALL SELECT 'channel', channel, {KPI_MEASURES_SQL} FROM lines WHERE channel IS NOT NULL GROUP BY channel)
SELECT dimension, value, {KPI_RATIOS_SQL} FROM g
"""


def monthly_kpis_by_region(sales: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Headline KPIs per store region and calendar month; lines without a region are left out."""
    lines = attach(sales, store_dim.where(F.col("region").isNotNull()), "store", ["region"], "inner")
    return (lines.groupBy("region", month_start("order_date").alias("month"))
            .agg(*kpi_aggregates()).select(*kpi_ratios("region", "month")))


MONTHLY_KPIS_BY_REGION_SQL = f"""
WITH g AS (
    SELECT s.region, date_trunc('month', f.order_date)::DATE AS month, {KPI_MEASURES_SQL}
    FROM fact_sales f JOIN store_dim s ON f.store = s.store
    WHERE s.region IS NOT NULL GROUP BY 1, 2)
SELECT region, month, {KPI_RATIOS_SQL} FROM g
"""


def kpis_at_grains(lines: DataFrame, grains: Sequence[Sequence[str]], where: Column | None = None) -> DataFrame:
    """Headline KPIs at several user-chosen grains in one pass.

    ``grains`` lists column sets (an empty set is the grand total); ``where`` is an
    optional filter applied before aggregating. Returns a ``grain`` label (the
    columns joined by '+', or 'total'), every grouping column (null where it is
    not part of the row's grain) and the KPI measures.
    """
    if where is not None:
        lines = lines.where(where)
    cols = sorted({c for g in grains for c in g})
    # The total is aggregated on its own, so that it has a row even without lines.
    total = lines.agg(*kpi_aggregates()).select(
        "*", *[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in cols], *[F.lit(1).alias(f"g_{c}") for c in cols])
    sets = [list(g) for g in grains if g]
    agg = total if not sets else lines.groupingSets(sets, *cols).agg(
        *kpi_aggregates(), *[F.grouping(c).cast("int").alias(f"g_{c}") for c in cols])
    if sets and len(sets) < len(grains):
        agg = agg.unionByName(total)
    label = None
    for g in grains:
        cond = F.lit(True)
        for c in cols:
            cond = cond & (F.col(f"g_{c}") == (0 if c in g else 1))
        name = "+".join(g) if g else "total"
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return agg.select(label.alias("grain"), *cols, *kpi_aggregates_columns()).select(*kpi_ratios("grain", *cols))


# ---------------------------------------------------------------- weekly measures and trends

def avg_weekly_units(sales: DataFrame) -> DataFrame:
    """Mean of weekly unit totals over the Monday weeks that have lines; 0.0 if none."""
    weekly = sales.groupBy(week_start("order_date").alias("week_start")).agg(units_sum0("units").alias("u"))
    return weekly.agg(F.coalesce(F.avg("u"), F.lit(0.0)).alias("avg_weekly_units"))


AVG_WEEKLY_UNITS_SQL = """
SELECT coalesce(avg(u), 0.0)::DOUBLE AS avg_weekly_units FROM (
    SELECT date_trunc('week', order_date)::DATE AS w, coalesce(sum(units), 0) AS u FROM fact_sales GROUP BY 1)
"""


def weekly_sales_trend(sales: DataFrame) -> DataFrame:
    """Net sales per Monday week, oldest first; weeks without lines are not filled."""
    return (sales.groupBy(week_start("order_date").alias("week_start"))
            .agg(money_sum0("sales").alias("sales")).orderBy("week_start"))


WEEKLY_SALES_TREND_SQL = """
SELECT date_trunc('week', order_date)::DATE AS week_start, coalesce(sum(sales), 0)::DECIMAL(38,2) AS sales
FROM fact_sales GROUP BY 1 ORDER BY 1
"""


def category_trend_slice(sales: DataFrame, sku_dim: DataFrame,
                         categories: Sequence[str] = ("Apparel", "Footwear")) -> DataFrame:
    """Weekly net sales and units per chosen category (exact match; unknown SKUs left out)."""
    dim = sku_dim.where(F.col("category").isin(list(categories))).select("sku", "category")
    lines = sales.select("sku", "order_date", "sales", "units").join(dim, "sku", "inner")
    return lines.groupBy("category", week_start("order_date").alias("week_start")).agg(
        money_sum0("sales").alias("sales"), units_sum0("units").alias("units"))


CATEGORY_TREND_SLICE_SQL = """
SELECT d.category, date_trunc('week', f.order_date)::DATE AS week_start,
       coalesce(sum(f.sales), 0)::DECIMAL(38,2) AS sales, coalesce(sum(f.units), 0)::BIGINT AS units
FROM fact_sales f JOIN sku_dim d ON f.sku = d.sku
WHERE d.category IN ('Apparel', 'Footwear') GROUP BY 1, 2
"""


def category_weekly_sales(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Net sales per (category, Monday week); unknown SKUs are left out."""
    lines = with_sku_attributes(sales.select("sku", "order_date", "sales"), sku_dim, "inner", ("category",))
    return lines.groupBy("category", week_start("order_date").alias("week_start")).agg(
        money_sum0("sales").alias("sales"))


def week_over_week_category_sales(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Weekly category sales beside the sales of the week seven days earlier.

    The previous week is found by an equi-join on (category, week - 7 days) of the
    small weekly aggregate, not by ``lag``, so a week with no lines is a gap."""
    cur = category_weekly_sales(sales, sku_dim)
    prev = cur.select("category", F.date_add("week_start", 7).alias("week_start"), F.col("sales").alias("prev_sales"))
    out = cur.join(prev, ["category", "week_start"], "left")
    change = (F.col("sales") - F.col("prev_sales")).cast(MONEY)
    return out.select(
        "category", "week_start", "sales", "prev_sales", change.alias("change"),
        F.try_divide((F.col("sales") - F.col("prev_sales")).cast("double"), F.col("prev_sales").cast("double"))
        .alias("pct_change"))


WEEK_OVER_WEEK_CATEGORY_SALES_SQL = """
WITH w AS (
    SELECT d.category, date_trunc('week', f.order_date)::DATE AS week_start, coalesce(sum(f.sales), 0)::DECIMAL(38,2) AS sales
    FROM fact_sales f JOIN sku_dim d ON f.sku = d.sku GROUP BY 1, 2)
SELECT c.category, c.week_start, c.sales, p.sales AS prev_sales, (c.sales - p.sales)::DECIMAL(38,2) AS change,
       CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL ELSE (c.sales - p.sales)::DOUBLE / p.sales::DOUBLE END AS pct_change
FROM w c LEFT JOIN w p ON c.category = p.category AND p.week_start = c.week_start - INTERVAL 7 DAY
"""


def sales_drivers(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Split each category's week-over-week change in net sales into effects.

    With units U, gross unit price G = (S + D) / U and discount rate d = D / (S + D):
    units effect (U1 - U0) G0 (1 - d0), price/mix effect U1 (G1 - G0)(1 - d0) and
    discount effect -U1 G1 (d1 - d0); the three add up to S1 - S0.
    """
    lines = with_sku_attributes(
        sales.select("sku", "order_date", "units", "sales", "discount_amt")
        .where(F.col("units").isNotNull() & F.col("sales").isNotNull() & F.col("discount_amt").isNotNull()),
        sku_dim, "inner", ("category",))
    wk = lines.groupBy("category", week_start("order_date").alias("week_start")).agg(
        F.sum("units").cast("double").alias("U"), F.sum("sales").cast("double").alias("S"),
        F.sum("discount_amt").cast("double").alias("D"))
    wk = wk.select("category", "week_start", "U", "S",
                   F.try_divide(F.col("S") + F.col("D"), F.col("U")).alias("G"),
                   F.try_divide(F.col("D"), F.col("S") + F.col("D")).alias("d"))
    prev = wk.select("category", F.date_add("week_start", 7).alias("week_start"),
                     *[F.col(c).alias(f"{c}0") for c in ("U", "S", "G", "d")])
    j = wk.join(prev, ["category", "week_start"], "left")
    u1, g1, d1 = F.col("U"), F.col("G"), F.col("d")
    u0, g0, d0 = F.col("U0"), F.col("G0"), F.col("d0")
    return j.select(
        "category", "week_start", F.col("S").alias("sales"),
        (F.col("S") - F.col("S0")).alias("sales_change"),
        ((u1 - u0) * g0 * (1 - d0)).alias("units_effect"),
        (u1 * (g1 - g0) * (1 - d0)).alias("price_mix_effect"),
        (-u1 * g1 * (d1 - d0)).alias("discount_effect"))


SALES_DRIVERS_SQL = """
WITH w AS (
    SELECT d.category, date_trunc('week', f.order_date)::DATE AS week_start,
           sum(f.units)::DOUBLE AS U, sum(f.sales)::DOUBLE AS S, sum(f.discount_amt)::DOUBLE AS D
    FROM fact_sales f JOIN sku_dim d ON f.sku = d.sku
    WHERE f.units IS NOT NULL AND f.sales IS NOT NULL AND f.discount_amt IS NOT NULL GROUP BY 1, 2),
x AS (SELECT *, CASE WHEN U <> 0 THEN (S + D) / U END AS G, CASE WHEN S + D <> 0 THEN D / (S + D) END AS dr FROM w)
SELECT c.category, c.week_start, c.S AS sales, c.S - p.S AS sales_change,
       (c.U - p.U) * p.G * (1 - p.dr) AS units_effect,
       c.U * (c.G - p.G) * (1 - p.dr) AS price_mix_effect,
       -c.U * c.G * (c.dr - p.dr) AS discount_effect
FROM x c LEFT JOIN x p ON c.category = p.category AND p.week_start = c.week_start - INTERVAL 7 DAY
"""


def _before(column: str, *keys: str) -> Column:
    """The value of ``column`` in the month before, null if that month has no row."""
    w = Window.partitionBy(*keys).orderBy("month")
    return F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag(column).over(w))


def price_mix_bridge(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Split each category's monthly change in net sales into volume, price, product mix and discount.

    Prices and discount rates are compared SKU by SKU, over SKUs sold in both months, so a shift to dearer
    products is no price change. The units effect values the change in units at last month's net price of the
    category. The mix effect is the rest, with new and dropped SKUs. The four add up to the change. Lines without
    sales, without units or without gross sales above zero are left out, as are unknown SKUs."""
    gross = F.col("sales") + F.col("discount_amt")
    skus = (sales.where((F.col("units") > 0) & (gross > 0))
            .groupBy("sku", month_start("order_date").alias("month"))
            .agg(F.sum("units").cast("double").alias("u"), F.sum("sales").cast("double").alias("s"),
                 F.sum("discount_amt").cast("double").alias("d")))
    skus = with_sku_attributes(skus, sku_dim, "inner", ("category",)).select(
        "category", "sku", "month", "u", "s", ((F.col("s") + F.col("d")) / F.col("u")).alias("price"),
        (F.col("d") / (F.col("s") + F.col("d"))).alias("rate"))
    skus = skus.withColumn("price0", _before("price", "sku")).withColumn("rate0", _before("rate", "sku"))
    months = skus.groupBy("category", "month").agg(
        F.sum("u").alias("u"), F.sum("s").alias("sales"),
        F.coalesce(F.sum(F.expr("u * (price - price0) * (1 - rate0)")), F.lit(0.0)).alias("price_effect"),
        F.coalesce(F.sum(F.expr("-u * price * (rate - rate0)")), F.lit(0.0)).alias("discount_effect"))
    months = months.withColumn("u0", _before("u", "category")).withColumn("sales0", _before("sales", "category"))
    change, units = F.col("sales") - F.col("sales0"), F.expr("(u - u0) * sales0 / u0")
    known = F.col("u0").isNotNull()
    return months.select(
        "category", "month", "sales", change.alias("sales_change"), units.alias("units_effect"),
        F.when(known, F.col("price_effect")).alias("price_effect"),
        (change - units - F.col("price_effect") - F.col("discount_effect")).alias("mix_effect"),
        F.when(known, F.col("discount_effect")).alias("discount_effect"))


PRICE_MIX_BRIDGE_SQL = """
WITH k AS (
    SELECT d.category, f.sku, date_trunc('month', f.order_date)::DATE AS month, sum(f.units)::DOUBLE AS u,
           sum(f.sales)::DOUBLE AS s, sum(f.sales + f.discount_amt)::DOUBLE AS g
    FROM fact_sales f JOIN sku_dim d ON f.sku = d.sku
    WHERE f.units > 0 AND f.sales + f.discount_amt > 0 GROUP BY 1, 2, 3),
e AS (
    SELECT c.category, c.month, sum(c.u) AS u, sum(c.s) AS s,
           coalesce(sum(c.u * (c.g / c.u - p.g / p.u) * (p.s / p.g)), 0) AS price_effect,
           coalesce(sum(c.g * (c.s / c.g - p.s / p.g)), 0) AS discount_effect
    FROM k c LEFT JOIN k p ON p.sku = c.sku AND p.month = (c.month - INTERVAL 1 MONTH)::DATE GROUP BY 1, 2)
SELECT c.category, c.month, c.s AS sales, c.s - p.s AS sales_change, (c.u - p.u) * p.s / p.u AS units_effect,
       CASE WHEN p.u IS NOT NULL THEN c.price_effect END AS price_effect,
       c.s - p.s - (c.u - p.u) * p.s / p.u - c.price_effect - c.discount_effect AS mix_effect,
       CASE WHEN p.u IS NOT NULL THEN c.discount_effect END AS discount_effect
FROM e c LEFT JOIN e p ON p.category = c.category AND p.month = (c.month - INTERVAL 1 MONTH)::DATE
"""


# ---------------------------------------------------------------- per-SKU rankings

def sku_performance(sales: DataFrame) -> DataFrame:
    """Sales, units, gross margin and markdown per SKU, including SKUs missing from the dimension."""
    return sales.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        money_sum0("sales").alias("sales"), units_sum0("units").alias("units"),
        money_sum0("gross_margin_amt").alias("gross_margin_amt"),
        money_sum0("discount_amt").alias("discount_amt"))


SKU_PERFORMANCE_SQL = """
SELECT sku, coalesce(sum(sales), 0)::DECIMAL(38,2) AS sales, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(gross_margin_amt), 0)::DECIMAL(38,2) AS gross_margin_amt,
       coalesce(sum(discount_amt), 0)::DECIMAL(38,2) AS discount_amt
FROM fact_sales WHERE sku IS NOT NULL GROUP BY sku
"""


def top_movers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with the highest total net sales (ties by SKU), ranked 1..n."""
    top = ranked_top(sku_performance(sales), n, [F.desc("sales"), F.asc("sku")])
    return top.select("rank", "sku", "sales", "units", "gross_margin_amt", "discount_amt")


TOP_MOVERS_SQL = f"""
SELECT row_number() OVER (ORDER BY sales DESC, sku)::INTEGER AS rank, sku, sales, units, gross_margin_amt, discount_amt
FROM ({SKU_PERFORMANCE_SQL}) ORDER BY rank LIMIT 10
"""


def top_skus_by_margin(sales: DataFrame, sku_dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with the highest gross margin, with sales, GM % and category."""
    per_sku = sales.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        money_sum0("gross_margin_amt").alias("gross_margin"), money_sum0("sales").alias("sales"))
    top = ranked_top(per_sku, n, [F.desc("gross_margin"), F.asc("sku")])
    return top.join(sku_dim.select("sku", "category"), "sku", "left").select(
        "rank", "sku", "category", "gross_margin", "sales",
        ratio_or_zero("gross_margin", "sales").alias("gm_pct")).orderBy("rank")


TOP_SKUS_BY_MARGIN_SQL = """
WITH p AS (
    SELECT sku, coalesce(sum(gross_margin_amt), 0)::DECIMAL(38,2) AS gross_margin,
           coalesce(sum(sales), 0)::DECIMAL(38,2) AS sales
    FROM fact_sales WHERE sku IS NOT NULL GROUP BY sku),
r AS (SELECT row_number() OVER (ORDER BY gross_margin DESC, sku)::INTEGER AS rank, * FROM p)
SELECT r.rank, r.sku, d.category, r.gross_margin, r.sales,
       CASE WHEN r.sales > 0 THEN r.gross_margin::DOUBLE / r.sales::DOUBLE ELSE 0.0 END AS gm_pct
FROM r LEFT JOIN sku_dim d ON r.sku = d.sku WHERE r.rank <= 10 ORDER BY r.rank
"""


def sales_change_movers(sales: DataFrame, n: int = 10) -> DataFrame:
    """SKUs whose net sales rose most from the prior 28 days to the latest 28 days."""
    last = latest_value(sales, "order_date")
    if last is None:
        return sales.sparkSession.createDataFrame(
            [], "rank int, sku string, recent_sales decimal(38,2), prior_sales decimal(38,2), change decimal(38,2)")
    recent_lo, prior_lo, prior_hi = last - dt.timedelta(days=27), last - dt.timedelta(days=55), last - dt.timedelta(days=28)
    d = F.col("order_date")
    span = sales.where(F.col("sku").isNotNull() & d.between(F.lit(prior_lo), F.lit(last)))
    per_sku = span.groupBy("sku").agg(
        money_sum0(F.when(d >= F.lit(recent_lo), F.col("sales"))).alias("recent_sales"),
        money_sum0(F.when(d <= F.lit(prior_hi), F.col("sales"))).alias("prior_sales"))
    per_sku = per_sku.withColumn("change", (F.col("recent_sales") - F.col("prior_sales")).cast(MONEY))
    top = ranked_top(per_sku, n, [F.desc("change"), F.asc("sku")])
    return top.select("rank", "sku", "recent_sales", "prior_sales", "change")


SALES_CHANGE_MOVERS_SQL = """
WITH l AS (SELECT max(order_date) AS last FROM fact_sales),
p AS (
    SELECT f.sku,
           coalesce(sum(f.sales) FILTER (WHERE f.order_date >= l.last - 27), 0)::DECIMAL(38,2) AS recent_sales,
           coalesce(sum(f.sales) FILTER (WHERE f.order_date <= l.last - 28), 0)::DECIMAL(38,2) AS prior_sales
    FROM fact_sales f, l WHERE f.sku IS NOT NULL AND f.order_date BETWEEN l.last - 55 AND l.last GROUP BY f.sku),
r AS (SELECT row_number() OVER (ORDER BY recent_sales - prior_sales DESC, sku)::INTEGER AS rank, sku,
             recent_sales, prior_sales, (recent_sales - prior_sales)::DECIMAL(38,2) AS change FROM p)
SELECT * FROM r WHERE rank <= 10 ORDER BY rank
"""


# ---------------------------------------------------------------- rollups

def brand_category_rollup(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Sales, units, margin and GM % per (category, brand), category subtotals and a total."""
    lines = with_sku_attributes(sales.select("sku", "sales", "units", "gross_margin_amt"), sku_dim, "inner")
    measures = (money_sum0("sales").alias("sales"), units_sum0("units").alias("units"),
                money_sum0("gross_margin_amt").alias("gross_margin"))
    # The total is aggregated on its own, so that it has a row even without lines.
    total = lines.agg(*measures).select(F.lit(None).cast("string").alias("category"),
                                        F.lit(None).cast("string").alias("brand"), "*", F.lit(3).cast("long").alias("gid"))
    agg = (lines.groupingSets([["category", "brand"], ["category"]], "category", "brand")
           .agg(*measures, F.grouping_id().alias("gid")).unionByName(total))
    grain = F.when(F.col("gid") == 0, "brand").when(F.col("gid") == 1, "category").otherwise("total")
    return agg.select(grain.alias("grain"), "category", "brand", "sales", "units", "gross_margin",
                      ratio_or_zero("gross_margin", "sales").alias("gm_pct"))


BRAND_CATEGORY_ROLLUP_SQL = """
WITH l AS (SELECT f.*, d.category, d.brand FROM fact_sales f JOIN sku_dim d ON f.sku = d.sku),
g AS (
    SELECT CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
           category, brand, coalesce(sum(sales), 0)::DECIMAL(38,2) AS sales, coalesce(sum(units), 0)::BIGINT AS units,
           coalesce(sum(gross_margin_amt), 0)::DECIMAL(38,2) AS gross_margin
    FROM l GROUP BY ROLLUP (category, brand))
SELECT *, CASE WHEN sales > 0 THEN gross_margin::DOUBLE / sales::DOUBLE ELSE 0.0 END AS gm_pct FROM g
"""


# ---------------------------------------------------------------- line-level derivations

def sales_price_fields(sales: DataFrame) -> DataFrame:
    """Pre-discount unit price and discount rate of each line from its net sales,
    discount and units, in decimal arithmetic rounded half away from zero."""
    gross = F.col("sales") + F.col("discount_amt")
    units = F.col("units")
    unit_price = F.when(units != 0, F.round(gross / units, 2))
    discount_rate = F.when(gross.isNull(), F.lit(None)).when(
        gross > 0, F.round(F.col("discount_amt") / gross, 4)).otherwise(F.lit(0))
    return sales.select(
        "order_id", "sku", "store", "order_date",
        unit_price.cast("decimal(18,2)").alias("unit_price"),
        discount_rate.try_cast(RATE).alias("discount_rate"))


SALES_PRICE_FIELDS_SQL = """
WITH c AS (SELECT *, ((sales + discount_amt) * 100)::HUGEINT AS g, (discount_amt * 100)::HUGEINT AS d FROM fact_sales)
SELECT order_id, sku, store, order_date,
       CASE WHEN units <> 0 THEN (sign(g) * sign(units) * ((2 * abs(g) + abs(units)) // (2 * abs(units))))::DECIMAL(18,0) / 100
       END::DECIMAL(18,2) AS unit_price,
       CASE WHEN g IS NULL THEN NULL
            WHEN g > 0 THEN (sign(d) * ((2 * abs(d) * 10000 + g) // (2 * g)))::DECIMAL(18,0) / 10000
            ELSE 0 END::DECIMAL(5,4) AS discount_rate
FROM c
"""


def price_realization_by_category(sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """List value realized before and after discounts per category, and promotion share."""
    complete = (F.col("units").isNotNull() & F.col("unit_price").isNotNull()
                & F.col("sales").isNotNull() & F.col("discount_amt").isNotNull())
    lines = with_sku_attributes(
        sales.select("sku", "units", "unit_price", "sales", "discount_amt", "discount_rate").where(complete),
        sku_dim, "inner", ("category",))
    agg = lines.groupBy("category").agg(
        money_sum0(F.col("unit_price") * F.col("units")).alias("list_value"),
        money_sum0(F.col("sales") + F.col("discount_amt")).alias("gross_sales"),
        money_sum0("sales").alias("net_sales"),
        F.count_if(F.col("discount_rate") > 0).alias("promo_lines"),
        F.count(F.lit(1)).alias("lines"))
    lv = F.col("list_value").cast("double")
    return agg.select(
        "category", "list_value", "gross_sales", "net_sales",
        F.when(lv > 0, F.col("gross_sales").cast("double") / lv).alias("price_realization"),
        F.when(lv > 0, F.col("net_sales").cast("double") / lv).alias("net_realization"),
        (F.col("promo_lines") / F.col("lines")).alias("promo_share"))


PRICE_REALIZATION_BY_CATEGORY_SQL = """
WITH g AS (
    SELECT d.category, coalesce(sum(f.unit_price * f.units), 0)::DECIMAL(38,2) AS list_value,
           coalesce(sum(f.sales + f.discount_amt), 0)::DECIMAL(38,2) AS gross_sales,
           coalesce(sum(f.sales), 0)::DECIMAL(38,2) AS net_sales,
           count(*) FILTER (WHERE f.discount_rate > 0) AS promo_lines, count(*) AS lines
    FROM fact_sales f JOIN sku_dim d ON f.sku = d.sku
    WHERE f.units IS NOT NULL AND f.unit_price IS NOT NULL AND f.sales IS NOT NULL AND f.discount_amt IS NOT NULL
    GROUP BY 1)
SELECT category, list_value, gross_sales, net_sales,
       CASE WHEN list_value > 0 THEN gross_sales::DOUBLE / list_value::DOUBLE END AS price_realization,
       CASE WHEN list_value > 0 THEN net_sales::DOUBLE / list_value::DOUBLE END AS net_realization,
       promo_lines::DOUBLE / lines AS promo_share
FROM g
"""


def enriched_sales_lines(sales: DataFrame, sku_dim: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Every sales line with calendar, SKU and store attributes (null where a key is unknown)."""
    lines = sales.select("order_date", "order_id", "sku", "store", "channel", "units", "sales")
    lines = with_sku_attributes(lines, sku_dim)
    lines = attach(lines, store_dim, "store", ["region"])
    return lines.select(
        "order_date", "order_id", "sku", "store", "channel", "units", "sales",
        week_start("order_date").alias("week_start"), F.month("order_date").alias("month"),
        "category", "brand", "region")


ENRICHED_SALES_LINES_SQL = """
SELECT f.order_date, f.order_id, f.sku, f.store, f.channel, f.units, f.sales,
       date_trunc('week', f.order_date)::DATE AS week_start, month(f.order_date)::INTEGER AS month,
       d.category, d.brand, s.region
FROM fact_sales f LEFT JOIN sku_dim d ON f.sku = d.sku LEFT JOIN store_dim s ON f.store = s.store
"""


# ---------------------------------------------------------------- movement feeds

def daily_units_sold(sales: DataFrame) -> DataFrame:
    """Units per (order_date, sku, store) over all channels."""
    keys = ["order_date", "sku", "store"]
    return (sales.where(F.col("order_date").isNotNull() & F.col("sku").isNotNull() & F.col("store").isNotNull())
            .groupBy(*keys).agg(units_sum0("units").alias("units_sold")))


DAILY_UNITS_SOLD_SQL = """
SELECT order_date, sku, store, coalesce(sum(units), 0)::BIGINT AS units_sold
FROM fact_sales WHERE order_date IS NOT NULL AND sku IS NOT NULL AND store IS NOT NULL GROUP BY 1, 2, 3
"""


def units_in_window(sales: DataFrame, last: dt.date | None, days: int = 28) -> DataFrame:
    """Units per (sku, store) over the ``days`` days ending at ``last``, both ends included."""
    if last is None:
        return sales.where(F.lit(False)).groupBy("sku", "store").agg(units_sum0("units").alias(f"units_{days}d"))
    lo = last - dt.timedelta(days=days - 1)
    return (sales.where(F.col("order_date").between(F.lit(lo), F.lit(last))
                        & F.col("sku").isNotNull() & F.col("store").isNotNull())
            .groupBy("sku", "store").agg(units_sum0("units").alias(f"units_{days}d")))


def units_28d(sales: DataFrame) -> DataFrame:
    """Units per SKU and store in the 28 days ending at the latest order date."""
    return units_in_window(sales, latest_value(sales, "order_date"))


UNITS_28D_SQL = """
SELECT sku, store, coalesce(sum(units), 0)::BIGINT AS units_28d
FROM fact_sales, (SELECT max(order_date) AS last FROM fact_sales) l
WHERE order_date BETWEEN l.last - 27 AND l.last AND sku IS NOT NULL AND store IS NOT NULL GROUP BY 1, 2
"""
