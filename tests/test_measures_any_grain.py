"""The any-grain dashboard measure service agrees with each fixed dashboard view."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import measures, sales
from shelfwise.sources.tables import read_star
from tests.oracle import compare
from tests.rows import table


def rows(df, cols):
    return df.select(*cols).collect()


def test_sales_measures_by_category_channel(spark, odd):
    star = read_star(spark, odd)
    names = ["sales", "units", "orders", "aov", "gross_margin", "gm_pct", "markdown", "gross_sales", "markdown_rate"]
    cols = ["category", "channel", *names]
    got = measures.dashboard_measures(star, names, by=["category", "channel"])
    assert compare(rows(got, cols), rows(measures.dashboard_sales_measures(star), cols)) is None


def test_stock_and_weekly_measures(spark, odd):
    star = read_star(spark, odd)
    got = measures.dashboard_measures(star, ["on_hand_units", "weekly_units"], by=["category", "week_start"])
    want_on_hand = measures.dashboard_on_hand(star)
    cmp = got.where("on_hand_units IS NOT NULL").select("category", "week_start", "on_hand_units")
    assert compare(cmp.collect(), want_on_hand.collect()) is None
    weekly = got.where("weekly_units IS NOT NULL").select("category", "week_start", "weekly_units")
    assert compare(weekly.collect(), measures.dashboard_weekly_units(star).collect()) is None


def test_wos_and_stockout_days(spark, odd):
    star = read_star(spark, odd)
    start, end = dt.date(2024, 12, 1), dt.date(2024, 12, 31)
    got = measures.dashboard_measures(star, ["on_hand_units", "avg_weekly_units", "weeks_of_supply"],
                                      by=["category"], start=start, end=end)
    want = measures.dashboard_wos(star, start, end)
    cols = ["category", "on_hand_units", "avg_weekly_units", "weeks_of_supply"]
    got_rows = [r for r in rows(got, cols) if r.on_hand_units is not None or r.avg_weekly_units is not None]
    want_rows = [r for r in rows(want, cols) if r.on_hand_units is not None or r.avg_weekly_units is not None]
    assert compare(got_rows, want_rows) is None
    so = measures.dashboard_measures(star, ["stockout_days"], by=["store"], start=dt.date(2024, 1, 1),
                                     end=dt.date(2024, 12, 31))
    want_so = {r.store: r.stockout_days for r in measures.dashboard_stockout_days(star).collect()}
    got_so = {r.store: r.stockout_days for r in so.collect()}
    assert got_so == want_so


def test_channel_filter_does_not_filter_stock(spark, odd):
    star = read_star(spark, odd)
    all_ch = measures.dashboard_measures(star, ["on_hand_units"], by=["category"])
    online = measures.dashboard_measures(star, ["on_hand_units", "units"], by=["category"],
                                         filters={"channel": ["Online"]})
    a = {r.category: r.on_hand_units for r in all_ch.collect()}
    b = {r.category: r.on_hand_units for r in online.collect() if r.on_hand_units is not None}
    assert a == b


def test_kpis_at_grains_agree_with_single_grain_queries(spark, odd):
    star = read_star(spark, odd)
    lines = measures.sales_lines(star, ["category"])
    multi = sales.kpis_at_grains(lines, [["category"], ["channel"], []])
    cols = ["sales", "orders", "units", "gross_margin", "gm_pct", "markdown", "markdown_rate", "aov"]
    by_dim = sales.kpis_by_dimension(star.fact_sales, star.sku_dim)
    for dim in ("category", "channel"):
        got = multi.where((F.col("grain") == dim) & F.col(dim).isNotNull()).select(F.col(dim).alias("value"), *cols)
        want = by_dim.where(F.col("dimension") == dim).select("value", *cols)
        assert compare(got.collect(), want.collect()) is None
    total = multi.where(F.col("grain") == "total").select(*cols)
    assert compare(total.collect(), sales.kpi_summary(star.fact_sales).select(*cols).collect()) is None


def test_month_grain_stock_and_sales(spark, odd):
    star = read_star(spark, odd)
    got = measures.dashboard_measures(star, ["units", "on_hand_units"], by=["region", "month"])
    units = {(r.region, r.month): r.units for r in got.where(F.col("units").isNotNull()).collect()}
    want = (star.fact_sales.join(star.store_dim.select("store", "region"), "store", "left")
            .groupBy("region", F.trunc("order_date", "month").alias("month")).agg(F.sum("units").alias("u")))
    assert units == {(r.region, r.month): r.u for r in want.where(F.col("u").isNotNull()).collect()}
    stock = {(r.region, r.month): r.on_hand_units for r in got.where(F.col("on_hand_units").isNotNull()).collect()}
    want_stock = (star.stock_snapshots.join(star.store_dim.select("store", "region"), "store", "left")
                  .groupBy("region", F.trunc("snapshot_date", "month").alias("month"))
                  .agg(F.sum("on_hand_units").alias("h")))
    assert stock == {(r.region, r.month): r.h for r in want_stock.where(F.col("h").isNotNull()).collect()}


def test_kpis_by_dimension_hold_order_ids_without_the_sums(spark):
    lines = [("O1", "S1", "T1", "Store", 1, "2.00"), ("O1", "S1", "T1", "Store", 1, "2.00"), ("O1", "S2", "T2", None, 2, "4.00"),
             (None, "S2", "T3", "Online", 5, "1.00"), ("O2", "none", None, "Store", None, None)]
    columns = ["order_id", "sku", "store", "channel", "units", "sales"]
    facts = table(spark, "fact_sales", columns, [(*r[:5], r[5] and Decimal(r[5])) for r in lines])
    # S2 stands twice among the SKUs, so its lines count twice
    skus = table(spark, "sku_dim", ["sku", "category", "brand"], [("S1", "A", "X"), ("S2", "A", None), ("S2", "A", None)])
    df = sales.kpis_by_dimension(facts, skus)
    got = {(r.dimension, r.value): (r.orders, r.units, float(r.sales), r.aov) for r in df.collect()}
    assert got == {
        ("category", "A"): (1, 16, 14.0, 14.0), ("brand", "X"): (1, 2, 4.0, 4.0),
        ("store", "T1"): (1, 2, 4.0, 4.0), ("store", "T2"): (1, 4, 8.0, 8.0), ("store", "T3"): (0, 10, 2.0, 0.0),
        ("channel", "Store"): (2, 2, 4.0, 2.0), ("channel", "Online"): (0, 10, 2.0, 0.0)}
    plan = df._jdf.queryExecution().executedPlan().toString()
    by_order = [x for x in plan.splitlines() if re.search(r"Aggregate\(keys=\[[^]]*order_id", x)]
    assert by_order and not [x for x in by_order if "sum(" in x]
