"""Hand-computed cases on small tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.calendar import calendar_dim
from shelfwise.operators import inventory, measures, revenue, sales
from shelfwise.sources.tables import SCHEMAS, Star, read_table

D = dt.date


def sales_rows(spark, rows):
    """Sales lines from (order_date, order_id, sku, store, channel, units, sales, discount, margin)."""
    full = [(d, oid, sku, store, ch, u, None if s is None else Decimal(str(s)), Decimal(str(disc)),
             Decimal(str(m)), 0, None, None, dt.datetime(2024, 1, 1, 12)) for d, oid, sku, store, ch, u, s, disc, m in rows]
    return spark.createDataFrame(full, SCHEMAS["fact_sales"])


def sku_rows(spark, rows):
    return spark.createDataFrame([(s, c, b, Decimal("10.00"), Decimal("0.3000"), s) for s, c, b in rows],
                                 SCHEMAS["sku_dim"])


def store_rows(spark, rows):
    return spark.createDataFrame([(s, r, s, None) for s, r in rows], SCHEMAS["store_dim"])


def snap_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stock_snapshots"])


def test_kpi_summary_example(spark):
    rows = [(D(2024, 1, 1), "A", "S1", "T1", "Store", 1, 90, 10, 9),
            (D(2024, 1, 1), "A", "S2", "T1", "Store", 1, 180, 20, 18),
            (D(2024, 1, 2), "B", "S1", "T1", "Online", 1, 95, 5, 9),
            (D(2024, 1, 3), "C", "S1", "T1", "Store", 1, 720, 80, 72),
            (D(2024, 1, 4), "D", "S1", "T1", "Store", 1, 15, 0, 1)]
    r = sales.kpi_summary(sales_rows(spark, rows)).first()
    assert r.sales == Decimal("1100.00") and r.orders == 4 and r.markdown == Decimal("115.00")
    assert r.markdown_rate == 0.0947 and r.aov == 275.0 and r.units == 5


def test_kpi_summary_empty_gives_zeros(spark):
    r = sales.kpi_summary(sales_rows(spark, [])).first()
    assert (r.sales, r.orders, r.units, r.gm_pct, r.markdown_rate, r.aov) == (0, 0, 0, 0.0, 0.0, 0.0)


def test_avg_weekly_units_example(spark):
    rows = [(D(2024, 1, 1), "A", "S", "T", "Store", 2, 1, 0, 0), (D(2024, 1, 3), "B", "S", "T", "Store", 4, 1, 0, 0),
            (D(2024, 1, 7), "C", "S", "T", "Store", 1, 1, 0, 0), (D(2024, 1, 22), "D", "S", "T", "Store", 8, 1, 0, 0),
            (D(2024, 1, 29), "E", "S", "T", "Store", 2, 1, 0, 0)]
    r = sales.avg_weekly_units(sales_rows(spark, rows)).first()
    assert r.avg_weekly_units == pytest.approx(17 / 3)


def test_weekly_trend_sums_to_total_and_sunday_belongs_to_monday(spark):
    rows = [(D(2024, 1, 7), "A", "S", "T", "Store", 1, 10, 0, 0), (D(2024, 1, 8), "B", "S", "T", "Store", 1, 5, 0, 0),
            (D(2024, 1, 8), "B", "S", "T", "Store", 1, None, 0, 0)]
    out = sales.weekly_sales_trend(sales_rows(spark, rows)).collect()
    assert [(r.week_start, r.sales) for r in out] == [(D(2024, 1, 1), Decimal("10.00")), (D(2024, 1, 8), Decimal("5.00"))]


def test_top_movers_ties_take_lowest_keys(spark):
    rows = [(D(2024, 1, 1), f"O{i}", f"SKU-{i:02d}", "T", "Store", 1, 50, 0, 0) for i in range(11, 0, -1)]
    out = sales.top_movers(sales_rows(spark, rows)).collect()
    assert [r.sku for r in out] == [f"SKU-{i:02d}" for i in range(1, 11)]
    assert [r.rank for r in out] == list(range(1, 11))


def test_inventory_views_example(spark):
    snaps = snap_rows(spark, [(D(2024, 1, 31), "S1", "T1", 12), (D(2024, 1, 31), "S2", "T1", 30),
                              (D(2024, 1, 30), "S3", "T1", 99)])
    sl = sales_rows(spark, [(D(2024, 1, 31), "A", "S1", "T1", "Store", 4, 40, 0, 0),
                            (D(2024, 1, 31), "B", "S3", "T1", "Store", 9, 40, 0, 0)])
    skus = sku_rows(spark, [("S1", "Home", "b"), ("S2", "Home", "b"), ("S3", "Home", "b")])
    stores = store_rows(spark, [("T1", "West")])
    pos = inventory.inventory_position(snaps, sl, skus, stores)
    got = {r.sku: (r.sell_through, r.weeks_of_supply) for r in pos.collect()}
    assert got == {"S1": (0.25, 12.0), "S2": (0.0, 0.0)}
    cat = inventory.inventory_by_category(pos).first()
    assert (cat.on_hand_units, cat.units_28d, cat.sell_through, cat.weeks_of_supply) == (42, 4, 0.125, 6.0)
    gov = inventory.governed_inventory_kpis(pos).first()
    assert gov.sell_through == pytest.approx(4 / 46) and gov.weeks_of_supply == 42.0


def test_dashboard_examples(spark):
    skus = sku_rows(spark, [("S1", "Home", "b")])
    stores = store_rows(spark, [("T1", "West")])
    sl = sales_rows(spark, [(D(2024, 1, 3), "A", "S1", "T1", "Online", 7, 1, 0, 0),
                            (D(2024, 1, 10), "B", "S1", "T1", "Online", 8, 1, 0, 0)])
    snaps = snap_rows(spark, [(D(2024, 1, 31), "S1", "T1", 20), (D(2024, 2, 1), "S1", "T1", 12),
                              (D(2024, 1, 5), "S1", "T1", 0)])
    star = Star(skus, stores, sl, snaps)
    awu = measures.dashboard_avg_weekly_units(star, D(2024, 1, 4), D(2024, 1, 28)).first()
    assert awu.avg_weekly_units == 7.5
    onhand = {(r.category, r.week_start): r.on_hand_units for r in measures.dashboard_on_hand(star).collect()}
    assert onhand[("Home", D(2024, 1, 29))] == 32
    two_days = Star(skus, stores, sl, snap_rows(spark, [(D(2024, 1, 31), "S1", "T1", 20), (D(2024, 1, 5), "S1", "T1", 0)]))
    st = measures.dashboard_stockout_days(two_days, D(2024, 1, 1), D(2024, 2, 1)).first()
    assert st.stockout_days == 31


def test_dashboard_sell_through_and_wos_examples(spark):
    skus = sku_rows(spark, [("S1", "Home", "b")])
    stores = store_rows(spark, [("T1", "West")])
    sl = sales_rows(spark, [(D(2024, 12, 2), "A", "S1", "T1", "Online", 5, 1, 0, 0),
                            (D(2024, 11, 28), "B", "S1", "T1", "Store", 10, 1, 0, 0)])
    snaps = snap_rows(spark, [(D(2024, 12, 3), "S1", "T1", 68)])
    star = Star(skus, stores, sl, snaps)
    st = {r.channel: r.sell_through for r in measures.dashboard_sell_through(star, D(2024, 12, 1), D(2024, 12, 31)).collect()}
    assert st == {"Online": pytest.approx(5 / 73)}
    wos = measures.dashboard_wos(star, D(2024, 12, 1), D(2024, 12, 31)).first()
    # touched weeks: 2024-11-25 (units 10) and 2024-12-02 (units 5) -> mean 7.5
    assert wos.avg_weekly_units == 7.5 and wos.weeks_of_supply == pytest.approx(68 / 7.5)


def test_calendar_examples(spark):
    sl = sales_rows(spark, [(D(2024, 1, 1), "A", "S", "T", "Store", 1, 1, 0, 0),
                            (D(2024, 12, 31), "B", "S", "T", "Store", 1, 1, 0, 0)])
    cal = {r.date: r for r in calendar_dim(sl).collect()}
    assert len(cal) == 366
    r = cal[D(2024, 2, 29)]
    assert (r.year, r.month, r.month_name, r.week_of_year, r.week_start, r.day_name) == (
        2024, 2, "Feb", 9, D(2024, 2, 26), "Thu")
    r = cal[D(2024, 12, 29)]
    assert (r.week_of_year, r.week_start, r.day_name) == (52, D(2024, 12, 23), "Sun")
    assert (cal[D(2024, 12, 30)].year, cal[D(2024, 12, 30)].week_of_year) == (2024, 1)


def test_line_profit_and_revenue_kpis(spark):
    # made-up orders; the customer name appears in two spellings
    orders = spark.createDataFrame(
        [("CA-1", D(2024, 1, 1), "Consumer", "West", "Technology", "Phones", "Standard", "Ann",
          Decimal("100.00"), 1, Decimal("0.2000"), Decimal("5.00")),
         ("CA-1", D(2024, 1, 1), "Consumer", "West", "Technology", "Phones", "Standard", "Ann",
          Decimal("100.00"), 1, Decimal("0.2000"), Decimal("5.00")),
         ("CA-2", D(2024, 1, 2), "Consumer", None, "Technology", "Phones", "Standard", "  ann ",
          Decimal("50.05"), 1, None, Decimal("-1.00"))], SCHEMAS["flat_orders"])
    lp = [r.est_profit for r in revenue.line_profit(orders).collect()]
    assert lp == [Decimal("9.00"), Decimal("9.00"), None]
    k = revenue.revenue_kpis(orders).first()
    assert (k.total_revenue, k.total_orders, k.avg_order_value) == (Decimal("250.05"), 2, 125.03)
    top = revenue.top_customers(orders).collect()
    assert [(r.customer, r.revenue, r.orders) for r in top] == [("ann", Decimal("250.05"), 2)]


def test_sales_driver_effects_add_up_to_the_change(spark, sf001):
    out = sales.sales_drivers(read_table(spark, sf001, "fact_sales"), read_table(spark, sf001, "sku_dim"))
    rows = out.where(F.col("sales_change").isNotNull()).collect()
    assert rows
    for r in rows:
        total = r.units_effect + r.price_mix_effect + r.discount_effect
        assert total == pytest.approx(r.sales_change, rel=1e-9, abs=1e-6)
    first_weeks = out.where(F.col("sales_change").isNull())
    assert first_weeks.where(F.col("units_effect").isNotNull()).count() == 0


def test_position_with_literal_as_of_dates(spark, sf001):
    snaps, fact = read_table(spark, sf001, "stock_snapshots"), read_table(spark, sf001, "fact_sales")
    skus, stores = read_table(spark, sf001, "sku_dim"), read_table(spark, sf001, "store_dim")
    as_of = snaps.agg(F.max("snapshot_date")).first()[0]
    last = fact.agg(F.max("order_date")).first()[0]
    a = inventory.inventory_position(snaps, fact, skus, stores)
    b = inventory.inventory_position(snaps, fact, skus, stores, as_of=as_of, last_order=last)
    assert sorted(a.collect()) == sorted(b.collect())
    earlier = inventory.inventory_position(snaps, fact, skus, stores, as_of=as_of - dt.timedelta(days=7))
    assert earlier.count() > 0
