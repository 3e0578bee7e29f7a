"""A hand-computed star: five sales lines, seven snapshots, an unknown SKU and a cut week.

SKUs A and B are Apparel, C is Home and X is missing from the SKU dimension;
store s1 is West and s2 East; the calendar runs 2024-01-01 to 2024-02-01."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import inventory, measures, quality, sales
from shelfwise.sources.tables import SCHEMAS, Star

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    lines = [(D(2024, 1, 3), "o1", "A", "s1", "Store", 2, "90.00", "10.00", "27.00", 0),
             (D(2024, 1, 4), "o2", "A", "s1", "Online", 4, "180.00", "20.00", "54.00", 0),
             (D(2024, 1, 4), "o2", "C", "s1", "Online", 1, "95.00", "5.00", "19.00", 1),
             (D(2024, 1, 28), "o3", "C", "s2", "Store", 8, "720.00", "80.00", "144.00", 0),
             (D(2024, 1, 31), "o4", "X", "s2", "Store", 2, "15.00", "0.00", "9.00", 0)]
    fact = spark.createDataFrame(
        [(d, o, k, s, c, u, Decimal(a), Decimal(b), Decimal(m), r, None, None, dt.datetime(2024, 2, 1))
         for d, o, k, s, c, u, a, b, m, r in lines], SCHEMAS["fact_sales"])
    snaps = spark.createDataFrame([(D(2024, 1, 30), "A", "s1", 0), (D(2024, 1, 30), "B", "s1", 0),
                                   (D(2024, 1, 31), "A", "s1", 20), (D(2024, 2, 1), "A", "s1", 12),
                                   (D(2024, 2, 1), "B", "s1", 30), (D(2024, 2, 1), "C", "s2", 0),
                                   (D(2024, 2, 1), "X", "s2", 6)], SCHEMAS["stock_snapshots"])
    skus = spark.createDataFrame([(k, c, "b", Decimal("10.00"), Decimal("0.3000"), k)
                                  for k, c in (("A", "Apparel"), ("B", "Apparel"), ("C", "Home"))], SCHEMAS["sku_dim"])
    stores = spark.createDataFrame([("s1", "West", "one", None), ("s2", "East", "two", None)], SCHEMAS["store_dim"])
    return Star(skus, stores, fact, snaps)


def test_headline_kpis_and_weeks(star):
    k = sales.kpi_summary(star.fact_sales).first()
    assert (k.sales, k.orders, k.units, k.gross_margin, k.gm_pct, k.markdown, k.markdown_rate, k.aov) == (
        Decimal("1100.00"), 4, 17, Decimal("253.00"), 0.23, Decimal("115.00"), 0.0947, 275.0)
    weeks = [(r.week_start, r.sales) for r in sales.weekly_sales_trend(star.fact_sales).collect()]
    assert weeks == [(D(2024, 1, 1), Decimal("365.00")), (D(2024, 1, 22), Decimal("720.00")),
                     (D(2024, 1, 29), Decimal("15.00"))]
    assert sales.avg_weekly_units(star.fact_sales).first()[0] == pytest.approx(17 / 3)


def test_report_inventory_views(star):
    pos = inventory.inventory_position(star.stock_snapshots, star.fact_sales, star.sku_dim, star.store_dim)
    got = {(r.sku, r.store): (r.on_hand_units, r.units_28d, r.sell_through, r.weeks_of_supply) for r in pos.collect()}
    assert got == {("A", "s1"): (12, 4, 0.25, 12.0), ("B", "s1"): (30, 0, 0.0, 0.0),
                   ("C", "s2"): (0, 8, 1.0, 0.0), ("X", "s2"): (6, 2, 0.25, 12.0)}
    cat = {r.category: (r.on_hand_units, r.units_28d, r.sell_through, r.weeks_of_supply)
           for r in inventory.inventory_by_category(pos).collect()}
    assert cat == {"Home": (0, 8, 1.0, 0.0), "Apparel": (42, 4, 0.125, 6.0)}
    store = [(r.store, r.on_hand_units, r.units_28d, r.sell_through, r.weeks_of_supply)
             for r in inventory.inventory_by_store(pos).collect()]
    assert store == [("s2", 6, 10, 0.625, 6.0), ("s1", 42, 4, 0.125, 6.0)]
    gov = {r.category: r for r in inventory.governed_inventory_kpis(pos).collect()}
    assert gov["Apparel"].sell_through == pytest.approx(4 / 46) and gov["Apparel"].weeks_of_supply == 42.0


def test_stockout_days_report_and_dashboard(star):
    assert inventory.stockout_days(star.stock_snapshots).first()[0] == 1
    total = measures.dashboard_measures(star, ["stockout_days"], by=[], start=D(2024, 1, 1), end=D(2024, 2, 1))
    assert total.first().stockout_days == 30


def test_dashboard_totals(star):
    m = measures.dashboard_measures(star, ["units", "on_hand_units", "sell_through", "avg_weekly_units",
                                           "weeks_of_supply"], by=[], start=D(2024, 1, 1), end=D(2024, 2, 1)).first()
    assert (m.on_hand_units, m.sell_through) == (68, pytest.approx(0.2))
    assert m.weeks_of_supply == pytest.approx(12.0)
    online = measures.dashboard_measures(star, ["units", "on_hand_units", "sell_through"], by=[],
                                         filters={"channel": ["Online"]}).first()
    assert online.sell_through == pytest.approx(5 / 73)
    cut = measures.dashboard_measures(star, ["avg_weekly_units"], by=[], start=D(2024, 1, 4), end=D(2024, 1, 28))
    assert cut.first().avg_weekly_units == 7.5


def test_ledger_lost_sales_are_not_carried(spark):
    o = spark.createDataFrame([("A", "s1", D(2024, 1, 1), 5)], SCHEMAS["stock_openings"])
    r = spark.createDataFrame([(1, D(2024, 1, 3), "A", "s1", 10, dt.datetime(2024, 1, 3))], SCHEMAS["stock_receipts"])
    f = spark.createDataFrame(
        [(D(2024, 1, 1 + i), "o", "A", "s1", "Store", u, Decimal("1"), Decimal("0"), Decimal("0"), 0, None, None,
          dt.datetime(2024, 1, 5)) for i, u in enumerate((3, 4, 2, 1))], SCHEMAS["fact_sales"])
    got = [r.on_hand_units for r in inventory.inventory_ledger(o, r, f, D(2024, 1, 4)).orderBy("snapshot_date").collect()]
    assert got == [2, 0, 8, 7]


def test_validation_collects_every_error(spark, star):
    tables = {"sku_dim": star.sku_dim.drop("brand"), "store_dim": star.store_dim,
              "fact_sales": star.fact_sales.union(star.fact_sales.limit(1).selectExpr(
                  *[("-units AS units" if c == "units" else "-sales AS sales" if c == "sales" else c)
                    for c in star.fact_sales.columns])),
              "stock_snapshots": star.stock_snapshots.union(
                  star.stock_snapshots.limit(1).selectExpr("snapshot_date", "sku", "store", "-7 AS on_hand_units")),
              "calendar": spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 1))], "date date, week_start date"),
              "channel": spark.createDataFrame([("Store",)], "channel string")}
    errors = {(r.table_name, r.check_name): r.violations for r in quality.validate_tables(spark, tables).collect()}
    assert errors == {("sku_dim", "missing_columns"): 1, ("fact_sales", "negative_units"): 1,
                      ("fact_sales", "negative_sales"): 1, ("stock_snapshots", "negative_on_hand"): 1}


def test_empty_facts_give_zeros(spark):
    empty_sales = spark.createDataFrame([], SCHEMAS["fact_sales"])
    empty_snaps = spark.createDataFrame([], SCHEMAS["stock_snapshots"])
    k = sales.kpi_summary(empty_sales).first()
    assert (k.sales, k.orders, k.units, k.aov) == (0, 0, 0, 0.0)
    assert sales.avg_weekly_units(empty_sales).first()[0] == 0.0
    assert inventory.stockout_days(empty_snaps).first()[0] == 0
