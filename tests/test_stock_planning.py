"""Stock planning, customer and star building jobs on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import customers, stock_planning
from shelfwise.plans import publish
from shelfwise.sources.editions import current
from shelfwise.sources.tables import read_table
from tests.rows import table


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def snapshots(spark, *rows):
    return table(spark, "stock_snapshots", ("snapshot_date", "sku", "store", "on_hand_units"), rows)


def openings(spark, *rows):
    return table(spark, "stock_openings", ("sku", "store", "opening_date", "opening_units"), rows)


def receipts(spark, *rows):
    return table(spark, "stock_receipts", ("receipt_id", "receipt_date", "sku", "store", "received_units"), rows)


def lines(spark, *rows):
    return table(spark, "fact_sales", ("order_date", "order_id", "sku", "store", "units", "sales"), rows)


def test_gaps_are_estimated_from_the_last_count(spark):
    counted = snapshots(spark, (day(3), "S", "T", 9), (day(3), "S", "T", 9), (day(4), "S", "T", None),
                        (day(6), "S", "T", -2), (day(8), "Other", "T", 1))
    moved = receipts(spark, (1, day(2), "S", "T", 4), (1, day(2), "S", "T", 4), (2, day(5), "S", "T", 3),
                     (3, day(8), "S", "T", 5))
    sold = lines(spark, (day(1), "O", "S", "T", 7, None), (day(4), "O", "S", "T", 10, None), (day(7), "O", "S", "T", 1, None))
    got = stock_planning.complete_stock_history(counted, openings(spark, ("S", "T", day(1), 5)), moved, sold)
    assert [(r.on_hand_units, r.estimated) for r in got.orderBy("snapshot_date").collect()] == [
        (0, True), (4, True), (9, False), (0, True), (3, True), (-2, False), (0, True), (5, True)]


def test_transfers_fill_every_need_from_the_largest_surplus(spark):
    stock = snapshots(spark, (day(1), "S", "A", 50), *[(day(2), "S", store, n) for store, n in
                                                       (("A", 10), ("B", 7), ("C", 0), ("D", 3), ("E", None), ("F", -1))],
                      (day(2), "NoSales", "A", 9))
    # Fair shares of the 20 units: A 0, B 0, C 12 and D 8.
    sold = lines(spark, (day(2), "O", "S", "C", 3, None), (day(2), "O", "S", "D", 2, None))
    got = stock_planning.stock_transfer_plan(stock, sold).collect()
    assert sorted(tuple(r) for r in got) == [("S", "A", "C", 10), ("S", "B", "C", 2), ("S", "B", "D", 5)]


def test_stock_consists_of_the_newest_arrivals(spark):
    stock = snapshots(spark, (day(9), "S", "T", 12), (day(9), "S", "T", 12), (day(9), "S", "U", 9), (day(9), "S", "V", 0))
    start = openings(spark, ("S", "T", day(1), 20), ("S", "U", day(1), 2), ("S", "V", day(1), 5))
    moved = receipts(spark, (1, day(8), "S", "T", 4), (1, day(8), "S", "T", 4), (2, day(5), "S", "T", 3),
                     (3, day(5), "S", "T", 2), (4, day(10), "S", "T", 50))
    got = {(r.store, r.received_on, r.age_days, r.units) for r in
           stock_planning.stock_age_by_receipt(stock, start, moved).collect()}
    assert got == {("T", day(8), 1, 4), ("T", day(5), 4, 5), ("T", day(1), 8, 3),
                   ("U", day(1), 8, 2), ("U", None, None, 7)}


def test_a_stockout_loses_the_usual_units_at_the_usual_price(spark):
    stock = snapshots(spark, (day(1), "S", "T", 5), (day(2), "S", "T", 5), (day(3), "S", "T", 0), (day(3), "S", "T", 0),
                      (day(4), "S", "T", None), (day(1), "Z", "T", 1))
    sold = lines(spark, (day(1), "O", "S", "T", 4, Decimal("8.00")), (day(2), "O", "S", "T", 2, Decimal("4.00")),
                 (day(3), "O", "S", "T", 1, None))
    dim = table(spark, "sku_dim", ("sku", "category"), [("S", "Home"), ("Z", "Toys"), ("Y", "Unused")])
    got = {tuple(r) for r in stock_planning.stockout_lost_sales(stock, sold, dim).collect()}
    assert got == {("Home", 1, 2.0, 4.0), ("Toys", 0, 0.0, 0.0)}


def test_skus_of_one_order_are_paired_once(spark):
    sold = lines(spark, *[(day(1), order, sku, "T", 1, None) for order, sku in
                          (("1", "A"), ("1", "B"), ("1", "B"), ("2", "A"), ("3", "C"), ("4", "B"), ("4", "A"),
                           (None, "A"), (None, "C"))])
    (pair,) = customers.skus_bought_together(sold).collect()
    assert tuple(pair)[:5] == ("A", "B", 2, 3, 2)
    assert (pair.confidence_a, pair.confidence_b, pair.lift) == pytest.approx((2 / 3, 1.0, 2 * 4 / (3 * 2)))


def test_retention_has_a_row_for_every_month(spark):
    rows = [("1", dt.date(2023, 12, 5), "Ann  Lee", "10.00"), ("1", dt.date(2023, 12, 5), "Ann  Lee", "10.00"),
            ("2", dt.date(2024, 2, 1), " ann lee", "5.00"), ("3", dt.date(2023, 12, 9), "Bo", "1.00"),
            ("4", dt.date(2024, 2, 2), "  ", "99.00")]
    orders = table(spark, "flat_orders", ("order_id", "order_date", "customer_name", "sales"),
                   [(*r[:3], Decimal(r[3])) for r in rows])
    got = [tuple(r)[1:] for r in customers.customer_retention(orders).orderBy("months_since").collect()]
    assert got == [(0, 2, 2, 1.0, Decimal("11.00")), (1, 2, 0, 0.0, Decimal("0.00")), (2, 2, 1, 0.5, Decimal("5.00"))]


def test_a_star_that_fails_leaves_the_earlier_one(spark, tmp_path):
    columns = ("line_id", "order_date", "order_id", "sku", "store", "channel", "units", "price_multiplier", "margin_adjustment")
    dim = table(spark, "sku_dim", ("sku", "category", "base_price", "base_margin_rate"),
                [("S", "Home", Decimal("10.00"), Decimal("0.5000"))])
    rest = (dim, table(spark, "store_dim", ("store", "region"), [("T", "West")]),
            openings(spark, ("S", "T", day(1), 5)), receipts(spark), str(tmp_path))

    def till(sku, units):
        return table(spark, "pos_lines", columns, [(1, day(1), "O", sku, "T", "Store", units, 1.0, 1.0)])

    first = publish.rebuild_star(till("S", 2), *rest).collect()
    assert [(r.category, r.sales, r.units, r.on_hand_units) for r in first] == [("Home", 19.0, 2, 3)]
    with pytest.raises(publish.ValidationFailed, match="negative_units"):
        publish.rebuild_star(till("S", -2), *rest)
    with pytest.raises(publish.UnknownSkuError):
        publish.rebuild_star(till("X", 2), *rest)
    assert read_table(spark, current(spark, str(tmp_path)), "fact_sales").first().units == 2


def test_csv_files_with_errors_are_all_reported_and_nothing_is_written(spark, tmp_path):
    files = {"DimSKU": "SKU,Category,Brand\nS,Home,B\n", "DimStore": "Store\nT\n", "DimDate": "Date\n2024-01-01\n",
             "DimChannel": "Channel\nStore\n", "FactInventorySnapshot": "SnapshotDate,SKU,Store,OnHandUnits\n2024-01-01,S,T,-1\n",
             "FactSales": "OrderDate,OrderID,SKU,Store,Channel,Units,Sales,DiscountAmt,GrossMarginAmt,ReturnFlag\n"
                          "2024-01-01,O,S,T,Store,-1,1.00,0.00,0.50,0\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(publish.ValidationFailed) as failed:
        publish.publish_report_figures(spark, str(tmp_path), str(tmp_path / "report"))
    for error in ("base_price", "region", "week_start", "negative_units=1", "negative_on_hand=1"):
        assert error in str(failed.value)
    assert not (tmp_path / "report").exists()
