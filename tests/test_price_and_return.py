"""Price apart from product mix, and the margin earned on stock, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import sales, stock_planning
from tests.rows import table

D = dt.date


def test_new_and_dropped_skus_are_mix_and_not_price(spark):
    rows = [(D(2024, 1, 5), "A", 10, "20.00", "0.00"), (D(2024, 1, 9), "B", 5, "20.00", "0.00"),
            (D(2024, 2, 1), "A", 4, "10.80", "1.20"), (D(2024, 2, 28), "A", 6, "16.20", "1.80"),
            (D(2024, 2, 3), "C", 5, "5.00", "0.00"), (D(2024, 2, 3), "X", 5, "5.00", "0.00"),
            (D(2024, 2, 3), "A", 9, None, "1.00"), (D(2024, 4, 1), "A", 1, "3.00", "0.00")]
    lines = table(spark, "fact_sales", ("order_date", "sku", "units", "sales", "discount_amt"),
                  [(d, sku, u, s and Decimal(s), Decimal(x)) for d, sku, u, s, x in rows])
    skus = table(spark, "sku_dim", ("sku", "category"), [(k, "Home") for k in "ABC"])
    january, february, april = (tuple(r)[2:] for r in sales.price_mix_bridge(lines, skus).orderBy("month").collect())
    assert january == (40.0, *[None] * 5) and april == (3.0, *[None] * 5)
    # sales, change, units, price, mix, discount
    assert february == pytest.approx((32.0, -8.0, 0.0, 10.0, -15.0, -3.0))


def test_margin_counts_only_where_the_sku_is_stocked(spark):
    stock = table(spark, "stock_snapshots", ("snapshot_date", "sku", "store", "on_hand_units"),
                  [(D(2024, 1, 1), "A", "s", 4), (D(2024, 1, 1), "A", "s", 4), (D(2024, 1, 2), "A", "s", 1),
                   (D(2024, 1, 3), "A", "s", None), (D(2024, 1, 1), "A", "t", 2), (D(2024, 1, 1), "X", "s", 2)])
    lines = table(spark, "fact_sales", ("sku", "store", "gross_margin_amt"),
                  [("A", "s", Decimal("5.00")), ("A", "s", Decimal("5.00")), ("A", "u", Decimal("99.00"))])
    skus = table(spark, "sku_dim", ("sku", "category", "base_price", "base_margin_rate"),
                 [("A", "Home", Decimal("10.00"), Decimal("0.5000"))])
    found = {r.sku: tuple(r)[1:] for r in stock_planning.margin_return_on_stock(stock, lines, skus).collect()}
    # Average stock 2.5 and 2 units at a cost of 5 each.
    assert found == {"A": ("Home", Decimal("10.00"), 22.5, pytest.approx(10 / 22.5)), "X": (None, Decimal("0.00"), None, None)}
