"""Jobs over one small star whose results were worked out by hand.

It holds a repeated line, lines without order or sales, an unknown SKU and store,
a gap in the counts and a pair that was never counted on the last day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import jobs
from tests.rows import table


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def march(n: int) -> dt.date:
    return dt.date(2024, 3, n)


FEB12 = dt.date(2024, 2, 12)
SALES = [  # order date, order, SKU, store, channel, units, sales, returned, load date
    (march(4), "O1", "A", "T1", "Store", 5, "10.00", 0, march(5)),
    (march(4), "O1", "A", "T1", "Store", 5, "10.00", 0, march(5)),
    (march(11), "O2", "A", "T1", "Online", 1, "30.00", 1, march(13)),
    (march(12), None, "B", "T1", "Store", None, None, 0, march(13)),
    (FEB12, "O3", "B", "T2", "Store", 4, "8.00", 0, FEB12),
    (march(12), "O4", "X", "T9", "Store", 1, "5.00", 0, march(13)),
    (march(12), "O2", "C", "T1", "Store", 3, "0.00", 0, march(13)),
]
COUNTS = [(march(10), "A", "T1", 0), (march(10), "B", "T2", 5), (march(11), "B", "T2", 0), (march(12), "A", "T1", 1),
          (march(12), "A", "T1", 1), (march(12), "B", "T2", None)]
RECEIPTS = [(1, march(11), "A", "T1", 6), (1, march(11), "A", "T1", 6), (2, march(12), "A", "T1", 1),
            (3, march(12), "X", "T9", 2)]
ORDERS = [("1", "Tech", "West", "100.00", "0.1", "20.00"), ("1", "Tech", "West", "100.00", "0.1", "20.00"),
          ("2", "Tech", "East", "50.00", "0.3", "-5.00"), ("3", "Tech", None, "7.00", None, "1.00"),
          ("4", "Paper", "West", "0.00", "0", None)]


@pytest.fixture(scope="module")
def star_dir(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("star")
    noon = dt.time(12)
    tables = {
        "sku_dim": (("sku", "category"), [("A", "Home"), ("B", "Home"), ("C", "Toys")]),
        "store_dim": (("store", "region"), [("T1", "West"), ("T2", "East")]),
        "fact_sales": (("order_date", "order_id", "sku", "store", "channel", "units", "sales", "return_flag", "ingested_at"),
                       [(*r[:6], money(r[6]), r[7], dt.datetime.combine(r[8], noon)) for r in SALES]),
        "stock_snapshots": (("snapshot_date", "sku", "store", "on_hand_units"), COUNTS),
        "stock_openings": (("sku", "store", "opening_date", "opening_units"),
                           [("A", "T1", march(10), 20), ("B", "T2", march(10), 5)]),
        "stock_receipts": (("receipt_id", "receipt_date", "sku", "store", "received_units"), RECEIPTS),
        "flat_orders": (("order_id", "category", "region", "sales", "discount", "profit"),
                        [(*r[:3], *map(money, r[3:])) for r in ORDERS]),
    }
    for name, (columns, rows) in tables.items():
        table(spark, name, columns, rows).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


EXPECTED = {
    jobs.week_over_week_category_sales: [
        ("Home", FEB12, 8, None, None, None), ("Home", march(4), 20, None, None, None),
        ("Home", march(11), 30, 20, 10, 0.5), ("Toys", march(11), 0, None, None, None)],
    jobs.sales_change_movers: [(1, "A", 50, 0, 50), (2, "X", 5, 0, 5), (3, "C", 0, 0, 0), (4, "B", 0, 8, -8)],
    jobs.snapshot_gap_report: [("T1", march(11))],
    jobs.shrink_by_store: [("T1", "West", 1, 26, 2, 24, 24 / 26)],
    jobs.sku_store_scorecard: [("A", "T1", 50, 11, 3, 1, 2, 1.0, 1), ("B", "T2", 8, 4, 1, 0, 0, 5 / 3, 2)],
    jobs.receipts_by_store_week: [("T1", march(11), 2, 7, 1), ("T9", march(11), 1, 2, 1)],
    jobs.drill_across_region_channel: [
        ("West", "Store", 20, 13, 2, 13 / 15), ("West", "Online", 30, 1, 2, 1 / 3), ("East", "Store", 8, 4, 5, 4 / 9),
        (None, "Store", 5, 1, None, 1.0)],
    jobs.dashboard_orders_by_region: [
        ("West", march(1), 3, 50, 50 / 3), ("West", None, 3, 50, 50 / 3), ("East", dt.date(2024, 2, 1), 1, 8, 8.0),
        ("East", None, 1, 8, 8.0), (None, march(1), 1, 5, 5.0), (None, None, 1, 5, 5.0)],
    jobs.late_line_report: [(FEB12, 1, 0, 0, 0), (march(5), 2, 0, 1, 0), (march(13), 4, 1, 2, 30)],
    jobs.duplicate_row_report: [("fact_sales", 7, 6, 1), ("stock_snapshots", 6, 5, 1), ("stock_receipts", 4, 3, 1),
                                ("flat_orders", 5, 4, 1)],
    jobs.referential_integrity_check: [
        ("fact_sales", "sku", 1, 1, 0), ("fact_sales", "store", 1, 1, 0), ("stock_snapshots", "sku", 0, 0, 0),
        ("stock_snapshots", "store", 0, 0, 0), ("stock_receipts", "sku", 1, 1, 0), ("stock_receipts", "store", 1, 1, 0)],
    jobs.stockout_risk_pairs: [("A", "T1", "Home", "West", 2, 11, 2 / (11 / 4))],
    jobs.revenue_by_category_region: [("Tech", "West", 200, 1, 40, 0.8), ("Tech", "East", 50, 1, -5, 0.2),
                                      ("Paper", "West", 0, 1, 0, None)],
    jobs.discount_profit_bands: [(0.1, 2, 200, 40, 24, 0.2), (0.3, 1, 50, -5, 3, -0.1), (0, 1, 0, 0, 0, None)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_gives_the_worked_result(spark, star_dir, job):
    def plain(row):
        return tuple(round(float(v), 9) if isinstance(v, (int, float, Decimal)) else v for v in row)

    got = [plain(r) for r in job(spark, star_dir).collect()]
    assert sorted(got, key=repr) == sorted(map(plain, EXPECTED[job]), key=repr)
