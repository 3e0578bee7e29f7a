"""The stock ledger against a direct day-by-day evaluation of the recurrence."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import inventory
from shelfwise.sources.tables import SCHEMAS

D = dt.date


def brute_force(openings, receipts, sales, end):
    rec = defaultdict(int)
    seen = set()
    for rid, day, sku, store, units, _ in receipts:
        if rid in seen:
            continue
        seen.add(rid)
        rec[(sku, store, day)] += units
    sold = defaultdict(int)
    for row in sales:
        day, sku, store, units = row[0], row[2], row[3], row[5]
        sold[(sku, store, day)] += units or 0
    out, short = {}, defaultdict(lambda: [0, 0])
    for sku, store, start, opening in openings:
        h = opening
        day = start
        while day <= end:
            available = h + rec[(sku, store, day)] - sold[(sku, store, day)]
            if available < 0:
                week = day - dt.timedelta(days=day.weekday())
                short[(store, week)][0] += 1
                short[(store, week)][1] += -available
            h = max(available, 0)
            out[(day, sku, store)] = h
            day += dt.timedelta(days=1)
    return out, {k: tuple(v) for k, v in short.items()}


def test_ledger_matches_recurrence(spark):
    rng = random.Random(7)
    start, end = D(2024, 1, 1), D(2024, 3, 31)
    pairs = [(f"S{i}", f"T{j}") for i in range(4) for j in range(3)]
    openings = [(s, t, start + dt.timedelta(days=rng.choice([0, 0, 5])), rng.choice([-4, 0, 3, 20])) for s, t in pairs]
    receipts, rid = [], 0
    for s, t in pairs:
        for _ in range(8):
            rid += 1
            row = (rid, start + dt.timedelta(days=rng.randrange(100)), s, t, rng.randrange(1, 30),
                   dt.datetime(2024, 1, 1))
            receipts.append(row)
            if rng.random() < 0.2:
                receipts.append(row)  # the same receipt posted twice
    receipts.append((10_000, D(2024, 2, 1), "S9", "T9", 50, dt.datetime(2024, 1, 1)))  # pair without opening
    sales = []
    for _ in range(600):
        s, t = rng.choice(pairs + [("S9", "T9")])
        units = rng.choice([1, 2, 3, 5, 8, None])
        sales.append((start + dt.timedelta(days=rng.randrange(95)), "O", s, t, "Store", units, Decimal("1.00"),
                      Decimal("0"), Decimal("0"), 0, None, None, dt.datetime(2024, 1, 1)))
    o = spark.createDataFrame(openings, SCHEMAS["stock_openings"])
    r = spark.createDataFrame(receipts, SCHEMAS["stock_receipts"])
    f = spark.createDataFrame(sales, SCHEMAS["fact_sales"])
    got = {(x.snapshot_date, x.sku, x.store): x.on_hand_units
           for x in inventory.inventory_ledger(o, r, f, end).collect()}
    want, want_short = brute_force(openings, receipts, sales, end)
    assert got == want
    assert min(got.values()) >= 0
    assert any(v == 0 for v in got.values())
    short = {(x.store, x.week_start): (x.short_pair_days, x.short_units)
             for x in inventory.ledger_shortfall_by_store_week(o, r, f, end).collect()}
    assert short == want_short and short
    # Stock at one date, from months summed up once, without a row for each day.
    for date in (D(2024, 1, 1), D(2024, 1, 31), D(2024, 2, 17), end):
        months = inventory.movement_months(inventory.movement_days(o, r, f, date))
        stock = {(x.sku, x.store): x.on_hand_units for x in inventory.stock_after(o, months).collect()}
        assert stock == {(s, t): h for (day, s, t), h in want.items() if day == date}


def test_reconciliation_makes_no_row_for_a_day_without_movement(spark):
    tables = [spark.createDataFrame([], SCHEMAS[name]) for name in ("stock_openings", "stock_receipts", "fact_sales")]
    counts = spark.createDataFrame([(D(2024, 1, 3), "S1", "T1", 4)], SCHEMAS["stock_snapshots"])
    plan = inventory.stock_reconciliation(*tables, counts)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "explode" not in plan



def test_reconciliation_uses_ledger_on_latest_snapshot(spark):
    o = spark.createDataFrame([("S1", "T1", D(2024, 1, 1), 10)], SCHEMAS["stock_openings"])
    r = spark.createDataFrame([(1, D(2024, 1, 2), "S1", "T1", 5, dt.datetime(2024, 1, 2)),
                               (1, D(2024, 1, 2), "S1", "T1", 5, dt.datetime(2024, 1, 2))], SCHEMAS["stock_receipts"])
    f = spark.createDataFrame([(D(2024, 1, 1), "O", "S1", "T1", "Store", 12, Decimal("1"), Decimal("0"), Decimal("0"),
                                0, None, None, dt.datetime(2024, 1, 1)),
                               (D(2024, 1, 9), "O", "S1", "T1", "Store", 3, Decimal("1"), Decimal("0"), Decimal("0"),
                                0, None, None, dt.datetime(2024, 1, 9))], SCHEMAS["fact_sales"])
    s = spark.createDataFrame([(D(2024, 1, 3), "S1", "T1", 4)], SCHEMAS["stock_snapshots"])
    row = inventory.stock_reconciliation(o, r, f, s).first()
    # day 1: max(10 - 12, 0) = 0; day 2: 0 + 5 = 5; the sale on day 9 is after the snapshot date.
    assert (row.received_units, row.sold_units, row.book_units, row.counted_units, row.variance) == (5, 12, 5, 4, -1)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(opening=st.integers(-5, 20),
       moves=st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1, max_size=15))
def test_closed_form_equals_recurrence(spark, opening, moves):
    start = D(2024, 3, 1)
    days = [start + dt.timedelta(days=i) for i in range(len(moves))]
    o = spark.createDataFrame([("S", "T", start, opening)], SCHEMAS["stock_openings"])
    r = spark.createDataFrame([(i, d, "S", "T", q, dt.datetime(2024, 3, 1)) for i, (d, (q, _)) in enumerate(zip(days, moves))
                               if q], SCHEMAS["stock_receipts"])
    f = spark.createDataFrame([(d, "O", "S", "T", "Store", u, Decimal("1"), Decimal("0"), Decimal("0"), 0, None, None,
                                dt.datetime(2024, 3, 1)) for d, (_, u) in zip(days, moves) if u], SCHEMAS["fact_sales"])
    got = [x.on_hand_units for x in inventory.inventory_ledger(o, r, f, days[-1]).orderBy("snapshot_date").collect()]
    h, want = opening, []
    for q, u in moves:
        h = max(h + q - u, 0)
        want.append(h)
    assert got == want
