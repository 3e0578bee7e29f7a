"""Measures over whole weeks and calendar days when single weeks, months and days are chosen."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from shelfwise.operators import measures
from shelfwise.sources.tables import Star
from tests.rows import table

D = dt.date
FOUR = ["weekly_units", "avg_weekly_units", "weeks_of_supply", "stockout_days"]


def star_of(spark, sales, stock):
    """Sales (date, store, units) and stock (date, store, count) of one SKU."""
    stores = {row[1] for row in [*sales, *stock]}
    return Star(
        table(spark, "sku_dim", ["sku", "category"], [("A", "Home")]),
        table(spark, "store_dim", ["store", "region"], [(s, s[0]) for s in sorted(stores)]),
        table(spark, "fact_sales", ["order_date", "sku", "store", "units"], [(d, "A", s, u) for d, s, u in sales]),
        table(spark, "stock_snapshots", ["snapshot_date", "sku", "store", "on_hand_units"],
              [(d, "A", s, n) for d, s, n in stock]))


@pytest.fixture(scope="module")
def one_store(spark):
    """Five units in stock on each of 64 days; 10, 30 and 110 units sold in three weeks."""
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(64)]
    return star_of(spark, [(D(2024, 1, 3), "s1", 10), (D(2024, 2, 7), "s1", 30), (D(2024, 3, 4), "s1", 110)],
                   [(d, "s1", 5) for d in days])


@pytest.mark.parametrize("filters, want", [
    ({}, (150, 50.0, 320 / 50, None)),
    ({"week_start": [D(2024, 2, 5)]}, (30, 30.0, 35 / 30, None)),
    ({"month": [D(2024, 2, 1)]}, (150, 30.0, 145 / 30, None)),
    ({"month": ["2024-02-01", "2024-03-01"]}, (150, 70.0, 165 / 70, None)),
    ({"date": [D(2024, 2, 6), D(2024, 3, 4)]}, (150, 70.0, 10 / 70, None)),
    ({"week_start": [D(2024, 1, 8)]}, (None, None, None, None)),
])
def test_chosen_periods(one_store, filters, want):
    for by in ([], ["store"]):
        row = measures.dashboard_measures(one_store, FOUR, by=by, filters=filters).first()
        assert tuple(row[c] for c in FOUR) == pytest.approx(want)


def test_chosen_month_by_week(one_store):
    found = measures.dashboard_measures(one_store, FOUR, by=["month", "week_start"], filters={"month": [D(2024, 2, 1)]})
    averages = {(r.month, r.week_start): r.avg_weekly_units for r in found.collect() if r.avg_weekly_units}
    assert averages == {(D(2024, 2, 1), D(2024, 2, 5)): 30.0}


PERIOD = measures.DaySelection.period


@pytest.mark.parametrize("by", [[], ["store"], ["region", "month"], ["week_start"], ["store", "month", "week_start"]])
@pytest.mark.parametrize("filters", [
    {"month": [D(2024, 1, 1), D(2024, 3, 1)]}, {"week_start": [D(2024, 1, 29), D(2024, 2, 12)]},
    {"date": [D(2024, 1, 31), D(2024, 2, 1), D(2024, 3, 30)]}, {"month": [D(2024, 2, 1)], "store": ["a1", "b1"]}])
def test_against_days_counted_one_by_one(spark, by, filters):
    pick = random.Random(6)
    days = [D(2024, 1, 3) + dt.timedelta(days=k) for k in range(80)]
    stores = ["a1", "a2", "b1"]
    sales = [(pick.choice(days), pick.choice(stores), pick.randrange(1, 9)) for _ in range(60)]
    stock = [(d, s, pick.choice((0, 0, 3))) for d in days for s in stores if pick.random() < 0.8]
    start, end = days[2], days[-5]
    dates = {c: v for c, v in filters.items() if c in measures.DATE_ATTRS}
    chosen = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    chosen = [d for d in chosen if all(PERIOD(d, c) in v for c, v in dates.items())]
    names, periods = [c for c in by if c in ("store", "region")], [c for c in by if c in measures.DATE_ATTRS]
    inside = [s for s in stores if s in filters.get("store", stores)]

    def group(store):
        return tuple({"store": store, "region": store[0]}[c] for c in names)

    weekly, held = defaultdict(int), defaultdict(int)
    for d, s, units in sales:
        if s in inside:
            weekly[group(s), PERIOD(d, "week_start")] += units
    for d, s, count in stock:
        if s in inside:
            held[group(s), d] += count
    averages, empty = {}, {}
    for key in {group(s) for s in inside}:
        parts = defaultdict(list)
        for d in chosen:
            parts[tuple(PERIOD(d, c) for c in periods)].append(d)
        for part, its_days in parts.items():
            weeks = {PERIOD(d, "week_start") for d in its_days}
            sold = [weekly[key, w] for w in weeks if (key, w) in weekly]
            if sold:
                averages[key + part] = sum(sold) / len(sold)
            if missing := sum(held[key, d] == 0 for d in its_days):
                empty[key + part] = missing
    found = measures.dashboard_measures(star_of(spark, sales, stock), ["avg_weekly_units", "stockout_days"], [*names, *periods],
                                        start, end, filters).collect()
    keys = [tuple(r[c] for c in [*names, *periods]) for r in found]
    assert len(set(keys)) == len(keys)
    assert {k: r.avg_weekly_units for k, r in zip(keys, found, strict=True) if r.avg_weekly_units} == pytest.approx(averages)
    assert {k: r.stockout_days for k, r in zip(keys, found, strict=True) if r.stockout_days} == empty
