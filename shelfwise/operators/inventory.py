"""Stock operators: latest position, sell-through, weeks of supply, stockouts and the ledger.

Two facts meet here, the daily stock snapshot and the sales lines. Each is
aggregated to one row per (sku, store) or per (sku, store, day) *before* they
are joined, so no join ever pairs raw rows of two facts, and a hot SKU is
collapsed by map-side partial aggregation before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import MONEY, money_sum0, month_start, ratio_or_zero, units_sum0, week_start
from shelfwise.operators.dims import attach, bounded_dimension
from shelfwise.operators.sales import daily_units_sold, latest_value, ranked_top, units_in_window

PAIR = ["sku", "store"]


# ---------------------------------------------------------------- as-of dates and the latest snapshot

def as_of_dates(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Latest snapshot date and latest order date, each found on its own fact."""
    a = snapshots.select(F.col("snapshot_date").alias("s"), F.lit(None).cast("date").alias("o"))
    b = sales.select(F.lit(None).cast("date").alias("s"), F.col("order_date").alias("o"))
    return a.unionByName(b).agg(F.max("s").alias("latest_snapshot_date"), F.max("o").alias("latest_order_date"))


AS_OF_DATES_SQL = """
SELECT (SELECT max(snapshot_date) FROM stock_snapshots) AS latest_snapshot_date,
       (SELECT max(order_date) FROM fact_sales) AS latest_order_date
"""


def at_date(snapshots: DataFrame, day: dt.date | None) -> DataFrame:
    """Snapshot rows of one date, given as a literal so the filter reaches the scan (none for ``None``)."""
    if day is None:
        return snapshots.where(F.lit(False))
    return snapshots.where(F.col("snapshot_date") == F.lit(day))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows dated on the table's latest snapshot date (not each pair's own latest)."""
    return at_date(snapshots, latest_value(snapshots, "snapshot_date"))


LATEST_SNAPSHOT_SQL = """
SELECT * FROM stock_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots)
"""


def on_hand_by_pair(snapshots: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Stock per (sku, store) on the latest snapshot date; repeated rows add up."""
    day = as_of if as_of is not None else latest_value(snapshots, "snapshot_date")
    return at_date(snapshots, day).groupBy(*PAIR).agg(units_sum0("on_hand_units").alias("on_hand_units"))


ON_HAND_BY_PAIR_SQL = """
SELECT sku, store, coalesce(sum(on_hand_units), 0)::BIGINT AS on_hand_units FROM stock_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- stockout days on snapshot dates

def daily_stock(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """Total stock per group and snapshot date; an all-null day totals 0."""
    return snapshots.groupBy(*keys, "snapshot_date").agg(units_sum0("on_hand_units").alias("total"))


def stockout_days_by(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the number of its snapshot dates whose total stock is exactly 0."""
    return daily_stock(snapshots, keys).groupBy(*keys).agg(
        F.count_if(F.col("total") == 0).cast("long").alias("stockout_days"))


def stockout_days(snapshots: DataFrame) -> DataFrame:
    """Number of snapshot dates whose total stock over all SKUs and stores is 0."""
    per_day = daily_stock(snapshots, [])
    return per_day.agg(F.count_if(F.col("total") == 0).cast("long").alias("stockout_days"))


STOCKOUT_DAYS_SQL = """
SELECT count(*) FILTER (WHERE t = 0)::BIGINT AS stockout_days
FROM (SELECT snapshot_date, coalesce(sum(on_hand_units), 0) AS t FROM stock_snapshots GROUP BY 1)
"""


def stockout_days_by_store(snapshots: DataFrame) -> DataFrame:
    """Per store as written in the snapshots, its snapshot dates with zero total stock."""
    return stockout_days_by(snapshots, ["store"])


STOCKOUT_DAYS_BY_STORE_SQL = """
SELECT store, count(*) FILTER (WHERE t = 0)::BIGINT AS stockout_days
FROM (SELECT store, snapshot_date, coalesce(sum(on_hand_units), 0) AS t FROM stock_snapshots GROUP BY 1, 2) GROUP BY 1
"""


def stockout_days_by_pair(snapshots: DataFrame) -> DataFrame:
    """Per (sku, store), its snapshot dates with zero total stock."""
    return stockout_days_by(snapshots, PAIR)


STOCKOUT_DAYS_BY_PAIR_SQL = """
SELECT sku, store, count(*) FILTER (WHERE t = 0)::BIGINT AS stockout_days
FROM (SELECT sku, store, snapshot_date, coalesce(sum(on_hand_units), 0) AS t FROM stock_snapshots GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""


def stockout_days_by_category(snapshots: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per category, snapshot dates on which the category's total stock is 0.

    Snapshots are first reduced to one row per (sku, day); only then do they meet
    the SKU dimension, so the join carries days x SKUs rather than raw rows."""
    per_sku_day = snapshots.groupBy("sku", "snapshot_date").agg(F.sum("on_hand_units").alias("u"))
    cat = attach(per_sku_day, sku_dim.where(F.col("category").isNotNull()), "sku", ["category"], "inner")
    per_day = cat.groupBy("category", "snapshot_date").agg(units_sum0("u").alias("total"))
    return per_day.groupBy("category").agg(F.count_if(F.col("total") == 0).cast("long").alias("stockout_days"))


STOCKOUT_DAYS_BY_CATEGORY_SQL = """
SELECT category, count(*) FILTER (WHERE t = 0)::BIGINT AS stockout_days
FROM (SELECT d.category, s.snapshot_date, coalesce(sum(s.on_hand_units), 0) AS t
      FROM stock_snapshots s JOIN sku_dim d ON s.sku = d.sku WHERE d.category IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""


# ---------------------------------------------------------------- inventory position (report definitions)

def inventory_position(snapshots: DataFrame, sales: DataFrame, sku_dim: DataFrame,
                       store_dim: DataFrame, window_days: int = 28, as_of: dt.date | None = None,
                       last_order: dt.date | None = None) -> DataFrame:
    """Per latest-snapshot pair: stock, 28-day units, attributes, run rate, sell-through, WOS.

    Both facts are reduced to one row per pair before the join; pairs that sold but
    have no snapshot row on the latest date are dropped (left join from stock).
    ``as_of`` (snapshot date) and ``last_order`` (end of the sales window) default
    to the latest date of each fact; a scheduled run that knows them passes them
    as literals and skips the two lookups.
    """
    stock = on_hand_by_pair(snapshots, as_of)
    last = last_order if last_order is not None else latest_value(sales, "order_date")
    sold = units_in_window(sales, last, window_days)
    u = F.coalesce(F.col(f"units_{window_days}d"), F.lit(0)).cast("long")
    pos = stock.join(sold, PAIR, "left").select(*PAIR, "on_hand_units", u.alias("units_28d"))
    pos = attach(pos, sku_dim, "sku", ["category", "brand"])
    pos = attach(pos, store_dim, "store", ["region"])
    rate = F.col("units_28d") / F.lit(window_days / 7.0)
    return pos.select(
        *PAIR, "on_hand_units", "units_28d", "category", "brand", "region",
        rate.alias("avg_weekly_units"),
        ratio_or_zero("units_28d", F.col("units_28d") + F.col("on_hand_units")).alias("sell_through"),
        ratio_or_zero("on_hand_units", rate).alias("weeks_of_supply"))


POSITION_SQL = """
WITH last AS (SELECT max(order_date) AS d FROM fact_sales),
h AS (SELECT sku, store, coalesce(sum(on_hand_units), 0) AS on_hand_units FROM stock_snapshots
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots) GROUP BY 1, 2),
u AS (SELECT sku, store, coalesce(sum(units), 0) AS u FROM fact_sales, last
      WHERE order_date BETWEEN last.d - 27 AND last.d GROUP BY 1, 2),
p AS (SELECT h.sku, h.store, h.on_hand_units::BIGINT AS on_hand_units, coalesce(u.u, 0)::BIGINT AS units_28d
      FROM h LEFT JOIN u ON h.sku = u.sku AND h.store = u.store)
SELECT p.*, d.category, d.brand, s.region, p.units_28d / 4.0 AS avg_weekly_units,
       CASE WHEN units_28d + on_hand_units > 0 THEN units_28d::DOUBLE / (units_28d + on_hand_units) ELSE 0.0 END AS sell_through,
       CASE WHEN units_28d > 0 THEN on_hand_units / (units_28d / 4.0) ELSE 0.0 END AS weeks_of_supply
FROM p LEFT JOIN sku_dim d ON p.sku = d.sku LEFT JOIN store_dim s ON p.store = s.store
"""

INVENTORY_POSITION_SQL = f"""
SELECT sku, store, on_hand_units, units_28d, category, brand, region, avg_weekly_units, sell_through, weeks_of_supply
FROM ({POSITION_SQL})
"""


def governed_inventory_kpis(position: DataFrame) -> DataFrame:
    """Per category: sums of stock and 28-day units, sell-through and WOS as ratios of sums."""
    agg = position.where(F.col("category").isNotNull()).groupBy("category").agg(
        units_sum0("on_hand_units").alias("on_hand_units"), units_sum0("units_28d").alias("units_28d"))
    h, u = F.col("on_hand_units"), F.col("units_28d")
    return agg.select(
        "category", "on_hand_units", "units_28d",
        ratio_or_zero(u, u + h).alias("sell_through"),
        ratio_or_zero(h, u / F.lit(4.0)).alias("weeks_of_supply"))


GOVERNED_INVENTORY_KPIS_SQL = f"""
WITH g AS (SELECT category, sum(on_hand_units)::BIGINT AS on_hand_units, sum(units_28d)::BIGINT AS units_28d
           FROM ({POSITION_SQL}) WHERE category IS NOT NULL GROUP BY 1)
SELECT category, on_hand_units, units_28d,
       CASE WHEN units_28d + on_hand_units > 0 THEN units_28d::DOUBLE / (units_28d + on_hand_units) ELSE 0.0 END AS sell_through,
       CASE WHEN units_28d > 0 THEN on_hand_units / (units_28d / 4.0) ELSE 0.0 END AS weeks_of_supply
FROM g
"""


def _report_view(position: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of stock and 28-day units and plain means of the pairs' ratios per group."""
    return position.groupBy(*keys).agg(
        units_sum0("on_hand_units").alias("on_hand_units"), units_sum0("units_28d").alias("units_28d"),
        F.round(F.avg("sell_through"), 4).alias("sell_through"),
        F.round(F.avg("weeks_of_supply"), 2).alias("weeks_of_supply"))


def inventory_by_category(position: DataFrame) -> DataFrame:
    """Report view per category: sums, and plain means of pair sell-through (4 places) and WOS (2 places)."""
    view = _report_view(position.where(F.col("category").isNotNull()), ["category"])
    return view.orderBy(F.desc("units_28d"), F.asc("category"))


INVENTORY_BY_CATEGORY_SQL = f"""
SELECT category, sum(on_hand_units)::BIGINT AS on_hand_units, sum(units_28d)::BIGINT AS units_28d,
       round(avg(sell_through), 4) AS sell_through, round(avg(weeks_of_supply), 2) AS weeks_of_supply
FROM ({POSITION_SQL}) WHERE category IS NOT NULL GROUP BY 1 ORDER BY units_28d DESC, category
"""


def inventory_by_store(position: DataFrame) -> DataFrame:
    """Report view per (store, region); pairs whose store has no region are left out."""
    view = _report_view(position.where(F.col("region").isNotNull()), ["store", "region"])
    return view.orderBy(F.desc("units_28d"), F.asc("store"))


INVENTORY_BY_STORE_SQL = f"""
SELECT store, region, sum(on_hand_units)::BIGINT AS on_hand_units, sum(units_28d)::BIGINT AS units_28d,
       round(avg(sell_through), 4) AS sell_through, round(avg(weeks_of_supply), 2) AS weeks_of_supply
FROM ({POSITION_SQL}) WHERE region IS NOT NULL GROUP BY 1, 2 ORDER BY units_28d DESC, store
"""


def top_stores(position: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` stores with the most 28-day units (ties by store), ranked 1..n."""
    view = _report_view(position.where(F.col("region").isNotNull()), ["store", "region"])
    top = ranked_top(view, n, [F.desc("units_28d"), F.asc("store")])
    return top.select("rank", "store", "region", "on_hand_units", "units_28d", "sell_through", "weeks_of_supply")


TOP_STORES_SQL = f"""
SELECT row_number() OVER (ORDER BY units_28d DESC, store)::INTEGER AS rank, *
FROM ({INVENTORY_BY_STORE_SQL}) ORDER BY rank LIMIT 15
"""


def stockout_risk_pairs(position: DataFrame, max_weeks: float = 1.0) -> DataFrame:
    """Pairs that sold in the window but hold under ``max_weeks`` weeks of supply."""
    return position.where((F.col("units_28d") > 0) & (F.col("weeks_of_supply") < F.lit(max_weeks))).select(
        "sku", "store", "category", "region", "on_hand_units", "units_28d", "weeks_of_supply")


STOCKOUT_RISK_PAIRS_SQL = f"""
SELECT sku, store, category, region, on_hand_units, units_28d, weeks_of_supply
FROM ({POSITION_SQL}) WHERE units_28d > 0 AND weeks_of_supply < 1.0
"""


# ---------------------------------------------------------------- dense grid and the stock ledger

def _pair_days(pairs: DataFrame, start: Column, end: dt.date) -> DataFrame:
    """Each pair row repeated once per day from ``start`` through ``end``.

    Days are generated per row with ``sequence``; no join with a calendar is needed."""
    days = F.when(start <= F.lit(end), F.sequence(start, F.lit(end), F.expr("interval 1 day")))
    return pairs.withColumn("day", F.explode(days))


def dense_stock_grid(openings: DataFrame, sales: DataFrame) -> DataFrame:
    """Every day times every stocked pair with that day's units sold, or 0.

    Days run from the earliest opening date through the latest order date."""
    first = openings.agg(F.min("opening_date")).first()[0]
    last = latest_value(sales, "order_date")
    if first is None or last is None:
        return sales.sparkSession.createDataFrame([], "day date, sku string, store string, units_sold long")
    pairs = openings.select(*PAIR).distinct()
    grid = _pair_days(pairs, F.lit(first), last)
    sold = daily_units_sold(sales.where(F.col("order_date").between(F.lit(first), F.lit(last))))
    sold = sold.withColumnRenamed("order_date", "day")
    out = grid.join(sold, ["day", *PAIR], "left")
    return out.select("day", *PAIR, F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"))


DENSE_STOCK_GRID_SQL = """
WITH b AS (SELECT (SELECT min(opening_date) FROM stock_openings) AS lo, (SELECT max(order_date) FROM fact_sales) AS hi),
p AS (SELECT DISTINCT sku, store FROM stock_openings),
g AS (SELECT p.sku, p.store, unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY))::DATE AS day FROM p, b),
s AS (SELECT order_date, sku, store, sum(units) AS u FROM fact_sales GROUP BY 1, 2, 3)
SELECT g.day, g.sku, g.store, coalesce(s.u, 0)::BIGINT AS units_sold
FROM g LEFT JOIN s ON s.order_date = g.day AND s.sku = g.sku AND s.store = g.store
"""


def ledger_movements(openings: DataFrame, receipts: DataFrame, sales: DataFrame, end_date: dt.date) -> DataFrame:
    """One row per opening pair and day from its opening date through ``end_date`` with
    opening_units, received (each receipt_id once) and sold (all channels) that day.

    Receipts and sales are aggregated to one row per pair-day (combined map-side,
    so a hot pair is spread over days before any shuffle) before they meet the
    grid; the joined pair-days are then clustered by pair for the running window."""
    pairs = openings.select(*PAIR, "opening_date", "opening_units")
    grid = _pair_days(pairs, F.col("opening_date"), end_date)
    rec = (receipts.dropDuplicates(["receipt_id"])
           .where(F.col("receipt_date") <= F.lit(end_date))
           .groupBy(*PAIR, F.col("receipt_date").alias("day"))
           .agg(units_sum0("received_units").alias("received")))
    sold = (sales.where(F.col("order_date") <= F.lit(end_date))
            .groupBy(*PAIR, F.col("order_date").alias("day"))
            .agg(units_sum0("units").alias("sold")))
    out = grid.join(rec, [*PAIR, "day"], "left").join(sold, [*PAIR, "day"], "left")
    return out.select(*PAIR, "day", "opening_date", "opening_units",
                      F.coalesce("received", F.lit(0)).alias("received"),
                      F.coalesce("sold", F.lit(0)).alias("sold"))


def run_ledger(movements: DataFrame) -> DataFrame:
    """End-of-day stock h[t] = max(h[t-1] + received[t] - sold[t], 0), h before day one = opening.

    With s[t] = opening + running sum of (received - sold), the recurrence has the
    closed form h[t] = s[t] - min(0, running min of s), so the loop becomes two
    running aggregates over one window per pair. Also keeps the running totals of
    received and sold units, and of the shortfall: units sold beyond the stock the
    book could supply (-min(0, running min of s)), which the floor at zero absorbs."""
    w = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = movements.withColumn("s", F.col("opening_units") + F.sum(F.col("received") - F.col("sold")).over(w))
    floor = F.least(F.lit(0), F.min("s").over(w))
    return s.select(
        *PAIR, "day", "opening_units",
        (F.col("s") - floor).cast("long").alias("on_hand_units"),
        F.sum("received").over(w).cast("long").alias("received_to_date"),
        F.sum("sold").over(w).cast("long").alias("sold_to_date"),
        (-floor).cast("long").alias("shortfall_to_date"))


def inventory_ledger(openings: DataFrame, receipts: DataFrame, sales: DataFrame,
                     end_date: dt.date | None = None) -> DataFrame:
    """Daily end-of-day stock per opening pair from openings, receipts and sales."""
    end = end_date if end_date is not None else latest_value(sales, "order_date")
    if end is None:
        return openings.sparkSession.createDataFrame(
            [], "snapshot_date date, sku string, store string, on_hand_units long")
    led = run_ledger(ledger_movements(openings, receipts, sales, end))
    return led.select(F.col("day").alias("snapshot_date"), *PAIR, "on_hand_units")


def movement_days(openings: DataFrame, receipts: DataFrame, sales: DataFrame, end_date: dt.date) -> DataFrame:
    """Units received and sold per opening pair and day, for the opening day and days with movements only."""
    def daily(rows: DataFrame, day: str, units: str, name: str) -> DataFrame:
        return (rows.where(F.col(day) <= F.lit(end_date)).groupBy(*PAIR, F.col(day).alias("day"))
                .agg(units_sum0(units).alias(name)))

    moved = daily(receipts.dropDuplicates(["receipt_id"]), "receipt_date", "received_units", "received").unionByName(
        daily(sales, "order_date", "units", "sold"), allowMissingColumns=True)
    opened = openings.where(F.col("opening_date") <= F.lit(end_date)).select(*PAIR, "opening_date")
    moved = moved.join(opened, PAIR).where("day >= opening_date").drop("opening_date")
    first = opened.withColumnRenamed("opening_date", "day")
    return moved.unionByName(first, allowMissingColumns=True).groupBy(*PAIR, "day").agg(
        units_sum0("received").alias("received"), units_sum0("sold").alias("sold"))


def movement_months(days: DataFrame) -> DataFrame:
    """What each pair's days of a month do to its stock, whatever the stock before them.

    A day adds its movements and then lifts a negative stock to zero. Any number of days in a row
    comes to the same: the stock grows by ``change`` and ends at ``least`` at least. ``least`` is what
    came in after the day that left the least. So a month's days can be summed up once
    and serve any later date."""
    w = Window.partitionBy(*PAIR, "month").orderBy("day")
    days = days.withColumn("month", month_start("day")).withColumn("change", F.col("received") - F.col("sold"))
    change = F.sum("change")
    return days.withColumn("so_far", change.over(w)).groupBy(*PAIR, "month").agg(
        change.alias("change"), (change - F.min("so_far")).alias("least"),
        F.sum("received").alias("received"), F.sum("sold").alias("sold"))


def stock_after(openings: DataFrame, months: DataFrame) -> DataFrame:
    """Book stock per pair after all of its ``months``, with the units received and sold."""
    later = Window.partitionBy(*PAIR).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("least") + F.coalesce(F.sum("change").over(later), F.lit(0))
    ends = months.withColumn("left", left).groupBy(*PAIR).agg(
        F.sum("change").alias("change"), F.max("left").alias("least"),
        F.sum("received").alias("received_to_date"), F.sum("sold").alias("sold_to_date"))
    return openings.select(*PAIR, "opening_units").join(ends, PAIR).select(
        *PAIR, F.greatest(F.col("opening_units") + F.col("change"), "least").cast("long").alias("on_hand_units"),
        "received_to_date", "sold_to_date")


def stock_reconciliation(openings: DataFrame, receipts: DataFrame, sales: DataFrame,
                         snapshots: DataFrame) -> DataFrame:
    """Counted stock on the latest snapshot date beside book stock from the movements up to it."""
    as_of = latest_value(snapshots, "snapshot_date")
    base = openings.select(*PAIR, "opening_units")
    if as_of is None:
        led = base.sparkSession.createDataFrame(
            [], "sku string, store string, received_to_date long, sold_to_date long, on_hand_units long")
    else:
        led = stock_after(openings, movement_months(movement_days(openings, receipts, sales, as_of)))
    counted = at_date(snapshots, as_of).groupBy(*PAIR).agg(F.sum("on_hand_units").alias("counted_units"))
    out = base.join(led.select(*PAIR, "received_to_date", "sold_to_date", "on_hand_units"), PAIR, "left")
    out = out.join(counted, PAIR, "left")
    return out.select(
        *PAIR, "opening_units",
        F.coalesce("received_to_date", F.lit(0)).cast("long").alias("received_units"),
        F.coalesce("sold_to_date", F.lit(0)).cast("long").alias("sold_units"),
        F.col("on_hand_units").alias("book_units"),
        F.col("counted_units").cast("long").alias("counted_units"),
        (F.col("counted_units") - F.col("on_hand_units")).cast("long").alias("variance"))


def shrink_by_store(reconciliation: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Per store: pairs with a variance, book and counted stock, shrink and shrink rate."""
    r = reconciliation.where(F.col("variance").isNotNull())
    agg = r.groupBy("store").agg(
        F.count(F.lit(1)).alias("pairs"), units_sum0("book_units").alias("book_units"),
        units_sum0("counted_units").alias("counted_units"))
    agg = attach(agg, store_dim, "store", ["region"])
    shrink = F.col("book_units") - F.col("counted_units")
    return agg.select(
        "store", "region", "pairs", "book_units", "counted_units", shrink.alias("shrink_units"),
        F.when(F.col("book_units") > 0, shrink / F.col("book_units")).alias("shrink_rate"))


# ---------------------------------------------------------------- scorecards, receipts, enrichment

def sku_store_scorecard(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per snapshot pair: year sales and returns, latest, average stock and stockout days."""
    as_of = latest_value(snapshots, "snapshot_date")
    daily = daily_stock(snapshots, PAIR)
    stock = daily.groupBy(*PAIR).agg(
        F.max(F.when(F.col("snapshot_date") == F.lit(as_of), F.col("total"))).alias("latest_on_hand"),
        F.avg("total").alias("avg_on_hand"),
        F.count_if(F.col("total") == 0).cast("long").alias("stockout_days"))
    sold = sales.groupBy(*PAIR).agg(
        money_sum0("sales").alias("sales"), units_sum0("units").alias("units"),
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("return_flag") == 1).alias("returned_lines"))
    out = stock.join(sold, PAIR, "left")
    return out.select(
        *PAIR, F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("returned_lines", F.lit(0)).cast("long").alias("returned_lines"),
        F.col("latest_on_hand").cast("long").alias("latest_on_hand"), "avg_on_hand", "stockout_days")


SKU_STORE_SCORECARD_SQL = """
WITH d AS (SELECT sku, store, snapshot_date, coalesce(sum(on_hand_units), 0) AS t FROM stock_snapshots GROUP BY 1, 2, 3),
k AS (SELECT sku, store,
             max(t) FILTER (WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots))::BIGINT AS latest_on_hand,
             avg(t)::DOUBLE AS avg_on_hand, count(*) FILTER (WHERE t = 0)::BIGINT AS stockout_days
      FROM d GROUP BY 1, 2),
s AS (SELECT sku, store, sum(sales) AS sales, sum(units) AS units, count(*) AS lines,
             count(*) FILTER (WHERE return_flag = 1) AS returned_lines FROM fact_sales GROUP BY 1, 2)
SELECT k.sku, k.store, coalesce(s.sales, 0)::DECIMAL(38,2) AS sales, coalesce(s.units, 0)::BIGINT AS units,
       coalesce(s.lines, 0)::BIGINT AS lines, coalesce(s.returned_lines, 0)::BIGINT AS returned_lines,
       k.latest_on_hand, k.avg_on_hand, k.stockout_days
FROM k LEFT JOIN s ON k.sku = s.sku AND k.store = s.store
"""


def receipts_by_store_week(receipts: DataFrame) -> DataFrame:
    """Receipts, received units and receipts dated after Monday per (store, Monday week)."""
    r = receipts.dropDuplicates(["receipt_id"])
    return r.groupBy("store", week_start("receipt_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("receipts"), units_sum0("received_units").alias("received_units"),
        F.count_if(F.weekday("receipt_date") != 0).cast("long").alias("off_day_receipts"))


RECEIPTS_BY_STORE_WEEK_SQL = """
WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts)
SELECT store, date_trunc('week', receipt_date)::DATE AS week_start, count(*)::BIGINT AS receipts,
       coalesce(sum(received_units), 0)::BIGINT AS received_units,
       count(*) FILTER (WHERE isodow(receipt_date) <> 1)::BIGINT AS off_day_receipts
FROM r GROUP BY 1, 2
"""


def enriched_snapshots(snapshots: DataFrame, sku_dim: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Every snapshot row with week start, SKU and store attributes (null where unknown)."""
    out = snapshots.select("snapshot_date", "sku", "store", "on_hand_units")
    out = attach(out, sku_dim, "sku", ["category", "brand"])
    out = attach(out, store_dim, "store", ["region"])
    return out.select("snapshot_date", "sku", "store", "on_hand_units",
                      week_start("snapshot_date").alias("week_start"), "category", "brand", "region")


ENRICHED_SNAPSHOTS_SQL = """
SELECT s.snapshot_date, s.sku, s.store, s.on_hand_units, date_trunc('week', s.snapshot_date)::DATE AS week_start,
       d.category, d.brand, st.region
FROM stock_snapshots s LEFT JOIN sku_dim d ON s.sku = d.sku LEFT JOIN store_dim st ON s.store = st.store
"""


def snapshot_gap_report(snapshots: DataFrame) -> DataFrame:
    """Store-days without any snapshot row between the table's first and last snapshot dates."""
    b = snapshots.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if b[0] is None:
        return snapshots.sparkSession.createDataFrame([], "store string, day date")
    stores = snapshots.select("store").distinct()
    all_days = _pair_days(stores, F.lit(b[0]), b[1])
    present = snapshots.select("store", F.col("snapshot_date").alias("day")).distinct()
    return all_days.join(present, ["store", "day"], "left_anti").select("store", "day")


SNAPSHOT_GAP_REPORT_SQL = """
WITH b AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM stock_snapshots),
s AS (SELECT DISTINCT store FROM stock_snapshots),
g AS (SELECT s.store, unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY))::DATE AS day FROM s, b)
SELECT g.store, g.day FROM g
WHERE NOT EXISTS (SELECT 1 FROM stock_snapshots x WHERE x.store = g.store AND x.snapshot_date = g.day)
"""


def _ledger_sql(end_date_sql: str) -> str:
    """Daily stock per opening pair through the date that ``end_date_sql`` selects."""
    return f"""
WITH e AS (SELECT ({end_date_sql}) AS d),
g AS (SELECT o.sku, o.store, o.opening_units, unnest(generate_series(o.opening_date, e.d, INTERVAL 1 DAY))::DATE AS day
      FROM stock_openings o, e WHERE o.opening_date <= e.d),
r AS (SELECT sku, store, receipt_date AS day, sum(received_units) AS q
      FROM (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts) GROUP BY 1, 2, 3),
s AS (SELECT sku, store, order_date AS day, sum(coalesce(units, 0)) AS q FROM fact_sales GROUP BY 1, 2, 3),
m AS (SELECT g.*, coalesce(r.q, 0) AS rec, coalesce(s.q, 0) AS sold
      FROM g LEFT JOIN r USING (sku, store, day) LEFT JOIN s USING (sku, store, day)),
c AS (SELECT *, opening_units + sum(rec - sold) OVER w AS s, sum(rec) OVER w AS rec_td, sum(sold) OVER w AS sold_td
      FROM m WINDOW w AS (PARTITION BY sku, store ORDER BY day ROWS UNBOUNDED PRECEDING))
SELECT day AS snapshot_date, sku, store, opening_units, rec_td, sold_td,
       (s - least(0, min(s) OVER (PARTITION BY sku, store ORDER BY day ROWS UNBOUNDED PRECEDING)))::BIGINT AS on_hand_units
FROM c"""


INVENTORY_LEDGER_SQL = f"""
SELECT snapshot_date, sku, store, on_hand_units FROM ({_ledger_sql("SELECT max(order_date) FROM fact_sales")})
"""

STOCK_RECONCILIATION_SQL = f"""
WITH a AS (SELECT max(snapshot_date) AS d FROM stock_snapshots),
l AS (SELECT * FROM ({_ledger_sql("SELECT max(snapshot_date) FROM stock_snapshots")}) WHERE snapshot_date = (SELECT d FROM a)),
k AS (SELECT sku, store, sum(on_hand_units) AS counted FROM stock_snapshots WHERE snapshot_date = (SELECT d FROM a) GROUP BY 1, 2)
SELECT o.sku, o.store, o.opening_units, coalesce(l.rec_td, 0)::BIGINT AS received_units,
       coalesce(l.sold_td, 0)::BIGINT AS sold_units, l.on_hand_units AS book_units, k.counted::BIGINT AS counted_units,
       (k.counted - l.on_hand_units)::BIGINT AS variance
FROM stock_openings o LEFT JOIN l ON o.sku = l.sku AND o.store = l.store
LEFT JOIN k ON o.sku = k.sku AND o.store = k.store
"""

SHRINK_BY_STORE_SQL = f"""
WITH r AS ({STOCK_RECONCILIATION_SQL}),
g AS (SELECT store, count(*)::BIGINT AS pairs, sum(book_units)::BIGINT AS book_units, sum(counted_units)::BIGINT AS counted_units
      FROM r WHERE variance IS NOT NULL GROUP BY 1)
SELECT g.store, s.region, g.pairs, g.book_units, g.counted_units, (g.book_units - g.counted_units)::BIGINT AS shrink_units,
       CASE WHEN g.book_units > 0 THEN (g.book_units - g.counted_units)::DOUBLE / g.book_units END AS shrink_rate
FROM g LEFT JOIN store_dim s ON g.store = s.store
"""


def weekly_stock_position(snapshots: DataFrame, sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """The report's stock position as a weekly series per category.

    For each Monday week: stock on the week's closing date (its latest snapshot
    date in the table), units sold in the week over all channels, sell-through
    u / (u + h) and weeks of supply h / u (each 0.0 unless its denominator is
    positive). Both facts are reduced to (sku, week) before they meet the SKU
    dimension and each other; the closing dates are one small row per week.
    SKUs missing from the dimension are left out."""
    snap = snapshots.select("snapshot_date", "sku", "on_hand_units").withColumn("week_start", week_start("snapshot_date"))
    closing = snap.groupBy("week_start").agg(F.max("snapshot_date").alias("snapshot_date"))
    stock = (snap.join(closing, ["week_start", "snapshot_date"], "left_semi")
             .groupBy("sku", "week_start", "snapshot_date").agg(F.sum("on_hand_units").alias("h")))
    sold = (sales.groupBy("sku", week_start("order_date").alias("week_start"))
            .agg(F.sum("units").alias("u")))
    cats = bounded_dimension(sku_dim.where(F.col("category").isNotNull()).select("sku", "category"))
    stock = stock.join(cats, "sku", "inner").groupBy("category", "week_start").agg(
        F.max("snapshot_date").alias("closing_date"), units_sum0("h").alias("on_hand_units"))
    sold = sold.join(cats, "sku", "inner").groupBy("category", "week_start").agg(units_sum0("u").alias("units"))
    out = stock.join(sold, ["category", "week_start"], "full")
    h = F.coalesce("on_hand_units", F.lit(0)).cast("long")
    u = F.coalesce("units", F.lit(0)).cast("long")
    return out.select("category", "week_start", "closing_date", h.alias("on_hand_units"), u.alias("units"),
                      ratio_or_zero(u, u + h).alias("sell_through"), ratio_or_zero(h, u).alias("weeks_of_supply"))


WEEKLY_STOCK_POSITION_SQL = """
WITH s AS (SELECT *, date_trunc('week', snapshot_date)::DATE AS week_start FROM stock_snapshots),
c AS (SELECT week_start, max(snapshot_date) AS closing FROM s GROUP BY 1),
h AS (SELECT d.category, s.week_start, max(s.snapshot_date) AS closing_date,
             coalesce(sum(s.on_hand_units), 0)::BIGINT AS on_hand_units
      FROM s JOIN c ON s.week_start = c.week_start AND s.snapshot_date = c.closing
      JOIN sku_dim d ON s.sku = d.sku WHERE d.category IS NOT NULL GROUP BY 1, 2),
u AS (SELECT d.category, date_trunc('week', f.order_date)::DATE AS week_start, coalesce(sum(f.units), 0)::BIGINT AS units
      FROM fact_sales f JOIN sku_dim d ON f.sku = d.sku WHERE d.category IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(h.category, u.category) AS category, coalesce(h.week_start, u.week_start) AS week_start,
       h.closing_date, coalesce(h.on_hand_units, 0)::BIGINT AS on_hand_units, coalesce(u.units, 0)::BIGINT AS units,
       CASE WHEN coalesce(u.units, 0) + coalesce(h.on_hand_units, 0) > 0
            THEN coalesce(u.units, 0)::DOUBLE / (coalesce(u.units, 0) + coalesce(h.on_hand_units, 0)) ELSE 0.0 END AS sell_through,
       CASE WHEN coalesce(u.units, 0) > 0 THEN coalesce(h.on_hand_units, 0)::DOUBLE / u.units ELSE 0.0 END AS weeks_of_supply
FROM h FULL JOIN u ON h.category = u.category AND h.week_start = u.week_start
"""


def ledger_shortfall_by_store_week(openings: DataFrame, receipts: DataFrame, sales: DataFrame,
                                   end_date: dt.date | None = None) -> DataFrame:
    """Per store and Monday week: pair-days on which recorded sales exceeded the book
    stock available that day (opening or previous day's stock plus receipts), and
    the units by which they did.

    A shortfall means sales without stock on the book: unrecorded receipts, wrong
    counts or sales booked to the wrong SKU. The day's shortfall is the step of the
    ledger's running shortfall, taken with ``lag`` over the same per-pair window,
    so no extra shuffle is needed; the result is then summed per store and week."""
    end = end_date if end_date is not None else latest_value(sales, "order_date")
    if end is None:
        return openings.sparkSession.createDataFrame(
            [], "store string, week_start date, short_pair_days long, short_units long")
    led = run_ledger(ledger_movements(openings, receipts, sales, end))
    w = Window.partitionBy(*PAIR).orderBy("day")
    step = F.col("shortfall_to_date") - F.coalesce(F.lag("shortfall_to_date").over(w), F.lit(0))
    daily = led.select("store", week_start("day").alias("week_start"), step.alias("short"))
    return daily.groupBy("store", "week_start").agg(
        F.count_if(F.col("short") > 0).cast("long").alias("short_pair_days"),
        units_sum0("short").alias("short_units")).where(F.col("short_pair_days") > 0)


LEDGER_SHORTFALL_BY_STORE_WEEK_SQL = f"""
WITH l AS ({_ledger_sql("SELECT max(order_date) FROM fact_sales")}),
d AS (SELECT sku, store, snapshot_date,
             on_hand_units - (opening_units + rec_td - sold_td) AS short_td FROM l),
x AS (SELECT store, date_trunc('week', snapshot_date)::DATE AS week_start,
             short_td - coalesce(lag(short_td) OVER (PARTITION BY sku, store ORDER BY snapshot_date), 0) AS short
      FROM d)
SELECT store, week_start, count(*) FILTER (WHERE short > 0)::BIGINT AS short_pair_days,
       coalesce(sum(short), 0)::BIGINT AS short_units
FROM x GROUP BY 1, 2 HAVING count(*) FILTER (WHERE short > 0) > 0
"""
