"""Stock planning: gaps in the counts, transfers between stores, age of stock and sales lost to stockouts.

Windows here run over one SKU-store pair's days or over one SKU's stores, so their
size is bounded by the calendar and the number of stores, not by the sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import money_sum0, units_sum0
from shelfwise.operators.dims import attach
from shelfwise.operators.inventory import PAIR, at_date, ledger_movements
from shelfwise.operators.sales import latest_value, units_28d

# ---------------------------------------------------------------- gaps in the stock counts


def complete_stock_history(snapshots: DataFrame, openings: DataFrame, receipts: DataFrame,
                           sales: DataFrame) -> DataFrame:
    """Stock of every opening pair on every day through the latest snapshot: counted, else estimated.

    An estimate is the day before plus receipts less sales, never below zero. Every
    count starts a new stretch, and within a stretch the estimates follow the ledger's
    closed form: the running sum less its lowest point below zero so far."""
    as_of = latest_value(snapshots, "snapshot_date")
    if as_of is None:
        return snapshots.sparkSession.createDataFrame(
            [], "snapshot_date date, sku string, store string, on_hand_units long, estimated boolean")
    counts = (snapshots.where(F.col("on_hand_units").isNotNull())
              .groupBy(*PAIR, F.col("snapshot_date").alias("day")).agg(F.max("on_hand_units").alias("counted")))
    days = ledger_movements(openings, receipts, sales, as_of).join(counts, [*PAIR, "day"], "left")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("stretch", F.count("counted").over(
        Window.partitionBy(*PAIR).orderBy("day").rowsBetween(*so_far)))
    stretch = Window.partitionBy(*PAIR, "stretch")
    until_today = stretch.orderBy("day").rowsBetween(*so_far)
    estimated = F.col("counted").isNull()
    start = F.coalesce(F.max("counted").over(stretch), F.col("opening_units"))
    change = F.sum(F.when(estimated, F.col("received") - F.col("sold")).otherwise(0)).over(until_today)
    days = days.withColumn("level", start + change)
    below = F.least(F.lit(0), F.min(F.when(estimated, F.col("level"))).over(until_today))
    return days.select(
        F.col("day").alias("snapshot_date"), *PAIR,
        F.coalesce("counted", F.col("level") - below).cast("long").alias("on_hand_units"), estimated.alias("estimated"))


COMPLETE_STOCK_HISTORY_SQL = """
WITH RECURSIVE last AS (SELECT max(snapshot_date) AS d FROM stock_snapshots),
c AS (SELECT sku, store, snapshot_date AS day, max(on_hand_units) AS n FROM stock_snapshots
      WHERE on_hand_units IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT sku, store, receipt_date AS day, sum(received_units) AS n
      FROM (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts) GROUP BY 1, 2, 3),
s AS (SELECT sku, store, order_date AS day, sum(units) AS n FROM fact_sales GROUP BY 1, 2, 3),
m AS (SELECT o.sku, o.store, g.day::DATE AS day, c.n AS counted, coalesce(r.n, 0) - coalesce(s.n, 0) AS change
      FROM stock_openings o, last, unnest(generate_series(o.opening_date, last.d, INTERVAL 1 DAY)) AS g(day)
      LEFT JOIN c ON c.sku = o.sku AND c.store = o.store AND c.day = g.day
      LEFT JOIN r ON r.sku = o.sku AND r.store = o.store AND r.day = g.day
      LEFT JOIN s ON s.sku = o.sku AND s.store = o.store AND s.day = g.day),
h AS (SELECT sku, store, (opening_date - 1)::DATE AS day, opening_units::BIGINT AS n, false AS estimated FROM stock_openings
      UNION ALL
      SELECT m.sku, m.store, m.day, coalesce(m.counted, greatest(h.n + m.change, 0))::BIGINT, m.counted IS NULL
      FROM h JOIN m ON m.sku = h.sku AND m.store = h.store AND m.day = h.day + 1)
SELECT h.day AS snapshot_date, h.sku, h.store, h.n AS on_hand_units, h.estimated
FROM h JOIN stock_openings o ON o.sku = h.sku AND o.store = h.store WHERE h.day >= o.opening_date
"""


# ---------------------------------------------------------------- transfers between stores

def stock_transfer_plan(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Units of each SKU to move from stores above their fair share of its stock to stores below it.

    A store's fair share follows its part of the SKU's sales in the last 28 days.
    Surplus and needed units are laid side by side as stretches of one line, the
    largest first. Sorting both kinds of stretch by where they start gives each
    piece of the line its giver and its taker, without pairing stores by a join."""
    as_of = latest_value(snapshots, "snapshot_date")
    stock = (at_date(snapshots, as_of).where(F.col("on_hand_units") >= 0)
             .groupBy(*PAIR).agg(F.max("on_hand_units").alias("stock")))
    sku = Window.partitionBy("sku")
    pairs = stock.join(units_28d(sales), PAIR, "left").withColumn(
        "demand", F.greatest(F.coalesce("units_28d", F.lit(0)), F.lit(0)))
    pairs = pairs.select(*PAIR, "stock", "demand", F.sum("stock").over(sku).alias("all_stock"),
                         F.sum("demand").over(sku).alias("all_demand")).where(F.col("all_demand") > 0)
    spare = F.col("stock") - F.expr("all_stock * demand div all_demand")
    pairs = pairs.select(*PAIR, (spare > 0).alias("gives"), F.abs(spare).alias("size"),
                         F.sum(F.greatest(-spare, F.lit(0))).over(sku).alias("needed")).where(F.col("size") > 0)
    line = (Window.partitionBy("sku", "gives").orderBy(F.desc("size"), "store")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = pairs.withColumn("start", F.sum("size").over(line) - F.col("size")).where(F.col("start") < F.col("needed"))
    pieces = starts.groupBy("sku", "start", "needed").agg(
        F.max(F.when(F.col("gives"), F.col("store"))).alias("giver"),
        F.max(F.when(~F.col("gives"), F.col("store"))).alias("taker"))
    along = Window.partitionBy("sku").orderBy("start")
    return pieces.select(
        "sku", F.last("giver", ignorenulls=True).over(along).alias("from_store"),
        F.last("taker", ignorenulls=True).over(along).alias("to_store"),
        (F.coalesce(F.lead("start").over(along), "needed") - F.col("start")).cast("long").alias("units"))


STOCK_TRANSFER_PLAN_SQL = """
WITH last AS (SELECT max(order_date) AS d FROM fact_sales),
h AS (SELECT sku, store, max(on_hand_units) AS stock FROM stock_snapshots
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots) AND on_hand_units >= 0 GROUP BY 1, 2),
u AS (SELECT sku, store, greatest(coalesce(sum(units), 0), 0) AS demand FROM fact_sales, last
      WHERE order_date BETWEEN last.d - 27 AND last.d GROUP BY 1, 2),
p AS (SELECT h.sku, h.store, stock, coalesce(demand, 0) AS demand,
             sum(stock) OVER (PARTITION BY h.sku) AS s, sum(coalesce(demand, 0)) OVER (PARTITION BY h.sku) AS d
      FROM h LEFT JOIN u ON u.sku = h.sku AND u.store = h.store),
x AS (SELECT sku, store, (stock - (s * demand) // d)::BIGINT AS spare FROM p WHERE d > 0),
g AS (SELECT sku, store, spare AS n, sum(spare) OVER (PARTITION BY sku ORDER BY spare DESC, store) AS hi FROM x WHERE spare > 0),
t AS (SELECT sku, store, -spare AS n, sum(-spare) OVER (PARTITION BY sku ORDER BY spare, store) AS hi FROM x WHERE spare < 0)
SELECT g.sku, g.store AS from_store, t.store AS to_store,
       (least(g.hi, t.hi) - greatest(g.hi - g.n, t.hi - t.n))::BIGINT AS units
FROM g JOIN t ON g.sku = t.sku AND g.hi - g.n < t.hi AND t.hi - t.n < g.hi
"""


# ---------------------------------------------------------------- age of the stock

def stock_age_by_receipt(snapshots: DataFrame, openings: DataFrame, receipts: DataFrame) -> DataFrame:
    """The latest counted stock of each opening pair, split by the day on which the units arrived.

    The oldest units leave first, so the newest arrivals make up the stock. Units
    beyond all arrivals have neither day nor age."""
    as_of = latest_value(snapshots, "snapshot_date")
    stock = (at_date(snapshots, as_of).where(F.col("on_hand_units") > 0)
             .groupBy(*PAIR).agg(F.max("on_hand_units").alias("stock")))
    stock = stock.join(openings.select(*PAIR, "opening_date", "opening_units"), PAIR)
    received = (receipts.dropDuplicates(["receipt_id"]).join(stock.select(*PAIR, "opening_date"), PAIR)
                .where(F.col("receipt_date").between(F.col("opening_date"), F.lit(as_of)))
                .select(*PAIR, F.col("receipt_date").alias("received_on"), F.col("received_units").alias("n")))
    opened = stock.select(*PAIR, F.col("opening_date").alias("received_on"), F.col("opening_units").alias("n"))
    arrivals = (received.unionByName(opened).groupBy(*PAIR, "received_on").agg(units_sum0("n").alias("n"))
                .where(F.col("n") > 0))
    # A last, undated arrival as large as the stock takes what the others leave.
    arrivals = arrivals.join(stock.select(*PAIR, "stock"), PAIR).unionByName(
        stock.select(*PAIR, F.lit(None).cast("date").alias("received_on"), F.col("stock").alias("n"), "stock"))
    newer = (Window.partitionBy(*PAIR).orderBy(F.desc_nulls_last("received_on"))
             .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("stock") - F.coalesce(F.sum("n").over(newer), F.lit(0))
    return (arrivals.select(*PAIR, "received_on", F.date_diff(F.lit(as_of), "received_on").alias("age_days"),
                            F.least("n", left).cast("long").alias("units"))
            .where(F.col("units") > 0))


STOCK_AGE_BY_RECEIPT_SQL = """
WITH last AS (SELECT max(snapshot_date) AS d FROM stock_snapshots),
h AS (SELECT s.sku, s.store, o.opening_date, o.opening_units, max(on_hand_units) AS stock
      FROM stock_snapshots s JOIN last ON s.snapshot_date = last.d
      JOIN stock_openings o ON o.sku = s.sku AND o.store = s.store WHERE on_hand_units > 0 GROUP BY ALL),
a AS (SELECT sku, store, day, sum(n) AS n FROM (
        SELECT h.sku, h.store, r.receipt_date AS day, r.received_units AS n
        FROM (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts) r JOIN h ON h.sku = r.sku AND h.store = r.store, last
        WHERE r.receipt_date BETWEEN h.opening_date AND last.d
        UNION ALL SELECT sku, store, opening_date, opening_units FROM h) GROUP BY ALL HAVING sum(n) > 0),
b AS (SELECT a.*, h.stock, sum(n) OVER (PARTITION BY a.sku, a.store ORDER BY day DESC) AS upto
      FROM a JOIN h ON h.sku = a.sku AND h.store = a.store)
SELECT sku, store, day AS received_on, (last.d - day)::INTEGER AS age_days, least(n, stock - (upto - n))::BIGINT AS units
FROM b, last WHERE stock > upto - n
UNION ALL
SELECT h.sku, h.store, NULL, NULL, (h.stock - coalesce(sum(a.n), 0))::BIGINT
FROM h LEFT JOIN a ON a.sku = h.sku AND a.store = h.store GROUP BY h.sku, h.store, h.stock
HAVING h.stock > coalesce(sum(a.n), 0)
"""


# ---------------------------------------------------------------- sales lost to stockouts

def stockout_lost_sales(snapshots: DataFrame, sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Units and revenue that each category lost on days when a counted pair had no stock.

    A pair would have sold its mean units of the days with stock, at its own average
    net price. Both facts are reduced to one row per pair and day in a single
    aggregate, and the means are windows over a pair's days."""
    counts = snapshots.where(F.col("on_hand_units").isNotNull()).select(
        *PAIR, F.col("snapshot_date").alias("day"), F.col("on_hand_units").alias("stock"))
    lines = sales.select(*PAIR, F.col("order_date").alias("day"), "units", "sales",
                         F.when(F.col("sales").isNotNull(), F.col("units")).alias("priced_units"))
    days = counts.unionByName(lines, allowMissingColumns=True).groupBy(*PAIR, "day").agg(
        F.max("stock").alias("stock"), units_sum0("units").alias("units"), F.sum("sales").alias("sales"),
        F.sum("priced_units").alias("priced_units"))
    pair = Window.partitionBy(*PAIR)
    usual = F.coalesce(F.avg(F.when(F.col("stock") > 0, F.col("units"))).over(pair), F.lit(0.0))
    sold, revenue = F.sum("priced_units").over(pair), F.sum("sales").over(pair).cast("double")
    days = days.select("sku", "stock", F.greatest(usual - F.col("units"), F.lit(0.0)).alias("lost"),
                       F.when(sold > 0, revenue / sold).otherwise(0.0).alias("price")).where(F.col("stock").isNotNull())
    out = F.col("stock") == 0
    per_sku = days.groupBy("sku").agg(
        F.count_if(out).alias("days"), F.sum(F.when(out, F.col("lost")).otherwise(0.0)).alias("units"),
        F.sum(F.when(out, F.col("lost") * F.col("price")).otherwise(0.0)).alias("sales"))
    return attach(per_sku, sku_dim.where(F.col("category").isNotNull()), "sku", ["category"], "inner").groupBy(
        "category").agg(F.sum("days").cast("long").alias("stockout_pair_days"), F.sum("units").alias("lost_units"),
                        F.sum("sales").alias("lost_sales"))


STOCKOUT_LOST_SALES_SQL = """
WITH d AS (SELECT DISTINCT sku, store, snapshot_date AS day, on_hand_units AS stock FROM stock_snapshots
           WHERE on_hand_units IS NOT NULL),
s AS (SELECT sku, store, order_date AS day, sum(units) AS u FROM fact_sales GROUP BY 1, 2, 3),
x AS (SELECT d.*, coalesce(s.u, 0) AS u FROM d LEFT JOIN s ON s.sku = d.sku AND s.store = d.store AND s.day = d.day),
m AS (SELECT sku, store, coalesce(avg(u) FILTER (WHERE stock > 0), 0) AS usual FROM x GROUP BY 1, 2),
p AS (SELECT sku, store, CASE WHEN sum(units) > 0 THEN sum(sales)::DOUBLE / sum(units) ELSE 0 END AS price
      FROM fact_sales WHERE sales IS NOT NULL GROUP BY 1, 2)
SELECT c.category, count(*) FILTER (WHERE stock = 0)::BIGINT AS stockout_pair_days,
       coalesce(sum(greatest(usual - u, 0)) FILTER (WHERE stock = 0), 0)::DOUBLE AS lost_units,
       coalesce(sum(greatest(usual - u, 0) * coalesce(price, 0)) FILTER (WHERE stock = 0), 0)::DOUBLE AS lost_sales
FROM x JOIN m USING (sku, store) LEFT JOIN p USING (sku, store) JOIN sku_dim c ON c.sku = x.sku
WHERE c.category IS NOT NULL GROUP BY 1
"""


def margin_return_on_stock(snapshots: DataFrame, sales: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Gross margin of each stocked SKU beside the average cost of its stock, and their ratio.

    A store's average stock runs over its days with a count. Sales in stores that don't stock the SKU
    are left out. The cost is blank if the SKU, its margin rate or every count is missing."""
    days = snapshots.groupBy(*PAIR, "snapshot_date").agg(F.max("on_hand_units").alias("units"))
    pairs = days.groupBy(*PAIR).agg(F.avg("units").alias("stock"))
    margins = sales.groupBy(*PAIR).agg(F.sum("gross_margin_amt").alias("margin"))
    skus = pairs.join(margins, PAIR, "left").groupBy("sku").agg(
        F.sum("stock").alias("stock"), money_sum0("margin").alias("gross_margin"))
    cost = F.col("base_price").cast("double") * (1 - F.col("base_margin_rate").cast("double"))
    return attach(skus, sku_dim, "sku", ["category", "base_price", "base_margin_rate"]).withColumn(
        "avg_stock_cost", F.col("stock") * cost).select(
        "sku", "category", "gross_margin", "avg_stock_cost",
        F.when(F.col("avg_stock_cost") > 0, F.col("gross_margin").cast("double") / F.col("avg_stock_cost")).alias("margin_return"))


MARGIN_RETURN_ON_STOCK_SQL = """
WITH d AS (SELECT sku, store, snapshot_date, max(on_hand_units) AS n FROM stock_snapshots GROUP BY 1, 2, 3),
p AS (SELECT sku, store, avg(n) AS stock FROM d GROUP BY 1, 2),
m AS (SELECT sku, store, sum(gross_margin_amt) AS margin FROM fact_sales GROUP BY 1, 2),
k AS (SELECT p.sku, sum(p.stock) AS stock, coalesce(sum(m.margin), 0)::DECIMAL(38,2) AS gross_margin
      FROM p LEFT JOIN m ON p.sku = m.sku AND p.store = m.store GROUP BY 1),
c AS (SELECT k.sku, s.category, k.gross_margin, k.stock * s.base_price::DOUBLE * (1 - s.base_margin_rate::DOUBLE) AS avg_stock_cost
      FROM k LEFT JOIN sku_dim s ON k.sku = s.sku)
SELECT sku, category, gross_margin, avg_stock_cost,
       CASE WHEN avg_stock_cost > 0 THEN gross_margin::DOUBLE / avg_stock_cost END AS margin_return FROM c
"""
