"""Approximate aggregates against exact counts, model quality on held data, and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfwise.functions.expr import normalize_name
from shelfwise.operators import approx, dims, inventory, models, pricing
from shelfwise.operators import sales as sales_ops
from shelfwise.plans import jobs
from shelfwise.sources.tables import read_table
from tests.oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_orders_within_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    sales = read_table(spark, base, "fact_sales")
    got = {(r.store, r.month): r.approx_orders for r in approx.approx_distinct_orders_by_store_month(sales).collect()}
    exact = {(r.store, r.month): r.n for r in sales.groupBy("store", F.trunc("order_date", "month").alias("month"))
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_estimates_against_exact_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    exact = {(r[0], r[1].isoformat()): r[2] for r in con.execute(approx.EXACT_ORDERS_BY_STORE_MONTH_SQL).fetchall()}
    got = {(r.store, r.month.isoformat()): r.approx_orders
           for r in approx.approx_distinct_orders_by_store_month(read_table(spark, base, "fact_sales")).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    exact = dict(con.execute(approx.EXACT_CUSTOMERS_BY_SEGMENT_SQL).fetchall())
    got = {r.segment: r.approx_customers
           for r in approx.approx_distinct_customers_by_segment(read_table(spark, base, "flat_orders")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_approx_customers_and_quantiles_within_error(spark, sf001):
    orders = read_table(spark, sf001, "flat_orders")
    got = {r.segment: r.approx_customers for r in approx.approx_distinct_customers_by_segment(orders).collect()}
    exact = {r.segment: r.n for r in orders.where(F.col("segment").isNotNull()).groupBy("segment")
             .agg(F.count_distinct(normalize_name("customer_name")).alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    sales = read_table(spark, sf001, "fact_sales")
    values = sorted(r.v for r in sales.where(F.col("order_id").isNotNull()).groupBy("order_id")
                    .agg(F.sum("sales").alias("v")).where(F.col("v").isNotNull()).collect())
    q = approx.approx_order_value_quantiles(sales).first()
    for p, est in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        k = next(i for i in range(len(values)) if (i + 1) >= p * len(values))
        assert abs(est - float(values[k])) <= 0.02 * float(values[k])


def test_heavy_hitters_threshold(spark, odd):
    sales = read_table(spark, odd, "fact_sales")
    got = {r.sku for r in approx.heavy_hitter_skus(sales).collect()}
    counts = {r.sku: r["count"] for r in sales.where(F.col("sku").isNotNull()).groupBy("sku").count().collect()}
    n = sum(counts.values())
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= got
    assert not any(counts[s] < 0.009 * n for s in got)


def test_return_model_beats_rule_and_is_calibrated(spark, sf001):
    sales, sku = read_table(spark, sf001, "fact_sales"), read_table(spark, sf001, "sku_dim")
    scored = models.return_propensity_model(sales, sku)
    assert scored.count() == sales.count()
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y")
    y = F.col("return_flag").cast("double").alias("y")
    auc = ev.evaluate(scored.select(F.col("return_score").alias("s"), y))
    rule = sales.join(sku.select("sku", "category"), "sku", "left").select(
        pricing.return_propensity("channel", "category").alias("s"), y)
    assert auc >= ev.evaluate(rule) - 0.02
    m = scored.agg(F.avg("return_score").alias("s"), F.avg("return_flag").alias("y")).first()
    assert abs(m.s - m.y) <= 0.1 * m.y


def test_forecast_not_worse_than_naive(spark, sf001):
    sales, openings = read_table(spark, sf001, "fact_sales"), read_table(spark, sf001, "stock_openings")
    cutoff = dt.date(2024, 12, 2)
    fc = models.weekly_demand_forecast(sales, openings, cutoff)
    assert fc.count() == 4 * openings.count() and fc.where(F.col("forecast_units") < 0).count() == 0
    actual = (sales.where(F.col("order_date") >= F.lit(cutoff))
              .groupBy("sku", "store", F.trunc("order_date", "week").alias("week_start")).agg(F.sum("units").alias("a")))
    naive = (sales.where(F.col("order_date").between(F.lit(cutoff - dt.timedelta(days=28)), F.lit(cutoff - dt.timedelta(days=1))))
             .groupBy("sku", "store").agg((F.sum("units") / 4.0).alias("n")))
    j = (fc.join(actual, ["sku", "store", "week_start"], "left").join(naive, ["sku", "store"], "left")
         .fillna({"a": 0, "n": 0.0}))
    e = j.agg(F.sum(F.abs(F.col("forecast_units") - F.col("a"))).alias("f"),
              F.sum(F.abs(F.col("n") - F.col("a"))).alias("n")).first()
    assert e.f <= 1.05 * e.n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_prune_columns_and_stay_in_jvm(spark, sf001):
    plan = _plan(jobs.kpi_date_slice(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "ReadSchema: struct<order_date:date,order_id:string,units:bigint,sales:decimal(18,2)," in plan
    for name in ("kpis_by_dimension", "inventory_position", "dashboard_wos", "stock_reconciliation", "sales_drivers"):
        p = _plan(getattr(jobs, name)(spark, sf001))
        assert "Python" not in p and "ArrowEvalPython" not in p, name


def test_results_do_not_depend_on_partitioning(spark, sf001):
    sales = read_table(spark, sf001, "fact_sales")
    a = sales_ops.kpi_summary(sales).first()
    b = sales_ops.kpi_summary(sales.repartition(17, "order_id")).first()
    assert a == b


def test_region_month_sketch_merge_within_error(spark, sf001):
    sales, stores = read_table(spark, sf001, "fact_sales"), read_table(spark, sf001, "store_dim")
    got = {(r.region, r.month): r.approx_orders
           for r in approx.approx_distinct_orders_by_region_month(sales, stores).collect()}
    exact = {(r.region, r.month): r.n for r in sales.join(stores.select("store", "region"), "store", "left")
             .groupBy("region", F.trunc("order_date", "month").alias("month"))
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_return_model_on_held_out_orders(spark, sf001):
    sales, sku = read_table(spark, sf001, "fact_sales"), read_table(spark, sf001, "sku_dim")
    bucket = F.abs(F.xxhash64(F.coalesce("order_id", F.lit("")))) % 5
    train, test = sales.where(bucket != 0), sales.where(bucket == 0)
    scored = models.score_returns(models.fit_return_propensity(train, sku), test, sku)
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y")
    y = F.col("return_flag").cast("double").alias("y")
    auc = ev.evaluate(scored.select(F.col("return_score").alias("s"), y))
    rule = test.join(sku.select("sku", "category"), "sku", "left").select(
        pricing.return_propensity("channel", "category").alias("s"), y)
    assert auc >= ev.evaluate(rule) - 0.02
    m = scored.agg(F.avg("return_score").alias("s"), F.avg("return_flag").alias("y")).first()
    assert abs(m.s - m.y) <= 0.2 * m.y


FACTS = ("fact_sales.parquet", "stock_snapshots.parquet")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _raw_facts(node) -> set[str]:
    """Facts whose rows reach ``node`` without passing an aggregate."""
    name = node.nodeName()
    if "Aggregate" in name:
        return set()
    if "Scan" in name:
        text = node.toString()
        return {f for f in FACTS if f in text}
    out: set[str] = set()
    for child in _children(node):
        out |= _raw_facts(child)
    return out


def _joins(node):
    if "Join" in node.nodeName():
        yield node
    for child in _children(node):
        yield from _joins(child)


@pytest.mark.parametrize("name", ["inventory_position", "dashboard_sell_through", "dashboard_wos",
                                  "drill_across_region_channel", "sku_store_scorecard", "stock_reconciliation",
                                  "governed_inventory_kpis", "weekly_stock_position"])
def test_no_join_pairs_raw_rows_of_two_facts(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().sparkPlan()
    for join in _joins(plan):
        sides = [_raw_facts(child) for child in _children(join)]
        assert not (sides[0] and sides[1]), f"{name}: {join.nodeName()} joins raw {sides}"


def test_dimension_broadcast_is_decided_by_measured_size(spark):
    dim = spark.createDataFrame([("a", "xx", 1), ("b", None, 2)], "k string, v string, n long")
    # rows x overhead + text bytes (1 + 1 + 2) + two longs
    assert dims.measured_bytes(dim) == 2 * dims.ROW_OVERHEAD_BYTES + 4 + 16
    fact = spark.range(10).selectExpr("IF(id % 2 = 0, 'a', 'b') AS k", "id")
    small = dims.attach(fact, dim, "k", ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small
    assert dims.bounded_dimension(dim, max_bytes=10) is dim


def test_more_results_do_not_depend_on_partitioning(spark, odd):
    f, s = read_table(spark, odd, "fact_sales"), read_table(spark, odd, "stock_snapshots")
    skus, stores = read_table(spark, odd, "sku_dim"), read_table(spark, odd, "store_dim")
    f2, s2 = f.repartition(13, "order_id"), s.repartition(7, "snapshot_date")
    pairs = [
        (sales_ops.kpis_by_dimension(f, skus), sales_ops.kpis_by_dimension(f2, skus)),
        (sales_ops.sku_performance(f), sales_ops.sku_performance(f2)),
        (inventory.inventory_position(s, f, skus, stores), inventory.inventory_position(s2, f2, skus, stores)),
        (inventory.sku_store_scorecard(s, f), inventory.sku_store_scorecard(s2, f2)),
        (sales_ops.sales_drivers(f, skus), sales_ops.sales_drivers(f2, skus)),
    ]
    for a, b in pairs:
        assert compare(a.collect(), b.collect(), places=9) is None
