"""Queries stay exact when one SKU at one store holds over a third of all sales lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.sources.tables import SCHEMAS, read_table
from tests.oracle import compare, duck
from tests.test_oracle import CASES

SKEWED = ["kpi_summary", "kpis_by_dimension", "sku_performance", "top_movers", "daily_units_sold", "units_28d",
          "inventory_position", "inventory_by_store", "dashboard_sales_measures", "dashboard_orders_by_region",
          "drill_across_region_channel", "sku_store_scorecard", "dense_stock_grid", "duplicate_row_report",
          "referential_integrity_check", "week_over_week_category_sales", "ledger_shortfall_by_store_week"]


@pytest.fixture(scope="module")
def skewed_dir(spark, odd, tmp_path_factory):
    base = tmp_path_factory.mktemp("skewed")
    for name in SCHEMAS:
        if name != "fact_sales":
            read_table(spark, odd, name).write.parquet(str(base / f"{name}.parquet"))
    sales = read_table(spark, odd, "fact_sales")
    hot = sales.where(F.col("sku").isNotNull() & F.col("store").isNotNull()).select("sku", "store").first()
    # the hot pair gets a copy of every line (new order ids) plus repeated copies of a few of its lines
    moved = sales.withColumn("sku", F.lit(hot.sku)).withColumn("store", F.lit(hot.store)).withColumn(
        "order_id", F.concat(F.lit("HOT-"), F.coalesce("order_id", F.lit("x"))))
    copies = moved.limit(50).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("_copy")
    sales.unionByName(moved).unionByName(copies).write.parquet(str(base / "fact_sales.parquet"))
    return str(base)


@pytest.mark.parametrize("name", SKEWED)
def test_query_exact_under_skew(spark, skewed_dir, name):
    job, sql = CASES[name]
    problem = compare(job(spark, skewed_dir).collect(), duck(skewed_dir).execute(sql).fetchall())
    assert problem is None, problem
