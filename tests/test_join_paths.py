"""Queries give the same rows whether dimensions are broadcast or sort-merge joined."""

from __future__ import annotations

import pytest

from shelfwise.operators import dims
from shelfwise.plans import jobs
from tests.oracle import compare

QUERIES = ["kpis_by_dimension", "inventory_position", "enriched_sales_lines", "dashboard_sales_measures",
           "monthly_kpis_by_region", "stockout_days_by_category", "return_rate_vs_propensity", "weekly_stock_position"]


@pytest.mark.parametrize("name", QUERIES)
def test_sort_merge_path_matches_broadcast_path(spark, odd, monkeypatch, name):
    job = getattr(jobs, name)
    broadcast_rows = job(spark, odd).collect()
    monkeypatch.setattr(dims, "MAX_BROADCAST_BYTES", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, odd)
        plan = df._jdf.queryExecution().executedPlan().toString()
        merge_rows = df.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" not in plan
    assert compare(merge_rows, broadcast_rows) is None
