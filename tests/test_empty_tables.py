"""Every job over a folder of empty tables: no failures, and the documented zero answers."""

from __future__ import annotations

import inspect

import pytest

from shelfwise.plans import jobs, publish, streams
from shelfwise.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")]
PUBLISH = ["build_star_report_job", "flat_revenue_report_job", "export_star_tables_job", "inventory_ledger_job",
           "price_order_lines_job", "pos_line_exceptions_job", "complete_stock_history_job", "rebuild_star_job"]
STREAMS = ["sales_incremental_load", "streaming_store_day_sales", "streaming_weekly_sales", "arrival_running_totals",
           "snapshot_upsert", "streaming_stockout_alerts"]
NOT_ON_EMPTY = {"return_propensity_model"}  # a model cannot be fitted without labelled lines


@pytest.mark.parametrize("name", [n for n in JOBS if n not in NOT_ON_EMPTY])
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    getattr(jobs, name)(spark, empty_dir).collect()


@pytest.mark.parametrize("name", PUBLISH)
def test_publishing_job_runs_on_empty_tables(spark, empty_dir, name):
    getattr(publish, name)(spark, empty_dir).collect()


@pytest.mark.parametrize("name", STREAMS)
def test_streaming_job_runs_on_empty_tables(spark, empty_dir, name):
    assert getattr(streams, name)(spark, empty_dir).collect() == []


def test_empty_answers(spark, empty_dir):
    k = jobs.kpi_summary(spark, empty_dir).first()
    assert (k.sales, k.orders, k.units, k.gm_pct, k.aov) == (0, 0, 0, 0.0, 0.0)
    assert jobs.avg_weekly_units(spark, empty_dir).first()[0] == 0.0
    assert jobs.stockout_days(spark, empty_dir).first()[0] == 0
    r = jobs.revenue_kpis(spark, empty_dir).first()
    assert (r.total_revenue, r.total_orders, r.avg_order_value) == (0, 0, 0.0)
    d = jobs.as_of_dates(spark, empty_dir).first()
    assert (d.latest_snapshot_date, d.latest_order_date) == (None, None)
    assert jobs.revenue_date_range(spark, empty_dir).first().days is None
    assert jobs.validate_star(spark, empty_dir).count() == 0
    assert {r.column_name: r.null_share for r in jobs.sales_null_profile(spark, empty_dir).collect()}["sku"] == 0.0
