"""Validation, CSV exchange, empty tables and dashboard selections on small hand-made stars."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from shelfwise.operators import measures, quality, revenue, sales
from shelfwise.plans import publish
from shelfwise.sources import csv_io
from shelfwise.sources.tables import SCHEMAS, Star

D = dt.date
NAME = 'Lamp 12" tall, red\nsecond line'


@pytest.fixture(scope="module")
def star(spark) -> Star:
    def make(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    def line(day, sku, store, units):
        return (day, "O1", sku, store, "Store", units, Decimal(units), Decimal(0), Decimal(0), 0, None, None,
                dt.datetime(2024, 1, 1))

    return Star(
        make("sku_dim", [("A", "Home", "b", Decimal(1), None, NAME), ("B", "Beauty", "b", Decimal(1), None, None)]),
        make("store_dim", [("T1", "West", "one", None), ("T2", "East", "two", None)]),
        make("fact_sales", [line(D(2024, 1, 30), "A", "T1", 4), line(D(2024, 2, 2), "A", "T1", 2),
                            line(D(2024, 2, 6), "A", "T1", 8)]),
        make("stock_snapshots", [(D(2024, 1, 31), "A", "T1", 5), (D(2024, 2, 1), "A", "T1", 0)]))


@pytest.mark.parametrize("table", ["sku_dim", "store_dim", "fact_sales", "stock_snapshots"])
def test_every_missing_column_is_reported(spark, star, tmp_path, table):
    for column in quality.REQUIRED_COLUMNS[table]:
        broken = replace(star, **{table: getattr(star, table).drop(column)})
        found = {(r.table_name, r.check_name) for r in publish.validate_star(broken).collect()}
        assert (table, "missing_columns") in found
    with pytest.raises(publish.ValidationFailed, match=column):
        publish.build_star_report(broken, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_csv_keeps_quotes_commas_and_line_breaks(spark, star, tmp_path):
    star.sku_dim.toPandas().rename(columns={v: k for k, v in csv_io.STAR_HEADERS["sku_dim"].items()}).to_csv(
        tmp_path / "skus.csv", index=False)
    assert csv_io.read_star_table(spark, str(tmp_path / "skus.csv"), "sku_dim").first().sku_name == NAME
    publish.export_star_tables(star, str(tmp_path / "star"))
    assert csv_io.read_star_csv(spark, str(tmp_path / "star"))["sku_dim"].where("sku = 'A'").first().sku_name == NAME
    report = publish.build_star_report_from_csv(spark, str(tmp_path / "star"), str(tmp_path / "report"))
    assert {r.table_name: r.row_count for r in report.collect()}["kpi_summary"] == 1


def test_totals_of_empty_tables(spark, star):
    lines = star.fact_sales.limit(0)
    total = sales.brand_category_rollup(lines, star.sku_dim).collect()
    assert [(r.grain, r.sales, r.units) for r in total] == [("total", 0, 0)]
    none = spark.createDataFrame([], SCHEMAS["flat_orders"])
    assert [tuple(r) for r in revenue.flat_revenue_breakdowns(none).collect()] == [("total", None, 0, 0)]
    kpis = sales.kpis_at_grains(lines, [["channel"], []]).collect()
    assert [(r.grain, r.sales, r.orders) for r in kpis] == [("total", 0, 0)]


def test_selections_reach_every_measure(star):
    def get(*args, **more):
        return measures.dashboard_measures(star, *args, start=D(2024, 1, 29), end=D(2024, 2, 11), **more).collect()

    # January touches the week of 29 January (6 units), February that one and the next (8 units).
    assert {r.month: r.avg_weekly_units for r in get(["avg_weekly_units"], by=["month"])} == {
        D(2024, 1, 1): 6.0, D(2024, 2, 1): 7.0}
    assert {(r.store, r.month): r.stockout_days for r in get(["stockout_days"], by=["store", "month"])} == {
        ("T1", D(2024, 1, 1)): 2, ("T1", D(2024, 2, 1)): 11, ("T2", D(2024, 1, 1)): 3, ("T2", D(2024, 2, 1)): 11}
    assert {r.region: r.stockout_days for r in get(["stockout_days"], by=["region"], filters={"region": ["West"]})} == {
        "West": 13}
    assert {r.region for r in measures.stockout_days_by_region(star).collect()} == {"West", "East"}
    with pytest.raises(ValueError, match="regoin"):
        get(["sales"], by=["category"], filters={"regoin": ["West"]})


def test_date_range_of_weekly_averages_reaches_the_scan(spark, star, tmp_path):
    star.fact_sales.write.parquet(str(tmp_path / "sales"))
    stored = replace(star, fact_sales=spark.read.parquet(str(tmp_path / "sales")))
    plan = measures.dashboard_avg_weekly_units(stored)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date" in plan and "LessThanOrEqual(order_date" in plan
