"""CSV binding by header name, publishing jobs and their failure paths."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import pricing
from shelfwise.plans import publish
from shelfwise.sources import csv_io, editions
from shelfwise.sources.tables import SCHEMAS, Star, read_star, read_table


def test_star_csv_binds_by_header_and_drops_extra(spark, sf001, tmp_path):
    sales = read_table(spark, sf001, "fact_sales")
    path = str(tmp_path / "sales_csv")
    exported = csv_io.with_headers(sales, csv_io.STAR_HEADERS["fact_sales"])
    cols = list(reversed(exported.columns))
    csv_io.write_csv(exported.select(*cols, F.lit("x").alias("Extra")), path)
    back = csv_io.read_star_table(spark, path, "fact_sales")
    want = sales.drop("ingested_at")
    assert back.schema == want.schema
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_star_csv_missing_required_column_fails_naming_it(spark, sf001, tmp_path):
    sales = read_table(spark, sf001, "fact_sales").drop("channel")
    path = str(tmp_path / "broken")
    csv_io.write_csv(csv_io.with_headers(sales, csv_io.STAR_HEADERS["fact_sales"]), path)
    with pytest.raises(csv_io.MissingColumnsError, match="Channel"):
        csv_io.read_star_table(spark, path, "fact_sales")


def test_flat_orders_round_trip_keeps_blanks_and_case(spark, tmp_path):
    # made-up customer names with blanks, commas, quotes and non-ASCII letters
    rows = [("CA-1", dt.date(2024, 1, 1), "Consumer", None, "Technology", "Phones", "Standard", "  Zoë, \"Z\"  ",
             Decimal("20.00"), 1, Decimal("0.1000"), Decimal("-2.50")),
            ("CA-1", dt.date(2024, 1, 1), "Consumer", None, "Technology", "Phones", "Standard", "  Zoë, \"Z\"  ",
             Decimal("20.00"), 1, Decimal("0.1000"), Decimal("-2.50"))]
    orders = spark.createDataFrame(rows, SCHEMAS["flat_orders"])
    path = str(tmp_path / "flat")
    csv_io.write_csv(csv_io.with_headers(orders, csv_io.FLAT_ORDER_HEADERS), path)
    back = csv_io.read_flat_orders(spark, path)
    assert sorted(back.collect()) == sorted(orders.collect())


def test_export_star_tables_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    star = read_star(spark, sf001)
    counts = {r.table_name: r.row_count for r in publish.export_star_tables(star, out).collect()}
    assert counts["FactSales"] == star.fact_sales.count()
    back = csv_io.read_star_table(spark, f"{out}/FactSales", "fact_sales")
    assert back.exceptAll(star.fact_sales.drop("ingested_at")).count() == 0
    again = {r.table_name: r.row_count for r in publish.export_star_tables(star, out).collect()}
    assert again == counts
    assert csv_io.read_star_table(spark, f"{out}/FactSales", "fact_sales").count() == counts["FactSales"]


def test_build_star_report_refuses_invalid_input(spark, sf001, tmp_path):
    star = read_star(spark, sf001)
    bad = Star(star.sku_dim, star.store_dim.drop("region"),
               star.fact_sales.withColumn("units", F.when(F.col("order_id").isNull(), F.lit(-1)).otherwise(F.col("units"))),
               star.stock_snapshots)
    out = str(tmp_path / "report")
    with pytest.raises(publish.ValidationFailed) as err:
        publish.build_star_report(bad, out)
    assert "store_dim.missing_columns=1 (region)" in str(err.value) and "fact_sales.negative_units" in str(err.value)
    assert not os.path.exists(out)


def test_build_star_report_writes_six_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    counts = {r.table_name: r.row_count for r in publish.build_star_report(read_star(spark, sf001), out).collect()}
    assert set(counts) == set(publish.REPORT_TABLES)
    for name, n in counts.items():
        assert spark.read.parquet(f"{editions.current(spark, out)}/{name}").count() == n


def test_price_lines_fail_on_unknown_sku_without_output(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "pos_lines")
    odd = lines.limit(1).withColumn("sku", F.lit("SKU-UNKNOWN")).withColumn("line_id", F.lit(-1).cast("long"))
    out = str(tmp_path / "priced")
    with pytest.raises(publish.UnknownSkuError, match="SKU-UNKNOWN"):
        publish.publish_priced_lines(lines.unionByName(odd), read_table(spark, sf001, "sku_dim"), out)
    assert not os.path.exists(out)


def test_price_rules_on_hand_built_line(spark):
    sku = spark.createDataFrame([("S1", "Apparel", "b", Decimal("100.00"), Decimal("0.4000"), "n")], SCHEMAS["sku_dim"])
    lines = spark.createDataFrame([(1, dt.date(2024, 1, 1), "P1", "S1", "T1", "Online", 2, 2.0, 0.5, 3.0),
                                   (2, dt.date(2024, 1, 1), "P1", "S1", "T1", None, 1, 1.0, None, 1.0)],
                                  SCHEMAS["pos_lines"])
    got = {r.line_id: r for r in pricing.price_lines(lines, sku).collect()}
    # line 1: multiplier 2.0 -> 1.35, gross 270; rate 0.08 + 0.5 -> 0.45; margin factor 3.0 -> 1.20
    r = got[1]
    assert (r.discount_amt, r.sales, r.gross_margin_amt) == (121.5, 148.5, 71.28)
    assert (r.unit_price, r.discount_rate, r.return_propensity) == (135.0, 0.45, 0.08)
    r = got[2]
    assert (r.sales, r.discount_amt, r.discount_rate, r.return_propensity) == (95.0, 5.0, 0.05, 0.04)


def test_whole_star_csv_folder_reads_back(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    star = read_star(spark, odd)
    publish.export_star_tables(star, out)
    back = csv_io.read_star_csv(spark, out)
    assert set(back) == set(csv_io.STAR_EXPORT_NAMES)
    assert back["stock_snapshots"].exceptAll(star.stock_snapshots).count() == 0
    assert back["sku_dim"].exceptAll(star.sku_dim).count() == 0
    assert back["calendar"].count() == back["calendar"].select("date").distinct().count()


def test_export_star_tables_as_parquet(spark, odd, tmp_path):
    out = str(tmp_path / "export_parquet")
    star = read_star(spark, odd)
    counts = {r.table_name: r.row_count for r in publish.export_star_tables(star, out, fmt="parquet").collect()}
    back = spark.read.parquet(f"{out}/FactInventorySnapshot")
    assert counts["FactInventorySnapshot"] == star.stock_snapshots.count() == back.count()
    assert back.exceptAll(star.stock_snapshots).count() == 0


def test_flat_revenue_report_writes_its_five_tables_and_replaces_them(spark, odd, tmp_path):
    out = str(tmp_path / "flat")
    orders = read_table(spark, odd, "flat_orders")
    first = sorted(publish.flat_revenue_report(orders, out).collect())
    def rows(name):
        return spark.read.parquet(f"{editions.current(spark, out)}/{name}").count()

    sizes = {name: rows(name) for name in publish.FLAT_REPORT_TABLES}
    assert sizes["revenue_kpis"] == 1 and all(n > 0 for n in sizes.values())
    assert sorted(publish.flat_revenue_report(orders, out).collect()) == first
    assert {name: rows(name) for name in publish.FLAT_REPORT_TABLES} == sizes


def test_a_stop_between_two_tables_leaves_the_earlier_report(spark, odd, tmp_path, monkeypatch):
    out, star = str(tmp_path / "report"), read_star(spark, odd)
    publish.build_star_report(star, out)
    before = editions.current(spark, out)
    write = publish.write_counted

    def stops(df, path, **options):
        if path.endswith("top_movers"):
            raise OSError("the store went away")
        return write(df, path, **options)

    monkeypatch.setattr(publish, "write_counted", stops)
    with pytest.raises(OSError):
        publish.build_star_report(star, out)
    assert editions.current(spark, out) == before and editions.superseded(spark, out) == []
    assert [name for name in os.listdir(out) if not name.startswith("_")] == [os.path.basename(before)]
    monkeypatch.undo()
    publish.build_star_report(star, out)
    assert editions.current(spark, out) != before and editions.superseded(spark, out) == [before]
    assert all(spark.read.parquet(f"{folder}/{name}").count() for name in publish.REPORT_TABLES
               for folder in (before, editions.current(spark, out)))


def test_each_csv_file_is_parsed_once(spark, odd, tmp_path):
    folder = str(tmp_path / "star")
    publish.export_star_tables(read_star(spark, odd), folder)
    with publish._parsed_once(spark, folder) as tables:
        plan = tables["fact_sales"].groupBy("sku").count()._jdf.queryExecution().executedPlan().toString()
        assert "InMemoryTableScan" in plan


def test_flat_orders_are_read_in_splits(spark, tmp_path):
    # made-up orders in one file
    header = ",".join(csv_io.FLAT_ORDER_HEADERS)
    line = 'CA-1,2024-01-01,Consumer,West,Technology,Phones,Standard,"Lee, Ann",20.00,1,0.1000,2.50'
    (tmp_path / "orders.csv").write_text("\n".join([header] + [line] * 20_000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        orders = csv_io.read_flat_orders(spark, str(tmp_path / "orders.csv"))
        assert orders.rdd.getNumPartitions() > 4 and orders.where("customer_name = 'Lee, Ann'").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
