"""Publishing and streaming jobs against their reference SQL, writing under a test folder."""

from __future__ import annotations

import pytest

from shelfwise.functions import calendar
from shelfwise.operators import inventory, pricing, quality, revenue, stock_planning
from shelfwise.plans import jobs, publish
from shelfwise.sources.tables import read_star, read_table, table_stream_path
from shelfwise.streaming import sales_stream, snapshot_stream
from tests.oracle import compare, duck


def _ledger(spark, base, out):
    return publish.publish_inventory_ledger(read_table(spark, base, "stock_openings"),
                                            read_table(spark, base, "stock_receipts"),
                                            read_table(spark, base, "fact_sales"), out)


def _history(spark, base, out):
    tables = ("stock_snapshots", "stock_openings", "stock_receipts", "fact_sales")
    return publish.publish_complete_stock_history(*[read_table(spark, base, t) for t in tables], out)


def _rebuilt(spark, base, out):
    tables = ("pos_lines", "sku_dim", "store_dim", "stock_openings", "stock_receipts")
    return publish.rebuild_star(*[read_table(spark, base, t) for t in tables], out)


def _csv_report(spark, base, out):
    publish.export_star_tables(read_star(spark, base), f"{out}/csv")
    return publish.publish_report_figures(spark, f"{out}/csv", f"{out}/report")


def _stream(fn, table):
    def run(spark, base, out):
        return fn(spark, table_stream_path(base, table), f"{out}/table", f"{out}/checkpoint")
    return run


CASES = {
    "build_star_report": (lambda s, b, o: publish.build_star_report(read_star(s, b), o), publish.BUILD_STAR_REPORT_SQL),
    "export_star_tables": (lambda s, b, o: publish.export_star_tables(read_star(s, b), o),
                           publish.EXPORT_STAR_TABLES_SQL),
    "flat_revenue_report": (lambda s, b, o: publish.flat_revenue_report(read_table(s, b, "flat_orders"), o),
                            revenue.FLAT_REVENUE_REPORT_SQL),
    "inventory_ledger": (_ledger, inventory.INVENTORY_LEDGER_SQL),
    "complete_stock_history": (_history, stock_planning.COMPLETE_STOCK_HISTORY_SQL),
    "rebuild_star": (_rebuilt, publish.REBUILD_STAR_SQL),
    "report_figures": (_csv_report, publish.REPORT_FIGURES_SQL),
    "price_order_lines": (lambda s, b, o: publish.publish_priced_lines(read_table(s, b, "pos_lines"),
                                                                       read_table(s, b, "sku_dim"), o),
                          pricing.PRICE_ORDER_LINES_SQL),
    "pos_line_exceptions": (lambda s, b, o: publish.publish_pos_exceptions(read_table(s, b, "pos_lines"), o),
                            pricing.POS_LINE_EXCEPTIONS_SQL),
    "stock_reconciliation": (lambda s, b, o: jobs.stock_reconciliation(s, b), inventory.STOCK_RECONCILIATION_SQL),
    "shrink_by_store": (lambda s, b, o: jobs.shrink_by_store(s, b), inventory.SHRINK_BY_STORE_SQL),
    "calendar_dim": (lambda s, b, o: jobs.calendar_dim(s, b), calendar.CALENDAR_DIM_SQL),
    "channel_dim": (lambda s, b, o: jobs.channel_dim(s, b), calendar.CHANNEL_DIM_SQL),
    "validate_star": (lambda s, b, o: jobs.validate_star(s, b), quality.VALIDATE_STAR_SQL),
    "sales_incremental_load": (_stream(sales_stream.incremental_sales_load, "fact_sales"),
                               sales_stream.SALES_INCREMENTAL_LOAD_SQL),
    "streaming_store_day_sales": (_stream(sales_stream.store_day_sales, "fact_sales"),
                                  sales_stream.STREAMING_STORE_DAY_SALES_SQL),
    "streaming_weekly_sales": (_stream(sales_stream.weekly_sales_stream, "fact_sales"),
                               sales_stream.STREAMING_WEEKLY_SALES_SQL),
    "arrival_running_totals": (_stream(sales_stream.arrival_running_totals, "fact_sales"),
                               sales_stream.ARRIVAL_RUNNING_TOTALS_SQL),
    "snapshot_upsert": (_stream(snapshot_stream.snapshot_upsert, "stock_snapshots"),
                        snapshot_stream.SNAPSHOT_UPSERT_SQL),
    "streaming_stockout_alerts": (_stream(snapshot_stream.stockout_alerts, "stock_snapshots"),
                                  snapshot_stream.STREAMING_STOCKOUT_ALERTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, tmp_path, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, base, str(tmp_path / name)).collect()
    problem = compare(got, duck(base).execute(sql).fetchall())
    assert problem is None, problem
