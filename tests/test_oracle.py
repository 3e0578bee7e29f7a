"""Each query against its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from shelfwise.operators import (
    agreement,
    approx,
    customers,
    inventory,
    measures,
    pricing,
    quality,
    revenue,
    sales,
    stock_planning,
)
from shelfwise.plans import jobs
from tests.oracle import compare, duck

CASES = {
    "kpi_summary": (jobs.kpi_summary, sales.KPI_SUMMARY_SQL),
    "kpi_date_slice": (jobs.kpi_date_slice, sales.KPI_DATE_SLICE_SQL),
    "kpis_by_dimension": (jobs.kpis_by_dimension, sales.KPIS_BY_DIMENSION_SQL),
    "monthly_kpis_by_region": (jobs.monthly_kpis_by_region, sales.MONTHLY_KPIS_BY_REGION_SQL),
    "avg_weekly_units": (jobs.avg_weekly_units, sales.AVG_WEEKLY_UNITS_SQL),
    "weekly_sales_trend": (jobs.weekly_sales_trend, sales.WEEKLY_SALES_TREND_SQL),
    "category_trend_slice": (jobs.category_trend_slice, sales.CATEGORY_TREND_SLICE_SQL),
    "week_over_week_category_sales": (jobs.week_over_week_category_sales, sales.WEEK_OVER_WEEK_CATEGORY_SALES_SQL),
    "sales_drivers": (jobs.sales_drivers, sales.SALES_DRIVERS_SQL),
    "price_mix_bridge": (jobs.price_mix_bridge, sales.PRICE_MIX_BRIDGE_SQL),
    "margin_return_on_stock": (jobs.margin_return_on_stock, stock_planning.MARGIN_RETURN_ON_STOCK_SQL),
    "sku_performance": (jobs.sku_performance, sales.SKU_PERFORMANCE_SQL),
    "top_movers": (jobs.top_movers, sales.TOP_MOVERS_SQL),
    "top_skus_by_margin": (jobs.top_skus_by_margin, sales.TOP_SKUS_BY_MARGIN_SQL),
    "sales_change_movers": (jobs.sales_change_movers, sales.SALES_CHANGE_MOVERS_SQL),
    "brand_category_rollup": (jobs.brand_category_rollup, sales.BRAND_CATEGORY_ROLLUP_SQL),
    "sales_price_fields": (jobs.sales_price_fields, sales.SALES_PRICE_FIELDS_SQL),
    "price_realization_by_category": (jobs.price_realization_by_category, sales.PRICE_REALIZATION_BY_CATEGORY_SQL),
    "enriched_sales_lines": (jobs.enriched_sales_lines, sales.ENRICHED_SALES_LINES_SQL),
    "daily_units_sold": (jobs.daily_units_sold, sales.DAILY_UNITS_SOLD_SQL),
    "units_28d": (jobs.units_28d, sales.UNITS_28D_SQL),
    "return_rate_vs_propensity": (jobs.return_rate_vs_propensity, pricing.RETURN_RATE_VS_PROPENSITY_SQL),
    "as_of_dates": (jobs.as_of_dates, inventory.AS_OF_DATES_SQL),
    "latest_snapshot": (jobs.latest_snapshot, inventory.LATEST_SNAPSHOT_SQL),
    "on_hand_by_pair": (jobs.on_hand_by_pair, inventory.ON_HAND_BY_PAIR_SQL),
    "stockout_days": (jobs.stockout_days, inventory.STOCKOUT_DAYS_SQL),
    "stockout_days_by_store": (jobs.stockout_days_by_store, inventory.STOCKOUT_DAYS_BY_STORE_SQL),
    "stockout_days_by_pair": (jobs.stockout_days_by_pair, inventory.STOCKOUT_DAYS_BY_PAIR_SQL),
    "stockout_days_by_category": (jobs.stockout_days_by_category, inventory.STOCKOUT_DAYS_BY_CATEGORY_SQL),
    "inventory_position": (jobs.inventory_position, inventory.INVENTORY_POSITION_SQL),
    "governed_inventory_kpis": (jobs.governed_inventory_kpis, inventory.GOVERNED_INVENTORY_KPIS_SQL),
    "inventory_by_category": (jobs.inventory_by_category, inventory.INVENTORY_BY_CATEGORY_SQL),
    "inventory_by_store": (jobs.inventory_by_store, inventory.INVENTORY_BY_STORE_SQL),
    "top_stores": (jobs.top_stores, inventory.TOP_STORES_SQL),
    "stockout_risk_pairs": (jobs.stockout_risk_pairs, inventory.STOCKOUT_RISK_PAIRS_SQL),
    "weekly_stock_position": (jobs.weekly_stock_position, inventory.WEEKLY_STOCK_POSITION_SQL),
    "ledger_shortfall_by_store_week": (jobs.ledger_shortfall_by_store_week,
                                       inventory.LEDGER_SHORTFALL_BY_STORE_WEEK_SQL),
    "dense_stock_grid": (jobs.dense_stock_grid, inventory.DENSE_STOCK_GRID_SQL),
    "sku_store_scorecard": (jobs.sku_store_scorecard, inventory.SKU_STORE_SCORECARD_SQL),
    "receipts_by_store_week": (jobs.receipts_by_store_week, inventory.RECEIPTS_BY_STORE_WEEK_SQL),
    "enriched_snapshots": (jobs.enriched_snapshots, inventory.ENRICHED_SNAPSHOTS_SQL),
    "snapshot_gap_report": (jobs.snapshot_gap_report, inventory.SNAPSHOT_GAP_REPORT_SQL),
    "dashboard_sales_measures": (jobs.dashboard_sales_measures, measures.DASHBOARD_SALES_MEASURES_SQL),
    "dashboard_on_hand": (jobs.dashboard_on_hand, measures.DASHBOARD_ON_HAND_SQL),
    "dashboard_sell_through": (jobs.dashboard_sell_through, measures.DASHBOARD_SELL_THROUGH_SQL),
    "dashboard_weekly_units": (jobs.dashboard_weekly_units, measures.DASHBOARD_WEEKLY_UNITS_SQL),
    "dashboard_avg_weekly_units": (jobs.dashboard_avg_weekly_units, measures.DASHBOARD_AVG_WEEKLY_UNITS_SQL),
    "dashboard_wos": (jobs.dashboard_wos, measures.DASHBOARD_WOS_SQL),
    "dashboard_stockout_days": (jobs.dashboard_stockout_days, measures.DASHBOARD_STOCKOUT_DAYS_SQL),
    "stockout_days_by_region": (jobs.stockout_days_by_region, measures.STOCKOUT_DAYS_BY_REGION_SQL),
    "drill_across_region_channel": (jobs.drill_across_region_channel, measures.DRILL_ACROSS_REGION_CHANNEL_SQL),
    "dashboard_orders_by_region": (jobs.dashboard_orders_by_region, measures.DASHBOARD_ORDERS_BY_REGION_SQL),
    "revenue_kpis": (jobs.revenue_kpis, revenue.REVENUE_KPIS_SQL),
    "revenue_date_range": (jobs.revenue_date_range, revenue.REVENUE_DATE_RANGE_SQL),
    "daily_revenue": (jobs.daily_revenue, revenue.DAILY_REVENUE_SQL),
    "revenue_by_segment": (jobs.revenue_by_segment, revenue.REVENUE_BY_SEGMENT_SQL),
    "revenue_by_category": (jobs.revenue_by_category, revenue.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_region": (jobs.revenue_by_region, revenue.REVENUE_BY_REGION_SQL),
    "total_profit": (jobs.total_profit, revenue.TOTAL_PROFIT_SQL),
    "profit_trend": (jobs.profit_trend, revenue.PROFIT_TREND_SQL),
    "revenue_by_category_region": (jobs.revenue_by_category_region, revenue.REVENUE_BY_CATEGORY_REGION_SQL),
    "monthly_revenue_profit": (jobs.monthly_revenue_profit, revenue.MONTHLY_REVENUE_PROFIT_SQL),
    "top_customers": (jobs.top_customers, revenue.TOP_CUSTOMERS_SQL),
    "line_profit": (jobs.line_profit, revenue.LINE_PROFIT_SQL),
    "discount_profit_bands": (jobs.discount_profit_bands, revenue.DISCOUNT_PROFIT_BANDS_SQL),
    "referential_integrity_check": (jobs.referential_integrity_check, quality.REFERENTIAL_INTEGRITY_CHECK_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    "late_line_report": (jobs.late_line_report, quality.LATE_LINE_REPORT_SQL),
    "sales_null_profile": (jobs.sales_null_profile, quality.SALES_NULL_PROFILE_SQL),
    "brand_spelling_variants": (jobs.brand_spelling_variants, quality.BRAND_SPELLING_VARIANTS_SQL),
    "approx_heavy_hitter_skus": (jobs.approx_heavy_hitter_skus, approx.APPROX_HEAVY_HITTER_SKUS_SQL),
    "stock_transfer_plan": (jobs.stock_transfer_plan, stock_planning.STOCK_TRANSFER_PLAN_SQL),
    "stock_age_by_receipt": (jobs.stock_age_by_receipt, stock_planning.STOCK_AGE_BY_RECEIPT_SQL),
    "stockout_lost_sales": (jobs.stockout_lost_sales, stock_planning.STOCKOUT_LOST_SALES_SQL),
    "metric_agreement_audit": (jobs.metric_agreement_audit, agreement.METRIC_AGREEMENT_SQL),
    "skus_bought_together": (jobs.skus_bought_together, customers.SKUS_BOUGHT_TOGETHER_SQL),
    "customer_retention": (jobs.customer_retention, customers.CUSTOMER_RETENTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, base).collect()
    want = duck(base).execute(sql).fetchall()
    problem = compare(got, want)
    assert problem is None, problem
