"""Every report with a SQL restatement returns the same rows as DuckDB does.

Runs on the sf0.01 tables and on the small table set with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows
from shelfcast.plans import demand, features, ingest, jobs, planning, streams

CASES = [
    (demand.daily_sku_sales, demand.DAILY_SKU_SALES_SQL),
    (demand.sku_sales_summary, demand.SKU_SALES_SUMMARY_SQL),
    (demand.sales_per_sku_timestamp, demand.SALES_PER_SKU_TIMESTAMP_SQL),
    (demand.latest_order_time, demand.LATEST_ORDER_TIME_SQL),
    (demand.sku_velocity, demand.SKU_VELOCITY_SQL),
    (demand.velocity_cut, demand.VELOCITY_CUT_SQL),
    (demand.fast_movers, demand.FAST_MOVERS_SQL),
    (demand.weekday_sales_profile, demand.WEEKDAY_SALES_PROFILE_SQL),
    (demand.monthly_sku_sales, demand.MONTHLY_SKU_SALES_SQL),
    (demand.sku_demand_profile, demand.SKU_DEMAND_PROFILE_SQL),
    (demand.forecastable_skus, demand.FORECASTABLE_SKUS_SQL),
    (planning.supplier_master_load, planning.SUPPLIER_MASTER_LOAD_SQL),
    (planning.stock_master_load, planning.STOCK_MASTER_LOAD_SQL),
    (planning.trend_master_load, planning.TREND_MASTER_LOAD_SQL),
    (planning.master_data_issues, planning.MASTER_DATA_ISSUES_SQL),
    (planning.stock_coverage, planning.STOCK_COVERAGE_SQL),
    (planning.restock_report, planning.RESTOCK_REPORT_SQL),
    (planning.restock_without_offer, planning.RESTOCK_WITHOUT_OFFER_SQL),
    (planning.sourcing_report, planning.SOURCING_REPORT_SQL),
    (planning.inventory_actions, planning.INVENTORY_ACTIONS_SQL),
    (planning.cheapest_offer, planning.CHEAPEST_OFFER_SQL),
    (features.sku_lag_features, features.SKU_LAG_FEATURES_SQL),
    (features.chronological_split, features.CHRONOLOGICAL_SPLIT_SQL),
    (features.forecast_seeds, features.FORECAST_SEEDS_SQL),
    (features.forecast_calendar, features.FORECAST_CALENDAR_SQL),
    (features.rolling_sales_label, features.ROLLING_SALES_LABEL_SQL),
    (features.forward_sales_label, features.FORWARD_SALES_LABEL_SQL),
    (features.backtest_features, features.BACKTEST_FEATURES_SQL),
    (features.buy_candidates, features.BUY_CANDIDATES_SQL),
    (features.buy_list_mean_forecast, features.BUY_LIST_MEAN_FORECAST_SQL),
    (ingest.ingest_run_report, ingest.INGEST_RUN_REPORT_SQL),
    (ingest.order_page_ingest, ingest.ORDER_PAGE_INGEST_SQL),
    (ingest.order_page_upsert, ingest.ORDER_PAGE_UPSERT_SQL),
    (ingest.order_range_extract, ingest.ORDER_RANGE_EXTRACT_SQL),
    (ingest.extract_replay_plan, ingest.EXTRACT_REPLAY_PLAN_SQL),
    (planning.restock_quantity, planning.RESTOCK_QUANTITY_SQL),
    (ingest.order_page_line_issues, ingest.ORDER_PAGE_LINE_ISSUES_SQL),
    (ingest.order_lines_typed, ingest.ORDER_LINES_TYPED_SQL),
    (ingest.order_lines_dedup, ingest.ORDER_LINES_DEDUP_SQL),
    (ingest.repeated_order_report, ingest.REPEATED_ORDER_REPORT_SQL),
    (jobs.order_page_ingest, ingest.ORDER_PAGE_INGEST_SQL),
    (jobs.order_page_upsert, ingest.ORDER_PAGE_UPSERT_SQL),
    (jobs.order_extract_restart, ingest.ORDER_PAGE_UPSERT_SQL),
    (jobs.order_lines_typed, ingest.ORDER_LINES_TYPED_SQL),
    (jobs.order_page_line_issues, ingest.ORDER_PAGE_LINE_ISSUES_SQL),
    (jobs.daily_planning_run, planning.DAILY_PLANNING_RUN_SQL),
    (jobs.master_data_refresh, planning.MASTER_DATA_REFRESH_SQL),
    (jobs.sourcing_table, planning.SOURCING_REPORT_SQL),
    (jobs.supplier_purchase_orders, planning.SUPPLIER_PURCHASE_ORDERS_SQL),
    (jobs.overstock_report, planning.OVERSTOCK_REPORT_SQL),
    (jobs.order_history_compaction, ingest.ORDER_HISTORY_COMPACTION_SQL),
    (streams.stream_daily_sku_sales, demand.DAILY_SKU_SALES_SQL),
    (streams.stream_sku_sales_summary, demand.SKU_SALES_SUMMARY_SQL),
    (streams.stream_sku_velocity, demand.SKU_VELOCITY_SQL),
    (streams.stream_coverage_alerts, streams.STREAM_COVERAGE_ALERTS_SQL),
    (streams.stream_order_dedup, ingest.ORDER_LINES_DEDUP_SQL),
    (streams.stream_ingest_run_report, ingest.INGEST_RUN_REPORT_SQL),
    (streams.order_stream_ingest, ingest.ORDER_PAGE_UPSERT_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report,sql", CASES,
                         ids=[f"{fn.__module__.rsplit('.', 1)[-1]}.{fn.__name__}" for fn, _ in CASES])
def test_report_matches_sql(spark, data_root, folder, report, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(report(spark, data_dir), data_dir, sql)
