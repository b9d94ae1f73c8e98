"""Every query with a SQL statement of its result agrees with DuckDB over the same tables.

The odd tables hold nulls, repeated rows and repeated keys; sf0.001 is a
plain small folder.
"""

import math
from decimal import Decimal

import pytest

from conftest import data_dir, duck
from salesflow.operators import catalog_sql, cleaning_sql, customers_sql, lenient_sql, reports_sql
from salesflow.plans import jobs

# Queries whose output order is part of their result.
ORDERED = {
    "summary_metrics", "revenue_by_category", "revenue_by_city", "revenue_by_state", "payment_analysis",
    "order_status_analysis", "monthly_revenue", "monthly_revenue_by_category", "quantity_by_product",
    "count_by_category", "payment_share", "order_status_share", "top_products", "top_customers",
    "top_states", "top_cities", "lenient_top_categories", "lenient_top_states", "run_reports",
    "dashboard_panels", "run_sales_reporting", "write_report_csv", "revenue_by_customer_segment", "late_arrivals",
    "revenue_by_landing_month", "rejected_lines_by_reason", "payment_method_trend",
}

# Queries that sum unrounded doubles: the last cent may differ with summation order.
LOOSE = {"lenient_summary", "lenient_top_categories", "lenient_top_states", "lenient_report",
         "lenient_vs_strict_reconciliation"}

CASES = {
    "scan_sales_lines": cleaning_sql.SCAN_SALES_LINES_SQL,
    "parse_sales": cleaning_sql.PARSE_SALES_SQL,
    "validate_sales": cleaning_sql.VALIDATE_SALES_SQL,
    "dedup_sales": cleaning_sql.DEDUP_SALES_SQL,
    "with_revenue": cleaning_sql.WITH_REVENUE_SQL,
    "clean_sales": cleaning_sql.CLEAN_SALES_SQL,
    "cleaning_audit": cleaning_sql.CLEANING_AUDIT_SQL,
    "cleaning_audit_by_file": cleaning_sql.CLEANING_AUDIT_BY_FILE_SQL,
    "duplicate_groups": cleaning_sql.DUPLICATE_GROUPS_SQL,
    "transaction_id_conflicts": cleaning_sql.TRANSACTION_ID_CONFLICTS_SQL,
    "filter_completed_sales": cleaning_sql.FILTER_COMPLETED_SALES_SQL,
    "filter_pending_sales": cleaning_sql.FILTER_PENDING_SALES_SQL,
    "clean_api_sales": cleaning_sql.CLEAN_API_SALES_SQL,
    "quarantine_rejected_lines": cleaning_sql.QUARANTINE_REJECTED_LINES_SQL,
    "summary_statistics": reports_sql.SUMMARY_STATISTICS_SQL,
    "summary_metrics": reports_sql.SUMMARY_METRICS_SQL,
    "api_summary_statistics": reports_sql.API_SUMMARY_STATISTICS_SQL,
    "revenue_by_category": reports_sql.REVENUE_BY_CATEGORY_SQL,
    "revenue_by_city": reports_sql.REVENUE_BY_CITY_SQL,
    "revenue_by_state": reports_sql.REVENUE_BY_STATE_SQL,
    "payment_analysis": reports_sql.PAYMENT_ANALYSIS_SQL,
    "order_status_analysis": reports_sql.ORDER_STATUS_ANALYSIS_SQL,
    "monthly_revenue": reports_sql.MONTHLY_REVENUE_SQL,
    "monthly_revenue_by_category": reports_sql.MONTHLY_REVENUE_BY_CATEGORY_SQL,
    "quantity_by_product": reports_sql.QUANTITY_BY_PRODUCT_SQL,
    "sales_profile": reports_sql.SALES_PROFILE_SQL,
    "count_by_category": reports_sql.COUNT_BY_CATEGORY_SQL,
    "payment_share": reports_sql.PAYMENT_SHARE_SQL,
    "order_status_share": reports_sql.ORDER_STATUS_SHARE_SQL,
    "top_products": reports_sql.TOP_PRODUCTS_SQL,
    "top_customers": reports_sql.TOP_CUSTOMERS_SQL,
    "top_states": reports_sql.TOP_STATES_SQL,
    "top_cities": reports_sql.TOP_CITIES_SQL,
    "completed_vs_pending": reports_sql.COMPLETED_VS_PENDING_SQL,
    "report_additivity_check": reports_sql.REPORT_ADDITIVITY_CHECK_SQL,
    "run_reports": reports_sql.RUN_REPORTS_SQL,
    "dashboard_panels": reports_sql.DASHBOARD_PANELS_SQL,
    "run_sales_reporting": reports_sql.SUMMARY_METRICS_SQL,
    "scan_sales_csv": lenient_sql.SCAN_SALES_CSV_SQL,
    "lenient_sales": lenient_sql.LENIENT_SALES_SQL,
    "lenient_summary": lenient_sql.LENIENT_SUMMARY_SQL,
    "lenient_top_categories": lenient_sql.LENIENT_TOP_CATEGORIES_SQL,
    "lenient_top_states": lenient_sql.LENIENT_TOP_STATES_SQL,
    "lenient_report": lenient_sql.LENIENT_REPORT_SQL,
    "lenient_vs_strict_reconciliation": lenient_sql.LENIENT_VS_STRICT_RECONCILIATION_SQL,
    "scan_product_catalog": catalog_sql.SCAN_PRODUCT_CATALOG_SQL,
    "normalize_catalog": catalog_sql.NORMALIZE_CATALOG_SQL,
    "ingest_catalog": catalog_sql.INGEST_CATALOG_SQL,
    "latest_catalog_products": catalog_sql.LATEST_CATALOG_PRODUCTS_SQL,
    "api_price_check": catalog_sql.API_PRICE_CHECK_SQL,
    "write_cleaned_csv": cleaning_sql.CLEAN_SALES_SQL,
    "write_report_csv": reports_sql.REVENUE_BY_STATE_SQL,
    "write_raw_csv": cleaning_sql.WRITE_RAW_CSV_SQL,
    "incremental_clean_by_landing": cleaning_sql.CLEAN_SALES_SQL,
    "revenue_by_customer_segment": reports_sql.REVENUE_BY_CUSTOMER_SEGMENT_SQL,
    "late_arrivals": cleaning_sql.LATE_ARRIVALS_SQL,
    "revenue_by_landing_month": cleaning_sql.REVENUE_BY_LANDING_MONTH_SQL,
    "rejected_lines_by_reason": cleaning_sql.REJECTED_LINES_BY_REASON_SQL,
    "payment_method_trend": reports_sql.PAYMENT_METHOD_TREND_SQL,
    "customer_features": customers_sql.CUSTOMER_FEATURES_SQL,
    "retention_cohorts": customers_sql.RETENTION_COHORTS_SQL,
    "products_bought_together": customers_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "current_transactions": customers_sql.CURRENT_TRANSACTIONS_SQL,
    "fulfilment_rates": customers_sql.FULFILMENT_RATES_SQL,
    "combine_sales_feeds": customers_sql.COMBINE_SALES_FEEDS_SQL,
    "withdraw_files": customers_sql.WITHDRAW_FILES_SQL,
    "catalog_price_history": customers_sql.CATALOG_PRICE_HISTORY_SQL,
    "compare_sales_with_catalog": customers_sql.COMPARE_SALES_WITH_CATALOG_SQL,
    "repair_rejected_lines": customers_sql.REPAIR_REJECTED_LINES_SQL,
    "changed_report_figures": customers_sql.CHANGED_REPORT_FIGURES_SQL,
    "forecast_demand": customers_sql.FORECAST_DEMAND_SQL,
    "publish_report_files": reports_sql.PUBLISH_REPORT_FILES_SQL,
}


def _norm(v, places):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    return v


def _rows(rows, places):
    return [tuple(_norm(v, places) for v in r) for r in rows]


@pytest.fixture(scope="module")
def odd_con():
    return duck(data_dir("odd"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, odd_con, name):
    folder = data_dir("odd")
    df = getattr(jobs, name)(spark, folder)
    places = 6
    got = _rows(df.collect(), places)
    want = _rows(odd_con.execute(CASES[name]).fetchall(), places)
    if name in LOOSE:
        assert len(got) == len(want)
        for g, w in zip(sorted(got, key=repr), sorted(want, key=repr)):
            for a, b in zip(g, w):
                assert (abs(a - b) <= 0.011) if isinstance(a, float) else a == b, name
        return
    assert sorted(map(repr, got)) == sorted(map(repr, want)), name
    if name in ORDERED:
        assert got == want, name


def test_flagship_at_smallest_scale(spark):
    folder = data_dir("sf0.001")
    got = _rows(jobs.revenue_by_category(spark, folder).collect(), 6)
    assert got == _rows(duck(folder).execute(reports_sql.REVENUE_BY_CATEGORY_SQL).fetchall(), 6)


def test_peek_returns_cleaned_rows(spark, odd_con):
    folder = data_dir("odd")
    peeked = _rows(jobs.peek_cleaned_rows(spark, folder).collect(), 6)
    cleaned = set(map(repr, _rows(odd_con.execute(cleaning_sql.CLEAN_SALES_SQL).fetchall(), 6)))
    assert len(peeked) == 3 and all(repr(r) in cleaned for r in peeked)


def test_approx_unique_counts_within_five_percent(spark, odd_con):
    folder = data_dir("odd")
    got = {r["year_month"]: r for r in jobs.approx_unique_counts(spark, folder).collect()}
    exact = odd_con.execute(
        f"SELECT substr(date, 1, 7), count(*), count(DISTINCT customer_id), count(DISTINCT product_name) "
        f"FROM ({cleaning_sql.CLEAN_SALES_SQL}) AS c GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for month, n, customers, products in exact:
        r = got[month]
        assert r["transaction_count"] == n
        assert abs(r["approx_customers"] - customers) <= 0.05 * customers
        assert abs(r["approx_products"] - products) <= 0.05 * products
