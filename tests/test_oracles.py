"""Every query that has reference SQL against DuckDB over the sf0.01 tables."""

import pytest

from starling import jobs
from starling.plans import analyses_sql as AS
from starling.plans import exports_sql as ES
from starling.plans import extracts_sql as XS
from starling.plans import reports_sql as RS
from starling.plans import warehouse_sql as WS
from tests.oracle import assert_same, duck

CASES = {
    "trimmed_sales": (jobs.trimmed_sales, WS.TRIMMED_SALES_SQL),
    "dim_customer": (jobs.dim_customer, WS.DIM_CUSTOMER_SQL),
    "dim_seller": (jobs.dim_seller, WS.DIM_SELLER_SQL),
    "dim_store": (jobs.dim_store, WS.DIM_STORE_SQL),
    "dim_supplier": (jobs.dim_supplier, WS.DIM_SUPPLIER_SQL),
    "dim_product": (jobs.dim_product, WS.DIM_PRODUCT_SQL),
    "dim_date": (jobs.dim_date, WS.DIM_DATE_SQL),
    "fact_sales": (jobs.fact_sales, WS.FACT_SALES_SQL),
    "sales_mart": (jobs.sales_mart, RS.MART_CTES + " SELECT * FROM mart"),
    "unresolved_key_check": (jobs.unresolved_key_check, WS.UNRESOLVED_KEY_CHECK_SQL),
    "warehouse_build": (jobs.warehouse_build, WS.WAREHOUSE_BUILD_SQL),
    "warehouse_row_audit": (jobs.warehouse_row_audit, WS.WAREHOUSE_ROW_AUDIT_SQL),
    "product_sales_report": (jobs.product_sales_report, RS.PRODUCT_SALES_REPORT_SQL),
    "customer_sales_report": (jobs.customer_sales_report, RS.CUSTOMER_SALES_REPORT_SQL),
    "time_sales_report": (jobs.time_sales_report, RS.TIME_SALES_REPORT_SQL),
    "store_sales_report": (jobs.store_sales_report, RS.STORE_SALES_REPORT_SQL),
    "supplier_sales_report": (jobs.supplier_sales_report, RS.SUPPLIER_SALES_REPORT_SQL),
    "product_quality_report": (jobs.product_quality_report, RS.PRODUCT_QUALITY_REPORT_SQL),
    "customers_by_country": (jobs.customers_by_country, RS.CUSTOMERS_BY_COUNTRY_SQL),
    "rating_sales_correlation": (jobs.rating_sales_correlation, RS.RATING_SALES_CORRELATION_SQL),
    "sales_by_store_city": (jobs.sales_by_store_city, RS.SALES_BY_STORE_CITY_SQL),
    "sales_by_supplier_country": (jobs.sales_by_supplier_country, RS.SALES_BY_SUPPLIER_COUNTRY_SQL),
    "sales_by_store_country": (jobs.sales_by_store_country, RS.SALES_BY_STORE_COUNTRY_SQL),
    "revenue_by_category": (jobs.revenue_by_category, RS.REVENUE_BY_CATEGORY_SQL),
    "yearly_trend": (jobs.yearly_trend, RS.YEARLY_TREND_SQL),
    "quarterly_trend": (jobs.quarterly_trend, RS.QUARTERLY_TREND_SQL),
    "top_products": (jobs.top_products, RS.TOP_PRODUCTS_SQL),
    "top_customers": (jobs.top_customers, RS.TOP_CUSTOMERS_SQL),
    "top_stores": (jobs.top_stores, RS.TOP_STORES_SQL),
    "top_suppliers": (jobs.top_suppliers, RS.TOP_SUPPLIERS_SQL),
    "product_sales_by_month": (jobs.product_sales_by_month, RS.PRODUCT_SALES_BY_MONTH_SQL),
    "customer_segments": (jobs.customer_segments, RS.CUSTOMER_SEGMENTS_SQL),
    "rating_extremes": (jobs.rating_extremes, RS.RATING_EXTREMES_SQL),
    "most_reviewed_products": (jobs.most_reviewed_products, RS.MOST_REVIEWED_PRODUCTS_SQL),
    "report_revenue_reconciliation": (jobs.report_revenue_reconciliation, RS.REPORT_REVENUE_RECONCILIATION_SQL),
    "conflicting_business_ids": (jobs.conflicting_business_ids, RS.CONFLICTING_BUSINESS_IDS_SQL),
    "store_sales_rollup": (jobs.store_sales_rollup, AS.STORE_SALES_ROLLUP_SQL),
    "sale_amount_percentiles": (jobs.sale_amount_percentiles, AS.SALE_AMOUNT_PERCENTILES_SQL),
    "competing_store_prices": (jobs.competing_store_prices, AS.COMPETING_STORE_PRICES_SQL),
    "customer_history": (jobs.customer_history, AS.CUSTOMER_HISTORY_SQL),
    "seasonal_sales_index": (jobs.seasonal_sales_index, AS.SEASONAL_SALES_INDEX_SQL),
    "extract_file_profile": (jobs.extract_file_profile, XS.EXTRACT_FILE_PROFILE_SQL),
    "columnar_report_export": (jobs.columnar_report_export, ES.COLUMNAR_REPORT_EXPORT_SQL),
    "export_row_audit": (jobs.export_row_audit, ES.EXPORT_ROW_AUDIT_SQL),
}


@pytest.fixture(scope="module")
def sf01(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf01, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf01), duck(sf01), sql)


def test_odd_tables_dimensions_and_profile(spark, data_dir):
    odd = f"{data_dir}/odd"
    con = duck(odd)
    for fn, sql in (
        (jobs.dim_customer, WS.DIM_CUSTOMER_SQL),
        (jobs.dim_product, WS.DIM_PRODUCT_SQL),
        (jobs.dim_date, WS.DIM_DATE_SQL),
        (jobs.unresolved_key_check, WS.UNRESOLVED_KEY_CHECK_SQL),
        (jobs.extract_file_profile, XS.EXTRACT_FILE_PROFILE_SQL),
        (jobs.store_sales_rollup, AS.STORE_SALES_ROLLUP_SQL),
        (jobs.sale_amount_percentiles, AS.SALE_AMOUNT_PERCENTILES_SQL),
        (jobs.competing_store_prices, AS.COMPETING_STORE_PRICES_SQL),
        (jobs.customer_history, AS.CUSTOMER_HISTORY_SQL),
        (jobs.seasonal_sales_index, AS.SEASONAL_SALES_INDEX_SQL),
    ):
        assert_same(fn(spark, odd), con, sql)


def test_odd_tables_fact_fails_with_count(spark, data_dir):
    odd = f"{data_dir}/odd"
    expected = duck(odd).execute("SELECT count(*) FROM pet_sales_raw WHERE sale_date IS NULL").fetchone()[0]
    with pytest.raises(Exception) as err:
        jobs.fact_sales(spark, odd)
    assert getattr(err.value, "unresolved_rows", None) == expected


def test_primary_keys_hold(spark, sf01):
    rows = jobs.primary_key_check(spark, sf01).collect()
    assert len(rows) == 7 and all(r.duplicate_keys == 0 and r.null_keys == 0 for r in rows)


def test_approximate_counts_within_bound(spark, sf01):
    exact = {r.customer_country: r.country_customer_count for r in jobs.customers_by_country(spark, sf01).collect()}
    approx = {r.customer_country: r.approx_customer_count for r in jobs.approx_customers_by_country(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v)
