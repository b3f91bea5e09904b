"""Reference SQL (DuckDB dialect) for the row counts every export target must hold."""

from __future__ import annotations

from starling.plans.reports_sql import (
    CUSTOMER_REPORT_CTE,
    MART_CTES,
    PRODUCT_REPORT_CTE,
    STORE_REPORT_CTE,
    SUPPLIER_REPORT_CTE,
)

_REPORT_COUNTS = (
    f"{MART_CTES}, {PRODUCT_REPORT_CTE}, {CUSTOMER_REPORT_CTE}, {STORE_REPORT_CTE}, {SUPPLIER_REPORT_CTE}, "
    "tm AS (SELECT DISTINCT year, month FROM mart), "
    "counts AS (SELECT 'product_sales_report' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM pr "
    "UNION ALL SELECT 'customer_sales_report', count(*) FROM cr "
    "UNION ALL SELECT 'time_sales_report', count(*) FROM tm "
    "UNION ALL SELECT 'store_sales_report', count(*) FROM sr "
    "UNION ALL SELECT 'supplier_sales_report', count(*) FROM ur "
    "UNION ALL SELECT 'product_quality_report', count(*) FROM pr)"
)

COLUMNAR_REPORT_EXPORT_SQL = f"{_REPORT_COUNTS} SELECT table_name, row_count FROM counts"

EXPORT_ROW_AUDIT_SQL = (
    f"{_REPORT_COUNTS} SELECT t.target, c.table_name AS report, c.row_count AS record_count FROM counts c "
    "CROSS JOIN (VALUES ('columnar'), ('document'), ('wide_column'), ('graph'), ('key_value')) AS t(target)"
)
