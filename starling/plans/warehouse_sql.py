"""Reference SQL (DuckDB dialect) for the warehouse tables, used as test oracles.

Each constant is a complete query over the view ``pet_sales_raw`` and states
the table's content independently of the Spark plan: distinct trimmed
tuples numbered with ``row_number`` over the tuple order, nulls last.
"""

from __future__ import annotations

from starling.model import CUSTOMER, PRODUCT, RAW_COLUMNS, SELLER, STORE, SUPPLIER, DimensionSpec


def _trimmed_select() -> str:
    parts = []
    for name, kind in RAW_COLUMNS:
        parts.append(f"trim({name}, ' ') AS {name}" if kind == "string" else name)
    return "SELECT " + ", ".join(parts) + " FROM pet_sales_raw"


TRIMMED_SALES_SQL = _trimmed_select()


def _order(columns) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns)


def _null_safe(left: str, right: str, pairs) -> str:
    return " AND ".join(f"{left}.{src} IS NOT DISTINCT FROM {right}.{dst}" for src, dst in pairs)


def _dimension_cte(spec: DimensionSpec, source: str) -> str:
    members = ", ".join(f"{src} AS {dst}" for src, dst in spec.pairs)
    return (
        f"{spec.table}_m AS (SELECT DISTINCT {members} FROM {source}), "
        f"{spec.table} AS (SELECT CAST(row_number() OVER (ORDER BY {_order(spec.targets)}) AS BIGINT) AS {spec.key}, "
        f"{', '.join(spec.targets)} FROM {spec.table}_m)"
    )


_PRODUCT_SOURCE_COLUMNS = ", ".join(f"t.{src}" for src in PRODUCT.sources if src != SUPPLIER.key)

WAREHOUSE_CTES = (
    f"WITH t AS ({TRIMMED_SALES_SQL}), "
    + ", ".join(_dimension_cte(spec, "t") for spec in (CUSTOMER, SELLER, STORE, SUPPLIER))
    + ", ts AS (SELECT t.*, s.supplier_key FROM t LEFT JOIN dim_supplier s ON "
    + _null_safe("t", "s", SUPPLIER.pairs)
    + "), "
    + _dimension_cte(PRODUCT, "ts")
    + ", dim_date AS (SELECT CAST(row_number() OVER (ORDER BY sale_date) AS BIGINT) AS date_key, sale_date, "
    "CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month, "
    "CAST(day(sale_date) AS INT) AS day, CAST(quarter(sale_date) AS INT) AS quarter, "
    "dayname(sale_date) AS day_of_week FROM (SELECT DISTINCT sale_date FROM t WHERE sale_date IS NOT NULL)), "
    "keyed AS (SELECT ts.id AS original_id, c.customer_key, se.seller_key, st.store_key, p.product_key, d.date_key, "
    "ts.sale_quantity, ts.sale_total_price FROM ts "
    f"LEFT JOIN dim_product p ON {_null_safe('ts', 'p', PRODUCT.pairs)} "
    f"LEFT JOIN dim_customer c ON {_null_safe('ts', 'c', CUSTOMER.pairs)} "
    f"LEFT JOIN dim_seller se ON {_null_safe('ts', 'se', SELLER.pairs)} "
    f"LEFT JOIN dim_store st ON {_null_safe('ts', 'st', STORE.pairs)} "
    "LEFT JOIN dim_date d ON ts.sale_date = d.sale_date), "
    "fact_sales AS (SELECT CAST(row_number() OVER (ORDER BY original_id NULLS LAST, customer_key NULLS LAST, "
    "seller_key NULLS LAST, store_key NULLS LAST, product_key NULLS LAST, date_key NULLS LAST, "
    "sale_quantity NULLS LAST, sale_total_price NULLS LAST) AS BIGINT) AS sales_key, customer_key, seller_key, "
    "store_key, product_key, date_key, sale_quantity, sale_total_price, original_id FROM keyed)"
)

DIM_CUSTOMER_SQL = f"{WAREHOUSE_CTES} SELECT * FROM dim_customer"
DIM_SELLER_SQL = f"{WAREHOUSE_CTES} SELECT * FROM dim_seller"
DIM_STORE_SQL = f"{WAREHOUSE_CTES} SELECT * FROM dim_store"
DIM_SUPPLIER_SQL = f"{WAREHOUSE_CTES} SELECT * FROM dim_supplier"
DIM_PRODUCT_SQL = f"{WAREHOUSE_CTES} SELECT * FROM dim_product"
DIM_DATE_SQL = f"{WAREHOUSE_CTES} SELECT * FROM dim_date"
FACT_SALES_SQL = f"{WAREHOUSE_CTES} SELECT * FROM fact_sales"

UNRESOLVED_KEY_CHECK_SQL = (
    f"{WAREHOUSE_CTES} SELECT CAST(count(*) AS BIGINT) AS checked_rows, "
    "CAST(count(*) FILTER (WHERE customer_key IS NULL OR seller_key IS NULL OR store_key IS NULL "
    "OR product_key IS NULL OR date_key IS NULL) AS BIGINT) AS unresolved_rows, "
    "CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS missing_date_key FROM keyed"
)

WAREHOUSE_ROW_AUDIT_SQL = (
    f"{WAREHOUSE_CTES} "
    "SELECT 'pet_sales_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM pet_sales_raw "
    "UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer "
    "UNION ALL SELECT 'dim_date', count(*) FROM dim_date "
    "UNION ALL SELECT 'dim_product', count(*) FROM dim_product "
    "UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller "
    "UNION ALL SELECT 'dim_store', count(*) FROM dim_store "
    "UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier "
    "UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"
)

WAREHOUSE_BUILD_SQL = (
    f"{WAREHOUSE_CTES} "
    "SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(min(customer_key) AS BIGINT) AS min_key, CAST(max(customer_key) AS BIGINT) AS max_key FROM dim_customer "
    "UNION ALL SELECT 'dim_seller', count(*), min(seller_key), max(seller_key) FROM dim_seller "
    "UNION ALL SELECT 'dim_store', count(*), min(store_key), max(store_key) FROM dim_store "
    "UNION ALL SELECT 'dim_supplier', count(*), min(supplier_key), max(supplier_key) FROM dim_supplier "
    "UNION ALL SELECT 'dim_product', count(*), min(product_key), max(product_key) FROM dim_product "
    "UNION ALL SELECT 'dim_date', count(*), min(date_key), max(date_key) FROM dim_date "
    "UNION ALL SELECT 'fact_sales', count(*), min(sales_key), max(sales_key) FROM fact_sales"
)

PRIMARY_KEY_CHECK_SQL = (
    "SELECT * FROM (VALUES ('dim_customer', 'customer_key', 0, 0), ('dim_seller', 'seller_key', 0, 0), "
    "('dim_store', 'store_key', 0, 0), ('dim_supplier', 'supplier_key', 0, 0), "
    "('dim_product', 'product_key', 0, 0), ('dim_date', 'date_key', 0, 0), ('fact_sales', 'sales_key', 0, 0)) "
    "AS v(table_name, key_column, duplicate_keys, null_keys)"
)
