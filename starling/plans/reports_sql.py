"""Reference SQL (DuckDB dialect) for the reports and analyses, used as test oracles.

Means are computed in exact integer arithmetic so that they round half-up
to six and then two places, as Spark's decimal ``avg`` followed by
``round(_, 2)`` does; DuckDB's own ``avg`` of a decimal is a double.
"""

from __future__ import annotations

from starling.plans.warehouse_sql import WAREHOUSE_CTES

MART_CTES = (
    WAREHOUSE_CTES
    + ", mart AS (SELECT f.sales_key, f.sale_quantity, f.sale_total_price, f.customer_key, c.customer_id, "
    "c.customer_first_name, c.customer_last_name, c.customer_country, f.seller_key, f.store_key, st.store_name, "
    "st.store_city, st.store_country, f.product_key, p.product_id, p.product_name, p.product_category, "
    "p.product_price, p.product_rating, p.product_reviews, p.supplier_key, su.supplier_name, su.supplier_city, "
    "su.supplier_country, f.date_key, d.sale_date, d.year, d.month, d.quarter FROM fact_sales f "
    "JOIN dim_customer c USING (customer_key) JOIN dim_seller se USING (seller_key) "
    "JOIN dim_store st USING (store_key) JOIN dim_product p USING (product_key) "
    "JOIN dim_supplier su ON su.supplier_key = p.supplier_key JOIN dim_date d USING (date_key))"
)


def avg2(col: str, scale: int = 2) -> str:
    """Mean of a decimal column with two-step half-up rounding, as DECIMAL(p, 2)."""
    units = f"CAST(round(sum({col}) * {10 ** scale}) AS HUGEINT)"
    n = f"count({col})"
    micro = f"((2 * abs({units}) * {10 ** (6 - scale)} + {n}) // (2 * {n}))"
    cents = f"(({micro} + 5000) // 10000)"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({units}) * {cents} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END"


def rev(col: str = "sale_total_price") -> str:
    return f"CAST(sum({col}) AS DECIMAL(23,2))"


def qty(col: str = "sale_quantity") -> str:
    return f"CAST(sum({col}) AS BIGINT)"


N = "CAST(count(*) AS BIGINT)"


def _dr(order: str) -> str:
    return f"CAST(dense_rank() OVER (ORDER BY {order}) AS BIGINT)"


PRODUCT_MEASURES_CTE = (
    "pm AS (SELECT product_key, product_id, product_name, product_category, "
    f"{qty()} AS total_quantity_sold, {rev()} AS total_revenue, {N} AS sales_count, "
    f"CAST({avg2('product_rating')} AS DECIMAL(4,2)) AS avg_rating, CAST(sum(product_reviews) AS BIGINT) AS total_reviews "
    "FROM mart GROUP BY ALL)"
)
PRODUCT_REPORT_CTE = (
    PRODUCT_MEASURES_CTE
    + ", pr AS (SELECT *, "
    + _dr("total_quantity_sold DESC NULLS LAST, total_revenue DESC NULLS LAST")
    + " AS sales_rank FROM pm)"
)
PRODUCT_SALES_REPORT_SQL = f"{MART_CTES}, {PRODUCT_REPORT_CTE} SELECT * FROM pr"

COUNTRY_COUNTS_CTE = (
    "cc AS (SELECT customer_country, CAST(count(DISTINCT customer_key) AS BIGINT) AS country_customer_count "
    "FROM dim_customer GROUP BY customer_country)"
)
CUSTOMERS_BY_COUNTRY_SQL = f"{WAREHOUSE_CTES}, {COUNTRY_COUNTS_CTE} SELECT * FROM cc"

CUSTOMER_REPORT_CTE = (
    COUNTRY_COUNTS_CTE
    + ", cm AS (SELECT m.customer_country, customer_key, customer_id, customer_first_name, customer_last_name, "
    f"{rev()} AS total_purchase_amount, {N} AS orders_count, CAST({avg2('sale_total_price')} AS DECIMAL(13,2)) AS avg_check "
    "FROM mart m GROUP BY ALL), "
    "cr AS (SELECT cm.*, cc.country_customer_count, "
    + _dr("total_purchase_amount DESC NULLS LAST, orders_count DESC NULLS LAST")
    + " AS purchase_rank FROM cm LEFT JOIN cc ON cm.customer_country = cc.customer_country)"
)
CUSTOMER_SALES_REPORT_SQL = f"{MART_CTES}, {CUSTOMER_REPORT_CTE} SELECT * FROM cr"


def _period_sql(periods: tuple[str, ...], label: str, revenue: str, quantity: str, previous: str) -> str:
    keys = ", ".join(f"CAST({p} AS INT) AS {p}" for p in periods)
    order = ", ".join(periods)
    return (
        f"{MART_CTES}, t0 AS (SELECT {keys}, {rev()} AS {revenue}, {qty()} AS {quantity}, {N} AS orders_count, "
        f"CAST({avg2('sale_total_price')} AS DECIMAL(13,2)) AS avg_order_amount FROM mart GROUP BY ALL), "
        f"t1 AS (SELECT *, lag({revenue}) OVER (ORDER BY {order}) AS {previous} FROM t0) "
        f"SELECT {order}, {revenue}, {quantity}, orders_count, avg_order_amount, {previous}, "
        f"CAST({revenue} - {previous} AS DECIMAL(25,2)) AS revenue_delta, '{label}' AS period FROM t1"
    )


TIME_SALES_REPORT_SQL = _period_sql(
    ("year", "month"), "month", "monthly_revenue", "monthly_quantity_sold", "previous_month_revenue"
)
YEARLY_TREND_SQL = _period_sql(("year",), "year", "yearly_revenue", "yearly_quantity_sold", "previous_year_revenue")
QUARTERLY_TREND_SQL = _period_sql(
    ("year", "quarter"), "quarter", "quarterly_revenue", "quarterly_quantity_sold", "previous_quarter_revenue"
)

STORE_REPORT_CTE = (
    f"sm AS (SELECT store_city, store_country, store_key, store_name, {rev()} AS total_revenue, "
    f"{qty()} AS total_quantity_sold, {N} AS orders_count, CAST({avg2('sale_total_price')} AS DECIMAL(13,2)) AS avg_check "
    "FROM mart GROUP BY ALL), "
    f"cityt AS (SELECT store_city, store_country, {N} AS city_country_sales_count, {rev()} AS city_country_revenue "
    "FROM mart GROUP BY ALL), "
    "sr AS (SELECT sm.*, cityt.city_country_sales_count, cityt.city_country_revenue, "
    + _dr("total_revenue DESC NULLS LAST, orders_count DESC NULLS LAST")
    + " AS store_revenue_rank FROM sm LEFT JOIN cityt ON sm.store_city = cityt.store_city "
    "AND sm.store_country = cityt.store_country)"
)
STORE_SALES_REPORT_SQL = f"{MART_CTES}, {STORE_REPORT_CTE} SELECT * FROM sr"

SUPPLIER_REPORT_CTE = (
    f"um AS (SELECT supplier_country, supplier_key, supplier_name, supplier_city, {rev()} AS total_revenue, "
    f"{qty()} AS total_quantity_sold, {N} AS orders_count, CAST({avg2('sale_total_price')} AS DECIMAL(13,2)) AS avg_check, "
    f"CAST({avg2('product_price')} AS DECIMAL(11,2)) AS avg_product_price FROM mart GROUP BY ALL), "
    f"ct AS (SELECT supplier_country, {N} AS supplier_country_sales_count, {rev()} AS supplier_country_revenue "
    "FROM mart GROUP BY ALL), "
    "ur AS (SELECT um.*, ct.supplier_country_sales_count, ct.supplier_country_revenue, "
    + _dr("total_revenue DESC NULLS LAST, orders_count DESC NULLS LAST")
    + " AS supplier_revenue_rank FROM um LEFT JOIN ct ON um.supplier_country = ct.supplier_country)"
)
SUPPLIER_SALES_REPORT_SQL = f"{MART_CTES}, {SUPPLIER_REPORT_CTE} SELECT * FROM ur"

CORRELATION_EXPR = (
    "CASE WHEN isnan(corr(CAST(total_quantity_sold AS DOUBLE), CAST(avg_rating AS DOUBLE))) THEN NULL "
    "ELSE corr(CAST(total_quantity_sold AS DOUBLE), CAST(avg_rating AS DOUBLE)) END"
)
QUALITY_REPORT_CTE = (
    f"corr_t AS (SELECT {CORRELATION_EXPR} AS c FROM pr), "
    "qr AS (SELECT product_key, product_id, product_name, product_category, avg_rating, total_reviews, "
    "total_quantity_sold, total_revenue, (SELECT c FROM corr_t) AS rating_sales_quantity_correlation, "
    + _dr("avg_rating DESC NULLS LAST, total_reviews DESC NULLS LAST")
    + " AS best_rating_rank, "
    + _dr("avg_rating ASC NULLS FIRST, total_reviews DESC NULLS LAST")
    + " AS worst_rating_rank, "
    + _dr("total_reviews DESC NULLS LAST, total_quantity_sold DESC NULLS LAST")
    + " AS reviews_rank FROM pr)"
)
PRODUCT_QUALITY_REPORT_SQL = f"{MART_CTES}, {PRODUCT_REPORT_CTE}, {QUALITY_REPORT_CTE} SELECT * FROM qr"

RATING_SALES_CORRELATION_SQL = (
    f"{MART_CTES}, {PRODUCT_REPORT_CTE} SELECT {CORRELATION_EXPR} AS rating_sales_quantity_correlation FROM pr"
)

SALES_BY_STORE_CITY_SQL = (
    f"{MART_CTES} SELECT store_city, store_country, {N} AS city_country_sales_count, "
    f"{rev()} AS city_country_revenue FROM mart GROUP BY ALL"
)
SALES_BY_SUPPLIER_COUNTRY_SQL = (
    f"{MART_CTES} SELECT supplier_country, {N} AS supplier_country_sales_count, "
    f"{rev()} AS supplier_country_revenue FROM mart GROUP BY ALL"
)
SALES_BY_STORE_COUNTRY_SQL = (
    f"{MART_CTES} SELECT store_country, {N} AS orders_count, {rev()} AS total_revenue, "
    f"{qty()} AS total_quantity_sold, CAST({avg2('sale_total_price')} AS DECIMAL(13,2)) AS avg_check "
    "FROM mart GROUP BY ALL"
)
REVENUE_BY_CATEGORY_SQL = (
    f"{MART_CTES} SELECT product_category, {rev()} AS total_revenue, {qty()} AS total_quantity_sold, "
    f"{N} AS sales_count FROM mart GROUP BY ALL"
)

TOP_PRODUCTS_SQL = (
    f"{MART_CTES}, {PRODUCT_REPORT_CTE} SELECT CAST(row_number() OVER (ORDER BY sales_rank, product_key) AS BIGINT) "
    "AS position, product_key, product_name, total_quantity_sold, total_revenue, sales_rank FROM pr "
    "ORDER BY sales_rank, product_key LIMIT 10"
)
TOP_CUSTOMERS_SQL = (
    f"{MART_CTES}, {CUSTOMER_REPORT_CTE} SELECT CAST(row_number() OVER (ORDER BY purchase_rank, customer_key) AS BIGINT) "
    "AS position, customer_key, customer_id, customer_first_name, customer_last_name, customer_country, "
    "total_purchase_amount, orders_count, avg_check, purchase_rank FROM cr ORDER BY purchase_rank, customer_key LIMIT 10"
)
TOP_STORES_SQL = (
    f"{MART_CTES}, {STORE_REPORT_CTE} SELECT CAST(row_number() OVER (ORDER BY store_revenue_rank, store_key) AS BIGINT) "
    "AS position, store_key, store_name, store_city, store_country, total_revenue, orders_count, avg_check, "
    "store_revenue_rank FROM sr ORDER BY store_revenue_rank, store_key LIMIT 5"
)
TOP_SUPPLIERS_SQL = (
    f"{MART_CTES}, {SUPPLIER_REPORT_CTE} SELECT CAST(row_number() OVER (ORDER BY supplier_revenue_rank, supplier_key) "
    "AS BIGINT) AS position, supplier_key, supplier_name, supplier_city, supplier_country, total_revenue, "
    "orders_count, avg_product_price, supplier_revenue_rank FROM ur ORDER BY supplier_revenue_rank, supplier_key LIMIT 5"
)
RATING_EXTREMES_SQL = (
    f"{MART_CTES}, {PRODUCT_REPORT_CTE}, {QUALITY_REPORT_CTE} "
    "SELECT * FROM (SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY best_rating_rank, product_key) AS BIGINT) "
    "AS position, product_key, product_name, avg_rating, total_reviews, best_rating_rank AS rating_rank FROM qr) "
    "WHERE position <= 10 UNION ALL "
    "SELECT * FROM (SELECT 'worst' AS side, CAST(row_number() OVER (ORDER BY worst_rating_rank, product_key) AS BIGINT) "
    "AS position, product_key, product_name, avg_rating, total_reviews, worst_rating_rank AS rating_rank FROM qr) "
    "WHERE position <= 10"
)
MOST_REVIEWED_PRODUCTS_SQL = (
    f"{MART_CTES}, {PRODUCT_REPORT_CTE}, {QUALITY_REPORT_CTE} "
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY reviews_rank, product_key) AS BIGINT) AS position, "
    "product_key, product_name, total_reviews, total_quantity_sold, reviews_rank FROM qr) WHERE position <= 10"
)

REPORT_REVENUE_RECONCILIATION_SQL = (
    f"{MART_CTES}, {PRODUCT_REPORT_CTE}, {CUSTOMER_REPORT_CTE}, {STORE_REPORT_CTE}, {SUPPLIER_REPORT_CTE}, "
    f"tr AS (SELECT year, month, {rev()} AS monthly_revenue, {qty()} AS monthly_quantity_sold, {N} AS orders_count "
    "FROM mart GROUP BY ALL) "
    "SELECT 'sales_mart' AS source, CAST(sum(sale_total_price) AS DECIMAL(38,2)) AS total_revenue, "
    "CAST(sum(sale_quantity) AS BIGINT) AS total_quantity, CAST(count(*) AS BIGINT) AS sale_rows FROM mart "
    "UNION ALL SELECT 'product_sales_report', sum(total_revenue), sum(total_quantity_sold), sum(sales_count) FROM pr "
    "UNION ALL SELECT 'customer_sales_report', sum(total_purchase_amount), NULL, sum(orders_count) FROM cr "
    "UNION ALL SELECT 'time_sales_report', sum(monthly_revenue), sum(monthly_quantity_sold), sum(orders_count) FROM tr "
    "UNION ALL SELECT 'store_sales_report', sum(total_revenue), sum(total_quantity_sold), sum(orders_count) FROM sr "
    "UNION ALL SELECT 'supplier_sales_report', sum(total_revenue), sum(total_quantity_sold), sum(orders_count) FROM ur"
)

CONFLICTING_BUSINESS_IDS_SQL = (
    f"{WAREHOUSE_CTES} "
    "SELECT 'customer' AS dimension, customer_id AS business_id, CAST(count(*) AS BIGINT) AS member_count, "
    "min(customer_key) AS first_key, max(customer_key) AS last_key FROM dim_customer GROUP BY customer_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'seller', seller_id, count(*), min(seller_key), max(seller_key) FROM dim_seller "
    "GROUP BY seller_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'product', product_id, count(*), min(product_key), max(product_key) FROM dim_product "
    "GROUP BY product_id HAVING count(*) > 1"
)

PRODUCT_SALES_BY_MONTH_SQL = (
    f"{MART_CTES} SELECT product_key, product_id, product_name, product_category, year, month, "
    f"{rev()} AS monthly_revenue, {qty()} AS monthly_quantity_sold FROM mart GROUP BY ALL"
)

CUSTOMER_SEGMENTS_SQL = (
    f"{MART_CTES}, b AS (SELECT customer_key, customer_id, max(sale_date) AS last_sale_date, {N} AS orders_count, "
    f"{rev()} AS total_purchase_amount FROM mart GROUP BY ALL), s AS (SELECT *, "
    "CAST(1 + 5 * (rank() OVER (ORDER BY last_sale_date) - 1) // count(*) OVER () AS INT) AS recency_score, "
    "CAST(1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER () AS INT) AS frequency_score, "
    "CAST(1 + 5 * (rank() OVER (ORDER BY total_purchase_amount NULLS FIRST) - 1) // count(*) OVER () AS INT) AS monetary_score FROM b) "
    "SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment FROM s"
)
