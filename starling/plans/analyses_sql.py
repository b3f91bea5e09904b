"""Reference SQL (DuckDB dialect) for analyses that read the raw sales, used as test oracles.

Each statement follows the definition row by row, without the shortcuts of the Spark plans.
"""

from __future__ import annotations

from starling.model import CUSTOMER, RAW_COLUMNS, STORE, DimensionSpec
from starling.plans.warehouse_sql import WAREHOUSE_CTES

_KINDS = dict(RAW_COLUMNS)


def _member(spec: DimensionSpec, alias: str) -> str:
    """Join condition between raw sales ``r`` and a dimension's members."""
    trimmed = [(f"trim(r.{src}, ' ')" if _KINDS[src] == "string" else f"r.{src}", dst) for src, dst in spec.pairs]
    return " AND ".join(f"{src} IS NOT DISTINCT FROM {alias}.{dst}" for src, dst in trimmed)


_PLACED = (
    f"{WAREHOUSE_CTES}, placed AS (SELECT r.*, s.store_key, s.store_country AS country, s.store_city AS city "
    f"FROM pet_sales_raw r JOIN dim_store s ON {_member(STORE, 's')})"
)


def _level(name: str, columns: tuple[str, ...]) -> str:
    shown = ", ".join(f"{c if c in columns else 'NULL'} AS {alias}" for c, alias in (("country", "store_country"), ("city", "store_city"), ("store_key", "store_key")))
    group = f" GROUP BY {', '.join(columns)}" if columns else ""
    return (
        f"SELECT '{name}' AS level, {shown}, CAST(sum(sale_total_price) AS DECIMAL(23,2)) AS total_revenue, "
        f"CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold, count(*) AS orders_count FROM placed{group}"
    )


STORE_SALES_ROLLUP_SQL = f"{_PLACED} " + " UNION ALL ".join(
    [_level("store", ("country", "city", "store_key")), _level("city", ("country", "city")), _level("country", ("country",)), _level("all", ())]
)

SALE_AMOUNT_PERCENTILES_SQL = (
    "SELECT trim(product_category, ' ') AS product_category, count(sale_total_price) AS amounts_count, min(sale_total_price) AS min_amount, "
    + ", ".join(
        f"list_sort(list(sale_total_price) FILTER (WHERE sale_total_price IS NOT NULL))[(count(sale_total_price) * {p} + 99) // 100] AS {name}"
        for p, name in ((25, "p25"), (50, "median"), (75, "p75"), (90, "p90"), (99, "p99"))
    )
    + ", max(sale_total_price) AS max_amount FROM pet_sales_raw GROUP BY 1"
)

COMPETING_STORE_PRICES_SQL = (
    f"{_PLACED}, asked AS (SELECT DISTINCT sale_product_id, store_key, sale_date FROM placed WHERE sale_date IS NOT NULL), "
    "seen AS (SELECT a.sale_product_id, a.store_key, a.sale_date, o.sale_date AS other_price_date, min(o.product_price) AS other_price "
    "FROM asked a JOIN placed o ON o.sale_product_id = a.sale_product_id AND o.store_key <> a.store_key AND o.sale_date < a.sale_date "
    "AND o.product_price IS NOT NULL GROUP BY a.sale_product_id, a.store_key, a.sale_date, o.sale_date "
    "QUALIFY o.sale_date = max(o.sale_date) OVER (PARTITION BY a.sale_product_id, a.store_key, a.sale_date)) "
    "SELECT p.src_file, p.id, p.sale_product_id, p.store_key, p.sale_date, p.product_price, s.other_price_date, s.other_price, "
    "CAST(p.product_price - s.other_price AS DECIMAL(11,2)) AS price_gap FROM placed p LEFT JOIN seen s "
    "ON s.sale_product_id = p.sale_product_id AND s.store_key = p.store_key AND s.sale_date = p.sale_date WHERE p.sale_date IS NOT NULL"
)

CUSTOMER_HISTORY_SQL = (
    f"{WAREHOUSE_CTES}, days AS (SELECT r.sale_customer_id AS customer_id, r.sale_date, max(c.customer_key) AS customer_key "
    f"FROM pet_sales_raw r JOIN dim_customer c ON {_member(CUSTOMER, 'c')} "
    "WHERE r.sale_customer_id IS NOT NULL AND r.sale_date IS NOT NULL GROUP BY ALL), "
    "starts AS (SELECT * FROM days QUALIFY customer_key IS DISTINCT FROM lag(customer_key) OVER (PARTITION BY customer_id ORDER BY sale_date)) "
    "SELECT customer_id, customer_key, sale_date AS valid_from, "
    "CAST(lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) - 1 AS DATE) AS valid_to FROM starts"
)

SEASONAL_SALES_INDEX_SQL = (
    "WITH months AS (SELECT trim(product_category, ' ') AS product_category, year(sale_date) AS y, month(sale_date) AS m, sum(sale_total_price) AS revenue "
    "FROM pet_sales_raw WHERE sale_date IS NOT NULL AND sale_total_price IS NOT NULL GROUP BY ALL), "
    "means AS (SELECT product_category, m, count(*) AS years_observed, avg(revenue) AS average_revenue FROM months GROUP BY ALL) "
    "SELECT product_category, CAST(m AS INT) AS month, years_observed, average_revenue, "
    "average_revenue / nullif(avg(average_revenue) OVER (PARTITION BY product_category), 0) AS seasonal_index FROM means"
)
