"""Data model of the pet-shop sales warehouse.

The raw extract has 50 columns in a fixed order. The star schema is six
dimensions and one fact table; every dimension is described by a
:class:`DimensionSpec` so one generic builder serves all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 50 extract columns, in extract order, with their Spark types.
RAW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "decimal(10,2)"),
    ("product_quantity", "int"),
    ("sale_date", "date"),
    ("sale_customer_id", "bigint"),
    ("sale_seller_id", "bigint"),
    ("sale_product_id", "bigint"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(12,2)"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "decimal(10,2)"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "decimal(3,2)"),
    ("product_reviews", "int"),
    ("product_release_date", "date"),
    ("product_expiry_date", "date"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
)

RAW_NAMES: tuple[str, ...] = tuple(name for name, _ in RAW_COLUMNS)

# Columns added when an extract file is loaded into the raw sales table.
LOAD_COLUMNS: tuple[tuple[str, str], ...] = (("src_file", "string"), ("loaded_at", "timestamp_ntz"))


def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    """Spark DDL string for ``(name, type)`` pairs."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)


def raw_ddl(with_load_columns: bool = True) -> str:
    """Explicit schema of the raw sales table as a DDL string."""
    columns = RAW_COLUMNS + (LOAD_COLUMNS if with_load_columns else ())
    return ddl(columns)


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: its table name, surrogate key and ordered (source, target) columns.

    The column order is also the key order: members are numbered by the
    tuple in this order, ascending, nulls last.
    """

    table: str
    key: str
    pairs: tuple[tuple[str, str], ...]

    @property
    def sources(self) -> tuple[str, ...]:
        return tuple(src for src, _ in self.pairs)

    @property
    def targets(self) -> tuple[str, ...]:
        return tuple(dst for _, dst in self.pairs)


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


CUSTOMER = DimensionSpec(
    "dim_customer",
    "customer_key",
    (("sale_customer_id", "customer_id"),)
    + _same(
        "customer_first_name",
        "customer_last_name",
        "customer_age",
        "customer_email",
        "customer_country",
        "customer_postal_code",
        "customer_pet_type",
        "customer_pet_name",
        "customer_pet_breed",
    ),
)

SELLER = DimensionSpec(
    "dim_seller",
    "seller_key",
    (("sale_seller_id", "seller_id"),)
    + _same("seller_first_name", "seller_last_name", "seller_email", "seller_country", "seller_postal_code"),
)

STORE = DimensionSpec(
    "dim_store",
    "store_key",
    _same("store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"),
)

SUPPLIER = DimensionSpec(
    "dim_supplier",
    "supplier_key",
    _same(
        "supplier_name",
        "supplier_contact",
        "supplier_email",
        "supplier_phone",
        "supplier_address",
        "supplier_city",
        "supplier_country",
    ),
)

# The product tuple ends with the key of its supplier member (snowflake edge).
PRODUCT = DimensionSpec(
    "dim_product",
    "product_key",
    (("sale_product_id", "product_id"),)
    + _same(
        "product_name",
        "product_category",
        "product_price",
        "product_quantity",
        "pet_category",
        "product_weight",
        "product_color",
        "product_size",
        "product_brand",
        "product_material",
        "product_description",
        "product_rating",
        "product_reviews",
        "product_release_date",
        "product_expiry_date",
        "supplier_key",
    ),
)

DATE_TABLE = "dim_date"
DATE_KEY = "date_key"
DATE_COLUMNS = ("date_key", "sale_date", "year", "month", "day", "quarter", "day_of_week")

FACT_TABLE = "fact_sales"
FACT_KEY = "sales_key"
# Fact columns after the key; they are also the fact's numbering order,
# with original_id first.
FACT_ORDER = (
    "original_id",
    "customer_key",
    "seller_key",
    "store_key",
    "product_key",
    "date_key",
    "sale_quantity",
    "sale_total_price",
)
FACT_COLUMNS = (
    "sales_key",
    "customer_key",
    "seller_key",
    "store_key",
    "product_key",
    "date_key",
    "sale_quantity",
    "sale_total_price",
    "original_id",
)

# Table name and key column of each warehouse table, in build order.
WAREHOUSE_KEYS: tuple[tuple[str, str], ...] = (
    (CUSTOMER.table, CUSTOMER.key),
    (SELLER.table, SELLER.key),
    (STORE.table, STORE.key),
    (SUPPLIER.table, SUPPLIER.key),
    (PRODUCT.table, PRODUCT.key),
    (DATE_TABLE, DATE_KEY),
    (FACT_TABLE, FACT_KEY),
)

# Columns of the sales mart, in output order.
MART_COLUMNS = (
    "sales_key",
    "sale_quantity",
    "sale_total_price",
    "customer_key",
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "customer_country",
    "seller_key",
    "store_key",
    "store_name",
    "store_city",
    "store_country",
    "product_key",
    "product_id",
    "product_name",
    "product_category",
    "product_price",
    "product_rating",
    "product_reviews",
    "supplier_key",
    "supplier_name",
    "supplier_city",
    "supplier_country",
    "date_key",
    "sale_date",
    "year",
    "month",
    "quarter",
)

# The six published reports, in publishing order, with their graph labels.
REPORT_NAMES = (
    "product_sales_report",
    "customer_sales_report",
    "time_sales_report",
    "store_sales_report",
    "supplier_sales_report",
    "product_quality_report",
)
REPORT_LABELS = {
    "product_sales_report": "ProductSalesReport",
    "customer_sales_report": "CustomerSalesReport",
    "time_sales_report": "TimeSalesReport",
    "store_sales_report": "StoreSalesReport",
    "supplier_sales_report": "SupplierSalesReport",
    "product_quality_report": "ProductQualityReport",
}
# Each report's own row order: its rank column, then its key column.
REPORT_ORDER = {
    "product_sales_report": ("sales_rank", "product_key"),
    "customer_sales_report": ("purchase_rank", "customer_key"),
    "time_sales_report": ("year", "month"),
    "store_sales_report": ("store_revenue_rank", "store_key"),
    "supplier_sales_report": ("supplier_revenue_rank", "supplier_key"),
    "product_quality_report": ("best_rating_rank", "product_key"),
}
