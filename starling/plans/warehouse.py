"""Star-schema build: trimmed raw sales to six dimensions, the fact and the mart.

Dimensions are the distinct trimmed attribute tuples, numbered 1..N in
tuple order (ascending, nulls last). The fact resolves every raw row to its
members with null-safe tuple lookups and is numbered in fact order. All
numbering is distributed (see :mod:`starling.operators.ordering`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import any_null, calendar_parts, trim_strings, tuple_id
from starling.model import (
    CUSTOMER,
    DATE_KEY,
    DATE_TABLE,
    FACT_COLUMNS,
    FACT_KEY,
    FACT_ORDER,
    FACT_TABLE,
    MART_COLUMNS,
    PRODUCT,
    RAW_NAMES,
    SELLER,
    STORE,
    SUPPLIER,
    DimensionSpec,
)
from starling.operators.copies import count_copies, expand_copies
from starling.operators.lookup import attach_key
from starling.operators.ordering import asc, ascending, number_rows
from starling.session import at_once

# Leading columns of a member tuple that part the members among tasks; long text comes later in every dimension.
RANGE_KEYS = 4

FACT_KEYS = ("customer_key", "seller_key", "store_key", "product_key", "date_key")


class UnresolvedKeysError(RuntimeError):
    """Raised when raw rows cannot be resolved to every dimension member."""

    def __init__(self, unresolved_rows: int):
        super().__init__(f"{unresolved_rows} raw sale rows have an unresolved dimension key (null sale_date)")
        self.unresolved_rows = unresolved_rows


@dataclass
class Warehouse:
    """The seven warehouse tables as DataFrames."""

    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            CUSTOMER.table: self.dim_customer,
            SELLER.table: self.dim_seller,
            STORE.table: self.dim_store,
            SUPPLIER.table: self.dim_supplier,
            PRODUCT.table: self.dim_product,
            DATE_TABLE: self.dim_date,
            FACT_TABLE: self.fact_sales,
        }


def trimmed_sales(raw: DataFrame) -> DataFrame:
    """The 50 extract columns with every string trimmed of U+0020 spaces."""
    return trim_strings(raw.select(*RAW_NAMES))


def dimension_members(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct attribute tuples of ``spec`` under their output names (nulls equal)."""
    return rows.select(*[F.col(src).alias(dst) for src, dst in spec.pairs]).distinct()


def number_members(members: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct tuples with a gap-free key in tuple order, nulls last, written out once by the numbering."""
    return number_rows(members, ascending(spec.targets), spec.key, range_keys=RANGE_KEYS).select(spec.key, *spec.targets)


def build_dimension(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The numbered members that ``rows`` hold."""
    return number_members(dimension_members(rows, spec), spec)


def attach_member(rows: DataFrame, dimension: DataFrame, spec: DimensionSpec, how: str = "left") -> DataFrame:
    """Rows with the key of their member in place of the id of its tuple, which stands in the column :func:`member_id` names."""
    name = member_id(spec)
    members = dimension.select(spec.key, tuple_id(own_columns(spec.targets)).alias(name), *_edge(spec))
    return attach_key(rows, members, spec.key, [(c, c) for c in (name, *_edge(spec))], how).drop(name)


def member_id(spec: DimensionSpec) -> str:
    return f"_{spec.table}_id"


def own_columns(columns: tuple[str, ...]) -> list[str]:
    """Columns of a member tuple that are given in the sales, so all but a product's supplier key."""
    return [c for c in columns if c != SUPPLIER.key]


def _edge(spec: DimensionSpec) -> list[str]:
    return [c for c in spec.targets if c == SUPPLIER.key]


def product_tuples(trimmed: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Sales with the id of their supplier tuple, and the columns that tell their products apart."""
    supplier = member_id(SUPPLIER)
    columns = [F.col(src).alias(dst) for src, dst in PRODUCT.pairs if src != SUPPLIER.key]
    return trimmed.withColumn(supplier, tuple_id(SUPPLIER.sources)), [*columns, F.col(supplier)]


def build_product_dimension(trimmed: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Products with their supplier's key, which is looked up per product instead of per sale."""
    rows, columns = product_tuples(trimmed)
    return number_members(attach_member(rows.select(*columns).distinct(), dim_supplier, SUPPLIER), PRODUCT)


def date_members(trimmed: DataFrame) -> DataFrame:
    return trimmed.where(F.col("sale_date").isNotNull()).select("sale_date").distinct()


def build_date_dimension(trimmed: DataFrame) -> DataFrame:
    """Observed non-null sale dates, keyed in date order, with calendar parts."""
    numbered = number_rows(date_members(trimmed), [asc("sale_date")], DATE_KEY)
    return numbered.select(DATE_KEY, "sale_date", *calendar_parts("sale_date"))


def build_dimensions(trimmed: DataFrame) -> dict[str, DataFrame]:
    """All six dimensions; those that don't need each other are built side by side."""

    def suppliers_and_products():
        dim_supplier = build_dimension(trimmed, SUPPLIER)
        return dim_supplier, build_product_dimension(trimmed, dim_supplier)

    (supplier, product), customer, seller, store, dates = at_once(
        trimmed.sparkSession,
        suppliers_and_products,
        lambda: build_dimension(trimmed, CUSTOMER),
        lambda: build_dimension(trimmed, SELLER),
        lambda: build_dimension(trimmed, STORE),
        lambda: build_date_dimension(trimmed),
    )
    return {
        CUSTOMER.table: customer,
        SELLER.table: seller,
        STORE.table: store,
        SUPPLIER.table: supplier,
        PRODUCT.table: product,
        DATE_TABLE: dates,
    }


def resolve_keys(
    trimmed: DataFrame, dims: dict[str, DataFrame], how: str = "left", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Each raw row with its five member keys, measures and raw id.

    Member tuples are replaced by their ids before the first lookup, so no
    text moves. Supplier is resolved before product, since the product tuple
    holds the supplier's key, and the dimensions with many members come last.
    With ``how='left'`` an unmatched tuple leaves its key null.
    """
    specs = (SUPPLIER, SELLER, STORE, CUSTOMER, PRODUCT)
    ids = [tuple_id(own_columns(spec.sources)).alias(member_id(spec)) for spec in specs]
    rows = trimmed.select("id", "sale_date", "sale_quantity", "sale_total_price", *carry, *ids)
    rows = attach_key(rows, dims[DATE_TABLE], DATE_KEY, (("sale_date", "sale_date"),), how)
    for spec in specs:
        rows = attach_member(rows, dims[spec.table], spec, how)
    return rows.select(
        F.col("id").alias("original_id"),
        *FACT_KEYS,
        "sale_quantity",
        "sale_total_price",
        F.col(SUPPLIER.key),
        *carry,
    )


def unresolved_counts(keyed: DataFrame) -> DataFrame:
    """One row: raw rows checked, rows with any unresolved key, rows without a date key."""
    return keyed.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(any_null(FACT_KEYS + (SUPPLIER.key,))).alias("unresolved_rows"),
        F.count_if(F.col(DATE_KEY).isNull()).alias("missing_date_key"),
    )


def number_facts(keyed: DataFrame, offset=0, order_prefix: tuple[str, ...] = ()) -> DataFrame:
    """Number fact rows 1..N in fact order (plus ``offset``).

    Rows equal in all eight order columns are interchangeable, so they are
    collapsed to a count and expanded with a copy index; the order is then
    total and a group of copies holding a third of all rows still spreads
    over many range partitions.
    """
    order_columns = order_prefix + FACT_ORDER
    tuples = count_copies(keyed.select(*order_columns), order_columns)
    expanded = expand_copies(tuples)
    numbered = number_rows(expanded, ascending(order_columns) + [asc("copy")], FACT_KEY, offset)
    return numbered.select(*FACT_COLUMNS, *order_prefix)


def build_fact(trimmed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact table; raises :class:`UnresolvedKeysError` if any row lacks a key.

    The check reads the numbered fact after it is materialized, so the
    lookups run once.
    """
    keyed = resolve_keys(trimmed, dims)
    fact = number_facts(keyed)
    unresolved = fact.where(any_null(FACT_KEYS)).count()
    if unresolved:
        raise UnresolvedKeysError(unresolved)
    return fact


def build_warehouse(raw: DataFrame) -> Warehouse:
    """Trim, build the six dimensions and the fact (checked before anything is written)."""
    trimmed = trimmed_sales(raw)
    dims = build_dimensions(trimmed)
    fact = build_fact(trimmed, dims)
    return Warehouse(
        dim_customer=dims[CUSTOMER.table],
        dim_seller=dims[SELLER.table],
        dim_store=dims[STORE.table],
        dim_supplier=dims[SUPPLIER.table],
        dim_product=dims[PRODUCT.table],
        dim_date=dims[DATE_TABLE],
        fact_sales=fact,
    )


def sales_mart(w: Warehouse, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each fact with its customer, seller, store, product, supplier and date members, and its columns ``carry``.

    Inner joins on surrogate keys: a fact whose key finds no member is
    dropped (never the case within one build). Supplier is reached through
    the product. The dimensions with many members come first, while the rows
    that move are still short.
    """
    customer = w.dim_customer.select(
        "customer_key", "customer_id", "customer_first_name", "customer_last_name", "customer_country"
    )
    seller = w.dim_seller.select("seller_key")
    store = w.dim_store.select("store_key", "store_name", "store_city", "store_country")
    product = w.dim_product.select(
        "product_key",
        "product_id",
        "product_name",
        "product_category",
        "product_price",
        "product_rating",
        "product_reviews",
        "supplier_key",
    )
    supplier = w.dim_supplier.select("supplier_key", "supplier_name", "supplier_city", "supplier_country")
    dates = w.dim_date.select("date_key", "sale_date", "year", "month", "quarter")
    mart = (
        w.fact_sales.join(customer, "customer_key")
        .join(product, "product_key")
        .join(seller, "seller_key")
        .join(store, "store_key")
        .join(supplier, "supplier_key")
        .join(dates, "date_key")
    )
    return mart.select(*MART_COLUMNS, *carry)
