"""Business questions answered from the mart, the reports and the dimensions.

Top-k answers never rank the whole report: each takes its first ``k`` rows
in (rank order, key) with a per-partition top-k, and ranks only those rows.
That rank equals the global dense rank, because every row that ranks above
a kept row is itself kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.columns import money_avg, money_sum, trim_strings, tuple_id
from starling.model import CUSTOMER, PRODUCT, RAW_NAMES, SELLER, STORE, DimensionSpec
from starling.operators.asof import last_seen_elsewhere
from starling.operators.components import connected_components
from starling.operators.lookup import attach_group_totals
from starling.operators.ordering import SortKey, asc, count_below, dense_rank_within, top_rows
from starling.operators.quantiles import exact_quantiles
from starling.plans import reports as R
from starling.plans.warehouse import attach_member, member_id

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def revenue_by_category(mart: DataFrame) -> DataFrame:
    return mart.groupBy("product_category").agg(
        money_sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").alias("total_quantity_sold"),
        F.count(F.lit(1)).alias("sales_count"),
    )


def yearly_trend(mart: DataFrame) -> DataFrame:
    return R.period_report(mart, ("year",), "year")


def quarterly_trend(mart: DataFrame) -> DataFrame:
    return R.period_report(mart, ("year", "quarter"), "quarter")


def sales_by_store_country(mart: DataFrame) -> DataFrame:
    return mart.groupBy("store_country").agg(
        F.count(F.lit(1)).alias("orders_count"),
        money_sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").alias("total_quantity_sold"),
        money_avg("sale_total_price").alias("avg_check"),
    )


def sales_by_store_city(mart: DataFrame) -> DataFrame:
    return mart.groupBy("store_city", "store_country").agg(
        F.count(F.lit(1)).alias("city_country_sales_count"),
        money_sum("sale_total_price").alias("city_country_revenue"),
    )


def sales_by_supplier_country(mart: DataFrame) -> DataFrame:
    return mart.groupBy("supplier_country").agg(
        F.count(F.lit(1)).alias("supplier_country_sales_count"),
        money_sum("sale_total_price").alias("supplier_country_revenue"),
    )


def _top_ranked(
    rows: DataFrame, rank_order: list[SortKey], key: str, k: int, rank_name: str, columns: list[str]
) -> DataFrame:
    head = top_rows(rows, rank_order + [asc(key)], k)
    ranked = dense_rank_within(head, rank_order, rank_name)
    return ranked.select("position", *columns, rank_name)


def top_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product members, ties at the cut broken by product key."""
    return _top_ranked(
        products,
        R.SALES_RANK,
        "product_key",
        k,
        "sales_rank",
        ["product_key", "product_name", "total_quantity_sold", "total_revenue"],
    )


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    return _top_ranked(
        customers,
        R.PURCHASE_RANK,
        "customer_key",
        k,
        "purchase_rank",
        [
            "customer_key",
            "customer_id",
            "customer_first_name",
            "customer_last_name",
            "customer_country",
            "total_purchase_amount",
            "orders_count",
            "avg_check",
        ],
    )


def top_stores(stores: DataFrame, k: int = 5) -> DataFrame:
    return _top_ranked(
        stores,
        R.STORE_RANK,
        "store_key",
        k,
        "store_revenue_rank",
        ["store_key", "store_name", "store_city", "store_country", "total_revenue", "orders_count", "avg_check"],
    )


def top_suppliers(suppliers: DataFrame, k: int = 5) -> DataFrame:
    return _top_ranked(
        suppliers,
        R.SUPPLIER_RANK,
        "supplier_key",
        k,
        "supplier_revenue_rank",
        [
            "supplier_key",
            "supplier_name",
            "supplier_city",
            "supplier_country",
            "total_revenue",
            "orders_count",
            "avg_product_price",
        ],
    )


def rating_extremes(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best- and ``k`` worst-rated products; unrated products are the worst."""
    columns = ["product_key", "product_name", "avg_rating", "total_reviews"]
    best = _top_ranked(products, R.BEST_RATING_RANK, "product_key", k, "rating_rank", columns)
    worst = _top_ranked(products, R.WORST_RATING_RANK, "product_key", k, "rating_rank", columns)
    return best.select(F.lit("best").alias("side"), "*").unionByName(
        worst.select(F.lit("worst").alias("side"), "*")
    )


def most_reviewed_products(products: DataFrame, k: int = 10) -> DataFrame:
    return _top_ranked(
        products,
        R.REVIEWS_RANK,
        "product_key",
        k,
        "reviews_rank",
        ["product_key", "product_name", "total_reviews", "total_quantity_sold"],
    )


def report_revenue_reconciliation(mart: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, volume and sale rows as accounted by the mart and each report.

    Ranks do not change sums, so the report measures are summed before
    ranking; every sum is exact at two places, so all non-null values in a
    column agree.
    """

    def totals(source: str, df: DataFrame, revenue: str, quantity: str | None, rows: str | None) -> DataFrame:
        return df.agg(
            F.lit(source).alias("source"),
            F.sum(revenue).cast("decimal(38,2)").alias("total_revenue"),
            (F.sum(quantity) if quantity else F.lit(None)).cast("bigint").alias("total_quantity"),
            (F.sum(rows) if rows else F.count(F.lit(1))).cast("bigint").alias("sale_rows"),
        )

    parts = [
        totals("sales_mart", mart, "sale_total_price", "sale_quantity", None),
        totals("product_sales_report", R.product_measures(mart), "total_revenue", "total_quantity_sold", "sales_count"),
        totals("customer_sales_report", R.customer_measures(mart, dim_customer), "total_purchase_amount", None, "orders_count"),
        totals("time_sales_report", R.time_sales_report(mart), "monthly_revenue", "monthly_quantity_sold", "orders_count"),
        totals("store_sales_report", R.store_measures(mart), "total_revenue", "total_quantity_sold", "orders_count"),
        totals("supplier_sales_report", R.supplier_measures(mart), "total_revenue", "total_quantity_sold", "orders_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_business_ids(dims: dict[str, DataFrame]) -> DataFrame:
    """Business ids held by two or more members of the customer, seller or product dimension."""
    out = None
    for label, spec in (("customer", CUSTOMER), ("seller", SELLER), ("product", PRODUCT)):
        id_column = spec.targets[0]
        part = (
            dims[spec.table]
            .groupBy(id_column)
            .agg(
                F.count(F.lit(1)).alias("member_count"),
                F.min(spec.key).alias("first_key"),
                F.max(spec.key).alias("last_key"),
            )
            .where(F.col("member_count") > 1)
            .select(
                F.lit(label).alias("dimension"),
                F.col(id_column).alias("business_id"),
                "member_count",
                "first_key",
                "last_key",
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def approx_customers_by_country(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct customer tuples per country, straight from trimmed raw rows.

    One HyperLogLog++ sketch per country is merged map-side, so no distinct
    or dimension build is needed. The hash of a struct skips nulls, so the
    struct also says which columns are null; nulls then count as equal values.
    """
    trimmed = trim_strings(raw.select(*RAW_NAMES))
    members = F.struct(*[c for src in CUSTOMER.sources for c in (F.col(src), F.col(src).isNull())])
    return trimmed.groupBy("customer_country").agg(
        F.approx_count_distinct(members, relative_error).alias("approx_customer_count")
    )


def product_sales_by_month(mart: DataFrame) -> DataFrame:
    """Revenue and volume of every product member in every month in which it was sold."""
    return mart.groupBy(*R.PRODUCT_GROUP, "year", "month").agg(
        money_sum("sale_total_price").alias("monthly_revenue"), F.sum("sale_quantity").alias("monthly_quantity_sold")
    )


def customer_segments(mart: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer member, each scored from 1 (worst) to 5 (best).

    A score says how many fifths of all members are strictly worse, so equal
    values get equal scores.
    """
    bought = mart.groupBy("customer_key", "customer_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("orders_count"),
        money_sum("sale_total_price").alias("total_purchase_amount"),
    )
    measures = {"recency": "last_sale_date", "frequency": "orders_count", "monetary": "total_purchase_amount"}
    ranked = count_below(bought, "customer_key", {f"_{m}": asc(c, nulls_first=True) for m, c in measures.items()})
    members = ranked.agg(F.count(F.lit(1))).scalar()
    scores = [(1 + F.floor(5 * F.col(f"_{m}") / members)).cast("int").alias(f"{m}_score") for m in measures]
    scored = ranked.select(*bought.columns, *scores)
    return scored.withColumn("segment", F.concat(*[F.col(f"{m}_score") for m in measures]))


def customer_identity_groups(dim_customer: DataFrame) -> DataFrame:
    """Customer members that are one person because a chain of equal ids or equal emails connects them.

    Every member is linked to the first member with its id and to the first
    with its email, so an id or email held by many costs one link each.
    """
    members = dim_customer.select(
        "customer_key",
        F.col("customer_id").cast("string").alias("id"),
        F.nullif(F.translate("customer_email", UPPER, UPPER.lower()), F.lit("")).alias("email"),
    )
    links = []
    for column in ("id", "email"):
        held = members.where(F.col(column).isNotNull())
        first = held.groupBy(column).agg(F.min("customer_key").alias("b"))
        links.append(held.join(first, column).select(F.col("customer_key").alias("a"), "b").where("a <> b"))
    persons = connected_components(links[0].unionByName(links[1])).withColumnRenamed("node", "customer_key")
    named = members.join(persons, "customer_key", "left").select(
        "customer_key", F.coalesce("component", "customer_key").alias("person_key")
    )
    sizes = named.groupBy("person_key").agg(F.count(F.lit(1)).alias("member_count"))
    return attach_group_totals(named, sizes, ["person_key"]).select("customer_key", "person_key", "member_count")


def _with_member(raw: DataFrame, dimension: DataFrame, spec: DimensionSpec, *columns: str) -> DataFrame:
    """Columns of raw sales with the key of their member; text is trimmed for the lookup only."""
    kinds = dict(raw.dtypes)
    member = tuple_id([F.trim(c) if kinds[c] == "string" else F.col(c) for c in spec.sources])
    return attach_member(raw.select(*columns, member.alias(member_id(spec))), dimension, spec)


def store_sales_rollup(raw: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Totals by store, city, country and over all sales in one table; ``level`` tells a total from a null value.

    Sales are summed per store first, so the levels are built from one row per store.
    """
    sums = _with_member(raw, dim_store, STORE, "sale_total_price", "sale_quantity").groupBy(STORE.key).agg(
        F.sum("sale_total_price").alias("_revenue"), F.sum("sale_quantity").alias("_quantity"), F.count(F.lit(1)).alias("_rows")
    )
    stores = attach_group_totals(sums, dim_store.select(STORE.key, "store_country", "store_city"), [STORE.key])
    country, city, key = F.col("store_country"), F.col("store_city"), F.col(STORE.key)
    levels = {0: "store", 1: "city", 3: "country", 7: "all"}
    named = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
    totals = stores.groupingSets([[country, city, key], [country, city], [country], []], country, city, key).agg(
        named[F.grouping_id().cast("int")].alias("level"),
        F.round(F.sum("_revenue"), 2).cast("decimal(23,2)").alias("total_revenue"),
        F.sum("_quantity").alias("total_quantity_sold"),
        F.sum("_rows").alias("orders_count"),
    )
    return totals.select("level", "store_country", "store_city", STORE.key, "total_revenue", "total_quantity_sold", "orders_count")


def sale_amount_percentiles(raw: DataFrame) -> DataFrame:
    """Exact percentiles of the amounts charged in each product category."""
    names = {0: "min_amount", 25: "p25", 50: "median", 75: "p75", 90: "p90", 99: "p99", 100: "max_amount"}
    cents = (F.col("sale_total_price") * 100).cast("bigint")
    amounts = raw.select(F.trim("product_category").alias("product_category"), cents.alias("cents"))
    found = exact_quantiles(amounts, "product_category", "cents", list(names))
    values = [(F.col("found")[i] / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,2)").alias(name) for i, name in enumerate(names.values())]
    return found.select("product_category", F.col("count").alias("amounts_count"), *values)


def competing_store_prices(raw: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Each dated sale with the lowest price of its product on the last earlier day that another store sold it."""
    columns = ("src_file", "id", "sale_product_id", "sale_date", "product_price")
    sales = _with_member(raw.where(F.col("sale_date").isNotNull()), dim_store, STORE, *columns)
    seen = last_seen_elsewhere(sales, "sale_product_id", STORE.key, "sale_date", "product_price", ("other_price_date", "other_price"))
    gap = (F.col("product_price") - F.col("other_price")).cast("decimal(11,2)").alias("price_gap")
    return seen.select("src_file", "id", "sale_product_id", STORE.key, "sale_date", "product_price", "other_price_date", "other_price", gap)


def customer_history(raw: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Which member stood for each customer id from when to when.

    Sales are reduced to one row per id and day, so an id's window has no more rows than the calendar has days.
    """
    bought = raw.where(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
    keyed = _with_member(bought, dim_customer, CUSTOMER, "sale_customer_id", "sale_date")
    days = keyed.groupBy(F.col("sale_customer_id").alias("customer_id"), F.col("sale_date").alias("valid_from")).agg(F.max(CUSTOMER.key).alias(CUSTOMER.key))
    order = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = days.withColumn("_before", F.lag(CUSTOMER.key).over(order)).where(~F.col(CUSTOMER.key).eqNullSafe(F.col("_before")))
    return starts.select("customer_id", CUSTOMER.key, "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"))


def seasonal_sales_index(raw: DataFrame) -> DataFrame:
    """How a category's revenue in each calendar month compares with its average month."""
    sold = raw.where(F.col("sale_date").isNotNull() & F.col("sale_total_price").isNotNull())
    months = sold.groupBy(F.trim("product_category").alias("product_category"), F.year("sale_date").alias("_year"), F.month("sale_date").alias("month"))
    means = months.agg(F.sum("sale_total_price").cast("double").alias("_revenue")).groupBy("product_category", "month")
    means = means.agg(F.count(F.lit(1)).alias("years_observed"), F.avg("_revenue").alias("average_revenue"))
    typical = F.nullif(F.avg("average_revenue").over(Window.partitionBy("product_category")), F.lit(0.0))
    return means.withColumn("seasonal_index", F.col("average_revenue") / typical)
