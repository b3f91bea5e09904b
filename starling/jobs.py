"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the Parquet tables it needs from ``source_dir``, builds its plan
with the modules in :mod:`starling.plans`, writes what it publishes under
:func:`starling.session.output_root`, and returns its result DataFrame.

Many jobs share the warehouse and the reports, so those are built once per
session and input folder and reused.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.model import REPORT_NAMES
from starling.plans import analyses as A
from starling.plans import checks as C
from starling.plans import exports as E
from starling.plans import extracts as X
from starling.plans import incremental as I
from starling.plans import reports as R
from starling.plans import warehouse as W
from starling.refresh import latest_changes, refresh_reports, report_rows
from starling.session import at_once, located, modified, output_root, stage
from starling.sinks.clients import deliver_reports
from starling.sinks.files import read_written, write_table
from starling.sinks.versions import commit, latest, merge_runs, new_run, publish, read_note, read_runs, replace, write_note
from starling.sources.files import read_extract_texts
from starling.sources.tables import read_extract_files, read_kv_snapshot, read_raw_sales, table_path

_CACHE: dict[tuple, dict] = {}


def _memo(spark: SparkSession, source_dir: str, name: str, build):
    """What ``build`` made from unchanged inputs in this session; only for tables that are read, never for publishing."""
    tables = ("pet_sales_raw", "sale_extract_files", "kv_snapshot")
    stamps = tuple(modified(spark, table_path(source_dir, t)) for t in tables)
    state = _CACHE.setdefault((spark.sparkContext.applicationId, located(source_dir), stamps), {})
    if name not in state:
        state[name] = build()
    return state[name]


# ---------------------------------------------------------------- warehouse


def _trimmed(spark, source_dir):
    return W.trimmed_sales(read_raw_sales(spark, source_dir))


def _dims(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return _memo(spark, source_dir, "dims", lambda: W.build_dimensions(_trimmed(spark, source_dir)))


def _warehouse(spark: SparkSession, source_dir: str) -> W.Warehouse:
    def build():
        dims = _dims(spark, source_dir)
        fact = W.build_fact(_trimmed(spark, source_dir), dims)
        return W.Warehouse(fact_sales=fact, **dims)

    return _memo(spark, source_dir, "warehouse", build)


def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return _memo(spark, source_dir, "mart", lambda: stage(W.sales_mart(_warehouse(spark, source_dir)), "mart"))


def trimmed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales with every string column trimmed of U+0020 spaces."""
    return _trimmed(spark, source_dir)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dims(spark, source_dir)["dim_customer"]


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dims(spark, source_dir)["dim_seller"]


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dims(spark, source_dir)["dim_store"]


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dims(spark, source_dir)["dim_supplier"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dims(spark, source_dir)["dim_product"]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dims(spark, source_dir)["dim_date"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table; fails with the unresolved row count if any sale_date is null."""
    return _warehouse(spark, source_dir).fact_sales


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir)


def unresolved_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows checked, rows with an unresolved key and rows without a date key; never fails."""
    keyed = W.resolve_keys(_trimmed(spark, source_dir), _dims(spark, source_dir))
    return W.unresolved_counts(keyed)


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.primary_key_violations(_warehouse(spark, source_dir).tables())


def _publish_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the seven tables side by side, check what was written, then publish it; one row per table with its key range."""
    run = new_run(root)
    at_once(spark, *[lambda name=name, df=df: write_table(df, run, name) for name, df in tables.items()])
    written = {name: read_written(spark, run, name) for name in tables}
    C.assert_primary_keys(written)
    replace(spark, root, run)
    return C.key_ranges(written)


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and write the seven tables; one row per table with its key range."""
    return _publish_warehouse(spark, _warehouse(spark, source_dir).tables(), _export_root(spark, source_dir, "warehouse"))


def warehouse_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = dict(_warehouse(spark, source_dir).tables())
    tables["pet_sales_raw"] = read_raw_sales(spark, source_dir)
    return C.row_counts(tables)


# ------------------------------------------------------------------ reports


def _product_report(spark, source_dir):
    return _memo(spark, source_dir, "product_report", lambda: R.product_sales_report(_mart(spark, source_dir)))


def _reports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    def build():
        mart = _mart(spark, source_dir)
        dim_cust = _warehouse(spark, source_dir).dim_customer

        def products():
            report = stage(_product_report(spark, source_dir), "product_sales_report")
            return report, stage(R.product_quality_report(report), "product_quality_report")

        (product, quality), customer, time, store, supplier = at_once(
            spark,
            products,
            lambda: stage(R.customer_sales_report(mart, dim_cust), "customer_sales_report"),
            lambda: stage(R.time_sales_report(mart), "time_sales_report"),
            lambda: stage(R.store_sales_report(mart), "store_sales_report"),
            lambda: stage(R.supplier_sales_report(mart), "supplier_sales_report"),
        )
        return {
            "product_sales_report": product,
            "customer_sales_report": customer,
            "time_sales_report": time,
            "store_sales_report": store,
            "supplier_sales_report": supplier,
            "product_quality_report": quality,
        }

    return _memo(spark, source_dir, "reports", build)


def product_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _product_report(spark, source_dir)


def customer_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_sales_report(_mart(spark, source_dir), _warehouse(spark, source_dir).dim_customer)


def time_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.time_sales_report(_mart(spark, source_dir))


def store_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_sales_report(_mart(spark, source_dir))


def supplier_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.supplier_sales_report(_mart(spark, source_dir))


def product_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_quality_report(stage(R.product_measures(_mart(spark, source_dir)), "products"))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_by_country(_dims(spark, source_dir)["dim_customer"])


def rating_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rating_sales_correlation(R.product_measures(_mart(spark, source_dir)))


def sales_by_store_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_by_store_city(_mart(spark, source_dir))


def sales_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_by_supplier_country(_mart(spark, source_dir))


def sales_by_store_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_by_store_country(_mart(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.revenue_by_category(_mart(spark, source_dir))


def yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.yearly_trend(_mart(spark, source_dir))


def quarterly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.quarterly_trend(_mart(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return A.top_products(R.product_measures(_mart(spark, source_dir)), k)


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    mart = _mart(spark, source_dir)
    return A.top_customers(R.customer_measures(mart, _warehouse(spark, source_dir).dim_customer), k)


def top_stores(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return A.top_stores(R.store_measures(_mart(spark, source_dir)), k)


def top_suppliers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return A.top_suppliers(R.supplier_measures(_mart(spark, source_dir)), k)


def rating_extremes(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return A.rating_extremes(R.product_measures(_mart(spark, source_dir)), k)


def most_reviewed_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return A.most_reviewed_products(R.product_measures(_mart(spark, source_dir)), k)


def report_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = _mart(spark, source_dir)
    return A.report_revenue_reconciliation(mart, _warehouse(spark, source_dir).dim_customer)


def conflicting_business_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.conflicting_business_ids(_dims(spark, source_dir))


def approx_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_customers_by_country(read_raw_sales(spark, source_dir))


def product_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_sales_by_month(_mart(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_segments(_mart(spark, source_dir))


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_identity_groups(_dims(spark, source_dir)["dim_customer"])


def store_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.store_sales_rollup(read_raw_sales(spark, source_dir), _dims(spark, source_dir)["dim_store"])


def sale_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sale_amount_percentiles(read_raw_sales(spark, source_dir))


def competing_store_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.competing_store_prices(read_raw_sales(spark, source_dir), _dims(spark, source_dir)["dim_store"])


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_history(read_raw_sales(spark, source_dir), _dims(spark, source_dir)["dim_customer"])


def seasonal_sales_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.seasonal_sales_index(read_raw_sales(spark, source_dir))


# ------------------------------------------------------------------ exports


def _filled(spark, source_dir):
    return _memo(spark, source_dir, "filled", lambda: E.filled_reports(_reports(spark, source_dir)))


def _records(spark, source_dir):
    return _memo(spark, source_dir, "records", lambda: stage(E.all_records(_filled(spark, source_dir)), "records"))


def _export_root(spark, source_dir, target):
    return f"{output_root(spark, source_dir)}/{target}"


def _current(spark: SparkSession, source_dir: str, target: str, publish_now) -> str:
    """The run folder published last for a target; it is published anew if there is none or the raw sales have changed since."""
    runs = latest(spark, _export_root(spark, source_dir, target)).runs
    if runs and read_note(spark, runs[-1]) == _sales_stamp(spark, source_dir):
        return runs[-1]
    return publish_now(spark, source_dir)


def _sales_stamp(spark: SparkSession, source_dir: str) -> str:
    """Time of change and size of the raw sales table."""
    return str(modified(spark, table_path(source_dir, "pet_sales_raw")))


def _publish_rows(
    spark: SparkSession, source_dir: str, target: str, rows: DataFrame, table: str | None = None, fmt: str = "parquet", by: str | None = None
) -> str:
    """Publish ``rows``, in a folder for each value of the column ``table`` if one is given, and return the run folder.

    Rows ordered ``by`` a column let a reader of one value skip all files and row groups that end before it or begin after it.
    """
    if by:
        rows = rows.repartitionByRange(table, by).sortWithinPartitions(table, by)
    root = _export_root(spark, source_dir, target)
    run = new_run(root)
    writer = rows.write.format(fmt)
    stamp = _sales_stamp(spark, source_dir)
    (writer.partitionBy(table) if table else writer).save(run)
    write_note(spark, run, stamp)
    replace(spark, root, run)
    return run


def _columnar_export(spark: SparkSession, source_dir: str) -> str:
    return publish(spark, _export_root(spark, source_dir, "columnar"), _filled(spark, source_dir), note=_sales_stamp(spark, source_dir))


def columnar_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the six filled reports as tables; one row per table with its row count."""
    run = _columnar_export(spark, source_dir)
    return C.row_counts({name: read_written(spark, run, name) for name in REPORT_NAMES})


def _document_export(spark: SparkSession, source_dir: str) -> str:
    return _publish_rows(spark, source_dir, "documents", E.documents(_filled(spark, source_dir)), "collection", "text")


def _read_documents(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema("value string, collection string").text(run).select("collection", F.col("value").alias("document"))


def document_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one JSON document per report row into a collection per report."""
    return _read_documents(spark, _document_export(spark, source_dir))


def _wide_column_export(spark: SparkSession, source_dir: str) -> str:
    return _publish_rows(spark, source_dir, "wide_column", E.wide_column_rows(_records(spark, source_dir)), "table_name", by="id")


def _read_wide_column(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema("id string, payload string, table_name string").parquet(run).select("table_name", "id", "payload")


def wide_column_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``(id, payload)`` rows into one table per report; all six are replaced at once."""
    return _read_wide_column(spark, _wide_column_export(spark, source_dir))


def _graph_export(spark: SparkSession, source_dir: str) -> str:
    return _publish_rows(spark, source_dir, "graph", E.graph_nodes(_records(spark, source_dir)))


def graph_node_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one labelled node per report row, replacing each label's nodes."""
    return spark.read.parquet(_graph_export(spark, source_dir))


def _kv_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.key_value_entries(_records(spark, source_dir), E.report_counts(_filled(spark, source_dir)))


def _kv_export(spark: SparkSession, source_dir: str) -> str:
    return _publish_rows(spark, source_dir, "key_value", E.key_value_store_after_flush(_kv_entries(spark, source_dir)))


def key_value_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty the store, then write one key per record and a count key per report."""
    return spark.read.parquet(_kv_export(spark, source_dir))


def key_value_scoped_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace only the six reports' keys in a shared store; other keys survive."""
    after = E.key_value_store_after_scoped_refresh(read_kv_snapshot(spark, source_dir), _kv_entries(spark, source_dir))
    return spark.read.parquet(_publish_rows(spark, source_dir, "key_value_shared", after))


def send_reports(spark: SparkSession, source_dir: str, clients: Mapping[str, Callable[[], object]], batch_size: int = 1000) -> None:
    """Send the six reports to every store of ``clients``, which maps names to client factories.

    See :func:`starling.sinks.clients.deliver_reports` for what a client must do.
    """
    records = _records(spark, source_dir)
    for factory in clients.values():
        deliver_reports(records, REPORT_NAMES, factory, batch_size)


def export_record_lookup(spark: SparkSession, source_dir: str, record_id: str = "1") -> DataFrame:
    """Read record ``record_id`` of every report back from the wide-column tables as published last."""
    stored = _read_wide_column(spark, _current(spark, source_dir, "wide_column", _wide_column_export))
    return stored.where(F.col("id") == record_id).select(
        F.col("table_name").alias("report"), F.col("id").alias("record_id"), "payload"
    )


def export_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records held per export target and report, counted from what each target published last."""
    names = spark.createDataFrame([(n,) for n in REPORT_NAMES], "report string")

    def per_report(target: str, df: DataFrame, column: str) -> DataFrame:
        counts = df.groupBy(F.col(column).alias("report")).agg(F.count(F.lit(1)).alias("n"))
        return names.join(counts, "report", "left").select(
            F.lit(target).alias("target"), "report", F.coalesce("n", F.lit(0)).cast("bigint").alias("record_count")
        )

    run = _current(spark, source_dir, "columnar", _columnar_export)
    columnar = reduce(DataFrame.unionByName, [read_written(spark, run, n).select(F.lit(n).alias("report")) for n in REPORT_NAMES])
    store = spark.read.parquet(_current(spark, source_dir, "key_value", _kv_export))
    kv = store.where(~F.col("kv_key").endswith(":count")).select(
        F.regexp_extract("kv_key", r"^report:([^:]+):", 1).alias("report")
    )
    parts = [
        per_report("columnar", columnar, "report"),
        per_report("document", _read_documents(spark, _current(spark, source_dir, "documents", _document_export)), "collection"),
        per_report("wide_column", _read_wide_column(spark, _current(spark, source_dir, "wide_column", _wide_column_export)), "table_name"),
        per_report("graph", spark.read.parquet(_current(spark, source_dir, "graph", _graph_export)), "report"),
        per_report("key_value", kv, "report"),
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ extracts


def _parsed_extracts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every record of the extract files, parsed once, and the validation of each file."""

    def build():
        return X.parse_files(read_extract_files(spark, source_dir))

    return _memo(spark, source_dir, "parsed_extracts", build)


def extract_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: records, bad records and acceptance; rejected files are quarantined."""
    _, validation = _parsed_extracts(spark, source_dir)
    publish(spark, _export_root(spark, source_dir, "quarantine"), {"files": X.rejected_files(validation)})
    return validation


def publish_raw_sales(spark: SparkSession, parsed: DataFrame, validation: DataFrame, root: str) -> DataFrame:
    """Replace the raw sales table under ``root`` by the accepted files' rows, next to the list of rejected files."""
    rows = X.accepted_rows(parsed, validation, with_loaded_at=True)
    run = publish(spark, root, {"pet_sales_raw": rows, "quarantine": X.rejected_files(validation)})
    return read_written(spark, run, "pet_sales_raw")


def raw_extract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every extract file, quarantine rejected files and replace the raw sales table."""
    parsed, validation = _parsed_extracts(spark, source_dir)
    return publish_raw_sales(spark, parsed, validation, _export_root(spark, source_dir, "raw")).drop("loaded_at")


def strict_load(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """All-or-nothing load of extract files: any bad record fails the job before the raw sales table is touched."""
    parsed, validation = X.parse_files(files)
    bad = X.first_bad_file(validation)
    if bad is not None:
        raise X.BadExtractError(*bad)
    return publish_raw_sales(spark, parsed, validation, root)


def raw_extract_strict_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all extract files, or none of them if any record is bad."""
    return strict_load(spark, read_extract_files(spark, source_dir), _export_root(spark, source_dir, "raw")).drop("loaded_at")


def extract_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the extracts, then build, check and write the star schema from the accepted rows."""
    parsed, validation = _parsed_extracts(spark, source_dir)
    raw = publish_raw_sales(spark, parsed, validation, _export_root(spark, source_dir, "raw"))
    return _publish_warehouse(spark, W.build_warehouse(raw).tables(), _export_root(spark, source_dir, "extract_warehouse"))


class UnloadableExtractsError(RuntimeError):
    """Raised when records of a folder of extracts are bad or have no sale date."""

    def __init__(self, records: int):
        super().__init__(f"{records} records are bad or have no sale date")
        self.records = records


REVENUE_COLUMNS = ("sale_total_price", "total_revenue", "total_purchase_amount", "monthly_revenue")


def folder_to_reports(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load a folder of CSV extracts, build and check the star schema, and publish it with the six reports.

    All fourteen tables are published at once under ``root``, or none if any
    record is bad or has no sale date. Returns each table's rows and revenue.
    """
    parsed, validation = X.parse_files(read_extract_texts(spark, folder))
    faulty = parsed.where(F.col("bad") | F.col("sale_date").isNull()).count()
    if faulty:
        raise UnloadableExtractsError(faulty)
    raw = X.accepted_rows(parsed, validation)
    warehouse = W.build_warehouse(raw)
    C.assert_primary_keys(warehouse.tables())
    reports = R.build_reports(stage(W.sales_mart(warehouse), "mart"), warehouse.dim_customer)
    tables = {"pet_sales_raw": raw} | warehouse.tables() | E.filled_reports(reports)
    run = new_run(root)
    at_once(spark, *[lambda name=name, df=df: write_table(df, run, name) for name, df in tables.items()])
    replace(spark, root, run)

    def summary(name: str) -> DataFrame:
        table = read_written(spark, run, name)
        column = next((c for c in REVENUE_COLUMNS if c in table.columns), None)
        revenue = F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(None)
        return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), revenue.cast("decimal(38,2)").alias("total_revenue"))

    return reduce(DataFrame.unionByName, map(summary, tables))


def extract_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loaded file: rows, in-file repeats, rows re-sent from earlier files, rows without a date."""
    return X.file_profile(read_raw_sales(spark, source_dir))


# -------------------------------------------------------------- incremental


def incremental_load(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Merge the pending files of ``raw`` into the warehouse under ``root``; return all facts.

    A run writes its new members, facts and loaded files into a folder of its
    own and then publishes it together with the earlier ones. If another load
    has published meanwhile, this one fails with ``PublishConflict`` and
    changes nothing, so no fact can be added twice.
    """
    version = latest(spark, root)
    tables = I.empty_warehouse(spark).tables()
    existing = W.Warehouse(**{name: read_runs(spark, version, name, table.schema) for name, table in tables.items()})
    result = I.load_batches(raw, existing, read_runs(spark, version, "loaded_files", I.LOADED_FILES_DDL))
    run = new_run(root)
    tables = result.new_members | {
        "fact_sales": result.new_facts,
        "loaded_files": result.loaded_batches,
        "failed_files": result.failed_batches,
    }
    at_once(spark, *[lambda name=name, df=df: write_table(df, run, name) for name, df in tables.items()])
    version = merge_runs(spark, root, commit(spark, root, (*version.runs, run), version.number), tables)
    return spark.read.parquet(*[f"{r}/fact_sales" for r in version.runs])


def warehouse_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw sales file by file into the incremental warehouse; the final facts with src_file."""
    return incremental_load(spark, read_raw_sales(spark, source_dir), _export_root(spark, source_dir, "incremental"))


def incremental_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw sales file by file, keeping the six reports current from each file's sales; the reports after the last one."""
    return report_rows(spark, refresh_reports(spark, read_raw_sales(spark, source_dir), _export_root(spark, source_dir, "refreshed")))


def report_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the last file that loaded changed in the six reports."""
    root = _export_root(spark, source_dir, "refreshed")
    refresh_reports(spark, read_raw_sales(spark, source_dir), root)
    return latest_changes(spark, root)
