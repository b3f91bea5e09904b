"""Structured Streaming jobs over raw sale rows and incoming extract files.

Each job takes a streaming DataFrame, a results location and a checkpoint
location. State and source offsets live in the checkpoint, so a stopped job
restarted on the same checkpoint neither loses nor recounts rows. Results
are written from ``foreachBatch`` in a way that is safe to repeat for the
same batch id, since Spark replays the last batch after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.functions.columns import money_avg
from starling.model import RAW_NAMES, STORE
from starling.plans import extracts as X
from starling.sinks.files import read_written


def read_raw_sales_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sale rows from Parquet files landing in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def read_extract_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Extract-file rows ``(file_name, received_at, content)`` landing as Parquet in ``landing_dir``."""
    reader = spark.readStream.schema("file_name string, received_at timestamp_ntz, content string").option(
        "latestFirst", "false"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def _keep_changes(results_path: str):
    """``foreachBatch`` body: a batch's changed totals go to a folder of its own, which a replay writes anew."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{results_path}/batch={batch_id}")

    return write


def current_totals(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest totals of every group from the changes that all batches have written."""
    values = [c for c in results.columns if c not in (*keys, "batch")]
    newest = results.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*keys, *[F.col("_newest")[c].alias(c) for c in values])


def _start_totals(totals: DataFrame, results_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_keep_changes(results_path))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Per (year, month) of sale_date: revenue, volume, rows and rounded mean sale; late rows included."""
    dated = rows.where(F.col("sale_date").isNotNull())
    return dated.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("sale_total_price").alias("monthly_revenue"),
        F.sum("sale_quantity").alias("monthly_quantity_sold"),
        F.count(F.lit(1)).alias("orders_count"),
        money_avg("sale_total_price").alias("avg_order_amount"),
    )


def finish_monthly(results: DataFrame) -> DataFrame:
    return results.select(
        "year",
        "month",
        F.round("monthly_revenue", 2).alias("monthly_revenue"),
        "monthly_quantity_sold",
        "orders_count",
        "avg_order_amount",
    )


def start_monthly_sales(rows: DataFrame, results_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep monthly totals current; no watermark, so a months-late row still counts in its month."""
    return _start_totals(monthly_totals(rows), results_path, checkpoint_path, available_now)


def product_totals(rows: DataFrame) -> DataFrame:
    """Running totals per sale_product_id (the business id; null is one group)."""
    return rows.groupBy("sale_product_id").agg(
        F.sum("sale_quantity").alias("units_sold"),
        F.sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).alias("sales_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def start_product_sales(rows: DataFrame, results_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep product totals current; a batch writes only the products it has changed."""
    return _start_totals(product_totals(rows), results_path, checkpoint_path, available_now)


def store_daily_totals(rows: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Daily totals per store, closed once the sale-date watermark passes the day.

    A store is its seven trimmed attributes, as in the store dimension. Event
    time is the sale date at midnight UTC, whatever the session's time zone, so
    days never shift. Rows arriving more than ``lateness`` behind the latest
    sale date seen are past the limit and are not counted.
    """
    midnight = F.timestamp_seconds(F.unix_date("sale_date").cast("bigint") * 86_400)
    stores = [F.trim(c).alias(c) for c in STORE.sources]
    timed = rows.where(F.col("sale_date").isNotNull()).withColumn("_event", midnight).withWatermark("_event", lateness)
    totals = timed.groupBy(F.window("_event", "1 day"), "sale_date", *stores).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_quantity").alias("units_sold"),
        F.sum("sale_total_price").alias("revenue"),
    )
    return totals.drop("window")


def closed_day_rows(rows: DataFrame, step: str, lateness_days: int = 14) -> DataFrame:
    """The rows that count for a closed day of :func:`store_daily_totals`, found without a stream.

    ``step`` numbers the batches in which rows arrive. A day is closed once a
    sale more than ``lateness_days`` after its end has been seen, and rows count
    if they arrive before that. There is one row per batch in the window.
    """
    dated = rows.where(F.col("sale_date").isNotNull())
    newest = dated.groupBy(F.col(step).alias("_batch")).agg(F.max("sale_date").alias("_newest"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    limits = newest.select("_batch", F.max("_newest").over(earlier).alias("_seen"), F.max("_newest").over(Window.partitionBy()).alias("_last"))
    closes = F.date_add("sale_date", lateness_days + 1)
    counted = dated.join(limits, F.col(step) == F.col("_batch")).where((closes <= F.col("_last")) & (F.col("_seen").isNull() | (closes > F.col("_seen"))))
    return counted.select(*rows.columns)


def start_store_daily_sales(
    rows: DataFrame, results_path: str, checkpoint_path: str, lateness: str = "14 days", available_now: bool = True
) -> StreamingQuery:
    """Append each closed store-day to the results table exactly once."""
    writer = (
        store_daily_totals(rows, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", results_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_extract_batch(raw_root: str):
    """``foreachBatch`` body: parse a batch of extract files and publish it.

    Accepted rows go to ``<raw_root>/sales/batch=<id>`` and rejected files to
    ``<raw_root>/quarantine/batch=<id>``. A replayed batch overwrites its own
    folders, so no file is ever applied twice, and a folder is written in one
    job, so a file is applied whole or not at all.
    """

    def run(files: DataFrame, batch_id: int) -> None:
        parsed, validation = X.parse_files(files)
        rows = X.accepted_rows(parsed, validation, with_loaded_at=True)
        rows.write.mode("overwrite").parquet(f"{raw_root}/sales/batch={batch_id}")
        X.rejected_files(validation).write.mode("overwrite").parquet(f"{raw_root}/quarantine/batch={batch_id}")

    return run


def start_extract_ingest(files: DataFrame, raw_root: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    writer = files.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(ingest_extract_batch(raw_root))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw sales rows ingested so far (every committed batch)."""
    return read_written(spark, raw_root, "sales").select(*RAW_NAMES, "src_file", "loaded_at")
