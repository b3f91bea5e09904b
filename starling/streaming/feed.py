"""A warehouse that follows arriving extract files.

Files come as a stream. Each batch of files is parsed, judged and merged into
the warehouse in one pass, and a journal records what became of every file.
New members, facts and journal rows are written into a folder of their own and
published together, so the warehouse and its journal never disagree.

Spark repeats a batch that it had begun when it was stopped. The journal names
the batch that brought a file, so a repeated batch that has been published is
passed over, and one that hasn't starts from the warehouse as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.model import CUSTOMER, DATE_TABLE, PRODUCT, SELLER, STORE, SUPPLIER
from starling.operators.ordering import asc, number_rows
from starling.plans import extracts as X
from starling.plans import incremental as I
from starling.session import at_once, stage
from starling.sinks.files import write_table
from starling.sinks.versions import Version, commit, latest, merge_runs, new_run, read_runs

FILE_DDL = "source string, file_name string, received_at timestamp_ntz, content string"

NEW_MEMBERS = {
    CUSTOMER.table: "new_customers",
    SELLER.table: "new_sellers",
    STORE.table: "new_stores",
    SUPPLIER.table: "new_suppliers",
    PRODUCT.table: "new_products",
    DATE_TABLE: "new_dates",
}
JOURNAL_COLUMNS = ("source", "file_name", "received_at", "outcome", "fact_rows", "first_sales_key", "last_sales_key", *NEW_MEMBERS.values())
JOURNAL_DDL = (
    "feed string, batch_id bigint, source string, file_name string, received_at timestamp_ntz, outcome string, "
    "fact_rows bigint, first_sales_key bigint, last_sales_key bigint, " + ", ".join(f"{c} bigint" for c in NEW_MEMBERS.values())
)


def read_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Extract files with the name of their source, landing as Parquet in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(FILE_DDL).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def _stored(spark: SparkSession, version: Version) -> tuple[I.W.Warehouse, DataFrame]:
    """The published warehouse and its journal."""
    empty = I.empty_warehouse(spark).tables()
    tables = {name: read_runs(spark, version, name, table.schema) for name, table in empty.items()}
    return I.W.Warehouse(**tables), read_runs(spark, version, "journal", JOURNAL_DDL)


def judged(files: DataFrame, parsed: DataFrame, journal: DataFrame) -> DataFrame:
    """Files in order of arrival with their ``outcome``; ``key`` names a file in ``parsed``.

    Only the first good file of a name loads, in this batch or an earlier one;
    all that come after it are repeated, whatever they hold.
    """
    faults = parsed.groupBy(F.col("file_name").alias("key")).agg(F.max("bad").alias("_bad"), F.max(F.col("sale_date").isNull()).alias("_dateless"))
    loaded = journal.where("outcome = 'loaded'").select("file_name").distinct().withColumn("_known", F.lit(True))
    told = files.drop("content").join(faults, "key", "left").join(loaded, "file_name", "left")
    ordered = number_rows(told, [asc("received_at"), asc("file_name"), asc("source"), asc("key")], "number")
    good = ~F.coalesce("_bad", F.lit(False)) & ~F.coalesce("_dateless", F.lit(False))
    first = ordered.where(good).groupBy("file_name").agg(F.min("number").alias("_first"))
    outcome = (
        F.when(F.col("_known") | (F.col("number") > F.col("_first")), "repeated").when(F.col("_bad"), "rejected").when(F.col("_dateless"), "failed").otherwise("loaded")
    )
    return ordered.join(first, "file_name", "left").select("key", "number", "source", "file_name", "received_at", outcome.alias("outcome"))


def _journal(files: DataFrame, loads: I.IncrementalResult, facts: DataFrame, feed: str, batch_id: int) -> DataFrame:
    """One row per file: its outcome and what it added."""
    per_file = facts.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.min("sales_key").alias("first_sales_key"), F.max("sales_key").alias("last_sales_key")
    )
    counts = [F.sum(F.when(F.col("table") == table, F.col("members"))).alias(name) for table, name in NEW_MEMBERS.items()]
    members = loads.member_counts.groupBy("batch_no").agg(*counts).join(loads.loaded_batches.select("batch_no", "src_file"), "batch_no").drop("batch_no")
    rows = files.withColumn("src_file", _load_name("number")).join(per_file, "src_file", "left").join(members, "src_file", "left")
    none = {"fact_rows", *NEW_MEMBERS.values()}
    columns = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c in none else F.col(c) for c in JOURNAL_COLUMNS]
    return rows.select(F.lit(feed).alias("feed"), F.lit(batch_id).cast("bigint").alias("batch_id"), *columns)


def _load_name(number: str) -> Column:
    """A file's place in its batch as text that sorts like the number; names may repeat, this doesn't."""
    return F.lpad(F.col(number).cast("string"), 19, "0")


def load_files(files: DataFrame, root: str, feed: str, batch_id: int) -> None:
    """Merge a batch of files into the warehouse under ``root``, once, however often it is offered."""
    spark = files.sparkSession
    version = latest(spark, root)
    warehouse, journal = _stored(spark, version)
    if not journal.where((F.col("feed") == feed) & (F.col("batch_id") == batch_id)).isEmpty():
        return
    # Rows of files that share a name must not mix, so every file gets a key of its own before it is parsed.
    files = stage(files.withColumn("key", F.monotonically_increasing_id().cast("string")), "feed-files")
    parsed, _ = X.parse_files(files.select(F.col("key").alias("file_name"), "received_at", "content"))
    told = stage(judged(files, parsed, journal), "feed-outcomes")
    loading = told.where("outcome = 'loaded'").select(F.col("key").alias("file_name"), _load_name("number").alias("src_file"))
    rows = parsed.join(loading, "file_name").withColumn("loaded_at", F.col("received_at").cast("timestamp_ntz"))
    result = I.load_batches(rows, warehouse, spark.createDataFrame([], "src_file string"))

    names = told.select(_load_name("number").alias("src_file"), "file_name")
    facts = result.new_facts.join(names, "src_file").drop("src_file").withColumnRenamed("file_name", "src_file")
    run = new_run(root)
    tables = result.new_members | {"fact_sales": facts, "journal": _journal(told, result, result.new_facts, feed, batch_id)}
    at_once(spark, *[lambda name=name, df=df: write_table(df, run, name) for name, df in tables.items()])
    merge_runs(spark, root, commit(spark, root, (*version.runs, run), version.number), tables)


def start_warehouse_feed(files: DataFrame, root: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep the warehouse under ``root`` current with the files of the stream; progress is kept in ``checkpoint_path``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps the id of a stream in its checkpoint, so a new checkpoint never passes for an old one.
        feed = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_files(batch, root, feed or checkpoint_path, batch_id)

    writer = files.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(load)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def feed_journal(spark: SparkSession, root: str) -> DataFrame:
    """What became of every file so far."""
    return read_runs(spark, latest(spark, root), "journal", JOURNAL_DDL).select(*JOURNAL_COLUMNS)


def fed_facts(spark: SparkSession, root: str) -> DataFrame:
    """All facts so far, with the file each came from."""
    return read_runs(spark, latest(spark, root), "fact_sales", I.FACT_DDL + ", src_file string")
