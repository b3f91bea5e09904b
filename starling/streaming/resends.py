"""A sales table without lines that an earlier file has already brought.

Two lines are one sale sent again if all 50 extract columns are equal and they
stand in different files. The first file keeps the line, with all its repeats.
Every kept line is stored with the digest of its values, so a later batch reads
one short column of the table to find its resends, however old they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.functions.columns import json_payload, tuple_id
from starling.model import RAW_NAMES, raw_ddl
from starling.session import stage

LINE = "line_digest"


def line_digest(rows: DataFrame) -> Column:
    """SHA-256 of a line's 50 values, nulls told apart from texts."""
    return F.unhex(F.sha2(json_payload(rows, RAW_NAMES, sort_keys=False), 256))


def drop_resends(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Lines of ``rows`` that are neither among the digests ``kept`` nor in an earlier file of ``rows``.

    Only digests are grouped and compared, after the repeats of each file have
    been collapsed, so a line that a third of all rows repeat stays cheap. What
    is to be dropped is written out as short ids first. So Spark knows how few
    they are, and leaves the lines where they are instead of moving them to a join.
    """
    marked = rows.withColumn(LINE, line_digest(rows))
    place = F.struct("loaded_at", "src_file")
    files = marked.groupBy(LINE, "loaded_at", "src_file").agg(F.count(F.lit(1)).alias("_n"))
    files = files.select(LINE, "loaded_at", "src_file", (place != F.min(place).over(Window.partitionBy(LINE))).alias("_later"))
    stored = kept.select(LINE).distinct().withColumn("_stored", F.lit(True))
    resent = files.join(stored, LINE, "left").where(F.col("_later") | F.col("_stored").isNotNull())
    held = tuple_id([LINE, "loaded_at", "src_file"])
    resent = stage(resent.select(held.alias("_resent")), "resends")
    return marked.join(resent, held == F.col("_resent"), "left_anti")


def start_sales_without_resends(rows: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append each batch's new lines to the table; a repeated batch writes its own folder anew."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Folders of this batch or a later one are left from an attempt that was cut off.
        kept = _stored(batch.sparkSession, table_path).where(F.col("batch") < batch_id)
        drop_resends(batch, kept).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    schema = f"{raw_ddl()}, {LINE} binary, batch bigint"
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path)


def sales_without_resends(spark: SparkSession, table_path: str) -> DataFrame:
    """All kept lines with the columns of the raw sales table."""
    return _stored(spark, table_path).drop(LINE, "batch")
