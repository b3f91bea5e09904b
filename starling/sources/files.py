"""Readers for extract files kept as files rather than as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.model import RAW_COLUMNS, ddl

# Stands for an unquoted empty field, so that a quoted empty field stays ''.
NULL_SENTINEL = "\u0000"


def read_extract_csv(spark: SparkSession, paths: Sequence[str] | str, date_format: str = "M/d/yyyy") -> DataFrame:
    """Headered CSV extracts appended into one typed table by column position.

    Fails on the first malformed value, like a database bulk copy. Duplicate
    rows are kept. Each row carries the name of the file it came from.
    """
    reader = (
        spark.read.schema(ddl(RAW_COLUMNS))
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("dateFormat", date_format)
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("enforceSchema", "true")
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return df.withColumn("src_file", F.col("_metadata.file_name"))


def read_extract_texts(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Whole extract files as ``(file_name, received_at, content)`` rows, for validation before loading."""
    df = spark.read.text(list(paths) if not isinstance(paths, str) else paths, wholetext=True)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )
