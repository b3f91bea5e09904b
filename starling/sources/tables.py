"""Readers for the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw sales table: 50 extract columns plus ``src_file`` and ``loaded_at``."""
    return read_table(spark, source_dir, "pet_sales_raw")


def read_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of received CSV extract files: ``file_name, received_at, content``."""
    return read_table(spark, source_dir, "sale_extract_files")


def read_kv_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contents of the key-value report store before an export: ``kv_key, kv_value``."""
    return read_table(spark, source_dir, "kv_snapshot")
