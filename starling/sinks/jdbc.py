"""JDBC delivery: replace a relational or columnar table from every partition."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    create_table_options: str | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to ``table``; overwrite replaces the table and keeps nulls.

    ``create_table_options`` is appended to the generated CREATE TABLE, for
    example a columnar engine clause. Each partition writes its own batches.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.mode(mode).save()
