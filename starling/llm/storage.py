"""Binary files that tasks write to and read from the storage the whole cluster shares.

Spark's own writers only know tables, so these files go through Arrow's file
systems, which cover local and mounted folders, HDFS and the common object
stores. A task writes every file under a new name and reports the name as a
row. Rows of failed or repeated attempts never reach the table of files, so
nobody reads what such attempts left.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from starling.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """The address of a folder for one run's files, below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/starling-files/{label}-{uuid.uuid4().hex}"


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind an address such as ``file:/a/b``, ``hdfs://host/a`` or ``/a/b``."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address[5:].lstrip("/")
    return fs.FileSystem.from_uri(address)


def create(folder: str, suffix: str) -> tuple[str, object]:
    """The address of a new file in ``folder`` and its open output stream."""
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(address: str):
    """An open file that can be read from any position."""
    store, path = locate(address)
    return store.open_input_file(path)
