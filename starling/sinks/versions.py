"""Published tables that readers can rely on while the next version is written.

Every run writes into a folder of its own. A small numbered file then names
the folders that make up the published version; the highest number counts. So a
reader never loses files under its feet, a failed run leaves the published
version as it was, and two runs can't both follow the same version: only one
of them can create the next number.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starling.sinks.files import write_table, write_tables

# Run folders that a version may consist of before they are merged into one.
MOST_RUNS = 16


class PublishConflict(RuntimeError):
    """Raised when another run has published since the version that this run built on."""


@dataclass(frozen=True)
class Version:
    """A published version: its number, 0 if there is none yet, and its run folders, oldest first."""

    number: int = 0
    runs: tuple[str, ...] = ()


def _path(spark: SparkSession, address: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(address)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _read(store, path) -> str:
    stream = store.open(path)
    data = bytes(stream.readAllBytes())
    stream.close()
    return data.decode()


def _write(store, path, text: str) -> None:
    """Write a new file that ends with a line break; fails if it exists."""
    stream = store.create(path, False)
    stream.write(bytearray(text.encode() + b"\n"))
    stream.close()


def new_run(root: str) -> str:
    """The folder for one run's tables."""
    return f"{root.rstrip('/')}/runs/{uuid.uuid4().hex}"


def published(spark: SparkSession, root: str) -> Iterator[Version]:
    """All published versions under ``root``, newest first."""
    folder, store = _path(spark, f"{root.rstrip('/')}/versions")
    names = [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []
    for name in sorted((n for n in names if n.isdigit()), reverse=True):
        text = _read(store, _path(spark, f"{root.rstrip('/')}/versions/{name}")[0])
        if text.endswith("\n"):  # else it is being written just now
            yield Version(int(name), tuple(json.loads(text)))


def latest(spark: SparkSession, root: str) -> Version:
    """The published version under ``root``."""
    return next(published(spark, root), Version())


def commit(spark: SparkSession, root: str, runs: tuple[str, ...], after: int) -> Version:
    """Publish ``runs`` as the version that follows ``after``; fails if that number is taken."""
    path, store = _path(spark, f"{root.rstrip('/')}/versions/{after + 1:09d}")
    try:
        _write(store, path, json.dumps(list(runs)))
    except Exception as error:
        if store.exists(path):
            raise PublishConflict(f"version {after + 1} of {root} has been published by another run") from error
        raise
    return Version(after + 1, tuple(runs))


def read_runs(spark: SparkSession, version: Version, name: str, schema: StructType | str) -> DataFrame:
    """Table ``name`` as all run folders of a version hold it; empty if there are none."""
    if not version.runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{run}/{name}" for run in version.runs])


def merge_runs(
    spark: SparkSession, root: str, version: Version, names: Iterable[str], replaced: Iterable[str] = (), most: int = MOST_RUNS
) -> Version:
    """Once a version has more than ``most`` run folders, publish the same tables anew from a single one.

    Tables ``names`` grow with every run; of tables ``replaced``, only the last run counts.
    Readers of earlier versions keep their folders. If another run publishes
    meanwhile, its version stands, and merging is left to a later run.
    """
    if len(version.runs) <= most:
        return version
    run = new_run(root)
    for name in names:
        write_table(spark.read.parquet(*[f"{r}/{name}" for r in version.runs]), run, name)
    for name in replaced:
        write_table(spark.read.parquet(f"{version.runs[-1]}/{name}"), run, name)
    try:
        return commit(spark, root, (run,), version.number)
    except PublishConflict:
        return version


def split_run(spark: SparkSession, root: str, folder: str, names: Iterable[str], column: str, values: Iterable[int]) -> list[str]:
    """Make a run of its own for each of ``values`` from tables in ``folder`` that were written partitioned by ``column``.

    The partitions' folders are moved, not copied. A table without rows for a value is an empty folder in that run.
    """
    runs, names = {value: new_run(root) for value in values}, list(names)
    for name in names:
        table, store = _path(spark, f"{folder}/{name}")
        parts = {p.getPath().getName(): p.getPath() for p in store.listStatus(table)}
        for value, run in runs.items():
            place, _ = _path(spark, f"{run}/{name}")
            part = parts.get(f"{column}={value}")
            store.mkdirs(place.getParent() if part else place)
            if part and not store.rename(part, place):
                raise OSError(f"{part} could not be moved to {place}")
    return list(runs.values())


def write_note(spark: SparkSession, run: str, text: str) -> None:
    """Keep a line of text with a run, such as what its tables were built from; readers of the tables don't see it."""
    path, store = _path(spark, f"{run}/_note")
    _write(store, path, text)


def read_note(spark: SparkSession, run: str) -> str | None:
    """The text kept with a run, if any."""
    path, store = _path(spark, f"{run}/_note")
    return _read(store, path).removesuffix("\n") if store.exists(path) else None


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], fmt: str = "parquet", note: str | None = None) -> str:
    """Write ``tables`` as a new version that replaces the published one wholly; return its run folder."""
    run = new_run(root)
    write_tables(tables, run, fmt=fmt)
    if note is not None:
        write_note(spark, run, note)
    replace(spark, root, run)
    return run


def replace(spark: SparkSession, root: str, run: str) -> None:
    """Make a written run the published version, whatever was published meanwhile."""
    while True:
        try:
            commit(spark, root, (run,), latest(spark, root).number)
            return
        except PublishConflict:
            continue
