"""Session-level settings the jobs rely on: checkpoint and output folders."""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.starling.output.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, as set on the context or named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/starling-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def located(path: str) -> str:
    """A local path in absolute form; an address with a scheme as it is."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def modified(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Time of change and size of a file or folder in any storage Spark reads, or None if it isn't there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(place):
        return None
    return store.getFileStatus(place).getModificationTime(), store.getContentSummary(place).getLength()


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Folder where jobs reading ``source_dir`` write their tables.

    ``spark.starling.output.dir`` wins when set; otherwise a folder under the
    session's ``spark.sql.warehouse.dir``, one per source folder so that
    builds from different inputs never overwrite each other.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(located(source_dir).encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source_dir)) or "source"
    return f"{base.rstrip('/')}/starling/{name}-{tag}"


def at_once(spark: SparkSession, *builds):
    """Results of several independent builds whose jobs Spark runs side by side."""
    with ThreadPoolExecutor(len(builds)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(b)) for b in builds]]


def stage(df, label: str = "stage"):
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage in a single job (a reliable checkpoint computes its
    plan twice) and every later read sees exactly the same rows, even after
    an executor is lost. The files go when the application ends.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/starling-stage/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(place)
    return spark.read.parquet(path)
