"""Stop a stream by force inside a batch, to prove that it recovers.

A stream notes in its checkpoint which input a batch will read before it starts
the batch, and that the batch is finished after its results are written. So a
batch with the first note and without the second has been cut off.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def _batches(spark: SparkSession, folder: str) -> set[int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []
    return {int(n) for n in names if n.isdigit()}


def unfinished_batches(spark: SparkSession, checkpoint_path: str) -> set[int]:
    """Batches that the stream with this checkpoint has begun but not finished."""
    return _batches(spark, f"{checkpoint_path}/offsets") - _batches(spark, f"{checkpoint_path}/commits")


def stop_inside_batch(query: StreamingQuery, spark: SparkSession, checkpoint_path: str) -> bool:
    """Stop the query as soon as a job of a batch is running; whether a batch was really cut off."""
    jobs = spark.sparkContext.statusTracker()
    while query.isActive:
        # A stream's jobs are grouped under the id of its run. Between two jobs, a batch could still go on to its end.
        if set(jobs.getActiveJobsIds()) & set(jobs.getJobIdsForGroup(str(query.runId))) and unfinished_batches(spark, checkpoint_path):
            query.stop()
            break
        time.sleep(0.001)
    return bool(unfinished_batches(spark, checkpoint_path))


def run_with_stop(start: Callable[[], StreamingQuery], spark: SparkSession, checkpoint_path: str) -> bool:
    """Run a stream until it has read all its input, but stop it once by force; whether a batch was cut off."""
    stopped = stop_inside_batch(start(), spark, checkpoint_path)
    start().awaitTermination()
    return stopped
