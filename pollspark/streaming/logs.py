"""Logs of a stream's table: one folder per micro-batch, merged at times.

Micro-batch ``n`` writes its rows to ``<log>/batch=<n>`` in overwrite mode, so
a replayed batch leaves the same rows. A merge writes what still counts of
all batches up to ``n`` to ``<log>-merged/upto=<n>``; readers then start from
there and open only the later folders. Nothing is deleted; folders of batches
up to ``n`` are no longer needed once that merge is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list many folders in as many tasks as can run at once, unless
    the session sets another number. By default each folder or file gets a task
    of its own, which takes longer than the listing at every batch."""
    if spark.conf.get(LISTING_TASKS, "0") == "0":
        spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)


def side_by_side(spark: SparkSession, steps: Sequence[Callable[[], None]]) -> None:
    """Run steps that don't need each other's results at the same time, so that
    the small jobs of one fill the cores that another leaves idle. All steps end
    before an error of one is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            step.result()


def _numbers(spark: SparkSession, folder: str, whole: bool = False) -> list[int]:
    """The numbers n of the folders ``<folder>/<name>=<n>``; with ``whole``
    only of those whose writing was completed."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(root):
        return []
    found = [entry.getPath() for entry in store.listStatus(root) if "=" in entry.getPath().getName()]
    return [int(p.getName().split("=")[1]) for p in found if not whole or store.exists(path(p, "_SUCCESS"))]


def read_log(spark: SparkSession, log: str, up_to: int | None = None) -> DataFrame | None:
    """The rows logged up to batch ``up_to`` (all without it) with their
    ``batch``, less those that a merge dropped; None before the first batch."""
    def wanted(n: int) -> bool:
        return up_to is None or n <= up_to

    merged = max(filter(wanted, _numbers(spark, f"{log}-merged", whole=True)), default=-1)
    later = sorted(n for n in _numbers(spark, log) if n > merged and wanted(n))
    parts = []
    if merged >= 0:
        parts.append(spark.read.parquet(f"{log}-merged/upto={merged}"))
    if later:
        parts.append(spark.read.option("basePath", log).parquet(*[f"{log}/batch={n}" for n in later]))
    return reduce(DataFrame.unionByName, parts) if parts else None


def write_buckets(rows: DataFrame, bucket: str, folder: str) -> None:
    """Write ``rows`` split by the column ``bucket``: few files each, yet a
    large bucket is still written by many tasks."""
    rows.hint("rebalance", F.col(bucket)).write.mode("overwrite").partitionBy(bucket).parquet(folder)


def merge_log(spark: SparkSession, log: str, up_to: int, keep: Callable[[DataFrame], DataFrame],
              bucket: str | None = None) -> None:
    """Write ``keep`` of the rows logged up to batch ``up_to`` as one folder,
    split by the column ``bucket`` if given. A completed merge stays as it is."""
    if up_to in _numbers(spark, f"{log}-merged", whole=True):
        return
    rows = read_log(spark, log, up_to)
    if rows is None:
        return
    kept = keep(rows)
    if bucket is None:
        kept.write.mode("overwrite").parquet(f"{log}-merged/upto={up_to}")
    else:
        write_buckets(kept, bucket, f"{log}-merged/upto={up_to}")
