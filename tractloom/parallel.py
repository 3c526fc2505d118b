"""Helpers for tuning task parallelism and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tractloom.session import setting

# A row takes roughly 30x its compressed size in a hash table.
_SCAN_BYTES_PER_TASK = 16 << 20
_SHUFFLE_BYTES_PER_TASK = 8 << 20
# Joins and generators multiply rows, so over-partition shuffles. AQE coalesces the small partitions.
_PARTITIONS_PER_SCAN_TASK = 8
_MAX_PARTITIONS = 20_000
_resize_lock = RLock()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to use every core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files for ``rows``, based on Spark's file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Tune partitioning for an action on ``rows`` so that larger inputs get more tasks, not larger ones.

    Unlike ``repartition``, this preserves partial aggregation before each shuffle, which mitigates key skew. Small
    inputs are unaffected. The settings are session-wide, so a lock serializes threads with large inputs.
    """
    spark = rows.sparkSession
    n_bytes = scanned_bytes(rows)
    if n_bytes <= _SCAN_BYTES_PER_TASK:
        yield
        return
    n_partitions = max(
        task_count(spark),
        min(
            _PARTITIONS_PER_SCAN_TASK * n_bytes // _SCAN_BYTES_PER_TASK, _MAX_PARTITIONS
        ),
    )
    with (
        _resize_lock,
        setting(spark, "spark.sql.files.maxPartitionBytes", str(_SCAN_BYTES_PER_TASK)),
        setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(_SHUFFLE_BYTES_PER_TASK),
        ),
        setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(n_partitions),
        ),
    ):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in separate threads so that their Spark tasks can use otherwise idle cores.

    Returns results in argument order. Waits for all steps to finish before raising the first failed step's error.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
