"""Materialize intermediate tables in the cluster's shared scratch folder.

A result used by several steps is written once as Parquet. This truncates its lineage, tolerates
executor loss, enables column pruning for each reader, and gives the optimizer the result's actual
size before it decides whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tractloom.errors import InputError
from tractloom.session import setting
from tractloom.storage.files import HadoopFiles

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_pending_cleanup_folders: ContextVar[list[tuple[SparkSession, str]] | None] = (
    ContextVar("steps_to_release", default=None)
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tractloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of the scratch root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/tractloom-{app_id}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_folder(spark: SparkSession) -> str:
    """Return a new path for an intermediate result, registered for cleanup if inside ``releasing_steps``."""
    folder = new_scratch_folder(spark, "step")
    if (cleanup_folders := _pending_cleanup_folders.get()) is not None:
        cleanup_folders.append((spark, folder))
    return folder


@contextmanager
def releasing_steps() -> Iterator[None]:
    """Delete the intermediate results created inside a block or decorated function when it exits.

    DataFrames built in the block may depend on those results, so write them out before it exits.
    """
    cleanup_folders: list[tuple[SparkSession, str]] = []
    token = _pending_cleanup_folders.set(cleanup_folders)
    try:
        yield
    finally:
        _pending_cleanup_folders.reset(token)
        for spark, folder in cleanup_folders:
            HadoopFiles(spark, folder).remove_own_folder(folder)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back in the ``reader`` session (default: the DataFrame's own)."""
    spark = reader or rows.sparkSession
    folder = new_intermediate_folder(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_measure(
    rows: DataFrame, reader: SparkSession | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute SQL aggregates over all rows in the same pass."""
    observation = Observation()
    metric_exprs = (expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    materialized_df = materialize(rows.observe(observation, *metric_exprs), reader)
    return materialized_df, observation.get


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a multi-step computation, keeping only its final result on disk.

    Shuffle files are deleted as soon as each step finishes, and intermediate tables at the end.
    """
    folder = new_intermediate_folder(spark)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), releasing_steps():
        result_df = compute()
        result_df.write.parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)
