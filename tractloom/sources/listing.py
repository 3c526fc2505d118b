"""Distributed file listing, stored as a table that is built and read on the executors.

Spark's file scans keep the whole file index in one process and skip empty files. This module lists each
folder once, in a single task, and collects only counts and sums. A file is opened only if its content
is still needed after all filters on name, size and modification time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from tractloom.errors import InputError
from tractloom.parallel import task_count
from tractloom.storage.files import HadoopFiles
from tractloom.storage.scratch import materialize_and_measure

_ENTRY_SCHEMA = (
    "path string, location string, name string, size long, modified_at timestamp"
)
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10
_ENTRIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Listing:
    """Materialized metadata (``name``, ``size``, ``modified_at``) for ``files`` on the file system of ``uri``.

    ``path`` uses Spark's path format and ``location`` uses pyarrow's. The ``n_large`` files above
    ``large_bytes`` get one task each. The remaining ``n_small`` files total ``small_bytes``.
    """

    files: DataFrame
    uri: str
    large_bytes: int
    n_large: int
    n_small: int
    small_bytes: int

    @property
    def small(self) -> Listing:
        return replace(
            self, files=self.files.filter(f"size <= {self.large_bytes}"), n_large=0
        )

    @property
    def large(self) -> Listing:
        return replace(
            self,
            files=self.files.filter(f"size > {self.large_bytes}"),
            n_small=0,
            small_bytes=0,
        )

    def with_content(self) -> DataFrame:
        """Return the files with a binary ``content`` column, repartitioned to balance reads across tasks."""
        uri = self.uri
        n_cores = self.files.sparkSession.sparkContext.defaultParallelism

        @arrow_udf("binary")
        def read(locations: pa.Array) -> pa.Array:
            filesystem, _ = fs.FileSystem.from_uri(uri)
            return pa.array(
                [_read(filesystem, location) for location in locations.to_pylist()],
                pa.binary(),
            )

        n_tasks_by_size = math.ceil(
            (self.small_bytes + self.n_small * _OPEN_COST_BYTES) / _BYTES_PER_TASK
        )
        balanced_df = self.small.files.repartition(
            max(n_tasks_by_size, min(n_cores, self.n_small), 1), "location"
        )
        if self.n_large:
            balanced_df = balanced_df.union(
                self.large.files.repartitionByRange(self.n_large, "location")
            )
        return balanced_df.withColumn("content", read("location"))


def list_files(
    spark: SparkSession, paths: Sequence[str], large_bytes: int | None = None
) -> Listing:
    """Recursively list one or more paths on the same file system, running one Spark job per folder level.

    As in Spark's scans, names starting with a dot or an underscore are skipped. A missing path raises
    ``InputError``. ``large_bytes`` is the large-file threshold and defaults to the target bytes per task.
    """
    storage = HadoopFiles(spark, paths[0])
    large_bytes = large_bytes or _BYTES_PER_TASK
    for path in paths:
        if not storage.exists(path):
            raise InputError(f"{path} does not exist")
    uri = storage.qualified(paths[0])
    path_columns = {
        "path": [storage.absolute(path) for path in paths],
        "location": [
            fs.FileSystem.from_uri(storage.qualified(path))[1] for path in paths
        ],
    }
    pending_df = spark.range(
        len(paths), numPartitions=min(len(paths), spark.sparkContext.defaultParallelism)
    ).select(
        *(
            lit(values)[col("id").cast("int")].alias(name)
            for name, values in path_columns.items()
        )
    )
    level_dfs, totals = [], [0, 0, 0]
    while True:
        entries_df, metrics = materialize_and_measure(
            pending_df.mapInArrow(partial(_list_entries, uri=uri), _ENTRY_SCHEMA),
            n_folders="count_if(size IS NULL)",
            totals=f"""array(count_if(size > {large_bytes}), count_if(size <= {large_bytes}),
                             coalesce(sum(IF(size <= {large_bytes}, size, 0)), 0))""",
        )
        level_dfs.append(entries_df.filter("size IS NOT NULL"))
        totals = [
            total + subtotal for total, subtotal in zip(totals, metrics["totals"])
        ]
        if not metrics["n_folders"]:
            return Listing(
                reduce(DataFrame.union, level_dfs), uri, large_bytes, *totals
            )
        folders_df = entries_df.filter("size IS NULL").select("path", "location")
        pending_df = folders_df.repartition(
            min(metrics["n_folders"], task_count(spark)), "location"
        )


def _list_entries(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield metadata for each input file or each input folder's direct children. Folders have a null size."""
    filesystem, _ = fs.FileSystem.from_uri(uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        file_infos = [root := filesystem.get_file_info(row["location"])]
        if not root.is_file:
            file_infos = [
                entry
                for entry in filesystem.get_file_info(fs.FileSelector(root.path))
                if _is_visible(entry)
            ]
        for start in range(0, len(file_infos), _ENTRIES_PER_BATCH):
            entries = file_infos[start : start + _ENTRIES_PER_BATCH]
            mtimes_us = [(entry.mtime_ns or 0) // 10**6 * 1000 for entry in entries]
            yield pa.record_batch(
                {
                    "path": [
                        row["path"] + entry.path[len(root.path) :] for entry in entries
                    ],
                    "location": [entry.path for entry in entries],
                    "name": [entry.base_name for entry in entries],
                    "size": pa.array(
                        [entry.size if entry.is_file else None for entry in entries],
                        pa.int64(),
                    ),
                    "modified_at": pa.array(mtimes_us, pa.timestamp("us", "UTC")),
                }
            )


def is_hidden(name: str) -> bool:
    """Return whether Spark's scans skip a file or folder with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def _is_visible(entry: fs.FileInfo) -> bool:
    return entry.type != fs.FileType.NotFound and not is_hidden(entry.base_name)


def _read(filesystem: fs.FileSystem, location: str) -> bytes:
    with filesystem.open_input_file(location) as file:
        return file.read()
