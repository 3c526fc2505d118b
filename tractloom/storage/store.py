"""Versioned tables with atomic commits, for jobs that update them incrementally across runs.

Spark writes every change to a new directory. A versioned JSON manifest then lists the directories
that make up each table, and the latest manifest defines the current snapshot::

    <root>/manifests/0000000002.json
    <root>/<table>/write=<id>/year=2019/part-*.parquet

Files are never overwritten or deleted, so the last commit stays readable if a job is interrupted.
A store supports one writer at a time, which may write different tables concurrently.

Upserts are merge-on-read: each writes only its own rows and keys to the ``<table>.changes`` change
log, which readers apply. The log is compacted into the base table once it exceeds half that table's
row count, which keeps total write volume proportional to the input. Upserted tables are sorted by
key, so a filter on the key reads only the relevant Parquet pages.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tractloom.errors import InputError
from tractloom.storage.files import HadoopFiles
from tractloom.storage.scratch import new_scratch_folder

_MOST_APPENDS = 100
_CHANGES_SUFFIX = ".changes"


class Store:
    """The latest committed snapshot under ``root``, plus this instance's uncommitted changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFiles(spark, self.root)
        self.version = self._newest_version()
        manifest = (
            json.loads(self._files.read_text(self._manifest(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def _manifest(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by binary search, since streams create too many manifests to list cheaply."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def has(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories for non-Spark readers. Call ``compact`` first to apply pending upserts."""
        return [f"{self.root}/{name}/{folder}" for folder in self._listed(name)]

    def _listed(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if self.has(name) else []

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table with its pending upserts applied.

        If the table does not exist, return an empty DataFrame with the schema of ``like``, or raise
        ``InputError`` if ``like`` is omitted.
        """
        if not self.has(name):
            if like is None:
                raise InputError(f"{self.root} holds no table {name!r}")
            return like.limit(0)
        base_df = self._scan(name)
        if not self._listed(name + _CHANGES_SUFFIX):
            return base_df
        key = self._tables[name]["key"]
        changes_df = self._scan(name + _CHANGES_SUFFIX)
        latest_markers_df = (
            changes_df.filter("is_marker")
            .groupBy(*key)
            .agg(F.max("change_no").alias("change_no"))
        )
        upserted_df = changes_df.filter("NOT is_marker").join(
            latest_markers_df, [*key, "change_no"], "left_semi"
        )
        return upserted_df.select(*base_df.columns).unionByName(
            base_df.join(latest_markers_df, key, "left_anti")
        )

    def _scan(self, name: str, folders: list[str] | None = None) -> DataFrame:
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        if not metadata["folders"]:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.load(
            [
                f"{self.root}/{name}/{folder}"
                for folder in folders or metadata["folders"]
            ],
            metadata["format"],
        )
        return df.selectExpr(*(f"`{column}`" for column in schema.names))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        by: str | None = None,
        file_format: str = "parquet",
        key: Sequence[str] = (),
    ) -> int:
        """Overwrite a table with ``rows``, partitioned by ``by`` and sorted by ``key``. Return the row count."""
        n_rows = self._write(name, rows, [], by, file_format, key)
        self.clear(name + _CHANGES_SUFFIX)
        return n_rows

    def clear(self, name: str) -> None:
        """Truncate a table, if it exists, without deleting its data files."""
        for table_name in filter(self.has, (name, name + _CHANGES_SUFFIX)):
            self._tables[table_name] |= {"folders": [], "sizes": {}}

    def replace_partitions(
        self, name: str, rows: DataFrame, by: str, partition_values: Iterable[int]
    ) -> int:
        """Overwrite the given partitions with the matching ``rows``, leaving other partitions unchanged."""
        partition_values = list(partition_values)
        replaced_partitions = {f"{by}={value:d}" for value in partition_values}
        retained_folders = [
            folder
            for folder in self._listed(name)
            if folder.split("/")[-1] not in replaced_partitions
        ]
        return self._write(
            name, rows.filter(col(by).isin(partition_values)), retained_folders, by
        )

    def append(self, name: str, rows: DataFrame, sorted_by: str | None = None) -> None:
        """Append ``rows`` to an unpartitioned table. If it has too many directories, compact the smaller half first."""
        folders = self._listed(name)
        if len(folders) >= _MOST_APPENDS:
            folders = sorted(
                folders, key=lambda folder: self._sizes(name).get(folder, 0)
            )
            n_small = len(folders) // 2 + 1
            small_df = self._scan(name, folders[:n_small])
            self._write(
                name,
                (
                    small_df.orderBy(sorted_by)
                    if sorted_by
                    else small_df.hint("rebalance")
                ),
                folders[n_small:],
            )
        self._write(
            name,
            rows.sortWithinPartitions(sorted_by) if sorted_by else rows,
            self._listed(name),
        )

    def upsert(
        self, name: str, keys_df: DataFrame, rows: DataFrame, by: str | None = None
    ) -> None:
        """Replace all existing rows that match a key in ``keys_df`` with ``rows``.

        Keys must be non-null, and every key in ``rows`` must appear in ``keys_df``. A key with no
        replacement rows is deleted.
        """
        if self._size(name):
            markers_df = keys_df.withColumn("is_marker", lit(True))
            changes_df = rows.withColumn("is_marker", lit(False)).unionByName(
                markers_df, allowMissingColumns=True
            )
            self.append(
                name + _CHANGES_SUFFIX,
                changes_df.selectExpr(
                    "*", f"{self._size(name + _CHANGES_SUFFIX)}L AS change_no"
                ),
            )
        else:
            self.replace(name, rows, by, key=keys_df.columns)
        self._tables[name] |= {"key": keys_df.columns, "by": by}
        if 2 * self._size(name + _CHANGES_SUFFIX) > self._size(name):
            self.compact(name)

    def compact(self, *names: str) -> None:
        """Merge pending upserts into the base files of the named tables, or of all tables by default."""
        for name in names or list(self._tables):
            if self._listed(name + _CHANGES_SUFFIX):
                self.replace(
                    name,
                    self.read(name),
                    self._tables[name]["by"],
                    key=self._tables[name]["key"],
                )

    def would_compact(self, name: str, n_rows: int) -> bool:
        """Return whether upserting ``n_rows`` rows with distinct keys would trigger a full table rewrite."""
        return 2 * (self._size(name + _CHANGES_SUFFIX) + 2 * n_rows) > self._size(name)

    def n_written(self, name: str) -> int:
        """Return a table's row count, excluding pending upserts, from metadata without scanning data."""
        return self._size(name)

    def _sizes(self, name: str) -> dict[str, int]:
        return self._tables.get(name, {}).get("sizes", {})

    def _size(self, name: str) -> int:
        return sum(self._sizes(name).values())

    def append_new(self, name: str, rows: DataFrame, key: str) -> None:
        """Append only the rows whose ``key`` is not already in the table."""
        self.append(
            name, rows.join(self.read(name, like=rows).select(key), key, "left_anti")
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        retained_folders: list[str],
        by: str | None = None,
        file_format: str = "parquet",
        key: Sequence[str] = (),
    ) -> int:
        write_folder = f"write=w{uuid.uuid4().hex}"
        output_path = f"{self.root}/{name}/{write_folder}"
        if key:
            output_df = rows.orderBy(*dict.fromkeys([by, *key] if by else key))
        else:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            output_df = rows.hint("rebalance", by) if by else rows
        write_metrics = Observation()
        observed_df = output_df.observe(write_metrics, expr("count(*) AS n_rows"))
        observed_df.write.save(output_path, file_format, partitionBy=by)
        new_folders = (
            [f"{write_folder}/{folder}" for folder in self._files.names(output_path)]
            if by
            else [write_folder]
        )
        retained_writes = {folder.split("/")[0] for folder in retained_folders}
        row_counts = {
            folder: n_rows
            for folder, n_rows in self._sizes(name).items()
            if folder in retained_writes
        }
        self._tables[name] = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders + new_folders,
            "sizes": {**row_counts, write_folder: write_metrics.get["n_rows"]},
        }
        return write_metrics.get["n_rows"]

    def commit(self, **notes: Any) -> None:
        """Commit all changes atomically, storing ``notes`` as JSON metadata on the job's progress."""
        manifest_path = self._manifest(self.version + 1)
        if self._files.exists(manifest_path):
            raise RuntimeError(f"another writer has committed to {self.root} meanwhile")
        self.notes.update(notes)
        with self._files.publishing(manifest_path) as stream:
            stream.write(
                json.dumps({"tables": self._tables, "notes": self.notes}).encode()
            )
        self.version += 1

    def superseded_folders(self) -> list[str]:
        """Return unreferenced write directories, which an operator can delete once readers have finished."""
        unreferenced_paths = []
        for name in self._tables:
            active_writes = {folder.split("/")[0] for folder in self._listed(name)}
            write_folders = self._files.names(f"{self.root}/{name}")
            unreferenced_paths += [
                f"{self.root}/{name}/{folder}"
                for folder in write_folders
                if folder not in active_writes
            ]
        return unreferenced_paths


def open_store(spark: SparkSession, root: str | None, purpose: str) -> Store:
    """Open the store at ``root``, or create one in the shared scratch directory if no root is given."""
    return Store(spark, root or new_scratch_folder(spark, purpose))


def publish_table(
    rows: DataFrame, name: str, root: str | None = None, by: str | None = None
) -> DataFrame:
    """Overwrite one table in a store, commit, and return a DataFrame that reads the written data."""
    store = open_store(rows.sparkSession, root, name)
    store.replace(name, rows, by)
    store.commit()
    return store.read(name)
