"""Spark data source for unpacked shapefiles that splits each layer into multiple input partitions.

Partition planning only needs file sizes. Each task finds its record range by binary search on the ``.shx``
index, reads the matching ``.dbf`` rows, and then reads only the requested counties' shapes from the
``.shp``. This avoids loading or decoding a whole layer in one task and balances skewed record sizes.

Counties are passed as a source option instead of through filter pushdown. Spark 4.1 shares one Python reader
across all queries on a loaded DataFrame, so a filter pushed down by one query would drop rows from the others.
"""

from __future__ import annotations

import json
import math
import struct
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tractloom.errors import InputError
from tractloom.operators.rings import Polygons, polygons_to_arrow
from tractloom.sources.archives import (
    ATTRIBUTES,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    normalize_records,
)
from tractloom.sources.declarations import (
    UnknownEncoding,
    UnknownSystem,
    declared_encoding,
    declared_srid,
)
from tractloom.sources.listing import is_hidden
from tractloom.sources.shapefile import (
    HEADER_BYTES,
    AttributeLayout,
    read_shape,
    read_declared_length,
)
from tractloom.storage.files import HadoopFiles

SPLIT_BYTES = 32 << 20
_RECORDS_PER_BATCH = 10_000
# Each .shx index entry and each .shp record header (number and length) is a pair of 32-bit integers.
_PAIR_BYTES = 8


def read_layers(
    spark: SparkSession,
    folder: str,
    counties: Collection[str] | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read every ``.shp`` under a folder into the ``get_archive_records`` format, with a ``file_name`` column.

    If ``counties`` is set, shapes from other counties are not read. A layer that is corrupt, is missing its
    ``.shx`` or ``.dbf``, or declares an unknown encoding or CRS fails the task with an error naming the file.
    """
    spark.dataSource.register(ShapefileSource)
    reader = spark.read.format(ShapefileSource.name()).option(
        "split_bytes", split_bytes
    )
    if counties is not None:
        reader = reader.option("counties", json.dumps(sorted(counties)))
    return normalize_records(reader.load(HadoopFiles(spark, folder).qualified(folder)))


class ShapefileSource(DataSource):
    """Shapefile data source for a folder URI. Options: ``split_bytes`` and ``counties`` (a JSON list of codes)."""

    @classmethod
    def name(cls) -> str:
        return "tract_shapefile"

    def schema(self) -> str:
        return f"file_name string, {RECORD_SCHEMA}"

    def reader(self, schema) -> DataSourceReader:
        counties = json.loads(self.options.get("counties", "null"))
        return LayerReader(
            self.options["path"],
            counties,
            int(self.options.get("split_bytes", SPLIT_BYTES)),
        )


@dataclass
class LayerPartition(InputPartition):
    """One of a layer's ``n_splits`` equal byte ranges. ``stem`` is the layer's path without an extension."""

    stem: str
    number: int
    n_splits: int


@dataclass
class LayerReader(DataSourceReader):
    uri: str
    counties: list[str] | None
    split_bytes: int

    def partitions(self) -> list[LayerPartition]:
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        entries = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True, recursive=True)
        )
        file_sizes = {
            entry.path: entry.size
            for entry in entries
            if entry.is_file
            and not any(map(is_hidden, entry.path.removeprefix(folder).split("/")))
        }
        stems = sorted(
            {path[:-4] for path in file_sizes if path.endswith((".shp", ".shx"))}
        )
        if not stems:
            raise InputError(f"{folder} holds no unpacked shapefile")
        splits = []
        for stem in stems:
            n_bytes = file_sizes.get(f"{stem}.shp", 0) + file_sizes.get(
                f"{stem}.dbf", 0
            )
            n_splits = max(math.ceil(n_bytes / self.split_bytes), 1)
            splits += [
                LayerPartition(stem, index, n_splits) for index in range(n_splits)
            ]
        return splits

    def read(self, split: LayerPartition) -> Iterator[pa.RecordBatch]:
        try:
            with ExitStack() as stack:
                layer = _OpenLayer(
                    fs.FileSystem.from_uri(self.uri)[0], split.stem, stack
                )
                first, end = (
                    layer.record_at(index / split.n_splits)
                    for index in (split.number, split.number + 1)
                )
                for start in range(first, end, _RECORDS_PER_BATCH):
                    yield layer.records(
                        start, min(start + _RECORDS_PER_BATCH, end), self.counties
                    )
        except (UnknownEncoding, UnknownSystem) as exc:
            raise InputError(
                f"{split.stem}.shp declares {exc}, which is not recognised"
            ) from None
        except (OSError, ValueError, struct.error) as exc:
            raise InputError(f"{split.stem}.shp cannot be read: {exc}") from None


class _OpenLayer:
    def __init__(self, filesystem: fs.FileSystem, stem: str, files: ExitStack):
        def open_file(suffix: str) -> pa.NativeFile:
            return files.enter_context(filesystem.open_input_file(stem + suffix))

        def read_sidecar(suffix: str) -> bytes:
            return (
                open_file(suffix).read()
                if filesystem.get_file_info(stem + suffix).is_file
                else b""
            )

        self._name = f"{stem.rpartition('/')[2]}.shp"
        self._encoding = declared_encoding(read_sidecar(".cpg"))
        self._srid = declared_srid(read_sidecar(".prj"))
        self._shp = open_file(".shp")
        self._shx = open_file(".shx")
        self._dbf = open_file(".dbf")
        self._shp_end = read_declared_length(
            self._shp.read(HEADER_BYTES), self._shp.size(), ".shp"
        )
        self._layout = AttributeLayout.of(self._dbf.read(1 << 16), self._dbf.size())
        shx_end = read_declared_length(
            self._shx.read(HEADER_BYTES), self._shx.size(), ".shx"
        )
        n_indexed = (shx_end - HEADER_BYTES) // _PAIR_BYTES
        if n_indexed != self._layout.n_records:
            raise ValueError(
                f"the .shx lists {n_indexed} records and the .dbf {self._layout.n_records}"
            )

    def _index(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets in the ``.shp`` for records ``[first, end)``."""
        entries = self._shx.read_at(
            (end - first) * _PAIR_BYTES, HEADER_BYTES + first * _PAIR_BYTES
        )
        starts, lengths = (
            2 * np.frombuffer(entries, ">u4").astype(np.int64).reshape(-1, 2).T
        )
        return starts, starts + _PAIR_BYTES + lengths

    def record_at(self, fraction: float) -> int:
        """Return the index of the first record starting at or after ``fraction`` of the layer's bytes."""
        n_records = self._layout.n_records
        record_size = self._layout.record_size

        def bytes_before(record_index: int) -> int:
            return (
                self._index(record_index, record_index + 1)[0][0]
                + record_index * record_size
            )

        target_offset = fraction * (self._shp_end + n_records * record_size)
        return (
            n_records
            if fraction == 1
            else bisect_left(range(n_records), target_offset, key=bytes_before)
        )

    def records(
        self, first: int, end: int, counties: Collection[str] | None
    ) -> pa.RecordBatch:
        record_size = self._layout.record_size
        dbf_bytes = self._dbf.read_at(
            (end - first) * record_size, self._layout.first + first * record_size
        )
        indices = np.arange(end - first)

        def read_field(name: str) -> list[str | None]:
            return self._layout.texts(
                dbf_bytes,
                (indices * record_size).tolist(),
                name.upper(),
                self._encoding,
            )

        if counties is not None:
            indices = indices[[county in counties for county in read_field("countyfp")]]
        starts, ends = self._index(first, end)
        columns = [
            *(
                pa.repeat(val, len(indices))
                for val in (
                    self._name,
                    self._encoding,
                    pa.scalar(self._srid, pa.int32()),
                )
            ),
            pa.array(first + indices + 1, pa.int32()),
            *(pa.array(read_field(name), pa.string()) for name in ATTRIBUTES),
            polygons_to_arrow(list(self._shapes(starts[indices], ends[indices]))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["file_name", *RECORD_COLUMNS])

    def _shapes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[Polygons | None]:
        """Yield the shapes at the given byte ranges, coalescing contiguous ranges into a single read."""
        if (starts < HEADER_BYTES).any() or (ends > self._shp_end).any():
            raise ValueError("the .shx points outside the .shp")
        for ranges in np.split(
            np.column_stack([starts, ends]),
            np.flatnonzero(starts != np.append(0, ends)[:-1]),
        )[1:]:
            content = memoryview(
                self._shp.read_at(ranges[-1, 1] - ranges[0, 0], ranges[0, 0])
            )
            for start, end in (ranges - ranges[0, 0]).tolist():
                if (
                    _PAIR_BYTES + 2 * struct.unpack_from(">4xI", content, start)[0]
                    != end - start
                ):
                    raise ValueError("the .shx does not match the .shp")
                yield read_shape(content[start + _PAIR_BYTES : end])
