"""GeoJSON output in EPSG:4326: directories of newline-delimited features, or FeatureCollection files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractloom.functions.projection import to_lonlat
from tractloom.sinks.collections import LINE_END, upload_all, upload_multipart
from tractloom.sinks.uploads import Uploader, get_uploader
from tractloom.storage.files import HadoopFiles
from tractloom.storage.scratch import (
    materialize_and_measure,
    releasing_steps,
    new_intermediate_folder,
)
from tractloom.storage.store import Store


def encode_features(
    rows: DataFrame, passthrough: Sequence[str] = (), exclude: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row to a single-line GeoJSON ``feature`` column, alongside the ``passthrough`` columns.

    All columns except ``geometry`` and those in ``exclude`` become properties, with explicit nulls. One polygon
    is written as a Polygon, several as a MultiPolygon, and a missing geometry as null.
    """
    properties = ", ".join(
        f"`{column}`" for column in rows.columns if column not in ("geometry", *exclude)
    )
    geometry = """CASE
        WHEN geometry IS NULL THEN 'null'
        WHEN size(geometry.polygons) = 1
        THEN to_json(named_struct('type', 'Polygon', 'coordinates', geometry.polygons[0]))
        ELSE to_json(named_struct('type', 'MultiPolygon', 'coordinates', geometry.polygons)) END"""
    return rows.withColumn("geometry", to_lonlat()).selectExpr(
        f"""concat('{{"type":"Feature","properties":',
                   to_json(struct({properties}), map('ignoreNullFields', 'false')),
                   ',"geometry":', {geometry}, '}}') AS feature""",
        *passthrough,
    )


def _encode_feature_lines(
    rows: DataFrame, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Encode features as lines with a trailing space, a placeholder for the comma in a FeatureCollection."""
    return encode_features(rows, passthrough).selectExpr(
        "concat(feature, ' ') AS value", *passthrough
    )


def write_feature_lines(
    rows: DataFrame, store: Store, name: str, by: str | None = None
) -> int:
    """Write one Feature per line, optionally partitioned on ``by``, and return the feature count.

    Every task writes its own files, so this format works on any file system. The files replace the previous
    output when the store is committed; ``store.folders(name)`` returns their locations.
    """
    return store.replace(
        name, _encode_feature_lines(rows, [by] if by else []), by, file_format="text"
    )


def resolve_collection_target(spark: SparkSession, path: str) -> tuple[Uploader, str]:
    """Return the uploader and file name for ``path``. Call this first to fail fast on unsupported destinations."""
    directory, name = posixpath.split(path)
    return get_uploader(spark, directory or "."), name


@releasing_steps()
def write_collection(rows: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write one ordered FeatureCollection file, replacing any existing file only once the write is complete."""
    staging_dir = new_intermediate_folder(rows.sparkSession)
    _encode_feature_lines(rows.orderBy(*order_by)).write.text(
        staging_dir, compression="none"
    )
    assemble_collection(rows.sparkSession, staging_dir, path)


def assemble_collection(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Merge staged feature lines into one FeatureCollection on a mount, on HDFS or in an object store."""
    fs, (uploader, name) = HadoopFiles(spark, staging_dir), resolve_collection_target(
        spark, path
    )
    files = sorted(fs.names(staging_dir), key=lambda file: int(file.split("-")[1]))
    segments = [
        (file, 0, size) for file in files if (size := fs.size(f"{staging_dir}/{file}"))
    ]
    upload_multipart(spark, {name: segments}, fs.qualified(staging_dir), uploader)


@releasing_steps()
def write_collections(
    rows: DataFrame, name: str, order_by: Sequence[str], uploader: Uploader
) -> int:
    """Write an ordered FeatureCollection for each file name in the column ``name``, and return the file count.

    One global sort partitions the rows evenly, so large collections span many tasks and small ones share a
    task. The number of Spark jobs is independent of the file count. ``rows`` should be a materialized table.
    """
    staging_dir = new_intermediate_folder(rows.sparkSession)
    staged_uri = HadoopFiles(rows.sparkSession, staging_dir).qualified(staging_dir)
    features = encode_features(rows.orderBy(name, *order_by), [name], [name]).toDF(
        "feature", "name"
    )
    segments = features.mapInArrow(
        partial(_stage_feature_lines, uri=staged_uri),
        "name string, file string, start long, end long",
    )
    manifests, metrics = materialize_and_measure(
        segments.groupBy("name").agg(
            expr("sort_array(collect_list(struct(file, start, end))) AS stretches"),
            expr("sum(end - start) AS n_bytes"),
        ),
        n_files="count(*)",
    )
    upload_all(manifests, staged_uri, uploader)
    return metrics["n_files"]


def _stage_feature_lines(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's lines to a file unique to this task attempt, and yield each collection's byte ranges."""
    fs, staging_dir = FileSystem.from_uri(uri)
    fs.create_dir(staging_dir)
    file = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}"
    with fs.open_output_stream(f"{staging_dir}/{file}") as stream:
        for batch in batches:
            features, segments = (
                zip(
                    batch["name"].to_pylist(),
                    batch["feature"].cast(pa.binary()).to_pylist(),
                ),
                [],
            )
            for name, group in groupby(features, itemgetter(0)):
                start = stream.tell()
                stream.write(b"".join(feature + LINE_END for _, feature in group))
                segments.append(
                    {"name": name, "file": file, "start": start, "end": stream.tell()}
                )
            yield pa.RecordBatch.from_pylist(segments)
