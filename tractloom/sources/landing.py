"""Read whole files from the landing zone and parse the metadata tags in their names.

Fetchers encode download metadata in the file name as a query string::

    state=36&page=4&id=1017&status=200&at=1735689600000000.json

Values are URL-encoded, and ``at`` is in microseconds since the Unix epoch. All tags are optional,
so manually saved files with plain names are also supported.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractloom.sources.listing import Listing, list_files
from tractloom.storage.files import HadoopFiles

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_COLUMNS = ("path", "name", "modified_at", "content")


def read_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``path``, ``name``, ``modified_at`` and binary ``content`` for any number of files under ``paths``.

    Filters on the name, tags or modification time prune the listing, so excluded files are never opened.
    Zero-byte files are included because they represent failed downloads.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if not paths or not _can_list(spark, paths[0]):
        return scan_files(spark, paths)
    return list_files(spark, paths).with_content().select(*_FILE_COLUMNS)


def read_small_files(
    spark: SparkSession, path: str, max_bytes: int
) -> tuple[DataFrame, Listing | None]:
    """Return the ``read_files`` rows for files of up to ``max_bytes``, and a listing of the larger files, if any.

    On a file system that only Spark can open, all files are read in full regardless of size.
    """
    if not _can_list(spark, path):
        return scan_files(spark, path), None
    listing = list_files(spark, [path], max_bytes)
    return listing.small.with_content().select(*_FILE_COLUMNS), (
        listing.large if listing.n_large else None
    )


def scan_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files with Spark's ``binaryFile`` source, returning the same columns as ``read_files``.

    This is faster for a small number of files, but skips empty ones.
    """
    return (
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(paths, recursiveFileLookup=True)
        .selectExpr(
            "path",
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS name",
            "_metadata.file_modification_time AS modified_at",
            "content",
        )
    )


def _can_list(spark: SparkSession, path: str) -> bool:
    try:
        fs.FileSystem.from_uri(HadoopFiles(spark, path).qualified(path))
    except (pa.ArrowException, OSError) as exc:
        log.warning(
            "only Spark can list %s, and empty files there will go unnoticed: %s",
            path,
            exc,
        )
        return False
    return True


def tag_sql(key: str, name_column: str = "name") -> str:
    """Build a SQL expression that extracts a tag value from a file name column, or null if the tag is missing."""
    matches_sql = (
        f"regexp_extract_all({name_column}, '(?:^|&){key}=([^&]*)(?:&|[.][A-Za-z]+$)')"
    )
    return f"try_url_decode(get({matches_sql}, 0))"


def file_id() -> Column:
    """Return the ``id`` tag, falling back to a hash of path and mtime that changes when the file is replaced."""
    return expr(
        f"coalesce(try_cast({tag_sql('id')} AS bigint), xxhash64(path, modified_at))"
    )


def extract_fetch_time() -> Column:
    """Return the ``at`` tag as a timestamp, falling back to the file's modification time."""
    return expr(
        f"coalesce(timestamp_micros(try_cast({tag_sql('at')} AS bigint)), modified_at)"
    )


def extract_state_tag() -> Column:
    """Return the ``state`` tag. If it is missing, the state must be inferred from the file's content."""
    return expr(tag_sql("state"))
