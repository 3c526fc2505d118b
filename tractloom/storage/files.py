"""Basic file operations on any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")
        filesystem = self._path(location).getFileSystem(self._conf)
        # Use the raw local file system to avoid writing checksum files next to published output.
        self._system = (
            filesystem.getRaw()
            if filesystem.getUri().getScheme() == "file"
            else filesystem
        )

    def _hadoop(self, class_name: str):
        return getattr(self._spark.sparkContext._jvm, f"org.apache.hadoop.{class_name}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, in a form that non-Spark readers can also resolve."""
        return re.sub(
            "^s3a:",
            "s3:",
            self._system.makeQualified(self._path(path)).toUri().toASCIIString(),
        )

    def absolute(self, path: str) -> str:
        """Return the absolute path in the format Spark reports for its input files."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def remove_own_folder(self, folder: str) -> None:
        """Recursively delete a scratch folder. Use only for folders that this run named and created."""
        self._system.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def is_mounted(self) -> bool:
        """Return whether this is a locally mounted file system, which supports random-access writes."""
        return self._system.getUri().getScheme() == "file"

    def can_concatenate(self, path: str) -> bool:
        return self._system.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concatenate(self, path: str, parts: Sequence[str]) -> None:
        """Combine ``parts`` into a new file using the file system's native concat. HDFS copies no data."""
        sources = self._spark.sparkContext._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self._system.create(self._path(path), False).close()
        self._system.concat(self._path(path), sources)

    @contextmanager
    def drafting(self, path: str) -> Iterator[str]:
        """Yield a staging path in a new hidden folder, and rename it to ``path`` if the block succeeds.

        Missing parent folders are created. If the block fails, any existing file is left unchanged.
        """
        target = self._system.makeQualified(self._path(path))
        staging_folder = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        self._system.mkdirs(staging_folder)
        try:
            yield f"{staging_folder.toString()}/file"
            self._rename_over(self._path(staging_folder, "file"), target)
        finally:
            self._system.delete(staging_folder, True)

    @contextmanager
    def publishing(self, path: str) -> Iterator:
        """Open an output stream for a small file that becomes visible at ``path`` only once fully written."""
        with self.drafting(path) as staging_path:
            stream = self._system.create(self._path(staging_path), False)
            try:
                yield stream
            finally:
                stream.close()

    def _rename_over(self, source, target) -> None:
        if self._system.isDirectory(target):
            raise IsADirectoryError(target.toString())
        if self._system.rename(source, target):
            return
        # On HDFS, renaming over an existing file requires FileContext with the OVERWRITE option.
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            target.toUri(), self._conf
        )
        file_context.rename(source, target, options)
