"""Multipart uploads for writing a single file from many tasks.

Once an upload is started, its parts can be written in any order and safely retried. The target file is
created or replaced only when the upload is completed. Object stores support this natively. The two
file system uploaders emulate it with a hidden temporary path next to the target.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tractloom.errors import InputError
from tractloom.storage.files import HadoopFiles

_OBJECT_STORE_SCHEMES = ("s3", "s3a")


class Uploader(Protocol):
    """Uploads files to one directory. Instances are serialized to executors, so they hold no open connections."""

    def put_whole(self, name: str, content: bytes) -> None:
        """Upload and publish a small file in a single call."""

    def begin(self, name: str) -> str:
        """Start an upload and return its id."""

    def put_part(
        self, name: str, upload_id: str, part_number: int, offset: int, content: bytes
    ) -> str:
        """Upload a part, numbered from 1, and return its id (the ETag on S3)."""

    def complete(self, name: str, upload_id: str, part_ids: Sequence[str]) -> None:
        """Publish the file, given one id per part, in order."""

    def abort(self, name: str, upload_id: str) -> None:
        """Discard the parts of an incomplete upload."""


def get_uploader(spark: SparkSession, folder: str) -> Uploader:
    """Return the uploader for ``folder``. Call this first to fail fast on unsupported destinations."""
    scheme, _, path = folder.partition("://")
    if scheme in _OBJECT_STORE_SCHEMES:
        s3_client()
        bucket, _, prefix = f"{path.rstrip('/')}/".partition("/")
        return S3Uploader(bucket, prefix, s3_client)
    fs = HadoopFiles(spark, folder)
    if fs.is_mounted():
        return MountUploader(FileSystem.from_uri(fs.qualified(folder))[1])
    if fs.can_concatenate(folder):
        return ConcatUploader(fs.absolute(folder), fs.qualified(folder))
    raise InputError(
        f"many tasks cannot write one file in {folder}; write feature lines there instead"
    )


def s3_client() -> Any:
    """Create an S3 client using boto3's default configuration from the environment."""
    try:
        import boto3
    except ImportError as exc:
        raise InputError(
            "writing one file to an object store needs boto3 on every machine"
        ) from exc
    return boto3.client("s3")


@dataclass(frozen=True)
class S3Uploader:
    """S3 multipart uploader. ``connect`` is a client factory, called on the driver or executors as needed."""

    bucket: str
    prefix: str
    connect: Callable[[], Any]

    def _object(self, name: str) -> dict[str, str]:
        return {"Bucket": self.bucket, "Key": self.prefix + name}

    def put_whole(self, name: str, content: bytes) -> None:
        self.connect().put_object(**self._object(name), Body=content)

    def begin(self, name: str) -> str:
        return self.connect().create_multipart_upload(**self._object(name))["UploadId"]

    def put_part(
        self, name: str, upload_id: str, part_number: int, offset: int, content: bytes
    ) -> str:
        response = self.connect().upload_part(
            **self._object(name),
            UploadId=upload_id,
            PartNumber=part_number,
            Body=content,
        )
        return response["ETag"]

    def complete(self, name: str, upload_id: str, part_ids: Sequence[str]) -> None:
        parts = {
            "Parts": [
                {"PartNumber": part_number, "ETag": etag}
                for part_number, etag in enumerate(part_ids, start=1)
            ]
        }
        self.connect().complete_multipart_upload(
            **self._object(name), UploadId=upload_id, MultipartUpload=parts
        )

    def abort(self, name: str, upload_id: str) -> None:
        self.connect().abort_multipart_upload(**self._object(name), UploadId=upload_id)


@dataclass(frozen=True)
class MountUploader:
    """Uploader for a directory mounted on every node. Parts are written at their offsets in a temporary file.

    Only ``begin`` creates the temporary file, so an executor without the shared mount fails instead of
    leaving a gap in the output.
    """

    folder: str

    def put_whole(self, name: str, content: bytes) -> None:
        upload_id = self.begin(name)
        self.complete(name, upload_id, [self.put_part(name, upload_id, 1, 0, content)])

    def begin(self, name: str) -> str:
        upload_id = uuid.uuid4().hex
        os.makedirs(self.folder, exist_ok=True)
        open(_temp_upload_path(self.folder, upload_id), "xb").close()
        return upload_id

    def put_part(
        self, name: str, upload_id: str, part_number: int, offset: int, content: bytes
    ) -> str:
        with open(_temp_upload_path(self.folder, upload_id), "r+b") as temp_file:
            temp_file.seek(offset)
            temp_file.write(content)
        return str(part_number)

    def complete(self, name: str, upload_id: str, part_ids: Sequence[str]) -> None:
        os.replace(_temp_upload_path(self.folder, upload_id), f"{self.folder}/{name}")

    def abort(self, name: str, upload_id: str) -> None:
        os.remove(_temp_upload_path(self.folder, upload_id))


@dataclass(frozen=True)
class ConcatUploader:
    """Uploader for file systems such as HDFS. ``folder`` is the path for Spark and ``uri`` its pyarrow equivalent.

    Each part attempt is written to its own file, and the file system concatenates those listed in ``part_ids``.
    """

    folder: str
    uri: str

    def put_whole(self, name: str, content: bytes) -> None:
        (fs, folder), upload_id = FileSystem.from_uri(self.uri), self.begin(name)
        fs.move(
            f"{_temp_upload_path(folder, upload_id)}/{self.put_part(name, upload_id, 1, 0, content)}",
            f"{folder}/{name}",
        )
        self.abort(name, upload_id)

    def begin(self, name: str) -> str:
        (fs, folder), upload_id = FileSystem.from_uri(self.uri), uuid.uuid4().hex
        fs.create_dir(_temp_upload_path(folder, upload_id))
        return upload_id

    def put_part(
        self, name: str, upload_id: str, part_number: int, offset: int, content: bytes
    ) -> str:
        (fs, folder), part_id = (
            FileSystem.from_uri(self.uri),
            f"{part_number}-{uuid.uuid4().hex}",
        )
        with fs.open_output_stream(
            f"{_temp_upload_path(folder, upload_id)}/{part_id}"
        ) as stream:
            stream.write(content)
        return part_id

    def complete(self, name: str, upload_id: str, part_ids: Sequence[str]) -> None:
        fs = HadoopFiles(SparkSession.active(), self.folder)
        with fs.drafting(f"{self.folder}/{name}") as temp_path:
            fs.concatenate(
                temp_path,
                [
                    f"{_temp_upload_path(self.folder, upload_id)}/{part_id}"
                    for part_id in part_ids
                ],
            )
        self.abort(name, upload_id)

    def abort(self, name: str, upload_id: str) -> None:
        fs, folder = FileSystem.from_uri(self.uri)
        fs.delete_dir(_temp_upload_path(folder, upload_id))


def _temp_upload_path(folder: str, upload_id: str) -> str:
    return f"{folder}/.draft-{upload_id}"
