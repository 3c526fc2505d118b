"""A fake S3 client that stores objects in a local directory and enforces S3 multipart upload constraints."""

from __future__ import annotations

import hashlib
import sys
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeObjectStoreClient:
    """Store objects at ``<root>/<bucket>/<key>``. Uploading part number ``failing_part`` raises ConnectionError."""

    root: Path
    least_part_bytes: int
    failing_part: int | None = None

    def open_uploads(self) -> list[Path]:
        return [
            upload
            for upload in self.root.glob("uploads/*")
            if not (upload / "closed").exists()
        ]

    def put_object(self, Bucket, Key, Body):
        (self.root / Bucket / Key).parent.mkdir(parents=True, exist_ok=True)
        (self.root / Bucket / Key).write_bytes(Body)

    def create_multipart_upload(self, Bucket, Key):
        upload_id = uuid.uuid4().hex
        (self.root / "uploads" / upload_id).mkdir(parents=True)
        return {"UploadId": upload_id}

    def upload_part(self, Bucket, Key, UploadId, PartNumber, Body):
        if PartNumber == self.failing_part or not 1 <= PartNumber <= 10_000:
            raise ConnectionError(f"part {PartNumber} was refused")
        (self.root / "uploads" / UploadId / str(PartNumber)).write_bytes(Body)
        return {"ETag": hashlib.md5(Body).hexdigest()}

    def complete_multipart_upload(self, Bucket, Key, UploadId, MultipartUpload):
        part_metadata = MultipartUpload["Parts"]
        parts = [
            (self.root / "uploads" / UploadId / str(part["PartNumber"])).read_bytes()
            for part in part_metadata
        ]
        if [part["ETag"] for part in part_metadata] != [
            hashlib.md5(part).hexdigest() for part in parts
        ]:
            raise ValueError("a tag does not match its part")
        if any(len(part) < self.least_part_bytes for part in parts[:-1]):
            raise ValueError("a part is too small")
        self.abort_multipart_upload(Bucket, Key, UploadId)
        self.put_object(Bucket, Key, b"".join(parts))

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        (self.root / "uploads" / UploadId / "closed").touch(exist_ok=False)
