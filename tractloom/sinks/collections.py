"""Parallel assembly of FeatureCollection files from staged newline-delimited features.

A collection is an ordered list of *segments*: byte ranges of the staged files that contain its lines.
Segment sizes determine every output offset, so the collection can be split into equal parts that
tasks read and upload independently. This avoids another shuffle and a single-task bottleneck.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tractloom.parallel import task_count
from tractloom.sinks.uploads import Uploader

# Object stores require parts of at least 5 MB and allow at most 10,000 per upload.
PART_BYTES = 32 << 20
_MAX_PARTS = 10_000

_COLLECTION_HEADER = b'{"type":"FeatureCollection","features":[\n'
_COLLECTION_FOOTER = b"]}\n"
# Staged lines end in a placeholder space, which is replaced by a comma on all lines but the last.
LINE_END = b" \n"

# A staged file's name, and the start and end offsets of a range of complete lines in it.
FileSegment = tuple[str, int, int]


@dataclass(frozen=True)
class UploadPart:
    """One part of a collection, starting at byte ``offset``: file segments with an optional header and footer."""

    offset: int
    opening: bytes
    stretches: list[FileSegment]
    closing: bytes

    def content(self, staged_uri: str) -> bytes:
        fs, staging_dir = FileSystem.from_uri(staged_uri)
        chunks = [self.opening]
        for file, start, end in self.stretches:
            with fs.open_input_file(f"{staging_dir}/{file}") as staged_file:
                # Read one extra byte to detect a LINE_END that spans the segment boundary.
                chunks.append(
                    staged_file.read_at(end - start + 1, start).replace(
                        LINE_END, b",\n"
                    )[: end - start]
                )
        return b"".join([*chunks, self.closing])


def split_into_parts(
    segments: Sequence[FileSegment], part_bytes: int
) -> list[UploadPart]:
    """Split a collection into upload parts. All but the last contain at least ``part_bytes`` bytes."""
    if not segments:
        return [UploadPart(0, _COLLECTION_HEADER, [], _COLLECTION_FOOTER)]
    *leading_segments, (last_file, last_start, last_end) = segments
    size = max(
        part_bytes,
        math.ceil(sum(end - start for _, start, end in segments) / _MAX_PARTS),
    )
    segments_by_part, position = defaultdict(list), 0
    for file, start, end in [
        *leading_segments,
        (last_file, last_start, last_end - len(LINE_END)),
    ]:
        while start < end:
            n_bytes = min(end - start, size - position % size)
            segments_by_part[position // size].append((file, start, start + n_bytes))
            start, position = start + n_bytes, position + n_bytes
    footers = {len(segments_by_part) - 1: LINE_END + _COLLECTION_FOOTER}
    return [
        UploadPart(
            len(_COLLECTION_HEADER) + index * size if index else 0,
            b"" if index else _COLLECTION_HEADER,
            part_segments,
            footers.get(index, b""),
        )
        for index, part_segments in segments_by_part.items()
    ]


def upload_multipart(
    spark: SparkSession,
    collections: Mapping[str, Sequence[FileSegment]],
    staged_uri: str,
    uploader: Uploader,
) -> None:
    """Upload collections by name, with one task per part. No file is visible until all parts are uploaded."""
    parts = [
        (name, part_number, part)
        for name, segments in collections.items()
        for part_number, part in enumerate(
            split_into_parts(segments, PART_BYTES), start=1
        )
    ]
    upload_ids: dict[str, str] = {}

    def upload_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, part_number, part in (
            parts[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            part_id = uploader.put_part(
                name,
                upload_ids[name],
                part_number,
                part.offset,
                part.content(staged_uri),
            )
            yield pa.record_batch(
                {"name": [name], "number": [part_number], "receipt": [part_id]}
            )

    try:
        for name in collections:
            upload_ids[name] = uploader.begin(name)
        tasks = spark.range(len(parts), numPartitions=len(parts))
        part_ids = defaultdict(list)
        for name, _, part_id in sorted(
            tasks.mapInArrow(
                upload_parts, "name string, number long, receipt string"
            ).collect()
        ):
            part_ids[name].append(part_id)
        for name in collections:
            uploader.complete(name, upload_ids[name], part_ids[name])
            del upload_ids[name]
    finally:
        for name, upload_id in upload_ids.items():
            uploader.abort(name, upload_id)


def upload_all(manifests: DataFrame, staged_uri: str, uploader: Uploader) -> None:
    """Upload any number of collections from a materialized table with ``name``, ``stretches`` and ``n_bytes``.

    Executors upload single-part collections directly. Only the manifests of larger ones are collected to the
    driver, which completes their multipart uploads.
    """
    spark = manifests.sparkSession
    single_part = manifests.filter(f"n_bytes <= {PART_BYTES}").repartition(
        task_count(spark), "name"
    )
    upload_partition = partial(
        _upload_single_part_collections, staged_uri=staged_uri, uploader=uploader
    )
    single_part.mapInArrow(upload_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    if multipart := dict(
        manifests.filter(f"n_bytes > {PART_BYTES}")
        .select("name", "stretches")
        .collect()
    ):
        upload_multipart(spark, multipart, staged_uri, uploader)


def _upload_single_part_collections(
    batches: Iterator[pa.RecordBatch], staged_uri: str, uploader: Uploader
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for manifest in batch.to_pylist():
            (part,) = split_into_parts(
                [tuple(segment.values()) for segment in manifest["stretches"]],
                manifest["n_bytes"],
            )
            uploader.put_whole(manifest["name"], part.content(staged_uri))
        yield batch.select(["name"])
