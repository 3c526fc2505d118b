"""Tests for multipart FeatureCollection writes to mounts, file systems with concat support, and object stores."""

import json

import pytest

from tests.support.builders import block, make_nad83_geometry, frame, tracts
from tests.support.object_store import FakeObjectStoreClient
from tractloom.errors import InputError
from tractloom.functions.geometry import GEOMETRY_TYPE
from tractloom.plans.rent_maps import run_zone_map
from tractloom.sinks.collections import split_into_parts
from tractloom.sinks.geojson import write_collection, write_collections
from tractloom.sinks.uploads import get_uploader
from tractloom.storage.files import HadoopFiles

PART_BYTES = 4000


@pytest.fixture
def connect(tmp_path, monkeypatch):
    """Reduce the part size and return a function that replaces the S3 client with a directory-backed fake."""
    monkeypatch.setattr("tractloom.sinks.collections.PART_BYTES", PART_BYTES)

    def patch_client(**options) -> FakeObjectStoreClient:
        client = FakeObjectStoreClient(tmp_path, PART_BYTES, **options)
        monkeypatch.setattr("tractloom.sinks.uploads.s3_client", lambda: client)
        return client

    return patch_client


@pytest.fixture(params=["mount", "concatenating", "object store"])
def uploader(request, spark, tmp_path, monkeypatch, connect):
    """Return an uploader for each storage backend, writing to ``<tmp_path>/bucket/my maps``."""
    connect()
    backend = request.param
    monkeypatch.setattr(HadoopFiles, "is_mounted", lambda _: backend == "mount")
    return get_uploader(
        spark, f"{'s3a:/' if backend == 'object store' else tmp_path}/bucket/my maps"
    )


def test_output_is_independent_of_part_size(tmp_path):
    (tmp_path / "a").write_bytes(b'{"skipped":0} \n{"a b":1} \n2 \n')
    (tmp_path / "b").write_bytes(b'"\\n " \n')
    expected = (
        b'{"type":"FeatureCollection","features":[\n{"a b":1},\n2,\n"\\n " \n]}\n'
    )
    for part_bytes in range(1, 25):
        parts = split_into_parts([("a", 15, 29), ("b", 0, 7)], part_bytes)
        written = b""
        for part in parts:
            assert part.offset == len(written)
            written += part.content(tmp_path.as_uri())
            assert part is parts[-1] or len(written) - part.offset >= part_bytes
        assert written == expected


def test_part_count_is_capped_at_object_store_limit():
    assert (
        len(split_into_parts([(str(file), 0, 10**9) for file in range(4000)], 5 << 20))
        == 10_000
    )


def test_part_retries_are_idempotent_and_upload_is_hidden_until_complete(
    uploader, tmp_path
):
    folder = tmp_path / "bucket" / "my maps"
    uploader.put_whole("map", b"earlier")
    upload = uploader.begin("map")
    first_part = b"1" * PART_BYTES
    last_receipt = uploader.put_part("map", upload, 2, len(first_part), b"2")
    uploader.put_part("map", upload, 1, 0, first_part[:9])
    receipts = [uploader.put_part("map", upload, 1, 0, first_part), last_receipt]
    uploader.put_part("map", upload, 2, len(first_part), b"2")
    assert (folder / "map").read_bytes() == b"earlier"
    uploader.complete("map", upload, receipts)
    assert [path.read_bytes() for path in folder.iterdir()] == [first_part + b"2"]


def test_object_store_output_matches_mount_and_is_unchanged_by_failed_overwrite(
    spark, tmp_path, connect
):
    tracts_df = tracts(
        spark,
        {f"{i * 7 % 100:03}": make_nad83_geometry([block(i, 0)]) for i in range(100)},
    )
    write_collection(tracts_df, str(tmp_path / "mounted.geojson"), ["geoid"])
    connect()
    write_collection(tracts_df, "s3a://bucket/map.geojson", ["geoid"])
    client = connect(failing_part=2)
    with pytest.raises(Exception, match="part 2 was refused"):
        write_collection(tracts_df.limit(50), "s3a://bucket/map.geojson", ["geoid"])
    assert (tmp_path / "bucket" / "map.geojson").read_bytes() == (
        tmp_path / "mounted.geojson"
    ).read_bytes()
    assert not client.open_uploads()


def test_unsupported_destination_is_rejected_before_reading_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(HadoopFiles, "is_mounted", lambda _: False)
    monkeypatch.setattr(HadoopFiles, "can_concatenate", lambda *_: False)
    with pytest.raises(InputError, match="write feature lines there"):
        run_zone_map(spark, str(tmp_path / "no tables"), str(tmp_path / "map.geojson"))


def test_spark_job_count_is_independent_of_collection_count(
    spark, tmp_path, uploader, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sc, job_counts = spark.sparkContext, []
    for n_files in (3, 120):
        sizes = {"large": 200, **{f"small {i}": 1 + i % 3 for i in range(1, n_files)}}
        rows = [
            (name, i, make_nad83_geometry([block(i, 0)]))
            for name, size in sizes.items()
            for i in reversed(range(size))
        ]
        features_df = frame(
            spark, f"map string, position int, geometry {GEOMETRY_TYPE}", rows
        )
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"{tmp_path} {n_files}")
        try:
            assert (
                write_collections(features_df, "map", ["position"], uploader) == n_files
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    written = {
        path.name: json.loads(path.read_text())
        for path in (tmp_path / "bucket" / "my maps").iterdir()
    }
    assert {
        name: [feature["properties"] for feature in collection["features"]]
        for name, collection in written.items()
    } == {name: [{"position": i} for i in range(size)] for name, size in sizes.items()}
    assert job_counts[0] == job_counts[1]
