"""Tests for parallel byte-range reads of large files. All files, including the corrupt ones, are synthetic."""

import json
import random
import tracemalloc

import pyarrow as pa
import pytest

from tests.support import builders as build
from tests.support.builders import HEADER, block, body, write_file
from tests.support.compare import assert_same_rows
from tractloom.errors import InputError
from tractloom.plans.deliveries import ingest_statewide_files
from tractloom.plans.zones import ingest_zone_files
from tractloom.sources import json_ranges
from tractloom.sources.archives import (
    get_archive_records,
    decode_archives,
    read_archive_files,
)
from tractloom.sources.geojson import read_large_zone_file
from tractloom.sources.json_ranges import WHOLE_FILE_SPAN, read_array_elements
from tractloom.sources.layers import LayerReader
from tractloom.sources.listing import list_files
from tractloom.sources.responses import read_large_responses
from tractloom.storage.store import Store

GEOIDS = [f"36{'005' if i % 3 else '047'}{i:06}" for i in range(60)]
VALID_BODY = body(*((geoid, "900") for geoid in GEOIDS[:9]))


def generate_adversarial_text(rng):
    return "".join(
        rng.choices(
            ['"', "\\", "\\\\", "],[", "{", "}", ",", "\n", " ", "é", "😀"],
            k=rng.randrange(9),
        )
    )


def generate_nested_value(rng, depth=0):
    if depth == 3 or rng.random() < 0.4:
        return rng.choice([generate_adversarial_text(rng), None, -1.5, "\\" * 41])
    items = [generate_nested_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return (
        items
        if rng.random() < 0.6
        else {generate_adversarial_text(rng): item for item in items}
    )


def write_layer(folder, **transforms):
    files = build.make_layer_files(
        [(geoid, block(i, 0) if i % 7 else None) for i, geoid in enumerate(GEOIDS)], "t"
    )
    files["t.shx"] = build.make_shx_bytes(files["t.shp"])
    for suffix in {"shp", "shx", "dbf", *transforms}:
        if (
            content := transforms.get(suffix, bytes)(files.get(f"t.{suffix}"))
        ) is not None:
            write_file(folder / f"t.{suffix}", content)
    return folder


def read_splits(folder, counties=None, split_bytes=1000):
    reader = LayerReader(folder.as_uri(), counties, split_bytes)
    return [batch for split in reader.partitions() for batch in reader.read(split)]


def scan_as_single_range(scan_fn, path):
    full_range = {
        "path": path.name,
        "location": str(path),
        "low": 0,
        "high": path.stat().st_size,
    }
    ranges = pa.RecordBatch.from_pylist(
        [{**full_range, "in_string": False, "depth": 0, "n_commas": 0}]
    )
    return scan_fn(iter([ranges]), path.parent.as_uri())


@pytest.mark.parametrize(
    "step, document, n_rows",
    [
        ("_summaries", "[%s]", 1),
        ("_elements", "[%s]", 400_000),
        ("_members", '{"rows": [%s], "more": 1}', 3),
    ],
)
def test_large_range_scan_uses_less_memory_than_range_size(
    tmp_path, step, document, n_rows
):
    path = tmp_path / "long.json"
    line = json.dumps(["Tract 1, Some County", "900", "36", "005", "000100"])
    path.write_text(document % ",".join([line] * 400_000))
    tracemalloc.start()
    try:
        sizes = [
            (len(batch), batch.nbytes)
            for batch in scan_as_single_range(getattr(json_ranges, step), path)
        ]
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(n for n, _ in sizes) == n_rows
    assert (
        peak_bytes - retained_bytes + max(n_bytes for _, n_bytes in sizes)
        < 12 << 20
        < path.stat().st_size
    )


@pytest.mark.parametrize("stretch_bytes", [1, 2, 7, 64])
def test_range_scan_is_independent_of_chunk_size(tmp_path, monkeypatch, stretch_bytes):
    def scan_text(scan_fn, text):
        write_file(tmp_path / "part.json", text)
        return [
            row
            for batch in scan_as_single_range(scan_fn, tmp_path / "part.json")
            for row in batch.to_pylist()
        ]

    rng = random.Random(stretch_bytes)
    array = json.dumps(
        [generate_nested_value(rng) for _ in range(12)], ensure_ascii=False, indent=1
    )
    cases = [
        (json_ranges._summaries, text)
        for text in ("", array, array + array, array[len(array) // 2 :])
    ]
    cases.append((json_ranges._members, f'{{"a": {array}, "b,": 1, "c": {array}}}'))
    expected = [scan_text(*case) for case in cases]
    monkeypatch.setattr(json_ranges, "_STRETCH_BYTES", stretch_bytes)
    assert [scan_text(*case) for case in cases] == expected
    for text in (array, f"  {array}  ", "[ \n ]", "[0]"):
        actual = [
            (row["position"], json.loads(row["element"]))
            for row in scan_text(json_ranges._elements, text)
        ]
        assert actual == list(enumerate(json.loads(text)))


@pytest.mark.parametrize("range_bytes", [1, 50, 100_000])
def test_array_elements_match_json_loads_for_any_range_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    values = [generate_nested_value(rng) for _ in range(12)] + [
        "x" * 400 * min(range_bytes, 100),
        [],
    ]
    texts = {
        "one line": json.dumps(values, ensure_ascii=False, separators=(",", ":")),
        "many lines": f"\r\n {json.dumps(values, indent=1)}\n",
        "empty": "[ \n ]",
        "single": "[0]",
    }
    for name, text in texts.items():
        write_file(tmp_path / name, text)
    listing = list_files(spark, [str(tmp_path)])
    actual = {name: {} for name in texts}
    elements_df = read_array_elements(
        listing.files.selectExpr(*WHOLE_FILE_SPAN), listing.uri, range_bytes
    )
    for path, position, text in elements_df.collect():
        actual[path.rpartition("/")[2]].setdefault(position, []).append(
            json.loads(text)
        )
    assert actual == {
        name: {i: [value] for i, value in enumerate(json.loads(text))}
        for name, text in texts.items()
    }


@pytest.mark.parametrize(
    "text, fault",
    [
        ("", "is cut off"),
        (VALID_BODY[:-1], "is cut off"),
        (VALID_BODY[:-6], "is cut off"),
        (VALID_BODY + VALID_BODY, "is cut off or malformed"),
        ("<html>[]</html>", "is cut off or malformed"),
        (VALID_BODY[:-1] + ",]", "is malformed in row 10"),
        (VALID_BODY.replace("], [", "] [", 1), "is malformed in row 0"),
        (VALID_BODY[:-2] + ",1]]", "has rows of unequal length"),
        (VALID_BODY.replace("county", "County"), "has no header"),
        ("[]", "has no header"),
    ],
    ids=lambda value: value[-24:],
)
def test_corrupt_response_raises_error_with_file_name(spark, tmp_path, text, fault):
    write_file(tmp_path / "year=2020" / "good.json", VALID_BODY)
    write_file(tmp_path / "year=2020" / "spoilt.json", text)
    with pytest.raises(InputError, match=f"spoilt.json {fault}"):
        read_large_responses(spark, str(tmp_path), range_bytes=200)


def test_zone_file_range_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(0)
    document = json.loads(
        build.make_zone_geojson(
            *(
                (generate_adversarial_text(rng), [[block(i, 0)]] * (i % 3))
                for i in range(40)
            )
        )
    )
    extra_fields = {"bbox": [0, 1, 2, 3], "crs": {"type": "name", "features": [1, 2]}}
    path = write_file(
        tmp_path / "zones.geojson",
        json.dumps({**extra_fields, **dict(reversed(document.items()))}, indent=1),
    )
    expected = read_large_zone_file(spark, path, range_bytes=10**9).collect()
    assert (
        sorted(read_large_zone_file(spark, path, range_bytes=700).collect())
        == sorted(expected)
        and len(expected) == 40
    )


def test_zone_ingestion_is_independent_of_file_splitting(spark, tmp_path):
    valid_geojson = build.make_zone_geojson(
        *((f"Z{i}", [[block(i, 0)]]) for i in range(9))
    )
    feature = json.dumps(json.loads(valid_geojson)["features"][0])

    def make_collection(features, extra_fields=""):
        return f'{{"type": "FeatureCollection", "title": "{"x" * 300}", {extra_fields} "features": {features}}}'

    readable = [
        valid_geojson,
        build.make_zone_geojson(),
        make_collection("[ ]"),
        make_collection(f'[null, 7, "text", [], {feature}]'),
    ]
    unreadable = [
        valid_geojson[:-9],
        valid_geojson + valid_geojson,
        f"[{valid_geojson}]",
        feature[:-1] + f', "title": "{"x" * 300}"}}',
        valid_geojson.replace("FeatureCollection", "Topology"),
        make_collection("null"),
        make_collection(f"[{feature},]"),
        make_collection(f"[{feature} {feature}]"),
        make_collection(f"[{feature}, {{'single': 'quotes'}}]"),
        make_collection(f"[{feature}] []"),
        make_collection(f"[{feature}}}"),
        make_collection(f"[{feature}]", '"crs": {"name": oops},'),
        make_collection(f"[{feature}]", '"no value",'),
    ]
    for file_id, text in enumerate(readable + unreadable):
        write_file(tmp_path / "in" / f"id={file_id}.geojson", text)
    unsplit_df = ingest_zone_files(spark, str(tmp_path / "in"), str(tmp_path / "whole"))
    split_df = ingest_zone_files(
        spark, str(tmp_path / "in"), str(tmp_path / "split"), split_bytes=256
    )
    assert split_df.dtypes == unsplit_df.dtypes and unsplit_df.count() == 14
    assert_same_rows(split_df, unsplit_df.collect())
    unsplit_store, split_store = (
        Store(spark, str(tmp_path / name)) for name in ("whole", "split")
    )
    assert unsplit_store.read("rejected_files").count() == len(unreadable)
    for table in ("zones", "rejected_files"):
        assert_same_rows(split_store.read(table), unsplit_store.read(table).collect())
    assert (
        split_df.filter("file_id = 0")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize("split_bytes", [50, 1000, 10**9])
def test_layer_records_are_distributed_evenly_across_splits(tmp_path, split_bytes):
    batches = read_splits(write_layer(tmp_path), split_bytes=split_bytes)
    records = pa.Table.from_batches(batches)
    assert records["geoid"].to_pylist() == GEOIDS and records[
        "record_no"
    ].to_pylist() == list(range(1, 61))
    assert max(map(len, batches)) <= 2 + split_bytes / 150


def test_layers_in_hidden_folders_are_skipped(tmp_path):
    folder = write_layer(tmp_path / "_deliveries")
    write_layer(folder / "_temporary", shp=lambda shp: shp[:-8])
    write_layer(folder / ".trash" / "last year")
    assert pa.Table.from_batches(read_splits(folder))["geoid"].to_pylist() == GEOIDS


def test_county_filter_is_applied_before_decoding_shapes(tmp_path):
    folder = write_layer(tmp_path, shp=lambda shp: shp[:108] + b"\x63" + shp[109:])
    assert pa.Table.from_batches(read_splits(folder, ["005"]))["geoid"].to_pylist() == [
        geoid for geoid in GEOIDS if geoid.startswith("36005")
    ]
    with pytest.raises(InputError, match="shape type 99"):
        read_splits(folder, ["047"])


@pytest.mark.parametrize(
    "changes",
    [
        {"shp": lambda shp: shp[:-8]},
        {"shp": lambda _: b""},
        {"shp": lambda _: None},
        {"shx": lambda _: None},
        {"shx": lambda shx: shx[:-8]},
        {"shx": lambda shx: shx[:115] + b"\x05" + shx[116:]},
        {"dbf": lambda dbf: dbf[:-9]},
        {"dbf": lambda _: build.make_dbf_bytes([{"GEOID": "1"}])},
        {"prj": lambda _: b'LOCAL_CS["Site grid"]'},
    ],
)
def test_corrupt_layer_raises_error_with_file_name(tmp_path, changes):
    with pytest.raises(InputError, match="t.shp"):
        read_splits(write_layer(tmp_path, **changes))


def test_statewide_ingestion_splits_files_and_leaves_store_unchanged_on_corrupt_input(
    spark, tmp_path
):
    rows = [
        ['"q" [é]', "-666666666", "36", "005", "000001"],
        ["other county", "1", "36", "047", "000000"],
    ]
    rows += [
        [None, "N/A", "36", "005", "000007"],
        ["no record", " 7 ", "36", "005", "9"],
        ["", 8, "36", "005", None],
    ]
    write_file(
        tmp_path / "in" / "year=2020" / "rents.json",
        json.dumps([row[::-1] for row in [HEADER, *rows]]),
    )
    write_file(tmp_path / "in" / "year=2021" / "rents.json", "not asked for")
    folders = (
        str(tmp_path / "in"),
        str(write_layer(tmp_path / "shapes")),
        str(tmp_path / "out"),
    )
    expected = [
        ("36", 2020, 1, '"q" [é]', "36005000001", -666666666.0, 2, 5),
        ("36", 2020, 3, None, "36005000007", None, 8, 0),
        ("36", 2020, 4, "no record", "360059", 7.0, None, None),
        ("36", 2020, 5, "", None, 8.0, None, None),
    ]
    assert_same_rows(
        ingest_statewide_files(spark, *folders, [2020], ["005"], split_bytes=1000),
        expected,
    )
    store = Store(spark, folders[2])
    split_df = store.read("tracts").drop("file_name")
    unsplit_df = get_archive_records(
        decode_archives(read_archive_files(spark, folders[1]), ["005"])
    )
    assert len(split_df.inputFiles()) > 5
    assert_same_rows(split_df, unsplit_df.select(*split_df.columns).collect())

    write_layer(tmp_path / "shapes", shp=lambda shp: shp[:-8])
    with pytest.raises(InputError, match="t.shp cannot be read"):
        ingest_statewide_files(spark, *folders, [2020])
    assert Store(spark, folders[2]).version == store.version
