import json
import logging
import os

import pytest

from tests.support import builders as build
from tests.support.builders import block, body, box, frame, response, ring, write_file
from tests.support.compare import assert_same_rows
from tractloom.errors import InputError
from tractloom.plans.boundaries import ingest_boundaries, scan_shapefiles
from tractloom.plans.history import ingest_history, scan_response_files
from tractloom.plans.prices import scan_price_files
from tractloom.plans.zones import ingest_zone_files
from tractloom.scope import Scope
from tractloom.sources.archives import get_archive_reports, decode_archives
from tractloom.sources.landing import read_files, scan_files
from tractloom.sources.responses import parse_responses
from tractloom.storage.store import Store

# All documents and archives in this module, including the corrupt ones, are synthetic test data.


def test_each_response_gets_first_matching_verdict(spark):
    valid_body = body(("36005000100", "900"))
    cases = [
        (None, None, "no_answer"),
        (502, valid_body, "http_error"),
        *(
            (200, text, "malformed")
            for text in (
                None,
                "",
                "[]",
                "{}",
                valid_body[:-3],
                valid_body + "x",
                '[["a"],null]',
            )
        ),
        *(
            (200, valid_body + suffix, "malformed")
            for suffix in (
                '],"x":[1',
                '],"x":[',
                '],"values":[' + valid_body,
                "]}}",
                ",[]",
            )
        ),
        (200, "😀" * 600, "malformed"),
        (200, '[["a"],["1","2"]]', "ragged"),
        (200, '[["B25064_001E","County","tract"]]', "missing_field"),
        (200, body(), "usable"),
    ]
    rows = [
        response(i, text, status=status) for i, (status, text, _) in enumerate(cases)
    ]
    actual_df = parse_responses(frame(spark, "survey_responses", rows)).select(
        "response_id", "verdict", "n_rows", "excerpt"
    )
    expected = [
        (i, verdict, None, text and text[:500])
        for i, (_, text, verdict) in enumerate(cases[:-1])
    ]
    assert_same_rows(actual_df, [*expected, (len(cases) - 1, "usable", 0, None)])


def test_response_columns_are_resolved_from_each_file_header(spark, tmp_path):
    reordered_json = '[["tract","B25064_001M","county","B25064_001E","county"],\n["000200"," 7","047",-666666666,"x"],\n'
    write_file(
        tmp_path / "year=2019" / "state=36&id=1.json",
        reordered_json + '[null,null,"Do\\u00f1a","",null]]',
    )
    write_file(
        tmp_path / "year=2020" / "id=2&state=36.json", body(("36005000100", "900"))
    )
    write_file(
        tmp_path / "year=2020" / "id=3&status=500.json", body(("36005000100", "1"))
    )
    write_file(tmp_path / "year=2020" / "notes.txt", body(("36005000100", "2")))
    expected = [
        (1, 1, 2019, None, "-666666666", " 7", None, "047", "000200"),
        (1, 2, 2019, None, "", None, None, "Doña", None),
        (2, 1, 2020, "a tract", "900", None, "36", "005", "000100"),
    ]
    assert_same_rows(scan_response_files(spark, str(tmp_path)), expected)


def test_history_uses_latest_usable_response_and_warns_on_missing_years(
    spark, tmp_path, caplog
):
    files = {
        "year=2019/page=0&id=1&at=5.json": body(("36005000100", "1")),
        "year=2019/page=0&id=2&at=5.json": body(
            ("36005000100", "2"), ("36005000200", -666666666), ("36001000100", "3")
        ),
        "year=2019/page=0&id=3&at=9.json": "<html>",
        "year=2019/state=07&page=0&id=4&at=9.json": body(("07005000100", "4")),
        "year=2020/page=0&id=5&status=404.json": "no data set",
        "year=2021/saved by hand.json": body(("36047000100", "N/A")),
        "year=2022/saved by hand.json": body(("36047000100", "7")),
    }
    for name, text in files.items():
        write_file(tmp_path / "in" / name, text)
    folders = (str(tmp_path / "in"), str(tmp_path / "out"))
    scope = Scope(2018, 2021, state="36", counties=("005", "047"))
    with caplog.at_level(logging.WARNING):
        actual_df = ingest_history(spark, *folders, scope, masked=[-666666666])
    expected = [
        ("36005000100", 2019, 2.0),
        ("36005000200", 2019, None),
        ("36047000100", 2021, None),
    ]
    assert_same_rows(actual_df, expected)
    assert [record.args for record in caplog.records] == [(2018,), (2020,)]

    with pytest.raises(InputError, match="response 3 for 2019: malformed"):
        ingest_history(spark, *folders, scope, strict=True)
    store = Store(spark, folders[1])
    assert_same_rows(store.read("observations"), expected)
    rejected_df = store.read("rejected_responses").select(
        "response_id", "http_status", "excerpt"
    )
    assert_same_rows(rejected_df, [(3, 200, "<html>"), (5, 404, "no data set")])

    for year in (2018, 2020):
        with pytest.raises(InputError, match="no usable response"):
            ingest_history(spark, *folders, Scope(year, year))


def test_price_files_are_read_by_header_name(spark, tmp_path):
    files = {
        "swapped.csv": "﻿cpi,year\r\n\r\n 1.5 , 2009\r\n0,2009\r\n",
        "notes + more.csv": 'note,"year",cpi\n"two\nlines, ""quoted""","2010","2.5"\n'
        ',2011\n5" pipe,2012.5,x\n,10000,-1',
        "capitals.csv": "Year,CPI\n2009,1\n",
        "headless.csv": "2009,1\n",
    }
    for name, text in files.items():
        write_file(tmp_path / name, text)
    notes_file_rows = [
        (1, 2010, 2.5),
        (2, 2011, None),
        (3, None, None),
        (4, None, -1.0),
    ]
    expected = [
        ("swapped.csv", 1, 2009, 1.5),
        ("swapped.csv", 2, 2009, 0.0),
        *(("notes + more.csv", *row) for row in notes_file_rows),
    ]
    assert_same_rows(scan_price_files(spark, str(tmp_path)), expected)


def test_corrupt_archives_are_reported_without_raising(spark):
    files = build.make_layer_files(
        [("36005000100", block(0, 0)), ("36005000200", None)]
    )
    valid_zip = build.make_zip_bytes(files)
    shp = files["tracts.shp"]
    dbf = files["tracts.dbf"]
    cases = [
        *((content, "not_zip") for content in (None, b"", b"<html>", valid_zip[:-30])),
        (build.make_zip_bytes({"tracts.dbf": dbf}), "no_shp"),
        (build.make_zip_bytes({**files, "a_draft.shp": shp}), "no_dbf"),
        (build.make_zip_bytes({**files, "tracts.shp": shp[:-5]}), "bad_records"),
        (build.make_zip_bytes({**files, "tracts.shp": b"x"}), "bad_records"),
        (build.make_zip_bytes({**files, "tracts.dbf": dbf[:-9]}), "bad_records"),
        (
            build.make_zip_bytes(
                {**files, "tracts.dbf": build.make_dbf_bytes([{"GEOID": "1"}])}
            ),
            "bad_records",
        ),
        (valid_zip[:45] + bytes(8) + valid_zip[53:], "bad_records"),
        (build.make_zip_bytes({"z_draft.shp": b"", **files}), "readable"),
    ]
    archives_df = frame(
        spark,
        "tract_archives",
        [
            (i, "a.zip", "36", content, build.make_timestamp(0))
            for i, (content, _) in enumerate(cases)
        ],
    )
    actual_df = get_archive_reports(decode_archives(archives_df)).select(
        "archive_id", "verdict", "n_records", "n_null_shapes"
    )
    expected = [
        (i, verdict, *((2, 1) if verdict == "readable" else (None, None)))
        for i, (_, verdict) in enumerate(cases)
    ]
    assert_same_rows(actual_df, expected)


def test_holes_are_assigned_to_smallest_enclosing_shell(spark, tmp_path):
    outer_shell = box(0, 0, 20, 20)[::-1]
    inner_shell = ring((6, 6), (6, 14), (10, 15), (14, 14), (14, 6))
    outer_hole = ring((2, 2), (10, 1), (18, 2), (18, 18), (10, 19), (2, 18))
    inner_hole = ring((6, 6), (10, 8), (8, 10))
    records = [
        {"ALAND": "  12", "NAME": "Doña", "GEOID": "007"},
        {"ALAND": "", "NAME": " ", "GEOID": "008"},
    ]
    members = {
        "t.shp": build.make_shp_bytes(
            [[inner_hole, outer_shell, inner_shell, outer_hole], None]
        ),
        "t.dbf": build.make_dbf_bytes(records),
    }
    write_file(tmp_path / "id=1.zip", build.make_zip_bytes(members))
    for name, content in members.items():
        write_file(tmp_path / "id=2" / name, content)
    actual_df = scan_shapefiles(spark, str(tmp_path))
    expected_per_archive = [
        (1, "007", "Doña", 12, None, "5,7;6,4", 20.0),
        (2, "008", None, None, None, None, None),
    ]
    assert_same_rows(
        actual_df.select(
            "archive_id",
            "record_no",
            "geoid",
            "name",
            "aland",
            "mtfcc",
            "ring_sizes",
            "east",
        ),
        [(archive_id, *row) for archive_id in (1, 2) for row in expected_per_archive],
    )


def test_zip_and_its_extracted_folder_are_deduplicated(spark, tmp_path):
    files = build.make_layer_files(
        [("36001000100", block(5, 5)), ("36005000100", block(0, 0))]
    )
    os.utime(
        write_file(tmp_path / "in" / "state tracts.zip", build.make_zip_bytes(files)),
        (0, 0),
    )
    for name, content in files.items():
        write_file(tmp_path / "in" / "state tracts" / name, content)
    write_file(tmp_path / "in" / "half" / "half.prj", "GEOGCS")
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    actual_df = ingest_boundaries(spark, *folders).select(
        "record_no", "geoid", "srid", "n_polygons", "n_vertices"
    )
    assert_same_rows(actual_df, [(2, "36005000100", 4269, 1, 5)])
    with pytest.raises(InputError, match="half.shp is missing"):
        ingest_boundaries(spark, *folders, strict=True)


def test_zone_files_are_loaded_feature_by_feature(spark, tmp_path):
    ring_3d = [[*point, 30.0] for point in box(0, 0, 1, 2)]
    features = [
        {
            "geometry": {"coordinates": [ring_3d], "type": "Polygon"},
            "properties": {"nta_name": '東 "q"\n', "nta_code": "A"},
        },
        {
            "properties": None,
            "geometry": {
                "type": "MultiPolygon",
                "coordinates": [[box(0, 0, 1, 1)], [box(2, 2, 3, 3)[:3]]],
            },
        },
        {
            "properties": {"nta_code": "A"},
            "geometry": {"type": "Point", "coordinates": [1, 2]},
        },
        {"geometry": {"type": "Polygon", "coordinates": []}},
        {"properties": {"nta_code": "B"}, "geometry": None},
    ]
    valid_geojson = json.dumps(
        {"features": features, "type": "FeatureCollection"}, indent=1
    )
    for file_id, text in enumerate(
        [
            valid_geojson,
            valid_geojson[:-40],
            '{"type":"Topology","features":[{}]}',
            '{"type":"FeatureCollection"}',
        ]
    ):
        write_file(tmp_path / "in" / f"id={file_id}.geojson", text)
    expected = [
        (0, 1, "A", '東 "q"\n', "Polygon", 1, 5, 0.0, 0.0, 1.0, 2.0),
        (0, 2, None, None, "MultiPolygon", 2, 8, 0.0, 0.0, 3.0, 3.0),
        (0, 3, "A", None, "Point", 0, 0, *[None] * 4),
        (0, 4, None, None, "Polygon", 0, 0, *[None] * 4),
        (0, 5, "B", None, None, 0, 0, *[None] * 4),
    ]
    assert_same_rows(
        ingest_zone_files(spark, str(tmp_path / "in"), str(tmp_path / "out")), expected
    )
    store = Store(spark, str(tmp_path / "out"))
    assert_same_rows(store.read("rejected_files").select("file_id"), [(1,), (2,), (3,)])
    geometry_by_code = {
        row.nta_code: row.geometry for row in store.read("zones").collect()
    }
    assert set(geometry_by_code) == {"A", None} and tuple(geometry_by_code["A"]) == (
        4326,
        [[box(0, 0, 1, 2)]],
    )


def test_state_is_inferred_from_content_when_missing_from_path(spark, tmp_path):
    for folder, geoid, rent in (
        ("wanted", "36005000100", "1000"),
        ("other", "34005000100", "3000"),
    ):
        write_file(
            tmp_path / "responses" / "year=2020" / folder / "rents.json",
            body((geoid, rent)),
        )
        zip_bytes = build.make_zip_bytes(build.make_layer_files([(geoid, block(0, 0))]))
        write_file(tmp_path / "archives" / folder / "tracts.zip", zip_bytes)
    write_file(
        tmp_path / "responses" / "year=2020" / "both.json",
        body(("34005000200", "1"), ("36005000200", "2")),
    )
    body_without_state = '[["B25064_001E","county","tract"],["3","005","000300"]]'
    write_file(
        tmp_path / "responses" / "year=2020" / "stateless.json", body_without_state
    )
    expected = [
        ("36005000100", 2020, 1000.0),
        ("36005000200", 2020, 2.0),
        ("36005000300", 2020, 3.0),
    ]
    assert_same_rows(ingest_history(spark, str(tmp_path / "responses")), expected)
    assert_same_rows(
        ingest_boundaries(spark, str(tmp_path / "archives")).select("geoid"),
        [("36005000100",)],
    )


def test_empty_downloads_are_quarantined_and_raise_in_strict_mode(spark, tmp_path):
    landing_dir = tmp_path / "landed files"
    output_dir = str(tmp_path / "out")
    write_file(landing_dir / "year=2020" / "good.json", body(("36005000100", "1")))
    for name in (
        "year=2020/id=7.json",
        "year=2020/state=34.json",
        "year=2020/_marker.json",
        "a b.zip",
        "z/id=9.json",
    ):
        write_file(landing_dir / name, "")
    with pytest.raises(InputError, match="response 7 for 2020: malformed"):
        ingest_history(spark, str(landing_dir), output_dir, strict=True)
    with pytest.raises(InputError, match="archive a b.zip"):
        ingest_boundaries(spark, str(landing_dir), output_dir, strict=True)
    assert ingest_zone_files(spark, str(landing_dir / "z"), output_dir).collect() == []
    store = Store(spark, output_dir)
    assert [
        store.read(f"rejected_{name}").count()
        for name in ("responses", "archives", "files")
    ] == [1, 1, 1]


def test_shapefile_reader_uses_declared_encoding_and_rejects_unsupported_crs(
    spark, tmp_path
):
    dbf = build.make_dbf_bytes([{"NAME": "Do?a"}]).replace(
        b"Do?a", "Doña".encode("latin-1")
    )
    members = {"t.shp": build.make_shp_bytes([None]), "t.dbf": dbf}
    geographic_wkt = (
        b'GEOGCS["NAD83",DATUM["NAD83",SPHEROID["GRS 1980",6378137.0,298.257222101]]]'
    )
    for i, cpg in enumerate([b"ISO-8859-1\n", b"ANSI 1252", b"88591"]):
        write_file(
            tmp_path / f"{i}.zip",
            build.make_zip_bytes({**members, "t.cpg": cpg, "t.prj": geographic_wkt}),
        )
    projected_members = {
        **members,
        "t.cpg": b"1252",
        "t.prj": b'PROJCS["Island_Feet",' + geographic_wkt + b"]",
    }
    write_file(tmp_path / "feet.zip", build.make_zip_bytes(projected_members))
    assert_same_rows(
        scan_shapefiles(spark, str(tmp_path)).select("name"), [("Doña",)] * 3
    )
    with pytest.raises(InputError, match="feet.zip: t.shp is in Island_Feet"):
        ingest_boundaries(spark, str(tmp_path), strict=True)


def test_filters_prune_file_listing_before_files_are_opened(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tractloom.sources.listing._BYTES_PER_TASK", 100_000)
    files = {
        "empty": "",
        "a b/100%+.json": "x",
        "a b/c/d/large": "y" * 200_000,
        "a b/c/unwanted": "z",
    }
    for name, text in {**files, "_logs/hidden": "h", "a b/.draft": "h"}.items():
        write_file(tmp_path / name, text)
    files_df = read_files(spark, str(tmp_path))
    assert all(name.endswith(".parquet") for name in files_df.inputFiles())
    assert_same_rows(
        files_df.filter("length(content) > 0"),
        scan_files(spark, str(tmp_path)).collect(),
    )

    def fake_read(_, path):
        if "unwanted" in path:
            raise PermissionError(path)
        return b""

    monkeypatch.setattr("tractloom.sources.listing._read", fake_read)
    filtered_df = read_files(spark, str(tmp_path)).filter("name != 'unwanted'")
    assert sorted(row.name for row in filtered_df.collect()) == [
        "100%+.json",
        "empty",
        "large",
    ]
    with pytest.raises(InputError, match="nowhere does not exist"):
        read_files(spark, str(tmp_path / "nowhere"))
