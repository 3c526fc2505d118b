from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support.builders import (
    MISSING_GEOMETRIES,
    make_timestamp,
    make_nad83_geometry,
    frame,
    tracts,
)
from tests.support.compare import assert_same_rows
from tractloom.functions.documents import parse_strict_json
from tractloom.functions.geometry import bounds, hole_count, polygon_count, vertex_count
from tractloom.functions.projection import to_lonlat, to_plane
from tractloom.functions.tiles import tile_x, tile_y
from tractloom.functions.values import (
    geoid,
    number,
    positive_number,
    utc_date,
    round_to_dollars,
)
from tractloom.operators.outlines import explode_vertices

VALID_NUMBERS = {
    "900": 900,
    " +1.5 ": 1.5,
    "12.": 12,
    ".5": 0.5,
    "10530E-1": 1053,
    "0": 0,
    "-666666666": -666666666,
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-",
    ".",
    "N/A",
    "NaN",
    "Infinity",
    "1e999",
    "12d",
    "1,250",
    "0x10",
    "１２",
    "5\n",
    "\t5",
]


def test_number_parsing_accepts_only_finite_decimal_strings(spark):
    df = frame(
        spark, "text string", [(text,) for text in [*VALID_NUMBERS, *INVALID_NUMBERS]]
    )
    expected = [
        (text, float(value), float(value) if value > 0 else None)
        for text, value in VALID_NUMBERS.items()
    ]
    expected += [(text, None, None) for text in INVALID_NUMBERS]
    assert_same_rows(
        df.select("text", number("text"), positive_number("text")), expected
    )


def test_round_to_dollars_rounds_half_to_even(spark):
    df = frame(
        spark,
        "amount double",
        [(1000.5,), (1001.5,), (-2.5,), (1000.5000001,), (None,)],
    )
    assert_same_rows(
        df.select(round_to_dollars("amount")),
        [(1000.0,), (1002.0,), (-2.0,), (1001.0,), (None,)],
    )


def test_geoid_is_unpadded_and_propagates_nulls(spark):
    df = frame(
        spark,
        "state string, county string, tract string",
        [("36", "5", " 1"), ("36", None, "000100")],
    )
    assert_same_rows(df.select(geoid()), [("365 1",), (None,)])


def test_date_conversion_uses_utc(spark):
    df = frame(
        spark,
        "time timestamp",
        [(make_timestamp(0),), (make_timestamp(0.999),), (make_timestamp(-30_000.5),)],
    )
    assert_same_rows(
        df.select(utc_date("time")),
        [(date(2025, 1, 1),)] * 2 + [(make_timestamp(-30_000.5).date(),)],
    )


def test_strict_json_rejects_malformed_input_and_trailing_content(spark):
    # Synthetic malformed documents.
    malformed = [
        '[["a"]] x',
        '[["a"]][["b"]]',
        '[["a"]],[["b"]]',
        '[["a"]]]',
        '[["a"]]]}',
        '[["a"]',
        "[['a']]",
        "",
        None,
    ]
    malformed += ['[["a"],"b"]', '{"a":1}', '[["a"],[NaN]]', '[["a"],]']
    df = frame(
        spark, "text string", [(text,) for text in [*malformed, ' [["a"],\n[7]]\n']]
    )
    parsed_df = df.select(
        "text", parse_strict_json("text", "array<array<string>>").alias("cells")
    ).dropna()
    assert [row.cells for row in parsed_df.collect()] == [[["a"], ["7"]]]


def test_projection_matches_reference_points_and_round_trips(spark):
    reference_points = {
        (-74.0, 40 + 10 / 60): (984250.000, 0.000),
        (-74.0, 40.75): (984250.000, 212521.887),
        (-73.75, 40.875): (1053388.148, 258162.517),
        (-74.25, 40.5): (914721.932, 121539.394),
    }
    points = [*reference_points, (-122.4, 37.8), (-150.0, 64.8)]
    projected_df = tracts(
        spark, {"1": make_nad83_geometry([[list(point) for point in points]])}
    ).withColumn("geometry", to_plane())
    projected, round_tripped = projected_df.select("geometry", to_lonlat()).first()
    assert (projected.srid, round_tripped.srid) == (2263, 4326)
    for actual, expected in zip(projected.polygons[0][0], reference_points.values()):
        assert actual == pytest.approx(expected, abs=0.001, rel=0)
    for actual, expected in zip(round_tripped.polygons[0][0], points, strict=True):
        assert actual == pytest.approx(expected, abs=1e-9, rel=0)


@pytest.mark.parametrize("convert", [to_plane, to_lonlat])
def test_unknown_coordinate_system_fails(spark, convert):
    df = tracts(spark, {"1": {"srid": 27700, "polygons": [[[[0.0, 0.0]]]]}})
    with pytest.raises(Exception, match="unknown coordinate system EPSG:27700"):
        df.select(convert()).collect()


def test_missing_geometries_are_handled_consistently(spark):
    df = tracts(spark, [("1", geometry) for geometry in MISSING_GEOMETRIES])
    result_df = df.select(
        polygon_count(),
        hole_count(),
        vertex_count(),
        to_plane(),
        to_lonlat(),
        *bounds(),
    )
    assert_same_rows(result_df, [(0, 0, 0, *[None] * 6)] * len(MISSING_GEOMETRIES))
    assert explode_vertices(df, ["geoid"]).isEmpty()


def test_tile_indices_are_clamped_to_valid_range(spark):
    df = frame(
        spark,
        "lon double, lat double",
        [(-180.0, 90.0), (180.0, -90.0), (0.0, -0.1), (-74.0, 40.75)],
    )
    tiles_df = df.withColumn("zoom", lit(8)).select(tile_x("lon"), tile_y("lat"))
    assert_same_rows(tiles_df, [(0, 0), (255, 255), (128, 128), (75, 96)])
