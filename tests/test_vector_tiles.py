import math
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.support import plain_jobs as plain
from tests.support.builders import block, make_nad83_geometry, ring, tracts
from tests.support.plain_geometry import Shape, ring_area
from tractloom.operators.tiling import EXTENT, MARGIN, TOLERANCE, cut_into_tiles
from tractloom.plans.publishing import vector_tile_build
from tractloom.sinks.vector_tiles import encode_tiles

TILE_SQUARE = Shape([[ring((0, 0), (EXTENT, 0), (EXTENT, EXTENT), (0, EXTENT))]])


def decode_varints(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def message(data: bytes) -> dict[int, list]:
    fields, stream = defaultdict(list), iter(data)
    for tag in decode_varints(stream):
        size = 8 if tag & 7 == 1 else next(decode_varints(stream))
        fields[tag >> 3].append(
            size if tag & 7 == 0 else bytes(next(stream) for _ in range(size))
        )
    return fields


def draw(commands) -> list:
    polygons, cursor, points = [], [0, 0], []
    for command in commands:
        if command == 15:
            closed_ring, points = [*points, points[0]], []
            assert ring_area(closed_ring) != 0
            polygons += [[]] if ring_area(closed_ring) > 0 else []
            polygons[-1].append(closed_ring)
            continue
        assert command & 7 == (2 if points else 1)
        for _ in range(command >> 3):
            cursor = [
                coord + ((zigzag_delta >> 1) ^ -(zigzag_delta & 1))
                for coord, zigzag_delta in zip(cursor, commands)
            ]
            assert all(
                -MARGIN <= coord <= EXTENT + MARGIN for coord in cursor
            ) and points[-1:] != [cursor]
            points.append(cursor)
    return polygons


def decode(tile: bytes):
    """Yield the layer name, properties and polygons of each feature in a vector tile."""
    for layer in map(message, message(tile)[3]):
        assert (layer[15], layer[5]) == ([2], [EXTENT])
        values = [
            v[1][0].decode() if 1 in v else struct.unpack("<d", v[3][0])[0]
            for v in map(message, layer[4])
        ]
        for feature in map(message, layer[2]):
            tags = list(decode_varints(feature[2][0]))
            properties = {
                layer[3][key].decode(): values[value]
                for key, value in zip(tags[::2], tags[1::2])
            }
            yield layer[1][0].decode(), properties, draw(decode_varints(feature[4][0]))


def project_to_tile_space(polygons, zoom) -> Shape:
    def project_point(lon, lat):
        world_size = EXTENT * 2**zoom
        return (lon + 180) / 360 * world_size, (
            1 - math.asinh(math.tan(math.radians(lat))) / math.pi
        ) / 2 * world_size

    return Shape(
        [
            [[project_point(*point) for point in points] for points in polygon]
            for polygon in polygons
        ]
    )


def assert_area_preserved(tiled_area, shape: Shape):
    perimeter = sum(math.dist(*edge) for edge in shape.edges)
    assert float(tiled_area) == pytest.approx(
        float(shape.area), abs=perimeter * (TOLERANCE + 1) / 2
    )


def collect_tiles(spark, geometries, zooms):
    columns = {
        "layer": lit("test"),
        "feature_key": col("geoid"),
        "min_zoom": lit(zooms[0]),
        "max_zoom": lit(zooms[-1]),
    }
    return encode_tiles(
        cut_into_tiles(tracts(spark, geometries).withColumns(columns)), ["geoid"]
    ).collect()


def test_tiling_preserves_area_at_every_zoom(spark):
    concave_ring = ring(
        (-74, 41),
        (-73.8, 41.01),
        (-73.8, 41.2),
        (-73.85, 41.2),
        (-73.86, 41.05),
        (-74, 41.1),
    )
    geometries = {
        "frame": make_nad83_geometry([block(0, 0, 40, 40)[::-1], block(5, 5, 30, 30)]),
        "hook": make_nad83_geometry([concave_ring], [block(90, 0)]),
    }
    tiled_areas = Counter()
    for row in collect_tiles(spark, {**geometries, "absent": None}, range(0, 15)):
        for _, properties, polygons in decode(row.tile):
            assert Shape(polygons).area > 0
            tiled_areas[properties["geoid"], row.zoom] += Shape(polygons).common_area(
                TILE_SQUARE
            )
    for geoid, geometry in geometries.items():
        for zoom in range(15):
            assert_area_preserved(
                tiled_areas[geoid, zoom],
                project_to_tile_space(geometry["polygons"], zoom),
            )


def test_dense_tile_is_not_split_across_batches_and_oversized_tile_is_rejected(
    spark, settings, monkeypatch
):
    geometries = {
        str(i): make_nad83_geometry([block(i % 6, i // 6)]) for i in range(30)
    }
    rows = sorted(collect_tiles(spark, geometries, [8, 14]))
    assert len({row[:3] for row in rows}) == len(rows) and rows[0].zoom < rows[1].zoom
    assert sorted(
        properties["geoid"] for _, properties, _ in decode(rows[0].tile)
    ) == sorted(geometries)
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    assert sorted(collect_tiles(spark, geometries, [8, 14])) == rows
    monkeypatch.setattr("tractloom.sinks.vector_tiles.MOST_TILE_BYTES", 100)
    with pytest.raises(
        Exception, match=f"tile 8/{rows[0].tile_x}/{rows[0].tile_y} is too large"
    ):
        collect_tiles(spark, geometries, [8])


def test_built_tiles_include_all_zones_and_tracts_with_rents(spark, data_dir):
    rents = plain.rents(data_dir)
    inflation_factors = plain.load_inflation_factors(data_dir)
    tiled_areas, zones_seen = Counter(), set()
    for row in vector_tile_build(spark, data_dir).collect():
        features = list(decode(row.tile))
        assert row.n_features == len(features)
        for layer, properties, polygons in features:
            code = properties.get("nta_code")
            if layer != "tract":
                zones_seen.add((row.zoom, layer, code))
            elif row.zoom == 14:
                tiled_areas[code] += Shape(polygons).common_area(TILE_SQUARE)
                real_rents = {
                    f"rent_{y}": round(rents[code, y] * inflation_factors[y])
                    for y in plain.YEARS
                    if (code, y) in rents
                }
                assert properties == {
                    "nta_code": code,
                    "nta_name": f"Tract {code}",
                    **real_rents,
                }
    assert zones_seen == {
        (zoom, z["layer"], z["nta_code"])
        for z in plain.zones(data_dir)
        if z["shape"]
        for zoom in range(8, 15)
    }
    for geoid, tract in plain.tracts(data_dir).items():
        if tract["shape"]:
            assert_area_preserved(
                tiled_areas.pop(geoid),
                project_to_tile_space(tract["geometry"]["polygons"], 14),
            )
    assert not tiled_areas
