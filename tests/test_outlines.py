import math
import random
from itertools import combinations, pairwise

import pytest

from tests.support.builders import (
    MISSING_GEOMETRIES,
    block,
    box,
    make_nad83_geometry,
    feet,
    frame,
    ring,
    tracts,
)
from tests.support.compare import assert_same_rows
from tests.support.plain_geometry import Shape, crossing_x, ring_area, segment_distance
from tractloom.errors import InputError
from tractloom.functions.geometry import POLYGONS_TYPE, hole_count
from tractloom.operators.adjacency import neighbor_pairs, shared_borders
from tractloom.operators.dissolve import dissolve
from tractloom.operators.outlines import measure_outlines
from tractloom.operators.simplify import simplify_polygons
from tractloom.operators.validity import validate_outlines

# District name -> (ASCII grid of blocks, expected ring count of each dissolved polygon).
DISTRICTS = {
    "slab": (["##", "##"], [1]),
    "frame": (["###", "#.#", "###"], [2]),
    "corners": (["#.", ".#"], [1, 1]),
    "diamond around nothing": ([".#.", "#.#", ".#."], [1, 1, 1, 1]),
    "hole touching the shell": (["##.", "#.#", "###"], [2]),
    "holes touching each other": (["####", "#.##", "##.#", "####"], [3]),
    "island in a hole": (["#####", "#...#", "#.#.#", "#...#", "#####"], [1, 2]),
}


def make_district_blocks_df(spark, names):
    rows = [
        (name, make_nad83_geometry([block(x, y)[:: 1 if (x + y) % 3 else -1]]))
        for name in names
        for y, line in enumerate(DISTRICTS[name][0])
        for x, cell in enumerate(line)
        if cell == "#"
    ]
    return tracts(
        spark, [*rows, *((names[0], geometry) for geometry in MISSING_GEOMETRIES)]
    ).toDF("district", "geometry")


@pytest.fixture(scope="module")
def dissolved(spark):
    union = dissolve(make_district_blocks_df(spark, list(DISTRICTS)), "district")
    return {
        row.district: row
        for row in union.outlines.join(union.measures, "district").collect()
    }


def assert_valid_with_area(polygons, grid):
    assert Shape(polygons).area * 256**2 == "".join(grid).count("#")
    for polygon in polygons:
        assert [ring_area(points) > 0 for points in polygon] == [True] + [False] * (
            len(polygon) - 1
        )
        assert all(
            len(set(map(tuple, points))) == len(points) - 1 for points in polygon
        )


@pytest.mark.parametrize("name", DISTRICTS)
def test_dissolved_rings_are_simple_and_match_measurements(dissolved, name):
    (grid, ring_counts), row = DISTRICTS[name], dissolved[name]
    assert sorted(map(len, row.geometry.polygons)) == ring_counts
    assert_valid_with_area(row.geometry.polygons, grid)
    assert (row.n_polygons, row.n_holes) == (
        len(ring_counts),
        sum(ring_counts) - len(ring_counts),
    )
    assert row.area_sqft == pytest.approx(
        float(Shape.in_plane(row.geometry.asDict()).area)
    )


def test_dissolve_is_independent_of_partitioning(spark, settings, dissolved):
    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = dissolve(
        make_district_blocks_df(spark, list(DISTRICTS)[::-1]).repartition(7), "district"
    ).outlines.collect()
    assert sorted(rows) == sorted(
        (name, row.geometry) for name, row in dissolved.items()
    )


def test_dissolve_error_names_geometry_exceeding_vertex_limit(spark, monkeypatch):
    monkeypatch.setattr("tractloom.operators.dissolve.MOST_VERTICES", 12)
    with pytest.raises(InputError, match="outline of frame"):
        dissolve(make_district_blocks_df(spark, ["slab", "frame"]), "district")


def test_dissolve_preserves_holes_unless_filled_by_another_member(spark):
    geometry_with_holes = make_nad83_geometry(
        [
            ring((0, 0), (4, 0), (8, 0), (8, 8), (0, 8)),
            ring((4, 0), (5, 2), (3, 2)),
            box(5, 5, 6, 6),
        ]
    )
    rows = [
        ("alone", geometry_with_holes),
        ("with enclave", geometry_with_holes),
        ("with enclave", make_nad83_geometry([box(5, 5, 6, 6)])),
    ]
    union = dissolve(tracts(spark, rows), "geoid")
    expected = [("alone", 2), ("with enclave", 1)]
    assert_same_rows(union.measures.select("geoid", "n_holes"), expected)
    assert_same_rows(union.outlines.select("geoid", hole_count()), expected)


def test_adjacency_handles_shared_borders_corners_and_enclaves(spark):
    host = feet([box(0, 0, 10, 10), box(4, 4, 6, 6)])
    duplicate_vertex_geometry = feet(
        [ring((10, 0), (10, 0), (10, 10), (20, 10), (20, 0))]
    )
    rows = [
        ("host", host),
        ("host", host),
        ("east", duplicate_vertex_geometry),
        ("enclave", feet([box(4, 4, 6, 6)])),
        ("none", None),
    ]
    tracts_df = tracts(
        spark,
        [
            *rows,
            ("corner", feet([box(-5, -5, 0, 0)])),
            ("apart", feet([box(50, 50, 60, 60)])),
        ],
    )
    assert_same_rows(
        shared_borders(tracts_df),
        [("east", "host", 10.0), ("enclave", "host", 8.0), ("corner", "host", 0.0)],
    )
    assert_same_rows(neighbor_pairs(tracts_df), [("east", "host"), ("enclave", "host")])


def test_measurements_subtract_holes_regardless_of_winding_order(spark):
    geometry = feet([box(0, 0, 4, 4)[::-1], box(2, 1, 3, 3)[::-1]], [box(10, 0, 12, 1)])
    expected = [
        ("1", 16.0, 28.0, (32 - 5 + 22) / 16, (32 - 4 + 1) / 16),
        ("2", None, None, None, None),
    ]
    assert_same_rows(
        measure_outlines(tracts(spark, {"1": geometry, "2": feet()}), "geoid"), expected
    )


def test_simplify_stays_within_tolerance_and_keeps_at_least_four_vertices(spark):
    rng = random.Random(2)
    noisy_ring = ring(
        *(
            (math.cos(i / 80) * (r := rng.uniform(990, 1010)), math.sin(i / 80) * r)
            for i in range(500)
        )
    )
    dense_ring = ring(*((x, 0) for x in range(0, 1001, 10)), (1000, 1000), (0, 1000))
    tiny_ring = ring((0, 0), (2, 0), (2, 0), (3, 1), (2, 3), (0, 2))
    polygons_df = frame(
        spark,
        f"id int, polygons {POLYGONS_TYPE}",
        [(1, None), (2, [[noisy_ring, tiny_ring], [dense_ring]]), (3, [])],
    )
    null_row, simplified_row, empty_row = (
        simplify_polygons(polygons_df.coalesce(1), 50).orderBy("id").collect()
    )
    assert (null_row.polygons, empty_row.polygons) == (None, [])
    retained_indices = [
        indices for polygon in simplified_row.kept for indices in polygon
    ]
    assert len(retained_indices[0]) < 25 and [
        len(indices) for indices in retained_indices[1:]
    ] == [4, 5]
    for points, indices in zip(
        (noisy_ring, tiny_ring, dense_ring), retained_indices, strict=True
    ):
        assert (indices[0], indices[-1]) == (0, len(points) - 1)
        for start, end in pairwise(indices):
            assert all(
                segment_distance(point, points[start], points[end]) <= 50
                for point in points[start:end]
            )


def test_validation_classifies_each_geometry_error(spark):
    square = box(0, 0, 10, 10)
    bowtie = ring((0, 0), (10, 10), (10, 0), (0, 10))
    circle = [(math.cos(i / 320), math.sin(i / 320)) for i in range(2000)]
    cases = {
        "ok": [
            make_nad83_geometry([square[::-1], box(1, 1, 2, 2)]),
            make_nad83_geometry([ring((0, 0), (5, 0), (5, 0), (5, 5))]),
            make_nad83_geometry([ring((0, 0), (10, 0), (10, 10), (5, 0), (0, 10))]),
            make_nad83_geometry([square, ring((0, 5), (5, 10), (5, 5))]),
            make_nad83_geometry([square], [box(5, 5, 15, 15)]),
            make_nad83_geometry([ring(*circle), box(0, 0, 0.5, 0.5)]),
        ],
        "no_polygon": [*MISSING_GEOMETRIES, make_nad83_geometry([])],
        "short_ring": [
            make_nad83_geometry([bowtie[:4], square[:3]]),
            make_nad83_geometry([[]]),
        ],
        "open_ring": [make_nad83_geometry([box(0, 0, 200, 10)[:4]])],
        "out_of_range": [make_nad83_geometry([bowtie], [box(0, -91, 1, 1)])],
        "self_crossing": [
            make_nad83_geometry([bowtie, box(20, 20, 21, 21)]),
            make_nad83_geometry(
                [ring(*circle[:700], circle[701], circle[700], *circle[702:])]
            ),
        ],
        "stray_hole": [
            make_nad83_geometry([square, box(8, 8, 11, 9)]),
            make_nad83_geometry([square, box(1, 70, 2, 80)]),
        ],
    }
    rows = [
        (f"{verdict} {i}", geometry)
        for verdict, geometries in cases.items()
        for i, geometry in enumerate(geometries)
    ]
    result_df = validate_outlines(tracts(spark, rows), ["geoid"]).select(
        "geoid", "verdict"
    )
    assert_same_rows(result_df, [(name, name.split()[0]) for name, _ in rows])


def test_self_intersection_detection_matches_brute_force(spark):
    rng, rings = random.Random(4), {}
    for name in map(str, range(150)):
        points = [
            (round(80 * math.cos(i / 10)), round(80 * math.sin(i / 10)))
            for i in range(62)
        ]
        for vertex_index in rng.sample(range(62), 2):
            points[vertex_index] = (
                rng.randint(-90, 90),
                rng.choice([points[vertex_index - 1][1], rng.randint(-90, 90)]),
            )
        rings[name] = ring(*points)
    expected = [
        (name,)
        for name, points in rings.items()
        if any(
            crossing_x(*edges) is not None
            for edges in combinations(pairwise(points), 2)
        )
    ]
    result_df = validate_outlines(
        tracts(
            spark,
            {name: make_nad83_geometry([points]) for name, points in rings.items()},
        ),
        ["geoid"],
    )
    assert 30 < len(expected) < 130
    assert_same_rows(
        result_df.filter("verdict = 'self_crossing'").select("geoid"), expected
    )
