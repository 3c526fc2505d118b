import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tests.support import builders as build
from tests.support.builders import (
    MISSING_GEOMETRIES,
    block,
    box,
    make_nad83_geometry,
    feet,
    ring,
)
from tests.support.compare import assert_same_rows
from tests.support.plain_geometry import Shape, project
from tractloom.operators.crosswalk import (
    build_crosswalk,
    nearest_for_uncontained,
    share_crosswalk,
)
from tractloom.operators.nearest import nearest_outlines
from tractloom.operators.outlines import prepare_outlines
from tractloom.operators.spatial_join import covered_points

SQUARE = [[box(0, 0, 10, 10)]]
SQUARE_WITH_HOLE = [[box(0, 0, 10, 10), box(4, 4, 6, 6)]]
SQUARE_WITH_NOTCH = [
    [ring((0, 0), (10, 0), (10, 10), (6, 10), (6, 4), (4, 4), (4, 10), (0, 10))]
]
HALVES = [[box(0, 0, 5, 10)], [box(5, 0, 10, 10)]]

CONTAINMENT_CASES = {
    "strictly inside": ([[box(1, 1, 2, 2)]], SQUARE, True),
    "equal": (SQUARE, SQUARE, True),
    "equal but wound the other way": ([[box(0, 0, 10, 10)[::-1]]], SQUARE, True),
    "on the border from inside": ([[box(0, 0, 2, 2)]], SQUARE, True),
    "repeated vertex": ([[ring((1, 1), (2, 1), (2, 1), (2, 2))]], SQUARE, True),
    "straddling": ([[box(9, 1, 11, 2)]], SQUARE, False),
    "touching from outside": ([[box(10, 0, 12, 2)]], SQUARE, False),
    "one part outside": ([[box(1, 1, 2, 2)], [box(20, 20, 21, 21)]], SQUARE, False),
    "filling the hole": ([[box(4, 4, 6, 6)]], SQUARE_WITH_HOLE, False),
    "inside the hole": ([[box(4.5, 4.5, 5, 5)]], SQUARE_WITH_HOLE, False),
    "covering the hole": ([[box(3, 3, 7, 7)]], SQUARE_WITH_HOLE, False),
    "around the hole": ([[box(3, 3, 7, 7), box(4, 4, 6, 6)]], SQUARE_WITH_HOLE, True),
    "equal with a hole": (SQUARE_WITH_HOLE, SQUARE_WITH_HOLE, True),
    "across the notch": ([[box(2, 7, 8, 8)]], SQUARE_WITH_NOTCH, False),
    "filling the notch": ([[box(4, 4, 6, 10)]], SQUARE_WITH_NOTCH, False),
    "a hair into the notch": (
        [[ring((1, 6), (4.0001, 7), (1, 8))]],
        SQUARE_WITH_NOTCH,
        False,
    ),
    "a corner on the notch": (
        [[ring((1, 6), (4, 7), (1, 8))]],
        SQUARE_WITH_NOTCH,
        True,
    ),
    "across a seam between polygons": ([[box(4, 4, 6, 6)]], HALVES, True),
}


def moved(polygons, dx, dy=200_000):
    return feet(
        *(
            [[[x + dx, y + dy] for x, y in points] for points in polygon]
            for polygon in polygons
        )
    )


@pytest.fixture(scope="module")
def matches(spark):
    """Return crosswalk rows for all containment cases, offset along x so each has its own zone."""
    geometries = [
        {
            name: moved(case[side], 1_000_000 + 100 * i)
            for i, (name, case) in enumerate(CONTAINMENT_CASES.items())
        }
        for side in (0, 1)
    ]
    return build_crosswalk(
        build.tracts(spark, geometries[0]), build.zones(spark, geometries[1])
    ).collect()


@pytest.mark.parametrize("name", CONTAINMENT_CASES)
def test_containment(matches, name):
    assert [row.nta_code for row in matches if row.geoid == name] == [
        name if CONTAINMENT_CASES[name][2] else None
    ]


def test_crosswalk_keeps_every_tract_and_deduplicates_matches(spark):
    inner_geometry = make_nad83_geometry([block(1, 1)])
    missing_geometry_rows = [
        (f"absent {i}", geometry) for i, geometry in enumerate(MISSING_GEOMETRIES)
    ]
    tracts_df = build.tracts(
        spark,
        [
            ("in", inner_geometry),
            ("in", inner_geometry),
            ("split", make_nad83_geometry([block(10, 0, 2)])),
            *missing_geometry_rows,
        ],
    )
    zone_rows = [
        ("A", "a", make_nad83_geometry([block(0, 0, 3, 3)])),
        ("A", "a", make_nad83_geometry([block(0, 0, 4, 4)])),
        ("A", None, inner_geometry),
        ("B", "in feet", feet([[list(project(*point)) for point in block(1, 1)]])),
        ("C", "west half", make_nad83_geometry([block(10, 0)])),
        ("C", "west half", make_nad83_geometry([block(11, 0)])),
        *(("D", "nothing", geometry) for geometry in MISSING_GEOMETRIES),
    ]
    zones_df = build.frame(
        spark,
        "zone_shapes",
        [(i, code, name, "x", g) for i, (code, name, g) in enumerate(zone_rows)],
    )
    unmatched = [
        (geoid, None, None) for geoid in ("split", *dict(missing_geometry_rows))
    ]
    assert_same_rows(
        build_crosswalk(tracts_df, zones_df),
        [("in", "A", "a"), ("in", "A", None), ("in", "B", "in feet"), *unmatched],
    )


def test_crosswalk_self_joins_tracts_when_zones_are_omitted(spark):
    tracts_df = build.tracts(
        spark,
        {
            "1": make_nad83_geometry([block(0, 0, 4, 4)]),
            "2": make_nad83_geometry([block(1, 1)]),
            "3": None,
        },
    )
    expected = [
        ("1", "1", "Tract 1"),
        ("2", "2", "Tract 2"),
        ("2", "1", "Tract 1"),
        ("3", None, None),
    ]
    assert_same_rows(build_crosswalk(tracts_df), expected)


def test_unknown_coordinate_system_is_rejected(spark):
    with pytest.raises(Exception, match="unknown coordinate system EPSG:3857"):
        build_crosswalk(build.tracts(spark, {"1": {"srid": 3857, "polygons": SQUARE}}))


def generate_geometry(rng: random.Random, radius: int) -> dict:
    """Generate a star-shaped polygon on integer coordinates, so shared vertices and collinear edges are common."""
    x, y = rng.randint(-30, 30), rng.randint(-30, 30)
    rays = [
        (dx, dy) for dx in range(-3, 4) for dy in range(-3, 4) if math.gcd(dx, dy) == 1
    ]
    rays = [ray for ray in rays if 0 in ray or (radius > 2 and rng.random() < 0.7)]
    rays.sort(key=lambda ray: math.atan2(*ray), reverse=rng.random() < 0.5)
    scales = [rng.randint(max(2, radius // 2), radius) for _ in rays]
    rings = [
        ring(
            *((x + dx * scale, y + dy * scale) for (dx, dy), scale in zip(rays, scales))
        )
    ]
    if rng.random() < 0.3:
        rings.append(ring(*((x + dx, y + dy) for dx, dy in rays)))
    return feet(rings)


@pytest.fixture(scope="module", params=[1, 2])
def scene(request):
    rng = random.Random(request.param)
    zones = {
        str(i): generate_geometry(rng, rng.choice([2, 4, 12, 30, 200]))
        for i in range(12)
    }
    tracts = {
        f"t{i}": generate_geometry(rng, rng.choice([2, 2, 2, 2, 3, 15]))
        for i in range(30)
    }
    points = {
        (rng.randint(-40, 40) + 0.0, rng.randint(-40, 40) + 0.0) for _ in range(300)
    }
    return {**tracts, "twin": zones["0"]}, zones, sorted(points)


def test_overlap_and_containment_match_brute_force(spark, scene):
    tracts, zones, _ = scene
    areas = {
        (geoid, code): (
            Shape.in_plane(tract).common_area(Shape.in_plane(zone)),
            Shape.in_plane(tract).area,
        )
        for geoid, tract in tracts.items()
        for code, zone in zones.items()
    }
    input_dfs = build.tracts(spark, tracts), build.zones(spark, zones)
    expected_shares = [
        (g, int(code), float(overlap), float(overlap / tract_area))
        for (g, code), (overlap, tract_area) in areas.items()
        if overlap
    ]
    assert_same_rows(share_crosswalk(*input_dfs, min_share=0), expected_shares)
    contained_pairs = [
        pair for pair, (overlap, tract_area) in areas.items() if overlap == tract_area
    ]
    assert_same_rows(
        build_crosswalk(*input_dfs).dropna().select("geoid", "nta_code"),
        contained_pairs,
    )


def test_covered_points_match_brute_force(spark, scene):
    _, zones, points = scene
    points = {
        *points,
        *(
            tuple(vertex)
            for zone in zones.values()
            for vertex in zone["polygons"][0][-1]
        ),
    }
    prepared_zones = prepare_outlines(build.zones(spark, zones))
    actual_df = covered_points(
        build.frame(spark, "x double, y double", points), prepared_zones
    )
    shapes = {code: Shape.in_plane(zone) for code, zone in zones.items()}
    expected = [
        (*point, code)
        for code, shape in shapes.items()
        for point in points
        if shape.covers(point)
    ]
    assert_same_rows(
        actual_df.join(prepared_zones.attributes("b_id", "nta_code"), "b_id").drop(
            "b_id"
        ),
        expected,
    )


def test_nearest_outlines_match_brute_force_at_any_distance(spark, scene):
    tracts, _, points = scene
    small_tracts = {
        code: geometry
        for code, geometry in tracts.items()
        if Shape.in_plane(geometry).area < 100
    }
    zones = {**small_tracts, "remote": feet([box(90_000, 0, 90_010, 10)])}
    points = [*points, (4e6, -7e6), (45_000.0, 3.0), (-1e7, 0.0)]
    prepared_zones = prepare_outlines(build.zones(spark, zones))
    points_df = build.frame(
        spark,
        "id int, x double, y double",
        [(i, *point) for i, point in enumerate(points)],
    )
    actual_df = nearest_outlines(points_df, "id", prepared_zones, tie_ft=0.001).join(
        prepared_zones.attributes("b_id", "nta_code"), "b_id"
    )
    expected = []
    shapes = {code: Shape.in_plane(zone) for code, zone in zones.items()}
    for i, point in enumerate(points):
        distances = {code: shape.distance_to(point) for code, shape in shapes.items()}
        expected += [
            (i, code, dist)
            for code, dist in distances.items()
            if dist <= min(distances.values()) + 0.001
        ]
    assert_same_rows(actual_df.select("id", "nta_code", "distance"), expected)


def test_nearest_zone_is_null_without_candidates(spark):
    rows = [
        {"geoid": "placed", "intptlon": "-74.0", "intptlat": "+40.5"},
        {"geoid": "off the globe", "intptlon": "-74.0", "intptlat": "91"},
        {"geoid": "junk", "intptlon": "west", "intptlat": None},
    ]
    actual_df = nearest_for_uncontained(
        build.frame(spark, "tract_shapes", rows), build.zones(spark, {"A": None})
    )
    assert_same_rows(actual_df, [("placed", None, None)])


def test_zones_with_colliding_hashes_remain_candidates(spark, monkeypatch):
    original_hash = xxhash64

    def colliding_hash(*columns):
        return lit("same") if str(columns[0]) == "geometry" else original_hash(*columns)

    monkeypatch.setattr(F, "xxhash64", colliding_hash)
    tracts_df = build.frame(
        spark,
        "tract_shapes",
        [{"geoid": "placed", "intptlon": "-74.0", "intptlat": "40.5"}],
    )
    zones_df = build.zones(
        spark,
        {
            "far": make_nad83_geometry([block(5, 5)]),
            "around": make_nad83_geometry([block(-1, -1, 2, 2)]),
        },
    )
    assert_same_rows(nearest_for_uncontained(tracts_df, zones_df), [("placed", 1, 0.0)])
