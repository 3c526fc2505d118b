"""Synthetic test tables for a 24-tract grid, covering the edge cases the input tables may contain."""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests.support import builders as build
from tests.support.builders import (
    MISSING_GEOMETRIES,
    block,
    body,
    make_timestamp,
    make_nad83_geometry,
    make_estimate,
    feet,
    response,
)
from tests.support.plain_geometry import project

GRID = {
    (x, y): f"36{'005' if x < 3 else '119'}00{x + 1}{y}00"
    for x in range(6)
    for y in range(4)
}
ENCLAVE, ISLAND = "36005009100", "36005009200"
EDGE_CASE_STRINGS = [None, "", "N/A", "0", "-666666666", " 1e3 ", "1,250", "35010"]


def _make_tract(geoid, geometry, column=None, row=None) -> dict:
    lon, lat = map(str, block(column, row)[0]) if column is not None else ("west", None)
    codes = {"statefp": geoid[:2], "countyfp": geoid[2:5], "tractce": geoid[5:]}
    return {
        "geoid": geoid,
        **codes,
        "intptlon": lon,
        "intptlat": lat,
        "geometry": geometry,
    }


def _make_tracts() -> list[dict]:
    hole = block(1.25, 1.25, 0.5, 0.5)
    geometries = {
        cell: make_nad83_geometry([block(*cell)[:: (-1) ** sum(cell)]]) for cell in GRID
    }
    geometries[1, 1] = make_nad83_geometry([block(1, 1), hole])
    geometries[5, 3] = make_nad83_geometry([block(5, 3)], [block(8, 8)])
    rows = [
        _make_tract(GRID[x, y], geometry, x + 0.125, y + 0.875)
        for (x, y), geometry in geometries.items()
    ]
    rows += [
        _make_tract(ENCLAVE, make_nad83_geometry([hole]), 1.5, 1.5),
        _make_tract(ISLAND, make_nad83_geometry([block(300, -200)]), 300.5, -199.5),
    ]
    rows += [
        _make_tract(f"3600500930{i}", geometry, i or None, 2.3)
        for i, geometry in enumerate(MISSING_GEOMETRIES)
    ]
    return rows + rows[:3]


def _make_zones() -> list[tuple]:
    west = make_nad83_geometry([block(-0.3, -0.3, 2.7, 4.6)])
    projected = feet([[list(project(*point)) for point in block(0.6, 0.7, 4.7, 2.6)]])
    rows = [
        ("W", "West", "neighborhood", west),
        ("W", "West", "neighborhood", west),
        ("W", 'Old "West"\n', "neighborhood", make_nad83_geometry([block(0, 0)])),
        (
            "E",
            None,
            "neighborhood",
            make_nad83_geometry(
                [block(3.7, -0.2, 2.6, 4.4), block(4.3, 1.3, 0.4, 0.4)]
            ),
        ),
        (
            None,
            "Nameless",
            "neighborhood",
            make_nad83_geometry([block(1.8, 1.8, 1.4, 1.4)]),
        ),
        ("M", "Market", "market", projected),
        (
            "N",
            "Islets",
            "market",
            make_nad83_geometry(
                [block(4.6, 2.6, 1.7, 1.7)], [block(7.9, 7.9, 1.2, 1.2)]
            ),
        ),
        *(("X", "Nowhere", "market", geometry) for geometry in MISSING_GEOMETRIES),
    ]
    return [(zone_id, *row) for zone_id, row in enumerate(rows)]


def _make_estimates() -> list[dict]:
    rng = random.Random(7)
    geoids = [*GRID.values(), ENCLAVE, "36005009300", "36005777700", "36005"]
    tract_years = [
        (geoid, year)
        for geoid in geoids
        for year in range(2009, 2025)
        for _ in range(rng.randint(0, 2))
    ]
    # A county with no tract in common between its first two and last two years.
    tract_years += [
        ("07001000100", 2010),
        ("07001000100", 2011),
        ("07001000200", 2020),
        ("07001000200", 2021),
    ]
    rows = []
    for i, (geoid, year) in enumerate(tract_years):
        is_edge_case = geoid.startswith("36") and rng.random() < 0.25
        rent = (
            rng.choice(EDGE_CASE_STRINGS)
            if is_edge_case
            else str(rng.randint(800, 1600))
        )
        rows.append(make_estimate(i, geoid, year, rent, rng.randint(0, 1)))
    return rows + rows[::9]


def _make_archives() -> list[tuple]:
    def make_shapefile_zip(*records) -> bytes:
        return build.make_zip_bytes(build.make_layer_files(records))

    first, second = GRID[0, 0], GRID[1, 0]
    downloads = [
        ("a.zip", make_shapefile_zip((first, block(0, 0)), (second, block(1, 0))), 0),
        (
            "a.zip",
            make_shapefile_zip(
                (first, block(0, 0)), (first, None), (second, block(-0.5, -0.5, 3, 2))
            ),
            70,
        ),
        ("b.zip", make_shapefile_zip((GRID[4, 0], block(4, 0))), 1),
        ("b.zip", make_shapefile_zip((GRID[4, 0], block(4, 0)))[:-20], 80),
        ("c.zip", make_shapefile_zip(), 90),
        ("d.zip", None, 2),
    ]
    return [
        (i, name, "36", content, make_timestamp(fetched))
        for i, (name, content, fetched) in enumerate(downloads)
    ]


def write_edge_case_tables(folder: Path) -> str:
    bowtie = build.ring((0, 0), (1, 1), (1, 0), (0, 1))
    shapes = [
        None,
        *(
            {"type": "Polygon", "coordinates": [points]}
            for points in (block(0, 0), bowtie, bowtie[:3])
        ),
    ]
    collection = json.dumps(
        {
            "type": "FeatureCollection",
            "features": [{"geometry": shape} for shape in shapes],
        }
    )
    valid_response = response(
        1,
        body(
            (GRID[0, 0], "900"), (GRID[0, 0], None), (GRID[1, 0], -1), (GRID[4, 0], "7")
        ),
    )
    members = [
        (geoid, f"D{(x + y) % 2}", "checkered") for (x, y), geoid in GRID.items()
    ]
    members += [
        (geoid, "ALL", None)
        for geoid in (*GRID.values(), ISLAND, "36005009300", "retired", None)
    ]
    return build.write_tables(
        folder,
        survey_estimates=_make_estimates(),
        survey_responses=[
            valid_response,
            valid_response,
            response(2, "[[", fetched=1),
            response(3, None, year=2021, status=None),
        ],
        tract_archives=_make_archives(),
        tract_shapes=_make_tracts(),
        zone_shapes=_make_zones(),
        zone_files=[
            (1, "a.geojson", collection),
            (2, "a.geojson", collection[:-5]),
            (3, "b.geojson", None),
        ],
        district_members=[*members, *members[:4], (ENCLAVE, None, "no code")],
        price_index=[
            (year, 100.0 + 3 * (year - 2009)) for year in (*range(2009, 2024), 2025)
        ],
    )
