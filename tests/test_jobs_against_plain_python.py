"""End-to-end job tests on handcrafted and shared tables, checked against brute-force Python implementations."""

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timezone
from functools import cache
from itertools import combinations, pairwise

import numpy as np

from tests.support import plain_jobs as plain
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.plain_geometry import (
    Shape,
    find_connected_components,
    crossing_x,
    find_neighbors,
    segment_distance,
)
from tractloom.plans import boundaries, crosswalks, neighbors, rent_maps, series, zones
from tractloom.storage.store import Store


def load_zones_with_geometry(tables, layer=None):
    return [
        zone
        for zone in plain.zones(tables)
        if zone["shape"] and layer in (None, zone["layer"])
    ]


@cache
def overlaps(tables) -> list[tuple]:
    shapes = {
        geoid: tract["shape"]
        for geoid, tract in plain.tracts(tables).items()
        if tract["shape"]
    }
    return [
        (geoid, zone["zone_id"], float(overlap_area), float(overlap_area / shape.area))
        for zone in load_zones_with_geometry(tables)
        for geoid, shape in shapes.items()
        if (overlap_area := shape.common_area(zone["shape"]))
        and overlap_area / shape.area >= 0.001
    ]


def test_within_crosswalk(spark, tables):
    expected = {
        (geoid, zone.get("nta_code"), zone.get("nta_name"))
        for geoid, containing_zones in plain.zones_around(tables).items()
        for zone in containing_zones or [{}]
    }
    assert_same_rows(crosswalks.within_crosswalk(spark, tables), expected)


def test_neighborhood_rent_map(spark, tables, tmp_path):
    tracts = plain.tracts(tables)
    observations = [
        (*key, rent) for key, rent in plain.rents(tables, city_only=True).items()
    ]
    memberships = [
        (geoid, (zone["nta_code"], zone["nta_name"]))
        for geoid, containing_zones in plain.zones_around(tables).items()
        for zone in containing_zones
        if plain.in_city(tracts[geoid]["statefp"], tracts[geoid]["countyfp"])
    ]
    medians = plain.compute_yearly_medians(
        observations, memberships, plain.load_inflation_factors(tables)
    )
    labels = [
        (zone["zone_id"], zone["nta_code"], zone["nta_name"])
        for zone in plain.zones(tables)
    ]
    result = rent_maps.neighborhood_rent_map(spark, tables, str(tmp_path))
    assert_same_rows(
        result, [(*label, *medians[label[1:]]) for label in labels], tolerance=0
    )

    features = json.loads((tmp_path / "zones.geojson").read_text(encoding="utf-8"))[
        "features"
    ]
    assert_same_rows(
        result,
        [
            [feature["properties"].get(name) for name in result.columns]
            for feature in features
        ],
    )


def test_zone_year_rents(spark, tables):
    factors = plain.load_inflation_factors(tables)
    groups = defaultdict(dict)
    for (geoid, year), rent in plain.rents(tables).items():
        for zone in (
            plain.zones_around(tables).get(geoid, ()) if year in plain.YEARS else ()
        ):
            groups[zone["nta_code"], zone["nta_name"], year][geoid] = rent
    medians = {
        key: statistics.median(rents.values())
        for key, rents in groups.items()
        if None not in key
    }
    expected = [
        (*key, len(groups[key]), median, median * factors[key[2]])
        for key, median in medians.items()
    ]
    assert_same_rows(crosswalks.zone_year_rents(spark, tables), expected)


def test_zone_coverage_audit(spark, tables):
    areas, expected = defaultdict(list), []
    for geoid, zone_id, area, _ in overlaps(tables):
        areas[
            zone_id,
            any(
                zone["zone_id"] == zone_id for zone in plain.zones_around(tables)[geoid]
            ),
        ].append(area)
    for zone in plain.zones(tables):
        area_groups = areas[zone["zone_id"], True], areas[zone["zone_id"], False]
        shares = (
            sum(group) / float(zone["shape"].area) if group else 0.0
            for group in area_groups
        )
        expected.append((zone["zone_id"], *map(len, area_groups), *shares))
    assert_same_rows(crosswalks.zone_coverage_audit(spark, tables), expected)


def test_internal_point_crosswalk(spark, tables):
    candidates = load_zones_with_geometry(tables)
    expected = []
    for geoid, tract in plain.tracts(tables).items():
        containing_zones = [
            zone
            for zone in candidates
            if tract["point"] and zone["shape"].covers(tract["point"])
        ]
        expected += [
            (geoid, zone.get("zone_id"), zone.get("nta_code"))
            for zone in containing_zones or [{}]
        ]
    assert_same_rows(crosswalks.internal_point_crosswalk(spark, tables), expected)


def test_overlap_share_crosswalk(spark, tables):
    assert_same_rows(
        crosswalks.overlap_share_crosswalk(spark, tables), overlaps(tables), 1e-7
    )


def test_area_weighted_zone_rent(spark, tables):
    rents = plain.rents(tables)
    factors = plain.load_inflation_factors(tables)
    groups = defaultdict(list)
    market_zone_ids = {
        zone["zone_id"] for zone in load_zones_with_geometry(tables, "market")
    }
    for geoid, zone_id, area, _ in overlaps(tables):
        for year in plain.YEARS:
            if zone_id in market_zone_ids and (geoid, year) in rents:
                groups[zone_id, year].append((rents[geoid, year] * factors[year], area))
    expected = [
        (
            *key,
            len(pairs),
            sum(rent * area for rent, area in pairs) / sum(area for _, area in pairs),
        )
        for key, pairs in groups.items()
    ]
    assert_same_rows(crosswalks.area_weighted_zone_rent(spark, tables), expected)


def test_nearest_zone_fallback(spark, tables):
    candidates = {
        z["zone_id"]: z["shape"]
        for z in load_zones_with_geometry(tables, "neighborhood")
        if z["nta_code"] is not None
    }
    expected = []
    for geoid, tract in plain.tracts(tables).items():
        if tract["point"] and not any(
            zone["zone_id"] in candidates for zone in plain.zones_around(tables)[geoid]
        ):
            distances = {
                zone_id: shape.distance_to(tract["point"])
                for zone_id, shape in candidates.items()
            }
            min_dist = min(distances.values())
            expected.append(
                (
                    geoid,
                    min(z for z, dist in distances.items() if dist <= min_dist + 0.001),
                    min_dist,
                )
            )
    assert_same_rows(crosswalks.nearest_zone_fallback(spark, tables), expected)


def test_dropped_observation_audit(spark, tables):
    tracts = plain.tracts(tables)

    def get_mapping_status(geoid):
        if geoid not in tracts:
            return "no_key" if geoid is None else "unknown_tract"
        if not tracts[geoid]["shape"]:
            return "no_outline"
        neighborhoods = (
            zone
            for zone in plain.zones_around(tables)[geoid]
            if zone["layer"] == "neighborhood"
        )
        return (
            "mapped"
            if any(None not in (z["nta_code"], z["nta_name"]) for z in neighborhoods)
            else "no_zone"
        )

    groups = defaultdict(list)
    for row in {
        row["estimate_id"]: row for row in read_table_rows(tables, "survey_estimates")
    }.values():
        codes = (row["state"], row["county"], row["tract"])
        geoid = None if None in codes else "".join(codes)
        groups[row["state"], row["year"], get_mapping_status(geoid)].append(geoid)
    expected = [
        (*key, len(geoids), len(set(geoids) - {None})) for key, geoids in groups.items()
    ]
    assert_same_rows(crosswalks.dropped_observation_audit(spark, tables), expected)


def test_zone_overlap_audit(spark, tables):
    expected = []
    for a, b in combinations(
        sorted(load_zones_with_geometry(tables), key=lambda zone: zone["zone_id"]), 2
    ):
        if a["layer"] == b["layer"] and (
            overlap_area := a["shape"].common_area(b["shape"])
        ):
            share = overlap_area / min(a["shape"].area, b["shape"].area)
            if share >= 0.001:
                expected.append(
                    (
                        a["zone_id"],
                        b["zone_id"],
                        a["layer"],
                        float(overlap_area),
                        float(share),
                    )
                )
    assert_same_rows(zones.zone_overlap_audit(spark, tables), expected, 1e-7)


def test_dissolve_districts(spark, tables, tmp_path):
    tracts = plain.tracts(tables)
    districts = defaultdict(set)
    expected = []
    for row in read_table_rows(tables, "district_members"):
        if row["district_code"] is not None and tracts.get(row["geoid"], {}).get(
            "shape"
        ):
            districts[row["district_code"]].add(row["geoid"])
    for code, geoids in districts.items():
        parts = dict(
            enumerate(
                Shape([polygon])
                for geoid in geoids
                for polygon in tracts[geoid]["shape"].polygons
            )
        )
        components = find_connected_components(parts, find_neighbors(parts))
        n_holes = 0
        perimeter = 0.0
        for component in components:
            edge_counts = Counter(
                frozenset(edge) for part in component for edge in parts[part].edges
            )
            boundary = [
                tuple(edge)
                for edge, n in edge_counts.items()
                if n == 1 and len(edge) == 2
            ]
            adjacency = defaultdict(set)
            for start, end in boundary:
                adjacency[start].add(end)
                adjacency[end].add(start)
                perimeter += math.dist(start, end)
            # Holes are the boundary graph's faces (Euler's formula), excluding the component and the exterior.
            n_holes += (
                len(boundary)
                - len(adjacency)
                + len(find_connected_components(adjacency, adjacency))
                - 1
            )
        expected.append(
            (
                code,
                len(geoids),
                len(components),
                n_holes,
                float(sum(p.area for p in parts.values())),
                perimeter,
            )
        )
    assert_same_rows(zones.dissolve_districts(spark, tables, str(tmp_path)), expected)

    for zone in Store(spark, str(tmp_path)).read("zones").collect():
        for ring in (ring for polygon in zone.geometry.polygons for ring in polygon):
            assert ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1


def reference_simplify_ring(ring, tolerance):
    """Return the minimum vertex count (at least 4) within tolerance, using a backward shortest-path search."""
    points = np.array([complex(*point) for point in ring])
    min_vertices = np.ones(len(points), int)
    for start in reversed(range(len(points) - 1)):
        for end in start + 1 + np.argsort(min_vertices[start + 1 :], kind="stable"):
            if (
                segment_distance(ring[(start + end) // 2], ring[start], ring[end])
                > tolerance
            ):
                continue
            offsets = points[start:end] - points[start]
            chord = points[end] - points[start]
            if (
                abs(offsets - chord * (offsets / (chord or 1)).real.clip(0, 1))
                <= tolerance
            ).all():
                min_vertices[start] = min_vertices[end] + 1
                break
    return max(min_vertices[0], 4)


def test_simplify_zone_outlines(spark, tables):
    simplified_rings = defaultdict(dict)
    for row in zones.simplify_zone_outlines(spark, tables).collect():
        simplified_rings[row.zone_id, row.polygon_no, row.ring_no][
            row.vertex_no - 1
        ] = (row.x, row.y)
    n_vertices = sum(map(len, simplified_rings.values()))
    min_vertices = 0
    for zone in load_zones_with_geometry(tables):
        for polygon_no, polygon in enumerate(zone["shape"].polygons, start=1):
            for ring_no, ring in enumerate(polygon, start=1):
                vertices = simplified_rings.pop((zone["zone_id"], polygon_no, ring_no))
                assert len(vertices) >= 4 and {0, len(ring) - 1} <= set(vertices)
                assert all(
                    math.dist(point, ring[i]) < 1e-5 for i, point in vertices.items()
                )
                for start, end in pairwise(sorted(vertices)):
                    assert all(
                        segment_distance(point, ring[start], ring[end]) <= 50
                        for point in ring[start:end]
                    )
                min_vertices += reference_simplify_ring(ring, 50)
    assert not simplified_rings
    assert n_vertices <= 1.5 * min_vertices


def test_outline_validation(spark, tables):
    def validate_geometry(geometry):
        geom_type = (geometry or {}).get("type")
        coords = (geometry or {}).get("coordinates")
        if geom_type not in ("Polygon", "MultiPolygon") or not coords:
            return "no_polygon"
        polygons = [
            [[p[:2] for p in r] for r in rs]
            for rs in ([coords] if geom_type == "Polygon" else coords)
        ]
        rings = [ring for polygon in polygons for ring in polygon]
        checks = {
            "short_ring": (len(ring) < 4 for ring in rings),
            "open_ring": (ring[0] != ring[-1] for ring in rings),
            "out_of_range": (
                abs(x) > 180 or abs(y) > 90 for ring in rings for x, y in ring
            ),
            "self_crossing": (
                crossing_x(*pair) is not None
                for r in rings
                for pair in combinations(pairwise(r), 2)
            ),
            "stray_hole": (
                not Shape([[shell]]).covers(p)
                for shell, *holes in polygons
                for h in holes
                for p in h
            ),
        }
        return next(
            (name for name, violations in checks.items() if any(violations)), "ok"
        )

    expected = []
    for row in read_table_rows(tables, "zone_files"):
        try:
            features = json.loads(row["content"])["features"]
        except (KeyError, TypeError, ValueError):
            continue
        expected += [
            (row["file_id"], i, validate_geometry(f.get("geometry")))
            for i, f in enumerate(features, start=1)
        ]
    assert_same_rows(zones.outline_validation(spark, tables), expected)


def test_neighbor_rent_fill(spark, tables):
    adjacency = find_neighbors(
        {geoid: tract["shape"] for geoid, tract in plain.tracts(tables).items()}
    )
    expected = []
    for year in range(2020, 2024):
        imputed = plain.impute_from_neighbors(
            {geoid: plain.rents(tables).get((geoid, year)) for geoid in adjacency},
            adjacency,
        )
        expected += [(geoid, year, *result) for geoid, result in imputed.items()]
    assert_same_rows(neighbors.neighbor_rent_fill(spark, tables), expected)


def test_repeat_tract_rent_index(spark, tables):
    counties, expected = defaultdict(list), []
    for (geoid, year), rent in plain.rents(tables).items():
        row = plain.current_rows(tables)[geoid, year]
        if year in plain.YEARS:
            counties[row["state"], row["county"]].append((geoid, year, math.log(rent)))
    for county, rows in counties.items():
        adjacency, counts = defaultdict(set), Counter(year for _, year, _ in rows)
        for geoid, year, _ in rows:
            adjacency[geoid].add(year)
            adjacency[year].add(geoid)
        design_matrix = np.array(
            [[effect in row[:2] for effect in adjacency] for row in rows], float
        )
        effects = dict(
            zip(adjacency, np.linalg.lstsq(design_matrix, [row[2] for row in rows])[0])
        )
        (base_component,) = (
            nodes
            for nodes in find_connected_components(adjacency, adjacency)
            if min(counts) in nodes
        )
        for year, n_tracts in counts.items():
            index = 100 * math.exp(effects[year] - effects[min(counts)])
            expected.append(
                (*county, year, n_tracts, index if year in base_component else None)
            )
    assert_same_rows(series.repeat_tract_rent_index(spark, tables), expected)


def test_archive_validation(spark, tables):
    latest_ids = {
        row["archive_id"]
        for row in plain.get_latest_readable_archives(plain.archives(tables)).values()
    }
    expected = []
    for row in plain.archives(tables):
        counts = len(row["records"]), sum(
            record["shape"] is None for record in row["records"]
        )
        counts = counts if row["verdict"] == "readable" else (None, None)
        expected.append(
            (
                row["archive_id"],
                row["verdict"],
                *counts,
                row["archive_id"] in latest_ids,
            )
        )
    assert_same_rows(boundaries.archive_validation(spark, tables), expected)


def test_boundary_cache_refresh(spark, tables):
    downloads = plain.archives(tables)
    early_downloads = [
        row
        for row in downloads
        if row["fetched_at"] < datetime(2025, 3, 1, tzinfo=timezone.utc)
    ]
    before = plain.get_latest_readable_archives(early_downloads)
    after = plain.get_latest_readable_archives(downloads)
    expected = {
        (row["file_name"], None, 0, "missing")
        for row in downloads
        if row["file_name"] not in after
    }
    for name, row in after.items():
        outcome = (
            "added"
            if name not in before
            else "kept" if before[name] is row else "replaced"
        )
        expected.add((name, row["archive_id"], len(row["records"]), outcome))
    assert_same_rows(boundaries.boundary_cache_refresh(spark, tables), expected)


def test_stage_row_counts(spark, tables):
    records = plain.load_city_records(tables)
    observations = plain.load_city_observations(tables)
    zone_codes = defaultdict(set)
    for record in records:
        zone_codes[record["geoid"]] |= {
            zone["geoid"]
            for zone in plain.find_containing_zones(record["shape"], records)
        } or {None}
    n_pairs = sum(map(len, zone_codes.values()))
    zone_years = {
        (code, year)
        for geoid, year, _ in observations
        for code in zone_codes[geoid]
        if geoid and code
    }
    expected = {
        "observations": len(observations),
        "zones": len(records),
        "crosswalk": n_pairs,
        "zone_years": len(zone_years),
    }
    assert_same_rows(rent_maps.stage_row_counts(spark, tables), expected.items())
