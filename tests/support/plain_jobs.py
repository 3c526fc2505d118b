"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import io
import json
import math
import re
import statistics
import struct
import zipfile
from collections import defaultdict
from functools import cache

from tests.support.compare import read_table_rows
from tests.support.plain_geometry import Shape, project, ring_area

YEARS = range(2009, 2024)
COUNTIES = ("005", "047", "061", "081", "085")


def to_number(text) -> float | None:
    numeric_match = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(text), re.ASCII
    )
    return float(text) if numeric_match and math.isfinite(float(text)) else None


def get_latest_records(rows: list[dict], key, id_column: str) -> dict:
    return {
        key(row): row
        for row in sorted(rows, key=lambda row: (row["fetched_at"], row[id_column]))
    }


def in_city(state: str, county: str) -> bool:
    return state == "36" and county in COUNTIES


@cache
def current_rows(data_dir: str, city_only: bool = False) -> dict[tuple[str, int], dict]:
    keyed_rows = [
        row
        for row in read_table_rows(data_dir, "survey_estimates")
        if None not in (row["county"], row["tract"])
    ]
    filtered_rows = [
        row
        for row in keyed_rows
        if not city_only or in_city(row["state"], row["county"])
    ]
    return get_latest_records(
        filtered_rows,
        lambda row: (row["state"] + row["county"] + row["tract"], row["year"]),
        "estimate_id",
    )


@cache
def rents(data_dir: str, city_only: bool = False) -> dict[tuple[str, int], float]:
    parsed_rents = {
        key: to_number(row["rent"])
        for key, row in current_rows(data_dir, city_only).items()
    }
    return {key: rent for key, rent in parsed_rents.items() if rent and rent > 0}


def load_inflation_factors(
    data_dir: str, file_name: str | None = None
) -> dict[int, float]:
    rows = read_table_rows(data_dir, "price_index")
    if file_name:
        (content,) = (
            row["content"]
            for row in read_table_rows(data_dir, "price_files")
            if row["file_name"] == file_name
        )
        header, *lines = (line.split(",") for line in content.split())
        rows = [dict(zip(header, map(float, line))) for line in lines]
    cpi_by_year = {int(row["year"]): row["cpi"] for row in rows}
    return {year: cpi_by_year[2025] / cpi for year, cpi in cpi_by_year.items()}


@cache
def tracts(data_dir: str) -> dict[str, dict]:
    """Return tract rows by GEOID, adding a projected ``shape`` and valid internal ``point`` (None if unavailable)."""
    rows = {row["geoid"]: row for row in read_table_rows(data_dir, "tract_shapes")}
    for row in rows.values():
        lon = to_number(row["intptlon"])
        lat = to_number(row["intptlat"])
        valid = None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90
        row.update(
            shape=Shape.in_plane(row["geometry"]),
            point=project(lon, lat) if valid else None,
        )
    return rows


@cache
def zones(data_dir: str) -> list[dict]:
    return [
        {**row, "shape": Shape.in_plane(row["geometry"])}
        for row in read_table_rows(data_dir, "zone_shapes")
    ]


def find_containing_zones(shape: Shape | None, candidates: list[dict]) -> list[dict]:
    return [
        zone
        for zone in candidates
        if shape and zone["shape"] and shape.is_within(zone["shape"])
    ]


@cache
def zones_around(data_dir: str) -> dict[str, list[dict]]:
    return {
        geoid: find_containing_zones(tract["shape"], zones(data_dir))
        for geoid, tract in tracts(data_dir).items()
    }


def compute_yearly_medians(observations, memberships, inflation_factors) -> defaultdict:
    """Return each zone's rounded, inflation-adjusted median rent per year, given ``(geoid, zone)`` memberships."""
    zones_by_geoid = defaultdict(set)
    rents_by_zone_year = defaultdict(list)
    for geoid, zone in memberships:
        if None not in (geoid, *zone):
            zones_by_geoid[geoid].add(zone)
    for geoid, year, rent in observations:
        for zone in zones_by_geoid[geoid] if rent is not None and year in YEARS else ():
            rents_by_zone_year[zone, year].append(rent)
    medians = defaultdict(lambda: [None] * len(YEARS))
    for (zone, year), values in rents_by_zone_year.items():
        medians[zone][year - YEARS[0]] = float(
            round(statistics.median(values) * inflation_factors[year])
        )
    return medians


def load_response_rents(data_dir: str) -> list[tuple]:
    """Return ``(state, county, geoid, year, rent)`` tuples from the latest valid response to each request."""
    valid_responses = []
    for row in read_table_rows(data_dir, "survey_responses"):
        try:
            header, *lines = json.loads(row["body"], parse_int=str)
            records = [dict(zip(header, line, strict=True)) for line in lines]
        except (TypeError, ValueError):
            continue
        if row["http_status"] == 200 and {"B25064_001E", "county", "tract"} <= set(
            header
        ):
            valid_responses.append({**row, "records": records})
    observations = []
    for row in get_latest_records(
        valid_responses,
        lambda row: (row["year"], row["state"], row["page"]),
        "response_id",
    ).values():
        for record in row["records"]:
            codes = (row["state"], record["county"], record["tract"])
            geoid = None if None in codes else "".join(codes)
            observations.append(
                (*codes[:2], geoid, row["year"], to_number(record["B25064_001E"]))
            )
    return observations


def _read_shp_records(stream: io.BytesIO) -> list:
    shapes = []
    stream.seek(100)
    while stream.read(8):
        if struct.unpack("<i", stream.read(4)) == (0,):
            shapes.append(None)
            continue
        n_rings, n_points = struct.unpack("<32xii", stream.read(40))
        ring_offsets = [
            *struct.unpack(f"<{n_rings}i", stream.read(4 * n_rings)),
            n_points,
        ]
        points = [struct.unpack("<dd", stream.read(16)) for _ in range(n_points)]
        rings = [points[ring_offsets[i] : ring_offsets[i + 1]] for i in range(n_rings)]
        polygons = [[ring] for ring in rings if ring_area(ring) < 0]
        for hole in (ring for ring in rings if ring_area(ring) > 0):
            containing_polygons = [
                polygon
                for polygon in polygons
                if Shape([[hole]]).is_within(Shape([polygon[:1]]))
            ]
            max(containing_polygons, key=lambda polygon: ring_area(polygon[0])).append(
                hole
            )
        shapes.append(polygons)
    return shapes


def _read_dbf_records(stream: io.BytesIO) -> list[dict]:
    n_records, header_size = struct.unpack("<4xIH22x", stream.read(32))
    fields = [
        struct.unpack("<11s5xB15x", stream.read(32))
        for _ in range((header_size - 33) // 32)
    ]
    layout = struct.Struct("x" + "".join(f"{width}s" for _, width in fields))
    names = [name.rstrip(b"\0").decode().lower() for name, _ in fields]
    stream.seek(header_size)
    rows = (layout.unpack(stream.read(layout.size)) for _ in range(n_records))
    return [
        {name: value.decode().strip(" ") or None for name, value in zip(names, row)}
        for row in rows
    ]


def _parse_archive(content: bytes | None) -> tuple[str, list[dict]]:
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return "not_zip", []
    archive = zipfile.ZipFile(io.BytesIO(content))
    layers = sorted(name for name in archive.namelist() if name.endswith(".shp"))
    if not layers or layers[0][:-3] + "dbf" not in archive.namelist():
        return "no_dbf" if layers else "no_shp", []
    try:
        shapes = _read_shp_records(io.BytesIO(archive.read(layers[0])))
        pairs = list(
            zip(
                _read_dbf_records(io.BytesIO(archive.read(layers[0][:-3] + "dbf"))),
                shapes,
                strict=True,
            )
        )
    except (struct.error, ValueError):
        return "bad_records", []
    return "readable", [
        {
            **attributes,
            "record_no": i,
            "polygons": polygons,
            "shape": Shape.in_plane({"srid": 4269, "polygons": polygons}),
        }
        for i, (attributes, polygons) in enumerate(pairs, start=1)
    ]


@cache
def archives(data_dir: str) -> list[dict]:
    """Return archive rows with their parse status (``verdict``) and parsed ``records``."""
    rows = read_table_rows(data_dir, "tract_archives")
    return [
        {**row, **dict(zip(("verdict", "records"), _parse_archive(row["content"])))}
        for row in rows
    ]


def get_latest_readable_archives(downloads: list[dict]) -> dict[str, dict]:
    return get_latest_records(
        [row for row in downloads if row["verdict"] == "readable"],
        lambda row: row["file_name"],
        "archive_id",
    )


def load_city_records(data_dir: str) -> list[dict]:
    latest_archives = get_latest_readable_archives(
        [row for row in archives(data_dir) if row["state"] == "36"]
    ).values()
    records = (
        {**record, "archive_id": row["archive_id"]}
        for row in latest_archives
        for record in row["records"]
    )
    return [record for record in records if record["countyfp"] in COUNTIES]


def load_city_observations(data_dir: str) -> list[tuple]:
    rows = load_response_rents(data_dir)
    return [row[2:] for row in rows if in_city(*row[:2]) and row[3] in YEARS]


def impute_from_neighbors(values: dict, neighbors: dict) -> dict:
    """Iteratively fill missing values with the mean of their known neighbors.

    Return ``(value, step)`` for every key of ``neighbors``.
    """
    known, step = {
        key: (values[key], 0) for key in neighbors if values.get(key) is not None
    }, 0
    while True:
        step += 1
        neighbor_values = {
            key: [known[n][0] for n in neighbors[key] if n in known]
            for key in neighbors
            if key not in known
        }
        if not any(neighbor_values.values()):
            return {key: known.get(key, (None, None)) for key in neighbors}
        known.update(
            {
                key: (statistics.fmean(samples), step)
                for key, samples in neighbor_values.items()
                if samples
            }
        )


def load_submitted_features(data_dir: str) -> list[dict]:
    """Return features from readable zone files, with ``file_id``, ``feature_no``, properties and ``polygons``."""
    records = []
    for row in read_table_rows(data_dir, "zone_files"):
        try:
            document = json.loads(row["content"])
            features = (
                list(document["features"])
                if document["type"] == "FeatureCollection"
                else []
            )
        except (TypeError, ValueError, KeyError):
            continue
        for feature_no, feature in enumerate(features, start=1):
            geometry, properties = (
                feature.get("geometry") or {},
                feature.get("properties") or {},
            )
            coordinates = geometry.get("coordinates") or []
            raw_polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
                geometry.get("type"), []
            )
            polygons = [
                [[point[:2] for point in ring] for ring in polygon]
                for polygon in raw_polygons
            ]
            labels = {name: properties.get(name) for name in ("nta_code", "nta_name")}
            records.append(
                {
                    "file_id": row["file_id"],
                    "feature_no": feature_no,
                    **labels,
                    "polygons": polygons,
                }
            )
    return records
