"""Per-vertex reprojection between geographic coordinates and the projected CRS.

The projected CRS is EPSG:2263, a Lambert conformal conic. The formulas are from J. P. Snyder, "Map
Projections: A Working Manual" (1987), chapter 15. NAD83 and WGS84 coordinates are treated as equal,
although they differ by a metre or two. Any other CRS fails the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tractloom.functions.geometry import has_geometry_sql
from tractloom.functions.values import double_literal as _d

NAD83 = 4269
WGS84 = 4326
STATE_PLANE = 2263

# EPSG:2263 definition: the GRS 80 ellipsoid, the projection parameters and the US survey foot.
SEMI_MAJOR_AXIS_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLELS = (41 + 2 / 60, 40 + 40 / 60)
ORIGIN_LATITUDE = 40 + 10 / 60
ORIGIN_LONGITUDE = -74.0
FALSE_EASTING_M = 300000.0
METRES_PER_FOOT = 1200 / 3937

_E2 = (2 - 1 / INVERSE_FLATTENING) / INVERSE_FLATTENING
_E = math.sqrt(_E2)


def _isometric_latitude(lat_deg: float) -> float:
    sin_lat = math.sin(math.radians(lat_deg))
    return math.atanh(sin_lat) - _E * math.atanh(_E * sin_lat)


def _parallel_radius_ft(lat_deg: float) -> float:
    lat_rad = math.radians(lat_deg)
    radius_m = (
        SEMI_MAJOR_AXIS_M
        * math.cos(lat_rad)
        / math.sqrt(1 - _E2 * math.sin(lat_rad) ** 2)
    )
    return radius_m / METRES_PER_FOOT


_RADII = [_parallel_radius_ft(parallel) for parallel in STANDARD_PARALLELS]
_ISOMETRIC = [_isometric_latitude(parallel) for parallel in STANDARD_PARALLELS]
_CONE_CONSTANT = math.log(_RADII[0] / _RADII[1]) / (_ISOMETRIC[1] - _ISOMETRIC[0])
_APEX_TO_EQUATOR = _RADII[0] * math.exp(_CONE_CONSTANT * _ISOMETRIC[0]) / _CONE_CONSTANT
_APEX_X = FALSE_EASTING_M / METRES_PER_FOOT
_APEX_Y = _APEX_TO_EQUATOR * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(ORIGIN_LATITUDE)
)

# Coefficients of sin(k * chi), k = 2, 4, 6, 8, for converting conformal latitude chi to geodetic latitude.
_LATITUDE_SERIES = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def _to_polar_sql(lon: str, lat: str) -> tuple[str, str]:
    """Return SQL for a point's polar coordinates (radius in feet, angle) about the cone's apex."""
    e_sin_lat = f"{_d(_E)} * sin(radians({lat}))"
    radius = f"""{_d(_APEX_TO_EQUATOR)} * pow(tan(radians(45D - {lat} / 2))
        * pow((1 + {e_sin_lat}) / (1 - {e_sin_lat}), {_d(_E / 2)}), {_d(_CONE_CONSTANT)})"""
    return radius, f"{_d(_CONE_CONSTANT)} * radians({lon} - {_d(ORIGIN_LONGITUDE)})"


def _to_cartesian_sql(radius: str, angle: str) -> tuple[str, str]:
    return (
        f"{_d(_APEX_X)} + {radius} * sin({angle})",
        f"{_d(_APEX_Y)} - {radius} * cos({angle})",
    )


def _project_sql(vertices: str) -> str:
    """Return SQL that projects an array of [lon, lat] to feet, computing each radius only once."""
    radius, angle = _to_polar_sql("v[0]", "v[1]")
    return f"""transform(transform({vertices}, v -> named_struct('radius', {radius}, 'angle', {angle})),
                         p -> array({', '.join(_to_cartesian_sql('p.radius', 'p.angle'))}))"""


def _unproject_sql(vertices: str) -> str:
    """Return SQL that converts an array of [x, y] in feet to [lon, lat] in degrees."""
    dx = f"(v[0] - {_d(_APEX_X)})"
    dy = f"({_d(_APEX_Y)} - v[1])"
    lon = f"{_d(ORIGIN_LONGITUDE)} + degrees(atan2({dx}, {dy}) / {_d(_CONE_CONSTANT)})"
    chi = f"pi() / 2 - 2 * atan(pow(hypot({dx}, {dy}) / {_d(_APEX_TO_EQUATOR)}, {_d(1 / _CONE_CONSTANT)}))"
    series = " + ".join(
        f"{_d(coefficient)} * sin({2 * order} * p.chi)"
        for order, coefficient in enumerate(_LATITUDE_SERIES, start=1)
    )
    return f"""transform(transform({vertices}, v -> named_struct('lon', {lon}, 'chi', {chi})),
                         p -> array(p.lon, degrees(p.chi + {series})))"""


def _reproject_geometry(
    geometry: str, target_srid: int, from_lonlat_sql: str, from_plane_sql: str
) -> Column:
    return expr(
        f"""CASE WHEN {has_geometry_sql(geometry)} THEN named_struct('srid', {target_srid}, 'polygons', CASE
              WHEN {geometry}.srid IN ({NAD83}, {WGS84}) THEN {from_lonlat_sql}
              WHEN {geometry}.srid = {STATE_PLANE} THEN {from_plane_sql}
              ELSE raise_error(concat('unknown coordinate system EPSG:', {geometry}.srid))
            END) END"""
    )


def _transform_rings_sql(geometry: str, ring_sql: str) -> str:
    return f"transform({geometry}.polygons, polygon -> transform(polygon, ring -> {ring_sql}))"


def to_plane(geometry: str = "geometry") -> Column:
    """Reproject the geometry to EPSG:2263 feet, or return null if missing. Equal vertices stay exactly equal."""
    projected = _transform_rings_sql(geometry, _project_sql("ring"))
    return _reproject_geometry(geometry, STATE_PLANE, projected, f"{geometry}.polygons")


def to_lonlat(geometry: str = "geometry") -> Column:
    """Reproject the geometry to EPSG:4326 degrees, or return null if missing."""
    unprojected = _transform_rings_sql(geometry, _unproject_sql("ring"))
    return _reproject_geometry(geometry, WGS84, f"{geometry}.polygons", unprojected)


def point_to_plane(lon: str, lat: str) -> tuple[Column, Column]:
    """Project a point to ``x`` and ``y`` in EPSG:2263 feet."""
    x, y = _to_cartesian_sql(*_to_polar_sql(lon, lat))
    return expr(x), expr(y)


def with_inferred_srid(geometry: str = "geometry") -> Column:
    """Set the SRID to EPSG:2263 if any vertex is outside the valid lon/lat range, otherwise to EPSG:4326."""
    is_out_of_range = "v -> nanvl(abs(v[0]), 0) > 180 OR nanvl(abs(v[1]), 0) > 90"
    is_projected = f"exists(flatten(flatten({geometry}.polygons)), {is_out_of_range})"
    return col(geometry).withField(
        "srid", expr(f"IF({is_projected}, {STATE_PLANE}, {WGS84})")
    )
