"""Expressions over the geometry column.

A geometry is ``struct<srid, polygons>``, nested polygon > ring > vertex > [x, y] like a GeoJSON
MultiPolygon. A polygon's first ring is its shell and the others are holes. Rings are closed and
may use either winding order. A geometry is *missing* if the struct or one of its fields is null,
or if it has no polygons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

RING_TYPE = "array<array<double>>"
POLYGON_TYPE = f"array<{RING_TYPE}>"
POLYGONS_TYPE = f"array<{POLYGON_TYPE}>"
GEOMETRY_TYPE = f"struct<srid:int,polygons:{POLYGONS_TYPE}>"


def has_geometry_sql(geometry: str) -> str:
    """Return a SQL predicate that is true if the geometry is present and false (never null) if missing."""
    return (
        f"({geometry}.srid IS NOT NULL AND coalesce(size({geometry}.polygons), 0) > 0)"
    )


def ring_area_sql(ring: str) -> str:
    """Return SQL for the signed area of a closed ring, positive for counter-clockwise winding.

    X coordinates are taken relative to the first vertex to avoid precision loss with large values.
    """
    return f"""aggregate(sequence(1, size({ring}) - 1), 0D, (total, i) -> total
        + (({ring}[i - 1][0] - {ring}[0][0]) + ({ring}[i][0] - {ring}[0][0]))
        * ({ring}[i][1] - {ring}[i - 1][1]) / 2)"""


def has_geometry(geometry: str = "geometry") -> Column:
    return expr(has_geometry_sql(geometry))


def with_srid(polygons: str, srid: int) -> Column:
    """Build a geometry from ``polygons`` with the given SRID, without reprojecting."""
    return expr(f"named_struct('srid', {srid:d}, 'polygons', {polygons})")


def _count_or_zero(geometry: str, count_sql: str) -> Column:
    return expr(f"IF({has_geometry_sql(geometry)}, {count_sql}, 0)")


def polygon_count(geometry: str = "geometry") -> Column:
    return _count_or_zero(geometry, f"size({geometry}.polygons)")


def hole_count(geometry: str = "geometry") -> Column:
    return _count_or_zero(
        geometry, f"size(flatten({geometry}.polygons)) - size({geometry}.polygons)"
    )


def vertex_count(geometry: str = "geometry") -> Column:
    """Count the vertices, including each ring's closing vertex."""
    return _count_or_zero(geometry, f"size(flatten(flatten({geometry}.polygons)))")


def ring_sizes(geometry: str = "geometry") -> Column:
    """Format the vertex counts as a string like ``14,8;9``, with rings separated by ``,`` and polygons by ``;``."""
    return expr(f"""array_join(transform({geometry}.polygons, polygon ->
              array_join(transform(polygon, ring -> string(size(ring))), ',')), ';')""")


def bounds(
    geometry: str = "geometry",
    names: Sequence[str] = ("west", "south", "east", "north"),
) -> list[Column]:
    """Return the bounding box as named columns (min x, min y, max x, max y), null for a missing geometry."""
    vertices = f"flatten(flatten({geometry}.polygons))"
    aggregations = [
        ("array_min", 0),
        ("array_min", 1),
        ("array_max", 0),
        ("array_max", 1),
    ]
    return [
        expr(
            f"""IF({has_geometry_sql(geometry)},
                   {agg_func}(transform({vertices}, vertex -> get(vertex, {axis}))), NULL) AS {name}"""
        )
        for name, (agg_func, axis) in zip(names, aggregations, strict=True)
    ]
