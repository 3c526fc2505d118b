"""Checks for invalid geometry that would make a containment join return incorrect results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tractloom.functions.geometry import has_geometry_sql
from tractloom.operators.outlines import (
    explode_edges,
    explode_to_bands,
    explode_to_cells,
    ring_travel_sql,
    explode_rings,
    strip_size_sql,
    orient_edges_upward,
)
from tractloom.operators.spatial_join import covers_point_sql, edges_cross_sql
from tractloom.storage.scratch import materialize

_RINGS = "flatten(geometry.polygons)"
_STRUCTURAL_ERROR_SQL = f"""CASE
    WHEN NOT {has_geometry_sql('geometry')} OR size({_RINGS}) = 0 THEN 'no_polygon'
    WHEN exists({_RINGS}, ring -> size(ring) < 4) THEN 'short_ring'
    WHEN exists({_RINGS}, ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
    WHEN exists(flatten({_RINGS}), v -> (abs(v[0]) <= 180 AND abs(v[1]) <= 90) IS NOT TRUE)
    THEN 'out_of_range' END"""


def validate_outlines(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate each lon/lat ``geometry`` and add a ``verdict`` column; ``keys`` uniquely identify the rows.

    The verdict is the first applicable error among ``no_polygon``, ``short_ring``, ``open_ring``,
    ``out_of_range``, ``self_crossing`` and ``stray_hole``, otherwise ``ok``. The last two checks join
    edges within small cells or bands to avoid an all-pairs comparison on long rings.
    """
    checked = materialize(shapes.withColumn("verdict", expr(_STRUCTURAL_ERROR_SQL)))
    well_formed = checked.filter("verdict IS NULL")
    topology_errors = (
        _find_self_intersections(well_formed, keys)
        .withColumn("crosses", lit(True))
        .union(
            _find_hole_vertices_outside_shell(well_formed, keys).withColumn(
                "crosses", lit(False)
            )
        )
        .groupBy(*keys)
        .agg(expr("IF(bool_or(crosses), 'self_crossing', 'stray_hole') AS fault"))
    )
    return checked.join(topology_errors, list(keys), "left").selectExpr(
        *shapes.columns, "coalesce(verdict, fault, 'ok') AS verdict"
    )


def _cell_size(ring: str, axis: int) -> str:
    return strip_size_sql(ring_travel_sql(ring, axis), f"size({ring})")


def _band_height(ring: str) -> str:
    return f"{_cell_size(ring, axis=1)} AS band_height"


def _upward_edges(rings: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each ring into upward-oriented edges, with the ring's ``band_height``."""
    return orient_edges_upward(
        explode_edges(
            rings.selectExpr("*", _band_height("ring")),
            [*passthrough_cols, "band_height"],
        )
    )


def _find_self_intersections(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    ring_keys = [*keys, "polygon_no", "ring_no"]
    rings = explode_rings(shapes, keys).selectExpr(
        "*", f"{_cell_size('ring', axis=0)} AS column_width"
    )
    edges = explode_to_cells(_upward_edges(rings, [*ring_keys, "column_width"]))
    same_cell = [f"a.{key} = b.{key}" for key in (*ring_keys, "band", "column_no")]
    crossing_sql = edges_cross_sql(
        ("a.x1", "a.y1", "a.x2", "a.y2"), ("b.x1", "b.y1", "b.x2", "b.y2"), "0"
    )
    # Use a sort-merge join so the shuffle distributes a long ring's cells across all tasks.
    right_edges = edges.hint("merge").alias("b")
    return (
        edges.alias("a")
        .join(right_edges, expr(" AND ".join([*same_cell, crossing_sql])), "left_semi")
        .select(*keys)
    )


def _find_hole_vertices_outside_shell(
    shapes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    polygon_keys = [*keys, "polygon_no"]
    with_holes = shapes.selectExpr(
        *keys, "posexplode(geometry.polygons) AS (polygon_no, polygon)"
    ).filter("size(polygon) > 1")
    shell_edges = explode_to_bands(
        _upward_edges(
            with_holes.selectExpr(*polygon_keys, "polygon[0] AS ring"), polygon_keys
        )
    )
    hole_vertices = (
        with_holes.selectExpr("*", _band_height("polygon[0]"))
        .selectExpr(
            *polygon_keys,
            "band_height",
            "explode(flatten(slice(polygon, 2, size(polygon)))) AS v",
        )
        .selectExpr(
            *polygon_keys, "v[0] AS x", "v[1] AS y", "floor(v[1] / band_height) AS band"
        )
        .distinct()
    )
    return (
        hole_vertices.join(shell_edges, [*polygon_keys, "band"], "left")
        .groupBy(*polygon_keys, "x", "y", "band")
        .agg(expr(f"{covers_point_sql('0')} AS covered"))
        .filter("NOT covered")
        .select(*keys)
    )
