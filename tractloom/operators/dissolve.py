"""Dissolve groups of tracts into their geometric union, removing internal boundaries.

Members must come from a single coverage, in which neighbours have identical vertices. An edge shared by
two polygons of a group cancels out and links them into one connected component; components that touch
only at points stay separate. A union's measures are sums over edges and vertices, so they need no
assembled outline and are exact for groups of any size. To build the outlines, joins chain the boundary
edges into rings, and only completed rings are aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractloom.errors import InputError
from tractloom.functions.geometry import ring_area_sql, with_srid
from tractloom.functions.projection import WGS84, to_lonlat
from tractloom.operators.assembly import orient_edge_sql, assemble_polygons
from tractloom.operators.components import connected_components
from tractloom.operators.outlines import (
    ENDPOINT_COLUMNS,
    explode_edges,
    project_edges,
    orient_edges_upward,
)
from tractloom.storage.scratch import materialize, materialize_and_measure

# Each outline is stored in one row, and this many vertices approach Spark's 2 GB row size limit.
MOST_VERTICES = 30_000_000

_IS_OUTER = "(on_left IS NULL OR on_right IS NULL)"


@dataclass(frozen=True)
class DissolveResult:
    """``outlines`` has the group key and a ``geometry`` in EPSG:4326.

    ``measures`` has one row per key: ``n_polygons``, ``n_holes``, ``area_sqft``, ``perimeter_ft``.
    """

    outlines: DataFrame
    measures: DataFrame


def dissolve(members: DataFrame, key: str) -> DissolveResult:
    """Union the ``geometry`` of the distinct members of each group.

    A group's outline is always one row. If it is too large for a row, raise ``InputError`` naming the group.
    """
    parts = materialize(
        members.select(key, to_lonlat().alias("geometry"))
        .selectExpr(key, "explode(geometry.polygons) AS polygon")
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    edges = materialize(_edges_with_adjacent_parts(parts, key))
    components = _find_connected_parts(edges)
    grouped_measures = _measure_components(parts, edges, components, key).groupBy(key)
    totals, metrics = materialize_and_measure(
        grouped_measures.agg(
            expr("int(count(*)) AS n_polygons"),
            expr("int(sum(n_holes)) AS n_holes"),
            expr("sum(area_sqft) AS area_sqft"),
            expr("sum(perimeter_ft) AS perimeter_ft"),
            expr("sum(n_outer) AS n_outer"),
        ),
        overlong=f"min(IF(n_outer > {MOST_VERTICES}, {key}, NULL))",
    )
    if metrics["overlong"] is not None:
        raise InputError(
            f"the outline of {metrics['overlong']} has over {MOST_VERTICES} vertices and cannot be one row"
        )
    boundary_edges = _with_component(edges.filter(_IS_OUTER), components)
    oriented_edges = boundary_edges.selectExpr(
        key, "component AS piece", *orient_edge_sql("on_right IS NULL")
    )
    outlines = assemble_polygons(oriented_edges, key).select(
        key, with_srid("polygons", WGS84).alias("geometry")
    )
    return DissolveResult(outlines, totals.drop("n_outer"))


def _edges_with_adjacent_parts(parts: DataFrame, key: str) -> DataFrame:
    """Return each group's distinct edges, oriented upward, with the parts ``on_left`` and ``on_right``, if any."""
    rings = parts.selectExpr(
        key, "node", "posexplode(polygon) AS (position, ring)"
    ).selectExpr(
        key,
        "node",
        f"IF(({ring_area_sql('ring')} > 0) = (position = 0), ring, reverse(ring)) AS ring",
    )
    return (
        orient_edges_upward(explode_edges(rings, [key, "node"]))
        .groupBy(*ENDPOINT_COLUMNS, key)
        .agg(
            expr("max(IF(way = 1, node, NULL)) AS on_left"),
            expr("max(IF(way = 1, NULL, node)) AS on_right"),
        )
    )


def _find_connected_parts(edges: DataFrame) -> DataFrame:
    links = edges.selectExpr("least(on_left, on_right)", "greatest(on_left, on_right)")
    return connected_components(links.distinct())


def _with_component(edges: DataFrame, components: DataFrame) -> DataFrame:
    return edges.withColumn("node", expr("coalesce(on_left, on_right)")).join(
        components, "node"
    )


def _measure_components(
    parts: DataFrame, edges: DataFrame, components: DataFrame, key: str
) -> DataFrame:
    """Measure each component, counting its holes by Euler's formula: vertices - edges + faces = 1 - holes."""
    edges = _with_component(edges, components)
    # A part counts as one face minus its own holes, except holes that touch another of its rings.
    # The vertices are compared as strings because array_distinct takes quadratic time on arrays.
    vertex_strings = "transform(flatten(polygon), vertex -> string(vertex))"
    n_touches = f"size(flatten(polygon)) - size(polygon) - size(array_distinct({vertex_strings}))"
    face_counts = (
        parts.join(components, "node")
        .groupBy("component", key)
        .agg(
            expr(
                f"sum(IF(size(polygon) = 1, 1, 2 - size(polygon) + {n_touches})) AS n_faces"
            )
        )
    )
    vertex_edge_counts = (
        edges.selectExpr("component", "stack(2, x1, y1, x2, y2) AS (x, y)")
        .groupBy("component")
        .agg(
            expr("count(DISTINCT x, y) AS n_vertices"),
            expr("count(*) div 2 AS n_edges"),
        )
    )
    boundary_measures = (
        project_edges(edges.filter(_IS_OUTER))
        .groupBy("component")
        .agg(
            expr("count(*) AS n_outer"),
            expr(
                "sum(IF(on_left IS NULL, -1, 1) * (x1 + x2) * (y2 - y1) / 2) AS area_sqft"
            ),
            expr("sum(hypot(x2 - x1, y2 - y1)) AS perimeter_ft"),
        )
    )
    joined = face_counts.join(vertex_edge_counts, "component").join(
        boundary_measures, "component"
    )
    return joined.withColumn("n_holes", expr("1 - (n_vertices - n_edges + n_faces)"))
