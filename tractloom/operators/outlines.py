"""Explode outlines into rings, edges and vertices, and prepare them for spatial joins."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractloom.errors import InputError
from tractloom.functions.geometry import has_geometry_sql, ring_area_sql
from tractloom.functions.projection import point_to_plane, to_plane
from tractloom.functions.values import double_literal
from tractloom.storage.scratch import materialize_and_measure

# Tolerance in feet for treating two points as equal: ten times the projection's rounding error.
EPSILON = double_literal(1e-7)

# Upper bound in feet on projected coordinates. Only the opposite pole projects this far from the origin.
MAX_COORDINATE = double_literal(1e9)

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

# Grid cells at level k are 4^k feet wide; the last level spans the earth.
_LEVELS = range(15)
_LEVEL_COUNTS = f"array({', '.join(f'count_if(level = {level})' for level in _LEVELS)})"
# Band height as a multiple of the outline's average edge height.
_EDGES_PER_BAND = 8
_ROW_HASH = "xxhash64(*) AS row_hash"
_FINGERPRINT = "concat_ws(':', count(*), sum(CAST(row_hash AS decimal(20, 0))))"


def explode_rings(shapes: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per ``ring``, with 1-based ``polygon_no`` and ``ring_no``. Rows without geometry are dropped."""
    return (
        shapes.selectExpr(
            *keep_columns,
            f"posexplode(IF({has_geometry_sql('geometry')}, geometry.polygons, NULL)) AS (p, polygon)",
        )
        .selectExpr(*keep_columns, "p", "posexplode(polygon) AS (r, ring)")
        .selectExpr(*keep_columns, "p + 1 AS polygon_no", "r + 1 AS ring_no", "ring")
    )


def explode_vertices(shapes: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per vertex, with ``x``, ``y`` and 1-based polygon, ring and vertex numbers."""
    ring_columns = [*keep_columns, "polygon_no", "ring_no"]
    return (
        explode_rings(shapes, keep_columns)
        .selectExpr(*ring_columns, "posexplode(ring) AS (v, vertex)")
        .selectExpr(
            *ring_columns, "v + 1 AS vertex_no", "vertex[0] AS x", "vertex[1] AS y"
        )
    )


def explode_edges(rings: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per edge of each ``ring``, from ``(x1, y1)`` to ``(x2, y2)``, dropping zero-length edges."""
    vertex_pairs = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)))"
    )
    return (
        rings.selectExpr(*keep_columns, f"inline({vertex_pairs}) AS (tail, head)")
        .selectExpr(
            *keep_columns,
            "tail[0] AS x1",
            "tail[1] AS y1",
            "head[0] AS x2",
            "head[1] AS y2",
        )
        .filter("x1 != x2 OR y1 != y2")
    )


def project_edges(edges: DataFrame) -> DataFrame:
    """Project edge endpoints from degrees to feet."""
    endpoints = (*point_to_plane("x1", "y1"), *point_to_plane("x2", "y2"))
    return edges.withColumns(dict(zip(("x1", "y1", "x2", "y2"), endpoints)))


def orient_edges_upward(edges: DataFrame) -> DataFrame:
    """Orient edges upward, or rightward if horizontal, so that both copies of a shared edge are identical.

    Adds a ``way`` column: 1 if the edge kept its direction and -1 if it was reversed.
    """
    swaps = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
    return edges.selectExpr(
        "*", "IF(y1 < y2 OR (y1 = y2 AND x1 < x2), 1, -1) AS way"
    ).selectExpr(
        *(column for column in edges.columns if column not in swaps),
        "way",
        *(
            f"IF(way = 1, {column}, {opposite}) AS {column}"
            for column, opposite in swaps.items()
        ),
    )


def ring_travel_sql(ring: str, axis: int) -> str:
    """Return SQL for the sum of the absolute displacements of a ring's edges along one axis."""
    return f"""aggregate(sequence(1, size({ring}) - 1), 0D,
                         (total, i) -> total + abs({ring}[i][{axis}] - {ring}[i - 1][{axis}]))"""


def strip_size_sql(total_distance: str, n_edges: str) -> str:
    """Return SQL for a band height or column width that keeps both edges per strip and strips per edge low."""
    return f"greatest({_EDGES_PER_BAND} * {total_distance} / {n_edges}, {EPSILON})"


def explode_to_bands(edges: DataFrame, margin: str = "0") -> DataFrame:
    """Explode each upward edge to one row per ``band`` within ``margin`` of it, using its ``band_height``."""
    first_band = f"floor((y1 - {margin}) / band_height)"
    last_band = f"floor((y2 + {margin}) / band_height)"
    return edges.selectExpr(
        "*", f"explode(sequence({first_band}, {last_band})) AS band"
    )


def explode_to_cells(edges: DataFrame, margin: str = EPSILON) -> DataFrame:
    """Explode each upward edge to one row per grid cell within ``margin`` of it.

    Extends ``explode_to_bands`` with a ``column_no`` based on ``column_width``. ``last_column`` is the
    edge's highest ``column_no`` in that band.
    """

    def interpolate_x(y: str, if_horizontal: int) -> str:
        return f"x1 + (x2 - x1) * greatest(least(coalesce(try_divide({y} - y1, y2 - y1), {if_horizontal}), 1), 0)"

    x_bounds = f"{interpolate_x(f'band * band_height - {margin}', 0)}, {interpolate_x(f'(band + 1) * band_height + {margin}', 1)}"
    first_column = f"floor((least({x_bounds}) - {margin}) / column_width)"
    last_column = f"floor((greatest({x_bounds}) + {margin}) / column_width)"
    banded = explode_to_bands(edges, margin).selectExpr(
        "*", f"{last_column} AS last_column"
    )
    return banded.selectExpr(
        "*", f"explode(sequence({first_column}, last_column)) AS column_no"
    )


def measure_outlines(shapes: DataFrame, key: str) -> DataFrame:
    """Compute the planar area, perimeter and centroid for each unique ``key``; null if the geometry is missing.

    Each edge forms a triangle with its ring's first vertex. The signed triangle areas sum to the ring's area.
    """
    ring_keys = [key, "polygon_no", "ring_no"]
    rings = explode_rings(shapes.withColumn("geometry", to_plane()), [key])
    measures = (
        explode_edges(
            rings.selectExpr("*", "ring[0][0] AS x0", "ring[0][1] AS y0"),
            [*ring_keys, "x0", "y0"],
        )
        .withColumn(
            "triangle", expr("((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2")
        )
        .groupBy(*ring_keys)
        .agg(
            expr("sum(triangle) AS area"),
            expr("sum(hypot(x2 - x1, y2 - y1)) AS length"),
            expr("sum(triangle * (x0 + x1 + x2) / 3) AS moment_x"),
            expr("sum(triangle * (y0 + y1 + y2) / 3) AS moment_y"),
        )
        .withColumn("sign", expr("IF(ring_no = 1, 1, -1) * signum(area)"))
        .groupBy(key)
        .agg(
            expr("sum(sign * area) AS area_sqft"),
            expr("sum(length) AS perimeter_ft"),
            expr("try_divide(sum(sign * moment_x), sum(sign * area)) AS centroid_x"),
            expr("try_divide(sum(sign * moment_y), sum(sign * area)) AS centroid_y"),
        )
    )
    return shapes.select(key).join(measures, key, "left")


@dataclass(frozen=True)
class BoundingBoxes:
    """Materialized ``rows`` with a unique ``outline_id``, a planar bounding box and the grid ``level`` that fits it."""

    rows: DataFrame
    level_counts: dict[int, int]
    n_rows: int

    @classmethod
    def of(cls, rows: DataFrame) -> BoundingBoxes:
        materialized, metrics = materialize_and_measure(
            rows, counts=_LEVEL_COUNTS, n_rows="count(*)"
        )
        return cls(materialized, _levels_in_use(metrics["counts"]), metrics["n_rows"])

    @cached_property
    def present(self) -> DataFrame:
        """The rows that have an outline, each with a ``digest`` hash used for salting."""
        return self.rows.filter("level IS NOT NULL").selectExpr(
            "*", "xxhash64(outline_id) AS digest"
        )

    def attributes(self, id_column: str, *columns: str) -> DataFrame:
        """Select the SQL expressions ``columns`` from all rows, keyed by ``id_column``, to enrich a join result."""
        return self.rows.selectExpr(f"outline_id AS {id_column}", *columns)


def _levels_in_use(counts: Sequence[int]) -> dict[int, int]:
    return {level: n for level, n in zip(_LEVELS, counts) if n}


@dataclass(frozen=True)
class Outlines(BoundingBoxes):
    """Shapes projected to the plane and materialized once, with the metadata needed for spatial joins.

    ``rows`` has the input's non-geometry columns, a unique ``outline_id``, the ``rings``, their bounding
    box and ``area``, and the grid ``level`` that fits the box. A ring is a pair of arrays ``xs`` and ``ys``,
    oriented with the interior on its left. Rows without geometry are kept, with nulls.
    ``fingerprint`` equals ``fingerprint_of`` applied to the input.
    """

    extent: tuple[float, float, float, float]
    usual_band_height: float
    n_vertices: int
    fingerprint: str

    def banded_for(self, other: Outlines) -> Outlines:
        """Return a copy with bands tall enough that an edge chain from ``other`` spans only a few."""
        min_height = double_literal(2 * other.usual_band_height)
        return replace(
            self,
            rows=self.rows.withColumn(
                "band_height", expr(f"greatest(band_height, {min_height})")
            ),
        )

    def edges(self) -> DataFrame:
        rings = self.present.selectExpr("outline_id", "inline(rings)")
        return explode_edges(
            rings.withColumn("ring", expr("zip_with(xs, ys, (x, y) -> array(x, y))")),
            ["outline_id"],
        )


def prepare_outlines(shapes: DataFrame) -> Outlines:
    """Project and materialize the ``geometry`` of ``shapes``.

    Raises ``InputError`` for an unknown coordinate system, an unclosed ring, or a missing or out-of-range
    coordinate, such as feet declared as degrees. An invalid outline is identified by its other columns.
    """
    # Flat coordinate arrays are much cheaper to store and slice than arrays of pairs.
    parts = f"""flatten(transform(geometry.polygons, polygon -> transform(polygon, (ring, position) -> named_struct(
        'xs', transform(ring, vertex -> vertex[0]),
        'ys', transform(ring, vertex -> vertex[1]),
        'role', IF(position = 0, 1, -1),
        'area', {ring_area_sql('ring')},
        'rise', {ring_travel_sql('ring', axis=1)}))))"""
    rings = """transform(parts, p -> IF(p.area * p.role < 0,
        named_struct('xs', reverse(p.xs), 'ys', reverse(p.ys)), named_struct('xs', p.xs, 'ys', p.ys)))"""
    shapes = shapes.selectExpr("*", _ROW_HASH)
    attribute_columns = [column for column in shapes.columns if column != "geometry"]
    band_height = strip_size_sql("greatest(rise, ymax - ymin)", "n_vertices")
    level = (
        f"least(ceil(log(4, greatest(xmax - xmin, ymax - ymin, 2) / 2)), {_LEVELS[-1]})"
    )
    is_valid = f"""isnotnull(area) AND greatest({', '.join(f'abs({bound})' for bound in BBOX_COLUMNS)}) < {MAX_COORDINATE}
        AND forall(rings, ring -> ring.xs[0] = element_at(ring.xs, -1) AND ring.ys[0] = element_at(ring.ys, -1))"""
    row_label = f"to_json(struct({', '.join(attribute_columns[:-1])}))"
    prepared = (
        shapes.withColumn("geometry", to_plane())
        .selectExpr(*attribute_columns, f"{parts} AS parts")
        .selectExpr("*", "flatten(parts.xs) AS xs", "flatten(parts.ys) AS ys")
        .selectExpr(
            *attribute_columns,
            f"{rings} AS rings",
            "aggregate(parts, 0D, (total, p) -> total + abs(p.area) * p.role) AS area",
            "aggregate(parts, 0D, (total, p) -> total + p.rise) AS rise",
            "size(xs) AS n_vertices",
            "array_min(xs) AS xmin",
            "array_min(ys) AS ymin",
            "array_max(xs) AS xmax",
            "array_max(ys) AS ymax",
        )
        .selectExpr(
            "* EXCEPT (rise)",
            f"IF(rings IS NULL OR {is_valid}, NULL, {row_label}) AS unsound",
            "monotonically_increasing_id() AS outline_id",
            f"{band_height} AS band_height",
            f"IF(xmin IS NULL, NULL, int({level})) AS level",
        )
    )
    try:
        rows, metrics = materialize_and_measure(
            prepared,
            counts=_LEVEL_COUNTS,
            extent="array(min(xmin), min(ymin), max(xmax), max(ymax))",
            band_height="coalesce(exp(avg(IF(level IS NULL, NULL, ln(band_height)))), 0D)",
            n_rows="count(*)",
            n_vertices="coalesce(sum(greatest(n_vertices, 0)), 0)",
            fingerprint=_FINGERPRINT,
            unsound="min(unsound)",
        )
    except SparkRuntimeException as exc:
        if srid_match := re.search(r"unknown coordinate system EPSG:-?\d+", str(exc)):
            raise InputError(srid_match[0]) from exc
        raise
    if metrics["unsound"]:
        raise InputError(
            f"the outline of {metrics['unsound']} has an open ring or a position that is not on earth"
        )
    size_stats = (
        _levels_in_use(metrics["counts"]),
        metrics["n_rows"],
        tuple(metrics["extent"]),
        metrics["band_height"],
    )
    return Outlines(
        rows.drop("unsound", "n_vertices"),
        *size_stats,
        metrics["n_vertices"],
        metrics["fingerprint"],
    )


def fingerprint_of(shapes: DataFrame) -> str:
    """Return an order-independent fingerprint of the distinct rows."""
    return shapes.selectExpr(_ROW_HASH).distinct().selectExpr(_FINGERPRINT).first()[0]
