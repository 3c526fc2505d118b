"""Topology-preserving simplification of a polygon coverage.

Simplifying rings independently drops different vertices on each side of a shared border, creating gaps
and overlaps. Instead, rings are first split into *arcs* at junctions, where three or more edges meet. Each
distinct arc is simplified once, into *spans* that are replaced by the segment between their endpoints.

A span is unsafe if its segment moves past or comes too close to a retained vertex, or coincides with
another segment (Saalfeld, "Topologically Consistent Line Simplification with the Douglas-Peucker
Algorithm", 1999). Grid joins detect unsafe spans, which are split until none remain. After the first
iteration, only the cells around the latest splits are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tractloom.errors import InputError
from tractloom.functions.geometry import with_srid
from tractloom.functions.projection import WGS84, point_to_plane, to_lonlat
from tractloom.functions.values import double_literal, evaluate_once
from tractloom.operators.outlines import (
    ENDPOINT_COLUMNS,
    explode_to_cells,
    explode_rings,
    orient_edges_upward,
)
from tractloom.operators.simplify import retained_vertex_indices
from tractloom.operators.skew import broadcast_if_small
from tractloom.operators.spatial_join import orientation_sql
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
)

_CELL_KEYS = ["band", "column_no"]
_MIN_CELL_SIZE_FT = 500
_TOLERANCES_PER_CELL = 16
# Minimum distance from a simplified segment to other vertices. Long segments need an extra margin
# because a straight line in lon/lat curves when projected.
_CLEARANCE_FT = 0.01
_CURVATURE_MARGIN_SQL = "pow(hypot(x2 - x1, y2 - y1), 2) / 5e7"


def simplify_coverage(shapes: DataFrame, key: str, tolerance_ft: float) -> DataFrame:
    """Return the simplified ``geometry`` in EPSG:4326 for each unique ``key``, omitting missing outlines.

    The outlines must be valid, must not overlap, and must have identical vertices where they touch. The
    result meets the same conditions and preserves every polygon, hole and adjacency.
    No vertex moves, and each dropped vertex lies within ``tolerance_ft`` of the edge that replaces it.
    """
    if not tolerance_ft >= 0:
        raise InputError("the allowed distance must not be negative")

    def compute() -> DataFrame:
        vertices = materialize(_ring_vertices(shapes, key))
        spans = _refine_unsafe_spans(_extract_arcs(vertices, key), tolerance_ft)
        return _assemble_outlines(
            vertices.join(
                _span_endpoints(spans).hint("merge"), ["x", "y"], "left_semi"
            ),
            key,
        )

    return materialize_result(shapes.sparkSession, compute)


def _ring_vertices(shapes: DataFrame, key: str) -> DataFrame:
    """Explode rings into vertices, dropping consecutive duplicates and flagging junctions.

    A vertex is a junction if its neighbours differ between the rings that pass through it.
    """
    deduplicated = expr("filter(ring, (vertex, i) -> vertex != get(ring, i + 1))")
    rings = explode_rings(shapes.withColumn("geometry", to_lonlat()), [key]).withColumn(
        "ring", evaluate_once(deduplicated)
    )
    neighbours = "ring[pmod(i - 1, size(ring))], ring[pmod(i + 1, size(ring))]"
    vertices_sql = f"""inline(transform(ring, (vertex, i) -> named_struct(
        'position', i, 'lon', vertex[0], 'lat', vertex[1], 'beside', xxhash64(least({neighbours}), greatest({neighbours})))))"""
    vertex_window = "OVER (PARTITION BY lon, lat)"
    return (
        rings.selectExpr(key, "polygon_no", "ring_no", vertices_sql)
        .selectExpr(
            "* EXCEPT (beside)",
            f"min(beside) {vertex_window} != max(beside) {vertex_window} AS is_junction",
        )
        .withColumns(dict(zip("xy", point_to_plane("lon", "lat"))))
    )


def _extract_arcs(vertices: DataFrame, key: str) -> DataFrame:
    """Return each distinct ``chain`` between junctions. A ring with no junction is split at its minimum vertex."""
    points_sql = (
        "sort_array(collect_list(struct(position, array(x, y) AS point))).point"
    )
    splits_sql = "IF(size(junctions) > 0, junctions, array(int(array_position(points, array_min(points))) - 1))"
    arcs_sql = "transform(cuts, (cut, i) -> slice(twice, cut + 1, nvl(get(cuts, i + 1), cuts[0] + n_points) - cut + 1))"
    return (
        vertices.groupBy(key, "polygon_no", "ring_no")
        .agg(
            expr(f"{points_sql} AS points"),
            expr(
                "sort_array(collect_list(IF(is_junction, position, NULL))) AS junctions"
            ),
        )
        .selectExpr(
            f"inline(array(struct({splits_sql}, size(points), concat(points, points)))) AS (cuts, n_points, twice)"
        )
        .selectExpr(f"explode({arcs_sql}) AS chain")
        .selectExpr("least(chain, reverse(chain)) AS chain")
        .distinct()
    )


def _simplify_to_spans(chains: DataFrame, tolerance: float, fewest: str) -> DataFrame:
    """Simplify chains, retaining at least ``fewest`` vertices in each.

    Returns one row per span, with its slice of the ``chain`` and its endpoints oriented upward.
    """
    slices_sql = "transform(sequence(1, size(kept) - 1), i -> slice(chain, kept[i - 1] + 1, kept[i] - kept[i - 1] + 1))"
    spans = (
        chains.withColumn(
            "kept", retained_vertex_indices(col("chain"), tolerance, expr(fewest))
        )
        .selectExpr(f"explode({slices_sql}) AS chain")
        .selectExpr("chain", "chain[0] AS tail", "element_at(chain, -1) AS head")
        .selectExpr(
            "xxhash64(chain) AS span",
            "chain",
            "size(chain) AS n_points",
            *("tail[0] AS x1", "tail[1] AS y1", "head[0] AS x2", "head[1] AS y2"),
        )
    )
    return materialize(orient_edges_upward(spans).drop("way"))


def _span_endpoints(spans: DataFrame) -> DataFrame:
    return spans.selectExpr("stack(2, x1, y1, x2, y2) AS (x, y)").distinct()


def _refine_unsafe_spans(arcs: DataFrame, tolerance: float) -> DataFrame:
    """Simplify arcs into spans, then split unsafe spans until none remain.

    The loop terminates because each split brings a span closer to the original edges, which are safe.
    """
    cell_size = double_literal(max(_TOLERANCES_PER_CELL * tolerance, _MIN_CELL_SIZE_FT))
    reach = double_literal(tolerance + _CLEARANCE_FT)

    def assign_cells(spans: DataFrame) -> DataFrame:
        with_cell_size = spans.selectExpr(
            "* EXCEPT (chain)",
            f"{cell_size} AS band_height",
            f"{cell_size} AS column_width",
        )
        return explode_to_cells(with_cell_size, reach)

    spans = _simplify_to_spans(
        arcs, tolerance, fewest="IF(chain[0] = element_at(chain, -1), 4, 2)"
    )
    candidates = assign_cells(spans)
    while True:
        unsafe, metrics = materialize_and_measure(
            _find_unsafe_spans(candidates, spans, cell_size, reach), n_spans="count(*)"
        )
        if not metrics["n_spans"]:
            return spans
        unsafe = broadcast_if_small(unsafe, metrics["n_spans"])
        refined = _simplify_to_spans(
            spans.join(unsafe, "span", "left_semi"), tolerance, fewest="3"
        )
        spans = spans.join(unsafe, "span", "left_anti").unionByName(refined)
        cells, metrics = materialize_and_measure(
            assign_cells(refined).select(*_CELL_KEYS).distinct(), n_cells="count(*)"
        )
        candidates = materialize(
            assign_cells(spans).join(
                broadcast_if_small(cells, metrics["n_cells"]), _CELL_KEYS, "left_semi"
            )
        )


def _find_unsafe_spans(
    candidates: DataFrame, spans: DataFrame, cell_size: str, reach: str
) -> DataFrame:
    """Return the unsafe ``span`` IDs in ``candidates``, which has one row per span and cell."""
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(ENDPOINT_COLUMNS)} ORDER BY n_points, span) AS rank"
    segments = candidates.select("span", "n_points", *ENDPOINT_COLUMNS).distinct()
    duplicates = segments.selectExpr("*", rank_sql).filter("rank > 1 AND n_points > 2")

    points = _span_endpoints(segments).selectExpr(
        "*", f"floor(y / {cell_size}) AS band", f"floor(x / {cell_size}) AS column_no"
    )
    projection_sql = "try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1), pow(hypot(x2 - x1, y2 - y1), 2))"
    nearby_points = (
        candidates.filter("n_points > 2")
        .join(points.hint("merge"), _CELL_KEYS)
        .filter("(x != x1 OR y != y1) AND (x != x2 OR y != y2)")
        .withColumn("along", expr(f"greatest(least({projection_sql}, 1), 0)"))
        .withColumn(
            "distance",
            expr("hypot(x - x1 - along * (x2 - x1), y - y1 - along * (y2 - y1))"),
        )
        .filter(f"distance <= {reach}")
        .select("span", "x", "y", "distance")
    )
    edge_end = "chain[(i + 1) % n_points]"
    orientation = orientation_sql(
        ("tail[0]", "tail[1]", f"{edge_end}[0]", f"{edge_end}[1]"), "x", "y"
    )
    ray_crossings = f"filter(chain, (tail, i) -> (tail[1] > y) != ({edge_end}[1] > y) AND ({orientation} > 0) = ({edge_end}[1] > y))"
    vertex_conflicts = (
        materialize(nearby_points)
        .join(spans, "span")
        .filter(
            f"distance <= {_CLEARANCE_FT} + {_CURVATURE_MARGIN_SQL} OR size({ray_crossings}) % 2 = 1"
        )
    )
    return duplicates.select("span").union(vertex_conflicts.select("span")).distinct()


def _assemble_outlines(vertices: DataFrame, key: str) -> DataFrame:
    def collect_sorted(order_by: str, item: str, alias: str):
        return expr(
            f"sort_array(collect_list(struct({order_by}, {item} AS item))).item AS {alias}"
        )

    return (
        vertices.repartition(key)
        .groupBy(key, "polygon_no", "ring_no")
        .agg(collect_sorted("position", "array(lon, lat)", "ring"))
        .groupBy(key, "polygon_no")
        .agg(collect_sorted("ring_no", "array_append(ring, ring[0])", "polygon"))
        .groupBy(key)
        .agg(collect_sorted("polygon_no", "polygon", "polygons"))
        .select(key, with_srid("polygons", WGS84).alias("geometry"))
    )
