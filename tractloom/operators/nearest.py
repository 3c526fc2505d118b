"""Find the nearest outline to each point, with no distance limit.

Outline edges are indexed in a grid pyramid, where each cell stores the bounding box of its edges and
one representative vertex. The pyramid is traversed top-down with one equi-join per level. The distance
to a cell's vertex is an upper bound on the distance to the nearest edge, so cells whose bounding box is
farther away are pruned. A point far from every outline therefore visits only a few cells, whereas an
expanding-radius search would match all outlines at once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractloom.functions.values import double_literal
from tractloom.operators.outlines import EPSILON, Outlines
from tractloom.operators.spatial_join import covered_points
from tractloom.storage.scratch import materialize

# Each cell aggregates 2^2 by 2^2 cells from the level below.
_BITS_PER_LEVEL = 2


def nearest_outlines(
    points: DataFrame, key: str, outlines: Outlines, tie_ft: float = 0.0
) -> DataFrame:
    """Return ``(key, b_id, distance)`` for outlines within ``tie_ft`` of each point's minimum distance.

    ``points`` must have a unique ``key`` column and planar ``x`` and ``y`` coordinates. Distance is
    measured to the outline's area, so it is 0 for points inside the outline.
    """
    points = points.select(key, "x", "y")
    inside = covered_points(points, outlines).selectExpr(key, "b_id", "0D AS distance")
    if not outlines.level_counts:
        return inside
    tolerance_sql = double_literal(tie_ft)
    edges, num_levels = _edges_in_cells(outlines)
    pyramid = materialize(_build_grid_pyramid(edges, num_levels))

    # The top level has at most 16 cells, which are the initial candidates for every point.
    top_cells = pyramid.filter(f"storey = {num_levels - 1}").agg(
        expr("collect_list(struct(*))")
    )
    candidates = points.withColumn("top", top_cells.scalar()).selectExpr(
        key, "x", "y", "double('inf') AS reach", "inline(top)"
    )
    for level in reversed(range(num_levels - 1)):
        child_cells = pyramid.filter(f"storey = {level}")
        candidates = _prune_cells(candidates, key, tolerance_sql).join(
            child_cells, ["parent_x", "parent_y"]
        )

    projection = "((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
    edge_distances = (
        _prune_cells(candidates, key, tolerance_sql)
        .join(edges, expr("parent_x = cell_x AND parent_y = cell_y"))
        .selectExpr("*", f"greatest(least({projection}, 1), 0) AS t")
        .selectExpr(
            "*", "hypot(x - x1 - t * (x2 - x1), y - y1 - t * (y2 - y1)) AS distance"
        )
        .filter("distance <= reach")
        .selectExpr(key, "outline_id AS b_id", "distance")
    )
    return (
        edge_distances.union(inside)
        .groupBy(key, "b_id")
        .agg(expr("min(distance) AS distance"))
        .selectExpr("*", f"min(distance) OVER (PARTITION BY {key}) AS nearest")
        .filter(f"distance <= nearest + {tolerance_sql}")
        .drop("nearest")
    )


def _edges_in_cells(outlines: Outlines) -> tuple[DataFrame, int]:
    """Return the edges with the base-level cell of their start vertex, and the number of pyramid levels."""
    xmin, ymin, xmax, ymax = outlines.extent
    cell_size = 4 ** min(outlines.level_counts)
    index_bits = int(max(xmax - xmin, ymax - ymin) / cell_size).bit_length()
    edges = outlines.edges().selectExpr(
        "*",
        f"floor((x1 - {double_literal(xmin)}) / {cell_size}) AS cell_x",
        f"floor((y1 - {double_literal(ymin)}) / {cell_size}) AS cell_y",
    )
    return edges, max(1, math.ceil(index_bits / _BITS_PER_LEVEL))


def _build_grid_pyramid(edges: DataFrame, num_levels: int) -> DataFrame:
    base_cells = edges.groupBy("cell_x", "cell_y").agg(
        expr("min(least(x1, x2)) AS xmin"),
        expr("min(least(y1, y2)) AS ymin"),
        expr("max(greatest(x1, x2)) AS xmax"),
        expr("max(greatest(y1, y2)) AS ymax"),
        expr("min(struct(x1, y1)) AS vertex"),
    )
    return (
        base_cells.selectExpr("*", f"explode(sequence(0, {num_levels - 1})) AS storey")
        .groupBy(
            "storey",
            expr(f"shiftright(cell_x, {_BITS_PER_LEVEL} * storey) AS own_x"),
            expr(f"shiftright(cell_y, {_BITS_PER_LEVEL} * storey) AS own_y"),
        )
        .agg(
            *(expr(f"min({name}) AS {name}") for name in ("xmin", "ymin", "vertex")),
            *(expr(f"max({name}) AS {name}") for name in ("xmax", "ymax")),
        )
        .selectExpr(
            "*",
            f"shiftright(own_x, {_BITS_PER_LEVEL}) AS parent_x",
            f"shiftright(own_y, {_BITS_PER_LEVEL}) AS parent_y",
        )
    )


def _prune_cells(candidates: DataFrame, key: str, tolerance_sql: str) -> DataFrame:
    """Return the candidate cells that may still contain a nearest edge, keyed as parents for the next join."""
    bbox_distance = (
        "hypot(greatest(xmin - x, x - xmax, 0), greatest(ymin - y, y - ymax, 0))"
    )
    vertex_distance = "hypot(vertex.x1 - x, vertex.y1 - y)"
    return (
        candidates.selectExpr("*", f"{bbox_distance} AS to_box")
        .filter("to_box <= reach")
        .selectExpr(
            key,
            "x",
            "y",
            "own_x AS parent_x",
            "own_y AS parent_y",
            "to_box",
            f"min(least(reach, {vertex_distance} + {tolerance_sql} + {EPSILON})) OVER (PARTITION BY {key}) AS reach",
        )
        .filter("to_box <= reach")
        .drop("to_box")
    )
