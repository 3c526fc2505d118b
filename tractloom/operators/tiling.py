"""Simplification and clipping of outlines for web map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractloom.functions.geometry import has_geometry, ring_area_sql
from tractloom.functions.projection import to_lonlat
from tractloom.functions.tiles import world_x_sql, world_y_sql
from tractloom.functions.values import evaluate_once
from tractloom.operators.simplify import simplify_polygons
from tractloom.parallel import task_count

# In tile units: the tile extent, the buffer that hides seams, and the simplification tolerance.
EXTENT = 4096
MARGIN = 64
TOLERANCE = 2.0


def cut_into_tiles(features: DataFrame) -> DataFrame:
    """Return one row per polygon and intersecting tile, for zoom levels ``min_zoom`` to ``max_zoom``.

    Those two columns and ``geometry`` are replaced by ``zoom``, ``tile_x``, ``tile_y`` and ``rings``.
    Rings use integer tile coordinates with y pointing down; shells have positive area and holes
    negative. Polygons are clipped to tile columns and repartitioned before being clipped to tiles,
    so a huge zone is neither replicated to every tile nor processed by a single task. Only geometry
    with no area after rounding is dropped.
    """
    passthrough_cols = [
        column
        for column in features.columns
        if column not in ("geometry", "min_zoom", "max_zoom")
    ]
    n_partitions = task_count(features.sparkSession)
    world_coords_sql = _transform_vertices_sql(
        "geometry.polygons", f"array({world_x_sql('v[0]')}, {world_y_sql('v[1]')})"
    )
    scale = f"shiftleft({EXTENT}L, zoom)"
    scaled = (
        features.filter(has_geometry())
        .repartition(n_partitions)
        .withColumn("geometry", to_lonlat())
        .withColumn("world", expr(world_coords_sql))
        .selectExpr(
            *passthrough_cols, "world", "explode(sequence(min_zoom, max_zoom)) AS zoom"
        )
        .selectExpr(
            *passthrough_cols,
            "zoom",
            _transform_vertices_sql("world", f"array(v[0] * {scale}, v[1] * {scale})")
            + " AS polygons",
        )
    )
    polygons = simplify_polygons(scaled, TOLERANCE).selectExpr(
        *passthrough_cols, "zoom", "explode_outer(polygons) AS rings"
    )
    vertical_strips = _clip_along_axis(polygons, 0, "tile_x").repartition(n_partitions)
    return _snap_to_tile_grid(_clip_along_axis(vertical_strips, 1, "tile_y"))


def _transform_vertices_sql(polygons: str, vertex_sql: str) -> str:
    return f"transform({polygons}, polygon -> transform(polygon, ring -> transform(ring, v -> {vertex_sql})))"


def _clip_along_axis(polygons: DataFrame, axis: int, tile_col: str) -> DataFrame:
    """Clip ``rings`` to each strip of tiles along one axis (Sutherland and Hodgman, 1974)."""
    first_tile = f"greatest(floor((low - {MARGIN}) / {EXTENT}), 0)"
    last_tile = f"least(floor((high + {MARGIN}) / {EXTENT}), shiftleft(1L, zoom) - 1)"
    strips = (
        polygons.selectExpr("*", f"transform(rings[0], v -> v[{axis}]) AS reach")
        .selectExpr(
            *polygons.columns, "array_min(reach) AS low", "array_max(reach) AS high"
        )
        .selectExpr(
            "*",
            f"explode(IF(low IS NULL, NULL, sequence(int({first_tile}), int({last_tile})))) AS {tile_col}",
        )
        .selectExpr(
            "*",
            f"{tile_col} * {EXTENT}D - {MARGIN} AS strip_start",
            f"({tile_col} + 1) * {EXTENT}D + {MARGIN} AS strip_end",
        )
    )

    def clip_endpoint_sql(endpoint: str) -> str:
        """Return SQL for the point on the edge from p to q that is nearest to ``endpoint`` within the strip."""
        clamped = f"greatest(least({endpoint}[{axis}], strip_end), strip_start)"
        interpolated = f"""p[{1 - axis}] + (q[{1 - axis}] - p[{1 - axis}])
                     * ({clamped} - p[{axis}]) / (q[{axis}] - p[{axis}])"""
        point = (
            f"array({clamped}, {interpolated})"
            if axis == 0
            else f"array({interpolated}, {clamped})"
        )
        return f"IF({clamped} = {endpoint}[{axis}], {endpoint}, {point})"

    path_sql = f"""flatten(zip_with(ring, slice(ring, 2, size(ring)), (p, q) -> CASE
        WHEN q IS NULL OR greatest(p[{axis}], q[{axis}]) < strip_start
                       OR least(p[{axis}], q[{axis}]) > strip_end THEN array()
        WHEN p[{axis}] >= strip_start AND p[{axis}] <= strip_end THEN array({clip_endpoint_sql('q')})
        ELSE array({clip_endpoint_sql('p')}, {clip_endpoint_sql('q')}) END))"""
    clipped_sql = f"""IF(low >= strip_start AND high <= strip_end, rings,
        transform(transform(rings, ring -> {path_sql}), path -> concat(path, slice(path, 1, 1))))"""
    return strips.withColumn("rings", evaluate_once(expr(clipped_sql))).select(
        *polygons.columns, tile_col
    )


def _snap_to_tile_grid(polygons: DataFrame) -> DataFrame:
    """Round ``rings`` to integer tile coordinates, fix their winding order, and drop degenerate geometry."""
    rounded_sql = f"""transform(rings, ring -> transform(ring, v ->
        array(int(rint(v[0]) - tile_x * {EXTENT}D), int(rint(v[1]) - tile_y * {EXTENT}D))))"""
    with_area_sql = f"""transform({rounded_sql}, (ring, position) -> named_struct(
        'ring', filter(ring, (v, i) -> NOT v <=> get(ring, i - 1)),
        'role', IF(position = 0, 1, -1),
        'area', IF(size(ring) < 4, 0, {ring_area_sql('ring')})))"""
    oriented_sql = "transform(filter(rings, r -> r.area != 0), r -> IF(r.area * r.role > 0, r.ring, reverse(r.ring)))"
    return (
        polygons.withColumn("rings", evaluate_once(expr(with_area_sql)))
        .filter("aggregate(rings, 0D, (total, r) -> total + abs(r.area) * r.role) > 0")
        .withColumn("rings", expr(oriented_sql))
    )
