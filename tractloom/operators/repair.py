"""Repair outlines with unclosed, intersecting, overlapping or misplaced rings.

A ring's interior is defined by the even-odd rule. A polygon is the interior of its first ring minus
the interiors of its other rings, and an outline is the union of its polygons. The border of that
region is computed by joining edges within small cells or bands of each outline, so a long ring is
distributed across all tasks and never needs an all-pairs edge comparison.

1. **Find nodes**: the vertices and edge intersections. Nodes within rounding tolerance of each other
   are snapped together, preferring a vertex so that input coordinates do not move unnecessarily.
2. **Split edges** at their nodes. Afterwards, two edges are identical or meet only at their endpoints.
3. **Cast a ray** from each edge to find the rings enclosing each of its sides. The ray stops at the cell
   boundary, since one sort per band finds the rings enclosing every cell. The border consists of the edges
   that have the region on exactly one side.
4. **Label connected components** by traversing the border. Each hole is assigned to the smallest closed
   walk that contains it. Each component's edges are then chained into a shell and its holes.

These steps shuffle every edge dozens of times. A small outline that passes ``is_intact`` already equals its
border, so a per-row fast path gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    expr,
    monotonically_increasing_id,
)

from tractloom.errors import InputError
from tractloom.functions.geometry import ring_area_sql, with_srid
from tractloom.functions.projection import STATE_PLANE, to_plane, with_inferred_srid
from tractloom.functions.values import evaluate_once
from tractloom.operators.assembly import (
    LEFT,
    orient_edge_sql,
    assemble_polygons,
    with_next_edge,
)
from tractloom.operators.components import connected_components
from tractloom.operators.intact import normalize_polygons_sql, is_intact
from tractloom.operators.outlines import (
    ENDPOINT_COLUMNS,
    MAX_COORDINATE,
    EPSILON,
    explode_edges,
    explode_to_bands,
    explode_to_cells,
    explode_rings,
    strip_size_sql,
    orient_edges_upward,
)
from tractloom.operators.spatial_join import (
    edges_cross_sql,
    margin_sql,
    orientation_sql,
)
from tractloom.operators.validity import validate_outlines
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
)

_RING_KEYS = ("outline", "polygon_no", "ring_no")
_GRID_COLUMNS = ("outline", "band_height", "column_width")
_CELL_KEYS = ["outline", "band", "column_no"]
_SIDE_COLUMNS = ("on_left", "on_right")
# Rays are cast west from just above an edge's midpoint, so they start on the left of horizontal edges too.
_MIDPOINT_EXPRS = (
    "(x1 + x2) / 2 AS x",
    "IF((y1 + y2) / 2 < y2, (y1 + y2) / 2, y1) AS y",
)
_CROSSES_RAY = (
    f"(y1 <= y AND y < y2 AND {orientation_sql(ENDPOINT_COLUMNS, 'x', 'y')} < 0)"
)
# Resolution of the grid used to find near-duplicate nodes.
_SNAP_UNITS_PER_FOOT = 1024


def repair_outlines(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``mended``: each ``geometry`` as valid planar polygons, or null if it encloses no area.

    Unclosed rings are closed, and missing or out-of-range coordinates are dropped. Components that touch
    only at points become separate polygons. A valid outline keeps its shape and its exact vertices. If rounding
    leaves a gap in a border, an ``InputError`` is raised that identifies the row by ``keys``.
    """

    def compute() -> DataFrame:
        projected = evaluate_once(to_plane()["polygons"])
        checked = shapes.withColumn("projected", projected).withColumn(
            "is_intact", is_intact("projected")
        )
        shapes_with_id, metrics = materialize_and_measure(
            checked.drop("projected").withColumn(
                "outline", monotonically_increasing_id()
            ),
            n_doubtful="count_if(NOT is_intact)",
        )
        result = shapes_with_id.filter("is_intact").withColumn("projected", projected)
        result = result.withColumn(
            "mended", with_srid(normalize_polygons_sql("projected"), STATE_PLANE)
        ).drop("projected")
        if metrics["n_doubtful"]:
            result = result.unionByName(
                _rebuild_polygons(shapes_with_id.filter("NOT is_intact"), keys)
            )
        return result.drop("outline", "is_intact")

    return materialize_result(shapes.sparkSession, compute)


def _rebuild_polygons(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``mended`` by rebuilding each shape from its border. Expects materialized rows with a unique ``outline``."""
    input_edges = materialize(_extract_input_edges(shapes))
    split_edges = _split_edges_at_nodes(
        input_edges, _merged(materialize(_find_nodes(input_edges)))
    )
    outlines = assemble_polygons(
        _label_border_components(
            _materialize_closed_border(_find_border_edges(split_edges), shapes, keys)
        ),
        "outline",
    )
    return shapes.join(
        outlines.select("outline", with_srid("polygons", STATE_PLANE).alias("mended")),
        "outline",
        "left",
    )


def make_outlines_joinable(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repair each user-drawn ``geometry`` as needed for spatial joins, and add a ``was_mended`` flag.

    An outline is left unchanged if it passes validation and its signed ring areas sum to its true area.
    """

    def area_sql(geometry: str) -> str:
        ring_areas = f"transform(polygon, (ring, place) -> IF(place = 0, 1, -1) * abs({ring_area_sql('ring')}))"
        return f"aggregate(flatten(transform({geometry}.polygons, polygon -> {ring_areas})), 0D, (sum, one) -> sum + one)"

    repaired = repair_outlines(
        validate_outlines(features, keys).withColumn("geometry", with_inferred_srid()),
        keys,
    )
    areas_match = (
        f"abs(try_divide({area_sql('drawn')}, {area_sql('mended')}) - 1) < 1e-9"
    )
    return (
        repaired.withColumn("drawn", to_plane())
        .withColumn(
            "was_mended", expr(f"IF(verdict = 'ok', {areas_match}, false) IS NOT TRUE")
        )
        .withColumn("geometry", expr("IF(was_mended, mended, geometry)"))
        .select(*features.columns, "was_mended")
    )


def _extract_input_edges(shapes: DataFrame) -> DataFrame:
    """Close the rings and return their edges oriented upward, each with a unique ID and its outline's cell size."""
    valid_vertices = expr(
        f"filter(ring, vertex -> abs(vertex[0]) < {MAX_COORDINATE} AND abs(vertex[1]) < {MAX_COORDINATE})"
    )
    rings = (
        explode_rings(
            shapes.select("outline", to_plane().alias("geometry")), ["outline"]
        )
        .withColumn("ring", evaluate_once(valid_vertices))
        .filter("size(ring) > 2")
        .withColumn("ring", expr("array_append(ring, ring[0])"))
    )
    cell_sizes = (
        f"{_strip_size('y')} AS band_height",
        f"{_strip_size('x')} AS column_width",
    )
    edges = orient_edges_upward(explode_edges(rings, _RING_KEYS)).selectExpr(
        *_RING_KEYS, *ENDPOINT_COLUMNS, *cell_sizes
    )
    return edges.withColumn("edge", monotonically_increasing_id())


def _strip_size(axis: str) -> str:
    outline_window = "OVER (PARTITION BY outline)"
    return strip_size_sql(
        f"sum(abs({axis}2 - {axis}1)) {outline_window}", f"count(*) {outline_window}"
    )


def _find_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct vertices and edge intersections as ``x`` and ``y``."""
    other_edge = ("px", "py", "qx", "qy")
    cells = explode_to_cells(edges)
    edge_pairs = cells.join(
        cells.select(*_CELL_KEYS, *ENDPOINT_COLUMNS)
        .toDF(*_CELL_KEYS, *other_edge)
        .hint("merge"),
        _CELL_KEYS,
    )
    start_orientation = orientation_sql(other_edge, "x1", "y1")
    end_orientation = orientation_sql(other_edge, "x2", "y2")
    intersections = (
        edge_pairs.filter(
            f"(y1 < py OR (y1 = py AND x1 < px)) AND {edges_cross_sql(ENDPOINT_COLUMNS, other_edge, EPSILON)}"
        )
        .withColumn(
            "along",
            expr(f"{start_orientation} / ({start_orientation} - {end_orientation})"),
        )
        .selectExpr(
            *_GRID_COLUMNS,
            "x1 + along * (x2 - x1) AS x",
            "y1 + along * (y2 - y1) AS y",
            "true AS is_crossing",
        )
    )
    vertices = edges.selectExpr(
        *_GRID_COLUMNS, "stack(2, x1, y1, x2, y2) AS (x, y)", "false AS is_crossing"
    )
    return (
        vertices.union(intersections)
        .groupBy(*_GRID_COLUMNS, "x", "y")
        .agg(expr("min(is_crossing) AS is_crossing"))
    )


def _merged(nodes: DataFrame) -> DataFrame:
    """Snap each node to a canonical node within rounding tolerance, added as ``place``."""
    neighbors = nodes.selectExpr("outline", "struct(is_crossing, x, y) AS other")
    for axis in "xy":
        first_cell, last_cell = (
            f"floor((other.{axis} {sign} 2 * {EPSILON}) * {_SNAP_UNITS_PER_FOOT})"
            for sign in "-+"
        )
        neighbors = neighbors.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS spot_{axis}"
        )
    return (
        nodes.selectExpr(
            "*",
            *(
                f"floor({axis} * {_SNAP_UNITS_PER_FOOT}) AS spot_{axis}"
                for axis in "xy"
            ),
        )
        .join(neighbors.hint("merge"), ["outline", "spot_x", "spot_y"])
        .filter(f"greatest(abs(other.x - x), abs(other.y - y)) <= 2 * {EPSILON}")
        .groupBy(*_GRID_COLUMNS, "spot_x", "spot_y", "x", "y")
        .agg(F.min("other").alias("place"))
    )


def _split_edges_at_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split edges into upward segments between nodes. Endpoints always sort first and last, so rings stay closed."""
    node_cells = nodes.selectExpr(
        "outline",
        "floor(y / band_height) AS band",
        "floor(x / column_width) AS column_no",
        "x",
        "y",
        "place",
    )
    edge_fraction = "try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1), (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
    is_collinear = f"abs({orientation_sql(ENDPOINT_COLUMNS, 'x', 'y')}) <= {margin_sql(ENDPOINT_COLUMNS, EPSILON)}"
    sort_key = f"""CASE WHEN x = x1 AND y = y1 THEN -1 WHEN x = x2 AND y = y2 THEN 2
                     WHEN {is_collinear} AND {edge_fraction} BETWEEN 0 AND 1 THEN {edge_fraction} END"""
    paths = (
        explode_to_cells(edges, f"2 * {EPSILON}")
        .join(node_cells.hint("merge"), _CELL_KEYS)
        .withColumn("along", expr(sort_key))
        .filter("along IS NOT NULL")
        .groupBy(*_RING_KEYS, *_GRID_COLUMNS[1:], "edge")
        .agg(
            expr(
                "sort_array(collect_list(struct(along, array(place.x, place.y) AS point))).point AS ring"
            )
        )
    )
    return orient_edges_upward(
        explode_edges(paths, [*_RING_KEYS, *_GRID_COLUMNS[1:]])
    ).drop("way")


def _find_border_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges with the region on exactly one side, oriented with the region on their left.

    Ray crossings west of the ray's cell are not enumerated. Their count has the same parity as the crossings
    of the band's lower boundary up to that cell, plus the edges that enter the cell from vertices between
    that boundary and the ray.
    """
    cell_keys = ["outline", "band", "place"]
    cell_rank = (
        "dense_rank() OVER (PARTITION BY outline, band ORDER BY column_no) AS place"
    )
    cells = materialize(explode_to_cells(edges).selectExpr("*", cell_rank))
    rays = (
        cells.selectExpr("*", *_MIDPOINT_EXPRS)
        .filter("band = floor(y / band_height) AND column_no = floor(x / column_width)")
        .select(*cell_keys, "x", "y", array(*ENDPOINT_COLUMNS).alias("probe"))
        .distinct()
    )
    is_probe = f"probe = array({', '.join(ENDPOINT_COLUMNS)})"
    cell_entry_terms = (
        f"int(floor({y} / band_height) = band AND floor({x} / column_width) < column_no AND {y} <= y)"
        for x, y in (ENDPOINT_COLUMNS[:2], ENDPOINT_COLUMNS[2:])
    )
    n_crossings = f"IF(x1 IS NULL, 1, int(NOT {is_probe} AND {_CROSSES_RAY}) + {' + '.join(cell_entry_terms)})"
    return (
        rays.join(
            cells.unionByName(
                _find_enclosing_rings(cells), allowMissingColumns=True
            ).hint("merge"),
            cell_keys,
        )
        .groupBy(*cell_keys, "probe", "polygon_no", "ring_no")
        .agg(
            expr(f"sum({n_crossings}) % 2 = 1 AS on_left"),
            expr(f"count_if({is_probe}) % 2 = 1 AS runs_here"),
        )
        .withColumn("on_right", expr("on_left != runs_here"))
        .groupBy(*cell_keys, "probe", "polygon_no")
        # A side is inside a polygon if the shell (ring 1) is the only ring that encloses it.
        .agg(
            *(
                expr(f"max(IF({side}, ring_no, 0)) = 1 AS {side}")
                for side in _SIDE_COLUMNS
            )
        )
        .groupBy(*cell_keys, "probe")
        .agg(*(bool_or(side).alias(side) for side in _SIDE_COLUMNS))
        .filter("on_left != on_right")
        .selectExpr(
            "outline",
            "on_left",
            *(
                f"probe[{position}] AS {column}"
                for position, column in enumerate(ENDPOINT_COLUMNS)
            ),
        )
        .selectExpr(
            "outline",
            *orient_edge_sql("on_left"),
            "monotonically_increasing_id() AS edge",
        )
    )


def _find_enclosing_rings(cells: DataFrame) -> DataFrame:
    """Pair each ring with the cells (``place``) that it encloses at the band's lower boundary.

    A cell is enclosed if the ring crosses that boundary an odd number of times west of the cell.
    """
    crossing_window = (
        f"OVER (PARTITION BY band, {', '.join(_RING_KEYS)} ORDER BY place)"
    )
    return (
        cells.filter(
            "column_no = last_column AND floor(y1 / band_height) < band AND floor(y2 / band_height) >= band"
        )
        .selectExpr(
            "*",
            f"row_number() {crossing_window} % 2 = 1 AS enters",
            f"lead(place) {crossing_window} AS exit",
        )
        .filter("enters AND exit > place")
        .selectExpr(*_RING_KEYS, "band", "explode(sequence(place + 1, exit)) AS place")
    )


def _materialize_closed_border(
    border: DataFrame, shapes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize the border, raising ``InputError`` if it has dangling endpoints."""
    endpoint_checksum = "bit_xor(xxhash64(outline, x1, y1) ^ xxhash64(outline, x2, y2))"
    border, metrics = materialize_and_measure(border, loose_ends=endpoint_checksum)
    if metrics["loose_ends"]:
        unclosed = (
            border.groupBy("outline")
            .agg(expr(f"{endpoint_checksum} AS loose_ends"))
            .filter("loose_ends != 0")
        )
        key_values = shapes.join(unclosed, "outline").select(*keys).first().asDict()
        raise InputError(f"the outline of {key_values} has detail too fine to mend")
    return border


def _label_border_components(border: DataFrame) -> DataFrame:
    """Label each edge with the component (``piece``) it bounds. Always turning left keeps a walk on one component."""
    walks = connected_components(
        with_next_edge(border, "outline", LEFT).select("edge", "following")
    )
    signed_area = (
        "sum((x1 + x2) * (y2 - y1)) OVER (PARTITION BY outline, walk) / 2 AS area"
    )
    walk_edges = border.join(walks.toDF("edge", "walk"), "edge").selectExpr(
        "*", f"{_strip_size('y')} AS band_height"
    )
    edges = materialize(walk_edges.selectExpr("*", signed_area))
    rays = orient_edges_upward(edges.filter("area < 0 AND edge = walk")).selectExpr(
        "*", *_MIDPOINT_EXPRS
    )
    hole_keys = ("outline", "band", "hole")
    hole_parents = (
        rays.selectExpr(
            "outline", "floor(y / band_height) AS band", "walk AS hole", "x", "y"
        )
        .join(
            explode_to_bands(orient_edges_upward(edges.filter("area > 0"))).hint(
                "merge"
            ),
            ["outline", "band"],
        )
        .filter(_CROSSES_RAY)
        .groupBy(*hole_keys, "walk", "area")
        .count()
        .filter("count % 2 = 1")
        .groupBy(*hole_keys)
        .agg(expr("min_by(walk, area) AS home"))
    )
    edges_with_parent = edges.join(
        hole_parents.selectExpr("hole AS walk", "home"), "walk", "left"
    )
    return edges_with_parent.withColumn("piece", coalesce("home", "walk"))
