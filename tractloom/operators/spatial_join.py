"""Spatial joins on containment and overlap, built from equi-joins and aggregations.

Each join has two steps.

1. **Join bounding boxes on a grid.** Each outline is indexed at the grid level whose cells are about
   its size, so it covers at most nine cells. The probe side is replicated to each level in use.
2. **Compare edges within bands.** Both outlines are split into chains of a few edges, and chains are
   joined only within the horizontal bands they intersect. Intersection area and border crossings are
   aggregated over the resulting edge pairs.

No row ever holds two complete outlines. Probe rows are first counted per cell; a cell that exceeds the
per-task threshold is salted according to its count, as are the bands of the outlines in it. A side is
broadcast only if its box or vertex count, multiplied by its salt count, is small. In every result,
``a_id`` and ``b_id`` are the left and right ``outline_id``.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tractloom.operators.outlines import (
    BBOX_COLUMNS,
    EPSILON,
    BoundingBoxes,
    Outlines,
    orient_edges_upward,
)
from tractloom.operators.skew import broadcast_or_shuffle
from tractloom.parallel import task_count

_EDGES_PER_CHAIN = 16
# Minimum probe rows for a cell to be worth salting, and the maximum number of salts per cell.
_SMALLEST_SHARE = 1000
_MAX_SALTS = 4096
_MAX_CELLS_PER_BOX = 9
_CENTRE = ("(xmin + xmax) / 2", "(ymin + ymax) / 2") * 2
_IS_BBOX_WITHIN = f"""a.xmin >= b.xmin - {EPSILON} AND a.xmax <= b.xmax + {EPSILON}
    AND a.ymin >= b.ymin - {EPSILON} AND a.ymax <= b.ymax + {EPSILON}"""
_PAIR_COLUMNS = (
    "a.outline_id AS a_id",
    "b.outline_id AS b_id",
    "a.area AS a_area",
    "b.area AS b_area",
    "(a.xmax - a.xmin) + (a.ymax - a.ymin) AS a_span",
    "a.xmin AS a_xmin",
    "b.ymin AS b_ymin",
    "b.ymax AS b_ymax",
    "b.band_height",
    "b.band_salts",
)


def within_pairs(inner: Outlines, outer: Outlines) -> DataFrame:
    """Return the ``(a_id, b_id)`` pairs where an inner outline lies entirely within an outer outline.

    Shared borders and equal shapes count as within. An outline is within another if their
    intersection covers its whole area and the borders never cross; the second check catches
    protrusions too small to have a measurable area.
    """
    grid = _SaltedGrid.of(inner.present, inner.n_rows, _CENTRE, outer.banded_for(inner))
    pairs = grid.meet("a", "b").filter(_IS_BBOX_WITHIN).selectExpr(*_PAIR_COLUMNS)
    if inner is outer:
        pairs = pairs.filter("a_id != b_id")
    within = (
        _compare_edges(pairs, inner, _banded_chains(grid, outer))
        .filter(
            f"NOT borders_cross AND a_area - overlap <= least({EPSILON} * a_span, a_area / 2)"
        )
        .select("a_id", "b_id")
    )
    if inner is outer:
        return within.union(
            inner.present.selectExpr("outline_id AS a_id", "outline_id AS b_id")
        )
    return within


def bbox_within_pairs(inner: BoundingBoxes, outer: BoundingBoxes) -> DataFrame:
    """Return candidate ``(a_id, b_id)`` pairs for ``within_pairs``, based on bounding box containment."""
    grid = _SaltedGrid.of(inner.present, inner.n_rows, _CENTRE, outer)
    return grid.meet("a", "b").filter(_IS_BBOX_WITHIN).selectExpr(*_PAIR_COLUMNS[:2])


def overlap_pairs(left: Outlines, right: Outlines) -> DataFrame:
    """Return ``(a_id, b_id, a_area, b_area, overlap)`` for pairs with a positive intersection area."""
    right = right.banded_for(left)
    # Match each pair only at the grid level of its larger outline to avoid duplicates.
    right_grid = _SaltedGrid.of(
        left.present, left.n_rows, BBOX_COLUMNS, right, "cell_level >= level"
    )
    left_grid = _SaltedGrid.of(
        right_grid.hosts, right.n_rows, BBOX_COLUMNS, left, "cell_level > level"
    )
    pairs = (
        right_grid.meet("a", "b")
        .selectExpr(*_PAIR_COLUMNS)
        .union(left_grid.meet("b", "a").selectExpr(*_PAIR_COLUMNS))
    )
    return _intersection_areas(pairs, left, _banded_chains(right_grid, right))


def self_overlap_pairs(outlines: Outlines, same: str) -> DataFrame:
    """Self-join like ``overlap_pairs``, returning each pair with equal values in column ``same`` once."""
    grid = _SaltedGrid.of(
        outlines.present, outlines.n_rows, BBOX_COLUMNS, outlines, "cell_level >= level"
    )
    pairs = grid.meet("a", "b").filter(
        f"a.{same} = b.{same} AND (a.level < b.level OR a.outline_id < b.outline_id)"
    )
    return _intersection_areas(
        pairs.selectExpr(*_PAIR_COLUMNS), outlines, _banded_chains(grid, outlines)
    )


def _intersection_areas(
    pairs: DataFrame, left: Outlines, right_chains: DataFrame
) -> DataFrame:
    """Compute the intersection area of each pair, allowing for floating-point error.

    Near-zero overlaps are dropped, and near-complete ones are snapped to the smaller outline's area.
    """
    smaller_area = "least(a_area, b_area)"
    overlap_sql = (
        f"IF(overlap >= {smaller_area} - {EPSILON} * a_span, {smaller_area}, overlap)"
    )
    overlapping = _compare_edges(pairs, left, right_chains).filter(
        f"overlap > {EPSILON} * a_span"
    )
    return overlapping.selectExpr(
        "a_id", "b_id", "a_area", "b_area", f"{overlap_sql} AS overlap"
    )


def covered_points(points: DataFrame, outlines: Outlines) -> DataFrame:
    """Return each point's columns with the ``b_id`` of every outline that covers it, border included.

    The rows of ``points`` must be distinct and have projected ``x`` and ``y`` coordinates.
    """
    probes = points.withColumn("digest", xxhash64(*points.columns))
    grid = _SaltedGrid.of(probes, points.count(), ("x", "y") * 2, outlines)
    candidates = grid.meet("a", "b").selectExpr(
        *(f"a.{column}" for column in points.columns),
        "b.outline_id AS b_id",
        "floor(a.y / b.band_height) AS band",
        "pmod(a.digest, b.band_salts) AS salt",
    )
    point_chains = candidates.join(
        _banded_chains(grid, outlines), ["b_id", "band", "salt"]
    ).filter("y BETWEEN b_low AND b_high AND b_left <= x")
    return (
        _explode_chain_edges(point_chains, matters_from=f"x - {EPSILON}")
        .filter(f"y BETWEEN y1 - {EPSILON} AND y2 + {EPSILON}")
        .groupBy(*points.columns, "b_id")
        .agg(expr(f"{covers_point_sql(EPSILON)} AS covered"))
        .filter("covered")
        .drop("covered")
    )


def orientation_sql(edge: tuple[str, str, str, str], x: str, y: str) -> str:
    """Return SQL that is positive for a point left of the edge, negative right of it, and 0 if collinear."""
    x1, y1, x2, y2 = edge
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def margin_sql(edge: tuple[str, str, str, str], tolerance: str) -> str:
    x1, y1, x2, y2 = edge
    return f"{tolerance} * (abs({x2} - {x1}) + abs({y2} - {y1}))"


def covers_point_sql(tolerance: str) -> str:
    """Return a SQL aggregate for a point-in-polygon test of ``(x, y)``, border included.

    Uses ray casting over the upward-oriented edges at the point's y coordinate.
    """
    edge = ("x1", "y1", "x2", "y2")
    orientation = orientation_sql(edge, "x", "y")
    on_edge = f"""abs({orientation}) <= {margin_sql(edge, tolerance)}
        AND x BETWEEN least(x1, x2) - {tolerance} AND greatest(x1, x2) + {tolerance}
        AND y BETWEEN y1 - {tolerance} AND y2 + {tolerance}"""
    return f"(count_if(y1 <= y AND y < y2 AND {orientation} < 0) % 2 = 1 OR count_if({on_edge}) > 0)"


def edges_cross_sql(
    first: tuple[str, str, str, str], second: tuple[str, str, str, str], tolerance: str
) -> str:
    """Return SQL that is true if two edges intersect at a single point interior to both."""
    conditions = []
    for edge, other in ((first, second), (second, first)):
        orientations = (
            f"{orientation_sql(edge, *other[:2])}, {orientation_sql(edge, *other[2:])}"
        )
        margin = margin_sql(edge, tolerance)
        conditions.append(
            f"least({orientations}) < -{margin} AND greatest({orientations}) > {margin}"
        )
    return " AND ".join(conditions)


@dataclass(frozen=True)
class _SaltedGrid:
    """Inputs to a salted grid join.

    ``visiting`` (the probe side) and ``hosting`` (the indexed side) are keyed by cell and salt.
    ``hosts`` holds the indexed outlines with their band salt counts, bounded by ``most_salts``.
    """

    visiting: DataFrame
    hosting: DataFrame
    hosts: DataFrame
    most_salts: int

    @classmethod
    def of(
        cls,
        probes: DataFrame,
        n_probes: int,
        bbox: tuple[str, ...],
        outlines: BoundingBoxes,
        level_filter: str = "true",
    ) -> _SaltedGrid:
        """Build the grid, salting probes by ``digest`` so that even rows at the same location are distributed."""
        levels = ", ".join(map(str, outlines.level_counts or [0]))
        bounds = (f"{bound} AS reach_{name}" for bound, name in zip(bbox, BBOX_COLUMNS))
        probe_levels = probes.selectExpr(
            "*", *bounds, f"explode(array({levels})) AS cell_level"
        ).filter(level_filter)
        probe_cells = _explode_boxes_to_cells(probe_levels, "reach_")
        hot_cells = _find_hot_cells(probe_cells, n_probes)

        def salt_count_sql(level: str, x: str, y: str) -> str:
            cases = (
                f"IF(xxhash64({level}, {x}, {y}) IN ({cells}), {n_salts}, 0)"
                for n_salts, cells in hot_cells.items()
            )
            return " + ".join(cases) or "0"

        def axis_sum_sql(axis: str, term: str) -> str:
            first, last = (
                f"floor({axis}{end} / shiftleft(1L, 2 * level))"
                for end in ("min", "max")
            )
            return f"aggregate(sequence({first}, {last}), 0, (sum_{axis}, at_{axis}) -> sum_{axis} + {term})"

        band_salts = (
            f"greatest({axis_sum_sql('x', axis_sum_sql('y', salt_count_sql('level', 'at_x', 'at_y')))}, 1)"
            if hot_cells
            else "1"
        )
        cell_salts = f"greatest({salt_count_sql('cell_level', 'cell_x', 'cell_y')}, 1)"
        indexed = outlines.present.selectExpr("*", f"{band_salts} AS band_salts")
        indexed_cells = _explode_boxes_to_cells(
            indexed.selectExpr("*", "level AS cell_level"), ""
        )
        replicated = indexed_cells.selectExpr(
            "*", f"explode(sequence(0, {cell_salts} - 1)) AS cell_salt"
        )
        max_salts = _MAX_CELLS_PER_BOX * max(hot_cells) if hot_cells else 1
        return cls(
            probe_cells.selectExpr(
                "*", f"int(pmod(digest, {cell_salts})) AS cell_salt"
            ),
            broadcast_or_shuffle(
                replicated, outlines.n_rows * max(_MAX_CELLS_PER_BOX, max_salts)
            ),
            indexed,
            max_salts,
        )

    def meet(self, probe_alias: str, index_alias: str) -> DataFrame:
        """Join the two sides on bounding box intersection under the given aliases, emitting each pair once."""
        conditions = [
            f"{probe_alias}.{key} = {index_alias}.{key}"
            for key in ("cell_level", "cell_x", "cell_y", "cell_salt")
        ]
        for axis in "xy":
            start = f"greatest({probe_alias}.reach_{axis}min, {index_alias}.{axis}min)"
            end = f"least({probe_alias}.reach_{axis}max, {index_alias}.{axis}max)"
            # Boxes may share several cells; deduplicate by matching only where their intersection starts.
            conditions.append(
                f"{start} <= {end} AND floor({start} / {index_alias}.cell_size) = {index_alias}.cell_{axis}"
            )
        return self.visiting.alias(probe_alias).join(
            self.hosting.alias(index_alias), expr(" AND ".join(conditions))
        )


def _find_hot_cells(probe_cells: DataFrame, n_probes: int) -> dict[int, str]:
    """Map each salt count (a power of two) to a SQL list of the hashes of the cells that need it.

    Each hot cell exceeds one task's share of the probe rows, so the result is small at any table size.
    """
    threshold = max(
        _SMALLEST_SHARE,
        n_probes // min(task_count(probe_cells.sparkSession), _MAX_SALTS),
    )
    if n_probes <= threshold:
        return {}
    cell_counts = probe_cells.groupBy(
        expr("xxhash64(cell_level, cell_x, cell_y)")
    ).count()
    hashes_by_salt_count = defaultdict(list)
    for cell_hash, n_rows in cell_counts.filter(f"count > {threshold}").collect():
        hashes_by_salt_count[1 << ((n_rows - 1) // threshold).bit_length()].append(
            f"{cell_hash}L"
        )
    return {
        n_salts: ", ".join(hashes) for n_salts, hashes in hashes_by_salt_count.items()
    }


def _explode_boxes_to_cells(boxes: DataFrame, prefix: str) -> DataFrame:
    cells = boxes.selectExpr("*", "double(shiftleft(1L, 2 * cell_level)) AS cell_size")
    for axis in "xy":
        first, last = (
            f"floor({prefix}{axis}{end} / cell_size)" for end in ("min", "max")
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
        )
    return cells


def _split_into_chains(
    outlines: DataFrame, side: str, *passthrough_cols: str
) -> DataFrame:
    """Split rings into short edge chains, with ``<side>_id`` and the arrays ``<side>_xs`` and ``<side>_ys``."""
    n_vertices = _EDGES_PER_CHAIN + 1
    chains_sql = f"""transform(sequence(1, size(xs) - 1, {_EDGES_PER_CHAIN}),
                         start -> struct(slice(xs, start, {n_vertices}), slice(ys, start, {n_vertices})))"""
    rings = outlines.selectExpr("outline_id", *passthrough_cols, "inline(rings)")
    return rings.selectExpr(
        f"outline_id AS {side}_id",
        f"inline({chains_sql}) AS ({side}_xs, {side}_ys)",
        *passthrough_cols,
    )


def _banded_chains(grid: _SaltedGrid, outlines: Outlines) -> DataFrame:
    """Return the right side's chains, replicated for each band they intersect and each salt.

    A band's height is the vertical extent of eight edges, so each salt has fewer rows than half the vertex count.
    """
    chains = (
        _split_into_chains(grid.hosts, "b", "band_height", "band_salts")
        .selectExpr(
            "*",
            f"array_min(b_xs) - {EPSILON} AS b_left",
            "array_max(b_xs) AS b_right",
            f"array_min(b_ys) - {EPSILON} AS b_low",
            f"array_max(b_ys) + {EPSILON} AS b_high",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(b_low / band_height), floor(b_high / band_height))) AS band",
        )
        .selectExpr(
            "* EXCEPT (band_height, band_salts)",
            "explode(sequence(0, band_salts - 1)) AS salt",
        )
    )
    return broadcast_or_shuffle(chains, outlines.n_vertices // 2 * grid.most_salts)


def _explode_chain_edges(joined_chains: DataFrame, matters_from: str) -> DataFrame:
    """Explode the right side's chains into upward-oriented edges.

    A chain entirely left of ``matters_from`` is collapsed to a single edge between its endpoints.
    This only changes the border outside the tested region, and avoids comparing geometries inside
    a zone with every edge of its detailed border.
    """
    return orient_edges_upward(
        joined_chains.selectExpr(
            "*", f"IF(b_right < {matters_from}, size(b_xs) - 1, 1) AS stride"
        )
        .selectExpr("*", "explode(sequence(stride, size(b_xs) - 1, stride)) AS j")
        .selectExpr(
            "*",
            "b_xs[j - stride] AS x1",
            "b_ys[j - stride] AS y1",
            "b_xs[j] AS x2",
            "b_ys[j] AS y2",
        )
    )


def _compare_edges(
    pairs: DataFrame, left: Outlines, right_chains: DataFrame
) -> DataFrame:
    """Compute the ``overlap`` area and ``borders_cross`` flag for each pair.

    On any horizontal scanline an outline is a set of intervals, opened by downward edges and closed
    by upward ones. The intersection length of two such sets is a signed sum of the gaps from each
    edge of one to the edges of the other on its left. Integrating over y turns each gap into a
    trapezoid or triangle. The sum is continuous in the vertex coordinates, so shared borders and
    touching corners need no special handling.
    """
    keys = ("a_id", "b_id", "a_area", "b_area", "a_span")
    left_chains = (
        pairs.join(
            broadcast_or_shuffle(
                _split_into_chains(left.present, "a"), left.n_vertices // 2
            ),
            "a_id",
        )
        .selectExpr(
            "*",
            "greatest(array_min(a_ys), b_ymin) AS a_low",
            "least(array_max(a_ys), b_ymax) AS a_high",
            "array_max(a_xs) AS a_right",
            "pmod(xxhash64(a_id), band_salts) AS salt",
        )
        .filter("a_low <= a_high")
        .selectExpr(
            "*",
            "explode(sequence(floor(a_low / band_height), floor(a_high / band_height))) AS band",
        )
    )
    # Chains may share several bands; deduplicate by matching only where their vertical overlap starts.
    chain_pairs = left_chains.join(right_chains, ["b_id", "band", "salt"]).filter(
        """band = floor(greatest(a_low, b_low) / band_height)
           AND b_low <= a_high AND b_high >= a_low AND b_left <= a_right"""
    )
    edge_pairs = (
        _explode_chain_edges(chain_pairs, matters_from="a_xmin")
        .filter("y1 <= a_high AND y2 >= a_low AND least(x1, x2) <= a_right")
        .selectExpr("*", "explode(sequence(1, size(a_xs) - 1)) AS i")
        .selectExpr(
            "*",
            "a_xs[i - 1] AS px",
            "a_ys[i - 1] AS py",
            "a_xs[i] AS qx",
            "a_ys[i] AS qy",
        )
        .selectExpr(
            "*",
            "greatest(least(py, qy), y1) AS low",
            "least(greatest(py, qy), y2) AS high",
        )
        .filter("low <= high")
    )
    gap_sql = "(px - x1) + try_divide({0} - py, qy - py) * (qx - px) - try_divide({0} - y1, y2 - y1) * (x2 - x1)"
    gaps = edge_pairs.selectExpr(
        "*",
        f"{gap_sql.format('low')} AS low_gap",
        f"{gap_sql.format('high')} AS high_gap",
    )
    max_gap = "greatest(low_gap, high_gap)"
    area_sql = f"""(high - low) / 2 * IF(low_gap * high_gap >= 0, greatest(low_gap + high_gap, 0),
                                       {max_gap} * {max_gap} / abs(low_gap - high_gap))"""
    crossing_sql = edges_cross_sql(
        ("x1", "y1", "x2", "y2"), ("px", "py", "qx", "qy"), EPSILON
    )
    return gaps.groupBy(*keys).agg(
        expr(f"sum(-signum(qy - py) * way * {area_sql}) AS overlap"),
        # An edge shared by two polygons of the same outline is crossed twice, which cancels out in the XOR.
        expr(
            f"bit_xor(IF({crossing_sql}, xxhash64(px + qx, py + qy, x1, y1, x2, y2), 0)) != 0 AS borders_cross"
        ),
    )
