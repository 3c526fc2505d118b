"""Ring simplification within a distance tolerance (Douglas and Peucker, 1973)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tractloom.operators.rings import to_list_array

_MIN_VERTICES = 4


def simplify_polygons(df: DataFrame, tolerance: float) -> DataFrame:
    """Simplify the ``polygons`` column and add ``kept``, the original zero-based indices of retained vertices.

    Every dropped vertex lies within ``tolerance`` of the segment that replaces it. Each ring retains
    its endpoints and at least four vertices. Rings are simplified independently, so shared borders
    may diverge; see ``shared_borders`` for adjacent outlines.
    """

    @arrow_udf("array<array<array<int>>>")
    def find_retained_indices(shapes: pa.Array) -> pa.Array:
        polygons = shapes.flatten()
        rings = polygons.flatten()
        points = rings.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        indices = to_list_array(
            _simplify_rings(points, _sizes(rings), tolerance, _MIN_VERTICES),
            _sizes(polygons),
        )
        return to_list_array(indices, _sizes(shapes), shapes.is_null())

    simplified_sql = """zip_with(polygons, kept, (polygon, by_ring) ->
        zip_with(polygon, by_ring, (ring, positions) -> transform(positions, i -> ring[i])))"""
    return df.withColumn("kept", find_retained_indices("polygons")).withColumn(
        "polygons", expr(simplified_sql)
    )


def retained_vertex_indices(
    chain: Column, tolerance: float, min_vertices: Column
) -> Column:
    """Return the zero-based indices of the vertices retained when simplifying ``chain``.

    Both endpoints are retained, and at least ``min_vertices`` in total if the chain has that many.
    """

    @arrow_udf("array<int>")
    def find_retained_indices(chains: pa.Array, min_counts: pa.Array) -> pa.Array:
        points = chains.flatten().flatten().to_numpy().reshape(-1, 2)
        return _simplify_rings(points, _sizes(chains), tolerance, min_counts.to_numpy())

    return find_retained_indices(chain, min_vertices)


def _sizes(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _simplify_rings(
    points: np.ndarray,
    sizes: np.ndarray,
    tolerance: float,
    min_vertices: np.ndarray | int,
) -> pa.Array:
    """Run vectorized Douglas-Peucker on a batch of rings and return the retained indices per ring."""
    ring_ids = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.cumsum(sizes) - sizes
    first = offsets[sizes > 0]
    last = (offsets + sizes - 1)[sizes > 0]
    is_retained = np.zeros(len(points), bool)
    is_retained[first] = is_retained[last] = True
    n_retained = np.full(len(sizes), 2)
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        farthest, distance = _farthest_inner_vertex(points, first, last)
        span_ring_ids = ring_ids[first]
        max_distance_by_ring = np.zeros(len(sizes))
        np.maximum.at(max_distance_by_ring, span_ring_ids, distance)
        force_split = (n_retained < min_vertices)[span_ring_ids] & (
            distance == max_distance_by_ring[span_ring_ids]
        )
        split_mask = (distance > tolerance) | force_split
        is_retained[farthest[split_mask]] = True
        np.add.at(n_retained, span_ring_ids[split_mask], 1)
        first = np.r_[first[split_mask], farthest[split_mask]]
        last = np.r_[farthest[split_mask], last[split_mask]]
    retained = np.flatnonzero(is_retained)
    local_indices = pa.array(retained - offsets[ring_ids[retained]], pa.int32())
    return to_list_array(
        local_indices, np.bincount(ring_ids[retained], minlength=len(sizes))
    )


def _farthest_inner_vertex(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the interior vertex farthest from each span's chord."""
    n_inner = last - first - 1
    offsets = np.cumsum(n_inner) - n_inner
    span_ids = np.repeat(np.arange(len(first)), n_inner)
    inner_indices = np.arange(len(span_ids)) - offsets[span_ids] + first[span_ids] + 1
    chord = (points[last] - points[first])[span_ids]
    to_vertex = points[inner_indices] - points[first][span_ids]
    squared_length = (chord * chord).sum(axis=1)
    projection = (to_vertex * chord).sum(axis=1) / np.where(
        squared_length > 0, squared_length, 1
    )
    distance = np.hypot(*(to_vertex - chord * projection.clip(0, 1)[:, None]).T)
    max_distance = np.maximum.reduceat(distance, offsets)
    return (
        np.maximum.reduceat(
            np.where(distance == max_distance[span_ids], inner_indices, 0), offsets
        ),
        max_distance,
    )
