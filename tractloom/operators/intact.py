"""Detect outlines that are definitely valid, so that geometry repair only has to normalize their rings.

An outline is *intact* if its rings are closed, no edges cross, no vertex is near an edge other than its two
incident edges, each hole lies in its shell and in no other ring, and no shell lies in any ring. All pairs of edges
are compared, which avoids a shuffle but suits only small outlines. Larger ones are never considered intact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tractloom.functions.geometry import ring_area_sql
from tractloom.operators.outlines import MAX_COORDINATE

_MAX_VERTICES = 1024
# In feet; well above the rounding tolerance within which repair snaps a vertex or splits an edge.
_CLEARANCE = 1e-3


def is_intact(polygons: str) -> Column:
    """Return whether the projected polygons are intact; never null."""
    rings = f"flatten({polygons})"
    is_valid_vertex = f"size(v) = 2 AND abs(get(v, 0)) < {MAX_COORDINATE} AND abs(get(v, 1)) < {MAX_COORDINATE}"
    well_formed = f"""size(flatten({rings})) <= {_MAX_VERTICES}
        AND forall({polygons}, polygon -> size(polygon) > 0)
        AND forall({rings}, ring -> size(ring) > 3 AND get(ring, 0) = get(ring, size(ring) - 1))
        AND forall(flatten({rings}), v -> {is_valid_vertex})"""
    return arrow_udf(_are_intact, "boolean")(
        expr(f"IF({well_formed}, flatten(flatten({rings})), array())"),
        expr(f"transform({rings}, ring -> size(ring))"),
        expr(f"transform({polygons}, polygon -> size(polygon))"),
    )


def normalize_polygons_sql(polygons: str) -> str:
    """Return SQL that gives intact polygons the orientation, start vertices and order used by ``assemble_polygons``."""
    oriented_rings = f"""transform(polygon, (drawn, place) -> transform(
        IF(({ring_area_sql('drawn')} > 0) = (place = 0), drawn, reverse(drawn)), v -> array(v[0] + 0D, v[1] + 0D)))"""
    min_vertex_pos = "int(array_position(turned, array_min(turned)))"
    rings = f"""transform({oriented_rings}, turned ->
        concat(slice(turned, {min_vertex_pos}, size(turned)), slice(turned, 2, {min_vertex_pos} - 1)))"""
    by_area = f"sort_array(transform({rings}, ring -> named_struct('key', -{ring_area_sql('ring')}, 'ring', ring)))"
    return f"sort_array(transform({polygons}, polygon -> transform({by_area}, one -> one.ring)))"


def _are_intact(
    coordinates: pa.Array, ring_sizes: pa.Array, ring_counts: pa.Array
) -> pa.Array:
    outlines = zip(coordinates, ring_sizes, ring_counts)
    results = [
        len(row[0]) > 0 and _is_intact(*(field.values.to_numpy() for field in row))
        for row in outlines
    ]
    return pa.array(results, pa.bool_())


def _is_intact(
    coordinates: np.ndarray, ring_sizes: np.ndarray, ring_counts: np.ndarray
) -> bool:
    starts = np.delete(
        coordinates[::2] + 1j * coordinates[1::2], np.cumsum(ring_sizes) - 1
    )
    ring_ends = np.cumsum(ring_sizes - 1)
    ring_starts = ring_ends - (ring_sizes - 1)
    next_index = np.arange(1, len(starts) + 1)
    next_index[ring_ends - 1] = ring_starts
    ends = starts[next_index]
    lengths = np.abs(ends - starts)
    if lengths.min() < _CLEARANCE:
        return False

    # One row per vertex, one column per edge: the offset along the edge (real) and to its left (imaginary).
    offsets = (starts[:, None] - starts) * np.conj((ends - starts) / lengths)
    is_near = (
        (np.abs(offsets.imag) < _CLEARANCE)
        & (offsets.real > -_CLEARANCE)
        & (offsets.real < lengths + _CLEARANCE)
    )
    is_left = offsets.imag > 0
    straddles = (is_left != is_left[next_index]) & ~is_near & ~is_near[next_index]
    if np.count_nonzero(is_near) != 2 * len(starts) or (straddles & straddles.T).any():
        return False

    ray_y = starts.imag[ring_starts, None]
    crossings = ((starts.imag <= ray_y) != (ends.imag <= ray_y)) & (
        is_left[ring_starts] == (ends.imag < starts.imag)
    )
    is_inside = np.logical_xor.reduceat(crossings, ring_starts, axis=1)
    shell_indices = np.repeat(np.cumsum(ring_counts) - ring_counts, ring_counts)
    identity = np.eye(len(ring_starts), dtype=bool)
    return np.array_equal(is_inside | identity, identity[shell_indices] | identity)
