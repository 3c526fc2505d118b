"""NumPy helpers for polygon rings, used by the few steps that process Arrow batches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# A list of polygons, each a list of rings, each an array of shape (n_vertices, 2).
Polygons = list[list[np.ndarray]]


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a closed ring, positive for counter-clockwise winding."""
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def to_list_array(
    values: pa.Array, sizes: Sequence[int], null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def polygons_to_arrow(shapes: Sequence[Polygons | None]) -> pa.ListArray:
    """Build an Arrow ``polygons`` column without creating a Python object per vertex."""
    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    points = np.concatenate(rings) if rings else np.empty((0, 2))
    column = to_list_array(pa.array(points.ravel()), np.full(len(points), 2))
    column = to_list_array(column, [len(ring) for ring in rings])
    column = to_list_array(column, [len(polygon) for polygon in polygons])
    null_mask = pa.array([shape is None for shape in shapes], pa.bool_())
    return to_list_array(column, [len(shape or ()) for shape in shapes], null_mask)
