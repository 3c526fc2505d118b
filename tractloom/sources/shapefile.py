"""Decode a polygon layer according to the ESRI Shapefile Technical Description (1998)."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from tractloom.operators.rings import Polygons, signed_area

_FILE_CODE = 9994
HEADER_BYTES = 100
_NULL_SHAPE = 0
# Polygon, PolygonZ and PolygonM records all start with the same XY coordinate layout.
_POLYGON_SHAPES = (5, 15, 25)


def read_declared_length(header: bytes, file_size: int, suffix: str) -> int:
    """Return the byte length declared in a ``.shp`` or ``.shx`` header, validated against the file size."""
    file_code, length_in_words = struct.unpack_from(">i20xi", header)
    if file_code != _FILE_CODE or not HEADER_BYTES <= 2 * length_in_words <= file_size:
        raise ValueError(f"the {suffix} header is wrong or the file is cut off")
    return 2 * length_in_words


def read_shapes(shp: bytes) -> list[Polygons | None]:
    """Decode the polygons of each ``.shp`` record, using None for null shapes.

    Raises ``ValueError`` or ``struct.error`` if the file is corrupt.
    """
    file_end = read_declared_length(shp, len(shp), ".shp")
    shapes = []
    offset = HEADER_BYTES
    content = memoryview(shp)
    while offset < file_end:
        start = offset + 8
        offset = start + 2 * struct.unpack_from(">I", shp, start - 4)[0]
        if offset > file_end:
            raise ValueError("a .shp record is cut off")
        shapes.append(read_shape(content[start:offset]))
    return shapes


def read_shape(record: memoryview) -> Polygons | None:
    """Decode the polygons of one record. ``record`` excludes the 8-byte header (record number and length)."""
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"shape type {shape_type} is not a polygon")
    n_rings, n_points = struct.unpack_from("<II", record, 36)
    ring_starts = struct.unpack_from(f"<{n_rings}I", record, 44)
    points = np.frombuffer(record, "<f8", 2 * n_points, 44 + 4 * n_rings).reshape(-1, 2)
    rings = [
        points[start:end]
        for start, end in zip(ring_starts, (*ring_starts[1:], n_points))
    ]
    if any(len(ring) < 4 for ring in rings):
        raise ValueError("a ring has fewer than four points")
    return [rings] if len(rings) == 1 else _group_rings_into_polygons(rings)


def _group_rings_into_polygons(rings: list[np.ndarray]) -> Polygons:
    """Treat clockwise rings as shells and assign each remaining ring to its smallest enclosing shell."""
    areas = [signed_area(ring) for ring in rings]
    polygons = {i: [ring] for i, ring in enumerate(rings) if areas[i] < 0}
    shells_by_area = sorted(polygons, key=lambda i: -areas[i])
    for i, ring in enumerate(rings):
        if areas[i] >= 0:
            enclosing_shells = (
                s
                for s in shells_by_area
                if -areas[s] > areas[i] and _encloses(rings[s], ring)
            )
            # Treat a hole with no enclosing shell as a shell with the wrong winding order.
            polygons.setdefault(next(enclosing_shells, i), []).append(ring)
    return [polygons[i] for i in sorted(polygons)]


def _encloses(shell: np.ndarray, hole: np.ndarray) -> bool:
    """Run a point-in-polygon test on the hole's first vertex off the shell's boundary, as the rings may touch."""
    for vertex in hole:
        (x1, y1), (x2, y2) = (shell[:-1] - vertex).T, (shell[1:] - vertex).T
        cross_product = x1 * y2 - x2 * y1
        if not np.any((cross_product == 0) & (x1 * x2 + y1 * y2 <= 0)):
            return bool(
                np.count_nonzero(
                    ((y1 > 0) != (y2 > 0)) & ((cross_product > 0) == (y2 > y1))
                )
                % 2
            )
    return True


@dataclass(frozen=True)
class AttributeLayout:
    """Byte layout of the fixed-width records in a ``.dbf`` and of the fields within each record."""

    n_records: int
    first: int
    record_size: int
    spans: dict[str, tuple[int, int]]

    @classmethod
    def of(cls, header: bytes, file_size: int) -> AttributeLayout:
        """Parse a ``.dbf`` header. Raises ``ValueError`` or ``struct.error`` if the file is corrupt."""
        n_records, header_size, record_size = struct.unpack_from("<4xIHH", header)
        spans, field_offset = {}, 1
        for descriptor_offset in range(32, header_size - 32, 32):
            name, width = struct.unpack_from("<11s5xB", header, descriptor_offset)
            if name.startswith(b"\r"):
                break
            spans.setdefault(
                name.partition(b"\0")[0].decode("latin-1"),
                (field_offset, field_offset + width),
            )
            field_offset += width
        if (
            field_offset > record_size
            or header_size + n_records * record_size > file_size
        ):
            raise ValueError("the .dbf header is wrong or the file is cut off")
        return cls(n_records, header_size, record_size, spans)

    def texts(
        self, content: bytes, offsets: Iterable[int], name: str, encoding: str
    ) -> list[str | None]:
        """Decode one field from the records at the given byte offsets. Blank or missing fields become None."""
        start, stop = self.spans.get(name, (0, 0))
        return [
            content[offset + start : offset + stop].strip(b" \0").decode(encoding)
            or None
            for offset in offsets
        ]


def read_attributes(
    dbf: bytes, field_names: Sequence[str], encoding: str = "utf-8"
) -> list[list[str | None]]:
    """Decode a whole ``.dbf`` into one list of strings per requested field.

    Raises ``ValueError`` or ``struct.error`` if the file is corrupt.
    """
    layout = AttributeLayout.of(dbf, len(dbf))
    offsets = range(
        layout.first,
        layout.first + layout.n_records * layout.record_size,
        layout.record_size,
    )
    return [layout.texts(dbf, offsets, name, encoding) for name in field_names]
