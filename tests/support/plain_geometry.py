"""Slow reference geometry routines that use different algorithms from the library and mostly exact fractions."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise, product


def project(lon: float, lat: float) -> tuple[float, float]:
    flattening = 1 / 298.257222101
    e = math.sqrt(2 * flattening - flattening**2)

    def m(angle):
        return math.cos(angle) / math.sqrt(1 - (e * math.sin(angle)) ** 2)

    def t(angle):
        return math.tan(math.pi / 4 - angle / 2) / (
            (1 - e * math.sin(angle)) / (1 + e * math.sin(angle))
        ) ** (e / 2)

    parallel_1, parallel_2, origin_lat = map(
        math.radians, (41 + 2 / 60, 40 + 40 / 60, 40 + 10 / 60)
    )
    n = math.log(m(parallel_1) / m(parallel_2)) / math.log(
        t(parallel_1) / t(parallel_2)
    )
    k = 6378137 * m(parallel_1) / (n * t(parallel_1) ** n)
    radius = k * t(math.radians(lat)) ** n
    theta = n * math.radians(lon + 74)
    metres = 300000 + radius * math.sin(theta), k * t(
        origin_lat
    ) ** n - radius * math.cos(theta)
    return metres[0] * 3937 / 1200, metres[1] * 3937 / 1200


def ring_area(ring) -> Fraction:
    points = [(Fraction(x), Fraction(y)) for x, y in ring]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(points)) / 2


def crossing_x(edge_a, edge_b) -> Fraction | None:
    """Return the x coordinate where two edges cross at a single point interior to both, or None."""
    for axis in (0, 1):
        extent_a = sorted(p[axis] for p in edge_a)
        extent_b = sorted(p[axis] for p in edge_b)
        if extent_a[1] <= extent_b[0] or extent_b[1] <= extent_a[0]:
            return None
    (ax, ay), (bx, by), (cx, cy), (dx, dy) = (
        (Fraction(x), Fraction(y)) for x, y in (*edge_a, *edge_b)
    )
    determinant = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    if not determinant:
        return None
    s = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / determinant
    t = ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / determinant
    return ax + s * (bx - ax) if 0 < s < 1 and 0 < t < 1 else None


def segment_distance(point, start, end) -> float:
    p, a, b = (complex(*coords) for coords in (point, start, end))
    t = ((p - a) / (b - a)).real if a != b else 0
    return abs(p - a - min(max(t, 0), 1) * (b - a))


def _interior_intervals(edges, x: Fraction) -> list[tuple[Fraction, Fraction]]:
    """Return the y intervals where the vertical line at ``x`` is inside the shape bounded by ``edges``."""
    crossing_ys = sorted(
        Fraction(y1)
        + (Fraction(y2) - Fraction(y1))
        * (x - Fraction(x1))
        / (Fraction(x2) - Fraction(x1))
        for (x1, y1), (x2, y2) in edges
        if min(x1, x2) <= float(x) <= max(x1, x2) and (x1 > x) != (x2 > x)
    )
    return list(zip(crossing_ys[::2], crossing_ys[1::2]))


class Shape:
    def __init__(self, polygons):
        self.polygons = [
            [[tuple(point) for point in ring] for ring in polygon]
            for polygon in polygons
        ]
        self.edges = [
            edge
            for polygon in self.polygons
            for ring in polygon
            for edge in pairwise(ring)
        ]
        xs, ys = zip(*(start for start, _ in self.edges))
        self.low = (min(xs), min(ys))
        self.high = (max(xs), max(ys))

    @classmethod
    def in_plane(cls, geometry: dict | None) -> Shape | None:
        if not geometry or geometry["srid"] is None or not geometry["polygons"]:
            return None
        convert = (lambda x, y: (x, y)) if geometry["srid"] == 2263 else project
        return cls(
            [
                [[convert(*point) for point in ring] for ring in polygon]
                for polygon in geometry["polygons"]
            ]
        )

    @cached_property
    def area(self) -> Fraction:
        return sum(
            abs(ring_area(shell)) - sum(abs(ring_area(h)) for h in holes)
            for shell, *holes in self.polygons
        )

    def common_area(self, other: Shape) -> Fraction:
        """Return the intersection area, summed over crossing-free vertical strips measured at their midpoints."""
        low = list(map(max, self.low, other.low))
        high = list(map(min, self.high, other.high))
        if low[0] >= high[0] or low[1] >= high[1]:
            return Fraction(0)
        self_edges, other_edges = (
            [
                (a, b)
                for a, b in shape.edges
                if max(a[0], b[0]) >= low[0] and min(a[0], b[0]) <= high[0]
            ]
            for shape in (self, other)
        )
        strip_bounds = {
            Fraction(point[0])
            for edge in self_edges + other_edges
            for point in edge
            if low[0] <= point[0] <= high[0]
        }
        strip_bounds |= {
            crossing_x(*pair) for pair in product(self_edges, other_edges)
        } - {None}
        total = Fraction(0)
        for left, right in pairwise(sorted(strip_bounds)):
            for span_a, span_b in product(
                _interior_intervals(self_edges, (left + right) / 2),
                _interior_intervals(other_edges, (left + right) / 2),
            ):
                total += (right - left) * max(
                    0, min(span_a[1], span_b[1]) - max(span_a[0], span_b[0])
                )
        return total

    def is_within(self, other: Shape) -> bool:
        within_bbox = all(
            other.low[i] <= self.low[i] and self.high[i] <= other.high[i]
            for i in (0, 1)
        )
        return within_bbox and self.common_area(other) == self.area

    def covers(self, point) -> bool:
        if not all(self.low[i] <= point[i] <= self.high[i] for i in (0, 1)):
            return False
        inside = any(
            low <= point[1] <= high
            for low, high in _interior_intervals(self.edges, Fraction(point[0]))
        )
        return inside or any(
            segment_distance(point, *edge) < 1e-12 for edge in self.edges
        )

    def distance_to(self, point) -> float:
        return (
            0.0
            if self.covers(point)
            else min(segment_distance(point, *edge) for edge in self.edges)
        )


def find_neighbors(shapes: dict) -> dict:
    """Map each shape's key to the keys of the other shapes that share an edge with it."""
    keys_by_edge = defaultdict(set)
    for key, shape in shapes.items():
        for start, end in shape.edges if shape else ():
            if start != end:
                keys_by_edge[frozenset((start, end))].add(key)
    neighbors = {key: set() for key in shapes}
    for keys in keys_by_edge.values():
        for key in keys:
            neighbors[key] |= keys - {key}
    return neighbors


def find_connected_components(nodes, neighbors: dict) -> list[set]:
    """Return the connected components of ``nodes`` using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } & unvisited
            unvisited -= frontier
        components.append(component)
    return components


def measure_region(polygons) -> tuple[int, float, float]:
    """Return the component count, area and perimeter of arbitrary polygons using trapezoidal decomposition.

    Ring interiors follow the even-odd rule. A polygon covers the area inside its first ring and outside the rest.
    """
    edges = [
        ((p, r), sorted((Fraction(x), Fraction(y)) for x, y in endpoints))
        for p, polygon in enumerate(polygons)
        for r, ring in enumerate(polygon)
        for endpoints in pairwise([*ring, *ring[:1]])
    ]
    strip_bounds = {x for _, endpoints in edges for x, _ in endpoints}
    strip_bounds |= {
        crossing_x(edge_a, edge_b)
        for (_, edge_a), (_, edge_b) in combinations(edges, 2)
    } - {None}
    area = 0
    perimeter = 0.0
    neighbors = {}
    previous_trapezoids = []
    for left, right in pairwise(sorted(strip_bounds)):
        rings_by_segment, active_rings, boundaries = defaultdict(set), set(), []
        for ring, ((x1, y1), (x2, y2)) in edges:
            if x1 <= left and right <= x2:
                rings_by_segment[
                    tuple(y1 + (y2 - y1) * (x - x1) / (x2 - x1) for x in (left, right))
                ] ^= {ring}
        for segment_ys in sorted(rings_by_segment):
            active_rings ^= rings_by_segment[segment_ys]
            if (
                bool(
                    {p for p, r in active_rings if not r}
                    - {p for p, r in active_rings if r}
                )
                != len(boundaries) % 2
            ):
                boundaries.append(segment_ys)
        trapezoids = [
            (left, bottom, top)
            for bottom, top in zip(boundaries[::2], boundaries[1::2])
        ]
        for trapezoid in trapezoids:
            _, bottom, top = trapezoid
            area += (right - left) * (sum(top) - sum(bottom)) / 2
            perimeter += (
                sum(top)
                - sum(bottom)
                + sum(math.hypot(right - left, b - a) for a, b in (bottom, top))
            )
            neighbors[trapezoid] = set()
            for other in previous_trapezoids:
                if (
                    shared_length := min(top[0], other[2][1])
                    - max(bottom[0], other[1][1])
                ) > 0:
                    perimeter -= 2 * shared_length
                    neighbors[trapezoid].add(other)
                    neighbors[other].add(trapezoid)
        previous_trapezoids = trapezoids
    return len(find_connected_components(neighbors, neighbors)), float(area), perimeter
