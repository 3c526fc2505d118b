"""Find adjacent tracts.

Tracts form a coverage: they share one coordinate system, don't overlap, and have identical vertices
where they touch. Adjacency can therefore be computed by key equality, with no spatial search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractloom.functions.projection import to_lonlat
from tractloom.operators.crosswalk import tract_outlines
from tractloom.operators.outlines import (
    explode_edges,
    project_edges,
    explode_rings,
    orient_edges_upward,
)


def neighbor_pairs(tracts: DataFrame) -> DataFrame:
    """Return ``(geoid_a, geoid_b)``, with ``geoid_a < geoid_b``, for tracts that share a border segment.

    A segment has only two sides, so grouping by segment finds the pair without a join and also
    deduplicates the input rows.
    """
    return (
        orient_edges_upward(explode_edges(explode_rings(tracts, ["geoid"]), ["geoid"]))
        .groupBy("x1", "y1", "x2", "y2")
        .agg(expr("min(geoid) AS geoid_a"), expr("max(geoid) AS geoid_b"))
        .filter("geoid_a < geoid_b")
        .select("geoid_a", "geoid_b")
        .distinct()
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return two ``(geoid, neighbor)`` rows per pair, one in each direction."""
    return pairs.selectExpr(
        "stack(2, geoid_a, geoid_b, geoid_b, geoid_a) AS (geoid, neighbor)"
    )


def shared_borders(tracts: DataFrame) -> DataFrame:
    """Return ``(geoid_a, geoid_b, shared_ft)`` for tracts that touch; the length is 0 if only corners do.

    Tracts are joined on their vertices, and every match belongs to an output pair. The join keys are
    the stored coordinates, so floating-point arithmetic on the executors cannot affect matching.
    """
    rings = explode_rings(
        tract_outlines(tracts).withColumn("geometry", to_lonlat()), ["geoid"]
    )
    vertices = rings.selectExpr(
        "geoid",
        """inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)),
                             concat(slice(ring, 3, size(ring)), slice(ring, 2, 1)))) AS (last, here, next)""",
    )
    outgoing_edges = vertices.selectExpr(
        "geoid AS geoid_a",
        "here[0] AS x1",
        "here[1] AS y1",
        "next[0] AS x2",
        "next[1] AS y2",
    )
    incident_edges = vertices.selectExpr(
        "geoid AS geoid_b",
        "here[0] AS x1",
        "here[1] AS y1",
        *(
            f"{endpoint}[{i}] AS {endpoint}_{axis}"
            for endpoint in ("last", "next")
            for i, axis in enumerate("xy")
        ),
    )
    # Force a sort-merge join, or Spark may broadcast a side whose size it estimated before the vertices were exploded.
    matched = outgoing_edges.join(incident_edges.hint("merge"), ["x1", "y1"]).filter(
        "geoid_a < geoid_b"
    )
    is_shared = "(x2 = next_x AND y2 = next_y) OR (x2 = last_x AND y2 = last_y)"
    return (
        project_edges(matched.withColumn("is_shared", expr(is_shared)))
        .groupBy("geoid_a", "geoid_b")
        .agg(expr("sum(IF(is_shared, hypot(x2 - x1, y2 - y1), 0)) AS shared_ft"))
    )
