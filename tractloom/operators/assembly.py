"""Assemble polygons from unordered border edges. Joins link the edges, and only complete rings are aggregated."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tractloom.functions.geometry import RING_TYPE, ring_area_sql
from tractloom.operators.components import connected_components
from tractloom.operators.outlines import ENDPOINT_COLUMNS
from tractloom.operators.rings import to_list_array
from tractloom.storage.scratch import materialize

LEFT, RIGHT = 1, -1


def orient_edge_sql(interior_on_left: str) -> list[str]:
    """Return SQL for an edge's endpoints, swapped unless the interior is already on its left."""
    return [
        f"IF({interior_on_left}, {column}, {opposite}) AS {column}"
        for column, opposite in zip(
            ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[2:] + ENDPOINT_COLUMNS[:2]
        )
    ]


def with_next_edge(edges: DataFrame, group_key: str, side: int) -> DataFrame:
    """Add ``following``: the outgoing edge at the end of each ``edge`` that turns most sharply towards ``side``."""
    outgoing_edges = edges.selectExpr(
        group_key,
        "x1 AS x2",
        "y1 AS y2",
        "x2 - x1 AS dx",
        "y2 - y1 AS dy",
        "edge AS following",
    )
    turn_angle = (
        "atan2((x2 - x1) * dy - (y2 - y1) * dx, (x2 - x1) * dx + (y2 - y1) * dy)"
    )
    candidates = edges.join(outgoing_edges, [group_key, "x2", "y2"])
    return candidates.groupBy(*edges.columns).agg(
        expr(f"max_by(following, {side} * {turn_angle}) AS following")
    )


def assemble_polygons(border_edges: DataFrame, key: str) -> DataFrame:
    """Build ``polygons`` per key, one for each ``piece``, from edges oriented with their piece on the left.

    Where a vertex has several outgoing edges, the sharpest right turn follows the same exterior face,
    so a hole that touches the shell remains a separate ring. Shells are counter-clockwise.
    """
    edges = materialize(
        border_edges.selectExpr(
            key, "piece", *ENDPOINT_COLUMNS, "monotonically_increasing_id() AS edge"
        )
    )
    linked_edges = materialize(with_next_edge(edges, "piece", RIGHT))
    return (
        linked_edges.join(
            connected_components(linked_edges.select("edge", "following")).toDF(
                "edge", "ring_id"
            ),
            "edge",
        )
        .groupBy(key, "piece", "ring_id")
        .agg(expr("sort_array(collect_list(struct(x1, y1, edge, following))) AS edges"))
        .select(
            key,
            "piece",
            arrow_udf(_order_ring_vertices, RING_TYPE)("edges").alias("ring"),
        )
        .withColumn("area", expr(ring_area_sql("ring")))
        .groupBy(key, "piece")
        .agg(
            expr(
                "transform(sort_array(collect_list(struct(-area, ring))), one -> one.ring) AS polygon"
            )
        )
        .groupBy(key)
        .agg(expr("sort_array(collect_list(polygon)) AS polygons"))
    )


def _order_ring_vertices(rings: pa.Array) -> pa.Array:
    """Order each ring's vertices starting from its first edge, using list ranking by pointer jumping."""
    sizes = rings.value_lengths().to_numpy()
    x, y, edge_ids, next_edge_ids = (
        column.to_numpy() for column in rings.flatten().flatten()
    )
    id_order = np.argsort(edge_ids)
    ring_starts = np.cumsum(sizes) - sizes
    predecessor = np.argsort(
        id_order[np.searchsorted(edge_ids, next_edge_ids, sorter=id_order)]
    )
    distance = np.ones(len(edge_ids), np.int64)
    predecessor[ring_starts], distance[ring_starts] = ring_starts, 0
    for _ in range(int(sizes.max()).bit_length()):
        distance = distance + distance[predecessor]
        predecessor = predecessor[predecessor]
    closed_order = np.insert(
        np.argsort(predecessor + distance), ring_starts + sizes, ring_starts
    )
    return to_list_array(
        to_list_array(
            pa.array(np.column_stack([x, y])[closed_order].ravel()),
            np.full(len(closed_order), 2),
        ),
        sizes + 1,
    )
