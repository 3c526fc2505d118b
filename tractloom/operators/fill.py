"""Impute missing values by propagating them inward from neighbouring tracts.

Only tracts with missing values and their immediate neighbours are involved. They form independent
connected components. Components within a size limit are filled completely inside a task, regardless
of depth; the larger ones are processed together, one join per step.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tractloom.operators.adjacency import symmetrize_pairs
from tractloom.operators.components import connected_components
from tractloom.operators.skew import join_groups
from tractloom.parallel import task_count
from tractloom.storage.scratch import materialize, materialize_and_measure

LINKS_PER_TASK = 2_000_000


def fill_from_neighbors(
    values: DataFrame, pairs: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Fill the nulls in ``(geoid, year, value)`` and add the ``step`` in which each was filled.

    Existing values have step 0. In each step, a tract without a value gets the mean of its neighbours'
    values from earlier steps, and is not updated again. Unreachable tracts stay null.
    """
    nodes = materialize(
        values.selectExpr(
            "geoid", "year", "value", "monotonically_increasing_id() AS node"
        )
    )
    sources = nodes.selectExpr("geoid AS neighbor", "year", "node AS source", "value")
    inflows = materialize(
        nodes.where("value IS NULL")
        .drop("value")
        .join(symmetrize_pairs(pairs), "geoid")
        .join(sources, ["neighbor", "year"])
        .select("node", "source", "value")
    )
    components = connected_components(
        inflows.selectExpr("node", "IF(value IS NULL, source, node)")
    )
    labelled_links = inflows.join(components, "node")
    component_sizes = materialize(
        labelled_links.groupBy("component").agg(expr("count(*) AS n_links"))
    )
    links_with_size = join_groups(
        labelled_links, component_sizes, ["component"], size="n_links", spread_by="node"
    )
    links_with_size, metrics = materialize_and_measure(
        links_with_size.withColumn("is_large", expr(f"n_links > {links_per_task}")),
        n_links="count(*)",
        n_large="count_if(is_large)",
    )

    n_buckets = max(
        task_count(values.sparkSession), math.ceil(metrics["n_links"] / links_per_task)
    )
    small_fills = (
        links_with_size.where("NOT is_large")
        .selectExpr(
            "node",
            "source",
            "value",
            f"pmod(xxhash64(component), {n_buckets}) AS bundle",
        )
        .groupBy("bundle")
        .applyInPandas(_fill_components, "node bigint, filled double, step int")
    )
    large_fills = (
        _fill_by_joins(links_with_size.where("is_large")) if metrics["n_large"] else []
    )
    return nodes.join(
        reduce(DataFrame.union, large_fills, small_fills), "node", "left"
    ).selectExpr(
        "geoid",
        "year",
        "coalesce(value, filled) AS value",
        "IF(value IS NULL, step, 0) AS step",
    )


def _fill_components(inflows: pd.DataFrame) -> pd.DataFrame:
    """Fill a bucket of complete components breadth-first, traversing each link once."""
    inflows = inflows.sort_values("source")
    nodes, link_targets = np.unique(inflows["node"], return_inverse=True)
    out_start, out_end = (
        np.searchsorted(inflows["source"], nodes, side) for side in ("left", "right")
    )
    filled = np.full(len(nodes), np.nan)
    steps = np.zeros(len(nodes), np.int32)
    step = 0
    has_value = inflows["value"].notna().to_numpy()
    targets = link_targets[has_value]
    source_values = inflows["value"].to_numpy()[has_value]
    while len(targets):
        step += 1
        frontier, group_ids = np.unique(targets, return_inverse=True)
        filled[frontier], steps[frontier] = (
            np.bincount(group_ids, source_values) / np.bincount(group_ids),
            step,
        )
        n_out = out_end[frontier] - out_start[frontier]
        next_targets = link_targets[
            np.repeat(out_end[frontier] - n_out.cumsum(), n_out)
            + np.arange(n_out.sum())
        ]
        is_unfilled = steps[next_targets] == 0
        targets = next_targets[is_unfilled]
        source_values = np.repeat(filled[frontier], n_out)[is_unfilled]
    return pd.DataFrame({"node": nodes, "filled": filled, "step": steps})[steps > 0]


def _fill_by_joins(inflows: DataFrame) -> list[DataFrame]:
    """Fill breadth-first using joins, returning one ``(node, filled, step)`` DataFrame per step."""
    links = inflows.where("value IS NULL").select("node", "source")
    source_values = inflows.where("value IS NOT NULL")
    frontiers = []
    while True:
        reached = source_values.groupBy("node").agg(expr("avg(value) AS filled"))
        # Excluding the last two frontiers is enough: neighbours lie in the same, previous or next frontier.
        for visited in frontiers[-2:]:
            reached = reached.join(visited.select("node"), "node", "left_anti")
        frontier, metrics = materialize_and_measure(
            reached.withColumn("step", lit(len(frontiers) + 1)), n_nodes="count(*)"
        )
        if not metrics["n_nodes"]:
            return frontiers
        frontiers.append(frontier)
        source_values = links.join(
            frontier.selectExpr("node AS source", "filled AS value"), "source"
        )
