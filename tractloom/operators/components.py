"""Connected components of a graph of any size and diameter.

Each task contracts its partition's links, in bounded chunks, to one root per local component.
A node assigned different roots in different chunks links those roots, and this much smaller graph
is solved recursively. Roots are chosen by a new pseudo-random order at each depth, so the
graph shrinks by a constant factor even if it is a single path (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tractloom.storage.scratch import materialize, materialize_and_measure

LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node in ``links``, a two-column edge list with no nulls.

    Links are undirected, and self-loops are allowed. Each component is identified by one of its
    nodes, chosen arbitrarily.
    """
    return _label_components(links.toDF("a", "b"), links_per_task, depth=0)


def _label_components(links: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    node_type = links.schema["a"].dataType.simpleString()
    contract_partition = partial(
        _contract_chunks, chunk_size=2 * links_per_task, seed=depth
    )
    local_roots, metrics = materialize_and_measure(
        links.mapInArrow(
            contract_partition,
            f"node {node_type}, root {node_type}, opens_chunk boolean",
        ),
        n_chunks="count_if(opens_chunk)",
    )
    if metrics["n_chunks"] <= 1:
        return local_roots.selectExpr("node", "root AS component")

    # A node has at most one row per chunk, so its window partition is small even if it has most of the links.
    window_sql = "OVER (PARTITION BY node ORDER BY root)"
    labelled, metrics = materialize_and_measure(
        local_roots.selectExpr(
            "node",
            "root",
            f"first(root) {window_sql} AS label",
            f"row_number() {window_sql} AS place",
        ),
        n_bridges="count_if(root != label)",
    )
    labels = labelled.where("place = 1").select("node", "label")
    root_links = labelled.where("root != label").select("root", "label").distinct()
    # Range partitioning co-locates a node's links, but still splits a high-degree node across tasks.
    n_partitions = max(1, math.ceil(2 * metrics["n_bridges"] / links_per_task))
    symmetric_links = root_links.selectExpr(
        "stack(2, root, label, label, root) AS (a, b)"
    )
    root_components = _label_components(
        symmetric_links.repartitionByRange(n_partitions, "a", "b"),
        links_per_task,
        depth + 1,
    )
    return materialize(
        labels.join(
            root_components.toDF("label", "component"), "label", "left"
        ).selectExpr("node", "coalesce(component, label) AS component")
    )


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_links = [], 0
    for batch in batches:
        chunk.append(batch)
        n_links += len(batch)
        if n_links >= chunk_size:
            yield _contract(chunk, seed)
            chunk, n_links = [], 0
    if n_links:
        yield _contract(chunk, seed)


def _contract(chunk: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in chunk]
    ).dictionary_encode()
    hashes = pd.util.hash_array(
        endpoints.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    order = np.argsort(pd.util.hash_array(hashes + np.uint64(seed)))
    nodes = endpoints.dictionary.take(order)
    a, b = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)
    root = min_reachable_nodes(len(nodes), a, b)
    is_chunk_start = np.arange(len(nodes)) == 0
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(root), "opens_chunk": is_chunk_start}
    )


def min_reachable_nodes(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes ``0 .. n_nodes - 1`` via the links ``a``-``b``."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root
