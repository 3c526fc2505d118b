"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus. A document with too many shingles unique to itself cannot match
   any other, which prunes most documents. Identical shingle sets are deduplicated.
2. Sets that share a token-combination signature and pass its bounds are candidates (see ``signatures``).
   Each signature picks the most typical set containing it as its hub, so every candidate pair falls in
   some hub group.
3. Split each hub group into slices of bounded size, and verify each slice together with its hub by
   multiplying their incidence matrices. This resolves small groups, as well as a very large cluster of
   near-duplicates, in linear time.
4. Sets outside a hub group's largest class may still match sets in other slices. These pairs are
   generated by id, pruned with exact bounds and deduplicated before shingles are joined in (see
   ``candidates``). Dense (``is_tight``) groups would generate each pair many times, so their slices are
   compared by matrix multiplication instead.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes a
single shingle. A null text or one with no words has an empty set and matches nothing. Shingles are
compared by 64-bit hash. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, row_number

from tractloom.errors import InputError
from tractloom.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_column,
    get_bytes_and_offsets,
    to_list_column,
    sizes_to_offsets,
    is_run_start,
    sizes_to_row_indices,
    mix64,
)
from tractloom.llm.blocks import BLOCK_BYTES, DocumentBlocks, lookup_hash_values
from tractloom.llm.candidates import (
    SKETCH_WORDS,
    candidate_pairs,
    get_candidate_postings,
    compute_parity_sketches,
    find_signature_hubs,
)
from tractloom.llm.documents import KEY_TYPE, select_keyed_rows
from tractloom.llm.signatures import CLASS_LIMITS, min_overlap, prefix_signatures
from tractloom.llm.tallies import FAN_OUT
from tractloom.llm.words import TokenizedTexts
from tractloom.operators.components import connected_components, min_reachable_nodes
from tractloom.operators.skew import join_groups
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
)

_SETS_SCHEMA = (
    f"doc {KEY_TYPE}, block int, n_shingles long, n_private long, set_id binary, "
    "shared binary, sketch array<long>, signatures array<long>, reaches array<long>"
)
_ALL_EDGES_SCHEMA = "set_a binary, set_b binary, a long, b long, similarity double"
_SPANNING_EDGES_SCHEMA = "a binary, b binary"
_COLUMNS_PER_PRODUCT = 2048
# Postings are much smaller than sets, so a tile of postings can hold more rows than a slice.
_SLICES_PER_TILE = 8


@dataclass(frozen=True)
class TuningConfig:
    """Settings that control how work is partitioned. They do not affect results."""

    block_bytes: int = BLOCK_BYTES
    class_limits: Sequence[int] = CLASS_LIMITS
    sets_per_slice: int = 256
    shingles_per_slice: int = 500_000
    fan_out: int = FAN_OUT
    # A hub group is dense (is_tight) if its pairs of sets share at least this many signatures on average.
    tight_signatures: int = 4


@dataclass(frozen=True)
class _HubGroups:
    """Sets grouped by hub, each assigned a ``slice`` out of ``n_slices``. A large group has multiple slices."""

    members: DataFrame
    hubs: DataFrame
    any_large: bool
    any_loose: bool


def find_similarity_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every input row, including duplicates.

    Documents match if their similarity is at least ``threshold``. ``component_id`` is the smallest id in
    the document's connected component, including its own; it is null only if all of those ids are null.
    """
    classes = _compute_classes(documents, threshold, shingle_words, tuning)
    return classes.selectExpr(
        "doc.doc_id", "n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each similarity class, with all its columns.

    Ties, such as duplicate rows, are broken by content, so the result is deterministic.
    """
    representatives = (
        _compute_classes(documents, threshold, shingle_words, tuning)
        .filter("doc = leader")
        .select("doc")
    )
    # Deduplicate before the join so that each task shuffles only its first row per key.
    dedup_window = Window.partitionBy("doc").orderBy(
        col("row").dropFields("text").cast("string")
    )
    deduplicated = (
        select_keyed_rows(documents)
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
    )
    return deduplicated.join(representatives.distinct(), "doc").select("row.*")


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tuning: TuningConfig = TuningConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all ``(a, b, similarity)`` matches between representatives, and a ``(doc_id, representative)`` mapping.

    Documents with identical shingle sets are represented by their smallest id. The number of pairs is
    quadratic in the size of a near-duplicate cluster; prefer ``find_similarity_classes`` for such data.
    """
    exact_threshold = _parse_threshold(threshold)
    rows, sets = _build_shingle_sets(documents, exact_threshold, shingle_words, tuning)
    hub_groups = _build_hub_groups(sets, tuning)
    batched_members = hub_groups.members.selectExpr(
        "*", "set_id AS node", "slice AS party", "n_slices AS n_parties"
    )
    comparisons = _build_comparison_groups(
        batched_members, hub_groups, sets, exact_threshold, tuning
    )
    edges = _verify_candidates(
        comparisons,
        sets,
        partial(_find_all_edges, threshold=exact_threshold),
        _ALL_EDGES_SCHEMA,
    )
    pairs = edges.distinct().select("a", "b", "similarity")
    joined = _join_sets(rows, sets.select("set_id", "first", "n_rows"))
    return pairs, joined.selectExpr(
        "doc.doc_id", "coalesce(first, doc).doc_id AS representative"
    )


def _parse_threshold(threshold: float) -> Fraction:
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < exact_threshold <= 1:
        raise InputError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return exact_threshold


def _compute_classes(
    documents: DataFrame, threshold: float, shingle_words: int, tuning: TuningConfig
) -> DataFrame:
    """Return ``(doc, n_shingles, leader)`` per input row, where ``leader`` is the smallest key in its class."""
    exact_threshold = _parse_threshold(threshold)

    def compute() -> DataFrame:
        rows, sets = _build_shingle_sets(
            documents, exact_threshold, shingle_words, tuning
        )
        labelled = _with_nodes(
            sets.select("set_id", "first", "n_rows"),
            _find_components(sets, exact_threshold, tuning),
        )
        classes = labelled.groupBy("node").agg(
            F.min("first").alias("leader"), count("*").alias("n_sets")
        )
        sets_with_leader = join_groups(
            labelled, materialize(classes), ["node"], "n_sets", "set_id"
        )
        joined = _join_sets(
            rows, materialize(sets_with_leader.select("set_id", "leader", "n_rows"))
        )
        return joined.selectExpr("doc", "n_shingles", "coalesce(leader, doc) AS leader")

    return materialize_result(documents.sparkSession, compute)


def _build_shingle_sets(
    documents: DataFrame, threshold: Fraction, shingle_words: int, tuning: TuningConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every input row with its ``set_id``, and the distinct sets that could have a match."""
    if shingle_words < 1:
        raise InputError("a shingle needs at least one word")
    blocks = DocumentBlocks(documents, tuning.block_bytes, tuning.fan_out)
    frequencies = blocks.count(
        lambda block: _hash_distinct_shingles(block["text"], shingle_words)[0]
    )
    build_records = partial(
        _build_set_records,
        threshold=threshold,
        shingle_words=shingle_words,
        class_limits=tuning.class_limits,
    )
    records = materialize(blocks.apply(build_records, _SETS_SCHEMA, frequencies))
    candidates = records.filter("set_id IS NOT NULL")
    sets = candidates.groupBy("set_id", "n_shingles", "n_private").agg(
        F.min("doc").alias("first"),
        count("*").alias("n_rows"),
        *(
            first(name, ignorenulls=True).alias(name)
            for name in ("shared", "sketch", "signatures", "reaches")
        ),
    )
    # Many rows have no set. Salt their null keys with non-matching values so they don't all land in one task.
    salted_set_id = "coalesce(set_id, unhex(hex(xxhash64(doc, block)))) AS set_id"
    return records.selectExpr("doc", "block", "n_shingles", salted_set_id), materialize(
        sets
    )


def _join_sets(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each row to its set. Hot sets are salted by document key, and by block to spread duplicate rows."""
    return join_groups(rows, sets, ["set_id"], "n_rows", "doc, block")


def _hash_distinct_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, grouped by text, and the row index of each hash."""
    shingles, sizes = TokenizedTexts(texts, lower=True).shingles(shingle_words)
    for text_shingles in np.split(shingles, sizes_to_offsets(sizes)[1:-1]):
        text_shingles.sort()
    row_indices = sizes_to_row_indices(sizes)
    is_distinct = is_run_start(row_indices, shingles)
    return shingles[is_distinct], row_indices[is_distinct]


def _build_set_records(
    block: pa.Table,
    counts: np.ndarray,
    threshold: Fraction,
    shingle_words: int,
    class_limits: Sequence[int],
) -> pa.Table:
    """Build one record per document. Only a set's first occurrence in the block stores shingles and signatures."""
    shingles, row_indices = _hash_distinct_shingles(block["text"], shingle_words)
    frequencies = lookup_hash_values(counts, np.uint32, shingles)
    sizes = np.bincount(row_indices, minlength=len(block))
    n_shared = np.bincount(row_indices[frequencies > 1], minlength=len(block))
    is_candidate = (sizes > 0) & (n_shared >= min_overlap(sizes, threshold))
    mask = is_candidate[row_indices]
    shingles = shingles[mask]
    row_indices = row_indices[mask]
    frequencies = frequencies[mask]

    digests = np.zeros((len(block), 2), np.uint64)
    hash_pairs = np.column_stack([mix64(shingles), mix64(shingles + HASH_MULTIPLIER)])
    digests[is_candidate] = np.add.reduceat(
        hash_pairs, np.flatnonzero(is_run_start(row_indices))
    )
    is_first = np.zeros(len(block), bool)
    is_first[np.unique(digests, axis=0, return_index=True)[1]] = True
    mask = is_first[row_indices] & (frequencies > 1)
    shingles = shingles[mask]
    row_indices = row_indices[mask]
    frequencies = frequencies[mask]

    signatures, reaches, n_signatures = prefix_signatures(
        shingles, frequencies, row_indices, sizes, threshold, class_limits
    )
    sketches = compute_parity_sketches(shingles, row_indices, len(block))
    return pa.table(
        {
            "doc": block["doc"],
            "block": block["block"],
            "n_shingles": sizes,
            "n_private": sizes - n_shared,
            "set_id": pc.if_else(
                is_candidate, to_binary_column(digests, np.full(len(block), 2)), None
            ),
            "shared": pc.if_else(
                is_first,
                to_binary_column(
                    shingles, np.bincount(row_indices, minlength=len(block))
                ),
                None,
            ),
            "sketch": pc.if_else(
                is_first,
                to_list_column(sketches.ravel(), np.full(len(block), SKETCH_WORDS)),
                None,
            ),
            "signatures": pc.if_else(
                is_first, to_list_column(signatures.view(np.int64), n_signatures), None
            ),
            "reaches": pc.if_else(
                is_first, to_list_column(reaches, n_signatures), None
            ),
        }
    )


def _slice_count_sql(n_sets: str, n_shingles: str, tuning: TuningConfig) -> str:
    by_size = f"ceil(greatest({n_sets} / {tuning.sets_per_slice}, {n_shingles} / {tuning.shingles_per_slice}))"
    return f"least({by_size}, {n_sets})"


def _build_hub_groups(sets: DataFrame, tuning: TuningConfig) -> _HubGroups:
    hubs = materialize(find_signature_hubs(sets))
    postings = get_candidate_postings(sets, hubs).withColumn(
        "is_hub", expr("rank = hub")
    )
    members = materialize(
        postings.groupBy("hub", "set_id", "n_shingles", "is_hub").agg(
            F.sum("n_sets").alias("n_met")
        )
    )
    group_stats = members.groupBy("hub").agg(
        count("*").alias("n_sets"),
        expr(_slice_count_sql("count(*)", "sum(n_shingles)", tuning)).alias("n_slices"),
        expr(f"avg(n_met) >= {tuning.tight_signatures:d} * count(*)").alias("is_tight"),
    )
    large_groups, metrics = materialize_and_measure(
        group_stats.filter("n_slices > 1"),
        n_large="count(*)",
        n_loose="count_if(NOT is_tight)",
    )
    if metrics["n_large"]:
        with_stats = join_groups(
            members, large_groups, ["hub"], "n_sets", "set_id"
        ).fillna({"n_slices": 1, "is_tight": True})
    else:
        with_stats = members.selectExpr("*", "1 AS n_slices", "true AS is_tight")
    with_slices = with_stats.drop("n_sets", "n_met").selectExpr(
        "*", "pmod(xxhash64(set_id), n_slices) AS slice"
    )
    return _HubGroups(
        with_slices, hubs, bool(metrics["n_large"]), bool(metrics["n_loose"])
    )


def _find_components(
    sets: DataFrame, threshold: Fraction, tuning: TuningConfig
) -> DataFrame:
    """Return ``(node, component)`` for the sets that have at least one match."""
    hub_groups = _build_hub_groups(sets, tuning)
    find_edges = partial(_find_spanning_edges, threshold=threshold)
    slices_with_hub = hub_groups.members.selectExpr(
        "hub",
        "set_id",
        "set_id AS node",
        "0 AS party",
        "explode(if(is_hub, sequence(0, n_slices - 1), array(slice))) AS slice",
        "true AS visits",
        "true AS hosts",
    )
    edges = materialize(
        _verify_candidates(
            slices_with_hub, sets, find_edges, _SPANNING_EDGES_SCHEMA
        ).hint("rebalance")
    )
    components = connected_components(edges)
    if not hub_groups.any_large:
        return components
    large_groups = materialize(
        _with_nodes(hub_groups.members.filter("n_slices > 1"), components)
    )
    comparisons = _build_comparison_groups(
        _batch_outside_sets(large_groups, tuning), hub_groups, sets, threshold, tuning
    )
    new_edges, metrics = materialize_and_measure(
        _verify_candidates(comparisons, sets, find_edges, _SPANNING_EDGES_SCHEMA),
        n_links="count(*)",
    )
    return (
        connected_components(edges.union(new_edges).hint("rebalance"))
        if metrics["n_links"]
        else components
    )


def _with_nodes(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``node`` column holding the component of ``set_id``, or ``set_id`` itself if it has no match."""
    joined = rows.join(components.toDF("set_id", "node"), "set_id", "left")
    return joined.withColumn("node", coalesce("node", "set_id"))


def _batch_outside_sets(members: DataFrame, tuning: TuningConfig) -> DataFrame:
    """Assign sets outside each hub group's largest class to batches (``party``). Drop groups with no such sets."""
    classes = members.groupBy("hub", "n_slices", "node").agg(
        expr("count(*) AS n"), expr("sum(n_shingles) AS bulk")
    )
    largest_class = "max(struct(bulk, n, node))"
    n_batches = _slice_count_sql(
        f"(sum(n) - {largest_class}.n)", f"(sum(bulk) - {largest_class}.bulk)", tuning
    )
    group_stats = classes.groupBy("hub", "n_slices").agg(
        expr(f"{largest_class}.node AS core"), expr(f"{n_batches} AS n_parties")
    )
    per_slice = group_stats.filter("n_parties > 0").selectExpr(
        "hub", "core", "n_parties", "explode(sequence(0, n_slices - 1)) AS slice"
    )
    batch_expr = "if(node = core, NULL, pmod(xxhash64(set_id), n_parties)) AS party"
    return members.join(per_slice, ["hub", "slice"]).selectExpr("*", batch_expr)


def _build_comparison_groups(
    members: DataFrame,
    hub_groups: _HubGroups,
    sets: DataFrame,
    threshold: Fraction,
    tuning: TuningConfig,
) -> DataFrame:
    """Return the probe (``visits``) and target (``hosts``) sets to compare for each batch and slice.

    Dense hub groups include every member; sparse ones include only members of candidate pairs.
    """
    if not hub_groups.any_loose:
        return _pair_batches_with_slices(members)
    members = materialize(members)
    sparse_members = members.filter("NOT is_tight")
    postings = get_candidate_postings(
        sets.join(sparse_members.select("set_id").distinct(), "set_id"), hub_groups.hubs
    )
    pairs = candidate_pairs(
        sparse_members,
        materialize(postings),
        threshold,
        _SLICES_PER_TILE * tuning.sets_per_slice,
    )
    group_keys = "hub", "party", "slice"
    pair_members = pairs.selectExpr(
        *group_keys, "stack(2, visitor, true, host, false) AS (member, visits)"
    ).distinct()
    return _pair_batches_with_slices(members.filter("is_tight")).unionByName(
        pair_members.selectExpr(
            *group_keys, "member.*", "visits", "NOT visits AS hosts"
        )
    )


def _pair_batches_with_slices(members: DataFrame) -> DataFrame:
    """Replicate rows so that every batch is paired with every slice of its hub group."""
    id_cols = ["hub", "set_id", "node"]
    targets = members.selectExpr(
        *id_cols,
        "explode(sequence(0, n_parties - 1)) AS party",
        "slice",
        "false AS visits",
    )
    probes = members.filter("party IS NOT NULL").selectExpr(
        *id_cols,
        "party",
        "explode(sequence(0, n_slices - 1)) AS slice",
        "true AS visits",
    )
    return targets.unionByName(probes).withColumn("hosts", ~col("visits"))


def _verify_candidates(
    comparisons: DataFrame,
    sets: DataFrame,
    find_edges: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    with_shingles = comparisons.join(
        sets.select("set_id", "first.doc_id", "n_shingles", "shared"), "set_id"
    )
    return with_shingles.groupBy("hub", "party", "slice").applyInArrow(
        lambda meeting: find_edges(meeting), schema
    )


def _find_matching_pairs(
    meeting: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe index, target index and similarity of each matching pair in a comparison group."""
    shingle_bytes, offsets = get_bytes_and_offsets(meeting["shared"])
    overlap = _compute_intersection_sizes(
        shingle_bytes.view(np.uint64), np.diff(offsets) // 8
    )
    sizes = meeting["n_shingles"].to_numpy()
    union = sizes[:, None] + sizes - overlap
    pair_mask = np.outer(meeting["visits"].to_numpy(), meeting["hosts"].to_numpy())
    a, b = np.nonzero(
        pair_mask & (overlap * threshold.denominator >= union * threshold.numerator)
    )
    return a, b, overlap[a, b] / union[a, b]


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes, processing the incidence matrix in bounded batches of columns."""
    # Encoding shingles in order of first appearance means each batch of columns involves only a few sets.
    columns = pa.array(shingles).dictionary_encode().indices.to_numpy()
    order = np.argsort(columns, kind="stable")
    batch_ids, local_columns = np.divmod(columns[order], _COLUMNS_PER_PRODUCT)
    split_points = np.flatnonzero(is_run_start(batch_ids))[1:]
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for set_indices, col_indices in zip(
        np.split(sizes_to_row_indices(sizes)[order], split_points),
        np.split(local_columns, split_points),
    ):
        batch_sets, row_indices = np.unique(set_indices, return_inverse=True)
        incidence = np.zeros((len(batch_sets), col_indices[-1] + 1), np.float32)
        incidence[row_indices, col_indices] = 1
        overlap[np.ix_(batch_sets, batch_sets)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return overlap


def _find_spanning_edges(meeting: pa.Table, threshold: Fraction) -> pa.Table:
    """Return at most one edge per row, preserving the connected components of the full match graph."""
    a, b, _ = _find_matching_pairs(meeting, threshold)
    nodes = meeting["node"]
    roots = meeting["node"].take(min_reachable_nodes(len(meeting), a, b))
    return pa.table({"a": nodes, "b": roots}).filter(pc.not_equal(nodes, roots))


def _find_all_edges(meeting: pa.Table, threshold: Fraction) -> pa.Table:
    """Return every match as an edge from the smaller id to the larger, regardless of which side is the probe."""
    meeting = meeting.sort_by([("doc_id", "ascending"), ("set_id", "ascending")])
    probes, targets, similarity = _find_matching_pairs(meeting, threshold)
    a = np.minimum(probes, targets)
    b = np.maximum(probes, targets)
    doc_ids = meeting["doc_id"]
    set_ids = meeting["set_id"]
    endpoints = {
        "set_a": set_ids.take(a),
        "set_b": set_ids.take(b),
        "a": doc_ids.take(a),
        "b": doc_ids.take(b),
    }
    return pa.table({**endpoints, "similarity": similarity}).filter(
        pc.not_equal(endpoints["set_a"], endpoints["set_b"])
    )
