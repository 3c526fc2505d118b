"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Each set's tokens are sorted by ascending frequency. If a similar set can be missing at most ``d`` of
them, it must share one of the first ``d + 1``. Frequent tokens would generate too many candidate pairs,
so they are indexed in combinations of two or three, and the prefix is extended to preserve the
guarantee: with ``n`` tokens indexed ``k`` at a time, a set that shares no combination is missing at
least ``n - k + 1`` (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

To limit the number of combinations, tokens are combined only within a hash partition, and larger sets
use more partitions. Two sets are matched at the size level of the smaller one.

The later the first shared signature occurs, the more tokens each set is known to be missing. This
positional filter gives each signature a maximum candidate size (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). Similar sets share a signature where each is within the other's bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tractloom.llm.arrays import sizes_to_offsets, is_run_start, concat_ranges, mix64

# Document frequency limits: tokens above the first are indexed in pairs, and above the second in triples.
CLASS_LIMITS = (64, 4096)


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap with any similar set, which is also that set's minimum size."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    set_ids: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signatures grouped by set, their maximum candidate sizes, and the count per set.

    ``sizes`` are the full set sizes. Tokens unique to one set are omitted from the input: they
    sort first in the prefix and need no signature.
    """
    order = np.lexsort((tokens, frequencies, set_ids))
    tokens, set_ids = tokens[order], set_ids[order]
    arity = 1 + np.searchsorted(class_limits, frequencies[order])
    n_shared = np.bincount(set_ids, minlength=len(sizes))
    required_coverage = n_shared - min_overlap(sizes, threshold) + 1
    min_levels, max_levels = (
        _size_level(bound)[set_ids] for bound in (min_overlap(sizes, threshold), sizes)
    )

    results = [(tokens[:0], set_ids[:0], set_ids[:0])]
    for level in range(min_levels.min(initial=64), max_levels.max(initial=0) + 1):
        in_level = (min_levels <= level) & (level <= max_levels)
        n_partitions = _token_partition_count(
            1 << level, threshold, len(class_limits) + 1
        )
        level_arity = arity[in_level] if n_partitions else np.ones_like(arity[in_level])
        combinations = _combination_signatures(
            tokens[in_level],
            level_arity,
            set_ids[in_level],
            required_coverage,
            max(n_partitions, 1),
        )
        results += [
            (signatures + np.uint64(level), ids, n_missing)
            for signatures, ids, n_missing in combinations
        ]
    signatures, signature_set_ids, n_missing = map(np.concatenate, zip(*results))
    max_overlap = n_shared[signature_set_ids] - n_missing
    max_sizes = (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - sizes[signature_set_ids]
    )
    set_order = np.argsort(signature_set_ids)
    return (
        signatures[set_order],
        max_sizes[set_order],
        np.bincount(signature_set_ids, minlength=len(sizes)),
    )


def _size_level(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1] - 1


def _token_partition_count(size: int, threshold: Fraction, n_classes: int) -> int:
    """Return a partition count giving about two prefix tokens each, capped so the prefix fits in the set."""
    overlap = min_overlap(size, threshold)
    overhead_per_partition = n_classes * (n_classes - 1) // 2
    return min(
        max((size - overlap) // 2, 1), (overlap - 1) // max(overhead_per_partition, 1)
    )


def _combination_signatures(
    tokens: np.ndarray,
    arity: np.ndarray,
    set_ids: np.ndarray,
    required_coverage: np.ndarray,
    n_partitions: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield signatures, their set ids, and the number of earlier tokens missing if no earlier signature matches."""
    partition_ids = (tokens >> np.uint64(16)) % np.uint64(n_partitions)
    order = np.lexsort((partition_ids, arity, set_ids))
    partition_starts = np.flatnonzero(
        is_run_start(set_ids[order], arity[order], partition_ids[order])
    )
    n_preceding = concat_ranges(0, np.diff(partition_starts, append=len(tokens)))

    adds_coverage = np.empty(len(tokens), bool)
    adds_coverage[order] = n_preceding >= arity[order] - 1
    coverage = sizes_to_offsets(adds_coverage)[:-1]
    n_missing = coverage - coverage[np.searchsorted(set_ids, set_ids)]

    tokens = tokens[order]
    arity = arity[order]
    set_ids = set_ids[order]
    n_missing = n_missing[order]
    last_indices = np.flatnonzero(n_missing < required_coverage[set_ids])
    signatures = tokens[last_indices]
    for n_combined in range(1, arity.max(initial=0) + 1):
        is_complete = arity[last_indices] == n_combined
        yield signatures[is_complete], set_ids[last_indices[is_complete]], n_missing[
            last_indices[is_complete]
        ]
        n_choices = np.where(is_complete, 0, n_preceding[last_indices])
        last_indices = concat_ranges(last_indices - n_choices, n_choices)
        signatures = np.repeat(mix64(signatures), n_choices) + tokens[last_indices]
