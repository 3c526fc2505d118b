"""Similarity digests of texts, built from statistically improbable byte windows.

Each window is ranked by how far its entropy is from that of typical prose. A window that outranks its
neighbours often enough is selected as a feature, and features are inserted in order into a chain of small
Bloom filters. Two digests are compared by the chance-corrected overlap of their filters' bits (Roussev,
"Data Fingerprinting with Similarity Digests", 2010).

A digest depends only on its own text, so digests are comparable across runs and corpora. ``fingerprint``
and ``digest_similarity`` are column expressions: they preserve every row and leave other columns unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tractloom.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    sizes_to_offsets,
    is_run_start,
    sizes_to_row_indices,
    concat_ranges,
    mix64,
)
from tractloom.llm.documents import map_texts
from tractloom.llm.words import hash_bytes

WINDOW_BYTES = 32
# A feature must rank highest in at least this many of the WINDOW_BYTES sliding frames that include it.
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# In bits per byte: the most common entropy of a prose window, and the maximum entropy treated as padding.
_PROSE_ENTROPY = 3.7
_PADDING_ENTROPY = 0.5
# Overlap counts only if it is at least this many standard deviations above chance.
_SIGNIFICANCE = 4
_PIECE_BYTES = 1 << 17
_FIXED_POINT = 64


def fingerprint(text: Column | str) -> Column:
    """Compute the binary digest of a whole text, using 256 bytes for about every 4 KB of input.

    A text shorter than a window is a single feature. A null or empty text has an empty digest.
    """
    return map_texts(text, _compute_digests, "binary", _PIECE_BYTES)


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the fraction of features two digests share, as a symmetric score from 0 to 1.

    Equal digests score 1, even if both are empty. Null is treated as empty, and an empty digest
    scores 0 against any non-empty one.
    """
    return arrow_udf(_compute_similarity, "double")(first, second)


def compute_window_rarity(data: np.ndarray) -> np.ndarray:
    """Return a rank for each byte window. The less probable its entropy, the higher the rank."""
    n_windows = max(len(data) - WINDOW_BYTES + 1, 0)
    n_equal_before, n_equal_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
        n_equal_before[lag:] += is_equal
        n_equal_after[:-lag] += is_equal

    # Keep the rolling sum of c * log(c) over a window's byte counts in fixed point to avoid floating-point drift.
    counts = np.arange(WINDOW_BYTES + 1)
    terms = np.rint(_FIXED_POINT * counts * np.log2(np.maximum(counts, 1))).astype(
        np.int32
    )
    deltas = np.diff(terms).take(n_equal_before)
    deltas[WINDOW_BYTES:] -= np.diff(terms).take(n_equal_after[: max(n_windows - 1, 0)])
    rolling_sums = np.cumsum(deltas)[WINDOW_BYTES - 1 :]

    entropy = np.log2(WINDOW_BYTES) - np.arange(terms[-1] + 1) / (
        _FIXED_POINT * WINDOW_BYTES
    )
    ranks = np.where(
        entropy > _PADDING_ENTROPY, 1 + 1000 * np.abs(entropy - _PROSE_ENTROPY), 0
    )
    return ranks.astype(np.int64).take(rolling_sums)


def select_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offsets of the windows that reach ``MIN_POPULARITY``. Rank ties go to the leftmost window."""
    padding = WINDOW_BYTES - 1
    position_mask = (1 << 40) - 1
    rarity = compute_window_rarity(data)
    rank_keys = np.full(len(data) + padding, -1)
    rank_keys[padding : padding + len(rarity)] = (
        rarity << 40 | position_mask - np.arange(len(rarity))
    )
    # Exclude windows that run past the end of a text. This also stops the rolling maximum from spanning two texts.
    n_incomplete = np.minimum(np.diff(offsets), padding)
    rank_keys[padding + concat_ranges(offsets[1:] - n_incomplete, n_incomplete)] = -1
    for level in range(WINDOW_BYTES.bit_length() - 1):
        rank_keys = np.maximum(rank_keys[1 << level :], rank_keys[: -(1 << level)])
    run_starts = np.flatnonzero(is_run_start(rank_keys))
    selected_keys = rank_keys[
        run_starts[np.diff(run_starts, append=len(rank_keys)) >= MIN_POPULARITY]
    ]
    return position_mask - (selected_keys[selected_keys >= 0] & position_mask)


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    short_text_starts = offsets[:-1][(sizes > 0) & (sizes < WINDOW_BYTES)]
    starts = np.sort(
        np.concatenate([select_features(data, offsets), short_text_starts])
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    hashes = mix64(
        hash_bytes(data, starts, np.minimum(sizes[row_indices], WINDOW_BYTES))
    )
    unique_indices = np.sort(
        np.unique(hashes + row_indices.view(np.uint64), return_index=True)[1]
    )
    hashes = hashes[unique_indices]
    row_indices = row_indices[unique_indices]

    n_features = np.bincount(row_indices, minlength=len(texts))
    n_filters = -(-n_features // FEATURES_PER_FILTER)
    filter_indices = (
        sizes_to_offsets(n_filters)[row_indices]
        + concat_ranges(0, n_features) // FEATURES_PER_FILTER
    )
    bits = np.zeros((n_filters.sum(), FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    return to_binary_column(np.packbits(bits), n_filters * (FILTER_BITS // 8))


class _FilterChains:
    """The Bloom filters of a digest column, with per-filter counts of the bits matched by the other digest."""

    def __init__(self, digests: pa.Array):
        data, offsets = get_bytes_and_offsets(digests)
        self.filters = data.view(np.uint64).reshape(-1, FILTER_BITS // 64)
        self.offsets = offsets // (FILTER_BITS // 8)
        self.lengths = np.diff(self.offsets)
        self.owners = sizes_to_row_indices(self.lengths)
        self.n_bits = np.bitwise_count(self.filters).sum(axis=1, dtype=np.float64)
        self.n_matched = np.zeros(len(self.filters))

    def total(self, bit_counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, np.minimum(bit_counts, self.n_bits), len(self.lengths)
        )


def _compute_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    """Score each digest pair by comparing all pairs of their filters, since an edit shifts features along a chain."""
    a, b = _FilterChains(first), _FilterChains(second)
    a_indices = np.arange(len(a.filters))
    for position in range(b.lengths.max(initial=0)):
        a_indices = a_indices[b.lengths[a.owners[a_indices]] > position]
        b_indices = b.offsets[a.owners[a_indices]] + position
        n_common = np.bitwise_count(a.filters[a_indices] & b.filters[b_indices]).sum(
            axis=1, dtype=np.float64
        )
        overlap = _chance_corrected_overlap(
            n_common, a.n_bits[a_indices], b.n_bits[b_indices]
        )
        a.n_matched[a_indices] += overlap
        np.add.at(b.n_matched, b_indices, overlap)
    matched_bits = a.total(a.n_matched) + b.total(b.n_matched)
    total_bits = a.total(a.n_bits) + b.total(b.n_bits)
    return pa.array(
        np.divide(
            matched_bits, total_bits, out=np.ones(len(first)), where=total_bits > 0
        )
    )


def _chance_corrected_overlap(
    n_common: np.ndarray, n_bits_a: np.ndarray, n_bits_b: np.ndarray
) -> np.ndarray:
    """Estimate how many of the bits set in both filters come from shared features rather than chance."""
    expected = n_bits_a * n_bits_b / FILTER_BITS
    min_overlap = np.minimum(np.minimum(n_bits_a, n_bits_b), BITS_PER_FEATURE)
    is_significant = n_common >= np.maximum(
        expected + _SIGNIFICANCE * np.sqrt(expected), min_overlap
    )
    return is_significant * np.rint(
        FILTER_BITS
        * (n_common - expected)
        / (FILTER_BITS - n_bits_a - n_bits_b + n_common)
    )
