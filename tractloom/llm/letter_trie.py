"""A letter-count trie for finding words at edit distance 1.

Letters are divided into groups, and a word's *path* is its letter count in each group. The trie has one
level per group. An insertion increments one count, a deletion decrements one, and a substitution does
both or neither. A depth-first search with a budget of one increment and one decrement therefore reaches
every leaf that contains a word one edit away. Traversal is vectorized over a batch of query words.

Words in the same leaf are roughly anagrams, and there can be many. Since a single edit leaves one half
of a word intact, only those that share a half with the query are verified character by character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractloom.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    is_run_start,
    sizes_to_row_indices,
    concat_ranges,
    mix64,
)
from tractloom.llm.words import hash_bytes

# Each group covers two letters of a-z. Counts wrap at 16, so a path fits in 52 bits and is exact as a double.
_N_GROUPS = 13
_RADIX = 16
_PLACE_VALUES = _RADIX ** np.arange(_N_GROUPS - 1, -1, -1)
_LETTERS_PER_COMPARISON = 1 << 20

# Maps (level, nodes, count per node) to (children, mask of children to descend into, mask of terminal children).
Step = Callable[
    [int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def paths_of(words: pa.Array) -> pa.Array:
    """Encode each word's per-group letter counts as the digits of one integer."""
    packed = _PackedWords(words)
    flat_indices = (
        sizes_to_row_indices(packed.lengths) * _N_GROUPS + packed.letters % _N_GROUPS
    )
    counts = np.bincount(flat_indices, minlength=len(words) * _N_GROUPS).reshape(
        -1, _N_GROUPS
    )
    return pa.array(counts % _RADIX @ _PLACE_VALUES)


def _traverse_depth_first(
    step: Step, paths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield ``(word indices, nodes, length delta)`` for the searches that terminate on each branch."""

    def descend(
        level: int,
        word_indices: np.ndarray,
        nodes: np.ndarray,
        inserts: int,
        deletes: int,
    ) -> Iterator[tuple]:
        counts = paths[word_indices] // _PLACE_VALUES[level]
        for delta in range(-deletes, inserts + 1):
            children, should_descend, is_terminal = step(
                level, nodes, (counts + delta) % _RADIX
            )
            inserts_left = inserts - (delta > 0)
            deletes_left = deletes - (delta < 0)
            if is_terminal.any():
                yield word_indices[is_terminal], children[
                    is_terminal
                ], deletes_left - inserts_left
            if should_descend.any():
                yield from descend(
                    level + 1,
                    word_indices[should_descend],
                    children[should_descend],
                    inserts_left,
                    deletes_left,
                )

    return descend(
        0, np.arange(len(paths)), np.zeros(len(paths), np.int64), inserts=1, deletes=1
    )


class ShardBoundaries:
    """Sorted paths that range-partition a trie into shards. A leaf on a boundary spans all adjacent shards."""

    def __init__(self, paths: np.ndarray):
        self._paths = paths

    def homes(self, paths: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the single shard that stores each word. ``salts`` spread a split leaf's words across its shards."""
        first_shard, n_shards = self._shards(paths, 1)
        return first_shard + salts % n_shards

    def within_reach(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct ``(word index, shard)`` pairs for shards that may store the word or a word one edit away."""
        encoded_pairs = [paths[:0]]
        total_shards = len(self._paths) + 1
        for word_indices, min_paths, _ in _traverse_depth_first(self._step, paths):
            first_shard, n_shards = self._shards(min_paths, 1)
            encoded_pairs.append(
                np.repeat(word_indices, n_shards) * total_shards
                + concat_ranges(first_shard, n_shards)
            )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), total_shards)

    def _shards(
        self, min_paths: np.ndarray, n_paths: int
    ) -> tuple[np.ndarray, np.ndarray]:
        first_shard = np.searchsorted(self._paths, min_paths)
        return (
            first_shard,
            np.searchsorted(self._paths, min_paths + n_paths) - first_shard + 1,
        )

    def _step(
        self, level: int, nodes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance one level, stopping at subtrees with no shard boundary. A node's id is its subtree's minimum path."""
        children = nodes + counts * _PLACE_VALUES[level]
        is_split = (self._shards(children, _PLACE_VALUES[level])[1] > 1) & (
            level < _N_GROUPS - 1
        )
        return children, is_split, ~is_split


class Lexicon:
    """A letter-count trie over distinct, non-empty words."""

    def __init__(self, words: pa.Array, paths: np.ndarray):
        self._words = _PackedWords(words)
        self._children = []
        nodes, n_nodes = np.zeros(len(paths), np.int64), 1
        for place_value in _PLACE_VALUES:
            branches, nodes = np.unique(
                nodes * _RADIX + paths // place_value % _RADIX, return_inverse=True
            )
            self._children.append(np.full(n_nodes * _RADIX, -1, np.int32))
            n_nodes = len(branches)
            self._children[-1][branches] = np.arange(n_nodes)
        bucket_keys = _shelves(nodes, self._words.halves(0)).ravel()
        order = np.argsort(bucket_keys)
        self._shelves = bucket_keys[order]
        self._shelved = order // 2

    def near(self, words: pa.Array, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``(query index, lexicon index)`` pairs whose edit distance is exactly 1."""
        queries = _PackedWords(words)
        matches = [paths[:0]]
        half_hashes = {
            length_delta: queries.halves(length_delta) for length_delta in (-1, 0, 1)
        }
        for word_indices, leaves, length_delta in _traverse_depth_first(
            self._step, paths
        ):
            lookup_keys = _shelves(
                leaves, half_hashes[length_delta][word_indices]
            ).ravel()
            starts = np.searchsorted(self._shelves, lookup_keys)
            hits = np.flatnonzero(
                self._shelves.take(starts, mode="clip") == lookup_keys
            )
            starts = starts[hits]
            hit_queries = word_indices[hits // 2]
            bucket_sizes = (
                np.searchsorted(self._shelves, lookup_keys[hits], "right") - starts
            )
            batch_ids = (
                sizes_to_offsets(bucket_sizes * queries.lengths[hit_queries])[:-1]
                // _LETTERS_PER_COMPARISON
            )
            for batch in np.split(
                np.arange(len(hit_queries)), np.flatnonzero(is_run_start(batch_ids))
            )[1:]:
                query_ids = np.repeat(hit_queries[batch], bucket_sizes[batch])
                candidate_ids = self._shelved[
                    concat_ranges(starts[batch], bucket_sizes[batch])
                ]
                matches.append(
                    (query_ids << 32 | candidate_ids)[
                        _is_one_edit_apart(
                            queries, query_ids, self._words, candidate_ids
                        )
                    ]
                )
        return np.divmod(np.unique(np.concatenate(matches)), 1 << 32)

    def _step(
        self, level: int, nodes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        children = self._children[level][nodes * _RADIX + counts]
        return (
            children,
            (children >= 0) & (level < _N_GROUPS - 1),
            (children >= 0) & (level == _N_GROUPS - 1),
        )


def _shelves(leaves: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
    """Return bucket keys that combine each word's leaf with the hash of each of its halves."""
    return mix64(leaves.astype(np.uint64))[:, None] + half_hashes


class _PackedWords:
    """A batch of words stored as one contiguous array of code points."""

    def __init__(self, words: pa.Array):
        self.letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.lengths)[:-1]

    def halves(self, length_delta: int) -> np.ndarray:
        """Hash each word's prefix and suffix, sized as the halves of a word ``length_delta`` letters longer."""
        target_len = self.lengths + length_delta
        raw_bytes = self.letters.view(np.uint8)
        prefix_len = target_len // 2
        suffix_len = target_len - target_len // 2
        prefix_hashes = hash_bytes(raw_bytes, 4 * self.starts, 4 * prefix_len)
        suffix_hashes = hash_bytes(
            raw_bytes, 4 * (self.starts + self.lengths - suffix_len), 4 * suffix_len
        )
        return (
            np.column_stack([prefix_hashes, mix64(suffix_hashes)])
            + (target_len.view(np.uint64) * HASH_MULTIPLIER)[:, None]
        )


def _is_one_edit_apart(
    a: _PackedWords, indices_a: np.ndarray, b: _PackedWords, indices_b: np.ndarray
) -> np.ndarray:
    """Check whether each pair is exactly one edit apart, using the lengths of its common prefix and suffix."""
    len_a = a.lengths[indices_a]
    len_b = b.lengths[indices_b]
    min_len = np.minimum(len_a, len_b)
    max_len = np.maximum(len_a, len_b)
    pair_indices = sizes_to_row_indices(min_len)
    positions = concat_ranges(0, min_len)
    pair_starts = sizes_to_offsets(min_len)[:-1]

    def get_match_length(
        start_a: np.ndarray, start_b: np.ndarray, direction: int
    ) -> np.ndarray:
        is_equal = (
            a.letters[start_a[pair_indices] + direction * positions]
            == b.letters[start_b[pair_indices] + direction * positions]
        )
        return np.minimum.reduceat(
            np.where(is_equal, min_len[pair_indices], positions), pair_starts
        )

    prefix_len = get_match_length(a.starts[indices_a], b.starts[indices_b], 1)
    suffix_len = get_match_length(
        a.starts[indices_a] + len_a - 1, b.starts[indices_b] + len_b - 1, -1
    )
    return (
        (max_len - min_len <= 1)
        & (prefix_len < max_len)
        & (prefix_len + suffix_len >= max_len - 1)
    )
