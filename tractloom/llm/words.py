"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tractloom.llm.arrays import (
    HASH_MULTIPLIER,
    get_bytes_and_offsets,
    sliding_uint64_view,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    mix64,
)

# The two word definitions as Spark regex patterns. The matching UTF-8 byte predicates are below.
NON_SPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def non_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (content > 32) | (content < 9) | ((content > 13) & (content < 32))


def alphanumeric(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are digits, a-z or non-ASCII. Expects lowercased text."""
    return (
        ((content >= 97) & (content <= 122))
        | ((content >= 48) & (content <= 57))
        | (content >= 128)
    )


class TokenizedTexts:
    """The words of a text column, indexed consecutively across all texts.

    ``starts`` and ``ends`` locate each word in ``content``, and ``hashes`` identify it. For each text,
    ``counts`` holds its word count and ``offsets`` the index of its first word. A null text has no words.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        is_word_byte: Callable = non_space,
        lower: bool = False,
    ):
        content, byte_offsets = get_bytes_and_offsets(texts)
        if lower:
            content = content + ((content >= 65) & (content <= 90)).view(
                np.uint8
            ) * np.uint8(32)
        word_mask = is_word_byte(content)
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[byte_offsets] = False
        self.content = content
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = hash_bytes(content, self.starts, self.ends - self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return sizes_to_row_indices(self.counts)

    def run_counts(self, n_words: int) -> np.ndarray:
        """Return the number of n-grams of length ``n_words`` in each text."""
        return np.maximum(self.counts - n_words + 1, 0)

    def run_starts(self, n_words: int) -> np.ndarray:
        """Return the index of the first word of each n-gram of length ``n_words``."""
        return concat_ranges(self.offsets[:-1], self.run_counts(n_words))

    def hash_runs(
        self,
        start_indices: np.ndarray,
        n_words: int,
        multiplier: np.uint64 = HASH_MULTIPLIER,
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``n_words`` words at each start index. The multiplier must be odd."""
        hashes = self.hashes.take(start_indices)
        for step in range(1, n_words):
            hashes *= multiplier
            hashes += self.hashes[step:].take(start_indices)
        return hashes

    def shingles(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and their count per text. A text with 1 to ``n_words`` words is one shingle."""
        sizes = np.maximum(self.run_counts(n_words), self.counts > 0)
        offsets = sizes_to_offsets(sizes)
        hashes = np.empty(offsets[-1], np.uint64)
        hashes[np.repeat(self.counts >= n_words, sizes)] = self.hash_runs(
            self.run_starts(n_words), n_words
        )
        for word_count in range(1, n_words):
            short_texts = np.flatnonzero(self.counts == word_count)
            hashes[offsets[short_texts]] = self.hash_runs(
                self.offsets[short_texts], word_count
            )
        return hashes, sizes


def hash_bytes(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range, processed in eight-byte chunks."""
    chunks = sliding_uint64_view(content)

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip"))
            + bytes_left.view(np.uint64) * HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    extra_hashes = hash_chunks(
        starts[range_indices] + chunk_offsets, lengths[range_indices] - chunk_offsets
    )
    hashes[long_ranges] += np.add.reduceat(
        extra_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes
