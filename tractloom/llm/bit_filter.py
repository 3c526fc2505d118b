"""A Bloom filter of bounded size for 64-bit hashes, with three bits in one word per hash."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

# 2 ** 21 words are 16 MB. With more hashes than suit that size, only false positives grow.
_MAX_ADDRESS_BITS = 21
_BIT_FIELDS = (20, 26, 32)


class BloomFilter:
    """Says which hashes may be in a set. It never misses one that is."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._shift = np.uint64(65 - len(words).bit_length())

    @classmethod
    def _empty(cls, n_hashes: int) -> BloomFilter:
        return cls(
            np.zeros(
                1 << min(max(n_hashes.bit_length() + 1, 14), _MAX_ADDRESS_BITS),
                np.uint64,
            )
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> BloomFilter:
        made = cls._empty(len(hashes))
        np.bitwise_or.at(made.words, hashes >> made._shift, _bit_masks(hashes))
        return made

    @classmethod
    def of_column(cls, rows: DataFrame, column: str, n_rows: int) -> BloomFilter:
        """Built by an aggregation, so that no more than the filter's own words leave the executors."""
        made = cls._empty(n_rows)
        bits = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({column}, {field}) & 63))"
            for field in _BIT_FIELDS
        )
        words = (
            rows.groupBy(shiftrightunsigned(column, int(made._shift)))
            .agg(expr(f"bit_or({bits})"))
            .toArrow()
        )
        made.words[words[0].to_numpy()] = words[1].to_numpy().view(np.uint64)
        return made

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of the hashes that may be in the set."""
        words = self.words.take((hashes >> self._shift).view(np.int64))
        occupied = np.flatnonzero(words != 0)
        bits = _bit_masks(hashes[occupied])
        return occupied[words[occupied] & bits == bits]


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(hashes), np.uint64)
    for field in _BIT_FIELDS:
        bits |= np.uint64(1) << (hashes >> np.uint64(field) & np.uint64(63))
    return bits
