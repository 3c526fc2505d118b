"""Substring deduplication: remove passages that already appear in an earlier document.

The first pass hashes only short anchors, sampled in each period at the positions of a difference cover.
For any two positions, some shift smaller than the period puts both on the cover, so two identical
windows always contain an identical anchor at the same offset (Burkhardt and Kärkkäinen, "Fast
Lightweight Suffix Array Construction and Checking", 2003). Duplicate anchors are then extended to the
full windows around them, and the earliest document is looked up only for those candidate windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tractloom.errors import InputError
from tractloom.llm.arrays import (
    to_binary_column,
    covered,
    to_list_column,
    is_run_start,
    concat_ranges,
)
from tractloom.llm.blocks import BLOCK_BYTES, DocumentBlocks, lookup_hash_values
from tractloom.llm.tallies import FAN_OUT
from tractloom.llm.words import TokenizedTexts

# Perfect difference covers by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
_SECOND_MULTIPLIER = np.uint64(0xD1342543DE82EF93)
_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long, kept_text string,
    removed array<struct<first_word: long, n_words: long>>"""


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Deduplicate passages and return ``(doc_id, n_words, n_removed, kept_text, removed)`` per input row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is in
    a window of ``window_words`` consecutive words that also appears in an input document with a smaller id.
    ``kept_text`` joins the remaining words with single spaces; ``removed`` lists removed spans by word index.

    Duplicates within a document or between rows with the same id are retained. Rows with a null id are
    excluded from matching. A null text has no words. Other columns are ignored, and empty input produces
    an empty result. ``block_bytes`` and ``fan_out`` affect only how the work is partitioned.
    """
    if window_words < 1:
        raise InputError("a window needs at least one word")

    def hash_anchors(block: pa.Table) -> np.ndarray:
        return _AnchoredBlock(block, window_words).anchor_hashes

    def hash_candidate_windows(
        block: pa.Table, anchor_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        anchored = _AnchoredBlock(block, window_words)
        starts = anchored.extend(anchor_counts)
        keys = anchored.words.hash_runs(starts, window_words, _SECOND_MULTIPLIER)
        return (
            anchored.words.hash_runs(starts, window_words),
            keys,
            anchored.ids_at(starts),
        )

    def deduplicate_block(
        block: pa.Table, anchor_counts: np.ndarray, earliest_ids: np.ndarray
    ) -> pa.Table:
        anchored = _AnchoredBlock(block, window_words)
        starts = anchored.extend(anchor_counts)
        window_min_ids = lookup_hash_values(
            earliest_ids, np.int64, anchored.words.hash_runs(starts, window_words)
        )
        duplicate_starts = starts[window_min_ids < anchored.ids_at(starts)]
        return anchored.without(
            covered(
                len(anchored.owners), duplicate_starts, duplicate_starts + window_words
            )
        )

    blocks = DocumentBlocks(documents, block_bytes, fan_out)
    anchor_counts = blocks.count(hash_anchors)
    earliest_ids = blocks.minimum(hash_candidate_windows, anchor_counts)
    return blocks.apply(deduplicate_block, _RESULT_SCHEMA, anchor_counts, earliest_ids)


class _AnchoredBlock:
    """The words and anchors of one block of documents."""

    def __init__(self, block: pa.Table, window_words: int):
        self.ids = pc.struct_field(block["doc"], "doc_id")
        self.words = TokenizedTexts(block["text"])
        self.owners = self.words.owners()
        self._window_words = window_words
        # A longer period gives fewer but shorter anchors, which produce more false positives.
        self._period = max(
            period for period in DIFFERENCE_COVERS if 2 * period <= window_words + 1
        )
        anchor_words = window_words - self._period + 1

        is_eligible = self.ids.is_valid().to_numpy() & (
            self.words.counts >= window_words
        )
        n_positions = np.where(is_eligible, self.words.run_counts(anchor_words), 0)
        on_cover = np.isin(
            np.arange(n_positions.max()) % self._period, DIFFERENCE_COVERS[self._period]
        )
        self._anchors = concat_ranges(self.words.offsets[:-1], n_positions)[
            on_cover[concat_ranges(0, n_positions)]
        ]
        self.anchor_hashes = self.words.hash_runs(self._anchors, anchor_words)

    def ids_at(self, word_indices: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(0).to_numpy()[self.owners[word_indices]]

    def extend(self, anchor_counts: np.ndarray) -> np.ndarray:
        """Return the starting word index of every window that contains a duplicate anchor."""
        duplicate_anchors = self._anchors[
            lookup_hash_values(anchor_counts, np.uint32, self.anchor_hashes) > 1
        ]
        row_indices = self.owners[duplicate_anchors]
        min_starts = np.maximum(
            duplicate_anchors - self._period + 1, self.words.offsets[row_indices]
        )
        max_starts = np.minimum(
            duplicate_anchors, self.words.offsets[row_indices + 1] - self._window_words
        )
        return np.flatnonzero(covered(len(self.owners), min_starts, max_starts + 1))

    def without(self, is_removed: np.ndarray) -> pa.Table:
        """Build the result rows from a boolean mask of the words to remove."""
        run_starts = np.flatnonzero(is_run_start(self.owners, is_removed))
        lengths = np.diff(run_starts, append=len(is_removed))[is_removed[run_starts]]
        run_starts = run_starts[is_removed[run_starts]]
        first_words = run_starts - self.words.offsets[self.owners[run_starts]]
        removed_spans = pa.StructArray.from_arrays(
            [first_words, lengths], ["first_word", "n_words"]
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "n_words": self.words.counts,
                "n_removed": self._per_text(run_starts, lengths),
                "kept_text": self._joined(np.flatnonzero(~is_removed)),
                "removed": to_list_column(removed_spans, self._per_text(run_starts)),
            }
        )

    def _per_text(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.owners[word_indices], weights, len(self.ids)).astype(
            np.int64
        )

    def _joined(self, word_indices: np.ndarray) -> pa.Array:
        """Join each text's selected words, replacing the byte after each non-final word with a space."""
        has_next = ~np.roll(is_run_start(self.owners[word_indices]), -1)
        starts = self.words.starts[word_indices]
        ends = self.words.ends[word_indices] + has_next
        content = self.words.content.copy()
        content[ends[has_next] - 1] = ord(" ")
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) & 1 == 1, segment_lengths)
        return to_binary_column(
            content[keep_mask], self._per_text(word_indices, ends - starts)
        ).view(pa.string())
