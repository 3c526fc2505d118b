"""Language-agnostic text features based on character, word, line and repetition statistics."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tractloom.llm.arrays import to_list_column, is_run_start, sizes_to_row_indices
from tractloom.llm.documents import map_texts
from tractloom.llm.words import TokenizedTexts

_CHARACTER_KINDS = (
    "letter",
    "capital",
    "digit",
    "stop",
    "comma",
    "symbol",
    "space",
    "line_break",
    "control",
)
_LETTER, _CAPITAL, _DIGIT, _STOP, _COMMA, _SYMBOL, _SPACE, _LINE_BREAK, _CONTROL = (
    range(len(_CHARACTER_KINDS))
)
_RUN_LENGTHS = (1, 2, 3, 8)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 24

MEASURES = (
    *_CHARACTER_KINDS,
    "capital_opening",
    "symbol_opening",
    "symbol_ending",
    "finished_line",
    "brevity",
    "short_word",
    "long_word",
    "word_said_twice",
    "commonest_word",
    *(f"repeated_run_of_{n_words}" for n_words in _RUN_LENGTHS),
)
# Including each ratio's square root lets a linear model learn an optimum at an intermediate value.
FEATURES = (*MEASURES, *(f"root_{name}" for name in MEASURES))


def text_features(text: Column | str) -> Column:
    """Compute ``FEATURES`` over the full text as an array of values in [0, 1]. Null is treated as empty."""
    return map_texts(text, _compute_features, "array<float>")


def _compute_features(texts: pa.Array) -> pa.Array:
    ratios = np.column_stack([*_character_ratios(texts), *_word_ratios(texts)])
    features = np.hstack([ratios, np.sqrt(ratios)]).astype(np.float32)
    return to_list_column(features.ravel(), np.full(len(texts), len(FEATURES)))


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character in ".?!。？！":
        return _STOP
    if character in ",;:、，":
        return _COMMA
    if character.isupper():
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "C": _CONTROL}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _character_ratios(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the character-level ratios, all derived from bigram counts of character kinds."""
    terminated_texts = [f"{text}\n" for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join(terminated_texts).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    kind_lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
    kind_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    kinds = kind_lookup.take(code_points)
    n_kinds = len(_CHARACTER_KINDS)
    bins = sizes_to_row_indices(
        np.array([len(text) for text in terminated_texts])
    ) * n_kinds**2 + (np.roll(kinds, 1) * n_kinds + kinds)
    bigram_counts = np.bincount(bins, minlength=len(texts) * n_kinds**2).reshape(
        -1, n_kinds, n_kinds
    )

    def normalize(counts: np.ndarray) -> np.ndarray:
        return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).T

    whitespace = [_SPACE, _LINE_BREAK]
    visible = slice(_SPACE)
    yield from normalize(bigram_counts.sum(axis=1))
    yield from normalize(bigram_counts[:, whitespace, visible].sum(axis=1))[
        [_CAPITAL, _SYMBOL]
    ]
    yield normalize(bigram_counts[:, visible, whitespace].sum(axis=2))[_SYMBOL]
    yield normalize(bigram_counts[:, visible, _LINE_BREAK])[_STOP]


def _word_ratios(texts: pa.Array) -> Iterator[np.ndarray]:
    words = TokenizedTexts(texts, lower=True)
    row_indices = words.owners()
    n_bytes = words.ends - words.starts
    row_bits = np.uint64(len(texts).bit_length())

    def compute_ratio(matched_rows: np.ndarray) -> np.ndarray:
        return np.bincount(matched_rows, minlength=len(texts)) / np.maximum(
            words.counts, 1
        )

    def find_duplicate_ngrams(n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Sort each text's n-grams by hash and return their row indices and a mask of those equal to the previous."""
        starts = words.run_starts(n_words)
        row_prefixes = row_indices[starts].view(np.uint64) << np.uint64(64) - row_bits
        return row_indices[starts], ~is_run_start(
            np.sort(row_prefixes | words.hash_runs(starts, n_words) >> row_bits)
        )

    yield 1 / np.sqrt(1 + words.counts)
    yield compute_ratio(row_indices[n_bytes <= _SHORT_WORD_BYTES])
    yield compute_ratio(row_indices[n_bytes >= _LONG_WORD_BYTES])
    yield compute_ratio(row_indices[~is_run_start(row_indices, words.hashes)])
    duplicates_by_length = {
        n_words: find_duplicate_ngrams(n_words) for n_words in _RUN_LENGTHS
    }
    group_starts = np.flatnonzero(~duplicates_by_length[1][1])
    max_frequencies = np.zeros(len(texts))
    np.maximum.at(
        max_frequencies,
        row_indices[group_starts],
        np.diff(group_starts, append=len(row_indices)).astype(float),
    )
    yield max_frequencies / np.maximum(words.counts, 1)
    yield from (
        compute_ratio(ngram_rows[is_duplicate])
        for ngram_rows, is_duplicate in duplicates_by_length.values()
    )
