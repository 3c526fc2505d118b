"""Encode batches of texts to token ids with the tokenizers library, caching the ids of common words.

A byte-level tokenizer never merges across a boundary from non-whitespace to whitespace. Texts are split
into segments at those boundaries, only the distinct segments are encoded, and the ids are reassembled.
This produces the same ids several times faster. Other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tractloom.llm.arrays import (
    CHUNK_BYTES,
    to_binary_column,
    get_bytes_and_offsets,
    to_list_column,
    sizes_to_offsets,
    pieces,
)

# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_SEGMENTS_PER_CALL = 128
_MAX_CACHE_BYTES = 16 << 20


class Encoder:
    """A tokenizer, loaded from a JSON string, that adds no special tokens and never truncates."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._cuts_safely = _is_plain_byte_level(self._tokenizer, vocabulary)
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_cuttings = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text. Fastest on batches of a few megabytes."""
        if not self._cuts_safely:
            return self._encode_whole(texts)
        segments, text_offsets = _split_texts(texts)
        dict_encoded = segments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()[text_offsets])

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        """Return each segment's token ids, caching the earliest segments seen, which include the common ones."""
        match_indices = pc.index_in(self._known_cuttings, distinct_segments)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        uncached = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_ids) + np.arange(
            len(uncached)
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                *(self._encode_cuttings(uncached[chunk]) for chunk in pieces(uncached)),
            ]
        )
        if (
            ids.nbytes + self._known_cuttings.nbytes + uncached.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known_cuttings, self._known_ids = (
                pa.concat_arrays([self._known_cuttings, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_cuttings(self, segments: pa.Array) -> pa.Array:
        """Concatenate segments where safe, encode them, and split the ids back into segments by byte offset."""
        data, offsets = get_bytes_and_offsets(segments)
        is_batch_start = ~_is_split_point(data, offsets[:-1])
        is_batch_start[::_SEGMENTS_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary_column(
                data, np.diff(offsets[:-1][is_batch_start], append=len(data))
            )
        )
        return to_list_column(
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)),
        )


def _is_plain_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and all(
            all("!" <= character <= "~" for character in token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _is_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a space or line feed follows a character known not to be whitespace."""
    current, prev, prev2 = (data.take(positions - lag, mode="clip") for lag in range(3))
    return (
        ((current == 32) | (current == 10))
        & (prev > 32)
        & ((prev < 128) | ~_IS_UNICODE_SPACE_BYTE[prev2])
    )


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts and return a flat array of segments, with each text's offset into that array."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), CHUNK_BYTES):
        spaces = start + np.flatnonzero(data[start : start + CHUNK_BYTES] <= 32)
        is_boundary[spaces[_is_split_point(data, spaces)]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_column(data, np.diff(boundaries)), np.searchsorted(
        boundaries, offsets
    )
