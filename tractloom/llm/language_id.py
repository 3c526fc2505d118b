"""Language identification with hyperdimensional profiles.

Each letter has a fixed random bipolar (+1/-1) vector. An n-gram vector is the product of its letter
vectors, each rotated by its position; a text vector is the sum of its n-gram vectors; and a language
prototype is the sum of its text vectors. A text is assigned to the prototype with the highest cosine
similarity (Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).

Letters are lowercased, and each run of other characters collapses to one space. N-grams are weighted by
the bit length of their count, so a heavily repeated word cannot dominate the prediction. All sums are
integers, which makes the prototypes independent of partitioning.

Cosine similarity grows with text length, so a paragraph in a related language outscores a greeting in
the correct one. The filter therefore compares each score with the typical score for that length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from tractloom.errors import InputError
from tractloom.llm.arrays import (
    HASH_MULTIPLIER,
    is_run_start,
    sizes_to_row_indices,
    pieces,
    mix64,
)
from tractloom.llm.documents import map_texts, readable

UNDETERMINED = "und"
_NGRAM_SIZE = 3
_NGRAMS_PER_PRODUCT = 256
_TEXTS_PER_PRODUCT = 1024
# Two standard deviations of the cosine similarity between unrelated 2048-dimensional vectors.
CHANCE_SCORE = 0.044
# Tolerance in standard deviations. With n distinct n-grams, a score's relative deviation is about 1 / sqrt(n).
_DEVIATIONS = 2.5

# Distinct n-gram counts in ascending order, and the typical score at each count.
Curve = tuple[np.ndarray, np.ndarray]
TypicalScores = dict[str, Curve]


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and a matrix with one prototype row per language."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_profiles(
    documents: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageProfiles:
    """Train one prototype per language from the full ``text`` of every row with a non-null ``lang``.

    ``dimensions`` must be a multiple of 64. Exceeding ``max_languages`` raises an error, which bounds the
    data collected and broadcast. Texts without letters are ignored, and rows are not deduplicated.
    """
    if dimensions < 64 * _NGRAM_SIZE or dimensions % 64:
        raise InputError(
            f"dimensions must be a multiple of 64 and at least {64 * _NGRAM_SIZE}"
        )

    def sum_vectors_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for lang_index, language in enumerate(languages.dictionary):
                texts = batch["text"].filter(languages.indices.to_numpy() == lang_index)
                total = sum(
                    _NgramMatrix(texts[chunk]).bundle_all(dimensions)
                    for chunk in pieces(texts)
                )
                if total.any():
                    yield pa.record_batch(
                        {"lang": [language.as_py()], "vector": [total]}
                    )

    partial_sums = _select_labelled_texts(documents).mapInArrow(
        sum_vectors_by_language, "lang string, vector array<long>"
    )
    sums = (
        partial_sums.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    entries = (
        sums.limit(max_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if len(entries) > max_languages * dimensions:
        raise InputError(f"the documents name more than {max_languages} languages")
    return LanguageProfiles(
        entries["lang"].unique().to_pylist(),
        entries["total"].to_numpy().reshape(-1, dimensions),
    )


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, output_col: str = "language"
) -> DataFrame:
    """Add or replace ``output_col`` with a ``struct<lang, score>`` prediction based on each full text.

    The score is the cosine similarity, clipped at 0; ties go to the first language by name. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` has no
    languages. All rows and other columns are preserved.
    """
    return documents.withColumn(
        output_col,
        _predict_language(documents.sparkSession, profiles, {}).dropFields("fit"),
    )


def compute_typical_scores(
    documents: DataFrame, profiles: LanguageProfiles, min_texts: int = 20
) -> TypicalScores:
    """Compute each language's median score by text length, from the documents used to train ``profiles``.

    Scoring is leave-one-out: each text's vector is subtracted from the prototype before they are compared.
    Lengths are bucketed by powers of two, and buckets with fewer than ``min_texts`` texts are estimated from
    their neighbours. Below its shortest bucket, a language follows the shape of the overall curve. Rows with
    no trained ``lang`` or no letters are ignored, and rows are not deduplicated.
    """
    prototypes_bc = documents.sparkSession.sparkContext.broadcast(profiles.prototypes)
    labels = pa.array(profiles.languages, pa.string())

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch["text"]):
                ngrams = _NgramMatrix(batch["text"][chunk])
                vectors = ngrams.bundle_each(prototypes_bc.value.shape[1])
                adjusted_prototypes = (
                    prototypes_bc.value[
                        pc.index_in(batch["lang"][chunk], labels).to_numpy()
                    ]
                    - vectors
                )
                scores = (
                    np.einsum(
                        "ij,ij->i",
                        _normalize_vectors(vectors),
                        _normalize_vectors(adjusted_prototypes),
                    )
                    .clip(0, 1)
                    .round(2)
                )
                yield pa.record_batch(
                    {
                        "lang": batch["lang"][chunk],
                        "n_grams": ngrams.n_distinct,
                        "score": scores,
                    }
                )

    labelled = _select_labelled_texts(documents).filter(
        col("lang").isin(profiles.languages)
    )
    histogram = (
        labelled.mapInArrow(
            score_leave_one_out, "lang string, n_grams long, score double"
        )
        .filter("n_grams > 0")
        .groupBy("lang", expr("length(bin(n_grams)) AS size_class"), "score")
        .agg(expr("count(*) AS n_texts"), expr("sum(n_grams) AS n_grams"))
    )
    buckets = histogram.groupingSets(
        [["lang", "size_class"], ["size_class"]], "lang", "size_class"
    ).agg(
        expr("sum(n_texts) AS n_texts"),
        expr("sum(n_grams) / sum(n_texts) AS length"),
        expr("percentile(score, 0.5, n_texts) AS median"),
    )
    by_language = buckets.filter(col("n_texts") >= min_texts).groupBy("lang")
    points = by_language.agg(
        expr("sort_array(collect_list(array(length, median)))")
    ).collect()
    typical_scores = {
        language: _drop_curve_outliers(*np.transpose(curve))
        for language, curve in points
    }
    overall_curve = typical_scores.pop(None, None)
    return {
        language: _extrapolate_curve(curve, overall_curve)
        for language, curve in typical_scores.items()
    }


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_score: float = 0.1,
    typical_scores: TypicalScores | None = None,
    min_fit: float = 2 / 3,
) -> DataFrame:
    """Return, unchanged, the rows whose text is in one of ``languages`` with a score of at least ``min_score``.

    If ``typical_scores`` is given, also drop texts that score significantly below ``min_fit`` times the typical
    score for their language and length. ``languages`` defaults to all trained languages. Null texts and texts
    without letters are always dropped.
    """
    allowed_languages = [
        lang
        for lang in (profiles.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    prediction = _predict_language(
        documents.sparkSession, profiles, typical_scores or {}
    )
    meets_thresholds = (prediction["score"] >= min_score) & (
        prediction["fit"] >= min_fit
    )
    return documents.filter(
        prediction["lang"].isin(allowed_languages) & meets_thresholds
    )


def _select_labelled_texts(documents: DataFrame) -> DataFrame:
    return documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), readable("text").alias("text")
    )


def _predict_language(
    spark: SparkSession, profiles: LanguageProfiles, typical_scores: TypicalScores
) -> Column:
    """Return the nearest language, its score, and ``fit``, an upper bound on the ratio of score to typical score."""
    labels = pa.array([*profiles.languages, UNDETERMINED])
    dimensions = profiles.prototypes.shape[1]
    prototypes_bc = spark.sparkContext.broadcast(
        _normalize_vectors(profiles.prototypes)
    )
    curves = {
        lang_index: typical_scores[lang]
        for lang_index, lang in enumerate(profiles.languages)
        if lang in typical_scores
    }

    def predict(texts: pa.Array) -> pa.Array:
        ngrams = _NgramMatrix(texts)
        cosines = np.full((len(texts), len(labels)), -2.0)
        cosines[:, :-1] = (
            _normalize_vectors(ngrams.bundle_each(dimensions)) @ prototypes_bc.value.T
        ).round(9)
        best = np.where(ngrams.has_letters, cosines.argmax(axis=1), len(labels) - 1)
        scores = cosines[np.arange(len(texts)), best].clip(0, 1)
        fits = np.full(len(texts), np.inf)
        for lang_index in curves.keys() & set(best.tolist()):
            fits[best == lang_index] = _goodness_of_fit(
                scores[best == lang_index],
                ngrams.n_distinct[best == lang_index],
                curves[lang_index],
            )
        return pa.StructArray.from_arrays(
            [labels.take(best), scores, fits], ["lang", "score", "fit"]
        )

    def predict_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict(texts[chunk]) for chunk in _iter_chunks(texts)]
        )

    return map_texts(
        "text", predict_in_chunks, "struct<lang: string, score: double, fit: double>"
    )


def _iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices bounded by both byte size and row count."""
    for chunk in pieces(texts):
        for start in range(chunk.start, chunk.stop, _TEXTS_PER_PRODUCT):
            yield slice(start, min(start + _TEXTS_PER_PRODUCT, chunk.stop))


def _drop_curve_outliers(lengths: np.ndarray, medians: np.ndarray) -> Curve:
    """Cap medians so the curve is non-decreasing and grows no faster than the square root of the length.

    A bucket above that bound is dominated by duplicates of one text.
    """
    return lengths, (medians * np.sqrt(np.maximum(lengths[:, None] / lengths, 1))).min(
        axis=1
    )


def _extrapolate_curve(curve: Curve, overall_curve: Curve) -> Curve:
    (lengths, medians), (overall_lengths, overall_medians) = curve, overall_curve
    is_shorter = np.frexp(overall_lengths)[1] < np.frexp(lengths[0])[1]
    scale = medians[0] / _expected_score(lengths[0], overall_curve)
    return np.append(overall_lengths[is_shorter], lengths), np.append(
        scale * overall_medians[is_shorter], medians
    )


def _expected_score(n_grams: np.ndarray, curve: Curve) -> np.ndarray:
    lengths, medians = curve
    return np.maximum(
        np.interp(np.sqrt(n_grams), np.sqrt([0, *lengths]), [0, *medians]), 1e-9
    )


def _goodness_of_fit(
    scores: np.ndarray, n_grams: np.ndarray, curve: Curve
) -> np.ndarray:
    return scores / _expected_score(n_grams, curve) + _DEVIATIONS / np.sqrt(n_grams)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _normalize_char(character: str) -> int:
    """Return the lowercase code point of a letter, mapping other characters to a space.

    Combining marks are preserved because many scripts use them for vowels.
    """
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


class _NgramMatrix:
    """Sparse matrix of n-gram weights for a batch of texts, sorted by n-gram."""

    def __init__(self, texts: pa.Array):
        padded = [f" {text} " for text in texts.to_pylist()]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        row_indices = sizes_to_row_indices(np.array([len(text) for text in padded]))
        unique_codes = np.flatnonzero(np.bincount(codes))
        self._alphabet, symbol_ids = np.unique(
            [_normalize_char(chr(code)) for code in unique_codes], return_inverse=True
        )
        code_to_symbol = np.zeros(unique_codes[-1] + 1, np.int64)
        is_letter = np.zeros(unique_codes[-1] + 1, bool)
        code_to_symbol[unique_codes], is_letter[unique_codes] = symbol_ids, [
            chr(code).isalpha() for code in unique_codes
        ]
        is_text_start = is_run_start(row_indices)
        self.has_letters = np.logical_or.reduceat(
            is_letter.take(codes), np.flatnonzero(is_text_start)
        )

        # The space sorts first in the alphabet, so it is symbol 0.
        symbols = code_to_symbol.take(codes)
        in_word = symbols > 0
        keep_indices = np.flatnonzero(in_word | np.roll(in_word, 1) | is_text_start)
        symbols = symbols.take(keep_indices)
        row_indices = row_indices.take(keep_indices)
        n_grams = max(len(symbols) - _NGRAM_SIZE + 1, 0)
        keys = symbols[:n_grams].copy()
        for offset in range(1, _NGRAM_SIZE):
            keys *= len(self._alphabet)
            keys += symbols[offset : offset + n_grams]
        row_bits = len(texts).bit_length()
        keys = np.sort(
            (keys << row_bits | row_indices[:n_grams])[
                row_indices[:n_grams] == row_indices[_NGRAM_SIZE - 1 :]
            ]
        )

        run_starts = np.flatnonzero(is_run_start(keys))
        ngrams = keys[run_starts] >> row_bits
        self._owners = keys[run_starts] & (1 << row_bits) - 1
        self._weights = np.frexp(np.diff(run_starts, append=len(keys)))[1]
        self.n_distinct = np.bincount(self._owners, minlength=len(texts))
        is_new_ngram = is_run_start(ngrams)
        self._grams = ngrams[is_new_ngram]
        self._columns = np.cumsum(is_new_ngram) - 1

    def bundle_each(self, dimensions: int) -> np.ndarray:
        """Return one vector per text."""
        n_texts = len(self.has_letters)
        bit_sums = np.zeros((n_texts, dimensions), np.float32)
        for start, bits in self._gram_bits(dimensions):
            entries = slice(*np.searchsorted(self._columns, [start, start + len(bits)]))
            weights = np.zeros((n_texts, len(bits)), np.float32)
            weights[self._owners[entries], self._columns[entries] - start] = (
                self._weights[entries]
            )
            bit_sums += weights @ bits
        return np.bincount(self._owners, self._weights, n_texts)[:, None] - 2 * bit_sums

    def bundle_all(self, dimensions: int) -> np.ndarray:
        """Return the sum of all text vectors."""
        weights = np.bincount(self._columns, self._weights).astype(np.float32)
        total = np.full(dimensions, self._weights.sum(), np.int64)
        for start, bits in self._gram_bits(dimensions):
            total -= 2 * (weights[start : start + len(bits)] @ bits).astype(np.int64)
        return total

    def _gram_bits(self, dimensions: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(start index, n-gram bit vectors)`` in batches. A set bit represents -1, so binding is XOR."""
        seeds = self._alphabet[:, None] << 32 | np.arange(dimensions // 64)
        letter_vectors = mix64(seeds.astype(np.uint64) * HASH_MULTIPLIER)
        rotated = [
            np.roll(letter_vectors, offset, axis=1) for offset in range(_NGRAM_SIZE)
        ]
        for start in range(0, len(self._grams), _NGRAMS_PER_PRODUCT):
            symbols = np.unravel_index(
                self._grams[start : start + _NGRAMS_PER_PRODUCT],
                [len(letter_vectors)] * _NGRAM_SIZE,
            )
            ngram_vectors = np.bitwise_xor.reduce(
                [vectors[symbol] for vectors, symbol in zip(rotated, symbols)]
            )
            yield start, np.unpackbits(ngram_vectors.view(np.uint8), axis=1).astype(
                np.float32
            )
