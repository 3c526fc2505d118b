"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

A benchmark window is a set of positional shingles. A document span of the same length contains the
window if enough of those shingles match at the same positions. If up to ``d`` may be missing, at least
one of any ``d + 1`` must match, so only each window's ``d + 1`` rarest shingles are indexed (Chaudhuri,
Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).

The first pass over the corpus counts the benchmark's shingles. The second emits each occurrence of an
indexed shingle with its surrounding words. Those few rows are joined to the index, filtered by length
and position, and verified word by word. A window shared by many items, such as a common prompt, is
indexed and verified once, and its items are joined back at the end. The texts are never shuffled and
every broadcast is bounded in size, so the benchmark can be arbitrarily large.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    lit,
    regexp_extract_all,
    size,
    translate,
    zip_with,
)

from tractloom.errors import InputError
from tractloom.llm.arrays import to_binary_column, to_list_column, pieces, concat_ranges
from tractloom.llm.bit_filter import BloomFilter
from tractloom.llm.documents import KEY_TYPE, select_keyed_rows, select_keyed_texts
from tractloom.llm.words import ALPHANUMERIC_WORD_PATTERN, TokenizedTexts, alphanumeric
from tractloom.operators.skew import find_hot_keys, salted_join
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
)

_MATCHES_SCHEMA = f"""doc {KEY_TYPE}, n_words long,
    sightings array<struct<token: long, position: long, excerpt_start: long, excerpt: string>>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``(doc_id, n_words, hit_words, item_ids)`` for every input row, including duplicates.

    Words are runs of digits, a-z and non-ASCII characters, with A-Z lower-cased. Each run of
    ``window_words`` consecutive words in a benchmark ``text`` is a window, and a shorter item forms a
    single window. A span that matches at least ``min_containment`` of a window's shingles is a hit; a
    value of 1 requires an exact match. ``hit_words`` holds the sorted indices of the words in any hit,
    and ``item_ids`` the distinct ids of the matched items, as sorted strings.

    A null text in either table is treated as empty. An item with a null id produces hits but is omitted
    from ``item_ids``. Other columns are ignored. An empty benchmark produces no hits.
    """
    contamination = _compute_contamination(
        documents, benchmark, window_words, shingle_words, min_containment
    )
    return contamination.select("doc.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a hit and return the rest unchanged."""
    contamination = _compute_contamination(
        documents, benchmark, window_words, shingle_words, min_containment
    )
    contaminated_keys = materialize(
        contamination.filter("size(hit_words) > 0").select("doc").distinct()
    )
    return (
        select_keyed_rows(documents)
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )


def _compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise InputError(
            "windows and shingles need a word, and the containment must be above 0 and at most 1"
        )
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)

    def broadcast_filter(tokens: DataFrame, n_tokens: int) -> Broadcast:
        return spark.sparkContext.broadcast(
            BloomFilter.of_column(tokens, "token", n_tokens).words
        )

    def compute() -> DataFrame:
        item_windows = materialize(_build_item_windows(benchmark, window_words))
        # Windows that occur in exactly the same set of items share an ``origin`` hash.
        windows = item_windows.groupBy("words").agg(
            expr("bit_xor(xxhash64(item_id)) AS origin")
        )
        shingles, shingle_stats = materialize_and_measure(
            _explode_window_shingles(windows, shingle_words),
            n_rows="count(*)",
            narrowest="coalesce(min(width), 1)",
            longest="coalesce(max(size(words)), 1)",
        )
        widths = range(
            shingle_stats["narrowest"], min(shingle_words, shingle_stats["longest"]) + 1
        )
        count_func = partial(
            _count_shingles,
            wanted=broadcast_filter(shingles, shingle_stats["n_rows"]),
            widths=widths,
        )
        partial_counts = texts.select("text").mapInArrow(
            count_func, "token long, n long"
        )
        frequencies = materialize(
            partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))
        )

        index, index_stats = materialize_and_measure(
            _select_prefix_shingles(shingles, frequencies, min_containment),
            n_rows="count(*)",
        )
        index_filter = broadcast_filter(index, index_stats["n_rows"])
        match_func = partial(
            _match_shingles,
            wanted=index_filter,
            widths=widths,
            reach=shingle_stats["longest"],
        )
        scanned = materialize(texts.mapInArrow(match_func, _MATCHES_SCHEMA))

        # Salting cannot spread the identical matches of duplicate rows, so deduplicate before verifying.
        matches = scanned.selectExpr("doc", "n_words", "inline(sightings)").distinct()
        hot_keys = find_hot_keys(
            index.select("token", "frequency").distinct(), ["token"], "frequency"
        )
        hits = _verified(
            salted_join(matches, index, ["token"], hot_keys, "doc, position")
        )
        hit_spans = expr(
            "collect_set(struct(start, start + size(words) - 1 AS last)) AS stretches"
        )
        doc_hits = materialize(
            hits.groupBy("doc").agg(hit_spans, collect_set("origin").alias("origins"))
        )
        hits_with_items = doc_hits.join(
            _aggregate_matched_items(doc_hits, item_windows.join(windows, "words")),
            "doc",
        )
        hit_words_sql = "array_distinct(flatten(transform(stretches, hit -> sequence(hit.start, hit.last))))"
        return scanned.join(hits_with_items, "doc", "left").selectExpr(
            "doc",
            "n_words",
            f"coalesce(sort_array({hit_words_sql}), array()) AS hit_words",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
        )

    return materialize_result(spark, compute)


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct sliding windows of each benchmark item as ``(item_id, words)``."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercased, lit(ALPHANUMERIC_WORD_PATTERN), 0).alias("item"),
    )
    starts_sql = f"sequence(1, greatest(size(item) - {window_words:d} + 1, 1))"
    windows_sql = f"explode(transform({starts_sql}, first -> slice(item, first, {window_words:d}))) AS words"
    return items.filter("size(item) > 0").selectExpr("item_id", windows_sql).distinct()


def _explode_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each window into one row per shingle, adding ``width``, ``place`` and ``token``."""

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, sizes = TokenizedTexts(texts, alphanumeric).shingles(shingle_words)
        return to_list_column(hashes.view(np.int64), sizes)

    hashed = windows.withColumn("tokens", hash_shingles(array_join("words", " ")))
    width_sql = f"least(size(words), {shingle_words:d}) AS width"
    return hashed.selectExpr(
        *windows.columns, width_sql, "posexplode_outer(tokens) AS (place, token)"
    )


def _aggregate_matched_items(doc_hits: DataFrame, items: DataFrame) -> DataFrame:
    """Resolve each document's ``origins`` to ``(doc, item_ids)``, salting hot join keys."""
    doc_origins = doc_hits.selectExpr("doc", "explode(origins) AS origin")
    hot_keys = find_hot_keys(
        materialize(doc_origins.groupBy("origin").count()), ["origin"], "count"
    )
    doc_items = salted_join(
        doc_origins,
        items.select("origin", "item_id").distinct(),
        ["origin"],
        hot_keys,
        "doc",
    )
    return doc_items.groupBy("doc").agg(collect_set("item_id").alias("item_ids"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest shingles, then drop those absent from the corpus.

    Adds ``n_needed``, the number of matching shingles required for a hit.
    """
    n_shingles_sql = "(size(words) - width + 1)"
    ranked = shingles.join(frequencies, "token", "left").selectExpr(
        "*",
        f"greatest(int(ceil({n_shingles_sql} * {min_containment:.9f}BD)), 1) AS n_needed",
        "row_number() OVER (PARTITION BY words ORDER BY frequency NULLS FIRST, token, place) AS rank",
    )
    return ranked.filter(
        f"rank <= {n_shingles_sql} - n_needed + 1 AND frequency IS NOT NULL"
    ).drop("rank")


def _verified(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose span lies within the document and contains the window, adding its ``start``."""
    aligned = candidates.filter("size(words) <= n_words").withColumn(
        "start", expr("position - place")
    )
    in_bounds = aligned.filter("start >= 0 AND start + size(words) <= n_words")
    excerpt_words = regexp_extract_all("excerpt", lit(ALPHANUMERIC_WORD_PATTERN), 0)
    span = F.slice(excerpt_words, expr("int(start - excerpt_start) + 1"), size("words"))
    # Use explode instead of a projection so the comparison is evaluated once, not once per shingle.
    compared = in_bounds.withColumn(
        "agrees", explode(array(zip_with(span, "words", lambda a, b: a == b)))
    )
    matched_sql = "filter(sequence(1, size(words) - width + 1), first -> array_min(slice(agrees, first, width)))"
    return compared.filter(f"size({matched_sql}) >= n_needed")


def _find_candidate_shingles(
    words: TokenizedTexts, wanted: BloomFilter, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word positions and hashes of shingles that pass the Bloom filter, sorted by position."""
    positions = np.empty(0, np.int64)
    tokens = np.empty(0, np.uint64)
    for width in widths:
        starts = words.run_starts(width)
        hashes = words.hash_runs(starts, width)
        match_indices = wanted.find(hashes)
        positions = np.append(positions, starts[match_indices])
        tokens = np.append(tokens, hashes[match_indices])
    order = np.argsort(positions)
    return positions[order], tokens[order].view(np.int64)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk] for batch in batches for chunk in pieces(batch["text"])
    ):
        _, tokens = _find_candidate_shingles(
            TokenizedTexts(texts, alphanumeric, lower=True),
            BloomFilter(wanted.value),
            widths,
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "n"]
        )


def _match_shingles(
    batches: Iterator[pa.RecordBatch],
    wanted: Broadcast,
    widths: Sequence[int],
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle matches, with excerpts long enough to cover any window around a match."""
    for rows in (batch[chunk] for batch in batches for chunk in pieces(batch["text"])):
        words = TokenizedTexts(rows["text"], alphanumeric, lower=True)
        positions, tokens = _find_candidate_shingles(
            words, BloomFilter(wanted.value), widths
        )
        row_indices = np.searchsorted(words.offsets, positions, "right") - 1
        row_starts = words.offsets[row_indices]
        low = np.maximum(positions - reach + 1, row_starts)
        high = np.minimum(positions + reach, words.offsets[row_indices + 1])
        n_bytes = words.ends[high - 1] - words.starts[low]
        excerpts = to_binary_column(
            words.content[concat_ranges(words.starts[low], n_bytes)], n_bytes
        ).view(pa.string())
        matches = pa.StructArray.from_arrays(
            [tokens, positions - row_starts, low - row_starts, excerpts],
            ["token", "position", "excerpt_start", "excerpt"],
        )
        matches_per_row = to_list_column(
            matches, np.bincount(row_indices, minlength=len(rows))
        )
        yield pa.record_batch(
            {"doc": rows["doc"], "n_words": words.counts, "sightings": matches_per_row}
        )
