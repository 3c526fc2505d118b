"""Group spelling variants by searching a trie of letter counts (see ``letter_trie``).

The vocabulary is range-partitioned into shards by trie path. An initial search over the few nodes that
span shard boundaries routes each word to every shard that could contain a neighbor. Each task then
builds one shard's trie, streams the query words through it, and emits only the neighbor count and best
neighbor of each word. Word pairs are never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from tractloom.errors import InputError
from tractloom.llm.arrays import pieces
from tractloom.llm.documents import map_texts, readable
from tractloom.llm.letter_trie import ShardBoundaries, Lexicon, paths_of
from tractloom.operators.skew import join_groups
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
)

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
_MIN_WORDS_PER_SHARD = 5000


def extract_words(documents: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``(doc_id, word)`` for every match of ``pattern`` in each full text, with A-Z lowercased.

    Null or empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select(
        "doc_id", explode(regexp_extract_all(lowercased, lit(pattern), 0)).alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_chars: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    words_per_shard: int = 100_000,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` from a table with one row per ``word`` occurrence.

    Only words with at least ``min_chars`` code points and ``min_count`` occurrences are included. Neighbors
    differ by exactly one code point insertion, deletion or substitution. A word's ``form`` is its most frequent
    neighbor (ties broken by code point order) if that is at least ``dominance`` times as frequent; otherwise
    ``form`` and ``form_n`` are null. Resolving ``form`` transitively gives ``root``, which may be the word itself.

    Null words and other columns are ignored. Words of any length and script are supported, and empty
    input produces an empty result. ``words_per_shard`` does not affect the result.
    """
    if min(min_chars, words_per_shard) < 1 or dominance <= 1:
        raise InputError(
            "words and shards must not be empty, and the dominance must be above 1"
        )

    def compute() -> DataFrame:
        eligible_words = occurrences.select(readable("word").alias("word")).filter(
            length("word") >= min_chars
        )
        word_counts = (
            eligible_words.groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        words, metrics = materialize_and_measure(
            word_counts.withColumn("path", map_texts("word", paths_of, "long")),
            n_words="count(*)",
        )
        min_shards = min(
            words.sparkSession.sparkContext.defaultParallelism,
            metrics["n_words"] // _MIN_WORDS_PER_SHARD,
        )
        n_shards = max(math.ceil(metrics["n_words"] / words_per_shard), min_shards, 1)
        return _resolve_roots(
            materialize(
                _select_canonical_forms(_find_similar_words(words, n_shards), dominance)
            )
        )

    return materialize_result(occurrences.sparkSession, compute)


def _find_similar_words(words: DataFrame, n_shards: int) -> DataFrame:
    """Return each word's neighbor count (``n_near``) and most frequent neighbor (``best``) per shard."""
    quantiles = [shard / n_shards for shard in range(1, n_shards)]
    boundaries = ShardBoundaries(
        np.array(
            (
                words.approxQuantile("path", quantiles, 0.05 / n_shards)
                if quantiles
                else []
            ),
            np.int64,
        )
    )
    routed_words = words.withColumn("draw", xxhash64("word")).mapInArrow(
        partial(_route_to_shards, cuts=boundaries),
        "word string, n long, path long, shard int, at_home boolean",
    )
    return (
        routed_words.repartitionById(n_shards, "shard")
        .sortWithinPartitions(desc("at_home"))
        .mapInArrow(
            _search_shard, "word string, n long, n_near long, best string, best_n long"
        )
    )


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], cuts: ShardBoundaries
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch["path"].to_numpy()
        word_indices, shards = cuts.within_reach(paths)
        is_home_shard = (
            shards == cuts.homes(paths, batch["draw"].to_numpy())[word_indices]
        )
        routed_words = batch.select(["word", "n", "path"]).take(word_indices)
        yield routed_words.append_column(
            "shard", pa.array(shards, pa.int32())
        ).append_column("at_home", pa.array(is_home_shard))


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find neighbors in one shard. Its own words must come first and are buffered; the rest are streamed."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["at_home"].false_count:
            break
    if not buffered or not buffered[0]["at_home"].true_count:
        return
    shard_words = pa.concat_batches(buffered).filter(pc.field("at_home"))
    shard_words = shard_words.sort_by([("n", "descending"), ("word", "ascending")])
    lexicon = Lexicon(shard_words["word"], shard_words["path"].to_numpy())
    for rows in (
        batch[chunk]
        for batch in chain(buffered, batches)
        for chunk in pieces(batch["word"])
    ):
        query_indices, neighbor_indices = lexicon.near(
            rows["word"], rows["path"].to_numpy()
        )
        n_neighbors = np.bincount(query_indices, minlength=len(rows))
        best_indices = np.full(len(rows), len(shard_words))
        np.minimum.at(best_indices, query_indices, neighbor_indices)
        best = shard_words.take(pa.array(best_indices, mask=n_neighbors == 0))
        columns = {
            "word": rows["word"],
            "n": rows["n"],
            "n_near": n_neighbors,
            "best": best["word"],
            "best_n": best["n"],
        }
        yield pa.record_batch(columns).filter(pc.or_(rows["at_home"], n_neighbors > 0))


def _select_canonical_forms(shard_results: DataFrame, dominance: float) -> DataFrame:
    merged = shard_results.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"),
        expr(
            "min(struct(-best_n AS rank, best, best_n)) FILTER (WHERE n_near > 0) AS top"
        ),
    )
    dominant = when(col("top.best_n") >= dominance * col("n"), col("top"))
    return merged.select(
        "word",
        dominant["best"].alias("form"),
        "n",
        "n_near",
        dominant["best_n"].alias("form_n"),
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping, doubling the distance each iteration. Skewed root keys are salted."""
    pointers = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        targets, metrics = materialize_and_measure(
            pointers.groupBy("root")
            .count()
            .join(pointers.toDF("root", "further"), "root", "left"),
            n_unfinished="count(further)",
        )
        if not metrics["n_unfinished"]:
            resolved = words.join(pointers, "word", "left")
            return resolved.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        joined = join_groups(pointers, targets, ["root"], "count", "word")
        pointers = materialize(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
