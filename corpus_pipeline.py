"""Corpus preparation pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last return rows of their input unmodified, with all columns. Every stage returns
an empty DataFrame for empty input, and very long texts are processed without truncation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractloom.llm.decontamination import drop_contaminated
from tractloom.llm.documents import read_corpus_table
from tractloom.llm.jaccard_join import drop_near_duplicates
from tractloom.llm.language_id import (
    CHANCE_SCORE,
    filter_by_language,
    train_language_profiles,
    compute_typical_scores,
)
from tractloom.llm.mixing import cyclic_weights, mix_documents
from tractloom.llm.queries import token_file_summary
from tractloom.llm.token_files import write_token_files
from tractloom.storage.scratch import materialize_result, new_scratch_folder


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: list[str] | None = None,
) -> DataFrame:
    """Filter documents to ``languages``, defaulting to all languages learned from the ``lang`` labels.

    A document is dropped if its text is null, has no letters, or scores clearly below two thirds of the typical
    held-out score for its language and length. Rows without ``lang`` are scored like any other. If no row is
    labelled, every text containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return filter_by_language(
        docs, profiles, languages, CHANCE_SCORE, compute_typical_scores(docs, profiles)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Texts with no words match nothing, and null ids sort last.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match cyclic source weights of 1, 2, 3, capped at three epochs.

    The null source sorts last. Texts with no words are dropped, and duplicate rows count as separate documents.
    """
    return mix_documents(docs, cyclic_weights(1, 2, 3), share=1.0, max_epochs=3)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files, by default under the shared scratch folder, and return a summary of their contents.

    Documents are shuffled with a fixed seed so that every shard reflects the source mix and duplicates are spread out.
    Returns ``(doc_id, start, n_tokens, ids_crc32)`` per input row. A null text is encoded as just the end token.
    """
    folder = folder or new_scratch_folder(spark, "tokens")
    write_token_files(docs, folder, end_id=0, shuffle_seed=0)
    return token_file_summary(spark, folder)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    languages: list[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_kwargs = {
        filter_languages: {"languages": languages},
        write_tokens: {"folder": token_folder},
    }
    for _, stage in STAGES:
        docs = materialize_result(
            spark, partial(stage, spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
        )
    return docs
