"""Reports that each run one corpus operator over the full tables in ``data_dir``.

Each report covers every document or vector. Where the operator outputs text or a list, most reports
return a digest instead, which is enough to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, lit

from tractloom.llm.decontamination import find_contamination
from tractloom.llm.documents import read_corpus_table
from tractloom.llm.jaccard_join import find_similarity_classes
from tractloom.llm.language_id import identify_language, train_language_profiles
from tractloom.llm.line_dedup import deduplicate_lines
from tractloom.llm.mixing import cyclic_weights, plan_mix, word_count
from tractloom.llm.quality import score_quality, train_quality
from tractloom.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secrets
from tractloom.llm.substring_dedup import remove_repeated_passages
from tractloom.llm.text_features import text_features
from tractloom.llm.token_files import read_token_files, write_token_files
from tractloom.llm.toxicity import score_toxicity, train_toxicity
from tractloom.llm.whitening import (
    fit_whitening,
    to_fixed_point,
    is_valid_vector,
    whiten,
)
from tractloom.storage.scratch import materialize, new_scratch_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids yield null, so they are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return find_similarity_classes(
        _read_documents(spark, data_dir), threshold=0.9, shingle_words=3
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the word 13-grams that occur in an earlier document."""
    cleaned = remove_repeated_passages(
        _read_documents(spark, data_dir), window_words=13
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document with round-robin source weights 1, 2, 3 and at most three epochs."""
    document_sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    allocations = plan_mix(
        document_sizes, cyclic_weights(1, 2, 3), share=1.0, max_epochs=3
    ).takes
    return allocations.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "array_join(shards, ',') AS shards",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are within one edit of an earlier line."""
    return deduplicate_lines(_read_documents(spark, data_dir), max_edits=1).drop(
        "removed"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _is_in_fold(0, 5)
    model = train_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model, into="score").select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def token_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's offset, length and token id checksum from the token files in ``folder``."""
    tokenized = read_token_files(spark, folder, packed=True)
    return tokenized.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as token files, by default under the shared scratch folder, and read them back."""
    folder = folder or new_scratch_folder(spark, "tokens")
    write_token_files(_read_documents(spark, data_dir), folder, end_id=0)
    return token_file_summary(spark, folder)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    texts = documents.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    predictions = identify_language(
        texts, train_language_profiles(documents.filter(~held_out))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of those matching known patterns.

    A known pattern's span covers the full match, so an assignment's span starts at the keyword.
    """

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_matches_sql = f"filter(secrets, span -> span.kind != '{RANDOM_KIND}')"
    return find_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        whole_assignments=True,
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in SECRET_PATTERNS
        ),
        f"sha2({format_spans_sql(pattern_matches_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first four whitened components of each valid embedding, with fit statistics.

    Embeddings are quantized in steps of 1/256. ``deviation`` is exactly ``n`` squared times the vector's
    squared distance from the mean, or null on 64-bit overflow.
    """
    valid_embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    vectors = materialize(
        valid_embeddings.select("vec_id", to_fixed_point(col("embedding")).alias("x"))
    )
    model = fit_whitening(vectors, "x", n_components=4)
    totals_sql = ", ".join(f"try_cast({total}BD AS long)" for total in model.totals)
    diffs_sql = f"zip_with(x, array({totals_sql}), (own, total) -> try_subtract(try_multiply(nvl(own, 0), {model.n}L), total))"
    deviation_sql = f"aggregate({diffs_sql}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap))) AS deviation"
    whitened = whiten(vectors, model, "x").selectExpr(
        "vec_id", deviation_sql, "whitened"
    )
    return (
        whitened.selectExpr("*", "posexplode_outer(whitened) AS (place, score)")
        .filter("place >= 0")
        .select(
            "vec_id",
            expr("place + 1 AS component"),
            expr(f"{model.n}L AS n"),
            "deviation",
            col("score").alias("whitened"),
            get(lit(model.explained), "place").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def quality_scores(
    spark: SparkSession, data_dir: str, pass_mark: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    features = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", text_features("text").alias("features")
        )
    )
    held_out = _is_in_fold(0, 5)
    model = train_quality(
        features, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(features, model, pass_mark, into="score").select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        (col("score") >= pass_mark).cast("int").alias("predicted"),
    )
