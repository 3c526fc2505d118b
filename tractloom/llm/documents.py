"""Corpus table helpers and the document key that operators use to identify rows.

A document is keyed by its ``doc_id`` and a hash of its text. Rows with the same id but different texts
are distinct documents, a row with a null id still has a key, and duplicate rows share the same key.
Keys sort by id, with nulls last.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, make_valid_utf8

from tractloom.llm.arrays import CHUNK_BYTES, pieces
from tractloom.operators.skew import broadcast_if_small
from tractloom.parallel import task_count
from tractloom.sources.tables import table_path
from tractloom.storage.scratch import materialize

KEY_TYPE = "struct<unnumbered: boolean, doc_id: long, text_hash: long>"
_KEY_SQL = f"CAST(struct(doc_id IS NULL, doc_id, xxhash64(string(text))) AS {KEY_TYPE})"
_ROW_BYTES_SQL = "coalesce(octet_length(text), 0) + 32L"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return ``(doc, text)``. The ``doc`` key is a struct, so joins on it also match null ids."""
    return documents.selectExpr(f"{_KEY_SQL} AS doc", "string(text) AS text")


def salt_duplicate_texts(
    documents: DataFrame, part_bytes: int
) -> tuple[DataFrame, int]:
    """Return ``(doc, text, part)`` for every row, and the estimated total size in bytes.

    The ``part`` salt splits a key's duplicates into groups of at most ``part_bytes``, or one row if that is
    larger. Partitioning by key and salt therefore avoids skew however often a row is duplicated. Since
    duplicates are indistinguishable, those spanning several parts are counted and regenerated, which keeps
    the salt deterministic across task retries.
    """
    texts = select_keyed_texts(documents)
    key_stats = texts.groupBy("doc").agg(
        expr("count(*) AS n_rows"), expr(f"max({_ROW_BYTES_SQL}) AS row_bytes")
    )
    part_rows_sql = f"greatest({part_bytes:d} DIV row_bytes, 1)"
    n_bytes, n_hot_keys = key_stats.selectExpr(
        "coalesce(sum(n_rows * row_bytes), 1)", f"count_if(n_rows > {part_rows_sql})"
    ).first()
    if not n_hot_keys:
        return texts.selectExpr("*", "0L AS part"), n_bytes
    hot_keys = broadcast_if_small(
        materialize(key_stats.filter(f"n_rows > {part_rows_sql}")), n_hot_keys
    )
    deduplicated = texts.join(hot_keys, "doc").dropDuplicates(["doc"])
    parts = deduplicated.selectExpr(
        "*", f"explode(sequence(0L, (n_rows - 1) DIV {part_rows_sql})) AS part"
    )
    salted = (
        materialize(parts)
        .repartition(task_count(texts.sparkSession), "doc", "part")
        .selectExpr(
            "doc",
            "text",
            f"explode(array_repeat(part, int(least({part_rows_sql}, n_rows - part * {part_rows_sql})))) AS part",
        )
    )
    return (
        texts.join(hot_keys, "doc", "left_anti")
        .selectExpr("*", "0L AS part")
        .union(salted),
        n_bytes,
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``(doc, row)``, nesting the input columns in ``row`` so they cannot collide with an operator's."""
    return documents.selectExpr(f"{_KEY_SQL} AS doc", "struct(*) AS row")


def readable(text: Column | str) -> Column:
    """Sanitize text so Python can decode it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to size-bounded chunks of whole texts. It must return one value per text."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in pieces(texts, chunk_bytes)]
        )

    return apply_in_chunks(readable(text))
