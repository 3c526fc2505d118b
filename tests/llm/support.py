"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import assert_same_rows
from tractloom.sources.tables import table_path

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "place",
    "size",
    "set_id",
    "n_words",
    "document",
    "taken",
    "salt",
    "odd.name",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "a row without an id has these few words in it"),
    (None, None),
    (9004, "The same row comes twice, with ÉÈ and 😀 and a no-break space"),
    (9004, "The same row comes twice, with ÉÈ and 😀 and a no-break space"),
    (9005, "one id and a first text"),
    (9005, "one id and quite another text"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "THE SMALLEST ID"),
]


def make_corpus_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text``, string ``extra_columns`` and conflicting columns."""
    dtypes = {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", *extra_columns), pa.string()),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    conflicting_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(3)


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [
        f"w{rng.randrange(vocab_size)}" + "é" * rng.choice([0, 0, 0, 7])
        for _ in range(n_words)
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_corpus_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
