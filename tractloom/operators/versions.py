"""Deduplication of versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def version_rank(timestamp_col: str, id_col: str) -> Column:
    """Build a numeric sort key that orders rows by timestamp, then by a 64-bit ID.

    Unlike a struct, the key is fixed-width, which lets Spark use hash aggregation.
    """
    return expr(
        f"CAST(unix_micros({timestamp_col}) AS decimal(19, 0)) * {2**64}BD + {id_col}"
    )


def newest(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, id_col: str
) -> DataFrame:
    """Return the latest row per key by ``timestamp_col``, breaking ties by the highest ``id_col``.

    Nulls in the selected row are preserved. Rows that tie on both columns must be exact duplicates.
    Partial aggregation leaves one row per key in each task before the shuffle, so keys with many
    versions do not cause skew. Unused columns are pruned from the scan.
    """
    value_cols = [column for column in df.columns if column not in keys]
    return (
        df.withColumn("version_rank", version_rank(timestamp_col, id_col))
        .groupBy(*keys)
        .agg(
            *(
                expr(f"max_by(`{column}`, version_rank) AS `{column}`")
                for column in value_cols
            )
        )
    )
