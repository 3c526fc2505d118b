"""Broadcast and salting helpers for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tractloom.parallel import task_count

# Groups with fewer rows than this are not worth salting.
_SMALLEST_HOT_GROUP = 20_000
_MAX_HOT_GROUPS = 10_000
_MOST_BROADCAST_ROWS = 200_000


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow, materialized table if its row count is within the broadcast limit.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(lookup) if n_rows <= _MOST_BROADCAST_ROWS else lookup


def broadcast_or_shuffle(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast or sort-merge join for an exploded DataFrame, given an upper bound on its row count.

    Without a hint, Spark uses the size estimate from before the explode and may broadcast either
    side. Never broadcasts if the session has disabled automatic broadcast joins.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return df.hint(
        "broadcast"
        if broadcast_enabled and max_rows <= _MOST_BROADCAST_ROWS
        else "merge"
    )


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], size: str
) -> DataFrame | None:
    """Return the keys that exceed the per-task row threshold, with ``n_salts``, or None if there are none.

    ``key_counts`` should be materialized with one row per key, and ``size`` is a SQL expression for
    the key's row count. The threshold scales with the total, so there are fewer than 10,000 hot keys.
    """
    max_count, total = key_counts.selectExpr(
        f"coalesce(max({size}), 0)", f"coalesce(sum({size}), 0)"
    ).first()
    threshold = max(
        _SMALLEST_HOT_GROUP,
        total // min(task_count(key_counts.sparkSession), _MAX_HOT_GROUPS),
    )
    if max_count <= threshold:
        return None
    return key_counts.filter(f"{size} > {threshold}").selectExpr(
        *keys, f"ceil({size} / {threshold}) AS n_salts"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``, salting ``hot`` keys and replicating their lookup rows per salt.

    ``spread_by`` is a SQL expression that varies within a key and is hashed to assign the salt.
    Only ``hot`` is broadcast.
    """
    keys = list(keys)
    if hot is None:
        return rows.join(lookup, keys, how)

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return df.join(broadcast(hot), keys, "left").selectExpr(
            *df.columns, f"{salt_sql} AS salt"
        )

    salted = with_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(n_salts, 1))")
    replicated = with_salt(lookup, "explode(sequence(0, coalesce(n_salts, 1) - 1))")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join group-level columns onto each row, salting hot keys. Unmatched rows get nulls by default.

    ``groups`` should be materialized with one row per group, and ``size`` is a SQL expression for
    the group's row count.
    """
    return salted_join(
        rows, groups, keys, find_hot_keys(groups, keys, size), spread_by, how
    )
