"""Exact medians and quantiles for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in one task's memory. Here a
distributed aggregation first reduces each group to a histogram, and only the histogram is shuffled
to a single task. Buckets are narrow and track their minimum and maximum value, so one pass nearly
always gives the exact result. If a quantile is still unresolved within a bucket, that bucket is
subdivided and the group is aggregated again, until the exact value is found.

These functions run Spark jobs eagerly and scan their input at most twice: the values of groups
that need further passes are materialized. Small groups have about as many buckets as values, so
the number of tasks scales with the input size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractloom.operators.skew import broadcast_if_small
from tractloom.parallel import small_tasks
from tractloom.storage.scratch import materialize, materialize_and_measure

# Buckets per factor of e. All values from zero to a million fall into 453,000 buckets, and each
# integer below 32,000 gets its own bucket.
RESOLUTION = 32_768


@dataclass(frozen=True)
class Quantile:
    """The smallest value whose cumulative weight is at least ``parts / whole`` of its group's total.

    If ``beyond`` is set, the cumulative weight must be strictly greater than that fraction.
    """

    parts: int
    whole: int
    beyond: bool = False

    def reached(self, weight: str) -> str:
        comparison = ">" if self.beyond else ">="
        return f"({weight}) * {self.whole} {comparison} total_weight * {self.parts}"


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the keys, ``n_values``, ``counts`` and ``median`` of each group, averaging the two middle values."""
    median_cuts = {
        "lower_middle": Quantile(1, 2),
        "upper_middle": Quantile(1, 2, beyond=True),
    }
    return exact_cuts(rows, keys, value, median_cuts, counts=counts).selectExpr(
        *keys,
        "n_values",
        *(counts or {}),
        "lower_middle / 2 + upper_middle / 2 AS median",
    )


def exact_cuts(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    cuts: Mapping[str, Quantile],
    weight: str | None = None,
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group with its keys, ``n_values``, ``total_weight``, ``counts`` and quantile ``cuts``.

    Null and NaN values are ignored, and a group with no other values gets null quantiles. Weights must be
    positive. ``counts`` maps column names to SQL predicates whose matching rows are counted in the same pass.
    """
    counts = counts or {}
    values = rows.selectExpr(
        *keys,
        f"nanvl(double({value}), NULL) AS value",
        *([f"{weight} AS weight"] if weight else []),
        *(f"IF({condition}, 1L, 0L) AS {name}" for name, condition in counts.items()),
    )
    is_unresolved = (
        "coalesce(" + " OR ".join(f"{name}_from < {name}" for name in cuts) + ", false)"
    )
    bucketed = values.withColumn(
        "bucket",
        expr(f"IF(value < 0, -1, 1) * floor(log1p(abs(value)) * {RESOLUTION})"),
    )
    resolved = []
    while True:
        with small_tasks(bucketed):
            groups, metrics = materialize_and_measure(
                _bracket_cuts(bucketed, keys, cuts, list(counts)),
                n_hidden=f"count_if({is_unresolved})",
            )
        resolved.append(groups.filter(f"NOT {is_unresolved}"))
        if not metrics["n_hidden"]:
            return reduce(DataFrame.union, resolved).drop(
                *(f"{name}_from" for name in cuts)
            )
        unresolved = (
            broadcast_if_small(groups.filter(is_unresolved), metrics["n_hidden"])
            if keys
            else groups
        )
        with small_tasks(bucketed):
            bucketed = materialize(
                _refine_buckets(bucketed.drop("bucket"), unresolved, keys, list(cuts))
            )


def _bracket_cuts(
    bucketed: DataFrame,
    keys: Sequence[str],
    cuts: Mapping[str, Quantile],
    counts: Sequence[str],
) -> DataFrame:
    """Compute the lower bound ``<cut>_from`` and upper bound ``<cut>`` of each quantile per group."""
    count_aggs = [f"sum({name}) AS {name}" for name in counts]
    bucket_aggs = [
        "count(value) AS n_values",
        "min(value) AS smallest",
        "max(value) AS largest",
        *count_aggs,
    ]
    if "weight" in bucketed.columns:
        bucket_aggs += [
            "sum(IF(value IS NULL, 0, weight)) AS weight",
            "min(weight) AS lightest",
        ]
    else:
        bucket_aggs += ["count(value) AS weight", "1 AS lightest"]
    histogram = bucketed.groupBy(*keys, "bucket").agg(*map(expr, bucket_aggs))

    window_spec = (
        f"PARTITION BY {', '.join(keys)} " if keys else ""
    ) + "ORDER BY bucket"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(weight) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS so_far",
        f"""sum(weight) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
            AS total_weight""",
    )

    group_aggs = [
        "coalesce(sum(n_values), 0) AS n_values",
        "max(total_weight) AS total_weight",
    ]
    group_aggs += count_aggs
    for name, quantile in cuts.items():
        reached_by_bucket = quantile.reached("so_far")
        reached_by_first_value = quantile.reached("so_far - weight + lightest")
        reached_before_last_value = quantile.reached("so_far - lightest")
        group_aggs += [
            f"min(IF({reached_by_bucket}, IF({reached_before_last_value}, smallest, largest), NULL)) AS {name}_from",
            f"min(IF({reached_by_bucket}, IF({reached_by_first_value}, smallest, largest), NULL)) AS {name}",
        ]
    return cumulative.groupBy(*keys).agg(*map(expr, group_aggs))


def _refine_buckets(
    values: DataFrame, groups: DataFrame, keys: Sequence[str], cuts: Sequence[str]
) -> DataFrame:
    """Rebucket the values of ``groups``, with fine buckets within each quantile's bounds and coarse ones outside."""
    bucket_terms = [
        f"""CASE WHEN value < g.{name}_from THEN -1
                 WHEN value > g.{name} THEN {RESOLUTION + 1}
                 WHEN value = g.{name} THEN {RESOLUTION}
                 ELSE floor((value - g.{name}_from) / (g.{name} - g.{name}_from) * {RESOLUTION}) END"""
        for name in cuts
    ]
    bounds = groups.selectExpr("struct(*) AS g")
    if keys:
        with_bounds = values.join(
            bounds, expr(" AND ".join(f"{key} <=> g.{key}" for key in keys))
        )
    else:
        with_bounds = values.withColumn("g", bounds.scalar())
    return with_bounds.selectExpr(
        *values.columns, " + ".join(bucket_terms) + " AS bucket"
    )
