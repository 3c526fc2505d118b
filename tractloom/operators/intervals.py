"""Monte Carlo uncertainty intervals for the median of estimates that each have their own normal error.

The median of non-identical normals has no closed form, so it is simulated. Every random number is a
hash of the estimate's identity and the draw index. The result is therefore independent of row order,
partitioning and retries, and an estimate that belongs to several groups gets the same errors in each.

A task never holds more than one chunk of a group. In each draw, the group's middle values lie between
the lowest and highest of its chunks' middle values. A multi-chunk group is therefore simulated in three
passes: to find that bracket, to narrow it to the bins containing the middle values, and to emit the few
values in those bins with a count of the rest. This gives exactly the same medians as a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, expr, lit, struct, xxhash64

from tractloom.errors import InputError
from tractloom.operators.quantiles import Quantile, exact_cuts
from tractloom.operators.skew import join_groups
from tractloom.parallel import small_tasks, task_count
from tractloom.storage.scratch import materialize, materialize_and_measure

_SUMMARY_TYPE = "struct<median: double, low: double, high: double>"
# A bracket contains several percent of its group in every draw, so it is split into this many bins.
_BRACKET_BINS = 32
_ROWS_PER_TASK = 200_000


def median_intervals(
    estimates: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    level: float = 0.9,
    n_draws: int = 1000,
    seed: int = 0,
    chunk_rows: int = 2048,
) -> DataFrame:
    """Return ``n_values``, the exact ``median`` of ``value``, and the bounds ``low`` and ``high`` per group.

    True values are assumed independent and normal, with mean ``value`` and standard deviation ``deviation``.
    Their median falls below ``low`` and above ``high`` each with a probability of about ``(1 - level) / 2``. With
    1000 draws, a 5% tail probability has a standard error of 0.7 percentage points. ``id_columns`` uniquely
    identify an estimate. Rows with nulls are dropped. Results do not depend on ``chunk_rows``.
    """
    if not 0 < level < 1 or min(n_draws, chunk_rows) < 1:
        raise InputError(
            "the level must lie between 0 and 1, and draws and chunks must not be empty"
        )
    stream = xxhash64(lit(seed), *id_columns).alias("stream")
    non_null = estimates.select(
        *keys, *map(expr, ("double(value)", "double(deviation)")), stream
    ).dropna()
    with small_tasks(non_null):
        rows = materialize(non_null)
    groups, metrics = materialize_and_measure(
        rows.groupBy(*keys).agg(
            expr("count(*) AS size"),
            expr(f"ceil(count(*) / {chunk_rows:d}) AS n_chunks"),
        ),
        n_split="count_if(n_chunks > 1)",
        n_rows="coalesce(sum(size), 0)",
    )
    group_columns = [*keys, "size", "n_chunks"]
    n_tasks = max(
        task_count(estimates.sparkSession), metrics["n_rows"] // _ROWS_PER_TASK
    )
    summarize_medians = arrow_udf(
        lambda medians: _summaries(medians.flatten().to_numpy(), n_draws, level),
        _SUMMARY_TYPE,
    )

    def build_chunks(group_filter: str) -> DataFrame:
        members = join_groups(
            rows, groups.where(group_filter), keys, "size", "stream", "inner"
        )
        # Simulation costs far more than a chunk's size in bytes suggests, so set the partition count explicitly.
        repartitioned = members.withColumn(
            "chunk", expr("pmod(stream, n_chunks)")
        ).repartition(n_tasks, *keys, "chunk")
        return repartitioned.groupBy(*group_columns, "chunk").agg(
            expr("collect_list(struct(value, deviation, stream)) AS members")
        )

    summarize_chunk = arrow_udf(
        lambda members: _summaries(_draw_medians(members, n_draws), n_draws, level),
        _SUMMARY_TYPE,
    )
    summaries = build_chunks("n_chunks = 1").select(
        *group_columns, summarize_chunk("members").alias("summary")
    )
    if metrics["n_split"]:
        medians = _medians_across_chunks(
            materialize(build_chunks("n_chunks > 1")), group_columns, n_draws, n_tasks
        )
        summaries = summaries.union(
            medians.select(*group_columns, summarize_medians("medians"))
        )
    return summaries.selectExpr(*keys, "size AS n_values", "summary.*")


def _medians_across_chunks(
    chunks: DataFrame, group_columns: list[str], n_draws: int, n_tasks: int
) -> DataFrame:
    """Return each group's ``medians``, ordered by draw."""
    keyed = chunks.select(struct(*group_columns).alias("of"), "chunk", "members")
    key_type = keyed.schema["of"].dataType.simpleString()
    repartitioned = keyed.repartition(n_tasks, "of", "chunk")

    def join_brackets(brackets: DataFrame) -> DataFrame:
        bracket_list = expr(
            "sort_array(collect_list(struct(draw, lower, upper, first_mark, last_mark))) AS brackets"
        )
        replicated = (
            brackets.groupBy("of")
            .agg(bracket_list)
            .selectExpr("*", "explode(sequence(0, of.n_chunks - 1)) AS chunk")
        )
        return repartitioned.join(replicated.hint("merge"), ["of", "chunk"])

    bracket_schema = f"of {key_type}, draw long, lower double, upper double"
    initial_brackets = (
        repartitioned.mapInArrow(
            partial(_chunk_middle_pairs, n_draws=n_draws), bracket_schema
        )
        .groupBy("of", "draw")
        .agg(F.min("lower").alias("lower"), F.max("upper").alias("upper"))
        .selectExpr("*", "0 AS first_mark", f"{_BRACKET_BINS} AS last_mark")
    )
    ranks = array(*(expr(f"sum(ranks[{i}])") for i in range(_BRACKET_BINS - 1))).alias(
        "ranks"
    )
    narrowed_brackets = (
        join_brackets(initial_brackets)
        .mapInArrow(
            partial(_count_below_bin_edges, n_draws=n_draws),
            f"{bracket_schema}, n long, ranks array<long>",
        )
        .groupBy("of", "draw", "lower", "upper")
        .agg(expr("sum(n) AS n"), ranks)
        .selectExpr(
            "*",
            "size(filter(ranks, below -> below <= (n - 1) DIV 2)) AS first_mark",
            "size(filter(ranks, below -> below <= n DIV 2)) + 1 AS last_mark",
        )
    )
    value_schema = f"of {key_type}, draw long, value double, n long"
    values = join_brackets(narrowed_brackets).mapInArrow(
        partial(_clip_to_brackets, n_draws=n_draws), value_schema
    )
    quantiles = {"lower": Quantile(1, 2), "upper": Quantile(1, 2, beyond=True)}
    return (
        exact_cuts(
            materialize(values.select("of.*", "draw", "value", "n")),
            [*group_columns, "draw"],
            "value",
            quantiles,
            "n",
        )
        .groupBy(*group_columns)
        .agg(
            expr(
                "sort_array(collect_list(struct(draw, lower / 2 + upper / 2 AS median))).median AS medians"
            )
        )
    )


def _generate_draws(members: pa.Array, n_draws: int) -> Iterator[np.ndarray]:
    """Yield a matrix for each chunk, with a row per draw and a column per member. Draw 0 has no noise added."""
    values, deviations, streams = (
        column.to_numpy() for column in members.flatten().flatten()
    )
    counters = pd.util.hash_array(
        np.arange(1, (n_draws + 1) // 2 + 1, dtype=np.uint64)
    )[:, None]
    for start, end in pairwise([0, *np.cumsum(members.value_lengths().to_numpy())]):
        bits = pd.util.hash_array(
            (counters + streams[start:end].view(np.uint64)).ravel()
        ).reshape(len(counters), -1)
        # The Box-Muller transform turns the two halves of a hash into two independent normal samples.
        high, low = np.divmod(bits, np.uint64(2**32))
        radius = np.sqrt(-2 * np.log((high + 0.5) / 2**32))
        angle = low * (2 * np.pi / 2**32)
        errors = np.vstack(
            [np.zeros(end - start), radius * np.cos(angle), radius * np.sin(angle)]
        )
        yield values[start:end] + deviations[start:end] * errors[: n_draws + 1]


def _middle_pair(drawn: np.ndarray) -> np.ndarray:
    return np.sort(drawn, axis=1)[:, [(drawn.shape[1] - 1) // 2, drawn.shape[1] // 2]].T


def _draw_medians(members: pa.Array, n_draws: int) -> np.ndarray:
    return np.array(
        [
            lower / 2 + upper / 2
            for lower, upper in map(_middle_pair, _generate_draws(members, n_draws))
        ]
    )


def _summaries(medians: np.ndarray, n_draws: int, level: float) -> pa.Array:
    by_group = medians.reshape(-1, n_draws + 1)
    low, high = np.quantile(
        by_group[:, 1:],
        [(1 - level) / 2, (1 + level) / 2],
        axis=1,
        method="median_unbiased",
    )
    return pa.StructArray.from_arrays(
        [by_group[:, 0], low, high], ["median", "low", "high"]
    )


def _chunk_middle_pairs(
    batches: Iterator[pa.RecordBatch], n_draws: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, samples in zip(
            batch["of"], _generate_draws(batch["members"], n_draws)
        ):
            columns = [
                pa.repeat(group, n_draws + 1),
                np.arange(n_draws + 1),
                *_middle_pair(samples),
            ]
            yield pa.record_batch(columns, ["of", "draw", "lower", "upper"])


def _bin_edges(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return one row of ascending bin edges per bracket, including both bounds."""
    lower, upper = lower[:, None], upper[:, None]
    interior_edges = lower + (upper - lower) * (
        np.arange(1, _BRACKET_BINS) / _BRACKET_BINS
    )
    return np.hstack([lower, np.fmin(np.fmax(interior_edges, lower), upper), upper])


def _count_below_bin_edges(
    batches: Iterator[pa.RecordBatch], n_draws: int
) -> Iterator[pa.RecordBatch]:
    """Count the values per chunk and draw, in total and below each interior bin edge of the bracket."""
    for batch in batches:
        for group, brackets, samples in zip(
            batch["of"], batch["brackets"], _generate_draws(batch["members"], n_draws)
        ):
            draws, lower, upper, _, _ = (
                column.to_numpy() for column in brackets.values.flatten()
            )
            n_below = list(
                map(
                    np.searchsorted,
                    np.sort(samples, axis=1),
                    _bin_edges(lower, upper)[:, 1:-1],
                )
            )
            columns = {
                "draw": draws,
                "lower": lower,
                "upper": upper,
                "n": np.sum(~np.isnan(samples), axis=1),
            }
            yield pa.record_batch(
                {"of": pa.repeat(group, len(draws)), **columns, "ranks": n_below}
            )


def _clip_to_brackets(
    batches: Iterator[pa.RecordBatch], n_draws: int
) -> Iterator[pa.RecordBatch]:
    """Yield the values inside each draw's bracket. Values outside are clipped to the nearest bound and counted."""
    for batch in batches:
        for group, brackets, samples in zip(
            batch["of"], batch["brackets"], _generate_draws(batch["members"], n_draws)
        ):
            draws, lower, upper, first_edge, last_edge = (
                column.to_numpy() for column in brackets.values.flatten()
            )
            lower, upper = _bin_edges(lower, upper)[draws, [first_edge, last_edge]]
            below = samples <= lower[:, None]
            above = ~below & (samples >= upper[:, None])
            inside = np.nonzero(~below & ~above)
            n = np.concatenate(
                [below.sum(axis=1), above.sum(axis=1), np.ones_like(inside[0])]
            )
            columns = {
                "draw": np.r_[draws, draws, inside[0]],
                "value": np.r_[lower, upper, samples[inside]],
                "n": n,
            }
            yield pa.record_batch({"of": pa.repeat(group, len(n)), **columns}).filter(
                n > 0
            )
