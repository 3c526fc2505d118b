"""Per-tract time series operations. Each series has one row per year, so groups stay small."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

_YEAR_WINDOW = "OVER (PARTITION BY geoid ORDER BY year)"


def sorted_median_sql(values: str) -> str:
    """Return SQL for the median of a sorted, non-empty array, averaging the middle pair for even sizes."""
    return f"({values}[int((size({values}) - 1) / 2)] / 2 + {values}[int(size({values}) / 2)] / 2)"


def with_change_ratios(series: DataFrame, value_col: str) -> DataFrame:
    """Add ``year_ratio`` (year over year, null after a gap) and ``first_ratio`` (relative to the first year)."""
    return series.selectExpr(
        "*",
        f"IF(lag(year) {_YEAR_WINDOW} = year - 1, {value_col} / lag({value_col}) {_YEAR_WINDOW}, NULL) AS year_ratio",
        f"{value_col} / first({value_col}) {_YEAR_WINDOW} AS first_ratio",
    )


def fill_gaps(series: DataFrame, value_col: str) -> DataFrame:
    """Linearly interpolate missing years between observations, returning ``(geoid, year, <value_col>, filled)``."""
    return (
        series.selectExpr(
            "geoid",
            "year",
            value_col,
            f"coalesce(lead(year) {_YEAR_WINDOW} - year, 1) AS gap",
            f"lead({value_col}) {_YEAR_WINDOW} - {value_col} AS rise",
        )
        .selectExpr("*", "explode(sequence(0, gap - 1)) AS ahead")
        .selectExpr(
            "geoid",
            "year + ahead AS year",
            f"IF(ahead = 0, {value_col}, {value_col} + rise * ahead / gap) AS {value_col}",
            "ahead > 0 AS filled",
        )
    )


def growth_trends(series: DataFrame, value_col: str, reference_year: int) -> DataFrame:
    """Fit a log-linear least-squares trend per tract, returning ``(geoid, n_years, yearly_factor, fitted)``."""
    points = series.selectExpr(
        "geoid", f"ln({value_col}) AS y", f"double(year - {reference_year:d}) AS x"
    )
    return points.groupBy("geoid").agg(
        expr("int(count(*)) AS n_years"),
        expr("exp(regr_slope(y, x)) AS yearly_factor"),
        expr("exp(regr_intercept(y, x)) AS fitted"),
    )


def year_effects(
    series: DataFrame, keys: Sequence[str], value_sql: str, years: Sequence[int]
) -> DataFrame:
    """Fit the fixed effects model ``value_sql`` = tract effect + year effect per group, by least squares.

    Returns the keys, ``year``, ``n_tracts`` and the year's ``effect`` relative to the group's first
    year, or null if the two years are not connected through shared tracts. Demeaning each tract
    removes the tract effects and leaves one normal equation per year. Spark aggregates these, so
    the solver receives a years-by-years matrix regardless of group size.
    """
    pivot_sql = ", ".join(f"max(IF(year = {year:d}, value, NULL))" for year in years)
    tracts = (
        series.selectExpr(*keys, "geoid", "year", f"{value_sql} AS value")
        .groupBy(*keys, "geoid")
        .agg(
            expr(f"array({pivot_sql}) AS cells"),
            expr("avg(value) AS mean"),
            expr("1 / count(*) AS share"),
        )
    )
    weights = ", ".join(
        f"sum(IF(cells[{year_index}] IS NULL, 0, share))"
        for year_index in range(len(years))
    )
    equations = (
        tracts.selectExpr("*", "posexplode(cells) AS (slot, value)")
        .filter("value IS NOT NULL")
        .groupBy(*keys, "slot")
        .agg(
            expr("count(*) AS n_tracts"),
            expr("sum(value - mean) AS excess"),
            expr(f"array({weights}) AS links"),
        )
        .groupBy(*keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(slot, n_tracts, excess, links))) AS equations"
            )
        )
    )
    solve_udf = arrow_udf(_solve_groups, "array<double>")
    return (
        equations.withColumn("effects", solve_udf("equations"))
        .selectExpr(
            *keys, "inline(arrays_zip(equations, effects)) AS (equation, effect)"
        )
        .selectExpr(
            *keys,
            f"array({', '.join(map(str, years))})[equation.slot] AS year",
            "equation.n_tracts",
            "effect",
        )
    )


def _solve_groups(groups: pa.Array) -> pa.Array:
    return pa.array(
        [_solve(equations) for equations in groups.to_pylist()], pa.list_(pa.float64())
    )


def _solve(equations: list[dict]) -> list[float | None]:
    year_indices, counts, demeaned_sums, weights = (
        np.array([row[name] for row in equations])
        for name in ("slot", "n_tracts", "excess", "links")
    )
    weights = weights[:, year_indices]
    connected = year_indices == year_indices[0]
    for _ in year_indices:
        connected = (weights[connected] > 0).any(axis=0)
    unknowns = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(year_indices))
    effects[unknowns] = np.linalg.solve(
        (np.diag(counts) - weights)[np.ix_(unknowns, unknowns)], demeaned_sums[unknowns]
    )
    return [
        effect if is_connected else None
        for effect, is_connected in zip(effects.tolist(), connected)
    ]
