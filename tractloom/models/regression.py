"""Linear models over SQL expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractloom.functions.values import double_literal

log = logging.getLogger(__name__)

# A small ridge penalty, relative to each term's scale, keeps the fit well-defined for any number of rows.
_RIDGE_PENALTY = 1e-4


def fit_weights(df: DataFrame, terms: Sequence[str], target: str) -> list[float]:
    """Fit least-squares weights for ``terms``, without an intercept.

    A single aggregation builds the normal equations, with one row per term. If the input is empty,
    log a warning and return all-zero weights.
    """
    values_sql = ", ".join(f"double({expr})" for expr in (*terms, target))
    exploded = df.selectExpr(f"array({values_sql}) AS cells").selectExpr(
        "cells", "posexplode_outer(cells) AS (i, cell)"
    )
    products = exploded.groupBy("i").agg(
        *(F.expr(f"sum(cell * cells[{j}])") for j in range(len(terms)))
    )
    sums = np.array([row[1:] for row in sorted(products.collect())], float)
    if not len(sums):
        log.warning("there are no examples to fit, so all weights are zero")
        return [0.0] * len(terms)
    gram, moments = sums[:-1], sums[-1]
    return np.linalg.lstsq(gram + _RIDGE_PENALTY * np.diag(np.diag(gram)), moments)[
        0
    ].tolist()


def weighted_sum_sql(terms: Sequence[str], weights: Sequence[float]) -> str:
    return " + ".join(
        f"{double_literal(weight)} * ({term})"
        for term, weight in zip(terms, weights, strict=True)
    )


def clamp_sql(value: str, limit: float) -> str:
    """Return SQL that clamps the value to ``[-limit, limit]``, treating null as 0."""
    return f"greatest(least(coalesce({value}, 0D), {double_literal(limit)}), {double_literal(-limit)})"


def log_to_dollars_sql(log_dollars: str) -> str:
    """Return SQL that converts a log amount to dollars. The result is always positive and finite."""
    return f"exp({clamp_sql(log_dollars, 700)})"
