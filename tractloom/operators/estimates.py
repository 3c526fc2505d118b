"""Deduplicate raw estimate rows to the latest value per tract and year."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tractloom.functions.values import geoid, positive_number
from tractloom.operators.versions import newest


def current_estimates(
    estimates: DataFrame, years: Iterable[int] | None = None, **values: Column
) -> DataFrame:
    """Return ``geoid``, ``year``, ``state``, ``county`` and the given values for each current row.

    The current row for a tract and year is the most recently fetched, regardless of its contents, so a
    revision can retract a value. Rows with an incomplete key are dropped. Values are computed before
    the shuffle so that numbers are shuffled instead of raw strings.
    """
    if years is not None:
        estimates = estimates.filter(
            f"year IN ({', '.join(f'{year:d}' for year in years) or 'NULL'})"
        )
    # Selecting the code lengths instead of the strings keeps the aggregation hash-based.
    versions = estimates.filter(
        "state IS NOT NULL AND county IS NOT NULL AND tract IS NOT NULL"
    ).select(
        geoid().alias("geoid"),
        expr("length(state) AS state_length"),
        expr("length(county) AS county_length"),
        "year",
        "fetched_at",
        "estimate_id",
        *(value.alias(name) for name, value in values.items()),
    )
    return newest(versions, ["geoid", "year"], "fetched_at", "estimate_id").selectExpr(
        "geoid",
        "year",
        "substr(geoid, 1, state_length) AS state",
        "substr(geoid, state_length + 1, county_length) AS county",
        *values,
    )


def current_rents(
    estimates: DataFrame, years: Iterable[int] | None = None
) -> DataFrame:
    """Return the current rows that have a positive ``rent``, in nominal dollars."""
    return current_estimates(estimates, years, rent=positive_number("rent")).filter(
        "rent IS NOT NULL"
    )
