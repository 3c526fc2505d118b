"""Input table readers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from tractloom.operators.estimates import current_estimates, current_rents
from tractloom.operators.prices import PriceIndex
from tractloom.scope import NATION, Scope
from tractloom.sources.tables import read_table


def load_price_index(
    spark: SparkSession, data_dir: str, base_year: int = NATION.base_year
) -> PriceIndex:
    return PriceIndex.from_table(read_table(spark, data_dir, "price_index"), base_year)


def read_estimates(
    spark: SparkSession, data_dir: str, scope: Scope | None = None
) -> DataFrame:
    """Read the raw estimate rows, optionally filtered to a scope's years and geography."""
    estimates = read_table(spark, data_dir, "survey_estimates")
    return (
        estimates.filter(scope.has_year() & scope.has_place()) if scope else estimates
    )


def read_current_estimates(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] | None = None,
    **values: Column,
) -> DataFrame:
    """Read the given value columns from the latest estimate for each tract and year."""
    return current_estimates(read_estimates(spark, data_dir), years, **values)


def read_rents(
    spark: SparkSession, data_dir: str, scope: Scope | None = None
) -> DataFrame:
    """Read current positive rents as ``(geoid, year, state, county, rent)``, in nominal dollars."""
    return current_rents(read_estimates(spark, data_dir, scope))


def read_real_rents(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Read current positive rents and add ``real_rent``, inflation-adjusted to the scope's base year."""
    price_index = load_price_index(spark, data_dir, scope.base_year)
    return read_rents(spark, data_dir, scope).withColumn(
        "real_rent", price_index.real("rent")
    )


def read_district_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct, non-null ``(geoid, district_code)`` pairs from the manually maintained district list."""
    members = read_table(spark, data_dir, "district_members").select(
        "geoid", "district_code"
    )
    return members.dropna().distinct()
