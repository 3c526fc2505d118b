"""Time series jobs on tract rents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, first

from tractloom.functions.values import double_literal, geoid, positive_number
from tractloom.operators.panel import pivot_years
from tractloom.operators.series import (
    fill_gaps,
    growth_trends,
    with_change_ratios,
    year_effects,
)
from tractloom.plans.inputs import (
    load_price_index,
    read_current_estimates,
    read_estimates,
    read_real_rents,
    read_rents,
)
from tractloom.scope import NATION, Scope


def rent_year_pivot(
    spark: SparkSession, data_dir: str, scope: Scope = NATION, prefix: str = "rent_"
) -> DataFrame:
    """Pivot real rents to one row per tract and one column per year, averaging all versions of an estimate."""
    price_index = load_price_index(spark, data_dir, scope.base_year)
    versions = (
        read_estimates(spark, data_dir, scope)
        .withColumn("geoid", geoid())
        .filter("geoid IS NOT NULL")
        .groupBy("estimate_id", "geoid", "year")
        .agg(first(positive_number("rent")).alias("rent"))
        .filter("rent IS NOT NULL")
    )
    return pivot_years(
        versions.withColumn("real_rent", price_index.real("rent")),
        ["geoid"],
        "real_rent",
        scope.years,
        prefix,
    )


def yearly_real_change(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Compute the ratio of each real rent to the tract's previous-year and first-year rents."""
    rents = read_real_rents(spark, data_dir, scope).select("geoid", "year", "real_rent")
    return with_change_ratios(rents, "real_rent")


def series_gap_fill(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Interpolate interior gaps in each tract's real rent series, so maps don't flicker between years."""
    return fill_gaps(read_real_rents(spark, data_dir, scope), "real_rent")


def tract_rent_trend(
    spark: SparkSession, data_dir: str, scope: Scope = NATION, min_years: int = 3
) -> DataFrame:
    """Fit a log-linear trend to each tract's real rents and return its annual growth and fitted end-year rent."""
    trends = growth_trends(
        read_real_rents(spark, data_dir, scope), "real_rent", scope.end
    )
    return trends.filter(f"n_years >= {min_years:d}").withColumnRenamed(
        "fitted", f"fitted_{scope.end}"
    )


def fastest_rising_tracts(
    spark: SparkSession,
    data_dir: str,
    start: int = NATION.start,
    end: int = NATION.end,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` tracts in each county, ranked by the ratio of ``end`` rent to ``start`` rent.

    Spark applies the rank limit within each task before the shuffle, so large counties don't cause skew.
    """
    deflator = load_price_index(spark, data_dir, base_year=start).factor(end)
    rents = read_current_estimates(
        spark, data_dir, [start, end], rent=positive_number("rent")
    )
    ratios = rents.groupBy("geoid").agg(
        expr("max_by(state, year) AS state"),
        expr("max_by(county, year) AS county"),
        expr(
            f"max(IF(year = {end}, rent, NULL)) / max(IF(year = {start}, rent, NULL)) AS ratio"
        ),
    )
    return (
        ratios.filter("ratio IS NOT NULL")
        .selectExpr(
            "state",
            "county",
            "row_number() OVER (PARTITION BY state, county ORDER BY ratio DESC, geoid) AS place",
            "geoid",
            f"ratio * {double_literal(deflator)} AS real_ratio",
        )
        .filter(f"place <= {top:d}")
    )


def significant_rent_change(
    spark: SparkSession, data_dir: str, end: int = NATION.end
) -> DataFrame:
    """Test whether each tract's real rent change exceeds its 90 percent margin of error.

    Each estimate covers five years, so ``end`` is compared with the latest non-overlapping estimate.
    """
    start = end - 5
    price_index = load_price_index(spark, data_dir)
    real_rents = (
        read_current_estimates(
            spark,
            data_dir,
            [start, end],
            rent=positive_number("rent"),
            margin=positive_number("rent_moe"),
        )
        .dropna(subset=["rent", "margin"])
        .withColumns(
            {"rent": price_index.real("rent"), "margin": price_index.real("margin")}
        )
    )
    direction_sql = f"""CASE WHEN rent_{end} - rent_{start} > change_moe THEN 'up'
                       WHEN rent_{start} - rent_{end} > change_moe THEN 'down' ELSE 'unclear' END"""
    return (
        real_rents.groupBy("geoid")
        .agg(
            *(
                expr(f"max(IF(year = {year}, rent, NULL)) AS rent_{year}")
                for year in (start, end)
            ),
            expr("sqrt(sum(margin * margin)) AS change_moe"),
        )
        .dropna()
        .withColumn("verdict", expr(direction_sql))
    )


def repeat_tract_rent_index(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Compute county rent indexes (first year = 100), controlling for tracts entering or leaving the panel."""
    effects = year_effects(
        read_rents(spark, data_dir, scope), ["state", "county"], "ln(rent)", scope.years
    )
    return effects.selectExpr(
        "state", "county", "year", "n_tracts", "100 * exp(effect) AS rent_index"
    )
