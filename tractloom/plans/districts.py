"""Yearly statistics per district. A district is a list of tracts, and a tract may belong to several."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from tractloom.functions.values import number, positive_number
from tractloom.operators.estimates import current_estimates
from tractloom.operators.intervals import median_intervals
from tractloom.operators.panel import measure_medians, zone_medians
from tractloom.operators.quantiles import Quantile, exact_cuts, exact_median
from tractloom.plans.inputs import (
    load_price_index,
    read_current_estimates,
    read_estimates,
    read_district_members,
    read_rents,
)
from tractloom.scope import NATION, Scope
from tractloom.sources.tables import read_table

DISTRICT_YEAR = ("district_code", "year")
DOLLAR_MEASURES = ("rent", "income")
OTHER_MEASURES = ("renters", "rooms", "year_built")
# Lower bounds of the rent brackets, in dollars. The last bracket is open-ended.
BRACKET_STARTS = (0, 500, 750, 1000, 1250, 1500, 2000, 3000)
# Z-score that converts a published 90 percent margin of error to a standard deviation.
MOE_Z_SCORE = 1.645


def district_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median rent per district code, district name and year.

    Each spelling of a name is a separate group. Zeros and negative sentinels are included; see ``sentinel_impact``.
    """
    group_keys = ("district_code", "district_name")
    rents = read_current_estimates(spark, data_dir, rent=number("rent"))
    medians = zone_medians(
        rents, read_table(spark, data_dir, "district_members"), group_keys
    )
    return medians.selectExpr(
        *group_keys, "year", "n_rows AS n_tracts", "median AS median_rent"
    )


def district_rent_intervals(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = NATION,
    level: float = 0.9,
    n_draws: int = 1000,
) -> DataFrame:
    """Compute the median real rent per district and year, with an interval based on tract margins of error.

    Maps can use the interval width to flag uncertain values. A tract-year is included only if both its rent
    and its margin of error are positive. The intervals are deterministic across runs.
    """
    price_index = load_price_index(spark, data_dir, scope.base_year)
    measures = {"rent": positive_number("rent"), "margin": positive_number("rent_moe")}
    estimates = current_estimates(
        read_estimates(spark, data_dir, scope), **measures
    ).dropna(subset=list(measures))
    real_rents = estimates.withColumns(
        {
            "value": price_index.real("rent"),
            "deviation": price_index.real("margin") / MOE_Z_SCORE,
        }
    )
    district_rents = real_rents.join(read_district_members(spark, data_dir), "geoid")
    return median_intervals(
        district_rents, DISTRICT_YEAR, ["geoid", "year"], level, n_draws
    ).selectExpr(
        *DISTRICT_YEAR,
        "n_values AS n_tracts",
        "median AS median_rent",
        "low AS low_rent",
        "high AS high_rent",
    )


def approx_district_median(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the median of positive rents using mergeable sketches, accurate to within ``rank_error``."""
    return (
        read_rents(spark, data_dir)
        .join(read_district_members(spark, data_dir), "geoid")
        .groupBy(*DISTRICT_YEAR)
        .agg(
            expr("count(*) AS n_rents"),
            expr(
                f"percentile_approx(rent, 0.5, {round(1 / rank_error)}) AS approx_median"
            ),
        )
    )


def sentinel_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw and positive-only medians for each district-year that contains a negative sentinel."""
    numeric_rents = read_current_estimates(spark, data_dir, rent=number("rent")).filter(
        "rent IS NOT NULL"
    )
    raw_and_masked = numeric_rents.join(
        read_district_members(spark, data_dir), "geoid"
    ).selectExpr(
        "*", "explode(IF(rent > 0, array(false, true), array(false))) AS masked"
    )
    return (
        exact_median(
            raw_and_masked,
            [*DISTRICT_YEAR, "masked"],
            "rent",
            counts={"n_markers": "rent < 0"},
        )
        .groupBy(*DISTRICT_YEAR)
        .agg(
            expr("sum(n_markers) AS n_markers"),
            expr("sum(IF(masked, n_values, 0)) AS n_rents"),
            expr("max(IF(masked, NULL, median)) AS raw_median"),
            expr("max(IF(masked, median, NULL)) AS masked_median"),
        )
        .filter("n_markers > 0")
    )


def renter_weighted_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower median of tract rents per district and year, weighted by renter households."""
    tracts = read_current_estimates(
        spark,
        data_dir,
        rent=positive_number("rent"),
        renters=positive_number("renters"),
    )
    valid_tracts = tracts.dropna(subset=["rent", "renters"]).join(
        read_district_members(spark, data_dir), "geoid"
    )
    return exact_cuts(
        valid_tracts,
        DISTRICT_YEAR,
        "rent",
        {"weighted_median": Quantile(1, 2)},
        weight="renters",
    ).selectExpr(
        *DISTRICT_YEAR,
        "n_values AS n_tracts",
        "total_weight AS total_renters",
        "weighted_median",
    )


def pooled_bracket_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the median household rent from each district's pooled bracket counts.

    A median in the open-ended top bracket is reported as that bracket's lower bound and flagged ``top_coded``.
    """
    bracket_indices = range(len(BRACKET_STARTS))
    # One fixed-width column per bracket keeps both aggregations hash-based.
    count_cols = {
        f"n{i}": expr(
            f"IF(size(brackets) = {len(bracket_indices)}, brackets[{i}], NULL)"
        )
        for i in bracket_indices
    }
    valid_tracts = read_current_estimates(spark, data_dir, **count_cols).filter(
        " AND ".join(f"{col} >= 0" for col in count_cols)
    )
    pooled_counts = (
        valid_tracts.join(read_district_members(spark, data_dir), "geoid")
        .groupBy(*DISTRICT_YEAR)
        .agg(*(expr(f"sum({col}) AS {col}") for col in count_cols))
        .withColumn("households", expr(" + ".join(count_cols)))
        .filter("households > 0")
    )
    when_clauses, cumulative_sql = [], "0"
    for col, start, end in zip(count_cols, BRACKET_STARTS, BRACKET_STARTS[1:]):
        offset_sql = f"(households / 2 - ({cumulative_sql}))"
        when_clauses.append(
            f"WHEN {col} >= {offset_sql} THEN {start} + {end - start} * {offset_sql} / {col}"
        )
        cumulative_sql += f" + {col}"
    return pooled_counts.withColumn(
        "interpolated", expr(f"CASE {' '.join(when_clauses)} END")
    ).selectExpr(
        *DISTRICT_YEAR,
        "households",
        f"coalesce(interpolated, {BRACKET_STARTS[-1]}) AS median_rent",
        "interpolated IS NULL AS top_coded",
    )


def multi_measure_panel(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Compute district medians of five measures in one pass, with monetary measures in base-year dollars."""
    measures = {
        name: positive_number(name) for name in (*DOLLAR_MEASURES, *OTHER_MEASURES)
    }
    price_index = load_price_index(spark, data_dir, scope.base_year)
    estimates = current_estimates(read_estimates(spark, data_dir, scope), **measures)
    medians = measure_medians(
        estimates,
        read_district_members(spark, data_dir),
        "district_code",
        list(measures),
        len(scope.years),
    )
    median = when(
        F.col("measure").isin(*DOLLAR_MEASURES), price_index.real("median")
    ).otherwise(F.col("median"))
    return medians.select(
        *DISTRICT_YEAR,
        "measure",
        expr("n_values AS n_tracts"),
        median.alias("median_value"),
    )


def district_rent_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median rent-to-income ratio per district and year, and count the tracts above 30 percent."""
    tracts = read_current_estimates(
        spark, data_dir, rent=positive_number("rent"), income=positive_number("income")
    )
    valid_tracts = tracts.dropna(subset=["rent", "income"]).join(
        read_district_members(spark, data_dir), "geoid"
    )
    # 12 * rent / income > 0.3, rearranged so that rounding cannot misclassify a tract at exactly 30 percent.
    count_conditions = {"n_burdened": "40 * rent > income"}
    return exact_median(
        valid_tracts, DISTRICT_YEAR, "12 * rent / income", count_conditions
    ).selectExpr(
        *DISTRICT_YEAR, "n_values AS n_tracts", "median AS median_burden", "n_burdened"
    )
