"""Rent distribution jobs for large areas: benchmarks, outliers and map legends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from tractloom.functions.values import round_to_dollars
from tractloom.operators.quantiles import Quantile, exact_cuts, exact_median
from tractloom.operators.skew import join_groups
from tractloom.plans.inputs import load_price_index, read_real_rents, read_rents
from tractloom.scope import NATION, Scope
from tractloom.storage.scratch import materialize


def county_state_medians(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Compute exact yearly medians of real tract rents by county, by state and overall."""
    index = load_price_index(spark, data_dir, scope.base_year)
    keys = ["area_level", "area_code", "year"]
    rents_by_level = read_rents(spark, data_dir, scope).selectExpr(
        "stack(3, 'county', concat(state, county), 'state', state, 'all', 'all') AS (area_level, area_code)",
        "year",
        "rent",
    )
    return exact_median(rents_by_level, keys, "rent").select(
        *keys, expr("n_values AS n_tracts"), index.real("median").alias("median_rent")
    )


def rent_outliers(
    spark: SparkSession, data_dir: str, min_score: float = 5.0
) -> DataFrame:
    """Return rents more than ``min_score`` median absolute deviations from their county-year median.

    Deviations are measured on a log scale, so 10x too high and 10x too low get the same score.
    """
    keys = ["state", "county", "year"]
    rents = materialize(read_rents(spark, data_dir))

    def with_median(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        medians = exact_median(df, keys, value_expr).withColumnRenamed(
            "median", output_col
        )
        return join_groups(df, medians, keys, size="n_values", spread_by="geoid").drop(
            "n_values"
        )

    deviations = with_median(rents, "ln(rent)", "centre").withColumn(
        "offset", expr("ln(rent) - centre")
    )
    return (
        with_median(deviations, "abs(offset)", "spread")
        .withColumn("score", expr("try_divide(abs(offset), spread)"))
        .filter(col("score") > min_score)
        .selectExpr(
            "geoid", "year", "rent", "score", "IF(offset > 0, 'high', 'low') AS side"
        )
    )


def rent_map_classes(
    spark: SparkSession, data_dir: str, scope: Scope = NATION, n_classes: int = 5
) -> DataFrame:
    """Assign each tract-year to a quantile colour class, using the same breaks for all years.

    Equal rents share a class, and ``class_top`` is the inclusive upper bound of the class.
    """
    real_rents = read_real_rents(spark, data_dir, scope)
    rents = materialize(
        real_rents.select(
            "geoid", "year", round_to_dollars("real_rent").alias("map_rent")
        )
    )
    quantiles = {f"top_{k}": Quantile(k, n_classes) for k in range(1, n_classes + 1)}
    upper_bounds = exact_cuts(rents, [], "map_rent", quantiles).select(
        array(*quantiles)
    )
    n_exceeded_sql = " + ".join(f"int(tops[{k}] < map_rent)" for k in range(n_classes))
    return (
        rents.withColumn("tops", upper_bounds.scalar())
        .withColumn("map_class", expr(f"1 + {n_exceeded_sql}"))
        .selectExpr(
            "geoid", "year", "map_rent", "map_class", "tops[map_class - 1] AS class_top"
        )
    )


def approx_legend_breaks(
    spark: SparkSession, data_dir: str, scope: Scope = NATION, rank_error: float = 0.001
) -> DataFrame:
    """Approximate each year's nine decile breaks of real rent, with relative rank error at most ``rank_error``."""
    deciles = ", ".join(str(k / 10) for k in range(1, 10))
    return (
        read_real_rents(spark, data_dir, scope)
        .groupBy("year")
        .agg(
            expr("count(*) AS n_rents"),
            expr(
                f"percentile_approx(real_rent, array({deciles}), {round(1 / rank_error)}) AS breaks"
            ),
        )
        .selectExpr("year", "n_rents", "posexplode(breaks) AS (position, break_rent)")
        .selectExpr("year", "position + 1 AS decile", "n_rents", "break_rent")
    )
