"""Jobs that validate and build price indexes and use them to adjust rents for inflation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractloom.functions.values import geoid, number
from tractloom.operators.prices import annual_levels, with_regional_prices
from tractloom.plans.inputs import load_price_index, read_estimates, read_rents
from tractloom.scope import NATION, Scope
from tractloom.sources.price_csv import parse_price_files, read_price_files
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import materialize, new_scratch_folder


def scan_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``year`` and ``cpi`` from every row of the CSV files under ``path``, matching columns by header."""
    return parse_price_files(read_price_files(spark, path))


def price_index_validation(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Validate each index file for the scope before a run, reporting missing, duplicate and invalid years."""
    files = read_table(spark, data_dir, "price_files")
    required_years = ", ".join(map(str, sorted({*scope.years, scope.base_year})))
    file_summary = (
        parse_price_files(files)
        .groupBy(
            "file_name", F.expr(f"IF(year IN ({required_years}), year, NULL) AS year")
        )
        .agg(
            F.expr("count(*) > 1 AS repeated"),
            F.expr("bool_or((cpi > 0) IS NOT TRUE) AS bad"),
        )
        .groupBy("file_name")
        .agg(
            F.expr("collect_list(year) AS present"),
            F.expr("sort_array(collect_list(IF(repeated, year, NULL))) AS repeated"),
            F.expr("sort_array(collect_list(IF(bad, year, NULL))) AS bad"),
        )
    )
    error_exprs = {
        "missing_years": f"array_except(array({required_years}), coalesce(present, array()))",
        "repeated_years": "repeated",
        "bad_years": "bad",
    }
    return (
        files.select("file_name")
        .join(file_summary, "file_name", "left")
        .selectExpr(
            "file_name",
            f"array_contains(present, {scope.base_year}) IS TRUE AS has_base",
            *(
                f"concat_ws(',', CAST({expr} AS array<string>)) AS {name}"
                for name, expr in error_exprs.items()
            ),
        )
        .withColumn("usable", F.expr(f"concat({', '.join(error_exprs)}) = ''"))
    )


def constant_dollar_rents(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Return the nominal and base-year-dollar rent of every estimate, including superseded ones.

    The job fails, naming the year, if the index lacks the base year or the year of any row.
    """
    index = load_price_index(spark, data_dir, scope.base_year)
    estimates = read_estimates(spark, data_dir, scope)
    rents = estimates.select(
        "estimate_id", geoid().alias("geoid"), "year", number("rent").alias("rent")
    )
    return rents.distinct().withColumn("rent_adj", index.real("rent"))


def annual_index_from_monthly(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate monthly releases into annual price levels; a year is final once it has twelve valid months.

    Each series is also written to ``<out>/state=<code>/`` as a ``year,cpi`` file that the map jobs
    accept as their index. ``out`` must not exist yet.
    """
    levels = materialize(annual_levels(read_table(spark, data_dir, "price_readings")))
    series = (
        levels.select("state", "year", "cpi")
        .repartition("state")
        .sortWithinPartitions("state", "year")
    )
    series.write.partitionBy("state").csv(
        out or new_scratch_folder(spark, "annual-index"), header=True
    )
    return levels.withColumn("is_final", F.expr("n_months = 12"))


def regional_constant_rents(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Convert current rents to base-year dollars using each state's index, falling back to the national one."""
    levels = annual_levels(read_table(spark, data_dir, "price_readings"))
    adjusted_rents = with_regional_prices(
        read_rents(spark, data_dir, scope), "rent", levels, scope.base_year
    )
    return adjusted_rents.selectExpr(
        "geoid", "year", "series", "real_amount AS rent_adj"
    )
