"""Jobs that clean, profile and upsert raw estimate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, trunc

from tractloom.functions.values import geoid, number, positive_number, utc_date
from tractloom.operators.versions import newest
from tractloom.parallel import run_concurrently
from tractloom.plans.inputs import read_estimates
from tractloom.scope import CITY, Scope
from tractloom.storage.scratch import materialize_and_measure, releasing_steps
from tractloom.storage.store import Store, open_store

MEASURES = ("rent", "rent_moe", "income", "renters", "rooms", "year_built")

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def clean_observations(
    spark: SparkSession, data_dir: str, scope: Scope = CITY
) -> DataFrame:
    """Return every raw row in the scope's counties, across all years, with its GEOID and a numeric rent.

    ``rent`` keeps zeros and negative sentinels; ``masked_rent`` replaces them with null.
    """
    estimates = read_estimates(spark, data_dir).filter(scope.has_place())
    rents = estimates.select(
        "estimate_id", geoid().alias("geoid"), "year", number("rent").alias("rent")
    )
    return rents.withColumn("masked_rent", expr("IF(rent > 0, rent, NULL)"))


def estimate_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable, sentinel, zero and positive values per state, year and measure."""
    estimates = (
        read_estimates(spark, data_dir)
        .select("estimate_id", "state", "year", *MEASURES)
        .distinct()
    )
    return (
        estimates.unpivot(["state", "year"], list(MEASURES), "measure", "text")
        .withColumn("value", number("text"))
        .groupBy("state", "year", "measure")
        .agg(
            expr("count_if(text IS NULL) AS n_null"),
            expr("count_if(text IS NOT NULL AND value IS NULL) AS n_junk"),
            expr("count_if(value < 0) AS n_marker"),
            expr("count_if(value = 0) AS n_zero"),
            expr("count_if(value > 0) AS n_positive"),
            expr("min(IF(value > 0, value, NULL)) AS min_value"),
            expr("max(IF(value > 0, value, NULL)) AS max_value"),
        )
    )


def approx_tract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct count of tracts with a positive rent by state and year; null keys mark totals.

    One sketch is built per state and year, and the totals are unions of those sketches.
    """
    valid_estimates = read_estimates(spark, data_dir).filter(
        positive_number("rent").isNotNull()
    )
    return (
        valid_estimates.withColumn("geoid", geoid())
        .filter("geoid IS NOT NULL")
        .groupBy("state", "year")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"hll_sketch_agg(geoid, {_SKETCH_BITS}) AS sketch"),
        )
        .cube("state", "year")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_tracts"),
        )
    )


def rent_versions(estimates: DataFrame) -> DataFrame:
    """Select the key, version ordering columns and numeric rent from rows with a non-null GEOID."""
    keyed_estimates = estimates.withColumn("geoid", geoid()).filter("geoid IS NOT NULL")
    return keyed_estimates.select(
        "geoid", "year", "fetched_at", "estimate_id", number("rent").alias("rent")
    )


def upsert_current(store: Store, versions: DataFrame, years: Sequence[int]) -> None:
    """Upsert ``rent_versions`` rows for the given years into the ``current`` table, without committing.

    The latest version is kept regardless of arrival order, so batches can safely be replayed or reordered.
    Partitions for other years are neither read nor written.
    """
    all_versions = store.read("current", like=versions).unionByName(versions)
    store.replace_partitions(
        "current",
        newest(all_versions, ["geoid", "year"], "fetched_at", "estimate_id"),
        "year",
        years,
    )


@releasing_steps()
def upsert_estimates(batch: DataFrame, store: Store) -> None:
    """Upsert one batch of raw rows and commit. Rows without a key are quarantined in ``unkeyed_estimates``."""

    def upsert_batch() -> None:
        versions, metrics = materialize_and_measure(
            rent_versions(batch), years="collect_set(year)"
        )
        upsert_current(store, versions, metrics["years"])

    unkeyed_estimates = batch.filter(
        "state IS NULL OR county IS NULL OR tract IS NULL"
    ).distinct()
    run_concurrently(
        store.spark,
        upsert_batch,
        lambda: store.append_new("unkeyed_estimates", unkeyed_estimates, "estimate_id"),
    )
    store.commit()


def current_estimates_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the raw rows into a stored table in monthly batches, and return its current rows."""
    estimates = read_estimates(spark, data_dir)
    landed_month = trunc(utc_date("landed_at"), "month")
    store = open_store(spark, out, "current-estimates")
    for month_start in sorted(estimates.agg(collect_set(landed_month)).first()[0]):
        # Unlike a filter on the derived month, a range predicate can be pushed down to skip row groups.
        start_sql = f"TIMESTAMP '{month_start} 00:00:00Z'"
        prefiltered = estimates.filter(
            f"landed_at >= {start_sql} AND landed_at < {start_sql} + INTERVAL 32 DAYS"
        )
        upsert_estimates(prefiltered.filter(landed_month == month_start), store)
    return store.read("current", like=rent_versions(estimates)).select(
        "geoid", "year", "estimate_id", "rent"
    )
