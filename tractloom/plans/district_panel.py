"""Incremental updates to the published district rent panel for new years and price index revisions.

The store has two tables: ``panel``, partitioned by year, which holds each unadjusted median alongside
the published value, and ``wide``, with one column per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tractloom.operators.estimates import current_rents
from tractloom.operators.panel import pivot_years
from tractloom.operators.prices import PriceIndex
from tractloom.operators.quantiles import exact_median
from tractloom.plans.districts import DISTRICT_YEAR
from tractloom.plans.inputs import (
    load_price_index,
    read_estimates,
    read_district_members,
)
from tractloom.scope import NATION, Scope
from tractloom.sources.price_csv import parse_price_files
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import releasing_steps
from tractloom.storage.store import Store, open_store


@releasing_steps()
def update_panel(
    store: Store,
    estimates: DataFrame,
    members: DataFrame,
    index: PriceIndex,
    years: Sequence[int],
) -> None:
    """Recompute and publish ``years``, and restate any stored years whose price factor has changed.

    Restatement uses the stored medians without reading estimates. Other year partitions are not
    rewritten. The index must cover all stored and new years, or the update fails before any write.
    """
    stored_factors = {
        int(year): factor for year, factor in store.notes.get("factors", {}).items()
    }
    index.require([*stored_factors, *years])
    stale_years = [
        year
        for year in stored_factors
        if year not in years and stored_factors[year] != index.factor(year)
    ]
    run_no = store.notes.get("runs", 0) + 1

    rents = current_rents(estimates, years).join(members, "geoid")
    medians = exact_median(rents, DISTRICT_YEAR, "rent").select(
        *DISTRICT_YEAR, "median"
    )
    if stale_years:
        medians = medians.union(
            store.read("panel")
            .filter(col("year").isin(stale_years))
            .select(*medians.columns)
        )
    updates = medians.withColumns(
        {"rent_adj": index.real_whole_dollars("median"), "run_no": lit(run_no)}
    )
    store.replace_partitions("panel", updates, "year", [*years, *stale_years])

    factors = {year: index.factor(year) for year in sorted({*stored_factors, *years})}
    store.replace(
        "wide", pivot_years(store.read("panel"), ["district_code"], "rent_adj", factors)
    )
    store.commit(runs=run_no, factors=factors)


def new_year_append(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = NATION
) -> DataFrame:
    """Add the scope's last year to the panel after backfilling any missing earlier years.

    ``run_no`` identifies the update that wrote each row.
    """
    estimates = read_estimates(spark, data_dir, scope)
    members = read_district_members(spark, data_dir)
    index = load_price_index(spark, data_dir, scope.base_year)
    index.require(scope.years)
    store = open_store(spark, out, "district-panel")
    published_years = {int(year) for year in store.notes.get("factors", {})}
    if missing_years := [
        year for year in scope.years[:-1] if year not in published_years
    ]:
        update_panel(store, estimates, members, index, missing_years)
    update_panel(store, estimates, members, index, [scope.end])
    return store.read("panel").select(*DISTRICT_YEAR, "rent_adj", "run_no")


def index_revision_restate(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_file: str = "cpi.csv",
    final_file: str = "cpi_final.csv",
    scope: Scope = NATION,
) -> DataFrame:
    """Publish the panel with a provisional index, restate it with the final index, and report the changes.

    The final index also covers the year after the scope, which is appended. The job is idempotent:
    a retry on the same store skips the initial publish and returns the same result.
    """
    price_files = read_table(spark, data_dir, "price_files")
    provisional_index, final_index = (
        PriceIndex.from_table(
            parse_price_files(price_files.filter(col("file_name") == file_name)),
            scope.base_year,
        )
        for file_name in (first_file, final_file)
    )
    estimates = read_estimates(spark, data_dir).filter(scope.has_place())
    members = read_district_members(spark, data_dir)
    store = open_store(spark, out, "district-panel")
    if not store.has("panel"):
        update_panel(store, estimates, members, provisional_index, scope.years)
    update_panel(store, estimates, members, final_index, [scope.end + 1])
    outcome = "CASE WHEN old_rent IS NULL THEN 'added' WHEN old_rent = rent_adj THEN 'same' ELSE 'changed' END"
    return (
        store.read("panel")
        .withColumn(
            "old_rent",
            when(scope.has_year(), provisional_index.real_whole_dollars("median")),
        )
        .selectExpr(
            *DISTRICT_YEAR, "old_rent", "rent_adj AS new_rent", f"{outcome} AS outcome"
        )
    )
