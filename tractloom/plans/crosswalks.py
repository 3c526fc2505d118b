"""Crosswalk jobs that map tracts to zones and old tracts to new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tractloom.functions.geometry import has_geometry
from tractloom.functions.values import geoid
from tractloom.operators.components import connected_components
from tractloom.operators.crosswalk import (
    build_crosswalk,
    nearest_for_uncontained,
    point_crosswalk,
    share_crosswalk,
    zone_coverage,
)
from tractloom.operators.panel import ZONE_KEYS, zone_medians
from tractloom.operators.redrawing import successor_tract_rents
from tractloom.operators.skew import join_groups
from tractloom.plans.inputs import (
    load_price_index,
    read_estimates,
    read_real_rents,
    read_rents,
)
from tractloom.scope import NATION, Scope
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import materialize, releasing_steps
from tractloom.storage.store import publish_table


def _read_tracts_and_zones(
    spark: SparkSession, data_dir: str, layer: str | None = None
) -> tuple[DataFrame, DataFrame]:
    zones = read_table(spark, data_dir, "zone_shapes")
    return read_table(spark, data_dir, "tract_shapes"), (
        zones.filter(col("layer") == layer) if layer else zones
    )


@releasing_steps()
def within_crosswalk(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the zones that fully contain each tract. Unmatched tracts get a null zone code and name."""
    return publish_table(
        build_crosswalk(*_read_tracts_and_zones(spark, data_dir)), "crosswalk", out
    )


def zone_year_rents(
    spark: SparkSession, data_dir: str, scope: Scope = NATION
) -> DataFrame:
    """Return the map's source data in long format: unrounded median rent and tract count per zone and year."""
    index = load_price_index(spark, data_dir, scope.base_year)
    crosswalk = materialize(build_crosswalk(*_read_tracts_and_zones(spark, data_dir)))
    return zone_medians(read_rents(spark, data_dir, scope), crosswalk).select(
        *ZONE_KEYS,
        "year",
        expr("n_values AS n_tracts"),
        expr("median AS median_rent"),
        index.real("median").alias("real_rent"),
    )


def zone_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each zone its median covers, since tracts that cross its boundary are excluded."""
    return zone_coverage(*_read_tracts_and_zones(spark, data_dir))


def internal_point_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tracts to zones by internal point, which retains tracts that cross a zone boundary."""
    return point_crosswalk(*_read_tracts_and_zones(spark, data_dir))


@releasing_steps()
def overlap_share_crosswalk(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the share of each tract's area that overlaps each zone."""
    return publish_table(
        share_crosswalk(*_read_tracts_and_zones(spark, data_dir)),
        "weighted_crosswalk",
        out,
    )


def nearest_zone_fallback(
    spark: SparkSession, data_dir: str, layer: str = "neighborhood"
) -> DataFrame:
    """Find the nearest zone in ``layer`` for each tract not fully inside one, ignoring zones with a null code."""
    tracts, zones = _read_tracts_and_zones(spark, data_dir, layer)
    return nearest_for_uncontained(tracts, zones.filter("nta_code IS NOT NULL"))


def area_weighted_zone_rent(
    spark: SparkSession, data_dir: str, layer: str = "market", scope: Scope = NATION
) -> DataFrame:
    """Compute yearly mean real rent for zones with arbitrary boundaries, weighting tracts by overlap area."""
    weights = share_crosswalk(*_read_tracts_and_zones(spark, data_dir, layer))
    return (
        read_real_rents(spark, data_dir, scope)
        .join(weights, "geoid")
        .groupBy("zone_id", "year")
        .agg(
            expr("count(*) AS n_tracts"),
            expr("sum(real_rent * overlap_sqft) / sum(overlap_sqft) AS mean_rent"),
        )
    )


def dropped_observation_audit(
    spark: SparkSession, data_dir: str, layer: str = "neighborhood"
) -> DataFrame:
    """Count the estimates included in the roll-up to ``layer`` and those dropped, by reason."""
    tracts, zones = _read_tracts_and_zones(spark, data_dir, layer)
    crosswalk = build_crosswalk(tracts, zones.dropna(subset=["nta_code", "nta_name"]))
    mapped = crosswalk.filter("nta_code IS NOT NULL").selectExpr(
        "geoid", "true AS outlined", "true AS mapped"
    )
    tract_flags = (
        tracts.select(
            "geoid", has_geometry().alias("outlined"), expr("false AS mapped")
        )
        .union(mapped)
        .groupBy("geoid")
        .agg(expr("bool_or(outlined) AS outlined"), expr("bool_or(mapped) AS mapped"))
    )
    # Pre-aggregate by tract so that null keys collapse into a few rows and cannot skew the join.
    estimates = read_estimates(spark, data_dir).select(
        "estimate_id", "state", "year", geoid().alias("geoid")
    )
    counts_by_tract = estimates.distinct().groupBy("state", "year", "geoid").count()
    status = """CASE WHEN geoid IS NULL THEN 'no_key' WHEN outlined IS NULL THEN 'unknown_tract'
                   WHEN NOT outlined THEN 'no_outline' WHEN NOT mapped THEN 'no_zone' ELSE 'mapped' END"""
    return (
        counts_by_tract.join(tract_flags, "geoid", "left")
        .groupBy("state", "year", expr(f"{status} AS fate"))
        .agg(expr("sum(count) AS n_estimates"), expr("count(geoid) AS n_tracts"))
    )


def harmonized_tract_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rents for all years onto current tracts, so that split and merged tracts keep their history.

    For years before the boundary change, a tract's rent is the mean over its predecessors, weighted by shared land.
    """
    return successor_tract_rents(
        read_rents(spark, data_dir), read_table(spark, data_dir, "tract_changes")
    )


@releasing_steps()
def stable_tract_groups(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the smallest groups of old and new tracts whose outer boundary is unchanged by the redrawing.

    Each group is a connected component, identified by its minimum geoid.
    """
    changes = read_table(spark, data_dir, "tract_changes").select(
        "old_geoid", "new_geoid"
    )
    components = connected_components(changes).withColumnRenamed("node", "geoid")
    groups = materialize(
        changes.selectExpr(
            "stack(2, old_geoid, true, new_geoid, false) AS (geoid, is_old)"
        )
        .distinct()
        .join(components, "geoid")
        .groupBy("component")
        .agg(
            expr("min(geoid) AS group_id"),
            expr("count_if(is_old) AS n_old"),
            expr("count_if(NOT is_old) AS n_new"),
        )
    )
    members = join_groups(
        components,
        groups,
        ["component"],
        size="greatest(n_old, n_new)",
        spread_by="geoid",
    )
    return publish_table(members.drop("component"), "tract_groups", out)
