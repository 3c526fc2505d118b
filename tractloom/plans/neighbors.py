"""Jobs on tracts and their neighbours (rook adjacency: a shared border segment, not just a corner)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tractloom.operators.adjacency import (
    symmetrize_pairs,
    neighbor_pairs,
    shared_borders,
)
from tractloom.operators.components import connected_components
from tractloom.operators.crosswalk import tract_outlines
from tractloom.operators.fill import fill_from_neighbors
from tractloom.operators.quantiles import Quantile, exact_cuts, exact_median
from tractloom.operators.series import sorted_median_sql
from tractloom.operators.skew import join_groups
from tractloom.operators.zoning import ZoneSizeLimits, design_zones
from tractloom.plans.inputs import read_rents
from tractloom.scope import NATION, BOUNDARY_CHANGE_YEAR, Scope
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    releasing_steps,
)
from tractloom.storage.store import publish_table

_POST_BOUNDARY_CHANGE_SCOPE = replace(NATION, start=BOUNDARY_CHANGE_YEAR)


def tract_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of touching tracts with the length of their shared border in feet."""
    return shared_borders(read_table(spark, data_dir, "tract_shapes"))


def _read_rents_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each tract's ``rents`` as a map keyed by year, so each pair is joined once rather than per year."""
    rents = read_rents(spark, data_dir)
    return rents.groupBy("geoid").agg(
        expr("map_from_entries(collect_list(struct(year, rent))) AS rents")
    )


def neighbor_smoothed_rents(
    spark: SparkSession, data_dir: str, most_listed: int = 1000
) -> DataFrame:
    """Compute the median of each tract's rent and its neighbours' rents to reduce sampling noise.

    Groups of up to ``most_listed`` rents are collected and sorted as an array. The rare tracts
    that exceed this limit fall back to the distributed median.
    """
    tracts = read_table(spark, data_dir, "tract_shapes")
    self_pairs = (
        tracts.select("geoid").distinct().selectExpr("geoid", "geoid AS neighbor")
    )
    neighbor_rents = materialize(
        symmetrize_pairs(neighbor_pairs(tracts))
        .union(self_pairs)
        .join(
            _read_rents_by_tract(spark, data_dir).withColumnRenamed(
                "geoid", "neighbor"
            ),
            "neighbor",
        )
        .selectExpr("geoid", "neighbor = geoid AS is_own", "rents")
    )
    hot_keys, metrics = materialize_and_measure(
        neighbor_rents.groupBy("geoid").count().filter(f"count > {most_listed}"),
        n_hubs="count(*)",
    )
    if not metrics["n_hubs"]:
        return _smooth_with_arrays(neighbor_rents)
    unskewed, skewed = (
        neighbor_rents.join(hot_keys, "geoid", how)
        for how in ("left_anti", "left_semi")
    )
    return _smooth_with_arrays(unskewed).union(_smooth_distributed(skewed))


def _smooth_with_arrays(neighbor_rents: DataFrame) -> DataFrame:
    return (
        neighbor_rents.groupBy("geoid")
        .agg(
            expr("first(IF(is_own, rents, NULL), true) AS own"),
            expr("collect_list(rents) AS series"),
        )
        .selectExpr(
            "*",
            "explode(array_distinct(flatten(transform(series, rents -> map_keys(rents))))) AS year",
        )
        .withColumn(
            "ordered",
            expr("sort_array(array_compact(transform(series, rents -> rents[year])))"),
        )
        .selectExpr(
            "geoid",
            "year",
            "own[year] AS own_rent",
            "size(ordered) AS n_rents",
            f"{sorted_median_sql('ordered')} AS smoothed_rent",
        )
    )


def _smooth_distributed(neighbor_rents: DataFrame) -> DataFrame:
    rents = neighbor_rents.selectExpr(
        "geoid", "is_own", "explode(rents) AS (year, rent)"
    )
    return (
        exact_median(rents, ["geoid", "year"], "rent")
        .join(rents.filter("is_own"), ["geoid", "year"], "left")
        .selectExpr(
            "geoid",
            "year",
            "rent AS own_rent",
            "int(n_values) AS n_rents",
            "median AS smoothed_rent",
        )
    )


def neighbor_rent_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I per state and year: near 1 if neighbours have similar rents, near 0 if uncorrelated."""
    tracts = read_table(spark, data_dir, "tract_shapes")
    tract_states = tracts.selectExpr("geoid", "statefp AS state").distinct()
    tract_rents = materialize(
        _read_rents_by_tract(spark, data_dir).join(tract_states, "geoid")
    )
    state_stats = (
        tract_rents.selectExpr("state", "explode(rents) AS (year, rent)")
        .groupBy("state", "year")
        .agg(
            expr("count(*) AS n_tracts"),
            expr("avg(rent) AS mean"),
            expr("IF(min(rent) < max(rent), var_pop(rent), NULL) AS variance"),
        )
    )
    pair_stats = (
        neighbor_pairs(tracts)
        .join(
            tract_rents.selectExpr("geoid AS geoid_a", "state", "rents AS rents_a"),
            "geoid_a",
        )
        .join(
            tract_rents.selectExpr("geoid AS geoid_b", "state", "rents AS rents_b"),
            ["geoid_b", "state"],
        )
        .selectExpr("state", "rents_b", "explode(rents_a) AS (year, a)")
        .withColumn("b", expr("rents_b[year]"))
        .filter("b IS NOT NULL")
        .groupBy("state", "year")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("covar_pop(a, b) AS covariance"),
            expr("avg(a) AS mean_a"),
            expr("avg(b) AS mean_b"),
        )
    )
    return state_stats.join(pair_stats, ["state", "year"], "left").selectExpr(
        "state",
        "year",
        "n_tracts",
        "coalesce(n_pairs, 0) AS n_pairs",
        "try_divide(covariance + (mean_a - mean) * (mean_b - mean), variance) AS morans_i",
    )


def _add_group_stats(members: DataFrame, group_col: str) -> DataFrame:
    """Add each group's smallest geoid as ``group_id``, its ``n_tracts`` and its ``median`` rent."""
    members = materialize(members)
    group_ids = members.groupBy(group_col).agg(expr("min(geoid) AS group_id"))
    medians = exact_median(members, [group_col], "rent", counts={"n_tracts": "true"})
    return join_groups(
        members,
        materialize(medians.join(group_ids, group_col)),
        [group_col],
        size="n_tracts",
        spread_by="geoid",
    )


def high_rent_regions(
    spark: SparkSession, data_dir: str, year: int = NATION.end
) -> DataFrame:
    """Find the connected components of tracts in the top rent quartile, returning one row per such tract."""
    tracts = read_table(spark, data_dir, "tract_shapes")
    year_rents = read_rents(spark, data_dir, Scope(year, year)).select("geoid", "rent")
    rents = materialize(year_rents.join(tracts.select("geoid").distinct(), "geoid"))
    threshold = (
        exact_cuts(rents, [], "rent", {"threshold": Quantile(3, 4)}).first().threshold
    )
    top_quartile = rents.filter(col("rent") >= threshold)
    outlines = tract_outlines(tracts).join(top_quartile, "geoid", "left_semi")
    components = connected_components(neighbor_pairs(outlines))
    members = top_quartile.join(
        components.withColumnRenamed("node", "geoid"), "geoid", "left"
    ).selectExpr("geoid", "rent", "coalesce(component, geoid) AS region")
    return _add_group_stats(members, "region").selectExpr(
        "geoid", "group_id AS region_id", "n_tracts", "median AS region_rent"
    )


def neighbor_rent_fill(
    spark: SparkSession, data_dir: str, scope: Scope = _POST_BOUNDARY_CHANGE_SCOPE
) -> DataFrame:
    """Return every tract's yearly rent, iteratively imputing suppressed values from neighbouring tracts.

    ``fill_round`` is the number of hops to the nearest tract with an observed rent.
    """
    tracts = read_table(spark, data_dir, "tract_shapes").filter(
        scope.has_place("statefp", "countyfp")
    )
    year_col = expr(f"explode(sequence({scope.start}, {scope.end}))")
    tract_years = tracts.select("geoid").distinct().withColumn("year", year_col)
    rents = read_rents(spark, data_dir, scope).selectExpr(
        "geoid", "year", "rent AS value"
    )
    filled = fill_from_neighbors(
        tract_years.join(rents, ["geoid", "year"], "left"), neighbor_pairs(tracts)
    )
    return filled.selectExpr("geoid", "year", "value AS rent", "step AS fill_round")


@releasing_steps()
def contiguous_zone_design(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    year: int = NATION.end,
    sizes: ZoneSizeLimits = ZoneSizeLimits(),
) -> DataFrame:
    """Cluster adjacent tracts with similar rents into neighbourhood-sized zones within each county.

    Returns one row per tract, with its ``rent``, its ``zone_code`` (the zone's smallest geoid), and
    the zone's size and median rent. The stored table serves as a crosswalk for the rollup, and
    ``dissolve`` converts it to zone geometries.
    """
    tracts = read_table(spark, data_dir, "tract_shapes")
    rents = materialize(
        read_rents(spark, data_dir, Scope(year, year)).select("geoid", "rent")
    )
    tract_log_rents = (
        tracts.selectExpr("geoid", "concat(statefp, countyfp) AS region")
        .distinct()
        .join(rents.selectExpr("geoid", "ln(rent) AS value"), "geoid", "left")
    )
    members = (
        design_zones(tract_log_rents, neighbor_pairs(tracts), sizes)
        .drop("value")
        .join(rents, "geoid", "left")
    )
    zones = _add_group_stats(members, "zone").selectExpr(
        "geoid", "rent", "group_id AS zone_code", "n_tracts", "median AS zone_rent"
    )
    return publish_table(zones, "designed_zones", out)
