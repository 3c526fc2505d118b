"""Harmonize rents from before the tract boundary change to the current tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractloom.scope import BOUNDARY_CHANGE_YEAR


def successor_tract_rents(rents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(geoid, year, n_sources, rent)`` for the tracts listed as ``new_geoid`` in ``changes``.

    For years before the boundary change, a tract's rent is the mean of its predecessors' rents, weighted by
    shared land area. Predecessors with no shared land or no rent for that year are excluded.
    """
    predecessors = changes.filter("shared_land > 0").selectExpr(
        "old_geoid AS geoid",
        "true AS is_early",
        "new_geoid AS target",
        "double(shared_land) AS weight",
    )
    identity_mapping = (
        changes.select("new_geoid")
        .distinct()
        .selectExpr("new_geoid", "false", "new_geoid", "1D")
    )
    # Clamp to the input range so that rounding error cannot shift the mean of identical rents.
    weighted_mean = (
        "least(greatest(sum(rent * weight) / sum(weight), min(rent)), max(rent))"
    )
    return (
        rents.withColumn("is_early", expr(f"year < {BOUNDARY_CHANGE_YEAR}"))
        .join(predecessors.union(identity_mapping), ["geoid", "is_early"])
        .groupBy("target", "year")
        .agg(expr("count(*) AS n_sources"), expr(f"{weighted_mean} AS rent"))
        .withColumnRenamed("target", "geoid")
    )


def harmonize_to_current_tracts(rents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(geoid, year, rent)`` from ``successor_tract_rents``, plus the unchanged rents of all other geoids."""
    unchanged = rents.join(
        changes.selectExpr("new_geoid AS geoid"), "geoid", "left_anti"
    )
    return (
        successor_tract_rents(rents, changes)
        .drop("n_sources")
        .unionByName(unchanged.select("geoid", "year", "rent"))
    )
