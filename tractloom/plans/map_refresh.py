"""Incremental refresh of the crosswalk and zone map as zones and tracts are added, removed or redrawn.

The store persists three things between runs: bounding boxes keyed by geometry digest, containment
relationships between those geometries, and each zone's medians with a digest of their input tracts and
rents. Changes are detected by comparing digests, so no change log is needed, and the result always
matches a full rebuild.
"""

from __future__ import annotations

from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractloom.operators.containment import (
    Containment,
    find_containment,
    update_containment,
    with_shape_digest,
)
from tractloom.operators.panel import ZONE_KEYS, build_panel_from_medians, zone_medians
from tractloom.parallel import run_concurrently
from tractloom.plans.rent_maps import MapInputs, MapRun, finish_run
from tractloom.plans.zones import read_zones
from tractloom.scope import NATION, Scope
from tractloom.sinks.geojson import resolve_collection_target, write_collection
from tractloom.sources.tables import table_path
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    releasing_steps,
)
from tractloom.storage.store import Store

_CONTAINMENT_FIELDS = [field.name for field in fields(Containment)]


@releasing_steps()
def refresh_zone_map(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    out_path: str,
    tracts_path: str | None = None,
    zones_path: str | None = None,
    scope: Scope = NATION,
) -> MapRun:
    """Publish each zone's yearly median rent to ``out_path``, recomputing only what changed since the last run.

    ``tracts_path`` and ``zones_path`` override the geometry tables in ``data_dir``. Containment is not rechecked
    between an unchanged tract and an unchanged zone, even if either has a new ID. A zone's medians are reused
    unless its tracts or their rents have changed. A failed run leaves the previous map and store intact.

    The store's ``crosswalk`` table has one row per ``geoid`` and ``zone_id``. For each zone in the current or
    previous run, ``zone_changes`` records the change type (``added``, ``removed``, ``redrawn`` or ``kept``),
    the tract count, and the number of tracts gained and lost.
    """
    resolve_collection_target(spark, out_path)
    inputs = MapInputs.of_tables(spark, data_dir, scope, tracts_path)
    store = Store(spark, store_dir)
    zones = read_zones(
        spark,
        zones_path or table_path(data_dir, "zone_shapes"),
        ["zone_id", *ZONE_KEYS, "geometry"],
    )
    (rents, counts), n_crosswalk_rows = run_concurrently(
        spark,
        lambda: materialize_and_measure(inputs.rents, observations="count(*)"),
        lambda: _refresh_crosswalk(
            store, with_shape_digest(inputs.tracts), with_shape_digest(zones)
        ),
    )
    counts |= {"crosswalk": n_crosswalk_rows, **_refresh_medians(store, rents)}
    panel = build_panel_from_medians(
        store.read("zone_medians"), zones, inputs.index, scope.years
    )
    n_zones = store.replace("zone_rents", panel.zones)
    write_collection(store.read("zone_rents"), out_path, ["zone_id"])
    return finish_run(
        store,
        {**counts, "zone_years": panel.n_zone_years, "zones": n_zones},
        [out_path],
    )


def _refresh_crosswalk(store: Store, tracts: DataFrame, zones: DataFrame) -> int:
    """Overwrite the containment tables, ``zones``, ``crosswalk`` and ``zone_changes``; return the crosswalk size."""
    if store.has("links"):
        containment = update_containment(
            Containment(*map(store.read, _CONTAINMENT_FIELDS)), tracts, zones
        )
    else:
        containment = find_containment(tracts, zones)
    previous_zones = store.read("zones", like=zones.drop("geometry"))
    tables = {**vars(containment), "zones": zones.drop("geometry")}
    run_concurrently(
        store.spark, *(partial(store.replace, name, df) for name, df in tables.items())
    )

    crosswalk = (
        store.read("links")
        .join(
            tracts.selectExpr("geoid", "shape AS inner_shape").distinct(), "inner_shape"
        )
        .join(
            store.read("zones").selectExpr("zone_id", "shape AS outer_shape"),
            "outer_shape",
        )
        .select("geoid", "zone_id")
        .distinct()
    )
    previous_crosswalk = store.read("crosswalk", like=crosswalk)
    n_crosswalk_rows = store.replace("crosswalk", crosswalk)
    change_types = _classify_zone_changes(previous_zones, store.read("zones"))
    change_counts = _count_crosswalk_changes(
        previous_crosswalk, store.read("crosswalk")
    )
    store.replace(
        "zone_changes", change_types.join(change_counts, "zone_id", "left").fillna(0)
    )
    return n_crosswalk_rows


def _classify_zone_changes(previous_zones: DataFrame, zones: DataFrame) -> DataFrame:
    previous_digests = previous_zones.selectExpr("zone_id", "struct(shape) AS before")
    outcome_sql = """CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
                      WHEN before = after THEN 'kept' ELSE 'redrawn' END"""
    joined_digests = zones.selectExpr("zone_id", "struct(shape) AS after").join(
        previous_digests, "zone_id", "full"
    )
    return joined_digests.selectExpr("zone_id", f"{outcome_sql} AS outcome")


def _count_crosswalk_changes(
    previous_crosswalk: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    return (
        crosswalk.selectExpr("*", "true AS holds")
        .join(
            previous_crosswalk.selectExpr("*", "true AS held"),
            ["geoid", "zone_id"],
            "full",
        )
        .groupBy("zone_id")
        .agg(
            expr("count(holds) AS n_tracts"),
            expr("count_if(held IS NULL) AS n_gained"),
            expr("count_if(holds IS NULL) AS n_lost"),
        )
    )


def _refresh_medians(store: Store, rents: DataFrame) -> dict[str, int]:
    """Refresh ``zone_medians``. Medians are in nominal dollars, so a new price index does not invalidate them."""
    zone_tracts = store.read("crosswalk").join(store.read("zones"), "zone_id")
    members = materialize(zone_tracts.select("geoid", *ZONE_KEYS).dropna().distinct())
    tract_digests = rents.groupBy("geoid").agg(
        expr("bit_xor(xxhash64(geoid, year, rent)) AS series")
    )
    zone_digests, counts = materialize_and_measure(
        members.join(tract_digests, "geoid")
        .groupBy(*ZONE_KEYS)
        .agg(expr("bit_xor(series) AS basis")),
        valued_zones="count(*)",
    )
    join_keys = [*ZONE_KEYS, "basis"]
    stored_medians = store.read(
        "zone_medians",
        like=zone_digests.selectExpr(*join_keys, "0 AS year", "0D AS median"),
    )
    stale_zones, stale_counts = materialize_and_measure(
        zone_digests.join(stored_medians, join_keys, "left_anti"),
        recomputed_zones="count(*)",
    )
    new_medians = zone_medians(
        rents, members.join(stale_zones, list(ZONE_KEYS)), join_keys
    ).select(*stored_medians.columns)
    store.replace(
        "zone_medians",
        stored_medians.join(zone_digests, join_keys, "left_semi").unionByName(
            new_medians
        ),
    )
    return counts | stale_counts
