"""End-to-end pipelines that aggregate tract rents into a map of yearly zone medians in base-year dollars.

All variants have the same stages. Observations load concurrently with the tract load and crosswalk
build, followed by zone medians, inflation adjustment, pivot and GeoJSON export. Geometries are excluded
from those shuffles and joined back last. A failed run leaves the previous map in place.

A run's work directory holds three stores: ``history`` (observations and rejected responses),
``boundaries`` (tracts, archives and the crosswalk) and ``map`` (the output zones).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractloom.operators.crosswalk import (
    as_single_tract_zones,
    build_crosswalk,
    link_outlines,
    prepare_join_sides,
)
from tractloom.operators.estimates import current_rents
from tractloom.operators.outlines import fingerprint_of
from tractloom.operators.panel import ZONE_KEYS, ZonePanel, build_zone_panel
from tractloom.operators.prices import PriceIndex
from tractloom.operators.redrawing import harmonize_to_current_tracts
from tractloom.parallel import run_concurrently
from tractloom.plans.boundaries import refresh_boundaries, read_stored_tracts
from tractloom.plans.history import load_observations, get_scoped_observations
from tractloom.plans.zones import read_zones
from tractloom.scope import CITY, NATION, Scope
from tractloom.sinks.geojson import (
    resolve_collection_target,
    write_collection,
    write_feature_lines,
)
from tractloom.sources.archives import (
    get_archive_records,
    get_archive_reports,
    decode_archives,
    get_latest_readable_reports,
    read_archive_files,
)
from tractloom.sources.price_csv import read_price_index
from tractloom.sources.responses import parse_responses, read_response_files
from tractloom.sources.tables import read_validated_table, read_table, table_path
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_folder,
    releasing_steps,
)
from tractloom.storage.store import Store

log = logging.getLogger(__name__)

_ESTIMATE_COLUMNS = (
    "estimate_id",
    "year",
    "state",
    "county",
    "tract",
    "rent",
    "fetched_at",
)
_CHANGE_COLUMNS = ("old_geoid", "new_geoid", "shared_land")


@dataclass(frozen=True)
class MapRun:
    """The result of a run: zones with one column per year, row counts per stage, and output paths."""

    zones: DataFrame
    row_counts: dict[str, int]
    paths: list[str]


@dataclass(frozen=True)
class MapInputs:
    """A scope's current positive rents ``(geoid, year, rent)``, tracts ``(geoid, geometry)`` and price index."""

    rents: DataFrame
    tracts: DataFrame
    index: PriceIndex

    @classmethod
    def of_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        scope: Scope,
        tracts_path: str | None = None,
    ) -> MapInputs:
        """Read the inputs from ``data_dir`` and validate their schemas; ``tracts_path`` overrides the tract table."""

        def read_input(name: str, *columns: str, path: str | None = None) -> DataFrame:
            return read_validated_table(
                spark, path or table_path(data_dir, name), name, columns
            )

        estimates = read_input("survey_estimates", *_ESTIMATE_COLUMNS)
        tracts = read_input(
            "tract_shapes", "geoid", "statefp", "countyfp", "geometry", path=tracts_path
        )
        return cls(
            current_rents(estimates.filter(scope.has_place()), scope.years).select(
                "geoid", "year", "rent"
            ),
            tracts.filter(scope.has_place("statefp", "countyfp")).select(
                "geoid", "geometry"
            ),
            PriceIndex.from_table(
                read_input("price_index", "year", "cpi"), scope.base_year
            ),
        )


@releasing_steps()
def run_tract_map(
    spark: SparkSession,
    responses_dir: str,
    archives_dir: str,
    index_file: str,
    out_path: str,
    scope: Scope = CITY,
    work_dir: str | None = None,
    masked: Sequence[float] = (),
    strict: bool = False,
) -> MapRun:
    """Build a rent map from response files, shapefiles and an index CSV, with each tract as its own zone.

    Negative sentinel values count as rents unless they are listed in ``masked``. Unreadable inputs are
    quarantined in ``work_dir``, by default ``<out_path>.work``; with ``strict`` they fail the run.
    A rerun produces the same result as a fresh run, but decodes only new archives.
    """
    resolve_collection_target(spark, out_path)
    index = read_price_index(spark, index_file, scope.base_year)
    work_dir = work_dir or f"{out_path}.work"
    history, boundaries = (
        Store(spark, f"{work_dir}/{name}") for name in ("history", "boundaries")
    )

    def load_rents() -> int:
        responses = read_response_files(spark, responses_dir, scope)
        return load_observations(
            responses, history, scope, masked=masked, strict=strict
        )

    def load_tracts() -> int:
        refresh_boundaries(
            read_archive_files(spark, archives_dir, scope.state),
            boundaries,
            strict,
            scope.counties,
        )
        return _update_crosswalk(boundaries, read_stored_tracts(boundaries, scope))

    counts = dict(
        zip(
            ("observations", "crosswalk"),
            run_concurrently(spark, load_rents, load_tracts),
        )
    )
    zones = as_single_tract_zones(
        read_stored_tracts(boundaries, scope).select("geoid", "geometry")
    )
    panel = build_zone_panel(
        history.read("observations"),
        boundaries.read("crosswalk"),
        zones,
        index,
        scope.years,
    )
    return _publish_collection(panel, work_dir, out_path, ["nta_code"], counts)


@releasing_steps()
def run_zone_map(
    spark: SparkSession,
    data_dir: str,
    out_path: str,
    scope: Scope = CITY,
    zones_path: str | None = None,
    work_dir: str | None = None,
) -> MapRun:
    """Aggregate the current positive rents from the tables in ``data_dir`` onto actual zone geometries.

    ``zones_path`` is a Parquet table or a GeoJSON file to use in place of ``zone_shapes``. The
    crosswalk is cached in ``work_dir``, by default ``<out_path>.work``, and reused while tracts and zones
    are unchanged.
    """
    resolve_collection_target(spark, out_path)
    inputs = MapInputs.of_tables(spark, data_dir, scope)
    zones = read_zones(
        spark,
        zones_path or table_path(data_dir, "zone_shapes"),
        ["zone_id", *ZONE_KEYS, "geometry"],
    )
    work_dir = work_dir or f"{out_path}.work"
    panel, counts = _build_zone_panel(inputs, zones, scope, work_dir)
    return _publish_collection(panel, work_dir, out_path, ["zone_id"], counts)


@releasing_steps()
def run_harmonized_map(
    spark: SparkSession,
    data_dir: str,
    out_path: str,
    scope: Scope = NATION,
    zones_path: str | None = None,
    work_dir: str | None = None,
) -> MapRun:
    """Like ``run_zone_map``, but first harmonize pre-2020 rents to current tract boundaries.

    Zones are joined to current tract geometries, so the unharmonized map drops split or merged tracts
    in earlier years. Here such a tract gets the land-area-weighted mean of its predecessors. Features
    also include their ``layer`` and a property for every year.
    """
    resolve_collection_target(spark, out_path)
    inputs = MapInputs.of_tables(spark, data_dir, scope)
    columns = ["zone_id", "layer", *ZONE_KEYS, "geometry"]
    zones = read_zones(
        spark, zones_path or table_path(data_dir, "zone_shapes"), columns
    )
    changes = read_validated_table(
        spark, table_path(data_dir, "tract_changes"), "tract_changes", _CHANGE_COLUMNS
    )
    # A tract's predecessors may lie in a county outside the scope.
    national_inputs = MapInputs.of_tables(
        spark, data_dir, replace(scope, state=None, counties=None)
    )
    harmonized_inputs = replace(
        inputs,
        rents=harmonize_to_current_tracts(materialize(national_inputs.rents), changes),
    )
    work_dir = work_dir or f"{out_path}.work"
    panel, counts = _build_zone_panel(harmonized_inputs, zones, scope, work_dir)
    return _publish_collection(
        replace(panel, empty_columns=[]), work_dir, out_path, ["zone_id"], counts
    )


def _build_zone_panel(
    inputs: MapInputs, zones: DataFrame, scope: Scope, work_dir: str
) -> tuple[ZonePanel, dict[str, int]]:
    boundaries = Store(zones.sparkSession, f"{work_dir}/boundaries")
    (rents, counts), n_crosswalk = run_concurrently(
        zones.sparkSession,
        lambda: materialize_and_measure(inputs.rents, observations="count(*)"),
        lambda: _update_crosswalk(boundaries, inputs.tracts, zones),
    )
    panel = build_zone_panel(
        rents, boundaries.read("crosswalk"), zones, inputs.index, scope.years
    )
    return panel, {**counts, "crosswalk": n_crosswalk}


@releasing_steps()
def run_nationwide_map(
    spark: SparkSession,
    responses_dir: str,
    archives_dir: str,
    zones_path: str,
    index_file: str,
    out_dir: str,
    scope: Scope = NATION,
) -> MapRun:
    """Map positive rents from raw files for all states, as newline-delimited GeoJSON partitioned by layer.

    Every stage commits its table under ``out_dir``. After an interrupted run, a call with the same
    arguments skips the completed stages; after a successful run it starts from the beginning.
    """
    index = read_price_index(spark, index_file, scope.base_year)
    zones = read_zones(spark, zones_path, ["zone_id", "layer", *ZONE_KEYS, "geometry"])
    history, boundaries, map_store = (
        Store(spark, f"{out_dir}/{name}") for name in ("history", "boundaries", "map")
    )
    # The map store's version only advances when a run completes, so a restart gets the same run ID.
    run_id = repr((map_store.version, responses_dir, archives_dir, scope))

    def run_stage(store: Store, load: Callable[[], int | None]) -> int | None:
        if store.notes.get("loaded_for") != run_id:
            store.commit(n_loaded=load(), loaded_for=run_id)
        return store.notes["n_loaded"]

    def load_rents() -> int:
        return load_observations(
            read_response_files(spark, responses_dir, scope), history, scope
        )

    def load_tracts() -> None:
        refresh_boundaries(
            read_archive_files(spark, archives_dir, scope.state),
            boundaries,
            counties=scope.counties,
        )

    def prepare_crosswalk() -> dict[str, int]:
        run_stage(boundaries, load_tracts)
        n_crosswalk = _update_crosswalk(
            boundaries, read_stored_tracts(boundaries, scope), zones
        )
        return {"tracts": boundaries.notes["n_tracts"], "crosswalk": n_crosswalk}

    n_observations, boundary_counts = run_concurrently(
        spark, lambda: run_stage(history, load_rents), prepare_crosswalk
    )
    rents = history.read("observations").withColumn(
        "rent", expr("IF(rent > 0, rent, NULL)")
    )
    panel = build_zone_panel(
        rents, boundaries.read("crosswalk"), zones, index, scope.years
    )
    n_zones = map_store.replace("zone_rents", panel.zones)
    write_feature_lines(map_store.read("zone_rents"), map_store, "features", by="layer")
    counts = {
        "observations": n_observations,
        **boundary_counts,
        "zone_years": panel.n_zone_years,
        "zones": n_zones,
    }
    return finish_run(map_store, counts, map_store.folders("features"))


def _update_crosswalk(
    store: Store, tracts: DataFrame, zones: DataFrame | None = None
) -> int:
    """Build and commit ``crosswalk`` if it is missing or its inputs have changed, and return its row count."""
    inputs = [
        tracts.select("geoid", "geometry"),
        *([] if zones is None else [zones.select(*ZONE_KEYS, "geometry")]),
    ]
    if not store.has("crosswalk") or store.notes["crosswalk_inputs"] != list(
        map(fingerprint_of, inputs)
    ):
        join_sides = prepare_join_sides(*inputs)
        n_rows = store.replace("crosswalk", link_outlines(*join_sides))
        fingerprints = [side.fingerprint for side in join_sides]
        store.commit(
            crosswalk_inputs=fingerprints,
            crosswalk_rows=n_rows,
            n_tracts=join_sides[0].n_rows,
        )
    return store.notes["crosswalk_rows"]


def _publish_collection(
    panel: ZonePanel,
    work_dir: str,
    out_path: str,
    order_by: Sequence[str],
    counts: dict[str, int],
) -> MapRun:
    store = Store(panel.zones.sparkSession, f"{work_dir}/map")
    n_zones = store.replace("zone_rents", panel.zones)
    write_collection(
        store.read("zone_rents").drop(*panel.empty_columns), out_path, order_by
    )
    return finish_run(
        store,
        {**counts, "zone_years": panel.n_zone_years, "zones": n_zones},
        [out_path],
    )


def finish_run(store: Store, counts: dict[str, int], paths: list[str]) -> MapRun:
    """Commit the store, including its ``zone_rents`` table, and log each stage's row count."""
    store.commit(row_counts=counts)
    for stage, n_rows in counts.items():
        log.log(
            logging.INFO if n_rows else logging.WARNING, "%s: %d rows", stage, n_rows
        )
    return MapRun(store.read("zone_rents"), counts, paths)


def neighborhood_rent_map(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = CITY
) -> DataFrame:
    """Write ``<out>/zones.geojson`` with ``run_zone_map``, and return every zone's yearly rents."""
    out_dir = out or new_scratch_folder(spark, "zone-map")
    return run_zone_map(spark, data_dir, f"{out_dir}/zones.geojson", scope).zones.drop(
        "geometry"
    )


def harmonized_zone_rent_map(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = NATION
) -> DataFrame:
    """Write ``<out>/zones.geojson`` with ``run_harmonized_map``, and return every zone's yearly rents."""
    out_dir = out or new_scratch_folder(spark, "harmonized-map")
    return run_harmonized_map(
        spark, data_dir, f"{out_dir}/zones.geojson", scope
    ).zones.drop("geometry")


def stage_row_counts(
    spark: SparkSession, data_dir: str, scope: Scope = CITY
) -> DataFrame:
    """Dry-run the tract map and count each stage's rows to expose silent data loss."""
    responses = read_table(spark, data_dir, "survey_responses").filter(
        scope.has_year() & scope.has_state()
    )
    archives = read_table(spark, data_dir, "tract_archives").filter(scope.has_state())

    def load_tracts() -> tuple[DataFrame, DataFrame]:
        decoded = materialize(decode_archives(archives))
        latest_ids = get_latest_readable_reports(get_archive_reports(decoded)).select(
            "archive_id"
        )
        records = (
            get_archive_records(decoded)
            .filter(scope.has_county("countyfp"))
            .join(latest_ids, "archive_id", "left_semi")
        )
        return records, materialize(build_crosswalk(records))

    rents, (tracts, crosswalk) = run_concurrently(
        spark,
        lambda: materialize(
            get_scoped_observations(parse_responses(responses), scope).drop("rent")
        ),
        load_tracts,
    )
    stages = {
        "observations": rents,
        "zones": tracts,
        "crosswalk": crosswalk,
        "zone_years": rents.join(crosswalk.dropna(), "geoid")
        .select("nta_code", "year")
        .distinct(),
    }
    counts = (
        df.selectExpr(f"'{stage}' AS stage", "count(*) AS n_rows")
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, counts)
