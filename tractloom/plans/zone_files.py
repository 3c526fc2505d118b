"""Jobs that repair geometries in user-submitted zone files and build a rent map for each file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, when

from tractloom.functions.geometry import has_geometry, polygon_count
from tractloom.functions.projection import with_inferred_srid
from tractloom.operators.containment import find_containment, with_shape_digest
from tractloom.operators.outlines import measure_outlines
from tractloom.operators.panel import ZONE_KEYS, build_zone_panel
from tractloom.operators.repair import repair_outlines
from tractloom.operators.validity import validate_outlines
from tractloom.parallel import run_concurrently
from tractloom.plans.rent_maps import MapInputs, MapRun, finish_run
from tractloom.plans.zones import FEATURE_KEYS
from tractloom.scope import NATION, Scope
from tractloom.sinks.geojson import write_collections
from tractloom.sinks.uploads import get_uploader
from tractloom.sources.geojson import (
    ZoneFiles,
    load_zone_files,
    parse_collections,
    parse_zone_files,
    zone_features,
)
from tractloom.sources.json_ranges import RANGE_BYTES
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import (
    materialize_and_measure,
    new_scratch_folder,
    releasing_steps,
)
from tractloom.storage.store import Store, open_store

# A code and name identify a zone only within a single file.
_FILE_ZONE_KEYS = ("file_id", *ZONE_KEYS)
_MAP_NAME = r"""concat(left(regexp_replace(regexp_replace(file_name, r'^[._]+|\.[^.]*$', ''), r'[^\w-]+', '_'), 80),
                       '.', file_id, '.geojson')"""


@releasing_steps()
def zone_outline_repair(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Repair every feature in the submitted zone files into valid polygons, and measure the result.

    A feature with a coordinate outside the lon/lat range is assumed to be in EPSG:2263 (feet). Repaired
    geometries are written to the ``zones`` table in EPSG:2263, with the zone table schema. Features that are
    empty after repair measure 0 and are written to ``rejected_features`` as submitted.
    """
    features = zone_features(
        parse_collections(read_table(spark, data_dir, "zone_files"))
    )
    repair_results = repair_outlines(
        features.withColumn("geometry", with_inferred_srid()), FEATURE_KEYS
    )
    zones = repair_results.filter("mended IS NOT NULL").selectExpr(
        f"xxhash64({', '.join(FEATURE_KEYS)}) AS zone_id",
        *ZONE_KEYS,
        "'submitted' AS layer",
        "mended AS geometry",
        *FEATURE_KEYS,
    )
    reason = when(has_geometry(), "no_area").otherwise("no_polygon")
    store = open_store(spark, out, "mended-zones")
    store.replace("zones", zones)
    store.replace(
        "rejected_features",
        repair_results.filter("mended IS NULL")
        .drop("mended")
        .withColumn("verdict", reason),
    )
    store.commit()

    feature = struct(*FEATURE_KEYS, polygon_count().alias("n_polygons"))
    measures = measure_outlines(
        store.read("zones").withColumn("feature", feature), "feature"
    )
    rejected_measures = store.read("rejected_features").selectExpr(
        *FEATURE_KEYS, "0", "0D", "0D"
    )
    return measures.select("feature.*", "area_sqft", "perimeter_ft").union(
        rejected_measures
    )


def run_zone_file_maps(
    spark: SparkSession,
    data_dir: str,
    zones_path: str,
    out_dir: str,
    scope: Scope = NATION,
    split_bytes: int = RANGE_BYTES,
    mend: bool = False,
) -> MapRun:
    """Build a map of yearly median rents for one GeoJSON zone file, or for each file in a directory.

    All files are batched into the same few Spark jobs, and a geometry shared by several files is tested against
    the tracts only once. Files never affect one another, even with identical names or codes. Each map is written
    to ``<out_dir>/maps/<file name>.<file id>.geojson`` and contains the file's valid features in input order.
    Files larger than ``split_bytes`` are parsed in parallel, with the same result.

    All mapped features are also written to ``zone_rents`` in the ``<out_dir>/tables`` store, with their ``map`` name.
    Unreadable or empty files go to the ``rejected_files`` table and invalid features
    to ``rejected_features``, each with a rejection reason.

    With ``mend``, invalid features are repaired as in ``zone_outline_repair`` and mapped, with the validation
    error in the ``mended_fault`` property. Only features that are empty after repair are then rejected.
    """
    return _build_zone_file_maps(
        spark,
        data_dir,
        lambda: load_zone_files(spark, zones_path, split_bytes),
        out_dir,
        scope,
        mend,
    )


def mended_zone_file_rent_map(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = NATION
) -> DataFrame:
    """Map each file in the ``zone_files`` table as ``run_zone_file_maps`` does with ``mend``, and return the rents."""

    def load() -> ZoneFiles:
        return parse_zone_files(read_table(spark, data_dir, "zone_files"))

    run = _build_zone_file_maps(
        spark,
        data_dir,
        load,
        out or new_scratch_folder(spark, "mended-maps"),
        scope,
        mend=True,
    )
    return run.zones.drop("geometry", "map")


@releasing_steps()
def _build_zone_file_maps(
    spark: SparkSession,
    data_dir: str,
    load: Callable[[], ZoneFiles],
    out_dir: str,
    scope: Scope,
    mend: bool,
) -> MapRun:
    uploader = get_uploader(spark, f"{out_dir}/maps")
    inputs = MapInputs.of_tables(spark, data_dir, scope)
    store = Store(spark, f"{out_dir}/tables")
    (rents, counts), (features, input_counts) = run_concurrently(
        spark,
        lambda: materialize_and_measure(inputs.rents, observations="count(*)"),
        lambda: _validate_features(load(), store, mend),
    )
    n_links = store.replace("crosswalk", _build_file_crosswalk(inputs.tracts, features))
    panel = build_zone_panel(
        rents,
        store.read("crosswalk"),
        features,
        inputs.index,
        scope.years,
        _FILE_ZONE_KEYS,
    )
    n_zones = store.replace("zone_rents", panel.zones)
    n_maps = write_collections(
        store.read("zone_rents"), "map", ["feature_no"], uploader
    )
    counts |= {
        **input_counts,
        "crosswalk": n_links,
        "zone_years": panel.n_zone_years,
        "zones": n_zones,
        "maps": n_maps,
    }
    return finish_run(store, counts, [f"{out_dir}/maps"])


def _validate_features(
    zone_files: ZoneFiles, store: Store, mend: bool
) -> tuple[DataFrame, dict[str, int]]:
    """Quarantine rejected files and features, and return the valid features with file and feature counts."""
    features = (
        zone_files.features.withColumn("map", expr(_MAP_NAME))
        .drop("file_name")
        .hint("rebalance")
    )
    validated, metrics = materialize_and_measure(
        validate_outlines(features, FEATURE_KEYS), features="count(*)"
    )
    file_errors = zone_files.files.selectExpr(
        "file_id", "file_name", "IF(n_features = 0, 'no features', problem) AS problem"
    )
    n_rejected = store.replace(
        "rejected_files", file_errors.filter("problem IS NOT NULL")
    )

    valid_features = validated.filter("verdict = 'ok'").select(
        *FEATURE_KEYS, *ZONE_KEYS, "geometry", "map"
    )
    invalid_features = validated.filter("verdict != 'ok'")
    if mend:
        repaired, invalid_features = _repair_features(invalid_features)
        valid_features = valid_features.unionByName(repaired, allowMissingColumns=True)
    store.replace("rejected_features", invalid_features.drop("map"))
    return valid_features, {
        "files": zone_files.n_files,
        "readable_files": zone_files.n_files - n_rejected,
        **metrics,
    }


def _repair_features(invalid_features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the successfully repaired features and those that are empty after repair."""
    repair_results = repair_outlines(
        invalid_features.withColumn("geometry", with_inferred_srid()), FEATURE_KEYS
    )
    repaired = repair_results.filter("mended IS NOT NULL").selectExpr(
        *FEATURE_KEYS,
        *ZONE_KEYS,
        "mended AS geometry",
        "map",
        "verdict AS mended_fault",
    )
    return repaired, repair_results.filter("mended IS NULL").drop("mended")


def _build_file_crosswalk(tracts: DataFrame, features: DataFrame) -> DataFrame:
    """Match tracts to each file's zones. Even a valid feature's polygons may overlap, so they are unioned first."""
    tracts = with_shape_digest(tracts)
    features = with_shape_digest(features)
    unioned = repair_outlines(
        features.select(*FEATURE_KEYS, "shape", "geometry").dropDuplicates(["shape"]),
        FEATURE_KEYS,
    )
    return (
        find_containment(
            tracts, unioned.selectExpr(*FEATURE_KEYS, "shape", "mended AS geometry")
        )
        .links.join(
            tracts.selectExpr("geoid", "shape AS inner_shape").distinct(), "inner_shape"
        )
        .join(
            features.selectExpr(*_FILE_ZONE_KEYS, "shape AS outer_shape")
            .dropna()
            .distinct(),
            "outer_shape",
        )
        .select("geoid", *_FILE_ZONE_KEYS)
        .distinct()
    )
