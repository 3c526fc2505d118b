"""Jobs that publish tracts and zones for web maps, as GeoJSON and as tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, sequence

from tractloom.functions.geometry import (
    bounds,
    has_geometry,
    hole_count,
    polygon_count,
    vertex_count,
)
from tractloom.functions.projection import to_lonlat
from tractloom.functions.tiles import ZOOMS, explode_zooms, tile_x, tile_y
from tractloom.operators.crosswalk import (
    as_single_tract_zones,
    build_crosswalk,
    internal_points,
    tract_outlines,
)
from tractloom.operators.panel import (
    ZONE_KEYS,
    attach_panel,
    pivot_years,
    zone_medians,
    build_zone_panel,
)
from tractloom.operators.prices import PriceIndex
from tractloom.operators.quantiles import exact_median
from tractloom.operators.shared_borders import simplify_coverage
from tractloom.operators.skew import join_groups
from tractloom.operators.tiling import cut_into_tiles
from tractloom.parallel import run_concurrently
from tractloom.plans.inputs import load_price_index, read_district_members, read_rents
from tractloom.plans.rent_maps import MapInputs
from tractloom.plans.zones import union_districts
from tractloom.scope import NATION, Scope
from tractloom.sinks.geojson import (
    assemble_collection,
    resolve_collection_target,
    write_collection,
    write_feature_lines,
)
from tractloom.sinks.vector_tiles import encode_tiles
from tractloom.sources.geojson import read_feature_lines, read_written_collection
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import materialize, new_scratch_folder, releasing_steps
from tractloom.storage.store import open_store, publish_table

_TILE_KEYS = ("zoom", "tile_x", "tile_y")
# The Web Mercator extent ends just beyond this latitude.
_MAX_MERCATOR_LATITUDE = 85


def _build_tract_features(
    tracts: DataFrame, rents: DataFrame, index: PriceIndex, scope: Scope
) -> DataFrame:
    """Build one zone per tract in scope, with its geometry and rounded real rent for every year."""
    return _with_rents(
        tract_outlines(tracts.filter(scope.has_place("statefp", "countyfp"))),
        rents,
        index,
        scope,
    )


def _with_rents(
    outlines: DataFrame, rents: DataFrame, index: PriceIndex, scope: Scope
) -> DataFrame:
    pivoted = pivot_years(
        rents.withColumn("real_rent", index.real("rent")),
        ["geoid"],
        "real_rent",
        scope.years,
    )
    return as_single_tract_zones(attach_panel(outlines, pivoted, on=["geoid"]))


def geojson_export(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = NATION
) -> DataFrame:
    """Write every tract with its yearly rents to ``<out>/tracts.geojson`` and as newline-delimited GeoJSON.

    Returns the features read back from the file, where they are ordered by geoid.
    """
    index = load_price_index(spark, data_dir, scope.base_year)
    tracts = read_table(spark, data_dir, "tract_shapes")
    store = open_store(spark, out, "tract-features")
    path = f"{store.root}/tracts.geojson"
    resolve_collection_target(spark, path)
    features = materialize(
        _build_tract_features(tracts, read_rents(spark, data_dir, scope), index, scope)
    )
    write_feature_lines(features.orderBy("nta_code"), store, "features")
    assemble_collection(spark, *store.folders("features"), path)
    store.commit()

    rent_cols = [f"rent_{year}" for year in scope.years]
    columns = [
        "nta_code",
        "nta_name",
        "geometry_type",
        vertex_count().alias("n_vertices"),
        *rent_cols,
    ]
    written = read_written_collection(
        spark, path, _tract_properties_schema(rent_cols), columns=columns
    )
    return written.select(
        "nta_code", "feature_no", "nta_name", "geometry_type", "n_vertices", *rent_cols
    )


def _tract_properties_schema(rent_cols: list[str]) -> str:
    return ", ".join(
        [
            "nta_code string",
            "nta_name string",
            *(f"{name} double" for name in rent_cols),
        ]
    )


@releasing_steps()
def write_thinned_map(
    spark: SparkSession,
    data_dir: str,
    out_path: str,
    tolerance_ft: float = 50.0,
    tracts_path: str | None = None,
    scope: Scope = NATION,
) -> None:
    """Write the features of ``geojson_export`` to a smaller file using topology-preserving simplification.

    No border moves by more than ``tolerance_ft``, and no gaps or overlaps appear between neighbours, even
    across counties and states. ``tracts_path`` is a geometry table to use in place of ``tract_shapes``.
    """
    resolve_collection_target(spark, out_path)
    inputs = MapInputs.of_tables(spark, data_dir, scope, tracts_path)
    simplified = simplify_coverage(
        inputs.tracts.dropDuplicates(["geoid"]), "geoid", tolerance_ft
    )
    outlines = (
        inputs.tracts.select("geoid").distinct().join(simplified, "geoid", "left")
    )
    write_collection(
        materialize(_with_rents(outlines, inputs.rents, inputs.index, scope)),
        out_path,
        ["nta_code"],
    )


def shared_border_rent_map(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tolerance_ft: float = 50.0,
    scope: Scope = NATION,
) -> DataFrame:
    """Write ``<out>/tracts.geojson`` with ``write_thinned_map``, and return the features read back from it.

    ``geometry`` is GeoJSON text, and ``n_vertices`` excludes the closing vertex of each ring.
    """
    path = f"{out or new_scratch_folder(spark, 'thinned-map')}/tracts.geojson"
    write_thinned_map(spark, data_dir, path, tolerance_ft, scope=scope)
    rent_cols = [f"rent_{year}" for year in scope.years]
    n_vertices = vertex_count() - polygon_count() - hole_count()
    features = read_written_collection(
        spark, path, _tract_properties_schema(rent_cols), with_text=True
    )
    return features.select(
        *ZONE_KEYS,
        expr("geometry_text AS geometry"),
        n_vertices.alias("n_vertices"),
        *rent_cols,
    )


def zone_feature_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all zones as newline-delimited GeoJSON, then read them back and summarize each feature."""
    store = open_store(spark, out, "zone-features")
    write_feature_lines(read_table(spark, data_dir, "zone_shapes"), store, "features")
    store.commit()
    properties_schema = "zone_id bigint, nta_code string, nta_name string, layer string"
    return read_feature_lines(
        spark, store.folders("features"), properties_schema
    ).select(
        "zone_id",
        *ZONE_KEYS,
        "layer",
        "geometry_type",
        vertex_count().alias("n_vertices"),
        *bounds(),
    )


def district_rent_map(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = NATION
) -> DataFrame:
    """Write districts as newline-delimited GeoJSON, with dissolved tract geometries and yearly real rents.

    Returns the properties of each district that has a geometry.
    """
    index = load_price_index(spark, data_dir, scope.base_year)
    members = read_district_members(spark, data_dir).withColumnRenamed(
        "district_code", "nta_code"
    )
    districts, medians = run_concurrently(
        spark,
        lambda: union_districts(spark, data_dir).outlines.select(
            *ZONE_KEYS, "geometry"
        ),
        lambda: zone_medians(read_rents(spark, data_dir, scope), members, ["nta_code"]),
    )
    pivoted = pivot_years(
        medians.withColumn("real_rent", index.real("median")),
        ["nta_code"],
        "real_rent",
        scope.years,
    )
    features = materialize(attach_panel(districts, pivoted, on=["nta_code"]))
    store = open_store(spark, out, "district-features")
    write_feature_lines(features, store, "features")
    store.commit()
    return features.drop("geometry")


def map_tile_index(
    spark: SparkSession, data_dir: str, zooms: range = ZOOMS
) -> DataFrame:
    """Return the tiles covered by each zone's bounding box, with the zone count per tile."""
    zones = read_table(spark, data_dir, "zone_shapes").filter(has_geometry())
    bboxes = materialize(
        zones.withColumn("geometry", to_lonlat()).select("zone_id", *bounds())
    )
    zone_tiles = (
        bboxes.withColumn("zoom", explode_zooms(zooms))
        .withColumn("tile_x", explode(sequence(tile_x("west"), tile_x("east"))))
        # Repartition by tile column before exploding into tiles, to avoid skew from very large zones.
        .repartition("zoom", "tile_x", "zone_id")
        .withColumn("tile_y", explode(sequence(tile_y("north"), tile_y("south"))))
        .select(*_TILE_KEYS, "zone_id")
    )
    zone_counts = materialize(
        zone_tiles.groupBy(*_TILE_KEYS).agg(expr("count(*) AS n_in_tile"))
    )
    return join_groups(
        zone_tiles, zone_counts, _TILE_KEYS, size="n_in_tile", spread_by="zone_id"
    )


@releasing_steps()
def tile_rent_pyramid(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    scope: Scope = NATION,
    zooms: range = ZOOMS,
) -> DataFrame:
    """Write each tile's yearly median real rent, partitioned by zoom, for views where tracts are too small to see."""
    index = load_price_index(spark, data_dir, scope.base_year)
    max_zoom = str(max(zooms))
    points = internal_points(
        read_table(spark, data_dir, "tract_shapes"), _MAX_MERCATOR_LATITUDE
    )
    tract_tiles = points.select(
        "geoid", tile_x("lon", max_zoom).alias("x"), tile_y("lat", max_zoom).alias("y")
    )
    tile_rents = (
        read_rents(spark, data_dir, scope)
        .join(tract_tiles, "geoid")
        .withColumn("zoom", explode_zooms(zooms))
        .selectExpr(
            "*",
            f"shiftright(x, {max_zoom} - zoom) AS tile_x",
            f"shiftright(y, {max_zoom} - zoom) AS tile_y",
        )
    )
    pyramid = exact_median(tile_rents, [*_TILE_KEYS, "year"], "rent").select(
        *_TILE_KEYS,
        "year",
        expr("n_values AS n_tracts"),
        index.real("median").alias("median_rent"),
    )
    return publish_table(pyramid, "tile_rents", out, by="zoom")


@releasing_steps()
def vector_tile_build(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    scope: Scope = NATION,
    zooms: range = ZOOMS,
    tracts_from_zoom: int = 12,
) -> DataFrame:
    """Write the rent map as vector tiles, partitioned by zoom; ``tile`` holds the MVT bytes.

    Each zone layer becomes a tile layer. Tracts appear in the ``tract`` layer from ``tracts_from_zoom``,
    where they are large enough to see. Features include their code, name and yearly real rents.
    """
    index = load_price_index(spark, data_dir, scope.base_year)
    tracts, zones = (
        read_table(spark, data_dir, name) for name in ("tract_shapes", "zone_shapes")
    )
    rents, crosswalk = run_concurrently(
        spark,
        lambda: materialize(
            read_rents(spark, data_dir, scope).select("geoid", "year", "rent")
        ),
        lambda: materialize(build_crosswalk(tracts, zones)),
    )
    properties = [*ZONE_KEYS, *(f"rent_{year}" for year in scope.years)]

    def to_tile_features(
        df: DataFrame, layer_sql: str, key_sql: str, min_zoom: int
    ) -> DataFrame:
        zoom_exprs = (f"{min_zoom} AS min_zoom", f"{max(zooms)} AS max_zoom")
        return df.selectExpr(
            *properties,
            "geometry",
            f"{layer_sql} AS layer",
            f"{key_sql} AS feature_key",
            *zoom_exprs,
        )

    panel = build_zone_panel(rents, crosswalk, zones, index, scope.years)
    features = to_tile_features(
        panel.zones, "layer", "concat('Zone ', zone_id)", min(zooms)
    )
    if tracts_from_zoom <= max(zooms):
        tract_rents = _build_tract_features(tracts, rents, index, scope)
        features = features.union(
            to_tile_features(
                tract_rents, "'tract'", "nta_name", max(tracts_from_zoom, min(zooms))
            )
        )
    return publish_table(
        encode_tiles(cut_into_tiles(features), properties), "tiles", out, by="zoom"
    )
