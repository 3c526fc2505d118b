"""Jobs that ingest, build, validate and measure zone geometries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tractloom.functions.geometry import (
    bounds,
    has_geometry,
    polygon_count,
    vertex_count,
    with_srid,
)
from tractloom.functions.projection import STATE_PLANE, to_lonlat, to_plane
from tractloom.operators.crosswalk import (
    MIN_SHARE,
    as_single_tract_zones,
    tract_outlines,
)
from tractloom.operators.dissolve import DissolveResult, dissolve
from tractloom.operators.outlines import (
    measure_outlines,
    prepare_outlines,
    explode_vertices,
)
from tractloom.operators.repair import make_outlines_joinable
from tractloom.operators.simplify import simplify_polygons
from tractloom.operators.spatial_join import self_overlap_pairs
from tractloom.operators.validity import validate_outlines
from tractloom.plans.inputs import read_district_members
from tractloom.scope import CITY, Scope
from tractloom.sources.geojson import (
    load_zone_files,
    parse_collections,
    read_large_zone_file,
    zone_features,
)
from tractloom.sources.json_ranges import RANGE_BYTES
from tractloom.sources.tables import read_validated_table, read_table
from tractloom.storage.scratch import materialize, materialize_and_measure
from tractloom.storage.store import open_store, publish_table

log = logging.getLogger(__name__)

FEATURE_KEYS = ("file_id", "feature_no")


def _to_zone_table(zones: DataFrame, layer: str, *key_columns: str) -> DataFrame:
    """Convert zones to the ``zone_shapes`` schema, with a deterministic id hashed from ``key_columns``."""
    zone_id = f"xxhash64({', '.join(key_columns)}) AS zone_id"
    return zones.selectExpr(
        zone_id, "nta_code", "nta_name", f"'{layer}' AS layer", "geometry"
    )


def read_zones(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` from a zone table, or from the features of a .geojson or .json file.

    Zones from a file are numbered by position and assigned to the ``submitted`` layer. An unreadable file raises
    an error. Invalid geometries are repaired with a warning; those with no area become null.
    """
    if not path.lower().endswith((".geojson", ".json")):
        return read_validated_table(spark, path, "zone_shapes", columns)
    zones, metrics = materialize_and_measure(
        make_outlines_joinable(read_large_zone_file(spark, path), ["feature_no"]),
        n_faulty="count_if(was_mended)",
        n_lost="count_if(geometry IS NULL)",
    )
    if metrics["n_faulty"]:
        log.warning(
            "%s: mending %d faulty outlines; %d enclose nothing",
            path,
            metrics["n_faulty"],
            metrics["n_lost"],
        )
    return zones.selectExpr(
        "*", "bigint(feature_no) AS zone_id", "'submitted' AS layer"
    ).select(*columns)


def ingest_zone_files(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    split_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Load GeoJSON files into the ``zones`` table, and return a summary of each feature as submitted.

    Features without polygons are summarized but not stored. Unreadable files go to the ``rejected_files``
    table. Use ``outline_validation`` to find invalid geometries and ``zone_outline_repair`` to repair them.
    Files larger than ``split_bytes`` are parsed in parallel, with the same result.
    """
    zone_files = load_zone_files(spark, path, split_bytes)
    features = materialize(zone_files.features.drop("file_name"))
    store = open_store(spark, out, "zones")
    store.replace(
        "rejected_files",
        zone_files.files.filter("problem IS NOT NULL").drop("n_features"),
    )
    store.replace(
        "zones",
        _to_zone_table(features.filter(has_geometry()), "submitted", *FEATURE_KEYS),
    )
    store.commit()
    return features.select(
        *FEATURE_KEYS,
        "nta_code",
        "nta_name",
        "geometry_type",
        polygon_count().alias("n_polygons"),
        vertex_count().alias("n_vertices"),
        *bounds(),
    )


def outline_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return a validation result for each feature in the submitted zone files, and quarantine invalid features."""
    features = zone_features(
        parse_collections(read_table(spark, data_dir, "zone_files"))
    )
    validated = materialize(validate_outlines(features, FEATURE_KEYS))
    publish_table(validated.filter("verdict != 'ok'"), "rejected_features", out)
    return validated.select(*FEATURE_KEYS, "verdict")


def identity_zones(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = CITY
) -> DataFrame:
    """Store each tract as its own zone in State Plane coordinates, for runs without zone geometries."""
    tracts = read_table(spark, data_dir, "tract_shapes")
    scoped_tracts = tract_outlines(
        tracts.filter(scope.has_place("statefp", "countyfp"))
    )
    zones = _to_zone_table(
        as_single_tract_zones(scoped_tracts).withColumn("geometry", to_plane()),
        "tract",
        "nta_code",
    )
    return publish_table(zones, "zones", out).select(
        "nta_code",
        "nta_name",
        "geometry.srid",
        vertex_count().alias("n_vertices"),
        *bounds(names=("min_x", "min_y", "max_x", "max_y")),
    )


def unproject_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone vertex as longitude and latitude, regardless of the source coordinate system."""
    zones = read_table(spark, data_dir, "zone_shapes").withColumn(
        "geometry", to_lonlat()
    )
    return explode_vertices(zones, ["zone_id"]).withColumnsRenamed(
        {"x": "lon", "y": "lat"}
    )


def outline_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's area, perimeter and centroid in feet, for densities and labels."""
    return measure_outlines(read_table(spark, data_dir, "zone_shapes"), "zone_id")


def union_districts(spark: SparkSession, data_dir: str) -> DissolveResult:
    """Return the dissolved district geometries as a zone table, and their measures by ``district_code``.

    Each district uses the most frequent spelling of its name in ``district_members``.
    """
    names = (
        read_table(spark, data_dir, "district_members")
        .filter("district_name IS NOT NULL")
        .groupBy("district_code", "district_name")
        .count()
        .groupBy("district_code")
        .agg(expr("min_by(district_name, struct(-count, district_name)) AS nta_name"))
    )
    tracts = tract_outlines(read_table(spark, data_dir, "tract_shapes"))
    dissolved = dissolve(
        read_district_members(spark, data_dir).join(tracts, "geoid"), "district_code"
    )
    districts = dissolved.outlines.join(
        names, "district_code", "left"
    ).withColumnRenamed("district_code", "nta_code")
    return DissolveResult(
        _to_zone_table(districts, "district", "nta_code"), dissolved.measures
    )


def dissolve_districts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Dissolve tracts into district geometries, store them as zones, and return their measures."""
    districts = union_districts(spark, data_dir)
    publish_table(districts.outlines, "zones", out)
    geoids_with_geometry = (
        read_table(spark, data_dir, "tract_shapes")
        .filter(has_geometry())
        .select("geoid")
        .distinct()
    )
    return (
        read_district_members(spark, data_dir)
        .join(geoids_with_geometry, "geoid")
        .groupBy("district_code")
        .agg(expr("count(*) AS n_tracts"))
        .join(districts.measures, "district_code")
    )


def zone_overlap_audit(
    spark: SparkSession, data_dir: str, min_share: float = MIN_SHARE
) -> DataFrame:
    """Find pairs of overlapping zones within a layer, which would double-count tracts.

    ``share`` is the intersection area divided by the smaller zone's area, so duplicate and nested zones give 1.
    """
    zones = prepare_outlines(
        read_table(spark, data_dir, "zone_shapes").select(
            "zone_id", "layer", "geometry"
        )
    )
    return (
        self_overlap_pairs(zones, same="layer")
        .withColumn("share", expr("try_divide(overlap, least(a_area, b_area))"))
        .filter(col("share") >= min_share)
        .join(zones.attributes("a_id", "zone_id AS one", "layer"), "a_id")
        .join(zones.attributes("b_id", "zone_id AS other"), "b_id")
        .selectExpr(
            "least(one, other) AS zone_id_a",
            "greatest(one, other) AS zone_id_b",
            "layer",
            "overlap AS overlap_sqft",
            "share",
        )
    )


def simplify_zone_outlines(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tolerance_ft: float = 50.0,
) -> DataFrame:
    """Store the zones with simplified geometries, and return the retained vertices with their original positions."""
    zones = read_table(spark, data_dir, "zone_shapes")
    projected = zones.withColumn("polygons", to_plane()["polygons"]).drop("geometry")
    simplified = materialize(simplify_polygons(projected, tolerance_ft))
    publish_table(
        simplified.withColumn("geometry", with_srid("polygons", STATE_PLANE)).select(
            *zones.columns
        ),
        "zones",
        out,
    )
    return (
        simplified.selectExpr(
            "zone_id", "posexplode(arrays_zip(polygons, kept)) AS (p, polygon)"
        )
        .selectExpr("zone_id", "p", "polygon.polygons AS rings", "polygon.kept")
        .selectExpr("zone_id", "p", "posexplode(arrays_zip(rings, kept)) AS (r, ring)")
        .selectExpr(
            "zone_id",
            "p",
            "r",
            "inline(arrays_zip(ring.rings, ring.kept)) AS (vertex, v)",
        )
        .selectExpr(
            "zone_id",
            "p + 1 AS polygon_no",
            "r + 1 AS ring_no",
            "v + 1 AS vertex_no",
            "vertex[0] AS x",
            "vertex[1] AS y",
        )
    )
