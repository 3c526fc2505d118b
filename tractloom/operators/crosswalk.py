"""Build crosswalks that map tracts to zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from tractloom.functions.geometry import bounds
from tractloom.functions.projection import point_to_plane
from tractloom.functions.values import number, tract_label
from tractloom.operators.nearest import nearest_outlines
from tractloom.operators.outlines import Outlines, prepare_outlines
from tractloom.operators.panel import ZONE_KEYS
from tractloom.operators.spatial_join import covered_points, overlap_pairs, within_pairs
from tractloom.parallel import run_concurrently
from tractloom.storage.scratch import materialize

# Overlaps below this share are slivers along a boundary.
MIN_SHARE = 0.001
# Zones whose distances differ by no more than this many feet are treated as tied.
DISTANCE_TIE_FT = 0.001


def tract_outlines(tracts: DataFrame) -> DataFrame:
    """Return the deduplicated ``(geoid, geometry)`` rows."""
    return _distinct_outlines(tracts, "geoid")


def _distinct_outlines(shapes: DataFrame, *keys: str) -> DataFrame:
    # Deduplicating on a hash is much cheaper than comparing nested arrays of doubles.
    hashed = shapes.selectExpr(*keys, "geometry", "xxhash64(geometry) AS digest")
    return hashed.dropDuplicates(["digest", *keys]).drop("digest")


def as_single_tract_zones(tracts: DataFrame) -> DataFrame:
    """Treat each tract as its own zone, replacing ``geoid`` with a zone code and name."""
    other_columns = [column for column in tracts.columns if column != "geoid"]
    return tracts.select(
        expr("geoid AS nta_code"), tract_label().alias("nta_name"), *other_columns
    )


def build_crosswalk(tracts: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return distinct ``(geoid, nta_code, nta_name)`` for each zone row that fully contains a tract.

    Zone rows that share a code are tested individually, never dissolved. A tract that no zone contains,
    such as one straddling a boundary, is retained with a null code and name. If ``zones`` is omitted,
    each tract is its own zone.
    """
    return link_outlines(*prepare_join_sides(tracts, zones))


def prepare_join_sides(
    tracts: DataFrame, zones: DataFrame | None = None
) -> list[Outlines]:
    """Deduplicate and prepare the tracts and, if given, the zones for ``link_outlines``."""
    if zones is None:
        return [prepare_outlines(tract_outlines(tracts))]
    return _prepare_tracts_and_zones(tracts, _distinct_outlines(zones, *ZONE_KEYS))


def link_outlines(inner: Outlines, outer: Outlines | None = None) -> DataFrame:
    """Run the spatial join step of ``build_crosswalk`` on prepared outlines."""
    if outer is None:
        outer = inner
        labels = as_single_tract_zones(inner.attributes("b_id", "geoid"))
    else:
        labels = outer.attributes("b_id", *ZONE_KEYS)
    matches = within_pairs(inner, outer).join(labels, "b_id")
    crosswalk = inner.attributes("a_id", "geoid").join(matches, "a_id", "left")
    return crosswalk.select("geoid", *ZONE_KEYS).distinct()


def share_crosswalk(
    tracts: DataFrame, zones: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each tract's area overlap with each zone as ``(geoid, zone_id, overlap_sqft, share)``."""
    left, right = _prepare_tracts_and_zones(tracts, zones.select("zone_id", "geometry"))
    return (
        overlap_pairs(left, right)
        .withColumn("share", expr("try_divide(overlap, a_area)"))
        .filter(col("share") >= min_share)
        .join(left.attributes("a_id", "geoid"), "a_id")
        .join(right.attributes("b_id", "zone_id"), "b_id")
        .selectExpr("geoid", "zone_id", "overlap AS overlap_sqft", "share")
    )


def zone_coverage(tracts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return contained and straddling tract counts per ``zone_id``, and the share of the zone each set covers."""
    left, right = _prepare_tracts_and_zones(tracts, zones.select("zone_id", "geometry"))
    within = within_pairs(left, right).withColumn("is_within", lit(True))
    coverage = (
        overlap_pairs(left, right)
        .filter(f"overlap >= {MIN_SHARE} * a_area")
        .join(within, ["a_id", "b_id"], "left")
        .groupBy("b_id")
        .agg(
            expr("count(is_within) AS n_within"),
            expr("count_if(is_within IS NULL) AS n_straddling"),
            expr("sum(IF(is_within, overlap / b_area, 0)) AS within_share"),
            expr("sum(IF(is_within, 0, overlap / b_area)) AS straddling_share"),
        )
    )
    return (
        right.attributes("b_id", "zone_id")
        .join(coverage, "b_id", "left")
        .drop("b_id")
        .fillna(0)
    )


def has_valid_point(max_latitude: float = 90) -> Column:
    """Check that a tract's internal point has numeric, in-range coordinates; null counts as invalid."""
    return (F.abs(number("intptlon")) <= 180) & (
        F.abs(number("intptlat")) <= max_latitude
    )


def internal_points(tracts: DataFrame, max_latitude: float = 90) -> DataFrame:
    """Return distinct ``(geoid, lon, lat)`` for tracts whose published internal point is valid."""
    valid_tracts = tracts.filter(has_valid_point(max_latitude))
    return valid_tracts.select(
        "geoid", number("intptlon").alias("lon"), number("intptlat").alias("lat")
    ).distinct()


def point_crosswalk(tracts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``(geoid, zone_id, nta_code)`` matched by internal point, with nulls for unmatched tracts."""
    outlines = prepare_outlines(zones.select("zone_id", "nta_code", "geometry"))
    matches = covered_points(_project_internal_points(tracts), outlines).join(
        outlines.attributes("b_id", "zone_id", "nta_code"), "b_id"
    )
    all_tracts = tracts.select("geoid").distinct()
    return all_tracts.join(matches, "geoid", "left").select(
        "geoid", "zone_id", "nta_code"
    )


def nearest_for_uncontained(tracts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the nearest zone as ``(geoid, zone_id, distance_ft)`` for tracts that no zone fully contains.

    Distance is measured from the internal point to the zone's area. Ties are broken by the lowest id.
    """
    # Keep only the lowest id of duplicate outlines, since the others would lose the tie-break.
    candidates = zones.groupBy(xxhash64("geometry"), *bounds()).agg(
        expr("min(zone_id) AS zone_id"), expr("first(geometry) AS geometry")
    )
    inner, outer = _prepare_tracts_and_zones(
        tracts, candidates.select("zone_id", "geometry")
    )
    contained = inner.attributes("a_id", "geoid").join(
        within_pairs(inner, outer), "a_id", "left_semi"
    )
    points = materialize(
        _project_internal_points(tracts).join(contained, "geoid", "left_anti")
    )
    nearest = (
        nearest_outlines(points, "geoid", outer, DISTANCE_TIE_FT)
        .join(outer.attributes("b_id", "zone_id"), "b_id")
        .groupBy("geoid")
        .agg(expr("min(zone_id) AS zone_id"), expr("min(distance) AS distance_ft"))
    )
    return points.select("geoid").join(nearest, "geoid", "left")


def _prepare_tracts_and_zones(tracts: DataFrame, zones: DataFrame) -> list[Outlines]:
    return run_concurrently(
        tracts.sparkSession,
        lambda: prepare_outlines(tract_outlines(tracts)),
        lambda: prepare_outlines(zones),
    )


def _project_internal_points(tracts: DataFrame) -> DataFrame:
    x, y = point_to_plane("lon", "lat")
    return internal_points(tracts).select("geoid", x.alias("x"), y.alias("y"))
