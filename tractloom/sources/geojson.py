"""GeoJSON readers for user-supplied zone files and for maps written by this library."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json

from tractloom.errors import InputError
from tractloom.functions.documents import parse_strict_json
from tractloom.functions.geometry import POLYGON_TYPE, POLYGONS_TYPE, with_srid
from tractloom.functions.projection import WGS84
from tractloom.functions.values import evaluate_once
from tractloom.operators.skew import broadcast_if_small
from tractloom.sources import landing
from tractloom.sources.json_ranges import (
    RANGE_BYTES,
    WHOLE_FILE_SPAN,
    read_array_elements,
    find_object_members,
    read_with_empty_array,
)
from tractloom.sources.listing import Listing
from tractloom.storage.scratch import materialize, materialize_and_measure

_ZONE_PROPERTIES_SCHEMA = "nta_code string, nta_name string"
_MALFORMED_MESSAGE = "not a complete JSON object of the expected form"


@dataclass(frozen=True)
class ZoneFiles:
    """The result of parsing ``n_files`` GeoJSON files.

    ``files`` has each file's ``file_id``, ``file_name`` and either ``n_features`` or an error message in
    ``problem``. ``features`` has the ``zone_features`` rows of the readable files, with their ``file_name``.
    """

    files: DataFrame
    features: DataFrame
    n_files: int


def load_zone_files(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> ZoneFiles:
    """Parse one GeoJSON file or a folder of them. Files larger than ``range_bytes`` are split across tasks.

    Validation results, features and feature numbers do not depend on ``range_bytes``.
    """
    small_files_df, large_listing = landing.read_small_files(spark, path, range_bytes)
    small = parse_zone_files(_select_with_file_identity(small_files_df))
    if large_listing is None:
        return small
    large = _parse_in_ranges(large_listing, range_bytes)
    return ZoneFiles(
        small.files.unionByName(large.files),
        small.features.unionByName(large.features),
        small.n_files + large.n_files,
    )


def parse_zone_files(files_df: DataFrame) -> ZoneFiles:
    """Parse a DataFrame with one row per file, containing ``file_id``, ``file_name`` and string ``content``."""
    collections_df, metrics = materialize_and_measure(
        parse_collections(files_df), n_files="count(*)"
    )
    summary_df = collections_df.selectExpr(
        "file_id", "file_name", "array_size(features) AS n_features", "problem"
    )
    return ZoneFiles(
        summary_df, zone_features(collections_df, ["file_name"]), metrics["n_files"]
    )


def _select_with_file_identity(
    files_df: DataFrame, column_sql: str = "string(content) AS content"
) -> DataFrame:
    file_name_sql = f"coalesce({landing.tag_sql('name')}, name) AS file_name"
    return files_df.select(
        landing.file_id().alias("file_id"), expr(file_name_sql), expr(column_sql)
    )


def parse_collections(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``features`` array of JSON strings, or an error message in ``problem``.

    Features are parsed individually later, so one invalid feature does not affect the others.
    """
    document = parse_strict_json(
        "content", "struct<type:string,features:array<string>>"
    )
    error_sql = f"""CASE WHEN document IS NULL THEN '{_MALFORMED_MESSAGE}'
                       WHEN NOT document.type <=> 'FeatureCollection' THEN 'not a FeatureCollection'
                       WHEN document.features IS NULL THEN 'no features array' END"""
    return (
        files_df.withColumn("document", evaluate_once(document))
        .withColumn("problem", expr(error_sql))
        .withColumn("features", expr("IF(problem IS NULL, document.features, NULL)"))
        .drop("content", "document")
    )


def zone_features(
    collections_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``file_id`` and ``feature_no``, with ``extra_columns``, code, name and unrepaired geometry."""
    raw_features_df = (
        collections_df.selectExpr(
            "file_id",
            *extra_columns,
            "posexplode_outer(features) AS (position, feature)",
        )
        .filter("position IS NOT NULL")
        .selectExpr("file_id", "position + 1 AS feature_no", *extra_columns, "feature")
    )
    return parse_features(raw_features_df, _ZONE_PROPERTIES_SCHEMA)


def read_large_zone_file(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the ``zone_features`` rows of a GeoJSON file of any size. Raise ``InputError`` if it is unreadable."""
    zone_files = load_zone_files(spark, path, range_bytes)
    if unreadable_file := zone_files.files.filter("problem IS NOT NULL").first():
        raise InputError(f"{path}: {unreadable_file.problem}")
    return zone_files.features.drop("file_id", "file_name")


def _parse_in_ranges(listing: Listing, range_bytes: int) -> ZoneFiles:
    """Parse large files by byte range, validating each feature and the enclosing document separately."""
    members_df = find_object_members(
        listing.files.selectExpr(*WHOLE_FILE_SPAN), listing.uri, range_bytes
    )
    objects_df = materialize(
        members_df.groupBy("path", "location").agg(
            expr(
                """bool_or(name = 'type' AND opening LIKE '"FeatureCollection"%') AS is_collection"""
            ),
            expr(
                "max(IF(name = 'features' AND opening LIKE '[%', struct(start, end), NULL)) AS span"
            ),
        )
    )
    spans_df = objects_df.filter("span IS NOT NULL").select(
        "path", "location", "span.*"
    )
    envelopes_df = parse_collections(
        spans_df.select("path", read_with_empty_array(listing.uri).alias("content"))
    )
    raw_features_df = (
        read_array_elements(spans_df, listing.uri, range_bytes, strict=False)
        .withColumn(
            "parsed",
            evaluate_once(
                parse_strict_json("concat('[', element, ']')", "array<string>")
            ),
        )
        .selectExpr(
            "path",
            "int(position + 1) AS feature_no",
            "size(parsed) <=> 1 AS is_json",
            "get(parsed, 0) AS feature",
        )
    )
    features_df = materialize(parse_features(raw_features_df, _ZONE_PROPERTIES_SCHEMA))

    file_stats_df = features_df.groupBy("path").agg(
        expr("count(*) AS n"), expr("bool_and(is_json) AS is_json")
    )
    error_sql = f"""CASE WHEN location IS NULL OR NOT is_json THEN '{_MALFORMED_MESSAGE}'
                       WHEN span IS NOT NULL THEN problem
                       WHEN is_collection THEN 'no features array' ELSE 'not a FeatureCollection' END"""
    files_df = materialize(
        _select_with_file_identity(listing.files, "path")
        .join(objects_df, "path", "left")
        .join(envelopes_df, "path", "left")
        .join(file_stats_df, "path", "left")
        .withColumn("problem", expr(error_sql))
        .selectExpr(
            "path",
            "file_id",
            "file_name",
            "IF(problem IS NULL, nvl(n, 0), NULL) AS n_features",
            "problem",
        )
    )
    valid_df = broadcast_if_small(
        files_df.filter("problem IS NULL").drop("n_features", "problem"),
        listing.n_large,
    )
    return ZoneFiles(
        files_df.drop("path"),
        features_df.join(valid_df, "path").drop("path", "is_json"),
        listing.n_large,
    )


def parse_features(raw_features_df: DataFrame, properties_schema: str) -> DataFrame:
    """Replace the JSON column ``feature`` with its properties, ``geometry_type`` and ``geometry``.

    ``properties_schema`` is a DDL string. Only a Polygon or MultiPolygon with coordinates produces a
    geometry. Z coordinates are dropped.
    """
    # Coordinate nesting depends on the geometry type, so the first pass reads the type and skips the coordinates.
    header = from_json(
        "feature",
        f"properties struct<{properties_schema}>, geometry struct<type:string>",
    )
    coordinates_template = (
        "from_json(feature, 'geometry struct<coordinates:{}>').geometry.coordinates"
    )
    multipolygon_sql = f"""CASE head.geometry.type
        WHEN 'MultiPolygon' THEN {coordinates_template.format(POLYGONS_TYPE)}
        WHEN 'Polygon' THEN filter(array({coordinates_template.format(POLYGON_TYPE)}), rings -> size(rings) > 0) END"""
    polygons_2d_sql = f"""transform({multipolygon_sql}, polygon -> transform(coalesce(polygon, array()), ring ->
        transform(coalesce(ring, array()), position -> array(get(position, 0), get(position, 1)))))"""
    return (
        raw_features_df.withColumn("head", evaluate_once(header))
        .withColumn("polygons", evaluate_once(expr(polygons_2d_sql)))
        .select(
            *(column for column in raw_features_df.columns if column != "feature"),
            "head.properties.*",
            expr("head.geometry.type AS geometry_type"),
            with_srid("polygons", WGS84).alias("geometry"),
        )
    )


def read_feature_lines(
    spark: SparkSession, paths: str | list[str], properties_schema: str
) -> DataFrame:
    """Read newline-delimited GeoJSON files with one Feature per line."""
    lines_df = spark.read.option("recursiveFileLookup", True).text(paths)
    return parse_features(lines_df.toDF("feature"), properties_schema)


def read_written_collection(
    spark: SparkSession,
    path: str,
    properties_schema: str,
    with_text: bool = False,
    columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Read a file written by ``write_collection`` in parallel, adding a 1-based ``feature_no``.

    ``with_text`` also adds ``geometry_text``, the raw geometry JSON. Features are materialized for numbering,
    so callers that do not need geometries should pass the required ``columns`` to prune the rest.

    The file has one feature per line, so it is splittable. A feature's number is its position within
    its split plus the row count of the preceding splits, which requires sorting only one row per split.
    """
    lines_df = (
        spark.read.text(path)
        .filter("""value RLIKE '^[{]"type":"Feature",'""")
        .selectExpr(
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line_id",
            "trim(TRAILING ', ' FROM value) AS feature",
        )
    )
    if with_text:
        suffix_sql = """substring_index(feature, ',"geometry":', -1)"""
        lines_df = lines_df.withColumn(
            "geometry_text",
            expr(f"nullif(left({suffix_sql}, length({suffix_sql}) - 1), 'null')"),
        )
    parsed_df = parse_features(lines_df, properties_schema)
    features_df = materialize(
        parsed_df.select("split", "line_id", *columns) if columns else parsed_df
    )
    offsets_df = (
        features_df.groupBy("split")
        .agg(expr("count(*) AS n_lines"), expr("max(line_id) AS last_id"))
        .selectExpr("split", "sum(n_lines) OVER (ORDER BY split) - last_id AS shift")
    )
    numbered_df = features_df.join(offsets_df, "split").withColumn(
        "feature_no", expr("line_id + shift")
    )
    return numbered_df.drop("split", "line_id", "shift")
