"""Jobs that decode, cache and validate tract boundaries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tractloom.errors import InputError
from tractloom.functions.geometry import (
    bounds,
    hole_count,
    polygon_count,
    ring_sizes,
    vertex_count,
)
from tractloom.functions.projection import to_plane
from tractloom.operators.crosswalk import has_valid_point, tract_outlines
from tractloom.operators.outlines import explode_vertices
from tractloom.operators.skew import broadcast_if_small
from tractloom.parallel import run_concurrently
from tractloom.scope import CITY, Scope
from tractloom.sources.archives import (
    ATTRIBUTES,
    get_archive_records,
    get_archive_reports,
    decode_archives,
    get_latest_readable_reports,
    read_archive_files,
)
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    releasing_steps,
)
from tractloom.storage.store import Store, open_store, publish_table

log = logging.getLogger(__name__)

# Valid tract attribute values, from the published attribute catalogue.
TRACT_CODE_RANGE = ("000100", "998999")
TRACT_FEATURE_CLASS = "G5020"
TRACT_STATUS = "S"
MAX_AREA_SQM = 9999999


def scan_shapefiles(spark: SparkSession, archives_dir: str) -> DataFrame:
    """Return the attributes, ring sizes and bounds of every record in the readable archives."""
    records = get_archive_records(
        decode_archives(read_archive_files(spark, archives_dir))
    )
    return records.select(
        "archive_id",
        "record_no",
        *ATTRIBUTES,
        ring_sizes().alias("ring_sizes"),
        *bounds(),
    )


@releasing_steps()
def ingest_declared_shapefiles(
    spark: SparkSession, archives_dir: str, out: str | None = None
) -> DataFrame:
    """Load shapefiles from different producers into a single ``tracts`` table and summarize each record.

    Each archive's ``.cpg`` and ``.prj`` set its encoding and CRS, defaulting to UTF-8 and EPSG:4269. The
    table holds all attributes, geometries in EPSG:4269, and the ``encoding`` and ``source_srid`` used. All
    downloads are loaded, including superseded ones. Archives that are corrupt or have an unrecognised encoding
    or CRS produce no rows and are quarantined in ``rejected_archives``, with the reason in ``problem``.
    """
    decoded = _decode_archives(read_archive_files(spark, archives_dir), None)
    store = open_store(spark, out, "declared")
    run_concurrently(
        spark,
        lambda: store.replace("tracts", get_archive_records(decoded)),
        lambda: store.replace(
            "rejected_archives",
            get_archive_reports(decoded).filter("verdict != 'readable'"),
        ),
    )
    store.commit()
    summary_cols = (
        "archive_id",
        "record_no",
        "encoding",
        "source_srid",
        "geoid",
        "namelsad",
    )
    return store.read("tracts").select(
        *summary_cols, vertex_count().alias("n_vertices"), *bounds()
    )


@releasing_steps()
def refresh_boundaries(
    archives: DataFrame,
    store: Store,
    strict: bool = False,
    counties: Sequence[str] | None = None,
) -> None:
    """Incrementally sync the store's ``tracts`` table with ``archives``, decoding only what is missing.

    The result matches a full load: each sheet has exactly the records of its latest readable input
    archive. Only changed sheets are written. The ``archives`` table tracks every download processed,
    and ``rejected_archives`` the unreadable ones. The store holds records for the given ``counties``
    only, and changing them triggers a full reload. With ``strict``, an unreadable input archive
    raises ``InputError`` after it has been quarantined.
    """
    counties = None if counties is None else sorted(counties)
    if store.notes.get("counties", "unknown") == counties:
        processed = materialize(
            store.read("archives").join(
                archives.select("archive_id"), "archive_id", "left_semi"
            )
        )
        loaded = materialize(
            store.read("tracts").select("sheet", "archive_id").distinct()
        )
        _update_sheets(
            store,
            _decode_archives(
                _select_archives_to_decode(archives, processed, loaded), counties
            ),
            processed,
            loaded,
        )
    else:
        _load_sheets(store, _decode_archives(archives, counties))
    store.commit(counties=counties)
    if strict:
        rejected_inputs = store.read("rejected_archives").join(
            archives.select("archive_id"), "archive_id", "left_semi"
        )
        if rejected := rejected_inputs.first():
            raise InputError(f"archive {rejected.file_name}: {rejected.problem}")


def _decode_archives(archives: DataFrame, counties: Sequence[str] | None) -> DataFrame:
    decoded, metrics = materialize_and_measure(
        decode_archives(archives, counties),
        n_rejected="count(problem)",
        example="min(file_name || ': ' || problem)",
    )
    if metrics["n_rejected"]:
        log.warning(
            "quarantining %d unreadable archives, such as %s",
            metrics["n_rejected"],
            metrics["example"],
        )
    return decoded


def _select_archives_to_decode(
    archives: DataFrame, processed: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Select new archives and older ones that become current after a withdrawal, matching on ID alone."""
    to_reload = (
        get_latest_readable_reports(processed)
        .filter("n_wanted > 0")
        .join(loaded, "archive_id", "left_anti")
    )
    to_skip = processed.join(to_reload, "archive_id", "left_anti")
    pending, metrics = materialize_and_measure(
        archives.select("archive_id", "fetched_at").join(
            to_skip, "archive_id", "left_anti"
        ),
        earliest="min(unix_micros(fetched_at))",
        n_rows="count(*)",
    )
    if not metrics["n_rows"]:
        return archives.limit(0)
    recent = archives.filter(f"fetched_at >= timestamp_micros({metrics['earliest']})")
    return recent.join(
        broadcast_if_small(pending.select("archive_id"), metrics["n_rows"]),
        "archive_id",
        "left_semi",
    )


def _extract_tracts(decoded: DataFrame, selected_archives: DataFrame) -> DataFrame:
    records = get_archive_records(decoded).join(
        selected_archives.select("archive_id"), "archive_id", "left_semi"
    )
    return records.select(
        "archive_id",
        "file_name",
        "sheet",
        "state",
        "record_no",
        "geoid",
        "countyfp",
        "geometry",
    )


def _load_sheets(store: Store, decoded: DataFrame) -> None:
    reports = get_archive_reports(decoded)
    run_concurrently(
        store.spark,
        lambda: store.replace(
            "tracts", _extract_tracts(decoded, get_latest_readable_reports(reports))
        ),
        lambda: store.replace("archives", reports),
        lambda: store.replace(
            "rejected_archives", reports.filter("verdict != 'readable'")
        ),
    )


def _update_sheets(
    store: Store, decoded: DataFrame, processed: DataFrame, loaded: DataFrame
) -> None:
    unprocessed = get_archive_reports(decoded).join(
        processed, "archive_id", "left_anti"
    )
    new_reports, report_metrics = materialize_and_measure(unprocessed, n="count(*)")
    latest = materialize(
        get_latest_readable_reports(processed.unionByName(new_reports)).select(
            "sheet", "archive_id"
        )
    )
    tracts = _extract_tracts(decoded, latest)
    stale_sheets = loaded.join(latest, "archive_id", "left_anti").select("sheet")
    sheets, sheet_metrics = materialize_and_measure(
        stale_sheets.union(tracts.select("sheet")).distinct(), n="count(*)"
    )
    if sheet_metrics["n"]:
        store.upsert("tracts", sheets, tracts)
    if report_metrics["n"]:
        store.append("archives", new_reports)
        store.append("rejected_archives", new_reports.filter("verdict != 'readable'"))


def read_stored_tracts(store: Store, scope: Scope) -> DataFrame:
    """Read the decoded tract records for the scope's state and counties."""
    return store.read("tracts").filter(
        scope.may_have_state() & scope.has_county("countyfp")
    )


def ingest_boundaries(
    spark: SparkSession,
    archives_dir: str,
    out: str | None = None,
    scope: Scope = CITY,
    strict: bool = False,
) -> DataFrame:
    """Load zipped or unpacked shapefiles into the ``tracts`` table and summarize each geometry."""
    store = open_store(spark, out, "boundaries")
    refresh_boundaries(
        read_archive_files(spark, archives_dir, scope.state),
        store,
        strict,
        scope.counties,
    )
    return read_stored_tracts(store, scope).select(
        "archive_id",
        "record_no",
        "geoid",
        "geometry.srid",
        polygon_count().alias("n_polygons"),
        hole_count().alias("n_holes"),
        vertex_count().alias("n_vertices"),
        *bounds(),
    )


def boundary_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    since: datetime = datetime(2025, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Load a boundary store as of ``since``, refresh it with later downloads, and report the changes.

    Returns one row per sheet, with an ``outcome`` of ``kept``, ``replaced``, ``added`` or ``missing``.
    """
    archives = read_table(spark, data_dir, "tract_archives")
    store = open_store(spark, out, "boundaries")
    refresh_boundaries(archives.filter(col("fetched_at") < since), store)
    baseline = get_latest_readable_reports(store.read("archives")).selectExpr(
        "file_name", "archive_id AS earlier_id"
    )

    store = Store(spark, store.root)
    refresh_boundaries(archives, store)
    processed = store.read("archives")
    tract_counts = store.read("tracts").groupBy("file_name").count()
    outcome = """CASE WHEN archive_id IS NULL THEN 'missing' WHEN earlier_id IS NULL THEN 'added'
                      WHEN earlier_id = archive_id THEN 'kept' ELSE 'replaced' END"""
    return (
        processed.select("file_name")
        .distinct()
        .join(get_latest_readable_reports(processed), "file_name", "left")
        .join(baseline, "file_name", "left")
        .join(tract_counts, "file_name", "left")
        .selectExpr(
            "file_name",
            "archive_id",
            "coalesce(count, 0) AS n_tracts",
            f"{outcome} AS outcome",
        )
    )


def archive_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate every archive, flag the latest readable one per sheet, and quarantine unreadable ones."""
    reports = materialize(
        get_archive_reports(
            decode_archives(read_table(spark, data_dir, "tract_archives"))
        )
    )
    publish_table(reports.filter("verdict != 'readable'"), "rejected_archives", out)
    latest = get_latest_readable_reports(reports).selectExpr(
        "archive_id", "true AS chosen"
    )
    return reports.join(latest, "archive_id", "left").selectExpr(
        "archive_id",
        "verdict",
        "n_records",
        "n_null_shapes",
        "chosen IS NOT NULL AS chosen",
    )


def tract_attribute_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tract and violated catalogue rule. A rule that evaluates to null is a violation."""
    min_code, max_code = TRACT_CODE_RANGE
    is_valid_code = rf"tractce RLIKE r'^[0-9]{{6}}\z' AND tractce BETWEEN '{min_code}' AND '{max_code}'"
    suffix = "IF(tractce LIKE '%00', '', concat('.', right(tractce, 2)))"
    expected_name = f"concat(trim(LEADING '0' FROM left(tractce, 4)), {suffix})"
    rules = {
        "geoid": expr("geoid = concat(statefp, countyfp, tractce)"),
        "tract_code": expr(is_valid_code),
        "name": expr(f"({is_valid_code}) IS NOT TRUE OR name = {expected_name}"),
        "feature_class": expr(f"mtfcc = '{TRACT_FEATURE_CLASS}'"),
        "status": expr(f"funcstat = '{TRACT_STATUS}'"),
        "area": expr(
            f"aland BETWEEN 0 AND {MAX_AREA_SQM} AND awater BETWEEN 0 AND {MAX_AREA_SQM}"
        ),
        "internal_point": has_valid_point(),
    }
    rule_results = read_table(spark, data_dir, "tract_shapes").select(
        expr("geoid AS tract"),
        *(condition.alias(rule) for rule, condition in rules.items()),
    )
    return (
        rule_results.unpivot("tract", list(rules), "broken_rule", "holds")
        .filter("holds IS NOT TRUE")
        .selectExpr("tract AS geoid", "broken_rule")
        .distinct()
    )


def project_to_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every tract vertex to EPSG:2263 (feet), the CRS used for spatial joins."""
    tracts = tract_outlines(read_table(spark, data_dir, "tract_shapes"))
    return explode_vertices(tracts.withColumn("geometry", to_plane()), ["geoid"])
