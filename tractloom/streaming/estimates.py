"""Streaming jobs that process incoming estimates and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tractloom.operators.prices import PriceIndex
from tractloom.operators.quantiles import exact_median
from tractloom.operators.versions import newest
from tractloom.parallel import run_concurrently
from tractloom.plans.districts import DISTRICT_YEAR
from tractloom.plans.estimates import rent_versions
from tractloom.storage.scratch import materialize
from tractloom.storage.store import Store
from tractloom.streaming.runner import (
    Inbox,
    build_key_filter,
    deduplicate_batch,
    start_merge_stream,
    read_matching_rows,
)

_TRACT_YEAR_KEYS = ["geoid", "year"]
# A rent is flagged as 'moved' if it changed by more than 5%.
_ALERT_EXPR = """CASE WHEN first_rent IS NULL AND last_rent IS NOT NULL THEN 'supplied'
                 WHEN first_rent IS NOT NULL AND last_rent IS NULL THEN 'withdrawn'
                 WHEN 20 * abs(last_rent - first_rent) > first_rent THEN 'moved' END"""


def _read_version_stream(spark: SparkSession, inbox: Inbox) -> DataFrame:
    return rent_versions(inbox.read(spark, "survey_estimates"))


def follow_district_rents(
    spark: SparkSession,
    inbox: Inbox,
    root: str,
    members: DataFrame,
    index: PriceIndex,
    years: range,
) -> StreamingQuery:
    """Maintain ``district_rents``: the median rent per district and year, in whole base-year dollars.

    ``members`` holds distinct ``(geoid, district_code)`` pairs. A revised value cannot be retracted
    from a median, so the latest estimates are also stored, and each micro-batch recomputes the medians
    of the affected district-years. A district-year with no remaining rents is deleted.
    """

    def merge_batch(store: Store, versions: DataFrame, batch_years: list[int]) -> None:
        combined_df = read_matching_rows(
            store, "current", versions, _TRACT_YEAR_KEYS, batch_years
        ).union(versions)
        latest_df = newest(combined_df, _TRACT_YEAR_KEYS, "fetched_at", "estimate_id")
        store.upsert(
            "current",
            versions.select(*_TRACT_YEAR_KEYS).distinct(),
            latest_df,
            by="year",
        )
        affected_districts_df = materialize(
            versions.join(members, "geoid").select(*DISTRICT_YEAR).distinct()
        )
        tract_keys_df = affected_districts_df.join(members, "district_code").select(
            *_TRACT_YEAR_KEYS
        )
        rents_df = (
            store.read("current")
            .filter(build_key_filter(tract_keys_df, batch_years) & (col("rent") > 0))
            .join(members, "geoid")
            .join(affected_districts_df, list(DISTRICT_YEAR), "left_semi")
        )
        medians_df = exact_median(rents_df, DISTRICT_YEAR, "rent").select(
            *DISTRICT_YEAR,
            expr("n_values AS n_rents"),
            index.real_whole_dollars("median").alias("rent_adj"),
        )
        store.upsert("district_rents", affected_districts_df, medians_df)

    return start_merge_stream(
        _read_version_stream(spark, inbox).filter(col("year").isin(*years)),
        inbox,
        root,
        merge_batch,
    )


def follow_revision_alerts(
    spark: SparkSession, inbox: Inbox, root: str
) -> StreamingQuery:
    """Maintain ``alerts``: tract-years whose rent a later fetch supplied, withdrew or changed by more than 5%.

    The ``ends`` table holds the earliest and latest version of each tract-year. An alert is deleted
    when a later version reverts the change.
    """
    return start_merge_stream(
        _read_version_stream(spark, inbox), inbox, root, _merge_version_bounds
    )


def _merge_version_bounds(store: Store, versions: DataFrame, years: list[int]) -> None:
    n_seen = store.n_written("seen_ids")
    new_bounds_df = _to_version_bounds(
        deduplicate_batch(store, versions, "estimate_id")
    )
    n_new = store.n_written("seen_ids") - n_seen
    # A version with a null year never joins to a stored row, but a full rewrite's groupBy would merge them.
    if store.would_compact("ends", n_new) and versions.filter("year IS NULL").isEmpty():
        _rewrite_version_bounds(store, new_bounds_df)
    else:
        _upsert_version_bounds(
            store,
            read_matching_rows(
                store, "ends", _to_version_bounds(versions), _TRACT_YEAR_KEYS, years
            ),
            new_bounds_df,
        )


def _rewrite_version_bounds(store: Store, new_bounds_df: DataFrame) -> None:
    """Merge a batch with a single full rewrite, for when an upsert would trigger compaction anyway."""
    store.replace(
        "ends",
        _combine_version_bounds(store.read("ends", like=new_bounds_df), new_bounds_df),
        by="year",
        key=_TRACT_YEAR_KEYS,
    )
    alerts_df = _build_alerts(store.read("ends").filter("year IS NOT NULL"))
    null_year_alerts_df = store.read("alerts", like=alerts_df).filter("year IS NULL")
    # Materialize first, since a global sort reads its input twice.
    store.replace(
        "alerts",
        materialize(alerts_df.union(null_year_alerts_df)),
        key=_TRACT_YEAR_KEYS,
    )


def _upsert_version_bounds(
    store: Store, stored_bounds_df: DataFrame, new_bounds_df: DataFrame
) -> None:
    bounds_df = materialize(_combine_version_bounds(stored_bounds_df, new_bounds_df))
    run_concurrently(
        store.spark,
        lambda: store.upsert(
            "ends", bounds_df.select(*_TRACT_YEAR_KEYS), bounds_df, by="year"
        ),
        lambda: store.upsert(
            "alerts",
            bounds_df.filter("n_versions > 1").select(*_TRACT_YEAR_KEYS),
            _build_alerts(bounds_df),
        ),
    )


def _to_version_bounds(versions: DataFrame) -> DataFrame:
    version_expr = "struct(fetched_at, estimate_id, IF(rent > 0, rent, NULL) AS rent)"
    return versions.selectExpr(
        *_TRACT_YEAR_KEYS,
        "1L AS n_versions",
        f"{version_expr} AS oldest",
        f"{version_expr} AS newest",
    )


def _combine_version_bounds(
    stored_bounds_df: DataFrame, new_bounds_df: DataFrame
) -> DataFrame:
    return (
        stored_bounds_df.union(new_bounds_df)
        .groupBy(*_TRACT_YEAR_KEYS)
        .agg(
            F.sum("n_versions").alias("n_versions"),
            F.min("oldest").alias("oldest"),
            F.max("newest").alias("newest"),
        )
    )


def _build_alerts(bounds_df: DataFrame) -> DataFrame:
    revised_df = bounds_df.filter("n_versions > 1").selectExpr(
        *_TRACT_YEAR_KEYS,
        "n_versions",
        "oldest.rent AS first_rent",
        "newest.rent AS last_rent",
    )
    return revised_df.withColumn("alert", expr(_ALERT_EXPR)).filter("alert IS NOT NULL")
