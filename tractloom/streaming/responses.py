"""Streaming jobs that process incoming responses from the estimates service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year
from pyspark.sql.streaming import StreamingQuery

from tractloom.functions.values import utc_date
from tractloom.parallel import run_concurrently
from tractloom.sources.responses import (
    REQUEST_KEYS,
    get_latest_usable_responses,
    observations,
    parse_responses,
    rejected_responses,
)
from tractloom.storage.scratch import materialize
from tractloom.storage.store import Store
from tractloom.streaming.runner import (
    Inbox,
    build_key_filter,
    deduplicate_batch,
    start_merge_stream,
    read_matching_rows,
)


def follow_observations(spark: SparkSession, inbox: Inbox, root: str) -> StreamingQuery:
    """Maintain ``observations``: the data rows of the latest usable response to each request.

    The ``requests`` table tracks that response, so that even an empty one takes precedence over an
    older response that arrives late. Unusable responses are written to ``rejected_responses``.
    """
    return start_merge_stream(
        parse_responses(inbox.read(spark, "survey_responses")),
        inbox,
        root,
        _merge_responses,
    )


def _merge_responses(store: Store, parsed: DataFrame, years: list[int]) -> None:
    incoming_df = get_latest_usable_responses(parsed)
    stored_df = (
        store.read("requests", like=incoming_df.drop("records"))
        .filter(build_key_filter(parsed.select(*REQUEST_KEYS), years))
        .selectExpr(*REQUEST_KEYS, "struct(fetched_at, response_id) AS loaded")
    )
    updates_df = materialize(
        incoming_df.join(stored_df, list(REQUEST_KEYS), "left")
        .filter("loaded IS NULL OR struct(fetched_at, response_id) > loaded")
        .drop("loaded")
    )
    request_keys_df = updates_df.select(*REQUEST_KEYS)
    observations_df = observations(updates_df).select(
        *REQUEST_KEYS, "response_id", "row_no", "geoid", "rent"
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert(
            "observations", request_keys_df, observations_df, by="year"
        ),
        lambda: store.upsert(
            "requests", request_keys_df, updates_df.drop("records"), by="year"
        ),
        lambda: store.append_new(
            "rejected_responses", rejected_responses(parsed), "response_id"
        ),
    )


def follow_fetch_health(spark: SparkSession, inbox: Inbox, root: str) -> StreamingQuery:
    """Maintain ``fetch_health``: counts of usable, failed and unreadable responses per state and UTC day."""
    verdicts = parse_responses(inbox.read(spark, "survey_responses")).select(
        "response_id", "state", utc_date("fetched_at").alias("fetch_day"), "verdict"
    )
    return start_merge_stream(
        verdicts.withColumn("year", year("fetch_day")), inbox, root, _add_fetch_counts
    )


def _add_fetch_counts(store: Store, verdicts: DataFrame, years: list[int]) -> None:
    key_cols = ["state", "fetch_day", "year"]
    metric_conditions = {
        "n_responses": "true",
        "n_usable": "verdict = 'usable'",
        "n_no_answer": "verdict = 'no_answer'",
        "n_http_error": "verdict = 'http_error'",
        "n_unreadable": "verdict NOT IN ('usable', 'no_answer', 'http_error')",
    }
    grouped = deduplicate_batch(store, verdicts, "response_id").groupBy(*key_cols)
    batch_counts_df = materialize(
        grouped.agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )
    combined_df = read_matching_rows(
        store, "fetch_health", batch_counts_df, key_cols, years
    ).union(batch_counts_df)
    totals_df = combined_df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in metric_conditions)
    )
    store.upsert("fetch_health", batch_counts_df.select(*key_cols), totals_df)
