"""Jobs that load rent history from stored responses and report on fetch results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tractloom.errors import InputError
from tractloom.operators.versions import version_rank
from tractloom.parallel import run_concurrently
from tractloom.scope import CITY, NATION, RENT_MARGIN_VARIABLE, RENT_VARIABLE, Scope
from tractloom.sources.responses import (
    REQUEST_KEYS,
    explode_records,
    get_latest_usable_responses,
    observations,
    parse_responses,
    read_response_files,
    rejected_responses,
)
from tractloom.sources.tables import read_table
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    releasing_steps,
)
from tractloom.storage.store import Store, open_store, publish_table

log = logging.getLogger(__name__)

YEARS_PER_COMMIT = 8


def scan_response_files(spark: SparkSession, responses_dir: str) -> DataFrame:
    """Read the raw values from every usable response file, regardless of field order."""
    extra_fields = {"name": "NAME", "margin": RENT_MARGIN_VARIABLE}
    parsed = parse_responses(
        read_response_files(spark, responses_dir), extra_fields=extra_fields
    )
    return explode_records(parsed.select("response_id", "year", "records")).selectExpr(
        "response_id",
        "row_no",
        "year",
        "record.name",
        "record.value AS raw_rent",
        "record.margin AS raw_moe",
        "record.state",
        "record.county",
        "record.tract",
    )


def get_scoped_observations(
    parsed: DataFrame, scope: Scope, masked: Sequence[float] = ()
) -> DataFrame:
    """Return ``(geoid, year, rent)`` for the scope's counties from each request's latest usable response."""
    rents = observations(
        get_latest_usable_responses(parsed, scope.state), masked, scope.state
    )
    return rents.filter(scope.has_place()).select("geoid", "year", "rent")


@releasing_steps()
def load_observations(
    responses: DataFrame,
    store: Store,
    scope: Scope,
    variable: str = RENT_VARIABLE,
    masked: Sequence[float] = (),
    strict: bool = False,
) -> int:
    """Commit ``observations`` (partitioned by year) and ``rejected_responses``, and return the loaded row count.

    Years without a usable response are skipped with a warning. Raises ``InputError`` if no response is
    usable or, with ``strict``, on a timeout or an invalid body. In both cases the quarantine table is
    still committed for debugging, and existing observations are left unchanged.
    """
    scoped_responses = responses.filter(scope.has_year() & scope.may_have_state())
    parsed, metrics = materialize_and_measure(
        parse_responses(scoped_responses, variable),
        years="collect_set(IF(verdict = 'usable', year, NULL))",
        fault="""min(IF(verdict IN ('usable', 'http_error'), NULL,
                        concat('response ', response_id, ' for ', year, ': ', verdict)))""",
    )

    def quarantine_responses() -> None:
        log.info(
            "quarantining %d unusable responses",
            store.replace("rejected_responses", rejected_responses(parsed)),
        )

    def write_observations() -> int:
        return store.replace(
            "observations", get_scoped_observations(parsed, scope, masked), by="year"
        )

    error_message = metrics["fault"] if strict else None
    if error_message or not metrics["years"]:
        quarantine_responses()
        store.commit()
        raise InputError(
            error_message or f"no usable response for {scope.start} to {scope.end}"
        )
    for year in sorted(set(scope.years) - set(metrics["years"])):
        log.warning("skipping %d: it has no usable response", year)
    n_rows, _ = run_concurrently(store.spark, write_observations, quarantine_responses)
    store.commit()
    return n_rows


def ingest_history(
    spark: SparkSession,
    responses_dir: str,
    out: str | None = None,
    scope: Scope = CITY,
    variable: str = RENT_VARIABLE,
    masked: Sequence[float] = (),
    strict: bool = False,
) -> DataFrame:
    """Load the response files for a range of years into one ``(geoid, year, rent)`` table."""
    store = open_store(spark, out, "rent-history")
    load_observations(
        read_response_files(spark, responses_dir, scope),
        store,
        scope,
        variable,
        masked,
        strict,
    )
    return store.read("observations")


def load_unfinished_years(
    responses: DataFrame,
    store: Store,
    scope: Scope = NATION,
    years_per_commit: int = YEARS_PER_COMMIT,
) -> None:
    """Load the years not yet marked as finished in the store, committing progress after each batch.

    Finished years are not parsed or written again. Partial output from an unfinished year is
    overwritten. Each row is tagged with the ``run_no`` of the call that wrote it.
    """
    run_no = store.notes.get("runs", 0) + 1
    finished_years = store.notes.get("finished_years", [])
    pending_years = [year for year in scope.years if year not in finished_years]
    for start in range(0, len(pending_years), years_per_commit):
        years = pending_years[start : start + years_per_commit]
        _write_years(responses, store, scope, years, run_no)
        finished_years = sorted([*finished_years, *years])
        store.commit(runs=run_no, finished_years=finished_years)


def _write_years(
    responses: DataFrame, store: Store, scope: Scope, years: list[int], run_no: int
) -> None:
    parsed = parse_responses(
        responses.filter(col("year").isin(years) & scope.may_have_state())
    )
    rents = observations(
        get_latest_usable_responses(parsed, scope.state), usual_state=scope.state
    ).filter(scope.has_place())
    tagged_rents = rents.selectExpr(
        "state", "geoid", "year", "rent", f"{run_no} AS run_no"
    )
    store.replace_partitions("observations", tagged_rents, "year", years)


def rent_history_resume(
    spark: SparkSession, data_dir: str, out: str | None = None, stop_in_year: int = 2016
) -> DataFrame:
    """Simulate a load interrupted during ``stop_in_year``, resume it, and summarize the stored rows.

    Returns one row per state and year, with the ``run_no`` that wrote it.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    interrupted_store = open_store(spark, out, "rent-history")
    load_unfinished_years(
        responses, interrupted_store, replace(NATION, end=stop_in_year - 1)
    )
    _write_years(
        responses,
        interrupted_store,
        NATION,
        [stop_in_year],
        interrupted_store.notes["runs"],
    )
    interrupted_store.commit()

    resumed_store = Store(spark, interrupted_store.root)
    load_unfinished_years(responses, resumed_store)
    return (
        resumed_store.read("observations")
        .groupBy("state", "year")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(rent > 0) AS n_rents"),
            expr("sum(IF(rent > 0, rent, 0)) AS rent_sum"),
            expr("min(run_no) AS run_no"),
        )
    )


def response_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each response and quarantine those that cannot be loaded."""
    parsed = parse_responses(read_table(spark, data_dir, "survey_responses"))
    validation_results = materialize(parsed.drop("records").distinct())
    publish_table(
        validation_results.filter("verdict != 'usable'").drop("n_rows"),
        "rejected_responses",
        out,
    )
    return validation_results.select("response_id", "verdict", "n_rows", "excerpt")


def year_coverage_gaps(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = NATION
) -> DataFrame:
    """Count the requested and loaded pages for each state and year in scope.

    Also writes ``requests_to_repeat``, which lists the pages without a usable response and the years
    that were never requested (with a null ``page``).
    """
    responses = read_table(spark, data_dir, "survey_responses").filter(
        scope.has_state()
    )
    pages = (
        parse_responses(responses.filter(scope.has_year()))
        .groupBy(*REQUEST_KEYS)
        .agg(expr("bool_or(verdict = 'usable') AS loaded"))
    )
    states = responses.select("state").distinct()
    expected_state_years = states.selectExpr(
        "state", f"explode(sequence({scope.start}, {scope.end})) AS year"
    )
    requests = materialize(expected_state_years.join(pages, ["state", "year"], "left"))
    publish_table(
        requests.filter("loaded IS NOT TRUE").drop("loaded"), "requests_to_repeat", out
    )
    coverage_sql = """CASE WHEN n_pages = 0 THEN 'not_requested' WHEN n_loaded = 0 THEN 'unavailable'
                       WHEN n_loaded < n_pages THEN 'partial' ELSE 'complete' END"""
    return (
        requests.groupBy("state", "year")
        .agg(expr("count(page) AS n_pages"), expr("count_if(loaded) AS n_loaded"))
        .withColumn("coverage", expr(coverage_sql))
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracts added, withdrawn or revised between a request's earliest and latest usable responses.

    Values are compared numerically. If a tract is duplicated within a response, its maximum rent is used.
    """
    parsed = parse_responses(read_table(spark, data_dir, "survey_responses"))
    earliest_and_latest = (
        parsed.filter("verdict = 'usable'")
        .withColumn("rank", version_rank("fetched_at", "response_id"))
        .groupBy(*REQUEST_KEYS)
        .agg(
            expr("min_by(records, rank) AS oldest"),
            expr("max_by(records, rank) AS newest"),
            expr("min(rank) < max(rank) AS refetched"),
        )
        .filter("refetched")
        .selectExpr(
            *REQUEST_KEYS, "stack(2, false, oldest, true, newest) AS (is_new, records)"
        )
    )
    outcome_sql = """CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'withdrawn'
                      WHEN NOT old_rent <=> new_rent THEN 'revised' END"""
    return (
        observations(earliest_and_latest)
        .filter("geoid IS NOT NULL")
        .groupBy(*REQUEST_KEYS, "geoid")
        .agg(
            expr("bool_or(NOT is_new) AS in_old"),
            expr("bool_or(is_new) AS in_new"),
            expr("max(IF(is_new, NULL, rent)) AS old_rent"),
            expr("max(IF(is_new, rent, NULL)) AS new_rent"),
        )
        .selectExpr(
            *REQUEST_KEYS, "geoid", f"{outcome_sql} AS outcome", "old_rent", "new_rent"
        )
        .filter("outcome IS NOT NULL")
    )
